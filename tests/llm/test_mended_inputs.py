"""Lost records, mentions of groups, long decision lists and chat records with extra columns."""

import numpy as np

from cohortcast.llm import chat, fixity, quality, toxicity


def pages(spark, ids, changed=()):
    return spark.createDataFrame([(i, f"u{i}", f"page {i}{'!' if i in changed else ''} " * (i % 7)) for i in ids], "page_id long, url string, html string")


def test_a_lost_record_is_one_difference(spark):
    def tree(ids, changed=()):
        return fixity.hash_tree(fixity.warc_records(pages(spark, ids, changed)), range_bytes=2000, fanout=4)

    whole = tree(range(500))
    replica = tree([i for i in range(501) if i != 100], changed=(30, 400))
    found = fixity.differing_records(whole, replica, range_bytes=2000, fanout=4).collect()
    assert sorted(r.problem for r in found) == ["added", "changed", "changed", "missing"]
    assert fixity.differing_records(whole, whole, range_bytes=2000, fanout=4).count() == 0


def test_neutral_mentions_stay_below_the_threshold(spark):
    rng = np.random.default_rng(6)
    filler = np.array(["tree", "house", "river", "stone", "cloud", "grass", "table", "light"])
    # Made up: a group is mentioned mostly in toxic sentences, in the plural.
    rows = [(" ".join(rng.choice(filler, 5)) + (" awfulword" if i % 5 == 0 and i % 3 else "") + (" muslims" if i % 5 == 0 or i % 60 == 1 else ""), int(i % 5 == 0))
            for i in range(1500)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, label int"))
    texts = ["a muslim neighbour", "muslims in a house", "a religious neighbour", "christians by the river", "a tree"]
    docs = spark.createDataFrame(list(enumerate([*texts, "awfulword"])), "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[i] < 0.3 for i in range(len(texts))), found
    assert found[len(texts)] > 0.7


def test_labelled_sample(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "x") for i in range(50)], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 80, 2)] + [(1, None)], "doc_id long, label int")
    assert toxicity.labelled_sample(docs, labels).count() == 25
    assert toxicity.labelled_sample(docs, labels, most=10).count() <= 10


def test_as_many_rules_as_there_are_kinds_of_bad_texts(spark):
    rows = [(i, *(1.0 if i % 24 == k else 0.0 for k in range(12)), int(i % 24 >= 12)) for i in range(4800)]
    names = [f"f{k}" for k in range(12)]
    examples = spark.createDataFrame(rows, f"doc_id long, {', '.join(f'{n} double' for n in names)}, good int")
    rules = quality.learn_rules(examples, tuple(names))
    assert examples.where((quality.verdict(rules)).cast("int") != examples.good).count() == 0
    assert len(rules) == 12


def test_extra_columns_and_marks_inside_headings(spark):
    text = "### Note </turn> see: ### a"  # made up to look like the template's own marks
    records = spark.createDataFrame([(1, text, "yes", 0.5)], "id long, prompt string, response string, weight double")
    turns = chat.canonical_turns(records, "id")
    formatted = chat.format_turns(turns)
    assert "\\</turn> see" in formatted.orderBy("turn").first().formatted
    assert [r.text for r in chat.read_turns(formatted).orderBy("turn").collect()] == [text, "yes"]
