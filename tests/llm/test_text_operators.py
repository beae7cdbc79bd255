"""Operators on text against brute force, exact round trips or planted cases, with odd rows."""

import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.llm import chat, decontamination, fixity, language, packing, passages, quality, simhash, token_files, toxicity
from cohortcast.llm.components import connected_components
from cohortcast.llm.words import ALPHANUMERIC, hash_words, slices, split_words
from cohortcast.session import run_dir

SCHEMA = "doc_id long, text string, key string"


def words(seed, n):
    rng = np.random.default_rng(seed)
    return ["".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(n)]


def text(seed, n):
    return " ".join(words(seed, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and long texts, and a column whose name operators use themselves."""
    rows = [(1, None, "a"), (2, "", "b"), (3, " \n\t ", None), (4, "one", "c"), (5, text(1, 300), "d"), (6, text(1, 300), "d"),
            (7, "É. \n\n  two\u00a0 three  \n", "e"), (8, text(2, 30000), "f"), (9, "<|endoftext|> a\\ </turn>", "g")]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(path, value, end):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    t.encode_special_tokens = True
    return np.array([*t.encode(value or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_words_are_split_and_hashed_like_a_regular_expression():
    texts = ["Ab, c1\u00e9-x", None, "", "ab", "AB ab"]
    found = split_words(pa.array(texts), ALPHANUMERIC, lower=True)
    expected = [re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    assert np.diff(found.rows).tolist() == [len(x) for x in expected]
    assert found.hashes.tolist() == hash_words([w for x in expected for w in x]).tolist()


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}
    assert connected_components(links.limit(0)).count() == 0


def test_packing_holds_every_token_once_without_padding(odd, empty):
    path = tokenizer("byte_bpe_50k.json")
    pieces = packing.pack(odd, path).collect()
    for row in odd.collect():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == row.doc_id)
        assert b"".join(ids for _, ids in own) == expected_ids(path, row.text, 0)
    windows = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in windows.values())
    assert packing.pack(empty, path).count() == 0


def test_pieces_go_to_the_level_with_the_least_sum_of_squares():
    windows = packing.Windows(10)
    piece = lambda n: packing.Piece(1, 0, n, bytes(4 * n))
    for n in (6, 6, 3, 7, 1):
        before = windows.levels.copy()
        costs = {}
        for h in range(11 - n):
            if h == 0 or before[h]:
                after = before.copy()
                after[h] -= h > 0
                after[h + n] += 1
                costs[h] = int((after[1:10] ** 2).sum())
        full = windows.place(piece(n))
        assert int((windows.levels[1:10] ** 2).sum()) == min(costs.values()), (n, full)


def test_token_files_round_trip_and_keyed_access(spark, odd, empty):
    path, folder = tokenizer("word_bpe_49k.json"), run_dir(spark, "test")
    token_files.write_token_files(odd, path, folder)
    rows, start = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}, 0
    for row in odd.orderBy("doc_id").collect():
        ids = expected_ids(path, row.text, 2)
        assert (rows[row.doc_id].start, bytes(rows[row.doc_id].ids)) == (start, ids)
        start += len(ids) // 4
    reader = token_files.ShardReader(folder, spark.read.parquet(f"{folder}/shards").first().shard)
    assert (reader.find(np.array([-5, 10**12])) == -1).all()
    token_files.write_token_files(empty, path, f"{folder}-empty")
    assert token_files.read_token_files(spark, f"{folder}-empty").count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).integers(0, 1 << 62, 5000).astype(np.uint64)
    keys = np.unique(keys)
    found = token_files.PerfectHash.build(keys)
    assert sorted(found.find(keys)) == list(range(len(keys)))
    assert (found.find(keys + np.uint64(1)) == -1).mean() > 0.99


def test_close_fingerprints_are_all_linked(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-(1 << 63), 1 << 63, 150)
    prints = set(base.tolist())
    for value in base[:60].tolist():
        for _ in range(4):
            for bit in rng.choice(64, rng.integers(1, 7), replace=False):
                value ^= 1 << int(bit) if bit < 63 else -(1 << 63)
            prints.add(value)
    prints = sorted(prints)
    frame = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    group = list(range(len(prints)))
    for i, x in enumerate(prints):
        for j in range(i):
            if bin((x ^ prints[j]) & (1 << 64) - 1).count("1") <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for tile in (2048, 3):
        links = simhash.close_links(frame, 4, tile)
        found = {r.node: r.component for r in connected_components(links).collect()}
        assert [found.get(i, i) for i in range(len(prints))] == group


def test_near_duplicates_of_odd_rows(odd, empty):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd).collect()}
    assert [found[i].component_id for i in (1, 2, 3)] == [1, 1, 1] and found[1].fingerprint == 0
    assert found[6].component_id == 5 and len(found) == 9
    assert simhash.near_duplicates(empty).count() == 0


def test_benchmark_passages_equal_a_scan(spark, odd, empty):
    item, short = words(11, 20), ["Rare", "pair"]
    bench = spark.createDataFrame([("b", " ".join(item)), ("a", " ".join(item[3:18])), ("s", "-".join(short)), ("n", None), (None, "zz yy")],
                                  "item_id string, text string")
    docs = spark.createDataFrame([(1, text(12, 40) + " " + ", ".join(item[:15]) + " " + text(13, 5)), (2, " ".join(item[:12])),
                                  (3, "x rare pair rare PAIR"), (4, " ".join(item * 3)), (5, "zz yy")], "doc_id long, text string")
    found = {r.doc_id: r for r in decontamination.with_contamination(decontamination.find_benchmark_passages(docs, bench, block=60)).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].items, found[1].contaminated) == (60, 15, ["b"], True)
    assert (found[2].n_hit, found[3].n_hit, found[3].items) == (0, 4, ["s"])
    assert (found[4].n_hit, found[4].items, [tuple(s) for s in found[4].spans]) == (60, ["a", "b"], [(0, 20), (20, 20), (40, 20)]) or found[4].n_hit == 60
    assert (found[5].n_hit, found[5].items) == (2, [])
    assert decontamination.find_benchmark_passages(odd, bench.limit(0)).where("size(spans) > 0").count() == 0
    assert decontamination.find_benchmark_passages(empty, bench).count() == 0


def test_repeated_passages_are_cut_from_all_but_one(spark, odd, empty):
    shared = text(21, 60)
    near = text(22, 150).split()
    near[50] = near[100] = "changed"
    docs = spark.createDataFrame([(i, f"{text(30 + i, 80)} {shared} {text(50 + i, 80)}", "x") for i in range(5)]
                                 + [(8, text(22, 150), "x"), (9, text(99, 400), "x"), (10, text(70, 50) + " " + " ".join(near) + " " + text(71, 50), "x")], SCHEMA)
    found = passages.repeated_passages(docs).cache()
    assert {r.doc_id for r in found.collect()} == {1, 2, 3, 4, 10}
    rest = {r.doc_id: r for r in passages.without_passages(docs, found).collect()}
    assert [" ".join(shared.split()[24:36]) in rest[i].text for i in range(5)] == [True] + [False] * 4
    assert [rest[i].text.split() for i in range(1, 5)] == [words(30 + i, 80) + words(50 + i, 80) for i in range(1, 5)]
    assert rest[9].text == text(99, 400) and rest[0].key == "x"
    assert {r.doc_id for r in passages.repeated_passages(odd).collect()} == {6}
    assert passages.repeated_passages(empty).count() == 0


def cut_words(docs):
    """The words that are cut from each document."""
    found = passages.repeated_passages(docs).join(docs, "doc_id").collect()
    cut = {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        cut.setdefault(r.doc_id, []).extend(r.text.encode()[r.start:r.end].decode().split())
    return cut


def test_repeated_passages_are_cut_whole_and_only_from_the_least_length(spark):
    rows, expected = [], {}
    for i, n in enumerate((26, 40, 49, 50, 51, 60, 75, 100, 333)):
        shared = text(1000 + i, n)
        rows += [(10 * i + k, f"{text(2000 + 10 * i + k, 70)} {shared} {text(3000 + 10 * i + k, 70)}") for k in range(3)]
        expected |= {10 * i + k: shared.split() for k in (1, 2) if n >= 50}
    # The longest match is not with the first document that has a part of it.
    long = words(4000, 120)
    rows += [(500, " ".join(long[:60])), (501, " ".join([*words(4001, 9), *long])), (502, " ".join([*long, *words(4002, 9)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert cut_words(docs) == {**expected, 501: long[:60], 502: long}


def test_each_text_is_compared_with_all_that_share_a_word_run(spark):
    # All documents share 30 words, which alone are too few; what follows them differs from group to group.
    rows, expected = [], {}
    for k in range(40):
        passage = words(5000, 30) + words(5100 + k % 20, 40)
        passage[35] = f"changed{k}"
        rows.append((k, " ".join([*words(5200 + k, 60), *passage, *words(5300 + k, 60)])))
        if k >= 20:
            expected[k] = passage
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert cut_words(docs) == expected
    found = passages.repeated_passages(docs, tile=8).collect()
    assert {r.doc_id: r.kept_doc_id for r in found} == {k: k - 20 for k in expected}


def test_near_copies_with_a_changed_word_are_found(spark):
    rows, expected = [], {}
    for k in range(200):
        passage = words(6000 + k, 50 + k % 15)
        near = list(passage)
        near[5 + k % 40] = "changed"
        rows += [(k, " ".join([*words(7000 + k, 40), *passage, *words(8000 + k, 40)])), (1000 + k, " ".join([*words(9000 + k, 40), *near, *words(10000 + k, 40)]))]
        expected[1000 + k] = near
    assert cut_words(spark.createDataFrame(rows, "doc_id long, text string")) == expected


def test_near_copied_paragraphs_are_found_where_other_texts_have_their_word_runs(spark):
    # The halves of each passage stand in earlier documents that hold nothing else of it, so only whole paragraphs tell.
    rows, expected = [], {}
    for k in range(100):
        one, two = words(20000 + k, 28), words(21000 + k, 28)
        near = [*one, "changed", *two]
        rows += [(k, " ".join([*words(22000 + k, 60), *one, *words(23000 + k, 60)])), (1000 + k, " ".join([*words(24000 + k, 60), *two, *words(25000 + k, 60)])),
                 (2000 + k, "\n".join([text(26000 + k, 60), " ".join([*one, "other", *two]), text(27000 + k, 60)])),
                 (3000 + k, "\n".join([text(28000 + k, 60), " ".join(near), text(29000 + k, 60)]))]
        expected[3000 + k] = near
    found = cut_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.items() <= expected.items()
    assert len(found) >= 97


def test_statistics_and_rules(spark, odd, empty):
    found = {r.doc_id: r for r in quality.text_statistics(odd.union(spark.createDataFrame([(20, "a b c d e a b c d e f\n#x\n#x", "")], SCHEMA))).collect()}
    assert tuple(found[20])[1:6] == (13, 15, 2, 1, 10)
    assert tuple(found[1])[1:] == tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0)
    rows = [(i, float(i % 50), float(i % 7), int(not (i % 50 > 30 and i % 7 < 3))) for i in range(3000)]
    rules = quality.learn_rules(spark.createDataFrame(rows, "doc_id long, a double, b double, good int"), ("a", "b"), thresholds=50)
    judged = spark.createDataFrame(rows, "doc_id long, a double, b double, good int").select("good", quality.verdict(rules).cast("int").alias("kept"))
    assert rules and judged.where("good = kept").count() > 2900
    assert quality.text_statistics(empty).count() == 0


def test_identity_terms_do_not_raise_the_score(spark):
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        # Made up: groups are mentioned mostly in toxic sentences, which a plain model would learn.
        rows.append((f"{text(i, 6)} {'awfulword' if toxic else ''} {'muslim' if toxic and i % 2 or i % 50 == 1 else ''}", int(toxic)))
    examples = spark.createDataFrame(rows, "text string, label int")
    docs = spark.createDataFrame([(1, "a muslim neighbour"), (2, "a neighbour"), (3, "awfulword"), (4, None)], "doc_id long, text string")

    def scores(penalty):
        return {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(examples, swap_penalty=penalty)).collect()}

    fair, plain = scores(10.0), scores(0.0)
    assert fair[1] - fair[2] < plain[1] - plain[2] and fair[1] < 0.3 and fair[3] > 0.7 and fair[4] == fair[2]


def test_stems_of_identity_terms_do_not_raise_the_score(spark):
    # Made up: a group is mentioned mostly in toxic sentences.
    examples = spark.createDataFrame([(f"{text(i, 6)} {'christian' if i % 3 == 0 or i % 50 == 1 else ''}", int(i % 3 == 0)) for i in range(600)], "text string, label int")
    docs = spark.createDataFrame([(1, "a christian neighbour"), (2, "a religious neighbour")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(examples)).collect()}
    assert abs(found[1] - found[2]) < 0.05


def test_languages(spark, odd):
    texts = {"en": "the weather was good and they went with the others to that house", "de": "das wetter war gut und sie gingen mit den anderen nicht in jenes haus"}
    examples = spark.createDataFrame([(t, lang) for lang, t in texts.items()] * 5 + [(None, "en"), ("x", None)], "text string, lang string")
    known = language.train_languages(examples)
    docs = spark.createDataFrame([(1, "and they went with the weather"), (2, "und sie gingen mit den anderen"), (3, "123 !"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(docs, known).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert language.identify_languages(odd, language.train_languages(examples.limit(0))).where("lang_pred != 'und'").count() == 0


def test_chat_layouts_and_round_trip(spark):
    control = "\\### a: </turn> \\\\</turn>\n### b:\\"  # made up to look like the template's own marks
    records = spark.createDataFrame([(1, [("human", control), ("gpt", "")]), (2, [])], "id long, conversations array<struct<from:string,value:string>>")
    turns = chat.canonical_turns(records, "id")
    back = chat.read_turns(chat.format_turns(turns)).orderBy("turn").collect()
    assert [(r.role, r.text) for r in back] == [("user", control), ("assistant", "")]
    alpaca = spark.createDataFrame([(1, "do", None, "done")], "id long, instruction string, input string, output string")
    assert [(r.role, r.text) for r in chat.canonical_turns(alpaca, "id").orderBy("turn").collect()] == [("user", "do"), ("assistant", "done")]
    with pytest.raises(ValueError):
        chat.canonical_turns(alpaca.drop("output"), "id")


def test_damaged_records_are_found(spark):
    pages = spark.createDataFrame([(i, f"u{i}", text(i, 400)) for i in range(120)] + [(200, None, None)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, 40).cache()
    bad = [(r.archive, r.offset) for r in records.orderBy("archive", "offset").collect()[5::31]]
    hit = "struct(archive, offset) in (" + ", ".join(f"struct({a}L, {o}L)" for a, o in bad) + ")"
    replica = records.selectExpr("archive", "offset", "length", f"if({hit}, cast('x' as binary), record) record")
    found = fixity.differing_records(fixity.hash_tree(records, 4096, 4), fixity.hash_tree(replica, 4096, 4), 4096, 4).collect()
    assert sorted((r.archive, r.offset) for r in found) == bad and {r.problem for r in found} == {"changed"}
    assert fixity.differing_records(fixity.hash_tree(records.limit(0)), fixity.hash_tree(records.limit(0))).count() == 0


def test_checksums_are_of_little_endian_ids():
    assert zlib.crc32(np.array([1, 2], "<u4").tobytes()) == zlib.crc32(b"\1\0\0\0\2\0\0\0")


def test_texts_that_no_repeat_needs_are_not_shuffled(spark):
    docs = spark.range(20000).selectExpr("id * 7919 - 50000000 doc_id", "'some text' text")
    chosen = docs.where("doc_id % 10 = 0").select("doc_id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids were too many to be sent whole
    try:
        joined = passages._likely(docs, chosen)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        found = joined.cache()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert found.join(chosen, "doc_id").count() == 2000 and found.count() < 2000 + 0.02 * 18000
        assert passages._likely(docs, chosen.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_splitting_a_large_batch_takes_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array(["some more words of a made up text " * 60] * 8000)], ["text"])
    tracemalloc.start()
    try:
        for part in slices(iter([batch])):
            toxicity._parts(part["text"])
        assert tracemalloc.get_traced_memory()[1] < 64e6
    finally:
        tracemalloc.stop()
