"""Collocations against a brute-force count, and the automaton against a plain dictionary."""

import os
import re
from collections import Counter, defaultdict

import numpy as np

from cohortcast.llm.jobs import phrase_collocations
from cohortcast.llm.phrases import CountAutomaton, collocations, summed

SCHEMA = "doc_id long, text string, lang string, score string, range string"


def brute_force(rows, least=10, best=2000):
    """``rows`` are (text, lang)."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        found, cover = [], Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    cover[part] = max(cover[part], a)
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and 100 * cover[phrase] < 50 * a:
                cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(result)


def test_automaton_counts_like_a_dictionary():
    rng = np.random.default_rng(5)
    phrases = rng.integers(1, 9, (4000, 3)).astype(np.uint64)
    phrases[rng.random(4000) < 0.4, 2] = 0
    phrases[rng.random(4000) < 0.2, 1:] = 0
    expected = Counter(map(tuple, phrases.tolist()))
    automaton = CountAutomaton.from_bytes(CountAutomaton.build(*summed(phrases, np.ones(4000, np.int64))).to_bytes())
    found, counts = automaton.phrases()
    assert dict(zip(map(tuple, found.tolist()), counts.tolist())) == expected
    assert automaton.compose(phrases).tolist() == [expected[tuple(p)] for p in phrases.tolist()]
    assert automaton.compose(np.array([[9, 0, 0], [1, 9, 0], [1, 1, 9]], np.uint64)).tolist() == [0, 0, 0]


def test_equal_continuations_share_a_state():
    phrases = np.array([[a, b, c] for a in range(1, 50) for b in (1, 2) for c in (3, 4)], np.uint64)
    assert len(CountAutomaton.build(phrases, np.ones(len(phrases), np.int64)).words) == 49 + 2 + 2


def test_small_ranges_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(["Red", "fox", "a,", "the", "b\tx", "été.", "Zİ", "q\nr"], 40)), (None, "en", "x\ny")[i % 3], "s", "r")
            for i in range(60)]
    rows += [(100, None, "en", None, None), (101, "", None, None, None), (102, " \t\n.", "zz", None, None), rows[0], rows[0]]
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), range_bytes=500)
    assert sorted(map(tuple, found.collect())) == brute_force([(r[1], r[2]) for r in rows])


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "once only", "en", "", "")], SCHEMA)).count() == 0


def test_whole_table_equals_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, phrase_collocations(spark, folder).collect())) == brute_force(rows)
