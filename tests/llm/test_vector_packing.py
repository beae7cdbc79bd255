"""Vector packing and token encoding against the tokenizer itself."""

import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortcast.llm.encoding import TextEncoder, read_tokenizer
from cohortcast.llm.vector_packing import pack_vectors

WORDS = ["a", "Don't", "é,", "x\ty", "  ", "\n", "é", " b", "  c", "<|endoftext|>", "\0", "...", "日本", "ﬁ\x1c", "12345", ""]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache
def loaded(path):
    t = Tokenizer.from_file(path)
    t.encode_special_tokens = True
    return t


def own_ids(path, text, end=None):
    return loaded(path).encode(text or "", add_special_tokens=False).ids + ([] if end is None else [end])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    rng = np.random.default_rng(7)
    texts = [" ".join(rng.choice(WORDS, rng.integers(0, 30))) for _ in range(300)] + [None, "", " ", "a ", " a"]
    for most_bytes in (64 << 20, 0):
        encoder = TextEncoder(read_tokenizer(tokenizer(name)), most_bytes)
        for _ in range(2):
            assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [own_ids(tokenizer(name), x) for x in texts]


@pytest.fixture(scope="module")
def documents(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(["one", "two", "three,"], int(rng.integers(0, 90)))), "s") for i in range(400)]
    rows += [(1000, None, "s"), (1001, "", None), (1002, "long " * 700, "s"), (1002, "long " * 700, "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, piece string").coalesce(1)


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
@pytest.mark.parametrize("caps", [{}, {"most_documents": 3}, {"most_attention": 5000}])
def test_every_capacity_holds_and_windows_are_few(documents, rule, caps):
    path = tokenizer("word_bpe_49k.json")
    found = pack_vectors(documents, path, size=128, rule=rule, block_tokens=2000, **caps).collect()
    windows, texts = defaultdict(list), defaultdict(list)
    for p in found:
        windows[p.sequence_id].append(p)
        texts[p.doc_id].append(p)
    for pieces in windows.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(p.length for p in pieces) <= 128
        assert len(pieces) <= caps.get("most_documents", 128)
        assert sum(p.length ** 2 for p in pieces) <= caps.get("most_attention", 128 ** 2)
    longest = 70 if "most_attention" in caps else 128
    total = 0
    for doc_id, text, _ in documents.distinct().collect():
        copies = 2 if doc_id == 1002 else 1
        ids = own_ids(path, text, 0)
        total += copies * len(ids)
        expected = [(i, at, ids[at:at + longest]) for i, at in enumerate(range(0, len(ids), longest))] * copies
        assert sorted((p.piece, p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in texts[doc_id]) == sorted(expected)
    if not caps:
        assert len(windows) <= {"residual_norm": 1.05, "dot_product": 1.25}[rule] * total / 128


def test_no_rows(spark, documents):
    assert pack_vectors(documents.limit(0), tokenizer("word_bpe_49k.json")).count() == 0
