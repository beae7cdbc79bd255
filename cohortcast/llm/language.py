"""Language identification with one Bloom filter for all languages."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.words import byte_set, mix, slices, text_buffer

_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Letters in lower case, anything else a space; also the capital letters of two-byte Latin text.
_FOLD = np.where(_LETTER, np.arange(256), 0x20).astype(np.uint8)
_FOLD[0x41:0x5B] += 32
GRAM = 4


class LanguageFilter(NamedTuple):
    """Slots that hold a bit for each language, 64 to a column, and each language's rate of false hits."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray
    hashes: int


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes with two letters or more, as numbers, and the rows they are from."""
    data, offsets = text_buffer(texts)
    data = _FOLD[data]
    if len(data) < GRAM:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    n = len(data) - GRAM + 1
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    data[1:][capital] += 32
    letters = np.concatenate([[0], np.cumsum(data != 0x20)])
    good = letters[GRAM:] - letters[:-GRAM] >= 2
    for back in range(1, GRAM):
        cuts = offsets[1:-1] - back
        good[cuts[(cuts >= 0) & (cuts < n)]] = False
    at = np.flatnonzero(good)
    grams = np.zeros(len(at), np.uint32)
    for i in range(GRAM):
        grams |= data[at + i].astype(np.uint32) << np.uint32(8 * i)
    return grams, np.searchsorted(offsets, at, side="right") - 1


def _places(grams: np.ndarray, size: int, hashes: int) -> list[np.ndarray]:
    h = mix(grams.astype(np.uint64) + np.uint64(1))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return [((h + np.uint64(i) * step) % np.uint64(size)).astype(np.int64) for i in range(hashes)]


def train_languages(examples: DataFrame, rarest: float = 1e-5, share: float = 0.3, size: int = 1 << 20, hashes: int = 3) -> LanguageFilter:
    """Build the filter from all ``examples`` with the columns ``text`` and ``lang``.

    An n-gram belongs to a language if it makes up at least ``rarest`` of the language's n-grams, and at
    least ``share`` of what it makes up in the language where it is most frequent. So a language has at
    most ``1 / rarest`` n-grams, however large the corpus, and stray foreign passages don't count.
    Rows without a language are ignored; null and empty texts add nothing.
    """
    names = [row.lang for row in examples.where("lang is not null").select("lang").distinct().orderBy("lang").collect()]
    numbers = {name: i for i, name in enumerate(names)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, rows = _grams(batch["text"])
            language = np.array([numbers[x] for x in batch["lang"].to_pylist()], np.int64)[rows]
            for number in np.unique(language):
                found, count = np.unique(grams[language == number], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), number)), pa.array(found.astype(np.int64)), pa.array(count.astype(np.int64))], ["lang", "gram", "n"])

    counts = (examples.where("lang is not null").select("text", "lang").mapInArrow(counted, "lang long, gram long, n long")
              .groupBy("gram").pivot("lang", list(range(len(names)))).sum("n").na.fill(0)) if names else None
    slots = np.zeros((size, max(1, -(-len(names) // 64))), np.uint64)
    if names:
        counts = counts.toDF("gram", *(f"n{i}" for i in range(len(names)))).persist()
        totals = counts.agg(*(F.sum(f"n{i}") for i in range(len(names)))).first()
        parts = [F.col(f"n{i}") / F.lit(float(total or 1)) for i, total in enumerate(totals)]
        most = F.greatest(*parts, F.lit(0.0))
        bits = [F.when((p >= rarest) & (p >= share * most), F.lit(i)) for i, p in enumerate(parts)]
        kept = counts.select("gram", F.array_compact(F.array(*bits)).alias("langs")).where("size(langs) > 0").select("gram", F.explode("langs").alias("lang")).toArrow()
        counts.unpersist()
        lang = kept["lang"].to_numpy()
        for place in _places(kept["gram"].to_numpy(), size, hashes):
            np.bitwise_or.at(slots, (place, lang // 64), np.uint64(1) << (lang % 64).astype(np.uint64))
    filled = np.array([(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(names))])
    return LanguageFilter(names, slots, filled ** hashes, hashes)


def identify_languages(documents: DataFrame, known: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    Each n-gram of the whole text is looked up once for all languages. A language's score is the share
    of n-grams it contains, less what false hits would give; the highest wins, the first by name among
    equals. A text that is null or has no letter is ``und`` with score 0. ``documents`` needs ``doc_id`` and
    ``text``; other columns are ignored, and repeated rows are returned as often as they come.
    """
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, slots, false_hits, hashes = shared.value
        for batch in slices(batches, size=4 << 20):
            grams, rows = _grams(batch["text"])
            distinct, at = np.unique(grams, return_inverse=True)
            masks = np.full((len(distinct), slots.shape[1]), ~np.uint64(0))
            for place in _places(distinct, len(slots), hashes):
                masks &= slots[place]
            total = np.maximum(1, np.bincount(rows, minlength=batch.num_rows))
            shares = np.zeros((batch.num_rows, max(1, len(languages))))
            for i, wrong in enumerate(false_hits):
                has = (masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.float64)
                shares[:, i] = (np.bincount(rows, has[at], minlength=batch.num_rows) / total - wrong) / max(1e-9, 1 - wrong)
            best, score = shares.argmax(axis=1), np.clip(shares.max(axis=1), 0, 1)
            letters = [bool(languages) and any(map(str.isalpha, text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([languages[i] if ok else "und" for i, ok in zip(best, letters)], pa.string()),
                 pa.array(np.where(letters, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(identified, "doc_id long, lang_pred string, score double")
