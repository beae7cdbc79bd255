"""Search of benchmark passages in training documents with an FM-index per shard."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.words import ALPHANUMERIC, Words, slices, split_words

FINDINGS = "doc_id long, n_words long, spans array<struct<start:long,length:long>>, items array<string>"


class _Bits:
    """A bit array that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[:len(packed)] = packed
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones(self, i: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & below)


class FmIndex:
    """Finds phrases in a sequence of symbols without scanning it.

    Symbol 0 separates passages, stands at the end, and is part of no phrase. The sequence is kept
    as a wavelet matrix of its Burrows-Wheeler transform; every ``step``-th suffix position and
    each passage's first are stored, and all others are reached from those.
    """

    def __init__(self, symbols: np.ndarray, step: int = 32):
        order = self._suffixes(symbols)
        last = symbols[order - 1]
        self.size = len(symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=1)).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones), int(len(last) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        sampled = (order % step == 0) | (symbols[order - 1] == 0)
        self.sampled, self.positions = _Bits(sampled), order[sampled]

    @staticmethod
    def _suffixes(symbols: np.ndarray) -> np.ndarray:
        """Start positions of all suffixes in order, by doubling the length that they are sorted by.

        Separators differ from one another, so no comparison goes beyond a passage.
        """
        n, separators = len(symbols), symbols == 0
        rank = np.where(separators, np.cumsum(separators) - 1, symbols + separators.sum()).astype(np.int64)
        length = 1
        while True:
            follow = np.zeros(n, np.int64)
            follow[:n - length] = rank[length:] + 1
            key = rank * (max(n, int(rank.max(initial=0))) + 2) + follow
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank[order] = new
            if not n or new[-1] == n - 1:
                return order
            length *= 2

    def _before(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before position ``i``."""
        start = np.zeros_like(i)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            a, b = ones.ones(start), ones.ones(i)
            start, i = np.where(up, zeros + a, start - a), np.where(up, zeros + b, i - b)
        return i - start

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that start one symbol earlier."""
        symbol, i = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            up, b = ones.get(i), ones.ones(i)
            symbol = symbol | up.astype(np.int64) << bit
            i = np.where(up, zeros + b, i - b)
        return self.smaller[symbol] + self._before(symbol, row)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the phrases, which are the rows' last ``lengths`` symbols: phrase and position."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for back in range(1, phrases.shape[1] + 1):
            symbol = phrases[which, -back]
            on = lengths[which] >= back
            low = np.where(on, self.smaller[symbol] + self._before(symbol, low), low)
            high = np.where(on, self.smaller[symbol] + self._before(symbol, high), high)
            some = high > low
            which, low, high = which[some], low[some], high[some]
        count = high - low
        phrase = np.repeat(which, count)
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        position, steps, left = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(left):
            hit = self.sampled.get(row)
            position[left[hit]] = self.positions[self.sampled.ones(row[hit])] + steps
            left, row, steps = left[~hit], self._previous(row[~hit]), steps + 1
        return phrase, position


class Phrases(NamedTuple):
    """Windows of benchmark items as symbols, the words' hashes in symbol order, and each window's items."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    window_of: np.ndarray
    item_of: np.ndarray
    items: np.ndarray


def _phrases(items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
    vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
    rows, owners = [], []
    for item, (a, b) in enumerate(zip(words.rows[:-1], words.rows[1:])):
        for start in range(a, max(b - window, a) + 1) if b > a else ():
            part = symbols[start:min(start + window, b)] + 1
            rows.append(np.pad(part, (window - len(part), 0)))
            owners.append(item)
    windows, window_of = np.unique(np.array(rows, np.int64).reshape(-1, window), axis=0, return_inverse=True)
    return Phrases(vocabulary, windows, (windows > 0).sum(axis=1), window_of.ravel(), np.array(owners, np.int64),
                   np.array([item for item, _ in items], object))


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[str | None, str | None]]]:
    block, length = [], 0
    for row in benchmark.selectExpr("cast(item_id as string) item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        length += len(row.text or "")
        if length >= size:
            yield block
            block, length = [], 0
    if block:
        yield block


def _occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words and lengths of all windows found in a shard, and the window's number.

    Only runs of benchmark words that are long enough for some window go into the index; no
    window can lie elsewhere.
    """
    nothing = (np.zeros(0, np.int64),) * 3
    if not len(phrases.windows) or not len(words.hashes):
        return nothing
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == words.hashes
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    rows = words.rows[words.rows < len(known)]
    begins[rows] = known[rows]
    origin = np.flatnonzero(known)
    run = np.cumsum(begins)[origin] - 1
    long_enough = (np.bincount(run) >= phrases.lengths.min())[run] if len(run) else np.zeros(0, bool)
    origin, run = origin[long_enough], run[long_enough]
    if not len(origin):
        return nothing
    place = np.arange(len(origin)) + np.cumsum(np.diff(run, prepend=run[0]) != 0)
    symbols, back = np.zeros(place[-1] + 2, np.int64), np.zeros(place[-1] + 2, np.int64)
    symbols[place], back[place] = at[origin] + 1, origin
    # Words of the vocabulary that this shard lacks have no occurrences; their symbols must still be in range.
    index = FmIndex(np.append(symbols, [len(phrases.vocabulary), 0]))
    window, position = index.find(phrases.windows, phrases.lengths)
    real = position < len(symbols)
    window, position = window[real], position[real]
    return back[position], phrases.lengths[window], window


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, block: int = 32 << 20) -> DataFrame:
    """Where benchmark passages stand in each document.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns
    are ignored. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z folded.
    A passage is ``window`` consecutive words of an item, or a whole shorter item.

    Returns for every document ``n_words``, ``spans`` (first word and number of words of each stretch
    that passages cover, overlapping ones merged) and ``items``, the distinct item ids found, sorted as
    text; an item without an id counts for the spans only. A null or empty text has no words; a
    document without passages has empty arrays. Repeated rows are returned as often as they come.

    The benchmark is sent to the tasks in blocks of about ``block`` characters, each searched in turn.
    """
    context = benchmark.sparkSession.sparkContext
    blocks = [context.broadcast(_phrases(items, window)) for items in _blocks(benchmark, block)]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], ALPHANUMERIC, lower=True)
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            items: dict[int, set[str]] = {}
            for phrases in (x.value for x in blocks):
                first, length, found = _occurrences(words, phrases)
                np.add.at(cover, first, 1)
                np.add.at(cover, first + length, -1)
                rows = np.searchsorted(words.rows, first, side="right") - 1
                for row, number in np.unique(np.stack([rows, found], axis=1), axis=0).tolist():
                    owners = phrases.items[phrases.item_of[phrases.window_of == number]]
                    items.setdefault(row, set()).update(x for x in owners if x is not None)
            hit = np.cumsum(cover)[:-1] > 0
            spans: dict[int, list[dict]] = {}
            starts = hit.copy()
            starts[1:] &= ~hit[:-1]
            limits = words.rows[words.rows < len(hit)]
            starts[limits] = hit[limits]
            begin = np.flatnonzero(starts)
            length = np.bincount(np.cumsum(starts)[hit] - 1, minlength=len(begin))
            for row, a, n in zip(np.searchsorted(words.rows, begin, side="right") - 1, begin, length):
                spans.setdefault(int(row), []).append({"start": int(a - words.rows[row]), "length": int(n)})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.rows)),
                 pa.array([spans.get(i, []) for i in range(batch.num_rows)], pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))),
                 pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string()))],
                ["doc_id", "n_words", "spans", "items"])

    return documents.select("doc_id", "text").mapInArrow(searched, FINDINGS)


def with_contamination(findings: DataFrame, share: int = 20) -> DataFrame:
    """Add ``n_hit``, the words inside passages, and ``contaminated``: at least one in ``share`` words is hit."""
    return (findings.withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"]))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))))
