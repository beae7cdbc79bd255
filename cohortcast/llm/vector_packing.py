"""Packing of tokenized documents into as few training windows as possible, under several capacities at once."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cohortcast.llm.encoding import read_tokenizer, text_encoder
from cohortcast.llm.words import slices

PIECES = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A run of one document's tokens."""

    doc_id: int | None
    piece: int
    start: int
    ids: np.ndarray


class Bins:
    """Open windows with what is left of each capacity: tokens, documents and attention cost.

    A piece goes to a window in which it fits by every capacity. Among these, ``residual_norm`` takes the
    one with the shortest weighted vector of what is left afterwards, and ``dot_product`` the one whose
    remaining capacities point most in the direction of the piece's own demands. Both
    measure each capacity as a share of the whole. Ties go to the window opened first.
    """

    def __init__(self, capacities: tuple[int, int, int], weights: tuple[float, float, float], rule: str):
        if rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown rule {rule!r}")
        self.rule, self.capacities = rule, np.array(capacities, np.int64)
        self.scale = np.array(weights, np.float64) / self.capacities.astype(np.float64) ** 2
        self.left = np.zeros((3, 0), np.int64)
        self.contents: list[list[Piece]] = []

    def place(self, pieces: list[Piece]) -> None:
        """Put pieces into windows, longest first, opening new windows where none has room."""
        used = len(self.contents)
        left = np.concatenate([self.left, np.zeros((3, len(pieces)), np.int64)], axis=1)
        for piece in sorted(pieces, key=lambda p: -len(p.ids)):
            demand = np.array([len(piece.ids), 1, len(piece.ids) ** 2], np.int64)
            fits = np.flatnonzero(left[0, :used] >= demand[0])
            before = left[:, fits]
            after = before - demand[:, None]
            room = (after[1] >= 0) & (after[2] >= 0)
            if not room.any():
                left[:, used] = self.capacities - demand
                self.contents.append([piece])
                used += 1
                continue
            score = -(self.scale @ np.square(after, dtype=np.float64)) if self.rule == "residual_norm" else (self.scale * demand) @ before
            best = fits[np.argmax(np.where(room, score, -np.inf))]
            left[:, best] -= demand
            self.contents[best].append(piece)
        self.left = left[:, :used]

    def close(self, most_tokens: int) -> list[list[Piece]]:
        """Take out full windows, and then the fullest until the others hold at most ``most_tokens``."""
        order = np.argsort(self.left[0], kind="stable")
        held = np.cumsum((self.capacities[0] - self.left[0, order])[::-1])[::-1]
        closed = (self.left[:, order].min(axis=0) == 0) | (held > most_tokens)
        taken, kept = order[closed], np.sort(order[~closed])
        windows = [self.contents[i] for i in taken]
        self.left, self.contents = self.left[:, kept], [self.contents[i] for i in kept]
        return windows


def _batch(windows: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    pieces = [p for window in windows for p in window]
    lengths = np.array([len(p.ids) for p in pieces], np.int64)
    counts = np.array([len(window) for window in windows], np.int64)
    before = np.cumsum(lengths) - lengths
    offsets = before - np.repeat(before[np.cumsum(counts) - counts], counts) if pieces else before
    return pa.RecordBatch.from_arrays(
        [pa.array([p.doc_id for p in pieces], pa.int64()), pa.array([p.piece for p in pieces], pa.int32()),
         pa.array([p.start for p in pieces], pa.int64()), pa.array(lengths), pa.array(np.repeat(first_id + np.arange(len(windows)), counts)),
         pa.array(offsets), pa.array([p.ids.tobytes() for p in pieces], pa.binary())],
        ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])


def pack_vectors(documents: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0, most_documents: int | None = None,
                 most_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
                 rule: str = "residual_norm", block_tokens: int = 4 << 20) -> DataFrame:
    """Pack whole documents into as few windows as possible.

    A window holds at most ``size`` tokens and ``most_documents`` pieces, and its attention cost, the sum
    of its pieces' squared lengths, is at most ``most_attention``; None leaves a capacity as wide as
    ``size`` tokens can need. ``weights`` (tokens, documents, attention) and ``rule`` choose among the windows
    in which a piece fits, as ``Bins`` explains.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Each document's tokens are followed by
    ``end_id``; a null or empty text has that token only. Documents too long for a window are cut into
    pieces as long as the capacities allow; no others are cut. Repeated rows are packed each time; an
    empty table gives no rows.

    Each input partition is packed by itself, longest pieces first, in blocks of ``block_tokens`` tokens. Windows
    with room stay open for later blocks, as long as they hold no more than another block; so the
    memory of a task is bounded, and a partition leaves about one window that another could have filled.

    Returns one row per piece: its document, number and first token there, length, window
    (``sequence_id``), place in it (``offset``) and ``ids`` as little-endian unsigned 32-bit integers.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    capacities = (size, size if most_documents is None else most_documents, size * size if most_attention is None else most_attention)
    longest = min(size, isqrt(capacities[2]))
    if min(longest, capacities[1]) < 1:
        raise ValueError("every capacity must have room for one token")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = text_encoder(tokenizer), Bins(capacities, weights, rule)
        number, waiting, held = TaskContext.get().partitionId() << 40, [], 0

        def placed(most_tokens: int) -> pa.RecordBatch:
            nonlocal number, held
            bins.place(waiting)
            waiting.clear()
            windows, held = bins.close(most_tokens), 0
            number += len(windows)
            return _batch(windows, number - len(windows))

        for batch in slices(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids = np.append(ids, np.uint32(end_id))
                waiting += [Piece(doc_id, i, at, ids[at:at + longest]) for i, at in enumerate(range(0, len(ids), longest))]
                held += len(ids)
                if held >= block_tokens:
                    yield placed(block_tokens)
        yield placed(-1)

    return documents.select("doc_id", "text").mapInArrow(packed, PIECES)
