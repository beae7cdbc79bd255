"""Packing of tokenized documents into training windows by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cohortcast.llm.encoding import read_tokenizer, text_encoder
from cohortcast.llm.words import slices

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A run of one document's tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:4 * tokens]), self._replace(start=self.start + tokens, ids=self.ids[4 * tokens:])

    @property
    def length(self) -> int:
        return len(self.ids) // 4


class Windows:
    """Open windows, kept by fill level.

    ``levels[h]`` counts the windows that hold ``h`` tokens. A piece of ``s`` tokens goes to the
    level ``h`` (0: a new window) for which the sum of the squared counts grows least, and among
    equals to the fullest. This keeps all levels about equally rare, so later pieces find a gap.
    """

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window, and return that window once it is full."""
        s = piece.length
        growth = 2 * self.levels[s:] + 1
        growth[-1] = 0
        here = self.levels[1:self.size - s + 1]
        growth[1:] = np.where(here, growth[1:] - 2 * here + 1, np.iinfo(np.int64).max)
        h = self.size - s - int(np.argmin(growth[::-1]))
        window = self.open[h].pop() if h else []
        self.levels[h] -= h > 0
        window.append(piece)
        if h + s == self.size:
            return window
        self.open[h + s].append(window)
        self.levels[h + s] += 1
        return None

    def drain(self) -> Iterator[list[Piece]]:
        """Refill what is left, cutting pieces: full windows, then windows of falling powers of two."""
        rest = [piece for level in reversed(self.open) for window in level for piece in window]
        left = sum(piece.length for piece in rest)
        rest.reverse()
        while left:
            room = min(self.size, 1 << (left.bit_length() - 1)) if left < self.size else self.size
            left -= room
            window = []
            while room:
                piece = rest.pop()
                if piece.length > room:
                    piece, more = piece.cut(room)
                    rest.append(more)
                window.append(piece)
                room -= piece.length
            yield window


def pack(documents: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack whole documents into windows of at most ``size`` tokens without padding.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Each document's tokens
    are followed by ``end_id``; a null or empty text has that token only. Documents longer than a
    window fill whole windows first, and the rest is placed by the sum-of-squares rule. Each input
    partition is packed in one pass by itself. Its last windows are refilled from one another, so
    every window is full or a power of two long. Repeated rows are packed each time; an empty
    table gives no rows.

    Returns one row per piece: its document, first token there and length, the document's tokens,
    its window (``sequence_id``), place in it (``offset``) and ``ids`` as little-endian unsigned
    32-bit integers.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows, end = text_encoder(tokenizer), Windows(size), np.uint32(end_id).tobytes()
        number = TaskContext.get().partitionId() << 40
        columns: list[list] = [[] for _ in range(7)]

        def emit(window: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for piece in window:
                row = (piece.doc_id, piece.start, piece.length, piece.doc_tokens, number, offset, piece.ids)
                for column, value in zip(columns, row):
                    column.append(value)
                offset += piece.length
            number += 1

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
                                               ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            for column in columns:
                column.clear()
            return batch

        for batch in slices(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids = ids.tobytes() + end
                piece = Piece(doc_id, 0, len(ids) // 4, ids)
                while piece.length >= size:
                    full, piece = piece.cut(size)
                    emit([full])
                if piece.length and (window := windows.place(piece)):
                    emit(window)
            yield flush()
        for window in windows.drain():
            emit(window)
        yield flush()

    return documents.select("doc_id", "text").mapInArrow(packed, PIECES)
