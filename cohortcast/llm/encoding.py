"""Token ids of texts, with a bounded memory of the pieces met before."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cohortcast.llm.words import span_hashes, text_buffer

_SLICE_BYTES = 2 << 20
_MARK = " \0"
_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[*range(0x09, 0x0E), 0x20]] = True
# Unicode white space outside ASCII, by its UTF-8 bytes.
_OTHER_SPACE = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of each row begin: at its start and at each ASCII space that begins a run of white space."""
    space = _ASCII_SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    at = np.flatnonzero(begins)
    after = at[(at > 1) & (data[at - 1] >= 0x80)]
    for code in _OTHER_SPACE:
        same = np.ones(len(after), bool)
        for back, byte in enumerate(reversed(code), 1):
            same &= data[np.maximum(after - back, 0)] == byte
        begins[after[same]] = False
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


class TextEncoder:
    """Encodes whole texts exactly as the tokenizer does, but each distinct piece only once.

    A text is cut before each run of white space that begins with an ASCII one. Tokenizers that split
    texts into words before merging never join tokens across such a cut, so the pieces' ids in order
    are the text's ids. Strings of special tokens inside a text are ordinary text. Pieces are known by
    a 64-bit hash of their bytes. When the memory of pieces takes more than ``most_bytes``, all are
    forgotten and encoded anew as they come.
    """

    def __init__(self, tokenizer_json: str, most_bytes: int = 64 << 20):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._mark = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._most = most_bytes
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts, self._lengths = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Add the ids of new pieces, whose hashes are ascending.

        Pieces that stay apart from a neighbour are encoded as one text, each with a mark behind it.
        """
        apart = np.array([x[0] == " " and not x[-1].isspace() and "\0" not in x for x in pieces])
        joined = "".join([x + _MARK for x, y in zip(pieces, apart) if y])
        ids = [np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)]
        ends = np.flatnonzero(ids[0] == self._mark[-1]) + 1 if joined else np.zeros(0, np.int64)
        starts, lengths = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        starts[apart] = np.concatenate([[0], ends])[:len(ends)]
        lengths[apart] = ends - len(self._mark) - starts[apart]
        size = len(ids[0])
        for i in np.flatnonzero(~apart):
            ids.append(np.array(self._tokenizer.encode(pieces[i], add_special_tokens=False).ids, np.uint32))
            starts[i], lengths[i] = size, len(ids[-1])
            size += len(ids[-1])
        at, starts = np.searchsorted(self._hashes, hashes), starts + len(self._ids)
        self._hashes, self._starts = np.insert(self._hashes, at, hashes), np.insert(self._starts, at, starts.astype(np.uint32))
        self._lengths, self._ids = np.insert(self._lengths, at, lengths.astype(np.uint32)), np.concatenate([self._ids, *ids])

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin."""
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts = _piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        distinct, first, piece = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if 16 * len(self._hashes) + 4 * len(self._ids) > self._most:
            self._forget()
        at = np.searchsorted(self._hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self._hashes, distinct)
        at = at[piece]
        lengths = self._lengths[at].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(self._starts[at] - before[:-1], lengths) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids as unsigned 32-bit integers; a null text has none."""
        ends, row = text_buffer(texts)[1][1:], 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + _SLICE_BYTES, side="right")))
            ids, rows = self._slice(texts.slice(row, stop - row))
            for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
                yield ids[a:b]
            row = stop


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """This process's encoder, which keeps its bounded memory from task to task."""
    return TextEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to send to the tasks, so that only the driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
