"""Token ids in raw shard files, with a minimal perfect hash from document to place.

Each shard is a pair of files: ``<shard>.ids`` holds the ids of its documents one after another,
and ``<shard>.index`` finds a document there in constant time. Files are written under another
name and renamed when complete, so a task that runs again replaces its own files with equal ones.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.llm.encoding import read_tokenizer, text_encoder
from cohortcast.llm.words import mix, slices


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys, with a stored fingerprint for each.

    Level by level, keys that fall on a bit alone take it; the others go on to the next level. A
    key's slot is the number of bits set before its own. Keys that were never added are told by
    their fingerprint, wrongly for one in four billion.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray):
        self.sizes, self.bits, self.prints = sizes, bits, prints
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + seed) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, words, left = [], [np.zeros(0, np.uint64)], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            places = cls._places(left, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[places]]
        made = cls(np.array(sizes, np.int64), np.concatenate(words), np.zeros(len(keys), np.uint32))
        made.prints[made._slots(keys)] = cls._print(keys)
        return made

    @staticmethod
    def _print(keys: np.ndarray) -> np.ndarray:
        return (mix(~keys) >> np.uint64(32)).astype(np.uint32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            places = base + self._places(keys[left], level, size)
            word, bit = self.bits[places >> 6], (places & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[left[hit]] = (self.ranks[places >> 6] + below)[hit]
            left, base = left[~hit], base + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, from 0 to the number of keys less one; -1 for unknown keys."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == self._print(keys[known])
        return np.where(known, slots, -1)


class ShardReader:
    """Keyed access to the documents of one shard."""

    def __init__(self, folder: str, shard: int):
        files, path = FileSystem.from_uri(f"{folder}/{shard:06d}")
        with files.open_input_file(f"{path}.index") as file:
            index = np.load(io.BytesIO(file.read()))
        self.hash = PerfectHash(index["sizes"], index["bits"], index["prints"])
        self.keys, self.rows, self.starts, self.dtype = index["keys"], index["rows"], index["starts"], str(index["dtype"])
        self.payload = files.open_input_file(f"{path}.ids")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each document id in this shard, the first of repeated ones; -1 if it isn't there."""
        slots = self.hash.find(keys.astype(np.int64).view(np.uint64))
        return np.where(slots >= 0, self.rows[slots], -1) if len(self.rows) else slots

    def read(self, row: int) -> np.ndarray:
        """The ids of the document in this row, read from the payload file alone."""
        width = np.dtype(self.dtype).itemsize
        a, b = int(self.starts[row]), int(self.starts[row + 1])
        return np.frombuffer(self.payload.read_at((b - a) * width, a * width), self.dtype)


def _write(folder: str, name: str, attempt: int, chunks: Iterator[bytes]) -> None:
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    part = f"{path}/.{name}.{attempt}"
    with files.open_output_stream(part) as out:
        for chunk in chunks:
            out.write(chunk)
    files.move(part, f"{path}/{name}")


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> None:
    """Encode all documents and write them in ascending ``doc_id`` order to ``folder``.

    ``documents`` needs ``doc_id`` (not null) and ``text``; other columns are ignored. Each document's ids
    are followed by ``end_id``; a null or empty text has that one only. Ids take two bytes where
    the vocabulary allows it, else four. Repeated ids are all written, next to each other. ``folder``
    must be new and reachable from all executors. ``folder/shards`` lists the shards; for an empty
    table it lists none.
    """
    from tokenizers import Tokenizer

    tokenizer = read_tokenizer(tokenizer_path)
    dtype = "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer), TaskContext.get()
        shard, attempt = task.partitionId(), task.taskAttemptId()
        keys, lengths = [], []

        def payload() -> Iterator[bytes]:
            for batch in slices(batches):
                keys.append(batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64))
                for ids in encoder.encode(batch["text"]):
                    lengths.append(len(ids) + 1)
                    yield np.append(ids, np.uint32(end_id)).astype(dtype).tobytes()

        _write(folder, f"{shard:06d}.ids", attempt, payload())
        ids = np.concatenate([*keys, np.zeros(0, np.int64)])
        distinct, first = np.unique(ids, return_index=True)
        found = PerfectHash.build(distinct.view(np.uint64))
        rows = np.zeros(len(distinct), np.int64)
        rows[found.find(distinct.view(np.uint64))] = first
        index = io.BytesIO()
        np.savez(index, sizes=found.sizes, bits=found.bits, prints=found.prints, rows=rows, keys=ids,
                 starts=np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), dtype=dtype)
        _write(folder, f"{shard:06d}.index", attempt, iter([index.getvalue()]))
        if len(ids):
            yield pa.RecordBatch.from_pydict({"shard": [shard], "tokens": [sum(lengths)], "first_id": [ids[0]], "last_id": [ids[-1]]})

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(written, "shard long, tokens long, first_id long, last_id long").write.parquet(f"{folder}/shards"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``write_token_files``, each found through its shard's index.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, base in zip(batch["shard"].to_pylist(), batch["before"].to_pylist()):
                reader = ShardReader(folder, shard)
                for at in range(0, len(reader.keys), 1000):
                    keys = reader.keys[at:at + 1000]
                    repeats = np.arange(at, at + len(keys)) - np.searchsorted(reader.keys, keys)
                    rows = reader.find(keys) + repeats
                    texts = [reader.read(row).astype("<u4") for row in rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(base + reader.starts[rows]), pa.array([len(x) for x in texts], pa.int64()),
                         pa.array([x.tobytes() for x in texts], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (shards.repartition(max(1, shards.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
