"""Passages that repeat across documents, wherever they stand in a text, and their removal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.components import connected_components, stored
from cohortcast.llm.words import Words, mix, shingle_hashes, slices, split_words

SHINGLE = 5


def _anchors(grams: np.ndarray, rows: np.ndarray, window: int, size: int) -> np.ndarray:
    """Positions with the smallest of any ``window`` consecutive hashes of ``size`` words of one row.

    The choice depends on these hashes only, so a passage has the same anchors in every text.
    """
    n = len(grams) - window + 1
    if n < 1:
        return np.zeros(0, np.int64)
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[window - span:window - span + n])
    row_end = np.repeat(rows[1:], np.diff(rows))[:n]
    return np.unique(least[np.arange(n) + window + size - 1 <= row_end] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _seeds(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and hashes of short word runs, and their length.

    Any stretch of ``least_words // 2 - 1`` words holds one. A near-copy of ``least_words`` words with a
    similarity of 0.8 has at most one changed place, so one of its unchanged sides is that long.
    """
    run = max(2, least_words // 2 - 1)
    size = (run + 1) // 2
    grams = shingle_hashes(words.hashes, size)
    at = _anchors(grams, words.rows, run - size + 1, size)
    return at, grams[at], size


def _rows_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.rows, at, side="right") - 1


def _spans(words: Words, doc_id: pa.Array, first: np.ndarray, last: np.ndarray) -> list[pa.Array]:
    """Document, first and last byte of the stretches from word ``first`` to word ``last``."""
    row = _rows_of(words, first)
    return [doc_id.take(pa.array(row)), *(pa.array((x - words.offsets[row]).astype(np.int32)) for x in (words.starts[first], words.ends[last]))]


def _seed_table(documents: DataFrame, least_words: int) -> DataFrame:
    """The seeds of every text, and for each text long enough a row ``whole`` with a hash of all its words."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            at, grams, size = _seeds(words, least_words)
            sums = np.zeros(len(words.hashes) + 1, np.uint64)
            place = np.arange(len(words.hashes)) - np.repeat(words.rows[:-1], np.diff(words.rows))
            np.cumsum(mix(words.hashes + mix(place.astype(np.uint64))), out=sums[1:])
            long = np.flatnonzero(np.diff(words.rows) >= least_words)
            first, last = words.rows[long], words.rows[long + 1]
            for whole, keys, a, b in ((False, grams, at, at + size - 1), (True, mix(sums[last] - sums[first]), first, last - 1)):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *_spans(words, batch["doc_id"], a, b), pa.array(np.full(len(a), whole))],
                                                 ["seed", "doc_id", "start", "end", "whole"])

    return documents.mapInArrow(found, "seed long, doc_id long, start int, end int, whole boolean")


def _repeats(places: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` two or more documents have, with the smallest of these as ``kept_doc_id``."""
    firsts = places.groupBy(key).agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last")).where("kept_doc_id != last").drop("last")
    return places.join(firsts, key)


def _exact_repeats(documents: DataFrame, shared: DataFrame, least_words: int) -> DataFrame:
    """Every run of ``least_words`` words that an earlier document has too.

    Only runs whose seeds are all ``shared`` can repeat, so few runs of other texts are compared.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            grams = shingle_hashes(words.hashes, least_words)
            at, _, size = _seeds(words, least_words)
            row = _rows_of(words, at)
            known = batch["seeds"]
            owner = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(known).to_numpy(zero_copy_only=False))
            known = (owner << 32) + known.flatten().to_numpy()
            alone = np.zeros(len(words.hashes) + 1, np.int64)
            alone[at[~np.isin((row << 32) + words.starts[at] - words.offsets[row], known)] + 1] = 1
            alone = np.cumsum(alone)
            first = np.arange(len(grams))
            first = first[(alone[first + least_words - size + 1] == alone[first])
                          & (first + least_words <= np.repeat(words.rows[1:], np.diff(words.rows))[:len(grams)])]
            yield pa.RecordBatch.from_arrays([pa.array(grams[first].view(np.int64)), *_spans(words, batch["doc_id"], first, first + least_words - 1)],
                                             ["run", "doc_id", "start", "end"])

    seeds = shared.groupBy("doc_id").agg(F.collect_list("start").alias("seeds"))
    found = stored(_likely(documents, shared.select("doc_id")).join(seeds, "doc_id").select("doc_id", "text", "seeds").mapInArrow(runs, "run long, doc_id long, start int, end int"), "passages")
    return _repeats(found, "run").where("doc_id != kept_doc_id").select("doc_id", "start", "end", "kept_doc_id")


def _likely(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ``ids`` and about one in 200 of the others, which the join that follows leaves out.

    A Bloom filter of two bytes for each id is sent to the documents, so that the other texts are not shuffled, however many
    ids there are. It is cut into blocks of 4 kB, and a document needs only the one of its id.
    """
    ids = ids.toDF("doc_id").distinct()
    block = F.pmod(F.xxhash64("doc_id"), F.lit(ids.count() // 2048 + 1)).alias("_block")
    places = [F.pmod(F.xxhash64("doc_id", F.lit(i)), F.lit(32768)) for i in range(3)]
    bits = ids.select(block, F.explode(F.array(*places)).alias("_place")).groupBy("_block").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    marked = documents.select("*", block).join(F.broadcast(bits), "_block")
    for place in places:
        byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        marked = marked.where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return marked.select(*documents.columns)


def _alike(one: np.ndarray, two: np.ndarray, least: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """First and last shingle of the longest stretches of ``one`` that are similar to a stretch of ``two``.

    Shared shingles in the same order are chained. A stretch counts if it has ``least`` shingles in both texts
    and the shared ones make up ``similarity`` of all.
    """
    order = np.argsort(two, kind="stable")
    at = np.minimum(np.searchsorted(two[order], one), len(two) - 1)
    here = np.flatnonzero(two[order[at]] == one)
    there = order[at[here]]
    if not len(here):
        return here, here
    # A shingle that ``two`` has more than once belongs where the one before it leads.
    k = 1
    jumps = np.flatnonzero((np.diff(here) == 1) & (np.diff(there) != 1)) + 1
    for jump in jumps:
        if jump >= k and there[jump - 1] + 1 < len(two):
            n = min(len(one) - here[jump], len(two) - there[jump - 1] - 1)
            same = one[here[jump]:here[jump] + n] == two[there[jump - 1] + 1:there[jump - 1] + 1 + n]
            n = n if same.all() else int(same.argmin())
            there[jump:jump + n] = there[jump - 1] + 1 + np.arange(n)
            k = jump + n
    apart, missed = np.diff(there) - 1, np.diff(here) - 1
    loss = np.where(apart < 0, 1e9, (apart + missed) * similarity / (1 - similarity))
    score = np.arange(len(here)) - np.concatenate([[0], np.cumsum(loss)])
    best = np.maximum.accumulate(score[::-1])[::-1]
    last = np.searchsorted(-best, 1 + 1e-6 - score, side="right") - 1
    long = (here[last] - here >= least - 1) & (there[last] - there >= least - 1)
    first, last = here[long], here[last[long]]
    new = np.concatenate([[True], last[1:] > np.maximum.accumulate(last)[:-1]]) if len(last) else np.zeros(0, bool)
    return first[new], last[new]


def _near_repeats(documents: DataFrame, pairs: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """Stretches of ``doc_id`` that are similar to one of ``kept_doc_id``, for each of the ``pairs``."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, other = split_words(batch["text"]), split_words(batch["kept_text"])
            one, two = shingle_hashes(words.hashes, SHINGLE), shingle_hashes(other.hashes, SHINGLE)
            firsts, lasts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for (a, b), (c, d) in zip(zip(words.rows[:-1], words.rows[1:]), zip(other.rows[:-1], other.rows[1:])):
                if min(b - a, d - c) >= least_words:
                    first, last = _alike(one[a:b - SHINGLE + 1], two[c:d - SHINGLE + 1], least_words - SHINGLE + 1, similarity)
                    firsts.append(first + a)
                    lasts.append(last + a + SHINGLE - 1)
            first, last = np.concatenate(firsts), np.concatenate(lasts)
            yield pa.RecordBatch.from_arrays([*_spans(words, batch["doc_id"], first, last), batch["kept_doc_id"].take(pa.array(_rows_of(words, first)))],
                                             ["doc_id", "start", "end", "kept_doc_id"])

    documents = _likely(documents, pairs.select("doc_id").union(pairs.select("kept_doc_id")))
    texts = documents.select(F.col("doc_id").alias("kept_doc_id"), F.col("text").alias("kept_text"))
    return (documents.join(pairs, "doc_id").join(texts, "kept_doc_id").select("doc_id", "text", "kept_doc_id", "kept_text")
            .mapInArrow(compared, "doc_id long, start int, end int, kept_doc_id long"))


def _paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every paragraph, and the first one after it. Paragraphs end at line breaks."""
    line = np.searchsorted(np.flatnonzero(words.bytes == 0x0A), words.starts)
    limits = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(line)) + 1, words.rows]))
    return limits[:-1], limits[1:]


def _minhashes(shingles: np.ndarray, first: np.ndarray, end: np.ndarray, bands: int, band_rows: int) -> Iterator[np.ndarray]:
    """For each band, a key of the ``band_rows`` smallest hashes of the shingles ``first`` to ``end`` of every paragraph."""
    limits = np.column_stack([first, end]).ravel()
    shingles = np.append(shingles, np.uint64(0))
    factors = mix(np.arange(1, bands * band_rows + 1, dtype=np.uint64)) | np.uint64(1)
    for band in range(bands):
        key = np.full(len(first), band, np.uint64)
        for factor in factors[band * band_rows:(band + 1) * band_rows]:
            key = mix(key + np.minimum.reduceat(shingles * factor, limits)[::2])
        yield key


def _banded(documents: DataFrame, places: DataFrame, least_words: int, bands: int, band_rows: int) -> DataFrame:
    """The MinHash bands of all paragraphs of ``least_words`` words or more that hold one of the ``places``."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            first, end = _paragraphs(words)
            row = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(batch["places"]).to_numpy(zero_copy_only=False))
            at = np.searchsorted(words.starts, batch["places"].flatten().to_numpy() + words.offsets[row])
            held = np.unique(np.searchsorted(first, at, side="right") - 1)
            held = held[end[held] - first[held] >= least_words]
            if not len(held):
                continue
            first, end = first[held], end[held]
            spans = _spans(words, batch["doc_id"], first, end - 1)
            for key in _minhashes(shingle_hashes(words.hashes, SHINGLE), first, end - SHINGLE + 1, bands, band_rows):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *spans], ["band", "doc_id", "start", "end"])

    by_text = places.groupBy("doc_id").agg(F.collect_list("start").alias("places"))
    return _likely(documents, places.select("doc_id")).join(by_text, "doc_id").select("doc_id", "text", "places").mapInArrow(keyed, "band long, doc_id long, start int, end int")


def _with_shingles(documents: DataFrame, banded: DataFrame) -> DataFrame:
    """The ``banded`` paragraphs with their shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            shingles = shingle_hashes(words.hashes, SHINGLE).view(np.int64)
            row = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(batch["paragraphs"]).to_numpy(zero_copy_only=False))
            band, start, end = batch["paragraphs"].flatten().flatten()
            first = np.searchsorted(words.starts, start.to_numpy() + words.offsets[row])
            size = np.searchsorted(words.ends, end.to_numpy() + words.offsets[row]) - SHINGLE + 2 - first
            ends = np.concatenate([[0], np.cumsum(size)])
            inside = shingles[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)]
            yield pa.RecordBatch.from_arrays([band, batch["doc_id"].take(pa.array(row)), start, end, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(inside))],
                                             ["band", "doc_id", "start", "end", "shingles"])

    by_text = banded.groupBy("doc_id").agg(F.collect_list(F.struct("band", "start", "end")).alias("paragraphs"))
    return (_likely(documents, banded.select("doc_id")).join(by_text, "doc_id").select("doc_id", "text", "paragraphs")
            .mapInArrow(cut, "band long, doc_id long, start int, end int, shingles array<long>"))


def _shared_counts(shingles: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the paragraphs share, repeated ones counted as often as both have them."""
    row = np.repeat(np.arange(len(shingles)), [len(x) for x in shingles])
    values = np.concatenate(shingles)
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    place = np.arange(len(values))
    new = np.concatenate([[True], (values[1:] != values[:-1]) | (row[1:] != row[:-1])])
    values = mix(values + mix((place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)))
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    common = count[column] > 1
    row, column = row[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(shingles), len(shingles)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((len(shingles), 4096), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        shared += has @ has.T
    return shared


def _linked(shingles: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each paragraph, the first one that a chain of similar paragraphs leads to."""
    shared = _shared_counts(shingles)
    sizes = np.array([len(x) for x in shingles], np.float32)
    alike = shared >= (similarity - 1e-6) * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(alike, True)
    group = np.arange(len(shingles))
    while True:
        low = np.where(alike, group, len(group)).min(axis=1)
        if (low == group).all():
            return group
        group = low


def _similar_paragraphs(paragraphs: DataFrame, similarity: float, tile: int) -> DataFrame:
    """Links between paragraphs of a band whose shingles have a Jaccard similarity of ``similarity`` or more.

    All paragraphs of a band are compared with each other, in tiles of about ``tile`` paragraphs and a bounded
    number of shingles. Each tile gives one link for each paragraph at most.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["paragraphs"]:
                node, lists = group.values.flatten()
                ends = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(lists).to_numpy())])
                values = lists.flatten().to_numpy().view(np.uint64)
                first = _linked([values[a:b] for a, b in zip(ends[:-1], ends[1:])], similarity)
                apart = np.flatnonzero(first != np.arange(len(first)))
                yield pa.RecordBatch.from_arrays([node.take(pa.array(apart)), node.take(pa.array(first[apart]))], ["a", "b"])

    size = F.greatest(F.count("*") / tile, F.sum(F.size("shingles")) / (tile * 2048))
    tiles = paragraphs.groupBy("band").agg(F.ceil(size).cast("int").alias("tiles"))
    dealt = (paragraphs.join(tiles, "band").withColumn("one", F.expr("cast(pmod(xxhash64(node), tiles) as int)"))
             .withColumn("two", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    groups = dealt.groupBy("band", F.least("one", "two"), F.greatest("one", "two")).agg(F.collect_list(F.struct("node", "shingles")).alias("paragraphs"))
    return groups.select("paragraphs").mapInArrow(compared, "a long, b long").distinct()


def _near_paragraphs(documents: DataFrame, places: DataFrame, least_words: int, similarity: float, bands: int, band_rows: int, tile: int) -> DataFrame:
    """Paragraphs that hold one of the ``places`` and belong to a cluster of similar ones with an earlier document."""
    node = F.xxhash64("doc_id", "start").alias("node")
    banded = stored(_repeats(_banded(documents, places, least_words, bands, band_rows), "band").drop("kept_doc_id"), "passages")
    links = _similar_paragraphs(_with_shingles(documents, banded).select("band", node, "shingles"), similarity, tile)
    members = banded.select("doc_id", "start", "end", node).distinct().join(connected_components(links), "node")
    members = stored(members.select("component", "doc_id", "start", "end"), "passages")
    return _repeats(members, "component").where("doc_id != kept_doc_id").select("doc_id", "start", "end", "kept_doc_id")


def _outside(places: DataFrame, found: DataFrame) -> DataFrame:
    """Those of the ``places`` that lie in no stretch ``found``, if two documents or more still have their seed."""
    stretches = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
    rest = places.join(stretches, "doc_id", "left").where(
        F.col("stretches").isNull() | ~F.exists("stretches", lambda x: (x["start"] <= F.col("start")) & (F.col("start") < x["end"])))
    return _repeats(rest.select("seed", "doc_id", "start"), "seed").select("seed", "doc_id", "start")


def _merged(repeats: DataFrame) -> DataFrame:
    """Overlapping and adjacent stretches of a document as one."""
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.coalesce(reached, F.lit(-2)) + 1 < F.col("start")).cast("int")
    return (repeats.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(order))
            .groupBy("doc_id", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("kept_doc_id").alias("kept_doc_id"))
            .drop("stretch"))


def repeated_passages(documents: DataFrame, least_words: int = 50, similarity: float = 0.8, bands: int = 10, band_rows: int = 4, tile: int = 512) -> DataFrame:
    """Stretches of text that an earlier document has too, exactly or nearly.

    ``documents`` needs ``doc_id`` (not null, each once) and ``text``; other columns are ignored. Every word that
    lies in an exact repeat of ``least_words`` words or more is found, whichever earlier document has it. A near-copy
    has at least ``least_words`` words in both texts, and a Jaccard similarity of their five-word shingles of at
    least ``similarity``; it is followed to its full length. Texts that share a short word run are compared first
    with the first document that has it. Where the run then still stays in several documents, the paragraphs around
    it are hashed into ``bands`` of ``band_rows`` MinHash values. Those that collide in a band are compared exactly,
    and of each cluster of similar paragraphs only the first document's stay. Ten bands of four values find 99.5 % of
    the pairs with a similarity of 0.8, and more of the closer ones. A near-copy that is only a part of longer
    paragraphs is found through the first document of one of its runs alone. Overlapping stretches are returned as one:
    ``doc_id``, ``start`` and ``end`` (bytes of the UTF-8 text) and ``kept_doc_id``, the first of the earlier documents.
    Repeats within one document alone, null, empty and short texts give no rows.
    """
    documents = documents.select("doc_id", "text")
    seeds = stored(_seed_table(documents, least_words), "passages")
    copies = stored(_repeats(seeds.where("whole"), "seed").where("doc_id != kept_doc_id").select("doc_id", "start", "end", "kept_doc_id"), "passages")
    single = seeds.where("not whole").drop("whole", "end").join(copies.select("doc_id"), "doc_id", "left_anti")
    shared = stored(_repeats(single, "seed"), "passages")
    exact = _exact_repeats(documents, shared, least_words)
    first = stored(shared.where("doc_id != kept_doc_id").select("doc_id", "kept_doc_id").distinct(), "passages")
    found = stored(_merged(exact.union(_near_repeats(documents, first, least_words, similarity))), "passages")
    rest = stored(_outside(shared, found), "passages")
    return _merged(found.union(_near_paragraphs(documents, rest, least_words, similarity, bands, band_rows, tile))).union(copies)


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the stretches ``start`` to ``end`` of ``passages`` cut out, all columns as before.

    Documents without such stretches are unchanged, those with nothing else keep an empty text.
    """
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    data = F.col("text").cast("binary")

    def rest(end, start):
        return F.substring(data, end + 1, start - end)

    kept = F.aggregate("_cuts", F.struct(F.lit("").cast("binary").alias("text"), F.lit(0).alias("end")), lambda done, cut: F.struct(
        F.concat(done["text"], rest(done["end"], cut["start"])).alias("text"), cut["end"].alias("end")),
        lambda done: F.concat(done["text"], rest(done["end"], F.octet_length("text"))).cast("string"))
    joined = documents.join(cuts, "doc_id", "left").withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(kept))
    return joined.select(*documents.columns)
