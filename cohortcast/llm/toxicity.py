"""A toxicity classifier that doesn't react to the mere mention of a group of people."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.components import stored
from cohortcast.llm.words import ALPHANUMERIC, hash_words, slices, span_hashes, split_words

# Words that name a group of people without judging it; the last word of each row names no group.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("black", "white", "asian", "african", "latino", "european", "local"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "single"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
STEMS = (4, 6)


def _inflected(group: tuple[str, ...]) -> tuple[str, ...]:
    """The other number of each word of a row."""
    other = {"women": "woman", "men": "man", "people": "person"}
    return tuple(other.get(word, word[:-1] if word.endswith("s") else word + "s") for word in group)


class ToxicityModel(NamedTuple):
    """Ascending word hashes with their weights, and the log-odds of a text without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and of its first four and six bytes, which stand for its inflections."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    rows = np.searchsorted(words.rows, np.arange(len(words.hashes)), side="right") - 1
    found = [(rows, words.hashes)]
    for length in STEMS:
        longer = words.ends - words.starts > length
        starts = words.starts[longer]
        found.append((rows[longer], span_hashes(words.bytes, starts, starts + length)))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _present(texts: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of each of the ascending ``chosen`` hashes that a row has at least once."""
    rows, hashes = _parts(texts)
    if not len(chosen) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(chosen, hashes), len(chosen) - 1)
    found = np.flatnonzero(chosen[at] == hashes)
    both = np.unique(rows[found] * len(chosen) + at[found])
    return both // len(chosen), both % len(chosen)


def _telling_words(examples: DataFrame, count: int, least: int) -> np.ndarray:
    """The ``count`` words and stems, of those in ``least`` texts or more, that say most about the label."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, hashes = _parts(batch["text"])
            toxic = batch["label"].to_numpy(zero_copy_only=False) == 1
            distinct, word = np.unique(hashes, return_inverse=True)
            both = np.unique(rows * max(1, len(distinct)) + word)
            row, word = both // max(1, len(distinct)), both % max(1, len(distinct))
            texts = np.bincount(word, minlength=len(distinct))
            bad = np.bincount(word[toxic[row]], minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(texts), pa.array(bad)], ["word", "texts", "toxic"])

    counts = examples.mapInArrow(counted, "word long, texts long, toxic long").groupBy("word").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where(F.col("texts") >= least)
    total = examples.agg(F.count("*").alias("all_texts"), F.coalesce(F.sum("label"), F.lit(0)).alias("all_toxic")).first()
    n, t = F.lit(float(total.all_texts)), F.lit(float(total.all_toxic))
    parts = []
    for seen, of in ((F.col("toxic"), t), (F.col("texts") - F.col("toxic"), n - t)):
        for cell, size in ((seen, F.col("texts")), (of - seen, n - F.col("texts"))):
            parts.append(F.when((cell > 0) & (size > 0), cell * F.log(cell * n / (size * of))).otherwise(0.0))
    best = counts.select("word", sum(parts[1:], parts[0]).alias("information")).orderBy(F.desc("information"), "word").limit(count)
    return np.array([row.word for row in best.collect()], np.int64).view(np.uint64)


def _swap_penalty(words: np.ndarray, chosen: np.ndarray, identity_terms: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """The matrix that gives, for any weights, the sum of squared changes of the log-odds under all swaps.

    ``words`` are the numbers of the examples' words and stems. A swap takes a term and its stems out of an
    example and puts in those of another term of its row. The row's last word names no group: it and its stems
    are held at no weight at all, so that the swaps draw the terms to it, and not it to the terms.
    """
    penalty = np.zeros((len(chosen) + 1, len(chosen) + 1))
    mentions = np.bincount(words, minlength=len(chosen))
    for group in identity_terms:
        has = np.zeros((len(group), len(chosen) + 1))
        has[_present(pa.array(group), chosen)] = 1
        numbers = np.searchsorted(chosen, np.array(hash_words(list(group)), np.uint64))
        for term in range(len(group) - 1):
            change = has[term] - np.delete(has, term, axis=0)
            penalty += (1 + mentions[numbers[term]]) * change.T @ change
        neutral = np.flatnonzero(has[-1])
        penalty[neutral, neutral] += 100 * (1 + len(words))
    return penalty


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = 30_000) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label``. Only the chosen ids, whose number is bounded, are sent to the documents, so no
    text is moved but those of the sample.
    """
    chosen = labels.where("label is not null").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return stored(documents.select("doc_id", "text").join(F.broadcast(stored(chosen, "labels")), "doc_id").select("text", "label"), "labelled")


def train_toxicity(examples: DataFrame, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, words: int = 512,
                   least: int = 5, most_examples: int = 30_000, swap_penalty: float = 10.0, ridge: float = 0.2) -> ToxicityModel:
    """Fit the classifier to ``examples`` with the columns ``text`` and ``label`` (0 or 1).

    The ``words`` most informative words and stems are chosen by counts over all examples; the identity terms
    join them. A logistic regression on their presence is then fitted to ``most_examples`` examples, chosen
    by a hash of the text. In each of these, every identity term is swapped with its stems for the others of
    its row, the neutral one included, and the squared change of the log-odds times ``swap_penalty`` is added to
    the loss. Weights of groups that are only mentioned often in toxic texts so shrink to
    nothing. Singular and plural are swapped alike. Rows without a label are ignored; a null text is empty. Without examples, or with
    one label only, the model knows the label's share alone.
    """
    examples = examples.select("text", F.col("label").cast("long").alias("label")).where("label is not null")
    identity_terms = (*identity_terms, *map(_inflected, identity_terms))
    terms = [list(hash_words(list(group))) for group in identity_terms]
    chosen = np.unique(np.concatenate([_telling_words(examples, words, least), *(np.array(g, np.uint64) for g in terms)]))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, found = _present(batch["text"], chosen)
            lists = np.split(found.astype(np.int32), np.searchsorted(rows, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch["draw"], batch["label"], pa.array(lists, pa.list_(pa.int32()))], ["draw", "label", "words"])

    sample = (examples.select(F.xxhash64("text").alias("draw"), "text", "label")
              .mapInArrow(described, "draw long, label long, words array<int>").orderBy("draw", "label").limit(most_examples).toArrow())
    label = sample["label"].to_numpy().astype(np.float64)
    lists = sample["words"].to_pylist()
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    present = np.array([w for x in lists for w in x], np.int64)
    x = np.zeros((len(label), len(chosen) + 1), np.float32)
    x[rows, present], x[:, -1] = 1, 1

    penalty = np.diag(np.r_[np.full(len(chosen), ridge), 1e-6])
    penalty += swap_penalty * _swap_penalty(present, chosen, identity_terms)
    weights = np.zeros(len(chosen) + 1)
    share = (label.sum() + 0.5) / (len(label) + 1)
    weights[-1] = np.log(share / (1 - share))
    for _ in range(25 if 0 < label.sum() < len(label) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - label) + penalty @ weights
        curve = (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x + penalty
        step = np.linalg.solve(curve.astype(np.float64) + 1e-6 * np.eye(len(weights)), slope)
        weights -= step * min(1, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def _scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    rows, found = _present(texts, model.words)
    odds = model.bias + np.bincount(rows, model.weights[found], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the probability, from 0 to 1, that it is toxic.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text gets the
    score of a text without any known word. Repeated rows are returned as often as they come.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(batch["text"], model))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    names = documents.columns

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_scores(batch["text"], model) < threshold)).select(names)

    return documents.mapInArrow(kept, documents.schema)
