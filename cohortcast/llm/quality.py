"""Text statistics, and quality rules that are learned from them as an ordered decision list."""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW = 5
FEATURES = ("n_words", "word_length", "symbols_per_word", "duplicate_lines", "repeated_share", "distinct_share")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Words stand between ASCII white
    space. Returns ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    in runs of five that the text has twice or more) and ``n_distinct_words``. A null or empty text has
    zeros. Repeated rows are returned as often as they come.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id", F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]")).alias("lines"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    last = F.size("words") - WINDOW
    runs = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
        *(F.get("words", i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<long>"))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"), runs.alias("runs"))
    # Most texts repeat no run; only those that do are sorted to find where.
    ordered = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.array_sort(
        F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
    ordered = counted.withColumn("runs", ordered)
    again = ordered.withColumn("runs", F.array_sort(F.transform(F.filter("runs", lambda x, i: (
        x["run"].eqNullSafe(F.get("runs", i + 1)["run"]) | x["run"].eqNullSafe(F.get("runs", i - 1)["run"]))), lambda x: x["at"])))
    covered = F.aggregate("runs", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lambda seen, at: F.struct(
        (seen["words"] + at + WINDOW - F.greatest(at, seen["end"])).alias("words"), (at + WINDOW).alias("end")))["words"]
    return again.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "n_distinct_words")


def with_features(statistics: DataFrame) -> DataFrame:
    """Add the columns ``FEATURES``, which don't depend on the text's length, but for ``n_words``."""
    words = F.greatest("n_words", F.lit(1))
    return statistics.withColumns({
        "word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines").cast("double"), "repeated_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct_words") / words})


class Condition(NamedTuple):
    """``feature`` is above ``threshold``, or else at most that."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


def _all(conditions: list[Condition]) -> Column:
    return F.expr("true") if not conditions else _all(conditions[:-1]) & conditions[-1].column()


def _best_condition(cells: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The condition on bins with the highest information gain for bad texts, and how many good ones it leaves.

    Of neighbouring thresholds that gain as much, the middle one is taken.
    """
    feature = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in cuts))).alias("cell")
    counts: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in cuts}
    for row in cells.select(feature, "bad", "n").groupBy("cell").agg(F.sum(F.col("bad") * F.col("n")).alias("bad"), F.sum("n").alias("n")).collect():
        counts[row.cell.feature][row.cell.bin] = (row.bad, row.n - row.bad)
    found: list[tuple[float, Condition, int]] = []
    for name, bins in counts.items():
        bad, good = (sum(x[i] for x in bins.values()) for i in (0, 1))
        for above in (True, False):
            for i in range(len(cuts[name])):
                inside = [x for b, x in bins.items() if (b > i) == above]
                p, n = sum(x[0] for x in inside), sum(x[1] for x in inside)
                if p and n < good:
                    found.append((p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))), Condition(name, above, i), n))
    if not found:
        return None, 0
    gain, best, _ = max(found, key=lambda x: x[0])
    equal = [x for x in found if x[0] == gain and x[1][:2] == best[:2]]
    return equal[len(equal) // 2][1:]


def learn_rules(examples: DataFrame, features: tuple[str, ...] = FEATURES, conditions: int = 3, thresholds: int = 24,
                precision: float = 0.9, support: int = 5) -> list[list[Condition]]:
    """Learn which threshold conjunctions mark bad texts, by sequential covering.

    ``examples`` has ``doc_id``, ``features`` and ``good`` (1 or 0; rows without it are ignored). Two thirds of them
    grow a rule, condition by condition; the rest prune its last conditions while that makes it more
    precise. A rule joins the list if it is right for at least ``precision`` of the pruning examples it
    covers, ``support`` of them at least. Covered examples are then set aside and the next rule is grown.
    All counting is done by grouped aggregates over all examples; only counts for each threshold
    reach the driver. Without bad examples the list is empty.
    """
    examples = examples.where("good is not null")
    levels = [i / thresholds for i in range(thresholds + 1)]
    found = examples.agg(*(F.percentile_approx(f, levels, 1000).alias(f) for f in features)).first()
    values = {f: sorted(set(map(float, found[f] or []))) for f in features}
    cuts = {f: [(a + b) / 2 for a, b in pairwise(values[f])] for f in features}
    # Rows that no threshold can tell apart are counted together: each feature becomes the number of thresholds below it.
    bins = [sum([(F.col(f) > cut).cast("int") for cut in cuts[f]], F.lit(0)).alias(f) for f in features]
    cells = (examples.select(*bins, (1 - F.col("good")).cast("long").alias("bad"), (F.xxhash64("doc_id") % 3 == 0).alias("prune"))
             .groupBy(*features, "bad", "prune").agg(F.count("*").alias("n"))).persist()
    learned: list[list[Condition]] = []
    left = cells
    while True:
        rule: list[Condition] = []
        while len(rule) < conditions:
            best, good = _best_condition(left.where(~F.col("prune")).where(_all(rule)), cuts)
            if best is None:
                break
            rule.append(best)
            if not good:
                break
        if not rule:
            break
        sums = [F.coalesce(F.sum(F.when(_all(rule[:k]), F.col("n") * x)), F.lit(0)) for k in range(1, len(rule) + 1) for x in (F.col("bad"), F.lit(1))]
        counts = left.where("prune").agg(*sums).first()
        worth = [(counts[2 * k] / counts[2 * k + 1] if counts[2 * k + 1] else 0.0, -k) for k in range(len(rule))]
        right, k = max(worth)
        if right < precision or counts[-2 * k] < support:
            break
        learned.append(rule[:1 - k])
        left = left.where(~_all(learned[-1]))
    cells.unpersist()
    return [[c._replace(threshold=cuts[c.feature][int(c.threshold)]) for c in rule] for rule in learned]


def verdict(rules: list[list[Condition]]) -> Column:
    """The rules as one conditional expression: false for the first that applies, else true."""
    decided = F.when(F.lit(False), False)
    for rule in rules:
        decided = decided.when(_all(rule), False)
    return decided.otherwise(True)
