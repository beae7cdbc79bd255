"""Standard scaling fitted on training rows only.

Uses the *population* standard deviation and divides by 1 where it is 0, so a
constant training column maps to 0 instead of failing. The fit is one global
aggregate whose result (two numbers per column) becomes literals in the
projection: no join, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALED_COLUMNS = [
    "total_usage_time", "num_unique_features", "num_of_unique_sessions", "accepted_mean",
    "actions_count", "delta_s_between_sessions_mean", "delta_s_between_sessions_median",
    "delta_s_between_sessions_std", "action_per_session", "normalize_usage_time",
]
PASSTHROUGH_COLUMNS = ["gdp_value", "device_ipad", "device_iphone", "device_ipod"]


def fit_standard_scaler(train: DataFrame, columns: Sequence[str] = SCALED_COLUMNS) -> dict[str, tuple[float, float]]:
    """Per column: (training mean, population std or 1 when it is 0 or undefined)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    row = train.agg(*aggs).first()
    out = {}
    for c in columns:
        m, s = row[f"{c}__m"], row[f"{c}__s"]
        out[c] = (0.0 if m is None else float(m), 1.0 if (s is None or s == 0) else float(s))
    return out


def apply_standard_scaler(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each fitted column by (x - mean) / std."""
    return df.select(*[((F.col(c).cast("double") - F.lit(params[c][0])) / F.lit(params[c][1])).alias(c)
                       if c in params else F.col(c) for c in df.columns])


def standardize(df: DataFrame, split_col: str = "split", train_value: str = "train",
                columns: Sequence[str] = SCALED_COLUMNS) -> DataFrame:
    """Fit on rows with ``split == train_value``, transform every row."""
    params = fit_standard_scaler(df.where(F.col(split_col) == F.lit(train_value)), columns)
    return apply_standard_scaler(df, params)
