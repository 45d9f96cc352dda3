"""Column scaling against whole-table statistics.

Statistics are one-row aggregates; the one row is cross-joined back, which
is a broadcast of exactly one row whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_stats(df: DataFrame, aggs: list) -> DataFrame:
    stats = df.agg(*aggs)
    return df.crossJoin(F.broadcast(stats))


def scale_by_sample_sd(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Divide each column by its sample standard deviation over all rows,
    without centring; 0 when the deviation is 0 or undefined."""
    sd = {c: f"__sd_{i}" for i, c in enumerate(columns)}
    out = _with_stats(df, [F.stddev_samp(F.col(c).cast("double")).alias(sd[c]) for c in columns])
    for c in columns:
        s = F.col(sd[c])
        out = out.withColumn(
            f"{c}{suffix}",
            F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(F.try_divide(F.col(c).cast("double"), s)),
        )
    return out.drop(*sd.values())


def minmax_scale(
    df: DataFrame,
    columns: Sequence[str],
    constant: float | None = 0.5,
    suffix: str = "",
    range_places: int | None = 6,
) -> DataFrame:
    """Rescale each column to [0, 1] by (x - min) / (max - min).

    When the range, rounded to `range_places` decimals, is 0 the result is
    `constant` (0.5, or None for NULL). With `range_places` None only a range
    that rounding errors explain counts as 0. A NULL input stays NULL.
    """
    names = {c: (f"__min_{i}", f"__max_{i}") for i, c in enumerate(columns)}
    aggs = []
    for c, (lo, hi) in names.items():
        aggs += [F.min(F.col(c)).alias(lo), F.max(F.col(c)).alias(hi)]
    out = _with_stats(df, aggs)
    for c, (lo, hi) in names.items():
        span = F.col(hi) - F.col(lo)
        noise = F.greatest(F.abs(F.col(hi)), F.abs(F.col(lo))) * 1e-12
        flat = span <= noise if range_places is None else F.round(span, range_places) == 0
        scaled = F.try_divide(F.col(c) - F.col(lo), span)
        value = F.when(F.col(c).isNull(), F.lit(None).cast("double"))
        value = value.when(flat, F.lit(constant).cast("double")).otherwise(scaled)
        out = out.withColumn(f"{c}{suffix}", value.cast("double"))
    return out.drop(*[n for pair in names.values() for n in pair])
