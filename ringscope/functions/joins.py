"""Lookup joins that stay balanced when one key holds a large share of rows.

A lookup table with one row per key (here: distinct members per key value)
is joined to a large table. A plain shuffled join sends every large-table
row of a crowded key to one task. When the lookup table carries each key's
weight, the crowded keys are known up front and are few: at most
``total weight / threshold`` of them. Those are joined through a broadcast
of their lookup rows (checked against a row limit first), and the rest
through a shuffled join in which crowded rows carry a spread-out dummy key
that matches nothing, so they are scattered over many tasks instead of
landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys weighing more than this many rows are joined by broadcast.
DEFAULT_HOT_WEIGHT = 100_000
# Most keys broadcast. If more weigh that much, only the heaviest count as
# crowded; any other then has at most this part of all rows.
MAX_BROADCAST_KEYS = 200_000
# Tasks that the rows of crowded keys are scattered over in the shuffled join.
SCATTER = 1024


def balanced_lookup(
    df: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    value: str,
    out: str,
    weight: str,
    hot_weight: int = DEFAULT_HOT_WEIGHT,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    n_hot: int | None = None,
) -> DataFrame:
    """Left-join `lookup.value` (as `out`) to `df` on df[key] = lookup[lookup_key].

    `lookup` has one row per key; `weight` estimates how many `df` rows a key
    has. `n_hot`, when the caller already counted them, is the number of keys
    weighing more than `hot_weight`. The result equals
    ``df.join(lookup, key == lookup_key, 'left')``."""

    def hot_keys() -> DataFrame:
        return lookup.where(F.col(weight) > hot_weight).select(
            F.col(lookup_key).alias("__hk"), F.col(value).alias("__hv")
        )

    hot = hot_keys()
    if n_hot is None:
        n_hot = hot.count()
    if n_hot > max_broadcast_keys:
        total = lookup.agg(F.sum(weight)).first()[0]
        hot_weight = max(hot_weight, total // max(1, max_broadcast_keys))
        hot = hot_keys()
    if n_hot == 0:
        table = lookup.select(F.col(lookup_key).alias("__lk"), F.col(value).alias(out))
        return df.join(table, F.col(key) == F.col("__lk"), "left").drop("__lk")
    cold = lookup.where(~(F.col(weight) > hot_weight)).select(
        F.col(lookup_key).alias("__lk"), F.col(value).alias("__cv")
    )
    marked = df.join(F.broadcast(hot), F.col(key) == F.col("__hk"), "left")
    scatter = F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(SCATTER)).cast("string"))
    marked = marked.withColumn("__jk", F.when(F.col("__hk").isNull(), F.col(key)).otherwise(scatter))
    joined = marked.join(cold, (F.col("__jk") == F.col("__lk")) & F.col("__hk").isNull(), "left")
    return joined.withColumn(out, F.coalesce(F.col("__hv"), F.col("__cv"))).drop("__hk", "__hv", "__jk", "__lk", "__cv")


def flag_members_of(rows: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """`rows` with `flag`: whether `column` is one of the only column of `values`.
    A null is never one of them."""
    listed = values.toDF("__value").where("__value is not null").distinct().withColumn(flag, F.lit(True))
    return rows.join(listed, F.col(column) == F.col("__value"), "left").drop("__value").withColumn(flag, F.coalesce(flag, F.lit(False)))
