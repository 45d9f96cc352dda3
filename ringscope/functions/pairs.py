"""Skew-safe generation of member pairs that share a key value.

A key value used by ``g`` members yields ``g(g-1)/2`` pairs. A plain self
join on the value would expand a crowded value (a shared office IP, a
carrier address, an all-zero device) inside one task. Instead each crowded
value is split into ``T = ceil(g / tile)`` hash tiles of its members, and
every tile pair ``(i, j), i <= j`` becomes its own join key, so the work of
one value is spread over ``T(T+1)/2`` tasks of about ``tile^2 / 2`` pairs each.
Every pair is still produced exactly once: nothing is capped or sampled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringscope.session import materialize

# Members per tile of a crowded key value.
DEFAULT_TILE = 2048
# Crowded values are looked up through a broadcast table only while there are
# at most this many of them; beyond it the lookup is a shuffled join.
MAX_BROADCAST_GROUPS = 200_000


def group_sizes(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows per group (the input holds distinct (group, member) rows)."""
    return values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__g"))


def tiled_pairs(
    values: DataFrame,
    group_cols: list[str],
    member: str = "member",
    tile: int = DEFAULT_TILE,
    max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
    keep: Callable[[str, str], Column] | None = None,
) -> DataFrame:
    """All unordered pairs of distinct members within each group.

    `values` holds distinct (group..., member) rows with non-NULL groups.
    Returns (group..., src, dst) with src < dst, one row per pair and group.
    The input is checkpointed first: it is read by the size count and by
    both sides of the join, and is far smaller than the pairs it yields.

    `keep` takes the names of two member columns and says which pairs are wanted,
    whichever comes first. It is checked within the join, so no other pair is
    ever shuffled, stored or sorted.
    """
    values = materialize(values)
    sizes = group_sizes(values, group_cols)
    crowded = sizes.where(F.col("__g") > tile)
    n_crowded = crowded.count()
    lookup = F.broadcast(crowded) if n_crowded <= max_broadcast_groups else crowded
    rows = values.join(lookup, group_cols, "left")
    n_tiles = F.when(F.col("__g").isNull(), F.lit(1)).otherwise(
        F.ceil(F.col("__g") / F.lit(tile)).cast("int")
    )
    rows = rows.withColumn("__t", n_tiles).withColumn(
        "__tile", F.pmod(F.xxhash64(F.col(member)), F.col("__t")).cast("int")
    )
    left = rows.select(
        *group_cols,
        F.col(member).alias("__a_m"),
        F.col("__tile").alias("__a"),
        F.explode(F.sequence(F.col("__tile"), F.col("__t") - 1)).alias("__b"),
    )
    right = rows.select(
        *group_cols,
        F.col(member).alias("__b_m"),
        F.explode(F.sequence(F.lit(0), F.col("__tile"))).alias("__a"),
        F.col("__tile").alias("__b"),
    )
    joined = left.join(right, group_cols + ["__a", "__b"]).where(
        (F.col("__a") < F.col("__b")) | (F.col("__a_m") < F.col("__b_m"))
    )
    if keep:
        joined = joined.where(keep("__a_m", "__b_m"))
    return joined.select(
        *group_cols,
        F.least("__a_m", "__b_m").alias("src"),
        F.greatest("__a_m", "__b_m").alias("dst"),
    )
