"""Assign documents to shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays in one shard. Differencing
keeps partial partitions, each a tuple of k sums, and repeatedly joins the two
of largest spread in opposite order, the largest sum of one with the smallest
of the other, until one is left.

It runs on two levels. In parallel tasks, small groups are combined into
bundles of nearly equal bytes, each at most about a thousandth of a shard.
Bundles and large groups, whose number is bounded by the bundle size and not
by the number of documents, are then combined into the shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringscope.llm.shared import lookup, write_shared

SHARDS = 40
# Bytes a document needs besides its text.
ROW_BYTES = 16
# Bundles per shard, and bundles that one task makes.
BUNDLES = 1000
TASK_BUNDLES = 64
# Most groups that one task combines on average.
TASK_GROUPS = 50_000
# Documents numbered by one task, on average.
NUMBERED = 1_000_000


def difference(sizes: np.ndarray, k: int) -> np.ndarray:
    """The part, 0 to k-1, of each item, with the parts' sums nearly equal."""
    n = len(sizes)
    if k == 1 or n == 0:
        return np.zeros(n, np.int64)
    # Node i holds sums in descending order; below[i] are its two parents, and
    # where[i] says which of its own places each place of the parents went to.
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    sums: dict[int, np.ndarray] = {}
    below: list[tuple[int, int]] = []
    where: list[np.ndarray] = []
    place = np.arange(k, dtype=np.int32)

    def take(i: int) -> np.ndarray:
        if i >= n:
            return sums.pop(i)
        single = np.zeros(k, np.int64)
        single[0] = sizes[i]
        return single

    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        joined = take(a) + take(b)[::-1]
        order = np.argsort(-joined, kind="stable")
        rank = np.empty(k, np.int32)
        rank[order] = place
        joined = joined[order]
        sums[n + len(below)] = joined
        heapq.heappush(heap, (int(joined[-1] - joined[0]), n + len(below)))
        below.append((a, b))
        where.append(rank)
    part = np.zeros(n, np.int64)
    maps = {n + len(below) - 1: place} if below else {}
    for i in range(len(below) - 1, -1, -1):
        into = maps.pop(n + i)[where[i]]
        for child, view in zip(below[i], (into, into[::-1]), strict=True):
            if child >= n:
                maps[child] = view
            else:
                part[child] = view[0]
    return part


def assign_shards(docs: DataFrame, shards: int = SHARDS, row_bytes: int = ROW_BYTES) -> DataFrame:
    """`docs` with size, text_crc32, law ('bytes'), shard, slot and grown_shard.

    size is the text's UTF-8 bytes (null: none) plus `row_bytes`; a null text
    counts as empty. slot numbers each shard's documents from 0 without gaps.
    Adding a shard means assigning all documents anew, so grown_shard is null.
    Columns of `docs` with these names are replaced.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    own = {"size", "text_crc32", "law", "shard", "slot", "grown_shard"}
    kept = [c for c in docs.columns if c not in own]
    sized = docs.select(*kept, (F.octet_length(raw) + row_bytes).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), F.sha2(raw, 256).alias("__text"))
    groups = write_shared(sized.groupBy("__text").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")), "shard-groups")
    placed = lookup(sized, "__text", _place_groups(groups, shards), "__rows")
    placed = placed.select(*kept, "size", "text_crc32", F.lit("bytes").alias("law"), F.col("__shard").alias("shard"))
    return _number(placed, docs).withColumn("grown_shard", F.lit(None).cast("int"))


def _place_groups(groups: DataFrame, shards: int) -> DataFrame:
    """(__text, __rows, __shard) of every group."""
    spark = groups.sparkSession
    total, count = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count(F.lit(1))).first()
    bundle = max(1, -(-total // (shards * BUNDLES)))
    tasks = int(max(1, -(-total // (bundle * TASK_BUNDLES)), count // TASK_GROUPS))
    large = F.col("bytes") >= bundle

    def combine(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "__text"], ascending=[False, True])
        k = max(1, round(rows["bytes"].sum() / bundle))
        names = np.array([f"{key[0]}/{i}" for i in range(k)], object)
        return rows.assign(item=names[difference(rows["bytes"].to_numpy(), k)])[["__text", "bytes", "rows", "item"]]

    small = groups.where(~large).groupBy(F.pmod(F.xxhash64("__text"), F.lit(tasks)).alias("task"))
    small = small.applyInPandas(combine, "__text string, bytes long, rows long, item string")
    items = write_shared(small.unionByName(groups.where(large).withColumn("item", F.col("__text"))), "shard-items")
    # At most shards * BUNDLES large groups, and as many bundles and one for each task.
    sums = items.groupBy("item").agg(F.sum("bytes").alias("bytes")).toPandas().sort_values(["bytes", "item"], ascending=[False, True])
    shard = difference(sums["bytes"].to_numpy(np.int64), shards)
    shard_of = spark.createDataFrame(pd.DataFrame({"item": sums["item"].astype(str), "shard": shard.astype(np.int32)}), "item string, shard int")
    return items.join(shard_of, "item").select("__text", F.col("rows").alias("__rows"), F.col("shard").alias("__shard"))


def _number(placed: DataFrame, docs: DataFrame) -> DataFrame:
    """Add slot: rows are numbered within cells of each shard, and a cell's
    numbers begin where the cell before it ends."""
    cells = max(1, docs.count() // NUMBERED)
    order = [c for c in ("doc_id", "text_crc32", "size") if c in placed.columns]
    placed = placed.withColumn("__cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    counts = placed.groupBy("shard", "__cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy("shard", "__cell").orderBy(*order)) - 1
    numbered = placed.withColumn("__within", within).join(starts, ["shard", "__cell"])
    return numbered.select(*placed.columns[:-1], (F.col("__start") + F.col("__within")).alias("slot"))
