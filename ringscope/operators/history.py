"""Rings over several run days: which persist, grow, split, merge or vanish,
and when a member was first seen in one."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("day", "next_day", "circle_id", "circle_size", "next_circle_id", "next_circle_size", "shared_members")


def _members(scores: DataFrame, prefix: str = "") -> DataFrame:
    return scores.select(F.col("circle_memberid").alias("member"), F.col("circle_id").alias(f"{prefix}circle_id"), F.col("circle_size").alias(f"{prefix}circle_size")).distinct()


def compare_days(day: dt.date, scores: DataFrame, next_day: dt.date, next_scores: DataFrame) -> DataFrame:
    """One row for each ring of `day` and ring of `next_day` that share members,
    and one for each ring that shares none with the other day."""
    rings, later = _members(scores), _members(next_scores, "next_")
    shared = rings.join(later, "member").groupBy(*HISTORY_COLUMNS[2:6]).agg(F.count_distinct("member").alias("shared_members"))
    gone = rings.select("circle_id", "circle_size").distinct().join(shared, "circle_id", "left_anti")
    new = later.select("next_circle_id", "next_circle_size").distinct().join(shared, "next_circle_id", "left_anti")
    alone = gone.unionByName(new, allowMissingColumns=True).withColumn("shared_members", F.lit(0).cast("bigint"))
    return shared.unionByName(alone).select(F.lit(day).alias("day"), F.lit(next_day).alias("next_day"), *HISTORY_COLUMNS[2:])


def ring_history(scores_by_day: dict[dt.date, DataFrame]) -> DataFrame:
    """`compare_days` of each run day with the following one."""
    days = sorted(scores_by_day)
    found = [compare_days(a, scores_by_day[a], b, scores_by_day[b]) for a, b in zip(days, days[1:])]
    if not found:  # a single day has nothing to compare with
        return compare_days(days[0], scores_by_day[days[0]], days[0], scores_by_day[days[0]]).limit(0)
    return reduce(DataFrame.unionByName, found)


def first_seen(blocked: DataFrame, scores_by_day: dict[dt.date, DataFrame]) -> DataFrame:
    """(member_id, first_day, circle_id, circle_size): the earliest run day on which
    each member of `blocked` was in a ring, and that ring."""
    seen = reduce(DataFrame.unionByName, [_members(scores).withColumn("day", F.lit(day)) for day, scores in scores_by_day.items()])
    first = seen.groupBy("member").agg(F.min(F.struct("day", "circle_id", "circle_size")).alias("first"))
    first = first.select(F.col("member").cast("string").alias("member_id"), F.col("first.day").alias("first_day"), "first.circle_id", "first.circle_size")
    return blocked.select("member_id").distinct().join(first, "member_id")
