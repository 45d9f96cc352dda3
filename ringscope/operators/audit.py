"""Analyst queries over the base, profiles, rings, scores and blocklist.

Lists of identifiers are taken as DataFrames, so a lookup by a million ids
is a semi join rather than a giant IN list; :func:`ids_frame` turns a
Python list into such a DataFrame for interactive use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringscope.config import FANOUT_OF_KEY
from ringscope.functions.joins import flag_members_of
from ringscope.functions.columns import clean
from ringscope.operators.profiles import BASE_COLUMNS, valid_orders

LOOKUP_KINDS = {
    "member_id": "member_id",
    "phone": "recept_phone",
    "name": "recept_name",
    "device": "device_id",
    "address": "recept_address_detail",
}


def ids_frame(spark: SparkSession, kind: str, values: Iterable) -> DataFrame:
    """A (kind, value) DataFrame of identifiers to look up."""
    rows = [(kind, None if v is None else str(v)) for v in values]
    return spark.createDataFrame(rows, "kind string, value string")


def lookup_identity(base: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Base rows matching any identifier; `identifiers` holds (kind, value)
    with kind one of member_id, phone, name, device, address. Exact match on
    the stored value; each base row once."""
    rows, flags = base, [f"__{kind}" for kind in LOOKUP_KINDS]
    for flag, (kind, column) in zip(flags, LOOKUP_KINDS.items(), strict=True):
        values = identifiers.where(F.col("kind") == kind).select("value")
        rows = flag_members_of(rows.withColumn("__text", F.col(column).cast("string")), "__text", values, flag)
    return rows.where(F.greatest(*flags)).select(*base.columns).distinct()


def ring_drilldown(
    scores: DataFrame, base: DataFrame, ring_ids: DataFrame | None = None, prefixes: DataFrame | None = None
) -> DataFrame:
    """Base profiles of chosen rings (`ring_ids`: column ring_id), or of ring
    members at chosen address prefixes (`prefixes`: column prefix, only
    those rows). With neither, every ring."""
    rings = scores.select("circle_id", "circle_size", "score", F.col("circle_memberid").alias("member_id")).distinct()
    rows = base.select(*BASE_COLUMNS)
    if prefixes is not None:
        p = prefixes.select(F.col("prefix").alias("recept_address_same")).distinct()
        rows = rows.join(p, "recept_address_same", "left_semi")
    elif ring_ids is not None:
        rings = rings.join(ring_ids.select(F.col("ring_id").alias("circle_id")).distinct(), "circle_id", "left_semi")
    return rings.join(rows, "member_id").select(
        "circle_id", "circle_size", "score", *BASE_COLUMNS
    ).distinct()


def run_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct members flagged by each of two detector versions and by both."""
    ma = a.select("member_id").distinct()
    mb = b.select("member_id").distinct()
    counts = [
        ma.agg(F.count(F.lit(1)).alias("in_a")),
        mb.agg(F.count(F.lit(1)).alias("in_b")),
        ma.join(mb, "member_id").agg(F.count(F.lit(1)).alias("both")),
    ]
    return counts[0].crossJoin(counts[1]).crossJoin(counts[2])


def run_dropped(profiles: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Profile rows of members flagged by the old version only."""
    dropped = old.select("member_id").distinct().join(new.select("member_id"), "member_id", "left_anti")
    return profiles.join(dropped, "member_id", "left_semi").distinct()


def address_hotspots(profiles: DataFrame, rings: DataFrame) -> DataFrame:
    """Per address prefix: distinct active members and distinct ring members."""
    flagged = rings.select("member_id").distinct().withColumn("__ring", F.lit(True))
    rows = profiles.where(F.col("recept_address_same").isNotNull()).select("recept_address_same", "member_id")
    joined = rows.join(flagged, "member_id", "left")
    return joined.groupBy("recept_address_same").agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct(F.when(F.col("__ring"), F.col("member_id"))).alias("suspects"),
    )


def cohort_counts(detector_rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Distinct members entering the detector per UTC registration year."""
    rows = detector_rows
    if ids is not None:
        rows = rows.join(ids.select("member_id").distinct(), "member_id", "left_semi")
    return rows.groupBy(F.year("register_time").alias("year")).agg(F.count_distinct("member_id").alias("members"))


def suspect_orders(
    scores: DataFrame,
    orders: DataFrame,
    allowed_members: DataFrame,
    ring_ids: DataFrame | None = None,
    register_from: dt.date | None = None,
    register_to: dt.date | None = None,
) -> DataFrame:
    """Valid orders of ring members not on the member allowlist, optionally
    for chosen rings or a registration date range (inclusive)."""
    s = scores.select("circle_id", "circle_memberid", "register_time")
    if ring_ids is not None:
        s = s.join(ring_ids.select(F.col("ring_id").alias("circle_id")).distinct(), "circle_id", "left_semi")
    if register_from is not None:
        s = s.where(F.to_date("register_time") >= F.lit(register_from))
    if register_to is not None:
        s = s.where(F.to_date("register_time") <= F.lit(register_to))
    allowed = allowed_members.select(F.col("member_id").alias("circle_memberid")).where(
        F.col("circle_memberid").isNotNull()
    )
    s = s.distinct().join(allowed, "circle_memberid", "left_anti")
    o = orders.where(valid_orders(orders)).select(
        F.col("member_id").alias("circle_memberid"),
        "order_no",
        "sale_time",
        "recept_name",
        "recept_phone",
        "recept_address_detail",
        "need_money",
    )
    return (
        s.join(o, "circle_memberid")
        .select(
            "circle_id",
            F.col("circle_memberid").alias("member_id"),
            "register_time",
            "order_no",
            "sale_time",
            "recept_name",
            "recept_phone",
            "recept_address_detail",
            "need_money",
        )
        .distinct()
    )


def primary_recipient(suspects: DataFrame, orders: DataFrame) -> DataFrame:
    """Most-used plausible recipient name of each 'high' suspect: names of
    two or more characters that are not a surname plus an honorific; ties to
    the smallest name."""
    high = suspects.where(F.col("level") == "high").select(F.col("member_id").cast("bigint").alias("member_id")).distinct()
    names = orders.select("member_id", "order_no", F.trim("recept_name").alias("recept_name")).where(
        (F.length("recept_name") > 1) & ~F.col("recept_name").rlike("^.(先生|女士)$")
    )
    uses = (
        names.join(high, "member_id", "left_semi")
        .groupBy("member_id", "recept_name")
        .agg(F.count_distinct("order_no").alias("uses"))
    )
    best = uses.groupBy("member_id").agg(F.min(F.struct((-F.col("uses")).alias("n"), "recept_name", "uses")).alias("__b"))
    return best.select("member_id", F.col("__b.recept_name").alias("recept_name"), F.col("__b.uses").alias("uses"))


def ring_key_breakdown(suspect_order_rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Members per device inside each ring, or per recipient name where the
    ring member's device is missing."""
    devices = scores.select(F.col("circle_id"), F.col("circle_memberid").alias("member_id"), "device_id").distinct()
    rows = suspect_order_rows.join(devices, ["circle_id", "member_id"])
    kind = F.when(F.col("device_id").isNotNull(), F.lit("device")).otherwise(F.lit("name"))
    value = F.when(F.col("device_id").isNotNull(), F.col("device_id")).otherwise(F.col("recept_name"))
    return rows.groupBy("circle_id", kind.alias("value_kind"), value.alias("value")).agg(
        F.count_distinct("member_id").alias("members")
    )


def member_funnel(members: DataFrame, orders: DataFrame, detector_rows: DataFrame, blocklist: DataFrame) -> DataFrame:
    """One row: members, never bought, bought (split by ECP flag), modelled
    and blocked."""
    m = members.select("member_id", "ecp_ind").distinct()
    buyers = orders.where(valid_orders(orders)).select("member_id").distinct().withColumn("__buyer", F.lit(True))
    modelled = detector_rows.select("member_id").distinct().withColumn("__modelled", F.lit(True))
    blocked = (
        blocklist.select(F.col("member_id").alias("__bid")).distinct().withColumn("__blocked", F.lit(True))
    )
    flags = (
        m.join(buyers, "member_id", "left")
        .join(modelled, "member_id", "left")
        .join(blocked, F.col("member_id").cast("string") == F.col("__bid"), "left")
    )
    buyer = F.coalesce("__buyer", F.lit(False))
    return flags.agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct(F.when(~buyer, F.col("member_id"))).alias("never_bought"),
        F.count_distinct(F.when(buyer, F.col("member_id"))).alias("buyers"),
        F.count_distinct(F.when(buyer & (F.col("ecp_ind") == 0), F.col("member_id"))).alias("buyers_ecp0"),
        F.count_distinct(
            F.when(buyer & ~F.coalesce(F.col("ecp_ind") == 0, F.lit(False)), F.col("member_id"))
        ).alias("buyers_ecp_other"),
        F.count_distinct(F.when(F.col("__modelled"), F.col("member_id"))).alias("modelled"),
        F.count_distinct(F.when(F.col("__blocked"), F.col("member_id"))).alias("blocked"),
    )


def level_distribution(members: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Members and blocked members per membership level."""
    blocked = blocklist.select(F.col("member_id").alias("__bid")).distinct().withColumn("__blocked", F.lit(True))
    joined = members.select("member_id", "member_level_id").join(
        blocked, F.col("member_id").cast("string") == F.col("__bid"), "left"
    )
    return joined.groupBy("member_level_id").agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct(F.when(F.col("__blocked"), F.col("member_id"))).alias("blocked"),
    )


def seed_expansion(base: DataFrame, seeds: DataFrame) -> DataFrame:
    """One hop from seed members (column member_id) to base rows sharing a
    recipient name, an address, or both from the same seed row. The rows of
    `base` are distinct, and so are those found.

    A seed can match a base row through many of its own rows. Which of them
    reports the match is settled within the joins, since a common name has far too
    many matches to remove repeated ones afterwards."""
    seed_rows = (
        base.join(seeds.select("member_id").distinct(), "member_id", "left_semi")
        .select(
            F.col("member_id").alias("seed_member_id"),
            F.trim(clean("recept_name")).alias("__sn"),
            F.trim(clean("recept_address_detail")).alias("__sa"),
        )
        .distinct()
    )
    rows = base.select(*BASE_COLUMNS).withColumns(
        {"__n": F.trim("recept_name"), "__a": F.trim("recept_address_detail")}
    )

    def sharing(shared: str, other: str) -> DataFrame:
        """Base rows with each seed row of the same `shared` field: __same says whether
        `other` is the same too, __reports whether this seed row is the one that
        reports a match on `shared` alone: the first whose `other` differs."""
        w = Window.partitionBy("seed_member_id", f"__s{shared}").orderBy(F.col(f"__s{other}").asc_nulls_first())
        ranked = seed_rows.where(F.col(f"__s{shared}").isNotNull()).withColumns(
            {"__rank": F.row_number().over(w), "__before": F.lag(f"__s{other}").over(w)}
        )
        same = F.coalesce(F.col(f"__{other}") == F.col(f"__s{other}"), F.lit(False))
        second = (F.col("__rank") == 2) & F.coalesce(F.col(f"__{other}") == F.col("__before"), F.lit(False))
        return rows.join(ranked, F.col(f"__{shared}") == F.col(f"__s{shared}")).withColumns(
            {"__same": same, "__reports": ~same & ((F.col("__rank") == 1) | second)}
        )

    by_name = sharing("n", "a").where("__same or __reports").select(
        "seed_member_id", F.when(F.col("__same"), F.lit("both")).otherwise(F.lit("name")).alias("match_kind"), *BASE_COLUMNS
    )
    by_address = sharing("a", "n").where("__reports").select("seed_member_id", F.lit("address").alias("match_kind"), *BASE_COLUMNS)
    return by_name.unionByName(by_address)


def discount_ratio(orders: DataFrame, members: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Valid orders of chosen members with total discount over last paid."""
    m = members.select("member_id", "online_total_discount_amt", "online_last_need_amt")
    if ids is not None:
        m = m.join(ids.select("member_id").distinct(), "member_id", "left_semi")
    o = orders.where(valid_orders(orders)).select("member_id", "order_no", "sale_time", "need_money")
    ratio = F.when(
        F.col("online_last_need_amt").isNull() | (F.col("online_last_need_amt") == 0), F.lit(None).cast("double")
    ).otherwise(
        F.try_divide(F.col("online_total_discount_amt").cast("double"), F.col("online_last_need_amt").cast("double"))
    )
    return (
        o.join(m, "member_id")
        .select(
            "member_id",
            "order_no",
            "sale_time",
            "need_money",
            "online_total_discount_amt",
            "online_last_need_amt",
            ratio.alias("ratio"),
        )
        .distinct()
    )


def key_coverage(profiles: DataFrame, keys: Iterable[str] = FANOUT_OF_KEY) -> DataFrame:
    """Coverage of linking keys among active profiles, one row for each key,
    from one pass over the profiles."""
    keys = list(keys)
    entries = [F.struct(F.lit(k).alias("key_name"), F.col(k).cast("string").alias("value"), F.col(FANOUT_OF_KEY[k]).cast("bigint").alias("fanout")) for k in keys]
    present = F.col("value").isNotNull()
    crowded = present & (F.col("fanout") > 2)
    found = profiles.select("member_id", F.inline(F.array(*entries))).groupBy("key_name").agg(
        F.count_distinct("value").alias("values"),
        F.count_distinct(F.when(present, F.col("member_id"))).alias("with_key"),
        F.count_distinct(F.when(~present, F.col("member_id"))).alias("without_key"),
        F.count_distinct(F.when(crowded, F.col("value"))).alias("crowded_values"),
        F.count_distinct(F.when(crowded, F.col("member_id"))).alias("crowded_members"),
    )
    names = profiles.sparkSession.createDataFrame([(k,) for k in keys], "key_name string")
    return names.join(found, "key_name", "left").fillna(0)


def cohort_rings(rings: DataFrame, members: DataFrame, year: int, month: int, size_over: int = 8) -> DataFrame:
    """Rings with more than `size_over` members registered in one month."""
    cohort = members.where(
        (F.year("register_time") == year) & (F.month("register_time") == month)
    ).select("member_id")
    return (
        rings.join(cohort, "member_id", "left_semi")
        .groupBy("ring_id", "ring_size")
        .agg(F.count_distinct("member_id").alias("cohort_members"))
        .where(F.col("cohort_members") > size_over)
        .select("ring_id", "ring_size", "cohort_members")
    )
