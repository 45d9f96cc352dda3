"""Blocklist and daily reports.

Allowlists and exemptions are anti joins; their tables are small in
practice, and adaptive execution turns such joins into broadcasts only once
it has measured the real size, so nothing here is broadcast on trust.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.functions.columns import on_day, ts_text
from ringscope.operators.scoring import PART_COLUMNS

SUSPECT_COLUMNS = (
    "circle_id",
    "circle_size",
    "score",
    "member_id",
    "ip",
    "device_id",
    "recept_address_detail",
    "recept_name",
    "recept_phone",
    "register_time",
) + PART_COLUMNS + ("level",)

BLOCKLIST_COLUMNS = (
    "member_id",
    "recept_phone",
    "recept_name",
    "recept_address_detail",
    "ip",
    "device_id",
    "register_time",
    "circle_id",
    "circle_size",
    "level",
)
EXEMPT_COLUMNS = ("recept_phone", "member_id", "recept_address_detail", "device_id")
SEVERE = "severe"
HIGH = "high"


def suspect_levels(scores: DataFrame, orders: DataFrame, members: DataFrame) -> DataFrame:
    """Every ring member of the given score rows with the delivery contacts
    of all their orders and a level: 'severe' for ECP flag 0, else 'high'.
    No score threshold; rows are not made distinct."""
    contacts = orders.select(
        F.col("member_id").alias("__om"), "recept_name", "recept_phone", "recept_address_detail"
    )
    ecp = members.select(F.col("member_id").alias("__mm"), "ecp_ind")
    s = scores.select(
        "circle_id", "circle_size", "score", "circle_memberid", "ip", "device_id", "register_time", *PART_COLUMNS
    )
    rows = s.join(contacts, s.circle_memberid == contacts.__om, "left").join(
        ecp, s.circle_memberid == ecp.__mm, "left"
    )
    level = F.when(F.col("ecp_ind") == 0, F.lit(SEVERE)).otherwise(F.lit(HIGH))
    return rows.select(
        "circle_id",
        "circle_size",
        "score",
        F.col("circle_memberid").cast("string").alias("member_id"),
        "ip",
        "device_id",
        "recept_address_detail",
        "recept_name",
        "recept_phone",
        "register_time",
        *PART_COLUMNS,
        level.alias("level"),
    )


def apply_allowlists(suspects: DataFrame, phone_allowlist: DataFrame, allowed_members: DataFrame) -> DataFrame:
    """Severe suspects with a phone and member id, neither allowlisted
    (exact text match)."""
    rows = suspects.where(
        (F.col("level") == SEVERE) & F.col("recept_phone").isNotNull() & F.col("member_id").isNotNull()
    )
    phones = phone_allowlist.select(F.col("white_phone").alias("recept_phone")).distinct()
    ids = allowed_members.select(F.col("member_id").cast("string").alias("member_id")).distinct()
    kept = rows.join(phones, "recept_phone", "left_anti").join(ids, "member_id", "left_anti")
    return kept.select(*rows.columns)


def apply_exemptions(rows: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Drop rows whose phone, member, address or device equals that column of
    any exemption; NULL and empty exemption values never match."""
    out = rows
    for c in EXEMPT_COLUMNS:
        exempt = (
            exemptions.select(F.col(c).cast("string").alias(c))
            .where(F.col(c).isNotNull() & (F.col(c) != ""))
            .distinct()
        )
        out = out.join(exempt, c, "left_anti")
    return out.select(*rows.columns)


def blocklist_rows(rows: DataFrame) -> DataFrame:
    """Distinct ten-column blocklist rows; registration time as text."""
    return rows.select(
        "member_id",
        "recept_phone",
        "recept_name",
        "recept_address_detail",
        "ip",
        "device_id",
        ts_text("register_time").alias("register_time"),
        "circle_id",
        "circle_size",
        "level",
    ).distinct()


def current_blocklist(history_rows: DataFrame) -> DataFrame:
    """The serving table: history rows with ring id and size as text."""
    return history_rows.select(
        *[
            F.col(c).cast("string").alias(c) if c in ("circle_id", "circle_size") else F.col(c)
            for c in BLOCKLIST_COLUMNS
        ]
    )


def republish_blocklist(history_day: DataFrame, exemptions: DataFrame) -> DataFrame:
    """One stored history day, filtered by the exemptions as they are now."""
    return apply_exemptions(history_day.select(*BLOCKLIST_COLUMNS), exemptions).distinct()


def order_line_details(profile_orders: DataFrame, order_lines: DataFrame, report_day: dt.date) -> DataFrame:
    """Lines of the report day's profile orders with each line's discount."""
    day_orders = profile_orders.where(on_day("sale_time", report_day))
    lines = order_lines.select(
        "order_no", "goods_name", "goods_code", "item_amount", "sale_sum", "sale_price", "order_detail_no"
    )
    discount = (F.col("sale_price") * F.col("sale_sum") - F.col("item_amount")).cast("decimal(18,2)")
    return (
        day_orders.join(lines, "order_no")
        .select(
            "order_no",
            "member_id",
            "recept_name",
            "recept_phone",
            "recept_address_detail",
            "goods_name",
            "goods_code",
            "item_amount",
            discount.alias("detailorder_discount"),
            F.col("sale_sum").alias("goods_salesum"),
            "order_detail_no",
            "sale_money_sum",
            "discount_money_sum",
            "need_money",
            "sale_time",
            "order_source",
            "order_type",
        )
        .distinct()
    )


def daily_suspects(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """The run's ring members with ECP flag 0 and their active contacts,
    joined on member, registration, IP, device and name (NULL equals NULL)."""
    p = profiles.where(F.col("ecp_ind") == 0).select(
        F.col("member_id").alias("__m"),
        F.col("register_time").alias("__r"),
        F.col("ip").alias("__i"),
        F.col("device_id").alias("__d"),
        F.col("recept_name").alias("__n"),
        "recept_phone",
        "recept_address_detail",
    )
    s = scores
    cond = (
        s.circle_memberid.eqNullSafe(p.__m)
        & s.register_time.eqNullSafe(p.__r)
        & s.ip.eqNullSafe(p.__i)
        & s.device_id.eqNullSafe(p.__d)
        & s.recept_name.eqNullSafe(p.__n)
    )
    return (
        s.join(p, cond)
        .select(
            "circle_id",
            "circle_size",
            "score",
            F.col("circle_memberid").alias("member_id"),
            "register_time",
            "ip",
            "device_id",
            "recept_name",
            "recept_phone",
            "recept_address_detail",
        )
        .distinct()
    )


def intercepted_orders(
    abnormal_orders: DataFrame, line_details: DataFrame, blocklist: DataFrame, report_day: dt.date, code: str = "123"
) -> DataFrame:
    """The report day's intercepted orders with their lines, ring and
    follow-up action."""
    abn = abnormal_orders.where(
        (F.col("abn_code") == code) & on_day("create_time", report_day)
    ).select(F.col("order_no").alias("__abn_no"), "abn_log_record", "follow_up_action")
    lines = line_details
    joined = abn.join(lines, abn.__abn_no == lines.order_no, "left")
    blocked = blocklist.select(
        F.col("member_id").alias("__bm"), "circle_id", "circle_size", F.col("device_id").alias("__bd")
    )
    joined = joined.join(blocked, joined.member_id.cast("string") == blocked.__bm, "left")
    return joined.select(
        F.col("circle_id").cast("bigint").alias("circle_id"),
        F.col("circle_size").cast("bigint").alias("circle_size"),
        "member_id",
        F.col("__bd").alias("device_id"),
        F.coalesce("order_no", "__abn_no").alias("order_no"),
        "recept_name",
        "recept_phone",
        "recept_address_detail",
        "goods_name",
        "goods_code",
        "item_amount",
        "detailorder_discount",
        "goods_salesum",
        "order_detail_no",
        "sale_money_sum",
        "discount_money_sum",
        "need_money",
        "sale_time",
        "order_source",
        "order_type",
        "abn_log_record",
        "follow_up_action",
    ).distinct()


def monthly_stats(scores: DataFrame, population: DataFrame, fold_year: int = 2017) -> DataFrame:
    """Suspect share per run month (years up to `fold_year` fold into month
    99): suspects, buyers, share, rings and largest ring; ordered."""
    month = F.when(F.col("year") <= fold_year, F.lit(99)).otherwise(F.col("month"))
    per_month = scores.groupBy(F.col("year").cast("int").alias("year"), month.cast("int").alias("month")).agg(
        F.count_distinct("circle_memberid").alias("suspects"),
        F.count_distinct("circle_id").alias("rings"),
        F.max("circle_size").alias("max_size"),
    )
    return (
        per_month.join(population, ["year", "month"])
        .select(
            "year",
            "month",
            "suspects",
            "members",
            F.try_divide(F.col("suspects").cast("double"), F.col("members").cast("double")).alias("share"),
            "rings",
            "max_size",
        )
        .orderBy("year", "month")
    )


def output_gate(blocklist: DataFrame, min_rows: int = 100) -> DataFrame:
    """One row: the blocklist's row count and whether it exceeds `min_rows`."""
    return blocklist.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", (F.col("rows") > F.lit(min_rows)).alias("ok")
    )


class OutputGateError(RuntimeError):
    """The published blocklist is implausibly small."""
