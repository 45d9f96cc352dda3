"""Legacy ring scoring: registration, spend and coupon parts computed from
ring members' orders and coupon claims, and a phone-area spread score.

Division by zero gives NULL (``try_divide``), as the scores expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringscope.functions.columns import second_of_day
from ringscope.functions.scaling import minmax_scale

LEGACY_SCORE_COLUMNS = (
    "circle_id",
    "circle_size",
    "score",
    "circle_memberid",
    "register_time",
    "ip",
    "device_id",
    "recept_address_same",
    "recept_address_detail",
    "recept_name",
    "recept_phone",
    "register_phone",
    "register_score",
    "salemoney_score",
    "coupon_score",
)


def ring_coupon_facts(
    rings: DataFrame, orders: DataFrame, identity: DataFrame, members: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Ring members with their profile orders (inner), every coupon claim
    (left), resolved device and registration time; distinct."""
    ring_members = rings.select("ring_id", "ring_size", "member_id")
    o = orders.select("member_id", "sale_time", "need_money", "ticket_money")
    c = coupons.select("member_id", "acquire_time")
    d = identity.select("member_id", "device_id").distinct()
    r = members.select("member_id", "register_time")
    return (
        ring_members.join(o, "member_id")
        .join(c, "member_id", "left")
        .join(d, "member_id", "left")
        .join(r, "member_id", "left")
        .select(
            "ring_id",
            "ring_size",
            "member_id",
            "device_id",
            "acquire_time",
            "sale_time",
            "need_money",
            "ticket_money",
            "register_time",
        )
        .distinct()
    )


def _scaled(raw: DataFrame, raw_col: str, out: str) -> DataFrame:
    scaled = minmax_scale(raw.withColumn(out, F.col(raw_col)), [out], constant=None, range_places=None)
    return scaled.select("ring_id", raw_col, out)


def legacy_register_score(facts: DataFrame) -> DataFrame:
    """log10(ring size) / ((devices + days) * s), s the mean over
    registration days of the second-of-day deviation (9999 for a
    one-member day, 1 when s is 0); min-max scaled over rings."""
    rows = facts.where(F.col("register_time").isNotNull()).withColumn("__d", F.to_date("register_time"))
    daily = rows.groupBy("ring_id", "__d").agg(
        F.count_distinct("member_id").alias("__m"), F.stddev_pop(second_of_day("register_time")).alias("__sd")
    )
    daily = daily.withColumn("__sd", F.when(F.col("__m") == 1, F.lit(9999.0)).otherwise(F.col("__sd")))
    spread = daily.groupBy("ring_id").agg(F.avg("__sd").alias("__s"), F.count(F.lit(1)).alias("__days"))
    devices = rows.groupBy("ring_id", "ring_size").agg(F.count_distinct("device_id").alias("__devices"))
    s = F.when(F.col("__s") == 0, F.lit(1.0)).otherwise(F.col("__s"))
    raw = devices.join(spread, "ring_id").select(
        "ring_id",
        F.try_divide(
            F.log10(F.col("ring_size").cast("double")), (F.col("__devices") + F.col("__days")) * s
        ).alias("raw_register_score"),
    )
    return _scaled(raw, "raw_register_score", "register_score")


def legacy_spend_score(facts: DataFrame) -> DataFrame:
    """2^(mean daily mean r - mean daily deviation of r), r the share of each
    order paid rather than covered by vouchers; min-max scaled over rings."""
    r = F.try_divide(F.col("need_money"), F.col("ticket_money") + F.col("need_money")).cast("double")
    per_member = (
        facts.withColumn("__r", r)
        .groupBy("ring_id", F.to_date("sale_time").alias("__d"), "member_id")
        .agg(F.avg("__r").alias("__mr"))
    )
    daily = per_member.groupBy("ring_id", "__d").agg(
        F.avg("__mr").alias("__a"), F.stddev_pop("__mr").alias("__b")
    )
    raw = daily.groupBy("ring_id").agg(
        F.pow(F.lit(2.0), F.avg("__a") - F.avg("__b")).alias("raw_spend_score")
    )
    return _scaled(raw, "raw_spend_score", "spend_score")


def legacy_coupon_score(facts: DataFrame) -> DataFrame:
    """Per claim day: a = m / sd(claim second), b = m / sd(sale second),
    g = |distinct claim times - m|; raw = (mean a + mean b) / mean g;
    min-max scaled over rings."""
    rows = facts.where(F.col("acquire_time").isNotNull())
    daily = rows.groupBy("ring_id", F.to_date("acquire_time").alias("__d")).agg(
        F.count_distinct("member_id").alias("__m"),
        F.stddev_pop(second_of_day("acquire_time")).alias("__sda"),
        F.stddev_pop(second_of_day("sale_time")).alias("__sds"),
        F.count_distinct("acquire_time").alias("__claims"),
    )
    m = F.col("__m").cast("double")
    daily = daily.select(
        "ring_id",
        F.try_divide(m, F.col("__sda")).alias("__a"),
        F.try_divide(m, F.col("__sds")).alias("__b"),
        F.abs(F.col("__claims") - F.col("__m")).cast("double").alias("__g"),
    )
    raw = daily.groupBy("ring_id").agg(
        F.try_divide(F.avg("__a") + F.avg("__b"), F.avg("__g")).alias("raw_coupon_score")
    )
    return _scaled(raw, "raw_coupon_score", "coupon_score")


def legacy_ring_scores(register: DataFrame, spend: DataFrame, coupon: DataFrame) -> DataFrame:
    """0.2 register + 0.3 coupon + 0.5 spend, min-max scaled over rings that
    have all three parts."""
    parts = register.join(spend, "ring_id").join(coupon, "ring_id").select(
        "ring_id", "register_score", "spend_score", "coupon_score"
    )
    raw = F.lit(0.2) * F.col("register_score") + F.lit(0.3) * F.col("coupon_score") + F.lit(0.5) * F.col("spend_score")
    return minmax_scale(parts.withColumn("score", raw), ["score"], constant=None, range_places=None)


def legacy_ring_member_rows(scores: DataFrame, rings: DataFrame, base: DataFrame, members: DataFrame) -> DataFrame:
    """Scored rings joined to each member's base contact rows."""
    phones = members.select("member_id", F.col("mobile").alias("register_phone"))
    rows = (
        rings.select("ring_id", "ring_size", "member_id")
        .join(scores, "ring_id")
        .join(
            base.select(
                "member_id",
                "register_time",
                "ip",
                "device_id",
                "recept_address_same",
                "recept_address_detail",
                "recept_name",
                "recept_phone",
            ),
            "member_id",
        )
        .join(phones, "member_id", "left")
    )
    return rows.select(
        F.col("ring_id").alias("circle_id"),
        F.col("ring_size").alias("circle_size"),
        "score",
        F.col("member_id").alias("circle_memberid"),
        "register_time",
        "ip",
        "device_id",
        "recept_address_same",
        "recept_address_detail",
        "recept_name",
        "recept_phone",
        "register_phone",
        "register_score",
        F.col("spend_score").alias("salemoney_score"),
        "coupon_score",
    ).distinct()


def phone_area_prefix(phone: str) -> Column:
    """The first seven digits of a phone's national number, by which areas are
    listed: without white space, a '+86' and signs. NULL when shorter."""
    digits = F.regexp_replace(F.regexp_replace(F.trim(phone), r"^\+86", ""), r"[^0-9]", "")
    return F.when(F.length(digits) >= 7, F.substring(digits, 1, 7))


def distinct_areas(phones: DataFrame, phone_areas: DataFrame, name: str) -> DataFrame:
    """(ring_id, name): the distinct areas of each ring's phones, given as
    (ring_id, phone). Prefixes of one city are one area; a phone whose prefix
    isn't listed, or has no known city, counts in none."""
    areas = phone_areas.where("area is not null").dropDuplicates(["phone_prefix"])
    used = phones.select("ring_id", phone_area_prefix("phone").alias("phone_prefix")).distinct().join(areas, "phone_prefix", "left")
    return used.groupBy("ring_id").agg(F.count_distinct("area").alias(name))


def phone_area_score(rings: DataFrame, orders: DataFrame, members: DataFrame, phone_areas: DataFrame) -> DataFrame:
    """log2(2 + distinct recipient phone areas) / log2(2 + distinct registered
    phone areas) of each ring's members, min-max scaled over rings. A ring
    whose orders go to more areas than its members registered in scores
    high."""
    ring_members = rings.select("ring_id", "member_id")
    delivered = ring_members.join(orders.select("member_id", F.col("recept_phone").alias("phone")), "member_id")
    own = ring_members.join(members.select("member_id", F.col("mobile").alias("phone")), "member_id")
    recipient = distinct_areas(delivered, phone_areas, "recipient_areas")
    registered = distinct_areas(own, phone_areas, "registered_areas")
    raw = recipient.join(registered, "ring_id", "full").select(
        "ring_id",
        F.coalesce("recipient_areas", F.lit(0)).alias("recipient_areas"),
        F.coalesce("registered_areas", F.lit(0)).alias("registered_areas"),
    )
    raw = raw.withColumn(
        "raw_area_score",
        F.log2(F.lit(2.0) + F.col("recipient_areas")) / F.log2(F.lit(2.0) + F.col("registered_areas")),
    )
    scaled = minmax_scale(raw.withColumn("area_score", F.col("raw_area_score")), ["area_score"], constant=None, range_places=None)
    return scaled.select("ring_id", "recipient_areas", "registered_areas", "raw_area_score", "area_score")
