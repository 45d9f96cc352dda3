"""Ring scoring: ring facts, peak hours, burst, device and purchase scores,
and the combined min-max scaled ring score.

Per-group "best row" choices use a min over a struct (ordered by the
negated count, then the tie-break columns), which Spark aggregates
partially before the shuffle; no window has to hold a whole ring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.functions.columns import clean, second_of_day
from ringscope.functions.scaling import minmax_scale

PART_COLUMNS = (
    "registertime_score",
    "deviceid_score",
    "saletime_score",
    "needmoney_score",
    "discountmoney_score",
)
RING_ORDER_COLUMNS = (
    "ring_id",
    "ring_size",
    "member_id",
    "register_time",
    "device_id",
    "ip",
    "recept_name",
    "recept_phone",
    "recept_address_detail",
    "order_no",
    "sale_time",
    "order_valid_ind",
    "need_money",
    "discount_money_sum",
)


def ring_orders(rings: DataFrame, detector_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Each ring member's profile rows joined to their profile orders on
    member and cleaned contact; distinct."""
    profiles = detector_rows.select(
        "member_id", "register_time", "device_id", "ip", "recept_name", "recept_phone", "recept_address_detail"
    )
    o = orders.select(
        F.col("member_id").alias("__om"),
        clean("recept_name").alias("__on"),
        clean("recept_phone").alias("__op"),
        clean("recept_address_detail").alias("__oa"),
        "order_no",
        "sale_time",
        "order_valid_ind",
        "need_money",
        "discount_money_sum",
    )
    members = rings.select("ring_id", "ring_size", "member_id").join(profiles, "member_id")
    cond = (
        (members.member_id == o.__om)
        & (members.recept_phone == o.__op)
        & (members.recept_name == o.__on)
        & (members.recept_address_detail == o.__oa)
    )
    return members.join(o, cond).select(*RING_ORDER_COLUMNS).distinct()


def peak_hours(facts: DataFrame, kind: str) -> DataFrame:
    """Per ring and UTC day, the hour with most distinct members (among
    hours with more than two), ties to the earliest hour. `kind` 'register'
    uses registration times of all rows; 'sale' sale times of valid rows."""
    if kind == "register":
        rows = facts.select("ring_id", "member_id", "order_no", F.col("register_time").alias("t"))
    elif kind == "sale":
        rows = facts.where(F.col("order_valid_ind") == "1").select(
            "ring_id", "member_id", "order_no", F.col("sale_time").alias("t")
        )
    else:
        raise ValueError(f"unknown peak kind {kind!r}")
    hourly = (
        rows.where(F.col("t").isNotNull())
        .groupBy("ring_id", F.to_date("t").alias("date"), F.hour("t").alias("hour"))
        .agg(F.count_distinct("member_id").alias("members"), F.count_distinct("order_no").alias("orders"))
        .where(F.col("members") > 2)
    )
    best = hourly.groupBy("ring_id", "date").agg(
        F.min(F.struct((-F.col("members")).alias("neg"), "hour", "members", "orders")).alias("__b")
    )
    return best.select(
        F.lit(kind).alias("kind"),
        "ring_id",
        "date",
        F.col("__b.hour").alias("hour"),
        F.col("__b.members").alias("members"),
        F.col("__b.orders").alias("orders"),
    )


def _peak_rows(facts: DataFrame, peaks: DataFrame, time: str) -> DataFrame:
    keyed = facts.withColumns({"__date": F.to_date(time), "__hour": F.hour(time)})
    p = peaks.select("ring_id", F.col("date").alias("__date"), F.col("hour").alias("__hour"))
    return keyed.join(p, ["ring_id", "__date", "__hour"])


def _burst(rows: DataFrame, value_cols: dict[str, object], floor_guard: bool) -> DataFrame:
    """m / (ring_size * s) per value, s the mean of per-hour population
    deviations rounded to 6 places, guarded against 0."""
    per_hour = rows.groupBy("ring_id", "__date", "__hour").agg(
        *[F.stddev_pop(expr).alias(f"__sd_{name}") for name, expr in value_cols.items()]
    )
    means = per_hour.groupBy("ring_id").agg(
        *[F.round(F.avg(f"__sd_{name}"), 6).alias(f"__s_{name}") for name in value_cols]
    )
    members = rows.groupBy("ring_id", "ring_size").agg(F.count_distinct("member_id").alias("__m"))
    out = members.join(means, "ring_id")
    for name in value_cols:
        s = F.col(f"__s_{name}")
        zero = F.floor(s) == 0 if floor_guard else s == 0
        s = F.when(zero, F.lit(0.001)).otherwise(s)
        out = out.withColumn(name, F.try_divide(F.col("__m").cast("double"), F.col("ring_size") * s))
    return out


def register_burst_score(facts: DataFrame, peaks: DataFrame | None = None) -> DataFrame:
    """How many ring members registered in tight peak hours, relative to
    ring size and spread."""
    peaks = peak_hours(facts, "register") if peaks is None else peaks
    rows = _peak_rows(facts, peaks, "register_time")
    return _burst(rows, {"register_score": second_of_day("register_time")}, floor_guard=False).select(
        "ring_id", "register_score"
    )


def device_score(facts: DataFrame) -> DataFrame:
    """m^2 / (ring_size^2 * d) over rows with a device: many members on few
    devices scores high."""
    agg = (
        facts.where(F.col("device_id").isNotNull())
        .groupBy("ring_id", "ring_size")
        .agg(F.count_distinct("member_id").alias("members"), F.count_distinct("device_id").alias("devices"))
    )
    m = F.col("members").cast("double")
    n = F.col("ring_size").cast("double")
    return agg.select(
        "ring_id", F.try_divide(m * m, n * n * F.col("devices")).alias("device_score"), "members", "devices"
    )


def purchase_burst_scores(facts: DataFrame, peaks: DataFrame | None = None) -> DataFrame:
    """Members buying in tight peak sale hours with similar paid and
    discount amounts; every row of a peak hour counts."""
    peaks = peak_hours(facts, "sale") if peaks is None else peaks
    rows = _peak_rows(facts, peaks, "sale_time")
    values = {
        "sale_time_score": second_of_day("sale_time"),
        "need_money_score": F.col("need_money").cast("double"),
        "discount_money_score": F.col("discount_money_sum").cast("double"),
    }
    return _burst(rows, values, floor_guard=True).select("ring_id", *values.keys())


def ring_score(register: DataFrame, devices: DataFrame, purchases: DataFrame) -> DataFrame:
    """Scale each of the five parts over the rings that have all of them,
    weight each 0.2, then scale the sum."""
    parts = (
        register.join(devices.select("ring_id", "device_score"), "ring_id")
        .join(purchases, "ring_id")
        .select(
            "ring_id",
            F.col("register_score").alias("registertime_score"),
            F.col("device_score").alias("deviceid_score"),
            F.col("sale_time_score").alias("saletime_score"),
            F.col("need_money_score").alias("needmoney_score"),
            F.col("discount_money_score").alias("discountmoney_score"),
        )
    )
    scaled = minmax_scale(parts, PART_COLUMNS)
    raw = sum((F.col(c) for c in PART_COLUMNS), F.lit(0.0)) * F.lit(0.2)
    scored = minmax_scale(scaled.withColumn("score", raw), ["score"])
    return scored.select("ring_id", *PART_COLUMNS, "score")


SCORE_COLUMNS = (
    "circle_id",
    "circle_size",
    "score",
    "circle_memberid",
    "register_time",
    "device_id",
    "ip",
    "recept_name",
    "order_num",
) + PART_COLUMNS


def ring_member_scores(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Fourteen-column score rows: ring, member identity, distinct orders and
    the ring's parts; unscored rings keep NULL scores."""
    grouped = facts.groupBy(
        "ring_id", "ring_size", "member_id", "register_time", "device_id", "ip", "recept_name"
    ).agg(F.count_distinct("order_no").alias("order_num"))
    return grouped.join(scores, "ring_id", "left").select(
        F.col("ring_id").alias("circle_id"),
        F.col("ring_size").alias("circle_size"),
        "score",
        F.col("member_id").alias("circle_memberid"),
        "register_time",
        "device_id",
        "ip",
        "recept_name",
        "order_num",
        *PART_COLUMNS,
    )
