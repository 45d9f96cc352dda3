"""Case work on rings: why suspects are blocked or free, what became of their
orders, and whom and what they lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.functions.columns import ts_text
from ringscope.functions.joins import flag_members_of
from ringscope.operators.audit import lookup_identity
from ringscope.operators.blocklist import EXEMPT_COLUMNS, SEVERE

DECISION_COLUMNS = (
    "circle_id", "circle_size", "score", "member_id", "recept_phone", "recept_name", "recept_address_detail", "ip", "device_id", "register_time", "level",
)
EXEMPT_FLAGS = dict(zip(EXEMPT_COLUMNS, ("phone_exempt", "member_exempt", "address_exempt", "device_exempt"), strict=True))
MEMBER_FACTS = ("register_time",) + tuple(
    f"online_{which}_{fact}" for which in ("last", "first", "total") for fact in ("sale_time", "sale_amt", "discount_amt", "need_amt") if (which, fact) != ("total", "sale_time")
)


def blocklist_decisions(suspects: DataFrame, phone_allowlist: DataFrame, allowed_members: DataFrame, exemptions: DataFrame, identifiers: DataFrame | None = None) -> DataFrame:
    """Every suspect contact with each rule that frees it as a flag of its own,
    and blocked where none does. The blocked rows are those the blocklist
    publishes. `identifiers`, rows (kind, value), picks suspects to look at."""
    rows = suspects.withColumn("register_time", ts_text("register_time")).select(*DECISION_COLUMNS).distinct()
    if identifiers is not None:
        rows = lookup_identity(rows, identifiers)
    rows = rows.withColumns({"not_severe": ~F.coalesce(F.col("level") == SEVERE, F.lit(False)), "no_phone": F.col("recept_phone").isNull()})
    rows = flag_members_of(rows, "recept_phone", phone_allowlist.select("white_phone"), "phone_allowed")
    rows = flag_members_of(rows, "member_id", allowed_members.select(F.col("member_id").cast("string")), "member_allowed")
    for column, flag in EXEMPT_FLAGS.items():
        exempt = exemptions.select(F.col(column).cast("string").alias(column)).where(F.col(column) != "")
        rows = flag_members_of(rows, column, exempt, flag)
    flags = ["not_severe", "no_phone", "phone_allowed", "member_allowed", *EXEMPT_FLAGS.values()]
    return rows.select(*DECISION_COLUMNS, *flags, (~F.greatest(*flags)).alias("blocked"))


def interception_outcomes(abnormal_orders: DataFrame, orders: DataFrame, scores: DataFrame, code: str = "123") -> DataFrame:
    """Intercepted orders per ring and follow-up action, to tell confirmed rings
    from false alarms. Orders of members in no ring have a null ring."""
    intercepted = abnormal_orders.where(F.col("abn_code") == code).select("order_no", "follow_up_action").distinct()
    known = orders.select("order_no", "member_id", "need_money").dropDuplicates(["order_no"])
    rings = scores.select(F.col("circle_memberid").alias("__member"), "circle_id", "circle_size").distinct()
    rows = intercepted.join(known, "order_no", "left").join(rings, F.col("member_id") == F.col("__member"), "left")
    return rows.groupBy("circle_id", "circle_size", "follow_up_action").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("member_id").alias("members"),
        F.sum("need_money").cast("decimal(28,2)").alias("need_money"),
    )


def valid_orders(orders: DataFrame) -> DataFrame:
    """Online orders that count, each once."""
    return orders.where("online_order_ind = '1' and order_va_ind = '1'").dropDuplicates(["order_no"])


def neighbour_orders(reached: DataFrame, rings: DataFrame, orders: DataFrame, order_lines: DataFrame, members: DataFrame) -> DataFrame:
    """All valid orders, with their goods, of the members in `reached`: those who
    share a recipient name or address with a ring member, ring members included."""
    people = reached.select("member_id").where("member_id is not null").distinct()
    people = flag_members_of(people, "member_id", rings.select("member_id"), "in_ring")
    facts = members.select("member_id", F.col("mobile").alias("register_phone"), *MEMBER_FACTS)
    lines = order_lines.select("order_no", "order_detail_no", "goods_name", F.col("sale_sum").alias("goods_salesum")).dropDuplicates(["order_detail_no"])
    bought = valid_orders(orders).join(people, "member_id").join(lines, "order_no", "left").join(facts, "member_id", "left")
    return bought.select(
        "member_id", "in_ring", "order_no", "order_detail_no", "order_source", "goods_name", "goods_salesum", "sale_time", "need_money",
        "recept_name", "recept_address_detail", "recept_phone", "register_phone", *MEMBER_FACTS,
    )


def goods_ring_share(orders: DataFrame, order_lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Each product's quantity and buyers, in all and in rings, and the share of
    its quantity that rings bought. Orders without a member count in quantity only."""
    sold = flag_members_of(valid_orders(orders).select("order_no", "member_id"), "member_id", scores.select("circle_memberid"), "in_ring")
    lines = order_lines.select("order_no", "order_detail_no", "goods_code", "sale_sum").dropDuplicates(["order_detail_no"])
    # A member's purchases of a product are summed first, so that a product
    # that everyone buys isn't counted in one task.
    buyers = sold.join(lines, "order_no").groupBy("goods_code", "member_id", "in_ring").agg(F.sum("sale_sum").alias("bought"))
    ring = F.when(F.col("in_ring"), F.col("bought"))
    totals = buyers.groupBy("goods_code").agg(
        F.sum("bought").alias("quantity"),
        F.coalesce(F.sum(ring), F.lit(0)).alias("ring_quantity"),
        F.count("member_id").alias("buyers"),
        F.count(F.when(F.col("in_ring"), F.col("member_id"))).alias("ring_buyers"),
    )
    return totals.withColumn("ring_share", F.try_divide(F.col("ring_quantity").cast("double"), F.col("quantity").cast("double")))
