"""Profile preparation: identity resolution, the member base, fan-outs and
the daily profiles the detector links.

"Latest row per member" is a rank window over the member that keeps rank 1
only. Spark applies such a limit before it shuffles as well, so each task sends
no more than its own latest rows of a member, and an account with a huge
history never lands in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringscope.config import (
    COMPOSITE_KEYS,
    FANOUT_COLUMNS,
    FANOUT_KEYS,
    FANOUT_OF_KEY,
    IDENTITY_EVENT_CODE,
    VIP_LEVEL,
)
from ringscope.functions.joins import DEFAULT_HOT_WEIGHT, balanced_lookup
from ringscope.functions.columns import address_prefix, clean, composite_key, day_start, on_or_after_day, until_day

MEMBER_FACTS = (
    "ecp_ind",
    "online_last_sale_time",
    "online_last_sale_amt",
    "online_last_discount_amt",
    "online_last_need_amt",
    "online_first_sale_time",
    "online_first_sale_amt",
    "online_first_discount_amt",
    "online_first_need_amt",
    "online_total_sale_amt",
    "online_total_discount_amt",
    "online_total_need_amt",
)
AMOUNT_FACTS = tuple(c for c in MEMBER_FACTS if c.endswith("_amt"))
CONTACT = ("recept_address_detail", "recept_address_same", "recept_name", "recept_phone")
BASE_COLUMNS = (
    ("member_id", "register_time", "ip", "device_id")
    + CONTACT
    + tuple(name for name, _, _ in COMPOSITE_KEYS)
    + MEMBER_FACTS
)
COUPON_FACTS = ("coupon_count", "coupon_last_time", "coupon_last_type")
PROFILE_COLUMNS = BASE_COLUMNS + COUPON_FACTS + tuple(f for f, _ in FANOUT_COLUMNS)
ORDER_COLUMNS = (
    "order_no",
    "parent_order_no",
    "member_id",
    "sale_time",
    "online_order_ind",
    "order_va_ind",
    "order_valid_ind",
    "recept_name",
    "recept_phone",
    "recept_address_detail",
    "order_source",
    "order_type",
    "sale_money_sum",
    "discount_money_sum",
    "need_money",
    "ticket_money",
)


def valid_orders(orders: DataFrame) -> Column:
    """Condition for a valid order: online and valid flags both '1'."""
    return (F.col("online_order_ind") == "1") & (F.col("order_va_ind") == "1")


def _latest(df: DataFrame, member: str, time: str, columns: list[str]) -> DataFrame:
    """Distinct rows at each member's largest non-NULL time, ties kept."""
    rows = df.where(F.col(member).isNotNull() & F.col(time).isNotNull()).select(*columns)
    rank = F.rank().over(Window.partitionBy(member).orderBy(F.col(time).desc()))
    return rows.withColumn("__rank", rank).where("__rank = 1").select(*columns).distinct()


def tracking_identity(track_events: DataFrame, code: str = IDENTITY_EVENT_CODE, distinct: bool = True) -> DataFrame:
    """Distinct identity sightings: events of one exact code with a non-blank
    device, cut to the whole second, with UTC date, hour and minute. Without
    `distinct` repeated ones stay, for steps that remove them later."""
    rows = track_events.where(
        (F.col("event_code") == code) & F.col("device_id").isNotNull() & (F.trim("device_id") != "")
    ).select(
        "member_id",
        "ip",
        "device_id",
        F.date_trunc("second", "event_time").alias("event_time"),
    )
    return (rows.distinct() if distinct else rows).select(
        "member_id",
        "ip",
        "device_id",
        "event_time",
        F.to_date("event_time").alias("event_date"),
        F.hour("event_time").alias("event_hour"),
        F.minute("event_time").alias("event_minute"),
    )


def latest_event_identity(sightings: DataFrame) -> DataFrame:
    """Each member's IP and device at their latest sighting second; ties kept."""
    cols = ["member_id", "ip", "device_id", "event_time"]
    return _latest(sightings.select(*cols), "member_id", "event_time", cols)


def order_identity(
    orders: DataFrame, checkouts: DataFrame, order_lines: DataFrame, from_year: int = 2018, distinct: bool = True
) -> DataFrame:
    """IP (from the checkout) and device (from each line) of online orders
    from `from_year` on, valid or not; distinct, unless a later step sees to that."""
    online = orders.where(
        (F.col("online_order_ind") == "1") & on_or_after_day("sale_time", dt.date(from_year, 1, 1))
    ).select("order_no", "parent_order_no", "member_id", "sale_time")
    ips = checkouts.select(F.col("order_parent_no").alias("parent_order_no"), F.col("user_ip").alias("ip"))
    devices = order_lines.select("order_no", F.col("device_no").alias("device_id"))
    rows = (
        online.join(ips, "parent_order_no", "left")
        .join(devices, "order_no", "left")
        .select("member_id", "ip", "device_id", "sale_time")
    )
    return rows.distinct() if distinct else rows


def latest_order_identity(order_ids: DataFrame) -> DataFrame:
    """Rows at each member's latest order that has a device; ties kept."""
    cols = ["member_id", "ip", "device_id", "sale_time"]
    return _latest(order_ids.where(F.col("device_id").isNotNull()), "member_id", "sale_time", cols)


def resolve_identity(latest_events: DataFrame, latest_orders: DataFrame) -> DataFrame:
    """One IP and device per member: the order's value wins over the tracked
    value field by field. Driven by the tracked rows."""
    e = latest_events.select("member_id", F.col("ip").alias("e_ip"), F.col("device_id").alias("e_dev"))
    o = latest_orders.select("member_id", F.col("ip").alias("o_ip"), F.col("device_id").alias("o_dev"))
    return (
        e.join(o, "member_id", "left")
        .select(
            "member_id",
            F.coalesce("o_ip", "e_ip").alias("ip"),
            F.coalesce("o_dev", "e_dev").alias("device_id"),
        )
        .distinct()
    )


def with_address_prefix(df: DataFrame, address: str = "recept_address_detail", out: str = "prefix") -> DataFrame:
    return df.withColumn(out, address_prefix(address))


def address_prefixes(orders: DataFrame) -> DataFrame:
    """Each distinct delivery address with its street-level prefix."""
    addresses = orders.select("recept_address_detail").distinct()
    return with_address_prefix(addresses)


def normalize_missing(
    df: DataFrame, text: tuple[str, ...] = (), amounts: tuple[str, ...] = (), counts: tuple[str, ...] = ()
) -> DataFrame:
    """Blank or NULL text becomes NULL; NULL amounts become 0.00 and NULL
    counts 0. Times stay NULL when missing."""
    return df.withColumns(
        {
            **{c: clean(c) for c in text},
            **{c: F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)")) for c in amounts},
            **{c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in counts},
        }
    )


def composite_keys(df: DataFrame) -> DataFrame:
    """Add the ten two-field linking keys from cleaned IP, device, phone,
    name and address prefix; a key is NULL when either part is."""
    parts = {
        "ip": clean("ip"),
        "device_id": clean("device_id"),
        "recept_phone": clean("recept_phone"),
        "recept_name": clean("recept_name"),
        "recept_address_same": F.col("recept_address_same"),
    }
    return df.withColumns({name: composite_key(parts[a], parts[b]) for name, a, b in COMPOSITE_KEYS})


def without_composite_keys(df: DataFrame) -> DataFrame:
    return df.drop(*[name for name, _, _ in COMPOSITE_KEYS])


def member_base(orders: DataFrame, identity: DataFrame, members: DataFrame) -> DataFrame:
    """All-history base: distinct delivery contacts of valid orders with the
    member's resolved IP and device, registration, member facts and the ten
    composite linking keys built from cleaned parts. `last_sale_time` is that of
    the member's valid orders with the contact."""
    contacts = orders.where(valid_orders(orders)).groupBy(
        "member_id", "recept_address_detail", "recept_name", "recept_phone"
    ).agg(F.max("sale_time").alias("last_sale_time"))
    ident = identity.select("member_id", clean("ip").alias("ip"), clean("device_id").alias("device_id"))
    facts = members.select("member_id", "register_time", *MEMBER_FACTS)
    base = contacts.join(ident, "member_id", "left").join(facts, "member_id", "left")
    base = composite_keys(base.withColumn("recept_address_same", address_prefix("recept_address_detail")))
    return base.select(*BASE_COLUMNS, "last_sale_time").distinct()


def _bits(days: Sequence[dt.date], seen: Callable[[dt.date], Column]) -> Column:
    """A whole number in which the bit of each day's place is set if `seen` of it."""
    return reduce(add, [F.when(seen(day), F.lit(1 << i)).otherwise(F.lit(0)) for i, day in enumerate(days)])


def member_base_by_day(
    orders: DataFrame, identities: dict[dt.date, DataFrame], members: DataFrame
) -> DataFrame:
    """The rows of `member_base` of several days, each as it was with the orders sold
    until then, in one table without composite keys. Most rows are the same on all
    days, so __days tells on which a row counts, by the bit of the day's place in
    order; `base_of_day` picks one day's."""
    days = sorted(identities)
    contact = ("member_id", "recept_address_detail", "recept_name", "recept_phone")
    sold = lambda day: F.coalesce(until_day("sale_time", day), F.lit(True))
    contacts = orders.where(valid_orders(orders)).groupBy(*contact).agg(
        F.bit_or(_bits(days, sold)).alias("__sold"),
        *[F.max(F.when(until_day("sale_time", day), F.col("sale_time"))).alias(f"__last_{i}") for i, day in enumerate(days)],
    )
    known = reduce(DataFrame.unionByName, [
        identities[day].select("member_id", clean("ip").alias("ip"), clean("device_id").alias("device_id"), F.lit(1 << i).alias("__known"))
        for i, day in enumerate(days)
    ])
    # a member is tracked on all days or on none
    ident = known.groupBy("member_id", "ip", "device_id").agg(F.bit_or("__known").alias("__known"))
    facts = members.select("member_id", "register_time", *MEMBER_FACTS)
    base = contacts.join(ident, "member_id", "left").join(facts, "member_id", "left")
    base = base.withColumn("__days", F.col("__sold").bitwiseAND(F.coalesce("__known", "__sold"))).where("__days != 0")
    lasts = [f"__last_{i}" for i in range(len(days))]
    base = base.withColumn("recept_address_same", address_prefix("recept_address_detail"))
    return base.select(*[c for c in BASE_COLUMNS if c in base.columns], *lasts, "__days").distinct()


def base_of_day(base: DataFrame, place: int) -> DataFrame:
    """`member_base` of the day at `place` among those of `member_base_by_day`."""
    rows = composite_keys(base.where(F.col("__days").bitwiseAND(F.lit(1 << place)) != 0))
    return rows.select(*BASE_COLUMNS, F.col(f"__last_{place}").alias("last_sale_time"))


def shared_keys_by_day(base: DataFrame, n_days: int) -> DataFrame:
    """(key_name, key_value, __members_0, ...): the fan-outs of `key_fanout` for each day of
    `member_base_by_day`. Only the keys that profiles look up are counted, and only
    values that several members share are kept."""
    keys = [k for k in FANOUT_KEYS if k in FANOUT_OF_KEY]
    rows = base.where(F.col("member_id").isNotNull()).withColumns(
        {"recept_phone": clean("recept_phone"), "recept_name": clean("recept_name")}
    )
    parts = [k for k in FANOUT_KEYS if k in rows.columns]
    keyed = composite_keys(rows.select("member_id", "__days", *parts).repartition("member_id"))
    counts = (
        _key_long(keyed, keys, "__days")
        .groupBy("member_id", "key", "key_value")
        .agg(F.bit_or("__days").alias("__days"))
        .groupBy("key", "key_value")
        .agg(*[F.count_if(F.col("__days").bitwiseAND(F.lit(1 << i)) != 0).alias(f"__members_{i}") for i in range(n_days)])
    )
    shared = counts.where(F.greatest(F.lit(0), *[f"__members_{i}" for i in range(n_days)]) > 1)
    return shared.withColumn("key_name", F.get(F.array(*[F.lit(k) for k in keys]), F.col("key"))).drop("key")


def coupon_summary(coupons: DataFrame) -> DataFrame:
    """Per member: distinct claim times, the last claim time and the largest
    coupon type claimed at that time."""
    claims = coupons.where(F.col("acquire_time").isNotNull())
    last = F.max(F.struct(F.col("acquire_time"), F.col("coupon_type"))).alias("__last")
    return claims.groupBy("member_id").agg(
        F.count_distinct("acquire_time").alias("coupon_count"), last
    ).select(
        "member_id",
        "coupon_count",
        F.col("__last.acquire_time").alias("coupon_last_time"),
        F.col("__last.coupon_type").alias("coupon_last_type"),
    )


def _key_long(df: DataFrame, keys=FANOUT_KEYS, *more: str) -> DataFrame:
    """(member_id, key, key_value) of every non-NULL key of each row, after columns in
    `more`; `key` is the key's place in `keys`, which is shorter to shuffle than its name."""
    pairs = F.array(*[F.struct(F.lit(i).alias("key"), F.col(k).cast("string").alias("key_value")) for i, k in enumerate(keys)])
    return df.select("member_id", *more, F.inline(pairs)).where(F.col("key_value").isNotNull())


def key_fanout(base: DataFrame, add_keys: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Distinct members per value of each identity and composite key, with
    phone and name compared after cleaning.

    Rows are gathered by member, so that each member counts once for a value
    before the many keys of a row are shuffled. `add_keys` adds key columns that
    follow from others after that."""
    rows = base.where(F.col("member_id").isNotNull()).withColumns(
        {"recept_phone": clean("recept_phone"), "recept_name": clean("recept_name")}
    )
    given = [k for k in FANOUT_KEYS if k in rows.columns]
    counts = (
        _key_long(add_keys(rows.select("member_id", *given).repartition("member_id")))
        .distinct()
        .groupBy("key", "key_value")
        .agg(F.count(F.lit(1)).alias("members"))
    )
    names = F.array(*[F.lit(k) for k in FANOUT_KEYS])
    return counts.select(F.get(names, F.col("key")).alias("key_name"), "key_value", "members")


def active_contacts(base: DataFrame, window_start: dt.date) -> DataFrame:
    """Base rows whose raw (member, name, address, phone) has a valid order
    dated on or after the window start; rows with a NULL field are never active."""
    known = [F.col(c).isNotNull() for c in ("member_id", "recept_name", "recept_address_detail", "recept_phone")]
    return base.where(reduce(and_, known, on_or_after_day("last_sale_time", window_start))).drop("last_sale_time")


def prepare_profiles(
    base: DataFrame,
    coupons_by_member: DataFrame,
    fanout: DataFrame,
    window_start: dt.date,
) -> DataFrame:
    """Active profiles with cleaned contacts, coupon facts, zeroed missing
    amounts and the eleven all-history fan-outs; `fanout` is `key_fanout` of `base`.
    The composite keys follow from other columns, so they aren't shuffled with them."""
    active = active_contacts(without_composite_keys(base), window_start).withColumns(
        {c: clean(c) for c in ("recept_name", "recept_address_detail", "recept_phone")}
    )
    active = normalize_missing(
        active.join(coupons_by_member, "member_id", "left"),
        amounts=AMOUNT_FACTS,
        counts=("coupon_count", "coupon_last_type"),
    ).distinct()
    return fanout_features(active, fanout, complete=True, add_keys=composite_keys).select(*PROFILE_COLUMNS)


def fanout_features(
    profiles: DataFrame,
    fanout: DataFrame,
    hot_weight: int = DEFAULT_HOT_WEIGHT,
    complete: bool = False,
    add_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Attach the eleven fan-outs. A NULL key falls back to the device fan-out,
    then to the phone fan-out, then 0.

    The keys of a row decide its fan-outs, so they are looked up as narrow rows,
    all in one join, and gathered for each combination of keys; the wide
    profiles are joined once. Values shared by more than `hot_weight` members
    are looked up by broadcast, so they never crowd one task. If `fanout` is
    `complete`, with every key of the profiles in it, the many values that only
    one member has needn't be looked up: a key that isn't found has one.
    `add_keys` adds key columns that follow from others, which then stay out of
    the join."""
    keys = [k for _, k in FANOUT_COLUMNS]
    told_apart = [part for k in keys for part in (F.col(k).isNull(), F.col(k))]
    row = F.struct(F.xxhash64(*told_apart).alias("x"), F.xxhash64(F.lit(1), *told_apart).alias("y"))
    marked = add_keys(profiles).withColumn("__row", row)
    place = {k: f"{i}=" for i, k in enumerate(keys)}
    entries = F.array(*[F.concat(F.lit(place[k]), F.col(k).cast("string")) for k in keys])
    narrow = marked.select("__row", F.explode(entries).alias("__key")).where(F.col("__key").isNotNull())
    table = (fanout.where("members > 1") if complete else fanout).where(F.col("key_name").isin(keys))
    places = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])
    table = table.select(F.concat(places[F.col("key_name")], F.col("key_value")).alias("__value"), "members")
    found = balanced_lookup(narrow, "__key", table, "__value", "members", "__found", "members", hot_weight)
    # most keys have one member, so few rows are left to gather
    gathered = found.where(F.col("__found").isNotNull()).groupBy("__row").agg(
        *[F.max(F.when(F.col("__key").startswith(place[k]), F.col("__found"))).alias(f"__f_{k}") for k in keys]
    )
    count = {k: F.coalesce(f"__f_{k}", F.lit(1).cast("bigint")) if complete else F.col(f"__f_{k}") for k in keys}
    fallback = (
        F.when(F.col("device_id").isNotNull(), count["device_id"])
        .when(F.col("recept_phone").isNotNull(), count["recept_phone"])
        .otherwise(F.lit(0).cast("bigint"))
    )
    fanouts = {
        f: F.when(F.col(k).isNotNull(), count[k]).otherwise(fallback).cast("bigint")
        for f, k in FANOUT_COLUMNS
    }
    joined = add_keys(marked.select(*profiles.columns, "__row").join(gathered, "__row", "left"))
    return joined.withColumns(fanouts).select(*[c for c in marked.columns if c != "__row"], *fanouts.keys())


def profile_orders(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Valid orders of any date whose member and cleaned contact match an
    active profile; duplicates of the source are kept, none added."""
    contact = ["recept_name", "recept_address_detail", "recept_phone"]
    # a contact that isn't blank is the same before and after cleaning
    keys = profiles.select("member_id", *[clean(c).alias(c) for c in contact])
    return orders.where(valid_orders(orders)).join(keys, ["member_id", *contact], "left_semi").select(*ORDER_COLUMNS)


def member_population(members: DataFrame, orders: DataFrame, cut_year: int = 2017) -> DataFrame:
    """Registrations per year up to `cut_year` (month 99), then distinct
    buyers per month."""
    registered = (
        members.where(F.col("register_time") < day_start(dt.date(cut_year + 1, 1, 1)))
        .groupBy(F.year("register_time").alias("year"))
        .agg(F.count_distinct("member_id").alias("members"))
        .select("year", F.lit(99).alias("month"), "members")
    )
    buyers = (
        orders.where(on_or_after_day("sale_time", dt.date(cut_year + 1, 1, 1)))
        .groupBy(F.year("sale_time").alias("year"), F.month("sale_time").alias("month"))
        .agg(F.count_distinct("member_id").alias("members"))
    )
    return registered.unionByName(buyers).select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("members").cast("bigint")
    )


def member_allowlist(
    phone_allowlist: DataFrame, orders: DataFrame, members: DataFrame, vip_level: int = VIP_LEVEL
) -> DataFrame:
    """Members never to block: delivered to or registered with an allowlisted
    phone (exact match), or at the VIP level."""
    phones = phone_allowlist.select("white_phone").distinct()
    by_order = orders.select("member_id", F.col("recept_phone").alias("white_phone")).join(
        phones, "white_phone", "inner"
    )
    by_mobile = members.select("member_id", F.col("mobile").alias("white_phone")).join(
        phones, "white_phone", "inner"
    )
    vip = members.where(F.col("member_level_id") == vip_level).select(
        F.col("mobile").alias("white_phone"), "member_id"
    )
    return (
        by_order.select("white_phone", "member_id")
        .unionByName(by_mobile.select("white_phone", "member_id"))
        .unionByName(vip)
        .distinct()
    )


def order_contacts(
    orders: DataFrame, order_ids: DataFrame, members: DataFrame, sub_orders: DataFrame
) -> DataFrame:
    """Legacy contact table: online orders with their identity, sub-order
    phone and ECP flag, inner joins only; distinct."""
    online = orders.where(F.col("online_order_ind") == "1").select(
        "order_no", "member_id", "sale_time", "recept_name", "recept_address_detail"
    )
    subs = sub_orders.select("order_no", "recept_phone")
    return (
        online.join(order_ids, ["member_id", "sale_time"], "inner")
        .join(members.select("member_id", "ecp_ind"), "member_id", "inner")
        .join(subs, "order_no", "inner")
        .select(
            "member_id",
            "ip",
            "device_id",
            "recept_name",
            "recept_address_detail",
            address_prefix("recept_address_detail").alias("recept_address_same"),
            "recept_phone",
            "ecp_ind",
        )
        .distinct()
    )


def member_model_features(members: DataFrame, coupons: DataFrame) -> DataFrame:
    """Numeric member facts with the mean issue-to-claim delay in seconds and
    the number of distinct coupon codes; members without coupons drop."""
    delay = F.unix_seconds("acquire_time") - F.unix_seconds("create_time")
    per_member = coupons.groupBy("member_id").agg(
        F.avg(delay.cast("double")).alias("claim_delay_s"),
        F.count_distinct("coupon_code").cast("double").alias("coupon_codes"),
    )
    money = (
        "online_first_sale_amt",
        "online_first_discount_amt",
        "online_last_sale_amt",
        "online_last_discount_amt",
        "online_total_sale_amt",
        "online_total_discount_amt",
    )
    return (
        members.join(per_member, "member_id", "inner")
        .select(
            "member_id",
            F.col("member_level_id").cast("bigint").alias("member_level_id"),
            F.col("ecp_ind").cast("bigint").alias("ecp_ind"),
            "register_time",
            F.unix_seconds("online_last_sale_time").alias("online_last_sale_time"),
            F.unix_seconds("online_first_sale_time").alias("online_first_sale_time"),
            *[F.col(c).cast("double").alias(c) for c in money],
            "claim_delay_s",
            "coupon_codes",
        )
        .distinct()
    )
