"""Profile preparation on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ringscope.operators import profiles as P
from tests.helpers import rows_of, table, ts


def test_tracking_identity_keeps_exact_code_and_real_devices(spark):
    events = table(
        spark,
        "track_events",
        [
            {"member_id": 1, "ip": "a", "device_id": "d1", "event_code": "76", "event_time": ts("2018-04-01 10:00:00.700")},
            {"member_id": 1, "ip": "a", "device_id": "d1", "event_code": "76", "event_time": ts("2018-04-01 10:00:00.100")},
            {"member_id": 1, "ip": "a", "device_id": "d1", "event_code": " 76", "event_time": ts("2018-04-01 11:00:00")},
            {"member_id": 1, "ip": "a", "device_id": "  ", "event_code": "76", "event_time": ts("2018-04-01 12:00:00")},
            {"member_id": None, "ip": None, "device_id": "d2", "event_code": "76", "event_time": None},
        ],
    )
    out = P.tracking_identity(events)
    assert rows_of(out, "member_id", "device_id", "event_time", "event_hour", "event_minute") == sorted(
        [(1, "d1", ts("2018-04-01 10:00:00"), 10, 0), (None, "d2", None, None, None)], key=repr
    )


def test_latest_event_identity_keeps_every_tie(spark):
    sightings = spark.createDataFrame(
        [
            (1, "ip1", "d1", ts("2018-04-01 10:00:00")),
            (1, "ip2", "d2", ts("2018-04-01 10:00:00")),
            (1, "ip3", "d3", ts("2018-03-01 10:00:00")),
            (2, None, "d4", None),
            (None, "ip", "d5", ts("2018-05-01 10:00:00")),
        ],
        "member_id bigint, ip string, device_id string, event_time timestamp",
    )
    out = P.latest_event_identity(sightings)
    assert rows_of(out, "member_id", "device_id") == [(1, "d1"), (1, "d2")]


def test_resolve_identity_order_wins_field_by_field(spark):
    schema = "member_id bigint, ip string, device_id string, t timestamp"
    events = spark.createDataFrame([(1, "ev-ip", "ev-dev", ts("2018-04-01 00:00:00"))], schema).withColumnRenamed(
        "t", "event_time"
    )
    orders = spark.createDataFrame(
        [(1, None, "ord-dev", ts("2018-04-02 00:00:00")), (2, "o-ip", "o-dev", ts("2018-04-02 00:00:00"))], schema
    ).withColumnRenamed("t", "sale_time")
    out = P.resolve_identity(events, orders)
    # member 2 has an order but no sighting, so no row
    assert rows_of(out) == [(1, "ev-ip", "ord-dev")]


def test_order_identity_joins_checkout_and_lines(spark):
    orders = table(
        spark,
        "shop_orders",
        [
            {"order_no": 10, "parent_order_no": 100, "member_id": 1, "sale_time": ts("2018-03-01 00:00:00"), "online_order_ind": "1"},
            {"order_no": 10, "parent_order_no": 100, "member_id": 1, "sale_time": ts("2018-03-01 00:00:00"), "online_order_ind": "1"},
            {"order_no": 11, "parent_order_no": 101, "member_id": 1, "sale_time": ts("2017-12-31 23:59:59"), "online_order_ind": "1"},
            {"order_no": 12, "parent_order_no": 102, "member_id": 2, "sale_time": ts("2018-03-02 00:00:00"), "online_order_ind": "0"},
            {"order_no": 13, "parent_order_no": 103, "member_id": 3, "sale_time": ts("2018-03-03 00:00:00"), "online_order_ind": "1"},
        ],
    )
    checkouts = table(spark, "checkouts", [{"order_parent_no": 100, "user_ip": "ip100"}])
    lines = table(
        spark,
        "order_lines",
        [
            {"order_no": 10, "order_detail_no": "10-1", "device_no": "dA"},
            {"order_no": 10, "order_detail_no": "10-2", "device_no": "dB"},
        ],
    )
    out = P.order_identity(orders, checkouts, lines)
    assert rows_of(out, "member_id", "ip", "device_id") == [(1, "ip100", "dA"), (1, "ip100", "dB"), (3, None, None)]


def test_address_prefix_cases(spark):
    df = spark.createDataFrame(
        [("甲市 乙区 丙路26号",), ("26 Main St",), ("No.5 甲路",), ("丙市 丁路１２号",), ("   ",), (None,)], "a string"
    )
    out = df.select("a", P.address_prefix("a").alias("p")).collect()
    got = {r["a"]: r["p"] for r in out}
    assert got["甲市 乙区 丙路26号"] == "甲市 乙区 丙路"
    assert got["26 Main St"] is None
    assert got["No.5 甲路"] is None
    # full-width digits do not stop the prefix
    assert got["丙市 丁路１２号"] == "丙市 丁路１２号"
    assert got["   "] is None and got[None] is None


def test_composite_keys_keep_parts_apart(spark):
    from ringscope.functions.columns import composite_key

    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None)], "x string, y string")
    keys = [r["k"] for r in df.select(composite_key("x", "y").alias("k")).collect()]
    assert keys[0] != keys[1] and keys[2] is None


def test_coupon_summary_counts_distinct_seconds_and_largest_type(spark):
    coupons = table(
        spark,
        "coupons",
        [
            {"member_id": 1, "coupon_code": "a", "coupon_type": 1, "acquire_time": ts("2018-04-01 10:00:00")},
            {"member_id": 1, "coupon_code": "b", "coupon_type": 3, "acquire_time": ts("2018-04-01 10:00:00")},
            {"member_id": 1, "coupon_code": "c", "coupon_type": None, "acquire_time": ts("2018-04-02 10:00:00")},
            {"member_id": 1, "coupon_code": "d", "coupon_type": 2, "acquire_time": ts("2018-04-02 10:00:00")},
            {"member_id": 2, "coupon_code": "e", "coupon_type": None, "acquire_time": ts("2018-04-02 10:00:00")},
            {"member_id": 3, "coupon_code": "f", "coupon_type": 4, "acquire_time": None},
        ],
    )
    out = rows_of(P.coupon_summary(coupons))
    assert out == [(1, 2, ts("2018-04-02 10:00:00"), 2), (2, 1, ts("2018-04-02 10:00:00"), None)]


def test_fanout_fallback_uses_device_then_phone(spark):
    from ringscope.config import COMPOSITE_KEYS

    keys = ["ip", "device_id", "recept_phone", "recept_name", "recept_address_same"] + [k for k, _, _ in COMPOSITE_KEYS]
    rows = [
        # IP missing, device shared by four members
        {"member_id": 1, "device_id": "d", "recept_phone": "ph1"},
        # device missing, phone present
        {"member_id": 2, "ip": "ip2", "recept_phone": "ph2"},
        # device and phone missing
        {"member_id": 3, "ip": "ip3"},
    ]
    profiles = spark.createDataFrame(
        [tuple([r["member_id"]] + [r.get(k) for k in keys]) for r in rows],
        "member_id bigint, " + ", ".join(f"{k} string" for k in keys),
    )
    fanout = spark.createDataFrame(
        [("device_id", "d", 4), ("recept_phone", "ph1", 1), ("recept_phone", "ph2", 2), ("ip", "ip2", 5), ("ip", "ip3", 6)],
        "key_name string, key_value string, members bigint",
    )
    out = {r["member_id"]: r for r in P.fanout_features(profiles, fanout).collect()}
    assert out[1]["ipmemnum"] == 4 and out[1]["ipphonenum"] == 4 and out[1]["devmemnum"] == 4
    assert out[1]["phonememnum"] == 1
    assert out[2]["devmemnum"] == 2 and out[2]["ipmemnum"] == 5 and out[2]["namememnum"] == 2
    assert out[3]["devmemnum"] == 0 and out[3]["phonememnum"] == 0 and out[3]["ipmemnum"] == 6


def test_member_allowlist_is_exact(spark):
    allow = spark.createDataFrame([("111",), ("222 ",)], "white_phone string")
    orders = table(spark, "shop_orders", [{"order_no": 1, "member_id": 5, "recept_phone": "111"}, {"order_no": 2, "member_id": 6, "recept_phone": "222"}])
    members = table(
        spark,
        "members",
        [
            {"member_id": 7, "mobile": "222 ", "member_level_id": 10},
            {"member_id": 8, "mobile": None, "member_level_id": 40},
            {"member_id": 9, "mobile": "333", "member_level_id": 20},
        ],
    )
    out = rows_of(P.member_allowlist(allow, orders, members))
    assert out == sorted([("111", 5), ("222 ", 7), (None, 8)], key=repr)


def test_member_population_folds_old_years(spark):
    members = table(
        spark,
        "members",
        [
            {"member_id": 1, "member_level_id": 10, "register_time": ts("2016-05-01 00:00:00")},
            {"member_id": 2, "member_level_id": 10, "register_time": ts("2016-07-01 00:00:00")},
            {"member_id": 3, "member_level_id": 10, "register_time": ts("2018-01-01 00:00:00")},
        ],
    )
    orders = table(
        spark,
        "shop_orders",
        [
            {"order_no": 1, "member_id": 1, "sale_time": ts("2018-04-01 00:00:00")},
            {"order_no": 2, "member_id": 1, "sale_time": ts("2018-04-02 00:00:00")},
            {"order_no": 3, "member_id": None, "sale_time": ts("2018-04-02 00:00:00")},
            {"order_no": 4, "member_id": 2, "sale_time": ts("2017-04-02 00:00:00")},
        ],
    )
    out = rows_of(P.member_population(members, orders))
    assert out == [(2016, 99, 2), (2018, 4, 1)]


def test_profile_orders_keep_source_copies(spark):
    orders = table(
        spark,
        "shop_orders",
        [
            {"order_no": 1, "member_id": 1, "online_order_ind": "1", "order_va_ind": "1", "recept_name": " n ", "recept_phone": "p", "recept_address_detail": "a"},
            {"order_no": 1, "member_id": 1, "online_order_ind": "1", "order_va_ind": "1", "recept_name": " n ", "recept_phone": "p", "recept_address_detail": "a"},
            {"order_no": 2, "member_id": 1, "online_order_ind": "1", "order_va_ind": "1", "recept_name": " ", "recept_phone": "p", "recept_address_detail": "a"},
            {"order_no": 3, "member_id": 1, "online_order_ind": "1", "order_va_ind": "0", "recept_name": " n ", "recept_phone": "p", "recept_address_detail": "a"},
        ],
    )
    profiles = spark.createDataFrame(
        [(1, " n ", "a", "p"), (1, " n ", "a", "p")], "member_id bigint, recept_name string, recept_address_detail string, recept_phone string"
    )
    out = P.profile_orders(orders, profiles)
    assert sorted(r["order_no"] for r in out.collect()) == [1, 1]


def test_member_model_features_drops_members_without_coupons(spark):
    members = table(
        spark,
        "members",
        [
            {"member_id": 1, "member_level_id": 10, "online_total_sale_amt": Decimal("1.50")},
            {"member_id": 2, "member_level_id": 20},
        ],
    )
    coupons = table(
        spark,
        "coupons",
        [
            {"member_id": 1, "coupon_code": "a", "create_time": ts("2018-04-01 10:00:00"), "acquire_time": ts("2018-04-01 10:00:30")},
            {"member_id": 1, "coupon_code": "a", "create_time": ts("2018-04-01 10:00:00"), "acquire_time": ts("2018-04-01 10:00:30")},
            {"member_id": 1, "coupon_code": "b", "create_time": ts("2018-04-01 10:00:00"), "acquire_time": ts("2018-04-01 10:01:30")},
        ],
    )
    out = P.member_model_features(members, coupons).collect()
    assert len(out) == 1
    row = out[0]
    assert row["member_id"] == 1 and row["coupon_codes"] == 2.0
    assert abs(row["claim_delay_s"] - (30 + 30 + 90) / 3) < 1e-9
    assert row["online_total_sale_amt"] == 1.5


def test_window_start_is_thirty_days_before_run_day():
    from ringscope.config import RunConfig

    assert RunConfig().window_start == dt.date(2018, 3, 17)


def test_balanced_lookup_equals_plain_join(spark):
    from ringscope.functions.joins import balanced_lookup

    rows = [(i, "hot" if i % 3 else f"v{i % 7}") for i in range(300)] + [(1000, None), (1001, "missing")]
    df = spark.createDataFrame(rows, "id bigint, k string")
    lookup = spark.createDataFrame(
        [("hot", 200, 200)] + [(f"v{i}", i, i) for i in range(7)], "key_value string, members bigint, w bigint"
    )
    plain = df.join(lookup.select(F.col("key_value").alias("__x"), F.col("members").alias("m")), F.col("k") == F.col("__x"), "left")
    want = rows_of(plain.select("id", "k", "m"))
    got = rows_of(balanced_lookup(df, "k", lookup, "key_value", "members", "m", "w", hot_weight=50).select("id", "k", "m"))
    assert got == want
    assert rows_of(balanced_lookup(df, "k", lookup, "key_value", "members", "m", "w", hot_weight=50, max_broadcast_keys=0).select("id", "k", "m")) == want


def test_fanout_features_with_crowded_values(spark):
    from ringscope.config import COMPOSITE_KEYS

    keys = ["ip", "device_id", "recept_phone", "recept_name", "recept_address_same"] + [k for k, _, _ in COMPOSITE_KEYS]
    rows = [{"member_id": m, "ip": "shared", "device_id": f"d{m % 4}", "recept_phone": f"p{m}"} for m in range(40)]
    profiles = spark.createDataFrame(
        [tuple([r["member_id"]] + [r.get(k) for k in keys]) for r in rows],
        "member_id bigint, " + ", ".join(f"{k} string" for k in keys),
    )
    fanout = spark.createDataFrame(
        [("ip", "shared", 40)] + [("device_id", f"d{i}", 10) for i in range(4)] + [("recept_phone", f"p{m}", 1) for m in range(40)],
        "key_name string, key_value string, members bigint",
    )
    plain = {r["member_id"]: r for r in P.fanout_features(profiles, fanout).collect()}
    tiled = {r["member_id"]: r for r in P.fanout_features(profiles, fanout, hot_weight=5).collect()}
    assert plain == tiled
    assert tiled[3]["ipmemnum"] == 40 and tiled[3]["devmemnum"] == 10 and tiled[3]["namememnum"] == 10


def test_values_of_one_member_need_no_lookup(spark):
    from ringscope.config import COMPOSITE_KEYS

    keys = ["ip", "device_id", "recept_phone", "recept_name", "recept_address_same"] + [k for k, _, _ in COMPOSITE_KEYS]
    rows = [tuple([m, "shared", None if m % 5 == 0 else f"d{m // 2}", f"p{m}" if m % 3 else None, f"n{m % 4}"] + [None] * (len(keys) - 4)) for m in range(20)]
    base = spark.createDataFrame(rows + rows[:3], "member_id bigint, " + ", ".join(f"{k} string" for k in keys))
    fanout = P.key_fanout(base)
    plain = rows_of(P.fanout_features(base, fanout))
    assert rows_of(P.fanout_features(base, fanout, complete=True)) == plain and len(plain) == 23
    assert rows_of(P.fanout_features(base, fanout.where("members > 1"), complete=True)) == plain


def _shuffles(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning")


def test_latest_identity_is_shuffled_once(spark):
    rows = [{"member_id": m % 3, "device_id": f"d{m % 4}", "event_code": "76", "event_time": ts(f"2018-04-0{1 + m % 2} 10:00:00")} for m in range(24)]
    events = table(spark, "track_events", rows + rows[:5])
    out = P.latest_event_identity(P.tracking_identity(events, distinct=False))
    assert rows_of(out) == rows_of(P.latest_event_identity(P.tracking_identity(events))) and out.count() == 6
    assert _shuffles(out) == 1


def test_only_contacts_with_a_recent_valid_order_are_active(spark):
    def order(member, phone, day, valid="1"):
        contact = {"recept_name": "n", "recept_phone": phone, "recept_address_detail": "a"}
        return {"order_no": 1, "member_id": member, "online_order_ind": "1", "order_va_ind": valid, "sale_time": ts(f"2018-{day} 00:00:00"), **contact}

    old, new = "03-16", "03-17"
    rows = [order(1, "p", old), order(1, "p", new), order(1, "q", old), order(2, "p", new, "0"), order(2, "p", old), order(None, "p", new), order(3, None, new), order(4, "", new)]
    identity = spark.createDataFrame([(1, "i", "d"), (4, "i", "e")], "member_id bigint, ip string, device_id string")
    base = P.member_base(table(spark, "shop_orders", rows), identity, table(spark, "members", [{"member_id": 1}]))
    coupons = P.coupon_summary(table(spark, "coupons", []))
    found = P.prepare_profiles(base, coupons, P.key_fanout(P.without_composite_keys(base), P.composite_keys), dt.date(2018, 3, 17))
    assert base.count() == 6
    assert rows_of(found, "member_id", "recept_phone", "ip_phone", "ipmemnum", "devmemnum") == [(1, "p", "i|p", 2, 1), (4, None, None, 2, 1)]
