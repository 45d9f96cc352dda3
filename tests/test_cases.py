"""Case work, screening and run history on hand-made rows and small runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ringscope.config import RunConfig
from ringscope.operators import blocklist as B
from ringscope.operators import cases as C
from ringscope.operators import history as H
from ringscope.operators.legacy import phone_area_score
from ringscope.plans.daily import DailyRun, runs_as_of
from ringscope.sources.tables import read_table
from ringscope.streaming import identity, screening
from tests.helpers import rows_of, table, ts

SCORES = "circle_id bigint, circle_size bigint, circle_memberid bigint"


@pytest.fixture(scope="module")
def run(spark, data_root):
    return DailyRun(spark, os.path.join(data_root, "sf0.001"), warehouse=tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_blocked_decisions_are_the_published_rows(spark, run):
    found = C.blocklist_decisions(run.suspects, run.src.phone_allowlist, run.allowed_members, run.exemptions())
    assert rows_of(found.where("blocked"), *B.BLOCKLIST_COLUMNS) == rows_of(run.published, *B.BLOCKLIST_COLUMNS)
    assert found.count() == found.select(*C.DECISION_COLUMNS).distinct().count() == run.suspects.select(*C.DECISION_COLUMNS).distinct().count()
    one = run.suspects.select(F.lit("member_id").alias("kind"), F.col("member_id").alias("value")).limit(1)
    picked = C.blocklist_decisions(run.suspects, run.src.phone_allowlist, run.allowed_members, run.exemptions(), one)
    assert {r.member_id for r in picked.collect()} == {one.first().value}


def test_each_rule_is_judged_alone(spark):
    ddl = "circle_id bigint, circle_size bigint, score double, member_id string, recept_phone string, recept_name string, recept_address_detail string, ip string, device_id string, register_time timestamp, level string"
    row = lambda member, phone, address, device, level="severe": (1, 9, 0.5, member, phone, "n", address, "i", device, ts("2018-01-01"), level)
    suspects = spark.createDataFrame([row("1", "p", "a", "d"), row("1", "p", "a", "d"), row("2", "p2", None, None), row("3", None, "a3", "d3", "high"), row("4", "p4", "a4", "")], ddl)
    exempt = table(spark, "exemptions", [{"device_id": "", "day": "x"}, {"member_id": "3", "recept_phone": "p2", "day": "x"}, {"day": "x"}, {"recept_address_detail": "a4", "day": "x"}])
    allowed = spark.createDataFrame([(2,), (None,)], "member_id bigint")
    found = C.blocklist_decisions(suspects, table(spark, "phone_allowlist", [{"white_phone": "p2"}, {"white_phone": None}]), allowed, exempt)
    flags = found.columns[len(C.DECISION_COLUMNS):]
    assert {r.member_id: {f for f in flags if r[f]} for r in found.collect()} == {
        "1": {"blocked"}, "2": {"phone_allowed", "member_allowed", "phone_exempt"}, "3": {"not_severe", "no_phone", "member_exempt"}, "4": {"address_exempt"},
    }


def test_outcomes_count_orders_once(spark):
    abnormal = table(spark, "abnormal_orders", [{"order_no": n, "abn_code": c, "follow_up_action": a} for n, c, a in [
        (1, "123", "cancel"), (1, "123", "cancel"), (1, "123", None), (2, "123", "cancel"), (3, "123", None), (4, "123", None), (5, "12", "cancel")]])
    orders = table(spark, "shop_orders", [{"order_no": 1, "member_id": 7, "need_money": Decimal(5)}, {"order_no": 1, "member_id": 7, "need_money": Decimal(5)}, {"order_no": 2, "member_id": 7, "need_money": Decimal(2)}, {"order_no": 3, "need_money": Decimal(1)}])
    scores = spark.createDataFrame([(100, 9, 7), (100, 9, 7)], SCORES)
    found = {(r.circle_id, r.follow_up_action): (r.orders, r.members, r.need_money) for r in C.interception_outcomes(abnormal, orders, scores).collect()}
    assert found == {(100, "cancel"): (2, 1, 7), (100, None): (1, 1, 5), (None, None): (2, 0, 1)}
    unknown = C.interception_outcomes(abnormal.where("order_no = 4"), orders, scores).first()
    assert unknown.need_money is None and unknown.orders == 1


def test_goods_and_neighbours(spark):
    valid = {"online_order_ind": "1", "order_va_ind": "1"}
    orders = table(spark, "shop_orders", [{"order_no": n, "member_id": m, **valid} for n, m in [(1, 7), (1, 7), (2, 8), (3, None), (5, 7)]] + [{"order_no": 4, "member_id": 7, "online_order_ind": "0", "order_va_ind": "1"}])
    lines = table(spark, "order_lines", [{"order_no": o, "order_detail_no": d, "goods_code": g, "sale_sum": n} for o, d, g, n in [
        (1, "1-1", "g", 2), (1, "1-1", "g", 2), (1, "1-2", "g", 1), (2, "2-1", "g", 4), (3, "3-1", "g", 5), (4, "4-1", "g", 50), (2, "2-2", "free", 0)]])
    scores = spark.createDataFrame([(100, 9, 7), (100, 9, 7)], SCORES)
    goods = {r.goods_code: tuple(r)[1:] for r in C.goods_ring_share(orders, lines, scores).collect()}
    assert goods == {"g": (12, 3, 2, 1, 0.25), "free": (0, 0, 1, 0, None)}
    reached = spark.createDataFrame([(7,), (8,), (8,), (None,)], "member_id bigint")
    members = table(spark, "members", [{"member_id": 7, "mobile": "m"}])
    found = C.neighbour_orders(reached, scores.select(F.col("circle_memberid").alias("member_id")), orders, lines, members).collect()
    assert sorted((r.order_no, r.order_detail_no or "", r.in_ring, r.register_phone) for r in found) == [
        (1, "1-1", True, "m"), (1, "1-2", True, "m"), (2, "2-1", False, None), (2, "2-2", False, None), (5, "", True, "m")]


def test_rings_split_merge_vanish_and_appear(spark):
    ring = lambda circle, members: [(circle, len(members), m) for m in members]
    days = [dt.date(2018, 4, d) for d in (2, 9, 16)]
    first = spark.createDataFrame(ring(1, [1, 2, 3, 4]) + ring(2, [5, 6]) + ring(3, [7, 8]) + ring(1, [1]), SCORES).where("circle_size > 1")
    second = spark.createDataFrame(ring(11, [1, 2]) + ring(12, [3, 4, 5, 6]) + ring(13, [9]), SCORES)
    third = spark.createDataFrame(ring(21, [7, 1]), SCORES)
    by_day = dict(zip(days, (first, second, third)))
    found = H.ring_history({days[1]: second, days[0]: first}).collect()
    assert {(r.circle_id, r.next_circle_id, r.shared_members) for r in found} == {(1, 11, 2), (1, 12, 2), (2, 12, 2), (3, None, 0), (None, 13, 0)}
    assert {(r.day, r.next_day) for r in found} == {(days[0], days[1])} and len(found) == 5
    assert H.ring_history({days[0]: first}).count() == 0
    blocked = spark.createDataFrame([("7",), ("1",), ("7",)], "member_id string")
    assert rows_of(H.first_seen(blocked, by_day)) == [("1", days[0], 1, 4), ("7", days[0], 3, 2)]


def test_runs_as_of_a_day_see_no_later_orders(spark, data_root):
    day = dt.date(2018, 4, 2)
    run = DailyRun(spark, os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp"), RunConfig(day=day), as_of_day=True)
    latest = run.src.shop_orders.agg(F.max(F.to_date("sale_time")).alias("day")).first().day
    assert latest <= day and run.src.shop_orders.where("sale_time is null").count() > 0


def test_orders_are_screened_alike_for_any_batches(spark, odd):
    orders, lines = read_table(spark, odd, "shop_orders"), read_table(spark, odd, "order_lines")
    some = orders.where("recept_phone is not null and member_id is not null").orderBy("order_no").limit(3).collect()
    device = lines.where(r"device_no rlike '\\S'").orderBy("order_detail_no").first().device_no
    listed = [(str(some[0].member_id), None, " ", ""), (None, some[1].recept_phone, "", None), (None, None, some[2].recept_address_detail, device)]
    blocklist = spark.createDataFrame(listed, "member_id string, recept_phone string, recept_address_detail string, device_id string")
    devices = {r.order_no for r in lines.where(F.col("device_no") == device).collect()}
    want = set()
    for r in orders.collect():
        address = some[2].recept_address_detail
        hits = (r.member_id == some[0].member_id, r.recept_phone == some[1].recept_phone, bool(address and address.strip()) and r.recept_address_detail == address, r.order_no in devices)
        if any(hits):
            want.add((r.order_no, r.member_id, r.sale_time, r.need_money, *hits))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = screening.screen_orders_stream(spark, odd, blocklist, os.path.join(work, "whole"))
    assert set(rows_of(whole)) == want and whole.count() == len(want) >= 4
    source = os.path.join(work, "source")
    parts = orders.repartition(4).withColumn("part", F.spark_partition_id())
    parts.where("part < 2").drop("part").write.parquet(source)
    screening.screen_orders_stream(spark, odd, blocklist, os.path.join(work, "parts"), source, max_files=1)
    orders.write.mode("append").parquet(source)  # the rest, and what came before once more
    # The list may change meanwhile; this stream keeps the one it began with.
    again = screening.screen_orders_stream(spark, odd, blocklist.limit(0), os.path.join(work, "parts"), source, max_files=2)
    assert set(rows_of(again)) == want and again.count() == len(want)


def test_streams_read_files_and_folders(spark, odd):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = read_table(spark, odd, "track_events")
    events.repartition(3).write.parquet(os.path.join(work, "folder", "track_events.parquet"))
    events.limit(0).write.parquet(os.path.join(work, "empty", "track_events.parquet"))
    found = [identity.latest_identity_stream(spark, data, os.path.join(work, f"out{i}")) for i, data in enumerate([odd, os.path.join(work, "folder"), os.path.join(work, "empty")])]
    assert rows_of(found[0]) == rows_of(found[1]) and found[0].count() > 0 and found[2].count() == 0


def test_prefixes_of_one_city_are_one_area(spark):
    rings = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "ring_id bigint, member_id bigint")
    areas = table(spark, "phone_areas", [{"phone_prefix": p, "area": a} for p, a in [("1380000", "X"), ("1380000", "X"), ("1380001", "X"), ("1390000", "Y"), ("1390001", None)]])
    orders = table(spark, "shop_orders", [{"member_id": m, "recept_phone": p} for m, p in [(1, "13800001111"), (1, "+86 13800011111"), (2, "13900001111"), (2, "13900011111"), (2, "13999991111"), (3, None)]])
    members = table(spark, "members", [{"member_id": 1, "mobile": "13800009999"}, {"member_id": 3}])
    found = {r.ring_id: (r.recipient_areas, r.registered_areas) for r in phone_area_score(rings, orders, members, areas).collect()}
    assert found == {1: (2, 1), 2: (0, 0)}


def test_past_runs_share_their_preparation(spark, data_root):
    """Each day's profiles, base and fan-outs are those of a run that prepares its own."""
    folder, days = os.path.join(data_root, "odd"), [dt.date(2018, 3, 20), dt.date(2018, 4, 16)]
    runs = runs_as_of(spark, folder, reversed(days + days))
    assert list(runs) == days
    for day, run in runs.items():
        alone = DailyRun(spark, folder, tempfile.mkdtemp(prefix="run-", dir="/tmp"), RunConfig(day=day), as_of_day=True)
        for name in ("profiles", "base", "key_fanout", "profile_orders"):
            found, expected = run.prepared[name], alone.prepared[name]
            assert found.columns == expected.columns and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), name
        assert not run.profiles.isEmpty()
