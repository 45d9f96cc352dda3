"""Ring scores on hand-computed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ringscope.operators import legacy as LG
from ringscope.operators import scoring as R
from tests.helpers import ts

FACT_DDL = (
    "ring_id bigint, ring_size bigint, member_id bigint, register_time timestamp, device_id string, ip string, "
    "recept_name string, recept_phone string, recept_address_detail string, order_no bigint, sale_time timestamp, "
    "order_valid_ind string, need_money decimal(18,2), discount_money_sum decimal(18,2)"
)


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACT_DDL)


def _row(ring, size, member, reg, order, sale, device=None, need="10.00", disc="1.00", valid="1"):
    return (ring, size, member, reg, device, None, None, None, None, order, sale, valid, Decimal(need), Decimal(disc))


def test_register_burst_example(spark):
    base = ts("2018-01-01 09:00:00")
    rows = [_row(1, 9, m, base + dt.timedelta(seconds=10 * m), 100 + m, ts("2018-04-01 10:00:00")) for m in range(9)]
    out = R.register_burst_score(_facts(spark, rows)).first()
    assert round(out["register_score"], 6) == 0.038730


def test_device_score_example(spark):
    rows = []
    for m in range(9):
        device = ("dA" if m < 3 else "dB") if m < 6 else None
        rows.append(_row(1, 9, m, ts("2018-01-01 09:00:00"), 100 + m, ts("2018-04-01 10:00:00"), device=device))
    out = R.device_score(_facts(spark, rows)).first()
    assert round(out["device_score"], 6) == 0.222222 and out["members"] == 6 and out["devices"] == 2


def test_purchase_burst_same_paid_amount(spark):
    rows = [
        _row(1, 9, m, ts("2018-01-01 09:00:00"), 100 + m, ts("2018-04-01 10:00:00") + dt.timedelta(seconds=m), need="50.00")
        for m in range(9)
    ]
    out = R.purchase_burst_scores(_facts(spark, rows)).first()
    assert round(out["need_money_score"], 6) == 1000.0


def test_peak_hour_needs_three_members_and_ties_to_earliest(spark):
    rows = []
    for m in range(3):
        rows.append(_row(1, 9, m, ts("2018-01-01 09:10:00"), 100 + m, ts("2018-04-01 10:00:00")))
    for m in range(3, 6):
        rows.append(_row(1, 9, m, ts("2018-01-01 08:10:00"), 100 + m, ts("2018-04-01 10:00:00")))
    for m in range(6, 8):
        rows.append(_row(1, 9, m, ts("2018-01-02 08:10:00"), 100 + m, ts("2018-04-01 10:00:00")))
    peaks = R.peak_hours(_facts(spark, rows), "register").collect()
    assert [(p["date"], p["hour"], p["members"]) for p in peaks] == [(dt.date(2018, 1, 1), 8, 3)]


def test_single_ring_scores_half(spark):
    reg = spark.createDataFrame([(1, 0.3)], "ring_id bigint, register_score double")
    dev = spark.createDataFrame([(1, 0.2, 3, 1)], "ring_id bigint, device_score double, members bigint, devices bigint")
    pur = spark.createDataFrame(
        [(1, 1.0, 2.0, 3.0), (2, 1.0, 1.0, 1.0)],
        "ring_id bigint, sale_time_score double, need_money_score double, discount_money_score double",
    )
    out = R.ring_score(reg, dev, pur).collect()
    assert len(out) == 1
    assert all(out[0][c] == 0.5 for c in R.PART_COLUMNS + ("score",))


def test_unscored_ring_keeps_rows(spark):
    rows = [_row(7, 9, 1, ts("2018-01-01 09:00:00"), 1, ts("2018-04-01 10:00:00"))]
    scores = spark.createDataFrame([], "ring_id bigint, " + ", ".join(f"{c} double" for c in R.PART_COLUMNS) + ", score double")
    out = R.ring_member_scores(_facts(spark, rows), scores).collect()
    assert len(out) == 1 and out[0]["score"] is None and out[0]["order_num"] == 1


def test_legacy_spend_example(spark):
    ddl = (
        "ring_id bigint, ring_size bigint, member_id bigint, device_id string, acquire_time timestamp, "
        "sale_time timestamp, need_money decimal(18,2), ticket_money decimal(18,2), register_time timestamp"
    )
    rows = [(1, 9, m, None, None, ts("2018-04-01 10:00:00"), Decimal("5.00"), Decimal("5.00"), None) for m in range(3)]
    rows.append((2, 9, 9, None, None, ts("2018-04-01 10:00:00"), Decimal("5.00"), Decimal("0.00"), None))
    out = {r["ring_id"]: r for r in LG.legacy_spend_score(spark.createDataFrame(rows, ddl)).collect()}
    assert round(out[1]["raw_spend_score"], 6) == 1.414214
    assert out[1]["spend_score"] == 0.0 and out[2]["spend_score"] == 1.0


def test_legacy_scores_null_when_flat(spark):
    ddl = (
        "ring_id bigint, ring_size bigint, member_id bigint, device_id string, acquire_time timestamp, "
        "sale_time timestamp, need_money decimal(18,2), ticket_money decimal(18,2), register_time timestamp"
    )
    rows = [(1, 9, m, "d", None, ts("2018-04-01 10:00:00"), Decimal("5.00"), Decimal("5.00"), ts("2018-01-01 10:00:00")) for m in range(3)]
    out = LG.legacy_register_score(spark.createDataFrame(rows, ddl)).first()
    assert out["register_score"] is None and out["raw_register_score"] is not None
