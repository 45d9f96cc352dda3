"""Linking: scaling, candidate pairs, identity and behaviour scores, edges."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ringscope.config import BEHAVIOUR_RULES, FANOUTS, IDENTITY_RULES, EdgeRule, PrototypeRules
from ringscope.functions.pairs import tiled_pairs
from ringscope.operators import linking as L
from tests.helpers import rows_of, ts

KEYS = sorted({r.key for r in IDENTITY_RULES})
GATES = sorted({r.gate for r in IDENTITY_RULES})
FACTS = [r.column for r in BEHAVIOUR_RULES if r.column not in ("register_time",)]


def scaled_rows(spark, rows):
    """Detector-input-like rows: every key, gate, time and behaviour fact;
    unspecified keys NULL, gates 0, times set, amounts 0."""
    base_time = ts("2018-01-01 00:00:00")
    cols = ["member_id", "register_time", "online_first_sale_time", "online_last_sale_time"] + KEYS + GATES
    cols += [c for c in FACTS if c not in cols]
    types = {
        "member_id": "bigint",
        "register_time": "timestamp",
        "online_first_sale_time": "timestamp",
        "online_last_sale_time": "timestamp",
        "coupon_last_time": "timestamp",
        "coupon_count": "bigint",
        "coupon_last_type": "int",
    }
    for k in KEYS:
        types[k] = "string"
    for g in GATES:
        types[g] = "double"
    for c in FACTS:
        types.setdefault(c, "decimal(18,2)")
    defaults = {c: base_time for c in ("register_time", "online_first_sale_time", "online_last_sale_time")}
    for g in GATES:
        defaults[g] = 0.0
    for c in FACTS:
        if types[c] == "decimal(18,2)":
            defaults[c] = Decimal("0")
    defaults.update({"coupon_count": 0, "coupon_last_type": 0})
    data = [tuple(r.get(c, defaults.get(c)) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} {types[c]}" for c in cols))


def test_scale_fanout_divides_by_sample_sd(spark):
    from ringscope.functions.scaling import scale_by_sample_sd

    df = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, 3, 5)], "member_id bigint, f bigint, c bigint")
    out = {r["member_id"]: r for r in scale_by_sample_sd(df, ["f", "c"]).collect()}
    assert [round(out[i]["f_scaled"], 9) for i in (1, 2, 3)] == [1.0, 2.0, 3.0]
    assert [out[i]["c_scaled"] for i in (1, 2, 3)] == [0.0, 0.0, 0.0]


def test_scale_fanout_equals_standard_scaler_without_mean(spark):
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    from ringscope.functions.scaling import scale_by_sample_sd

    rng = random.Random(7)
    rows = [(i, rng.randint(1, 9), rng.randint(1, 30)) for i in range(40)]
    df = spark.createDataFrame(rows, "member_id bigint, a bigint, b bigint")
    ours = {r["member_id"]: (r["a_scaled"], r["b_scaled"]) for r in scale_by_sample_sd(df, ["a", "b"]).collect()}
    vec = df.select("member_id", array_to_vector(F.array(F.col("a").cast("double"), F.col("b").cast("double"))).alias("v"))
    model = StandardScaler(inputCol="v", outputCol="s", withMean=False, withStd=True).fit(vec)
    theirs = {r["member_id"]: r["s"] for r in model.transform(vec).select("member_id", vector_to_array("s").alias("s")).collect()}
    for k, (a, b) in ours.items():
        assert abs(a - theirs[k][0]) < 1e-9 and abs(b - theirs[k][1]) < 1e-9


def test_device_pairs_need_fanout_above_two(spark):
    two = [{"member_id": m, "device_id": "d2", "devmemnum": 2.0} for m in (1, 2)]
    three = [{"member_id": m, "device_id": "d3", "devmemnum": 3.0} for m in (3, 4, 5)]
    pairs = L.shared_key_pairs(scaled_rows(spark, two + three))
    assert rows_of(pairs, "src", "dst", "key_name") == [(3, 4, "device_id"), (3, 5, "device_id"), (4, 5, "device_id")]


def test_pairs_need_all_three_times(spark):
    rows = [{"member_id": m, "device_id": "d", "devmemnum": 3.0} for m in (1, 2, 3)]
    rows[2]["online_first_sale_time"] = None
    assert rows_of(L.shared_key_pairs(scaled_rows(spark, rows)), "src", "dst") == [(1, 2)]


def test_key_counts_once_however_many_values(spark):
    rows = []
    for m in (1, 2):
        for p in ("p1", "p2"):
            rows.append({"member_id": m, "recept_phone": p, "phonememnum": 3.0})
    out = rows_of(L.identity_score(scaled_rows(spark, rows)))
    assert out == [(1, 2, 0.30)]


def test_name_alone_is_below_identity_floor(spark):
    rows = [{"member_id": m, "recept_name": "n", "namememnum_scaled": 1.5} for m in (1, 2)]
    assert L.identity_score(scaled_rows(spark, rows)).count() == 0


def test_identity_sums_distinct_keys(spark):
    rows = [
        {"member_id": m, "device_id": "d", "devmemnum": 3.0, "ip": "i", "ipmemnum": 3.0, "recept_name": "n", "namememnum_scaled": 0.5}
        for m in (1, 2)
    ]
    assert rows_of(L.identity_score(scaled_rows(spark, rows))) == [(1, 2, 0.6)]


def test_time_proximity_limits(spark):
    facts = spark.createDataFrame(
        [
            (1, ts("2018-03-05 10:00:00")),
            (2, ts("2018-03-05 10:04:59")),
            (3, ts("2018-03-05 10:05:00")),
            (4, ts("2018-04-05 10:00:00")),
            (5, None),
        ],
        "member_id bigint, register_time timestamp",
    )
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (1, 5)], "src bigint, dst bigint")
    got = {(r["src"], r["dst"]): r["close"] for r in L.time_proximity(pairs, facts).collect()}
    assert got == {(1, 2): True, (1, 3): False, (1, 4): False, (1, 5): False}
    loose = {(r["src"], r["dst"]): r["close"] for r in L.time_proximity(pairs, facts, strict=False).collect()}
    assert loose[(1, 3)] is True


def test_bonus_for_missing_times_and_zero_amounts(spark):
    rows = [
        {
            "member_id": m,
            "register_time": ts("2016-01-01 00:00:00") if m == 1 else ts("2017-01-01 00:00:00"),
            "online_last_sale_time": None,
            "online_first_sale_time": None,
            "coupon_last_time": None,
        }
        for m in (1, 2)
    ]
    facts = scaled_rows(spark, rows)
    identity = spark.createDataFrame([(1, 2, 100)], "src bigint, dst bigint, identity_points int")
    out = L.behaviour_score(identity, facts).first()
    assert out["bonus"] == 0.46


@pytest.mark.parametrize(
    "identity,bonus,kept",
    [(55, 15, False), (55, 16, True), (100, 10, False), (100, 11, True)],
)
def test_strong_edge_thresholds(spark, identity, bonus, kept):
    df = spark.createDataFrame([(1, 2, identity, bonus)], "src bigint, dst bigint, identity_points int, bonus_points int")
    assert (L.strong_edges(df).count() == 1) is kept


def _brute_pairs(groups):
    out = set()
    for g, members in groups.items():
        for a, b in itertools.combinations(sorted(set(members)), 2):
            out.add((g, a, b))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tiled_pairs_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    groups = {f"g{i}": [rng.randint(1, 60) for _ in range(rng.randint(1, 40))] for i in range(6)}
    groups["hot"] = list(range(100, 160))
    rows = sorted({(g, m) for g, ms in groups.items() for m in ms})
    df = spark.createDataFrame(rows, "value string, member bigint")
    got = {(r["value"], r["src"], r["dst"]) for r in tiled_pairs(df, ["value"], tile=4).collect()}
    assert got == _brute_pairs(groups)
    got_broadcast_off = {
        (r["value"], r["src"], r["dst"]) for r in tiled_pairs(df, ["value"], tile=4, max_broadcast_groups=0).collect()
    }
    assert got_broadcast_off == got


def _wide_rows(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        m = rng.randint(1, n // 2)
        t = ts("2018-04-01 10:00:00")
        import datetime as dt

        def near(base):
            return None if rng.random() < 0.2 else base + dt.timedelta(seconds=rng.choice([0, 5, 10, 11, 300]))

        rows.append(
            {
                "member_id": m,
                "ip": rng.choice(["i1", "i2", None]),
                "device_id": rng.choice(["d1", "d2", None, None]),
                "recept_address_same": rng.choice(["s1", None]),
                "recept_address_detail": rng.choice(["a1", "a2", None]),
                "recept_name": rng.choice(["n1", "", None]),
                "recept_phone": rng.choice(["p1", "p2", None]),
                "register_phone": rng.choice(["r1", None]),
                "register_time": near(t),
                "online_first_sale_time": near(t),
                "online_last_sale_time": near(t),
                "first_acquire_time": near(t),
                "last_acquire_time": near(t),
                "online_total_need_amt": rng.choice([1.0, 5.0, 30.0, None]),
                "claim_delay_s": rng.choice([1.0, 15.0, 25.0, None]),
                "mean_goods_price": rng.choice([1.0, 8.0, None]),
                "mean_line_discount": rng.choice([0.0, 12.0, None]),
                "mean_coupon_type": rng.choice([1.0, 2.0, 20.0, None]),
                "coupon_count": rng.randint(0, 3),
            }
        )
    types = {
        "member_id": "bigint",
        "coupon_count": "bigint",
        "register_time": "timestamp",
        "online_first_sale_time": "timestamp",
        "online_last_sale_time": "timestamp",
        "first_acquire_time": "timestamp",
        "last_acquire_time": "timestamp",
    }
    for c in ("online_total_need_amt", "claim_delay_s", "mean_goods_price", "mean_line_discount", "mean_coupon_type"):
        types[c] = "double"
    cols = list(L.WIDE_COLUMNS)
    return spark.createDataFrame(
        [tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
    )


def test_strong_edges_are_those_of_all_identity_pairs(spark):
    rng = random.Random(5)
    near = ts("2018-03-01 10:00:00")
    rows = []
    for _ in range(150):
        row = {"member_id": rng.randint(1, 60), **{g: rng.choice([0.5, 3.0]) for g in GATES}}
        row |= {k: rng.choice([None, f"{k}{rng.randint(1, 12)}"]) for k in KEYS}
        row |= {c: rng.choice([near, ts("2018-01-01 00:00:00")]) for c in ("register_time", "online_last_sale_time")}
        row |= {"coupon_last_time": rng.choice([near, None]), "online_total_sale_amt": rng.choice([Decimal("5"), Decimal("90"), None])}
        rows.append(row)
    scaled = scaled_rows(spark, rows)
    every = L.strong_edges(L.behaviour_points(L.identity_points(scaled), scaled))
    assert rows_of(L.find_strong_edges(scaled)) == rows_of(every)
    assert 0 < every.count() < L.behaviour_points(L.identity_points(scaled), scaled).count()


def test_members_that_only_share_a_crowded_ip_are_not_stored_as_pairs(spark):
    far = [{"member_id": i, "ip": "carrier", "ipmemnum": 99.0, "online_total_sale_amt": Decimal(50 * i)} for i in range(1, 81)]
    alike = [{"member_id": i, "ip": "carrier", "ipmemnum": 99.0, "device_id": "d", "devmemnum": 3.0} for i in (101, 102)]
    times = ("register_time", "online_first_sale_time", "online_last_sale_time")
    for i, row in enumerate(far):
        row |= {t: ts(f"2017-0{1 + i % 9}-{10 + i // 9} 00:00:00") for t in times}
    scaled = scaled_rows(spark, far + alike)
    assert L.identity_points(scaled).count() == 82 * 81 // 2
    likely = L.likely_edges(L._gated_rows(scaled, IDENTITY_RULES), scaled, IDENTITY_RULES, BEHAVIOUR_RULES, EdgeRule())
    assert rows_of(likely) == [(101, 102)]


def test_pairs_that_are_not_wanted_do_not_leave_the_join(spark):
    values = spark.createDataFrame([("g", i) for i in range(40)], "key string, member bigint")
    pairs = tiled_pairs(values, ["key"], tile=8, keep=lambda a, b: F.col(a) + F.col(b) == 40)
    assert rows_of(pairs.select("src", "dst")) == sorted([(i, 40 - i) for i in range(1, 20)], key=repr)


def test_blocked_similarity_equals_cross_product(spark):
    wide = _wide_rows(spark, 60, 11)
    rules = PrototypeRules()
    blocked = {(r["src"], r["dst"]): r["score"] for r in L.pairwise_similarity(wide, rules).collect()}
    a = wide.select(F.struct(*wide.columns).alias("a"))
    b = wide.select(F.struct(*wide.columns).alias("b"))
    cross = a.crossJoin(b).where(F.col("a.member_id") < F.col("b.member_id"))
    scored = cross.select(
        F.col("a.member_id").alias("src"), F.col("b.member_id").alias("dst"), L._similarity_points(rules, "a", "b").alias("t")
    )
    brute = scored.groupBy("src", "dst").agg(F.max("t").alias("t")).where(F.col("t") > rules.keep_over)
    expected = {(r["src"], r["dst"]): r["t"] / 10.0 for r in brute.collect()}
    assert blocked == expected
    assert expected, "the random rows should produce some strong pairs"


def test_all_pairs_of_a_bounded_cohort(spark):
    cohort = spark.createDataFrame([(i,) for i in (5, 3, 3, 9, None)], "member_id bigint")
    assert rows_of(L.all_pairs(cohort)) == [(3, 5), (3, 9), (5, 9)]


def test_fanout_names_are_the_eleven():
    assert len(FANOUTS) == 11 and len(IDENTITY_RULES) == 11
