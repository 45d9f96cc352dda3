"""Analyst queries on hand-made rows."""

from __future__ import annotations

from ringscope.operators import audit as A
from ringscope.operators.graph import ring_feature_table
from tests.helpers import rows_of, table, ts


def test_cohort_counts_members_of_one_month(spark):
    rings = spark.createDataFrame([(1, 9, m) for m in range(9)] + [(1, 9, 0)] + [(2, 9, 20 + m) for m in range(9)], "ring_id long, ring_size long, member_id long")
    members = table(spark, "members", [{"member_id": m, "register_time": ts("2018-03-31 23:59:59")} for m in range(9)] + [{"member_id": 20 + m, "register_time": ts(f"2018-0{3 + (m == 4)}-01")} for m in range(9)])
    assert rows_of(A.cohort_rings(rings, members, 2018, 3)) == [(1, 9, 9)]
    assert rows_of(A.cohort_rings(rings, members, 2018, 3, size_over=7)) == [(1, 9, 9), (2, 9, 8)]


def test_members_by_device_or_name(spark):
    scores = spark.createDataFrame([(1, 7, "d"), (1, 8, "d"), (1, 9, None), (2, 10, "d")], "circle_id long, circle_memberid long, device_id string")
    orders = spark.createDataFrame([(1, 7, "x"), (1, 7, "y"), (1, 8, "x"), (1, 9, "n"), (1, 9, "m"), (2, 10, "x")], "circle_id long, member_id long, recept_name string")
    found = rows_of(A.ring_key_breakdown(orders, scores))
    assert found == [(1, "device", "d", 2), (1, "name", "m", 1), (1, "name", "n", 1), (2, "device", "d", 1)]


def test_seeds_reach_same_names_and_addresses(spark):
    fields = ", ".join(f"{c} {'long' if c == 'member_id' else 'string'}" for c in A.BASE_COLUMNS)
    row = lambda member, name, address: tuple({"member_id": member, "recept_name": name, "recept_address_detail": address}.get(c) for c in A.BASE_COLUMNS)
    base = spark.createDataFrame([row(1, "Li", "Road 1"), row(2, " Li", "Road 2"), row(3, "Wu", "Road 1 "), row(4, "Li", "Road 1"), row(5, None, None), row(6, "Wu", "Road 3")], fields)
    found = A.seed_expansion(base, spark.createDataFrame([(1,), (5,)], "member_id long"))
    assert rows_of(found, "seed_member_id", "match_kind", "member_id") == [(1, "address", 3), (1, "both", 1), (1, "both", 4), (1, "name", 2)]


def test_seed_matches_arise_once(spark):
    """A seed with many rows of one name or address reports each match once, which no
    later step over all matches has to see to."""
    fields = ", ".join(f"{c} {'long' if c == 'member_id' else 'string'}" for c in A.BASE_COLUMNS)
    names, addresses = [None, " ", "Li", "Li ", "Wu"], [None, "", "Road 1", " Road 1", "Road 2", "Road 3"]
    contacts = [(m, n, a) for m in range(4) for i, n in enumerate(names) for j, a in enumerate(addresses) if (i * 5 + j * 3 + m * 7) % 4 < 2]
    base = spark.createDataFrame([tuple({"member_id": m, "recept_name": n, "recept_address_detail": a}.get(c) for c in A.BASE_COLUMNS) for m, n, a in contacts], fields)
    bare = lambda x: (x or "").strip(" ") or None
    expected = set()
    for m, n, a in contacts:
        for seed, sn, sa in contacts:
            name, address = bare(n) is not None and bare(n) == bare(sn), bare(a) is not None and bare(a) == bare(sa)
            if seed in (1, 2) and (name or address):
                expected.add((seed, "both" if name and address else "name" if name else "address", m, n, a))
    found = A.seed_expansion(base, spark.createDataFrame([(1,), (2,)], "member_id long"))
    assert rows_of(found, "seed_member_id", "match_kind", "member_id", "recept_name", "recept_address_detail") == sorted(expected, key=repr)
    assert found._jdf.queryExecution().optimizedPlan().nodeName() == "Union"


def test_ring_features_leave_out_the_root(spark):
    components = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "member_id long, component long")
    facts = spark.createDataFrame([(1, 5, ts("2018-01-01")), (2, 6, ts("2018-01-02"))], "member_id long, paid int, register_time timestamp")
    assert rows_of(ring_feature_table(components, facts)) == [(1, 2, 6.0, ts("2018-01-02"))]
