"""Plan checks: no Python evaluation and no cartesian products in the
jobs' physical plans, and scans read only the columns they need."""

from __future__ import annotations

import os

import pytest

from ringscope.plans import queries as Q

CHECKED = (
    "tracking_identity",
    "order_identity",
    "prepare_profiles",
    "identity_score",
    "strong_edges",
    "find_rings",
    "ring_orders",
    "ring_score",
    "suspect_levels",
    "apply_exemptions",
    "pairwise_similarity",
    "candidate_pair_counts",
    "address_hotspots",
    "member_funnel",
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_or_cartesian(spark, data_root, name):
    df = getattr(Q, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan has {op}"


def test_tracking_scan_is_pruned_and_filtered(spark, data_root):
    df = Q.tracking_identity(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_code), EqualTo(event_code,76)" in plan


def test_order_scan_pushes_the_year_filter(spark, data_root):
    from ringscope.operators.profiles import order_identity
    from ringscope.sources.tables import Sources

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        src = Sources(spark, os.path.join(data_root, "sf0.001"))
        plan = _plan(order_identity(src.shop_orders, src.checkouts, src.order_lines))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(sale_time" in plan


def test_wide_profiles_are_joined_once_for_all_fanouts(spark):
    from ringscope.config import FANOUT_COLUMNS
    from ringscope.operators.profiles import fanout_features

    profiles = spark.createDataFrame([("v",) * 12], ", ".join(f"{k} string" for k in [*(k for _, k in FANOUT_COLUMNS), "wide"]))
    fanout = spark.createDataFrame([("ip", "v", 3), ("device_id", "v", 2)], "key_name string, key_value string, members long")
    found = fanout_features(profiles, fanout)
    assert (found.first().ipmemnum, found.first().devmemnum, found.first().namememnum) == (3, 2, None)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2
