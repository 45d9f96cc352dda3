"""Queries against their DuckDB SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from ringscope.operators.detection_sql import ORACLE_SQL as DETECTION_SQL
from ringscope.operators.profiles_sql import ORACLE_SQL as PROFILE_SQL
from ringscope.operators.reports_sql import ORACLE_SQL as REPORT_SQL
from ringscope.plans import queries as Q
from tests.oracle import connect, diff

ORACLES = {**PROFILE_SQL, **DETECTION_SQL, **REPORT_SQL}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, connect(path)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, dataset, name):
    path, con = dataset
    df = getattr(Q, name)(spark, path)
    assert diff(df, con, ORACLES[name]) == ""
