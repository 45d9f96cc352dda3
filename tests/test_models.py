"""Scaling of small ranges, and models trained without ring members."""

from __future__ import annotations

import numpy as np
import pytest

from ringscope.functions.scaling import minmax_scale


def test_small_ranges_scale_unless_rounded(spark):
    rows = spark.createDataFrame([(0.0000053,), (0.0000056,)], "x double")
    exact = minmax_scale(rows, ["x"], constant=None, range_places=None)
    assert sorted(r.x for r in exact.collect()) == [0.0, 1.0]
    assert {r.x for r in minmax_scale(rows, ["x"]).collect()} == {0.5}
    same = spark.createDataFrame([(0.1 + 0.2,), (0.3,)], "x double")
    assert {r.x for r in minmax_scale(same, ["x"], constant=None, range_places=None).collect()} == {None}
