"""Sharding, mixing, vector search and revisits on small invented rows."""

from __future__ import annotations

import datetime as dt
import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringscope.llm import mixing, neighbours, revisits, sharding
from ringscope.llm.shared import lookup


def test_differencing_beats_dealing_in_turn():
    sizes = np.random.default_rng(2).integers(1, 1000, 500)
    sums = np.bincount(sharding.difference(sizes, 8), sizes, 8)
    assert sums.max() - sums.min() <= 2
    assert sharding.difference(np.array([8, 7, 6, 5, 4]), 2).tolist() in ([0, 1, 1, 0, 0], [1, 0, 0, 1, 1], [0, 1, 1, 0, 1], [1, 0, 0, 1, 0], [0, 1, 0, 1, 1], [1, 0, 1, 0, 0])
    assert len(sharding.difference(np.zeros(0, np.int64), 3)) == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "x" * int(rng.integers(0, 400)) + str(i // 3), 7) for i in range(900)] + [(None, None, 1), (5, "", 1), (5, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").withColumns({"rows": F.lit("own"), "bytes": F.lit("own")})
    found = sharding.assign_shards(docs, shards=7).collect()
    assert len(found) == len(rows)
    sums, slots, of_text = {}, {}, {}
    for row in found:
        sums[row.shard] = sums.get(row.shard, 0) + row.size
        slots.setdefault(row.shard, []).append(row.slot)
        of_text.setdefault((row.text_crc32, row.size), set()).add(row.shard)
    assert sorted(sums) == list(range(7))
    assert max(sums.values()) - min(sums.values()) < 0.01 * sum(sums.values()) / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in of_text.values())
    empty = next(r for r in found if r.doc_id is None)
    assert (empty.size, empty.text_crc32, empty.law, empty.grown_shard) == (16, zlib.crc32(b""), "bytes", None)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1.0, 2.0, 3.0)[i % 3] for i, s in enumerate(order)}
    held: dict[str | None, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(held.values())
        open_ = [s for s in order if s not in held]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not over:
            return held | share
        held |= {s: 3.0 * sizes[s] for s in over}


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(6)
    sources = [*["big"] * 2000, *["b"] * 300, *["c"] * 40, *[None] * 200, *["e"] * 10, "f"]
    rows = [(i, " ".join(["w"] * int(rng.integers(1, 30))), s, "own") for i, s in enumerate(sources)] + [(-1, None, "b", ""), (-2, "  ", "g", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_size string")
    docs = docs.withColumns({c: F.lit("own") for c in ("target", "source_size", "whole", "cut", "plan_source")})
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and {(r.target, r.source_size, r.whole, r.cut) for r in found} == {("own",) * 4}
    sizes: dict[str | None, int] = {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.mix_size
    targets = plain_targets(sizes)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert own[0].mix_target == pytest.approx(target)
        assert abs(sum(r.mix_size * r.mix_copies for r in own) - target) <= 30
        assert max(r.mix_copies for r in own) <= 3
    again = {r.doc_id: r.mix_copies for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.mix_copies for r in found}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 48))
    vectors = centres[rng.integers(0, 6, 1500)] + 0.4 * rng.standard_normal((1500, 48))
    vectors[100:160] = vectors[7]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 48), (2003, [math.nan] * 48), (2004, [None] + [1.0] * 47), (2005, [math.inf] * 48), (None, [1.0] * 48), (2006, [1.0, 2.0]), rows[3]]
    index = neighbours.build_index(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = neighbours.search(index, index.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        score = unit @ unit[query]
        score[query] = -2
        best = np.lexsort((np.arange(1500), -np.round(score, 12)))[:5].tolist()
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(score[r.vec_id]) for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.99 * 5 * 30
    assert {r.query_id for r in found} == set(range(0, 1500, 50))


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    page = "http://www.Shop.example:80/a/?b=2&a=1&utm_source=x#top"
    rows = [
        (1, page, at(1), 200, {"etag": '"1"', "content-length": "3", "date": "old"}, "one"),
        (2, "https://shop.example/a?a=1&b=2", at(2, 5), 200, {"etag": '"2"'}, "two"),
        (3, page, at(2, 9), 304, {"etag": 'W/"2"', "date": "new", "content-length": "0"}, None),
        (4, page, at(2, 5), 304, {}, None),  # not its own time, but the day before's
        (5, page, at(9), 304, {"etag": '"3"'}, None),
        (6, page, dt.datetime(2023, 1, 1), 304, None, None),
        (7, "http://shop.example/a", at(9), 304, {}, None),
        (8, None, at(9), 304, {}, None),
        (9, page, None, 304, {}, None),
        (10, page, at(3), 500, {}, "error"),
        (11, page, at(4), 304, None, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched timestamp, status int, headers map<string,string>, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r.outcome, r.source_id, r.body) for k, r in got.items()} == {
        3: ("resolved", 2, "two"), 4: ("resolved", 1, "one"), 5: ("changed", 2, None), 6: ("no response", None, None),
        7: ("no response", None, None), 8: ("no response", None, None), 9: ("no response", None, None), 11: ("resolved", 2, "two"),
    }
    assert got[3].headers == {"etag": 'W/"2"', "date": "new"}
    assert got[4].headers == {"etag": '"1"', "content-length": "3", "date": "old"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_lookup_scatters_rows_without_a_key(spark):
    rows = spark.createDataFrame([(i, None if i % 3 else i % 2) for i in range(600)], "id long, k long")
    table = spark.createDataFrame([(0, 100, "even"), (1, 100, "odd")], "k long, n long, name string")
    found = lookup(rows, "k", table, "n").collect()
    assert {(r.id, r.k, r.name) for r in found} == {(i, None, None) if i % 3 else (i, i % 2, ("even", "odd")[i % 2]) for i in range(600)}
    assert len(found) == 600
    # Of 5,000 keys none is crowded, so the rest is joined by key.
    table = spark.range(5000).select(F.col("id").alias("k"), F.lit(1).alias("n"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = lookup(rows.where("k is null"), "k", table, "n").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 200
