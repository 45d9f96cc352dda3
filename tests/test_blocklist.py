"""Blocklist rules, partition replacement and text sources and sinks."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ringscope.operators import blocklist as B
from ringscope.operators.scoring import PART_COLUMNS
from ringscope.sources import files, store
from tests.helpers import rows_of, table, ts

SCORE_DDL = (
    "circle_id bigint, circle_size bigint, score double, circle_memberid bigint, register_time timestamp, "
    "device_id string, ip string, recept_name string, order_num bigint, "
    + ", ".join(f"{c} double" for c in PART_COLUMNS)
)


def _scores(spark, members):
    return spark.createDataFrame(
        [(1, 9, None, m, None, f"dev{m}", None, None, 1) + (None,) * 5 for m in members], SCORE_DDL
    )


def test_levels_follow_the_ecp_flag(spark):
    orders = table(spark, "shop_orders", [{"order_no": m, "member_id": m, "recept_phone": f"p{m}"} for m in (1, 2)])
    members = table(
        spark,
        "members",
        [{"member_id": 1, "member_level_id": 10, "ecp_ind": 0}, {"member_id": 2, "member_level_id": 10, "ecp_ind": 1},
         {"member_id": 3, "member_level_id": 10, "ecp_ind": None}],
    )
    out = rows_of(B.suspect_levels(_scores(spark, [1, 2, 3]), orders, members), "member_id", "recept_phone", "level")
    assert out == [("1", "p1", "severe"), ("2", "p2", "high"), ("3", None, "high")]


def test_allowlists_are_exact_and_anti(spark):
    suspects = spark.createDataFrame(
        [("1", "p1", "severe"), ("2", "p2 ", "severe"), ("3", "p3", "severe"), ("4", None, "severe"), ("5", "", "severe"),
         ("6", "p6", "high")],
        "member_id string, recept_phone string, level string",
    )
    phones = spark.createDataFrame([("p2",), ("p1",)], "white_phone string")
    allowed = spark.createDataFrame([("x", 3), ("y", None)], "white_phone string, member_id bigint")
    out = [r["member_id"] for r in B.apply_allowlists(suspects, phones, allowed).collect()]
    assert sorted(out) == ["2", "5"]


def test_exemptions_match_per_column_and_ignore_blanks(spark):
    rows = spark.createDataFrame(
        [("1", "p1", "addr1", "d1"), ("2", "p2", "addr2", "d2"), ("3", "", "", "")],
        "member_id string, recept_phone string, recept_address_detail string, device_id string",
    )
    exemptions = table(
        spark,
        "exemptions",
        [
            {"recept_address_detail": "addr1", "day": "2018-04-01"},
            {"member_id": "", "recept_phone": "", "recept_address_detail": "", "device_id": "", "day": "2018-04-01"},
            {"day": "2018-04-02"},
        ],
    )
    out = sorted(r["member_id"] for r in B.apply_exemptions(rows, exemptions).collect())
    assert out == ["2", "3"]


def test_output_gate(spark):
    df = spark.range(101)
    assert B.output_gate(df, 100).first()["ok"] is True
    assert B.output_gate(df.limit(100), 100).first()["ok"] is False


def test_overwrite_partition_keeps_other_days_and_empties_rerun(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "scores")
    ddl = "x bigint, day string"
    one = spark.createDataFrame([(1,), (2,)], "x bigint")
    store.overwrite_partition(one, path, [("day", "2018-04-15")])
    store.overwrite_partition(spark.createDataFrame([(3,)], "x bigint"), path, [("day", "2018-04-16")])
    store.overwrite_partition(spark.createDataFrame([], "x bigint"), path, [("day", "2018-04-16")])
    got = rows_of(store.read_partitioned(spark, path, ddl))
    assert got == [(1, "2018-04-15"), (2, "2018-04-15")]


def test_append_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    store.append_partition(spark.createDataFrame([("a",)], "m string"), path, [("day", "d1"), ("special", "black")])
    store.append_partition(spark.createDataFrame([("b",)], "m string"), path, [("day", "d1"), ("special", "black")])
    got = rows_of(store.read_partitioned(spark, path, "m string, day string, special string"))
    assert got == [("a", "d1", "black"), ("b", "d1", "black")]


def test_partitions_without_versions_are_read_and_replaced(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "scores")
    ddl = "x bigint, day string"
    assert store.create_partitioned(spark, path, ddl).count() == 0
    for day in ("d1", "d2"):
        spark.range(3).toDF("x").write.parquet(store.partition_path(path, [("day", day)]))
    old = store.read_partition(spark, path, [("day", "d1")], ddl)
    store.overwrite_partition(spark.range(1).toDF("x"), path, [("day", "d1")])
    # A writer that died before its version was complete.
    store.write_table(spark.range(9).toDF("x"), os.path.join(path, "day=d2", "00000001-unfinished"))
    store.append_partition(spark.range(7, 8).toDF("x"), path, [("day", "d1")])
    got = rows_of(store.create_partitioned(spark, path, ddl))
    assert got == [(0, "d1"), (0, "d2"), (1, "d2"), (2, "d2"), (7, "d1")]
    assert (old.count(), store.read_partition(spark, path, [("day", "d2")], ddl).count()) == (3, 3)


def test_load_list_takes_first_field_of_every_line(spark):
    # made-up phone numbers for the test
    lines = spark.createDataFrame([("10000000001 ",), ("10000000002",), ("10000000002",), ("",), ("a b c",)], "value string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "list")
    files.write_lines(lines, path)
    got = sorted(r["white_phone"] for r in files.load_list(spark, path).collect())
    assert got == sorted(["10000000001", "10000000002", "10000000002", "", "a"])


def test_report_round_trip(spark):
    df = spark.createDataFrame(
        [(1, "甲\t乙", None, ts("2018-04-01 10:00:00")), (2, "", "x", None)], "a bigint, b string, c string, t timestamp"
    )
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    files.export_report(df, path)
    back = files.read_report(spark, path)
    assert back.columns == ["a", "b", "c", "t"]
    got = rows_of(back)
    # an empty string is written quoted; Spark's reader maps it back to NULL
    assert got == sorted([("1", "甲\t乙", None, "2018-04-01 10:00:00"), ("2", None, "x", None)], key=repr)
    raw = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '2\t""\tx\t' in raw


def test_libsvm_round_trip(spark):
    from pyspark.ml.functions import array_to_vector, vector_to_array

    df = spark.createDataFrame([(1.0, [0.0, 2.0, 3.5]), (0.0, [1.0, 0.0, 0.0])], "label double, f array<double>")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "vectors")
    files.write_libsvm(df.select("label", array_to_vector("f").alias("features")), path)
    back = files.load_libsvm(spark, path, num_features=3).select("label", vector_to_array("features").alias("f"))
    assert rows_of(back) == rows_of(df)


def test_blocklist_rows_text_times(spark):
    rows = spark.createDataFrame(
        [("1", "p", "n", "a", "i", "d", ts("2018-01-02 03:04:05"), 1, 9, "severe")] * 2,
        "member_id string, recept_phone string, recept_name string, recept_address_detail string, ip string, "
        "device_id string, register_time timestamp, circle_id bigint, circle_size bigint, level string",
    )
    out = B.blocklist_rows(rows).collect()
    assert len(out) == 1 and out[0]["register_time"] == "2018-01-02 03:04:05"
    current = B.current_blocklist(B.blocklist_rows(rows)).first()
    assert current["circle_id"] == "1" and current["circle_size"] == "9"
    assert F is not None
