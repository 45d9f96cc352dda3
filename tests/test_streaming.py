"""Streaming identity equals the batch result for any batch split, and
resumes from its checkpoint without loss or double counting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ringscope.operators import profiles as P
from ringscope.sources.store import overwrite_partition, read_partition
from ringscope.sources.tables import read_table
from ringscope.streaming import identity as S
from ringscope.streaming.screening import blocked_values
from tests.helpers import rows_of, table


def _split(df, folder, parts, key):
    """Write `df` as `parts` files, newest rows first, so older rows arrive
    late."""
    ordered = df.withColumn("__p", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts)))
    for i in reversed(range(parts)):
        ordered.where(F.col("__p") == i).drop("__p").write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in reversed(range(parts))]


def test_latest_identity_stream_matches_batch_and_restarts(spark, odd):
    events = read_table(spark, odd, "track_events")
    expected = rows_of(P.latest_event_identity(P.tracking_identity(events)))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = _split(events, os.path.join(work, "staged"), 4, "event_time")
    source = os.path.join(work, "source")
    os.makedirs(source)
    # the first three parts arrive, then the stream stops
    for p in staged[:3]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))
    out = os.path.join(work, "out")
    S.latest_identity_stream(spark, odd, out, source=source, max_files=1)
    # the last part arrives; the restarted stream reads only that
    for f in os.listdir(staged[3]):
        if f.endswith(".parquet"):
            os.link(os.path.join(staged[3], f), os.path.join(source, f"last-{f}"))
            # delivered once more, in a batch of its own: repeats change nothing
            os.link(os.path.join(staged[3], f), os.path.join(source, f"repeat-{f}"))
    got = S.latest_identity_stream(spark, odd, out, source=source, max_files=1)
    assert rows_of(got) == expected
    # a restart with nothing new changes nothing
    again = S.latest_identity_stream(spark, odd, out, source=source, max_files=1)
    assert rows_of(again) == expected


def test_order_identity_stream_matches_batch(spark, odd):
    orders = read_table(spark, odd, "shop_orders")
    expected = rows_of(P.order_identity(orders, read_table(spark, odd, "checkouts"), read_table(spark, odd, "order_lines")))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = _split(orders, os.path.join(work, "staged"), 3, "sale_time")
    source = os.path.join(work, "source")
    os.makedirs(source)
    for p in staged:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))
    got = S.order_identity_stream(spark, odd, os.path.join(work, "out"), source=source, max_files=1)
    assert rows_of(got) == expected


def test_blocklist_that_is_replaced_can_still_be_screened_with(spark):
    history = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "blocklist_history")
    ddl, day = "member_id string, recept_phone string, recept_address_detail string, device_id string, day string", [("day", "d1")]
    row = ("7", None, None, "dev", "d1")
    overwrite_partition(spark.createDataFrame([row], ddl), history, day)
    published = read_partition(spark, history, day, ddl)
    overwrite_partition(spark.createDataFrame([], ddl), history, day)
    lines = table(spark, "order_lines", [{"order_no": 5, "device_no": "dev"}, {"order_no": 6, "device_no": "other"}])
    assert rows_of(blocked_values(published, lines)) == [("device_match", "5"), ("member_match", "7")]
