"""Streaming identity: keep members' latest tracked identity, and order
identities, current as rows arrive.

Both jobs are Structured Streaming queries with a ``foreachBatch`` sink.
Each micro-batch is reduced with the batch operators and written to its own
``batch_id`` partition with overwrite semantics, so a batch replayed after
a restart replaces its own output and never counts twice. The streaming
checkpoint records which source files were consumed, so a restart resumes
without loss. The current result is the same reduction over the stored
batch outputs: the latest rows of a union are the latest rows of the
per-batch latest rows, and a distinct of a union is the distinct of the
per-batch distinct rows, whatever the arrival order and batch split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringscope.operators import profiles as P
from ringscope.session import join_path, prepare_session
from ringscope.sources.store import table_exists
from ringscope.sources.tables import conform, ddl, read_table

LATEST_DDL = "member_id bigint, ip string, device_id string, event_time timestamp"
ORDER_IDS_DDL = "member_id bigint, ip string, device_id string, sale_time timestamp"


def stream_table(spark: SparkSession, data_dir: str, name: str, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream source table `name`: the Parquet files of the folder `source`, or
    of the data folder's table, which may be a folder or a single file."""
    reader = spark.readStream.schema(ddl(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark streams a single file only from a path with a pattern.
    return conform(reader.parquet(source or join_path(data_dir, f"{name}.[p]arquet")), name)


def run_batches(stream: DataFrame, out: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
    batches = join_path(out, "batches")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(join_path(batches, f"batch_id={batch_id}"))

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", join_path(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows of all batches so far; none if there was no batch."""
    batches = join_path(out, "batches")
    if not table_exists(spark, batches):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(join_path(batches, "*"))


def latest_identity_stream(
    spark: SparkSession, data_dir: str, out: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the tracking log and return each member's latest identity.

    `source` is a folder of tracking Parquet files to stream (by default the
    data folder's track_events table); `out` holds the checkpoint and the
    per-batch outputs."""
    prepare_session(spark)
    stream = stream_table(spark, data_dir, "track_events", source, max_files)
    run_batches(stream, out, lambda b: P.latest_event_identity(P.tracking_identity(b)))
    return P.latest_event_identity(stored(spark, out, LATEST_DDL).distinct())


def order_identity_stream(
    spark: SparkSession, data_dir: str, out: str, source: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream shop orders, join each batch to the static checkouts and order
    lines, and return the distinct order identities seen so far."""
    prepare_session(spark)
    checkouts = read_table(spark, data_dir, "checkouts")
    lines = read_table(spark, data_dir, "order_lines")
    stream = stream_table(spark, data_dir, "shop_orders", source, max_files)
    run_batches(stream, out, lambda b: P.order_identity(b, checkouts, lines))
    return stored(spark, out, ORDER_IDS_DDL).distinct()
