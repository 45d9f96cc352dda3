"""Screen orders against the published blocklist as they arrive.

The blocklist is read once, when the stream first starts, and its values are
stored beside the stream's checkpoint. So all orders meet the same list, also
after a restart, whatever is published meanwhile. To screen against a newer
list, start a stream with a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.functions.joins import flag_members_of
from ringscope.session import join_path, prepare_session
from ringscope.sources.store import write_table, table_exists
from ringscope.sources.tables import read_table
from ringscope.streaming.identity import run_batches, stored, stream_table

# What is compared: an order's own column, and the blocklist's.
MATCHES = {"member_match": ("member_id", "member_id"), "phone_match": ("recept_phone", "recept_phone"), "address_match": ("recept_address_detail", "recept_address_detail")}
SCREENED_DDL = (
    "order_no bigint, member_id bigint, sale_time timestamp, need_money decimal(18,2), "
    "member_match boolean, phone_match boolean, address_match boolean, device_match boolean"
)


def blocked_values(blocklist: DataFrame, order_lines: DataFrame) -> DataFrame:
    """(kind, value): the blocklist's member ids, phones and addresses, and the
    numbers of orders with a line from a blocked device. Blank values match nothing."""
    kinds = [F.struct(F.lit(flag).alias("kind"), F.col(column).alias("value")) for flag, (_, column) in MATCHES.items()]
    listed = blocklist.select(F.inline(F.array(*kinds, F.struct(F.lit("device_match").alias("kind"), F.col("device_id").alias("value")))))
    listed = listed.where(F.col("value").rlike(r"\S")).distinct()
    devices = listed.where("kind = 'device_match'").select(F.col("value").alias("device_no"))
    orders = order_lines.select("order_no", "device_no").join(devices, "device_no", "left_semi").select(F.lit("device_match").alias("kind"), F.col("order_no").cast("string").alias("value"))
    return listed.where("kind != 'device_match'").unionByName(orders.distinct())


def screen(orders: DataFrame, blocked: DataFrame) -> DataFrame:
    """The orders that match `blocked_values` in any way, each once, with what matched."""
    rows = orders.dropDuplicates(["order_no"]).withColumns({"__member": F.col("member_id").cast("string"), "__order": F.col("order_no").cast("string")})
    columns = {"member_match": "__member", **{flag: column for flag, (column, _) in MATCHES.items() if flag != "member_match"}, "device_match": "__order"}
    for flag, column in columns.items():
        rows = flag_members_of(rows, column, blocked.where(F.col("kind") == flag).select("value"), flag)
    return rows.where(F.greatest(*columns)).select("order_no", "member_id", "sale_time", "need_money", *columns)


def screen_orders_stream(spark: SparkSession, data_dir: str, blocklist: DataFrame, out: str, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the shop's orders and return those that match the blocklist, each once.

    `source` is a folder of order files to stream (by default the data folder's
    shop_orders table); `out` holds the stored blocklist values, the checkpoint and
    the batches' outputs, from which a restart goes on."""
    prepare_session(spark)
    values = join_path(out, "blocked")
    if not table_exists(spark, join_path(out, "checkpoint")):
        write_table(blocked_values(blocklist, read_table(spark, data_dir, "order_lines")), values)
    blocked = spark.read.schema("kind string, value string").parquet(values)
    run_batches(stream_table(spark, data_dir, "shop_orders", source, max_files), out, lambda batch: screen(batch, blocked))
    return stored(spark, out, SCREENED_DDL).dropDuplicates(["order_no"])
