"""Source tables of the shop, read by column name with fixed types.

Every source is read through :func:`read_table`, which selects the declared
columns by name and casts them, so a producer that reorders or widens a
column does not change what the jobs see, and only the declared columns are
read from the Parquet files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.session import join_path

MONEY = "decimal(18,2)"

# Column name and type of every source table.
SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "members": (
        ("member_id", "bigint"),
        ("mobile", "string"),
        ("member_level_id", "int"),
        ("ecp_ind", "int"),
        ("register_time", "timestamp"),
        ("online_first_sale_time", "timestamp"),
        ("online_last_sale_time", "timestamp"),
        ("online_first_sale_amt", MONEY),
        ("online_first_discount_amt", MONEY),
        ("online_first_need_amt", MONEY),
        ("online_last_sale_amt", MONEY),
        ("online_last_discount_amt", MONEY),
        ("online_last_need_amt", MONEY),
        ("online_total_sale_amt", MONEY),
        ("online_total_discount_amt", MONEY),
        ("online_total_need_amt", MONEY),
    ),
    "shop_orders": (
        ("order_no", "bigint"),
        ("parent_order_no", "bigint"),
        ("member_id", "bigint"),
        ("sale_time", "timestamp"),
        ("online_order_ind", "string"),
        ("order_va_ind", "string"),
        ("order_valid_ind", "string"),
        ("recept_name", "string"),
        ("recept_phone", "string"),
        ("recept_address_detail", "string"),
        ("order_source", "string"),
        ("order_type", "string"),
        ("sale_money_sum", MONEY),
        ("discount_money_sum", MONEY),
        ("need_money", MONEY),
        ("ticket_money", MONEY),
    ),
    "checkouts": (
        ("order_parent_no", "bigint"),
        ("user_ip", "string"),
    ),
    "order_lines": (
        ("order_no", "bigint"),
        ("order_detail_no", "string"),
        ("device_no", "string"),
        ("goods_code", "string"),
        ("goods_name", "string"),
        ("sale_sum", "int"),
        ("sale_price", MONEY),
        ("item_amount", MONEY),
    ),
    "sub_orders": (
        ("order_no", "bigint"),
        ("recept_phone", "string"),
    ),
    "track_events": (
        ("member_id", "bigint"),
        ("ip", "string"),
        ("device_id", "string"),
        ("event_code", "string"),
        ("event_time", "timestamp"),
    ),
    "coupons": (
        ("member_id", "bigint"),
        ("coupon_code", "string"),
        ("coupon_type", "int"),
        ("create_time", "timestamp"),
        ("acquire_time", "timestamp"),
    ),
    "abnormal_orders": (
        ("order_no", "bigint"),
        ("abn_code", "string"),
        ("abn_log_record", "string"),
        ("follow_up_action", "string"),
        ("create_time", "timestamp"),
    ),
    "phone_allowlist": (("white_phone", "string"),),
    "exemptions": (
        ("member_id", "string"),
        ("recept_phone", "string"),
        ("recept_name", "string"),
        ("recept_address_detail", "string"),
        ("ip", "string"),
        ("device_id", "string"),
        ("register_time", "string"),
        ("circle_id", "bigint"),
        ("circle_size", "bigint"),
        ("level", "string"),
        ("day", "string"),
    ),
    "phone_areas": (
        ("phone_prefix", "string"),
        ("area", "string"),
    ),
}


def ddl(name: str) -> str:
    """Spark DDL string of a source table's schema."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of `name` from `df`, cast to their types."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table `name` stored as ``<root>/<name>.parquet``."""
    return conform(spark.read.parquet(join_path(root, f"{name}.parquet")), name)


class Sources:
    """Lazily read source tables of one data folder; with `orders_until`, without
    the orders sold after that day, as if the tables were read on it."""

    def __init__(self, spark: SparkSession, root: str, orders_until: dt.date | None = None):
        self.orders_until = orders_until
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            table = read_table(self.spark, self.root, name)
            if name == "shop_orders" and self.orders_until:
                table = table.where(F.col("sale_time").isNull() | (F.to_date("sale_time") <= F.lit(self.orders_until)))
            self._cache[name] = table
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
