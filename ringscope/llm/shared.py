"""Intermediate tables in the cluster's shared folder, and joins on crowded keys."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.session import checkpoint_dir, join_path

# A key is crowded if it holds more than one in this many of all rows, so
# there can't be more than this many crowded keys.
CROWDED_SHARE = 1000

# Bytes of the rows that Python workers get at once. Texts are long, and whole
# batches of them lie in memory on both sides.
BATCH_BYTES = 4 << 20

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package where it isn't installed: its
    modules go to the executors once per application, as with --py-files. Also
    limit the bytes of their batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{os.path.basename(package)}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def write_shared(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a new folder below the shared checkpoint
    folder and read it back: lineage ends there, and any executor can read it."""
    path = join_path(checkpoint_dir(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shared_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As `write_shared`, but the new folder is deleted at the end of the block."""
    spark, path = df.sparkSession, join_path(checkpoint_dir(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def lookup(df: DataFrame, key: str, table: DataFrame, rows: str) -> DataFrame:
    """Left join of `df` with `table`, which has one row per `key` and in
    `rows` the number of df's rows that have it.

    Rows of crowded keys get theirs from a broadcast of at most
    `CROWDED_SHARE` rows and are scattered in the shuffled join of the rest, as are
    rows without a key, which match nothing.
    """
    values = [c for c in table.columns if c != key]
    total = table.agg(F.sum(rows).alias("__total"))
    marked = table.crossJoin(F.broadcast(total))
    crowded = F.col(rows) * CROWDED_SHARE > F.col("__total")
    few = marked.where(crowded).select(F.col(key).alias("__k"), F.struct(*values).alias("__few"))
    rest = marked.where(~crowded).select(F.col(key).alias("__r"), F.struct(*values).alias("__rest"), F.lit(0).alias("__s"))
    out = df.join(F.broadcast(few), F.col(key) == F.col("__k"), "left")
    plain = [f.name for f in df.schema if f.dataType.typeName() not in ("map", "variant")]
    scatter = F.when(F.col("__few").isNotNull() | F.col(key).isNull(), 1 + F.pmod(F.xxhash64(*plain), F.lit(1 << 20))).otherwise(0)
    out = out.withColumn("__t", scatter).join(rest, (F.col(key) == F.col("__r")) & (F.col("__t") == F.col("__s")), "left")
    got = F.coalesce("__few", "__rest")
    return out.select(*[df[c] for c in df.columns], *[got[v].alias(v) for v in values])
