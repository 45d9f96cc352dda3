"""Session settings every job relies on, and where jobs keep their tables.

Jobs read times as UTC instants, rely on adaptive execution for runtime
re-planning (partition coalescing, skew-join splitting, size-checked
broadcast conversion) and cut lineage with reliable checkpoints in the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# SQL settings a job needs; set only at session level, never per query.
JOB_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

WAREHOUSE_CONF = "spark.ringscope.warehouse"
SCOPE_CONF = "spark.ringscope.scope"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings jobs depend on and make sure reliable
    checkpoints have a shared folder."""
    for key, value in JOB_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses the folder the session already has (``spark.checkpoint.dir`` or a
    folder set on the context). Only when none is set does it pick a folder
    under the warehouse, which on a cluster is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = join_path(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the tables jobs write: ``spark.ringscope.warehouse`` if
    set, else a folder inside the session's SQL warehouse."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return join_path(spark.conf.get("spark.sql.warehouse.dir"), "ringscope")


def dataset_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder of one source data set. It is the same for every
    application, so that a new one finds the history and exemptions of those
    before it. Set ``spark.ringscope.scope`` to keep applications apart."""
    normal = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    tag = hashlib.sha1(normal.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(normal.rstrip("/")) or "data"
    scope = spark.conf.get(SCOPE_CONF, None)
    return join_path(warehouse_root(spark), f"{base}-{tag}", *([scope] if scope else []))


def join_path(root: str, *parts: str) -> str:
    out = root.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with an eager reliable checkpoint in the shared
    checkpoint folder; Spark computes the plan once, in the job that writes
    the checkpoint files."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
