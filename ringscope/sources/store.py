"""Table storage of the jobs' outputs: whole tables and partitioned
histories, as Parquet folders.

A table that others read while it is replaced keeps each version in a folder of
its own. A version counts once a marker beside it names it as complete.

A run replaces exactly the partition it names, which gets a new version in the
same way: an empty result empties that partition (dynamic partition overwrite
would leave the old rows), every other partition stays untouched, and runs in
other applications keep what they are reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ringscope.session import join_path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a folder that nobody else reads yet, and return the stored table."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _newest(names: Collection[str]) -> str | None:
    """The newest version that has its marker, among the names in a table's folder."""
    return max((name[1:] for name in names if name.startswith("_") and name[1:] in names), default=None)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder name of a replaceable table's newest complete version."""
    folder, files = _folder(spark, path)
    return _newest({f.getPath().getName() for f in files.listStatus(folder)} if files.exists(folder) else ())


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder to write a table's next version to. It becomes the current
    one when the block ends without an error."""
    last = current_version(spark, path)
    version = f"{int(last.split('-')[0]) + 1 if last else 1:08d}-{uuid.uuid4().hex}"
    yield join_path(path, version)
    marker, files = _folder(spark, join_path(path, f"_{version}"))
    files.create(marker).close()


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole table with `df` and return the stored table.

    Until the new version is complete, `read_current` gives the old one, also
    if the writing job dies. Old versions stay for those who still read them."""
    with new_version(df.sparkSession, path) as folder:
        return write_table(df, folder)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table that `replace_table` writes."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table in {path}")
    return spark.read.parquet(join_path(path, version))


def partition_path(path: str, spec: Sequence[tuple[str, object]]) -> str:
    return join_path(path, *[f"{k}={v}" for k, v in spec])


def _without(df: DataFrame, spec: Sequence[tuple[str, object]]) -> DataFrame:
    return df.drop(*[k for k, _ in spec if k in df.columns])


def overwrite_partition(df: DataFrame, path: str, spec: Sequence[tuple[str, object]]) -> None:
    """Replace one partition of a partitioned table, keeping the others. Those
    who read its old rows can go on.

    `spec` lists (column, value) of the partition; those columns, if present
    in `df`, are dropped from the stored files."""
    replace_table(_without(df, spec), partition_path(path, spec))


def append_partition(df: DataFrame, path: str, spec: Sequence[tuple[str, object]]) -> None:
    """Append rows to one partition of a partitioned table."""
    folder = partition_path(path, spec)
    version = current_version(df.sparkSession, folder)
    _without(df, spec).write.mode("append").parquet(join_path(folder, version) if version else folder)


def create_partitioned(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Make sure that there is a partitioned table at `path`, empty if it is
    new, and return it."""
    folder, files = _folder(spark, path)
    files.mkdirs(folder)
    return read_partitioned(spark, path, ddl)


def _current_files(files, folder) -> list[str]:
    """The folders of current versions in a partitioned table, and the files of
    partitions without versions."""
    found = {f.getPath().getName(): f for f in files.listStatus(folder)}
    parts = [f.getPath() for name, f in found.items() if "=" in name and f.isDirectory()]
    if parts:
        return [path for part in parts for path in _current_files(files, part)]
    version = _newest(found)
    if version:
        return [found[version].getPath().toString()]
    return [f.getPath().toString() for name, f in found.items() if f.isFile() and name[0] not in "_."]


def read_partitioned(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a partitioned table with a fixed schema, partition columns
    included, so partition values keep their declared types."""
    folder, files = _folder(spark, path)
    current = _current_files(files, folder)
    return spark.read.schema(ddl).option("basePath", path).parquet(*current) if current else spark.createDataFrame([], ddl)


def read_partition(spark: SparkSession, path: str, spec: Sequence[tuple[str, object]], ddl: str) -> DataFrame:
    """The current rows of one partition. The partition columns are null."""
    folder = partition_path(path, spec)
    version = current_version(spark, folder)
    return spark.read.schema(ddl).parquet(join_path(folder, version) if version else folder)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (Spark checks the path when a reader
    is created)."""
    try:
        spark.read.schema("__probe int").parquet(path)
        return True
    except AnalysisException:
        return False
