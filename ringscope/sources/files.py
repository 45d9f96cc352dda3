"""Text inputs and outputs: space-delimited lists, tab-separated reports and
LIBSVM-format labelled vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def first_field(lines: DataFrame, line: str = "value", out: str = "white_phone") -> DataFrame:
    """The first field of each text line split on a single space; an empty
    line gives an empty string. One row per line."""
    return lines.select(F.split(F.col(line), " ", 2).getItem(0).alias(out))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text lines."""
    lines.write.mode("overwrite").text(path)


def load_list(spark: SparkSession, path: str, out: str = "white_phone") -> DataFrame:
    """Load a space-delimited text list: the first field of every line."""
    return first_field(spark.read.text(path), "value", out)


def export_report(df: DataFrame, path: str) -> None:
    """Write a report as UTF-8 tab-separated text with a header line; every
    value is written as its text, NULL as an empty field."""
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    (
        text.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`export_report`, all columns as text."""
    return (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("multiLine", True)
        .csv(path)
    )


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write labelled feature vectors in LIBSVM text format."""
    df.select(F.col(label).alias("label"), F.col(features).alias("features")).write.mode("overwrite").format(
        "libsvm"
    ).save(path)


def load_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read labelled sparse vectors (label, features) from LIBSVM text."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)
