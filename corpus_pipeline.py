"""Turn the raw documents into token ids for training.

Each stage takes (spark, documents, data folder) and returns a DataFrame that
is written before the next stage reads it. All but the last return documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.llm import bpe, jaccard, languages, mixing
from ringscope.llm.queries import read
from ringscope.llm.shared import ship_package, write_shared


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told; lang becomes that language.

    The languages are learned from the documents' own labels. Texts that are
    null or have no letter go; nothing else is reason enough to drop one."""
    ship_package(spark)
    # A row's own columns stay together, so that none of them can clash with what is added.
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = languages.predict(rows, languages.fit(docs)).where(F.col("lang_pred") != languages.UNDETERMINED)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest id.

    Ids may be null, which counts as greatest, or belong to several texts, so
    documents are told apart by id and text."""
    marked = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = jaccard.near_duplicates(marked.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    chosen = marked.select("doc_id", "__row").join(groups, "__row").groupBy("component_id").agg(first.alias("__row"))
    return marked.join(chosen, "__row", "semi").dropDuplicates(["__row"]).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many copies of each document as the mix of sources takes."""
    mixed = mixing.mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"))
    copies = mixed.where("mix_copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
    return copies.select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, tokens): packed token ids of every document."""
    return bpe.encode_texts(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mix", mix_by_weight),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `data_dir`."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_shared(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
