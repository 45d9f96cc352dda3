"""Exact histogram of documents by encoded length, and what it answers.

Every document is encoded whole; only (length, documents) pairs are shuffled.
Suffix sums over the histogram then answer, for any context limit, how many
documents fit, how many tokens they hold and how many tokens remain when
longer documents are cut at the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringscope.llm.shared import write_shared
from ringscope.llm.tokenizer import encoding, read_rank_file

# Lengths per band of the two-level suffix sum.
BAND = 4096


def encoded_lengths(docs: DataFrame, text: str = "text", rank_file: str | None = None) -> DataFrame:
    """(length): tokens of each row's whole text; a null or empty text has 0."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_rank_file(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        for batch in batches:
            yield pa.record_batch({"length": pa.array([len(encoder.encode_ordinary(t.as_py() or "")) for t in batch.column(0)], pa.int64())})

    return docs.select(F.col(text).cast("string")).mapInArrow(encode, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, ascending lengths answering:

    docs, tokens: documents of exactly this length and their tokens;
    docs_longer, tokens_longer: suffix sums over greater lengths;
    docs_fitting: documents of at most this length;
    truncated_tokens: all tokens left when documents are cut at this length;
    quantile: share of documents of at most this length.
    An empty input gives no rows.
    """
    # All that follows reads these few rows again, so texts are encoded once.
    counts = write_shared(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("docs")), "lengths")
    counts = counts.withColumn("tokens", F.col("length") * F.col("docs"))
    counts = counts.withColumn("band", F.floor(F.col("length") / BAND))
    bands = counts.groupBy("band").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t"))
    after = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(
        "band",
        F.coalesce(F.sum("d").over(after), F.lit(0)).alias("band_docs"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("band_tokens"),
        F.sum("d").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_docs"),
    )
    longer = Window.partitionBy("band").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    out = counts.join(bands, "band").select(
        "length", "docs", "tokens", "all_docs",
        (F.col("band_docs") + F.coalesce(F.sum("docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("band_tokens") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))).alias("tokens_longer"),
    )
    out = out.withColumn("docs_fitting", F.col("all_docs") - F.col("docs_longer"))
    total = out.agg(F.sum("tokens").alias("all_tokens"))
    return out.crossJoin(F.broadcast(total)).select(
        "length", "docs", "tokens", "docs_longer", "tokens_longer", "docs_fitting",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("length") * F.col("docs_longer")).alias("truncated_tokens"),
        (F.col("docs_fitting") / F.col("all_docs")).alias("quantile"),
    )


def answer_limits(histogram: DataFrame, limits: DataFrame) -> DataFrame:
    """For each row of `limits` (limit): docs_fitting, truncated_tokens.

    A limit between two lengths takes the sums of the greatest length that
    fits; below the shortest document nothing fits and every document is cut
    at the limit. `limits` is a short list that the caller states.
    """
    ends = histogram.agg(F.max(F.col("docs_fitting")).alias("n"))
    fits = F.when(F.col("length") <= F.col("limit"), F.struct("length", "docs_fitting", "docs_longer", "truncated_tokens"))
    best = F.broadcast(limits.select(F.col("limit").cast("long")).distinct()).join(histogram, F.lit(True), "left").groupBy("limit").agg(F.max(fits).alias("h"))
    more = F.col("limit") - F.coalesce(F.col("h.length"), F.lit(0))
    n = F.coalesce(F.col("h.docs_longer"), F.col("n"), F.lit(0))
    return best.crossJoin(F.broadcast(ends)).select(
        "limit",
        F.coalesce("h.docs_fitting", F.lit(0)).alias("docs_fitting"),
        (F.coalesce("h.truncated_tokens", F.lit(0)) + more * n).alias("truncated_tokens"),
    )


def length_at_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least `share` of the documents don't exceed."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("length")).first()[0]
