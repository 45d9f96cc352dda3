"""The operators applied to whole tables: one function of (spark, data_dir) each.

`data_dir` holds the tables as <name>.parquet.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.llm import bpe, fingerprints, jaccard, language_model, languages, mixing, neighbours, packing, sharding, token_counts, vector_codes
from ringscope.llm.shared import lookup, ship_package, write_shared
from ringscope.session import join_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def fold(parts: int) -> Column:
    """Which of `parts` folds a document is in, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def token_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by encoded length, with the suffix sums that answer every context limit."""
    return token_counts.length_histogram(token_counts.encoded_lengths(read(spark, data_dir, "documents")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document; one fold in five is held out of training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(fold(5) != 1, F.lit(True)).alias("train"))
    model = language_model.train(docs)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return language_model.score(docs, model).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, of 40 with nearly equal bytes; equal texts stay together."""
    placed = sharding.assign_shards(read(spark, data_dir, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth embedding."""
    index = neighbours.build_index(read(spark, data_dir, "embeddings"))
    return neighbours.search(index, index.where("vec_id % 50 = 0"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    taken = (F.col("mix_size") * F.col("mix_copies")).alias("taken")
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"), taken)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one fold in four is held out of fitting."""
    docs = read(spark, data_dir, "documents")
    model = languages.fit(docs.where(fold(4) != 2))
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    found = languages.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited text's and the next document's."""
    return fingerprints.compare_with_next(read(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    decoded = bpe.decode_tokens(bpe.encode_texts(read(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and group of near duplicates."""
    return jaccard.near_duplicates(read(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code, its error and that of all embeddings with its label."""
    coded, codebooks = vector_codes.compress(read(spark, data_dir, "embeddings"), keep=("label",))
    # A null label is a label like others here.
    rows = write_shared(coded.withColumn("label", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))), "vector-codes")
    labels = rows.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return lookup(rows, "label", labels, "rows").select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in full training sequences.
    `tokenizer` is a JSON file; default: that of word tokens in the folder TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        pieces = packing.encode_pieces(read(spark, data_dir, "documents"), file.read())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(write_shared(pieces, "packing-pieces"))
