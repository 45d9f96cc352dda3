"""Bottom-k sketches of documents' word shingles.

A sketch holds the k smallest distinct hashes of a text's shingles. Sketches
of parts merge into the sketch of the whole, and two sketches estimate how
much their texts share, how much of one lies in the other, and how many
distinct shingles each has. Sketches with fewer than k hashes are exact.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.llm.text_arrays import LOWER, SLICE_BYTES, shingles, span_hashes, text_slices, words

SKETCH_SIZE = 128
# Documents that lie in one stretch of the order of doc_id, on average.
STRETCH = 4000


def sketch_texts(texts: pa.Array, k: int = SKETCH_SIZE) -> list[np.ndarray]:
    """Each text's k smallest distinct shingle hashes, ascending; A-Z count as
    a-z, and a text without words, or null, has none."""
    out = []
    for _, _, data, offsets in text_slices(pa.record_batch([texts], names=["text"])):
        data = LOWER[data]
        starts, ends, bounds = words(data, offsets)
        hashes, bounds = shingles(span_hashes(data, starts, ends), bounds)
        out += [np.unique(hashes[a:b])[:k] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """Sketch of the union of both texts' shingles."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < k else (k - 1) / (float(a[k - 1]) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated shared share of the union of both sets; two empty sets are alike."""
    union = merge(a, b, k)
    if not len(union):
        return 1.0
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), union).sum() / len(union))


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of a's shingles that b has too; an empty set lies in any."""
    size = distinct_shingles(a, k)
    return 1.0 if not size else min(1.0, resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k) / size)


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = SKETCH_SIZE) -> DataFrame:
    """(key, fingerprint) of each row's whole text."""
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([to_text(s) for s in sketch_texts(batch.column(1), k)], pa.string())], names=[key, "fingerprint"])

    return rows.mapInArrow(sketch, f"`{key}` {rows.schema[key].dataType.simpleString()}, fingerprint string")


def merge_fingerprints(parts: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """(key, fingerprint) of wholes whose parts are the rows of (key,
    fingerprint). Tasks merge what they hold before anything is shuffled, so a
    key has at most one row from each task; null fingerprints don't count."""
    rows = parts.where(F.col("fingerprint").isNotNull()).select(key, "fingerprint")

    def union(rows: pd.DataFrame) -> pd.DataFrame:
        merged = rows.groupby(key, dropna=False)["fingerprint"].agg(lambda s: to_text(np.unique(np.concatenate([from_text(f) for f in s]))[:k]))
        return merged.reset_index()

    def before(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({key: [], "fingerprint": []})
        for batch in batches:
            held = union(pd.concat([held, batch]) if len(held) else batch)
            if len(held) > 20_000:
                yield held
                held = held.iloc[:0]
        if len(held):
            yield held

    return rows.mapInPandas(before, rows.schema).groupBy(key).applyInPandas(union, rows.schema)


def compare_with_next(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Compare each document with the next in descending doc_id, and with an
    edited text: its own whose last half is replaced by the next one's first
    characters, as many or all. After the last document comes the first.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Null texts count as empty, null ids come last,
    and rows with the same id follow by text.

    Documents are dealt by stretches of doc_id and sorted, so that a task
    passes over them in order and holds a few at a time; each stretch also
    gets a copy of the document that begins the next one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    count = rows.count()
    n = max(1, count // STRETCH)
    cuts = np.unique(rows.where("doc_id is not null").approxQuantile("doc_id", [i / n for i in range(1, n)], 1 / (8 * n))) if n > 1 else np.zeros(0)

    @F.pandas_udf("long")
    def stretch_of(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(cuts, ids.fillna(0).to_numpy(np.float64), "right")
        return pd.Series(np.where(ids.isna(), -1, found))

    placed = rows.withColumn("stretch", stretch_of("doc_id"))
    # One row per stretch; a stretch without documents has none.
    tops = rows.select("doc_id").withColumn("stretch", stretch_of("doc_id")).groupBy("stretch").agg(F.max("doc_id").alias("top")).orderBy(F.desc("stretch")).collect()
    guests = [(tops[(i + 1) % len(tops)]["top"], t["stretch"]) for i, t in enumerate(tops)]
    guests = docs.sparkSession.createDataFrame(guests, "top long, stretch long")
    first = rows.join(F.broadcast(guests), F.expr("doc_id <=> top")).groupBy("stretch").agg(F.min("text").alias("text"))
    first = first.select(F.lit(None).cast("long").alias("doc_id"), "text", "stretch", F.lit(True).alias("guest"))
    order = ["stretch", "guest", F.desc_nulls_last("doc_id"), "text"]
    sorted_rows = placed.withColumn("guest", F.lit(False)).unionByName(first).repartition(max(1, len(tops)), "stretch").sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(row)
                size += len(row[1])
                if size > SLICE_BYTES // 2:
                    yield _compare_rows(held, k)
                    held, size = held[-1:], len(row[1])
        yield _compare_rows(held, k)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return sorted_rows.mapInArrow(compare, schema)


def _compare_rows(rows: list[tuple], k: int) -> pa.RecordBatch:
    """Results of all but the last of rows (doc_id, text, stretch, guest) and of guests."""
    texts = [r[1] for r in rows]
    own = sketch_texts(pa.array(texts, pa.string()), k)
    at = [i for i, r in enumerate(rows[:-1]) if not r[3]]
    edited = []
    for i in at:
        half = len(texts[i]) // 2
        edited.append(texts[i][: len(texts[i]) - half] + texts[i + 1][:half])
    others = sketch_texts(pa.array(edited, pa.string()), k)
    return pa.record_batch(
        {
            "doc_id": pa.array([rows[i][0] for i in at], pa.int64()),
            "n_chars": pa.array([len(texts[i]) for i in at], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
            "fingerprint": pa.array([to_text(own[i]) for i in at], pa.string()),
            "edited_fingerprint": pa.array([to_text(o) for o in others], pa.string()),
            "near_edited": pa.array([resemblance(own[i], o, k) for i, o in zip(at, others, strict=True)], pa.float64()),
            "near_next": pa.array([resemblance(own[i], own[i + 1], k) for i in at], pa.float64()),
        }
    )
