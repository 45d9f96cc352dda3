"""Language identification with a blended-spectrum string kernel.

Two texts are as alike as the n-grams of letters, n from 1 to 4, that occur in
both (presence, not counts), scaled by the n-grams each has. A bounded sample
of labelled documents is compared with landmark texts; the Nystroem method
turns those kernel values into features, on which one ridge regression per
language is solved. A text's scores are then its n-gram presence times one
matrix, computed for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.llm.text_arrays import LOWER, text_slices

LONGEST_GRAM = 4
# Labelled documents used for each language, and the landmarks among them.
FIT_ROWS = 300
LANDMARKS = 100
RIDGE = 1e-3
# Languages whose weights are summed together, and bytes of text. Both bound a worker's memory.
LANGUAGES_AT_ONCE = 4
TEXT_BYTES = 1 << 18
# Steepness with which the lead of a language over the others becomes a score.
SHARPNESS = 8.0
UNDETERMINED = "und"


def text_grams(data: np.ndarray) -> list[np.ndarray]:
    """Distinct n-grams of one text for each n, as integers with n in the top
    byte. Bytes that are ASCII but no letters count as one space."""
    data = LOWER[data]
    plain = (data < 128) & ~((data >= 97) & (data <= 122))
    data = np.where(plain, np.uint8(32), data).astype(np.uint64)
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])] if len(data) else data
    grams, out = np.zeros(len(data), np.uint64), []
    for n in range(1, LONGEST_GRAM + 1):
        if len(data) < n:
            break
        grams = (grams[: len(data) - n + 1] << np.uint64(8)) | data[n - 1 :]
        out.append(np.unique(grams) | np.uint64(n << 32))
    return out


@dataclass(frozen=True)
class LanguageModel:
    """languages[i] has the weights weights[:, i] of the n-grams in `grams`."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """One row of scores per text."""
        found, rows, norms = [], [], np.ones(len(texts))
        for i, data in enumerate(texts):
            grams = np.concatenate([np.zeros(0, np.uint64), *text_grams(data)])
            norms[i] = np.sqrt(max(1, len(grams)))
            at = np.searchsorted(self.grams[:-1], grams)
            found.append(at[self.grams[at] == grams])
            rows.append(len(found[-1]))
        found, ends = np.concatenate([np.zeros(0, np.int64), *found]), np.cumsum(rows, dtype=np.int64)
        out = np.empty((len(texts), len(self.languages)))
        for first in range(0, len(self.languages), LANGUAGES_AT_ONCE):
            part = self.weights[:, first : first + LANGUAGES_AT_ONCE]
            totals = np.zeros((len(found) + 1, part.shape[1]))
            np.cumsum(part[found], axis=0, out=totals[1:])
            out[:, first : first + LANGUAGES_AT_ONCE] = totals[ends] - totals[ends - rows]
        return out / norms[:, None]


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", rows: int = FIT_ROWS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from at most `rows` documents of each language.

    The sample is chosen by a hash of the text, so it is the same in every run
    and doesn't depend on how rows are stored. Rows without a label, and texts
    without a letter, teach nothing; no usable row at all gives a model without languages.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(label).alias("label"), F.col(text).alias("text"))
    # Copies share their text's hash and pass or fail together, so they count once.
    sizes = usable.select("label", F.xxhash64("text").alias("hash")).distinct().groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # A hash below the bar keeps about twice the texts wanted, wherever they lie.
    bar = F.least(F.lit(1.0), F.lit(2.0 * rows) / F.col("n"))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    chosen = usable.join(F.broadcast(sizes), "label").withColumn("share", share).where(F.col("share") < bar)
    sample = chosen.select("label", "share", "text").distinct().toPandas()
    if sample.empty:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0)))
    sample = sample.sort_values(["share", "label", "text"]).groupby("label").head(rows)
    sample = sample.sort_values(["label", "share", "text"], ignore_index=True)
    languages = sorted(sample["label"].unique())
    marks = np.flatnonzero(sample.groupby("label").cumcount() < landmarks)

    sets = [np.concatenate(text_grams(np.frombuffer(t.encode(), np.uint8))) for t in sample["text"]]
    grams = np.unique(np.concatenate([sets[i] for i in marks]))
    norms = np.sqrt([len(s) for s in sets])
    places = [np.minimum(np.searchsorted(grams, s), len(grams) - 1) for s in sets]
    places = [at[grams[at] == s] for at, s in zip(places, sets, strict=True)]
    kernel = np.empty((len(sets), len(marks)))
    for first in range(0, len(marks), 64):  # a few landmarks at a time bound the memory
        part = marks[first : first + 64]
        presence = np.zeros((len(grams), len(part)), np.float32)
        for column, i in enumerate(part):
            presence[places[i], column] = 1 / norms[i]
        for i, at in enumerate(places):
            kernel[i, first : first + 64] = presence[at].sum(axis=0) / norms[i]

    values, vectors = np.linalg.eigh(kernel[marks])
    kept = values > values.max() * 1e-8
    project = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ project
    wanted = np.where(sample["label"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + RIDGE * len(sets) * np.eye(features.shape[1]), features.T @ wanted)
    dual = project @ solved
    weights = np.zeros((len(grams), len(languages)), np.float64)
    for row, i in enumerate(marks):
        weights[places[i]] += dual[row] / norms[i]
    return LanguageModel(languages, grams, weights)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with lang_pred and lang_score (0 to 1), judged by whole texts;
    earlier columns of these names are replaced. A text that is null or has no
    letter gets 'und' and score 0, as do all texts if the model has no language."""
    kept = docs.drop("lang_pred", "lang_score")
    if not model.languages:
        return kept.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("lang_score"))
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def classify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shipped.value
        names = np.array(model.languages, object)
        for column in columns:
            found = []
            for _, _, data, offsets in text_slices(pa.record_batch([column], names=["text"]), limit=TEXT_BYTES):
                scores = model.scores([data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                odds = np.exp(SHARPNESS * (scores - scores.max(axis=1, keepdims=True)))
                best = pa.array(names[scores.argmax(axis=1)], pa.string())
                found.append(pa.StructArray.from_arrays([best, pa.array(odds.max(axis=1) / odds.sum(axis=1))], ["lang", "score"]))
            yield pa.concat_arrays(found) if found else pa.array([], pa.struct({"lang": pa.string(), "score": pa.float64()}))

    # Only the text goes to the Python workers, and only the finding comes back. As
    # the function isn't deterministic to Spark, a filter on it doesn't run it again.
    judged = kept.select("*", classify.asNondeterministic()(F.col(text)).alias("__found"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"))
    lang = F.when(F.col("__letters"), F.col("__found.lang")).otherwise(UNDETERMINED)
    score = F.when(F.col("__letters"), F.col("__found.score")).otherwise(0.0)
    return judged.select(*[f"`{c}`" for c in kept.columns], lang.alias("lang_pred"), score.alias("lang_score"))
