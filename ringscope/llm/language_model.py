"""Score texts by prediction by partial matching over bytes.

Each byte of a text, and its end, is predicted from the bytes before it, spaces
and earlier words included. The model goes from the longest context it has
learned to shorter ones. Where a context never had what comes, it pays for an
escape, which is as likely as the context's distinct followers among its
occurrences and followers together. Bytes that a longer context had can't come
after its escape and are excluded from the shorter ones. Counts are those of
the running training texts.

Contexts have at most `ORDER` bytes. Longer ones are kept only after white space
that follows three words whose hash says so, at about every eighth word: if
training texts had these three words there, all that comes up to the next such
place, or the text's end, is predicted as one step, a long path of the context
trie on which nothing branches. After its escape it is predicted byte by byte.
What came before alone decides where such places are, so every text that gets
to one pays for the choice, and the probabilities of all texts add up to no
more than 1.

The trie is kept as rows and never in one place: contexts of two or more bytes
are worked out in tasks that hold all with the same last two bytes, and only
the counts below, at most 256 * 256, are known to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringscope.llm.shared import shared_for_now, write_shared
from ringscope.llm.text_arrays import LOWER, mix, ragged_sum, span_hashes, text_slices, words

# Bytes of context. With the byte itself they fill 6 bytes of an integer,
# nearest context byte first and the coded byte last.
ORDER = 5
# What ends a text and lies before it; UTF-8 has no such byte.
TEXT_END = 0xFF
SMOOTHING = 0.5
# A passage begins where the hash of the words before it is a multiple of this.
PASSAGE_WORDS = 8
CONTEXT_WORDS = 3
WORD, PASSAGE = 0, 1
# Documents of one block, whose distinct words and contexts are looked up together.
BLOCK_DOCS = 4000
# Contexts that one task works out, on average.
BIN_GRAMS = 100_000
# Contexts a task counts before it hands them on.
HELD_GRAMS = 1_500_000


@dataclass(frozen=True)
class ByteModel:
    """chances (key, slot, chance) has the log10 probability of each byte in its
    context. steps (kind, key, count, chance) has the training count of each
    word, and count and log10 probability of each passage after its first words.
    A passage's count is negative where texts went on differently after those
    words, with the chance of the escape. Passages have no row if no training
    text had those words, or only the text itself. tokens and vocabulary count
    all training tokens and the distinct ones, text ends included; texts is the
    number of training texts."""

    chances: DataFrame
    steps: DataFrame
    tokens: int
    vocabulary: int
    texts: int


def text_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text in turn, the packed context and byte at each of its bytes and its end."""
    coded = np.insert(data, offsets[1:], np.uint8(TEXT_END)).astype(np.uint64)
    firsts = offsets[:-1] + np.arange(len(offsets) - 1)
    grams = coded.copy()
    for k in range(1, ORDER + 1):
        before = np.full(len(coded), TEXT_END, np.uint64)
        before[k:] = coded[:-k]
        for place in range(k):  # here the k-th byte before is another text's
            at = firsts + place
            before[at[at < len(coded)]] = TEXT_END
        grams |= before << np.uint64(8 * (ORDER + 1 - k))
    return grams


def _slots(grams: np.ndarray) -> np.ndarray:
    """Numbers below 2**24 by which grams are dealt evenly."""
    return (mix(grams) >> np.uint64(40)).astype(np.int64)


@dataclass(frozen=True)
class Passages:
    """Passages of some texts: hash of the words before each, hash of these and
    the passage, its text and bytes, and whether it also ends the text."""

    contexts: np.ndarray
    keys: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    closing: np.ndarray


def passages(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Passages:
    """The passages of texts whose words have these hashes and stop at `ends`. Each
    begins after one byte of white space, and may be no more than the text's end."""
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(hashes)) - bounds[text_of]
    before = np.zeros(len(hashes), np.uint64)
    for k in range(CONTEXT_WORDS - 1, -1, -1):
        before[k:] = mix(before[k:] * np.uint64(0xD6E8FEB86659FD93) + hashes[: len(hashes) - k])
    lasts = np.flatnonzero((place >= CONTEXT_WORDS - 1) & (before % np.uint64(PASSAGE_WORDS) == 0) & (ends < offsets[text_of + 1]))
    texts, opens = text_of[lasts], ends[lasts] + 1
    closing = np.append(texts[1:] != texts[:-1], True)[: len(texts)]
    closes = np.where(closing, offsets[texts + 1], np.append(opens[1:], 0)[: len(opens)])
    contexts = before[lasts]
    keys = mix(contexts * np.uint64(3) + span_hashes(data, opens, closes) + closing.astype(np.uint64))
    return Passages(contexts, keys, texts, opens, closes, closing)


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(keys, np.uint64).view(np.int64))


def _counts(docs: DataFrame) -> DataFrame:
    """(kind, key, context, n, seen) of all words and passages in rows (text,
    train): n is how often training texts have them, and seen how often any
    text has the passage. Rows may repeat keys."""

    def rows_of(kind: int, keys: np.ndarray, contexts: np.ndarray, n: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(keys), kind, np.int32)), _signed(keys), _signed(contexts), pa.array(n.astype(np.int64)), pa.array(seen.astype(np.int64))]
        return pa.record_batch(columns, names=["kind", "key", "context", "n", "seen"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Tally(400_000)
        for batch in batches:
            train = batch.column("train").to_numpy(zero_copy_only=False).astype(np.int64)
            for row, end, data, offsets in text_slices(batch):
                data = LOWER[data]
                starts, ends, bounds = words(data, offsets)
                hashes = span_hashes(data, starts, ends)
                found = passages(data, offsets, hashes, ends, bounds)
                codes, unique = pd.factorize(found.keys)
                contexts = np.empty(len(unique), np.uint64)
                contexts[codes] = found.contexts
                yield rows_of(PASSAGE, unique, contexts, np.bincount(codes, train[row:end][found.texts], len(unique)), np.bincount(codes, minlength=len(unique)))
                for keys, n in held.add(hashes, np.repeat(train[row:end], np.diff(bounds))):
                    yield rows_of(WORD, keys, keys, n, n)
        for keys, n in held.rest():
            yield rows_of(WORD, keys, keys, n, n)

    return docs.select("text", "train").mapInArrow(count, "kind int, key long, context long, n long, seen long")


class _Tally:
    """Sums of weights by key, handed on when there are too many keys to hold."""

    def __init__(self, limit: int):
        self.limit, self.size = limit, 0
        self.keys: list[np.ndarray] = []
        self.sums: list[np.ndarray] = []

    def add(self, keys: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        codes, unique = pd.factorize(keys)
        self.keys.append(unique)
        self.sums.append(np.bincount(codes, weights, len(unique)))
        self.size += len(unique)
        if self.size > self.limit:
            keys, sums = next(self.rest())
            if len(keys) > self.limit // 2:
                yield keys, sums
            else:
                self.keys, self.sums, self.size = [keys], [sums], len(keys)

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.size:
            codes, unique = pd.factorize(np.concatenate(self.keys))
            sums = np.bincount(codes, np.concatenate(self.sums), len(unique))
            self.keys, self.sums, self.size = [], [], 0
            yield unique, sums


def _gram_counts(docs: DataFrame) -> DataFrame:
    """(key, n): all grams of rows (text, train), with how often training texts have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Tally(HELD_GRAMS)
        rows_of = lambda keys, n: pa.record_batch([_signed(keys), pa.array(n.astype(np.int64))], names=["key", "n"])
        for batch in batches:
            train = batch.column("train").to_numpy(zero_copy_only=False).astype(np.int64)
            for row, end, data, offsets in text_slices(batch):
                for keys, n in held.add(text_grams(LOWER[data], offsets), np.repeat(train[row:end], np.diff(offsets) + 1)):
                    yield rows_of(keys, n)
        for keys, n in held.rest():
            yield rows_of(keys, n)

    return docs.select("text", "train").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _low_orders(grams: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Training counts by (last byte, next byte), and by next byte."""
    shift = 8 * ORDER
    pairs = grams.where("n > 0").groupBy(F.shiftrightunsigned("key", shift).alias("ctx"), F.col("key").bitwiseAND(255).alias("sym"))
    pairs = pairs.agg(F.sum("n").alias("n")).toPandas()
    return pairs, pairs.groupby("sym", as_index=False)["n"].sum()


class _Level:
    """Counts of one order: bytes seen after each context."""

    def __init__(self, ctx: np.ndarray, sym: np.ndarray, n: np.ndarray):
        pairs, back = np.unique((ctx << np.uint64(8)) | sym, return_inverse=True)
        self.pairs, self.n = pairs, np.bincount(back, n, len(pairs))
        self.ctx, back = np.unique(pairs >> np.uint64(8), return_inverse=True)
        self.total, self.distinct = np.bincount(back, self.n, len(self.ctx)), np.bincount(back, minlength=len(self.ctx)).astype(float)
        self.back = back

    @staticmethod
    def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], 0.0)

    def excluded(self, shorter: _Level) -> np.ndarray:
        """For each context, the shorter one's count of the bytes seen here."""
        parent = ((self.pairs >> np.uint64(16)) << np.uint64(8)) | (self.pairs & np.uint64(255))
        return np.bincount(self.back, self.find(shorter.pairs, shorter.n, parent), len(self.ctx))


def log_probabilities(grams: np.ndarray, counts: np.ndarray, pairs: pd.DataFrame, single: pd.DataFrame) -> np.ndarray:
    """log10 probability of each gram's byte in its context. `grams` hold all
    that training texts have with the same two last context bytes, with their
    counts; grams of count 0 are only asked for."""
    sym = grams & np.uint64(255)
    seen = counts > 0
    levels = {k: _Level((grams >> np.uint64(8 * (ORDER + 1 - k)))[seen], sym[seen], counts[seen]) for k in range(2, ORDER + 1)}
    levels[1] = _Level(pairs["ctx"].to_numpy(np.uint64), pairs["sym"].to_numpy(np.uint64), pairs["n"].to_numpy())
    levels[0] = _Level(np.zeros(len(single), np.uint64), single["sym"].to_numpy(np.uint64), single["n"].to_numpy())
    out, done = np.zeros(len(grams)), np.zeros(len(grams), bool)
    gone, gone_kinds = np.zeros(len(grams)), np.zeros(len(grams))
    for k in range(ORDER, -1, -1):
        level = levels[k]
        ctx = grams >> np.uint64(8 * (ORDER + 1 - k)) if k else np.zeros(len(grams), np.uint64)
        total, kinds = level.find(level.ctx, level.total, ctx), level.find(level.ctx, level.distinct, ctx)
        n = level.find(level.pairs, level.n, (ctx << np.uint64(8)) | sym)
        left, left_kinds = total - gone, kinds - gone_kinds
        open_ = ~done & (left_kinds > 0)
        hit = open_ & (n > 0)
        chance = np.where(hit, n, left_kinds) / np.where(open_, left + left_kinds, 1)
        out[open_] += np.log10(chance[open_])
        done |= hit
        if k:
            gone, gone_kinds = level.find(level.ctx, level.excluded(levels[k - 1]), ctx), kinds
    # A byte no training text has: all such bytes are equally likely.
    return out - np.where(done, 0.0, np.log10(max(1, 257 - len(single))))


def train(docs: DataFrame) -> ByteModel:
    """Learn from rows (text, train): counts come from rows whose train is
    true; the contexts of the other rows are worked out too, so that they can
    be scored. Null texts count as empty."""
    spark = docs.sparkSession
    # Dealt by context, so that counts and what else follows a context come together.
    counts = _counts(docs).repartition("context").groupBy("kind", "key", "context").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    followed = Window.partitionBy("kind", "context")
    counts = counts.withColumns({"total": F.sum("n").over(followed), "kinds": F.sum((F.col("n") > 0).cast("int")).over(followed)})
    lonely = (F.col("total") == 0) | ((F.col("total") == 1) & (F.col("n") == 1) & (F.col("seen") == 1))
    escaped = (F.col("kind") == PASSAGE) & (F.col("n") == 0)
    chance = F.log10(F.when(escaped, F.col("kinds")).otherwise(F.col("n")) / (F.col("total") + F.col("kinds")))
    steps = counts.where((F.col("kind") == WORD) | ~lonely).select(
        "kind", "key", F.when(escaped, -1).otherwise(F.col("n")).alias("count"), F.when(F.col("kind") == PASSAGE, chance).otherwise(0.0).alias("chance")
    )
    steps = write_shared(steps, "model-steps")
    texts = docs.where("train").count()
    found = steps.where(F.col("kind") == WORD).agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    tokens, vocabulary = found[0] + texts, found[1] + (texts > 0)

    with shared_for_now(_gram_counts(docs), "model-grams") as grams:
        shipped = spark.sparkContext.broadcast(_low_orders(grams))

        def solve(rows: pd.DataFrame) -> pd.DataFrame:
            keys = rows["key"].to_numpy(np.int64)
            chance = log_probabilities(keys.view(np.uint64), rows["n"].to_numpy(), *shipped.value)
            return pd.DataFrame({"key": keys, "slot": _slots(keys.view(np.uint64)), "chance": chance.astype(np.float32)})

        bins = F.pmod(F.xxhash64(F.shiftrightunsigned("key", 8 * (ORDER - 1))), F.lit(max(12, grams.count() // BIN_GRAMS)))
        chances = write_shared(grams.groupBy(bins).applyInPandas(solve, "key long, slot int, chance float"), "model-bytes")
    return ByteModel(chances, steps, tokens, vocabulary, texts)


def _asked(texts: pa.Table, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of some texts by bin, and where each bin's begin and end."""
    found = np.unique(np.concatenate([pd.unique(text_grams(LOWER[data], offsets)) for _, _, data, offsets in text_slices(texts)]))
    dealt = _slots(found) % bins
    return found[np.argsort(dealt, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(dealt, minlength=bins))])


def _look_up(dealt: DataFrame, chances: DataFrame, bins: int) -> DataFrame:
    """(block, bin, chances): packed log10 probabilities of each block's distinct
    grams, in up to `bins` rows a block and in the order of `_asked`."""

    def ask(rows: pa.Table) -> pa.Table:
        found, bounds = _asked(rows, bins)
        used = np.flatnonzero(np.diff(bounds))
        packed = pa.array([found[bounds[i] : bounds[i + 1]].tobytes() for i in used], pa.binary())
        return pa.table({"block": pa.array(np.full(len(used), rows["block"][0].as_py())), "bin": pa.array(used), "grams": packed})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, values = known["key"].to_numpy().view(np.uint64), known["chance"].to_numpy()
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        found = [values[np.searchsorted(keys, np.frombuffer(part.as_py(), np.uint64))].tobytes() for part in asked["grams"]]
        return pa.table([asked["block"], asked["bin"], pa.array(found, pa.binary())], names=["block", "bin", "chances"])

    asked = dealt.groupBy("block").applyInArrow(ask, "block long, bin long, grams binary")
    known = chances.select(F.pmod("slot", F.lit(bins)).cast("long").alias("bin"), "key", "chance")
    return asked.groupBy("bin").cogroup(known.groupBy("bin")).applyInArrow(answer, "block long, bin long, chances binary")


def score(docs: DataFrame, model: ByteModel) -> DataFrame:
    """(doc_id, train, n_tokens, n_known, base_score, score) of rows (doc_id, text, train).

    Tokens are the words, A-Z as a-z, and one end of text. base_score is the
    log10 probability of the tokens by their smoothed counts alone, score that
    of the text by the byte model. All rows must have been given to `train`.

    Documents are dealt into blocks. A block's distinct words and contexts are
    looked up together, and come back to where its texts are.
    """
    blocks = max(1, docs.count() // BLOCK_DOCS)
    dealt = docs.select("doc_id", "text", "train", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).alias("block")).repartition(blocks, "block")
    fixed = np.log10(model.tokens + SMOOTHING * (model.vocabulary + 1))
    end_base = np.log10(model.texts + SMOOTHING) - fixed

    texts = model.texts

    def ask(rows: pa.Table) -> pa.Table:
        keys: list[list[np.ndarray]] = [[], []]
        for _, _, data, offsets in text_slices(rows):
            data = LOWER[data]
            starts, ends, bounds = words(data, offsets)
            hashes = span_hashes(data, starts, ends)
            keys[WORD].append(pd.unique(hashes))
            keys[PASSAGE].append(passages(data, offsets, hashes, ends, bounds).keys)
        unique = [np.unique(np.concatenate(k)) for k in keys]
        kinds = np.repeat(np.arange(2, dtype=np.int32), [len(k) for k in unique])
        return pa.table({"block": pa.array(np.full(len(kinds), rows["block"][0].as_py())), "kind": pa.array(kinds), "key": _signed(np.concatenate(unique))})

    asked = dealt.groupBy("block").applyInArrow(ask, "block long, kind int, key long")
    answers = asked.join(model.steps, ["kind", "key"]).select("block", "kind", "key", "count", "chance")
    bins = max(12, blocks // 4)
    answers = answers.unionByName(_look_up(dealt, model.chances, bins), allowMissingColumns=True)

    def add(rows: pa.Table, answers: pa.Table) -> pa.Table:
        packed = answers.filter(answers["bin"].is_valid()).sort_by("bin")
        grams, _ = _asked(rows, bins)
        order = np.argsort(grams)
        grams, spelled = grams[order], np.frombuffer(b"".join(packed["chances"].to_pylist()), np.float32)[order].astype(float)
        answers = answers.filter(answers["kind"].is_valid())
        kinds, keys = answers["kind"].to_numpy(), answers["key"].to_numpy().view(np.uint64)
        order = np.lexsort((keys, kinds))
        keys, cut = keys[order], int((kinds == WORD).sum())
        counts, chances = answers["count"].to_numpy()[order], answers["chance"].to_numpy()[order]
        train = rows["train"].to_numpy().astype(bool)
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for row, end, data, offsets in text_slices(rows):
            data = LOWER[data]
            starts, ends, bounds = words(data, offsets)
            hashes = span_hashes(data, starts, ends)
            codes, unique = pd.factorize(hashes)
            count = counts[np.searchsorted(keys[:cut], unique)][codes]
            # Each text has one place more than bytes, for its end.
            codes, unique = pd.factorize(text_grams(data, offsets))
            running = np.concatenate([[0.0], np.cumsum(spelled[np.searchsorted(grams, unique)][codes])])
            total = np.diff(running[offsets + np.arange(len(offsets))])
            found = passages(data, offsets, hashes, ends, bounds)
            learned, chance = (_Level.find(keys[cut:], v[cut:], found.keys) for v in (counts, chances))
            # Without a row, a training text's passage is the only one after its words.
            own = (learned == 0) & train[row:end][found.texts]
            byte_by_byte = running[found.ends + found.texts + found.closing] - running[found.starts + found.texts]
            step = np.where(own, np.log10(0.5), chance) - np.where(own | (learned > 0), byte_by_byte, 0.0)
            total += np.bincount(found.texts, step, len(total))
            columns[0].append(np.diff(bounds) + 1)
            columns[1].append(ragged_sum((count > 0).astype(np.int64), bounds) + (texts > 0))
            columns[2].append(ragged_sum(np.log10(count + SMOOTHING) - fixed, bounds) + end_base)
            columns[3].append(total)
        out = [pa.array(np.concatenate(c)) for c in columns]
        return pa.table([rows["doc_id"], rows["train"], *out], names=["doc_id", "train", "n_tokens", "n_known", "base_score", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, train boolean, n_tokens long, n_known long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add, schema)
