"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

A document's set holds its distinct shingles of five words. Two documents link
when the intersection of their sets is at least 75% of the union. Equal sets
are one class from the start. Candidates come from a size-aware join:

* Shingles are ordered from rare to common. Two linked sets share their first
  common shingles within the first quarter or so of either set.
* Small sets enumerate the pairs of shingles in that part; two small linked
  sets have such a pair in common.
* Large sets look through the inverted lists of the single shingles there,
  which also hold the sets that are only a little smaller.
* The boundary between small and large is where a row for each pair begins to
  cost more than rows for single shingles and the scan of their lists.
* Each row says how far into its set the shingle lies. What two sets share
  comes after the first shingle they share, so a shingle that is far into both,
  as in a passage that unlike documents repeat, can't be the first of a link.

Candidates are first held against sizes and a few parity bits of each set,
which rule out most pairs that don't link and none that do. Whole sets are
only compared for the rest.

Lists aren't expanded into all their pairs. Each class is first compared with
a few heads of its longest list, which joins most of what belongs together.
After that, members of a list are compared only if they are still in different
components, so no link between different components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.llm.shared import lookup, write_shared
from ringscope.llm.text_arrays import LOWER, distinct, mix, shingles, span_hashes, text_slices, words
from ringscope.operators.graph import connected_components

PERCENT = 75
# Counters that all shingles share; their size doesn't depend on the input.
COUNTERS = 1 << 21
LANE = 1 << 14
# Bytes of text handled at once. Shuffles need most of an executor's memory here.
TEXT_BYTES = 1 << 19
# Cost of writing and sorting one row, in steps of a list's scan.
ROW_COST = 50
# Heads of a list, and rounds in which classes meet new heads.
HEADS = 3
ROUNDS = 2
# Members beyond which a list is known to be long from the counters.
LONG = 1 << 16


def text_sets(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, np.ndarray]]:
    """(row, ascending shingle hashes) of every text; A-Z count as a-z."""
    for row, _, data, offsets in text_slices(batch, column, TEXT_BYTES):
        data = LOWER[data]
        starts, ends, bounds = words(data, offsets)
        values, bounds = distinct(*shingles(span_hashes(data, starts, ends), bounds))
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            yield row + i, values[a:b]


def class_id(values: np.ndarray) -> int:
    """The same for equal sets, and 64 random bits otherwise."""
    return int(mix(mix(values).sum(keepdims=True) + np.uint64(len(values))).view(np.int64)[0])


def parity_bits(values: np.ndarray) -> bytes:
    """For each of two to four times as many slots as the set has hashes, the
    parity of those that fall into it. Two sets differ in at least as many
    hashes as their bits differ in."""
    slots = max(64, 1 << (2 * len(values) - 1).bit_length())
    counts = np.bincount((values & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def may_link(left: bytes, right: bytes, sizes: int, percent: int = PERCENT) -> bool:
    """False only if sets with these bits, of together `sizes` hashes, can't link."""
    x, y = np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)
    while len(x) != len(y):  # halving the slots adds up their parities
        if len(x) > len(y):
            x = x[: len(x) // 2] ^ x[len(x) // 2 :]
        else:
            y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum()) <= sizes - 2 * -(-sizes * percent // (100 + percent))


def least_overlap(size: int, percent: int = PERCENT) -> int:
    """Shingles that a set of this size shares with any set it links to."""
    return -(-size * percent // 100)


def in_reach(least: np.ndarray, size: np.ndarray, place: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Whether a set with a shared shingle at `place` can link, over what follows,
    to a set that has it at `least` or later. Also works on columns."""
    return (least + size) * percent <= (size - place) * 100


def sum_counters(rows: DataFrame) -> np.ndarray:
    """Sum of the tasks' counters, given as rows (lane, counts); summed in two
    steps so that no task reads the lanes of all tasks."""

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(LANE, np.int32)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, np.int32)
        return pd.DataFrame({"lane": [key[0]], "counts": [total.tobytes()]})

    some = rows.groupBy("lane", F.pmod(F.xxhash64("counts"), F.lit(256)).alias("part")).applyInPandas(add, "lane int, counts binary")
    out = np.zeros((COUNTERS // LANE, LANE), np.int32)
    for row in some.groupBy("lane").applyInPandas(add, "lane int, counts binary").collect():
        out[row["lane"]] = np.frombuffer(row["counts"], np.int32)
    return out.reshape(-1)


def _lanes(counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    for lane, part in enumerate(counts.reshape(-1, LANE)):
        if part.any():
            yield lane, part.astype(np.int32).tobytes()


def _slots(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64(COUNTERS - 1)).astype(np.int64)


def describe_sets(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, class, bits) of all documents, and rows (lane,
    counts) with how many sets each shingle counter has met."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "n_shingles", "class", "bits", "lane", "counts"]
        for batch in batches:
            sizes, classes, pending = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), []
            bits: list[bytes | None] = [None] * len(batch)
            for row, values in text_sets(batch):
                sizes[row], classes[row], bits[row] = len(values), class_id(values), parity_bits(values)
                pending.append(values)
            for values in pending:
                np.add.at(total, _slots(values), 1)
            none = pa.nulls(len(batch))
            yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(classes), pa.array(bits, pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())], names=names)
        lanes = list(_lanes(total))
        none = pa.nulls(len(lanes), pa.int64())
        yield pa.record_batch([none, none, none, pa.nulls(len(lanes), pa.binary()), pa.array([x[0] for x in lanes], pa.int32()), pa.array([x[1] for x in lanes], pa.binary())], names=names)

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, class long, bits binary, lane int, counts binary")


def subset_boundary(counters: np.ndarray, percent: int = PERCENT) -> int:
    """Largest set size for which pairs of shingles cost less than single ones.

    The counters' second moment tells the mean length of the list in which a
    shingle of the input lies."""
    total = float(counters.sum())
    squares = sum(float((lane.astype(np.float64) ** 2).sum()) for lane in counters.reshape(-1, LANE))
    mean = max(1.0, (squares - total**2 / len(counters)) / max(1.0, total))
    size = 2
    while True:
        single = size + 1 - least_overlap(size + 1, percent) + 1
        if ROW_COST * (single + 1) * single / 2 > single * (ROW_COST + min(mean, LONG)):
            return size
        size += 1


def list_rows(docs: DataFrame, counters: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """(list, class, size, before, common, spread): the lists each class is in.
    before is how many of its shingles can't be shared with a set that it first
    meets in this list. common marks lists known to be long; their rows are
    spread by class and not by list."""
    shipped = docs.sparkSession.sparkContext.broadcast(counters)
    boundary = subset_boundary(counters, percent)
    usual = counters.mean() + 8 * np.sqrt(counters.mean() + 1)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = shipped.value
        for batch in batches:
            lists, classes, sizes, before, common, seen = [], [], [], [], [], set()
            for _, values in text_sets(batch):
                size = len(values)
                if size < 3 or (own := class_id(values)) in seen:
                    continue
                seen.add(own)
                counts = met[_slots(values)]
                order = np.argsort(counts, kind="stable")
                single = size - least_overlap(size, percent) + 1
                if size * 100 > boundary * percent:
                    first = order[:single]
                    lists.append(mix(values[first] + np.uint64(1)))
                    common.append(counts[first] > usual + LONG)
                    classes.append(np.full(single, own))
                    sizes.append(np.full(single, size, np.int32))
                    before.append(np.arange(single, dtype=np.int32))
                if size <= boundary:
                    first = values[order[: single + 1]]
                    a, b = np.triu_indices(len(first), 1)
                    # The order within a pair is that of the hashes, in every set.
                    low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
                    lists.append(mix(mix(low) * np.uint64(3) + high))
                    common.append(np.zeros(len(a), bool))
                    classes.append(np.full(len(a), own))
                    sizes.append(np.full(len(a), size, np.int32))
                    before.append((b - 1).astype(np.int32))
            if lists:
                lists, classes, sizes, before, common = (np.concatenate(x) for x in (lists, classes, sizes, before, common))
                lists, classes = lists.view(np.int64), classes.astype(np.int64)
                columns = (lists, classes, sizes, before, common, np.where(common, classes, lists))
                yield pa.record_batch([pa.array(c) for c in columns], names=["list", "class", "size", "before", "common", "spread"])

    return docs.select("text").mapInArrow(emit, "list long, class long, size int, before int, common boolean, spread long")


def shared_lists(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(list, class, size, before, met) of lists that more than one class is in,
    from rows of `list_rows`, without classes that can't link to any other there.
    Lists pass by in order and are never held whole; met is how many of a list's
    members passed together, a rough measure of its length."""
    names = ["list", "class", "size", "before", "met"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The row that waits to see whether its list goes on, whether the list is
        # already known to be shared, and the least `before` in it.
        last, known, least = None, False, 0
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(columns[0]):
                continue
            if last is not None:
                columns = [np.concatenate([x, c]) for x, c in zip(last, columns, strict=True)]
            again = np.zeros(len(columns[0]), bool)
            again[1:] = (columns[0][1:] == columns[0][:-1]) & (columns[1][1:] == columns[1][:-1])
            lists, classes, sizes, before, common = columns = [c[~again] for c in columns]
            shared = common.copy()
            shared[1:] |= lists[1:] == lists[:-1]
            shared[:-1] |= lists[1:] == lists[:-1]
            shared[0] |= known
            begins = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
            runs = np.diff(np.append(begins, len(lists)))
            firsts = before[begins]
            if last is not None:
                firsts[0] = least
            # Rows of common lists are spread, so the least of their lists isn't known here.
            shared &= common | in_reach(np.repeat(firsts, runs).astype(np.int64), sizes.astype(np.int64), before.astype(np.int64), percent)
            met = np.repeat(runs, runs).astype(np.int32)
            last, least = [c[-1:] for c in columns], firsts[-1]
            known = bool(common[-1]) or runs[-1] > 1 or (len(runs) == 1 and known)
            shared[-1] = False
            yield pa.record_batch([pa.array(c[shared]) for c in (*columns[:4], met)], names=names)
        if last is not None and known and (last[4][0] or in_reach(int(least), int(last[2][0]), int(last[3][0]), percent)):
            yield pa.record_batch([pa.array(c) for c in (*last[:4], np.array([2], np.int32))], names=names)

    ordered = rows.repartition("spread").select("list", "class", "size", "before", "common").sortWithinPartitions("list", "before", "class")
    return ordered.mapInArrow(scan, "list long, class long, size int, before int, met int")


def pairs_with_heads(members: DataFrame, turn: int) -> DataFrame:
    """(a, b): each class of rows (list, class, before, met, group) with those heads
    of its longest list that are in other groups. One head is of those with the
    least outside the list, to which most others link; every turn has other heads."""
    chance = [F.xxhash64("class", F.lit(turn * HEADS + i)) for i in range(HEADS)]
    heads = [F.min(F.struct((F.lit(0) if i else F.col("before")).alias("before"), chance[i].alias("chance"), "class", "group")) for i in range(HEADS)]
    lists = members.groupBy("list").agg(F.array(*heads).alias("heads"), F.count(F.lit(1)).alias("rows"))
    longest = members.groupBy("class", "group").agg(F.max(F.struct("met", "list"))["list"].alias("list"))
    used = lists.join(longest.select("list").distinct(), "list", "semi")
    met = lookup(longest, "list", used, "rows").select("class", "group", F.explode("heads").alias("head")).where("group != head.group")
    return met.select(F.least("class", "head.class").alias("a"), F.greatest("class", "head.class").alias("b")).distinct()


def pairs_still_apart(members: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(a, b): all pairs of classes that share a list, are in different groups
    and can link by their sizes and by what lies before the shared shingle. What
    lies outside a list's largest group is compared with all else in the list."""
    parts = members.groupBy("list", "group").agg(F.count(F.lit(1)).alias("n"), F.min("before").alias("least"))
    mixed = parts.groupBy("list").agg(F.max(F.struct("n", "group"))["group"].alias("main"), F.min("least").alias("least"), F.count(F.lit(1)).alias("parts"))
    open_ = members.join(mixed.where("parts > 1").drop("parts"), "list").where(in_reach(F.col("least"), F.col("size").cast("long"), F.col("before"), percent))
    side = lambda x: [F.col("class").alias(x), F.col("group").alias(f"{x}_group"), F.col("size").cast("long").alias(f"{x}_size"), (F.col("size") - F.col("before")).cast("long").alias(f"{x}_rest")]
    apart = open_.where("group != main").select("list", "main", *side("x"))
    others = open_.select("list", *side("y"))
    overlap = f"least(x_rest, y_rest) * {100 + percent} >= (x_size + y_size) * {percent}"
    found = apart.join(others, "list").where(f"x_group != y_group and (y_group = main or x < y) and {overlap}")
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def candidate_sets(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(class, shingles) of the classes in `candidates`: packed shingle hashes.

    Counters of the candidates, as small as those of the shingles, tell most
    other documents apart before anything is shuffled; a join does the rest."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            total[_slots(batch.column(0).to_numpy().view(np.uint64))] = 1
        lanes = list(_lanes(total))
        yield pa.record_batch([pa.array([x[0] for x in lanes], pa.int32()), pa.array([x[1] for x in lanes], pa.binary())], names=["lane", "counts"])

    shipped = docs.sparkSession.sparkContext.broadcast(sum_counters(candidates.mapInArrow(mark, "lane int, counts binary")) > 0)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = shipped.value, set()
        for batch in batches:
            classes, sets = [], []
            for _, values in text_sets(batch):
                own = class_id(values) if len(values) > 2 else None
                if own is not None and wanted[own & (COUNTERS - 1)] and own not in seen:
                    seen.add(own)
                    classes.append(own)
                    sets.append(values.tobytes())
            yield pa.record_batch([pa.array(classes, pa.int64()), pa.array(sets, pa.binary())], names=["class", "shingles"])

    found = docs.select("text").mapInArrow(emit, "class long, shingles binary")
    return found.join(candidates, "class", "semi").dropDuplicates(["class"])


def possible(pairs: DataFrame, classes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) that sizes and parity bits, from rows (class,
    n_shingles, bits), don't rule out. No pair that links is lost."""
    side = lambda key, n, bits: classes.select(F.col("class").alias(key), F.col("n_shingles").alias(n), F.col("bits").alias(bits))
    both = pairs.join(side("a", "n", "left"), "a").join(side("b", "m", "right"), "b")
    both = both.where(F.least("n", "m") * 100 >= F.greatest("n", "m") * percent).select("a", "b", "left", "right", (F.col("n") + F.col("m")).alias("sizes"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([may_link(*row, percent) for row in rows], pa.bool_()))

    return both.mapInArrow(check, "a long, b long")


def linked(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("right"))
    # Sets of too different sizes can't link, whatever they share.
    small, large = F.least(F.octet_length("left"), F.octet_length("right")), F.greatest(F.octet_length("left"), F.octet_length("right"))
    both = pairs.join(left, "a").join(right, "b").where(small * 100 >= large * percent).select("a", "b", "left", "right")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(check, "a long, b long")


def _classes_in(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()


def _members_of(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """One of `rows` for each class in `pairs`."""
    return rows.join(_classes_in(pairs), "class", "semi").select("class", "n_shingles", "bits").dropDuplicates(["class"])


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    component_id is the smallest doc_id that links lead to, its own included.
    A text of fewer than five words has its whole sequence as one shingle; one
    without words, or null, has none and links with nothing. Rows whose
    doc_id is null take part and don't count as smallest.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = write_shared(describe_sets(docs), "jaccard-sets")
    rows = described.where("lane is null").select("doc_id", "n_shingles", "class", "bits")
    counters = sum_counters(described.where("lane is not null").select("lane", "counts"))
    members = write_shared(shared_lists(list_rows(docs, counters, percent), percent), "jaccard-lists")

    links, groups = None, members.select("class", F.col("class").alias("group")).limit(0)
    for turn in range(ROUNDS + 1):
        grouped = members.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class")) if links is not None else members.withColumn("group", F.col("class"))
        pairs = pairs_with_heads(grouped, turn) if turn < ROUNDS else pairs_still_apart(grouped, percent)
        pairs = write_shared(pairs, "jaccard-pairs")
        near = write_shared(possible(pairs, _members_of(pairs, rows), percent), "jaccard-pairs")
        if near.isEmpty() and links is not None:
            continue
        sets = write_shared(candidate_sets(docs, _classes_in(near)), "jaccard-candidates")
        found = write_shared(linked(near, sets, percent), "jaccard-links")
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links, "a", "b").select(F.col("member_id").alias("class"), F.col("component").alias("group"))

    full = rows.where("n_shingles > 0")
    classes = full.groupBy("class").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")).join(groups, "class", "left")
    classes = classes.withColumn("group", F.coalesce("group", "class"))
    firsts = classes.groupBy("group").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members"))
    placed = lookup(classes.select("class", "group", "rows"), "group", firsts, "members").select("class", "component_id", "rows")
    out = lookup(full, "class", placed, "rows").select("doc_id", "n_shingles", "component_id")
    return out.unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
