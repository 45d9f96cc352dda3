"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Components become integers and vectors are cut into equal parts. Each part
position has its own codebook, fitted by Lloyd's algorithm: every part goes to
its nearest entry, then every entry moves to the mean of its parts.

Not every part is compared with every entry. Vectors are stored in chunks with
a tree over each position's parts, and the entries get a tree as well. Both are
walked down together. The bounding boxes of two nodes limit how near and how
far their members can be, which rules out most combinations. Where one entry is
left for a node, all its parts are assigned at once by their sum; the parts of
the last undecided nodes are compared with the entries that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringscope.llm.shared import write_shared

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# One step of the integer grid is 1 / STEPS. Components end at +-LIMIT steps, so
# that squared distances and sums stay exact in 64 bits.
STEPS = 256
LIMIT = 1 << 24
CHUNK_ROWS = 4096
LEAF_ROWS = 8


@dataclass(frozen=True)
class Tree:
    """Points ordered so that each node is a range; level i has nodes bounds[i][j]:bounds[i][j+1]."""

    points: np.ndarray
    bounds: list[np.ndarray]

    def boxes(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        starts = self.bounds[level][:-1]
        return np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)


def halves(rows: int, leaf: int) -> list[np.ndarray]:
    """Bounds of nodes, each level's cut in two, down to at least `leaf` rows a node."""
    depth = max(0, (max(1, rows) // leaf).bit_length() - 1)
    return [(np.arange((1 << level) + 1) * rows) >> level for level in range(depth + 1)]


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Order of the rows in which each node is cut across its widest side."""
    order, bounds = np.arange(len(points)), halves(len(points), leaf)
    for level in bounds[:-1]:
        inside = points[order]
        widest = (np.maximum.reduceat(inside, level[:-1]) - np.minimum.reduceat(inside, level[:-1])).argmax(axis=1)
        node = np.repeat(np.arange(len(level) - 1), np.diff(level))
        order = order[np.lexsort((inside[np.arange(len(order)), widest[node]], node))]
    return order


def _squares(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _children(bounds: list[np.ndarray], level: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, its first child on the next one and the number of
    children; itself on the last level."""
    here = bounds[level]
    if level + 1 == len(bounds):
        return np.arange(len(here) - 1), np.ones(len(here) - 1, np.int64)
    first = np.searchsorted(bounds[level + 1], here)
    return first[:-1], np.diff(first)


def _spread(firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, value): the values firsts[row] .. firsts[row]+counts[row]-1 of every row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.repeat(firsts - (np.cumsum(counts) - counts), counts) + np.arange(len(rows))


def assign(parts: Tree, entries: Tree, entry_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, sums, counts): the nearest entry of each part in tree order, ties to
    the smaller id, and the sum and number of the parts of each entry."""
    codes = np.zeros(len(parts.points), np.int64)
    sums, counts = np.zeros_like(entries.points), np.zeros(len(entries.points), np.int64)
    cached = np.concatenate([np.zeros((1, parts.points.shape[1]), np.int64), np.cumsum(parts.points, axis=0)])
    node, other, level, side = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while True:
        (low, high), (least, most) = parts.boxes(level), entries.boxes(side)
        gap = np.maximum(0, np.maximum(low[node] - most[other], least[other] - high[node]))
        reach = np.maximum(high[node] - least[other], most[other] - low[node])
        begins = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        limit = np.repeat(np.minimum.reduceat(_squares(reach), begins), np.diff(np.append(begins, len(node))))
        left = _squares(gap) <= limit
        node, other = node[left], other[left]
        if side + 1 == len(entries.bounds):  # every node is one entry
            alone = np.bincount(node, minlength=len(low))[node] == 1
            starts, ends, ids = parts.bounds[level][node[alone]], parts.bounds[level][node[alone] + 1], entry_ids[other[alone]]
            np.add.at(sums, ids, cached[ends] - cached[starts])
            np.add.at(counts, ids, ends - starts)
            rows, places = _spread(starts, ends - starts)
            codes[places] = ids[rows]
            node, other = node[~alone], other[~alone]
            if level + 1 == len(parts.bounds) or not len(node):
                break
        # Each pair is followed by all pairs of their children, those of one node together.
        (first, n), (other_first, m) = _children(parts.bounds, level), _children(entries.bounds, side)
        pair, node = _spread(first[node], n[node])
        again, other = _spread(other_first[other[pair]], m[other[pair]])
        node = node[again]
        order = np.argsort(node, kind="stable")
        node, other = node[order], other[order]
        level, side = min(level + 1, len(parts.bounds) - 1), min(side + 1, len(entries.bounds) - 1)
    if len(node):
        starts = parts.bounds[level]
        pair, place = _spread(starts[node], np.diff(starts)[node])
        order = np.argsort(place, kind="stable")
        place, pick = place[order], other[pair[order]]
        distance = _squares(parts.points[place] - entries.points[pick])
        begins = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        best = np.repeat(np.minimum.reduceat(distance, begins), np.diff(np.append(begins, len(place))))
        ids = np.minimum.reduceat(np.where(distance == best, entry_ids[pick], len(entry_ids)), begins)
        codes[place[begins]] = ids
        np.add.at(sums, ids, parts.points[place[begins]])
        np.add.at(counts, ids, 1)
    return codes, sums, counts


def _entry_tree(entries: np.ndarray) -> tuple[Tree, np.ndarray]:
    order = tree_order(entries, 1)
    return Tree(entries[order], [*halves(len(entries), 1), np.arange(len(entries) + 1)]), order


def usable(vector: str) -> Column:
    """Whether a vector has components and none of them is null or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def to_grid(vectors: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """Integer components as (row, part, component); vectors are filled up with
    zeros to a multiple of `parts`."""
    grid = np.clip(np.floor(vectors.astype(np.float64) * STEPS), -LIMIT, LIMIT).astype(np.int64)
    grid = np.pad(grid, ((0, 0), (0, -vectors.shape[1] % parts)))
    return grid.reshape(len(grid), parts, grid.shape[1] // parts)


def _chunks(rows: DataFrame, dim: int, parts: int) -> DataFrame:
    """Rows (vector, ...) in chunks: the other columns as lists, and for each part
    position the tree order and the parts in that order."""
    kept = [f for f in rows.schema.fields if f.name != "vector"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(first, CHUNK_ROWS)
                grid = to_grid(part.column("vector").flatten().to_numpy().reshape(len(part), dim), parts)
                orders = [tree_order(grid[:, i], LEAF_ROWS) for i in range(parts)]
                held = b"".join(grid[order, i].astype(np.int32).tobytes() for i, order in enumerate(orders))
                ends = pa.array([0, len(part)], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, part.column(f.name)) for f in kept]
                yield pa.record_batch([*lists, pa.array([np.concatenate(orders).astype(np.int16).tobytes()]), pa.array([held])], names=[*[f.name for f in kept], "orders", "parts"])

    fields = "".join(f"`{f.name}` array<{f.dataType.simpleString()}>, " for f in kept)
    return rows.mapInArrow(pack, f"{fields}orders binary, parts binary")


def _trees(orders: bytes, held: bytes, parts: int) -> Iterator[tuple[np.ndarray, Tree]]:
    """(order, tree) of every part position of one chunk."""
    order = np.frombuffer(orders, np.int16).reshape(parts, -1).astype(np.int64)
    points = np.frombuffer(held, np.int32).reshape(parts, order.shape[1], -1).astype(np.int64)
    bounds = halves(order.shape[1], LEAF_ROWS)
    for i in range(parts):
        yield order[i], Tree(points[i], bounds)


def refit(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry is the floored mean of its parts, or
    stays if it has none."""
    parts, size, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, size), np.int64)
        trees = [_entry_tree(book) for book in codebooks]
        for batch in batches:
            for orders, held in zip(batch["orders"], batch["parts"], strict=True):
                for i, (_, tree) in enumerate(_trees(orders.as_py(), held.as_py(), parts)):
                    _, more, n = assign(tree, *trees[i])
                    sums[i] += more
                    counts[i] += n
        used = np.flatnonzero(counts.reshape(-1))
        rows, counts = sums.reshape(-1, width)[used], counts.reshape(-1)[used]
        slots = (used[:, None] * width + np.arange(width)).reshape(-1)
        yield pa.record_batch([pa.array(slots), pa.array(rows.reshape(-1)), pa.array(np.repeat(counts, width))], names=["slot", "total", "n"])

    totals = chunks.select("orders", "parts").mapInArrow(add, "slot long, total long, n long")
    found = totals.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    moved = codebooks.reshape(-1).copy()
    moved[found["slot"]] = found["total"].to_numpy(np.int64) // found["n"].to_numpy(np.int64)
    return moved.reshape(codebooks.shape)


def encode(chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The chunks' own columns with code, one byte for each part, and error, the
    squared distance from the vector to what its code stands for."""
    parts, _, _ = codebooks.shape
    kept = [f for f in chunks.schema.fields if f.name not in ("orders", "parts")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [_entry_tree(book) for book in codebooks]
        for batch in batches:
            for row in range(len(batch)):
                part = batch.slice(row, 1)
                found = []
                for i, (order, tree) in enumerate(_trees(part["orders"][0].as_py(), part["parts"][0].as_py(), parts)):
                    picked, _, _ = assign(tree, *trees[i])
                    if not found:
                        codes, error = np.zeros((len(order), parts), np.uint8), np.zeros(len(order), np.int64)
                        found = [codes, error]
                    codes[order, i] = picked
                    error[order] += _squares(tree.points - codebooks[i][picked])
                packed = codes.tobytes()
                texts = pa.array([packed[k : k + parts] for k in range(0, len(packed), parts)], pa.binary())
                yield pa.record_batch([*[part[f.name].flatten() for f in kept], texts, pa.array(error)], names=[*[f.name for f in kept], "code", "error"])

    fields = "".join(f"`{f.name}` {f.dataType.elementType.simpleString()}, " for f in kept)
    return chunks.mapInArrow(look_up, f"{fields}code binary, error long")


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """((id, *keep, code, error), codebooks) of all usable vectors.

    Codebooks, as (part, entry, component), start as the parts of the `entries`
    vectors of smallest id, 256 at most, and are fitted to all vectors in `rounds` rounds.
    Vectors that are null or empty, or hold null or non-finite components, have no
    row, nor have those of another length than the vector of the smallest id.
    Null ids count as greatest. Without any vector the codebooks are empty."""
    rows = vectors.where(usable(vector_col)).select(id_col, *keep, F.col(vector_col).cast("array<double>").alias("vector"))
    first = rows.orderBy(F.col(id_col).asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    dim = len(first[0]["vector"]) if first else parts
    rows = rows.where(F.size("vector") == dim)
    start = np.array([r["vector"] for r in first if len(r["vector"]) == dim], np.float64).reshape(-1, dim)
    codebooks = to_grid(start, parts).transpose(1, 0, 2)
    chunks = write_shared(_chunks(rows, dim, parts), "vector-chunks")
    for _ in range(rounds if first else 0):
        codebooks = refit(chunks, codebooks)
    return encode(chunks, codebooks), codebooks
