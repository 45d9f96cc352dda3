"""Spelling variants: words that are one edit apart, and the form each stands for.

Two words are near if one inserted, deleted or replaced code point turns one
into the other. That is so when their common prefix and common suffix together
reach the longer word's length minus one. Words are compared in dense tiles:
matrices of padded code points, every row of a block against every row of
another.

Which blocks meet follows from the same rule. Cut a length into a few windows:
near words agree on everything outside the window in which their common prefix
ends. So only words that are equal outside a window share a block, and blocks
of many words are split into tiles.

All joins here are sort-merge joins by hint. Spark estimates a table from its
compressed files, which for short words are many times smaller than the rows
made of them, and would gather millions of those in the driver to broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringscope.llm.shared import write_shared

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[a-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
# A word stands for a near one that is at least so many times as frequent.
LEAD = 2
WINDOWS = 3
# Words of one tile, rows that one task compares on average, and pairs compared at once.
TILE = 1024
TASK_ROWS = 100_000
PAIRS_AT_ONCE = 1 << 19


def words_of(text: Column) -> Column:
    """All maximal runs of Latin letters in a text, with A-Z as a-z."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"({WORD})"), 1)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of the words that are long and frequent enough to have variants."""
    words = docs.select(F.explode(words_of(F.col(text))).alias("word")).where(F.char_length("word") >= LEAST_LENGTH)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def blocks(words: DataFrame) -> DataFrame:
    """(block, longest, first, end, word, n): the blocks in which a word meets
    near ones. `longest` is the longer length in the block; the common prefix
    of the pairs to be found there ends in first..end-1."""
    length, places = F.char_length("word"), []
    for more in (0, 1):
        longest = length + more
        for i in range(WINDOWS):
            first, end = F.floor(longest * i / WINDOWS), F.floor(longest * (i + 1) / WINDOWS)
            outside = F.xxhash64(longest, F.lit(i), F.substring("word", F.lit(1), first), F.right("word", longest - end))
            places.append(F.struct(outside.alias("block"), longest.alias("longest"), first.cast("int").alias("first"), end.cast("int").alias("end")))
    return words.select(F.explode(F.array(*places)).alias("p"), "word", "n").select("p.*", "word", "n")


def tiles(rows: DataFrame) -> DataFrame:
    """Rows of `blocks` that have company, with their tile and each cell, a pair of
    tiles, to compare them in. across marks cells of two tiles; a block of up to
    `TILE` words is one tile, compared with itself."""
    sizes = rows.groupBy("block").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / TILE)
    own = rows.join(sizes.hint("merge"), "block").withColumn("tile", F.pmod(F.xxhash64("word"), parts))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    cell = F.least("tile", "other") * parts + F.greatest("tile", "other")
    return met.select(*own.drop("rows").columns, cell.alias("cell"), (F.col("tile") != F.col("other")).alias("across"))


def _matrix(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, and code points padded with 0 to `width`, at the end and at the start."""
    lengths = np.array([len(w) for w in words])
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(words)), lengths)
    places = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left, right = np.zeros((len(words), width), np.uint32), np.zeros((len(words), width), np.uint32)
    left[rows, places] = points
    right[rows, places + np.repeat(width - lengths, lengths)] = points
    return lengths, left, right


def _pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(i, j) with i < j < ends[i], a bounded number at a time."""
    partners = ends - np.arange(len(ends)) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    row = 0
    while row < len(ends):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + PAIRS_AT_ONCE, "right")) - 1)
        i = np.repeat(np.arange(row, stop), partners[row:stop])
        yield i, i + 1 + np.arange(len(i)) - (total[i] - total[row])
        row = stop


def _common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Equal columns of each row before the first that differs."""
    same = np.ones((len(x), x.shape[1] + 1), bool)
    np.equal(x, y, out=same[:, :-1])
    same[:, -1] = False
    return same.argmin(axis=1)


def compare(rows: pa.Table) -> pa.Table:
    """(word, near, near_n): near words among rows of `tiles`, in both directions."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    block, cell, tile, longest, first, end, across = (rows[c].to_numpy() for c in ("block", "cell", "tile", "longest", "first", "end", "across"))
    for width in np.unique(longest):
        here = np.flatnonzero(longest == width)
        here = here[np.lexsort((cell[here], block[here]))]
        lengths, left, right = _matrix(rows["word"].take(pa.array(here)).to_pylist(), int(width))
        new = np.append((block[here[1:]] != block[here[:-1]]) | (cell[here[1:]] != cell[here[:-1]]), True)
        stops = np.flatnonzero(new) + 1
        ends = stops[np.searchsorted(stops, np.arange(len(here)), "right")]
        for i, j in _pairs(ends):
            # In a cell of two tiles, pairs within one of them belong to another cell.
            keep = (np.maximum(lengths[i], lengths[j]) == width) & (~across[here[i]] | (tile[here[i]] != tile[here[j]]))
            i, j = i[keep], j[keep]
            prefix, suffix = _common(left[i], left[j]), _common(right[i][:, ::-1], right[j][:, ::-1])
            near = (prefix + suffix >= width - 1) & (prefix >= first[here[i]]) & (prefix < end[here[i]])
            found.append((here[i[near]], here[j[near]]))
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found, strict=True) if found else ([], [])))
    one, other = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
    return pa.table([rows["word"].take(one), rows["word"].take(other), rows["n"].take(other)], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of near words in rows (word, n), both ways round."""
    cells = write_shared(tiles(blocks(words)), "spelling-tiles")
    tasks = max(1, cells.count() // TASK_ROWS)
    return cells.groupBy(F.pmod(F.xxhash64("block", "cell"), F.lit(tasks))).applyInArrow(compare, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of rows (word, form): where forms lead in the end. A form is
    more frequent than its word by `LEAD`, so chains are short; each turn doubles the way."""
    roots = write_shared(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = write_shared(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if joined.where("moved").isEmpty():
            return joined.select("word", "root")
        roots = joined.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least
    `LEAST_LENGTH` letters and `LEAST_COUNT` occurrences in all texts.

    form is the near word of most occurrences, the first in code-point order
    among equals, if it has at least `LEAD` times the word's; else null, as is
    form_n. root is where forms lead, the word itself if it has none. Null and
    empty texts have no words; equal texts count each time; a table without
    texts gives no rows."""
    words = write_shared(count_words(docs, text), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.order") >= F.col("n") * LEAD
    known = words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.form")).alias("form"), F.when(leads, -F.col("best.order")).alias("form_n")
    )
    known = write_shared(known, "spelling-forms")
    roots = follow_forms(known.where("form is not null"))
    return known.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
