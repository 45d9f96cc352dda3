"""Vector codes against Lloyd's algorithm over all combinations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ringscope.llm import vector_codes


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    grid = np.floor(vectors * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = grid[:entries].copy()
    for turn in range(rounds + 1):
        distance = ((grid[:, None] - books[None]) ** 2).sum(axis=3)
        codes = distance.argmin(axis=1)
        if turn < rounds:
            for p in range(parts):
                for e in range(len(books)):
                    if (own := grid[codes[:, p] == e, p]).size:
                        books[e, p] = own.sum(axis=0) // len(own)
    return codes, distance.min(axis=1).sum(axis=1), books.transpose(1, 0, 2)


@pytest.mark.parametrize(("entries", "chunk"), [(64, 4096), (5, 50), (250, 300)])
def test_codes_equal_plain_rounds(spark, entries, chunk, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK_ROWS", chunk)
    rng = np.random.default_rng(3)
    vectors = np.round(rng.standard_normal((700, 32)) * rng.choice([0.02, 0.3, 4.0], (700, 1)), 2)
    vectors[40:90] = vectors[3]  # equal vectors, so that entries tie
    rows = [(i, v.tolist(), i % 3 or None, "own") for i, v in enumerate(vectors)]
    odd = [(None, None, 1, ""), (-5, [], 1, ""), (-4, [math.nan] * 32, 1, ""), (-3, [None] + [1.0] * 31, 1, ""), (-2, [-math.inf] * 32, 1, ""), (9000, [1.0], 1, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    found, books = vector_codes.compress(table, keep=("label",), parts=8, entries=entries)
    found = {r.vec_id: r for r in found.collect()}
    codes, errors, wanted = plain_codes(vectors, 8, entries, 2)
    assert np.array_equal(books, wanted)
    assert sorted(found) == list(range(700))
    assert all(r.label == (i % 3 or None) and r.error == errors[i] and list(r.code) == codes[i].tolist() for i, r in found.items())


def test_no_vectors_and_few(spark):
    table = spark.createDataFrame([(1, [0.5] * 16), (2, [0.25] * 16), (2, [0.25] * 16)], "vec_id long, embedding array<float>")
    found, books = vector_codes.compress(table)
    assert sorted((r.vec_id, r.code.hex(), r.error) for r in found.collect()) == [(1, "00" * 16, 0), (2, "01" * 16, 0), (2, "01" * 16, 0)]
    assert books.shape == (16, 3, 1)
    found, books = vector_codes.compress(table.limit(0))
    assert found.count() == 0 and books.size == 0
