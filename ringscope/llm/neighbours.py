"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Every vector is scaled to length 1, rotated, and kept as the signs of its
coordinates plus one correction scalar, the inner product of the vector with
its own code. From them the inner product with a query is estimated without
bias, within an error bound that holds with high probability (Gao and Long,
"RaBitQ", SIGMOD 2024). A vector whose upper bound lies below the fifth best
lower bound can't be among the five nearest; the others are reranked by the
exact cosine of the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 5
# Standard deviations of the estimate's error that the bounds allow for.
ERROR_SCALE = 3.5
# Queries compared by one task, vectors estimated at a time, and the
# coordinates of all vectors that one task compares.
QUERY_BLOCK = 2048
STRIP = 4096
TASK_COORDINATES = 4_000_000


def rotation(dim: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of each rotated unit vector, and its inner product with its code."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector, dim, code, fit) of every vector that has a direction.

    Rows with a null id, and vectors that are null, empty, zero or hold a null
    or non-finite component, are left out.
    """
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & finite & F.exists(values, lambda x: x != 0)
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), values.alias("vector"))

    def codes(parts):
        for part in parts:
            dims = part["vector"].map(len)
            for dim, rows in part.groupby(dims):
                code, fit = encode(_matrix(rows["vector"]), rotation(dim))
                yield rows.assign(dim=dim, code=[c.tobytes() for c in code], fit=fit)

    return rows.mapInPandas(codes, "vec_id long, vector array<double>, dim int, code binary, fit double")


def _matrix(column: pd.Series) -> np.ndarray:
    """Rows scaled by a power of two, which keeps squares finite and cosines exact."""
    m = np.stack(column.to_numpy())
    return np.ldexp(m, -np.frexp(np.abs(m).max(axis=1, keepdims=True))[1])


def _best(found: pd.DataFrame, nearest: int) -> pd.DataFrame:
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(nearest)


def _search(queries: pd.DataFrame, rows: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """Each query's nearest of `rows`."""
    dim = int(rows["dim"].iloc[0])
    turn, asked = rotation(dim), _matrix(queries["vector"])
    asked = asked / np.linalg.norm(asked, axis=1, keepdims=True)
    turned, ids = (asked @ turn).astype(np.float32), queries["vec_id"].to_numpy()
    best = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
    floor = np.full(len(ids), -np.inf)
    for at in range(0, len(rows), STRIP):
        strip = rows.iloc[at : at + STRIP]
        other, fit = strip["vec_id"].to_numpy(), strip["fit"].to_numpy()
        bits = np.unpackbits(np.frombuffer(b"".join(strip["code"]), np.uint8).reshape(len(strip), -1), axis=1, count=dim)
        guess = (turned @ (bits.astype(np.float32) * 2 - 1).T) / np.sqrt(dim) / fit
        slack = ERROR_SCALE * np.sqrt(np.maximum(0, 1 - fit**2)) / fit / np.sqrt(max(1, dim - 1)) + 1e-5
        guess[ids[:, None] == other[None, :]] = -np.inf
        if len(strip) > nearest:
            low = np.partition(guess - slack, len(strip) - nearest, axis=1)[:, len(strip) - nearest]
            # Repeated ids must not raise the floor: it comes from exact scores where they exist.
            low = np.where(strip["vec_id"].is_unique, low, -np.inf)
            floor = np.maximum(floor, low)
        q, v = np.nonzero((guess + slack >= floor[:, None]) & (guess > -np.inf))
        if not len(q):
            continue
        vectors = _matrix(strip["vector"])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        score = np.concatenate([np.einsum("ij,ij->i", asked[q[i : i + 65536]], vectors[v[i : i + 65536]]) for i in range(0, len(q), 65536)])
        best = _best(pd.concat([best, pd.DataFrame({"query_id": ids[q], "vec_id": other[v], "score": score})]), nearest)
        full = best.groupby("query_id")["score"].agg(["min", "size"])
        full = full[full["size"] == nearest]["min"].reindex(ids).to_numpy()
        floor = np.fmax(floor, full)
    return best


def search(index: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest other vectors.

    `queries` are rows of the index. score is the cosine in double precision;
    ties go to the smaller vec_id, and a repeated vec_id counts once, with its
    nearest vector. Only vectors of the query's own dimension are compared.
    Blocks of queries meet blocks of vectors, one pair to a task.
    """
    spark = index.sparkSession
    q_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    coordinates = index.agg(F.coalesce(F.sum("dim"), F.lit(0))).first()[0]
    v_blocks = max(1, -(-coordinates // TASK_COORDINATES), spark.sparkContext.defaultParallelism // q_blocks)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.select("dim", "vec_id", "vector", "fit", block(q_blocks).alias("q")).select("*", every(v_blocks).alias("v"))
    rows = index.select("*", block(v_blocks).alias("v")).select("*", every(q_blocks).alias("q"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        left = left.sort_values(["vec_id", "fit"]).drop_duplicates("vec_id")
        return _search(left, right, nearest)

    found = asked.groupBy("dim", "q", "v").cogroup(rows.groupBy("dim", "q", "v")).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
