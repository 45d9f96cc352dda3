"""Graph operators over member-pair edges: connected components, degrees,
rings, clusters and PageRank.

Connected components alternate the large-star and small-star steps of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014),
which need O(log^2 n) rounds instead of the diameter many rounds of plain
label passing. Every round is a pair of partially aggregated group-bys and
joins, and its edge set is checkpointed to the shared checkpoint folder so
the lineage stays one round deep and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringscope.config import RingRule
from ringscope.session import materialize

MAX_ROUNDS = 100


def _canonical(df: DataFrame, a: str = "u", b: str = "v") -> DataFrame:
    return df.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).where(F.col("u") != F.col("v"))


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("__m")).select("u", F.least("u", "__m").alias("__m"))
    out = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("__m").alias("b"))
    # duplicates are harmless here: the small-star step that follows groups
    # them away and ends with a distinct
    return _canonical(out, "a", "b")


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("v").agg(F.min("u").alias("__m"))
    joined = e.join(low, "v")
    leaves = joined.select(F.col("u").alias("a"), F.col("__m").alias("b"))
    centre = low.select(F.col("v").alias("a"), F.col("__m").alias("b"))
    return _canonical(leaves.unionByName(centre), "a", "b").distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Each larger endpoint has one edge, and no smaller endpoint is also a
    larger endpoint: every component is a star around its smallest id.
    Checked with one partially aggregated group-by over both endpoints."""
    ends = e.select(F.col("u").alias("x"), F.lit(0).alias("as_v"), F.lit(1).alias("as_u")).unionByName(
        e.select(F.col("v").alias("x"), F.lit(1).alias("as_v"), F.lit(0).alias("as_u"))
    )
    roles = ends.groupBy("x").agg(F.sum("as_v").alias("nv"), F.max("as_u").alias("hu"))
    bad = roles.where((F.col("nv") > 1) | ((F.col("nv") >= 1) & (F.col("hu") == 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(member_id, component): every vertex of the undirected edge list with
    the smallest id of its connected component."""
    e = materialize(_canonical(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).distinct())
    vertices = e.select(F.col("u").alias("member_id")).unionByName(e.select(F.col("v").alias("member_id"))).distinct()
    rounds = 0
    while not _is_star_forest(e):
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        e = materialize(_small_star(_large_star(e)))
    labels = e.select(F.col("v").alias("member_id"), F.col("u").alias("component"))
    return materialize(
        vertices.join(labels, "member_id", "left").select(
            "member_id", F.coalesce("component", "member_id").alias("component")
        )
    )


def vertex_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Number of edges touching each vertex."""
    return (
        edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("member_id"))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def find_rings(components: DataFrame, degrees: DataFrame, rule: RingRule = RingRule()) -> DataFrame:
    """Rings: component members with degree above the limit (one pass, after
    the components), in components keeping more than `size_over` of them.
    The ring id is the component's smallest id, kept or not."""
    kept = components.join(degrees.where(F.col("degree") > rule.degree_over), "member_id").select(
        F.col("component").alias("ring_id"), "member_id"
    )
    sizes = kept.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size")).where(
        F.col("ring_size") > rule.size_over
    )
    return kept.join(sizes, "ring_id").select("ring_id", "ring_size", "member_id")


def similarity_clusters(edges: DataFrame, size_over: int = 5) -> DataFrame:
    """Components of a similarity graph with more than `size_over` members:
    (cluster, size, ascending member ids)."""
    comps = connected_components(edges)
    grouped = comps.groupBy(F.col("component").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list("member_id")).alias("members")
    )
    return grouped.where(F.col("size") > size_over)


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tol: float = 0.001,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """PageRank over the undirected edge list (each edge both ways), run
    until no rank moves by more than `tol`; ranks normalised to sum to the
    vertex count. Returns (member_id, pagerank)."""
    both = (
        edges.select(F.col(src).alias("s"), F.col(dst).alias("d"))
        .unionByName(edges.select(F.col(dst).alias("s"), F.col(src).alias("d")))
        .where(F.col("s") != F.col("d"))
        .distinct()
    )
    out_deg = both.groupBy("s").agg(F.count(F.lit(1)).alias("__deg"))
    links = materialize(both.join(out_deg, "s"))
    ranks = materialize(out_deg.select(F.col("s").alias("member_id"), F.lit(1.0).alias("rank")))
    n = ranks.count()
    if n == 0:
        return ranks.select("member_id", F.col("rank").alias("pagerank"))
    for _ in range(max_rounds):
        sums = (
            links.join(ranks.withColumnRenamed("member_id", "s"), "s")
            .groupBy(F.col("d").alias("member_id"))
            .agg(F.sum(F.col("rank") / F.col("__deg")).alias("__in"))
        )
        new = materialize(
            ranks.select("member_id")
            .join(sums, "member_id", "left")
            .select("member_id", (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("__in", F.lit(0.0))).alias("rank"))
        )
        delta = new.join(ranks.withColumnRenamed("rank", "__old"), "member_id").agg(
            F.max(F.abs(F.col("rank") - F.col("__old"))).alias("d")
        ).first()["d"]
        ranks = new
        if delta is None or delta <= tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    total = ranks.agg(F.sum("rank").alias("t"))
    return ranks.crossJoin(F.broadcast(total)).select(
        "member_id", (F.col("rank") * F.lit(float(n)) / F.col("t")).alias("pagerank")
    )


def key_members(edges: DataFrame, k: int = 10, total_over: float = 0.70) -> DataFrame:
    """The `k` most central members by PageRank over edges with total above
    `total_over`; rank_no 1..k, ties to the smaller id."""
    ranks = pagerank(edges.where(F.col("total") > total_over))
    top = ranks.orderBy(F.col("pagerank").desc(), F.col("member_id").asc()).limit(k)
    w = Window.orderBy(F.col("pagerank").desc(), F.col("member_id").asc())
    return top.select(F.row_number().over(w).alias("rank_no"), "member_id", "pagerank")


def ring_feature_table(components: DataFrame, model_features: DataFrame) -> DataFrame:
    """Numeric model features of every non-root component member."""
    members = components.where(F.col("member_id") != F.col("component")).select(
        F.col("component").alias("ring_id"), "member_id"
    )
    numeric = [c for c in model_features.columns if c not in ("member_id", "register_time")]
    return members.join(model_features, "member_id").select(
        "ring_id", "member_id", *[F.col(c).cast("double").alias(c) for c in numeric], "register_time"
    )
