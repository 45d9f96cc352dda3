"""Mix sources to target weights with hash-threshold histograms.

A document is taken floor(r) times, with r its source's target over its size,
and once more if its hash lies below the source's threshold. The threshold is
found without sorting documents: sizes are summed by source and the hash's
first digit, the digit in which the remaining budget ends is refined by the
next digit, and so on down to single documents. Thresholds are nested, so a
larger budget only adds documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringscope.llm.shared import write_shared

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
# The hash has LEVELS digits of DIGIT_BITS bits each.
DIGIT_BITS = 12
LEVELS = 4


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in order of code points, null last, weigh `weights` in turn. They
    share the sum of all sizes by weight; none gets more than `most` times its
    own size, and what exceeds that is shared among the others again. All that
    ends at one level: a source's target is the smaller of its bound and
    weight * level. One row per source passes through one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    bound = F.col("source_size") * F.lit(float(most))
    weighed = totals.withColumn("weight", weight).withColumn("ratio", bound / F.col("weight"))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighed.withColumn("level", level)
    # The level holds from the first source on whose bound it doesn't exceed.
    held = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(bound, F.col("weight") * held).alias("target"))


def mix_sources(
    docs: DataFrame,
    size: str | None = None,
    weights: tuple[float, ...] = WEIGHTS,
    most: int = MOST_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """`docs` with columns mix_size, mix_source_size, mix_target and mix_copies.

    mix_size is the column `size`, or else the text's words (null: 0). Rows
    with the same doc_id and text are taken or left together. Documents of
    size 0 and all documents of an empty source are taken 0 times. `docs`
    must have doc_id, text and source; other columns pass through, but for
    earlier ones of these four names.
    """
    words = F.coalesce(F.expr(f"regexp_count(text, r'{WORD}')"), F.lit(0)) if size is None else F.coalesce(F.col(size), F.lit(0))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 64 - DIGIT_BITS * LEVELS)
    kept = [c for c in docs.columns if c not in ("mix_size", "mix_source_size", "mix_target", "mix_copies")]
    marked = docs.select(*kept, words.cast("long").alias("mix_size"), key.alias("__key"))
    narrow = write_shared(marked.groupBy("source", F.col("__key").alias("mix_key")).agg(F.sum("mix_size").alias("size")), "mixing")
    targets = source_targets(narrow, weights, most)
    plan = targets.withColumn("ratio", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    plan = plan.withColumn("whole", F.floor("ratio")).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = write_shared(plan.withColumn("cut", F.lit(0).cast("long")), "mixing")

    for level in range(LEVELS):
        shift = DIGIT_BITS * (LEVELS - 1 - level)
        step = 1 << shift
        # Only what lies in the digit in which the budget ends is looked at again.
        near = narrow.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
        near = near.where((F.col("mix_key") >= F.col("cut")) & (F.col("mix_key") < F.col("cut") + step * (1 << DIGIT_BITS)))
        digits = near.groupBy("d.source", (F.shiftright(F.col("mix_key"), shift) * step).alias("digit")).agg(F.sum("size").alias("size"))
        up_to = F.sum("size").over(Window.partitionBy("source").orderBy("digit"))
        digits = digits.withColumn("up_to", up_to).alias("h").join(plan.alias("p"), F.expr("h.source <=> p.source"))
        # On the last level a document is taken if that brings the sum nearer.
        fits = F.col("up_to") - (F.col("size") / 2 if level == LEVELS - 1 else F.lit(0)) <= F.col("left")
        found = digits.groupBy("h.source").agg(
            F.max(F.when(fits, F.col("up_to"))).alias("used"),
            F.min(F.when(~fits, F.col("digit"))).alias("next"),
        )
        joined = plan.alias("p").join(found.alias("f"), F.expr("p.source <=> f.source"), "left")
        plan = write_shared(
            joined.select(
                "p.source", "source_size", "target", "whole",
                (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
                # Nothing beyond the budget: the threshold lies after the digit's end.
                F.coalesce("next", F.col("cut") + step * (1 << DIGIT_BITS)).alias("cut"),
            ),
            "mixing",
        )

    plan = plan.select(*[F.col(c).alias(f"__{c}") for c in ("source", "source_size", "target", "whole", "cut")])
    joined = marked.join(plan, F.expr("source <=> __source"), "left")
    copies = F.when(F.col("mix_size") > 0, F.col("__whole") + (F.col("__key") < F.col("__cut")).cast("int")).otherwise(0)
    return joined.select(
        *[F.col(f"`{c}`") for c in kept],
        "mix_size",
        F.col("__source_size").alias("mix_source_size"),
        F.col("__target").alias("mix_target"),
        copies.cast("int").alias("mix_copies"),
    )
