"""Linking members: scaled fan-outs, candidate pairs per key, identity and
behaviour scores, strong edges and the prototype's one-stage similarity.

Pair generation never expands a crowded key value inside one task (see
:mod:`ringscope.functions.pairs`), and the eleven rules are paired in one
pass: every rule's (rule, value, member) rows are stacked and tiled
together, then each pair's shared rules are folded into a bit mask by one
partially aggregated group-by, so a key counts once however many values a
pair shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringscope.config import (
    BEHAVIOUR_RULES,
    COMPOSITE_KEYS,
    FANOUTS,
    IDENTITY_RULES,
    MIN_IDENTITY_POINTS,
    EdgeRule,
    GapRule,
    KeyRule,
    PrototypeRules,
)
from ringscope.functions.columns import hundredths, points, time_gap_below, value_gap_below
from ringscope.functions.pairs import tiled_pairs
from ringscope.functions.scaling import scale_by_sample_sd
from ringscope.session import materialize

TIME_FACTS = ("register_time", "online_first_sale_time", "online_last_sale_time")


def detector_input(profiles: DataFrame) -> DataFrame:
    """Profile rows the detector links: member, ECP flag and paid total set."""
    return profiles.where(
        F.col("member_id").isNotNull() & F.col("ecp_ind").isNotNull() & F.col("online_total_need_amt").isNotNull()
    )


def scale_fanout(profiles: DataFrame) -> DataFrame:
    """Detector input rows with each fan-out divided by its sample standard
    deviation over all input rows (not centred); 0 for a zero deviation."""
    return scale_by_sample_sd(detector_input(profiles), FANOUTS)


def zscore_fanout(profiles: DataFrame, fanout: DataFrame) -> DataFrame:
    """True z-score of each composite-key fan-out; mean and sample deviation
    are taken over the distinct (value, fan-out) pairs of each key."""
    names = [name for name, _, _ in COMPOSITE_KEYS]
    entries = F.array(
        *[F.struct(F.lit(n).alias("key_name"), F.col(n).cast("string").alias("key_value")) for n in names]
    )
    rows = (
        profiles.select(F.explode(entries).alias("__k"))
        .select("__k.key_name", "__k.key_value")
        .where(F.col("key_value").isNotNull())
        .distinct()
        .join(fanout, ["key_name", "key_value"], "inner")
    )
    stats = rows.groupBy("key_name").agg(
        F.avg("members").alias("__mean"), F.stddev_samp(F.col("members").cast("double")).alias("__sd")
    )
    return rows.join(F.broadcast(stats), "key_name").select(
        "key_name",
        "key_value",
        "members",
        F.when((F.col("__sd").isNull()) | (F.col("__sd") == 0), F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.col("members") - F.col("__mean"), F.col("__sd")))
        .alias("z"),
    )


def shared_key_groups(profiles: DataFrame, key: str) -> DataFrame:
    """Values of `key` used by at least two members, with the sorted
    comma-joined member list."""
    rows = profiles.where(F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("key_value"), "member_id"
    ).distinct()
    grouped = rows.groupBy("key_value").agg(
        F.count(F.lit(1)).alias("members"),
        F.array_join(F.array_sort(F.collect_list(F.col("member_id"))).cast("array<string>"), ",").alias(
            "member_list"
        ),
    )
    return grouped.where(F.col("members") >= 2).select(
        F.lit(key).alias("key_name"), "key_value", "members", "member_list"
    )


def _gated_rows(scaled: DataFrame, rules: Sequence[KeyRule]) -> DataFrame:
    """(rule, value, member) of time-complete rows passing each rule's gate."""
    complete = scaled.where(F.col(TIME_FACTS[0]).isNotNull())
    for c in TIME_FACTS[1:]:
        complete = complete.where(F.col(c).isNotNull())
    entries = F.array(
        *[
            F.when(
                F.col(r.key).isNotNull() & (F.col(r.gate) > F.lit(r.threshold)),
                F.struct(F.lit(i).alias("rule"), F.col(r.key).cast("string").alias("value")),
            )
            for i, r in enumerate(rules)
        ]
    )
    return (
        complete.select(F.col("member_id").alias("member"), F.explode(entries).alias("__e"))
        .where(F.col("__e").isNotNull())
        .select("__e.rule", "__e.value", "member")
        .distinct()
    )


def _rule_names(rules: Sequence[KeyRule]) -> Column:
    return F.array(*[F.lit(r.key) for r in rules])


def shared_key_pairs(scaled: DataFrame, rules: Sequence[KeyRule] = IDENTITY_RULES) -> DataFrame:
    """Distinct member pairs (src < dst) sharing a gated value of each rule's
    key, among rows with registration, first and last sale times."""
    pairs = tiled_pairs(_gated_rows(scaled, rules), ["rule", "value"])
    weights = F.array(*[F.lit(r.weight) for r in rules])
    return (
        pairs.select("src", "dst", "rule")
        .distinct()
        .select(
            "src",
            "dst",
            F.element_at(_rule_names(rules), F.col("rule") + 1).alias("key_name"),
            F.element_at(weights, F.col("rule") + 1).alias("weight"),
        )
    )


def _pair_rule_mask(scaled: DataFrame, rules: Sequence[KeyRule]) -> DataFrame:
    pairs = tiled_pairs(_gated_rows(scaled, rules), ["rule", "value"])
    return pairs.groupBy("src", "dst").agg(F.bit_or(F.expr("shiftleft(1, rule)")).alias("__mask"))


def identity_points(scaled: DataFrame, rules: Sequence[KeyRule] = IDENTITY_RULES) -> DataFrame:
    """(src, dst, identity points) with each shared key counted once."""
    return _points_of(_pair_rule_mask(scaled, rules), rules)


def _points_of(masks: DataFrame, rules: Sequence[KeyRule]) -> DataFrame:
    total = sum(
        (
            F.when(F.col("__mask").bitwiseAND(F.lit(1 << i)) != 0, F.lit(r.points)).otherwise(F.lit(0))
            for i, r in enumerate(rules)
        ),
        F.lit(0),
    )
    return masks.select("src", "dst", total.alias("identity_points")).where(
        F.col("identity_points") >= MIN_IDENTITY_POINTS
    )


def identity_score(scaled: DataFrame, rules: Sequence[KeyRule] = IDENTITY_RULES) -> DataFrame:
    """Identity score of each member pair: summed weights of shared keys,
    kept at 0.15 and above."""
    return identity_points(scaled, rules).select("src", "dst", hundredths("identity_points").alias("identity"))


def time_proximity(
    pairs: DataFrame, facts: DataFrame, time: str = "register_time", limit_s: float = 300, strict: bool = True
) -> DataFrame:
    """Flag pairs whose two members' `time` values are within the limit."""
    t = facts.select("member_id", time).distinct()
    a = t.select(F.col("member_id").alias("src"), F.col(time).alias("__ta"))
    b = t.select(F.col("member_id").alias("dst"), F.col(time).alias("__tb"))
    return (
        pairs.select("src", "dst")
        .join(a, "src", "left")
        .join(b, "dst", "left")
        .select("src", "dst", time_gap_below("__ta", "__tb", limit_s, strict).alias("close"))
    )


def member_facts(scaled: DataFrame, rules: Sequence[GapRule] = BEHAVIOUR_RULES) -> DataFrame:
    """One row of behaviour facts per member (equal across its profiles)."""
    return scaled.select("member_id", *[r.column for r in rules]).distinct()


def _gap_points(rule: GapRule, a: str, b: str) -> Column:
    if rule.is_time:
        return points(time_gap_below(a, b, rule.limit), rule.points)
    return points(value_gap_below(a, b, rule.limit), rule.points)


def behaviour_points(
    identity: DataFrame, scaled: DataFrame, rules: Sequence[GapRule] = BEHAVIOUR_RULES
) -> DataFrame:
    """(src, dst, identity_points, bonus_points) from the closeness of the two
    members' purchase, registration and coupon facts."""
    facts = member_facts(scaled, rules)
    a = facts.select(F.col("member_id").alias("src"), *[F.col(r.column).alias(f"__a{i}") for i, r in enumerate(rules)])
    b = facts.select(F.col("member_id").alias("dst"), *[F.col(r.column).alias(f"__b{i}") for i, r in enumerate(rules)])
    bonus = sum((_gap_points(r, f"__a{i}", f"__b{i}") for i, r in enumerate(rules)), F.lit(0))
    return identity.join(a, "src").join(b, "dst").select("src", "dst", "identity_points", bonus.alias("bonus_points"))


def behaviour_score(identity: DataFrame, scaled: DataFrame) -> DataFrame:
    return behaviour_points(identity, scaled).select(
        "src", "dst", hundredths("identity_points").alias("identity"), hundredths("bonus_points").alias("bonus")
    )


def strong_edge_points(behaviour: DataFrame, rule: EdgeRule = EdgeRule()) -> DataFrame:
    total = F.col("identity_points") + F.col("bonus_points")
    return behaviour.where((total > rule.total_over) & (F.col("bonus_points") > rule.bonus_over)).withColumn(
        "total_points", total
    )


def strong_edges(behaviour: DataFrame, rule: EdgeRule = EdgeRule()) -> DataFrame:
    """Pairs with identity + bonus above 0.70 and bonus above 0.10."""
    return strong_edge_points(behaviour, rule).select(
        "src",
        "dst",
        hundredths("identity_points").alias("identity"),
        hundredths("bonus_points").alias("bonus"),
        hundredths("total_points").alias("total"),
    )


def _pairing_rules(rules: Sequence[KeyRule]) -> list[int]:
    """Places of the rules of which every kept pair shares one: the others
    together earn less than the smallest identity score."""
    places = sorted(range(len(rules)), key=lambda i: rules[i].points)
    spare = 0
    while places and spare + rules[places[0]].points < MIN_IDENTITY_POINTS:
        spare += rules[places.pop(0)].points
    return places


def likely_edges(
    gated: DataFrame, scaled: DataFrame, rules: Sequence[KeyRule], gaps: Sequence[GapRule], edge: EdgeRule
) -> DataFrame:
    """Distinct (src, dst) with every strong edge, and few other pairs.

    A crowded IP links each two of its members, but hardly any of them act
    alike. So members carry their facts into the join, and for each rule 64 bits,
    in which each of their key values sets one. Members that share a value share
    its bit, so the join never takes a pair's score for less than it is."""
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(value), 64) as int))")
    bits = gated.groupBy("member").agg(
        *[F.coalesce(F.bit_or(F.when(F.col("rule") == i, bit)), F.lit(0).cast("bigint")).alias(f"k{i}") for i in range(len(rules))]
    )
    # whole numbers without nulls keep the test of a pair short; two missing facts count as close
    facts = member_facts(scaled, gaps).select(
        F.col("member_id").alias("member"),
        *[
            F.coalesce(F.unix_micros(g.column) if g.is_time else (F.col(g.column) * 100).cast("bigint"), F.lit(0)).alias(f"g{i}")
            for i, g in enumerate(gaps)
        ],
    )
    about = F.struct("member", *[f"g{i}" for i in range(len(gaps))], *[f"k{i}" for i in range(len(rules))])
    members = bits.join(facts, "member").select("member", about.alias("about"))
    values = gated.where(F.col("rule").isin(_pairing_rules(rules))).join(members, "member").select("rule", "value", "about")

    def strong(a: str, b: str) -> Column:
        score = F.lit(0)
        for i, g in enumerate(gaps):
            limit = int(g.limit * (1_000_000 if g.is_time else 100))
            score += points(F.abs(F.col(f"{a}.g{i}") - F.col(f"{b}.g{i}")) < limit, g.points)
        for i, r in enumerate(rules):
            score += points(F.col(f"{a}.k{i}").bitwiseAND(F.col(f"{b}.k{i}")) != 0, r.points)
        return (F.col(f"{a}.member") != F.col(f"{b}.member")) & (score > edge.total_over)

    pairs = tiled_pairs(values, ["rule", "value"], "about", keep=strong)
    return pairs.select(F.col("src.member").alias("src"), F.col("dst.member").alias("dst")).distinct()


def find_strong_edges(
    scaled: DataFrame,
    edge: EdgeRule = EdgeRule(),
    rules: Sequence[KeyRule] = IDENTITY_RULES,
    gaps: Sequence[GapRule] = BEHAVIOUR_RULES,
) -> DataFrame:
    """`strong_edges` of all identity pairs, without storing the many weak ones:
    only likely edges get their exact scores."""
    gated = materialize(_gated_rows(scaled, rules))
    likely = likely_edges(gated, scaled, rules, gaps, edge)
    masks = (
        likely.join(gated.withColumnRenamed("member", "src"), "src")
        .join(gated.withColumnRenamed("member", "dst"), ["dst", "rule", "value"])
        .groupBy("src", "dst")
        .agg(F.bit_or(F.expr("shiftleft(1, rule)")).alias("__mask"))
    )
    return strong_edges(behaviour_points(_points_of(masks, rules), scaled, gaps), edge)


def edge_score_histogram(identity: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Pairs per identity score, and distinct source members per
    whole-number total (identity + bonus)."""
    by_identity = identity.groupBy(F.round("identity", 2).alias("score")).agg(F.count(F.lit(1)).alias("n"))
    total_floor = F.floor((F.col("identity_points") + F.col("bonus_points")) / 100).cast("double")
    by_total = behaviour.groupBy(total_floor.alias("score")).agg(F.count_distinct("src").alias("n"))
    return by_identity.select(F.lit("identity").alias("kind"), "score", "n").unionByName(
        by_total.select(F.lit("total").alias("kind"), "score", "n")
    )


# Candidate sizing
def candidate_pair_counts(scaled: DataFrame, rules: Sequence[KeyRule] = IDENTITY_RULES) -> DataFrame:
    """Per rule: gated values, the largest group on one value and the number
    of distinct candidate pairs, before pairs are scored."""
    gated = _gated_rows(scaled, rules)
    groups = gated.groupBy("rule", "value").agg(F.count(F.lit(1)).alias("g")).groupBy("rule").agg(
        F.count(F.lit(1)).alias("gated_values"), F.max("g").alias("largest_group")
    )
    pairs = (
        tiled_pairs(gated, ["rule", "value"])
        .select("rule", "src", "dst")
        .distinct()
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    names = scaled.sparkSession.createDataFrame([(i, r.key) for i, r in enumerate(rules)], "rule int, name string")
    return (
        names.join(groups, "rule", "left")
        .join(pairs, "rule", "left")
        .select(
            F.col("name").alias("rule"),
            F.coalesce("gated_values", F.lit(0)).cast("bigint").alias("gated_values"),
            F.coalesce("largest_group", F.lit(0)).cast("bigint").alias("largest_group"),
            F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        )
    )


# Prototype: wide member rows and one-stage similarity
WIDE_COLUMNS = (
    "member_id",
    "ip",
    "device_id",
    "recept_address_same",
    "recept_address_detail",
    "recept_name",
    "recept_phone",
    "register_phone",
    "register_time",
    "online_first_sale_time",
    "online_last_sale_time",
    "first_acquire_time",
    "last_acquire_time",
    "online_total_need_amt",
    "claim_delay_s",
    "mean_goods_price",
    "mean_line_discount",
    "mean_coupon_type",
    "coupon_count",
)


def wide_member_facts(
    base: DataFrame, members: DataFrame, coupons: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Base rows of known members with the registered phone and per-member
    coupon and order-line aggregates."""
    rows = base.where(F.col("member_id").isNotNull()).select(
        "member_id",
        "ip",
        "device_id",
        "recept_address_same",
        "recept_address_detail",
        "recept_name",
        "recept_phone",
        "register_time",
        "online_first_sale_time",
        "online_last_sale_time",
        F.col("online_total_need_amt").cast("double").alias("online_total_need_amt"),
    ).distinct()
    delay = F.when(
        F.col("acquire_time").isNotNull() & F.col("create_time").isNotNull(),
        (F.unix_micros("acquire_time") - F.unix_micros("create_time")) / F.lit(1_000_000.0),
    )
    coupon_aggs = coupons.groupBy("member_id").agg(
        F.min("acquire_time").alias("first_acquire_time"),
        F.max("acquire_time").alias("last_acquire_time"),
        F.avg(delay).alias("claim_delay_s"),
        F.count_distinct("acquire_time").alias("coupon_count"),
        F.avg(F.col("coupon_type").cast("double")).alias("mean_coupon_type"),
    )
    valid = orders.where((F.col("online_order_ind") == "1") & (F.col("order_va_ind") == "1")).select(
        "member_id", "order_no"
    ).where(F.col("member_id").isNotNull()).distinct()
    lines = order_lines.select(
        "order_no",
        "order_detail_no",
        F.col("sale_price").cast("double").alias("price"),
        (F.col("sale_price") * F.col("sale_sum") - F.col("item_amount")).cast("double").alias("line_discount"),
    ).distinct()
    line_aggs = valid.join(lines, "order_no").groupBy("member_id").agg(
        F.avg("price").alias("mean_goods_price"), F.avg("line_discount").alias("mean_line_discount")
    )
    phones = members.select("member_id", F.col("mobile").alias("register_phone"))
    return (
        rows.join(phones, "member_id", "left")
        .join(coupon_aggs, "member_id", "left")
        .join(line_aggs, "member_id", "left")
        .withColumn("coupon_count", F.coalesce("coupon_count", F.lit(0).cast("bigint")))
        .select(*WIDE_COLUMNS)
    )


def all_pairs(cohort: DataFrame) -> DataFrame:
    """Every unordered pair of distinct members of a cohort the caller has
    bounded; a cartesian product, so never run it on a whole population."""
    ids = cohort.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    a = ids.select(F.col("member_id").alias("src"))
    b = ids.select(F.col("member_id").alias("dst"))
    return a.crossJoin(b).where(F.col("src") < F.col("dst"))


def _similarity_points(rules: PrototypeRules, a: str = "a", b: str = "b") -> Column:
    def ca(c):
        return F.col(f"{a}.{c}")

    def cb(c):
        return F.col(f"{b}.{c}")

    terms = []
    for c, p in rules.equal:
        terms.append(points(F.coalesce(ca(c) == cb(c), F.lit(False)), p))
    for c, p in rules.close_times:
        terms.append(points(time_gap_below(ca(c), cb(c), rules.time_limit_s, strict=False), p))
    for c, p in rules.close_values:
        terms.append(points(value_gap_below(ca(c), cb(c), rules.value_limit), p))
    da, db = ca("claim_delay_s"), cb("claim_delay_s")
    delay_ok = value_gap_below(da, db, rules.delay_limit) & F.coalesce(
        F.least(da, db) <= F.lit(rules.delay_small), F.lit(False)
    )
    terms.append(points(delay_ok, rules.delay_points))
    terms.append(
        points(
            value_gap_below(ca("mean_coupon_type"), cb("mean_coupon_type"), rules.coupon_type_limit, strict=False),
            rules.coupon_type_points,
        )
    )
    return sum(terms, F.lit(0))


def pairwise_similarity(wide: DataFrame, rules: PrototypeRules = PrototypeRules()) -> DataFrame:
    """One-stage similarity of member pairs: best score over their row pairs,
    kept above 2.

    Blocked on the equality fields: closeness rules alone total less than the
    threshold, so every kept pair shares at least one equal field, and
    scoring only the rows that share one loses nothing. Each field's groups
    are tiled like the linking keys, so a crowded value is spread out. Whole
    rows travel into the join, which scores each pair and drops the weak ones
    at once: only those above the threshold are shuffled."""
    fields = [c for c, _ in rules.equal]
    entries = F.array(
        *[
            F.when(F.col(c).isNotNull(), F.struct(F.lit(i).alias("field"), F.col(c).cast("string").alias("value")))
            for i, c in enumerate(fields)
        ]
    )
    keyed = (
        wide.select(*WIDE_COLUMNS)
        .distinct()
        .select(F.struct(*WIDE_COLUMNS).alias("member"), F.explode(entries).alias("__e"))
        .where(F.col("__e").isNotNull())
        .select("__e.field", "__e.value", "member")
    )

    def similar(a: str, b: str) -> Column:
        return (F.col(f"{a}.member_id") != F.col(f"{b}.member_id")) & (_similarity_points(rules, a, b) > rules.keep_over)

    scored = tiled_pairs(keyed, ["field", "value"], keep=similar).select(
        F.least("src.member_id", "dst.member_id").alias("src"),
        F.greatest("src.member_id", "dst.member_id").alias("dst"),
        _similarity_points(rules, "src", "dst").alias("tenths"),
    )
    best = scored.groupBy("src", "dst").agg(F.max("tenths").alias("tenths"))
    return best.select(
        "src", "dst", (F.col("tenths").cast("double") / F.lit(10.0)).alias("score")
    )
