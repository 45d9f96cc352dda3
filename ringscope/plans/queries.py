"""Query entry points: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the shop's source tables as ``<name>.parquet``. Queries of
one data folder share a :class:`~ringscope.plans.daily.DailyRun`, so the
preparation and detection stages they have in common are built once per
application; jobs that store tables write them under the run's warehouse
folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.config import FANOUT_COLUMNS, IDENTITY_RULES, RingRule
from ringscope.operators import audit as A
from ringscope.operators import blocklist as B
from ringscope.operators import cases as C
from ringscope.operators import graph as G
from ringscope.operators import history as H
from ringscope.operators import legacy as LG
from ringscope.operators import linking as L
from ringscope.operators import profiles as P
from ringscope.operators import scoring as R
from ringscope.plans.daily import DailyRun, daily_run, runs_as_of
from ringscope.sources.files import export_report, first_field, load_libsvm, load_list, write_libsvm, write_lines
from ringscope.sources.store import append_partition, replace_table
from ringscope.streaming import identity as S
from ringscope.streaming.screening import screen_orders_stream

log = logging.getLogger(__name__)

# Run days that are compared by default.
HISTORY_DAYS = (dt.date(2018, 4, 2), dt.date(2018, 4, 16), dt.date(2018, 4, 30))
FIRST_SEEN_DAYS = (dt.date(2018, 4, 2), dt.date(2018, 4, 9), dt.date(2018, 4, 16))

_EXPERIMENTS: dict[int,] = {}


def _run(spark: SparkSession, data_dir: str) -> DailyRun:
    return daily_run(spark, data_dir)


# ---------------------------------------------------------------- profiles
def tracking_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identity sightings of the tracking log."""
    return _run(spark, data_dir).sightings


def latest_event_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's IP and device at their latest identity sighting."""
    return _run(spark, data_dir).latest_events


def order_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP and device of each online order since the configured year."""
    return _run(spark, data_dir).order_ids


def latest_order_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's IP and device at their latest order with a device."""
    return _run(spark, data_dir).latest_orders


def resolve_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One resolved IP and device per member."""
    return _run(spark, data_dir).identity


def address_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-level prefix of each distinct delivery address."""
    return P.address_prefixes(_run(spark, data_dir).src.shop_orders)


def member_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-history member base table (stored by the preparation job)."""
    return _run(spark, data_dir).base


def coupon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-member coupon claim count, last claim time and type."""
    return _run(spark, data_dir).coupons_by_member


def key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members per value of every linking key."""
    return _run(spark, data_dir).fanout


def prepare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily feature preparation job; returns the stored profiles."""
    return _run(spark, data_dir).profiles


def profile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders matching an active profile's member and contact."""
    return _run(spark, data_dir).profile_orders


def member_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report denominators: registrations per year, then buyers per month."""
    return _run(spark, data_dir).population


def member_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members never to block."""
    return _run(spark, data_dir).allowed_members


def order_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy contact table of online orders, inner joins only."""
    run = _run(spark, data_dir)
    return P.order_contacts(run.src.shop_orders, run.order_ids, run.src.members, run.src.sub_orders)


def member_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric member facts with coupon delay and code count."""
    run = _run(spark, data_dir)
    return P.member_model_features(run.src.members, run.src.coupons)


def load_phone_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the allowlist lines as a text list, load it back by its first
    space-delimited field and replace the allowlist table."""
    run = _run(spark, data_dir)
    text = run.path("phone_allowlist_text", uuid.uuid4().hex)
    write_lines(run.src.phone_allowlist.select(F.col("white_phone").alias("value")), text)
    return replace_table(load_list(spark, text), run.path("phone_allowlist"))


def _stream_folder(run: DailyRun, name: str) -> str:
    """Each application reads the tables anew, as they may have been replaced."""
    return run.path("streams", run.spark.sparkContext.applicationId, name)


def stream_latest_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest tracked identity per member, maintained from a stream."""
    run = _run(spark, data_dir)
    return S.latest_identity_stream(spark, data_dir, _stream_folder(run, "latest_identity"))


def stream_order_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order identity derived as orders stream in."""
    run = _run(spark, data_dir)
    return S.order_identity_stream(spark, data_dir, _stream_folder(run, "order_identity"))


# ---------------------------------------------------------------- linking
def scale_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector input rows with scaled fan-outs."""
    return _run(spark, data_dir).detector_rows


def zscore_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of composite-key fan-outs over their distinct values."""
    run = _run(spark, data_dir)
    return L.zscore_fanout(run.profiles, run.fanout)


def shared_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP and device values shared by several members, with member lists."""
    profiles = _run(spark, data_dir).profiles
    return L.shared_key_groups(profiles, "ip").unionByName(L.shared_key_groups(profiles, "device_id"))


def shared_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs of every linking rule."""
    return L.shared_key_pairs(_run(spark, data_dir).detector_rows, IDENTITY_RULES)


def identity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity score of each linked pair."""
    pairs = _run(spark, data_dir).identity_pairs
    return pairs.select("src", "dst", (F.col("identity_points") / F.lit(100.0)).alias("identity"))


def time_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity pairs flagged when registered under 300 s apart."""
    run = _run(spark, data_dir)
    return L.time_proximity(run.identity_pairs, run.detector_rows, "register_time", 300, True)


def behaviour_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity pairs with their behaviour bonus."""
    b = _run(spark, data_dir).behaviour
    return b.select(
        "src",
        "dst",
        (F.col("identity_points") / F.lit(100.0)).alias("identity"),
        (F.col("bonus_points") / F.lit(100.0)).alias("bonus"),
    )


def strong_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs strong enough to link members into rings."""
    return _run(spark, data_dir).edges


def candidate_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizing report of candidate pairs per linking rule."""
    return L.candidate_pair_counts(_run(spark, data_dir).detector_rows, IDENTITY_RULES)


def edge_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per identity score and source members per whole total."""
    run = _run(spark, data_dir)
    identity = run.identity_pairs.select(
        "src", "dst", (F.col("identity_points") / F.lit(100.0)).alias("identity")
    )
    return L.edge_score_histogram(identity, run.behaviour)


def _wide(run: DailyRun) -> DataFrame:
    s = run.src
    return L.wide_member_facts(run.base, s.members, s.coupons, s.shop_orders, s.order_lines)


def wide_member_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide per-contact member rows for the one-stage similarity."""
    return _wide(_run(spark, data_dir))


def pairwise_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-stage similarity of member pairs, blocked on equal fields."""
    return L.pairwise_similarity(_wide(_run(spark, data_dir)))


# ---------------------------------------------------------------- graph
def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected component of every member with a strong edge."""
    return _run(spark, data_dir).components


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong edges per member."""
    return _run(spark, data_dir).degrees


def find_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of the strong-edge graph."""
    return _run(spark, data_dir).rings()


def similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the one-stage similarity graph with more than five members."""
    return G.similarity_clusters(L.pairwise_similarity(_wide(_run(spark, data_dir))))


def key_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten members of the strong-edge graph by PageRank."""
    return G.key_members(_run(spark, data_dir).edges)


def ring_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of non-root component members."""
    run = _run(spark, data_dir)
    return G.ring_feature_table(run.components, P.member_model_features(run.src.members, run.src.coupons))


# ---------------------------------------------------------------- scoring
def ring_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring members' profile rows with their profile orders."""
    return _run(spark, data_dir).ring_facts


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration and sale peak hours of every ring and day."""
    run = _run(spark, data_dir)
    return run.register_peaks.unionByName(run.sale_peaks)


def register_burst_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration burst score of each ring."""
    return _run(spark, data_dir).register_scores


def device_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device concentration score of each ring."""
    return _run(spark, data_dir).device_scores


def purchase_burst_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase burst scores of each ring."""
    return _run(spark, data_dir).purchase_scores


def ring_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined, scaled ring score."""
    return _run(spark, data_dir).ring_scores


def ring_member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-column ring score rows."""
    return _run(spark, data_dir).member_scores


def detect_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily detection job; returns the run's stored score partition."""
    return _run(spark, data_dir).detected


def ring_coupon_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring members' orders and coupon claims for the legacy scores."""
    return _run(spark, data_dir).legacy_facts


def legacy_register_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).legacy_parts["register"]


def legacy_spend_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).legacy_parts["spend"]


def legacy_coupon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).legacy_parts["coupon"]


def legacy_ring_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy scoring job; returns its stored partition."""
    return _run(spark, data_dir).legacy_scored


def phone_area_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipient against registered phone-area spread of each ring."""
    run = _run(spark, data_dir)
    return LG.phone_area_score(run.rings(), run.profile_orders, run.src.members, run.src.phone_areas)


# ---------------------------------------------------------------- blocklist
def suspect_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring members with all their order contacts and a level."""
    return _run(spark, data_dir).suspects


def apply_allowlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe suspects not on the phone or member allowlist."""
    return _run(spark, data_dir).allowed_suspects


def apply_exemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed suspects minus hand-written exemptions."""
    return _run(spark, data_dir).exempted_suspects


def publish_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publication job; returns the day's history rows."""
    run = _run(spark, data_dir)
    rows = run.published
    gate = run.gate().first()
    if not gate["ok"]:
        log.warning("output gate: blocklist has only %s rows", gate["rows"])
    return rows


def republish_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current blocklist from the stored day."""
    return _run(spark, data_dir).republish()


def output_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the current blocklist and whether it is plausible."""
    return _run(spark, data_dir).gate()


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the report day's profile orders."""
    return _run(spark, data_dir).line_details


def daily_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the day's ring members with ECP flag 0."""
    return _run(spark, data_dir).daily_suspects()


def intercepted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the day's reseller-intercepted orders."""
    return _run(spark, data_dir).intercepted_orders()


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect share per run month."""
    return _run(spark, data_dir).monthly_stats()


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily reports as tab-separated text; returns row counts."""
    return _run(spark, data_dir).export_reports()


def daily_ring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run; returns the published blocklist rows."""
    run = _run(spark, data_dir)
    run.daily_ring_run()
    return run.published


def append_exemption(
    spark: SparkSession, data_dir: str, new_rows: list[dict] | None = None, day: dt.date | None = None
) -> DataFrame:
    """Append hand-written exemption rows to the history's exemption partition
    of `day` (default: the run day); returns all exemption rows, earlier
    additions included, followed by the new ones."""
    run = _run(spark, data_dir)
    day = (day or run.config.day).isoformat()
    before = run.exemptions()
    cols = [c for c, _ in B_EXEMPTION_SCHEMA]
    rows = [tuple(r.get(c) for c in cols[:-1]) + (day,) for r in (new_rows or [])]
    new = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in B_EXEMPTION_SCHEMA))
    append_partition(new, run.path("blocklist_history"), [("day", day), ("special", "black")])
    return before.unionByName(new)


B_EXEMPTION_SCHEMA = (
    ("member_id", "string"),
    ("recept_phone", "string"),
    ("recept_name", "string"),
    ("recept_address_detail", "string"),
    ("ip", "string"),
    ("device_id", "string"),
    ("register_time", "string"),
    ("circle_id", "bigint"),
    ("circle_size", "bigint"),
    ("level", "string"),
    ("day", "string"),
)


# ---------------------------------------------------------------- audit
def lookup_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows of the run's ring members (looked up by member id)."""
    run = _run(spark, data_dir)
    ids = run.rings().select(F.lit("member_id").alias("kind"), F.col("member_id").cast("string").alias("value"))
    return A.lookup_identity(run.base, ids)


def ring_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base profiles of every ring of the run."""
    run = _run(spark, data_dir)
    return A.ring_drilldown(run.own_scores(), run.base)


def run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspects of the default ring filter and of size_over=10."""
    run = _run(spark, data_dir)
    return A.run_overlap(run.rings(), run.rings(RingRule(size_over=10)))


def run_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles flagged by the default filter but not by size_over=10."""
    run = _run(spark, data_dir)
    return A.run_dropped(run.profiles, run.rings(), run.rings(RingRule(size_over=10)))


def address_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active members and suspects per address prefix."""
    run = _run(spark, data_dir)
    return A.address_hotspots(run.profiles, run.rings())


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector input members per registration year."""
    return A.cohort_counts(_run(spark, data_dir).detector_rows)


def suspect_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders of ring members not on the member allowlist."""
    run = _run(spark, data_dir)
    return A.suspect_orders(run.own_scores(), run.src.shop_orders, run.allowed_members)


def primary_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-used plausible recipient name of each 'high' suspect."""
    run = _run(spark, data_dir)
    return A.primary_recipient(run.suspects, run.src.shop_orders)


def ring_key_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per device (or name) inside each ring."""
    run = _run(spark, data_dir)
    scores = run.own_scores()
    rows = A.suspect_orders(scores, run.src.shop_orders, run.allowed_members)
    return A.ring_key_breakdown(rows, scores)


def member_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row member funnel down to the blocklist."""
    run = _run(spark, data_dir)
    return A.member_funnel(run.src.members, run.src.shop_orders, run.detector_rows, run.published)


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked members per membership level."""
    run = _run(spark, data_dir)
    return A.level_distribution(run.src.members, run.published)


def seed_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows one name or address hop from the run's ring members."""
    run = _run(spark, data_dir)
    return A.seed_expansion(run.base, run.rings())


def discount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dossier of every member with discount over last paid."""
    run = _run(spark, data_dir)
    return A.discount_ratio(run.src.shop_orders, run.src.members)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of every linking key among active profiles."""
    return A.key_coverage(_run(spark, data_dir).profiles)


def cohort_rings(spark: SparkSession, data_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Rings with more than eight members registered in one month (by
    default the month before the run day)."""
    run = _run(spark, data_dir)
    if year is None or month is None:
        first = run.config.day.replace(day=1) - dt.timedelta(days=1)
        year, month = first.year, first.month
    return A.cohort_rings(run.rings(), run.src.members, year, month)


# ---------------------------------------------------------------- cases
def screen_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that match the published blocklist, found as they stream in."""
    run = _run(spark, data_dir)
    return screen_orders_stream(spark, data_dir, run.published, _stream_folder(run, "screen_orders"))


def blocklist_decisions(spark: SparkSession, data_dir: str, identifiers: DataFrame | None = None) -> DataFrame:
    """Every suspect contact with the rules that free it; `identifiers` holds
    (kind, value) of the suspects to look up, by default all."""
    run = _run(spark, data_dir)
    return C.blocklist_decisions(run.suspects, run.src.phone_allowlist, run.allowed_members, run.exemptions(), identifiers)


def interception_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of intercepted orders, per ring and follow-up action."""
    run = _run(spark, data_dir)
    return C.interception_outcomes(run.src.abnormal_orders, run.src.shop_orders, run.own_scores())


def neighbour_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of everyone who shares a recipient name or address with a ring member."""
    run = _run(spark, data_dir)
    s = run.src
    return C.neighbour_orders(A.seed_expansion(run.base, run.rings()), run.rings(), s.shop_orders, s.order_lines, s.members)


def goods_ring_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's sales that went to ring members."""
    run = _run(spark, data_dir)
    return C.goods_ring_share(run.src.shop_orders, run.src.order_lines, run.own_scores())


def ring_history(spark: SparkSession, data_dir: str, run_days: Iterable[dt.date] = HISTORY_DAYS) -> DataFrame:
    """Rings of each run day beside those of the following one."""
    return H.ring_history({day: run.own_scores() for day, run in runs_as_of(spark, data_dir, run_days).items()})


def member_first_seen_ring(spark: SparkSession, data_dir: str, run_days: Iterable[dt.date] = FIRST_SEEN_DAYS) -> DataFrame:
    """The first run day on which each member blocked on the last one was in a ring."""
    runs = runs_as_of(spark, data_dir, run_days)
    blocked = B.apply_exemptions(runs[max(runs)].allowed_suspects, _run(spark, data_dir).exemptions())
    return H.first_seen(blocked, {day: run.own_scores() for day, run in runs.items()})
