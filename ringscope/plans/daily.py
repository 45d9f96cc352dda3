"""The daily jobs: prepare profiles, detect and score rings, publish the
blocklist, gate it and export the reports.

A :class:`DailyRun` ties the operators to one source folder, one warehouse
folder and one run day. Each stage is built once and kept: stage outputs
that later stages and many reports share are stored as tables (the job's
outputs) or reliable checkpoints, which cuts lineage and lets a
lost executor recompute only its own partitions. Every write replaces a
whole table or exactly one named partition, so rerunning a day, whole or
after a stop, yields the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Collection, Iterable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.config import RingRule, RunConfig
from ringscope.functions.columns import until_day
from ringscope.operators import blocklist as B
from ringscope.operators import graph as G
from ringscope.operators import legacy as LG
from ringscope.operators import linking as L
from ringscope.operators import profiles as P
from ringscope.operators import scoring as R
from ringscope.session import dataset_warehouse, join_path, materialize, prepare_session
from ringscope.sources.files import export_report
from ringscope.sources.store import (
    create_partitioned,
    new_version,
    overwrite_partition,
    read_current,
    read_partition,
    read_partitioned,
    replace_table,
    table_exists,
    write_table,
)
from ringscope.sources.tables import Sources

log = logging.getLogger(__name__)

SCORES_DDL = (
    "circle_id bigint, circle_size bigint, score double, circle_memberid bigint, register_time timestamp, "
    "device_id string, ip string, recept_name string, order_num bigint, registertime_score double, "
    "deviceid_score double, saletime_score double, needmoney_score double, discountmoney_score double, "
    "year int, month int, day int, category string"
)
LEGACY_SCORES_DDL = (
    "circle_id bigint, circle_size bigint, score double, circle_memberid bigint, register_time timestamp, "
    "ip string, device_id string, recept_address_same string, recept_address_detail string, "
    "recept_name string, recept_phone string, register_phone string, register_score double, "
    "salemoney_score double, coupon_score double, day string, category string"
)
HISTORY_DDL = (
    "member_id string, recept_phone string, recept_name string, recept_address_detail string, ip string, "
    "device_id string, register_time string, circle_id bigint, circle_size bigint, level string, "
    "day string, special string"
)

# Source tables that a daily run reads.
DAILY_SOURCES = (
    "members", "shop_orders", "checkouts", "order_lines", "track_events", "coupons", "abnormal_orders", "phone_allowlist", "exemptions"
)
# Stages that depend on the source tables alone, not on detection.
PREPARATION = ("sightings", "latest_events", "order_ids", "latest_orders", "identity", "coupons_by_member", "prepared")


class DailyRun:
    """One day's run of the detector over one source folder."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse: str | None = None,
        config: RunConfig = RunConfig(),
        as_of_day: bool = False,
    ):
        """With `as_of_day` the run doesn't see orders sold after its day."""
        self.spark = prepare_session(spark)
        self.source_dir = source_dir
        self.warehouse = warehouse or dataset_warehouse(spark, source_dir)
        self.config = config
        self.src = Sources(spark, source_dir, config.day if as_of_day else None)
        self.build = uuid.uuid4().hex
        self._rings: dict[RingRule, DataFrame] = {}

    def path(self, *parts: str) -> str:
        return join_path(self.warehouse, *parts)

    def prepared_path(self, name: str) -> str:
        """Each run keeps its prepared tables in a folder of its own, so that
        later runs, of this day or another, don't replace what it still reads."""
        return self.path("prepared", f"{self.config.day.isoformat()}-{self.build}", name)

    @property
    def day_spec(self) -> list[tuple[str, object]]:
        d = self.config.day
        return [("year", d.year), ("month", d.month), ("day", d.day), ("category", self.config.category)]

    # ------------------------------------------------------------------
    # Profile preparation
    @cached_property
    def sightings(self) -> DataFrame:
        return P.tracking_identity(self.src.track_events)

    @cached_property
    def latest_events(self) -> DataFrame:
        return P.latest_event_identity(P.tracking_identity(self.src.track_events, distinct=False))

    @cached_property
    def order_ids(self) -> DataFrame:
        return self._order_identity()

    def _order_identity(self, distinct: bool = True) -> DataFrame:
        s = self.src
        return P.order_identity(s.shop_orders, s.checkouts, s.order_lines, self.config.order_identity_from_year, distinct)

    @cached_property
    def latest_orders(self) -> DataFrame:
        return P.latest_order_identity(self._order_identity(distinct=False))

    @cached_property
    def identity(self) -> DataFrame:
        return materialize(P.resolve_identity(self.latest_events, self.latest_orders))

    @cached_property
    def coupons_by_member(self) -> DataFrame:
        return P.coupon_summary(self.src.coupons)

    @cached_property
    def prepared(self) -> dict[str, DataFrame]:
        """Feature preparation job: replaces the base, fan-out, profiles,
        profile orders, population and member allowlist tables."""
        s = self.src
        base = write_table(P.member_base(s.shop_orders, self.identity, s.members), self.prepared_path("base"))
        fanout = write_table(P.key_fanout(P.without_composite_keys(base), P.composite_keys), self.prepared_path("key_fanout"))
        profiles = write_table(
            P.prepare_profiles(base, self.coupons_by_member, fanout, self.config.window_start),
            self.prepared_path("profiles"),
        )
        orders = write_table(P.profile_orders(s.shop_orders, profiles), self.prepared_path("profile_orders"))
        population = write_table(
            P.member_population(s.members, s.shop_orders, self.config.population_cut_year),
            self.prepared_path("member_population"),
        )
        allowlist = write_table(
            P.member_allowlist(s.phone_allowlist, s.shop_orders, s.members), self.prepared_path("member_allowlist")
        )
        return {
            "base": base.select(*P.BASE_COLUMNS),
            "key_fanout": fanout,
            "profiles": profiles,
            "profile_orders": orders,
            "member_population": population,
            "member_allowlist": allowlist,
        }

    @property
    def base(self) -> DataFrame:
        return self.prepared["base"]

    @property
    def fanout(self) -> DataFrame:
        return self.prepared["key_fanout"]

    @property
    def profiles(self) -> DataFrame:
        return self.prepared["profiles"]

    @property
    def profile_orders(self) -> DataFrame:
        return self.prepared["profile_orders"]

    @property
    def population(self) -> DataFrame:
        return self.prepared["member_population"]

    @property
    def allowed_members(self) -> DataFrame:
        return self.prepared["member_allowlist"]

    # ------------------------------------------------------------------
    # Detection
    @cached_property
    def detector_rows(self) -> DataFrame:
        """Scaled detector input rows (profile grain)."""
        return materialize(L.scale_fanout(self.profiles))

    @cached_property
    def identity_pairs(self) -> DataFrame:
        return materialize(L.identity_points(self.detector_rows))

    @cached_property
    def behaviour(self) -> DataFrame:
        return L.behaviour_points(self.identity_pairs, self.detector_rows)

    @cached_property
    def edges(self) -> DataFrame:
        return materialize(L.find_strong_edges(self.detector_rows, self.config.edge))

    @cached_property
    def components(self) -> DataFrame:
        return G.connected_components(self.edges)

    @cached_property
    def degrees(self) -> DataFrame:
        return materialize(G.vertex_degrees(self.edges))

    def rings(self, rule: RingRule | None = None) -> DataFrame:
        rule = rule or self.config.ring
        if rule not in self._rings:
            self._rings[rule] = materialize(G.find_rings(self.components, self.degrees, rule))
        return self._rings[rule]

    @cached_property
    def ring_facts(self) -> DataFrame:
        return materialize(R.ring_orders(self.rings(), self.detector_rows, self.profile_orders))

    @cached_property
    def register_peaks(self) -> DataFrame:
        return R.peak_hours(self.ring_facts, "register")

    @cached_property
    def sale_peaks(self) -> DataFrame:
        return R.peak_hours(self.ring_facts, "sale")

    @cached_property
    def register_scores(self) -> DataFrame:
        return R.register_burst_score(self.ring_facts, self.register_peaks)

    @cached_property
    def device_scores(self) -> DataFrame:
        return R.device_score(self.ring_facts)

    @cached_property
    def purchase_scores(self) -> DataFrame:
        return R.purchase_burst_scores(self.ring_facts, self.sale_peaks)

    @cached_property
    def ring_scores(self) -> DataFrame:
        return materialize(R.ring_score(self.register_scores, self.device_scores, self.purchase_scores))

    @cached_property
    def member_scores(self) -> DataFrame:
        return R.ring_member_scores(self.ring_facts, self.ring_scores)

    @cached_property
    def detected(self) -> DataFrame:
        """Detection job: store the run's partition of the scores table and
        return its rows with the partition columns."""
        create_partitioned(self.spark, self.path("scores"), SCORES_DDL)
        overwrite_partition(self.member_scores, self.path("scores"), self.day_spec)
        return self.run_scores()

    def all_scores(self) -> DataFrame:
        """Every stored partition of the scores table."""
        return read_partitioned(self.spark, self.path("scores"), SCORES_DDL)

    def run_scores(self) -> DataFrame:
        d = self.config.day
        return read_partition(self.spark, self.path("scores"), self.day_spec, SCORES_DDL).select(
            *[c for c in R.SCORE_COLUMNS],
            F.lit(d.year).alias("year"),
            F.lit(d.month).alias("month"),
            F.lit(d.day).alias("day"),
            F.lit(self.config.category).alias("category"),
        )

    def own_scores(self) -> DataFrame:
        """Score rows of this run."""
        self.detected
        return self.run_scores()

    def scores_so_far(self) -> DataFrame:
        """Score rows of this category's runs up to the run day."""
        self.detected
        run_day = F.make_date("year", "month", "day")
        return self.all_scores().where((F.col("category") == self.config.category) & (run_day <= F.lit(self.config.day)))

    # ------------------------------------------------------------------
    # Legacy scoring
    @cached_property
    def legacy_facts(self) -> DataFrame:
        s = self.src
        return materialize(LG.ring_coupon_facts(self.rings(), self.profile_orders, self.identity, s.members, s.coupons))

    @cached_property
    def legacy_parts(self) -> dict[str, DataFrame]:
        return {
            "register": LG.legacy_register_score(self.legacy_facts),
            "spend": LG.legacy_spend_score(self.legacy_facts),
            "coupon": LG.legacy_coupon_score(self.legacy_facts),
        }

    @cached_property
    def legacy_scored(self) -> DataFrame:
        """Legacy scoring job: store the run's partition of the legacy scores
        table and return its rows."""
        parts = self.legacy_parts
        ring_level = LG.legacy_ring_scores(parts["register"], parts["spend"], parts["coupon"])
        rows = LG.legacy_ring_member_rows(ring_level, self.rings(), self.base, self.src.members)
        spec = [("day", self.config.day.isoformat()), ("category", self.config.category)]
        overwrite_partition(rows, self.path("legacy_scores"), spec)
        return read_partition(self.spark, self.path("legacy_scores"), spec, LEGACY_SCORES_DDL).select(*LG.LEGACY_SCORE_COLUMNS)

    # ------------------------------------------------------------------
    # Blocklist
    def exemptions(self) -> DataFrame:
        """Hand-written exemptions: the source rows plus any appended to the
        history's exemption partitions."""
        rows = self.src.exemptions
        history = self.path("blocklist_history")
        if table_exists(self.spark, history):
            appended = read_partitioned(self.spark, history, HISTORY_DDL).where(F.col("special") == "black")
            rows = rows.unionByName(appended.drop("special"))
        return rows

    @cached_property
    def suspects(self) -> DataFrame:
        return B.suspect_levels(self.own_scores(), self.src.shop_orders, self.src.members)

    @cached_property
    def allowed_suspects(self) -> DataFrame:
        return B.apply_allowlists(self.suspects, self.src.phone_allowlist, self.allowed_members)

    @cached_property
    def exempted_suspects(self) -> DataFrame:
        return B.apply_exemptions(self.allowed_suspects, self.exemptions())

    @cached_property
    def published(self) -> DataFrame:
        """Publication job: replace the day's history partition (special
        'normal') and the current blocklist table; exemption partitions stay.
        Returns the history rows."""
        spec = [("day", self.config.day.isoformat()), ("special", "normal")]
        history = self.path("blocklist_history")
        create_partitioned(self.spark, history, HISTORY_DDL)
        overwrite_partition(B.blocklist_rows(self.exempted_suspects), history, spec)
        rows = read_partition(self.spark, history, spec, HISTORY_DDL).select(*B.BLOCKLIST_COLUMNS)
        replace_table(B.current_blocklist(rows), self.path("blocklist"))
        return rows

    def current_blocklist(self) -> DataFrame:
        self.published
        return read_current(self.spark, self.path("blocklist"))

    def gate(self, min_rows: int | None = None) -> DataFrame:
        return B.output_gate(self.current_blocklist(), self.config.min_blocklist_rows if min_rows is None else min_rows)

    def check_gate(self) -> None:
        row = self.gate().first()
        if not row["ok"]:
            raise B.OutputGateError(
                f"blocklist has {row['rows']} rows, not above {self.config.min_blocklist_rows}"
            )

    def republish(self, day: dt.date | None = None) -> DataFrame:
        """Rebuild the current blocklist from one stored history day with the
        exemptions as they are now."""
        day = day or self.config.day
        self.published
        spec = [("day", day.isoformat()), ("special", "normal")]
        stored = read_partition(self.spark, self.path("blocklist_history"), spec, HISTORY_DDL)
        rows = B.republish_blocklist(stored, self.exemptions())
        replace_table(B.current_blocklist(rows), self.path("blocklist"))
        return rows

    # ------------------------------------------------------------------
    # Reports
    @cached_property
    def line_details(self) -> DataFrame:
        return B.order_line_details(self.profile_orders, self.src.order_lines, self.config.report_day)

    def daily_suspects(self) -> DataFrame:
        return B.daily_suspects(self.detected, self.profiles)

    def intercepted_orders(self) -> DataFrame:
        return B.intercepted_orders(self.src.abnormal_orders, self.line_details, self.published, self.config.report_day)

    def monthly_stats(self) -> DataFrame:
        return B.monthly_stats(self.scores_so_far(), self.population)

    def export_reports(self) -> DataFrame:
        """Write the three daily reports as tab-separated text and return
        (report, rows). Each export of a report is a new version in its folder."""
        reports = {
            "daily_suspects": self.daily_suspects(),
            "intercepted_orders": self.intercepted_orders(),
            "monthly_stats": self.monthly_stats(),
        }
        counts = []
        for name, df in reports.items():
            with new_version(self.spark, self.path("reports", self.config.day.isoformat(), name)) as out:
                export_report(df, out)
            counts.append((name, self.spark.read.option("header", True).option("sep", "\t").csv(out).count()))
        return self.spark.createDataFrame(counts, "report string, rows bigint")

    # ------------------------------------------------------------------
    def start_again(self, keep: Collection[str] = PREPARATION) -> None:
        """Forget the stages built so far, but for those in `keep`, so that they are rebuilt."""
        for name in [n for n in self.__dict__ if isinstance(getattr(type(self), n, None), cached_property)]:
            if name not in keep:
                del self.__dict__[name]
        self._rings.clear()

    def source_state(self) -> tuple:
        """Number of source files and a digest of their names, sizes and times,
        which differ after any new delivery. Contents aren't read."""
        paths = [join_path(self.source_dir, f"{name}.parquet") for name in DAILY_SOURCES]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
        state = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return tuple(files.select("path", "length", "modificationTime").agg(F.count(F.lit(1)), state).first())

    def daily_ring_run(self, fail_on_gate: bool = False) -> DataFrame:
        """The whole day: prepare, detect, publish, gate, export the reports.

        Detection and publication are rerun, up to `max_attempts` attempts
        in all, when a job fails, and when the gate fails although source
        tables have changed since the attempt began (over the same tables a
        rerun gives the same rows). Changed tables are prepared again. When the gate still fails the run raises if
        `fail_on_gate`, else it logs an alert and keeps the published table.
        Returns the current blocklist."""
        error: Exception | None = None
        state = self.source_state()
        for attempt in range(1, self.config.max_attempts + 1):
            try:
                self.prepared
                self.detected
                self.published
                self.check_gate()
                error = None
                break
            except B.OutputGateError as exc:
                error = exc
                log.warning("attempt %d: %s", attempt, exc)
                if self.source_state() == state:
                    break
            except Exception as exc:
                error = exc
                log.warning("attempt %d failed: %s", attempt, exc)
                if attempt == self.config.max_attempts:
                    raise
            before, state = state, self.source_state()
            if state == before:
                self.start_again()
            else:
                self.start_again(keep=())
                self.src = Sources(self.spark, self.source_dir, self.src.orders_until)
                self.build = uuid.uuid4().hex
        if error is not None:
            if fail_on_gate or not isinstance(error, B.OutputGateError):
                raise error
            log.error(
                "daily run of %s: output gate failed: %s", self.config.day, error
            )
        self.export_reports()
        return self.current_blocklist()


_RUNS: dict[tuple, DailyRun] = {}
_PAST_RUNS: dict[tuple, dict[dt.date, DailyRun]] = {}


def daily_run(spark: SparkSession, source_dir: str, **overrides) -> DailyRun:
    """The session's run over `source_dir` with the given config overrides,
    built once per application and parameters."""
    config = replace(RunConfig(), **overrides) if overrides else RunConfig()
    key = (spark.sparkContext.applicationId, source_dir, config)
    if key not in _RUNS:
        _RUNS[key] = DailyRun(spark, source_dir, config=config)
    return _RUNS[key]


def runs_as_of(spark: SparkSession, source_dir: str, days: Iterable[dt.date]) -> dict[dt.date, DailyRun]:
    """A run of each day over the tables as they were then, built once per application
    and set of days. Each has a warehouse of its own, so the scores and blocklists of
    daily runs stay.

    Only orders depend on the day, and most are in all runs. So the runs share one
    preparation, whose rows say on which days they count, and don't store their own."""
    days = sorted(set(days))
    key = (spark.sparkContext.applicationId, source_dir, tuple(days))
    if key in _PAST_RUNS:
        return _PAST_RUNS[key]
    root = join_path(dataset_warehouse(spark, source_dir), "as_of", uuid.uuid4().hex)
    runs = {
        day: DailyRun(spark, source_dir, join_path(root, day.isoformat()), RunConfig(day=day), as_of_day=True) for day in days
    }
    every = DailyRun(spark, source_dir, root)
    events, coupons = materialize(every.latest_events), materialize(every.coupons_by_member)
    order_ids = write_table(every._order_identity(distinct=False).where("device_id is not null"), join_path(root, "order_identity"))
    identities = {}
    for day in days:
        latest = P.latest_order_identity(order_ids.where(until_day("sale_time", day)))
        identities[day] = materialize(P.resolve_identity(events, latest))
    base = write_table(P.member_base_by_day(every.src.shop_orders, identities, every.src.members), join_path(root, "base"))
    shared = write_table(P.shared_keys_by_day(base, len(days)), join_path(root, "shared_keys"))
    for i, (day, run) in enumerate(runs.items()):
        of_day = P.base_of_day(base, i)
        fanout = shared.select("key_name", "key_value", F.col(f"__members_{i}").alias("members"))
        profiles = write_table(P.prepare_profiles(of_day, coupons, fanout, run.config.window_start), run.prepared_path("profiles"))
        s = run.src
        run.latest_events, run.coupons_by_member, run.identity = events, coupons, identities[day]
        run.prepared = {
            "base": of_day.select(*P.BASE_COLUMNS),
            "key_fanout": P.key_fanout(of_day),
            "profiles": profiles,
            "profile_orders": P.profile_orders(s.shop_orders, profiles),
            "member_population": P.member_population(s.members, s.shop_orders, run.config.population_cut_year),
            "member_allowlist": P.member_allowlist(s.phone_allowlist, s.shop_orders, s.members),
        }
    _PAST_RUNS[key] = runs
    return runs


def forget_runs() -> None:
    """Drop every kept run (their stored tables stay)."""
    _RUNS.clear()
    _PAST_RUNS.clear()
