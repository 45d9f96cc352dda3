"""The daily run: repeatable, keeps other days, gates its output."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest

from ringscope.config import RunConfig
from ringscope.operators.blocklist import OutputGateError
from ringscope.plans import queries
from ringscope.plans.daily import HISTORY_DDL, DailyRun, forget_runs
from ringscope.sources.store import read_current, read_partitioned, replace_table, write_table
from tests.helpers import rows_of


def test_rerun_and_other_days(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = DailyRun(spark, data, warehouse=warehouse)
    rows = rows_of(first.daily_ring_run())
    scores = rows_of(first.run_scores())
    assert scores, "the smallest data set has planted rings"
    again = DailyRun(spark, data, warehouse=warehouse)
    assert rows_of(again.daily_ring_run()) == rows
    assert rows_of(again.run_scores()) == scores
    other = DailyRun(spark, data, warehouse=warehouse, config=RunConfig(day=dt.date(2018, 4, 17)))
    other.detected
    other.published
    days = {r["day"] for r in other.all_scores().select("day").distinct().collect()}
    assert days == {16, 17}
    history = read_partitioned(spark, os.path.join(warehouse, "blocklist_history"), HISTORY_DDL)
    assert {r["day"] for r in history.select("day").distinct().collect()} == {"2018-04-16", "2018-04-17"}
    for name in ("daily_suspects", "intercepted_orders", "monthly_stats"):
        assert os.path.isdir(os.path.join(warehouse, "reports", "2018-04-16", name))


def test_run_days_are_independent(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = DailyRun(spark, data, warehouse=warehouse)
    suspects, published = rows_of(first.suspects), rows_of(first.published)
    later = DailyRun(spark, data, warehouse=warehouse, config=RunConfig(day=dt.date(2018, 4, 26)))
    assert later.published.count() >= 0
    assert first.profiles.count() > 0, "the first run still reads its own tables"
    again = DailyRun(spark, data, warehouse=warehouse)
    assert rows_of(again.suspects) == suspects
    assert rows_of(again.published) == published
    assert {r.day for r in again.scores_so_far().select("day").distinct().collect()} == {16}


def test_runs_of_the_same_day_keep_what_they_read(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = DailyRun(spark, data, warehouse=warehouse)
    frames = [first.daily_suspects(), first.monthly_stats(), first.published, first.legacy_scored]
    rows = [rows_of(df) for df in frames]
    first = DailyRun(spark, data, warehouse=warehouse)
    frames = [first.daily_suspects(), first.monthly_stats(), first.published, first.legacy_scored]
    other = DailyRun(spark, data, warehouse=warehouse)
    assert other.export_reports().count() == 3
    assert other.published.count() == len(rows[2]) and other.legacy_scored.count() == len(rows[3])
    assert [rows_of(df) for df in frames] == rows and rows[0] and rows[2]


def test_appended_exemptions_stay(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    before = queries.append_exemption(spark, data).count()
    queries.append_exemption(spark, data, [{"member_id": "1"}])
    rows = queries.append_exemption(spark, data, [{"device_id": "d"}], day=dt.date(2018, 4, 20)).collect()
    assert len(rows) == before + 2
    assert {(r.member_id, r.device_id, r.day) for r in rows} >= {("1", None, "2018-04-16"), (None, "d", "2018-04-20")}
    forget_runs()


def test_gate_failure_raises_when_asked(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    run = DailyRun(spark, data, warehouse=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                   config=RunConfig(min_blocklist_rows=10**9))
    with pytest.raises(OutputGateError):
        run.daily_ring_run(fail_on_gate=True)


def test_changed_sources_are_prepared_again(spark, data_root):
    data = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "shop")
    shutil.copytree(os.path.join(data_root, "sf0.001"), data, copy_function=shutil.copyfile)

    class Delivery(DailyRun):
        """A run during whose first attempt a table is delivered anew."""

        builds = []

        def check_gate(self):
            self.builds.append((self.build, self.population.count()))
            if len(self.builds) == 1:
                members = spark.read.parquet(os.path.join(data_root, "sf0.001", "members.parquet"))
                members.where("register_time < '2016-01-01'").toPandas().to_parquet(os.path.join(data, "members.parquet"), coerce_timestamps="us")
            super().check_gate()

    run = Delivery(spark, data, warehouse=tempfile.mkdtemp(prefix="run-", dir="/tmp"), config=RunConfig(min_blocklist_rows=10**9))
    run.daily_ring_run()
    assert len(run.builds) == 2, "one rerun for the new table, none after it"
    assert run.builds[0][0] != run.builds[1][0] and run.builds[0][1] > run.builds[1][1]


def test_readers_see_the_old_table_until_the_new_one_is_whole(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "blocklist")
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    replace_table(spark.range(3), path)
    reader = read_current(spark, path)
    # A writer that died before its version was complete.
    write_table(spark.range(9), os.path.join(path, "00000002-unfinished"))
    assert read_current(spark, path).count() == 3
    assert replace_table(spark.range(5), path).count() == 5
    assert (read_current(spark, path).count(), reader.count()) == (5, 3)
    replace_table(reader.limit(0), path)
    assert read_current(spark, path).count() == 0
