"""Tables stored as folders of part files, repeated exports, ranged runs and optional inputs."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from slotwise import session
from slotwise.operators.analytics import production_anomalies
from slotwise.plans import jobs, queries as Q
from slotwise.plans.settlement import settlement_run
from slotwise.sources import files
from slotwise.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("table, stream, batch", [
    ("market_trades", Q.market_vwap_stream, Q.market_vwap_series),
    ("forecast_envelopes", Q.forecast_latest_stream, Q.forecast_job),
    ("live_files", Q.live_file_quarantine_stream, Q.live_file_audit),
    ("own_trades", Q.own_pnl_stream, Q.pnl_series),
])
def test_streams_read_tables_of_part_files(spark, scratch, table, stream, batch):
    read_table(spark, data_dir("sf0.001"), table).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    found, expected = stream(spark, scratch), batch(spark, scratch)
    columns = [c for c in expected.columns if c in found.columns]
    rows = [r.asDict() for r in expected.select(*columns).collect()]
    assert rows
    assert_same_rows([r.asDict() for r in found.select(*columns).collect()], rows, columns)


def test_a_stream_over_a_missing_table_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        Q.market_vwap_stream(spark, scratch)


def test_trade_exports_merge_in_any_order(spark, scratch):
    trades = read_table(spark, data_dir("sf0.001"), "market_trades")
    halves = {"a": F.col("trade_id") % 2 == 0, "b": F.col("trade_id") % 2 == 1}
    for name, half in halves.items():
        trades.where(half).write.parquet(f"{scratch}/{name}/market_trades.parquet")
    expected = trades.select("trade_id").distinct().count()
    for order in ("ab", "baab"):
        for name in order:
            saved = jobs.market_job(spark, f"{scratch}/{name}", f"{scratch}/out-{order}")
        tape = spark.read.parquet(saved["tape"])
        assert tape.count() == tape.select("trade_id").distinct().count() == expected


def test_a_day_owes_the_same_payouts_in_a_ranged_run(spark, scratch):
    """The day's events alone are paid, at the forecasts that a full run knows too."""
    base, day = data_dir("sf0.001"), "2026-04-01"
    settlement_run(spark, base, scratch, first_day=day, last_day=day, stop_after="forecast_job")
    latest = jobs._read(spark, f"{scratch}/forecast_job/asset_forecast")
    events = jobs._within(jobs.invoice_inputs.redispatch_events(read_table(spark, base, "redispatch_events")), (day, day))
    ranged = jobs.inv.redispatch_payout(events, latest).collect()
    full = jobs.inv.redispatch_payout(events, Q.forecast_job(spark, base)).collect()
    assert_same_rows([r.asDict() for r in ranged], [r.asDict() for r in full], ["asset_id", "event_slots", "payout_eur"])


def test_the_range_reaches_the_scan(spark):
    trades = jobs._within(read_table(spark, data_dir("sf0.001"), "market_trades"), ("2026-03-29", "2026-03-29"))
    plan = trades._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(delivery_start" in plan
    assert ">= 2026-03-28 23:00:00" in plan and "< 2026-03-29 22:00:00" in plan


def test_a_spike_among_constant_errors_is_flagged(spark):
    """Readings made up for the test: constant but for one, at few slots."""
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(days=d) for d in range(3)]
    actual = spark.createDataFrame([("A", t, 500.0 if i == 1 else 100.0) for i, t in enumerate(times)],
                                   "asset_id string, delivery_start timestamp, final_kw double")
    points = spark.createDataFrame([("A", t, t - dt.timedelta(hours=1), 100.0) for t in times],
                                   "asset_id string, delivery_start timestamp, version timestamp, forecast_kw double")
    assert [r.final_kw for r in production_anomalies(actual, points).where("is_anomaly").collect()] == [500.0]


def test_without_a_folder_there_are_no_overrides_or_events(spark, scratch):
    missing = os.path.join(scratch, "none")
    assert files.read_tariff_override_files(spark, missing).count() == 0
    assert files.read_redispatch_event_files(spark, f"{missing}/*.json").count() == 0


def test_a_cluster_needs_a_shared_work_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_dir(SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: default), sparkContext=context))


def test_ingested_registers_hold_no_addresses(spark, scratch):
    saved = jobs.register_job(spark, data_dir("odd"), scratch)
    again = {name: spark.read.parquet(path).count() for name, path in jobs.register_job(spark, data_dir("odd"), scratch).items()}
    assert again == {name: spark.read.parquet(path).count() for name, path in saved.items()} and again["assets"] > 0
    assert "email" not in spark.read.parquet(saved["contracts"]).columns
