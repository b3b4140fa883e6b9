"""The history of best estimates. Hand cases use rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotwise.operators import infeed as inf
from slotwise.operators.history import believed_at, infeed_history
from slotwise.plans import queries as Q
from slotwise.sources import forecasts, grid, live
from slotwise.operators.forecast import latest_forecast
from slotwise.sources.tables import read_table
from tests.builders import envelope, frame, live_file, ts
from tests.compare import assert_same_rows
from tests.conftest import data_dir

COLUMNS = ["asset_id", "delivery_start", "best_kw", "data_source"]
SLOT = "2026-03-28 10:00"


def _samples(kw: float):
    return [(f"2026-03-28 10:0{i}", kw) for i in range(3)]


def _history(spark, envelopes=(), files=(), flags=(), readings=()):
    contracts = [{"source_file": "asset_contracts_20260301_000000.csv", "contract_id": "C1", "asset_id": "A", "metering_point_id": "M"}]
    rows = infeed_history(
        frame(spark, "meter_readings", list(readings)), frame(spark, "redispatch_flags", list(flags)), frame(spark, "live_files", list(files)),
        frame(spark, "forecast_envelopes", list(envelopes)), frame(spark, "contract_snapshots", contracts)).orderBy("known_from").collect()
    at = lambda t: t and t.strftime("%d %H:%M")
    return [(at(r.known_from), at(r.known_to), r.best_kw, r.data_source) for r in rows]


def test_each_source_takes_over_when_it_is_known(spark):
    early = [envelope("A", f"2026-03-28 0{h}:00", [SLOT], [100.0 + h]) for h in (7, 8)]
    late = envelope("A", "2026-03-28 09:00", [SLOT], [300.0], fetched="2026-03-28 10:30")
    flag = {"file_name": "redispatch_flag_M_20260328_1100.csv", "delivery_start": "2026-03-28T10:00:00Z",
            "delivery_end": "2026-03-28T10:15:00Z", "is_redispatched": 1}
    reading = lambda day, kw: {"file_name": f"final_production_M_202603{day}.csv", "delivery_start": "2026-03-28 10:00:00.000000 UTC", "value_kw": kw}
    files = [live_file("f", "A", _samples(50.0), "2026-03-28 12:00"), live_file("f", "A", _samples(50.0), "2026-03-28 13:00")]
    assert _history(spark, [*early, late], files, [flag], [reading(29, 40.0), reading(30, 40.0), reading(31, 0.0)]) == [
        ("28 10:00", "28 10:30", 108.0, "forecast"), ("28 10:30", "28 11:00", 300.0, "forecast"), ("28 11:00", "28 12:00", 0.0, "redispatch"),
        ("28 12:00", "29 00:00", 50.0, "live"), ("29 00:00", "31 00:00", 40.0, "final"), ("31 00:00", None, 0.0, "final")]


def test_a_broken_copy_changes_nothing_and_a_valid_one_replaces(spark):
    bad = live_file("f", "A", None, "2026-03-28 13:00", values=[[1.0], []])
    again = live_file("f", "A", _samples(70.0), "2026-03-28 14:00")
    assert _history(spark, files=[live_file("f", "A", _samples(50.0), "2026-03-28 12:00"), bad, again]) == [
        ("28 12:00", "28 14:00", 50.0, "live"), ("28 14:00", None, 70.0, "live")]


def test_nothing_known_gives_no_rows(spark):
    assert _history(spark) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_full_runs_over_what_was_known(spark, scale):
    base = data_dir(scale)
    history = Q.best_of_infeed_history(spark, base).cache()
    names = ("meter_readings", "redispatch_flags", "live_files", "forecast_envelopes", "contract_snapshots")
    meters, flags, files, envelopes, contracts = (read_table(spark, base, t) for t in names)
    in_name = lambda pattern, fmt: F.try_to_timestamp(F.regexp_extract("file_name", pattern, 1), F.lit(fmt))
    assert_same_rows([r.asDict() for r in history.where("known_to is null").select(COLUMNS).collect()],
                     [r.asDict() for r in Q.best_of_infeed_job(spark, base).select(COLUMNS).collect()], COLUMNS)
    assert not history.where("known_from < delivery_start or known_to <= known_from").count()
    for when in (ts("2026-03-28 14:20"), ts("2026-03-30 00:00"), ts("2026-03-31 09:07") + dt.timedelta(seconds=13)):
        known = inf.priority_best_of_infeed(
            inf.asset_final_readings(grid.final_readings(meters.where(in_name(r"_(\d{8})\.csv$", "yyyyMMdd") <= F.lit(when))), contracts),
            live.resample_live(files.where(F.col("arrived_at") <= F.lit(when))),
            latest_forecast(forecasts.envelope_points(envelopes.where(F.col("fetched_at") <= F.lit(when)))),
            inf.asset_curtailed_slots(grid.curtailed_slots(flags.where(in_name(r"_(\d{8}_\d{4})\.csv$", "yyyyMMdd_HHmm") <= F.lit(when))), contracts))
        expected = known.where(F.col("delivery_start") <= F.lit(when)).select(COLUMNS).collect()
        assert expected
        assert_same_rows([r.asDict() for r in believed_at(history, when).collect()], [r.asDict() for r in expected], COLUMNS)
