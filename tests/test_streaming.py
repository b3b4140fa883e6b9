"""Streams equal their batch queries, whatever the batching, and resume after a stop."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from slotwise.plans import queries as Q
from slotwise.streaming import forecast, live, log, trades
from slotwise.streaming.forecast import forecast_stream
from slotwise.streaming.imbalance import live_imbalance_stream
from slotwise.streaming.live import live_stream
from slotwise.streaming.trades import market_vwap_stream, own_pnl_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def split_into_files(base: str, table: str, order_col: str, folder: str, parts: int) -> list[str]:
    """Write the rows of a landed table as ``parts`` files in arrival order."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(os.path.join(base, f"{table}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(order_col, "ascending")]))
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        paths.append(path)
    return paths


def same(a, b):
    cols = sorted(a.columns)
    assert sorted(b.columns) == cols
    assert_same_rows([r.asDict() for r in a.collect()], [r.asDict() for r in b.collect()], cols)


@pytest.fixture(params=[log.FOLD_AFTER, 1], ids=["unfolded", "folded"])
def odd(request, monkeypatch):
    """The odd tables; the second time, streams fold their logs whenever they stop."""
    for module in (forecast, live, trades):
        monkeypatch.setattr(module, "FOLD_AFTER", request.param)
    return data_dir("odd")


def test_live_imbalance_joins_both_streams_whichever_runs_ahead(spark, odd, scratch):
    from pyspark.sql import functions as F

    src = os.path.join(scratch, "in")
    split_into_files(odd, "live_files", "arrived_at", src, 2)
    later = split_into_files(odd, "forecast_envelopes", "fetched_at", os.path.join(scratch, "staged"), 2)
    for path in reversed(later):
        shutil.copy(path, src)
        state = live_imbalance_stream(spark, src, os.path.join(scratch, "state"), max_files_per_trigger=1)
    measured = Q.stage_measured(spark, odd).select("asset_id", "delivery_start", F.col("mean_kw").alias("live_kw"))
    expected = (measured.join(Q.tradeable_forecast(spark, odd), ["asset_id", "delivery_start"])
                .withColumn("deviation_mwh", (F.col("live_kw") - F.col("forecast_kw")) / 4000))
    same(state.table(spark), expected)


def test_a_fold_stopped_halfway_changes_nothing(spark, scratch):
    changes = log.ChangeLog(f"{scratch}/log", "k int, v long", combine=log.added_up("k"))
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k int, v long")
    total = lambda: {r.k: r.v for r in log.added_up("k")(changes.read_or_empty(spark)).collect()}
    changes.write(rows((1, 1), (2, 5)), 0)
    changes.write(rows((1, 2)), 1)
    os.makedirs(f"{scratch}/log.folded/1-stopped/base")  # no mark of completion
    assert total() == {1: 3, 2: 5} and changes.next_batch(spark) == 2
    assert not changes.fold(spark, after=3) and changes.fold(spark, after=2)
    changes.write(rows((1, 4)), 2)
    changes.write(rows((1, 4)), 2)  # a batch that runs again
    assert total() == {1: 7, 2: 5} and changes.next_batch(spark) == 3
    assert len(changes.read(spark).inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
    assert changes.fold(spark) and not changes.fold(spark) and total() == {1: 7, 2: 5}


def test_live_stream_equals_batch_and_resumes(spark, odd, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    files = split_into_files(odd, "live_files", "arrived_at", os.path.join(scratch, "staged"), 4)
    state = os.path.join(scratch, "state")
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(src, os.path.basename(f)))
        result = live_stream(spark, src, state, max_files_per_trigger=1)
    same(result.resampled(spark), Q.stage_measured(spark, odd))
    same(result.quarantine(spark), Q.live_file_audit(spark, odd))


def test_forecast_stream_equals_forecast_job(spark, odd, scratch):
    src = os.path.join(scratch, "in")
    split_into_files(odd, "forecast_envelopes", "fetched_at", src, 3)
    state = forecast_stream(spark, src, os.path.join(scratch, "state"), max_files_per_trigger=1)
    expected = Q.forecast_job(spark, odd).select("asset_id", "delivery_start", "version", "forecast_kw")
    same(state.table(spark), expected)


def test_market_vwap_stream_counts_copies_once(spark, odd, scratch):
    src = os.path.join(scratch, "in")
    split_into_files(odd, "market_trades", "published_at", src, 3)
    state = market_vwap_stream(spark, src, os.path.join(scratch, "state"), max_files_per_trigger=1)
    same(state.table(spark), Q.market_vwap_series(spark, odd))


def test_a_large_batch_of_market_trades_is_dealt_to_more_tasks(spark, scratch, monkeypatch):
    base = os.path.join(scratch, "in")
    rows = spark.sql("""SELECT id % 900 AS trade_id, timestamp'2026-03-01 10:00:00' AS delivery_start,
        timestamp'2026-03-01 10:30:00' AS delivery_end, 'half_hour' AS product, 2D AS volume_mw, 50D AS price_eur_mwh,
        timestamp'2026-03-01 08:00:00' AS executed_at, timestamp'2026-03-01 08:01:00' AS published_at FROM range(1000)""")
    rows.write.parquet(f"{base}/market_trades.parquet")
    monkeypatch.setattr(trades, "TRADES_PER_TASK", 100)
    tasks, write = [], log.ChangeLog.write
    monkeypatch.setattr(log.ChangeLog, "write", lambda self, df, batch_id: (
        tasks.append(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), write(self, df, batch_id)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = market_vwap_stream(spark, base, os.path.join(scratch, "state")).table(spark).collect()
    assert [(r.vwap_eur_mwh, r.volume_mw, r.trades) for r in found] == [(50, 1800, 900)] * 2
    assert tasks == [10, 10] and spark.conf.get("spark.sql.shuffle.partitions") == before


def test_own_pnl_stream_equals_pnl_series(spark, odd, scratch):
    src = os.path.join(scratch, "in")
    split_into_files(odd, "own_trades", "executed_at", src, 3)
    state = own_pnl_stream(spark, src, os.path.join(scratch, "state"), max_files_per_trigger=1)
    same(state.table(spark), Q.pnl_series(spark, odd))


def test_restart_without_new_files_changes_nothing(spark, odd, scratch):
    src = os.path.join(scratch, "in")
    split_into_files(odd, "market_trades", "published_at", src, 2)
    state_dir = os.path.join(scratch, "state")
    first = market_vwap_stream(spark, src, state_dir).table(spark)
    rows = first.collect()
    again = market_vwap_stream(spark, src, state_dir).table(spark)
    assert_same_rows([r.asDict() for r in again.collect()], [r.asDict() for r in rows], sorted(first.columns))


def test_own_pnl_stream_replaces_a_line_when_a_lower_one_arrives_later(spark, scratch):
    from pyspark.sql import functions as F

    from slotwise.operators.trading import pnl_series, split_trades
    from slotwise.sources.trades import prepare_trades
    from tests.builders import frame, own_trade

    # Made-up desk lines: trade 7 first arrives on line 9, then on line 4 at another price.
    batches = [
        [own_trade(9, 7, "sell", "2024-01-01 10:00", "2024-01-01 11:00", 2.0, 50.0),
         own_trade(10, None, "buy", "2024-01-01 10:15", None, 1.0, 30.0)],
        [own_trade(4, 7, "sell", "2024-01-01 10:00", "2024-01-01 11:00", 2.0, 40.0),
         own_trade(5, None, "sell", "2024-01-01 12:00", None, 1.0, None)],
    ]
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    state_dir = os.path.join(scratch, "state")
    import pyarrow as pa

    arrow_schema = pq.read_schema(os.path.join(data_dir("sf0.001"), "own_trades.parquet"))
    for i, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), os.path.join(src, f"own_trades-{i}.parquet"))
        state = own_pnl_stream(spark, src, state_dir, max_files_per_trigger=1)
    everything = frame(spark, "own_trades", batches[0] + batches[1])
    expected = pnl_series(split_trades(prepare_trades(everything)))
    same(state.table(spark), expected)
    slot = state.table(spark).filter(F.hour("delivery_start") == 10).orderBy("delivery_start").collect()
    assert [round(r.pnl_eur, 6) for r in slot] == [20.0, 12.5, 20.0, 20.0]
    noon = state.table(spark).filter(F.hour("delivery_start") == 12).first()
    assert noon.pnl_eur is None and noon.trades == 1


def test_a_broken_copy_never_hides_a_valid_one_in_the_live_stream(spark, scratch):
    import pyarrow as pa

    from slotwise.sources.live import resample_live
    from tests.builders import frame, live_file

    # Made-up live files: a valid copy, then a copy of the same name with no data.
    good = live_file("live_WND-XX-0001_20240101T1000.json", "WND-XX-0001",
                     [("2024-01-01 10:00", 10.0), ("2024-01-01 10:01", 20.0), ("2024-01-01 10:02", 30.0)],
                     "2024-01-01 11:01")
    other = live_file("live_WND-XX-0001_20240102T1000.json", "WND-XX-0001",
                      [("2024-01-02 10:00", 1.0), ("2024-01-02 10:01", 2.0), ("2024-01-02 10:02", 3.0)],
                      "2024-01-02 11:01")
    bad = dict(good, values=None, arrived_at=good["arrived_at"].replace(day=3))
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    schema = pq.read_schema(os.path.join(data_dir("sf0.001"), "live_files.parquet"))
    state_dir = os.path.join(scratch, "state")
    for i, rows in enumerate([[good], [other], [bad]]):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(src, f"live_files-{i}.parquet"))
        state = live_stream(spark, src, state_dir, max_files_per_trigger=1)
    expected = resample_live(frame(spark, "live_files", [good, other, bad]))
    same(state.resampled(spark), expected)
    assert sorted(r.mean_kw for r in state.resampled(spark).collect()) == [2.0, 20.0]
    assert [r.reason for r in state.quarantine(spark).collect()] == ["no_data"]
