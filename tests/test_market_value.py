"""Pooled imbalance, capture prices, round trips and redispatch claims: hand cases with made-up rows, and laws on the landed tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotwise.operators import imbalance as imb
from slotwise.operators import invoicing as inv
from slotwise.operators import trading as tr
from slotwise.plans import queries as Q
from slotwise.sources.trades import prepare_trades
from tests.builders import frame, own_trade, ts
from tests.conftest import data_dir

SLOT, NEXT = "2026-01-01 12:00", "2026-01-01 12:15"


def test_an_asset_that_offsets_the_portfolio_is_credited(spark):
    """-3 and +1 MWh pool to a shortfall of 2 MWh at 50; in the next slot both cancel out."""
    costs = spark.createDataFrame([("A", ts(SLOT), -3.0, 150.0), ("B", ts(SLOT), 1.0, 20.0), ("C", ts(SLOT), 9.0, None),
                                   ("A", ts(NEXT), -1.0, 50.0), ("B", ts(NEXT), 1.0, 20.0)],
                                  "asset_id string, delivery_start timestamp, volume_mwh double, cost_eur double")
    prices = spark.createDataFrame([(ts(SLOT), 50.0, 20.0), (ts(NEXT), 50.0, 20.0)], "delivery_start timestamp, short_price double, long_price double")
    pooled = imb.pooled_imbalance(costs, prices)
    assert sorted(tuple(r)[1:] for r in pooled.collect()) == [(-2.0, 50.0, 100.0), (0.0, None, 0.0)]
    rows = {r.asset_id: tuple(r)[2:] for r in imb.netting_benefit(costs, pooled).collect()}
    assert rows == {"A": (2, -4.0, 200.0, 150.0, 50.0), "B": (2, 2.0, 40.0, -50.0, 90.0)}


def test_pooled_shares_add_up(spark):
    base = data_dir("odd")
    costs = Q.stage_imbalance_cost(spark, base).cache()
    pooled = imb.pooled_imbalance(costs, Q.stage_effective_prices(spark, base))
    shares = imb.netting_benefit(costs, pooled).agg(F.sum("pooled_eur"), F.sum("standalone_eur")).first()
    assert shares[0] == pytest.approx(pooled.agg(F.sum("pooled_eur")).first()[0])
    assert shares[1] == pytest.approx(costs.agg(F.sum("cost_eur")).first()[0])


def test_round_trips_pair_the_earliest_energy(spark):
    """2 MW sold at 50 and 4 at 60, 3 bought at 40 in the same slot: 2 at a gain of 10, 1 at 20, and 3 stay sold at 60."""
    rows = [own_trade(3, 1, "sell", SLOT, NEXT, 2.0, 50.0), own_trade(4, 2, "sell", SLOT, NEXT, 4.0, 60.0),
            own_trade(5, 3, "buy", SLOT, NEXT, 3.0, 40.0), own_trade(6, 4, "buy", NEXT, None, 1.0, -8.0), own_trade(7, 5, None, SLOT, NEXT, 1.0, 1.0)]
    rows[1]["executed_at"] = None  # last in turn
    out = {r.delivery_start: tuple(r)[1:] for r in tr.round_trip_pnl(prepare_trades(frame(spark, "own_trades", rows))).collect()}
    assert out == {dt.datetime(2026, 1, 1, 12, 0): (1.5, 0.75, 0.75, 10.0, 0.75, 45.0),
                   dt.datetime(2026, 1, 1, 12, 15): (0.0, 0.25, 0.0, 0.0, -0.25, 2.0)}


def test_round_trips_add_up_to_the_slot_revenue(spark):
    base = data_dir("odd")
    trips = Q.round_trip_pnl_job(spark, base).withColumn("sum", F.col("realised_eur") + F.col("open_eur"))
    split = Q.split_trades(spark, base).where("slot_revenue_eur is not null and volume_mw > 0")
    revenue = split.groupBy(F.col("slot_start").alias("delivery_start")).agg(F.sum("slot_revenue_eur").alias("revenue"))
    both = trips.join(revenue, "delivery_start", "full")
    assert both.where("sum is null or revenue is null or abs(sum - revenue) > 1e-6").count() == 0 < both.count()


def test_capture_prices_compare_with_technology_and_average(spark):
    """Solar earns -10 and 40 for 1 and 3 MWh, wind 40 for 1 MWh; the month's slots average 10."""
    infeed = spark.createDataFrame([("SOL-1", ts(SLOT), 4000.0), ("SOL-1", ts(NEXT), 12000.0), ("SOL-2", ts(NEXT), 0.0), ("WND-1", ts(NEXT), 4000.0),
                                    ("WND-1", ts("2026-01-01 12:45"), 9.0)], "asset_id string, delivery_start timestamp, best_kw double")
    vwap = spark.createDataFrame([(ts(SLOT), -10.0), (ts(NEXT), 40.0), (ts("2026-01-01 12:30"), 0.0)], "delivery_start timestamp, vwap_eur_mwh double")
    rows = {r.asset_id: tuple(r)[2:] for r in tr.capture_prices(infeed, vwap).collect()}
    assert rows == {"SOL-1": ("solar", 4.0, 110.0, 27.5, 27.5, 10.0, 2.75, 1.0, -10.0), "SOL-2": ("solar", 0.0, 0.0, None, 27.5, 10.0, None, 0.0, 0.0),
                    "WND-1": ("wind", 1.0, 40.0, 40.0, 40.0, 10.0, 4.0, 0.0, 0.0)}


def test_claims_end_with_the_curtailment_and_the_month(spark):
    """Three slots around the end of January in Berlin, of which one has no price yet, and one later slot."""
    rows = [("2026-01-31 22:30", 2.0, 10.0), ("2026-01-31 22:45", 1.0, None), ("2026-01-31 23:00", 1.0, -5.0), ("2026-01-31 23:30", 0.0, 0.0)]
    comp = spark.createDataFrame([("A", "M", ts(t), mwh, eur) for t, mwh, eur in rows],
                                 "asset_id string, metering_point_id string, delivery_start timestamp, forecast_mwh double, compensation_eur double")
    out = sorted(tuple(r)[2:3] + tuple(r)[5:] for r in inv.redispatch_claims(comp).collect())
    assert out == [("2026-01", 2, 1, 2.0, 5.0, 10.0, 1.9, 11.9), ("2026-02", 1, 0, 0.0, None, 0.0, 0.0, 0.0), ("2026-02", 1, 0, 1.0, -5.0, -5.0, -0.95, -5.95)]
