"""Queries without a closed-form SQL statement, checked against brute force,
held-out accuracy or made-up inputs with a known answer."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.operators import analytics as an
from slotwise.plans import queries as Q
from tests.conftest import data_dir


def test_price_quantiles_satisfy_the_rank_bound(spark):
    base = data_dir("sf0.01")
    tape = Q.market_trades_ingest(spark, base).select("delivery_date", "product", "price_eur_mwh").toPandas()
    quantiles = Q.market_price_quantiles(spark, base).collect()
    assert quantiles
    for r in quantiles:
        prices = np.sort(tape[(tape.delivery_date == r.local_date) & (tape["product"] == r["product"])]
                         .price_eur_mwh.to_numpy())
        assert len(prices) == r.trades
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            at_or_below = int(np.searchsorted(prices, v, side="right"))
            assert (q - 0.01) * len(prices) <= at_or_below <= (q + 0.01) * len(prices) + 1
            assert prices[0] <= v <= prices[-1]


def _pairs(spark, n, seed):
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        tech = "WND" if i % 2 else "SOL"
        f = rng.uniform(0, 1000)
        slope, icpt = (0.8, 10.0) if tech == "WND" else (1.1, -5.0)
        rows.append((f"{tech}-XX-{i % 7}", t0 + dt.timedelta(minutes=15 * i), f,
                     slope * f + icpt + rng.gauss(0, 5)))
    return spark.createDataFrame(rows, "asset_id string, delivery_start timestamp, forecast_kw double, final_kw double")


def test_forecast_correction_matches_least_squares_and_helps_on_held_out_slots(spark):
    # Made-up forecasts and readings with a known linear relation per technology.
    pairs = _pairs(spark, 800, 3)
    train = pairs.filter(F.minute("delivery_start") != 45)
    held = pairs.filter(F.minute("delivery_start") == 45)
    model = {r.technology: r for r in an.fit_forecast_correction(train).collect()}
    local = train.toPandas()
    for tech, key in (("wind", "WND"), ("solar", "SOL")):
        part = local[local.asset_id.str.contains(key)]
        slope, icpt = np.polyfit(part.forecast_kw, part.final_kw, 1)
        assert model[tech].slope == pytest.approx(slope, rel=1e-9)
        assert model[tech].intercept == pytest.approx(icpt, rel=1e-6, abs=1e-6)
    scored = an.apply_forecast_correction(held.drop("final_kw").join(
        held.select("asset_id", "delivery_start", "final_kw"), ["asset_id", "delivery_start"]),
        an.fit_forecast_correction(train)).toPandas()
    raw = (scored.forecast_kw - scored.final_kw).abs().mean()
    corrected = (scored.corrected_kw - scored.final_kw).abs().mean()
    assert corrected < raw / 3


def test_forecast_correction_query_scores_only_unread_slots(spark):
    base = data_dir("sf0.001")
    out = Q.forecast_correction_model(spark, base)
    read = Q.stage_asset_readings(spark, base).select("asset_id", "delivery_start")
    assert out.join(read, ["asset_id", "delivery_start"]).count() == 0
    assert out.count() + Q.forecast_job(spark, base).join(read, ["asset_id", "delivery_start"]).count() \
        == Q.forecast_job(spark, base).count()


def test_profiles_cluster_by_shape_not_size(spark):
    # Made-up outputs: three bell-shaped (daytime) assets of different size, three flat ones.
    rows = []
    t0 = dt.datetime(2024, 6, 1, 0, 0)
    for a in range(6):
        scale = 100.0 * (a + 1)
        for h in range(48):
            ts = t0 + dt.timedelta(hours=h)
            hour = (h + 2) % 24
            shape = max(0.0, math.sin(math.pi * (hour - 6) / 12)) if a < 3 else 1.0
            rows.append((f"A{a}", ts, scale * shape + (0.0 if a < 3 else 0.01 * (h % 3))))
    output = spark.createDataFrame(rows, "asset_id string, delivery_start timestamp, kw double")
    clusters = {r.asset_id: r.cluster for r in an.cluster_profiles(an.daily_profiles(output), k=2).collect()}
    assert clusters["A0"] == clusters["A1"] == clusters["A2"]
    assert clusters["A3"] == clusters["A4"] == clusters["A5"]
    assert clusters["A0"] != clusters["A3"]


def test_anomaly_flags_find_a_spike(spark):
    # Made-up readings: a steady residual of about 10 kW with one spike of 500 kW.
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    actual, points = [], []
    for d in range(10):
        ts = t0 + dt.timedelta(days=d)
        actual.append(("WND-XX-1", ts, 110.0 + (d % 3) + (500.0 if d == 7 else 0.0)))
        points.append(("WND-XX-1", ts, ts - dt.timedelta(hours=1), 100.0, ts))
    a = spark.createDataFrame(actual, "asset_id string, delivery_start timestamp, final_kw double")
    p = spark.createDataFrame(points, "asset_id string, delivery_start timestamp, version timestamp, "
                                      "forecast_kw double, fetched_at timestamp")
    flags = an.production_anomalies(a, p).collect()
    flagged = [r.delivery_start.day for r in flags if r.is_anomaly]
    assert flagged == [8]
    assert all(r.lead_hours == 1.0 for r in flags)


def test_report_text_has_a_block_per_asset(spark):
    base = data_dir("sf0.001")
    lines = Q.performance_report_text(spark, base, report_date="2026-04-02").collect()
    assets = {r.asset_id for r in Q.performance_report_job(spark, base).collect()}
    assert {r.asset_id for r in lines if r.section == "asset"} == assets
    overview = sorted((r for r in lines if r.section == "overview"), key=lambda r: r.line_no)
    assert overview[0].text == "PORTFOLIO PERFORMANCE REPORT - 2026-04-02"
