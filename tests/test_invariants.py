"""Laws that hold on any input: unique keys, conservation and rollup consistency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slotwise.plans import queries as Q
from tests.conftest import data_dir

KEYED = {
    "forecast_job": ["asset_id", "delivery_start"],
    "forecast_envelope_ingest": ["asset_id", "delivery_start", "version"],
    "tradeable_forecast": ["asset_id", "delivery_start"],
    "coded_infeed_job": ["asset_id", "delivery_start"],
    "best_of_infeed_job": ["asset_id", "delivery_start"],
    "imbalance_cost_job": ["asset_id", "delivery_start"],
    "redispatch_compensation_job": ["asset_id", "delivery_start"],
    "meter_readings_ingest": ["metering_point_id", "delivery_start"],
    "market_trades_ingest": ["trade_id"],
    "prepared_trades": ["file_name", "line_no"],
    "split_trades": ["file_name", "line_no", "slot_start"],
    "monthly_invoice_job": ["contract_id", "month"],
    "contract_history": ["contract_id", "valid_from"],
    "flat_invoice_job": ["asset_id"],
    "slot_performance": ["asset_id", "delivery_start"],
    "infeed_source_coverage": ["asset_id", "local_date"],
    "daily_settlement_summary": ["local_date"],
    "open_position": ["delivery_start"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_keys_are_unique(spark, name):
    base = data_dir("odd")
    df = getattr(Q, name)(spark, base)
    dupes = df.groupBy(*KEYED[name]).count().filter("count > 1").count()
    assert dupes == 0


def test_split_preserves_revenue_and_pnl_sums_to_totals(spark):
    base = data_dir("odd")
    prepared = Q.prepared_trades(spark, base)
    split = Q.split_trades(spark, base)
    per_line = (split.groupBy("file_name", "line_no").agg(F.sum("slot_revenue_eur").alias("s"))
                .join(prepared.select("file_name", "line_no", "revenue_eur"), ["file_name", "line_no"]))
    bad = per_line.filter(F.abs(F.coalesce("s", F.lit(0.0)) - F.coalesce("revenue_eur", F.lit(0.0))) > 1e-6).count()
    assert bad == 0
    pnl = Q.pnl_series(spark, base).agg(F.sum("pnl_eur")).first()[0]
    total = Q.trading_totals(spark, base).first().total_revenue_eur
    assert pnl == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_technology_rollup_sums_to_portfolio(spark):
    base = data_dir("sf0.001")
    tech = Q.infeed_by_technology(spark, base).groupBy("delivery_start").agg(F.sum("best_of_infeed_kw").alias("t"))
    port = Q.portfolio_infeed_coded(spark, base).select("delivery_start", "portfolio_best_of_infeed_kw")
    joined = tech.join(port, "delivery_start", "full")
    assert joined.filter(F.abs(F.col("t") - F.col("portfolio_best_of_infeed_kw")) > 1e-6).count() == 0
    assert joined.filter(F.col("t").isNull() | F.col("portfolio_best_of_infeed_kw").isNull()).count() == 0


def test_imbalance_portfolio_row_is_sum_of_assets(spark):
    base = data_dir("odd")
    rows = Q.imbalance_totals(spark, base).collect()
    port = [r for r in rows if r.level == "portfolio"][0]
    assets = [r for r in rows if r.level == "asset"]
    assert port.asset_id is None
    assert port.volume_mwh == pytest.approx(sum(r.volume_mwh for r in assets), abs=1e-9)
    assert port.cost_eur == pytest.approx(sum(r.cost_eur for r in assets), abs=1e-6)
    assert port.unpriced_slots == sum(r.unpriced_slots for r in assets)


def test_source_counts_sum_to_slots(spark):
    base = data_dir("odd")
    cov = Q.infeed_source_coverage(spark, base)
    total = F.col("final_slots") + F.col("live_slots") + F.col("redispatch_slots") + F.col("forecast_slots")
    assert cov.filter(total != F.col("slots")).count() == 0
    sources = {r.data_source for r in Q.best_of_infeed_job(spark, base).select("data_source").distinct().collect()}
    assert sources <= {"final", "live", "redispatch", "forecast"}


def test_capacity_shares_sum_to_100(spark):
    base = data_dir("sf0.001")
    shares = [r.share_pct for r in Q.capacity_mix(spark, base).collect()]
    assert sum(shares) == pytest.approx(100.0)


def test_daily_summary_sums_to_sources(spark):
    base = data_dir("odd")
    days = Q.daily_settlement_summary(spark, base).agg(F.sum("energy_mwh"), F.sum("pnl_eur")).first()
    energy = Q.best_of_infeed_job(spark, base).agg(F.sum(F.col("best_kw") / 1000 * 0.25)).first()[0]
    pnl = Q.pnl_series(spark, base).agg(F.sum("pnl_eur")).first()[0]
    assert days[0] == pytest.approx(energy) and days[1] == pytest.approx(pnl)


def test_latest_forecast_as_of_never_uses_later_versions(spark):
    base = data_dir("sf0.001")
    early = Q.latest_forecast_as_of(spark, base, "2026-03-29 00:00:00")
    assert early.filter(F.col("version") > F.lit("2026-03-29 00:00:00").cast("timestamp")).count() == 0
    late = Q.latest_forecast_as_of(spark, base, "2030-01-01 00:00:00")
    assert late.exceptAll(Q.forecast_job(spark, base).select(*late.columns)).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    before = Q.best_of_infeed_job(spark, base)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        after = Q.best_of_infeed_job(spark, base)
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_market_quantiles_and_approx_distinct_bounds(spark, scale):
    base = data_dir(scale)
    approx = Q.distinct_trades_approx(spark, base)
    exact = (Q.market_trades_ingest(spark, base).groupBy("delivery_date").count()
             .withColumnRenamed("delivery_date", "local_date"))
    rows = approx.join(exact, "local_date").collect()
    assert rows and all(abs(r.approx_trades - r["count"]) <= 0.02 * r["count"] for r in rows)
    q = Q.market_price_quantiles(spark, base).collect()
    assert all(r.p10 <= r.p50 <= r.p90 for r in q)


def test_contract_register_merged_file_by_file_equals_all_at_once(spark):
    from slotwise.operators.masterdata import contract_register, merge_contract_register
    from slotwise.sources.tables import read_table

    snapshots = read_table(spark, data_dir("odd"), "contract_snapshots")
    files = sorted(r.source_file for r in snapshots.select("source_file").distinct().collect())
    register = None
    for name in files:
        register = merge_contract_register(register, snapshots.filter(F.col("source_file") == name))
    at_once = contract_register(snapshots)
    assert register.exceptAll(at_once.select(*register.columns)).count() == 0
    assert at_once.exceptAll(register.select(*at_once.columns)).count() == 0
