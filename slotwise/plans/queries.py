"""Queries of the settlement domain as functions of ``(spark, base_dir)``.

``base_dir`` is a folder holding the landed input tables as
``<base_dir>/<table>.parquet``. Each function reads what it needs with the
declared schemas, composes operators and returns a lazy DataFrame; nothing is
collected. Shared stages (latest forecast, resampled live output, best-of-infeed)
are built by the ``stage_*`` functions so every query derives them the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import local_date
from slotwise.operators import (
    backtest as bt,
    forecast as fc,
    history as hist,
    imbalance as imb,
    infeed as inf,
    invoicing as inv,
    masterdata as md,
    packages as pk,
    quality as qa,
    reporting as rep,
    revisions as rev,
    trading as tr,
)
from slotwise.sources import forecasts as src_fc
from slotwise.sources import grid, invoice_inputs, live
from slotwise.sources import imbalance as src_imb
from slotwise.sources import trades as src_tr
from slotwise.sources.tables import landed_table, read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# --- shared stages ----------------------------------------------------------------

def stage_forecast_points(spark, base) -> DataFrame:
    return src_fc.forecast_points(_t(spark, base, "forecast_envelopes"))


def stage_latest_forecast(spark, base) -> DataFrame:
    return fc.latest_forecast(src_fc.envelope_points(_t(spark, base, "forecast_envelopes")))


def stage_measured(spark, base) -> DataFrame:
    return live.resample_live(_t(spark, base, "live_files"))


def stage_contract_register(spark, base) -> DataFrame:
    return md.contract_register(_t(spark, base, "contract_snapshots"))


def stage_asset_readings(spark, base) -> DataFrame:
    readings = grid.final_readings(_t(spark, base, "meter_readings"))
    return inf.asset_final_readings(readings, _t(spark, base, "contract_snapshots"))


def stage_curtailed(spark, base) -> DataFrame:
    flags = grid.curtailed_slots(_t(spark, base, "redispatch_flags"))
    return inf.asset_curtailed_slots(flags, _t(spark, base, "contract_snapshots"))


def stage_coded_infeed(spark, base) -> DataFrame:
    return inf.coded_best_of_infeed(stage_measured(spark, base), stage_latest_forecast(spark, base))


def stage_best_of_infeed(spark, base) -> DataFrame:
    return inf.priority_best_of_infeed(stage_asset_readings(spark, base), stage_measured(spark, base),
                                       stage_latest_forecast(spark, base), stage_curtailed(spark, base))


def stage_prepared_trades(spark, base) -> DataFrame:
    return src_tr.prepare_trades(_t(spark, base, "own_trades"))


def stage_market(spark, base) -> DataFrame:
    return src_tr.distinct_market_trades(_t(spark, base, "market_trades"))


def stage_market_vwap(spark, base) -> DataFrame:
    return tr.vwap_series(tr.split_market(stage_market(spark, base)))


def stage_compensation(spark, base) -> DataFrame:
    prices = grid.compensation_prices(_t(spark, base, "compensation_prices"))
    return inv.redispatch_compensation(stage_curtailed(spark, base), stage_latest_forecast(spark, base), prices)


def stage_effective_prices(spark, base) -> DataFrame:
    return imb.effective_imbalance_price(src_imb.imbalance_prices(_t(spark, base, "imbalance_prices")))


def stage_reference_price(spark, base) -> DataFrame:
    return tr.reference_price(stage_prepared_trades(spark, base))


def stage_slot_performance(spark, base) -> DataFrame:
    register = md.asset_register(_t(spark, base, "asset_snapshots"))
    return rep.slot_performance(stage_coded_infeed(spark, base), stage_reference_price(spark, base), register)


def stage_asset_performance(spark, base) -> DataFrame:
    return rep.asset_performance(stage_slot_performance(spark, base))


def stage_contract_slots(spark, base, with_compensation: bool = True) -> DataFrame:
    comp = stage_compensation(spark, base) if with_compensation else None
    return inv.contract_slots(stage_best_of_infeed(spark, base), stage_contract_register(spark, base),
                              stage_market_vwap(spark, base), comp)


def stage_tariffs(spark, base) -> DataFrame:
    assets = inv.known_assets(_t(spark, base, "asset_snapshots"))
    overrides = invoice_inputs.tariff_overrides(_t(spark, base, "tariff_overrides"))
    return inv.tariff_table(assets, overrides)


def stage_redispatch_payout(spark, base) -> DataFrame:
    events = invoice_inputs.redispatch_events(_t(spark, base, "redispatch_events"))
    return inv.redispatch_payout(events, stage_latest_forecast(spark, base))


def stage_imbalance_cost(spark, base) -> DataFrame:
    tradeable = fc.tradeable_forecast(src_fc.envelope_points(_t(spark, base, "forecast_envelopes")))
    return imb.imbalance_cost(tradeable, stage_best_of_infeed(spark, base), stage_effective_prices(spark, base))


def stage_without_meters(spark, base) -> DataFrame:
    """Best-of-infeed as it stands before any meter file."""
    finals = stage_curtailed(spark, base).select("asset_id", "delivery_start", F.lit(None).cast("double").alias("final_kw")).limit(0)
    return inf.priority_best_of_infeed(finals, stage_measured(spark, base), stage_latest_forecast(spark, base),
                                       stage_curtailed(spark, base))


def stage_infeed_changes(spark, base) -> DataFrame:
    history = rev.reading_history(_t(spark, base, "meter_readings"), _t(spark, base, "contract_snapshots"))
    return rev.infeed_changes(history, stage_without_meters(spark, base))


def stage_flat_invoices(spark, base, invoice_date=None) -> DataFrame:
    return inv.flat_invoices(stage_tariffs(spark, base), stage_best_of_infeed(spark, base),
                             stage_redispatch_payout(spark, base), invoice_date)


# --- ingest -------------------------------------------------------------------------

def forecast_envelope_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Long forecast table keyed by asset, slot and version (malformed envelopes left out)."""
    return stage_forecast_points(spark, base)


def live_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rejected live files with their first failing reason."""
    return live.audit_live_files(_t(spark, base, "live_files"))


def live_samples_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One row per clean live sample of an accepted file."""
    return live.live_samples(_t(spark, base, "live_files"))


def asset_discovery(spark: SparkSession, base: str) -> DataFrame:
    """Distinct asset ids named in live files, sorted."""
    return live.discover_assets(_t(spark, base, "live_files"))


def meter_readings_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Binding final readings per metering point and slot; corrected re-issues win."""
    return grid.final_readings(_t(spark, base, "meter_readings"))


def redispatch_flags_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Curtailed slots per metering point."""
    return grid.curtailed_slots(_t(spark, base, "redispatch_flags"))


def compensation_prices_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Compensation price per slot; the newest file wins."""
    return grid.compensation_prices(_t(spark, base, "compensation_prices"))


def imbalance_prices_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed final and estimate imbalance prices per slot."""
    return src_imb.imbalance_prices(_t(spark, base, "imbalance_prices"))


def market_trades_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated public tape with delivery date and publication delay."""
    return src_tr.market_tape(_t(spark, base, "market_trades"))


def asset_register(spark: SparkSession, base: str) -> DataFrame:
    """Current technical master data per asset."""
    return md.asset_register(_t(spark, base, "asset_snapshots"))


def contract_register_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current contract register without personal data."""
    return stage_contract_register(spark, base)


def contract_history(spark: SparkSession, base: str) -> DataFrame:
    """Versioned contract terms with validity intervals."""
    return md.contract_history(_t(spark, base, "contract_snapshots"))


def contract_history_changes(spark: SparkSession, base: str) -> DataFrame:
    """Contract terms that changed between snapshots, with old and new value."""
    return md.contract_changes(_t(spark, base, "contract_snapshots"))


def meter_correction_report(spark: SparkSession, base: str) -> DataFrame:
    """Metered values that a later file corrected, before and after."""
    return qa.meter_corrections(_t(spark, base, "meter_readings"))


def live_outages(spark: SparkSession, base: str) -> DataFrame:
    """Periods without usable live measurements, with the forecast energy that stood in."""
    return qa.live_outages(stage_measured(spark, base), _t(spark, base, "asset_snapshots"), stage_latest_forecast(spark, base))


def public_export_merge(spark: SparkSession, base: str) -> DataFrame:
    """Trade tape merged from the exchange's public export files, later ones amending earlier ones."""
    return src_tr.public_tape(src_tr.export_versions(_t(spark, base, "public_trade_exports")))


def master_data_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Orphans and missing links between assets, contracts and meter data."""
    meters = grid.final_readings(_t(spark, base, "meter_readings"))
    return md.master_data_gaps(asset_register(spark, base), stage_contract_register(spark, base), meters)


# --- forecasts ------------------------------------------------------------------------

def forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest forecast per asset and slot."""
    return stage_latest_forecast(spark, base)


def latest_forecast_as_of(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Forecast known at ``as_of``: newest version issued by then and not after delivery."""
    points = src_fc.envelope_points(_t(spark, base, "forecast_envelopes"))
    return fc.latest_forecast(points, as_of).select("asset_id", "delivery_start", "version", "forecast_kw")


def tradeable_forecast(spark: SparkSession, base: str, lead_minutes: int = 15) -> DataFrame:
    """Newest version issued at least ``lead_minutes`` before delivery."""
    points = src_fc.envelope_points(_t(spark, base, "forecast_envelopes"))
    return fc.tradeable_forecast(points, lead_minutes).select("asset_id", "delivery_start", "version",
                                                              "forecast_kw")


def portfolio_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Sum of the latest asset forecasts per slot."""
    return fc.portfolio_forecast(stage_latest_forecast(spark, base))


def forecast_summary(spark: SparkSession, base: str) -> DataFrame:
    """Number of assets and portfolio peak and mean in MW."""
    return fc.forecast_summary(stage_latest_forecast(spark, base))


def forecast_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How each asset-slot forecast moved across its versions."""
    return fc.forecast_revisions(stage_forecast_points(spark, base))


def forecast_error_by_lead(spark: SparkSession, base: str) -> DataFrame:
    """Error of every issued version against final readings, by technology and lead hour."""
    return fc.forecast_error_by_lead(stage_forecast_points(spark, base), stage_asset_readings(spark, base))


def forecast_skill_by_asset(spark: SparkSession, base: str) -> DataFrame:
    """Forecast error per asset and lead hour, with the asset's rank."""
    return fc.forecast_skill(stage_forecast_points(spark, base), stage_asset_readings(spark, base))


def top_assets(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Full forecast series of the k assets with the highest mean forecast."""
    return fc.top_assets(stage_latest_forecast(spark, base), k)


def delivery_grid(spark: SparkSession, base: str, tz: str = "Europe/Berlin") -> DataFrame:
    """Quarter-hour slots of each local delivery day of the forecasts."""
    return fc.delivery_grid(fc.forecast_days(stage_latest_forecast(spark, base), tz), tz)


def align_days(spark: SparkSession, base: str, tz: str = "Europe/Berlin") -> DataFrame:
    """Resampled measurements shifted by whole days onto the forecasts' first day."""
    measured = stage_measured(spark, base).select("asset_id", "delivery_start",
                                                  F.col("mean_kw").alias("measured_kw"))
    return fc.align_days(measured, stage_latest_forecast(spark, base), tz).select(
        "asset_id", "delivery_start", "measured_kw", "shift_days")


# --- infeed -----------------------------------------------------------------------------

def coded_infeed_job(spark: SparkSession, base: str) -> DataFrame:
    """Larger of the live mean and the latest forecast per asset and slot."""
    return stage_coded_infeed(spark, base)


def portfolio_infeed_coded(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio totals per slot of the coded infeed."""
    return inf.portfolio_infeed(stage_coded_infeed(spark, base))


def infeed_by_technology(spark: SparkSession, base: str) -> DataFrame:
    """Coded infeed summed per slot and technology."""
    return inf.infeed_by_technology(stage_coded_infeed(spark, base))


def forecast_accuracy_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio forecast accuracy score from the RMSE against measured output."""
    return inf.forecast_accuracy_rmse(portfolio_infeed_coded(spark, base))


def infeed_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics bundle of the coded infeed."""
    coded = stage_coded_infeed(spark, base)
    return inf.infeed_metrics(coded, inf.portfolio_infeed(coded))


def best_of_infeed_job(spark: SparkSession, base: str) -> DataFrame:
    """Best estimate per asset and slot by priority: final, live, curtailed, forecast."""
    return stage_best_of_infeed(spark, base)


def best_of_infeed_history(spark: SparkSession, base: str) -> DataFrame:
    """Every best estimate of an asset and slot since its delivery began, with the period in which it was believed."""
    return hist.infeed_history(*(_t(spark, base, t) for t in (
        "meter_readings", "redispatch_flags", "live_files", "forecast_envelopes", "contract_snapshots")))


def portfolio_best_of_infeed(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio output per slot with the number of assets per source."""
    return inf.portfolio_best_of_infeed(stage_best_of_infeed(spark, base))


def infeed_source_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per asset and local day, slots supplied by each source."""
    return inf.infeed_source_coverage(stage_best_of_infeed(spark, base))


def meter_live_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Live against final output per asset and local day."""
    return inf.meter_live_deviation(stage_best_of_infeed(spark, base))


def owner_packages_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily production of each asset, for its owner."""
    return pk.owner_production(stage_best_of_infeed(spark, base), pk.asset_owners(_t(spark, base, "asset_snapshots")))


# --- trading ------------------------------------------------------------------------------

def prepared_trades(spark: SparkSession, base: str) -> DataFrame:
    """Normalised own trades with sign, duration, revenue and book."""
    return stage_prepared_trades(spark, base).drop("executed_at")


def split_trades(spark: SparkSession, base: str) -> DataFrame:
    """Own trades expanded to the quarter-hour slots they deliver."""
    return tr.split_trades(stage_prepared_trades(spark, base))


def trading_job(spark: SparkSession, base: str) -> DataFrame:
    """Own-trade metrics per trading book."""
    return tr.trading_by_book(stage_prepared_trades(spark, base))


def trading_totals(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio totals of own trading."""
    return tr.trading_totals(stage_prepared_trades(spark, base))


def trading_by_side(spark: SparkSession, base: str) -> DataFrame:
    """Own revenue and volume by buy and sell side."""
    return tr.trading_by_side(stage_prepared_trades(spark, base))


def trades_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Own buy and sell trade counts per local delivery hour."""
    return tr.trades_by_hour(stage_prepared_trades(spark, base))


def trade_price_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Own trade counts in 20 equal-width price bins."""
    return tr.price_histogram(stage_prepared_trades(spark, base))


def pnl_series(spark: SparkSession, base: str) -> DataFrame:
    """Quarter-hourly PnL of own trades."""
    return tr.pnl_series(tr.split_trades(stage_prepared_trades(spark, base)))


def market_vwap_series(spark: SparkSession, base: str) -> DataFrame:
    """Market VWAP per quarter-hour slot; hour trades count in each quarter."""
    return stage_market_vwap(spark, base)


def market_intraday_indices(spark: SparkSession, base: str) -> DataFrame:
    """Market price of each product in the last hours before delivery."""
    return tr.intraday_indices(stage_market(spark, base))


def mean_price_by_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted mean own-trade price per delivery start."""
    return tr.mean_price_by_delivery(stage_prepared_trades(spark, base))


def reference_price(spark: SparkSession, base: str) -> DataFrame:
    """The single report price."""
    return stage_reference_price(spark, base)


def book_positions(spark: SparkSession, base: str) -> DataFrame:
    """Net position of each trading book."""
    return tr.book_positions(trading_job(spark, base))


def rank_books(spark: SparkSession, base: str) -> DataFrame:
    """Trading books ranked by revenue."""
    return tr.rank_books(trading_job(spark, base))


def trading_highlights(spark: SparkSession, base: str) -> DataFrame:
    """Book with the most revenue and book with the most trades."""
    return tr.trading_highlights(trading_job(spark, base))


def open_position(spark: SparkSession, base: str) -> DataFrame:
    """Tradeable forecast energy against energy sold, per slot."""
    points = src_fc.envelope_points(_t(spark, base, "forecast_envelopes"))
    return tr.open_position(fc.tradeable_forecast(points), tr.split_trades(stage_prepared_trades(spark, base)))


def forecast_trading_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What selling the portfolio forecast and trading each revision would have earned per slot."""
    return bt.forecast_trading(src_fc.envelope_points(_t(spark, base, "forecast_envelopes")), stage_market(spark, base))


def round_trip_pnl_job(spark: SparkSession, base: str) -> DataFrame:
    """What re-trading earned per slot, apart from selling production."""
    return tr.round_trip_pnl(stage_prepared_trades(spark, base))


def capture_price_job(spark: SparkSession, base: str) -> DataFrame:
    """Price that each asset's output earns on the market, per month."""
    return tr.capture_prices(stage_best_of_infeed(spark, base), stage_market_vwap(spark, base))


def pnl_vwap_job(spark: SparkSession, base: str) -> DataFrame:
    """Quarter-hour PnL and own VWAP beside the market VWAP."""
    return tr.pnl_vwap(tr.split_trades(stage_prepared_trades(spark, base)),
                       tr.split_market(stage_market(spark, base)))


def trade_slippage(spark: SparkSession, base: str) -> DataFrame:
    """Own trade prices against the market VWAP of the same product."""
    return tr.trade_slippage(stage_prepared_trades(spark, base), stage_market(spark, base))


def product_liquidity(spark: SparkSession, base: str) -> DataFrame:
    """Market liquidity per traded product."""
    return tr.product_liquidity(stage_market(spark, base))


def market_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate price percentiles per local delivery day and product."""
    return tr.market_price_quantiles(stage_market(spark, base))


def distinct_trades_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct public trades per local delivery day beside the row count."""
    return tr.distinct_trades_approx(_t(spark, base, "market_trades"))


def duplicate_trade_report(spark: SparkSession, base: str) -> DataFrame:
    """Trade ids delivered more than once, per source."""
    return qa.duplicate_trade_report(_t(spark, base, "market_trades"), _t(spark, base, "own_trades"))


def late_arrival_report(spark: SparkSession, base: str, lag_minutes: float = 60) -> DataFrame:
    """Rows that arrived later than the allowed lag, per source and local day."""
    return qa.late_arrival_report(_t(spark, base, "live_files"), _t(spark, base, "forecast_envelopes"),
                                  _t(spark, base, "market_trades"), lag_minutes)


# --- imbalance ----------------------------------------------------------------------------

def effective_imbalance_price(spark: SparkSession, base: str) -> DataFrame:
    """Final imbalance price where published, else the estimate."""
    return stage_effective_prices(spark, base)


def imbalance_cost_job(spark: SparkSession, base: str) -> DataFrame:
    """Imbalance volume and cost per asset and slot."""
    return stage_imbalance_cost(spark, base)


def imbalance_totals(spark: SparkSession, base: str) -> DataFrame:
    """Imbalance volume and cost per asset and for the portfolio."""
    return imb.imbalance_totals(stage_imbalance_cost(spark, base))


# --- invoices and compensation ---------------------------------------------------------

def tariff_table(spark: SparkSession, base: str) -> DataFrame:
    """Flat-invoice tariff per known asset."""
    return stage_tariffs(spark, base)


def redispatch_payout(spark: SparkSession, base: str) -> DataFrame:
    """Redispatch event payout per asset."""
    return stage_redispatch_payout(spark, base)


def flat_invoice_job(spark: SparkSession, base: str, invoice_date=None) -> DataFrame:
    """Flat invoice per known asset."""
    return stage_flat_invoices(spark, base, invoice_date)


def invoice_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, total and mean gross of the flat invoices."""
    return inv.invoice_summary(stage_flat_invoices(spark, base))


def redispatch_compensation_job(spark: SparkSession, base: str) -> DataFrame:
    """Compensation per curtailed asset slot."""
    return stage_compensation(spark, base)


def curtailed_energy(spark: SparkSession, base: str) -> DataFrame:
    """Curtailment per asset: slots, energy lost, energy metered, compensation."""
    return inv.curtailed_energy(stage_compensation(spark, base), stage_best_of_infeed(spark, base))


def contract_payout(spark: SparkSession, base: str) -> DataFrame:
    """Infeed payout per contract and month."""
    return inv.contract_payout(stage_contract_slots(spark, base, with_compensation=False))


def contract_fees(spark: SparkSession, base: str) -> DataFrame:
    """Marketing fee per contract and month."""
    return inv.contract_fees(stage_contract_slots(spark, base, with_compensation=False))


def monthly_invoice_job(spark: SparkSession, base: str) -> DataFrame:
    """Contract invoice per contract and month."""
    return inv.monthly_invoices(stage_contract_slots(spark, base))


def invoice_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Payout, fee and redispatch lines of the monthly invoices."""
    return inv.invoice_lines(stage_contract_slots(spark, base))


def daily_settlement_summary(spark: SparkSession, base: str, tz: str = "Europe/Berlin") -> DataFrame:
    """Energy, trading PnL, imbalance cost and redispatch per local delivery day.

    Shared stages (latest forecast, best-of-infeed) are built once and used by
    every part, so Spark can reuse their shuffles within the plan.
    """
    points = src_fc.envelope_points(_t(spark, base, "forecast_envelopes"))
    latest = fc.latest_forecast(points)
    curtailed = stage_curtailed(spark, base)
    best = inf.priority_best_of_infeed(stage_asset_readings(spark, base), stage_measured(spark, base),
                                       latest, curtailed)
    costs = imb.imbalance_cost(fc.tradeable_forecast(points), best, stage_effective_prices(spark, base))
    comp = inv.redispatch_compensation(curtailed, latest,
                                       grid.compensation_prices(_t(spark, base, "compensation_prices")))
    parts = [
        best.select("delivery_start", (F.col("best_kw") / 1000.0 * 0.25).alias("energy_mwh")),
        pnl_series(spark, base).select("delivery_start", F.col("pnl_eur")),
        costs.select("delivery_start", F.col("cost_eur").alias("imbalance_cost_eur")),
        comp.select("delivery_start", F.col("compensation_eur").alias("redispatch_eur")),
    ]
    cols = ["energy_mwh", "pnl_eur", "imbalance_cost_eur", "redispatch_eur"]
    union = None
    for p in parts:
        for c in cols:
            if c not in p.columns:
                p = p.withColumn(c, F.lit(None).cast("double"))
        p = p.select("delivery_start", *cols)
        union = p if union is None else union.unionByName(p)
    return (union.groupBy(local_date("delivery_start", tz).alias("local_date"))
            .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in cols]))


def imbalance_netting_job(spark: SparkSession, base: str) -> DataFrame:
    """Imbalance cost of each asset and day alone and within the pooled portfolio."""
    costs = stage_imbalance_cost(spark, base)
    return imb.netting_benefit(costs, imb.pooled_imbalance(costs, stage_effective_prices(spark, base)))


def redispatch_claims_job(spark: SparkSession, base: str) -> DataFrame:
    """Invoice lines to the grid operator, one per curtailment."""
    return inv.redispatch_claims(stage_compensation(spark, base))


def contract_margin_job(spark: SparkSession, base: str) -> DataFrame:
    """What the marketer earns per contract and month."""
    costs = stage_imbalance_cost(spark, base).select("asset_id", "delivery_start", "cost_eur")
    infeed = stage_best_of_infeed(spark, base).join(costs, ["asset_id", "delivery_start"], "left")
    return inv.contract_margins(inv.contract_slots(infeed, stage_contract_register(spark, base),
                                                   stage_market_vwap(spark, base), keep=("cost_eur",)))


def invoice_versions_job(spark: SparkSession, base: str) -> DataFrame:
    """Versions of each monthly invoice as meter files and corrections arrived."""
    return rev.invoice_versions(stage_infeed_changes(spark, base), stage_contract_register(spark, base),
                                stage_market_vwap(spark, base), stage_compensation(spark, base),
                                grid.meter_file_dates(_t(spark, base, "meter_readings")))


def settlement_corrections_job(spark: SparkSession, base: str) -> DataFrame:
    """What each day's meter files changed in every contract month: energy, payout, fee and imbalance cost."""
    tradeable = fc.tradeable_forecast(src_fc.envelope_points(_t(spark, base, "forecast_envelopes")))
    return rev.settlement_corrections(stage_infeed_changes(spark, base), stage_contract_register(spark, base),
                                      stage_market_vwap(spark, base), tradeable, stage_effective_prices(spark, base))


def renegotiation_impact_job(spark: SparkSession, base: str) -> DataFrame:
    """Contract months settled under every version of the contract's terms."""
    return rev.renegotiation_impact(stage_best_of_infeed(spark, base), rev.terms_history(_t(spark, base, "contract_snapshots")),
                                    stage_market_vwap(spark, base))


# --- performance report ----------------------------------------------------------------

def slot_performance(spark: SparkSession, base: str) -> DataFrame:
    """Per asset and slot energies, revenue and penalty of the performance report."""
    return stage_slot_performance(spark, base)


def performance_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Performance report per asset."""
    return stage_asset_performance(spark, base)


def portfolio_performance(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio totals and ratios of the performance report."""
    return rep.portfolio_performance(stage_slot_performance(spark, base), stage_reference_price(spark, base))


def performance_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard headline figures of the performance report."""
    slots = stage_slot_performance(spark, base)
    return rep.performance_kpis(slots, rep.asset_performance(slots))


def hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Energy and mean price per local hour of day."""
    return rep.hourly_profile(stage_slot_performance(spark, base))


def production_by_asset(spark: SparkSession, base: str) -> DataFrame:
    """Actual energy per asset."""
    return rep.production_by_asset(stage_slot_performance(spark, base))


def capacity_mix(spark: SparkSession, base: str) -> DataFrame:
    """Installed capacity and share per technology."""
    return rep.capacity_mix(stage_asset_performance(spark, base))


def performance_report_text(spark: SparkSession, base: str, report_date=None) -> DataFrame:
    """The performance report as ordered text lines."""
    slots = stage_slot_performance(spark, base)
    assets = rep.asset_performance(slots)
    portfolio = rep.portfolio_performance(slots, stage_reference_price(spark, base))
    return rep.report_text(assets, portfolio, report_date)


# --- analytics --------------------------------------------------------------------------

def forecast_correction_model(spark: SparkSession, base: str) -> DataFrame:
    """Per-technology linear correction of the latest forecast toward final readings,
    applied to forecasts of slots without a reading."""
    from slotwise.operators.analytics import forecast_correction
    return forecast_correction(stage_latest_forecast(spark, base), stage_asset_readings(spark, base))


def stage_observed_output(spark, base) -> DataFrame:
    """Observed output per asset and slot: the final reading, else the live mean."""
    keys = ["asset_id", "delivery_start"]
    final = stage_asset_readings(spark, base).select(*keys, F.col("final_kw").alias("kw"))
    measured = stage_measured(spark, base).select(*keys, F.col("mean_kw").alias("kw"))
    return final.unionByName(measured.join(final.select(*keys), keys, "left_anti"))


def asset_profile_clusters(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """k-means clusters of assets by their normalised daily production profile."""
    from slotwise.operators.analytics import cluster_profiles, daily_profiles
    return cluster_profiles(daily_profiles(stage_observed_output(spark, base)), k)


def production_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    """Metered slots whose forecast error departs from similar slots of the asset."""
    from slotwise.operators.analytics import production_anomalies
    return production_anomalies(stage_asset_readings(spark, base),
                                src_fc.envelope_points(_t(spark, base, "forecast_envelopes")))


# --- streams, merges and the settlement run ---------------------------------------------

def _stream_dir(spark: SparkSession, name: str) -> str:
    from slotwise.session import new_run_dir
    return new_run_dir(spark, f"streams/{name}")


def live_infeed_stream(spark: SparkSession, base: str) -> DataFrame:
    """Quarter-hour means kept current while live files stream in."""
    from slotwise.streaming.live import live_stream
    return live_stream(spark, landed_table(spark, base, "live_files"), _stream_dir(spark, "live")).resampled(spark)


def live_file_quarantine_stream(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine of rejected live files, filled while files stream in."""
    from slotwise.streaming.live import live_stream
    return live_stream(spark, landed_table(spark, base, "live_files"), _stream_dir(spark, "live")).quarantine(spark)


def forecast_latest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Latest forecast per asset and slot, upserted as responses stream in."""
    from slotwise.streaming.forecast import forecast_stream
    return forecast_stream(spark, landed_table(spark, base, "forecast_envelopes"), _stream_dir(spark, "forecast")).table(spark)


def live_imbalance_stream(spark: SparkSession, base: str) -> DataFrame:
    """Live output against the tradeable forecast, while measurements and forecasts stream in."""
    from slotwise.streaming.imbalance import live_imbalance_stream as run
    for table in ("live_files", "forecast_envelopes"):
        landed_table(spark, base, table)
    return run(spark, base, _stream_dir(spark, "imbalance")).table(spark)


def market_vwap_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running market VWAP per slot from the public trade feed."""
    from slotwise.streaming.trades import market_vwap_stream as run
    return run(spark, landed_table(spark, base, "market_trades"), _stream_dir(spark, "market")).table(spark)


def own_pnl_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running quarter-hour PnL of own trades as desk lines stream in."""
    from slotwise.streaming.trades import own_pnl_stream as run
    return run(spark, landed_table(spark, base, "own_trades"), _stream_dir(spark, "own")).table(spark)


def best_of_infeed_merge(spark: SparkSession, base: str) -> DataFrame:
    """Best-of-infeed kept current by merging meter files day by day.

    The stored table starts without meter data. The files are sorted by the day
    they were delivered once; then each day's are merged, without reading others.
    """
    from slotwise.plans.merge import BestOfInfeedStore
    from slotwise.session import new_run_dir
    from slotwise.sources.grid import METER_FILE
    from slotwise.functions import file_pattern

    folder = new_run_dir(spark, "best_of_infeed_merge")
    store = BestOfInfeedStore(f"{folder}/store")
    store.initialize(stage_without_meters(spark, base), stage_curtailed(spark, base))
    day = F.coalesce(file_pattern("file_name", METER_FILE, 2), F.lit("none")).alias("day")
    _t(spark, base, "meter_readings").select("*", day).repartition("day").write.partitionBy("day").parquet(f"{folder}/arrived")
    arrived = spark.read.schema("file_name string, delivery_start string, value_kw double, day string").parquet(f"{folder}/arrived")
    contracts = _t(spark, base, "contract_snapshots")
    for name, in arrived.select("day").distinct().orderBy("day").collect():
        store.merge(spark, arrived.where(F.col("day") == name).drop("day"), contracts)
    return store.table(spark)


def settlement_run(spark: SparkSession, base: str) -> DataFrame:
    """Run every job in dependency order into a new folder; lists the saved tables."""
    from slotwise.plans.settlement import settlement_run as run
    return run(spark, base)
