"""Hand-computed cases: small made-up inputs with results worked out on paper."""

from __future__ import annotations

import datetime as dt

import pytest

from slotwise.operators import forecast as fc
from slotwise.operators import imbalance as imb
from slotwise.operators import infeed as inf
from slotwise.operators import invoicing as inv
from slotwise.operators import reporting as rep
from slotwise.operators import trading as tr
from slotwise.sources import forecasts as src_fc
from slotwise.sources import imbalance as src_imb
from slotwise.sources import live
from slotwise.sources import trades as src_tr
from tests.builders import envelope, frame, live_file, own_trade, ts


def _naive(text):
    return ts(text).replace(tzinfo=None)


def test_resample_drops_invalid_samples_and_thin_slots(spark):
    rows = [live_file("live_WND-XX-0001_20240101T1000.json", "WND-XX-0001",
                      [("2024-01-01 10:00", 10.0), ("2024-01-01 10:01", 20.0), ("2024-01-01 10:02", 30.0),
                       ("2024-01-01 10:03", -5.0), ("2024-01-01 10:15", 10.0), ("2024-01-01 10:16", 20.0),
                       ("2024-01-01 10:17", -5.0), ("2024-01-01 10:18", float("nan"))],
                      "2024-01-01 11:01")]
    out = live.resample_live(frame(spark, "live_files", rows)).collect()
    assert [(r.delivery_start, r.mean_kw, r.samples) for r in out] == [(_naive("2024-01-01 10:00"), 20.0, 3)]


def test_latest_and_tradeable_forecast_pick_the_right_version(spark):
    env = frame(spark, "forecast_envelopes", [
        envelope("WND-XX-0001", "2024-01-01 11:45", ["2024-01-01 12:00"], [100.0]),
        envelope("WND-XX-0001", "2024-01-01 12:00", ["2024-01-01 12:00"], [110.0]),
        envelope("WND-XX-0001", "2024-01-01 12:15", ["2024-01-01 12:00"], [999.0]),
    ])
    points = src_fc.envelope_points(env)
    assert fc.latest_forecast(points).first().forecast_kw == 110.0
    assert fc.tradeable_forecast(points).first().forecast_kw == 100.0
    as_of = fc.latest_forecast(points, "2024-01-01 11:50:00").first()
    assert as_of.forecast_kw == 100.0


def test_repeated_envelope_copy_fetched_last_wins(spark):
    env = frame(spark, "forecast_envelopes", [
        envelope("SOL-XX-0001", "2024-01-01 11:00", ["2024-01-01 12:00"], [5.0], fetched="2024-01-01 11:01"),
        envelope("SOL-XX-0001", "2024-01-01 11:00", ["2024-01-01 12:00"], [7.0], fetched="2024-01-01 11:30"),
        envelope("SOL-XX-0001", "2024-01-01 11:15", ["2024-01-01 12:00"], [None]),
    ])
    points = src_fc.forecast_points(env).collect()
    assert [(r.version, r.forecast_kw) for r in points] == [(_naive("2024-01-01 11:00"), 7.0)]


def test_malformed_envelopes_are_quarantined(spark):
    bad = envelope("SOL-XX-0001", "2024-01-01 11:00", ["2024-01-01 12:00"], [5.0])
    bad["values"] = bad["values"][:3]
    no_id = envelope(None, "2024-01-01 11:00", ["2024-01-01 12:00"], [5.0])
    env = frame(spark, "forecast_envelopes", [bad, no_id])
    reasons = sorted(r.reason for r in src_fc.quarantined_envelopes(env).collect())
    assert reasons == ["missing_arrays", "no_asset_id"]
    assert src_fc.envelope_points(env).count() == 0


def test_coded_best_of_infeed_takes_the_larger_value(spark):
    keys = "asset_id string, delivery_start timestamp"
    fcst = spark.createDataFrame([("WND-XX-1", _naive("2024-01-01 10:00"), 100.0),
                                  ("WND-XX-1", _naive("2024-01-01 10:15"), 100.0)], f"{keys}, forecast_kw double")
    meas = spark.createDataFrame([("WND-XX-1", _naive("2024-01-01 10:00"), 100.0),
                                  ("WND-XX-1", _naive("2024-01-01 10:15"), 120.0),
                                  ("WND-XX-1", _naive("2024-01-01 10:30"), 40.0)], f"{keys}, mean_kw double")
    out = {r.delivery_start.minute: (r.best_of_infeed_kw, r.data_source, r.asset_type)
           for r in inf.coded_best_of_infeed(meas, fcst).collect()}
    assert out == {0: (100.0, "forecast", "wind"), 15: (120.0, "measured", "wind"), 30: (40.0, "measured", "wind")}


def test_priority_best_of_infeed(spark):
    keys = "asset_id string, delivery_start timestamp"
    t0, t1 = _naive("2024-01-01 10:00"), _naive("2024-01-01 10:15")
    final = spark.createDataFrame([("WND-XX-1", t0, 0.0)], f"{keys}, final_kw double")
    meas = spark.createDataFrame([("WND-XX-1", t0, 50.0)], f"{keys}, mean_kw double")
    fcst = spark.createDataFrame([("WND-XX-1", t0, 80.0), ("WND-XX-1", t1, 80.0)], f"{keys}, forecast_kw double")
    flags = spark.createDataFrame([("WND-XX-1", t1)], keys)
    out = {r.delivery_start: (r.best_kw, r.data_source, r.is_curtailed)
           for r in inf.priority_best_of_infeed(final, meas, fcst, flags).collect()}
    assert out == {t0: (0.0, "final", False), t1: (0.0, "redispatch", True)}


@pytest.mark.parametrize("day,slots", [("2025-03-30", 92), ("2025-06-08", 96), ("2025-10-26", 100)])
def test_delivery_grid_follows_clock_changes(spark, day, slots):
    days = spark.createDataFrame([(dt.date.fromisoformat(day),)], "local_date date")
    grid = fc.delivery_grid(days).collect()
    assert len(grid) == slots
    assert sorted(r.slot_index for r in grid) == list(range(slots))


def _two_trades(spark):
    rows = [own_trade(3, 1, "Sell", "2024-01-01 10:00", "2024-01-01 11:00", 8.0, 40.0),
            own_trade(4, 2, " buy ", "2024-01-01 10:15", "2024-01-01 10:30", 2.0, 60.0)]
    return src_tr.prepare_trades(frame(spark, "own_trades", rows))


def test_pnl_and_vwap_series(spark):
    split = tr.split_trades(_two_trades(spark))
    pnl = {r.delivery_start.minute: r.pnl_eur for r in tr.pnl_series(split).collect()}
    assert pnl == {0: 80.0, 15: 50.0, 30: 80.0, 45: 80.0}
    vwap = {r.delivery_start.minute: r.vwap_eur_mwh for r in tr.vwap_series(split).collect()}
    assert vwap[15] == pytest.approx(44.0)
    signed = {r.delivery_start.minute: r.vwap_eur_mwh for r in tr.vwap_series(split, signed=True).collect()}
    assert signed[15] == pytest.approx(20.0)


def test_trading_totals_weight_by_duration(spark):
    totals = tr.trading_totals(_two_trades(spark)).first()
    assert totals.total_revenue_eur == pytest.approx(290.0)
    assert totals.net_traded_volume_mw == pytest.approx(6.0)
    assert (totals.buy_trades, totals.sell_trades, totals.total_trades) == (1, 1, 2)
    flat = src_tr.prepare_trades(frame(spark, "own_trades", [
        own_trade(3, 1, "sell", "2024-01-01 10:00", "2024-01-01 11:00", 8.0, 40.0),
        own_trade(4, 2, "buy", "2024-01-01 10:15", "2024-01-01 10:30", 2.0, 60.0)]), duration_weighted=False)
    assert tr.trading_totals(flat).first().total_revenue_eur == pytest.approx(200.0)


def test_repeated_trade_id_counts_once_on_its_lowest_line(spark):
    rows = [own_trade(9, 7, "sell", "2024-01-01 10:00", None, 1.0, 10.0),
            own_trade(5, 7, "sell", "2024-01-01 10:00", None, 1.0, 10.0),
            own_trade(6, None, "unknown", "2024-01-01 10:00", None, 3.0, 10.0),
            own_trade(7, None, "sell", "2024-01-01 10:00", None, 1.0, 10.0)]
    prepared = src_tr.prepare_trades(frame(spark, "own_trades", rows)).collect()
    assert sorted(r.line_no for r in prepared) == [5, 6, 7]
    books = {r.line_no: r.book_id for r in prepared}
    assert books == {5: "A03", 6: "A04", 7: "A05"}
    unknown = [r for r in prepared if r.line_no == 6][0]
    assert unknown.sign is None and unknown.revenue_eur is None and unknown.hours == 0.25


def test_forecast_accuracy_from_rmse(spark):
    portfolio = spark.createDataFrame([(110.0, 100.0), (90.0, 100.0)],
                                      "portfolio_forecast_kw double, portfolio_measured_kw double")
    assert inf.forecast_accuracy_rmse(portfolio).first().forecast_accuracy == pytest.approx(90.0)


def test_flat_invoice_for_wind_defaults(spark):
    assets = spark.createDataFrame([("WND-XX-0001",)], "asset_id string")
    overrides = spark.createDataFrame([], "asset_id string, price double, fee double")
    tariffs = inv.tariff_table(assets, overrides)
    infeed = spark.createDataFrame([("WND-XX-0001", 1000.0)] * 4, "asset_id string, best_kw double")
    payouts = spark.createDataFrame([], "asset_id string, event_slots long, payout_eur double")
    row = inv.flat_invoices(tariffs, infeed, payouts, "2024-02-01").first()
    assert (row.production_mwh, row.total_net, row.vat, row.total_gross) == (1.0, 43.0, 8.17, 51.17)
    hourly = inv.flat_invoices(tariffs, infeed, payouts, "2024-02-01", hours=1).first()
    assert hourly.total_gross == 204.68


def test_contract_payout_and_fee_models(spark):
    slots = spark.createDataFrame(
        [(f"C-{m}-{f}", "A", "2024-01", mwh, vwap, m, 70.0, f, 3.0, 5.0, 5.0, None, None)
         for m in ("fixed", "market")
         for f in ("fixed_as_produced", "fixed_for_capacity", "percent_of_market")
         for mwh, vwap in ((1.0, 40.0), (2.0, -10.0))],
        "contract_id string, asset_id string, month string, mwh double, vwap double, price_model string, "
        "price double, fee_model string, fee double, fee_percent double, capacity_mw double, redispatch double, redispatch_mwh double")
    payout = {r.contract_id: r.payout_eur for r in inv.contract_payout(slots).collect()}
    fees = {r.contract_id: r.fee_eur for r in inv.contract_fees(slots).collect()}
    assert payout["C-fixed-fixed_as_produced"] == pytest.approx(210.0)
    assert payout["C-market-fixed_as_produced"] == pytest.approx(20.0)
    assert fees["C-fixed-fixed_as_produced"] == pytest.approx(9.0)
    assert fees["C-fixed-fixed_for_capacity"] == pytest.approx(15.0)
    assert fees["C-fixed-percent_of_market"] == pytest.approx(1.0)


def test_redispatch_compensation_of_a_curtailed_slot(spark):
    t = _naive("2024-01-01 10:00")
    curtailed = spark.createDataFrame([("WND-XX-1", "MP-WND-1", t)],
                                      "asset_id string, metering_point_id string, delivery_start timestamp")
    latest = spark.createDataFrame([("WND-XX-1", t, 2000.0)], "asset_id string, delivery_start timestamp, forecast_kw double")
    prices = spark.createDataFrame([(t, -4.0)], "delivery_start timestamp, price_eur_mwh double")
    assert inv.redispatch_compensation(curtailed, latest, prices).first().compensation_eur == pytest.approx(-2.0)


def test_imbalance_cost_uses_estimate_without_final(spark):
    t = _naive("2024-01-01 10:00")
    tradeable = spark.createDataFrame([("WND-XX-1", t, 1000.0)], "asset_id string, delivery_start timestamp, forecast_kw double")
    infeed = spark.createDataFrame([("WND-XX-1", t, 1400.0)], "asset_id string, delivery_start timestamp, best_kw double")
    prices = spark.createDataFrame([("estimate", t, 80.0, 80.0)],
                                   "kind string, delivery_start timestamp, short_price double, long_price double")
    eff = imb.effective_imbalance_price(prices)
    row = imb.imbalance_cost(tradeable, infeed, eff).first()
    assert row.volume_mwh == pytest.approx(0.1) and row.cost_eur == pytest.approx(8.0)
    assert row.price_source == "estimate"
    assert imb.imbalance_cost(tradeable, infeed, eff, signed=True).first().cost_eur == pytest.approx(-8.0)


def test_asset_performance_ratios(spark):
    slots = spark.createDataFrame([("WND-XX-1", "Wind Farm WND-XX-1", "Wind", 3.0, 10.0, 36.0, 0.0, 0.0, 0.0)],
                                  "asset_id string, asset_name string, asset_type string, capacity_mw double, "
                                  "forecast_mwh double, actual_mwh double, revenue_eur double, "
                                  "imbalance_cost_eur double, net_revenue_eur double")
    row = rep.asset_performance(slots).first()
    assert (row.forecast_accuracy_pct, row.capacity_factor_pct) == (-160.0, 50.0)


def test_imbalance_price_text_parsing(spark):
    rows = [{"file_name": "imbalance_price_final_20240102_170000.csv", "datum": "01.01.2024", "zeitzone": "UTC",
             "von": "23:45", "bis": "00:00", "datenkategorie": "reBAP", "datentyp": "x", "einheit": "EUR/MWh",
             "rebap_unterdeckt": "-7,25", "rebap_ueberdeckt": "12"},
            {"file_name": "imbalance_price_final_20240102_170000.csv", "datum": "01.01.2024", "zeitzone": "UTC",
             "von": "23:30", "bis": "23:45", "datenkategorie": "reBAP", "datentyp": "x", "einheit": "EUR/MWh",
             "rebap_unterdeckt": "n/a", "rebap_ueberdeckt": "1,5"}]
    df = frame(spark, "imbalance_prices", rows)
    out = src_imb.imbalance_prices(df).collect()
    assert len(out) == 1
    assert out[0].delivery_end == _naive("2024-01-02 00:00")
    assert (out[0].short_price, out[0].long_price) == (-7.25, 12.0)
    assert src_imb.quarantined_imbalance_rows(df).count() == 1


def test_price_histogram_bins(spark):
    rows = [own_trade(3 + i, i, "sell", "2024-01-01 10:00", None, 1.0, p) for i, p in enumerate([0.0, 5.0, 10.0, 20.0])]
    hist = tr.price_histogram(src_tr.prepare_trades(frame(spark, "own_trades", rows)))
    counts = {r.bin: r.trades for r in hist.collect()}
    assert len(counts) == 20 and sum(counts.values()) == 4
    assert counts[1] == 1 and counts[6] == 1 and counts[11] == 1 and counts[20] == 1
    same = tr.price_histogram(src_tr.prepare_trades(frame(spark, "own_trades", rows[:1])))
    first = [r for r in same.collect() if r.bin == 1][0]
    assert first.trades == 1 and first.lower == first.upper == 0.0


def test_live_file_audit_reasons_in_order(spark):
    rows = [live_file("a.json", "X", [], "2024-01-01 10:00", values=None),
            live_file("b.json", "", [], "2024-01-01 10:00", entity="", values=[[1.0], [2.0]]),
            live_file("c.json", "X", [], "2024-01-01 10:00", values=[[1.0]]),
            live_file("d.json", "X", [], "2024-01-01 10:00", values=[[], [1.0]]),
            live_file("e.json", "X", [], "2024-01-01 10:00", values=[[1.0, 2.0], [1.0]]),
            live_file("f.json", None, [], "2024-01-01 10:00", entity="Y", values=[[1.0], [1.0]])]
    rows[0]["values"] = None
    out = {r.file_name: (r.reason, r.asset_id) for r in live.audit_live_files(frame(spark, "live_files", rows)).collect()}
    assert out == {"a.json": ("no_data", "X"), "b.json": ("no_id", None), "c.json": ("too_few_arrays", "X"),
                   "d.json": ("empty_arrays", "X"), "e.json": ("unequal_lengths", "X")}
    assert [r.asset_id for r in live.discover_assets(frame(spark, "live_files", rows)).collect()] == ["X", "Y"]


def test_trade_with_null_end_covers_one_slot_and_reversed_none(spark):
    rows = [own_trade(3, 1, "sell", "2024-01-01 10:00", None, 1.0, 10.0),
            own_trade(4, 2, "sell", "2024-01-01 11:00", "2024-01-01 11:00", 1.0, 10.0)]
    split = tr.split_trades(src_tr.prepare_trades(frame(spark, "own_trades", rows))).collect()
    assert [(r.line_no, r.slot_start) for r in split] == [(3, _naive("2024-01-01 10:00"))]
    assert split[0].slot_revenue_eur == 2.5


def test_select_forecasts_by_asset_and_version(spark):
    env = frame(spark, "forecast_envelopes", [
        envelope("WND-XX-0001", "2024-01-01 11:45", ["2024-01-01 12:00"], [100.0]),
        envelope("WND-XX-0001", "2024-01-01 12:00", ["2024-01-01 12:00"], [110.0]),
        envelope("SOL-XX-0002", "2024-01-01 12:00", ["2024-01-01 12:00"], [5.0]),
    ])
    points = src_fc.envelope_points(env)
    assets = spark.createDataFrame([("WND-XX-0001",), ("WND-XX-9999",)], "asset_id string")
    versions = spark.createDataFrame([(_naive("2024-01-01 12:00"),), (_naive("2024-01-01 12:07"),)], "version timestamp")
    out = fc.select_forecasts(points, assets, versions).collect()
    assert [(r.asset_id, r.forecast_kw) for r in out] == [("WND-XX-0001", 110.0)]


def test_latest_snapshot_keeps_keys_missing_later(spark):
    from slotwise.operators.masterdata import latest_snapshot
    rows = [("a", _naive("2024-01-01 00:00"), 1.0), ("b", _naive("2024-01-01 00:00"), 2.0),
            ("a", _naive("2024-01-02 00:00"), 3.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    out = {r.k: r.v for r in latest_snapshot(df, ["k"], "ts").collect()}
    assert out == {"a": 3.0, "b": 2.0}
    early = {r.k: r.v for r in latest_snapshot(df, ["k"], "ts", as_of="2024-01-01 12:00:00").collect()}
    assert early == {"a": 1.0, "b": 2.0}


def test_pair_and_enrich(spark):
    t = _naive("2024-01-01 10:00")
    fcst = spark.createDataFrame([("WND-XX-1", t, 5.0), ("SOL-XX-2", t, 7.0)],
                                 "asset_id string, delivery_start timestamp, forecast_kw double")
    actual = spark.createDataFrame([("WND-XX-1", t, 4.0)], "asset_id string, delivery_start timestamp, best_kw double")
    register = spark.createDataFrame([("WND-XX-1", 3.0)], "asset_id string, capacity_mw double")
    out = {r.asset_id: (r.actual_kw, r.asset_name, r.asset_type, r.capacity_mw)
           for r in rep.enrich_assets(rep.pair_forecast_actual(fcst, actual), register).collect()}
    assert out == {"WND-XX-1": (4.0, "Wind Farm WND-XX-1", "Wind", 3.0), "SOL-XX-2": (0.0, "SOL-XX-2", "Solar", 0.0)}


def test_late_arrival_uses_the_lag_boundary(spark):
    from slotwise.operators.quality import late_arrival_report

    # Made-up files for the hour 10:00-11:00: one 59 minutes after the hour ends, one 61 minutes after.
    live_rows = [live_file("live_WND-XX-0001_20240101T1000.json", "WND-XX-0001", [("2024-01-01 10:00", 1.0)],
                           "2024-01-01 11:59"),
                 live_file("live_WND-XX-0002_20240101T1000.json", "WND-XX-0002", [("2024-01-01 10:00", 1.0)],
                           "2024-01-01 12:01")]
    env = frame(spark, "forecast_envelopes", [envelope("WND-XX-0001", "2024-01-01 10:00", ["2024-01-01 10:00"], [1.0],
                                                        fetched="2024-01-01 10:30")])
    market = spark.createDataFrame([], "trade_id long, delivery_start timestamp, delivery_end timestamp, "
                                       "product string, volume_mw double, price_eur_mwh double, "
                                       "executed_at timestamp, published_at timestamp")
    out = {r.source: (r.rows, r.late_rows, r.max_delay_minutes)
           for r in late_arrival_report(frame(spark, "live_files", live_rows), env, market).collect()}
    assert out == {"live": (2, 1, 61.0), "forecast": (1, 0, 30.0)}


def test_master_data_gaps_list_every_missing_link(spark):
    from slotwise.operators.masterdata import master_data_gaps

    assets = spark.createDataFrame([("A1",), ("A2",)], "asset_id string")
    contracts = spark.createDataFrame([("C1", "A1", "M1"), ("C3", "A3", "M3")],
                                      "contract_id string, asset_id string, metering_point_id string")
    meters = spark.createDataFrame([("M1",), ("M9",)], "metering_point_id string")
    found = {(r.issue, r.subject_id) for r in master_data_gaps(assets, contracts, meters).collect()}
    assert found == {("asset_without_contract", "A2"), ("contract_without_asset", "C3"),
                     ("meter_without_contract", "M9"), ("contract_without_meter_data", "C3")}
