"""Hand-computed cases of change reports, outages, price indices, public exports and invoice lines.

All rows, prices and contracts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from slotwise.operators import forecast as fc
from slotwise.operators import invoicing as inv
from slotwise.operators.masterdata import contract_changes
from slotwise.operators.quality import live_outages, meter_corrections
from slotwise.operators.trading import intraday_indices
from slotwise.sources import trades as src_tr
from tests.builders import frame, ts


def _naive(text):
    return ts(text).replace(tzinfo=None)


def test_contract_changes_compare_with_the_previous_snapshot(spark):
    def row(day, **terms):
        return {"source_file": f"asset_contracts_202601{day}_050000.csv", "contract_id": "C1", "price_model": "fixed",
                "price": 47.5, "capacity": 2.0} | terms
    rows = [row("01"), row("08", price_model=" FIXED "), row("15", price=50.0, capacity=None), row("22", price=50.0, capacity=None)]
    out = {r.field: r for r in contract_changes(frame(spark, "contract_snapshots", rows)).collect()}
    assert set(out) == {"price", "capacity"}
    assert (out["price"].old_value, out["price"].new_value, out["price"].change) == ("47.500", "50.000", 2.5)
    assert (out["capacity"].old_value, out["capacity"].new_value, out["capacity"].change) == ("2.000", None, None)
    assert out["price"].previous_at == _naive("2026-01-08 05:00")


def test_meter_corrections_list_each_changed_value(spark):
    values = [("20260101", 5.0), ("20260102", 5.0), ("20260103", 0.0), ("20260104", None), ("20260105", 7.0), ("20260105", 6.0)]
    rows = [{"file_name": f"final_production_M1_{day}.csv", "delivery_start": "2026-01-01 23:30:00.000000 UTC", "value_kw": kw}
            for day, kw in values]
    out = sorted((r.file_date.day, r.old_kw, r.new_kw, r.delivery_date) for r in
                 meter_corrections(frame(spark, "meter_readings", rows)).collect())
    assert out == [(3, 5.0, 0.0, dt.date(2026, 1, 2)), (5, 0.0, 7.0, dt.date(2026, 1, 2))]


def test_outages_fill_the_range_between_live_slots(spark):
    slots = [("A", "10:00"), ("A", "10:45"), ("B", "10:15"), ("other", "12:00")]
    measured = spark.createDataFrame([(a, ts(f"2026-01-01 {t}")) for a, t in slots], "asset_id string, delivery_start timestamp")
    assets = spark.createDataFrame([("A",), ("A",), ("B",), ("silent",)], "asset_id string")
    latest = spark.createDataFrame([("A", ts("2026-01-01 10:15"), 400.0)], "asset_id string, delivery_start timestamp, forecast_kw double")
    out = sorted((r.asset_id, r.outage_start, r.outage_end, r.slots, r.ongoing, r.forecast_mwh)
                 for r in live_outages(measured, assets, latest).collect())
    assert out == [("A", _naive("2026-01-01 10:15"), _naive("2026-01-01 10:45"), 2, False, pytest.approx(0.1)),
                   ("B", _naive("2026-01-01 10:30"), _naive("2026-01-01 11:00"), 2, True, 0.0)]


def test_forecast_skill_ranks_by_relative_error(spark):
    start, version = ts("2026-01-01 12:00"), ts("2026-01-01 10:30")
    points = spark.createDataFrame([("A", start, version, 90.0), ("B", start, version, 5.0), ("C", start, version, 1.0)],
                                   "asset_id string, delivery_start timestamp, version timestamp, forecast_kw double")
    actual = spark.createDataFrame([("A", start, 100.0), ("B", start, 10.0), ("C", start, 0.0)],
                                   "asset_id string, delivery_start timestamp, final_kw double")
    out = {r.asset_id: (r.lead_hours, r.relative_error, r.skill_rank) for r in fc.forecast_skill(points, actual).collect()}
    assert out == {"A": (1, 0.1, 1), "B": (1, 0.5, 2), "C": (1, None, None)}


def test_intraday_indices_count_only_trades_before_delivery(spark):
    trades = [(1, "08:59", 1.0, 10.0), (2, "09:00", 1.0, 20.0), (3, "11:00", 3.0, 40.0), (4, "11:59", 1.0, -8.0),
              (5, "11:59", 0.0, 30.0), (6, "12:00", 9.0, 99.0)]
    rows = [{"trade_id": i, "delivery_start": ts("2026-01-01 12:00"), "product": "hour", "volume_mw": mw,
             "price_eur_mwh": price, "executed_at": ts(f"2026-01-01 {at}")} for i, at, mw, price in trades]
    row = intraday_indices(frame(spark, "market_trades", rows)).first()
    assert (row.vwap_1h, row.volume_1h_mw, row.volume_3h_mw, row.last_price) == (28.0, 4.0, 5.0, 30.0)
    assert row.vwap_3h == pytest.approx(132 / 5)


def _export(number: str, line: int, trade, price, end="13:00"):
    return {"file_name": f"Public_Trades-20260101-20260101T{number}000000Z.csv", "line_no": line, "trade_id": trade,
            "delivery_start": ts("2026-01-01 12:00"), "delivery_end": ts(f"2026-01-01 {end}"), "volume_mw": 1.0, "price_eur_mwh": price}


def test_public_exports_merge_alike_in_any_order(spark):
    first = frame(spark, "public_trade_exports", [_export("130", 3, 1, 10.0), _export("130", 4, 1, 11.0), _export("130", 5, 2, 20.0)])
    second = frame(spark, "public_trade_exports", [_export("140", 3, 1, 12.0), _export("140", 4, 3, 30.0, end="12:00"),
                                                   _export("140", 5, None, 5.0), _export("140", 6, 4, float("nan"))])
    a, b = src_tr.export_versions(first), src_tr.export_versions(second)
    merge = lambda x, y: src_tr.newest_versions(x.union(y))
    at_once = src_tr.public_tape(src_tr.export_versions(first.union(second))).orderBy("trade_id").collect()
    assert [(r.trade_id, r.price_eur_mwh, r.exports) for r in at_once] == [(1, 12.0, 2), (2, 20.0, 1)]
    for merged in (merge(a, b), merge(merge(b, a), b)):
        assert src_tr.public_tape(merged).orderBy("trade_id").collect() == at_once
    assert src_tr.rejected_export_lines(second).count() == 3


def test_invoices_follow_a_contract_change_and_its_last_day(spark):
    """100 MWh in each slot: 31 March, 23:45 in Berlin, is still under the old contract; 1 April is under the new one."""
    slots = ["2026-03-31 21:45", "2026-03-31 22:00", "2026-03-31 22:15"]
    infeed = spark.createDataFrame([("A", ts(t), 400_000.0) for t in slots], "asset_id string, delivery_start timestamp, best_kw double")
    terms = ("contract_id string, asset_id string, contract_begin date, contract_end date, capacity_mw double, price_model string, "
             "price double, fee_model string, fee double, fee_percent double")
    contracts = spark.createDataFrame(
        [("old", "A", dt.date(2025, 1, 1), dt.date(2026, 3, 31), 4.0, "fixed", 50.0, "fixed_for_capacity", 10.0, None),
         ("new", "A", dt.date(2026, 4, 1), None, 4.0, "market", None, "fixed_as_produced", 2.0, None)], terms)
    vwap = spark.createDataFrame([(ts(slots[1]), 60.0)], "delivery_start timestamp, vwap_eur_mwh double")
    comp = spark.createDataFrame([("A", ts(slots[0]), 3.0, 7.5), ("A", ts(slots[1]), 9.0, None)],
                                 "asset_id string, delivery_start timestamp, forecast_mwh double, compensation_eur double")
    priced = inv.contract_slots(infeed, contracts, vwap, comp)
    invoices = {(r.contract_id, r.month): (r.status, r.net_eur, r.gross_eur) for r in inv.monthly_invoices(priced).collect()}
    assert invoices == {("old", "2026-03"): ("ok", 4967.5, 5911.33), ("new", "2026-04"): ("unpriced", None, None)}
    lines = {(r.contract_id, r.line): tuple(r)[3:] for r in inv.invoice_lines(priced).collect()}
    assert lines == {("old", "payout"): (100.0, "MWh", 50.0, 5000.0, 950.0, 5950.0),
                     ("old", "fee"): (4.0, "MW", -10.0, -40.0, -7.6, -47.6),
                     ("old", "redispatch"): (3.0, "MWh", 2.5, 7.5, 1.43, 8.93),
                     ("new", "payout"): (200.0, "MWh", None, None, None, None),
                     ("new", "fee"): (200.0, "MWh", -2.0, -400.0, -76.0, -476.0),
                     ("new", "redispatch"): (0.0, "MWh", None, 0.0, 0.0, 0.0)}
