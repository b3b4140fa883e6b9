"""Invoice versions, corrections, known contract terms, owner packages and the trading backtest.

Hand cases use rows made up for the tests. On the landed tables, everything
that is derived from changes is compared with a full settlement on each date.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from slotwise.operators import backtest, packages, revisions as rev
from slotwise.operators import infeed as inf
from slotwise.operators import invoicing as inv
from slotwise.plans import queries as Q
from slotwise.sources import grid
from slotwise.sources.tables import read_table
from tests.builders import frame, ts
from tests.conftest import data_dir

KEY = ["asset_id", "delivery_start"]


@pytest.fixture(scope="module")
def states(spark):
    """Best-of-infeed and invoices settled in full from the meter files up to each date."""
    base = data_dir("odd")
    meters, contracts = (read_table(spark, base, t) for t in ("meter_readings", "contract_snapshots"))
    measured, latest, curtailed = (f(spark, base).cache() for f in (Q.stage_measured, Q.stage_latest_forecast, Q.stage_curtailed))
    register, vwap, comp = (f(spark, base).cache() for f in (Q.stage_contract_register, Q.stage_market_vwap, Q.stage_compensation))
    dates = sorted(r.as_of for r in grid.meter_file_dates(meters).collect())
    found = []
    for date in [dt.date(1970, 1, 1), *dates]:
        known = grid.final_readings(meters.where(F.to_date(F.regexp_extract("file_name", r"_(\d{8})\.csv$", 1), "yyyyMMdd") <= F.lit(date)))
        infeed = inf.priority_best_of_infeed(inf.asset_final_readings(known, contracts), measured, latest, curtailed).cache()
        invoices = inv.monthly_invoices(inv.contract_slots(infeed, register, vwap, comp)).toPandas()
        found.append((date, infeed.select(*KEY, "best_kw").toPandas(), invoices))
    return base, found


def test_invoice_versions_equal_full_settlements(spark, states):
    base, found = states
    expected, before = [], {}
    for date, _, invoices in found[1:]:
        for r in invoices.itertuples():
            key, net = (r.contract_id, r.month), None if pd.isna(r.net_eur) else r.net_eur
            state = (round(r.energy_mwh, 3), net, r.status)
            version, last = before.get(key, (0, None))
            if state != last:
                change = None if not version or None in (net, last[1]) else net - last[1]
                expected.append((*key, version + 1, date, *state, change))
                version += 1
            before[key] = version, state
    rows = Q.invoice_versions_job(spark, base).collect()
    got = [(r.contract_id, r.month, r.version, r.as_of, r.energy_mwh, r.net_eur, r.status, r.change_eur) for r in rows]
    assert len(expected) > len(before) and sorted(got, key=str) == sorted(expected, key=str) or _close(got, expected)


def _close(got, expected):
    got, expected = ({x[:4]: x[4:] for x in rows} for rows in (got, expected))
    assert got.keys() == expected.keys()
    for key, values in got.items():
        for a, b in zip(values, expected[key]):
            assert a == b or a == pytest.approx(b, abs=1.01e-2), (key, values, expected[key])
    return True


def test_corrections_add_up_to_a_full_settlement(spark, states):
    base, found = states
    rows = Q.settlement_corrections_job(spark, base).toPandas()
    changed = []
    for (_, old, _), (date, new, _) in zip(found, found[1:]):
        both = new.merge(old, on=KEY, how="left", suffixes=("", "_old")).fillna({"best_kw_old": 0.0})
        moved = both[(both.best_kw - both.best_kw_old).abs() > 1e-6]
        changed.append((date, len(moved), (moved.best_kw - moved.best_kw_old).sum() / 4000))
    contracts = Q.stage_contract_register(spark, base)
    covered = inv.contract_slots(Q.best_of_infeed_job(spark, base), contracts, Q.stage_market_vwap(spark, base))
    before = inv.contract_slots(spark.createDataFrame(found[0][1]), contracts, Q.stage_market_vwap(spark, base))
    assert rows.energy_change_mwh.sum() == pytest.approx(
        covered.agg(F.sum("mwh")).first()[0] - before.agg(F.sum("mwh")).first()[0])
    assert set(rows.as_of) <= {d for d, n, _ in changed if n}
    assert rows.changed_slots.sum() <= sum(n for _, n, _ in changed)


def _changes(spark, rows):
    return spark.createDataFrame([("A", ts(t), day and dt.date(2026, 1, day), kw, old) for t, day, kw, old in rows],
                                 "asset_id string, delivery_start timestamp, as_of date, best_kw double, previous_kw double")


TERMS = ("contract_id string, asset_id string, contract_begin date, contract_end date, capacity_mw double, price_model string, "
         "price double, fee_model string, fee double, fee_percent double")


def test_a_correction_moves_energy_payout_fee_and_imbalance(spark):
    """1 MWh more at 50 EUR, fee 2 EUR/MWh; the shortfall of 2 MWh at 30 EUR becomes one of 1 MWh."""
    contracts = spark.createDataFrame([("C", "A", dt.date(2025, 1, 1), None, 4.0, "fixed", 50.0, "fixed_as_produced", 2.0, None)], TERMS)
    changes = _changes(spark, [("2026-01-01 12:00", None, 4000.0, None), ("2026-01-01 12:00", 2, 8000.0, 4000.0),
                               ("2026-01-01 12:15", 2, 5.0, 5.0), ("2026-01-01 12:30", 3, 0.0, None)])
    tradeable = spark.createDataFrame([("A", ts("2026-01-01 12:00"), 12000.0)], "asset_id string, delivery_start timestamp, forecast_kw double")
    prices = spark.createDataFrame([(ts("2026-01-01 12:00"), 30.0, 99.0)], "delivery_start timestamp, short_price double, long_price double")
    vwap = spark.createDataFrame([], "delivery_start timestamp, vwap_eur_mwh double")
    rows = rev.settlement_corrections(changes, contracts, vwap, tradeable, prices).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2026, 1, 2), "C", "2026-01", 1, 1.0, 50.0, 2.0, -30.0)]


def test_issued_versions_stay_and_numbers_go_on(spark):
    schema = ("contract_id string, month string, version int, as_of date, energy_mwh double, net_eur double, vat_eur double, "
              "gross_eur double, status string, change_eur double")
    row = lambda c, v, day, net, change: (c, "2026-01", v, dt.date(2026, 1, day), 1.0, net, 0.0, net, "ok", change)
    issued = spark.createDataFrame([row("C", 1, 2, 10.0, None), row("C", 2, 3, 12.0, 2.0), row("D", 1, 3, 7.0, None)], schema)
    # the first version of C would be another today, and C has two later states of which one changes nothing
    computed = spark.createDataFrame([row("C", 1, 2, 9.0, None), row("C", 2, 4, 12.0, 3.0), row("C", 3, 5, 15.0, 3.0),
                                      row("D", 1, 3, 7.0, None), row("E", 1, 2, 1.0, None), row("E", 2, 5, 2.0, 1.0)], schema)
    new = rev.versions_to_issue(issued, computed)
    assert sorted(map(tuple, new.collect())) == [row("C", 3, 5, 15.0, 3.0), row("E", 1, 2, 1.0, None), row("E", 2, 5, 2.0, 1.0)]
    assert rev.versions_to_issue(issued.unionByName(new), computed).count() == 0
    assert rev.versions_to_issue(issued.limit(0), computed).count() == 6


def test_terms_renegotiated_later_leave_earlier_settlements(spark):
    """2 MWh on one January day and 1 MWh in February; a later file raises the price, and a third ends the contract in January."""
    def listed(day, **terms):
        return {"source_file": f"asset_contracts_202601{day}_050000.csv", "contract_id": "C", "asset_id": "A", "price_model": "fixed",
                "price": 40.0, "fee_model": "fixed_for_capacity", "fee": 3.0, "capacity": 2.0, "contract_begin": dt.date(2026, 1, 1)} | terms
    snapshots = frame(spark, "contract_snapshots", [listed("05"), listed("12", price=50.0), listed("13", price=50.0),
                                                    listed("19", price=50.0, contract_end=dt.date(2026, 1, 31))])
    infeed = spark.createDataFrame([("A", ts(t), 4000.0) for t in ("2026-01-02 10:00", "2026-01-02 10:15", "2026-02-02 10:00")],
                                   "asset_id string, delivery_start timestamp, best_kw double")
    vwap = spark.createDataFrame([], "delivery_start timestamp, vwap_eur_mwh double")
    history = rev.terms_history(snapshots)
    rows = sorted((r.valid_from.day, r.month, r.energy_mwh, r.payout_eur, r.net_eur, r.change_eur)
                  for r in rev.renegotiation_impact(infeed, history, vwap).collect())
    assert rows == [(5, "2026-01", 2.0, 80.0, 74.0, None), (5, "2026-02", 1.0, 40.0, 34.0, None),
                    (12, "2026-01", 2.0, 100.0, 94.0, 20.0), (12, "2026-02", 1.0, 50.0, 44.0, 10.0),
                    (19, "2026-01", 2.0, 100.0, 94.0, 0.0), (19, "2026-02", 0.0, 0.0, 0.0, -44.0)]
    for as_of, net in (("2026-01-06 00:00:00", 74.0), ("2026-01-12 05:00:00", 94.0)):
        known = inv.contract_slots(infeed, rev.terms_known(history, as_of), vwap)
        assert {r.month: r.net_eur for r in inv.monthly_invoices(known).collect()}["2026-01"] == net


def test_an_asset_goes_to_its_one_owner_only(spark):
    def listed(day, asset, owner):
        return {"source_file": f"technical_data_2026-01-{day}T050000Z.json", "asset_id": asset, "owner": owner and (owner,)}
    snapshots = frame(spark, "asset_snapshots", [
        listed("01", "A", "Old"), listed("02", "A", "New"), listed("02", "A", None), listed("01", "B", "Kept"), listed("02", "C", "x"),
        listed("02", "C", "X"), listed("01", "D", "Was"), listed("02", "D", "  "), listed("02", "E", None)])
    infeed = spark.createDataFrame([(a, ts(t), 4000.0, s, s == "redispatch") for a in "ABCDEF" for t, s in
                                    (("2026-01-01 22:45", "final"), ("2026-01-01 23:00", "redispatch"))],
                                   "asset_id string, delivery_start timestamp, best_kw double, data_source string, is_curtailed boolean")
    owners = packages.asset_owners(snapshots)
    rows = sorted(map(tuple, packages.owner_production(infeed, owners).collect()))
    days = [(dt.date(2026, 1, 1), 1, 1.0, 1, 0), (dt.date(2026, 1, 2), 1, 1.0, 0, 1)]
    assert rows == [(o, a, *d) for o, a in (("Kept", "B"), ("New", "A")) for d in days]
    assert sorted(map(tuple, packages.withheld_assets(infeed, owners).collect())) == [
        ("C", "several_owners", 2.0), ("D", "no_owner", 2.0), ("E", "no_owner", 2.0), ("F", "not_listed", 2.0)]


def test_backtest_sells_the_forecast_and_trades_its_revisions(spark):
    """8 MW sold at 50, then 4 MW bought back at 100; the third version comes after the last step."""
    slot = ts("2026-01-01 12:00")
    points = spark.createDataFrame(
        [("A", slot, ts("2026-01-01 08:00"), 6000.0, ts("2026-01-01 08:00")), ("B", slot, ts("2026-01-01 08:00"), 1.0, ts("2026-01-01 08:00")),
         ("B", slot, ts("2026-01-01 08:00"), 2000.0, ts("2026-01-01 08:05")), ("A", slot, ts("2026-01-01 10:00"), 2000.0, ts("2026-01-01 10:00")),
         ("A", slot, ts("2026-01-01 11:45"), 3000.0, ts("2026-01-01 11:45")), ("A", slot, ts("2026-01-01 12:00"), 9000.0, ts("2026-01-01 12:00")),
         ("A", ts("2026-01-01 12:15"), ts("2026-01-01 12:15"), 9.0, ts("2026-01-01 12:15"))],
        "asset_id string, delivery_start timestamp, version timestamp, forecast_kw double, fetched_at timestamp")
    trade = lambda i, at, mw, price: {"trade_id": i, "delivery_start": slot, "delivery_end": ts("2026-01-01 12:15"), "volume_mw": mw,
                                      "price_eur_mwh": price, "executed_at": ts(f"2026-01-01 {at}")}
    trades = frame(spark, "market_trades", [trade(1, "09:01", 1.0, 40.0), trade(2, "09:14", 1.0, 60.0), trade(3, "10:00", 1.0, 100.0),
                                            trade(4, "11:30", 0.0, 7.0), trade(5, "12:00", 1.0, 5.0)])
    rows = {r.delivery_start: tuple(r)[1:] for r in backtest.forecast_trading(points, trades).collect()}
    assert rows == {slot.replace(tzinfo=None): (2, 3.0, 0.0, 1.0, 1.25), dt.datetime(2026, 1, 1, 12, 15): (0, 0.0, 0.0, 0.0, 0.0)}
