"""Saved jobs, the resumable settlement run and the incremental meter merge."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from slotwise.plans import queries as Q
from slotwise.plans.merge import BestOfInfeedStore, merge_meter_files
from slotwise.plans.settlement import settlement_run
from slotwise.operators import infeed as inf
from slotwise.sources.grid import METER_FILE
from slotwise.functions import file_pattern
from slotwise.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_settlement_run_saves_tables_and_resumes(spark, scratch):
    base = data_dir("sf0.001")
    out = os.path.join(scratch, "run")
    first = settlement_run(spark, base, out, stop_after="best_of_infeed_job").collect()
    assert {r.status for r in first} == {"ran"}
    second = settlement_run(spark, base, out).collect()
    done = {r.job for r in second if r.status == "skipped"}
    assert {"register_job", "forecast_job", "live_ingest_job", "market_job", "coded_infeed_job", "best_of_infeed_job"} == done
    saved = spark.read.parquet(f"{out}/best_of_infeed_job/best_of_infeed").drop("delivery_date")
    expected = Q.best_of_infeed_job(spark, base)
    assert saved.exceptAll(expected.select(*saved.columns)).count() == 0
    assert expected.exceptAll(saved.select(*expected.columns)).count() == 0
    text = spark.read.text(f"{out}/performance_report_job/report_text").collect()
    assert text[0].value.startswith("PORTFOLIO PERFORMANCE REPORT")
    invoices = spark.read.option("header", True).csv(f"{out}/flat_invoice_job/invoices_csv")
    assert "total_gross" in invoices.columns and invoices.count() > 0


def test_meter_merge_in_any_order_equals_best_of_infeed_job(spark, scratch):
    base = data_dir("odd")
    store = BestOfInfeedStore(os.path.join(scratch, "store"))
    empty = Q.stage_asset_readings(spark, base).limit(0)
    curtailed = Q.stage_curtailed(spark, base)
    store.initialize(inf.priority_best_of_infeed(empty, Q.stage_measured(spark, base),
                                                 Q.stage_latest_forecast(spark, base), curtailed), curtailed)
    meters = read_table(spark, base, "meter_readings")
    contracts = read_table(spark, base, "contract_snapshots")
    days = sorted({r[0] for r in meters.select(file_pattern("file_name", METER_FILE, 2)).collect()}, reverse=True)
    for day in days + days[:2]:
        store.merge(spark, meters.filter(file_pattern("file_name", METER_FILE, 2) == day), contracts)
    merged = store.table(spark)
    expected = Q.best_of_infeed_job(spark, base)
    cols = sorted(expected.columns)
    assert_same_rows([r.asDict() for r in merged.collect()], [r.asDict() for r in expected.collect()], cols)
    names = {r.file_name for r in store.merged_files(spark).collect()}
    assert names == {r.file_name for r in meters.select("file_name").distinct().collect()}
    assert merged.filter(F.col("data_source") == "final").count() > 0


def test_ranged_runs_replace_only_their_dates(spark, scratch):
    base = data_dir("sf0.001")
    out = os.path.join(scratch, "ranged")
    settlement_run(spark, base, out, first_day="2026-03-29", last_day="2026-03-29", stop_after="best_of_infeed_job")
    path = f"{out}/best_of_infeed_job/best_of_infeed"
    days = {r.delivery_date.isoformat() for r in spark.read.parquet(path).select("delivery_date").distinct().collect()}
    assert days == {"2026-03-29"}
    settlement_run(spark, base, out, first_day="2026-03-30", last_day="2026-03-30", stop_after="best_of_infeed_job")
    saved = spark.read.parquet(path)
    days = {r.delivery_date.isoformat() for r in saved.select("delivery_date").distinct().collect()}
    assert days == {"2026-03-29", "2026-03-30"}
    expected = Q.best_of_infeed_job(spark, base).withColumn(
        "delivery_date", F.to_date(F.from_utc_timestamp("delivery_start", "Europe/Berlin")))
    expected = expected.filter(F.col("delivery_date").isin("2026-03-29", "2026-03-30"))
    assert saved.exceptAll(expected.select(*saved.columns)).count() == 0
    assert expected.exceptAll(saved.select(*expected.columns)).count() == 0


def _invoices(spark, out, day):
    path = f"{out}/flat_invoice_job/invoices_json_{day}_{day}"
    return sorted((r.asset_id, r.production_mwh, r.redispatch_payout or 0.0) for r in spark.read.json(path).collect())


def test_ranges_in_one_folder_settle_as_if_alone(spark, scratch):
    base, days = data_dir("sf0.001"), ("2026-03-29", "2026-03-30")
    together = os.path.join(scratch, "together")
    for day in days:
        settlement_run(spark, base, together, first_day=day, last_day=day)
    alone = os.path.join(scratch, "alone")
    settlement_run(spark, base, alone, first_day=days[1], last_day=days[1])
    assert _invoices(spark, together, days[1]) == _invoices(spark, alone, days[1])
    assert _invoices(spark, together, days[0]) != _invoices(spark, together, days[1])
    for job, table in (("trading_job", "books"), ("imbalance_cost_job", "imbalance_totals"), ("monthly_invoice_job", "invoices"),
                       ("monthly_invoice_job", "margins"), ("performance_report_job", "asset_performance"),
                       ("invoice_versions_job", "versions"), ("owner_packages_job", "packages")):
        both = [spark.read.parquet(f"{out}/{job}/{table}_{days[1]}_{days[1]}") for out in (together, alone)]
        assert_same_rows(*[[r.asDict() for r in df.collect()] for df in both], both[0].columns)


def test_a_range_without_any_data_runs_through(spark, scratch):
    rows = settlement_run(spark, data_dir("sf0.001"), os.path.join(scratch, "empty"), first_day="2031-01-01", last_day="2031-01-01").collect()
    assert {r.job for r in rows} >= {"performance_report_job", "owner_packages_job", "invoice_versions_job"}


def test_saved_packages_and_versions(spark, scratch):
    base, out = data_dir("odd"), os.path.join(scratch, "run")
    settlement_run(spark, base, out)
    packages = [d for d in os.listdir(f"{out}/owner_packages_job/packages") if d.startswith("package=")]
    alone = [spark.read.parquet(f"{out}/owner_packages_job/packages/{d}") for d in packages]
    assert all(df.select("owner_name").distinct().count() == 1 for df in alone)
    assert set(alone[0].columns) == {"owner_name", "asset_id", "local_date", "slots", "energy_mwh", "metered_slots", "curtailed_slots"}
    withheld = spark.read.parquet(f"{out}/owner_packages_job/withheld").agg(F.coalesce(F.sum("energy_mwh"), F.lit(0.0))).first()[0]
    given = spark.read.parquet(f"{out}/owner_packages_job/packages").agg(F.sum("energy_mwh")).first()[0]
    total = Q.best_of_infeed_job(spark, base).agg(F.sum(F.col("best_kw") / 4000)).first()[0]
    assert abs(given + withheld - total) < 1e-6
    versions = spark.read.parquet(f"{out}/invoice_versions_job/versions")
    expected = Q.invoice_versions_job(spark, base)
    assert_same_rows([r.asDict() for r in versions.collect()], [r.asDict() for r in expected.collect()], expected.columns)
    from slotwise.plans.jobs import invoice_versions_job
    invoice_versions_job(spark, base, out)
    assert spark.read.parquet(f"{out}/invoice_versions_job/versions").count() == versions.count()


def test_a_correction_of_one_slot_rewrites_one_contract_month(spark, scratch):
    base, out = data_dir("odd"), os.path.join(scratch, "merged")
    meters = read_table(spark, base, "meter_readings").cache()
    inputs = {"contract_snapshots": read_table(spark, base, "contract_snapshots"), "without_meters": Q.stage_without_meters(spark, base).cache(),
              "curtailed": Q.stage_curtailed(spark, base).cache(), "contracts": Q.stage_contract_register(spark, base).cache(),
              "vwap": Q.stage_market_vwap(spark, base).cache(), "compensation": Q.stage_compensation(spark, base).cache()}
    last = meters.agg(F.max(file_pattern("file_name", METER_FILE, 2))).first()[0]
    arrived = [meters.filter(file_pattern("file_name", METER_FILE, 2) < last), meters]
    for readings in arrived + arrived[:1]:
        done = merge_meter_files(spark, inputs | {"meter_readings": readings}, out)
    expected = Q.monthly_invoice_job(spark, base).drop("energy_mwh")
    assert_same_rows([r.asDict() for r in done["ledger"].invoices(spark).collect()], [r.asDict() for r in expected.collect()], expected.columns)
    # a made-up correction: one slot of one meter delivers 1 MWh more
    slot = meters.filter(F.col("value_kw").isNotNull()).orderBy(F.desc("file_name")).first()
    meter = slot.file_name.rsplit("_", 1)[0]
    correction = spark.createDataFrame([(f"{meter}_20270101.csv", slot.delivery_start, slot.value_kw + 4000.0)], meters.schema)
    before = {(r.contract_id, r.month): r.energy_mwh for r in done["ledger"].invoices(spark).collect()}
    merge_meter_files(spark, inputs | {"meter_readings": correction}, out)
    postings = spark.read.parquet(f"{out}/ledger/postings")
    posted = postings.filter(F.col("_batch") == postings.agg(F.max("_batch")).first()[0]).collect()
    assert len(posted) == 1 and abs(posted[0].energy_mwh - 1.0) < 1e-9 and posted[0].slots == 0
    after = {(r.contract_id, r.month): r.energy_mwh for r in done["ledger"].invoices(spark).collect()}
    assert {k for k in after if abs(after[k] - before[k]) > 1e-9} == {(posted[0].contract_id, posted[0].month)}
