"""Jobs that compute a stage and save its tables.

Each job takes the folder of landed inputs and an output folder, writes its
tables below ``<out>/<job>/`` and returns ``{table name: path}``. Slot tables
are partitioned by local delivery date and written with dynamic partition
overwrite, so a rerun for some dates replaces only those dates. Downstream
jobs of the settlement run read these saved tables, which also cuts lineage
between stages.

A run limited to some dates covers exactly these dates in every table, whatever
earlier runs left in the folder. Results that are not kept by date, such as
invoices, go to a table of their own for each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import local_date
from slotwise.operators import (
    forecast as fc,
    imbalance as imb,
    infeed as inf,
    invoicing as inv,
    packages as pk,
    reporting as rep,
    revisions as rev,
    trading as tr,
)
from slotwise.plans import queries as Q
from slotwise.schemas import RESULTS
from slotwise.session import MARKET_TZ, work_dir
from slotwise.sources import forecasts as src_fc
from slotwise.sources import imbalance as src_imb
from slotwise.sources import grid, invoice_inputs, live
from slotwise.sources.files import read_result
from slotwise.sources import trades as src_tr
from slotwise.sources.sinks import write_csv, write_json, write_table, write_text
from slotwise.sources.tables import is_folder, read_table
from slotwise.streaming.log import ChangeLog

#: Optional (first, last) local delivery dates a run is limited to, inclusive.
DeliveryRange = tuple | None


def _within(df: DataFrame, days: DeliveryRange) -> DataFrame:
    """Rows delivered on the local dates of the range.

    The dates become bounds on ``delivery_start`` itself, so that a filter put
    right after a read reaches the scan.
    """
    first, last = days or (None, None)
    start = lambda day, more: F.to_utc_timestamp(F.date_add(F.lit(str(day)).cast("date"), more).cast("timestamp"), MARKET_TZ)
    if first is not None:
        df = df.filter(F.col("delivery_start") >= start(first, 0))
    if last is not None:
        df = df.filter(F.col("delivery_start") < start(last, 1))
    return df


def _by_date(df: DataFrame, days: DeliveryRange = None) -> DataFrame:
    return _within(df, days).withColumn("delivery_date", local_date("delivery_start"))


def _save(df: DataFrame, path: str, by_date: bool = False, days: DeliveryRange = None) -> str:
    """Save a stage; slot tables go by local delivery date, limited to ``days``.

    With dynamic partition overwrite, a run over some dates replaces exactly
    those dates and leaves the rest of the saved table as it was.
    """
    if by_date:
        return write_table(_by_date(df, days), path, partition_by="delivery_date")
    return write_table(df, path)


def _read(spark: SparkSession, path: str, days: DeliveryRange = None) -> DataFrame:
    """A saved slot table, limited to the run's dates."""
    df = _within(read_result(spark, path, RESULTS[path.rsplit("/", 1)[-1]]), days)
    return df if path.endswith("/tape") else df.drop("delivery_date")


def _result(out: str, job: str, table: str, days: DeliveryRange) -> str:
    """Where a result that is not kept by date goes."""
    return f"{out}/{job}/{table}" + (f"_{days[0] or 'start'}_{days[1] or 'end'}" if days else "")


def forecast_job(spark, base, out, days=None) -> dict:
    """Long forecast table, quarantine, latest asset forecast and portfolio forecast."""
    env = read_table(spark, base, "forecast_envelopes")
    at = f"{out}/forecast_job"
    p = {"forecast_points": _save(src_fc.forecast_points(env), f"{at}/forecast_points", True, days),
         "forecast_quarantine": _save(src_fc.quarantined_envelopes(env), f"{at}/forecast_quarantine")}
    p["asset_forecast"] = _save(fc.latest_forecast(_read(spark, p["forecast_points"], days)), f"{at}/asset_forecast", True, days)
    p["portfolio_forecast"] = _save(fc.portfolio_forecast(_read(spark, p["asset_forecast"], days)),
                                    f"{at}/portfolio_forecast", True, days)
    return p


def live_ingest_job(spark, base, out, days=None) -> dict:
    """Quarantined files and samples, clean samples and the resampled table."""
    files = read_table(spark, base, "live_files")
    samples = live.live_samples(files).withColumnRenamed("ts", "delivery_start")
    p = {"samples": _save(samples, f"{out}/live_ingest_job/samples", True, days)}
    saved = _read(spark, p["samples"], days).withColumnRenamed("delivery_start", "ts")
    return p | {
        "live_quarantine": _save(live.audit_live_files(files), f"{out}/live_ingest_job/live_quarantine"),
        "sample_quarantine": _save(live.quarantined_samples(files).withColumnRenamed("ts", "delivery_start"),
                                   f"{out}/live_ingest_job/sample_quarantine", True, days),
        "resampled": _save(live.resample_samples(saved), f"{out}/live_ingest_job/resampled", True, days),
    }


def coded_infeed_job(spark, base, out, days=None) -> dict:
    """Coded infeed per asset, portfolio rollup and the metrics bundle as JSON."""
    latest = _read(spark, f"{out}/forecast_job/asset_forecast", days)
    measured = _read(spark, f"{out}/live_ingest_job/resampled", days)
    coded = inf.coded_best_of_infeed(measured, latest)
    p = {"asset_infeed": _save(coded, f"{out}/coded_infeed_job/asset_infeed", True, days)}
    saved = _read(spark, p["asset_infeed"], days)
    p["portfolio_infeed"] = _save(inf.portfolio_infeed(saved), f"{out}/coded_infeed_job/portfolio_infeed", True, days)
    p["metrics"] = write_json(inf.infeed_metrics(saved, _read(spark, p["portfolio_infeed"], days)),
                              _result(out, "coded_infeed_job", "metrics", days))
    return p


def best_of_infeed_job(spark, base, out, days=None) -> dict:
    """Priority best-of-infeed per asset and slot, saved by delivery date."""
    latest = _read(spark, f"{out}/forecast_job/asset_forecast", days)
    measured = _read(spark, f"{out}/live_ingest_job/resampled", days)
    rows = inf.priority_best_of_infeed(Q.stage_asset_readings(spark, base), measured, latest,
                                       Q.stage_curtailed(spark, base))
    return {"best_of_infeed": _save(rows, f"{out}/best_of_infeed_job/best_of_infeed", True, days)}


def best_of_infeed_history_job(spark, base, out, days=None) -> dict:
    """Every best estimate since delivery began with its period, saved by delivery date, to reproduce reports as of their time."""
    return {"history": _save(Q.best_of_infeed_history(spark, base), f"{out}/best_of_infeed_history_job/history", True, days)}


def trading_job(spark, base, out, days=None) -> dict:
    """Per-book metrics, prepared trades and totals (JSON)."""
    prepared = Q.stage_prepared_trades(spark, base)
    p = {"prepared_trades": _save(prepared, f"{out}/trading_job/prepared_trades", True, days)}
    saved = _read(spark, p["prepared_trades"], days)
    p["books"] = _save(tr.trading_by_book(saved), _result(out, "trading_job", "books", days))
    p["totals"] = write_json(tr.trading_totals(saved), _result(out, "trading_job", "totals", days))
    return p


def pnl_vwap_job(spark, base, out, days=None) -> dict:
    """PnL and VWAP series of own trades beside the market VWAP, and what re-trading earned."""
    prepared = _read(spark, f"{out}/trading_job/prepared_trades", days)
    tape = _read(spark, f"{out}/market_job/tape", days)
    series = tr.pnl_vwap(tr.split_trades(prepared), tr.split_market(tape))
    return {"pnl_vwap": _save(series, f"{out}/pnl_vwap_job/pnl_vwap", True, days),
            "round_trips": _save(tr.round_trip_pnl(prepared), f"{out}/pnl_vwap_job/round_trips", True, days)}


def market_job(spark, base, out, days=None) -> dict:
    """Public tape, merged by trade id into what earlier exports saved, and its VWAP per slot."""
    path = f"{out}/market_job/tape"
    tape = src_tr.market_tape(_within(read_table(spark, base, "market_trades"), days))
    if is_folder(spark, path):
        touched = tape.select("delivery_date").distinct()
        before = _read(spark, path, None).join(touched, "delivery_date", "left_semi")
        work_dir(spark)  # the merged rows are cut loose from the folder that they replace
        tape = tape.unionByName(before).dropDuplicates(["trade_id"]).checkpoint()
    p = {"tape": write_table(tape, path, partition_by="delivery_date")}
    saved = _read(spark, path, days)
    p["vwap"] = _save(tr.vwap_series(tr.split_market(saved)), f"{out}/market_job/vwap", True, days)
    return p


def imbalance_cost_job(spark, base, out, days=None) -> dict:
    """Imbalance cost per asset and slot, totals per asset and portfolio, and the pooled portfolio per slot."""
    points = _read(spark, f"{out}/forecast_job/forecast_points", days)
    infeed = _read(spark, f"{out}/best_of_infeed_job/best_of_infeed", days)
    costs = imb.imbalance_cost(fc.tradeable_forecast(points), infeed, Q.stage_effective_prices(spark, base))
    p = {"imbalance_cost": _save(costs, f"{out}/imbalance_cost_job/imbalance_cost", True, days)}
    saved = _read(spark, p["imbalance_cost"], days)
    p["imbalance_totals"] = _save(imb.imbalance_totals(saved), _result(out, "imbalance_cost_job", "imbalance_totals", days))
    pooled = imb.pooled_imbalance(saved, Q.stage_effective_prices(spark, base))
    p["pooled_imbalance"] = _save(pooled, f"{out}/imbalance_cost_job/pooled_imbalance", True, days)
    return p


def redispatch_compensation_job(spark, base, out, days=None) -> dict:
    """Compensation per curtailed asset slot, its claims by month, and the slots that can't be claimed yet."""
    latest = _read(spark, f"{out}/forecast_job/asset_forecast", days)
    prices = Q.compensation_prices_ingest(spark, base)
    comp = inv.redispatch_compensation(Q.stage_curtailed(spark, base), latest, prices)
    at = "redispatch_compensation_job"
    p = {"compensation": _save(comp, f"{out}/{at}/compensation", True, days)}
    saved = _read(spark, p["compensation"], days)
    return p | {"claims": write_table(inv.redispatch_claims(saved), _result(out, at, "claims", days), partition_by="month"),
                "not_claimed": _save(saved.where("compensation_eur is null"), f"{out}/{at}/not_claimed", True, days)}


def flat_invoice_job(spark, base, out, days=None, invoice_date=None) -> dict:
    """Flat invoices as JSON lines and as CSV with a header."""
    infeed = _read(spark, f"{out}/best_of_infeed_job/best_of_infeed", days)
    latest = _read(spark, f"{out}/forecast_job/asset_forecast", days)
    events = _within(invoice_inputs.redispatch_events(read_table(spark, base, "redispatch_events")), days)
    invoices = inv.flat_invoices(Q.stage_tariffs(spark, base), infeed, inv.redispatch_payout(events, latest),
                                 invoice_date)
    p = {"invoices_json": write_json(invoices, _result(out, "flat_invoice_job", "invoices_json", days))}
    p["invoices_csv"] = write_csv(spark.read.json(p["invoices_json"], schema=invoices.schema),
                                  _result(out, "flat_invoice_job", "invoices_csv", days))
    return p


def monthly_invoice_job(spark, base, out, days=None) -> dict:
    """Invoice of each contract and month with its lines, the marketer's margin, and the market value of each asset's output."""
    infeed = _read(spark, f"{out}/best_of_infeed_job/best_of_infeed", days)
    costs = _read(spark, f"{out}/imbalance_cost_job/imbalance_cost", days).select("asset_id", "delivery_start", "cost_eur")
    slots = inv.contract_slots(infeed.join(costs, ["asset_id", "delivery_start"], "left"), Q.stage_contract_register(spark, base),
                               _read(spark, f"{out}/market_job/vwap", days),
                               _read(spark, f"{out}/redispatch_compensation_job/compensation", days), keep=("cost_eur",))
    tables = {"invoices": inv.monthly_invoices(slots), "lines": inv.invoice_lines(slots), "margins": inv.contract_margins(slots),
              "market_values": tr.capture_prices(infeed, _read(spark, f"{out}/market_job/vwap", days))}
    return {name: write_table(df, _result(out, "monthly_invoice_job", name, days), partition_by="month") for name, df in tables.items()}


def invoice_versions_job(spark, base, out, days=None) -> dict:
    """Issue a version of each monthly invoice that meter files have changed; issued versions stay as they are.

    Also saved is what each file date changed, and each contract month under
    every version of its terms.
    """
    infeed = _read(spark, f"{out}/best_of_infeed_job/best_of_infeed", days)
    without_meters = inf.apply_priority(infeed.withColumn("final_kw", F.lit(None).cast("double"))).where("best_kw is not null")
    meters, snapshots = read_table(spark, base, "meter_readings"), read_table(spark, base, "contract_snapshots")
    changes = rev.infeed_changes(_within(rev.reading_history(meters, snapshots), days), without_meters)
    contracts, vwap = Q.stage_contract_register(spark, base), _read(spark, f"{out}/market_job/vwap", days)
    computed = rev.invoice_versions(changes, contracts, vwap, _read(spark, f"{out}/redispatch_compensation_job/compensation", days),
                                    grid.meter_file_dates(meters))
    log = ChangeLog(_result(out, "invoice_versions_job", "versions", days),
                    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in computed.schema))
    log.write(rev.versions_to_issue(log.read_or_empty(spark).drop("_batch"), computed), log.next_batch(spark))
    tradeable = fc.tradeable_forecast(_read(spark, f"{out}/forecast_job/forecast_points", days))
    corrections = rev.settlement_corrections(changes, contracts, vwap, tradeable, Q.stage_effective_prices(spark, base))
    impact = rev.renegotiation_impact(infeed, rev.terms_history(snapshots), vwap)
    return {"versions": log.path,
            "corrections": write_table(corrections, _result(out, "invoice_versions_job", "corrections", days), partition_by="as_of"),
            "renegotiations": _save(impact, _result(out, "invoice_versions_job", "renegotiations", days))}


def owner_packages_job(spark, base, out, days=None) -> dict:
    """One folder for each asset owner with their assets' daily production, and lists of the folders and of withheld assets."""
    infeed = _read(spark, f"{out}/best_of_infeed_job/best_of_infeed", days)
    owners = pk.asset_owners(read_table(spark, base, "asset_snapshots"))
    production = pk.owner_production(infeed, owners).withColumn("package", pk.package_id())
    path = _result(out, "owner_packages_job", "packages", days)
    p = {"packages": write_table(production.repartition("package"), path, partition_by="package", keep_others=False)}
    listed = owners.where("owner_name is not null").select(pk.package_id().alias("package"), "owner_name").distinct()
    return p | {"index": _save(listed, _result(out, "owner_packages_job", "index", days)),
                "withheld": _save(pk.withheld_assets(infeed, owners), _result(out, "owner_packages_job", "withheld", days))}


def performance_report_job(spark, base, out, days=None, report_date=None) -> dict:
    """Slot and asset performance tables, portfolio JSON and the report text."""
    coded = _read(spark, f"{out}/coded_infeed_job/asset_infeed", days)
    price = tr.reference_price(_read(spark, f"{out}/trading_job/prepared_trades", days))
    slots = rep.slot_performance(coded, price, Q.asset_register(spark, base))
    p = {"slot_performance": _save(slots, f"{out}/performance_report_job/slot_performance", True, days)}
    saved = _read(spark, p["slot_performance"], days)
    p["asset_performance"] = _save(rep.asset_performance(saved), _result(out, "performance_report_job", "asset_performance", days))
    portfolio = rep.portfolio_performance(saved, price)
    p["portfolio"] = write_json(portfolio, _result(out, "performance_report_job", "portfolio", days))
    text = rep.report_text(spark.read.parquet(p["asset_performance"]), spark.read.json(p["portfolio"], schema=portfolio.schema), report_date)
    ordered = (text.withColumn("_s", F.when(F.col("section") == "overview", 0)
                               .when(F.col("section") == "financials", 1).otherwise(2))
               .orderBy("_s", "asset_id", "line_no").coalesce(1))
    p["report_text"] = write_text(ordered, "text", _result(out, "performance_report_job", "report_text", days))
    return p


def register_job(spark, base, out, days=None) -> dict:
    """Registers of assets and contracts, meter readings, and imbalance prices with the rows that can't be parsed.

    Each table is derived from all files that have landed, the newest winning,
    so loading a file twice changes nothing. Contracts are saved without their
    personal data.
    """
    prices = read_table(spark, base, "imbalance_prices")
    at = f"{out}/register_job"
    return {
        "assets": _save(Q.asset_register(spark, base), f"{at}/assets"),
        "contracts": _save(Q.contract_register_upsert(spark, base), f"{at}/contracts"),
        "meter_readings": _save(Q.meter_readings_ingest(spark, base), f"{at}/meter_readings", True, days),
        "imbalance_prices": _save(src_imb.imbalance_prices(prices), f"{at}/imbalance_prices", True, days),
        "imbalance_quarantine": _save(src_imb.quarantined_imbalance_rows(prices), f"{at}/imbalance_quarantine"),
    }


#: Jobs of a settlement run in dependency order.
JOBS = [
    ("register_job", register_job),
    ("forecast_job", forecast_job),
    ("live_ingest_job", live_ingest_job),
    ("market_job", market_job),
    ("coded_infeed_job", coded_infeed_job),
    ("best_of_infeed_job", best_of_infeed_job),
    ("best_of_infeed_history_job", best_of_infeed_history_job),
    ("trading_job", trading_job),
    ("pnl_vwap_job", pnl_vwap_job),
    ("imbalance_cost_job", imbalance_cost_job),
    ("redispatch_compensation_job", redispatch_compensation_job),
    ("flat_invoice_job", flat_invoice_job),
    ("monthly_invoice_job", monthly_invoice_job),
    ("invoice_versions_job", invoice_versions_job),
    ("owner_packages_job", owner_packages_job),
    ("performance_report_job", performance_report_job),
]
