"""Incremental merge of newly delivered meter files into a stored best-of-infeed table.

Meter files arrive a day after delivery and corrections later still. Instead
of recomputing every slot, a merge touches only the asset slots named by the
merged files:

1. the files' readings are appended to a reading log (one partition per merge);
2. per touched slot the reading of the latest file date seen wins;
3. touched rows are rebuilt from the stored live, forecast and curtailment
   values with the priority rule and appended to the table log.

The rule "latest file date wins" does not depend on merge order, and
re-merging a file appends the same readings, so the result is unchanged.

Each merge also tells which estimates it changed. A settlement ledger adds what
these changes are worth to the contract months that they belong to, so that a
correction costs no new settlement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.infeed import KEY, apply_priority, meter_assets
from slotwise.operators.invoicing import contract_slots, invoice_amounts
from slotwise.operators.revisions import priced_changes
from slotwise.sources.grid import meter_rows
from slotwise.streaming.log import ChangeLog, added_up, newest_batch

_READINGS = ("asset_id string, delivery_start timestamp, metering_point_id string, file_date date, "
             "final_kw double, file_name string, delivery_date date")
_ROWS = ("asset_id string, delivery_start timestamp, final_kw double, live_kw double, forecast_kw double, "
         "is_curtailed boolean, best_kw double, data_source string")
_ROW_COLS = [c.split(" ")[0] for c in _ROWS.split(", ")]
_FILES = "file_name string"
_MONTH = ["contract_id", "month", "asset_id", "price_model", "price", "fee_model", "fee", "fee_percent", "capacity_mw"]
_POSTING = ("contract_id string, month string, asset_id string, price_model string, price double, fee_model string, fee double, "
            "fee_percent double, capacity_mw double, energy_mwh double, slots long, no_vwap_slots long, market_value double, "
            "redispatch_eur double, redispatch_mwh double")


class BestOfInfeedStore:
    """A best-of-infeed table kept current by merging meter files."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.readings = ChangeLog(f"{self.path}/readings", _READINGS, partition_by=("delivery_date",))
        self.rows = ChangeLog(f"{self.path}/rows", f"{_ROWS}, previous_kw double, delivery_date date", partition_by=("delivery_date",),
                              combine=newest_batch(*KEY))
        self.files = ChangeLog(f"{self.path}/merged_files", _FILES)

    def initialize(self, rows_without_meters: DataFrame, curtailed: DataFrame) -> None:
        """Store the table computed without meter data and the curtailed slots."""
        (rows_without_meters.select(*_ROW_COLS).withColumn("delivery_date", F.to_date("delivery_start"))
         .write.mode("overwrite").partitionBy("delivery_date").parquet(f"{self.path}/base"))
        (curtailed.select(*KEY).distinct().withColumn("delivery_date", F.to_date("delivery_start"))
         .write.mode("overwrite").partitionBy("delivery_date").parquet(f"{self.path}/curtailed"))

    def merge(self, spark: SparkSession, meter_readings: DataFrame, contracts: DataFrame) -> int:
        """Merge the raw meter lines of one or more files; returns the merge number.

        Every table of the store is partitioned by UTC delivery date, and a
        merge reads only the dates its files deliver to.
        """
        batch = self.files.next_batch(spark)
        new = (meter_rows(meter_readings)
               .filter(F.col("value_kw").isNotNull() & F.col("delivery_start").isNotNull())
               .join(meter_assets(contracts), "metering_point_id")
               .select("asset_id", "delivery_start", "metering_point_id", "file_date",
                       F.col("value_kw").alias("final_kw"), "file_name",
                       F.to_date("delivery_start").alias("delivery_date"))).persist()
        self.readings.write(new, batch)
        dates = [r[0] for r in new.select("delivery_date").distinct().collect()]
        touched = new.select(*KEY).distinct()
        latest = (self.readings.read_or_empty(spark).filter(F.col("delivery_date").isin(dates))
                  .join(touched, KEY, "left_semi")
                  .groupBy(*KEY).agg(F.max(F.struct("file_date", "final_kw")).alias("r"))
                  .select(*KEY, F.col("r.final_kw").alias("final_kw")))
        stored = (self.table(spark, dates).join(touched, KEY, "left_semi")
                  .select(*KEY, "live_kw", "forecast_kw", "is_curtailed", F.col("best_kw").alias("previous_kw")))
        flags = (spark.read.parquet(f"{self.path}/curtailed").filter(F.col("delivery_date").isin(dates))
                 .select(*KEY).withColumn("flag", F.lit(True)))
        rebuilt = (latest.join(stored, KEY, "left").join(flags, KEY, "left")
                   .withColumn("is_curtailed", F.coalesce("is_curtailed", "flag", F.lit(False)))
                   .drop("flag"))
        self.rows.write(apply_priority(rebuilt, "previous_kw").withColumn("delivery_date", F.to_date("delivery_start")), batch)
        self.files.write(meter_readings.select("file_name").distinct(), batch)
        new.unpersist()
        return batch

    def table(self, spark: SparkSession, dates: list | None = None) -> DataFrame:
        """Current table (or its given UTC dates): base rows overlaid with the newest rebuilt row per key."""
        base = spark.read.parquet(f"{self.path}/base")
        rows = self.rows.read_or_empty(spark)
        if dates is not None:
            base = base.filter(F.col("delivery_date").isin(dates))
            rows = rows.filter(F.col("delivery_date").isin(dates))
        base = base.select(*_ROW_COLS).withColumn("_batch", F.lit(-1).cast("long"))
        payload = [c for c in _ROW_COLS if c not in KEY]
        best = F.max_by(F.struct(*payload), F.col("_batch")).alias("r")
        return (base.unionByName(rows.select(*_ROW_COLS, "_batch")).groupBy(*KEY).agg(best)
                .select(*KEY, *[F.col(f"r.{c}").alias(c) for c in payload]))

    def changes(self, spark: SparkSession, batch: int) -> DataFrame:
        """What a merge changed: asset_id, delivery_start, best_kw, previous_kw (null if the slot had no value)."""
        rows = self.rows.read_or_empty(spark).filter(F.col("_batch") == batch)
        return rows.filter(~F.col("best_kw").eqNullSafe(F.col("previous_kw"))).select(*KEY, "best_kw", "previous_kw")

    def merged_files(self, spark: SparkSession) -> DataFrame:
        return self.files.read_or_empty(spark).select("file_name").distinct()


class SettlementLedger:
    """Monthly invoices kept current by posting changes of the best estimate."""

    def __init__(self, path: str):
        self.postings = ChangeLog(f"{path.rstrip('/')}/postings", _POSTING, combine=added_up(*_MONTH))

    def post(self, changes: DataFrame, batch: int, contracts: DataFrame, vwap: DataFrame, compensation: DataFrame) -> None:
        """Add the worth of ``changes`` to the contract months that they touch; posting a batch again replaces it."""
        slots = contract_slots(changes, contracts, vwap, compensation, keep=("previous_kw",))
        self.postings.write(priced_changes(slots).select(*[c.split(" ")[0] for c in _POSTING.split(", ")]), batch)

    def invoices(self, spark: SparkSession) -> DataFrame:
        """The current invoice of each contract and month."""
        return invoice_amounts(added_up(*_MONTH)(self.postings.read_or_empty(spark)))


def merge_meter_files(spark: SparkSession, inputs: dict[str, DataFrame], out: str) -> dict:
    """Merge meter files that have not been merged yet, and post what they changed to the invoices.

    ``inputs`` are meter_readings, contract_snapshots, and, as tables by slot or
    contract: without_meters (the estimate before any meter file), curtailed,
    contracts, vwap and compensation. A run that was stopped is made up for by
    the next one. Returns the store and the ledger.
    """
    store, ledger = BestOfInfeedStore(f"{out}/infeed"), SettlementLedger(f"{out}/ledger")
    terms = [inputs[name] for name in ("contracts", "vwap", "compensation")]
    posted = ledger.postings.next_batch(spark)
    if not posted:
        store.initialize(inputs["without_meters"], inputs["curtailed"])
        before = spark.read.parquet(f"{store.path}/base").select(*KEY, "best_kw", F.lit(None).cast("double").alias("previous_kw"))
        ledger.post(before, 0, *terms)
    merged = store.files.read_or_empty(spark).select("file_name").distinct()
    new = inputs["meter_readings"].join(merged, "file_name", "left_anti").select(*inputs["meter_readings"].columns)
    if not new.isEmpty():
        store.merge(spark, new, inputs["contract_snapshots"])
    for batch in range(max(posted - 1, 0), store.files.next_batch(spark)):
        ledger.post(store.changes(spark, batch), batch + 1, *terms)
    return {"store": store, "ledger": ledger}
