"""Live measurement streams: quarantine bad files and keep slot means current.

A file's copies can arrive more than once and later copies replace earlier
ones, which a running sum cannot retract. Each micro-batch therefore logs, per
file copy, its rejection reason or its per-slot partial sums (sum of kW and
sample count), a few rows per file. The slots the batch touches are then
recomputed from the current copies in the log and upserted, so the table
always equals the batch result, whatever the arrival order, restarts or
repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import live_asset_id, slot_floor
from slotwise.sources.live import audit_live_files, latest_copy, samples_of, valid_copies
from slotwise.sources.tables import stream_table
from slotwise.streaming.log import FOLD_AFTER, ChangeLog, newest_batch, run_available

_PARTIALS = ("file_name string, arrived_at timestamp, reason string, asset_id string, "
             "delivery_start timestamp, kw_sum double, samples long, dates array<date>, "
             "delivery_date date, bucket int")

_SLOTS = "asset_id string, delivery_start timestamp, kw_sum double, samples long"

#: Hash buckets of file names that hold the per-copy marker rows.
MARKER_BUCKETS = 64


def _name_bucket() -> F.Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(MARKER_BUCKETS)).cast("int")


def file_partials(files: DataFrame) -> DataFrame:
    """Per file copy: its rejection reason, or its per-slot sums of valid samples.

    Valid copies with the same name and arrival time collapse to one, chosen like the
    batch ingest does, so an exact duplicate is never summed twice.
    """
    rejected = (audit_live_files(files, "arrived_at")
                .select("file_name", "arrived_at", "reason", "asset_id", F.lit(None).cast("timestamp").alias("delivery_start"),
                        F.lit(None).cast("double").alias("kw_sum"), F.lit(None).cast("long").alias("samples")))
    copies = (valid_copies(files).groupBy("file_name", "arrived_at").agg(latest_copy().alias("c"))
              .select("file_name", "arrived_at", F.col("c.key").alias("key"), F.col("c.values").alias("values")))
    valid = (samples_of(copies, "arrived_at")
             .groupBy("file_name", "arrived_at", "asset_id", slot_floor("ts").alias("delivery_start"))
             .agg(F.sum("kw").alias("kw_sum"), F.count("*").alias("samples"))
             .withColumn("reason", F.lit(None).cast("string")))
    # Every valid copy also gets a marker row (with the dates of its slots), so
    # a copy without valid samples still replaces earlier copies of its name.
    spans = valid.groupBy("file_name", "arrived_at").agg(F.collect_set(F.to_date("delivery_start")).alias("dates"))
    markers = (copies
               .select("file_name", "arrived_at", F.lit(None).cast("string").alias("reason"),
                       live_asset_id("key").alias("asset_id"),
                       F.lit(None).cast("timestamp").alias("delivery_start"),
                       F.lit(None).cast("double").alias("kw_sum"), F.lit(None).cast("long").alias("samples"))
               .join(spans, ["file_name", "arrived_at"], "left"))
    cols = ["file_name", "arrived_at", "reason", "asset_id", "delivery_start", "kw_sum", "samples", "dates"]
    none = F.lit(None).cast("array<date>").alias("dates")
    rows = (rejected.select(*cols[:7], none).unionByName(valid.select(*cols[:7], none))
            .unionByName(markers.select(*cols)))
    # Slot rows are kept by delivery date; marker rows (no slot) by a hash bucket of the name.
    return (rows.withColumn("delivery_date", F.to_date("delivery_start"))
            .withColumn("bucket", F.when(F.col("delivery_date").isNull(), _name_bucket()).otherwise(F.lit(-1))))


def current_partials(log: DataFrame) -> DataFrame:
    """Slot sums of the counted copy of each file name.

    Of a name's valid copies, the one with the latest arrival counts.
    """
    valid = log.filter(F.col("reason").isNull())
    latest = valid.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    return (valid.filter(F.col("delivery_start").isNotNull())
            .join(latest, ["file_name", "arrived_at"])
            .dropDuplicates(["file_name", "asset_id", "delivery_start"]))


def _still_needed(log: DataFrame) -> DataFrame:
    """The rows of each file's latest valid copy, and those of rejected copies, which the quarantine lists."""
    latest = log.groupBy("file_name").agg(F.max(F.when(F.col("reason").isNull(), F.col("arrived_at"))).alias("latest"))
    return (log.join(latest, "file_name").filter((F.col("arrived_at") == F.col("latest")) | F.col("reason").isNotNull())
            .select(*log.columns))


def slot_sums(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("asset_id", "delivery_start")
            .agg(F.sum("kw_sum").alias("kw_sum"), F.sum("samples").alias("samples")))


class LiveIngest:
    """State of the live streams below ``state_dir``."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.files = ChangeLog(f"{self.state_dir}/file_partials", _PARTIALS,
                               partition_by=("delivery_date", "bucket"), cluster_writes=True, combine=_still_needed)
        self.slots = ChangeLog(f"{self.state_dir}/slots", _SLOTS, combine=newest_batch("asset_id", "delivery_start"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Log the batch's file copies, then rebuild the slots they touch.

        The partials log is partitioned by UTC delivery date for slot rows and
        by a hash bucket of the file name for the per-copy marker rows. A
        micro-batch first reads the marker buckets of its own names, whose
        markers give every date any of their copies delivers to, then the slot
        rows of those dates and the marker buckets of the names found there,
        each as a partition filter.
        """
        spark = batch.sparkSession
        # Used by the write and by the two lookups below; cached for this call only.
        new = file_partials(batch).persist()
        self.files.write(new, batch_id)
        log = self.files.read_or_empty(spark)
        names = new.select("file_name").distinct()
        own_buckets = [r[0] for r in names.select(_name_bucket().alias("b")).distinct().collect()]
        own_markers = (log.filter(F.col("delivery_date").isNull() & F.col("bucket").isin(own_buckets))
                       .join(names, "file_name", "left_semi"))
        # Every date any copy of these names delivers to, earlier copies included.
        dates = [r[0] for r in own_markers.select(F.explode("dates").alias("d")).distinct().collect()]
        slot_rows = log.filter(F.col("delivery_date").isin(dates) & (F.col("bucket") == -1))
        contributing = slot_rows.select("file_name").unionByName(names).distinct()
        buckets = [r[0] for r in contributing.select(_name_bucket().alias("b")).distinct().collect()]
        markers = log.filter(F.col("delivery_date").isNull() & F.col("bucket").isin(buckets))
        relevant = slot_rows.unionByName(markers)
        touched = (relevant.join(names, "file_name", "left_semi")
                   .filter(F.col("delivery_start").isNotNull())
                   .select("asset_id", "delivery_start").distinct())
        recomputed = (touched.join(slot_sums(current_partials(relevant)), ["asset_id", "delivery_start"], "left")
                      .select("asset_id", "delivery_start",
                              F.coalesce("kw_sum", F.lit(0.0)).alias("kw_sum"),
                              F.coalesce("samples", F.lit(0)).cast("long").alias("samples")))
        self.slots.write(recomputed, batch_id)
        new.unpersist()

    def run(self, source: DataFrame) -> None:
        run_available(source.writeStream.foreachBatch(self.process), f"{self.state_dir}/checkpoint")
        for log in (self.files, self.slots):
            log.fold(source.sparkSession, FOLD_AFTER)

    def resampled(self, spark: SparkSession, min_samples: int = 3) -> DataFrame:
        """Current quarter-hour means: asset_id, delivery_start, mean_kw, samples."""
        return (self.slots.latest(spark, ["asset_id", "delivery_start"])
                .filter(F.col("samples") >= min_samples)
                .select("asset_id", "delivery_start", (F.col("kw_sum") / F.col("samples")).alias("mean_kw"),
                        "samples"))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Rejected files: one row per distinct (file_name, reason)."""
        return (self.files.read_or_empty(spark).filter(F.col("reason").isNotNull())
                .groupBy("file_name", "reason").agg(F.max("asset_id").alias("asset_id"))
                .select("file_name", "asset_id", "reason"))

    def accepted(self, spark: SparkSession) -> DataFrame:
        """Names of accepted files with the arrival of their counted copy."""
        return (self.files.read_or_empty(spark).filter(F.col("reason").isNull())
                .groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at")))


def live_stream(spark: SparkSession, folder: str, state_dir: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> LiveIngest:
    """Process all live files available in ``folder``; returns the stream state."""
    state = LiveIngest(state_dir)
    state.run(stream_table(spark, folder, "live_files", glob, max_files_per_trigger))
    return state
