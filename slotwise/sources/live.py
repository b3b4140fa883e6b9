"""Live measurements: validate live files and unpack their samples.

A live file holds two parallel arrays: epoch milliseconds and kW, about one
sample a minute. Files are validated as a whole; samples are cleaned one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import epoch_millis_to_ts, live_asset_id, slot_floor

#: Reasons a live file is rejected, in the order they are checked.
LIVE_FILE_REASONS = ("no_data", "no_id", "too_few_arrays", "empty_arrays", "unequal_lengths")


def _len(i: int) -> F.Column:
    return F.coalesce(F.size(F.get(F.col("values"), i)), F.lit(0))


def live_file_problem() -> F.Column:
    """First failing check of a live file, or NULL when the file is valid."""
    v = F.col("values")
    return (F.when(v.isNull() | (F.size(v) == 0), "no_data")
            .when(live_asset_id("key").isNull(), "no_id")
            .when(F.size(v) < 2, "too_few_arrays")
            .when((_len(0) == 0) | (_len(1) == 0), "empty_arrays")
            .when(_len(0) != _len(1), "unequal_lengths"))


def audit_live_files(live_files: DataFrame, *keep: str) -> DataFrame:
    """Rejected live files: one row per distinct (file_name, reason), and per value of the columns named in ``keep``."""
    return (live_files.select("file_name", *keep, live_asset_id("key").alias("asset_id"),
                              live_file_problem().alias("reason"))
            .filter(F.col("reason").isNotNull())
            .groupBy("file_name", "reason", *keep).agg(F.max("asset_id").alias("asset_id"))
            .select("file_name", "asset_id", "reason", *keep))


def readings_present() -> F.Column:
    """Number of non-NULL kW readings of a live file (0 when it has none)."""
    kw = F.get(F.col("values"), 1)
    return F.coalesce(F.size(F.filter(kw, lambda x: x.isNotNull())), F.lit(0))


def latest_copy() -> F.Column:
    """Aggregate choosing one copy of a file: the latest arrival, then the most readings."""
    return F.max(F.struct(F.col("arrived_at"), readings_present().alias("n"), F.col("key"), F.col("values")))


def valid_copies(live_files: DataFrame) -> DataFrame:
    """Delivered copies that pass the checks; each is judged by itself."""
    return live_files.filter(live_file_problem().isNull())


def accepted_live_files(live_files: DataFrame) -> DataFrame:
    """One valid copy of each file name.

    The copy that counts is the latest arrival among the valid ones, so a
    broken copy never hides a good one; copies arriving at the same time
    resolve to the one with the most readings.
    """
    return (valid_copies(live_files).groupBy("file_name").agg(latest_copy().alias("f"))
            .select("file_name", F.col("f.key").alias("key"),
                    F.col("f.values").alias("values"), F.col("f.arrived_at").alias("arrived_at")))


def file_versions(live_files: DataFrame) -> DataFrame:
    """Every version of a file with its arrived_at and replaced_at (null if it still holds).

    A version counts from its arrival until the next valid copy of its name
    arrives. Only names and times are put in order; the measurements are joined
    to them.
    """
    valid = valid_copies(live_files)
    in_order = Window.partitionBy("file_name").orderBy("arrived_at")
    times = (valid.select("file_name", "arrived_at").distinct()
             .withColumn("replaced_at", F.lead("arrived_at").over(in_order)))
    copies = valid.groupBy("file_name", "arrived_at").agg(latest_copy().alias("f"))
    return (copies.join(times, ["file_name", "arrived_at"])
            .select("file_name", "f.key", "f.values", "arrived_at", "replaced_at"))


def _all_samples(files: DataFrame, *keep: str) -> DataFrame:
    v = F.col("values")
    idx = F.sequence(F.lit(0), F.size(F.get(v, 0)) - 1)
    pairs = F.transform(idx, lambda i: F.struct(F.get(F.get(v, 0), i).alias("ms"),
                                               F.get(F.get(v, 1), i).alias("kw")))
    return (files.select("file_name", live_asset_id("key").alias("asset_id"), *keep, F.inline(pairs))
            .select("asset_id", "file_name", epoch_millis_to_ts("ms").alias("ts"), "kw", *keep))


def _sample_ok() -> F.Column:
    kw = F.col("kw")
    return F.col("ts").isNotNull() & kw.isNotNull() & ~F.isnan(kw) & (kw >= 0)


def samples_of(files: DataFrame, *keep: str) -> DataFrame:
    """Clean samples of files that are known to be valid; ``keep`` names columns of the file to carry along."""
    return _all_samples(files, *keep).filter(_sample_ok())


def live_samples(live_files: DataFrame) -> DataFrame:
    """Clean samples of accepted files: asset_id, file_name, ts, kw.

    A sample is kept when kW is not NULL, not NaN and not negative; 0 is kept.
    """
    return samples_of(accepted_live_files(live_files))


def quarantined_samples(live_files: DataFrame) -> DataFrame:
    """Samples of accepted files that fail the sample checks."""
    return _all_samples(accepted_live_files(live_files)).filter(~_sample_ok())


def resample_samples(samples: DataFrame, min_samples: int = 3, slot_minutes: int = 15) -> DataFrame:
    """Mean kW per asset and UTC slot, kept only with ``min_samples`` samples.

    Columns: asset_id, delivery_start, mean_kw, samples. Slots with too few
    samples are dropped, not zeroed.
    """
    return (samples.groupBy("asset_id", slot_floor("ts", slot_minutes).alias("delivery_start"))
            .agg(F.avg("kw").alias("mean_kw"), F.count("*").alias("samples"))
            .filter(F.col("samples") >= min_samples))


def resample_live(live_files: DataFrame, min_samples: int = 3) -> DataFrame:
    """Validated, cleaned and resampled live output per asset and slot."""
    return resample_samples(live_samples(live_files), min_samples)


def discover_assets(live_files: DataFrame) -> DataFrame:
    """Distinct asset ids named in live files, sorted; rows with no id are skipped."""
    return (live_files.select(live_asset_id("key").alias("asset_id"))
            .filter(F.col("asset_id").isNotNull()).distinct().orderBy("asset_id"))
