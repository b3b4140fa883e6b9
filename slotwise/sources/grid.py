"""Grid-operator files: final meter readings, curtailment flags, compensation prices.

In these files the identifier and the file date are only in the file name, so
they are parsed from it. Where files overlap, the newest file wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import file_pattern, utc_text_to_ts

#: Timestamp text of meter and compensation files, e.g. ``2026-03-28 00:15:00.000000 UTC``.
GRID_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS VV"
#: Timestamp text of flag files, e.g. ``2026-03-28T09:30:00Z``.
FLAG_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

METER_FILE = r"^final_production_(.+)_(\d{8})\.csv$"
FLAG_FILE = r"^redispatch_flag_(.+)_(\d{8}_\d{4})\.csv$"
COMPENSATION_FILE = r"^redispatch_compensation_(\d{4}-\d{2}-\d{2})\.csv$"


def meter_rows(meter_readings: DataFrame) -> DataFrame:
    """Typed meter lines: metering_point_id, file_date, delivery_start, value_kw."""
    return meter_readings.select(
        file_pattern("file_name", METER_FILE, 1).alias("metering_point_id"),
        F.to_date(file_pattern("file_name", METER_FILE, 2), "yyyyMMdd").alias("file_date"),
        utc_text_to_ts("delivery_start", GRID_TS_FORMAT).alias("delivery_start"),
        F.col("value_kw"), F.col("file_name"))


def meter_file_dates(meter_readings: DataFrame) -> DataFrame:
    """Distinct dates of the meter files: as_of."""
    date = F.to_date(file_pattern("file_name", METER_FILE, 2), "yyyyMMdd")
    return meter_readings.select(date.alias("as_of")).where("as_of is not null").distinct()


def final_readings(meter_readings: DataFrame) -> DataFrame:
    """Binding reading per metering point and slot from the newest file.

    Rows with a NULL value are no reading. A corrected re-issue (later file
    date) replaces earlier values; missing lines stay missing.
    """
    latest = F.max(F.struct("file_date", "value_kw")).alias("r")
    return (meter_rows(meter_readings)
            .filter(F.col("value_kw").isNotNull() & F.col("metering_point_id").isNotNull()
                    & F.col("delivery_start").isNotNull())
            .groupBy("metering_point_id", "delivery_start").agg(latest)
            .select("metering_point_id", "delivery_start",
                    F.col("r.file_date").alias("file_date"), F.col("r.value_kw").alias("final_kw")))


def curtailed_slots(redispatch_flags: DataFrame) -> DataFrame:
    """Curtailed slots per metering point: some row of the slot has flag 1.

    Rows with 0 and slots without rows mean not curtailed; repeated files add
    nothing.
    """
    return (redispatch_flags
            .filter(F.col("is_redispatched") == 1)
            .select(file_pattern("file_name", FLAG_FILE, 1).alias("metering_point_id"),
                    utc_text_to_ts("delivery_start", FLAG_TS_FORMAT).alias("delivery_start"),
                    utc_text_to_ts("delivery_end", FLAG_TS_FORMAT).alias("delivery_end"))
            .filter(F.col("metering_point_id").isNotNull() & F.col("delivery_start").isNotNull())
            .groupBy("metering_point_id", "delivery_start")
            .agg(F.max("delivery_end").alias("delivery_end")))


def curtailments_known(redispatch_flags: DataFrame) -> DataFrame:
    """When each curtailed slot was first reported: metering_point_id, delivery_start, known_at (the time in the file name)."""
    return (redispatch_flags.where("is_redispatched = 1")
            .select(file_pattern("file_name", FLAG_FILE, 1).alias("metering_point_id"),
                    utc_text_to_ts("delivery_start", FLAG_TS_FORMAT).alias("delivery_start"),
                    utc_text_to_ts(file_pattern("file_name", FLAG_FILE, 2), "yyyyMMdd_HHmm").alias("known_at"))
            .where("metering_point_id is not null and delivery_start is not null and known_at is not null")
            .groupBy("metering_point_id", "delivery_start").agg(F.min("known_at").alias("known_at")))


def compensation_prices(prices: DataFrame) -> DataFrame:
    """Compensation price per slot; the newest file wins where files overlap.

    Negative prices are kept; NULL prices are ignored.
    """
    latest = F.max(F.struct("file_date", "price_eur_mwh", "delivery_end")).alias("p")
    return (prices.select(
                F.to_date(file_pattern("file_name", COMPENSATION_FILE, 1)).alias("file_date"),
                utc_text_to_ts("delivery_start", GRID_TS_FORMAT).alias("delivery_start"),
                utc_text_to_ts("delivery_end", GRID_TS_FORMAT).alias("delivery_end"),
                "price_eur_mwh")
            .filter(F.col("price_eur_mwh").isNotNull() & F.col("delivery_start").isNotNull())
            .groupBy("delivery_start").agg(latest)
            .select("delivery_start", F.col("p.delivery_end").alias("delivery_end"),
                    F.col("p.price_eur_mwh").alias("price_eur_mwh"),
                    F.col("p.file_date").alias("file_date")))
