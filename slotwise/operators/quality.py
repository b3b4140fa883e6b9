"""Data-quality reports: late arrivals, repeated trade ids, corrected meter values and live outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import file_pattern, local_date, to_energy
from slotwise.sources.grid import meter_rows

LIVE_HOUR = r"_(\d{8}T\d{4})\.json$"


def _delays(df: DataFrame, source: str, due: F.Column, arrival: F.Column) -> DataFrame:
    return df.select(F.lit(source).alias("source"), due.alias("due"),
                     ((F.unix_micros(arrival) - F.unix_micros(due)) / 60e6).alias("delay_min"))


def late_arrival_report(live_files: DataFrame, envelopes: DataFrame, market_raw: DataFrame,
                        lag_minutes: float = 60, tz: str = "Europe/Berlin") -> DataFrame:
    """Rows arriving later than ``lag_minutes`` after they were due, per source and local day.

    Due times: a live file is due at the end of the hour named in its file name;
    a forecast envelope at its version time; a market trade at its execution.
    Every physical row counts, repeats included.
    """
    hour_start = F.to_timestamp(file_pattern("file_name", LIVE_HOUR), "yyyyMMdd'T'HHmm")
    live = _delays(live_files, "live", hour_start + F.expr("INTERVAL 1 HOUR"), F.col("arrived_at"))
    version_s = F.get(F.get(F.col("values"), 2), 0)
    forecast = _delays(envelopes, "forecast",
                       F.when(~F.isnan(version_s), F.timestamp_micros((version_s * 1e6).cast("long"))),
                       F.col("fetched_at"))
    market = _delays(market_raw, "market", F.col("executed_at"), F.col("published_at"))
    return (live.unionByName(forecast).unionByName(market)
            .groupBy("source", local_date("due", tz).alias("local_date"))
            .agg(F.count("*").alias("rows"), F.count_if(F.col("delay_min") > lag_minutes).alias("late_rows"),
                 F.max("delay_min").alias("max_delay_minutes")))


def duplicate_trades(df: DataFrame, source: str, ignore: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Trade ids on more than one row, and whether all their rows agree.

    Agreement is tested with min and max of a struct of the compared columns, a
    mergeable aggregate, so a heavily repeated id never has to be held in one
    list.
    """
    cols = [c for c in df.columns if c not in ignore]
    row = F.struct(*cols)
    return (df.filter(F.col("trade_id").isNotNull())
            .groupBy("trade_id")
            .agg(F.count("*").alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
            .filter(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "trade_id", "copies",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def duplicate_trade_report(market_raw: DataFrame, own_trades: DataFrame) -> DataFrame:
    """Repeated trade ids in the public tape and in the own desk files."""
    return duplicate_trades(market_raw, "market").unionByName(duplicate_trades(own_trades, "own"))


def meter_corrections(meter_readings: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Slots whose value a later meter file changed: one row for each change, with the kW before and after.

    If files of one date disagree, the greatest value counts. Files that repeat
    or omit a slot, or add one, change nothing.
    """
    values = (meter_rows(meter_readings)
              .filter(F.col("value_kw").isNotNull() & ~F.isnan("value_kw") & F.col("metering_point_id").isNotNull()
                      & F.col("delivery_start").isNotNull() & F.col("file_date").isNotNull())
              .groupBy("metering_point_id", "delivery_start", "file_date").agg(F.max("value_kw").alias("new_kw")))
    w = Window.partitionBy("metering_point_id", "delivery_start").orderBy("file_date")
    return (values.withColumn("old_kw", F.lag("new_kw").over(w)).filter(F.col("old_kw") != F.col("new_kw"))
            .select("metering_point_id", local_date("delivery_start", tz).alias("delivery_date"), "delivery_start",
                    "file_date", "old_kw", "new_kw"))


def live_outages(measured: DataFrame, assets: DataFrame, latest: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Unbroken runs of slots without live output, from an asset's first live slot to the latest of all ``assets``.

    ``measured`` has one row per asset and live slot. Only the slots that are
    missing are written out, to add up the forecast energy that stood in.
    """
    slot = F.expr(f"INTERVAL {slot_minutes} MINUTES")
    live = measured.select("asset_id", "delivery_start").join(assets.select("asset_id").distinct(), "asset_id", "left_semi")
    end = live.agg((F.max("delivery_start") + slot).alias("range_end"))
    following = F.lead("delivery_start").over(Window.partitionBy("asset_id").orderBy("delivery_start"))
    outages = (live.withColumn("next", following).crossJoin(F.broadcast(end))
               .select("asset_id", (F.col("delivery_start") + slot).alias("outage_start"),
                       F.coalesce("next", "range_end").alias("outage_end"), F.col("next").isNull().alias("ongoing"))
               .filter(F.col("outage_start") < F.col("outage_end")))
    slots = outages.withColumn("delivery_start", F.explode(F.sequence("outage_start", F.col("outage_end") - slot, slot)))
    return (slots.join(latest.select("asset_id", "delivery_start", "forecast_kw"), ["asset_id", "delivery_start"], "left")
            .groupBy("asset_id", "outage_start", "outage_end", "ongoing")
            .agg(F.count("*").alias("slots"),
                 F.coalesce(F.sum(to_energy("forecast_kw", slot_minutes / 60)), F.lit(0.0)).alias("forecast_mwh"))
            .select("asset_id", "outage_start", "outage_end", "slots", "ongoing", "forecast_mwh"))
