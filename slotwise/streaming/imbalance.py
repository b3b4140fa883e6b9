"""Imbalance as it builds up: live output against the forecast that could still be traded.

Measurements and forecasts are two streams with logs of their own. The table is
joined from both when it is read, so it doesn't matter which one runs ahead, and
rows that arrive late on either side update their slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.streaming.forecast import LatestForecastStream, forecast_stream
from slotwise.streaming.live import LiveIngest, live_stream


class LiveImbalance:
    """The two streams below ``state_dir``."""

    def __init__(self, live: LiveIngest, forecast: LatestForecastStream):
        self.live, self.forecast = live, forecast

    def table(self, spark: SparkSession) -> DataFrame:
        """Deviation per asset and slot with both: a shortfall is negative."""
        deviation = (F.col("live_kw") - F.col("forecast_kw")) / 1000.0 * 0.25
        return (self.live.resampled(spark).join(self.forecast.table(spark), ["asset_id", "delivery_start"])
                .select("asset_id", "delivery_start", "version", F.col("mean_kw").alias("live_kw"), "forecast_kw")
                .withColumn("deviation_mwh", deviation))


def live_imbalance_stream(spark: SparkSession, folder: str, state_dir: str, max_files_per_trigger: int | None = None,
                          lead_minutes: int = 15) -> LiveImbalance:
    """Process all measurements and forecast responses available in ``folder``; returns the streams' state."""
    return LiveImbalance(live_stream(spark, folder, f"{state_dir}/live", max_files_per_trigger=max_files_per_trigger),
                         forecast_stream(spark, folder, f"{state_dir}/forecast", max_files_per_trigger=max_files_per_trigger,
                                         lead_minutes=lead_minutes))
