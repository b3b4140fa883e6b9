"""Latest forecast kept current as forecast responses are received.

The newest admissible version per asset and slot is the maximum of
``(version, fetched_at, forecast_kw)``, an aggregate that merges in any order.
So each micro-batch is reduced on its own and logged, and readers merge the log:
no state is held between batches, however many days the stream runs, and late
responses still count. A backfilled older version never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.forecasts import envelope_points
from slotwise.sources.tables import stream_table
from slotwise.streaming.log import BATCH_COL, FOLD_AFTER, ChangeLog, run_available

_LATEST = "asset_id string, delivery_start timestamp, version timestamp, fetched_at timestamp, forecast_kw double"


def _newest(points: DataFrame, *more: F.Column) -> DataFrame:
    best = F.max(F.struct("version", "fetched_at", "forecast_kw")).alias("b")
    return points.groupBy("asset_id", "delivery_start").agg(best, *more).select("*", "b.*").drop("b")


class LatestForecastStream:
    """Newest version per asset and slot, issued at least ``lead_minutes`` before delivery."""

    def __init__(self, state_dir: str, lead_minutes: int = 0):
        self.state_dir, self.lead_minutes = state_dir.rstrip("/"), int(lead_minutes)
        self.log = ChangeLog(f"{self.state_dir}/latest", _LATEST,
                             combine=lambda df: _newest(df, F.max(BATCH_COL).alias(BATCH_COL)))

    def process(self, envelopes: DataFrame, batch_id: int) -> None:
        in_time = F.col("version") <= F.col("delivery_start") - F.expr(f"INTERVAL {self.lead_minutes} MINUTES")
        self.log.write(_newest(envelope_points(envelopes).filter(in_time)), batch_id)

    def run(self, envelopes: DataFrame) -> None:
        run_available(envelopes.writeStream.foreachBatch(self.process), f"{self.state_dir}/checkpoint")
        self.log.fold(envelopes.sparkSession, FOLD_AFTER)

    def table(self, spark: SparkSession) -> DataFrame:
        """Current latest forecast: asset_id, delivery_start, version, forecast_kw."""
        return _newest(self.log.read_or_empty(spark)).drop("fetched_at")


def forecast_stream(spark: SparkSession, folder: str, state_dir: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None, lead_minutes: int = 0) -> LatestForecastStream:
    state = LatestForecastStream(state_dir, lead_minutes)
    state.run(stream_table(spark, folder, "forecast_envelopes", glob, max_files_per_trigger))
    return state
