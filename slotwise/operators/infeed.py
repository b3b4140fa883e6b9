"""Best-of-infeed: the best estimate of each asset's output per slot.

Two rules exist. The *priority* rule (the specified one) takes the final meter
reading, else the live mean, else the latest forecast, and 0 for a forecast in
a curtailed slot. The *coded* rule takes the larger of the live mean and the
latest forecast.

Both are built as one ``union`` of the per-source tables followed by a
``groupBy`` on (asset_id, delivery_start) instead of chained full outer joins:
each source is unique on that key, so one shuffle with map-side combine
replaces two outer-join shuffles and keeps the output partitioned on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import asset_type_coded, local_date, safe_ratio, to_energy

KEY = ["asset_id", "delivery_start"]


def _tagged(df: DataFrame, value: str, alias: str, cols: list[str]) -> DataFrame:
    out = df.select(*KEY, F.col(value).cast("double").alias(alias))
    for c in cols:
        if c != alias:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select(*KEY, *cols)


def coded_best_of_infeed(measured: DataFrame, latest: DataFrame) -> DataFrame:
    """Larger of resampled live output and latest forecast per asset and slot.

    ``measured`` has asset_id, delivery_start, mean_kw; ``latest`` has
    asset_id, delivery_start, forecast_kw. An absent value counts as 0;
    ``data_source`` is ``measured`` only when strictly larger.
    """
    cols = ["forecast_kw", "measured_kw"]
    both = (_tagged(latest, "forecast_kw", "forecast_kw", cols)
            .unionByName(_tagged(measured, "mean_kw", "measured_kw", cols))
            .groupBy(*KEY).agg(F.coalesce(F.max("forecast_kw"), F.lit(0.0)).alias("forecast_kw"),
                               F.coalesce(F.max("measured_kw"), F.lit(0.0)).alias("measured_kw")))
    return (both
            .withColumn("best_of_infeed_kw", F.greatest("forecast_kw", "measured_kw"))
            .withColumn("data_source", F.when(F.col("measured_kw") > F.col("forecast_kw"), "measured")
                        .otherwise("forecast"))
            .withColumn("asset_type", asset_type_coded("asset_id"))
            .select("asset_id", "asset_type", "delivery_start", "forecast_kw", "measured_kw",
                    "best_of_infeed_kw", "data_source"))


def meter_assets(contracts: DataFrame) -> DataFrame:
    """Metering point to asset pairs named by the contracts."""
    return (contracts.select("metering_point_id", "asset_id")
            .filter(F.col("metering_point_id").isNotNull() & F.col("asset_id").isNotNull())
            .distinct())


def priority_best_of_infeed(final: DataFrame, measured: DataFrame, latest: DataFrame,
                            curtailed: DataFrame) -> DataFrame:
    """Best estimate by priority: final, live, 0 when curtailed, forecast.

    Inputs are keyed by (asset_id, delivery_start): ``final`` with final_kw,
    ``measured`` with mean_kw, ``latest`` with forecast_kw and ``curtailed``
    listing curtailed slots. One row per key with at least one value; a reading
    of 0 is a value, not a gap.
    """
    cols = ["final_kw", "live_kw", "forecast_kw", "curtailed"]
    flags = (curtailed.select(*KEY).withColumn("final_kw", F.lit(None).cast("double"))
             .withColumn("live_kw", F.lit(None).cast("double"))
             .withColumn("forecast_kw", F.lit(None).cast("double"))
             .withColumn("curtailed", F.lit(1.0)))
    rows = (_tagged(final, "final_kw", "final_kw", cols)
            .unionByName(_tagged(measured, "mean_kw", "live_kw", cols))
            .unionByName(_tagged(latest, "forecast_kw", "forecast_kw", cols))
            .unionByName(flags.select(*KEY, *cols))
            .groupBy(*KEY)
            .agg(F.max("final_kw").alias("final_kw"), F.max("live_kw").alias("live_kw"),
                 F.max("forecast_kw").alias("forecast_kw"),
                 F.coalesce(F.max("curtailed") > 0, F.lit(False)).alias("is_curtailed"))
            .filter(F.col("final_kw").isNotNull() | F.col("live_kw").isNotNull()
                    | F.col("forecast_kw").isNotNull()))
    return apply_priority(rows)


def apply_priority(rows: DataFrame, *keep: str) -> DataFrame:
    """Derive best_kw and data_source from the source columns of each row; ``keep`` names columns to carry along."""
    source = (F.when(F.col("final_kw").isNotNull(), "final")
              .when(F.col("live_kw").isNotNull(), "live")
              .when(F.col("is_curtailed"), "redispatch")
              .otherwise("forecast"))
    best = (F.when(F.col("final_kw").isNotNull(), F.col("final_kw"))
            .when(F.col("live_kw").isNotNull(), F.col("live_kw"))
            .when(F.col("is_curtailed"), F.lit(0.0))
            .otherwise(F.col("forecast_kw")))
    return rows.select(*KEY, "final_kw", "live_kw", "forecast_kw", "is_curtailed",
                       best.alias("best_kw"), source.alias("data_source"), *keep)


def asset_final_readings(readings: DataFrame, contracts: DataFrame) -> DataFrame:
    """Final readings mapped from metering point to asset through the contracts."""
    return (readings.join(meter_assets(contracts), "metering_point_id")
            .select("asset_id", "delivery_start", "final_kw", "metering_point_id"))


def asset_curtailed_slots(flags: DataFrame, contracts: DataFrame) -> DataFrame:
    """Curtailed slots mapped from metering point to asset."""
    return (flags.join(meter_assets(contracts), "metering_point_id")
            .select("asset_id", "metering_point_id", "delivery_start").distinct())


# --- rollups of the coded infeed -------------------------------------------

def portfolio_infeed(coded: DataFrame) -> DataFrame:
    """Portfolio sums per slot with the number of contributing assets."""
    return (coded.groupBy("delivery_start")
            .agg(F.sum("forecast_kw").alias("portfolio_forecast_kw"),
                 F.sum("measured_kw").alias("portfolio_measured_kw"),
                 F.sum("best_of_infeed_kw").alias("portfolio_best_of_infeed_kw"),
                 F.count_distinct("asset_id").alias("assets_contributing")))


def infeed_by_technology(coded: DataFrame) -> DataFrame:
    """Forecast, measured and best kW summed per slot and technology."""
    return (coded.groupBy("delivery_start", "asset_type")
            .agg(F.sum("forecast_kw").alias("forecast_kw"), F.sum("measured_kw").alias("measured_kw"),
                 F.sum("best_of_infeed_kw").alias("best_of_infeed_kw"), F.count("*").alias("rows")))


def forecast_accuracy_rmse(portfolio: DataFrame) -> DataFrame:
    """``max(0, (1 - RMSE / mean measured) * 100)``; 0 unless the mean is positive."""
    d = F.col("portfolio_forecast_kw") - F.col("portfolio_measured_kw")
    stats = portfolio.agg(F.sqrt(F.avg(d * d)).alias("rmse"),
                          F.avg("portfolio_measured_kw").alias("m"))
    score = F.when(F.col("m") > 0, F.greatest(F.lit(0.0), (1 - F.col("rmse") / F.col("m")) * 100))
    return stats.select(F.coalesce(score, F.lit(0.0)).cast("double").alias("forecast_accuracy"))


def infeed_metrics(coded: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Metrics bundle of the coded infeed (one row)."""
    assets = coded.agg(F.count_distinct("asset_id").alias("total_assets"),
                       F.avg("best_of_infeed_kw").alias("avg_best_of_infeed_kw"),
                       F.max("best_of_infeed_kw").alias("max_asset_performance_kw"))
    peaks = portfolio.agg(F.max("portfolio_best_of_infeed_kw").alias("portfolio_peak_kw"),
                          F.avg("portfolio_best_of_infeed_kw").alias("portfolio_avg_kw"))
    return (forecast_accuracy_rmse(portfolio).crossJoin(assets).crossJoin(peaks)
            .select("forecast_accuracy", "total_assets", "avg_best_of_infeed_kw",
                    "max_asset_performance_kw", "portfolio_peak_kw", "portfolio_avg_kw"))


# --- rollups of the priority infeed ----------------------------------------

def _source_count(name: str) -> F.Column:
    return F.count_if(F.col("data_source") == name)


def portfolio_best_of_infeed(infeed: DataFrame) -> DataFrame:
    """Portfolio output per slot with the number of assets each source supplied."""
    return (infeed.groupBy("delivery_start")
            .agg(F.sum("best_kw").alias("best_kw"), F.count("*").alias("assets"),
                 _source_count("final").alias("final_assets"), _source_count("live").alias("live_assets"),
                 _source_count("redispatch").alias("redispatch_assets"),
                 _source_count("forecast").alias("forecast_assets")))


def infeed_source_coverage(infeed: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Per asset and local day, how many slots each source supplied."""
    return (infeed.groupBy("asset_id", local_date("delivery_start", tz).alias("local_date"))
            .agg(F.count("*").alias("slots"), _source_count("final").alias("final_slots"),
                 _source_count("live").alias("live_slots"),
                 _source_count("redispatch").alias("redispatch_slots"),
                 _source_count("forecast").alias("forecast_slots"))
            .withColumn("final_share_pct", safe_ratio(F.col("final_slots"), F.col("slots")) * 100))


def meter_live_deviation(infeed: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Live against final output per asset and local day where both exist."""
    diff = F.abs(F.col("live_kw") - F.col("final_kw"))
    return (infeed.filter(F.col("final_kw").isNotNull() & F.col("live_kw").isNotNull())
            .groupBy("asset_id", local_date("delivery_start", tz).alias("local_date"))
            .agg(F.count("*").alias("slots"), F.sum(to_energy("final_kw")).alias("final_mwh"),
                 F.sum(to_energy("live_kw")).alias("live_mwh"),
                 F.avg(diff).alias("mean_abs_diff_kw"), F.max(diff).alias("max_abs_diff_kw")))
