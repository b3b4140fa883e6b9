"""Forecast operators: latest, as-of and tradeable forecasts and their rollups.

A forecast is reissued every 15 minutes for the next 48 hours, so each asset and
slot has many versions. "Latest per key" is computed as the maximum
``(version, fetched_at, ...)`` struct rather than with a ranking window. Spark
aggregates structs by sorting, but combines them before the shuffle, which
matters because forecast history is the largest fact table of the domain.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import local_date


def _newest(points: DataFrame, bound: F.Column) -> DataFrame:
    best = F.max(F.struct("version", "fetched_at", "forecast_kw", "delivery_end")).alias("b")
    return (points.filter(bound)
            .groupBy("asset_id", "delivery_start").agg(best)
            .select("asset_id", "delivery_start", F.col("b.delivery_end").alias("delivery_end"),
                    F.col("b.version").alias("version"), F.col("b.forecast_kw").alias("forecast_kw")))


def select_forecasts(points: DataFrame, assets: DataFrame, versions: DataFrame) -> DataFrame:
    """Forecast points of the requested assets and versions.

    ``assets`` lists asset_id and ``versions`` lists version; unknown assets
    and versions off the issue grid simply select nothing. Both request lists
    are small and joined as semi-joins, so the point table is not shuffled.
    """
    return (points.join(F.broadcast(assets.select("asset_id").distinct()), "asset_id", "left_semi")
            .join(F.broadcast(versions.select("version").distinct()), "version", "left_semi"))


def latest_forecast(points: DataFrame, as_of=None) -> DataFrame:
    """Newest version per asset and slot with ``version <= delivery_start``.

    With ``as_of`` (timestamp or ISO string) only versions issued by then count.
    ``points`` holds asset_id, delivery_start, delivery_end, version,
    forecast_kw and fetched_at (see ``sources.forecasts``). Copies of one
    version resolve to the one fetched last.
    """
    bound = F.col("version") <= F.col("delivery_start")
    if as_of is not None:
        bound = bound & (F.col("version") <= _ts_literal(as_of))
    return _newest(points, bound)


def tradeable_forecast(points: DataFrame, lead_minutes: int = 15) -> DataFrame:
    """Newest version issued at least ``lead_minutes`` before delivery (gate closure)."""
    bound = F.col("version") <= F.col("delivery_start") - F.expr(f"INTERVAL {int(lead_minutes)} MINUTES")
    return _newest(points, bound)


def _ts_literal(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(value)
    return F.to_timestamp(F.lit(str(value)))


def portfolio_forecast(latest: DataFrame) -> DataFrame:
    """Sum of asset forecasts per slot; each asset counts once per slot."""
    return (latest.groupBy("delivery_start")
            .agg(F.sum("forecast_kw").alias("portfolio_forecast_kw"),
                 F.count_distinct("asset_id").alias("assets")))


def forecast_summary(latest: DataFrame) -> DataFrame:
    """Number of assets, and portfolio peak and mean in MW (one row)."""
    portfolio = portfolio_forecast(latest)
    assets = latest.agg(F.count_distinct("asset_id").alias("total_assets"))
    peaks = portfolio.agg(F.max(F.col("portfolio_forecast_kw") / 1000.0).alias("peak_mw"),
                          F.avg(F.col("portfolio_forecast_kw") / 1000.0).alias("mean_mw"))
    return assets.crossJoin(peaks)


def forecast_revisions(points: DataFrame) -> DataFrame:
    """How each asset-slot forecast moved across versions."""
    return (points.groupBy("asset_id", "delivery_start")
            .agg(F.count_distinct("version").alias("versions"),
                 F.min(F.struct("version", "forecast_kw"))["forecast_kw"].alias("first_kw"),
                 F.max(F.struct("version", "forecast_kw"))["forecast_kw"].alias("latest_kw"),
                 F.min("forecast_kw").alias("min_kw"), F.max("forecast_kw").alias("max_kw"))
            .withColumn("range_kw", F.col("max_kw") - F.col("min_kw")))


def forecast_error_by_lead(points: DataFrame, actual: DataFrame) -> DataFrame:
    """Error of every issued version against final readings, by technology and lead hour.

    ``actual`` holds asset_id, delivery_start, final_kw. Only points whose asset
    and slot have an actual count. Sums stay additive so partial aggregation
    applies before the shuffle on (technology, lead).
    """
    lead = F.floor((F.unix_micros("delivery_start") - F.unix_micros("version")) / 3_600_000_000).cast("int")
    diff = F.col("forecast_kw") - F.col("final_kw")
    return (points.join(actual.select("asset_id", "delivery_start", "final_kw"),
                        ["asset_id", "delivery_start"])
            .select(F.when(F.col("asset_id").contains("WND"), "wind").otherwise("solar").alias("technology"),
                    lead.alias("lead_hours"), diff.alias("d"))
            .filter((F.col("lead_hours") >= 0) & (F.col("lead_hours") <= 48))
            .groupBy("technology", "lead_hours")
            .agg(F.count("*").alias("points"), F.avg(F.abs("d")).alias("mae_kw"),
                 F.avg("d").alias("bias_kw"), F.sqrt(F.avg(F.col("d") * F.col("d"))).alias("rmse_kw")))


def forecast_skill(points: DataFrame, actual: DataFrame) -> DataFrame:
    """Error of every issued version against final readings, by asset and lead hour, ranked within the lead hour.

    Assets compare by their absolute error relative to their output; without
    output they have no rank. A lead hour's window holds one row per asset.
    """
    lead = F.floor((F.unix_micros("delivery_start") - F.unix_micros("version")) / 3_600_000_000).cast("int")
    d = F.col("forecast_kw") - F.col("final_kw")
    errors = (points.join(actual.select("asset_id", "delivery_start", "final_kw"), ["asset_id", "delivery_start"])
              .groupBy("asset_id", lead.alias("lead_hours"))
              .agg(F.count("*").alias("points"), F.avg(F.abs(d)).alias("mae_kw"), F.avg(d).alias("bias_kw"),
                   F.sqrt(F.avg(d * d)).alias("rmse_kw"), F.sum(F.abs(d)).alias("off_kw"), F.sum("final_kw").alias("output_kw")))
    best_first = Window.partitionBy("lead_hours").orderBy(F.col("relative_error").asc_nulls_last())
    return (errors.withColumn("relative_error", F.when(F.col("output_kw") > 0, F.col("off_kw") / F.col("output_kw")))
            .withColumn("skill_rank", F.when(F.col("relative_error").isNotNull(), F.rank().over(best_first)))
            .drop("off_kw", "output_kw"))


def top_assets(latest: DataFrame, k: int = 4, value_col: str = "forecast_kw") -> DataFrame:
    """Full series of the ``k`` assets with the highest mean; ties to the smaller id.

    Ranking runs over one row per asset (a small table); the ranked ids are
    joined back, so the series itself is never sorted or collected.
    """
    means = latest.groupBy("asset_id").agg(F.avg(value_col).alias("mean_kw"))
    ranked = (means.orderBy(F.desc("mean_kw"), F.asc("asset_id")).limit(k)
              .withColumn("rank", F.row_number().over(
                  _rank_window()).cast("int")))
    return (latest.join(F.broadcast(ranked), "asset_id")
            .select("asset_id", "rank", "mean_kw", "delivery_start", value_col))


def _rank_window() -> Window:
    return Window.orderBy(F.desc("mean_kw"), F.asc("asset_id"))


def delivery_grid(days: DataFrame, tz: str = "Europe/Berlin", slot_minutes: int = 15) -> DataFrame:
    """Quarter-hour slots of each local calendar day in ``days.local_date``.

    Slots run from local midnight to the next local midnight, so a day has 92
    slots when clocks go forward, 100 when they go back, else 96.
    """
    start = F.to_utc_timestamp(F.col("local_date").cast("timestamp"), tz)
    end = F.to_utc_timestamp(F.date_add("local_date", 1).cast("timestamp"), tz)
    slots = F.sequence(start, end - F.expr(f"INTERVAL {slot_minutes} MINUTES"),
                       F.expr(f"INTERVAL {slot_minutes} MINUTES"))
    return (days.select("local_date").distinct()
            .select("local_date", F.posexplode(slots).alias("slot_index", "delivery_start"))
            .withColumn("slot_index", F.col("slot_index").cast("int")))


def forecast_days(latest: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Distinct local delivery dates of a forecast table."""
    return latest.select(local_date("delivery_start", tz).alias("local_date")).distinct()


def align_days(measured: DataFrame, target: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Shift measurements by whole days so their first local date meets the target's.

    ``shift_days`` = first local date of ``target`` minus that of
    ``measured``; each measured row moves by ``shift_days * 24`` hours. Both
    minima are one-row aggregates, joined as a broadcast of one row.
    """
    first_ref = target.agg(F.min(local_date("delivery_start", tz)).alias("ref_day"))
    first_meas = measured.agg(F.min(local_date("delivery_start", tz)).alias("meas_day"))
    shift = first_ref.crossJoin(first_meas).select(
        F.coalesce(F.datediff("ref_day", "meas_day"), F.lit(0)).cast("int").alias("shift_days"))
    return (measured.crossJoin(F.broadcast(shift))
            .withColumn("delivery_start", F.col("delivery_start")
                        + F.make_dt_interval(days=F.col("shift_days"))))
