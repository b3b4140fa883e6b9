"""Replay of trading decisions against past market prices.

Two event streams are merged per delivery slot in time order: changes of the
portfolio forecast, and the quarter-hours in which the market traded the slot.
Forecasts are summed over assets as changes, before they meet the market, so
the merged table has at most one row for each slot and quarter-hour and source,
however many assets or trades there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import covered_slots, slot_floor

SLOT_HOURS = 0.25


def _gate_closure() -> F.Column:
    return F.col("delivery_start") - F.expr("INTERVAL 15 MINUTES")


def forecast_changes(points: DataFrame) -> DataFrame:
    """How each new forecast version moved the portfolio's expected output before gate closure.

    ``points`` are unpacked forecast responses (asset_id, delivery_start,
    version, forecast_kw, fetched_at). Repeated copies of a version need no
    removal: their differences add up to the copy fetched last. Returns
    delivery_start, at, change_mw. A slot without any version in time has one
    change of 0 at gate closure.
    """
    in_order = Window.partitionBy("asset_id", "delivery_start").orderBy("version", "fetched_at", "forecast_kw")
    moved = F.col("forecast_kw") - F.coalesce(F.lag("forecast_kw").over(in_order), F.lit(0.0))
    in_time = F.col("version") <= _gate_closure()
    return (points.select("delivery_start", F.least("version", _gate_closure()).alias("at"),
                          F.when(in_time, moved / 1000.0).otherwise(0.0).alias("change_mw"))
            .groupBy("delivery_start", "at").agg(F.sum("change_mw").alias("change_mw")))


def trading_steps(trades: DataFrame) -> DataFrame:
    """Volume-weighted price of each slot in each quarter-hour before gate closure in which it was traded.

    ``trades`` holds every trade once. Returns delivery_start, at, price.
    """
    return (trades.select(slot_floor("executed_at").alias("at"), "price_eur_mwh", "volume_mw",
                          F.explode(covered_slots("delivery_start", "delivery_end")).alias("delivery_start"))
            .where(F.col("at") <= _gate_closure())
            .groupBy("delivery_start", "at")
            .agg(F.sum("volume_mw").alias("volume"), F.sum(F.col("price_eur_mwh") * F.col("volume_mw")).alias("value"))
            .where("volume > 0").select("delivery_start", "at", (F.col("value") / F.col("volume")).alias("price")))


def forecast_trading(points: DataFrame, trades: DataFrame) -> DataFrame:
    """What selling the portfolio forecast, and trading every revision of it, would have earned per slot.

    At each trading step the sold position moves to the forecast known by then;
    the difference is sold, or bought back, at the step's price. One row per
    slot with a forecast: steps, turnover_mwh, revenue_eur, sold_mwh (position
    after the last step) and final_mwh (forecast at gate closure).
    """
    changes = forecast_changes(points).select("delivery_start", "at", "change_mw", F.lit(None).cast("double").alias("price"))
    steps = trading_steps(trades).select("delivery_start", "at", F.lit(None).cast("double").alias("change_mw"), "price")
    # a version counts from its own time on, so it comes before a step that starts then
    so_far = Window.partitionBy("delivery_start").orderBy("at", F.col("price").isNotNull())
    traded = F.col("price").isNotNull()
    position = F.coalesce(F.sum("change_mw").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0.0))
    held = F.coalesce(F.last(F.when(traded, F.col("position")), ignorenulls=True)
                      .over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sold = F.when(traded, F.col("position") - F.col("held")) * SLOT_HOURS
    none = F.lit(0.0)
    return (changes.unionByName(steps).withColumn("position", position).withColumn("held", held)
            .groupBy("delivery_start")
            .agg(F.count("price").alias("steps"), F.coalesce(F.sum(F.abs(sold)), none).alias("turnover_mwh"),
                 F.coalesce(F.sum(sold * F.col("price")), none).alias("revenue_eur"),
                 F.coalesce(F.sum(sold), none).alias("sold_mwh"), (F.sum("change_mw") * SLOT_HOURS).alias("final_mwh"))
            .where("final_mwh is not null"))
