"""Imbalance: priced deviation of the best estimate from the tradeable forecast.

Price tables are keyed by slot and do not grow with the portfolio (about
35,000 slots a year), so Spark broadcasts them while they are small; the
per-asset tables stay partitioned by (asset_id, delivery_start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import local_date

#: A portfolio that deviates by less (MWh) is in balance.
BALANCED_MWH = 1e-9


def effective_imbalance_price(prices: DataFrame) -> DataFrame:
    """Final price where published, otherwise the estimate, with its source.

    Both prices of a slot come from the same kind; there is no mixing.
    """
    ranked = F.max(F.struct(F.when(F.col("kind") == "final", 1).otherwise(0).alias("is_final"),
                            "short_price", "long_price", "kind")).alias("p")
    return (prices.filter(F.col("kind").isin("final", "estimate"))
            .groupBy("delivery_start").agg(ranked)
            .select("delivery_start", F.col("p.short_price").alias("short_price"),
                    F.col("p.long_price").alias("long_price"), F.col("p.kind").alias("price_source")))


def imbalance_cost(tradeable: DataFrame, infeed: DataFrame, prices: DataFrame,
                   signed: bool = False) -> DataFrame:
    """Imbalance volume and cost per asset and slot with a tradeable forecast.

    ``volume_mwh = (actual - forecast) / 1000 * 0.25``; a shortfall is priced at
    the short price, a surplus at the long price; ``cost = |volume| * price``
    (a negative price is a credit), or ``-volume * price`` when ``signed``.
    No price gives a NULL cost.
    """
    actual = infeed.select("asset_id", "delivery_start", F.col("best_kw").alias("actual_kw"))
    rows = (tradeable.select("asset_id", "delivery_start", "forecast_kw")
            .join(actual, ["asset_id", "delivery_start"], "left")
            .withColumn("actual_kw", F.coalesce("actual_kw", F.lit(0.0)))
            .withColumn("volume_mwh", (F.col("actual_kw") - F.col("forecast_kw")) / 1000.0 * 0.25)
            .join(prices, "delivery_start", "left"))
    price = F.when(F.col("volume_mwh") < 0, F.col("short_price")).otherwise(F.col("long_price"))
    rows = rows.withColumn("price_eur_mwh", price)
    cost = (-F.col("volume_mwh") if signed else F.abs("volume_mwh")) * F.col("price_eur_mwh")
    return rows.select("asset_id", "delivery_start", "forecast_kw", "actual_kw", "volume_mwh",
                       "price_eur_mwh", "price_source", cost.alias("cost_eur"))


def imbalance_totals(costs: DataFrame) -> DataFrame:
    """Volume and cost per asset plus one portfolio row (``rollup``)."""
    return (costs.rollup("asset_id")
            .agg(F.sum("volume_mwh").alias("volume_mwh"), F.sum(F.abs("volume_mwh")).alias("abs_volume_mwh"),
                 F.sum("cost_eur").alias("cost_eur"), F.count_if(F.col("cost_eur").isNull()).alias("unpriced_slots"),
                 F.grouping_id().alias("_g"))
            .select(F.when(F.col("_g") == 1, "portfolio").otherwise("asset").alias("level"),
                    "asset_id", "volume_mwh", "abs_volume_mwh",
                    F.coalesce("cost_eur", F.lit(0.0)).alias("cost_eur"), "unpriced_slots"))


def pooled_imbalance(costs: DataFrame, prices: DataFrame) -> DataFrame:
    """Portfolio volume, price and cost per slot when all assets are settled as one.

    Only rows of ``costs`` with a cost count. The portfolio's own direction
    decides which of the slot's prices applies.
    """
    volume = F.col("volume_mwh")
    price = F.when(volume < 0, F.col("short_price")).when(volume > 0, F.col("long_price"))
    return (costs.filter(F.col("cost_eur").isNotNull()).groupBy("delivery_start").agg(F.sum("volume_mwh").alias("volume_mwh"))
            .join(prices, "delivery_start", "left")
            .select("delivery_start", F.when(F.abs(volume) >= BALANCED_MWH, volume).otherwise(0.0).alias("volume_mwh"),
                    price.alias("price_eur_mwh"))
            .withColumn("pooled_eur", F.when(volume == 0, 0.0).otherwise(F.abs(volume) * F.col("price_eur_mwh"))))


def netting_benefit(costs: DataFrame, pooled: DataFrame) -> DataFrame:
    """Imbalance cost of each asset and day alone and as its share of the pooled cost, and what pooling saves.

    An asset that offsets the portfolio's deviation has a share of opposite sign.
    """
    slots = pooled.select("delivery_start", F.col("price_eur_mwh").alias("price"), F.signum("volume_mwh").alias("direction"))
    share = F.when(F.col("direction") == 0, 0.0).otherwise(F.col("volume_mwh") * F.col("direction") * F.col("price"))
    return (costs.filter(F.col("cost_eur").isNotNull()).select("asset_id", "delivery_start", "volume_mwh", "cost_eur")
            .join(slots, "delivery_start")
            .groupBy("asset_id", local_date("delivery_start").alias("local_date"))
            .agg(F.count("*").alias("slots"), F.sum("volume_mwh").alias("volume_mwh"), F.sum("cost_eur").alias("standalone_eur"),
                 F.sum(share).alias("pooled_eur"))
            .withColumn("benefit_eur", F.col("standalone_eur") - F.col("pooled_eur")))
