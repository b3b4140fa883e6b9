"""What was believed about each asset's output at any moment since delivery began.

Every input counts from the time it was known. What was known before a slot's
delivery began is merged into its first belief before anything is shuffled, so
the many forecasts of a slot leave about one row; only late forecasts, live
files, curtailments and meter files add more. Running maxima and sums over
these few rows then give the best estimate after each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import slot_floor
from slotwise.operators.infeed import KEY, apply_priority, meter_assets
from slotwise.operators.revisions import LEAST_CHANGE, reading_history
from slotwise.sources.forecasts import envelope_points
from slotwise.sources.grid import curtailments_known
from slotwise.sources.live import file_versions, samples_of

#: A live mean needs so many samples.
LEAST_SAMPLES = 3


def _news(df: DataFrame, known_at: str, **values: Column) -> DataFrame:
    """One row per asset, slot and time from which something new was known, never before delivery began."""
    return (df.groupBy(*KEY, F.greatest(known_at, "delivery_start").alias("known_from"))
            .agg(*(value.alias(name) for name, value in values.items())))


def _live_news(live_files: DataFrame) -> DataFrame:
    """What each version of a live file adds to its slots when it arrives and takes back when the next one does."""
    sums = (samples_of(file_versions(live_files), "arrived_at", "replaced_at")
            .groupBy("asset_id", slot_floor("ts").alias("delivery_start"), "arrived_at", "replaced_at")
            .agg(F.sum("kw").alias("kw"), F.count("*").alias("n")))
    steps = F.array(F.struct(F.col("arrived_at").alias("at"), "kw", "n"),
                    F.struct(F.col("replaced_at").alias("at"), (-F.col("kw")).alias("kw"), (-F.col("n")).alias("n")))
    return _news(sums.select(*KEY, F.inline(steps)).where("at is not null"), "at", live_sum=F.sum("kw"), live_n=F.sum("n"))


def infeed_history(meter_readings: DataFrame, redispatch_flags: DataFrame, live_files: DataFrame, envelopes: DataFrame,
                   contracts: DataFrame) -> DataFrame:
    """Periods in which the best estimate of an asset's slot stayed the same.

    Takes the raw tables; contracts always count in full. Returns asset_id,
    delivery_start, known_from, known_to (exclusive, null if the estimate still
    holds), best_kw and data_source. Periods begin with delivery at the
    earliest; times without an estimate have no row.
    """
    forecasts = _news(envelope_points(envelopes).where("version <= delivery_start"), "fetched_at",
                      forecast=F.max(F.struct("version", "fetched_at", "forecast_kw", "delivery_end")))
    finals = _news(reading_history(meter_readings, contracts).withColumn("at", F.col("as_of").cast("timestamp")), "at",
                   final=F.max(F.struct("as_of", "final_kw")))
    flags = _news(curtailments_known(redispatch_flags).join(meter_assets(contracts), "metering_point_id"), "known_at",
                  curtailed=F.lit(True))
    news = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [forecasts, finals, flags, _live_news(live_files)])
    at_once = news.groupBy(*KEY, "known_from").agg(
        *(F.max(c).alias(c) for c in ("forecast", "final", "curtailed")), F.sum("live_sum").alias("live_sum"), F.sum("live_n").alias("live_n"))
    in_order = Window.partitionBy(*KEY).orderBy("known_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = at_once.select(
        *KEY, "known_from", F.max("final").over(so_far)["final_kw"].alias("final_kw"),
        F.when(F.sum("live_n").over(so_far) >= LEAST_SAMPLES, F.sum("live_sum").over(so_far) / F.sum("live_n").over(so_far)).alias("live_kw"),
        F.max("forecast").over(so_far)["forecast_kw"].alias("forecast_kw"),
        F.coalesce(F.max("curtailed").over(so_far), F.lit(False)).alias("is_curtailed"))
    nothing = F.coalesce("final_kw", "live_kw", "forecast_kw").isNull()
    beliefs = (apply_priority(known, "known_from")
               .select(*KEY, "known_from", F.when(~nothing, F.struct("best_kw", "data_source")).alias("belief")))
    before = F.lag("belief").over(in_order)
    same = (F.col("belief.data_source").eqNullSafe(before["data_source"])
            & (F.coalesce(F.abs(F.col("belief.best_kw") - before["best_kw"]), F.lit(0.0)) <= LEAST_CHANGE))
    return (beliefs.withColumn("same", same).where("not same")
            .withColumn("known_to", F.lead("known_from").over(in_order))
            .where("belief is not null").select(*KEY, "known_from", "known_to", "belief.*"))


def believed_at(history: DataFrame, when) -> DataFrame:
    """The best estimate of each slot as it was known at ``when``, for slots whose delivery had begun."""
    at = F.lit(when).cast("timestamp")
    return (history.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
            .select(*KEY, "best_kw", "data_source"))
