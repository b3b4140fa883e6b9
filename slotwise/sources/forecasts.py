"""Forecast responses: flatten versioned forecast envelopes into points.

An envelope holds four parallel arrays (start, end, version, power). Times are
epoch seconds even though the envelope's ``units`` say milliseconds. Each
position of the arrays is one point of one forecast version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import epoch_seconds_to_ts

_ARRAYS = 4


def _array(i: int):
    return F.get(F.col("values"), i)


def envelope_problem() -> F.Column:
    """Why an envelope cannot be flattened, or NULL when it is well formed."""
    sizes = [F.size(_array(i)) for i in range(_ARRAYS)]
    missing = F.lit(False)
    for i in range(_ARRAYS):
        missing = missing | _array(i).isNull()
    equal = F.lit(True)
    for s in sizes[1:]:
        equal = equal & (s == sizes[0])
    return (F.when(F.col("key.asset_id").isNull(), "no_asset_id")
            .when(F.col("values").isNull() | (F.size("values") < _ARRAYS) | missing, "missing_arrays")
            .when(~equal, "unequal_lengths"))


def quarantined_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes that cannot be flattened, with the reason."""
    return (envelopes.withColumn("reason", envelope_problem())
            .filter(F.col("reason").isNotNull())
            .select(F.col("key.asset_id").alias("asset_id"),
                    F.col("key.type_id").alias("type_id"), "fetched_at", "reason"))


def envelope_points(envelopes: DataFrame, keep_null_power: bool = False) -> DataFrame:
    """All points of well-formed envelopes.

    Columns: asset_id, type_id, delivery_start, delivery_end, version,
    forecast_kw, fetched_at. Points with NULL power are dropped unless
    ``keep_null_power``.
    """
    # the compact responses are dealt out by their own fields before each becomes many rows
    good = (envelopes.filter(envelope_problem().isNull() & (F.size(_array(0)) > 0))
            .repartition("key", "fetched_at"))
    idx = F.sequence(F.lit(0), F.size(_array(0)) - 1)
    points = F.transform(idx, lambda i: F.struct(
        F.get(_array(0), i).alias("start_s"),
        F.get(_array(1), i).alias("end_s"),
        F.get(_array(2), i).alias("version_s"),
        F.get(_array(3), i).alias("power")))
    flat = (good.select(F.col("key.asset_id").alias("asset_id"),
                        F.col("key.type_id").alias("type_id"), "fetched_at",
                        F.inline(points))
            .select("asset_id", "type_id",
                    epoch_seconds_to_ts("start_s").alias("delivery_start"),
                    epoch_seconds_to_ts("end_s").alias("delivery_end"),
                    epoch_seconds_to_ts("version_s").alias("version"),
                    F.col("power").alias("forecast_kw"), "fetched_at"))
    if not keep_null_power:
        flat = flat.filter(F.col("forecast_kw").isNotNull() & ~F.isnan("forecast_kw"))
    return flat


def forecast_points(envelopes: DataFrame) -> DataFrame:
    """Long forecast table: one row per asset, slot and version.

    Repeated envelopes add nothing; when copies of a point disagree the copy
    fetched last wins. Copies are combined before the shuffle on the point key.
    """
    keys = ["asset_id", "delivery_start", "version"]
    best = F.max(F.struct("fetched_at", "forecast_kw", "delivery_end", "type_id")).alias("b")
    return (envelope_points(envelopes).groupBy(*keys).agg(best)
            .select("asset_id", F.col("b.type_id").alias("type_id"), "delivery_start",
                    F.col("b.delivery_end").alias("delivery_end"), "version",
                    F.col("b.forecast_kw").alias("forecast_kw"),
                    F.col("b.fetched_at").alias("fetched_at")))
