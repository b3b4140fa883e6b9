"""Statistical operators: forecast correction, profile clustering, anomaly flags.

All three are expressed with aggregates and joins so they scale with the
data: least squares as sums of products, k-means through Spark ML, and robust
statistics through approximate percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import local_hour
from slotwise.session import work_dir


def _technology() -> F.Column:
    return F.when(F.col("asset_id").contains("WND"), "wind").otherwise("solar")


def fit_forecast_correction(pairs: DataFrame) -> DataFrame:
    """Per technology, ordinary least squares ``final = intercept + slope * forecast``.

    ``pairs`` holds asset_id, forecast_kw and final_kw. The fit is closed-form
    from five additive sums, so it is one aggregation with map-side combine.
    With fewer than two distinct forecasts the slope is 1 and the intercept
    the mean residual.
    """
    x, y = F.col("forecast_kw"), F.col("final_kw")
    sums = (pairs.filter(x.isNotNull() & y.isNotNull())
            .groupBy(_technology().alias("technology"))
            .agg(F.count("*").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                 F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy")))
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    var = n * sxx - sx * sx
    slope = F.when(var > 1e-9 * F.greatest(n * sxx, F.lit(1.0)), (n * sxy - sx * sy) / var).otherwise(F.lit(1.0))
    return (sums.withColumn("slope", slope)
            .withColumn("intercept", (sy - F.col("slope") * sx) / n)
            .select("technology", F.col("n").alias("training_points"), "slope", "intercept"))


def apply_forecast_correction(latest: DataFrame, model: DataFrame) -> DataFrame:
    """Corrected forecast, clipped at 0, for each latest-forecast row."""
    corrected = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("forecast_kw"))
    return (latest.withColumn("technology", _technology())
            .join(F.broadcast(model), "technology", "left")
            .withColumn("corrected_kw", F.coalesce(corrected, F.col("forecast_kw"))))


def forecast_correction(latest: DataFrame, actual: DataFrame) -> DataFrame:
    """Learn the correction on slots with a reading and apply it to slots without one.

    Output: asset_id, delivery_start, technology, forecast_kw, corrected_kw,
    slope, intercept, training_points. The per-technology model is a table of
    at most a few rows, broadcast to the scoring join.
    """
    keys = ["asset_id", "delivery_start"]
    pairs = latest.join(actual.select(*keys, "final_kw"), keys)
    model = fit_forecast_correction(pairs)
    unread = latest.join(actual.select(*keys), keys, "left_anti")
    return apply_forecast_correction(unread, model).select(
        "asset_id", "delivery_start", "technology", "forecast_kw", "corrected_kw", "slope", "intercept",
        "training_points")


def daily_profiles(output: DataFrame, tz: str = "Europe/Berlin") -> DataFrame:
    """Normalised mean profile per asset over the 24 local hours.

    ``output`` holds asset_id, delivery_start, kw. Each asset's hourly means
    are divided by its largest hourly mean, so assets of different size but
    the same shape get the same profile. Hours without data count as 0.
    """
    hourly = (output.groupBy("asset_id", local_hour("delivery_start", tz).alias("hour"))
              .agg(F.avg("kw").alias("kw")))
    peak = hourly.groupBy("asset_id").agg(F.max("kw").alias("peak"))
    grid = (hourly.select("asset_id").distinct()
            .select("asset_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    norm = (grid.join(hourly, ["asset_id", "hour"], "left").join(peak, "asset_id")
            .withColumn("v", F.when(F.col("peak") > 0, F.coalesce("kw", F.lit(0.0)) / F.col("peak"))
                        .otherwise(F.lit(0.0))))
    return (norm.groupBy("asset_id")
            .agg(F.sort_array(F.collect_list(F.struct("hour", "v"))).alias("p"))
            .select("asset_id", F.transform("p", lambda s: s["v"]).alias("profile")))


def cluster_profiles(profiles: DataFrame, k: int = 3, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """k-means over the normalised profiles (Spark ML); one row per asset.

    Output: asset_id, cluster, distance (to the cluster centre), profile_peak_hour.
    With fewer distinct profiles than ``k`` there are fewer clusters.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    # One row per asset: cached so the iterations do not recompute the profiles.
    vec = profiles.withColumn("features", array_to_vector("profile")).persist()
    n = vec.count()
    if n == 0:
        vec.unpersist()
        return profiles.select("asset_id", F.lit(None).cast("int").alias("cluster"),
                               F.lit(None).cast("double").alias("distance"),
                               F.lit(None).cast("int").alias("profile_peak_hour"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter).fit(vec)
    centres = model.clusterCenters()
    centre_df = profiles.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    scored = model.transform(vec).withColumnRenamed("prediction", "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    peak_hour = F.array_position("profile", F.array_max("profile")) - 1
    result = (scored.join(F.broadcast(centre_df), "cluster")
              .select("asset_id", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"),
                      peak_hour.cast("int").alias("profile_peak_hour")))
    # Materialise the small result in the shared checkpoint folder, then release the cache.
    work_dir(vec.sparkSession)
    result = result.checkpoint(eager=True)
    vec.unpersist()
    return result


def production_anomalies(actual: DataFrame, points: DataFrame, z_limit: float = 3.5, least_scale: float = 0.01,
                         tz: str = "Europe/Berlin") -> DataFrame:
    """Flag metered slots whose error departs from that of similar slots.

    For every slot with a reading, the residual is ``final_kw - forecast_kw``
    of the latest version issued before delivery; its lead (hours between
    version and delivery) is kept. Similar slots are those of the same asset
    and local hour. A robust z-score uses the group's median and median
    absolute deviation (both approximate percentiles, mergeable per group), but
    no less than ``least_scale`` of the asset's largest reading, so that a spike
    among constant errors stands out and rounding noise doesn't.
    """
    keys = ["asset_id", "delivery_start"]
    best = F.max(F.struct("version", "forecast_kw")).alias("b")
    latest = (points.filter(F.col("version") <= F.col("delivery_start"))
              .groupBy(*keys).agg(best)
              .select(*keys, F.col("b.version").alias("version"), F.col("b.forecast_kw").alias("forecast_kw")))
    rows = (actual.select(*keys, "final_kw").join(latest, keys)
            .withColumn("hour", local_hour("delivery_start", tz))
            .withColumn("residual_kw", F.col("final_kw") - F.col("forecast_kw"))
            .withColumn("lead_hours", (F.unix_micros("delivery_start") - F.unix_micros("version")) / 3.6e9))
    med = rows.groupBy("asset_id", "hour").agg(F.percentile_approx("residual_kw", 0.5, 10000).alias("median_kw"))
    dev = (rows.join(med, ["asset_id", "hour"])
           .withColumn("absdev", F.abs(F.col("residual_kw") - F.col("median_kw"))))
    mad = dev.groupBy("asset_id", "hour").agg(F.percentile_approx("absdev", 0.5, 10000).alias("mad_kw"),
                                              F.count("*").alias("similar_slots"))
    size = actual.groupBy("asset_id").agg(F.max(F.abs("final_kw")).alias("largest_kw"))
    scale = F.greatest(F.col("mad_kw") * 1.4826, F.col("largest_kw") * least_scale, F.lit(1e-9))
    return (dev.join(mad, ["asset_id", "hour"]).join(size, "asset_id")
            .withColumn("z_score", (F.col("residual_kw") - F.col("median_kw")) / scale)
            .withColumn("is_anomaly", F.abs("z_score") > z_limit)
            .select("asset_id", "delivery_start", "hour", "final_kw", "forecast_kw", "lead_hours",
                    "residual_kw", "median_kw", "mad_kw", "similar_slots", "z_score", "is_anomaly"))
