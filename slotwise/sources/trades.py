"""Exchange trades: the portfolio's own desk exports and the public trade tape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import book_label, file_pattern, hours_between, local_date, side_sign, trim_lower

#: Public export files: trading day, then the UTC time of the export.
PUBLIC_EXPORT_FILE = r"^Public_Trades-\d{8}-(\d{8}T\d{9})Z\.csv$"


def counted_trade_lines(own_trades: DataFrame) -> DataFrame:
    """Own trade lines that count: one per non-NULL trade id (its lowest line).

    Lines with a NULL trade id all count. Deduplication aggregates by trade id
    (no window), so NULL ids never form one giant partition.
    """
    cols = [c for c in own_trades.columns]
    rest = [c for c in cols if c not in ("trade_id", "line_no", "file_name")]
    first = F.min(F.struct("line_no", "file_name", *rest)).alias("t")
    ided = (own_trades.filter(F.col("trade_id").isNotNull())
            .groupBy("trade_id").agg(first)
            .select("trade_id", *[F.col(f"t.{c}").alias(c) for c in ["line_no", "file_name", *rest]]))
    unided = own_trades.filter(F.col("trade_id").isNull())
    return ided.select(*cols).unionByName(unided.select(*cols))


def prepare_trades(own_trades: DataFrame, duration_weighted: bool = True, books: int = 10,
                   dedupe: bool = True) -> DataFrame:
    """Normalised own trades with sign, duration, revenue and trading book.

    ``sign`` is +1 for sell, -1 for buy, NULL otherwise; ``hours`` is the
    delivery length (0.25 when the end is missing). Revenue is weighted by
    duration unless ``duration_weighted`` is False. ``dedupe=False`` skips
    the repeat rule for lines already reduced to the counted ones.
    """
    lines = counted_trade_lines(own_trades) if dedupe else own_trades
    hours = F.when(F.col("delivery_end").isNull(), F.lit(0.25)).otherwise(
        hours_between("delivery_start", "delivery_end"))
    weight = F.col("hours") if duration_weighted else F.lit(1.0)
    return (lines
            .withColumn("side_norm", trim_lower("side"))
            .withColumn("sign", side_sign("side_norm"))
            .withColumn("hours", hours)
            .withColumn("signed_volume_mw", F.col("volume_mw") * F.col("sign"))
            .withColumn("revenue_eur", F.col("volume_mw") * F.col("price_eur_mwh") * F.col("sign") * weight)
            .withColumn("book_id", book_label("line_no", books))
            .select("file_name", "line_no", "trade_id", "side_norm", "sign", "delivery_start",
                    "delivery_end", "hours", "volume_mw", "price_eur_mwh", "signed_volume_mw",
                    "revenue_eur", "book_id", "executed_at"))


def distinct_market_trades(market_trades: DataFrame) -> DataFrame:
    """Public tape with repeated trade ids counted once (copies are alike)."""
    return market_trades.dropDuplicates(["trade_id"])


def market_tape(market_trades: DataFrame) -> DataFrame:
    """Deduplicated tape with Berlin delivery date and publication delay in seconds."""
    delay = (F.unix_micros("published_at") - F.unix_micros("executed_at")) / 1e6
    return (distinct_market_trades(market_trades)
            .withColumn("delivery_date", local_date("delivery_start"))
            .withColumn("delay_s", delay))


def _export_line_ok() -> F.Column:
    """Whether a line of a public export is a trade: nothing missing, and an end after its start."""
    needed = ("trade_id", "delivery_start", "delivery_end", "volume_mw", "price_eur_mwh")
    ok = F.col("delivery_end") > F.col("delivery_start")
    for name in needed:
        ok = ok & F.col(name).isNotNull()
    return F.coalesce(ok & ~F.isnan("volume_mw") & ~F.isnan("price_eur_mwh"), F.lit(False))


def rejected_export_lines(exports: DataFrame) -> DataFrame:
    """Lines of public export files that are no valid trade."""
    return exports.filter(~_export_line_ok())


def export_versions(exports: DataFrame) -> DataFrame:
    """Newest valid line of each trade in public export files, when it first came, and the files that list it."""
    exported = F.to_timestamp(file_pattern("file_name", PUBLIC_EXPORT_FILE), "yyyyMMdd'T'HHmmssSSS")
    newest = F.struct("exported_at", "file_name", "line_no", "delivery_start", "delivery_end", "volume_mw",
                      "price_eur_mwh", "executed_at")
    return (exports.filter(_export_line_ok()).withColumn("exported_at", exported)
            .groupBy("trade_id").agg(F.max(newest).alias("newest"), F.min("exported_at").alias("first_exported_at"),
                                     F.collect_set("file_name").alias("files")))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Merge the ``export_versions`` of several files or merges; order and repeats don't matter."""
    return (versions.groupBy("trade_id")
            .agg(F.max("newest").alias("newest"), F.min("first_exported_at").alias("first_exported_at"),
                 F.array_distinct(F.flatten(F.collect_list("files"))).alias("files")))


def public_tape(versions: DataFrame) -> DataFrame:
    """One row per trade from ``export_versions``, with its Berlin delivery date and the number of its exports."""
    return (versions.select("trade_id", "newest.*", "first_exported_at", F.size("files").cast("long").alias("exports"))
            .select("trade_id", "delivery_start", "delivery_end", "volume_mw", "price_eur_mwh", "executed_at",
                    local_date("delivery_start").alias("delivery_date"), "exported_at", "first_exported_at", "exports"))
