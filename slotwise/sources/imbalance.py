"""German imbalance price files (final and estimate).

All values are text: the date, zone and clock times sit in separate columns and
prices use a decimal comma. Decimal commas are converted explicitly, because a
locale-free numeric read would silently misplace the decimal point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import file_pattern

IMBALANCE_FILE = r"^imbalance_price_(final|estimate)_(\d{8}_\d{6})\.csv$"

#: Pattern of a price text: optional sign, digits, optional comma and decimals.
_PRICE_TEXT = r"^-?\d+(,\d+)?$"


def _price(col: str) -> F.Column:
    text = F.trim(F.col(col))
    return F.when(text.rlike(_PRICE_TEXT),
                  F.regexp_replace(text, ",", ".").try_cast("decimal(20,6)")).cast("double")


def imbalance_rows(imbalance_prices: DataFrame) -> DataFrame:
    """Typed rows of every file, parse failures included (NULL fields)."""
    start_text = F.concat_ws(" ", "datum", "von", "zeitzone")
    end_text = F.concat_ws(" ", "datum", "bis", "zeitzone")
    start = F.try_to_timestamp(start_text, F.lit("dd.MM.yyyy HH:mm VV"))
    end = F.try_to_timestamp(end_text, F.lit("dd.MM.yyyy HH:mm VV"))
    end = F.when(F.col("bis") == "00:00", end + F.expr("INTERVAL 1 DAY")).otherwise(end)
    return imbalance_prices.select(
        file_pattern("file_name", IMBALANCE_FILE, 1).alias("kind"),
        F.to_timestamp(file_pattern("file_name", IMBALANCE_FILE, 2), "yyyyMMdd_HHmmss").alias("published_at"),
        start.alias("delivery_start"), end.alias("delivery_end"),
        _price("rebap_unterdeckt").alias("short_price"),
        _price("rebap_ueberdeckt").alias("long_price"),
        "file_name", "rebap_unterdeckt", "rebap_ueberdeckt")


def _parsed_ok() -> F.Column:
    return (F.col("kind").isNotNull() & F.col("delivery_start").isNotNull()
            & F.col("short_price").isNotNull() & F.col("long_price").isNotNull())


def quarantined_imbalance_rows(imbalance_prices: DataFrame) -> DataFrame:
    """Rows whose kind, time or prices cannot be parsed."""
    return imbalance_rows(imbalance_prices).filter(~_parsed_ok())


def imbalance_prices(imbalance_prices: DataFrame) -> DataFrame:
    """One typed price row per kind and slot; the latest publication wins."""
    latest = F.max(F.struct("published_at", "short_price", "long_price", "delivery_end")).alias("p")
    return (imbalance_rows(imbalance_prices).filter(_parsed_ok())
            .groupBy("kind", "delivery_start").agg(latest)
            .select("kind", "delivery_start", F.col("p.delivery_end").alias("delivery_end"),
                    F.col("p.short_price").alias("short_price"),
                    F.col("p.long_price").alias("long_price")))
