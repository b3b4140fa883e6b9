"""Optional inputs of the flat invoice: tariff overrides and redispatch events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import utc_text_to_ts

#: Timestamp text of redispatch events, e.g. ``2026-03-28T09:45:00+00:00``.
EVENT_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def redispatch_events(events: DataFrame) -> DataFrame:
    """Distinct events: asset_id, delivery_start, compensation_price."""
    return (events.select("asset_id",
                          utc_text_to_ts("delivery_start", EVENT_TS_FORMAT).alias("delivery_start"),
                          "compensation_price")
            .distinct())


def tariff_overrides(overrides: DataFrame) -> DataFrame:
    """One override per asset; each field independently from the greatest file name.

    NULL fields keep the default, and repeated rows count once.
    """
    def pick(field: str) -> F.Column:
        return F.max_by(F.col(field), F.when(F.col(field).isNotNull(),
                                             F.struct("file_name", field))).alias(field)
    return overrides.groupBy("asset_id").agg(pick("price"), pick("fee"))
