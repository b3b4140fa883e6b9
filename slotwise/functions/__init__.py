"""Column helpers shared by the operators. Each returns a native Spark ``Column``."""

from slotwise.functions.columns import (
    SLOT_MINUTES,
    asset_type_coded,
    asset_type_title,
    book_label,
    clean_power,
    covered_slots,
    epoch_millis_to_ts,
    epoch_seconds_to_ts,
    file_pattern,
    hours_between,
    live_asset_id,
    local_date,
    local_hour,
    local_month,
    local_midnight,
    position_label,
    round_half_up,
    safe_ratio,
    side_sign,
    slot_floor,
    to_energy,
    trim_lower,
    utc_text_to_ts,
)

__all__ = [
    "SLOT_MINUTES",
    "asset_type_coded",
    "asset_type_title",
    "book_label",
    "clean_power",
    "covered_slots",
    "epoch_millis_to_ts",
    "epoch_seconds_to_ts",
    "file_pattern",
    "hours_between",
    "live_asset_id",
    "local_date",
    "local_hour",
    "local_month",
    "local_midnight",
    "position_label",
    "round_half_up",
    "safe_ratio",
    "side_sign",
    "slot_floor",
    "to_energy",
    "trim_lower",
    "utc_text_to_ts",
]
