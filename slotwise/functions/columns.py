"""Scalar column expressions.

All helpers compose built-in functions so expressions stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.session import MARKET_TZ

#: Length of one delivery slot in minutes.
SLOT_MINUTES = 15

_MICROS_PER_MINUTE = 60 * 1_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- time -----------------------------------------------------------------

def epoch_seconds_to_ts(col) -> Column:
    """Epoch seconds held as a double (forecast arrays) to a UTC timestamp."""
    c = _c(col)
    return F.when(~F.isnan(c), F.timestamp_micros(F.round(c * 1_000_000).cast("long")))


def epoch_millis_to_ts(col) -> Column:
    """Epoch milliseconds held as a double (live arrays) to a UTC timestamp."""
    c = _c(col)
    return F.when(~F.isnan(c), F.timestamp_micros(F.round(c * 1000).cast("long")))


def utc_text_to_ts(col, fmt: str) -> Column:
    """Parse text with an explicit pattern; unparseable text gives NULL."""
    return F.try_to_timestamp(_c(col), F.lit(fmt))


def slot_floor(col, minutes: int = SLOT_MINUTES) -> Column:
    """Floor a timestamp to the start of its slot (UTC grid)."""
    step = minutes * _MICROS_PER_MINUTE
    return F.timestamp_micros(F.floor(F.unix_micros(_c(col)) / step) * step)


def covered_slots(start, end, minutes: int = SLOT_MINUTES) -> Column:
    """Array of slot starts in ``[start, end)``.

    A NULL end covers only the slot of ``start``; ``end <= start`` covers none.
    Slot starts are on the UTC grid, so an unaligned start begins at the next
    grid point.
    """
    s, e = _c(start), _c(end)
    step = minutes * _MICROS_PER_MINUTE
    first = F.timestamp_micros(F.ceil(F.unix_micros(s) / step) * step)
    last = F.timestamp_micros(F.ceil(F.unix_micros(e) / step) * step - step)
    interval = F.expr(f"INTERVAL {minutes} MINUTES")
    return (
        F.when(e.isNull(), F.array(slot_floor(s, minutes)))
        .when(last >= first, F.sequence(first, last, interval))
        .otherwise(F.array().cast("array<timestamp>"))
    )


def hours_between(start, end) -> Column:
    """Fractional hours from start to end."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / (60.0 * _MICROS_PER_MINUTE)


def local_date(col, tz: str = MARKET_TZ) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(_c(col), tz))


def local_hour(col, tz: str = MARKET_TZ) -> Column:
    """Hour of day (0-23) of an instant in zone ``tz``."""
    return F.hour(F.from_utc_timestamp(_c(col), tz))


def local_month(col, tz: str = MARKET_TZ) -> Column:
    """Month label ``yyyy-MM`` of an instant in zone ``tz``."""
    return F.date_format(F.from_utc_timestamp(_c(col), tz), "yyyy-MM")


def local_midnight(date_col, tz: str = MARKET_TZ) -> Column:
    """UTC instant of local midnight at the start of a calendar date."""
    return F.to_utc_timestamp(_c(date_col).cast("timestamp"), tz)


# --- numbers ----------------------------------------------------------------

def to_energy(kw, hours: float = 0.25) -> Column:
    """Average kW over ``hours`` to MWh; with ``hours=1`` it is kW to MW."""
    return _c(kw) / 1000.0 * hours


def clean_power(col) -> Column:
    """Coerce to a number; unparseable, missing, NaN and negative values become 0."""
    v = _c(col).try_cast("double")
    v = F.nanvl(v, F.lit(None).cast("double"))
    return F.coalesce(F.greatest(v, F.lit(0.0)), F.lit(0.0))


def round_half_up(col, places: int) -> Column:
    """Round half away from zero, as on paper.

    The value is first rounded to 9 decimals, which removes the binary noise of
    double arithmetic (a mean of 1926.57 and 1926.58 is 1926.575, not
    1926.5749999999998), so ties round up whatever order the sum was taken in.
    """
    return F.round(F.round(_c(col), 9), places)


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when the divisor is zero or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


# --- labels -----------------------------------------------------------------

def live_asset_id(key_col="key") -> Column:
    """Asset id of a live file: ``key.asset_id``, else ``key.entity_id``.

    Empty strings count as missing; the result is NULL when both are missing.
    """
    k = _c(key_col)
    return F.coalesce(F.nullif(k["asset_id"], F.lit("")), F.nullif(k["entity_id"], F.lit("")))


def asset_type_coded(asset_id) -> Column:
    """Technology from the id as the infeed job codes it: wind, solar or unknown."""
    a = _c(asset_id)
    return (F.when(a.contains("WND"), "wind")
            .when(a.contains("SOL"), "solar")
            .otherwise("unknown"))


def asset_type_title(asset_id) -> Column:
    """Technology label of reports: ``Wind`` when the id contains WND, else ``Solar``."""
    return F.when(_c(asset_id).contains("WND"), "Wind").otherwise("Solar")


def trim_lower(col) -> Column:
    return F.lower(F.trim(_c(col)))


def side_sign(side_norm) -> Column:
    """+1 for a sell, -1 for a buy, NULL for anything else."""
    s = _c(side_norm)
    return F.when(s == "sell", F.lit(1)).when(s == "buy", F.lit(-1)).cast("int")


def book_label(line_no, books: int = 10, first_line: int = 3) -> Column:
    """Round-robin trading book ``A01``..``A<books>`` from the line number."""
    return F.format_string("A%02d", F.pmod(_c(line_no) - first_line, F.lit(books)) + 1)


def position_label(net) -> Column:
    """``Long`` for net selling, ``Short`` for net buying, else ``Balanced``."""
    n = _c(net)
    return F.when(n > 0, "Long").when(n < 0, "Short").otherwise("Balanced")


def file_pattern(col, regex: str, group: int = 1) -> Column:
    """Capture group of a file-name pattern; NULL when the name does not match."""
    c = _c(col)
    return F.when(c.rlike(regex), F.regexp_extract(c, regex, group))
