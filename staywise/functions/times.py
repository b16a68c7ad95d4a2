"""Timestamp helpers. All timestamps are ``timestamp_ntz``, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    replace,
    try_element_at,
    weekday,
    when,
    year,
)

from staywise.functions.numbers import bin_label, flag
from staywise.functions.text import (
    ColumnOrName,
    to_column,
    collection_literal,
    pad_pattern,
    trim_to_null,
)
from staywise.schema import UNKNOWN

SECONDS_PER_DAY = 86_400

# Upper edges (in days) and labels for the length-of-stay bins.
STAY_BIN_EDGES = (1, 7, 30, 90, 180)
STAY_BINS = (
    "<=1 day",
    "1-7 days",
    "7-30 days",
    "30-90 days",
    "90-180 days",
    ">180 days",
)
# Long-stay flag columns and their exclusive thresholds in days.
LONG_STAY_FLAGS = {f"long_stay_{days}": days for days in (30, 60, 90)}
# Three-month seasons, with winter starting in December.
SEASONS = ("winter", "spring", "summer", "fall")

# Matches years 1678 to 2261; values outside this range are placeholders, not real timestamps.
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_MINUTES_AND_SECONDS = r":[0-5]\d:[0-5]\d"
_ISO_TIME = pad_pattern(
    rf"{_YEAR}-\d\d-\d\d(?:[ T]\d\d{_MINUTES_AND_SECONDS}(?:\.\d{{1,6}})?)?"
)
_TWELVE_HOUR_TIME = pad_pattern(
    rf"(\d\d)/(\d\d)/({_YEAR}) ((?:0[1-9]|1[0-2]){_MINUTES_AND_SECONDS}) [AP]M"
)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp string, returning null instead of raising on malformed or invalid values.

    Supported formats, after trimming, are ``2023-05-17``, ``2023-05-17 14:05:00`` (optionally with a ``T``
    separator and up to six fractional digits) and ``05/17/2023 02:05:00 PM``.
    """
    text_col = to_column(text)
    iso_ts = trim_to_null(text_col).try_cast("timestamp_ntz")
    # Rewrite as the equivalent AM time in ISO format, mapping hour 12 to 00.
    am_text = replace(
        regexp_replace(text_col, _TWELVE_HOUR_TIME, "$3-$1-$2 $4"),
        lit(" 12:"),
        lit(" 00:"),
    )
    twelve_hour_ts = am_text.try_cast("timestamp_ntz") + make_dt_interval(
        hours=flag(text_col.contains("PM")) * 12
    )
    return when(text_col.rlike(_ISO_TIME), iso_ts).when(
        text_col.rlike(_TWELVE_HOUR_TIME), twelve_hour_ts
    )


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, treating every day as 86,400 seconds."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)").cast("double")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since 1970-01-01 00:00:00."""
    return elapsed_seconds(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def season(month: ColumnOrName) -> Column:
    """Return the season for a month number, or ``Unknown`` for null."""
    season_by_month = [SEASONS[month_number % 12 // 3] for month_number in range(1, 13)]
    return coalesce(
        try_element_at(collection_literal(season_by_month), month), lit(UNKNOWN)
    )


def calendar_features(
    timestamp: ColumnOrName, prefix: str = "intake_"
) -> dict[str, Column]:
    """Return the year, month, day of week (Monday is 0), hour, weekend flag and season, keyed by column name."""
    return {
        f"{prefix}year": year(timestamp),
        f"{prefix}month": F.month(timestamp),
        f"{prefix}dayofweek": weekday(timestamp),
        f"{prefix}hour": hour(timestamp),
        f"{prefix}is_weekend": flag(weekday(timestamp) >= 5),
        f"{prefix}season": season(F.month(timestamp)),
    }


def stay_bin(days: ColumnOrName) -> Column:
    """Return the length-of-stay bin label. Each bin includes its upper edge."""
    return bin_label(days, STAY_BIN_EDGES, STAY_BINS)


def stay_lengths(start: ColumnOrName, end: ColumnOrName) -> dict[str, Column]:
    """Return the length of stay in days, in hours and as a bin label, keyed by column name."""
    days = elapsed_seconds(start, end) / SECONDS_PER_DAY
    return {
        "length_of_stay_days": days,
        "length_of_stay_hours": days * 24,
        "length_of_stay_bin": stay_bin(days),
    }


def long_stay_flags(days: ColumnOrName) -> dict[str, Column]:
    """Return one flag per long-stay threshold, keyed by column name."""
    days_col = to_column(days)
    return {
        name: flag(days_col > threshold) for name, threshold in LONG_STAY_FLAGS.items()
    }
