"""Calendar fields and filters on wall-clock timestamps.

Trip timestamps have no time zone. ``date_format``, ``date_trunc`` and ``timestampdiff`` convert
them through the session time zone, which shifts values that fall in a daylight saving gap. These
expressions avoid that conversion, so results don't depend on time zone or locale settings.
"""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    lpad,
    pmod,
    regexp_extract,
    timestamp_add,
    unix_timestamp,
    weekday,
    when,
)

from tripmart.periods import (
    DAY_SECONDS,
    FILE_KEY_PATTERN,
    HOUR_SECONDS,
    DateRange,
    Month,
)
from tripmart.schemas import DROPOFF, PICKUP

# Weekday names in report order: Monday is 1 and Sunday is 7.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Day type labels.
WEEKDAY, WEEKEND = "Weekday", "Weekend"
DAY_TYPE_HOURS = 2 * 24
RUSH_HOURS = (7, 8, 9, 16, 17, 18, 19)


def to_wall_seconds(time: Column | str) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01 00:00:00."""
    return unix_timestamp(time)


def from_wall_seconds(seconds: Column | str) -> Column:
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def slot_start(seconds: Column, slot_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``slot_seconds``."""
    return seconds - pmod(seconds, slot_seconds)


def duration_seconds() -> Column:
    """Return the trip duration in seconds, from pickup to dropoff."""
    return to_wall_seconds(DROPOFF) - to_wall_seconds(PICKUP)


def date_of(time: str) -> Column:
    """Extract the date. Like ``hour_of``, this uses arithmetic at half the built-in's cost."""
    return expr(
        f"date_from_unix_date(int(floor(unix_timestamp(`{time}`) / {DAY_SECONDS})))"
    )


def hour_of(time: str) -> Column:
    return expr(
        f"int(pmod(unix_timestamp(`{time}`), {DAY_SECONDS}) DIV {HOUR_SECONDS})"
    )


def date_text(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")


def weekday_number(day: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def weekday_name(iso_weekday: Column) -> Column:
    """Return the English name for an ISO weekday number."""
    return get(expr(f"array{WEEKDAY_NAMES}"), iso_weekday - 1)


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def day_type(day: Column | str) -> Column:
    """Return Weekend for Saturday and Sunday, and Weekday otherwise, including for null dates."""
    return when(is_weekend(day), WEEKEND).otherwise(WEEKDAY)


def week_hour(time: str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return weekday(date_of(time)) * 24 + hour_of(time)


def day_type_hour(time: str) -> Column:
    """Return the hour of the day, encoded as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return is_weekend(date_of(time)).cast("int") * 24 + hour_of(time)


def is_rush_hour(time: str) -> Column:
    return ~is_weekend(date_of(time)) & hour_of(time).isin(*RUSH_HOURS)


def all_dates(date_range: DateRange) -> Column:
    """Return an array of every date in ``date_range``."""
    return expr(f"sequence(DATE '{date_range.first}', DATE '{date_range.last}')")


def in_date_range(time: str, date_range: DateRange) -> Column:
    """Check whether a timestamp is in ``date_range``, without casts to allow predicate pushdown."""
    return expr(
        f"`{time}` >= TIMESTAMP_NTZ '{date_range.first}' AND `{time}` < TIMESTAMP_NTZ '{date_range.end}'"
    )


def in_partitions(months: Iterable[Month]) -> Column:
    """Check whether the ``year`` and ``month`` partition columns match one of ``months``."""
    predicates = [
        f"year = {year} AND month IN ({', '.join(str(month.month) for month in year_months)})"
        for year, year_months in groupby(sorted(months), key=lambda month: month.year)
    ]
    return expr(" OR ".join(predicates) or "false")


def file_key(day: Column | str) -> Column:
    """Return the key of the raw file expected to contain the trips for ``day``."""
    suffixes = expr(f"array{tuple(f'-{month:02d}.csv' for month in range(1, 13))}")
    return concat(
        lit("raw/"), lpad(F.year(day), 4, "0"), get(suffixes, F.month(day) - 1)
    )


def file_month(key_col: str) -> dict[str, Column]:
    """Parse ``year`` and ``month`` from a raw file key; both are null if it isn't a monthly key."""
    return {
        name: regexp_extract(key_col, rf"\A{FILE_KEY_PATTERN}\z", group).try_cast("int")
        for name, group in (("year", 1), ("month", 2))
    }


def months_late(day: Column) -> Column:
    """Count the months from ``day`` to the ``source_file`` month; null for non-monthly files."""
    file_period = file_month("source_file")
    return (
        (file_period["year"] - F.year(day)) * 12 + file_period["month"] - F.month(day)
    )


def matches_file_month() -> Column:
    """Check whether a trip's source file matches its pickup month; null without a pickup time."""
    return col("source_file") == file_key(date_of(PICKUP))
