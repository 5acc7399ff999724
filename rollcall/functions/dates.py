"""Column expressions for dates, seasons and timeframes."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.config import Timeframe

# Spark's cast alone would also accept "2019-1-3", padding, a trailing time and the year 0.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECONDS_PER_DAY = 24 * 60 * 60


def parse_date(column: str) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for malformed or invalid dates."""
    return F.when(F.col(column).rlike(ISO_DATE_PATTERN), F.col(column).try_cast("date"))


def in_timeframe(timeframe: Timeframe, column: str = "game_date") -> Column:
    """Return whether a date falls within the timeframe."""
    condition = F.lit(True)
    if timeframe.start is not None:
        condition &= F.col(column) >= _date_literal(timeframe.start)
    if timeframe.end is not None:
        condition &= F.col(column) < _date_literal(timeframe.end)
    return condition


def season_of(season_start: date, column: str = "game_date") -> Column:
    """Return the start year of a date's season, using the month and day of ``season_start``."""
    month_and_day = F.month(column) * 100 + F.dayofmonth(column)
    before_start = month_and_day < season_start.month * 100 + season_start.day
    return F.year(column) - before_start.cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def weeks_spanned(start: str, end: str) -> Column:
    """Return the inclusive week count: 1 for equal dates, 2 for dates a week apart."""
    return F.floor(days_between(start, end) / 7) + 1


def next_weekday(column: str, weekday: int) -> Column:
    """Return the first ``weekday`` strictly after the given date; Monday is 0."""
    return F.date_add(column, F.pmod(weekday - 1 - F.weekday(column), F.lit(7)) + 1)


def date_bitmap_position(column: str) -> tuple[Column, Column]:
    """Return a date's bitmap block number and its bit mask within that 64-bit block.

    Each block covers one weekday over 64 weeks, so years of weekly dates fit in a few longs.
    """
    epoch_day = F.unix_date(column)
    week = F.floor(epoch_day / 7)
    block = F.floor(week / 64) * 7 + F.pmod(epoch_day, F.lit(7))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(week, F.lit(64)).cast("int")
    )
    return block, mask


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / SECONDS_PER_DAY).cast("int")
    )


def _date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")
