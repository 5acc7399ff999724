"""Settings shared by all leagues. League-specific names and lists are stored in tables."""

import calendar
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

CURRENT_YEAR = "Current Year"
PREVIOUS_YEAR = "Previous Year"
ALL_DATA = "All Data"


@dataclass(frozen=True)
class Timeframe:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive). ``None`` means unbounded."""

    label: str
    start: date | None = None
    end: date | None = None


Timeframes = Sequence[Timeframe]


@dataclass(frozen=True)
class Settings:
    """Settings for sheet validation and report generation.

    Attributes:
        season_start: First day of the current year. Every season starts on this month and day.
        weekday: Day of the week on which games are held; Monday is 0.
        hours_per_game: Game duration used in the time-played report.
        first_anchor_weight: Exposure per night played with a league's first anchor.
        venue_weight: Exposure per game played at a league's featured venue.
        second_anchor_weight: Exposure per night played with a league's second anchor.
        captions: Prefix and suffix to display around the exposure value, keyed by the report's
            name in the report set.
        reject_missing_weeks: Whether to reject a league's archives, rather than warn, when a
            week has no sheet.
        custom_timeframes: Reporting timeframes that override the three defaults.
    """

    season_start: date = date(2018, 9, 13)
    weekday: int = int(calendar.THURSDAY)
    hours_per_game: int = 4
    first_anchor_weight: int = 3
    venue_weight: int = 2
    second_anchor_weight: int = 5
    captions: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    reject_missing_weeks: bool = False
    custom_timeframes: tuple[Timeframe, ...] = ()

    def __post_init__(self) -> None:
        if self.weekday not in range(7):
            raise ValueError(
                f"weekday must be 0 (Monday) to 6 (Sunday), not {self.weekday}"
            )
        labels = [timeframe.label for timeframe in self.custom_timeframes]
        if len(set(labels)) < len(labels):
            raise ValueError(f"timeframe labels must differ: {labels}")

    @property
    def current_year(self) -> Timeframe:
        """The open-ended timeframe starting at ``season_start``."""
        return Timeframe(CURRENT_YEAR, self.season_start)

    @property
    def previous_year(self) -> Timeframe:
        """The one-year timeframe preceding ``season_start``."""
        end = self.season_start
        day = min(end.day, calendar.monthrange(end.year - 1, end.month)[1])
        return Timeframe(PREVIOUS_YEAR, date(end.year - 1, end.month, day), end)

    @property
    def timeframes(self) -> tuple[Timeframe, ...]:
        """The timeframes used by every report, in display order."""
        defaults = (self.current_year, self.previous_year, Timeframe(ALL_DATA))
        return self.custom_timeframes or defaults


DEFAULTS = Settings()
