"""Calendar months and date ranges used to parameterize jobs and reports."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

# Matches the key of a monthly raw file, such as raw/2025-02.csv.
FILE_KEY_PATTERN = r"raw/(?!0000)([0-9]{4})-(0[1-9]|1[0-2])\.csv"

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def end(self) -> date:
        """The exclusive end date: the day after ``last``."""
        return self.last + timedelta(days=1)

    @property
    def dates(self) -> list[date]:
        return [
            self.first + timedelta(days=n) for n in range((self.end - self.first).days)
        ]

    @property
    def start_second(self) -> int:
        """The inclusive start of the range, in wall-clock seconds since the epoch."""
        return (self.first - _EPOCH).days * DAY_SECONDS

    @property
    def end_second(self) -> int:
        """The exclusive end of the range, in wall-clock seconds since the epoch."""
        return (self.end - _EPOCH).days * DAY_SECONDS

    def widened(self, before: int = 0, after: int = 0) -> DateRange:
        """Return the range extended by the given number of days at each end."""
        return DateRange(
            self.first - timedelta(days=before), self.last + timedelta(days=after)
        )


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month: the unit in which trips are delivered, stored and reported."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"there is no month {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year, day.month)

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a month in yyyy-MM format."""
        return cls.of(date.fromisoformat(f"{text}-01"))

    @classmethod
    def of_file(cls, key: str) -> Month | None:
        """Parse the month from a raw file key, or return None if the key doesn't match."""
        match = re.fullmatch(FILE_KEY_PATTERN, key)
        return cls(int(match[1]), int(match[2])) if match else None

    @property
    def number(self) -> int:
        """A sequential month index that is continuous across years."""
        return self.year * 12 + self.month

    @property
    def file_key(self) -> str:
        return f"raw/{self}.csv"

    @property
    def partition(self) -> str:
        """The relative partition path in a table partitioned by year and month."""
        return f"year={self.year}/month={self.month}"

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def days(self) -> DateRange:
        return self.through(self)

    def shifted(self, months: int) -> Month:
        year, month = divmod(self.number - 1 + months, 12)
        return Month(year, month + 1)

    def through(self, last_month: Month) -> DateRange:
        """Return the date range from the start of this month to the end of ``last_month``."""
        return DateRange(
            self.first_day, last_month.shifted(1).first_day - timedelta(days=1)
        )


# Default periods for the predefined queries.
REPORT_MONTH = Month(2025, 2)
INSIGHT_MONTH = Month(2019, 1)
INSIGHT_DAYS = INSIGHT_MONTH.days
TEST_MONTH = Month(2025, 3)
