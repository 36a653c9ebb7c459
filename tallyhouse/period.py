"""The reporting period used to filter marts and reports."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class ReportingPeriod:
    """An inclusive date range and the ISO weeks within it that weekly reports cover.

    The week bounds exclude partial weeks at either end. ``first_week`` may be greater than
    ``last_week`` for a period that crosses a year boundary.
    """

    first_day: date
    last_day: date
    first_week: int = 1
    last_week: int = 53

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the period starts on {self.first_day}, after {self.last_day}"
            )
        if not (1 <= self.first_week <= 53 and 1 <= self.last_week <= 53):
            raise ValueError("ISO weeks run from 1 to 53")

    def __str__(self) -> str:
        return f"{self.first_day} to {self.last_day}, weeks {self.first_week} to {self.last_week}"

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def weeks(self) -> list[int]:
        if self.first_week <= self.last_week:
            return list(range(self.first_week, self.last_week + 1))
        return [*range(self.first_week, 54), *range(1, self.last_week + 1)]

    @property
    def mondays(self) -> list[date]:
        """The start date of each reporting week, in order."""
        start = self.first_day - timedelta(days=self.first_day.weekday())
        mondays = (
            start + timedelta(days=n)
            for n in range(0, (self.last_day - start).days + 1, 7)
        )
        return [monday for monday in mondays if monday.isocalendar().week in self.weeks]

    def in_days(self, date_col: str) -> Column:
        """Return whether ``date_col`` is within the date range."""
        return col(date_col).between(self.first_day, self.last_day)

    def in_weeks(self, date_col: str) -> Column:
        """Return whether ``date_col`` is within both the date range and a reporting week."""
        return reduce(
            or_, (col(date_col).between(*span) for span in self._spans()), lit(False)
        )

    def _spans(self) -> list[tuple[date, date]]:
        """Return contiguous reporting date ranges, which unlike weeks allow Parquet pushdown."""
        mondays, week = self.mondays, timedelta(weeks=1)
        starts = [
            max(monday, self.first_day)
            for monday in mondays
            if monday - week not in mondays
        ]
        sundays = [
            monday + timedelta(days=6)
            for monday in mondays
            if monday + week not in mondays
        ]
        return [
            (start, min(sunday, self.last_day))
            for start, sunday in zip(starts, sundays)
        ]


# 86 days of stock, and the 12 full weeks within them for sales.
DEFAULT_PERIOD = ReportingPeriod(
    date(2025, 8, 24), date(2025, 11, 17), first_week=35, last_week=46
)
