"""Strict date parsing, date ranges and calendar grains, all independent of the time zone."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    last_day,
    lit,
    regexp_replace,
    sequence,
    when,
)

_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[-+]\d\d:?\d\d)?"

# Maps each supported format to a full-match regex and a replacement that yields year-month-day.
_FORMAT_PATTERNS = {
    "yyyy-MM-dd": (r"\A(?!0000)\d{4}-\d\d-\d\d\z", None),
    "M/d/yyyy": (r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})\z", "$3-$1-$2"),
    "d/M/yyyy": (r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})\z", "$3-$2-$1"),
    "yyyy-MM-dd HH:mm": (rf"\A((?!0000)\d{{4}}-\d\d-\d\d)[T ]{_TIME_OF_DAY}\z", "$1"),
    "M/d/yyyy HH:mm": (
        rf"\A(\d\d?)/(\d\d?)/((?!0000)\d{{4}}) {_TIME_OF_DAY}\z",
        "$3-$1-$2",
    ),
}
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")
# These also accept a time with optional seconds and UTC offset. The date is taken as written,
# with no time zone conversion.
TIME_FORMATS = (*DATE_FORMATS, "yyyy-MM-dd HH:mm", "M/d/yyyy HH:mm")


@dataclass(frozen=True)
class MovingHoliday:
    """A floating holiday, ``days_after`` days after a month's ``nth`` ``weekday`` (Monday is 0)."""

    month: int
    weekday: int
    nth: int
    days_after: int = 0

    def falls_on(self, day: Column | str) -> Column:
        """Return whether this holiday falls on ``day``."""
        anchor = date_sub(day, self.days_after)
        in_nth_week = dayofmonth(anchor).between(7 * self.nth - 6, 7 * self.nth)
        return (
            (F.month(anchor) == self.month)
            & (F.weekday(anchor) == self.weekday)
            & in_nth_week
        )


# An annual holiday is either a fixed (month, day) pair or a floating holiday.
Holidays = Sequence[tuple[int, int] | MovingHoliday]


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse ``text`` as a date using the first matching format, or return null if none matches.

    The text is validated with a regex first, because a plain cast reads ``12345`` as a year and
    ignores whitespace.
    """
    candidates = []
    for fmt in formats:
        if fmt not in _FORMAT_PATTERNS:
            raise ValueError(
                f"Unknown date format {fmt!r}; choose from {sorted(_FORMAT_PATTERNS)}"
            )
        pattern, replacement = _FORMAT_PATTERNS[fmt]
        iso_text = regexp_replace(text, pattern, replacement) if replacement else text
        candidates.append(when(text.rlike(pattern), iso_text.try_cast("date")))
    return coalesce(*candidates)


def week_end(day: Column | str) -> Column:
    """Return the last day of the Monday-to-Sunday week containing ``day``."""
    return date_add(day, 6 - F.weekday(day))


def days_in_month(day: Column | str) -> Column:
    """Return the number of days in the month containing ``day``."""
    return dayofmonth(last_day(day))


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def is_holiday(day: Column | str, holidays: Holidays) -> Column:
    """Return whether ``day`` falls on one of the annual holidays."""
    floating = [holiday for holiday in holidays if isinstance(holiday, MovingHoliday)]
    fixed_mmdd = [
        100 * holiday[0] + holiday[1] for holiday in holidays if holiday not in floating
    ]
    is_fixed = (100 * F.month(day) + dayofmonth(day)).isin(fixed_mmdd)
    return reduce(or_, [holiday.falls_on(day) for holiday in floating], is_fixed)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The period ends on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def of_year(cls, year: int) -> "Period":
        """Return the period covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def length(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    def each_day(self) -> Column:
        """Return a generator column that explodes each row into one row per day of the period."""
        return explode(sequence(lit(self.first), lit(self.last)))


@dataclass(frozen=True)
class Grain:
    """A time granularity that groups dates into buckets, each labelled by its end date.

    ``label(day)`` returns the label of a date's bucket, ``shift(label, n)`` the label ``n`` buckets
    later, and ``between(start, end)`` the number of buckets from one label to another.
    """

    label: Callable[[Column], Column]
    shift: Callable[[Column, Column], Column]
    between: Callable[[Column, Column], Column]


DAY = Grain(
    label=lambda day: day.cast("date"),
    shift=date_add,
    between=lambda start, end: datediff(end, start),
)
WEEK = Grain(
    label=week_end,
    shift=lambda label, offset: date_add(label, 7 * offset),
    between=lambda start, end: (datediff(end, start) / 7).cast("int"),
)
MONTH = Grain(
    label=last_day,
    shift=lambda label, offset: last_day(add_months(label, offset)),
    between=lambda start, end: month_index(end) - month_index(start),
)
