"""Date keys, calendar parts and strict parsing of timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month and weekday names, as the calendar and reports print them.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A day, optionally followed by a space and a time of day (hours and minutes, seconds optional).
DAY_WITH_OPTIONAL_TIME = r"^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def date_key(d: Column) -> Column:
    """The integer ``yyyyMMdd`` key of a date; NULL stays NULL."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def key_to_date(key: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.make_date(
        (key / 10000).cast("int"), ((key / 100) % 100).cast("int"), (key % 100).cast("int")
    )


def parse_timestamp_text(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strictly into a ``timestamp_ntz``.

    Anything else, including impossible days such as February 30, hour 24 and extra
    characters, gives NULL. No time zone is involved, so no daylight-saving shift occurs.
    """
    ok = text.rlike(TIMESTAMP_PATTERN)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(ok, ts)


def parse_day_text(text: Column) -> Column:
    """Read the day of ``yyyy-MM-dd`` text, optionally followed by a space and a time.

    Slashes, empty text, junk and impossible days give NULL.
    """
    ok = text.rlike(DAY_WITH_OPTIONAL_TIME)
    return F.when(ok, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def month_name(d: Column) -> Column:
    """Full English month name (``F.monthname`` abbreviates)."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(d) >= 5).cast("int")
