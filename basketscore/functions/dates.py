"""Date expressions. All results are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: As-of day of the scoring jobs: recency is counted in days up to this date.
DEFAULT_AS_OF = dt.date(2024, 8, 26)

#: Purchase dates are written month/day/year, with one- or two-digit month and day.
DEFAULT_DATE_PATTERN = "M/d/yyyy"
_MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

_MICROS_PER_DAY = 86_400_000_000


def parse_purchase_date(text: Column, pattern: str = DEFAULT_DATE_PATTERN) -> Column:
    """Parse month/day/year text into a date, NULL when it is not a real calendar date.

    ``08/05/2024`` and ``8/5/2024`` both give 2024-08-05; ``02/30/2024``, ``13/01/2024``,
    ISO text, day-first text, surrounding spaces and empty text give NULL. With a custom
    ``pattern`` only the pattern itself is applied.
    """
    parsed = F.try_to_date(text, pattern)
    if pattern != DEFAULT_DATE_PATTERN:
        return parsed
    return F.when(text.rlike(_MONTH_DAY_YEAR) & (F.year(parsed) >= F.lit(1)), parsed)


def days_since(day: Column, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """Whole days from ``day`` to ``as_of``; negative when ``day`` is later."""
    return F.datediff(F.lit(as_of), day)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def before_instant(ts: Column, instant: dt.datetime) -> Column:
    """``ts < instant``, with a naive ``instant`` taken as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    micros = int((instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.unix_micros(ts) < F.lit(micros)


def day_text(day: Column) -> Column:
    """A date as the result table stores it: ``yyyy-MM-dd 00:00:00``."""
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 00:00:00"))
