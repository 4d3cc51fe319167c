"""Dates: the review date written by the reviewer and UTC arrival days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def parse_review_date(col: Column) -> Column:
    """Review_Date read as M/D/YYYY or as YYYY-MM-DD; anything else is NULL."""
    slashed = F.when(
        col.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(col, "M/d/yyyy")
    )
    dashed = F.when(
        col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd")
    )
    return F.coalesce(slashed, dashed)


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(day: Column) -> Column:
    """Microseconds since the epoch of midnight (UTC) starting ``day``."""
    return F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY)
