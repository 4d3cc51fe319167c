"""Repeatable, partition-independent pseudo-random numbers from a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_percent(seed: int, key: Column) -> Column:
    """A number in 0..99 that depends only on ``seed`` and ``key``.

    The first eight hex digits of MD5("<seed>:<key>") read as an integer,
    modulo 100.  Unlike ``randomSplit``, the value of a row does not change
    with partitioning, row order or the presence of other rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))
