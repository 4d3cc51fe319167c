"""Strict number parsing for export text.

Spark's string casts accept forms that are not numbers in the export's sense
(``NaN``, ``Infinity``, a trailing ``d``), so the text is checked against a
plain decimal pattern first; anything else becomes NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.text import strip_ascii

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_decimal(col: Column) -> Column:
    """Decimal text, after removing surrounding ASCII white space, as DOUBLE."""
    text = strip_ascii(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(col: Column) -> Column:
    """Integer text, after removing surrounding ASCII white space, as INT.

    Values outside the 32-bit range become NULL.
    """
    text = strip_ascii(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
