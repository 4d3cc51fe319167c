"""Texts as UTF-8 bytes, their words, and Arrow UDFs over one text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Digits, lower-case letters and every non-ASCII byte stay, A-Z become a-z,
# anything else separates terms.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """The runs of bytes between ASCII white space; none for a null text."""
    return text.split() if text else []


def terms(text: bytes | None) -> list[bytes]:
    """The lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_TERM_BYTES).split() if text else []


def per_text(result: DataType, function: Callable[[], Callable[[bytes | None], Any]]) -> Callable[[Column], Column]:
    """A column function that maps each text to one value of type ``result``.

    ``function`` is called once per task and returns the function that takes a
    text as UTF-8 bytes (or None), so costly set-up is shared by the batches.
    """
    arrow_type = to_arrow_type(result)

    def batches(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        value_of = function()
        for part in parts:
            yield pa.array((value_of(text.as_py()) for text in part), arrow_type)

    udf = F.arrow_udf(batches, result)
    return lambda text: udf(text.cast("binary"))
