"""CSV import and export that keep text byte for byte.

Spark's CSV writer trims values and escapes quotes with a backslash by
default; both change review text.  These helpers write without trimming,
double embedded quotes as CSV expects, write both '' and NULL as an empty
field (as Python's csv module does, so a string column may read back NULL
where it held ''; review text is never ''), and keep timestamps to the
microsecond.  Reading goes
by header name, every field as text first, then each column is cast to its
declared type, so a reordered or wider file still binds correctly.

A file whose texts may hold line breaks is read by one task, so no file gets
more than ``ROWS_PER_FILE`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ROWS_PER_FILE = 100_000

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "inferSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(
    df: DataFrame, path: str, columns: list[str] | None = None, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a header CSV folder at ``path``, replacing any earlier one, in
    files of at most ``rows_per_file`` rows."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True
) -> DataFrame:
    """Read a header CSV folder by column name and cast to ``schema``.

    ``multiline`` must stay on when text fields may hold line breaks; it
    stops Spark from splitting one file across tasks, so leave it off for
    exports known to be single-line.
    """
    text = (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return text.select(*[_typed(F.col(f"`{f.name}`"), f) for f in schema.fields])


def _typed(col, field: T.StructField):
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        value = col
    elif isinstance(dtype, T.TimestampType):
        value = F.to_timestamp(col, TIMESTAMP_FORMAT)
    else:
        value = col.cast(dtype)
    return value.alias(field.name)
