"""Parsing of ``created_at`` text.

Accepted shapes are ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ss``
with a real calendar date and time; a bare date is midnight.  Everything else (empty text,
``n/a``, impossible dates, trailing text) is not a time.  Values are UTC wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _is_text(dtype: T.DataType | None) -> bool:
    return dtype is None or isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def parse_created_at(col: Column, dtype: T.DataType | None = None) -> Column:
    """Safe parse: NULL for anything that is not a valid time.

    ``dtype`` is the input column type; timestamp inputs pass through unchanged.  A regex
    admits only the three shapes; Spark's own timestamp cast then rejects impossible dates
    and times (February 30, hour 24, second 60), all inside generated code, several times
    faster than pattern-based parsing.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return col.cast("timestamp")
    if not _is_text(dtype):
        raise TypeError(f"created_at must be text or a timestamp, not {dtype}")
    return F.when(col.rlike(TIMESTAMP_SHAPE), col.try_cast("timestamp"))


def is_unparseable(col: Column, dtype: T.DataType | None = None) -> Column:
    """True where a value is present but is not a valid time."""
    return col.isNotNull() & parse_created_at(col, dtype).isNull()


def strict_parse_created_at(col: Column, table: str, dtype: T.DataType | None = None) -> Column:
    """Parse that fails the job on a present value that is not a valid time."""
    parsed = parse_created_at(col, dtype)
    message = F.concat(
        F.lit(f"unparseable created_at in {table}: '"), col.cast("string"), F.lit("'")
    )
    return F.when(col.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def month_start(date_col: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(date_col, "month")


# The same parse written for DuckDB, used by the result SQL of the queries.
DUCKDB_PARSE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
    "THEN try_strptime(CASE WHEN length({c}) = 10 THEN {c} || ' 00:00:00' ELSE replace({c}, 'T', ' ') END, "
    "'%Y-%m-%d %H:%M:%S') END"
)


def duckdb_parse(column: str) -> str:
    """DuckDB expression equal to :func:`parse_created_at` on text input."""
    return DUCKDB_PARSE.format(c=column)
