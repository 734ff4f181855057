"""CSV files of the raw shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plushlake.schemas import RAW_SCHEMAS

# Never occurs in the data: an unquoted empty field is NULL, while a quoted empty string
# stays an empty string and the four-letter text NULL stays text.
_NO_NULL_MARKER = "\u0000"

# Blanks around values are data (the shop's text has trailing blanks), so nothing is trimmed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NO_NULL_MARKER,
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, table: str | None = None, schema=None) -> DataFrame:
    """Read a header CSV (doubled quotes inside quoted fields) with a declared schema.

    ``schema`` defaults to the raw table's schema; without either, types are inferred.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    declared = schema if schema is not None else (RAW_SCHEMAS.get(table) if table else None)
    if declared is not None:
        reader = reader.schema(declared).option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV readable by :func:`read_csv` (NULLs as empty fields)."""
    df.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "nullValue"}).csv(path)
