"""Operational database tables over JDBC.

Reads split on a numeric id column so executors fetch disjoint ranges in parallel; writes
use one connection per partition with batched inserts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read a whole table; with ``partition_column``, split the read on its value range.

    The bounds come from one ``min``/``max`` query pushed to the database; rows outside or
    with NULL in the column are still read (by the first and last ranges).
    """
    # Without a fetch size, some drivers hold a whole range in memory.
    props = {"fetchsize": "10000", **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def replace_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Drop, recreate and fill a database table with exactly the rows of ``df``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = df if num_partitions is None else df.repartition(num_partitions)
    out.write.jdbc(url, table, mode="overwrite", properties=props)
