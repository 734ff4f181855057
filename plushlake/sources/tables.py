"""Raw tables stored as one Parquet dataset per table under a root folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plushlake.schemas import RAW_SCHEMAS, RAW_TABLES
from plushlake.session import configure_session


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``<root>/<name>.parquet``.

    Raw shop tables are read with their declared schema, so a column that is missing from
    a file reads as NULL and a type drift fails loudly instead of changing results.
    """
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the six raw tables of one source folder."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def table(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(f"unknown raw table {name!r}")
        return read_table(self.spark, self.root, name)

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def sessions(self) -> DataFrame:
        return self.table("website_sessions")

    @cached_property
    def pageviews(self) -> DataFrame:
        return self.table("website_pageviews")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def refunds(self) -> DataFrame:
        return self.table("order_item_refunds")

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_TABLES}
