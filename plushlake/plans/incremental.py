"""The daily load without a full rebuild: marts follow from the previous ones and what changed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from plushlake.operators import incremental, quality
from plushlake.session import configure_session
from plushlake.sources.warehouse import Warehouse

# The raw tables that marts are built from; pageviews are in none.
MART_TABLES = ("products", "website_sessions", "shop_orders", "order_items", "order_item_refunds")


def incremental_refresh(
    spark: SparkSession,
    older: Mapping[str, DataFrame],
    newer: Mapping[str, DataFrame],
    old_marts: Mapping[str, DataFrame],
    warehouse_root: str,
) -> DataFrame:
    """Update the marts of an ``older`` load of the raw tables to a ``newer`` one.

    The marts are checked and published together, or not at all if a check fails.  Returns per
    mart how many rows were added, removed, changed and left alone, published or not.
    """
    configure_session(spark)
    warehouse = Warehouse(spark, warehouse_root)

    def written(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        path = warehouse.stage(name, df)
        return path, spark.read.schema(df.schema).parquet(path)

    # Written once: several marts read each table's changes, and joins are planned by their size.
    changes = {t: written(f"changed_{t}", incremental.changed_rows(older[t], newer[t]))[1] for t in MART_TABLES}
    new, changed = incremental.staged({t: newer[t] for t in MART_TABLES}), incremental.staged(changes)
    built = {name: written(name, update(old_marts[name], new, changed)) for name, update in incremental.REFRESHED.items()}
    marts = {name: mart for name, (_, mart) in built.items()}
    if not quality.failed_checks(quality.check_suite(marts)):
        warehouse.publish_together({name: (path, None) for name, (path, _) in built.items()})
    return reduce(DataFrame.union, [incremental.mart_changes(name, old_marts[name], mart) for name, mart in marts.items()])
