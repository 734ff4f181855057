"""Upkeep of the warehouse: clean tables, order tables and a return to an archived run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from plushlake.operators import cleaning, staging
from plushlake.operators.history import refunds_with_order_as_of as order_as_of, version_history
from plushlake.operators.order_facts import order_facts
from plushlake.plans.refresh import INGEST_SCHEMA, publish_models
from plushlake.schemas import RAW_TABLES
from plushlake.session import configure_session, work_root
from plushlake.sources.tables import RawTables, read_table
from plushlake.sources.warehouse import Warehouse, newest_snapshot


def clean_tables(spark: SparkSession, raw: Mapping[str, DataFrame], warehouse_root: str) -> DataFrame:
    """Publish each raw table's accepted rows as ``<table>_clean`` and all others as ``<table>_quarantine``.

    A quarantined row carries its outcome and how many copies of it there were.  Returns the
    rows per table and outcome.
    """
    warehouse, work = Warehouse(spark, warehouse_root), work_root(spark, "judged_rows")
    judged, accepted = {}, {}
    # Parents come before the tables that refer to them.
    for table in RAW_TABLES:
        # Written once for its three readers; Parquet takes a fraction of a checkpoint's space.
        rows = cleaning.judge_rows(raw[table], table, accepted)
        rows.write.parquet(f"{work}/{table}.parquet")
        judged[table] = spark.read.schema(rows.schema).parquet(f"{work}/{table}.parquet")
        good = judged[table]["outcome"] == cleaning.ACCEPTED
        warehouse.load(f"{table}_clean", judged[table].where(good).select(*raw[table].columns))
        warehouse.load(f"{table}_quarantine", judged[table].where(~good))
        accepted[table] = warehouse.table(f"{table}_clean")
    return cleaning.outcome_counts(judged)


def clean_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw table of a folder that are clean, and that are not, by fault."""
    return clean_tables(spark, RawTables(spark, root).all(), f"{work_root(spark, 'clean_raw_tables')}/warehouse")


def order_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide order table, rebuilt in full as a warehouse table."""
    raw = RawTables(spark, root)
    warehouse = Warehouse(spark, f"{work_root(spark, 'order_fact_table')}/warehouse")
    warehouse.load("order_facts", order_facts(raw.orders, raw.items, raw.refunds, raw.sessions, raw.pageviews))
    return warehouse.table("order_facts")


def order_version_history(spark: SparkSession, root: str) -> DataFrame:
    """When each version of an order appeared, was corrected or vanished, from the archived loads."""
    configure_session(spark)
    return version_history(read_table(spark, root, "shop_orders_loads"))


def refunds_with_order_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each refund beside its order as the books showed it when the refund was made."""
    configure_session(spark)
    refunds = staging.stg_order_item_refunds(read_table(spark, root, "order_item_refunds"))
    return order_as_of(refunds, read_table(spark, root, "shop_orders_loads"))


def restore_archived_run(spark: SparkSession, archive_root: str, warehouse_root: str, at: dt.datetime) -> DataFrame:
    """Bring the warehouse back to the newest snapshots taken at or before ``at``, marts included.

    Fails before any change if a table has no such snapshot.  As after a refresh, the marts
    are published only if all their checks pass.  Returns each table's rows and snapshot.
    """
    configure_session(spark)
    keys = {table: newest_snapshot(spark, archive_root, table, at) for table in RAW_TABLES}
    missing = [table for table, key in keys.items() if key is None]
    if missing:
        raise FileNotFoundError(f"no snapshot at or before {at} of: {', '.join(missing)}")
    warehouse = Warehouse(spark, warehouse_root)
    raw, rows = {}, {}
    for table, key in keys.items():
        snapshot = spark.read.parquet(f"{archive_root.rstrip('/')}/{key}")
        rows[table] = snapshot.count()
        raw[table] = spark.read.parquet(warehouse.load(table, snapshot, rows[table]))
    publish_models(spark, raw, warehouse, raw_rows=rows)
    return spark.createDataFrame([(t, rows[t], keys[t]) for t in RAW_TABLES], INGEST_SCHEMA)
