"""Streaming jobs end equal to their batch counterparts, across batches and restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plushlake.operators import staging
from plushlake.plans import marts
from plushlake.sources.tables import RawTables
from plushlake.streaming import jobs
from tests.compare import assert_same_frames, assert_same_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in id order, like a landing folder filled over time."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(df.columns[0]).asc_nulls_first())))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_streaming_daily_orders_matches_batch_mart(spark, sf001):
    got = jobs.streaming_daily_orders(spark, sf001)
    assert_same_frames(got, marts.mart_daily_orders(spark, sf001))


def test_streaming_traffic_summary_matches_batch_mart(spark, sf001):
    got = jobs.streaming_traffic_summary(spark, sf001)
    assert_same_frames(got, marts.mart_traffic_summary(spark, sf001))


def test_streaming_funnel_counts(spark, sf001):
    assert_same_rows(jobs.streaming_funnel_counts(spark, sf001), sf001, jobs.STREAMING_FUNNEL_COUNTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streaming_session_activity(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(jobs.streaming_session_activity(spark, root), root, jobs.STREAMING_SESSION_ACTIVITY_SQL)


def test_running_streams_on_a_trigger_and_reading_while_they_run(spark, sf001, scratch):
    raw = RawTables(spark, sf001)
    products = staging.stg_products(raw.products)
    work = f"{scratch}/work"
    queries = jobs.start_daily_orders(
        spark, jobs.table_stream(spark, sf001, "shop_orders"), products, work, interval="1 second"
    )
    try:
        for q in queries:
            q.processAllAvailable()
        assert_same_frames(jobs.read_daily_orders(spark, products, work), marts.mart_daily_orders(spark, sf001))
    finally:
        for q in queries:
            q.stop()


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    for name in ("website_pageviews", "website_sessions", "shop_orders", "products"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for query in (jobs.streaming_daily_orders, jobs.streaming_funnel_counts):
        whole, parts = (
            sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in query(spark, root).collect())
            for root in (sf001, scratch)
        )
        assert whole and whole == parts
