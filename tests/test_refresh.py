"""Ingest, build, refresh, resume and seed on small hand-made and test-folder data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from plushlake.plans import refresh
from plushlake.schemas import RAW_SCHEMAS, RAW_TABLES
from plushlake.sources.csv import read_csv, write_csv
from plushlake.sources.tables import RawTables

RUN = dt.datetime(2015, 3, 20, 8, 0, 41)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_of_a_finished_minute_reads_the_source_again(spark, sf001, scratch):
    src = refresh.parquet_source(spark, sf001)
    doubled = lambda name: src(name).union(src(name))
    counts = []
    for source in (src, doubled):
        report = refresh.full_refresh(spark, source, f"{scratch}/a", f"{scratch}/w", RUN)
        counts.append({r["item"]: r["row_count"] for r in report.collect() if r["kind"] == "raw"})
    assert {k: 2 * v for k, v in counts[0].items()} == counts[1]


def valid_tables(spark, root):
    """Rows of the test folder on which every check passes."""
    raw = RawTables(spark, root).all()
    known = F.col("primary_product_id").between(1, 4) & F.to_timestamp("created_at").isNotNull() & (F.col("price_usd") > 0)
    raw["shop_orders"] = raw["shop_orders"].where(F.col("created_at").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9:]{8}$")).where(known)
    raw["order_items"] = raw["order_items"].where(F.col("product_id").between(1, 4) & (F.col("price_usd") > 0))
    raw["website_sessions"] = raw["website_sessions"].where("device_type is not null")
    return raw


def test_build_models_returns_suite(spark, sf001, scratch):
    report = refresh.build_models(spark, RawTables(spark, sf001).all(), f"{scratch}/w")
    assert report.columns == ["model", "column_name", "check_name", "failures", "passed"]
    assert report.count() == 5


def test_seed_round_trip_keeps_nulls_empty_text_and_null_text(spark, scratch):
    # Made-up session rows with a NULL, an empty string, the text NULL and embedded quotes.
    rows = [
        (1, "2014-01-05 09:00:00", 10, 0, "gsearch", "NULL", "", None, 'say "hi", ok'),
        (1, "2014-01-05 09:00:00", 10, 0, "gsearch", "NULL", "", None, 'say "hi", ok'),
        (2, None, None, None, None, None, None, "mobile", None),
        (3, " 2014-01-05", 11, 1, "bsearch ", "  brand", "NULL", "", "x"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["website_sessions"])
    write_csv(df, f"{scratch}/csv/website_sessions.csv")
    out = refresh.seed_operational_tables(spark, f"{scratch}/csv", f"{scratch}/store", tables=["website_sessions"])
    assert out.collect()[0]["rows_loaded"] == 4
    stored = spark.read.parquet(f"{scratch}/store/website_sessions.parquet")
    assert _rows(stored) == _rows(df)
    assert _rows(read_csv(spark, f"{scratch}/csv/website_sessions.csv", "website_sessions")) == _rows(df)


def test_seed_fails_on_missing_file_after_earlier_tables(spark, sf001, scratch):
    raw = RawTables(spark, sf001)
    write_csv(raw.products, f"{scratch}/csv/products.csv")
    with pytest.raises(Exception):
        refresh.seed_operational_tables(spark, f"{scratch}/csv", f"{scratch}/store", tables=["products", "shop_orders"])
    assert spark.read.parquet(f"{scratch}/store/products.parquet").count() == 5


def test_quarantine_publishes_bad_rows_and_passes_valid_rows_unchanged(spark, odd, scratch):
    raw = RawTables(spark, odd).all()
    quarantined = refresh.quarantine_unparseable(spark, raw, f"{scratch}/w")
    bad = {r["table_name"]: 0 for r in quarantined.collect()}
    for r in quarantined.collect():
        bad[r["table_name"]] += 1
    assert bad.get("website_sessions", 0) > 0
    for name, df in raw.items():
        assert spark.table(f"{name}_valid").count() + bad.get(name, 0) == df.count()
    valid = spark.table("shop_orders_valid")
    assert _rows(valid.exceptAll(raw["shop_orders"])) == []


def test_parquet_snapshot_job_archives_every_table_whole(spark, odd):
    out = {r["table_name"]: (r["row_count"], r["snapshot_key"]) for r in refresh.parquet_snapshot_job(spark, odd).collect()}
    raw = RawTables(spark, odd)
    assert set(out) == set(RAW_TABLES)
    for t, (rows, key) in out.items():
        assert rows == raw.table(t).count()
        assert key.startswith(f"raw/{t}/") and key.endswith(".parquet") and len(key.split("/")[-1]) == len("YYYYMMDD_HHMM.parquet")
