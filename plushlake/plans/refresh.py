"""The daily load: seed, ingest, stage, build marts, check and publish.

Each step writes immutable versions and publishes them with a single small append, and
records its completion in a per-run journal.  A run stopped anywhere is completed by
running it again with the same run time: finished steps are reused, unfinished ones redone,
and readers never see a half-written table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plushlake.operators import marts as mart_ops
from plushlake.operators import quality, staging
from plushlake.operators.audit import split_unparseable, unparseable_timestamps
from plushlake.schemas import RAW_TABLES, id_column
from plushlake.session import configure_session, work_root
from plushlake.sources.csv import read_csv
from plushlake.sources.jdbc import read_jdbc, replace_jdbc_table
from plushlake.sources.tables import RawTables, read_table
from plushlake.sources.warehouse import Warehouse, write_snapshot

TableSource = Callable[[str], DataFrame]

MART_NAMES = ("mart_daily_orders", "mart_product_items", "mart_traffic_summary")

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("snapshot_key", T.StringType()),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
SEED_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_loaded", T.LongType())]
)
_JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def parquet_source(spark: SparkSession, root: str) -> TableSource:
    """Raw tables stored as ``<root>/<table>.parquet``."""
    return lambda name: read_table(spark, root, name)


# Tables that the shop's database keeps under another name.
DATABASE_NAMES = {"shop_orders": "orders"}


def jdbc_source(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    names: Mapping[str, str] = DATABASE_NAMES,
) -> TableSource:
    """Raw tables of an operational database, each read in ranges of its id."""
    return lambda name: read_jdbc(spark, url, names.get(name, name), properties, partition_column=id_column(name))


def minute(run_time: dt.datetime | None = None) -> dt.datetime:
    """The run time, in UTC, truncated to the minute that names its snapshots."""
    t = run_time or dt.datetime.now(dt.timezone.utc)
    return t.replace(second=0, microsecond=0)


class Journal:
    """Completed steps of one run, as an append-only log under the warehouse."""

    def __init__(self, spark: SparkSession, warehouse_root: str, run_time: dt.datetime):
        self.spark = spark
        self.base = f"{warehouse_root.rstrip('/')}/_runs/{run_time.strftime('%Y%m%d_%H%M')}"
        # A finished run is never resumed: the next one of the same minute has its own steps.
        self.attempt = len(self._steps(f"{self.base}/finished/*"))
        self.path = f"{self.base}/attempt={self.attempt}"

    def done(self) -> dict[str, tuple[str, int]]:
        return self._steps(f"{self.path}/*")

    def finish(self) -> None:
        """Mark the run as complete."""
        self._write(f"{self.base}/finished/{self.attempt}", f"run:{self.attempt}", "", 0)

    def _steps(self, files: str) -> dict[str, tuple[str, int]]:
        try:
            log = self.spark.read.schema(_JOURNAL_SCHEMA).json(files)
            return {r["step"]: (r["detail"], r["row_count"]) for r in log.collect()}
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return {}
            raise

    def record(self, step: str, detail: str, row_count: int) -> None:
        # One folder per step: steps finishing concurrently never share an output folder.
        self._write(f"{self.path}/{step.replace(':', '=')}", step, detail, row_count)

    def _write(self, folder: str, step: str, detail: str, row_count: int) -> None:
        self.spark.createDataFrame([(step, detail, row_count)], _JOURNAL_SCHEMA).coalesce(1).write.mode(
            "overwrite"
        ).json(folder)


def _ingest(
    spark: SparkSession,
    source: TableSource,
    archive_root: str,
    warehouse: Warehouse,
    run_time: dt.datetime,
    tables: Sequence[str],
    journal: Journal | None,
) -> list[tuple[str, int, str]]:
    done = journal.done() if journal else {}
    extracted = {t: source(t) for t in tables if f"ingest:{t}" not in done}
    # Every table is guarded before anything is written.
    for name, df in extracted.items():
        quality.non_empty(df, name)

    def load(t: str) -> tuple[str, int, str]:
        if f"ingest:{t}" in done:
            key, rows = done[f"ingest:{t}"]
            # Another run may have published its own version since the stop.
            warehouse.publish(t, done[f"load:{t}"][0], rows)
            return t, rows, key
        key = write_snapshot(extracted[t], archive_root, t, run_time)
        snapshot = spark.read.parquet(f"{archive_root.rstrip('/')}/{key}")
        rows = snapshot.count()
        path = warehouse.load(t, snapshot, rows)
        if journal:
            journal.record(f"load:{t}", path, rows)
            journal.record(f"ingest:{t}", key, rows)
        return t, rows, key

    # Tables load concurrently: each is its own set of Spark jobs sharing the executors.
    return _in_parallel(load, tables)


def _in_parallel(fn, items):
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(fn, items))


def ingest_tables(
    spark: SparkSession,
    source: TableSource,
    archive_root: str,
    warehouse_root: str,
    run_time: dt.datetime | None = None,
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    """Extract each table whole, refuse empty ones, archive a snapshot, load the warehouse.

    The source is scanned once per table: the warehouse table is loaded from the snapshot.
    Returns (table_name, row_count, snapshot_key).
    """
    configure_session(spark)
    results = _ingest(spark, source, archive_root, Warehouse(spark, warehouse_root), minute(run_time), tables, None)
    return spark.createDataFrame(results, INGEST_SCHEMA)


def stage_views(spark: SparkSession, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six staging models over the raw tables, each registered as a temporary view."""
    views = {}
    for name, (table, model) in staging.STAGING_MODELS.items():
        views[name] = model(raw[table])
        views[name].createOrReplaceTempView(name)
    return views


def mart_plans(views: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    items = views["stg_order_items"]
    products = views["stg_products"]
    return {
        "mart_daily_orders": mart_ops.mart_daily_orders(views["stg_orders"], products),
        "mart_product_items": mart_ops.mart_product_items(
            mart_ops.monthly_product_sales(items, products),
            mart_ops.monthly_product_refunds(views["stg_order_item_refunds"], items),
        ),
        "mart_traffic_summary": mart_ops.mart_traffic_summary(views["stg_sessions"], views["stg_orders"]),
    }


@dataclass(frozen=True)
class ModelBuild:
    suite: DataFrame  # one row per check
    mart_rows: dict[str, int]
    staging_rows: dict[str, int]
    failed: tuple[str, ...]


def publish_models(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    warehouse: Warehouse,
    journal: Journal | None = None,
    raw_rows: Mapping[str, int] | None = None,
    all_or_none: bool = True,
) -> ModelBuild:
    """Stage the raw tables, build the marts, check them and publish those that pass.

    With ``all_or_none``, one failed check holds back all marts, so that readers never see marts of
    different runs side by side.
    """
    done = journal.done() if journal else {}
    views = stage_views(spark, raw)
    plans = mart_plans(views)

    def stage(name: str) -> tuple[str, str, int]:
        if f"stage:{name}" in done:
            path, count = done[f"stage:{name}"]
            return name, path, count
        path = warehouse.stage(name, plans[name])
        count = spark.read.parquet(path).count()
        if journal:
            journal.record(f"stage:{name}", path, count)
        return name, path, count

    staged_marts = _in_parallel(stage, MART_NAMES)
    staged = {name: path for name, path, _ in staged_marts}
    rows = {name: count for name, _, count in staged_marts}
    built = {name: spark.read.parquet(path) for name, path in staged.items()}
    suite = quality.check_suite(built)
    results = suite.collect()  # five rows
    failed_models = {r["model"] for r in results if not r["passed"]}
    passing = [name for name in MART_NAMES if name not in failed_models]
    if passing and not (all_or_none and failed_models):
        warehouse.publish_together({name: (staged[name], rows[name]) for name in passing})
    failed = tuple(f"{r['model']}.{r['column_name']}.{r['check_name']}" for r in results if not r["passed"])
    counts = dict(raw_rows) if raw_rows else dict(_in_parallel(lambda t: (t, raw[t].count()), RAW_TABLES))
    staging_rows = {name: counts[table] for name, (table, _) in staging.STAGING_MODELS.items()}
    return ModelBuild(spark.createDataFrame(results, quality.SUITE_SCHEMA), rows, staging_rows, failed)


def build_models(spark: SparkSession, raw: Mapping[str, DataFrame], warehouse_root: str) -> DataFrame:
    """Stage the loaded raw tables, build the marts, check them and publish those that pass.

    Returns the check report; the previous version of a mart with a failed check stays
    current.  :func:`plushlake.operators.quality.require_passed` turns a
    failed report into an error for callers that must stop.
    """
    configure_session(spark)
    return publish_models(spark, raw, Warehouse(spark, warehouse_root), all_or_none=False).suite


def full_refresh(
    spark: SparkSession,
    source: TableSource,
    archive_root: str,
    warehouse_root: str,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Ingest, stage, build, check and publish; returns one report row per object.

    Loads always finish before models run.  Running again with the same run time resumes a
    stopped run and gives the result of one clean run.
    """
    configure_session(spark)
    t = minute(run_time)
    warehouse = Warehouse(spark, warehouse_root)
    journal = Journal(spark, warehouse_root, t)
    loaded = _ingest(spark, source, archive_root, warehouse, t, RAW_TABLES, journal)
    done = journal.done()
    raw = {name: spark.read.parquet(done[f"load:{name}"][0]) for name in RAW_TABLES}
    build = publish_models(spark, raw, warehouse, journal, {name: rows for name, rows, _ in loaded})
    report = (
        [(name, "raw", rows, True) for name, rows, _ in loaded]
        + [(name, "staging", build.staging_rows[name], True) for name in staging.STAGING_MODELS]
        + [(name, "mart", build.mart_rows[name], True) for name in MART_NAMES]
        + [
            (f"{r['model']}.{r['column_name']}.{r['check_name']}", "check", r["failures"], r["passed"])
            for r in build.suite.collect()
        ]
    )
    journal.finish()
    return spark.createDataFrame(report, REPORT_SCHEMA)


def resume_full_refresh(
    spark: SparkSession,
    source: TableSource,
    archive_root: str,
    warehouse_root: str,
    run_time: dt.datetime,
) -> DataFrame:
    """Complete a stopped :func:`full_refresh` of ``run_time``.

    Steps the journal records as finished are reused; the others are redone, the snapshot
    of the same minute is replaced, and the report equals that of one clean run.
    """
    return full_refresh(spark, source, archive_root, warehouse_root, run_time)


def replace_store_table(df: DataFrame, store: str, name: str, properties: Mapping[str, str] | None = None) -> int:
    """Replace table ``name`` in the operational store with ``df``; returns its row count.

    A ``jdbc:`` URL is a database; any other value is a folder of Parquet tables.
    """
    spark = df.sparkSession
    if store.startswith("jdbc:"):
        name_there = DATABASE_NAMES.get(name, name)
        replace_jdbc_table(df, store, name_there, properties)
        return read_jdbc(spark, store, name_there, properties, partition_column=id_column(name)).count()
    path = f"{store.rstrip('/')}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def seed_operational_tables(
    spark: SparkSession,
    csv_dir: str,
    store: str,
    tables: Sequence[str] = RAW_TABLES,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace each store table with the rows of ``<csv_dir>/<table>.csv``.

    Tables are replaced one after another with no transaction across them, so a missing or
    unreadable file fails the job after the earlier tables were replaced.
    """
    loaded = []
    for name in tables:
        df = read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name)
        loaded.append((name, replace_store_table(df, store, name, properties)))
    return spark.createDataFrame(loaded, SEED_SCHEMA)


# Runnable jobs over a folder of raw tables, writing under the session's shared work folder.


def ingest_tables_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_root(spark, "ingest_tables")
    return ingest_tables(spark, parquet_source(spark, root), f"{out}/archive", f"{out}/warehouse")


def build_models_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_root(spark, "build_models")
    return build_models(spark, RawTables(spark, root).all(), f"{out}/warehouse")


def parquet_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive a timestamped snapshot of each raw table; returns table, key and row count."""
    configure_session(spark)
    archive = f"{work_root(spark, 'parquet_snapshot')}/archive"
    t = minute()

    def snap(name: str) -> tuple[str, int, str]:
        key = write_snapshot(read_table(spark, root, name), archive, name, t)
        return name, spark.read.parquet(f"{archive}/{key}").count(), key

    return spark.createDataFrame(_in_parallel(snap, RAW_TABLES), INGEST_SCHEMA)


WAREHOUSE_LOAD_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def warehouse_overwrite_job(spark: SparkSession, root: str) -> DataFrame:
    """Truncate-and-load every raw table into a warehouse; returns the loaded row counts."""
    configure_session(spark)
    warehouse = Warehouse(spark, f"{work_root(spark, 'warehouse_overwrite')}/warehouse")

    def load(name: str) -> tuple[str, int]:
        warehouse.load(name, read_table(spark, root, name))
        return name, warehouse.table(name).count()

    return spark.createDataFrame(_in_parallel(load, RAW_TABLES), WAREHOUSE_LOAD_SCHEMA)


# Result SQL of the warehouse load: every row of every table arrives.
WAREHOUSE_OVERWRITE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in RAW_TABLES
)


QUARANTINE_TABLE = "quarantine_created_at"


def quarantine_unparseable(spark: SparkSession, raw: Mapping[str, DataFrame], warehouse_root: str) -> DataFrame:
    """Publish rows whose ``created_at`` is present but not a time to their own table.

    Every other row passes on unchanged through the temporary view ``<table>_valid``, so no
    table is written again for the sake of a few bad rows.

    Returns the published quarantine table (table name, id, raw text).
    """
    warehouse = Warehouse(spark, warehouse_root)
    for name, df in raw.items():
        split_unparseable(df)[0].createOrReplaceTempView(f"{name}_valid")
    warehouse.load(QUARANTINE_TABLE, unparseable_timestamps(raw))
    return warehouse.table(QUARANTINE_TABLE)


def unparseable_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    configure_session(spark)
    out = work_root(spark, "unparseable_timestamps")
    return quarantine_unparseable(spark, RawTables(spark, root).all(), f"{out}/warehouse")


OBJECT_COUNT_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def materialize_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Register the six staging models as views over the raw tables; rows per view."""
    configure_session(spark)
    stage_views(spark, RawTables(spark, root).all())
    names = list(staging.STAGING_MODELS)
    return spark.createDataFrame(
        _in_parallel(lambda n: (n, spark.table(n).count()), names), OBJECT_COUNT_SCHEMA
    )


def materialize_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the three marts and write each as a warehouse table, rebuilt in full; rows per table."""
    configure_session(spark)
    warehouse = Warehouse(spark, f"{work_root(spark, 'materialize_tables')}/warehouse")
    plans = mart_plans(stage_views(spark, RawTables(spark, root).all()))

    def write(name: str) -> tuple[str, int]:
        warehouse.load(name, plans[name])
        return name, warehouse.table(name).count()

    return spark.createDataFrame(_in_parallel(write, MART_NAMES), OBJECT_COUNT_SCHEMA)


# Result SQL of the staging views: they keep every raw row.
MATERIALIZE_VIEWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS name, COUNT(*) AS row_count FROM {table}" for name, (table, _) in staging.STAGING_MODELS.items()
)


def full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_root(spark, "full_refresh")
    return full_refresh(spark, parquet_source(spark, root), f"{out}/archive", f"{out}/warehouse")


def check_report_passed(report: DataFrame) -> bool:
    """Whether every row of a refresh or check report passed."""
    return report.where(~report["passed"]).isEmpty()
