"""Source-health audits of raw tables: profiles, repeats, conflicts, orphans and late rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plushlake.functions.timestamps import is_unparseable, parse_created_at
from plushlake.operators.ordering import with_prefix_max

_TEXT = (T.StringType, T.VarcharType, T.CharType)
_BLANK = r"^\s*$"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _as_text(df: DataFrame, name: str) -> Column:
    """Value as text with equal values giving equal text (0.0 and -0.0 alike)."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = col + F.lit(0.0)
    return col.cast("string")


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, blank texts, text ``NULL`` values and exact distinct values.

    Columns are unpivoted to (column, value) pairs and counted per distinct pair, so one
    shuffle serves every column and repeated values combine map-side.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, _TEXT)]
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value"))
                    for c in df.columns
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    profile = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(is_text & F.col("value").rlike(_BLANK), F.col("n")).otherwise(0)).alias("empty_count"),
        F.sum(F.when(is_text & (F.col("value") == "NULL"), F.col("n")).otherwise(0)).alias("null_text_count"),
        F.count("value").alias("distinct_count"),
    )
    # Starting from the columns gives an empty table its rows, too.
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    counts = ("rows", "null_count", "empty_count", "null_text_count", "distinct_count")
    return columns.join(profile, "column_name", "left").select(
        F.lit(table).alias("table_name"),
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
    )


def raw_table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([table_profile(df, name) for name, df in tables.items()])


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and repeats of one table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    agg = per_row.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return agg.select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([duplicate_rows(df, name) for name, df in tables.items()])


def key_conflicts(df: DataFrame, table: str) -> DataFrame:
    """Ids (first column) carried by rows that differ in some column."""
    id_col = df.columns[0]
    versions = df.where(F.col(id_col).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy(id_col).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("versions") > 1).select(
        F.lit(table).alias("table_name"), F.col(id_col).cast("long").alias("id"), "rows", "versions"
    )


def key_conflicts_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([key_conflicts(df, name) for name, df in tables.items()])


# Child column -> parent column of every implied reference between raw tables.
REFERENCES = (
    ("website_pageviews.website_session_id", "website_sessions.website_session_id"),
    ("shop_orders.website_session_id", "website_sessions.website_session_id"),
    ("order_items.order_id", "shop_orders.order_id"),
    ("order_items.product_id", "products.product_id"),
    ("shop_orders.primary_product_id", "products.product_id"),
    ("order_item_refunds.order_item_id", "order_items.order_item_id"),
    ("order_item_refunds.order_id", "shop_orders.order_id"),
)


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference: child rows with NULL, child rows pointing nowhere, and such values.

    Child values are counted per distinct value before they meet the parent's
    distinct keys, so each value crosses the shuffle once however often it repeats.
    """
    parts = []
    for child, parent in REFERENCES:
        ct, cc = child.split(".")
        pt, pc = parent.split(".")
        values = tables[ct].groupBy(F.col(cc).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        keys = (
            tables[pt].where(F.col(pc).isNotNull()).select(F.col(pc).alias("v")).distinct()
            .withColumn("_found", F.lit(True))
        )
        orphan = F.col("v").isNotNull() & F.col("_found").isNull()
        counts = values.join(keys, "v", "left").agg(
            F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_refs"),
            F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"),
        )
        parts.append(
            counts.select(
                F.lit(child).alias("child_column"),
                F.lit(parent).alias("parent_column"),
                *[
                    F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                    for c in ("null_refs", "orphan_rows", "orphan_values")
                ],
            )
        )
    return _union(parts)


# Largest difference between header and item money that still counts as agreeing.
MONEY_TOLERANCE = 0.005


def order_item_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header disagrees with their items in count, revenue or cost.

    The header is the order's row with the smallest price (NULL last); identical item rows
    count once.  A NULL on either side of a comparison counts as a disagreement.
    """
    o = orders.where(F.col("order_id").isNotNull())
    header = o.groupBy("order_id").agg(
        F.min(
            F.struct(
                F.col("price_usd").isNull().alias("k0"),
                F.col("price_usd").alias("k1"),
                *[F.col(c) for c in o.columns if c not in ("order_id",)],
            )
        ).alias("h")
    ).select("order_id", "h.items_purchased", "h.price_usd", "h.cogs_usd")
    item_side = (
        items.where(F.col("order_id").isNotNull())
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("price_usd").alias("item_revenue"),
            F.sum("cogs_usd").alias("item_cogs"),
        )
    )
    joined = header.join(item_side, "order_id", "left").select(
        "order_id",
        "items_purchased",
        F.coalesce(F.col("item_rows"), F.lit(0)).cast("long").alias("item_rows"),
        "price_usd",
        F.when(F.col("item_rows").isNull(), F.lit(0.0)).otherwise(F.col("item_revenue")).alias("item_revenue"),
        "cogs_usd",
        F.when(F.col("item_rows").isNull(), F.lit(0.0)).otherwise(F.col("item_cogs")).alias("item_cogs"),
    )

    def differs(a: Column, b: Column, tolerance: float = 0.0) -> Column:
        gap = F.abs(a.cast("double") - b.cast("double"))
        return F.coalesce(gap > F.lit(tolerance), F.lit(True))

    return joined.where(
        differs(F.col("items_purchased"), F.col("item_rows"))
        | differs(F.col("price_usd"), F.col("item_revenue"), MONEY_TOLERANCE)
        | differs(F.col("cogs_usd"), F.col("item_cogs"), MONEY_TOLERANCE)
    )


def split_unparseable(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a NULL or valid ``created_at``, rows whose present value is not a time)."""
    bad = is_unparseable(F.col("created_at"), df.schema["created_at"].dataType)
    return df.where(~bad), df.where(bad)


def unparseable_timestamps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Quarantined rows of every table: table, id (first column) and the raw text."""
    parts = []
    for name, df in tables.items():
        _, bad = split_unparseable(df)
        parts.append(
            bad.select(
                F.lit(name).alias("table_name"),
                F.col(df.columns[0]).cast("long").alias("id"),
                F.col("created_at").cast("string").alias("raw_value"),
            )
        )
    return _union(parts)


# A row is late when some row with a smaller id is more than this many seconds newer.
LATE_AFTER_SECONDS = 3600


def late_arrivals(df: DataFrame, table: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows whose time is more than ``late_after`` seconds before a row with a smaller id."""
    id_col = df.columns[0]
    rows = df.select(
        F.col(id_col).cast("long").alias("id"),
        parse_created_at(F.col("created_at"), df.schema["created_at"].dataType).alias("created_at"),
    ).where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
    seconds = rows.withColumn("_t", F.unix_timestamp("created_at"))
    with_max = with_prefix_max(seconds, "id", "_t", "_max_before")
    late = with_max.where(F.col("_max_before") - F.col("_t") > late_after)
    return late.select(
        F.lit(table).alias("table_name"),
        "id",
        "created_at",
        (F.col("_max_before") - F.col("_t")).cast("long").alias("lateness_seconds"),
    )


def late_arrivals_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([late_arrivals(df, name) for name, df in tables.items()])


def snapshot_diff(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Ids (first column) whose set of distinct rows differs between two snapshots.

    Distinct rows of both sides meet in one full outer join on every column (NULL equal to
    NULL); an id is added, removed or changed by which of its rows found no partner.
    """
    cols = older.columns
    id_col = cols[0]
    o = older.where(F.col(id_col).isNotNull()).distinct().withColumn("_old", F.lit(True)).alias("o")
    n = newer.select(*cols).where(F.col(id_col).isNotNull()).distinct().withColumn("_new", F.lit(True)).alias("n")
    cond = reduce(lambda a, b: a & b, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in cols])
    matched = o.join(n, cond, "full").select(
        F.coalesce(F.col(f"o.{id_col}"), F.col(f"n.{id_col}")).cast("long").alias("id"),
        F.col("_old").isNotNull().alias("in_old"),
        F.col("_new").isNotNull().alias("in_new"),
    )
    per_id = matched.groupBy("id").agg(
        F.count_if(F.col("in_old")).alias("old_versions"),
        F.count_if(F.col("in_new")).alias("new_versions"),
        F.count_if(~(F.col("in_old") & F.col("in_new"))).alias("unmatched"),
    )
    counts_old = older.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.count(F.lit(1)).alias("old_rows")
    )
    counts_new = newer.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.count(F.lit(1)).alias("new_rows")
    )
    changed = per_id.where(F.col("unmatched") > 0)
    change = (
        F.when(F.col("old_versions") == 0, F.lit("added"))
        .when(F.col("new_versions") == 0, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return (
        changed.join(counts_old, "id", "left")
        .join(counts_new, "id", "left")
        .select(
            "id",
            change.alias("change"),
            F.coalesce(F.col("old_rows"), F.lit(0).cast("long")).alias("old_rows"),
            F.coalesce(F.col("new_rows"), F.lit(0).cast("long")).alias("new_rows"),
        )
    )
