"""History of a table from its archived full loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plushlake.operators.ordering import with_last_known

# What refunds show of their order.
ORDER_FIELDS = ("user_id", "primary_product_id", "items_purchased", "price_usd", "cogs_usd")


def version_history(loads: DataFrame, load_col: str = "loaded_at") -> DataFrame:
    """When each row appeared and vanished, from full loads named by ``load_col`` and ordered by it.

    One row per distinct row and unbroken run of loads that hold it: ``valid_from`` is the
    first of them, ``valid_to`` the load after the last, or NULL if the row is still there.
    """
    columns = [c for c in loads.columns if c != load_col]
    in_time = Window.orderBy(load_col)
    # One row per load of the whole table, so it is always small enough to be sent whole.
    calendar = loads.select(load_col).distinct().select(
        load_col, F.row_number().over(in_time).alias("_nth"), F.lead(load_col).over(in_time).alias("_next")
    )
    held = loads.distinct().join(F.broadcast(calendar), load_col)
    # Loads in a row keep their distance to the row's own numbering.
    run = F.col("_nth") - F.row_number().over(Window.partitionBy(*columns).orderBy("_nth"))
    return (
        held.withColumn("_run", run)
        .groupBy(*columns, "_run")
        .agg(F.min(load_col).alias("valid_from"), F.max_by("_next", "_nth").alias("valid_to"))
        .drop("_run")
    )


def one_row_per_load(loads: DataFrame, key: str = "order_id", price: str = "price_usd", load_col: str = "loaded_at") -> DataFrame:
    """One row per load and non-NULL ``key``: the cheapest, then the smallest by columns in order, NULL last."""
    columns = [c for c in loads.columns if c not in (key, load_col)]
    nulls_last = [F.struct(F.col(c).isNull(), F.col(c)) for c in (price, *columns)]
    row = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(nulls_last)], F.struct(*columns).alias("row"))
    return loads.where(F.col(key).isNotNull()).groupBy(key, load_col).agg(F.min(row).alias("_m")).select(key, load_col, "_m.row.*")


def refunds_with_order_as_of(refunds: DataFrame, loads: DataFrame) -> DataFrame:
    """Each refund beside its order as the newest load up to the refund's time showed it.

    refunds: as staged.  loads: full loads of the orders, named by their UTC run time in ``loaded_at``.  An
    order missing from later loads keeps its last known row; without one, or for a refund without
    order or time, the order's columns are NULL.  Orders and refunds are sorted together and cut into
    ranges, so an order with very many refunds is shared out too.
    """
    order = F.struct("loaded_at", *ORDER_FIELDS).alias("as_loaded")
    known = one_row_per_load(loads).select("order_id", F.to_timestamp("loaded_at", "yyyyMMdd_HHmm").alias("at"), order)
    # Rows of one time are sorted by "nth": a load of that very time comes before its refunds.
    known = known.withColumns({"nth": F.lit(-1).cast("long"), "refund": F.lit(None).cast("struct<order_item_refund_id:long,refund_amount:double>")})
    refund = F.struct("order_item_refund_id", "refund_amount").alias("refund")
    asked = refunds.select(
        "order_id", F.col("created_at").alias("at"), F.lit(None).cast(known.schema["as_loaded"].dataType).alias("as_loaded"),
        F.pmod(F.xxhash64("order_item_refund_id", "refund_amount"), F.lit(1 << 31)).alias("nth"), refund,
    )
    placed = F.col("order_id").isNotNull() & F.col("at").isNotNull()
    filled = with_last_known(known.unionByName(asked.where(placed)), "order_id", ["at", "nth"], "as_loaded")
    found = filled.where("refund is not null").unionByName(asked.where(~placed))
    return found.select(
        "refund.order_item_refund_id", "order_id", F.col("at").alias("refunded_at"), "refund.refund_amount",
        *[F.col(f"as_loaded.{c}").alias(c) for c in ("loaded_at", *ORDER_FIELDS)],
    )
