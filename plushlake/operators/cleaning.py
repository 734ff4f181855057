"""Judge raw rows: accepted, or the fault that keeps them out of the clean tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushlake.functions.timestamps import is_unparseable
from plushlake.operators.audit import REFERENCES

ACCEPTED = "accepted"


def judge_rows(rows: DataFrame, table: str, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct rows of a raw table with their ``outcome`` and the number of ``copies`` that have it.

    The first that fits: ``no_id``; ``bad_time``, a present ``created_at`` that is not a time;
    ``repeat``, all but one of several equal rows; ``conflict``, different rows with one id;
    ``orphan``, a reference that no row in ``accepted``, the accepted rows of the tables
    before this one, answers; ``accepted``.
    """
    columns, id_col = rows.columns, rows.columns[0]
    bad_time = is_unparseable(F.col("created_at"), rows.schema["created_at"].dataType)
    judged = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "fault", F.when(F.col(id_col).isNull(), "no_id").when(bad_time, "bad_time")
    )
    usable = judged.where("fault is null").groupBy(id_col).agg(F.count(F.lit(1)).alias("versions"))
    judged = judged.join(usable.where("versions > 1"), id_col, "left")
    orphan = F.lit(False)
    for n, (child, parent) in enumerate(REFERENCES):
        (child_table, column), (parent_table, parent_id) = child.split("."), parent.split(".")
        if child_table == table:
            # Ids of accepted rows are unique, so no row is joined twice.
            known = accepted[parent_table].select(F.col(parent_id).alias(column), F.lit(True).alias(f"known{n}"))
            judged = judged.join(known, column, "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(f"known{n}").isNull())
    kept = F.when(F.col("versions").isNotNull(), "conflict").when(orphan, "orphan").otherwise(ACCEPTED)
    faulty = F.array(F.struct(F.col("fault").alias("outcome"), "copies"))
    one_stays = F.array(
        F.struct(kept.alias("outcome"), F.lit(1).cast("long").alias("copies")),
        F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("copies")),
    )
    outcomes = F.when(F.col("fault").isNotNull(), faulty).otherwise(one_stays)
    return judged.select(*columns, F.inline(outcomes)).where("copies > 0")


def outcome_counts(judged: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table and outcome."""
    return reduce(
        DataFrame.unionByName,
        [
            df.groupBy(F.lit(table).alias("table_name"), "outcome").agg(F.sum("copies").alias("row_count"))
            for table, df in judged.items()
        ],
    )
