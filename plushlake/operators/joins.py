"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are spread over in a spread join.
SPREAD = 16


def spread_join(
    many: DataFrame, one: DataFrame, key: str, row_id: str, how: str = "inner", parts: int = SPREAD
) -> DataFrame:
    """Join ``many`` rows per key with at most ``one`` row per key, without a hot task.

    The rows of a key are spread over ``parts`` tasks by ``row_id``, and the single row of
    the other side is repeated for each of them.  Spark estimates that side without its copies,
    so the hint keeps it from being sent whole.
    """
    part = F.pmod(F.xxhash64(row_id), F.lit(parts))
    repeated = one.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
    return many.withColumn("_part", part).join(repeated.hint("merge"), [key, "_part"], how).drop("_part")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, as group keys of two aggregates may be NULL."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
