"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plushlake.session import work_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def saved(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    The written table outlives lost executors, is computed once for all its readers, and
    has known sizes, so later joins can be planned and split by them.  Shuffle files that only
    served to write it are deleted right after.  With ``batch_bytes``, Python functions get large
    rows in batches of about that size, which takes less memory.
    """
    spark: SparkSession = df.sparkSession
    path = f"{work_root(spark, name)}/table.parquet"
    settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
