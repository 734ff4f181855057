"""Approximate, predictive and attribution queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plushlake.operators import approx, attribution, models, reach, staging
from plushlake.session import work_root
from plushlake.sources.tables import RawTables


def approx_monthly_unique_users(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return approx.approx_monthly_unique_users(staging.stg_sessions(raw.sessions), staging.stg_orders(raw.orders))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(staging.stg_orders(RawTables(spark, root).orders))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return approx.approx_session_duration_quantiles(
        staging.stg_pageviews(raw.pageviews), staging.stg_sessions(raw.sessions)
    )


def conversion_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return models.conversion_propensity_model(
        staging.stg_sessions(raw.sessions), staging.stg_pageviews(raw.pageviews), staging.stg_orders(raw.orders)
    )


def refund_risk_model(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return models.refund_risk_model(
        staging.stg_order_items(raw.items),
        staging.stg_orders(raw.orders),
        staging.stg_sessions(raw.sessions),
        staging.stg_order_item_refunds(raw.refunds),
    )


def repeat_buyer_model(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return models.repeat_buyer_model(
        staging.stg_orders(raw.orders), staging.stg_order_items(raw.items), staging.stg_sessions(raw.sessions)
    )


def daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_revenue_forecast(staging.stg_order_items(RawTables(spark, root).items))


def markov_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return attribution.markov_channel_attribution(
        spark, staging.stg_sessions(raw.sessions), staging.stg_orders(raw.orders)
    )


def store_daily_visitors(sessions: DataFrame, store: str) -> DataFrame:
    """Add a summary for each day of the staged sessions that is later than all stored; returns the store.

    Summaries already in the Parquet folder ``store`` stay as they are.
    """
    spark = sessions.sparkSession
    summaries = reach.daily_visitors(sessions)
    try:
        newest = spark.read.parquet(store).agg(F.max("day")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    if newest is not None:
        summaries = summaries.where(F.col("day") > F.lit(newest))
    summaries.write.mode("append").parquet(store)
    return spark.read.schema(summaries.schema).parquet(store)


def rolling_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and four-weekly distinct visitors per channel, from stored daily summaries."""
    sessions = staging.stg_sessions(RawTables(spark, root).sessions)
    return reach.rolling_reach(store_daily_visitors(sessions, f"{work_root(spark, 'daily_visitors')}/summaries"))
