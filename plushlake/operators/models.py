"""Predictive models on Spark ML: conversion propensity, refund risk, repeat buyers, forecasts.

Features are built with DataFrame operations; models are Spark ML pipelines, trained on
rows before a cut-off date and applied to every row, so the reported quality is measured on
later, unseen data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plushlake.operators.funnel import landing_pages
from plushlake.operators.ordering import earliest
from plushlake.session import checkpoint_dir

# Rows dated before this day train the models; later rows measure them.
DEFAULT_CUTOFF = "2014-09-01"


# Size of the feature vector; texts are hashed into it, so new values need no lookup table.
FEATURES = 2**16
# A buyer returns if a second order follows within this many days.
REPEAT_DAYS = 180


def _classifier(categorical: Sequence[str], numeric: Sequence[str], reg: float = 0.01) -> Pipeline:
    """Hashed categories plus numeric columns into a logistic regression."""
    hasher = FeatureHasher(inputCols=[*categorical, *numeric], outputCol="features", numFeatures=FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50, tol=1e-4)
    return Pipeline(stages=[hasher, lr])


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit("(missing)"))


def _fit_score(features: DataFrame, train_filter: Column, categorical, numeric, id_cols) -> DataFrame:
    prepared = features.select(
        *id_cols,
        F.col("label").cast("double").alias("label"),
        *[_text(c).alias(c) for c in categorical],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        train_filter.alias("_train"),
    )
    # Features feed both the iterative fit and the scoring pass: compute them once, into the
    # shared checkpoint folder, which also cuts their lineage against executor loss.
    checkpoint_dir(features.sparkSession)
    prepared = prepared.checkpoint(eager=True)
    model = _classifier(categorical, numeric).fit(prepared.where(F.col("_train")))
    scored = model.transform(prepared)
    return scored.select(*id_cols, vector_to_array("probability")[1].alias("score"))


def session_features(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session id: attributes known when the session starts, and whether it ordered.

    Repeated session ids keep their earliest row.  Only the landing page is taken from the
    pageviews, so nothing that happens later in the session leaks into the features.
    """
    columns = ("created_at", "session_date", "channel", "device_type", "visitor_type", "utm_content")
    first = (
        sessions.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(earliest([F.col("created_at").isNull(), F.col("created_at")], [F.col(c) for c in columns]).alias("s"))
        .select("website_session_id", *[F.col(f"s.{c}").alias(c) for c in columns])
    )
    landing = landing_pages(pageviews)
    converted = (
        orders.where(F.col("website_session_id").isNotNull())
        .select("website_session_id")
        .distinct()
        .withColumn("label", F.lit(1))
    )
    return (
        first.join(landing, "website_session_id", "left")
        .join(converted, "website_session_id", "left")
        .select(
            "website_session_id",
            "session_date",
            "channel",
            "device_type",
            "visitor_type",
            "utm_content",
            "landing_page",
            F.month("created_at").alias("month_of_year"),
            F.hour("created_at").alias("hour_of_day"),
            # Months since March 2012: lets the model follow the shop's conversion trend.
            F.months_between(F.col("session_date"), F.lit("2012-03-01")).alias("months_open"),
            F.coalesce(F.col("label"), F.lit(0)).alias("label"),
        )
    )


def conversion_propensity_model(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Chance of ordering for every session, learnt from sessions before ``cutoff``."""
    features = session_features(sessions, pageviews, orders)
    train = F.coalesce(F.col("session_date") < F.to_date(F.lit(cutoff)), F.lit(False))
    return _fit_score(
        features,
        train,
        ["channel", "device_type", "visitor_type", "utm_content", "landing_page", "month_of_year", "hour_of_day"],
        ["months_open"],
        ["website_session_id"],
    )


def _session_context(sessions: DataFrame) -> DataFrame:
    return (
        sessions.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(earliest([F.col("created_at").isNull(), F.col("created_at")], [F.col("channel"), F.col("device_type")]).alias("s"))
        .select("website_session_id", F.col("s.channel").alias("channel"), F.col("s.device_type").alias("device_type"))
    )


def refund_risk_model(
    items: DataFrame, orders: DataFrame, sessions: DataFrame, refunds: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Chance that a sold item is refunded, from product, price, month, channel and device."""
    refunded = refunds.where(F.col("order_item_id").isNotNull()).select("order_item_id").distinct().withColumn(
        "label", F.lit(1)
    )
    order_context = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("website_session_id").alias("website_session_id"))
        .join(_session_context(sessions), "website_session_id", "left")
    )
    sold = items.where(F.col("order_item_id").isNotNull()).groupBy("order_item_id").agg(
        earliest(
            [F.col("created_at").isNull(), F.col("created_at")],
            [F.col(c) for c in ("order_id", "product_id", "item_revenue", "item_date", "is_primary_item")],
        ).alias("i")
    ).select("order_item_id", "i.order_id", "i.product_id", "i.item_revenue", "i.item_date", "i.is_primary_item")
    features = (
        sold.join(order_context, "order_id", "left")
        .join(refunded, "order_item_id", "left")
        .select(
            "order_item_id",
            "product_id",
            "item_revenue",
            "item_date",
            "is_primary_item",
            "channel",
            "device_type",
            F.month("item_date").alias("month_of_year"),
            F.date_format("item_date", "yyyy-MM").alias("sale_month"),
            F.coalesce(F.col("label"), F.lit(0)).alias("label"),
        )
    )
    train = F.coalesce(F.col("item_date") < F.to_date(F.lit(cutoff)), F.lit(False))
    return _fit_score(
        features,
        train,
        ["product_id", "channel", "device_type", "month_of_year", "is_primary_item", "sale_month"],
        ["item_revenue"],
        ["order_item_id"],
    ).withColumnRenamed("score", "refund_probability")


def repeat_buyer_model(
    orders: DataFrame, items: DataFrame, sessions: DataFrame, cutoff: str = DEFAULT_CUTOFF, days: int = REPEAT_DAYS
) -> DataFrame:
    """Chance that a first-time buyer orders again within ``days``, from the first order and its session.

    Learns from buyers whose ``days`` were over by ``cutoff``: later ones may still return.
    """
    known = orders.where("user_id is not null and order_id is not null and created_at is not null")
    columns = ("website_session_id", "primary_product_id", "items_purchased", "gross_revenue", "order_date")
    once = known.groupBy("user_id", "order_id").agg(
        earliest([F.col("created_at")], [F.col(c) for c in columns]).alias("o")
    )
    in_order = Window.partitionBy("user_id").orderBy("o.k0", "order_id")
    first_two = once.withColumn("nth", F.row_number().over(in_order)).where("nth <= 2")
    per_user = first_two.groupBy("user_id").agg(
        F.min(F.struct("nth", "order_id", "o")).alias("first"), F.max(F.struct("nth", "o.order_date")).alias("last")
    )
    returned = (F.col("last.nth") == 2) & (F.datediff("last.order_date", "first.o.order_date") <= days)
    first = per_user.select(
        "user_id", "first.order_id", *[F.col(f"first.o.{c}").alias(c) for c in columns], returned.cast("int").alias("label")
    )
    cross = items.where(F.col("is_primary_item") == 0).select("order_id").distinct().withColumn("has_cross_sell", F.lit(1))
    features = (
        first.join(_session_context(sessions), "website_session_id", "left")
        .join(cross, "order_id", "left")
        .select(
            "user_id",
            "primary_product_id",
            "items_purchased",
            "gross_revenue",
            "order_date",
            "channel",
            "device_type",
            F.coalesce(F.col("has_cross_sell"), F.lit(0)).alias("has_cross_sell"),
            "label",
        )
    )
    train = F.date_add("order_date", days) < F.to_date(F.lit(cutoff))
    return _fit_score(
        features,
        train,
        ["primary_product_id", "channel", "device_type", "has_cross_sell"],
        ["items_purchased", "gross_revenue"],
        ["user_id"],
    ).withColumnRenamed("score", "repeat_probability")


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("forecast_revenue", T.DoubleType()),
    ]
)


# Days after which a sale day counts half as much in the forecast.
HALF_LIFE = 60


def _fit_daily(history: pd.DataFrame, horizon: int, half_life: float) -> pd.DataFrame:
    """Least-squares trend plus weekday levels over one product's days, recent days weighing more."""
    h = history.sort_values("day")
    days = pd.to_datetime(h["day"])
    t = ((days - days.min()).dt.days).to_numpy(dtype=float)
    weekday = days.dt.dayofweek.to_numpy()
    x = np.column_stack([t] + [(weekday == d).astype(float) for d in range(7)])
    weight = np.sqrt(0.5 ** ((t.max() - t) / half_life))
    coef, *_ = np.linalg.lstsq(x * weight[:, None], h["revenue"].to_numpy(dtype=float) * weight, rcond=None)
    last = days.max()
    future = pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D")
    ft = (future - days.min()).days.to_numpy(dtype=float)
    fx = np.column_stack([ft] + [(future.dayofweek == d).astype(float) for d in range(7)])
    return pd.DataFrame(
        {
            "product_id": history["product_id"].iloc[0],
            "forecast_date": future.date,
            "forecast_revenue": np.clip(fx @ coef, 0.0, None),
        }
    )


def daily_revenue_forecast(
    items: DataFrame, horizon: int = 28, half_life: float = HALF_LIFE, as_of: str | None = None
) -> DataFrame:
    """Daily item revenue per product for the ``horizon`` days after the last sale day.

    Revenue is summed per product and day on the cluster and missing days are filled with
    0; each product's daily series (one row per day, whatever the order volume) is then
    fitted with a linear trend and weekday levels, a day's weight halving every ``half_life`` days.  With
    ``as_of`` (a date), only sales before it are used, which makes back-tests possible.
    """
    sales = items.where(F.col("item_date").isNotNull() & F.col("product_id").isNotNull())
    if as_of is not None:
        sales = sales.where(F.col("item_date") < F.to_date(F.lit(as_of)))
    daily = sales.groupBy("product_id", F.col("item_date").alias("day")).agg(
        F.coalesce(F.sum("item_revenue"), F.lit(0.0)).alias("revenue")
    )
    # Every product's series runs to the last sale day of any product.
    span = daily.groupBy("product_id").agg(F.min("day").alias("first")).withColumn("last", daily.agg(F.max("day")).scalar())
    calendar = span.select("product_id", F.explode(F.sequence("first", "last")).alias("day"))
    series = calendar.join(daily, ["product_id", "day"], "left").select(
        "product_id", "day", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )
    return series.groupBy("product_id").applyInPandas(
        lambda pdf: _fit_daily(pdf, horizon, half_life), schema=FORECAST_SCHEMA
    )
