"""Approximate reports within their error bounds, models on held-out data, attribution."""

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from plushlake.operators import attribution, models, staging
from plushlake.plans import analytics
from plushlake.sources.tables import RawTables


def _rank_ok(values, q, v, tolerance=0.01):
    n = len(values)
    below = sum(x < v for x in values)
    at_most = sum(x <= v for x in values)
    return v in values and below - tolerance * n <= q * n <= at_most + tolerance * n


def test_conversion_model_scores_every_session_and_is_calibrated_on_later_sessions(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    raw = RawTables(spark, root)
    scores = analytics.conversion_propensity_model(spark, root)
    features = models.session_features(
        staging.stg_sessions(raw.sessions), staging.stg_pageviews(raw.pageviews), staging.stg_orders(raw.orders)
    )
    assert scores.count() == scores.select("website_session_id").distinct().count() == features.count()
    later = scores.join(features, "website_session_id").where(F.col("session_date") >= "2014-09-01")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        later.withColumn("label", F.col("label").cast("double"))
    )
    mean_score, observed = later.agg(F.avg("score"), F.avg("label")).first()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).isEmpty()
    assert abs(mean_score - observed) <= 0.2 * observed
    assert auc > 0.55


@pytest.mark.parametrize("query,key", [("refund_risk_model", "order_item_id"), ("repeat_buyer_model", "user_id")])
def test_other_models_score_each_entity_once(spark, sf001, query, key):
    out = getattr(analytics, query)(spark, sf001)
    assert out.count() == out.select(key).distinct().count() > 0
    assert out.where((F.col(out.columns[1]) < 0) | (F.col(out.columns[1]) > 1)).isEmpty()


def test_forecast_continues_each_product_for_28_days(spark):
    # Made-up sales: product 1 sells 10.0 a day, product 2 alternates 0 and 20.
    start = dt.date(2014, 1, 1)
    rows = []
    for d in range(120):
        day = start + dt.timedelta(days=d)
        rows.append((d, day, 1, 10.0))
        rows.append((1000 + d, day, 2, 20.0 if d % 2 else 0.0))
    items = spark.createDataFrame(rows, "order_item_id long, item_date date, product_id long, item_revenue double")
    out = models.daily_revenue_forecast(items).collect()
    assert len(out) == 56
    p1 = sorted((r["forecast_date"], r["forecast_revenue"]) for r in out if r["product_id"] == 1)
    assert p1[0][0] == start + dt.timedelta(days=120) and p1[-1][0] == start + dt.timedelta(days=147)
    assert all(abs(v - 10.0) < 1e-6 for _, v in p1)
    assert all(r["forecast_revenue"] >= 0 for r in out)


def _sessions(spark, rows):
    return spark.createDataFrame(rows, "user_id long, website_session_id long, created_at timestamp, channel string")


def test_markov_single_converting_channel_takes_all_credit(spark):
    t = dt.datetime(2014, 1, 1)
    # Made-up paths: users 1-3 come by search and buy; users 4-5 come by social and do not.
    sessions = _sessions(
        spark,
        [(u, u, t + dt.timedelta(hours=u), "search") for u in (1, 2, 3)]
        + [(u, u, t + dt.timedelta(hours=u), "social") for u in (4, 5)],
    )
    orders = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0)], "website_session_id long, gross_revenue double")
    out = {r["channel"]: r for r in attribution.markov_channel_attribution(spark, sessions, orders).collect()}
    assert out["search"]["removal_effect"] == pytest.approx(1.0)
    assert out["social"]["removal_effect"] == pytest.approx(0.0)
    assert out["search"]["attributed_conversions"] == pytest.approx(3.0)
    assert out["search"]["attributed_revenue"] == pytest.approx(60.0)


def test_markov_shared_path_splits_credit_by_removal_effect(spark):
    t = dt.datetime(2014, 1, 1)
    # Made-up paths: a -> b converts; a alone does not.  Removing either kills conversion.
    sessions = _sessions(
        spark,
        [(1, 1, t, "a"), (1, 2, t + dt.timedelta(days=1), "b"), (2, 3, t, "a")],
    )
    orders = spark.createDataFrame([(2, 50.0)], "website_session_id long, gross_revenue double")
    trans = {
        (r["from_state"], r["to_state"]): r["transitions"]
        for r in attribution.channel_transitions(attribution.channel_paths(sessions, orders)).collect()
    }
    assert trans == {("(start)", "a"): 2, ("a", "b"): 1, ("b", "(conversion)"): 1, ("a", "(null)"): 1}
    out = {r["channel"]: r for r in attribution.markov_channel_attribution(spark, sessions, orders).collect()}
    assert out["a"]["removal_effect"] == pytest.approx(1.0)
    assert out["b"]["removal_effect"] == pytest.approx(1.0)
    assert out["a"]["share"] == pytest.approx(0.5)


def test_refund_model_ranks_later_sales_better_than_chance(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    raw = RawTables(spark, root)
    sold = staging.stg_order_items(raw.items).groupBy("order_item_id").agg(F.min("item_date").alias("sold_on"))
    refunded = raw.refunds.select("order_item_id").distinct().withColumn("label", F.lit(1.0))
    scored = (
        analytics.refund_risk_model(spark, root)
        .join(sold, "order_item_id")
        .join(refunded, "order_item_id", "left")
        .fillna(0.0, ["label"])
        .where(F.col("sold_on") >= "2014-09-01")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="refund_probability", labelCol="label").evaluate(scored)
    assert auc > 0.6


def test_repeat_model_is_calibrated_on_later_buyers(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    known = staging.stg_orders(RawTables(spark, root).orders).where(
        F.col("user_id").isNotNull() & F.col("order_id").isNotNull() & F.col("created_at").isNotNull()
    )
    orders = known.groupBy("order_id").agg(F.min(F.struct("order_date", "user_id")).alias("o")).select("o.*")
    buyers = orders.groupBy("user_id").agg(F.sort_array(F.collect_list("order_date")).alias("days"))
    returned = F.datediff(F.get("days", F.lit(1)), F.get("days", F.lit(0))) <= models.REPEAT_DAYS
    # Buyers that the model did not learn from, but whose time to return is over.
    later = buyers.where((F.get("days", F.lit(0)) >= "2014-03-05") & (F.get("days", F.lit(0)) < "2014-09-15"))
    labelled = later.select("user_id", F.coalesce(returned, F.lit(False)).cast("int").alias("label"))
    scored = analytics.repeat_buyer_model(spark, root).join(labelled, "user_id")
    mean_score, observed, returning = scored.agg(F.avg("repeat_probability"), F.avg("label"), F.sum("label")).first()
    # Few buyers return, so the observed rate itself is known to about two standard errors.
    assert abs(mean_score - observed) <= 2 * observed / returning**0.5


def test_forecast_backtest_on_the_last_four_weeks(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    items = staging.stg_order_items(RawTables(spark, root).items)
    last = items.agg(F.max("item_date")).first()[0]
    as_of = last - dt.timedelta(days=27)
    forecast = models.daily_revenue_forecast(items, as_of=str(as_of))
    predicted = dict(
        forecast.where(F.col("forecast_date") <= F.lit(last))
        .groupBy("product_id")
        .agg(F.sum("forecast_revenue"))
        .collect()
    )
    actual = dict(
        items.where((F.col("item_date") >= F.lit(as_of)) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("item_revenue"))
        .collect()
    )
    big = [p for p, v in actual.items() if v > 1000]
    assert big
    for p in big:
        assert abs(predicted[p] - actual[p]) <= 0.2 * actual[p], p
    assert abs(sum(predicted[p] for p in big) - sum(actual[p] for p in big)) <= 0.1 * sum(actual[p] for p in big)
