"""Skew-safe ordering helpers against plain windows and brute force."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from plushlake.operators.joins import spread_join
from plushlake.operators.ordering import earliest, latest, with_prefix_max, with_previous


def _events(spark, seed, n=400):
    """Made-up timed events of a few keys, for comparing helpers with plain windows."""
    rng = random.Random(seed)
    base = dt.datetime(2014, 1, 1)
    rows = []
    for i in range(n):
        # One hot group with most rows, as a crawler session would have.
        g = 0 if rng.random() < 0.6 else rng.randint(1, 12)
        t = base + dt.timedelta(seconds=rng.randint(0, 20_000))
        rows.append((g, t, i, f"v{rng.randint(0, 5)}"))
    return spark.createDataFrame(rows, "g long, t timestamp, id long, v string")


def test_with_previous_equals_window_lag_across_ranges(spark):
    for seed in range(3):
        df = _events(spark, seed)
        got = with_previous(df, ["g"], "t", "id", ["v"], ranges=16).select(
            "id", "prev_id", "prev_t", "prev_v"
        )
        w = Window.partitionBy("g").orderBy("t", "id")
        want = df.select(
            "id", F.lag("id").over(w).alias("prev_id"), F.lag("t").over(w).alias("prev_t"), F.lag("v").over(w).alias("prev_v")
        )
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_with_previous_splits_a_burst_of_one_key(spark):
    # Made-up burst: one key logs most rows within two minutes, others spread out.
    rng = random.Random(5)
    base = dt.datetime(2014, 1, 1)
    rows = [(0, base + dt.timedelta(milliseconds=rng.randint(0, 120_000)), i, f"v{i % 3}") for i in range(300)]
    rows += [(rng.randint(1, 5), base + dt.timedelta(hours=rng.randint(0, 48)), 1000 + i, "w") for i in range(60)]
    df = spark.createDataFrame(rows, "g long, t timestamp, id long, v string")
    got = with_previous(df, ["g"], "t", "id", ["v"], ranges=36).select("id", "prev_id", "prev_v")
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.select("id", F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_with_prefix_max_equals_brute_force(spark):
    rng = random.Random(7)
    # Made-up keys and values.
    rows = [(rng.randint(0, 300), rng.randint(0, 10_000)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k long, x long")
    got = sorted(map(tuple, with_prefix_max(df, "k", "x", "m", ranges=16).select("k", "x", "m").collect()))
    want = sorted((k, x, max((x2 for k2, x2 in rows if k2 < k), default=None)) for k, x in rows)
    assert got == want


def test_earliest_and_latest_pick_rows_by_order_and_skip_filtered(spark):
    df = spark.createDataFrame(
        [(1, 5, "a", True), (1, 3, "b", False), (1, 4, "c", True), (2, 1, None, True), (3, 1, "z", False)],
        "g long, t long, v string, keep boolean",
    )
    out = {
        r["g"]: (r["e"], r["l"])
        for r in df.groupBy("g")
        .agg(
            earliest([F.col("t")], [F.col("v")], F.col("keep")).alias("e"),
            latest([F.col("t")], [F.col("v")], F.col("keep")).alias("l"),
        )
        .select("g", F.col("e.v").alias("e"), F.col("l.v").alias("l"))
        .collect()
    }
    assert out == {1: ("c", "a"), 2: (None, None), 3: (None, None)}


def test_created_at_parse_accepts_three_shapes_with_real_dates_only(spark):
    from plushlake.functions.timestamps import is_unparseable, parse_created_at

    # Made-up timestamp texts, valid and invalid.
    cases = {
        "2014-01-05 09:00:00": "2014-01-05 09:00:00",
        "2014-01-05T09:00:00": "2014-01-05 09:00:00",
        "2014-01-05": "2014-01-05 00:00:00",
        "2012-02-29": "2012-02-29 00:00:00",
        "2013-02-29": None,
        "2013-02-30 10:00:00": None,
        "2013-02-28 24:00:00": None,
        "2013-02-28 23:59:60": None,
        "2012": None,
        "10:00:00": None,
        "2014-1-05 09:00:00": None,
        "2014-01-05 09:00:00 junk": None,
        "2014-01-05 09:00:00Z": None,
        " 2014-01-05": None,
        "n/a": None,
        "NULL": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    out = df.select(
        "c",
        parse_created_at(F.col("c")).cast("string").alias("t"),
        is_unparseable(F.col("c")).alias("bad"),
    ).collect()
    for r in out:
        assert r["t"] == cases[r["c"]], r
        assert r["bad"] == (r["c"] is not None and cases[r["c"]] is None), r


def test_with_prefix_max_with_clustered_keys_and_outliers(spark):
    rng = random.Random(11)
    # Dense keys plus far outliers, repeated keys and NULL values (made-up data).
    keys = [rng.randint(0, 2000) for _ in range(600)] + [10**15, 10**15, -(10**12)]
    rows = [(k, rng.choice([None, rng.randint(0, 10_000)])) for k in keys]
    df = spark.createDataFrame(rows, "k long, x long")
    got = sorted(map(tuple, with_prefix_max(df, "k", "x", "m", ranges=32).select("k", "x", "m").collect()), key=repr)
    want = sorted(
        ((k, x, max((x2 for k2, x2 in rows if k2 < k and x2 is not None), default=None)) for k, x in rows), key=repr
    )
    assert got == want


def test_spread_join_never_sends_the_repeated_side_whole(spark, scratch):
    # Made-up rows, stored so that Spark knows how small they are.
    spark.range(40).select(F.lit(1).alias("user_id"), F.col("id").alias("row")).write.parquet(f"{scratch}/many")
    spark.range(3).select(F.col("id").cast("int").alias("user_id"), (F.col("id") * 2).alias("v")).write.parquet(f"{scratch}/one")
    many, one = (spark.read.parquet(f"{scratch}/{name}") for name in ("many", "one"))
    joined = spread_join(many, one, "user_id", "row")
    assert sorted(tuple(r) for r in joined.collect()) == [(1, i, 2) for i in range(40)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
