"""Source-health operators on small made-up tables with repeats, NULLs and conflicts."""

from plushlake.operators import audit


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


SCHEMA = "order_id long, created_at string, price_usd double"


def test_snapshot_diff_finds_added_removed_and_changed_ids(spark):
    # Made-up snapshots: 1 unchanged (with a repeat), 2 repriced, 3 removed, 4 added,
    # 5 unchanged with NULLs, 6 gains a second version, NULL ids ignored.
    older = spark.createDataFrame(
        [(1, "2014-01-01", 10.0), (1, "2014-01-01", 10.0), (2, "2014-01-02", 20.0), (3, None, 30.0),
         (5, None, None), (6, "2014-01-06", 60.0), (None, "x", 1.0)],
        SCHEMA,
    )
    newer = spark.createDataFrame(
        [(1, "2014-01-01", 10.0), (2, "2014-01-02", 19.0), (4, "2014-01-04", 40.0), (5, None, None),
         (6, "2014-01-06", 60.0), (6, "2014-01-06", 55.0), (None, "y", 2.0)],
        SCHEMA,
    )
    got = _rows(audit.snapshot_diff(older, newer))
    assert got == [(2, "changed", 1, 1), (3, "removed", 1, 0), (4, "added", 0, 1), (6, "changed", 1, 2)]


def test_key_conflicts_and_duplicates(spark):
    # Made-up orders: a plain repeat (not a conflict) and a re-sent order with a lower price.
    df = spark.createDataFrame(
        [(1, "a", 10.0), (1, "a", 10.0), (2, "b", 20.0), (2, "b", 18.0), (3, None, None), (3, None, None), (None, "c", 1.0)],
        SCHEMA,
    )
    assert _rows(audit.key_conflicts(df, "shop_orders")) == [("shop_orders", 2, 2, 2)]
    assert _rows(audit.duplicate_rows(df, "shop_orders")) == [("shop_orders", 7, 5, 2)]


def test_profile_counts_blank_and_null_text_and_treats_signed_zero_alike(spark):
    # Made-up rows: blanks, the text NULL, a real NULL and both signs of zero.
    df = spark.createDataFrame(
        [(1, "  ", 0.0), (2, "NULL", -0.0), (3, None, 1.5), (3, "", None)],
        "order_id long, created_at string, price_usd double",
    )
    got = {r["column_name"]: tuple(r)[2:] for r in audit.table_profile(df, "t").collect()}
    assert got["order_id"] == (4, 0, 0, 0, 3)
    assert got["created_at"] == (4, 1, 2, 1, 3)
    assert got["price_usd"] == (4, 1, 0, 0, 2)


def test_late_arrivals_flag_rows_older_than_an_earlier_id(spark):
    # Made-up arrivals: id 3 is logged two hours late, id 5 only thirty minutes late.
    df = spark.createDataFrame(
        [(1, "2014-01-01 10:00:00"), (2, "2014-01-01 12:00:00"), (3, "2014-01-01 10:00:00"),
         (4, "2014-01-01 13:00:00"), (5, "2014-01-01 12:30:00"), (6, "garbage"), (None, "2014-01-01 00:00:00")],
        "website_session_id long, created_at string",
    )
    got = [(r["id"], r["lateness_seconds"]) for r in audit.late_arrivals(df, "website_sessions").collect()]
    assert sorted(got) == [(3, 7200)]
