"""Corrections: merge, change rows, snapshots, updates and deletes on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.operators import changes

T = "reading_id bigint, v double"
C = "change_id bigint, reading_id bigint, op string, changed_at timestamp_ntz, v double"


def ts(day):
    return dt.datetime(2020, 5, day)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_latest_change_wins_and_deletes_remove(spark):
    target = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], T)
    feed = spark.createDataFrame([
        (10, 1, "update", ts(1), 10.0), (11, 1, " DELETE ", ts(2), None),   # update then delete
        (12, 2, "delete", ts(1), None), (13, 2, "insert", ts(3), 20.0),     # delete then insert again
        (14, 4, "insert", ts(1), 40.0), (15, 5, "delete", ts(1), None),     # new key, delete of absent key
        (16, 3, "update", ts(1), None),                                     # update to null
    ], C)
    merged = changes.merge_upsert(target, feed, "reading_id", ["v"])
    assert rows(merged) == [(2, 20.0), (3, None), (4, 40.0)]


def test_change_rows_replay_gives_new(spark):
    old = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None), (4, 4.0)], T)
    new = spark.createDataFrame([(1, 1.0), (2, 5.0), (3, None), (6, 6.0)], T)
    ch = changes.changes_between(old, new, "reading_id", ["v"])
    kinds = sorted((r["reading_id"], r["change_type"]) for r in ch.collect())
    assert kinds == [(2, "update_after"), (2, "update_before"), (4, "delete"), (6, "insert")]
    assert rows(changes.apply_changes(old, ch, "reading_id", ["v"])) == rows(new)


def test_snapshot_as_of_bounds(spark):
    target = spark.createDataFrame([(1, 1.0), (2, 2.0)], T)
    feed = spark.createDataFrame([(10, 1, "delete", ts(2), None), (11, 1, "insert", ts(4), 9.0)], C)
    at = lambda day: rows(changes.snapshot_as_of(target, feed, "reading_id", ["v"], f"2020-05-0{day} 00:00:00"))
    assert at(1) == [(1, 1.0), (2, 2.0)]
    assert at(3) == [(2, 2.0)]
    assert at(5) == [(1, 9.0), (2, 2.0)]


def test_update_and_delete_keep_rows_with_null_conditions(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 3.0), (None, 5.0, 6.0)], "k bigint, a double, b double")
    swapped = changes.update_where(df, F.col("k") == 1, {"a": F.col("b"), "b": F.col("a")})
    assert sorted(map(str, swapped.collect())) == sorted(map(str, spark.createDataFrame([(1, 2.0, 1.0), (2, None, 3.0), (None, 5.0, 6.0)], "k bigint, a double, b double").collect()))
    twice = changes.update_where(swapped, F.col("k") == 1, {"a": F.col("b"), "b": F.col("a")})
    assert sorted(map(str, twice.collect())) == sorted(map(str, df.collect()))
    kept = changes.delete_where(df, F.col("k") < 2)
    assert sorted(map(str, kept.collect())) == sorted(map(str, df.where("k IS NULL OR k >= 2").collect()))
