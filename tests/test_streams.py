"""Streamed correction upserts: replays and late older changes leave the state unchanged."""

import datetime as dt

import pytest

from sensorlake.streaming import corrections

T = "reading_id bigint, v double"
C = "change_id bigint, reading_id bigint, op string, changed_at timestamp_ntz, v double"
AT = dt.datetime(2020, 5, 1)


def live(table):
    return sorted(tuple(r) for r in table.rows().collect())


@pytest.fixture
def table(spark, tmp_path):
    made = corrections.UpsertTable(spark, str(tmp_path / "readings"), "reading_id", ["v"])
    made.create(spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], T))
    return made


def test_upserts_are_idempotent_and_ordered(spark, table, tmp_path):
    assert live(table) == [(1, 1.0), (2, 2.0), (3, 3.0)]
    # Made-up change feed in three micro-batches; the last one is late and older.
    b1 = spark.createDataFrame([(10, 1, "update", AT, 10.0), (11, 2, "delete", AT, None), (12, 4, "insert", AT, 4.0)], C)
    b2 = spark.createDataFrame([(13, 2, "insert", AT, 20.0), (14, 1, "update", AT, 11.0)], C)
    # Change 9 is older than the applied change 14 for key 1 and is ignored; key 3 has had no change,
    # so its delete (change 8) applies.
    late = spark.createDataFrame([(9, 1, "update", AT, 99.0), (8, 3, "delete", AT, None)], C)
    table.upsert(b1, 0)
    table.upsert(b2, 1)
    after = live(table)
    assert after == [(1, 11.0), (2, 20.0), (3, 3.0), (4, 4.0)]
    table.upsert(b2, 1)
    assert live(table) == after
    table.upsert(late, 2)
    assert live(table) == [(1, 11.0), (2, 20.0), (4, 4.0)]
    compacted = table.compact(str(tmp_path / "compacted"))
    assert live(compacted) == live(table)
    # Older than what was folded in: an update of key 1 and of the deleted key 3.
    compacted.upsert(spark.createDataFrame([(7, 1, "update", AT, 99.0), (6, 3, "update", AT, 99.0)], C), 3)
    assert live(compacted) == live(table)


def test_stream_that_fails_after_a_write_is_replayed_without_harm(spark, table, tmp_path):
    feed = str(tmp_path / "feed")
    spark.createDataFrame([(10, 1, "update", AT, 10.0), (11, 2, "delete", AT, None)], C).write.parquet(feed)

    class Failing(corrections.UpsertTable):
        def upsert(self, batch, batch_id):
            super().upsert(batch, batch_id)
            raise RuntimeError("lost after the write, before the batch was recorded")

    failing = Failing(spark, str(tmp_path / "readings"), "reading_id", ["v"])
    stream = spark.readStream.schema(C).parquet(feed)
    with pytest.raises(Exception, match="lost after the write"):
        corrections.start_upserts(stream, failing, str(tmp_path / "checkpoint")).awaitTermination()
    corrections.start_upserts(stream, table, str(tmp_path / "checkpoint")).awaitTermination()
    assert live(table) == [(1, 10.0), (3, 3.0)]
