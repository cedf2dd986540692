"""Tables that keep state: daily profiles from a stream, databases with resets, keyed upserts and versions."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.columns import AN_COLS, BRONZE_COLS
from sensorlake.operators import changes, versions
from sensorlake.plans import corrections, readings
from sensorlake.sources import databases, overview
from sensorlake.sources.tables import stream_path
from sensorlake.streaming import daily, layered
from tests.test_ingest import write


def test_late_readings_update_their_day_until_it_is_forgotten(spark):
    base = tempfile.mkdtemp(prefix="daily-test-")
    feed, table, schema = os.path.join(base, "feed"), os.path.join(base, "days"), "reading_id long, ID long, day int, AN3 double"

    def arrive(rows):
        """Made-up readings of turbine 7, by day of January 2020."""
        df = spark.createDataFrame(rows, schema).withColumns({c: F.lit(1.0) for c in [*AN_COLS[1:], "SPEED", "TORQUE"]}) \
            .withColumns({"_rescued_data": F.lit(None).cast("string"), "TIMESTAMP": F.expr("timestamp_ntz '2020-01-01 12:00:00' + make_dt_interval(day - 1)")})
        df.select(*BRONZE_COLS).coalesce(1).write.mode("append").parquet(feed)
        stream = stream_path(spark, feed, spark.read.parquet(feed).schema, max_files_per_trigger=1)
        daily.start_daily_profile(stream, table, os.path.join(base, "checkpoint")).awaitTermination()
        return {r["day"].day: (r["readings"], r["max_abs_an"]) for r in daily.current_profile(spark, table).collect()}

    assert arrive([(1, 7, 1, 2.0), (2, 7, 1, 3.0), (2, 7, 1, 3.0)]) == {1: (2, 3.0)}
    # Each call is a restart.  A repeat from before counts once; a late reading updates its day.
    assert arrive([(1, 7, 1, 2.0), (3, 7, 8, 4.0), (4, 7, 1, 5.0)]) == {1: (3, 5.0), 8: (1, 4.0)}
    assert arrive([(5, 7, 20, 1.0)])[20] == (1, 1.0)
    # Now day 8 lies more than a week back: it is closed, while day 14 is open.
    assert arrive([(6, 7, 8, 9.0), (7, 7, 14, 6.0)]) == {1: (3, 5.0), 8: (1, 4.0), 20: (1, 1.0), 14: (1, 6.0)}


def test_streamed_profile_equals_the_batch_one(spark, sf0001):
    feed = os.path.join(sf0001, "sensor_readings.parquet")
    base = tempfile.mkdtemp(prefix="daily-test-")
    daily.start_daily_profile(stream_path(spark, feed, spark.read.parquet(feed).schema), base + "/days", base + "/checkpoint").awaitTermination()

    def rows(df):
        return {(r["ID"], r["day"]): (r["readings"], *[None if r[c] is None else pytest.approx(r[c]) for c in ("vibration_rms", "max_abs_an", "mean_speed")])
                for r in df.collect() if r["day"] > dt.date(1970, 1, 1)}

    assert rows(daily.current_profile(spark, base + "/days")) == rows(readings.turbine_daily_profile(spark, sf0001))


def test_a_reset_forgets_one_database_and_keeps_the_rest(spark):
    base = tempfile.mkdtemp(prefix="reset-test-")
    names = [os.path.basename(base).replace("-", "_") + suffix for suffix in ("_a", "_b")]
    # Made-up readings and labels of two turbines.
    write(os.path.join(base, "landing", "a.json"), ['{"reading_id":1,"ID":7,"AN3":0.5}', '{"reading_id":2,"ID":8,"AN3":1}'], 1_590_000_000_000_000)
    spark.createDataFrame([(7, "damaged"), (8, " Healthy")], "id long, status string").write.parquet(os.path.join(base, "status"))

    def load(name):
        return {r["layer"]: r["rows"] for r in layered.refresh_database(spark, name, os.path.join(base, "landing"), os.path.join(base, "status")).collect()}

    want = {"bronze": 2, "silver": 2, "status": 2, "gold": 2}
    assert load(names[0]) == load(names[1]) == want
    databases.reset(spark, names[0])
    databases.reset(spark, names[0])
    databases.reset(spark, names[0] + "_unknown")
    assert not spark.catalog.databaseExists(names[0])
    assert spark.table(f"{names[1]}.turbine_gold").count() == 2 and load(names[1]) == want
    assert load(names[0]) == want and spark.table(f"{names[0]}.turbine_gold").where("status = 'damaged'").count() == 1
    spark.sql("USE default")


def test_every_version_can_be_rebuilt(spark, sf0001):
    feed, start = corrections.corrections(spark, sf0001), corrections.merge_target(spark, sf0001)
    changed = versions.version_changes(start, feed, corrections.KEY, corrections.VALUES).checkpoint()
    report = corrections.readings_version_history(spark, sf0001).orderBy("version").collect()
    assert [r["version"] for r in report] == list(range(1, len(report) + 1)) and sum(r["changes"] for r in report) == feed.count()
    before = {r["reading_id"]: r for r in start.collect()}
    for row in report:
        moment = row["day"] + dt.timedelta(days=1)
        now = {r["reading_id"]: r for r in changes.snapshot_as_of(start, feed, corrections.KEY, corrections.VALUES, moment).collect()}
        assert (row["inserted"], row["deleted"], row["rows"]) == (len(now.keys() - before), len(before.keys() - now), len(now))
        assert row["updated"] == sum(now[k] != before[k] for k in now.keys() & before)
        if row["version"] % 6 == 0 or row is report[-1]:
            rebuilt = versions.at_version(start, changed, corrections.KEY, corrections.VALUES, row["version"])
            assert {r["reading_id"]: r for r in rebuilt.collect()} == now
        before = now


def test_overview_of_raw_folders(spark):
    base = tempfile.mkdtemp(prefix="overview-test-")
    # Made-up lines: one reading delivered twice, one without an id, a broken line; turbine 9 has only a label.
    lines = ['{"reading_id":1,"ID":7,"TIMESTAMP":"2020-05-01 10:00:00"}', '{"reading_id":2,"ID":7}', '{"reading_id":3}', '{"ID":7', '']
    write(os.path.join(base, "landing/x/a.json"), lines, 1)
    write(os.path.join(base, "landing/b.json"), lines[:1] + ['{"reading_id":4,"ID":8,"TIMESTAMP":"soon"}'], 2)
    spark.createDataFrame([(7, "damaged"), (7, "healthy"), (9, "HEALTHY ")], "id long, status string").write.parquet(os.path.join(base, "status/x"))
    name = os.path.basename(base).replace("-", "_")
    overview.turbine_overview(spark, os.path.join(base, "landing"), os.path.join(base, "status"), name, os.path.join(base, "table"))
    t = dt.datetime(2020, 5, 1, 10)
    assert sorted(map(tuple, spark.table(name).collect())) == [(7, 3, 2, t, t, None), (8, 1, 1, None, None, None), (9, 0, 0, None, None, "healthy")]
