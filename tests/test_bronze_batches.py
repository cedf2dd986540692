"""Bronze ingest in batches by size, stopped and restarted, and as a table of the catalog."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from sensorlake.streaming import ingest
from tests.test_ingest import DECLARED, write

T0 = 1_590_000_000_000_000


@pytest.fixture
def folders():
    base = tempfile.mkdtemp(prefix="batches-test-")
    # Made-up readings: twelve files of like size, the last with a new key.
    for i in range(12):
        write(os.path.join(base, "landing", f"{i:02d}.json"),
              [f'{{"reading_id":{10 * i + j},"ID":7,"AN3":0.5{",%sTEMP%s:40" % (chr(34), chr(34)) if i == 11 else ""}}}' for j in range(5)], T0 + i * 1_000_000)
    return os.path.join(base, "landing"), base


def start(spark, landing_dir, work, **options):
    return ingest.start_ingest(spark, landing_dir, *(os.path.join(work, n) for n in ("bronze", "checkpoint", "schema")), DECLARED, **options)


def bronze(spark, work):
    return sorted(map(str, ingest.read_bronze(spark, os.path.join(work, "bronze"), DECLARED).collect()))


def test_batches_by_bytes_hold_whole_files_and_the_same_rows(spark, folders):
    landing_dir, base = folders
    one = os.path.getsize(os.path.join(landing_dir, "00.json"))
    results = []
    for limit, batches in ((1, 12), (one * 3 + one // 2, 4), (10 ** 9, 1)):
        work = os.path.join(base, f"limit{limit}")
        start(spark, landing_dir, work, trigger={"availableNow": True}, max_bytes_per_trigger=limit).awaitTermination()
        loads = ingest.read_loads(spark, os.path.join(work, "bronze")).groupBy("load_id").count().collect()
        assert len(loads) == pytest.approx(batches, abs=1 if batches == 4 else 0)
        results.append(bronze(spark, work))
    assert results[0] == results[1] == results[2] and len(results[0]) == 60
    parts = [f for _, _, names in os.walk(os.path.join(base, f"limit{10 ** 9}", "bronze")) for f in names if f.endswith(".parquet")]
    assert len(parts) == 1


def test_many_files_are_looked_up_by_few_tasks(spark, folders, monkeypatch):
    landing_dir, work = folders
    for i in range(12, 80):
        write(os.path.join(landing_dir, f"{i}.json"), [f'{{"reading_id":{i * 10},"ID":7}}'], T0)
    before, started, start_ingest = spark.conf.get(ingest.LOOKUP_TASKS, None), [], ingest.start_ingest
    monkeypatch.setattr(ingest, "start_ingest", lambda *a, **k: started.append(start_ingest(*a, **k)) or started[-1])
    ingest.load_waiting(spark, landing_dir, *(os.path.join(work, n) for n in ("bronze", "checkpoint", "schema")),
                        declared=DECLARED, max_bytes_per_trigger=10 ** 9)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(started[0].runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism
    assert len(bronze(spark, work)) == 128 and spark.conf.get(ingest.LOOKUP_TASKS, None) == before


def test_a_running_ingest_is_stopped_midway_and_resumed(spark, folders):
    landing_dir, work = folders
    query = start(spark, landing_dir, work, trigger={"processingTime": "100 milliseconds"})
    done = ingest.stop_after(query, 2)
    assert not query.isActive and done >= 2
    assert 10 <= len(bronze(spark, work)) < 60
    query = start(spark, landing_dir, work, trigger={"processingTime": "100 milliseconds"})
    ingest.stop_after(query, 100)
    rows = ingest.read_bronze(spark, os.path.join(work, "bronze"), DECLARED, load_time=True)
    assert sorted(r[0] for r in rows.select("reading_id").collect()) == sorted(10 * i + j for i in range(12) for j in range(5))
    assert rows.where(F.col(ingest.INGESTED_AT).isNull()).isEmpty() and rows.select(ingest.INGESTED_AT).distinct().count() > 1


def test_the_catalog_table_gains_columns(spark, folders):
    landing_dir, work = folders
    table = "bronze_" + os.path.basename(work).replace("-", "_")
    # The sample for the first schema has the ten oldest files; only the last file has TEMP.
    query = start(spark, landing_dir, work, catalog_table=table, trigger={"processingTime": "100 milliseconds"})
    assert "TEMP" not in spark.table(table).columns
    ingest.stop_after(query, 100)
    assert spark.table(table).count() == 60 and spark.table(table).where("TEMP = 40").count() == 5
