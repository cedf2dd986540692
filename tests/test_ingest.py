"""Incremental ingest of small landing files written by the test."""

import os
import tempfile

from pyspark.sql import functions as F

from sensorlake.sources import files
from sensorlake.streaming import ingest

DECLARED = [("reading_id", "bigint"), ("ID", "bigint"), ("AN3", "double"), ("TEMP", "double")]


def write(path, lines, mtime_us):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, ns=(mtime_us * 1000, mtime_us * 1000))


def run(spark, landing, work):
    q = ingest.start_ingest(spark, landing, os.path.join(work, "bronze"), os.path.join(work, "ck"),
                            os.path.join(work, "schema"), DECLARED, trigger={"availableNow": True})
    q.awaitTermination()
    assert not q.isActive


def test_ingest_restart_evolution_and_audit(spark):
    base = tempfile.mkdtemp(prefix="ingest-test-")
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    # Made-up readings: a clean file, a dirty one, and a later file that adds a key.
    t0 = 1_584_000_000_000_000
    write(os.path.join(landing, "2020/03/01/a.json"),
          ['{"reading_id":1,"ID":7,"AN3":0.5}', '{"reading_id":2,"ID":7,"AN3":1.5}'], t0)
    write(os.path.join(landing, "2020/03/02/b.json"),
          ['{"reading_id":3,"ID":8,"AN3":"bad"}', '', '{"reading_id":4,"id":8,"AN3":1}', '[1,2]'], t0 + 10_000_010)
    run(spark, landing, work)
    bronze = ingest.read_bronze(spark, os.path.join(work, "bronze"), DECLARED)
    assert bronze.count() == 5
    run(spark, landing, work)
    assert ingest.read_bronze(spark, os.path.join(work, "bronze")).count() == 5

    write(os.path.join(landing, "2020/03/03/c.json"),
          ['{"reading_id":5,"ID":9,"AN3":0.25,"TEMP":40.5}', '{"reading_id":6,"ID":9,"AN3":0.75,"TEMP":41}'], t0 + 20_000_000)
    write(os.path.join(landing, "2020/03/03/empty.json"), [''], t0 + 30_000_000)
    run(spark, landing, work)
    bronze = ingest.read_bronze(spark, os.path.join(work, "bronze"), DECLARED)
    rows = {r["reading_id"]: r for r in bronze.collect() if r["reading_id"] is not None}
    assert set(rows) == {1, 2, 3, 4, 5, 6}
    assert rows[5]["TEMP"] == 40.5 and rows[6]["TEMP"] == 41.0 and rows[1]["TEMP"] is None
    assert rows[5]["_rescued_data"] is None
    assert rows[3]["AN3"] is None and rows[3]["_rescued_data"] == '{"AN3":"bad"}'
    assert rows[4]["ID"] is None and rows[4]["_rescued_data"] == '{"id":8}'
    assert bronze.where(F.col("_rescued_data").contains("_corrupt")).count() == 1
    assert rows[1]["_source_file"] == "2020/03/01/a.json"

    hist = ingest.load_history(spark, os.path.join(work, "bronze")).orderBy("load_no").collect()
    assert [(h["file_name"], h["rows"], h["rescued_rows"]) for h in hist] == [
        ("2020/03/01/a.json", 2, 0), ("2020/03/02/b.json", 3, 3), ("2020/03/03/c.json", 2, 0),
        ("2020/03/03/empty.json", 0, 0)]
    assert [h["load_no"] for h in hist] == [1, 2, 3, 4]
    inv = {r["file_name"]: r for r in files.inventory(spark, landing).collect()}
    assert inv["2020/03/01/a.json"]["length"] == len('{"reading_id":1,"ID":7,"AN3":0.5}\n{"reading_id":2,"ID":7,"AN3":1.5}\n')
    assert str(inv["2020/03/02/b.json"]["modification_time"]).endswith(":10.000010")


def test_late_files_arrive_and_grouping_changes_nothing(spark):
    base = tempfile.mkdtemp(prefix="ingest-late-")
    landing_dir, t0 = os.path.join(base, "landing"), 1_590_000_000_000_000
    # Made-up readings: a stray key on every line, and a declared key that one line of the last file has.
    write(os.path.join(landing_dir, "a.json"), ['{"reading_id":1,"ID":7,"NOTE":"x"}', '{"reading_id":2,"ID":7,"NOTE":"y"}'], t0)
    write(os.path.join(landing_dir, "b.json"), ['{"reading_id":3,"ID":7,"AN3":1}'], t0 + 1_000_000)

    def drain(work, files_at_once):
        ingest.start_ingest(spark, landing_dir, os.path.join(work, "bronze"), os.path.join(work, "ck"), os.path.join(work, "schema"),
                            DECLARED, files_at_once, {"availableNow": True}).awaitTermination()
        return sorted(map(str, ingest.read_bronze(spark, os.path.join(work, "bronze"), DECLARED).collect()))

    assert len(drain(os.path.join(base, "one"), 1)) == 3
    month = 30 * 86_400 * 1_000_000
    write(os.path.join(landing_dir, "late.json"), ['{"reading_id":4,"ID":8,"TEMP":40}', '{"reading_id":5,"ID":8}'], t0 - month)
    one = drain(os.path.join(base, "one"), 1)
    assert len(one) == 5 and any("TEMP=40.0" in r for r in one) and sum("NOTE" in r for r in one) == 2
    assert one == drain(os.path.join(base, "all"), 1000)


def test_names_are_relative_to_any_kind_of_root(spark):
    for root, path in (("s3a://b/in/", "s3a://b/in/x/1.json"), ("hdfs://n:1/in", "hdfs://n:1/in/x/1.json"),
                       ("file:///d/in", "file:/d/in/x/1.json"), ("/d/in", "file:///d/in/x/1.json")):
        assert spark.range(1).select(files.relative_path(F.lit(path), root)).first()[0] == "x/1.json"


def test_layered_refresh_counts_and_rerun(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from sensorlake.streaming import layered

    base = tempfile.mkdtemp(prefix="layers-test-")
    landing, status_dir, root = (os.path.join(base, n) for n in ("landing", "status", "root"))
    t0 = 1_590_000_000_000_000
    # Made-up readings and labels for two turbines; one reading lacks an id, one is rescued.
    write(os.path.join(landing, "2020/05/20/a.json"),
          ['{"reading_id":1,"ID":7,"AN3":0.5}', '{"reading_id":2,"AN3":1.5}', '{"reading_id":3,"ID":8,"AN3":"x"}',
           '{"reading_id":4,"ID":8,"AN3":2.0}'], t0)
    os.makedirs(status_dir)
    pq.write_table(pa.table({"id": pa.array([7, 8], pa.int64()), "status": ["Damaged ", "healthy"]}),
                   os.path.join(status_dir, "part-0.parquet"))
    first = {r["layer"]: (r["rows"], r["dropped"]) for r in layered.refresh(spark, landing, status_dir, root).collect()}
    assert first == {"bronze": (4, 0), "silver": (2, 2), "status": (2, 0), "gold": (2, 0)}
    again = {r["layer"]: (r["rows"], r["dropped"]) for r in layered.refresh(spark, landing, status_dir, root).collect()}
    assert again == first
    gold = {r["reading_id"]: r["status"] for r in layered.srefine.read_batches(spark, os.path.join(root, "gold")).collect()}
    assert gold == {1: "damaged", 4: "healthy"}


def test_a_refresh_takes_small_files_together(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from sensorlake.streaming import layered

    base = tempfile.mkdtemp(prefix="layers-grouped-")
    landing, status_dir, root = (os.path.join(base, n) for n in ("landing", "status", "root"))
    # Made-up readings, one a file.
    for i in range(4):
        write(os.path.join(landing, f"{i}.json"), [f'{{"reading_id":{i},"ID":7,"AN3":0.5}}'], 1_590_000_000_000_000 + i)
    os.makedirs(status_dir)
    pq.write_table(pa.table({"id": pa.array([7], pa.int64()), "status": ["healthy"]}), os.path.join(status_dir, "part-0.parquet"))
    layered.refresh(spark, landing, status_dir, root)
    loads = ingest.read_loads(spark, layered.paths(root)["bronze"]).collect()
    assert sorted(r["file_name"] for r in loads) == [f"{i}.json" for i in range(4)]
    assert len({r["load_id"] for r in loads}) == 1
