"""Incremental ingest of landing JSON files into a bronze Parquet table.

* The schema is inferred once from the earliest files (by modification time,
  then name), saved under the schema location and reused by every later run.
* The landing folder is a file stream of text lines.  A micro-batch holds at most
  ``max_files_per_trigger`` files, or whole files of at most ``max_bytes_per_trigger`` together; the
  checkpoint records which files were taken, so a restart neither loses nor repeats a file.
* Each micro-batch is parsed against the current schema with rescue
  (see :mod:`sensorlake.sources.landing`) and written to its own load folder
  ``_load=<batch id>``, overwritten if the batch is replayed, so a write is
  idempotent per batch.  Rows carry ``_source_file`` and the load time ``_ingested_at``.
  A load is stored in as few files as its size needs, however many landing files it took.
* A key of the declared reading schema becomes a column with the first file
  that holds it, however rare it is; the saved schema is widened, never narrowed.
  Every other key is rescued.  So rows depend neither on the sample nor on how
  files are grouped; older loads read later columns as null.
* A load record per file (rows, rescued rows, modification time) is written
  next to the table for auditing.
"""

from __future__ import annotations

import contextlib
import math
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.sources import files, landing, schema_store

SOURCE_FILE, INGESTED_AT = "_source_file", "_ingested_at"
#: Bytes of landing files that make up one micro-batch, and of lines that go to one file of the table.
BATCH_BYTES = FILE_BYTES = 128 * 1024 * 1024
#: Bytes of lines that one task parses.
TASK_BYTES = 4 * 1024 * 1024
#: Setting for the most tasks in which Spark looks up files.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextlib.contextmanager
def few_lookup_tasks(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Spark looks up the files of a micro-batch in a few tasks per core, not in one task per file.

    A stream reads this setting with every micro-batch, so it must hold until the stream has ended.
    """
    before = spark.conf.get(LOOKUP_TASKS, None)
    spark.conf.set(LOOKUP_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LOOKUP_TASKS)
        else:
            spark.conf.set(LOOKUP_TASKS, before)


def list_files(spark: SparkSession, landing_dir: str, glob: str = "*.json") -> DataFrame:
    return files.inventory(spark, landing_dir, glob)


def earliest_files(spark: SparkSession, landing_dir: str, n: int, glob: str = "*.json") -> list[str]:
    """Absolute paths of the ``n`` earliest files by modification time, then name."""
    inv = list_files(spark, landing_dir, glob).orderBy("modification_time", "file_name").limit(n)
    root = landing_dir.rstrip("/")
    return [f"{root}/{r['file_name']}" for r in inv.collect()]


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")


def ensure_schema(spark: SparkSession, landing_dir: str, schema_location: str, declared: list[tuple[str, str]],
                  sample_files: int = 10, glob: str = "*.json") -> list[tuple[str, str]]:
    """The saved schema; on first use, the declared fields that a sample of files holds."""
    saved = schema_store.load(spark, schema_location)
    if saved is None:
        sample = read_lines(spark, earliest_files(spark, landing_dir, sample_files, glob))
        inferred = landing.infer_fields(sample, dict(declared))
        saved = schema_store.save(inferred.where(F.col("column_name").isin([n for n, _ in declared])), schema_location)
    return schema_store.fields_of(saved)


def in_order(fields: list[tuple[str, str]], declared: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The declared fields that ``fields`` names, in declared order and with declared types."""
    names = {n for n, _ in fields}
    return [f for f in declared if f[0] in names]


def measure(lines: DataFrame, fields: list[tuple[str, str]],
            declared: list[tuple[str, str]]) -> tuple[int, list[tuple[str, str]]]:
    """Bytes of the lines, and the declared fields that the schema lacks and at least one line holds, spelled exactly so."""
    names = {n for n, _ in fields}
    missing = [f for f in declared if f[0] not in names]
    # Only lines that name a missing key, or may spell one with escapes, are worth parsing.
    likely = F.col("line").contains("\\")
    for name, _ in missing:
        likely = likely | F.col("line").contains(name)
    keys = F.when(likely, F.map_keys(landing.json_object(F.col("line"))))
    size, *found = lines.select("line", *([keys.alias("keys")] if missing else [])).agg(
        F.coalesce(F.sum(F.octet_length("line")), F.lit(0)),
        *[F.coalesce(F.max(F.array_contains("keys", n)), F.lit(False)).alias(f"c{i}") for i, (n, _) in enumerate(missing)]).first()
    return size, [f for f, held in zip(missing, found) if held]


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


class BronzeWriter:
    """The per-micro-batch body of the ingest (a ``foreachBatch`` function)."""

    def __init__(self, spark: SparkSession, landing_dir: str, table: str, schema_location: str,
                 declared: list[tuple[str, str]], catalog_table: str | None = None):
        self.catalog_table = catalog_table
        self.spark, self.landing_dir, self.table = spark, landing_dir, table
        self.schema_location, self.declared = schema_location, declared
        # The saved schema is read once per query start; this writer is its only widener meanwhile.
        self.fields = schema_store.fields_of(schema_store.load(spark, schema_location))
        if catalog_table:
            columns = [*in_order(self.fields, declared), (landing.RESCUE_COL, "string"), (SOURCE_FILE, "string"), (INGESTED_AT, "timestamp")]
            spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog_table} ({_ddl(columns)}) USING parquet "
                      f"OPTIONS (path '{table}', recursiveFileLookup 'true')")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        fields = list(self.fields)
        size, added = measure(batch, fields, self.declared)
        if added:
            if self.catalog_table:
                have = set(spark.table(self.catalog_table).columns)
                if missing := [f for f in added if f[0] not in have]:
                    spark.sql(f"ALTER TABLE {self.catalog_table} ADD COLUMNS ({_ddl(missing)})")
            schema_store.add_fields(spark, self.schema_location, added)
            fields = fields + added
            self.fields = fields
        fields = in_order(fields, self.declared)
        source = batch.select("line", "__path", "__mtime", landing.non_empty().alias("__ne"))
        if size > TASK_BYTES:
            # A landing file can be far larger than the others, and the task that reads it would parse it alone.
            source = source.repartition(math.ceil(size / TASK_BYTES))
        parsed = landing.parse_frame(source, fields, keep=["__path", "__mtime", "__ne"]).persist()
        try:
            # The load records fill the cache with all tasks; the rows then need no more of them than files.
            # A batch has few files, so counting takes as many tasks, not the many of a session's shuffles.
            outputs = max(1, math.ceil(size / FILE_BYTES))
            flags = parsed.select("__path", "__mtime", "__ne", F.col(landing.RESCUE_COL).isNotNull().alias("__rescued"))
            loaded = flags.repartition(outputs, "__path").groupBy("__path", "__mtime").agg(
                F.count_if("__ne").alias("rows"), F.count_if(F.col("__ne") & F.col("__rescued")).alias("rescued_rows")).coalesce(1)
            name = files.relative_path(F.col("__path"), self.landing_dir)
            (loaded.select(F.lit(batch_id).cast("bigint").alias("load_id"), name.alias("file_name"),
                           files.precise_mtime(F.col("__path"), F.col("__mtime")).alias("arrived_at"), "rows", "rescued_rows")
             .write.mode("overwrite").parquet(os.path.join(self.table + "_loads", f"_load={batch_id}")))
            rows = parsed.where("__ne").select(*[n for n, _ in fields], landing.RESCUE_COL, name.alias(SOURCE_FILE),
                                               F.current_timestamp().alias(INGESTED_AT))
            (rows.coalesce(outputs).write.mode("overwrite")
             .parquet(os.path.join(self.table, f"_load={batch_id}")))
        finally:
            parsed.unpersist()


def _limits(max_files: int, max_bytes: int | None) -> dict[str, str]:
    if max_bytes is None:
        return {"maxFilesPerTrigger": str(max_files)}
    # Files left over from one listing would close the next batch early, so each batch lists anew.
    return {"maxBytesPerTrigger": str(max_bytes), "maxCachedFiles": "0"}


def start_ingest(spark: SparkSession, landing_dir: str, table: str, checkpoint: str, schema_location: str,
                 declared: list[tuple[str, str]] = landing.READING_FIELDS, max_files_per_trigger: int = 1,
                 trigger: dict | None = None, glob: str = "*.json",
                 query_name: str | None = None, max_bytes_per_trigger: int | None = None,
                 catalog_table: str | None = None) -> StreamingQuery:
    """Start the bronze ingest; returns the running query (stop it, or await it for ``availableNow``).

    The default trigger is a 10-second processing-time trigger; pass
    ``{"availableNow": True}`` to drain pending files and stop.  Only keys in ``declared``
    become columns, with the type given there; every other key is rescued.

    With ``max_bytes_per_trigger`` a micro-batch takes the oldest waiting files, whole, until the next one would
    exceed that size; a larger file is a batch of its own.  It replaces the limit by number of files.

    ``catalog_table`` makes the bronze table known under that name; it gains a new column before the first rows that have it.
    """
    ensure_schema(spark, landing_dir, schema_location, declared, glob=glob)
    src = (spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", glob).option("maxFileAge", files.ANY_AGE)
           .options(**_limits(max_files_per_trigger, max_bytes_per_trigger)).load(landing_dir)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("__path"),
                   F.col("_metadata.file_modification_time").alias("__mtime")))
    writer = BronzeWriter(spark, landing_dir, table, schema_location, declared, catalog_table)
    w = (src.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"processingTime": "10 seconds"})))
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def load_waiting(spark: SparkSession, *folders: str, **options) -> None:
    """Run the ingest, with the arguments of :func:`start_ingest`, until every waiting file is loaded."""
    with few_lookup_tasks(spark):
        query = start_ingest(spark, *folders, trigger={"availableNow": True}, **options)
        try:
            query.awaitTermination()
        finally:
            stop_started([query])


def read_bronze(spark: SparkSession, table: str, declared: list[tuple[str, str]] = landing.READING_FIELDS,
                load_time: bool = False) -> DataFrame:
    """The bronze table with all load folders; a column that a load, or every load, lacks is null.

    ``load_time`` adds when each row was loaded, which differs from run to run.
    """
    schema = landing.struct_type([*declared, (landing.RESCUE_COL, "string"), (SOURCE_FILE, "string")])
    if load_time:
        schema = schema.add(INGESTED_AT, "timestamp")
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table)


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """The load records written next to the bronze table."""
    return spark.read.parquet(table + "_loads").drop("_load")


def stop_started(queries: list[StreamingQuery]) -> None:
    """Stop only the given queries (never every active query of the session)."""
    for q in queries:
        if q.isActive:
            q.stop()


def stop_after(query: StreamingQuery, batches: int) -> int:
    """Watch a running query until it has finished ``batches`` micro-batches or has no input left; then stop it.

    Returns how many micro-batches with input it finished.  A failure of the query is raised here.
    """
    done: set[int] = set()
    try:
        while len(done) < batches and not query.awaitTermination(0.2):
            done |= {p["batchId"] for p in query.recentProgress if p["numInputRows"]}
            state = query.status
            if query.lastProgress and not (state["isDataAvailable"] or state["isTriggerActive"]):
                break
    finally:
        stop_started([query])
    return len(done)


def load_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per load: its number (in load order), file, landing time, rows and rescued rows.

    Loads are numbered by micro-batch, then landing time and file name
    within a batch, with a distributed row numbering (the audit grows with
    the number of files).
    """
    from sensorlake.functions.numbering import global_row_number

    loads = read_loads(spark, table)
    numbered = global_row_number(loads, ["load_id", "arrived_at", "file_name"], "load_no")
    return numbered.select("load_no", "file_name", "arrived_at", "rows", "rescued_rows")
