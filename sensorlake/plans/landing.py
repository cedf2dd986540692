"""Jobs over the raw landing lines: parsing, rescue rates, drift, lateness and duplicates."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.sources import landing, schema_store
from sensorlake.sources.tables import read_table, spread, table_path

#: Key given a type instead of inferring one (its text form is a timestamp).
TYPE_HINTS = {"TIMESTAMP": "timestamp_ntz"}
#: Files sampled for schema inference.
SAMPLE_FILES = 10


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines: (file_name, line_no, arrived_at, line), spread over the cores for parsing."""
    return spread(read_table(spark, tables_dir, "sensor_landing"))


def rescued_data_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.parse_lines(lines(spark, tables_dir), landing.READING_FIELDS, keep=["file_name", "line_no"])


def landing_fixed_schema_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.parse_lines(lines(spark, tables_dir), landing.INSPECT_FIELDS, keep=["file_name", "line_no"],
                               rescue=False)


def rescue_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: non-empty lines, rescued lines, corrupt lines and the rescue rate."""
    src = lines(spark, tables_dir)
    flagged = src.select("file_name", "line", F.col("line").alias("whole"), landing.non_empty().alias("ne"))
    parsed = landing.parse_frame(flagged, landing.READING_FIELDS, keep=["file_name", "whole", "ne"])
    r_ok = F.col("ne") & F.col(landing.RESCUE_COL).isNotNull()
    agg = parsed.groupBy("file_name").agg(
        F.count_if(F.col("ne")).cast("bigint").alias("lines"),
        F.count_if(r_ok).cast("bigint").alias("rescued"),
        F.count_if(r_ok & landing.is_corrupt(F.col(landing.RESCUE_COL), F.col("whole"))).cast("bigint").alias("corrupt"))
    return agg.select("file_name", "lines", "rescued", "corrupt",
                      F.when(F.col("lines") > 0, F.col("rescued") / F.col("lines")).alias("rescue_rate"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each exactly-spelled top-level key first appeared, in how many files and lines."""
    kv = landing.key_values(lines(spark, tables_dir), keep=["file_name", "arrived_at"])
    # Counted per file first: the earliest file is then found among files, without sorting every key of every line.
    per_file = kv.groupBy("key", "file_name", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    agg = per_file.groupBy(F.col("key").alias("key_name")).agg(
        F.min(F.struct("arrived_at", "file_name")).alias("first"),
        F.count_distinct("file_name").cast("bigint").alias("files"),
        F.sum("n").cast("bigint").alias("lines"))
    return agg.select("key_name", F.col("first.file_name").alias("first_file"),
                      F.col("first.arrived_at").alias("first_arrived_at"), "files", "lines")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: files, lines, timed lines, lines over a day late, worst lateness in hours."""
    src = lines(spark, tables_dir)
    day = F.to_date(F.regexp_extract("file_name", r"([0-9]{4}/[0-9]{2}/[0-9]{2})", 1), "yyyy/MM/dd")
    flagged = src.select(day.alias("landing_date"), "file_name", "arrived_at", "line",
                         landing.non_empty().alias("ne"))
    rows = landing.parse_frame(flagged, [("TIMESTAMP", "timestamp_ntz")],
                               keep=["landing_date", "file_name", "arrived_at", "ne"], rescue=False) \
        .withColumnRenamed("TIMESTAMP", "ts")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("arrived_at"))
    timed = F.col("ne") & F.col("ts").isNotNull()
    agg = rows.groupBy("landing_date").agg(
        F.count_distinct("file_name").cast("bigint").alias("files"),
        F.count_if(F.col("ne")).cast("bigint").alias("lines"),
        F.count_if(timed).cast("bigint").alias("timed_lines"),
        F.count_if(timed & (lag_us > F.lit(24 * 3600 * 1_000_000))).cast("bigint").alias("late_lines"),
        F.max(F.when(timed, lag_us)).alias("max_lag_us"))
    return agg.select("landing_date", "files", "lines", "timed_lines", "late_lines",
                      (F.col("max_lag_us") / F.lit(3600e6)).alias("max_lateness_hours"))


def landing_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line text by SHA-1: copies, files, and where it first arrived.

    Grouping on the 40-character fingerprint keeps long lines out of the shuffle keys.
    """
    src = lines(spark, tables_dir).select(F.sha1(F.col("line")).alias("line_sha1"), "file_name", "line_no",
                                          "arrived_at")
    agg = src.groupBy("line_sha1").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_distinct("file_name").cast("bigint").alias("files"),
        F.min(F.struct("arrived_at", "file_name", "line_no")).alias("first"))
    return agg.select("line_sha1", "copies", "files", F.col("first.file_name").alias("first_file"),
                      F.col("first.line_no").alias("first_line_no"))


def sample_lines(src: DataFrame, files: int = SAMPLE_FILES) -> DataFrame:
    """Lines of the ``files`` earliest landing files by (arrived_at, file_name)."""
    first = (src.select("file_name", "arrived_at").distinct()
             .orderBy("arrived_at", "file_name").limit(files).select("file_name"))
    return src.join(first, "file_name", "left_semi")


def json_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the landing schema from the sample, persist it, and reuse it on later runs over the same folder."""
    source = hashlib.sha256(table_path(tables_dir, "sensor_landing").encode()).hexdigest()[:16]
    location = config.shared_dir(spark, "schemas", source)
    return infer_or_load(spark, lines(spark, tables_dir), location)


def infer_or_load(spark: SparkSession, src: DataFrame, location: str) -> DataFrame:
    saved = schema_store.load(spark, location)
    if saved is not None:
        return saved
    inferred = landing.infer_fields(sample_lines(src), TYPE_HINTS)
    return schema_store.save(inferred, location)
