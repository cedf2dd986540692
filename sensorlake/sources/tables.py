"""Reading and registering the Parquet tables the jobs work on.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Batch reads go through
``spark.read.parquet`` so filters and projections reach the scan; stream reads
use the file source on the same location.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources import files, fs


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_path_sql(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Query files in place, as ``SELECT * FROM parquet.`path```."""
    if fmt not in ("parquet", "json", "orc", "csv", "text"):
        raise ValueError(f"unsupported format {fmt}")
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")


def stream_path(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of a table location as a stream of appends.

    A location that is a single file is streamed through its folder with a
    glob filter on its name, so new sibling files are not picked up.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", files.ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_file(spark, path):
        return reader.option("pathGlobFilter", fs.name(path)).load(fs.parent(path))
    return reader.load(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table of a tables folder."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    return stream_path(spark, path, schema, max_files_per_trigger=max_files_per_trigger)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS`` and make it current."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    spark.sql(f"USE `{database}`")


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop a database and its tables; external data stays where it is."""
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")


def _registered_at(spark: SparkSession, database: str, table: str) -> tuple[str, str | None] | None:
    """Location and file name filter of an existing table, or None when it does not exist."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`").collect()}
    name = re.search(r"pathGlobFilter=([^,\]]+)", info.get("Storage Properties") or "", re.IGNORECASE)
    return _plain(info.get("Location") or ""), name[1] if name else None


def _plain(location: str) -> str:
    return re.sub(r"^file:(//(?=/))?", "", location).rstrip("/")


def register_external(spark: SparkSession, database: str, table: str, location: str,
                      fmt: str = "parquet") -> None:
    """Register existing data as a table by location, without copying it.

    Re-running with the same location changes nothing; a table registered at
    another location is re-pointed (only its catalog entry is replaced; the
    table is external, so no data is dropped).  A single-file dataset is
    registered through its folder with a glob filter on its name.
    """
    if fs.is_file(spark, location):
        options = f"OPTIONS (path '{fs.parent(location)}', pathGlobFilter '{fs.name(location)}')"
    else:
        options = f"LOCATION '{location}'"
    ddl = f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` USING {fmt} {options}"
    before = _registered_at(spark, database, table)
    spark.sql(ddl)
    if before is not None:
        one_file = fs.is_file(spark, location)
        wanted = (_plain(fs.parent(location)), fs.name(location)) if one_file else (_plain(location), None)
        if before != wanted:
            if spark.catalog.getTable(f"{database}.{table}").tableType == "EXTERNAL":
                spark.sql(f"DROP TABLE `{database}`.`{table}`")
                spark.sql(ddl)


def current_database(spark: SparkSession) -> str:
    return spark.range(1).select(F.current_database()).first()[0]


def ctas_from_files(spark: SparkSession, table: str, path: str, location: str,
                    fmt: str = "parquet") -> DataFrame:
    """``CREATE TABLE t USING parquet LOCATION l AS SELECT * FROM parquet.`path```."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}' "
              f"AS SELECT * FROM {fmt}.`{path}`")
    return spark.table(table)


def clone_table(spark: SparkSession, source: DataFrame, location: str,
                table: str | None = None) -> DataFrame:
    """Copy a table's rows into new data files at ``location``.

    The copy shares no files with the source, so either can change without
    the other.  Column names keep their case and types.  Optionally registers
    the copy under ``table``.
    """
    source.write.mode("errorifexists").parquet(location)
    if table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")
    return spark.read.parquet(location)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than cores over all cores, for CPU-heavy row work.

    Large tables already scan as many splits and are returned unchanged; a
    small table stored as one big split (a single row group) is dealt
    round-robin, so parsing or tokenising it is not left to one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
