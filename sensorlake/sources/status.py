"""Loading the turbine status Parquet folder: bulk copy of new files and a raw stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import refine
from sensorlake.sources import files

#: Declared schema of a status file (no inference).
STATUS_SCHEMA = "id bigint, status string"


def _status_stream(spark: SparkSession, folder: str, root: str | None, max_files: int | None) -> DataFrame:
    reader = (spark.readStream.schema(STATUS_SCHEMA).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").option("maxFileAge", files.ANY_AGE))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.parquet(folder)
    return df.select("id", "status", files.relative_path(F.col("_metadata.file_path"), root or folder)
                     .alias("source_file"))


def stream_status(spark: SparkSession, folder: str, table: str, checkpoint: str, root: str | None = None,
                  trigger: dict | None = None, max_files: int | None = None):
    """Append every stored status row with its file to a raw status table.

    The file sink commits each micro-batch once; the checkpoint remembers the
    files already read, so a restart adds no rows.  Returns the query.
    """
    q = (_status_stream(spark, folder, root, max_files).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(**(trigger or {"availableNow": True})).start(table))
    return q


def copy_new_files(spark: SparkSession, folder: str, table: str, checkpoint: str,
                   root: str | None = None) -> DataFrame:
    """Bulk-load status files not loaded before (one durable checkpoint per target); returns the table.

    A re-run with no new files adds nothing; a file delivered again under a
    new name is a new file.
    """
    q = stream_status(spark, folder, table, checkpoint, root, {"availableNow": True})
    q.awaitTermination()
    return spark.read.parquet(table)


def valid_pairs(loaded: DataFrame) -> DataFrame:
    """Distinct (id, status) pairs with a valid normalised status; conflicts keep both rows."""
    return refine.label_pairs(loaded)
