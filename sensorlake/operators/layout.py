"""File layout jobs: compaction of small files and writes with bounded file sizes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.config import checkpoint_root
from sensorlake.sources import files

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(spark: SparkSession, source: str, target: str, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a Parquet table at ``source`` into ~``target_file_bytes`` files at ``target``.

    The input size comes from the file listing (no data read).  The scan
    already packs small files into splits; ``coalesce`` then merges those
    splits into at most ``ceil(bytes / target)`` tasks without a shuffle,
    one output file each.  The source is left untouched.
    """
    total = files.inventory(spark, source, "*.parquet", precise=False).agg({"length": "sum"}).first()[0] or 0
    n = max(1, math.ceil(total / target_file_bytes))
    spark.read.parquet(source).coalesce(n).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def sized_write(df: DataFrame, target: str, max_rows_per_file: int = 1_000_000) -> DataFrame:
    """Write ``df`` to ``ceil(rows / max_rows_per_file)`` files of at most ``max_rows_per_file`` rows.

    Rows are numbered across the cluster (a count for each partition, then its offset) and each run of
    ``max_rows_per_file`` numbers goes to one task, so all files but the last are full.  The numbered rows
    are checkpointed: a retried task must not number them differently.
    """
    checkpoint_root(df.sparkSession)
    part, number = F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__id")
    rows = df.select("*", part, number).checkpoint()
    sizes = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    index = F.col("__before") + F.col("__id").bitwiseAND((1 << 33) - 1)
    files_needed = max(1, math.ceil((sizes.agg(F.sum("__n")).first()[0] or 0) / max_rows_per_file))
    # One small row for each partition: their number is set by the cluster's splits, not by the rows.
    grouped = rows.join(F.broadcast(offsets), "__part").repartition(files_needed, F.floor(index / max_rows_per_file))
    (grouped.select(*df.columns).write.mode("errorifexists").option("maxRecordsPerFile", str(max_rows_per_file))
     .parquet(target))
    return df.sparkSession.read.parquet(target)
