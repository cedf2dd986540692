"""The daily vibration profile of each turbine, kept up to date from the stream of readings.

Two states live with the query: the ids of readings of open days, so that a repeat counts once, and the sums of these
days.  A day stays open until the watermark, which trails the newest reading, has passed its end; then both are forgotten.
At a large scale set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which keeps them on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import kpis, refine
from sensorlake.streaming.refine import BATCH_DIR, batch_folder

DAY_SECONDS = 86_400


def start_daily_profile(readings: DataFrame, table: str, checkpoint: str, late_days: int = 7,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write the rows of all days that a micro-batch changes; :func:`current_profile` reads the newest of each.

    A reading counts if its day ends later than ``late_days`` before the newest reading of earlier micro-batches.  A late
    reading of such a day updates the day's row.
    """
    # Days are told apart by their end, so that the watermark closes whole days.  It trails the end of the newest
    # day, which lies up to a day after the newest reading.
    end = F.timestamp_seconds((F.unix_date(F.to_date("TIMESTAMP")) + 1) * DAY_SECONDS)
    timed = (refine.silver_clean(readings).where(F.col("TIMESTAMP").isNotNull())
             .withColumn("day_end", end).withWatermark("day_end", f"{late_days + 1} days"))
    profile = kpis.daily_profile(timed.dropDuplicates(["reading_id", "day_end"]), F.col("day_end"))

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date((F.unix_seconds("day") / DAY_SECONDS).cast("int") - 1)
        batch.withColumn("day", day).write.mode("overwrite").parquet(batch_folder(table, batch_id))

    return (profile.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_profile(spark: SparkSession, table: str) -> DataFrame:
    """One row per turbine and day, as its last change left it."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in ("ID", "day", BATCH_DIR)]
    newest = rows.groupBy("ID", "day").agg(F.max_by(F.struct(*values), BATCH_DIR).alias("row"))
    return newest.select("ID", "day", "row.*")
