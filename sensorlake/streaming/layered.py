"""One call that refreshes every layer: landing files -> bronze -> silver, status files -> status, -> gold.

Each layer is its own ``availableNow`` query with its own checkpoint, run in
order so a layer sees everything its source received in this call; the
call returns when all input is consumed.  Silver applies the drop
expectations ``parsed`` and ``has_id`` and records passed/failed counts per
expectation and micro-batch; gold re-reads the status table on every batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import quality, refine
from sensorlake.sources import databases, files, status
from sensorlake.streaming import ingest
from sensorlake.streaming import refine as srefine



def silver_expectations() -> list[quality.Rule]:
    return [quality.Rule("parsed", F.col("_rescued_data").isNull(), "drop"),
            quality.Rule("has_id", F.col("ID").isNotNull(), "drop")]


def _run(q) -> None:
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()


def paths(root: str) -> dict[str, str]:
    return {name: os.path.join(root, name) for name in
            ("bronze", "silver", "silver_quality", "status", "gold", "_schema", "_checkpoints")}


def refresh(spark: SparkSession, landing_dir: str, status_dir: str, root: str,
            status_root: str | None = None) -> DataFrame:
    """Ingest all pending input through every layer, then report (layer, rows, dropped)."""
    p = paths(root)
    ck = p["_checkpoints"]
    ingest.load_waiting(spark, landing_dir, p["bronze"], os.path.join(ck, "bronze"), p["_schema"],
                        max_bytes_per_trigger=ingest.BATCH_BYTES)
    bronze_schema = ingest.read_bronze(spark, p["bronze"]).schema
    bronze_stream = (spark.readStream.schema(bronze_schema).option("maxFileAge", files.ANY_AGE).option("recursiveFileLookup", "true")
                     .option("pathGlobFilter", "*.parquet").parquet(p["bronze"]))
    writer = srefine.ExpectationWriter(silver_expectations(), "turbine_bronze", p["silver"], p["silver_quality"],
                                       transform=lambda df: refine.drop_columns(df, "TORQUE"))
    _run(bronze_stream.writeStream.foreachBatch(writer).option("checkpointLocation", os.path.join(ck, "silver"))
         .trigger(availableNow=True).start())
    status.copy_new_files(spark, status_dir, p["status"], os.path.join(ck, "status"), status_root)
    silver_schema = srefine.read_batches(spark, p["silver"]).schema
    silver_stream = (spark.readStream.schema(silver_schema).option("maxFileAge", files.ANY_AGE).option("recursiveFileLookup", "true")
                     .option("pathGlobFilter", "*.parquet").parquet(p["silver"]))
    _run(srefine.start_gold(silver_stream, lambda: spark.read.parquet(p["status"]), p["gold"],
                            os.path.join(ck, "gold")))
    return layer_counts(spark, root)


LAYERS = ("bronze", "silver", "status", "gold")


def refresh_database(spark: SparkSession, database: str, landing_dir: str, status_dir: str,
                     status_root: str | None = None) -> DataFrame:
    """:func:`refresh` into a database, whose layers can then be read as tables ``turbine_<layer>``.

    Checkpoints and the saved schema belong to the database: after :func:`sensorlake.sources.databases.reset`
    the next refresh loads everything again.
    """
    root = databases.create(spark, database)
    report = refresh(spark, landing_dir, status_dir, root, status_root)
    for layer in LAYERS:
        databases.register(spark, database, f"turbine_{layer}", paths(root)[layer])
    return report


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per layer table, and rows the layer's expectations dropped (silver only).

    Silver reads every bronze row, so its dropped rows are bronze rows minus
    silver rows; the per-expectation counts are in ``silver_quality``.
    """
    p = paths(root)
    bronze = ingest.read_bronze(spark, p["bronze"]).count()
    silver = srefine.read_batches(spark, p["silver"]).count()
    labels = refine.label_pairs(spark.read.parquet(p["status"])).select("id").distinct().count()
    gold = srefine.read_batches(spark, p["gold"]).count()
    rows = [("bronze", bronze, 0), ("silver", silver, bronze - silver), ("status", labels, 0), ("gold", gold, 0)]
    return spark.createDataFrame(rows, "layer string, rows bigint, dropped bigint")
