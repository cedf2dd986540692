"""Jobs that correct, version and copy the readings tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions.columns import GOLD_COLS, READING_IMAGE_COLS
from sensorlake.operators import changes, refine, versions
from sensorlake.plans.readings import gold, readings, status, write_table
from sensorlake.sources.tables import clone_table as copy_table
from sensorlake.sources.tables import read_table

KEY = "reading_id"
VALUES = READING_IMAGE_COLS[1:]
#: Turbine whose AN3/AN4 wiring was swapped, and the day the fix went in.
SWAPPED_TURBINE = 987654
SWAP_FIXED_AT = "2020-05-10 00:00:00"
#: Gold readings taken before this moment are known to be wrong.
GOLD_CUTOFF = "2020-05-10 00:00:00"
#: Moment of the historical snapshot.
SNAPSHOT_MOMENT = "2020-05-01 00:00:00"


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def merge_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings as a keyed table: one row per reading id, image columns only."""
    return refine.dedup_readings_keyed(readings(spark, tables_dir).select(*READING_IMAGE_COLS))


def corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_corrections")


def merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.merge_upsert(merge_target(spark, tables_dir), corrections(spark, tables_dir), KEY, VALUES)


def update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swap AN3 and AN4 on the miswired turbine's early readings; write a new version."""
    cond = (F.col("ID") == SWAPPED_TURBINE) & (F.col("TIMESTAMP") < _ts(SWAP_FIXED_AT))
    fixed = changes.update_where(readings(spark, tables_dir), cond, {"AN3": F.col("AN4"), "AN4": F.col("AN3")})
    return write_table(fixed, os.path.join(config.job_dir(spark, "readings_update"), "v1"))


def merge_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the correction feed into the deduplicated readings; write a new version."""
    return write_table(merged(spark, tables_dir), os.path.join(config.job_dir(spark, "readings_merge"), "v1"))


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.changes_between(merge_target(spark, tables_dir), merged(spark, tables_dir), KEY, VALUES, 1)


def snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.snapshot_as_of(merge_target(spark, tables_dir), corrections(spark, tables_dir), KEY, VALUES,
                                  SNAPSHOT_MOMENT)


def clone_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the bronze readings into new data files under a new location."""
    target = os.path.join(config.job_dir(spark, "clone"), "turbine_bronze_clone")
    return copy_table(spark, readings(spark, tables_dir), target)


def gold_cutoff_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write gold, then a new version without readings before the cut-off; v0 stays readable."""
    root = config.job_dir(spark, "gold_versions")
    v0 = write_table(gold(spark, tables_dir), os.path.join(root, "v0"))
    v1 = changes.delete_where(v0, F.col("TIMESTAMP") < _ts(GOLD_CUTOFF))
    return write_table(v1, os.path.join(root, "v1"))


def gold_corrections_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write gold, then a new version with the correction feed applied; v0 stays readable.

    A corrected reading gets the label of its new turbine, and leaves gold when it has none.
    """
    root = config.job_dir(spark, "gold_refresh")
    v0 = write_table(refine.dedup_readings(gold(spark, tables_dir)), os.path.join(root, "v0"))
    corrected = changes.merge_upsert(v0, corrections(spark, tables_dir), KEY, VALUES).where(refine.key_present())
    # Gold holds only rows with nothing rescued, and so do corrections.
    labelled = refine.attach_status(corrected.withColumn("_rescued_data", F.lit(None).cast("string")),
                                    refine.labels_one_per_id(status(spark, tables_dir)))
    return write_table(labelled.select(*GOLD_COLS), os.path.join(root, "v1"))


def readings_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the readings with what each day's corrections changed, and report it by version.

    :func:`sensorlake.operators.versions.at_version` rebuilds any version from the two stored tables.
    """
    root, feed = config.job_dir(spark, "readings_versions"), corrections(spark, tables_dir)
    start = write_table(merge_target(spark, tables_dir), os.path.join(root, "start"))
    changed = write_table(versions.version_changes(start, feed, KEY, VALUES), os.path.join(root, "changes"))
    return versions.history(start, changed, versions.numbered_days(feed))
