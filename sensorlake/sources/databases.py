"""Databases together with the state behind their tables: checkpoints, saved schemas and load records.

All that belongs to a database lies in one folder, its *generation*.  A reset drops the database from the catalog and
starts the next generation, so that whatever loads it next finds nothing and starts afresh.  Files of earlier
generations are no longer read and can be left to the storage's own expiry rules.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from sensorlake import config
from sensorlake.sources import fs, tables


def _home(spark: SparkSession, database: str) -> str:
    return os.path.join(config.checkpoint_root(spark), "sensorlake", "databases", database)


def state_folder(spark: SparkSession, database: str) -> str:
    """The folder for the tables, checkpoints and schemas of a database, as of its last reset."""
    home = _home(spark, database)
    generations = fs.list_names(spark, home)
    folder = os.path.join(home, generations[-1] if generations else "g000000")
    fs.make_folder(spark, folder)
    return folder


def create(spark: SparkSession, database: str) -> str:
    """Create the database if it is absent, make it current, and return its state folder."""
    folder = state_folder(spark, database)
    tables.create_database(spark, database, os.path.join(folder, "catalog"))
    return folder


def reset(spark: SparkSession, database: str) -> None:
    """Drop a database with its tables and forget its state.  Registered source data and other databases stay.

    A database that doesn't exist, or was just reset, is no error.
    """
    if spark.catalog.databaseExists(database) and tables.current_database(spark) == database:
        spark.sql("USE default")
    tables.drop_database(spark, database)
    home = _home(spark, database)
    fs.make_folder(spark, os.path.join(home, f"g{len(fs.list_names(spark, home)):06d}"))


def register(spark: SparkSession, database: str, table: str, location: str) -> None:
    """Make the files under ``location``, in whatever folders, a table of the database."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` USING parquet "
              f"OPTIONS (path '{location}', recursiveFileLookup 'true', mergeSchema 'true')")
