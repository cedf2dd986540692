"""Listing files of a folder tree without reading their contents."""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import config

config.ship_by_value(__name__)


def local_mtime_micros(path: str) -> int | None:
    """Modification time in microseconds of a local file (None for other file systems)."""
    local = path[len("file:"):] if path.startswith("file:") else (path if path.startswith("/") else None)
    if local and local.startswith("///"):
        local = local[2:]
    try:
        return os.stat(local).st_mtime_ns // 1000 if local else None
    except OSError:
        return None


@F.pandas_udf(T.LongType())
def _mtime_micros(paths: pd.Series) -> pd.Series:
    """Modification time in microseconds for local files (null elsewhere)."""
    return pd.Series([local_mtime_micros(p) for p in paths], dtype="Int64")


#: Age limit of file streams, whose default skips files that arrive a week behind the newest.
ANY_AGE = "36500d"


def ntz_from_micros(micros: Column) -> Column:
    """A time without zone from microseconds since the epoch, independent of the session zone."""
    seconds = micros.cast("decimal(24,6)") / F.lit(1_000_000)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def precise_mtime(path: Column, coarse: Column) -> Column:
    """Microsecond modification time where the file system offers it, else Spark's (milliseconds).

    File listings carry milliseconds; on a POSIX mount the executors stat the
    files for the full precision.  Both are read as UTC wall-clock times.
    """
    return ntz_from_micros(F.coalesce(_mtime_micros(path), F.unix_micros(coarse)))


def relative_path(path: Column, root: str) -> Column:
    """``path`` relative to ``root`` (both as URIs or plain paths)."""
    if "://" in root and not root.startswith("file:"):
        base, plain = root.rstrip("/") + "/", path
    else:
        base = os.path.abspath(re.sub(r"^file:(//(?=/))?", "", root)).rstrip("/") + "/"
        plain = F.regexp_replace(path, r"^file:(//)?", "")
    return F.when(plain.startswith(base), F.substring(plain, len(base) + 1, 1 << 30)).otherwise(plain)


def inventory(spark: SparkSession, root: str, glob: str = "*", precise: bool = True) -> DataFrame:
    """(file_name relative to root, length, modification_time) of every file under ``root``.

    Uses the binary-file source and selects only metadata columns, so file
    contents are never read; the listing itself is distributed for large trees.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", glob).load(root)
              .select("path", "length", "modificationTime"))
    mtime = precise_mtime(F.col("path"), F.col("modificationTime")) if precise \
        else ntz_from_micros(F.unix_micros(F.col("modificationTime")))
    return listed.select(relative_path(F.col("path"), root).alias("file_name"),
                         F.col("length").cast("bigint").alias("length"), mtime.alias("modification_time"))
