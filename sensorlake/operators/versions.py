"""Table versions kept as the start table and the rows that each version changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators import changes


def numbered_days(feed: DataFrame, time_col: str = "changed_at") -> DataFrame:
    """``day``, ``version`` (1, 2, ... by day) and ``changes`` (rows) of a change feed: one small row for each day."""
    days = feed.groupBy(F.to_date(time_col).alias("day")).agg(F.count(F.lit(1)).alias("changes"))
    return days.withColumn("version", F.row_number().over(Window.orderBy("day")).cast("bigint"))


def version_changes(start: DataFrame, feed: DataFrame, key: str, value_cols: list[str], order: str = "change_id",
                    op: str = "op", time_col: str = "changed_at") -> DataFrame:
    """The rows that each version changes: key, values, ``version`` and ``op`` (insert, update or delete).

    A key that changes several times in a day counts by its values before and after the day; one that ends the day
    as it began gives no row.  ``start`` has one row per key.
    """
    dated = feed.withColumn("__day", F.to_date(time_col))
    keys = dated.select(key).distinct()
    # The last change of a key and day; later days see it as the state before them.
    daily = changes.latest_changes(dated.withColumn("__key", F.struct(key, "__day")), "__key", order, op, value_cols)
    after = F.when(F.col("__op") != "delete", F.struct(*value_cols))
    by_key = Window.partitionBy(key).orderBy("__day")
    states = daily.select(f"__key.{key}", "__key.__day", after.alias("after")) \
        .withColumn("nth", F.row_number().over(by_key)).withColumn("previous", F.lag("after").over(by_key))
    first = start.join(keys, key, "left_semi").select(key, F.struct(*value_cols).alias("start"))
    moved = states.join(first, key, "left").withColumn("before", F.when(F.col("nth") == 1, F.col("start")).otherwise(F.col("previous")))
    kind = (F.when(F.col("before").isNull() & F.col("after").isNotNull(), "insert")
            .when(F.col("before").isNotNull() & F.col("after").isNull(), "delete")
            .when(~F.col("before").eqNullSafe(F.col("after")), "update"))
    named = moved.withColumn("op", kind).where(F.col("op").isNotNull())
    return named.join(numbered_days(feed, time_col).select(F.col("day").alias("__day"), "version"), "__day") \
        .select(key, *[F.col(f"after.{c}").alias(c) for c in value_cols], "version", "op")


def at_version(start: DataFrame, changed: DataFrame, key: str, value_cols: list[str], version: int) -> DataFrame:
    """The table at a version, from the start table and the stored changes."""
    return changes.merge_upsert(start, changed.where(F.col("version") <= version), key, value_cols, order="version")


def history(start: DataFrame, changed: DataFrame, days: DataFrame) -> DataFrame:
    """What each version changed, and how many rows it has."""
    kinds = {"inserted": "insert", "deleted": "delete", "updated": "update"}
    counts = changed.groupBy("version").agg(*[F.count_if(F.col("op") == op).alias(name) for name, op in kinds.items()])
    full = days.join(counts, "version", "left").select("version", "day", "changes", *[F.coalesce(c, F.lit(0)).alias(c) for c in kinds])
    added = F.sum(F.col("inserted") - F.col("deleted")).over(Window.orderBy("version"))
    return full.select("version", "day", "changes", *kinds, (F.lit(start.count()) + added).alias("rows"))
