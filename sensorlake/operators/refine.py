"""Bronze -> silver -> gold refinement and turbine labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import AN_COLS, LABELS, all_not_null, trimmed


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns by name, ignoring case and names that are absent."""
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])


def parsed_rows(rescued: str = "_rescued_data") -> Column:
    """Rows with nothing rescued."""
    return F.col(rescued).isNull()


def key_present(key: str = "ID") -> Column:
    """Rows that carry a turbine key."""
    return F.col(key).isNotNull()


def silver_clean(bronze: DataFrame, key: str = "ID", rescued: str = "_rescued_data",
                 drop: tuple[str, ...] = ("TORQUE",)) -> DataFrame:
    """The silver layer: cleanly parsed rows that have a turbine id, without TORQUE.

    Row-wise, so it serves a batch frame and a streaming frame unchanged.
    Repeats and other nulls are kept.
    """
    return drop_columns(bronze.where(parsed_rows(rescued) & key_present(key)), *drop)


def normalized_status(col: str = "status") -> Column:
    """Status trimmed and lower-cased; anything but damaged/healthy becomes null."""
    s = F.lower(trimmed(F.col(col)))
    return F.when(s.isin(*LABELS), s)


def label_pairs(status: DataFrame, key: str = "id", col: str = "status") -> DataFrame:
    """Distinct (id, status) pairs with a valid normalised status."""
    return (status.select(F.col(key).alias("id"), normalized_status(col).alias("status"))
            .where(F.col("status").isNotNull()).distinct())


def _label_code(col: str = "status"):
    """0 for damaged, 1 for healthy, null otherwise: a fixed-width value, so label
    aggregates stay hash aggregates instead of sorting."""
    s = normalized_status(col)
    return F.when(s == LABELS[0], F.lit(0)).when(s == LABELS[1], F.lit(1))


def _label_text(code):
    return F.when(code == 0, F.lit(LABELS[0])).when(code == 1, F.lit(LABELS[1]))


def labels_one_per_id(status: DataFrame, key: str = "id", col: str = "status") -> DataFrame:
    """One label per turbine id; the plan fails when an id has both labels.

    The check is part of the plan (``raise_error``), so no separate job runs
    and the failure surfaces wherever the labels are used.
    """
    code = _label_code(col)
    agg = (status.where(code.isNotNull())
           .groupBy(F.col(key).alias("id"))
           .agg(F.min(code).alias("lo"), F.max(code).alias("hi")))
    msg = F.concat(F.lit("conflicting status labels for turbine id "), F.col("id").cast("string"))
    return agg.select("id", F.when(F.col("lo") != F.col("hi"), F.raise_error(msg))
                      .otherwise(_label_text(F.col("lo"))).cast("string").alias("status"))


def status_report(status: DataFrame, key: str = "id", col: str = "status",
                  file_col: str = "source_file") -> DataFrame:
    """One row per id: its label, a display spelling, a conflict flag and its files."""
    code = _label_code(col)
    agg = status.groupBy(F.col(key).alias("id")).agg(
        F.min(code).alias("lo_c"), F.max(code).alias("hi_c"),
        F.count_distinct(F.col(file_col)).alias("files"))
    agg = agg.select("id", _label_text(F.col("lo_c")).alias("lo"), _label_text(F.col("hi_c")).alias("hi"), "files")
    conflict = F.coalesce(F.col("lo") != F.col("hi"), F.lit(False))
    label = F.when(~conflict, F.col("lo"))
    return agg.select(
        "id",
        label.alias("status"),
        F.initcap(label).alias("display_status"),
        conflict.alias("conflict"),
        F.col("files").cast("bigint").alias("files"))


def attach_status(readings: DataFrame, labels: DataFrame, key: str = "ID") -> DataFrame:
    """Left-join one label per turbine onto readings; unmatched rows keep a null status.

    ``labels`` must be one row per id (see :func:`labels_one_per_id`), so the
    join neither adds nor loses rows.  The label table grows with the fleet,
    not with the readings; adaptive execution broadcasts it when its measured
    size is under the broadcast threshold and shuffles both sides otherwise,
    splitting a hot turbine's partition when it is skewed.
    """
    lab = labels.select(F.col("id").alias("__label_id"), F.col("status"))
    joined = readings.join(lab, readings[key] == lab["__label_id"], "left")
    return joined.drop("__label_id")


def gold_for_ml(gold: DataFrame, features: list[str] = AN_COLS) -> DataFrame:
    """Labelled gold rows with every feature present, one row per reading."""
    return dedup_readings(gold.where(F.col("status").isNotNull() & all_not_null(features)))


def dedup_readings(readings: DataFrame, key: str = "reading_id") -> DataFrame:
    """One row per reading id; re-delivered repeats are identical and collapse.

    Rows sharing a reading id are exact copies, so a distinct over the whole
    row is the same as one row per id; it runs as a hash aggregate combined
    map-side before the shuffle, where keeping "the first row per id" would
    sort every row.  ``key`` names the id the copies share.
    """
    return readings.distinct()


def dedup_readings_keyed(readings: DataFrame, key: str = "reading_id") -> DataFrame:
    """One row per reading id, partitioned and sorted by the id.

    For frames that next meet another table on the id (merges, change rows):
    the shuffle and sort done here are the ones the join needs, so the join
    adds neither.
    """
    return readings.dropDuplicates([key])


def report_columns(gold: DataFrame) -> DataFrame:
    """The gold report: time, first vibration channel, speed and label."""
    return gold.select("TIMESTAMP", "AN3", "SPEED", "status")
