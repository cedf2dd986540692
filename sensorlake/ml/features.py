"""Feature preparation, label indexing, reproducible splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import AN_COLS, hash_int, hash_unit

#: Seed of the train/test split and the cross-validation folds.
SPLIT_SEED = 5
TRAIN_FRACTION = 0.9


def split_column(key: str = "reading_id", seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION):
    """'train' or 'test' from a hash of (seed, key): independent of order and partitioning."""
    return F.when(hash_unit(seed, F.col(key)) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def with_split(df: DataFrame, key: str = "reading_id", seed: int = SPLIT_SEED,
               train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    return df.withColumn("split", split_column(key, seed, train_fraction))


def group_fold(group: str = "ID", folds: int = 2, seed: int = SPLIT_SEED):
    """Fold of a group (turbine) from a hash of (seed, group), so a group never straddles folds."""
    return (hash_int(seed, F.col(group)) % F.lit(folds)).cast("int")


def row_fold(key: str = "reading_id", folds: int = 2, seed: int = SPLIT_SEED + 1):
    """Fold of a single row from a hash of (seed, key)."""
    return (hash_int(seed, F.col(key)) % F.lit(folds)).cast("int")


def group_kfold(df: DataFrame, group: str = "ID", folds: int = 2, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per group: its fold and how many rows it holds."""
    return (df.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(group, group_fold(group, folds, seed).alias("fold"), "rows"))


def cap_rows(df: DataFrame, n: int = 1000, key: str = "reading_id") -> DataFrame:
    """The ``n`` rows with the smallest key: a deterministic cap (a per-partition top-k)."""
    return df.orderBy(key).limit(n)


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str = "reading_id") -> DataFrame:
    """Bernoulli sample: each row kept independently when hash(seed, key) < fraction.

    The same seed gives the same rows regardless of partitioning or order.
    """
    return df.where(hash_unit(f"sample{seed}", F.col(key)) < F.lit(fraction))


def label_index(df: DataFrame, label: str = "status") -> DataFrame:
    """(status, label, rows): most frequent label gets 0.0; equal counts go alphabetically.

    Matches MLlib's ``StringIndexer`` with ``frequencyDesc`` ordering.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc(label))
    return counts.select(label, (F.row_number().over(w) - 1).cast("double").alias("label"), "rows")


def one_hot(index: DataFrame, label: str = "status") -> DataFrame:
    """Indicator vector per category, every category kept (no reference category dropped)."""
    n = F.count(F.lit(1)).over(Window.partitionBy())
    sized = index.select(label, "label", n.alias("__n"))
    vec = F.transform(F.sequence(F.lit(0), F.col("__n") - 1),
                      lambda i: F.when(i.cast("double") == F.col("label"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return sized.select(label, "label", vec.alias("one_hot"))


def scaled_features(df: DataFrame, cols: list[str] = AN_COLS, key: str = "reading_id",
                    prefix: str = "f_") -> DataFrame:
    """Each feature divided by its sample stddev over all rows, uncentred; stddev 0 gives 0.

    The scaling of MLlib's ``StandardScaler(withMean=False, withStd=True)``.
    The standard deviations come from one aggregate (one row to the driver).
    """
    row = df.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    std = {c: row[c] for c in cols}
    return df.select(key, *[(F.col(c) / F.lit(std[c]) if std[c] else F.lit(0.0)).alias(prefix + c)
                            for c in cols])
