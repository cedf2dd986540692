"""Column names and reusable column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vibration channels, the model's features, in model order.
AN_COLS = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10"]
#: Channels profiled together with the vibration channels.
SENSOR_COLS = AN_COLS + ["SPEED"]
#: Columns of a reading image as kept by corrections and merges.
READING_IMAGE_COLS = ["reading_id", "ID", "TIMESTAMP"] + AN_COLS + ["SPEED"]
#: Columns of the bronze readings table as stored.
BRONZE_COLS = READING_IMAGE_COLS + ["TORQUE", "_rescued_data"]
#: Columns of the silver table (bronze without TORQUE).
SILVER_COLS = READING_IMAGE_COLS + ["_rescued_data"]
#: Columns of the gold table.
GOLD_COLS = SILVER_COLS + ["status"]
#: The two turbine labels.
LABELS = ["damaged", "healthy"]


def trimmed(text: Column) -> Column:
    """Text without surrounding white space of any kind: tabs, line breaks and no-break spaces too."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def sum_of(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def vibration_score(prefix: str = "") -> Column:
    """Root mean square of AN3..AN10 of one row; null when any channel is null."""
    squares = [F.col(prefix + c) * F.col(prefix + c) for c in AN_COLS]
    return F.sqrt(sum_of(squares) / F.lit(float(len(AN_COLS))))


def rule_forecast(score: Column, threshold: float = 1.0) -> Column:
    """The fixed vibration rule: damaged when the score exceeds the threshold."""
    return F.when(score.isNull(), F.lit(None).cast("string")) \
        .when(score > F.lit(threshold), F.lit("damaged")).otherwise(F.lit("healthy"))


def square_sum_and_count(cols: list[str]) -> tuple[Column, Column]:
    """Per-row sum of squares of the non-null channels and how many there are."""
    sq = sum_of([F.coalesce(F.col(c) * F.col(c), F.lit(0.0)) for c in cols])
    n = sum_of([F.when(F.col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols])
    return sq, n


def hash_unit(seed: int | str, key: Column) -> Column:
    """A reproducible number in [0, 1) from ``md5('<seed>:<key>')``.

    Uses the first 8 hex digits as an unsigned 32-bit integer over 2^32, so the
    value depends only on the key, never on partitioning or row order.
    """
    return hash_int(seed, key) / F.lit(float(2 ** 32))


def hash_int(seed: int | str, key: Column) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as a non-negative integer."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def select_cols(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in cols])
