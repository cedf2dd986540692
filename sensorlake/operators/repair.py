"""Recovering readings that were set aside for harmless defects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import BRONZE_COLS
from sensorlake.sources import landing

#: Columns that a rescued value may belong to, in table order.
REPAIRED = [(c, "bigint" if c == "ID" else "timestamp_ntz" if c == "TIMESTAMP" else "double")
            for c in BRONZE_COLS if c not in ("reading_id", landing.RESCUE_COL)]
#: A number as text, with a decimal point or comma; for whole numbers only zeros may follow it.
NUMBER, WHOLE = r"^ *([+-]?[0-9]+)([.,][0-9]+)? *\z", r"^ *([+-]?[0-9]+)([.,]0+)? *\z"


def repaired_value(value: Column, dtype: str) -> Column:
    """A rescued JSON value as the type of its column; null if it doesn't convert."""
    kind, text = landing.variant_type(value), F.try_variant_get(value, "$", "string")
    fitting = landing.convert(value, kind, dtype)
    if dtype == "timestamp_ntz":
        return fitting
    pattern = WHOLE if dtype == "bigint" else NUMBER
    number = F.regexp_extract(text, pattern, 1) if dtype == "bigint" else F.translate(F.trim(text), ",", ".")
    return F.coalesce(fitting, F.when((kind == "STRING") & text.rlike(pattern), number.try_cast(dtype)))


def repair(readings: DataFrame) -> DataFrame:
    """Fill columns from ``_rescued_data``: one row per reading with ``repaired`` columns and remaining ``defects``.

    A value belongs to the column that its key names in any case.  It is used if the column is empty, no other key
    names it, and it converts.  Rescue data that is no JSON object, repeats a key or holds a whole broken line
    can't be used and counts as the defect ``_corrupt``.
    """
    def named(column: str) -> Column:
        return F.filter(F.map_entries("entries"), lambda e: F.lower(e["key"]) == column.lower())

    rows = readings.withColumn("entries", landing.json_object(F.col(landing.RESCUE_COL)))
    usable = F.col("entries").isNotNull() & ~F.coalesce(F.map_contains_key("entries", F.lit(landing.CORRUPT_KEY)), F.lit(False))
    rows = rows.withColumn("usable", usable).withColumns({
        f"named{i}": F.when(F.col("usable"), named(c))
        for i, (c, _) in enumerate(REPAIRED)})
    rows = rows.withColumns({
        f"new{i}": F.when(F.col(c).isNull() & (F.size(f"named{i}") == 1), repaired_value(F.try_element_at(f"named{i}", F.lit(1))["value"], dtype))
        for i, (c, dtype) in enumerate(REPAIRED)})
    left = [F.when(F.col(f"new{i}").isNull() & F.col("usable"),
                   F.transform(F.filter(f"named{i}", lambda e: ~F.is_variant_null(e["value"])), lambda e: e["key"])) for i in range(len(REPAIRED))]
    none = F.array().cast("array<string>")
    defects = F.array_sort(F.flatten(F.array(*[F.coalesce(d, none) for d in left])))
    corrupt = F.col(landing.RESCUE_COL).isNotNull() & ~F.col("usable")
    filled = F.array_compact(F.array(*[F.when(F.col(f"new{i}").isNotNull(), F.lit(c)) for i, (c, _) in enumerate(REPAIRED)]))
    return rows.select(
        "reading_id", *[F.coalesce(F.col(c), F.col(f"new{i}")).alias(c) for i, (c, _) in enumerate(REPAIRED)], landing.RESCUE_COL,
        filled.alias("repaired"), F.when(corrupt, F.array(F.lit(landing.CORRUPT_KEY))).otherwise(defects).alias("defects"))


def ready_for_silver() -> Column:
    """Whether a repaired reading can go on to silver."""
    return F.col("ID").isNotNull() & (F.size("defects") == 0)
