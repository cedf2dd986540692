"""Corrections and change history as DataFrame operators over immutable table versions.

Parquet tables have no transactions, so every operator returns a new
version for the caller to write to a new location; the previous version
stays readable where it is.  Merges reduce the change feed to one winning
change per key with a ``max`` over a struct (associative, combined map-side),
then meet the target in one full outer join on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import trimmed


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a null condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rewrite columns of rows where ``cond`` is true; every assignment reads old values."""
    hit = F.coalesce(cond, F.lit(False))
    new = {name: F.when(hit, expr).otherwise(F.col(name)) for name, expr in assignments.items()}
    return df.withColumns(new)


#: Change operations and the small codes they are aggregated as.
OPS = ["insert", "update", "delete"]


def latest_changes(changes: DataFrame, key: str, order: str, op: str, value_cols: list[str]) -> DataFrame:
    """The change with the highest ``order`` per key: (key, __op, __order, value columns...).

    ``op`` is normalised by trimming and lower-casing.  Each column is a
    ``max_by`` over the order (the operation as a small integer code), so
    the aggregate keeps fixed-width buffers, runs as a hash aggregate and
    combines map-side, with no sort.
    """
    norm = F.lower(trimmed(F.col(op)))
    code = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(OPS))):
        code = F.when(norm == name, F.lit(i)).otherwise(code)
    coded = changes.select(key, order, code.alias("__code"), *value_cols)
    agg = coded.groupBy(key).agg(F.max(order).alias("__order"), F.max_by("__code", order).alias("__code"),
                                 *[F.max_by(c, order).alias(c) for c in value_cols])
    op_name = F.lit(None).cast("string")
    for i, name in enumerate(OPS):
        op_name = F.when(F.col("__code") == i, F.lit(name)).otherwise(op_name)
    return agg.select(key, op_name.alias("__op"), "__order", *value_cols)


def merge_upsert(target: DataFrame, changes: DataFrame, key: str, value_cols: list[str],
                 order: str = "change_id", op: str = "op") -> DataFrame:
    """Apply a change feed to a table keyed by ``key`` (one row per key).

    Per key only the latest change counts: ``delete`` removes the key whether
    or not the target has it; ``insert`` and ``update`` set the full image.
    Keys without changes are unchanged.
    """
    latest = latest_changes(changes, key, order, op, value_cols)
    t = target.select(key, *value_cols).withColumn("__in_target", F.lit(True))
    s = latest.select(key, "__op", *[F.col(c).alias(f"__new_{c}") for c in value_cols])
    j = t.join(s, key, "full_outer")
    has_change = F.col("__op").isNotNull()
    keep = F.when(has_change, F.col("__op") != "delete").otherwise(F.col("__in_target"))
    return j.where(keep).select(
        key, *[F.when(has_change, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols])


def changes_between(old: DataFrame, new: DataFrame, key: str, value_cols: list[str],
                    version: int = 1) -> DataFrame:
    """Row-level change rows turning ``old`` into ``new`` (both one row per key).

    insert (new image), delete (old image), and update_before / update_after
    for keys whose values differ null-safely.  Unchanged keys give no row.
    """
    o = old.select(key, F.struct(*value_cols).alias("__old"))
    n = new.select(key, F.struct(*value_cols).alias("__new"))
    j = o.join(n, key, "full_outer")
    old_img, new_img = F.col("__old"), F.col("__new")
    differs = old_img.isNotNull() & new_img.isNotNull() & ~old_img.eqNullSafe(new_img)

    def row(kind: str, img: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(kind).alias("t"), img.alias("img")))

    rows = F.filter(F.array(row("insert", new_img, old_img.isNull()),
                            row("delete", old_img, new_img.isNull()),
                            row("update_before", old_img, differs),
                            row("update_after", new_img, differs)), lambda x: x.isNotNull())
    ex = j.select(key, F.explode(rows).alias("__c"))
    return ex.select(key, *[F.col(f"__c.img.{c}").alias(c) for c in value_cols],
                     F.col("__c.t").alias("change_type"), F.lit(version).cast("bigint").alias("version"))


def apply_changes(old: DataFrame, change_rows: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Replay change rows (from :func:`changes_between`) onto ``old``."""
    touched = change_rows.select(key).distinct()
    kept = old.join(touched, key, "left_anti").select(key, *value_cols)
    added = change_rows.where(F.col("change_type").isin("insert", "update_after")).select(key, *value_cols)
    return kept.unionByName(added)


def snapshot_as_of(target: DataFrame, changes: DataFrame, key: str, value_cols: list[str],
                   moment, time_col: str = "changed_at", order: str = "change_id",
                   op: str = "op") -> DataFrame:
    """The table as it stood at ``moment``: only changes strictly before it count."""
    before = changes.where(F.col(time_col) < F.lit(str(moment)).cast("timestamp_ntz"))
    return merge_upsert(target, before, key, value_cols, order, op)
