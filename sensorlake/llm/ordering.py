"""Places of rows in a long line that is cut over the cluster."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.staging import stage


@dataclass
class Line:
    """Rows laid end to end within their groups.

    ``rows`` has ``part``, the slice of the line that a row lies in, and ``ahead``, the amount before it in
    this slice.  ``runs`` has one row for each slice and group (``part`` and ``member``): ``before``, the group's
    amount in earlier slices, ``total``, its amount in all, and ``first``, a number that grows with the groups' order.
    """

    rows: DataFrame
    runs: DataFrame
    group: str

    def placed(self, runs: DataFrame | None = None) -> DataFrame:
        """The rows with what is known of their group.  Slices hold like numbers of rows, so no task gets a whole group."""
        runs = (self.runs if runs is None else runs).withColumnRenamed("part", "run_part")
        same = (F.col("part") == F.col("run_part")) & F.col(self.group).eqNullSafe(F.col("member"))
        return self.rows.join(runs, same).withColumn("before", F.col("before") + F.col("ahead")) \
            .drop("part", "ahead", "run_part", "member")


def lay(rows: DataFrame, group: str, order: list[Column | str], amount: str | None = None) -> Line:
    """Order rows by ``group`` and then ``order``, and add up ``amount`` (1 for each row if not named).

    Rows that are equal in all of these are told apart by their place in the stored table.
    """
    stored = stage(rows.withColumn("tie", F.monotonically_increasing_id()), "unordered")
    keys = [F.col(group), *order, "tie"]
    ordered = stage(stored.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .drop("tie").withColumn("at", F.monotonically_increasing_id()), "ordered") \
        .withColumn("part", F.shiftright("at", 33))
    value = F.lit(1).cast("long") if amount is None else F.col(amount)
    ahead = Window.partitionBy("part", group).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy("member")
    earlier = same.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("part", F.col(group).alias("member")).agg(F.min("at").alias("first"), F.sum(value).alias("amount"))
    return Line(
        ordered.withColumn("ahead", F.coalesce(F.sum(value).over(ahead), F.lit(0))).drop("at"),
        runs.select("part", "member", F.min("first").over(same).alias("first"), F.sum("amount").over(same).alias("total"),
                    F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("before")),
        group)
