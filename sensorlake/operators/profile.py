"""Column profiles: summaries, null shares, histograms, pair densities, correlations.

Each profile is one scan: wide aggregates are computed side by side in a
single ``agg`` and turned into rows afterwards, and binned counts are emitted
per row with ``inline`` and combined map-side before the shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import AN_COLS, SENSOR_COLS


def _long(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., sensor, v) rows for the non-null values of ``cols``."""
    keep = keep or []
    pairs = F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(c).cast("double").alias("v")) for c in cols])
    return (df.select(*keep, F.inline(pairs))
            .where(F.col("v").isNotNull()))


def exact_quantiles(long: DataFrame, probs: list[float], partitions: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``v`` per ``sensor`` from (sensor, v) rows.

    Distributed rank selection: values are counted per (sensor, value),
    range-partitioned and sorted across tasks, numbered with per-partition
    running counts plus the counts of earlier partitions, and only the rows
    holding the ranks needed for each quantile are kept.  No task holds all
    values of a sensor, however many rows or distinct values it has.
    """
    spark = long.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = long.groupBy("sensor", "v").agg(F.count(F.lit(1)).alias("c"))
    ranged = (counts.repartitionByRange(partitions, "sensor", "v")
              .select(F.spark_partition_id().alias("pid"), "sensor", "v", "c"))
    # Running counts inside each (range partition, sensor) slice: slices are bounded by the range split.
    slice_ = Window.partitionBy("pid", "sensor")
    local = ranged.select("pid", "sensor", "v", "c",
                          F.coalesce(F.sum("c").over(slice_.orderBy("v").rowsBetween(Window.unboundedPreceding, -1)),
                                     F.lit(0)).alias("before"),
                          F.sum("c").over(slice_).alias("t"))
    # Partition ids depend on the sampled range bounds; materialise once (reliable checkpoint) so the
    # running counts and the per-partition totals always describe the same split, even after a retry.
    local = local.checkpoint()
    totals = local.select("pid", "sensor", "t").distinct()
    w = Window.partitionBy("sensor").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("pid", "sensor", F.coalesce(F.sum("t").over(w), F.lit(0)).alias("offset"),
                            F.sum("t").over(Window.partitionBy("sensor")).alias("n"))
    numbered = local.join(F.broadcast(offsets), ["pid", "sensor"]) \
        .select("sensor", "v", "c", "n", (F.col("before") + F.col("offset")).alias("start"))
    wanted = []
    for i, q in enumerate(probs):
        pos = F.lit(q) * (F.col("n") - 1)
        wanted += [F.struct(F.lit(i).alias("qi"), F.floor(pos).alias("rank"), pos.alias("pos"), F.lit(0).alias("hi")),
                   F.struct(F.lit(i).alias("qi"), F.ceil(pos).alias("rank"), pos.alias("pos"), F.lit(1).alias("hi"))]
    ranks = offsets.select("sensor", "n").distinct().select("sensor", F.inline(F.array(*wanted)))
    hit = numbered.join(F.broadcast(ranks), "sensor") \
        .where((F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("start") + F.col("c")))
    ends = hit.groupBy("sensor", "qi").agg(
        F.max(F.when(F.col("hi") == 0, F.col("v"))).alias("lo_v"), F.max(F.when(F.col("hi") == 1, F.col("v"))).alias("hi_v"),
        F.first("pos").alias("pos"))
    value = F.col("lo_v") + (F.col("pos") - F.floor("pos")) * (F.col("hi_v") - F.col("lo_v"))
    return ends.groupBy("sensor").agg(*[F.max(F.when(F.col("qi") == i, value)).alias(f"q{i}")
                                        for i in range(len(probs))])


def summarize(df: DataFrame, cols: list[str] = SENSOR_COLS) -> DataFrame:
    """Count, mean, sample stddev, min, exact interpolated quartiles and max per column.

    Moments come from one aggregate; quartiles from :func:`exact_quantiles`,
    whose work is spread over range partitions of the values.
    """
    long = _long(df, cols)
    agg = long.groupBy("sensor").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_quantiles(long, [0.25, 0.5, 0.75])
    names = F.array(*[F.lit(c) for c in cols])
    every = df.sparkSession.range(1).select(F.explode(names).alias("sensor"))
    out = every.join(agg, "sensor", "left").join(quart, "sensor", "left")
    return out.select(
        "sensor", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"), "min",
        F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), "max")


def approx_quartiles(df: DataFrame, by: str, cols: list[str] = AN_COLS,
                     accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles per (group, column).

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    count / accuracy), so a group holding most rows costs no more memory than
    a small one.
    """
    long = _long(df, cols, keep=[by])
    agg = long.groupBy(by, "sensor").agg(
        F.count("v").cast("bigint").alias("count"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.select(by, "sensor", "count", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))


def null_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls and null share of every column, as stored (a NaN is not a null)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                     for i, c in enumerate(df.columns)])
    return wide.select(F.col("__rows").cast("bigint").alias("rows"), F.inline(rows)).select(
        "column_name", "rows", F.col("nulls").cast("bigint").alias("nulls"),
        F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows")).alias("null_share"))


def _ranges(df: DataFrame, cols: list[str]) -> dict[str, tuple[Column, Column]]:
    """Min and max of each column as literals: one aggregate job, one small row to the driver."""
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()

    def lit(v):
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    return {c: (lit(row[f"lo_{c}"]), lit(row[f"hi_{c}"])) for c in cols}


def _bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((v - lo) / width) + 1
    return F.when(v.isNull(), None).when(hi == lo, F.lit(1)) \
        .otherwise(F.least(raw, F.lit(bins))).cast("int")


def histogram(df: DataFrame, cols: list[str] = AN_COLS, bins: int = 20) -> DataFrame:
    """Equal-width histogram per column between its min and max; a constant column has one bin."""
    rng = _ranges(df, cols)
    cells = F.array(*[F.struct(F.lit(c).alias("sensor"), _bin(F.col(c), *rng[c], bins).alias("bin"))
                      for c in cols])
    counts = (df.select(F.inline(cells)).where(F.col("bin").isNotNull())
              .groupBy("sensor", "bin").count())
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for c in cols:
        lo = F.when(F.col("sensor") == c, rng[c][0]).otherwise(lo)
        hi = F.when(F.col("sensor") == c, rng[c][1]).otherwise(hi)
    width = (hi - lo) / F.lit(float(bins))
    return counts.select(
        "sensor", "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width).alias("upper"),
        F.col("count").cast("bigint"))


def pair_density(df: DataFrame, cols: list[str] = AN_COLS, bins: int = 10) -> DataFrame:
    """2-D binned counts for every column pair (x before y), over rows where both are present."""
    rng = _ranges(df, cols)
    binned = df.select(*[_bin(F.col(c), *rng[c], bins).alias(c) for c in cols])
    cells = F.array(*[F.struct(F.lit(x).alias("sensor_x"), F.lit(y).alias("sensor_y"),
                               F.col(x).alias("bin_x"), F.col(y).alias("bin_y"))
                      for x, y in combinations(cols, 2)])
    return (binned.select(F.inline(cells))
            .where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
            .groupBy("sensor_x", "sensor_y", "bin_x", "bin_y")
            .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def correlations(df: DataFrame, cols: list[str] = AN_COLS) -> DataFrame:
    """Pearson correlation of every column pair over pairwise non-null rows.

    Each row emits one (x, y) pair per column pair where both are present;
    a grouped aggregate per pair (combined map-side) gives n, the sample
    covariance and both standard deviations.
    """
    pairs = list(combinations(cols, 2))
    cells = F.array(*[F.struct(F.lit(x).alias("sensor_x"), F.lit(y).alias("sensor_y"),
                               F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
                      for x, y in pairs])
    long = df.select(F.inline(cells)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("sensor_x", "sensor_y").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.covar_samp("x", "y").alias("c"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    every = df.sparkSession.createDataFrame(pairs, "sensor_x string, sensor_y string")
    out = every.join(agg, ["sensor_x", "sensor_y"], "left")
    ok = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return out.select("sensor_x", "sensor_y", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      F.when(ok, F.col("c") / (F.col("sx") * F.col("sy"))).alias("correlation"))
