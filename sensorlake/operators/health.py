"""Turbine health over time: model drift, turbines to repair, energy lost by vibration, and silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.kpis import ENERGY_PRICE_PER_KWH
from sensorlake.operators.refine import normalized_status

#: Width of a vibration band, in the unit of the channels.
BAND = 0.25
#: Sensor clocks that lost their battery report times before this moment.
CLOCKS_SET = "2020-01-01 00:00:00"


def valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Logged forecasts with a turbine, a time and a known label, as a ``damaged`` flag; repeats once."""
    flag = normalized_status("status_forecast") == "damaged"
    return forecasts.select("reading_id", "model_version", "ID", "TIMESTAMP", flag.alias("damaged")) \
        .dropna(subset=["ID", "TIMESTAMP", "damaged"]).distinct()


def with_label(df: DataFrame, status_by_id: DataFrame) -> DataFrame:
    """Add ``status``, the label of the turbine in ``ID``; null when it has none or conflicting ones."""
    return df.join(status_by_id.select(F.col("id").alias("ID"), "status"), "ID", "left")


def drift_report(forecasts: DataFrame, status_by_id: DataFrame) -> DataFrame:
    """Share of damaged and of wrong forecasts per model version, turbine and day."""
    daily = valid_forecasts(forecasts).groupBy("model_version", "ID", F.to_date("TIMESTAMP").alias("day")) \
        .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(F.col("damaged").cast("int")).alias("damaged_share"))
    wrong = F.when(F.col("status") == "healthy", F.col("damaged_share")) \
        .when(F.col("status") == "damaged", 1 - F.col("damaged_share"))
    return with_label(daily, status_by_id) \
        .select("model_version", "ID", "day", "status", "forecasts", "damaged_share", wrong.alias("wrong_share"))


def promotion_check(forecasts: DataFrame, status_by_id: DataFrame) -> DataFrame:
    """Each model version against the one before, on the labelled readings that both have scored.

    A reading's forecasts meet in one window, so the log is shuffled once; versions are few.
    """
    right = (F.col("damaged") == (F.col("status") == "damaged")).cast("int")
    scored = with_label(valid_forecasts(forecasts), status_by_id).where(F.col("status").isNotNull()) \
        .select("reading_id", "ID", "model_version", right.alias("right"))
    versions = scored.select("model_version").distinct() \
        .withColumn("previous_version", F.lag("model_version").over(Window.orderBy("model_version"))).dropna()
    same = Window.partitionBy("reading_id", "ID").orderBy("model_version")
    both = scored.select("*", F.lag("model_version").over(same).alias("previous_version"), F.lag("right").over(same).alias("was")).dropna()
    counts = both.groupBy("model_version", "previous_version").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("ID").alias("turbines"), F.sum("right").alias("correct"),
        F.sum("was").alias("previous_correct"), F.count_if(F.col("right") > F.col("was")).alias("fixed"),
        F.count_if(F.col("right") < F.col("was")).alias("broken"))
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[2:]]
    return versions.join(counts, ["model_version", "previous_version"], "left").select("model_version", "previous_version", *numbers) \
        .withColumn("promote", F.col("fixed") > F.col("broken"))


def lost_energy():
    return F.greatest(F.col("expected_energy") - F.col("produced_energy"), F.lit(0.0))


def repair_list(forecasts: DataFrame, status_by_id: DataFrame, efficiency_rows: DataFrame,
                price: float = ENERGY_PRICE_PER_KWH) -> DataFrame:
    """Turbines whose latest day is forecast as damaged, since when without a break, and the energy lost since.

    Of each reading only the newest model's forecast counts; a day is damaged when most of its forecasts are.
    """
    newest = valid_forecasts(forecasts).groupBy("reading_id").agg(
        *[F.max_by(c, "model_version").alias(c) for c in ("ID", "TIMESTAMP", "damaged")])
    days = newest.groupBy("ID", F.to_date("TIMESTAMP").alias("day")) \
        .agg((2 * F.count_if("damaged") > F.count(F.lit(1))).alias("damaged"))
    # The unbroken run is what follows the last good day; nothing does when the latest day is good.
    last_good = F.max(F.when(~F.col("damaged"), F.col("day"))).over(Window.partitionBy("ID"))
    run = days.withColumn("good", last_good).where(F.col("good").isNull() | (F.col("day") > F.col("good"))) \
        .groupBy("ID").agg(F.min("day").alias("damaged_since"), F.count(F.lit(1)).alias("damaged_days"))
    lost = efficiency_rows.select(F.col("id").alias("ID"), "day", lost_energy().alias("lost")) \
        .join(run, "ID").where("day >= damaged_since").groupBy("ID").agg(F.sum("lost").alias("lost"))
    energy = F.coalesce("lost", F.lit(0.0))
    return with_label(run.join(lost, "ID", "left"), status_by_id) \
        .select("ID", "status", "damaged_since", "damaged_days", energy.alias("lost_energy"), (energy * price).alias("lost_value"))


def loss_by_band(efficiency_rows: DataFrame, daily: DataFrame, status_by_id: DataFrame,
                 price: float = ENERGY_PRICE_PER_KWH) -> DataFrame:
    """Energy lost against forecast by vibration band and label; turbine-days without a level form a group."""
    rms = F.col("vibration_rms")
    band = F.when(rms < float("inf"), F.floor(rms / BAND) * BAND)
    levels = daily.select("ID", "day", band.alias("band_from"))
    rows = efficiency_rows.withColumnRenamed("id", "ID").join(levels, ["ID", "day"], "left")
    return with_label(rows, status_by_id).groupBy("band_from", "status").agg(
        F.count(F.lit(1)).alias("turbine_days"), F.count_distinct("ID").alias("turbines"),
        F.sum("expected_energy").alias("expected_energy"), F.sum(lost_energy()).alias("lost_energy"),
        (F.sum(lost_energy()) * price).alias("lost_value"))


def silences(readings: DataFrame, hourly_power: DataFrame) -> DataFrame:
    """Spans of over a day without readings of a turbine, and the energy it produced meanwhile.

    Such a span never lies within one day, so the first and last time of each turbine-day are enough to
    find it.  They are combined before the shuffle, however many readings one turbine sends.
    """
    days = readings.where(F.col("ID").isNotNull() & (F.col("TIMESTAMP") >= F.lit(CLOCKS_SET).cast("timestamp_ntz"))) \
        .groupBy("ID", F.to_date("TIMESTAMP").alias("day")).agg(F.min("TIMESTAMP").alias("first"), F.max("TIMESTAMP").alias("silent_from"))
    spans = days.withColumn("silent_to", F.lead("first").over(Window.partitionBy("ID").orderBy("day"))) \
        .withColumn("end", F.coalesce("silent_to", days.agg(F.max("silent_from")).scalar())) \
        .withColumn("hours", F.expr("CAST(CAST(end - silent_from AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double") / 3600) \
        .where("hours > 24").select("ID", "silent_from", "silent_to", "end", "hours")
    # Day by day, so that the join meets only the hours that can lie in the span.
    by_day = spans.select("ID", "silent_from", "end", F.explode(F.sequence(F.to_date("silent_from"), F.to_date("end"))).alias("day"))
    power = hourly_power.select(F.col("id").alias("ID"), "ts", "energy", F.to_date("ts").alias("day"))
    energy = by_day.join(power, ["ID", "day"]).where("ts >= silent_from AND ts < end") \
        .groupBy("ID", "silent_from").agg(F.sum("energy").alias("energy"))
    return spans.join(energy, ["ID", "silent_from"], "left").select("ID", "silent_from", "silent_to", "hours", "energy")
