"""Data-quality expectations: named row rules with warn / drop / fail actions.

A rule is a boolean Column; a null result counts as a failure.  Checking
builds one array of failed rule names per row (no extra scan), and metrics
are one aggregate of ``count_if`` per rule, which streams take in passing
(:class:`ObservedCounts`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import AN_COLS


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    action: str = "warn"  # warn | drop | fail


def reading_rules() -> list[Rule]:
    """The bronze reading rules, in report order."""
    in_range = [F.col(c).isNotNull() & F.col(c).between(-16.0, 16.0) for c in AN_COLS]
    an_ok = in_range[0]
    for r in in_range[1:]:
        an_ok = an_ok & r
    return [
        Rule("has_id", F.col("ID").isNotNull(), "drop"),
        Rule("parsed", F.col("_rescued_data").isNull(), "drop"),
        Rule("valid_time", F.col("TIMESTAMP").isNotNull()
             & (F.col("TIMESTAMP") >= F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")), "warn"),
        Rule("an_in_range", an_ok, "warn"),
    ]


#: Daily failure-rate thresholds that raise a quality alert, per rule.
ALERT_THRESHOLDS = {"has_id": 0.02, "parsed": 0.02, "valid_time": 0.005, "an_in_range": 0.02}


def passed(rule: Rule) -> Column:
    return F.coalesce(rule.predicate, F.lit(False))


def failed_rules(rules: list[Rule]) -> Column:
    """Names of the rules a row fails, in rule order (empty when none)."""
    names = F.array(*[F.when(~passed(r), F.lit(r.name)) for r in rules])
    return F.filter(names, lambda x: x.isNotNull())


def expect(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Annotate rows with ``failed_rules`` and ``kept`` (no drop rule failed).

    A failing ``fail`` rule stops the job with an error naming the rule.
    """
    out = df.withColumn("failed_rules", failed_rules(rules))
    drops = [r for r in rules if r.action == "drop"]
    kept = F.lit(True)
    for r in drops:
        kept = kept & passed(r)
    out = out.withColumn("kept", kept)
    for r in rules:
        if r.action == "fail":
            out = out.withColumn("kept", F.when(~passed(r), F.raise_error(F.lit(f"expectation {r.name} failed")))
                                 .otherwise(F.col("kept")).cast("boolean"))
    return out


def split_kept(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows with their failed rules) of :func:`expect` output."""
    return (checked.where(F.col("kept")).drop("failed_rules", "kept"),
            checked.where(~F.col("kept")).drop("kept"))


def metric_aggs(rules: list[Rule]) -> list[Column]:
    out = []
    for i, r in enumerate(rules):
        out += [F.count_if(passed(r)).alias(f"p{i}"), F.count_if(~passed(r)).alias(f"f{i}")]
    return out


def _rule_rows(rules: list[Rule]) -> Column:
    return F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                              F.col(f"p{i}").cast("bigint").alias("passed"),
                              F.col(f"f{i}").cast("bigint").alias("failed"))
                     for i, r in enumerate(rules)])


def quality_metrics(df: DataFrame, rules: list[Rule], dataset: str,
                    period: Column | None = None) -> DataFrame:
    """Passed and failed counts per rule, optionally per period (one aggregate)."""
    if period is None:
        wide = df.agg(*metric_aggs(rules))
        return wide.select(F.lit(dataset).alias("dataset"), F.inline(_rule_rows(rules)))
    wide = df.groupBy(period.alias("period")).agg(*metric_aggs(rules))
    return wide.select(F.lit(dataset).alias("dataset"), "period", F.inline(_rule_rows(rules)))


def quality_alerts(metrics: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Rules whose failure rate in a period is strictly above their threshold."""
    th = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(float(v)))])
    total = F.col("passed") + F.col("failed")
    rated = metrics.select("period", "rule", "failed",
                           F.when(total > 0, F.col("failed") / total).alias("failure_rate"),
                           th[F.col("rule")].alias("threshold"))
    return rated.where(F.col("failure_rate") > F.col("threshold"))


class ObservedCounts:
    """Passed and failed counts per rule, taken while the rows pass on their way to a sink."""

    def __init__(self, rules: list[Rule], dataset: str):
        self.rules, self.dataset, self.seen = rules, dataset, Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """The same rows.  Write them, or what becomes of them, before asking for :meth:`rows`."""
        return df.observe(self.seen, *metric_aggs(self.rules))

    def rows(self, spark: SparkSession) -> DataFrame:
        """The counts in the form of :func:`quality_metrics`."""
        found = self.seen.get
        return spark.createDataFrame(
            [(self.dataset, r.name, r.action, found[f"p{i}"], found[f"f{i}"]) for i, r in enumerate(self.rules)],
            "dataset string, rule string, action string, passed bigint, failed bigint")
