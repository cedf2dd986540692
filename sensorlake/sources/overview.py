"""Questions to raw folders in place, before anything is ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import refine
from sensorlake.sources import landing
from sensorlake.sources.tables import spread

LINES, STATUS = "landing_lines", "status_rows"

OVERVIEW = """
WITH seen AS (
  SELECT ID, count(*) AS lines, count(DISTINCT reading_id) AS readings, min(TIMESTAMP) AS first_time, max(TIMESTAMP) AS last_time
  FROM {seen} WHERE ID IS NOT NULL GROUP BY ID)
SELECT coalesce(seen.ID, labels.id) AS ID, coalesce(lines, 0) AS lines, coalesce(readings, 0) AS readings, first_time, last_time, status
FROM seen FULL OUTER JOIN {labels} AS labels ON seen.ID = labels.id
WHERE coalesce(seen.ID, labels.id) IS NOT NULL"""


def folder_view(spark: SparkSession, name: str, fmt: str, folder: str, glob: str, **options: str) -> DataFrame:
    """Files of a folder tree as a temporary view; nothing is copied."""
    given = {"path": folder, "recursiveFileLookup": "true", "pathGlobFilter": glob, **options}
    text = ", ".join(f"{k} '{v}'" for k, v in given.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING {fmt} OPTIONS ({text})")
    return spark.table(name)


def turbine_overview(spark: SparkSession, landing_dir: str, status_dir: str, table: str, location: str) -> DataFrame:
    """Save what each turbine sends, by the landing files, and its label, by the status files, as table ``table`` at ``location``.

    A turbine's lines count as often as they were delivered, its readings once.
    """
    lines = folder_view(spark, LINES, "text", landing_dir, "*.json", lineSep="\\n").withColumnRenamed("value", "line")
    seen = landing.parse_lines(spread(lines), landing.INSPECT_FIELDS, rescue=False)
    status = folder_view(spark, STATUS, "parquet", status_dir, "*.parquet").withColumn("source_file", F.lit(""))
    result = spark.sql(OVERVIEW, seen=seen, labels=refine.status_report(status))
    result.write.format("parquet").option("path", location).saveAsTable(table)
    return spark.table(table)
