"""Sensor analytics and predictive maintenance for wind-turbine fleets on Apache Spark.

Readings land as JSON lines, are ingested incrementally into a bronze table,
refined into silver and labelled into gold, profiled, checked against data-quality
rules, corrected through a change feed, and used to train, select and apply
fault classifiers.  Every job is a DataFrame / Spark SQL / Structured Streaming /
MLlib plan; Python runs only at the edges (file staging, model bookkeeping).
"""

__all__ = ["config"]
