"""Session and scratch-location helpers shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a job session should carry.  AQE re-plans joins and coalesces
#: partitions at run time and splits skewed join partitions (one turbine can
#: send a large share of all readings).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", app_name: str = "sensorlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a laptop or a unit test), a private folder is
    created and registered, so later calls agree on one root.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="sensorlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.removeprefix("file:")


def _ensure(path: str) -> str:
    # Spark writers create remote folders themselves; only local ones need it here.
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the checkpoint root."""
    return _ensure(os.path.join(checkpoint_root(spark), "sensorlake", job, uuid.uuid4().hex))


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the checkpoint root, reused across runs."""
    return _ensure(os.path.join(checkpoint_root(spark), "sensorlake", *parts))


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so Python workers run them without
    the package being installed on the executors."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
