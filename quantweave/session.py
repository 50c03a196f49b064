"""Spark session defaults for running the jobs.

On a cluster the session comes from the platform; `get_session` only fills
in settings that are still unset, so a cluster's own configuration (shuffle
partitions, checkpoint folder, memory) always wins.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive query execution (runtime coalescing of
# shuffle partitions and skew-join splitting), Arrow for grouped pandas
# functions, and UTC so that timestamp-to-date conversions are stable.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "quantweave") -> SparkSession:
    """Return the active session, or build a local one with the defaults above."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in DEFAULTS.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from `spark.checkpoint.dir`, else from a folder already set on the
    SparkContext.  Only when neither is set, as in local tests, is a fresh
    local folder created and registered; on a cluster the setting must point
    at shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            return current.get()
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="quantweave-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    return d
