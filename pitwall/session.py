"""A local SparkSession with the settings the library expects.

On a cluster, build the session the usual way; the library only needs
``spark.sql.session.timeZone=UTC`` (timestamps are wall-clock, without zone)
and, for jobs that cut lineage, ``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, app_name: str = "pitwall", memory: str = "8g",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Start (or reuse) a local session for tests, benchmarks and the command line."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
