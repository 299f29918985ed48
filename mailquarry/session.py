"""SparkSession setup tuned for this library. Results do not depend on these settings."""

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs generate more classes than the default 100-entry codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every ID seen, so use RocksDB to avoid executor heap limits.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings from the cluster or caller override the defaults."""
    builder = SparkSession.builder.appName("mailquarry")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_STARTUP_SETTINGS | (settings or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
