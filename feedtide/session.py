"""SparkSession helpers. The library works in any session; these settings only tune performance."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run has hundreds of stages, many of which can reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Use RocksDB because the state of a long-running stream outgrows the JVM heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# In local mode, tasks and file listings are cheap; idle cores and query planning dominate run time.
_LOCAL_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def get_submit_session(app_name: str) -> SparkSession:
    """Return the session for a CLI command, leaving master and resources to ``spark-submit``."""
    settings = _COMMON_SETTINGS | LARGE_STATE_SETTINGS
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session with one shuffle partition per core, unless set in ``settings``."""
    settings = {**_COMMON_SETTINGS, **_LOCAL_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config(map=settings)
        .getOrCreate()
    )
    if "spark.sql.shuffle.partitions" not in settings:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` as overrides, leaving the original session unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Cap the session's Arrow batches at about ``max_bytes``, keeping any existing lower limit.

    Spark reads the limit at execution time, so it cannot be restored until results are evaluated.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(spark.conf.get(ARROW_BATCH_BYTES_SETTING)) > max_bytes:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, max_bytes)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
