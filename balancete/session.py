"""Build a Spark session tuned for these jobs. They also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Statement text compresses well and is expensive to parse, so split even small inputs.
    "spark.sql.files.openCostInBytes": str(512 << 10),
    # Keep per-insurer streaming state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and spark-submit options override the defaults."""
    spark = (
        SparkSession.builder.appName("balancete")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in _DEFAULT_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
