"""Preconfigured SparkSession builder. All jobs also work with a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the cluster set by ``spark-submit``, or in local mode with ``local_cores`` cores."""
    conf = {
        "spark.ui.enabled": "false",
        # JVM case mappings are sufficient for tickers, and loading ICU's takes seconds on every executor.
        "spark.sql.icu.caseMappings.enabled": "false",
        # Recording a call site for every column expression makes building wide plans several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Sorted bars compress well and windows are CPU-bound, so even a small shuffle partition justifies a task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if local_cores is None:
        # Streams accept arbitrarily late data, so their state is unbounded and must be kept off-heap.
        conf["spark.sql.streaming.stateStore.providerClass"] = _ROCKSDB_STATE
    else:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.ui.showConsoleProgress": "false",
        }
    return (
        SparkSession.builder.appName("barlake")
        .config(map=conf | dict(overrides or {}))
        .getOrCreate()
    )
