"""SparkSession settings the jobs are written for.

Use :func:`configure` on an existing session (cluster submit) or
:func:`local_session` to build one for a single machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins at runtime: it turns a join
# into a broadcast only when the measured size of one side is below the
# broadcast threshold, splits skewed partitions of a sort-merge join (a hot
# card), and coalesces small shuffle partitions. Streaming state (per-card
# profiles and open windows, record keys of the ingest streams) lives in
# RocksDB on local disk instead of the JVM heap, with changelog checkpoints
# so each micro-batch uploads only what changed. A JSON object that repeats a
# key is read with the last value, as common JSON readers do (Spark would
# otherwise treat it as malformed). The JVM does not compile methods over 8000
# bytes, so steps whose generated code is longer, such as the parsing of
# messages, run faster without whole-stage code.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cardwatch") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
