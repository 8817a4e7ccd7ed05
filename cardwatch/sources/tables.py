"""Parquet tables of the detector and their schemas.

A folder holds one ``<name>.parquet`` per table. Topic dumps keep the record
metadata of the broker (partition, offset, append time, key) beside the raw
``value`` text, which is exactly what a Kafka source yields, so every job can
run on a dump in batch, on a dump as a file stream, or on a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TX_TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("kafka_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.IntegerType(), False),
        T.StructField("user_id", T.IntegerType(), False),
        T.StructField("location_1", T.DecimalType(10, 6)),
        T.StructField("location_2", T.DecimalType(10, 6)),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("card_limit", T.IntegerType()),
        T.StructField("transaction_time", T.DecimalType(17, 4)),
        T.StructField("anomaly_flag", T.StringType()),
    ]
)

LABELS_SCHEMA = T.StructType(
    [
        T.StructField("anomaly_name", T.StringType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("colour", T.StringType(), False),
    ]
)

SCHEMAS = {
    "card_tx_messages": TX_TOPIC_SCHEMA,
    "alert_messages": TOPIC_SCHEMA,
    "counter_messages": TOPIC_SCHEMA,
    "card_history": HISTORY_SCHEMA,
    "anomaly_labels": LABELS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder."""
    return spark.read.parquet(table_path(base_dir, name))


MESSAGE_KEY = ["kafka_partition", "kafka_offset"]


def spread_messages(df: DataFrame) -> DataFrame:
    """Hash-partition a topic dump by message key when its scan yields fewer
    splits than the cluster has cores.

    Parsing JSON is the CPU-heavy step and runs before any shuffle; a dump
    stored as a few large row groups would otherwise be parsed by a few
    tasks. Partitioning by the message key also serves the de-duplication of
    copied records, which then needs no exchange of its own. On a large dump
    the scan already has more splits than cores and nothing changes.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *MESSAGE_KEY)
    return df


def tx_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_messages(read_table(spark, base_dir, "card_tx_messages"))


def alert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_messages(read_table(spark, base_dir, "alert_messages"))


def counter_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_messages(read_table(spark, base_dir, "counter_messages"))


def card_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_history")


def anomaly_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "anomaly_labels")
