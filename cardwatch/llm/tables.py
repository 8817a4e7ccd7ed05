"""Steps between the stages of a job: tables written to shared storage, and row numbers in a global order."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..sources.storage import run_dir


BLOCKS_PER_FILE = 8


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """The same rows, written to the cluster's shared folder and read from there: made once, and safe from lost executors.

    Tasks hold many rows of a file at once, so tables whose rows are large blocks ask for few ``rows_per_file``; 0 is any number.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, *order) -> DataFrame:
    """``df`` with ``id``: 1, 2, ... in the given order, counted without bringing the rows together."""
    placed = df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"), (F.monotonically_increasing_id() % (1 << 33)).alias("_row"))
    placed = stored(placed, name)
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    parts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))  # one row for each partition
    return placed.join(F.broadcast(parts), "_part").withColumn("id", F.col("_before") + F.col("_row") + 1).drop("_part", "_row", "_before")


class BlockNumbers:
    """Numbers for the blocks that a task makes: no two tasks share one, and a repeated task gives the same."""

    def __init__(self):
        self.next = TaskContext.get().partitionId() << 32

    def __call__(self) -> int:
        self.next += 1
        return self.next
