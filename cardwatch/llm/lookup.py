"""Small tables that every task looks things up in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage

BROADCAST_ROWS = 50_000


def lookup_table(table: DataFrame) -> DataFrame:
    """A narrow table with one row per source, language or the like: broadcast up to BROADCAST_ROWS rows, otherwise left for Spark to join by a shuffle."""
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
