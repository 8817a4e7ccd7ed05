"""Stateless topic-to-table ingest streams.

The transaction ingest keeps the seven transaction columns in the ingest
table's types (ids as text, decimals rounded half-up, amounts and limits
truncated, epoch milliseconds as timestamps); the connectivity-check ingest
keeps the counter value and its timestamp. Both declare an event-time
watermark that nothing downstream uses, so no row is dropped as late.

On a stream, ``typed_*`` parses the records and each micro-batch then leaves out
copies (same partition and offset) by the ranges of offsets that the job has
handled (see :mod:`.offsets`), so no state grows with the records. Each batch is
written idempotently (see :mod:`.sinks`), and the checkpoint makes a restart resume
after the last committed batch without losing or repeating messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions import jsonfields as J
from cardwatch.functions.timeparts import ms_to_timestamp, ms_to_timestamp_ntz

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("location_1", T.DecimalType(10, 6)),
        T.StructField("location_2", T.DecimalType(10, 6)),
        T.StructField("amount", T.IntegerType()),
        T.StructField("card_limit", T.IntegerType()),
        T.StructField("transaction_time", T.TimestampType()),
    ]
)

PROCESSED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("test_data", T.IntegerType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
    ]
)


WATERMARK_DELAY = "5 seconds"


def kept_rows(typed: DataFrame) -> DataFrame:
    """The table's rows of typed records, one for each record.

    Filtering after the de-duplication keeps the filter from being pushed
    below the parse, which would re-parse each value once per condition.
    """
    return typed.dropDuplicates(MESSAGE_KEY).where(F.col("_keep")).drop("_keep", "_event_time", *MESSAGE_KEY)


def ingest_rows(records: DataFrame) -> DataFrame:
    """Transaction records -> ingest-table rows."""
    return kept_rows(typed_transactions(records))


def processed_events(records: DataFrame) -> DataFrame:
    """Counter records -> processed-events rows."""
    return kept_rows(typed_events(records))


def typed_transactions(records: DataFrame) -> DataFrame:
    """Transaction records in the ingest table's types, with their keys and
    whether they belong in the table (``_keep``).

    Kept: JSON-object values whose ``card_id`` and ``user_id`` are present and
    not null. Ids become their JSON text; locations are rounded half-up to 6
    decimals, ``amount`` and ``card_limit`` truncated toward zero, and
    ``transaction_time`` truncated to whole milliseconds; non-numbers give null.
    A bare ``NaN`` or ``Infinity`` is read as null, so such a message keeps
    its row with that field null.
    """
    v = F.col("_v")
    k = {f: F.col(f"_k_{f}") for f in INGEST_SCHEMA.names}
    numbers = ("amount", "card_limit", "transaction_time")
    # In steps, so that each value is parsed once, and each field's type and number are found once.
    df = records.select(*MESSAGE_KEY, J.parse_lenient(F.col("value")).alias("_v"))
    df = df.select("*", *[J.kind(v, f).alias(f"_k_{f}") for f in k])
    df = df.select("*", *[J.number_value(v, f, k[f]).alias(f"_n_{f}") for f in numbers])
    keep = J.is_object(v) & J.is_present(k["card_id"]) & J.is_present(k["user_id"])
    rows = df.select(
        *MESSAGE_KEY,
        keep.alias("_keep"),
        *[J.plain_text(v, f, k[f]).alias(f) for f in ("card_id", "user_id")],
        *[J.rounded_decimal(v, f, 10, 6, k[f]).alias(f) for f in ("location_1", "location_2")],
        *[J.truncated(F.col(f"_n_{f}")).alias(f) for f in ("amount", "card_limit")],
        ms_to_timestamp(F.col("_n_transaction_time")).alias("transaction_time"),
    )
    # Declared like the source table's watermark; no stateful operator reads it.
    return rows.withWatermark("transaction_time", WATERMARK_DELAY) if records.isStreaming else rows


def typed_events(records: DataFrame) -> DataFrame:
    """Counter records in the processed-events types: JSON-object values only;
    ``test_data`` truncated toward zero, ``event_timestamp`` as UTC wall time
    truncated to whole milliseconds; missing or non-numeric values give null.

    The column is zone-less wall time, which ``withWatermark`` does not accept, so
    the watermark is declared on the same time as an instant, ``_event_time``. A
    bare ``NaN`` or ``Infinity`` is read as null."""
    v = J.parse_lenient(F.col("value"))
    df = records.select(*MESSAGE_KEY, v.alias("_v"))
    vv = F.col("_v")
    rows = df.select(
        *MESSAGE_KEY,
        J.is_object(vv).alias("_keep"),
        J.truncated_int(vv, "test_data").alias("test_data"),
        ms_to_timestamp_ntz(J.number_value(vv, "event_timestamp")).alias("event_timestamp"),
        ms_to_timestamp(J.number_value(vv, "event_timestamp")).alias("_event_time"),
    )
    return rows.withWatermark("_event_time", WATERMARK_DELAY) if records.isStreaming else rows
