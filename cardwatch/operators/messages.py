"""Parsing and validation of raw transaction messages.

A topic record is one message; exact copies of a record (same partition and
offset, e.g. from overlapping exports) are collapsed. A message is *valid*
when its value is a strict-JSON object whose ``card_id``, ``user_id`` and
``card_limit`` are JSON integers and whose ``amount``, ``location_1``,
``location_2`` and ``transaction_time`` are finite JSON numbers; other keys
are ignored. Every other message gets the first reason that applies:

``empty``       value null, empty or only white space
``malformed``   not strict JSON (truncated, junk, NaN, Infinity, ...)
``not_object``  JSON, but not an object
``missing``     a required key absent or null
``type``        a required key of the wrong JSON type (text, boolean, list,
                object, or a fraction where an integer is required)

All of it is column expressions over Spark's VARIANT parser: no Python runs
on the data. Parsing is a narrow map step; only the projected columns are
shuffled when copies are collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import TX_FIELDS, TX_INT_FIELDS, TX_NUMBER_FIELDS
from cardwatch.functions import jsonfields as J
from cardwatch.functions.timeparts import epoch_ms, ms_to_timestamp, utc_day

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
STAND_IN_CARDS = 1024

VALID = "valid"
REASONS = ("empty", "malformed", "not_object", "missing", "type")

PARSED_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "broker_time",
    "card_id",
    "user_id",
    "location_1",
    "location_2",
    "amount",
    "card_limit",
    "transaction_time",
    "event_time",
]


def one_per_message(df: DataFrame) -> DataFrame:
    """Collapse exact copies of a record (equal partition and offset)."""
    return df.dropDuplicates(MESSAGE_KEY)


def with_status(raw: DataFrame) -> DataFrame:
    """Add ``status`` (``valid`` or a rejection reason) and the typed fields.

    Typed fields are filled only for valid messages.
    """
    v = J.parse_strict(F.col("value"))
    df = raw.withColumn("_v", v)
    kinds = {k: J.kind(F.col("_v"), k) for k in TX_FIELDS}
    df = df.select("*", *[kinds[k].alias(f"_k_{k}") for k in TX_FIELDS])
    k = {f: F.col(f"_k_{f}") for f in TX_FIELDS}

    missing = F.lit(False)
    for f in TX_FIELDS:
        missing = missing | ~J.is_present(k[f])
    wrong_type = F.lit(False)
    for f in TX_INT_FIELDS:
        x = J.integer_value(F.col("_v"), f, k[f])
        wrong_type = wrong_type | ~J.is_integer_kind(k[f]) | ~F.coalesce(x.between(J.INT32_MIN, J.INT32_MAX), F.lit(False))
    for f in TX_NUMBER_FIELDS:
        x = J.get_double(F.col("_v"), f)
        wrong_type = wrong_type | ~J.is_number_kind(k[f]) | ~F.coalesce(J.finite(x), F.lit(False))

    status = (
        F.when(J.is_blank(F.col("value")), F.lit("empty"))
        .when(F.col("_v").isNull(), F.lit("malformed"))
        .when(~J.is_object(F.col("_v")), F.lit("not_object"))
        .when(missing, F.lit("missing"))
        .when(wrong_type, F.lit("type"))
        .otherwise(F.lit(VALID))
    )
    df = df.withColumn("status", status)
    ok = F.col("status") == F.lit(VALID)
    typed = {}
    for f in TX_INT_FIELDS:
        typed[f] = F.when(ok, J.get_long(F.col("_v"), f).cast("int"))
    for f in TX_NUMBER_FIELDS:
        typed[f] = F.when(ok, J.get_double(F.col("_v"), f))
    df = df.select(
        *[c for c in raw.columns],
        "status",
        *[typed[f].alias(f) for f in TX_FIELDS],
    )
    return df.withColumn("event_time", ms_to_timestamp(F.col("transaction_time")))


def parsed_rows(raw: DataFrame, keep_value: bool = False) -> DataFrame:
    """Every record with its typed fields and a ``_valid`` flag, before copies
    are collapsed. Pair with :func:`unique_valid`. ``keep_value`` keeps the
    raw JSON text as ``raw_value`` (e.g. to publish the whole incoming event)."""
    valid = (F.col("status") == F.lit(VALID)).alias("_valid")
    raw_value = [F.col("value").alias("raw_value")] if keep_value else []
    return with_status(raw).select(*PARSED_COLUMNS, *raw_value, valid)


def spread_invalid(rows: DataFrame) -> DataFrame:
    """Give messages without a card one of many stand-in card ids.

    Such messages are never valid and are dropped after the rows were shuffled
    by card; until then they must not all meet in one task.
    """
    stand_in = (-1 - F.pmod(F.hash(*MESSAGE_KEY), F.lit(STAND_IN_CARDS))).cast("int")
    return rows.withColumn("card_id", F.coalesce("card_id", stand_in))


def unique_valid(rows: DataFrame, partition_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per valid message from :func:`parsed_rows` output.

    Copies of a record agree on every column, so when ``rows`` is already
    partitioned by columns such as the card (and window), passing them as
    ``partition_keys`` collapses copies inside that partitioning without an
    exchange of its own. The validity filter comes after the de-duplication
    so that it is not pushed below the parse, which would re-parse each value
    once per condition.
    """
    df = rows.dropDuplicates([*partition_keys, *MESSAGE_KEY])
    return df.where(F.col("_valid")).drop("_valid")


def parse_card_messages(raw: DataFrame) -> DataFrame:
    """Valid transaction messages as typed rows, one per message.

    ``event_time`` is ``transaction_time`` truncated to whole milliseconds.
    Retries of a value at another offset stay separate rows.
    """
    return unique_valid(parsed_rows(raw))


def quarantine_card_messages(raw: DataFrame) -> DataFrame:
    """Messages that cannot be parsed into a complete transaction, with the
    first reason that applies."""
    df = with_status(raw).select("kafka_partition", "kafka_offset", "broker_time", "value", F.col("status").alias("reason"))
    return one_per_message(df).where(F.col("reason") != F.lit(VALID))


def route_card_messages(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and store both the typed rows of valid messages and, beside
    them, the quarantine table; returns the two as stored under ``path``."""
    valid = F.col("status") == F.lit(VALID)
    rejected = [F.when(~valid, F.col(c)).alias(name) for c, name in (("value", "value"), ("status", "reason"))]
    rows = one_per_message(with_status(raw).select(*PARSED_COLUMNS, *rejected, valid.alias("valid")))
    rows.write.partitionBy("valid").parquet(path)
    stored = raw.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.where("valid").select(*PARSED_COLUMNS), stored.where("NOT valid").select(*MESSAGE_KEY, "broker_time", "value", "reason")


def message_quality_daily(raw: DataFrame) -> DataFrame:
    """Messages per UTC day of arrival and status (``valid`` or a reason)."""
    df = one_per_message(with_status(raw).select("kafka_partition", "kafka_offset", "broker_time", "status"))
    return df.groupBy(utc_day(F.col("broker_time")).alias("day"), "status").agg(F.count(F.lit(1)).alias("messages"))


def unknown_key_census(raw: DataFrame) -> DataFrame:
    """Top-level keys beyond the seven transaction fields, with how many
    messages carry each and the earliest arrival among them.

    Only values that are strict-JSON objects are considered, valid as
    transactions or not. Key names are kept exactly as written.
    """
    v = J.parse_strict(F.col("value"))
    objs = raw.select(
        "kafka_partition",
        "kafka_offset",
        "broker_time",
        J.is_object(v).alias("_obj"),
        F.array_distinct(F.json_object_keys(F.col("value"))).alias("_keys"),
    )
    objs = one_per_message(objs).where(F.col("_obj"))
    keys = objs.select("broker_time", F.explode("_keys").alias("key_name")).where(~F.col("key_name").isin(*TX_FIELDS))
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("broker_time").alias("sample_broker_time"),
    )


def late_messages(tx: DataFrame, threshold_ms: float = 5000.0) -> DataFrame:
    """Valid transactions that reached the broker more than ``threshold_ms``
    after their ``transaction_time``; a time after arrival is not late."""
    delay = epoch_ms(F.col("broker_time")) - F.col("transaction_time")
    return tx.select(
        "kafka_partition",
        "kafka_offset",
        "card_id",
        "event_time",
        "broker_time",
        delay.alias("delay_ms"),
    ).where(F.col("delay_ms") > F.lit(float(threshold_ms)))


def approx_active_cards_daily(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Valid messages per UTC day of arrival (exact) and an estimate of the
    distinct cards among them (HyperLogLog++, relative error ``rsd``).

    The estimate is capped by the exact message count so it can never exceed it.
    """
    g = tx.groupBy(utc_day(F.col("broker_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("card_id", rsd).alias("_cards"),
    )
    return g.select("day", "messages", F.least(F.col("_cards"), F.col("messages")).alias("cards"))
