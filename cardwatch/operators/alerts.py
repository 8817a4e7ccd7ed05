"""Alert messages: unpacking, feeds and monitoring aggregates.

An alert is ``{"anomaly_name": ..., "anomaly": "Y"|"N", "event": {...},
...evidence}``. It is *usable* when its value is a strict-JSON object with
string ``anomaly_name`` and ``anomaly`` and an ``event`` object whose
``amount`` and ``transaction_time`` are JSON numbers. Copies of a record
(same partition and offset) are one message.

Every aggregate is a ``groupBy`` with partial aggregation before the shuffle.
How to join the label dimension is left to Spark, which knows its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import NORMAL_LABEL
from cardwatch.functions import jsonfields as J
from cardwatch.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_ms, floor_ts
from cardwatch.operators.messages import one_per_message

EVIDENCE_DOUBLES = ["avg_amount", "last_limit", "avg_time", "avg_diffs", "max_diff", "avg_loc1", "avg_loc2"]

ALERT_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "broker_time",
    "anomaly_name",
    "anomaly",
    "card_id",
    "amount",
    "transaction_time",
    *EVIDENCE_DOUBLES,
    "no_trx",
    "window_count",
    "amounts_window",
]


def _kind(v: Column, p: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, p, "variant"))


def unpack_alerts(raw: DataFrame) -> DataFrame:
    """Usable alerts as flat columns: label, flag, the event's card, amount
    and time, and the label-specific evidence (null when absent or not a number)."""
    v = J.parse_strict(F.col("value"))
    df = raw.select("kafka_partition", "kafka_offset", "broker_time", v.alias("_v"))
    vv = F.col("_v")
    k_name, k_flag = _kind(vv, "$.anomaly_name"), _kind(vv, "$.anomaly")
    k_event = _kind(vv, "$.event")
    k_amount, k_time = _kind(vv, "$.event.amount"), _kind(vv, "$.event.transaction_time")
    usable = (
        J.is_object(vv)
        & F.coalesce(k_name == F.lit("STRING"), F.lit(False))
        & F.coalesce(k_flag == F.lit("STRING"), F.lit(False))
        & F.coalesce(k_event.startswith("OBJECT"), F.lit(False))
        & J.is_number_kind(k_amount)
        & J.is_number_kind(k_time)
    )

    def num(p: str) -> Column:
        return F.when(J.is_number_kind(_kind(vv, p)), F.try_variant_get(vv, p, "double"))

    def integer(p: str) -> Column:
        return F.when(J.is_integer_kind(_kind(vv, p)), F.try_variant_get(vv, p, "bigint"))

    amounts = F.when(
        F.coalesce(_kind(vv, "$.amounts_window").startswith("ARRAY"), F.lit(False)),
        F.try_variant_get(vv, "$.amounts_window", "array<double>"),
    )
    out = df.select(
        "kafka_partition",
        "kafka_offset",
        "broker_time",
        usable.alias("_usable"),
        F.try_variant_get(vv, "$.anomaly_name", "string").alias("anomaly_name"),
        F.try_variant_get(vv, "$.anomaly", "string").alias("anomaly"),
        integer("$.event.card_id").alias("card_id"),
        integer("$.event.user_id").alias("user_id"),
        F.try_variant_get(vv, "$.event.amount", "double").alias("amount"),
        F.try_variant_get(vv, "$.event.transaction_time", "double").alias("transaction_time"),
        *[num(f"$.{c}").alias(c) for c in EVIDENCE_DOUBLES],
        integer("$.no_trx").alias("no_trx"),
        integer("$.count").alias("window_count"),
        amounts.alias("amounts_window"),
    )
    # Filter after de-duplication so the filter is not pushed below the parse.
    return one_per_message(out).where(F.col("_usable")).drop("_usable")


def is_anomaly() -> Column:
    return F.coalesce(F.col("anomaly") == F.lit("Y"), F.lit(False))


def series_label() -> Column:
    """Chart series of an alert: its name when flagged ``Y``, else ``none``."""
    return F.when(is_anomaly(), F.col("anomaly_name")).otherwise(F.lit(NORMAL_LABEL))


def counted_label() -> Column:
    """Label an alert is counted under: ``none`` for every alert not flagged
    ``Y``; a flagged alert counts under its own name, never under ``none``."""
    return F.when(is_anomaly(), F.when(F.col("anomaly_name") != F.lit(NORMAL_LABEL), F.col("anomaly_name"))).otherwise(
        F.lit(NORMAL_LABEL)
    )


def anomaly_feed(alerts: DataFrame) -> DataFrame:
    """Alerts reported as anomalies (``anomaly`` exactly ``Y``)."""
    return alerts.where(is_anomaly()).select("kafka_partition", "kafka_offset", "anomaly_name", "card_id", "amount", "transaction_time")


def normal_feed(alerts: DataFrame) -> DataFrame:
    """Every usable alert not flagged exactly ``Y``."""
    return alerts.where(~is_anomaly()).select("kafka_partition", "kafka_offset", "anomaly_name", "amount", "transaction_time")


def alert_totals(alerts: DataFrame) -> DataFrame:
    """One row: anomalous and normal alert totals."""
    return alerts.agg(
        F.count_if(is_anomaly()).alias("anomaly_count"),
        F.count_if(~is_anomaly()).alias("normal_count"),
    )


def label_counts(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Alerts per known label, zero-filled; unknown flagged names are not counted."""
    counts = alerts.groupBy(counted_label().alias("anomaly_name")).agg(F.count(F.lit(1)).alias("alerts"))
    dim = labels.select("anomaly_name")
    return dim.join(counts, "anomaly_name", "left").select("anomaly_name", F.coalesce(F.col("alerts"), F.lit(0)).alias("alerts"))


def monitor_totals(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per-label totals with display title, colour and legend text."""
    counts = label_counts(alerts, labels)
    j = labels.join(counts, "anomaly_name", "left")
    n = F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint")
    return j.select(
        "anomaly_name",
        "title",
        "colour",
        n.alias("alerts"),
        F.concat(F.col("title"), F.lit(": "), n.cast("string")).alias("legend"),
    )


def label_series(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Points of the monitoring chart: series label, its title and colour,
    transaction time and amount, for alerts whose series is a known label."""
    pts = alerts.select("kafka_partition", "kafka_offset", series_label().alias("series"), "transaction_time", "amount")
    dim = labels.select(F.col("anomaly_name").alias("series"), "title", "colour")
    return pts.join(dim, "series", "inner").select("kafka_partition", "kafka_offset", "series", "title", "colour", "transaction_time", "amount")


def unknown_alert_labels(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Alert names the label dimension does not know, with counts and first arrival."""
    unknown = alerts.join(labels.select("anomaly_name"), "anomaly_name", "left_anti")
    return unknown.groupBy("anomaly_name").agg(F.count(F.lit(1)).alias("alerts"), F.min("broker_time").alias("first_seen"))


def label_counts_hourly(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Alerts per UTC hour of arrival and known series label."""
    df = alerts.select(floor_ts(F.col("broker_time"), MICROS_PER_HOUR).alias("hour"), series_label().alias("anomaly_name"))
    df = df.join(labels.select("anomaly_name"), "anomaly_name", "left_semi")
    return df.groupBy("hour", "anomaly_name").agg(F.count(F.lit(1)).alias("alerts"))


def anomaly_rate_by_card(alerts: DataFrame) -> DataFrame:
    """Per card (integer ``event.card_id``): alerts, anomalies and their share."""
    g = alerts.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(is_anomaly()).alias("anomalies"),
    )
    return g.select("card_id", "alerts", "anomalies", (F.col("anomalies").cast("double") / F.col("alerts").cast("double")).alias("rate"))


def top_alerted_cards(alerts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` cards with the most anomalous alerts (ties: lower card id),
    with the number of distinct anomaly names each produced."""
    g = alerts.where(is_anomaly() & F.col("card_id").isNotNull()).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("anomalies"),
        F.count_distinct("anomaly_name").alias("labels"),
    )
    ranked = g.orderBy(F.col("anomalies").desc(), F.col("card_id").asc()).limit(top)
    w = Window.orderBy(F.col("anomalies").desc(), F.col("card_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "card_id", "anomalies", "labels")


def approx_amount_quantiles_by_label(alerts: DataFrame, labels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact alert count and approximate median and 95th percentile of the
    event amount per known series label (rank error about 1/accuracy)."""
    df = alerts.select(series_label().alias("anomaly_name"), "amount")
    df = df.join(labels.select("anomaly_name"), "anomaly_name", "left_semi")
    g = df.groupBy("anomaly_name").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("_q"),
    )
    return g.select("anomaly_name", "alerts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


# -- connectivity-check messages ------------------------------------------------


def parse_counter_messages(raw: DataFrame) -> DataFrame:
    """Usable counter messages: strict-JSON objects with an integer
    ``test_data`` and a numeric ``event_timestamp`` (epoch ms)."""
    v = J.parse_strict(F.col("value"))
    df = raw.select("kafka_partition", "kafka_offset", "broker_time", v.alias("_v"))
    vv = F.col("_v")
    k_data, k_ts = J.kind(vv, "test_data"), J.kind(vv, "event_timestamp")
    usable = J.is_object(vv) & J.is_integer_kind(k_data) & J.is_number_kind(k_ts)
    out = df.select(
        "kafka_partition",
        "kafka_offset",
        "broker_time",
        usable.alias("_usable"),
        J.get_long(vv, "test_data").alias("test_data"),
        J.get_double(vv, "event_timestamp").alias("event_timestamp"),
    )
    return one_per_message(out).where(F.col("_usable")).drop("_usable")


def counter_latency(counters: DataFrame) -> DataFrame:
    """Per UTC minute of arrival: messages, mean and maximum delivery latency
    (ms) and the number of distinct counter values."""
    latency = epoch_ms(F.col("broker_time")) - F.col("event_timestamp")
    df = counters.select(floor_ts(F.col("broker_time"), MICROS_PER_MINUTE).alias("minute"), latency.alias("_lat"), "test_data")
    return df.groupBy("minute").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("_lat").alias("avg_latency_ms"),
        F.max("_lat").alias("max_latency_ms"),
        F.count_distinct("test_data").alias("distinct_values"),
    )
