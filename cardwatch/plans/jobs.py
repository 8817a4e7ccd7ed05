"""Named batch jobs over a folder of tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` (``<name>.parquet``) and returns a DataFrame; nothing is
collected. Jobs that write (history appends, profile upserts) write under the
shared folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import RULES, label_of
from cardwatch.operators import alerts as A
from cardwatch.operators import detect as D
from cardwatch.operators import inject as I
from cardwatch.operators import investigate as V
from cardwatch.operators import messages as M
from cardwatch.operators import profile as P
from cardwatch.operators import publish as PB
from cardwatch.operators import rules as R
from cardwatch.operators import windows as W
from cardwatch.sources import storage
from cardwatch.sources import tables as TB

# -- inputs --------------------------------------------------------------------


def valid_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.parse_card_messages(TB.tx_messages(spark, base_dir))


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    return TB.card_history(spark, base_dir)


def usable_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.unpack_alerts(TB.alert_messages(spark, base_dir))


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return TB.anomaly_labels(spark, base_dir)


# -- transaction messages ---------------------------------------------------------


def parse_card_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid transaction messages as typed rows; all others are written to a
    quarantine table, with the reason, instead of failing the job."""
    valid, _ = M.route_card_messages(TB.tx_messages(spark, base_dir), storage.run_dir(spark, "card_messages"))
    return valid


def quarantine_card_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that are not complete transactions, with the reason."""
    return M.quarantine_card_messages(TB.tx_messages(spark, base_dir))


def message_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily valid/rejected message counts by reason."""
    return M.message_quality_daily(TB.tx_messages(spark, base_dir))


def unknown_key_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys beyond the seven transaction fields, per key name."""
    return M.unknown_key_census(TB.tx_messages(spark, base_dir))


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions that arrived more than 5 s after they happened."""
    return M.late_messages(valid_messages(spark, base_dir))


def approx_active_cards_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct cards per day of arrival."""
    return M.approx_active_cards_daily(valid_messages(spark, base_dir))


# -- windows ------------------------------------------------------------------------


def window_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid message's 10-second arrival window and position."""
    df = W.window_assignment(W.windowed_messages(TB.tx_messages(spark, base_dir)))
    return df.select("kafka_partition", "kafka_offset", "card_id", "window_start", "window_end", F.col("position").cast("int"), "n")


def window_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card window: the statistics the rules use."""
    return W.window_features(W.windowed_messages(TB.tx_messages(spark, base_dir)))


def window_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences to the previous transaction of the same window."""
    df = W.window_deltas(W.windowed_messages(TB.tx_messages(spark, base_dir)))
    return df.select("kafka_partition", "kafka_offset", "card_id", "window_start", "dt", "d1", "d2")


def busiest_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 busiest card windows."""
    return W.busiest_windows(valid_messages(spark, base_dir), top=100)


# -- rules ----------------------------------------------------------------------------


def _rule(spark: SparkSession, base_dir: str, rule: str) -> DataFrame:
    rows = D.features_of_topic(TB.tx_messages(spark, base_dir))
    if rule in ("limit_change", "close_to_limit", "geo", "value"):
        rows = D.attach_baseline(rows, P.baselines(history(spark, base_dir)))
        rows = R.with_rule_flags(rows)
    return R.rule_hits(rows, rule)


def rule_limit_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-limit spending on a limit raised above the last normal limit."""
    return _rule(spark, base_dir, "limit_change")


def rule_close_to_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rapid series of near-limit payments."""
    return _rule(spark, base_dir, "close_to_limit")


def rule_freq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows with ten or more transactions."""
    return _rule(spark, base_dir, "freq")


def rule_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions above the limit and everything after them."""
    return _rule(spark, base_dir, "limit")


def rule_micro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows with three or more tiny payments."""
    return _rule(spark, base_dir, "micro")


def rule_card_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows with a jump of more than 3 degrees north or east."""
    return _rule(spark, base_dir, "card_copy")


def rule_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows with three or more round-hundred amounts."""
    return _rule(spark, base_dir, "rounded")


def rule_identical(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the first amount repeated three or more times in its window."""
    return _rule(spark, base_dir, "identical")


def rule_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    """More than 2 degrees from the card's mean normal location."""
    return _rule(spark, base_dir, "geo")


def rule_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Above five times the card's mean normal amount."""
    return _rule(spark, base_dir, "value")


# -- history and baselines ----------------------------------------------------------------


def normal_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows flagged exactly 'N'."""
    return P.normal_history(history(spark, base_dir))


def history_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between consecutive normal history rows of a card."""
    return P.history_gaps(history(spark, base_dir))


def card_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-card baseline of normal behaviour."""
    return P.card_profile(history(spark, base_dir))


def latest_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card's limit on its most recent normal row."""
    return P.latest_limit(history(spark, base_dir))


def history_flag_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card: normal, anomalous and unlabelled history rows."""
    return P.history_flag_mix(history(spark, base_dir))


def daily_card_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card and day: mergeable partial sums of normal history."""
    return P.daily_card_summary(history(spark, base_dir))


def baseline_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card's baseline at the start of each day it was active."""
    return P.baseline_as_of(history(spark, base_dir))


def baseline_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid message with its card's stored baseline (zeros without history)."""
    tx = valid_messages(spark, base_dir).select("kafka_partition", "kafka_offset", "card_id", "amount")
    return D.attach_baseline(tx, P.baselines(history(spark, base_dir)))


def cold_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards sending transactions without any normal history."""
    tx = valid_messages(spark, base_dir)
    known = P.normal_history(history(spark, base_dir)).select("card_id").distinct()
    cold = tx.join(known, "card_id", "left_anti")
    return cold.groupBy("card_id").agg(F.count(F.lit(1)).alias("messages"), F.min("broker_time").alias("first_seen"))


def card_limit_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards whose messages carry a limit above their latest normal limit."""
    tx = valid_messages(spark, base_dir)
    last = P.latest_limit(history(spark, base_dir)).where(F.col("last_limit") != 0).select("card_id", "last_limit")
    raised = tx.join(last, "card_id", "inner").where(F.col("card_limit") > F.col("last_limit"))
    return raised.groupBy("card_id", "last_limit").agg(
        F.max("card_limit").alias("new_limit"),
        F.count(F.lit(1)).alias("raised_messages"),
        F.min("broker_time").alias("first_seen"),
    )


PROFILE_SPLIT_MS = 1739577600000  # 2025-02-15 00:00 UTC


def profile_upsert(spark: SparkSession, base_dir: str, split_ms: int = PROFILE_SPLIT_MS) -> DataFrame:
    """Store profiles of normal history before ``split_ms``, then merge the
    remaining rows into the stored table by card (update or insert)."""
    h = history(spark, base_dir)
    older = F.coalesce(F.col("transaction_time") < F.lit(split_ms), F.lit(False))
    root = storage.run_dir(spark, "profile_upsert")
    P.stored_profile(h.where(older)).write.parquet(f"{root}/v1")
    stored = spark.read.parquet(f"{root}/v1")
    merged = P.merge_profiles(stored, P.stored_profile(h.where(~older)))
    merged.write.parquet(f"{root}/v2")
    return spark.read.parquet(f"{root}/v2").select(*P.STORED_PROFILE_COLUMNS)


# -- detection -----------------------------------------------------------------------------


def detect_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every valid message against the stored history as it stands."""
    return D.snapshot_of_topic(TB.tx_messages(spark, base_dir), history(spark, base_dir))


def detect_replay(spark: SparkSession, base_dir: str, segment_days: float | None = None) -> DataFrame:
    """Closed-loop replay over the whole topic, seeded by the stored history.

    Each card is folded in one task that streams its rows; the timeline of a card
    with millions of rows is cut into segments folded in parallel until their start
    profiles agree, with the same labels (see ``detect.replay_segmented``). With
    ``segment_days`` every card is cut.
    """
    return D.replay(M.parsed_rows(TB.tx_messages(spark, base_dir)), history(spark, base_dir), segment_days=segment_days)


def detect_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-label the history's own rows against normal rows stored before each window."""
    return D.point_in_time(history(spark, base_dir))


def alert_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled message serialised as its alert JSON; the event is the
    whole incoming object, unknown keys included."""
    labelled = D.snapshot_of_topic(TB.tx_messages(spark, base_dir), history(spark, base_dir), keep_value=True)
    return PB.alert_envelope(PB.with_own_amounts(labelled), event=F.parse_json(F.col("raw_value")))


def window_label_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card window: size, first anomalous position, labels present and
    whether normal rows form a prefix."""
    labelled = detect_snapshot(spark, base_dir)
    is_y = F.col("anomaly") == F.lit("Y")
    g = labelled.groupBy("card_id", "window_start").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.min(F.when(is_y, F.col("position"))).alias("first_anomaly_position"),
        F.max(F.when(~is_y, F.col("position"))).alias("_last_normal"),
        F.count_if(~is_y).cast("int").alias("normal_rows"),
        F.array_sort(F.collect_set("anomaly_name")).alias("labels"),
    )
    prefix = F.coalesce(F.col("_last_normal"), F.lit(0)) == F.col("normal_rows")
    return g.select("card_id", "window_start", "n", "first_anomaly_position", "normal_rows", "labels", prefix.alias("normal_prefix"))


# -- injection ------------------------------------------------------------------------------


def inject_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plant labelled anomaly bursts into history-derived traffic."""
    return I.inject_anomalies(I.history_traffic(history(spark, base_dir)))


def inject_and_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plant bursts, run the closed-loop detector from a cold start and count
    detected labels per planted scenario."""
    h = history(spark, base_dir)
    msgs = I.as_messages(I.inject_anomalies(I.history_traffic(h)))
    labelled = D.replay(msgs, h.where(F.lit(False)), keep=("scenario", "scenario_name"))
    return I.planted_vs_detected(labelled)


# -- publishing -----------------------------------------------------------------------------


def export_card_messages(
    spark: SparkSession, base_dir: str, kafka_servers: str | None = None, topic: str = "alarm"
) -> DataFrame:
    """History rows as JSON transaction messages keyed by card, published to
    the transaction topic (Kafka when ``kafka_servers`` is given, otherwise a
    topic dump of ``key``/``value`` records under the shared folder).
    Returns the published records."""
    records = PB.export_card_messages(history(spark, base_dir))
    if kafka_servers:
        from cardwatch.sources.kafka import write_topic

        write_topic(records, kafka_servers, topic)
        return records
    out = storage.run_dir(spark, "export_card_messages")
    records.write.parquet(out)
    return spark.read.parquet(out)


def append_alert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append alert-derived history rows to a history table, twice: the
    second append of the same offsets adds nothing. Returns the table."""
    rows = PB.alert_history_rows(TB.alert_messages(spark, base_dir))
    table_dir = storage.run_dir(spark, "alert_history")
    PB.append_once(rows, table_dir)
    PB.append_once(rows, table_dir)
    return PB.history_table(spark, table_dir)


# -- alerts ----------------------------------------------------------------------------------


def unpack_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable alerts as flat columns."""
    return usable_alerts(spark, base_dir).select(*A.ALERT_COLUMNS)


def anomaly_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts reported as anomalies."""
    return A.anomaly_feed(usable_alerts(spark, base_dir))


def normal_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts treated as normal transactions."""
    return A.normal_feed(usable_alerts(spark, base_dir))


def alert_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total anomalous and normal alerts."""
    return A.alert_totals(usable_alerts(spark, base_dir))


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per known label, zero-filled."""
    return A.label_counts(usable_alerts(spark, base_dir), labels(spark, base_dir))


def label_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points behind the monitoring chart."""
    return A.label_series(usable_alerts(spark, base_dir), labels(spark, base_dir))


def unknown_alert_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert names missing from the label dimension."""
    return A.unknown_alert_labels(usable_alerts(spark, base_dir), labels(spark, base_dir))


def label_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly alerts per label."""
    return A.label_counts_hourly(usable_alerts(spark, base_dir), labels(spark, base_dir))


def anomaly_rate_by_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card: alerts, anomalies and their share."""
    return A.anomaly_rate_by_card(usable_alerts(spark, base_dir))


def top_alerted_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 cards with the most anomalous alerts."""
    return A.top_alerted_cards(usable_alerts(spark, base_dir), top=20)


def approx_amount_quantiles_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of alert amounts per label."""
    return A.approx_amount_quantiles_by_label(usable_alerts(spark, base_dir), labels(spark, base_dir))


def counter_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute: connectivity-check messages and delivery latency."""
    return A.counter_latency(A.parse_counter_messages(TB.counter_messages(spark, base_dir)))


# -- rule diagnostics ---------------------------------------------------------------------------


def rule_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule (snapshot mode): transactions its flag holds for, transactions
    labelled with it, and those it lost to a higher-priority rule — how much
    each rule is masked by the priority order."""
    labelled = detect_snapshot(spark, base_dir)
    stack = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("hit"), (F.col("anomaly_name") == F.lit(label_of(r))).alias("won")) for r in RULES])
    )
    per = labelled.select(stack.alias("s")).select("s.*")
    return per.groupBy("rule").agg(
        F.count_if("hit").alias("flagged"),
        F.count_if("won").alias("labelled"),
        F.count_if(F.col("hit") & ~F.col("won")).alias("masked"),
    )


def window_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of card windows (10-second arrival windows) and transactions per
    window size — the shape of bursts and the weight of hot cards."""
    sizes = W.assign_windows(valid_messages(spark, base_dir)).groupBy(*W.WINDOW_KEY).agg(F.count(F.lit(1)).cast("int").alias("n"))
    return sizes.groupBy("n").agg(F.count(F.lit(1)).alias("windows"), F.sum("n").alias("transactions"))


# -- investigation --------------------------------------------------------------------------


def topic_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost and repeated records of the three topic dumps, to know before a replay."""
    dumps = {"card_tx_messages": TB.tx_messages, "alert_messages": TB.alert_messages, "counter_messages": TB.counter_messages}
    parts = [V.topic_completeness(read(spark, base_dir), topic) for topic, read in dumps.items()]
    return parts[0].union(parts[1]).union(parts[2])


def impossible_travel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments too far from the card's previous one for the time between them: copied cards."""
    return V.impossible_travel(valid_messages(spark, base_dir))


def missed_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts that no rule sees because a border of the fixed windows cuts them."""
    return V.missed_bursts(valid_messages(spark, base_dir))


def alert_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each attack on a user instead of one for each transaction."""
    return V.alert_incidents(usable_alerts(spark, base_dir))
