"""Plant labelled anomaly bursts into a transaction table.

Rules can be tested on a user's own traffic: a deterministic share of the
rows is replaced by a burst of one of ten scenarios, each shaped to trigger
one rule. Selection is a hash of the row's content (no random state, so a
re-run plants the same bursts) and bursts are generated with
``explode(sequence(...))`` — a narrow map step, no shuffle beyond the
per-card warm-up lookup.

Scenarios (``base`` is the base amount, ``limit`` the row's card limit, ``p``
the position in the burst, all rows of a burst share the row's time):

==  ==============  ====  ===================================================
 1  value           1     amount = 10 * base
 2  limit           1     amount = limit + 1
 3  geo             1     amount = 150, both coordinates negated
 4  freq            10    amount = 1.5 * base
 5  close_to_limit  4     amount = limit - 1 - 0.01 * p
 6  card_copy       2     amount = 2 * base, longitude + 4 * p
 7  micro           5     amount = 0.99 - 0.01 * p
 8  rounded         5     amount = 300 + 100 * p
 9  identical       5     amount = 250
10  limit_change    2     first row unchanged; then limit doubled, 95 % spent
==  ==============  ====  ===================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scenario number -> (name, rows in the burst).
SCENARIOS = {
    1: ("value", 1),
    2: ("limit", 1),
    3: ("geo", 1),
    4: ("freq", 10),
    5: ("close_to_limit", 4),
    6: ("card_copy", 2),
    7: ("micro", 5),
    8: ("rounded", 5),
    9: ("identical", 5),
    10: ("limit_change", 2),
}

TX_COLUMNS = ["card_id", "user_id", "location_1", "location_2", "amount", "card_limit", "transaction_time"]
MS_PER_DAY = 86_400_000


def history_traffic(history: DataFrame) -> DataFrame:
    """History rows as double-typed transactions with a ``row_id`` unique
    within the card: the whole millisecond of the time and the row's rank among
    the card's rows of that millisecond (a small group, so the ranking window
    is skew-free). Rows without a time get negative ids."""
    typed = history.select(
        "card_id",
        "user_id",
        *[F.col(c).cast("double").alias(c) for c in ("location_1", "location_2", "amount")],
        "card_limit",
        F.col("transaction_time").cast("double").alias("transaction_time"),
    )
    whole_ms = F.floor(F.col("transaction_time")).cast("bigint")
    same_ms = Window.partitionBy("card_id", whole_ms).orderBy("transaction_time", "amount", "location_1", "location_2", "card_limit", "user_id")
    rank = F.row_number().over(same_ms) - F.lit(1)
    row_id = F.coalesce(whole_ms * F.lit(4096) + rank, -rank - F.lit(1))
    return typed.select(*TX_COLUMNS, row_id.alias("row_id"))


def _scenario_of(rate_percent: int, *row: Column) -> Column:
    """One hash chooses the rows, another their scenario, so all scenarios are equally likely."""
    chosen = F.pmod(F.xxhash64(*row, F.lit("chosen")), F.lit(100)) >= F.lit(100 - rate_percent)
    return F.when(chosen, F.pmod(F.xxhash64(*row, F.lit("scenario")), F.lit(10)) + F.lit(1)).otherwise(F.lit(0))


def inject_anomalies(
    tx: DataFrame,
    base_amount: float = 100.0,
    rate_percent: int = 6,
    warmup_days: float = 7.0,
    salt: int = 0,
) -> DataFrame:
    """Replace about ``rate_percent`` % of the rows (after each card's first
    ``warmup_days`` of traffic, which stay clean to form a baseline) by
    labelled bursts. ``tx`` needs the seven transaction columns and a
    ``row_id`` unique within its card. Output: the transactions plus ``scenario`` (0 = untouched),
    ``scenario_name``, ``burst_position`` and ``seq``, an arrival order that
    keeps bursts together."""
    first = tx.groupBy("card_id").agg(F.min("transaction_time").alias("_first_t"))
    df = tx.join(first, "card_id", "left")
    warm = F.col("transaction_time") >= F.col("_first_t") + F.lit(warmup_days * MS_PER_DAY)
    for c in TX_COLUMNS:  # a row with a gap stays as it is
        warm = warm & F.col(c).isNotNull()
    df = df.withColumn("scenario", F.when(warm, _scenario_of(rate_percent, F.col("card_id"), F.col("row_id"), F.lit(salt))).otherwise(F.lit(0)))
    rows = F.lit(1)
    for k, (_, n) in SCENARIOS.items():
        if n > 1:
            rows = F.when(F.col("scenario") == F.lit(k), F.lit(n)).otherwise(rows)
    df = df.withColumn("burst_position", F.explode(F.sequence(F.lit(0), rows - F.lit(1))))
    s, p = F.col("scenario"), F.col("burst_position")
    limit = F.col("card_limit").cast("double")
    base = F.lit(float(base_amount))
    amount = (
        F.when(s == 1, F.lit(10.0) * base)
        .when(s == 2, limit + F.lit(1.0))
        .when(s == 3, F.lit(150.0))
        .when(s == 4, F.lit(1.5) * base)
        .when(s == 5, (F.col("card_limit").cast("bigint") * 100 - 100 - p).cast("double") / F.lit(100.0))
        .when(s == 6, F.lit(2.0) * base)
        .when(s == 7, (F.lit(99) - p).cast("double") / F.lit(100.0))
        .when(s == 8, F.lit(300.0) + F.lit(100.0) * p)
        .when(s == 9, F.lit(250.0))
        .when((s == 10) & (p == 1), F.lit(0.95) * (F.lit(2.0) * limit))
        .otherwise(F.col("amount"))
    )
    new_limit = F.when((s == 10) & (p == 1), F.col("card_limit") * 2).otherwise(F.col("card_limit"))
    loc1 = F.when(s == 3, -F.col("location_1")).otherwise(F.col("location_1"))
    loc2 = F.when(s == 3, -F.col("location_2")).when(s == 6, F.col("location_2") + F.lit(4.0) * p).otherwise(F.col("location_2"))
    name = F.lit("none")
    for k, (nm, _) in SCENARIOS.items():
        name = F.when(s == F.lit(k), F.lit(nm)).otherwise(name)
    return df.select(
        "card_id",
        "user_id",
        loc1.alias("location_1"),
        loc2.alias("location_2"),
        amount.alias("amount"),
        new_limit.cast("int").alias("card_limit"),
        "transaction_time",
        "scenario",
        name.alias("scenario_name"),
        "burst_position",
        (F.col("row_id") * F.lit(16) + p).alias("seq"),
    )


def as_messages(injected: DataFrame) -> DataFrame:
    """Injected transactions shaped like parsed topic messages keyed by card
    (partition = card, offset = ``seq``, arrival at the transaction time) so
    the detectors can run on them. Rows with a gap are no valid messages."""
    injected = injected.dropna(subset=TX_COLUMNS)
    ts = F.timestamp_micros((F.col("transaction_time") * F.lit(1000.0)).cast("bigint"))
    return injected.select(
        F.col("card_id").alias("kafka_partition"),
        F.col("seq").alias("kafka_offset"),
        ts.alias("broker_time"),
        "card_id",
        "user_id",
        "location_1",
        "location_2",
        "amount",
        "card_limit",
        "transaction_time",
        ts.alias("event_time"),
        "scenario",
        "scenario_name",
    )


def planted_vs_detected(labelled: DataFrame) -> DataFrame:
    """Rows per planted scenario and detected label; ``matches`` marks the
    label the scenario was shaped for."""
    g = labelled.groupBy("scenario", "scenario_name", "anomaly_name").agg(F.count(F.lit(1)).alias("rows"))
    expected = F.when(F.col("scenario") == 0, F.lit("none")).otherwise(F.concat(F.col("scenario_name"), F.lit("_anomaly_flag")))
    return g.select("scenario", "scenario_name", "anomaly_name", "rows", (F.col("anomaly_name") == expected).alias("matches"))
