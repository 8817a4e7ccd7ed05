"""What the fixed windows and the record-by-record view leave open.

Lost and repeated records of a topic, impossible journeys of a card, bursts cut in
two by a window's border, and the incidents behind a user's alerts. All of them
follow a sequence, and one card, user or topic partition may hold most rows. So
every sequence is cut into blocks that tasks work on by themselves; what one block
must know of others is one row for each block, or the few rows next to its border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CONFIG, DetectorConfig

OFFSET_BLOCK = 1 << 20
MS_PER_HOUR, MS_PER_DAY = 3_600_000, 86_400_000
EARTH_RADIUS_KM = 6371.0


def topic_completeness(records: DataFrame, topic: str) -> DataFrame:
    """Per partition of a topic dump: its offset range, distinct records, further copies, missing offsets and runs of these."""
    at = ["kafka_partition", "_block"]
    rows = records.select("kafka_partition", "kafka_offset", F.floor(F.col("kafka_offset") / OFFSET_BLOCK).alias("_block")).repartition(*at)
    seen = rows.groupBy(*at, "kafka_offset").count()
    gap = F.col("kafka_offset") - F.lag("kafka_offset").over(Window.partitionBy(*at).orderBy("kafka_offset")) > 1
    blocks = seen.withColumn("_gap", gap).groupBy(*at).agg(
        F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"), F.count("*").alias("records"), F.sum("count").alias("rows"), F.count_if("_gap").alias("gaps")
    )
    border = F.col("first") - F.lag("last").over(Window.partitionBy("kafka_partition").orderBy("_block")) > 1
    total = blocks.withColumn("_border", border).groupBy("kafka_partition").agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("records").alias("records"), F.sum("rows").alias("_rows"), (F.sum("gaps") + F.count_if("_border")).alias("gaps")
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return total.select(F.lit(topic).alias("topic"), "kafka_partition", "first_offset", "last_offset", "records", (F.col("_rows") - F.col("records")).alias("copies"), missing.alias("missing"), "gaps")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points in degrees (haversine)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def impossible_travel(tx: DataFrame, least_km: float = 500.0, most_km_per_hour: float = 900.0) -> DataFrame:
    """Transactions too far from the card's previous one for the time between them.

    The previous one is that of the transaction time, so late arrivals change nothing.
    Positions of exactly 0, 0 or outside the globe are left out.
    """
    placed = tx.where(~((F.col("location_1") == 0) & (F.col("location_2") == 0)) & (F.abs("location_1") <= 90) & (F.abs("location_2") <= 180))
    row = F.struct("transaction_time", "broker_time", "kafka_partition", "kafka_offset", "location_1", "location_2")
    day = ["card_id", "_day"]
    rows = placed.select("card_id", F.floor(F.col("transaction_time") / MS_PER_DAY).alias("_day"), row.alias("_at")).repartition(*day)
    days = rows.groupBy(*day).agg(F.max("_at").alias("_latest"))
    days = days.select(*day, F.lag("_latest").over(Window.partitionBy("card_id").orderBy("_day")).alias("_before"))
    rows = rows.withColumn("_prev", F.lag("_at").over(Window.partitionBy(*day).orderBy("_at"))).join(days, day)
    rows = rows.select("card_id", "_at", F.coalesce("_prev", "_before").alias("_prev")).where("_prev IS NOT NULL")
    km = distance_km(F.col("_prev.location_1"), F.col("_prev.location_2"), F.col("_at.location_1"), F.col("_at.location_2"))
    gap = F.col("_at.transaction_time") - F.col("_prev.transaction_time")
    moves = rows.select(
        "_at.kafka_partition",
        "_at.kafka_offset",
        "card_id",
        F.col("_prev.kafka_partition").alias("prev_partition"),
        F.col("_prev.kafka_offset").alias("prev_offset"),
        km.alias("distance_km"),
        gap.alias("gap_ms"),
    )
    return moves.where((F.col("distance_km") > least_km) & (F.col("distance_km") > most_km_per_hour * F.col("gap_ms") / MS_PER_HOUR))


def missed_bursts(tx: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Messages in a burst that a counting rule misses, as no fixed window holds enough of it.

    A burst is as many matching messages as the rule asks for within any span of a
    window's length. A card's messages are cut into blocks of 60 windows, each
    with copies of what lies less than a window before and after it.
    """
    amount, length = F.col("amount"), cfg.window_micros
    rules = [
        ("freq", F.lit(True), cfg.freq_min_rows, F.lit(0.0)),
        ("micro", amount <= cfg.micro_amount, cfg.micro_min_rows, F.lit(0.0)),
        ("rounded", amount % cfg.round_unit == 0, cfg.round_min_rows, F.lit(0.0)),
        ("identical", F.lit(True), cfg.identical_min_rows, amount),
    ]
    matched = F.filter(F.array(*(F.when(hit, F.struct(F.lit(rule).alias("rule"), F.lit(n).alias("least"), of.alias("of"))) for rule, hit, n, of in rules)), lambda r: r.isNotNull())
    block = lambda us: F.floor(us / (60 * length))
    us = F.col("_us")
    rows = tx.select("kafka_partition", "kafka_offset", "card_id", F.unix_micros("broker_time").alias("_us"), F.explode(matched).alias("_r"))
    rows = rows.select("*", "_r.*", block(us).alias("_home"), F.floor(us / length).alias("_window"), F.explode(F.array_distinct(F.array(block(us - length), block(us), block(us + length)))).alias("_block"))
    key = ["rule", "card_id", "of", "_block"]
    in_time = Window.partitionBy(*key).orderBy("_us", "kafka_partition", "kafka_offset")
    sizes = sorted({n for _, _, n, _ in rules})
    pick = lambda value: F.coalesce(*(F.when(F.col("least") == n, value(n)) for n in sizes))
    opens = pick(lambda n: F.coalesce(F.lead("_us", n - 1).over(in_time) - us < length, F.lit(False)))
    inside = pick(lambda n: F.max("_opens").over(in_time.rowsBetween(1 - n, 0)))
    rows = rows.withColumn("_opens", opens).select("*", inside.alias("_inside"), F.count("*").over(Window.partitionBy(*key, "_window")).alias("_held"))
    rows = rows.where((F.col("_block") == F.col("_home")) & F.col("_inside") & (F.col("_held") < F.col("least")))
    return rows.select("rule", "kafka_partition", "kafka_offset", "card_id", F.timestamp_micros(F.col("_window") * length).alias("window_start"))


def alert_incidents(alerts: DataFrame, most_gap_ms: int = MS_PER_DAY) -> DataFrame:
    """A user's anomalous alerts as incidents: a new one starts more than ``most_gap_ms`` (an hour or longer) after the alert before.

    Alerts of one hour always belong together, so they are summed up before they are
    put in order. The cards and labels of an incident are held as sets.
    """
    if most_gap_ms < MS_PER_HOUR:
        raise ValueError("incidents less than an hour apart cannot be told from hourly sums")
    used = alerts.where("anomaly = 'Y' AND user_id IS NOT NULL AND card_id IS NOT NULL")
    time = F.col("transaction_time")
    hours = used.groupBy("user_id", F.floor(time / MS_PER_HOUR).alias("_hour")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("n"), F.collect_set("card_id").alias("cards"), F.collect_set("anomaly_name").alias("labels"), F.max("amount").alias("most")
    )
    by_hour = Window.partitionBy("user_id").orderBy("_hour")
    hours = hours.withColumn("_new", (F.col("first") - F.lag("last").over(by_hour) > most_gap_ms).cast("int")).withColumn("_incident", F.sum(F.coalesce("_new", F.lit(0))).over(by_hour))
    union = lambda c: F.array_distinct(F.flatten(F.collect_list(c)))
    return hours.groupBy("user_id", "_incident").agg(
        F.min("first").alias("start_time"),
        F.max("last").alias("end_time"),
        F.sum("n").alias("alerts"),
        F.size(union("cards")).cast("long").alias("cards"),
        F.array_sort(union("labels")).alias("labels"),
        F.max("most").alias("max_amount"),
    ).drop("_incident")
