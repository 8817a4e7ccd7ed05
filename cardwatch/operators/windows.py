"""Per-card tumbling windows and the statistics the rules read.

A *window* is one card's transactions whose arrival time lies in one
epoch-aligned interval ``[window_start, window_start + 10 s)``, visited in
arrival order (broker time, then partition and offset as tie-breakers).

Everything here is a window function or an aggregation keyed by
``(card_id, window_start)``: one hash exchange on that key puts every window in
one task, and all later window specs (running frames, same-amount groups)
reuse that partitioning without another shuffle. A hot card is spread over
many tasks because its windows hash to different partitions.

Baseline-dependent rules only need *running extremes* of the rows so far
(largest amount, extreme coordinates, largest limit among near-limit rows),
which are computed here once, before any baseline is known; the rules then
become a narrow projection once a baseline is attached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CONFIG, DetectorConfig
from cardwatch.functions.timeparts import MICROS_PER_SECOND, floor_ts

ARRIVAL_ORDER = ["broker_time", "kafka_partition", "kafka_offset"]
WINDOW_KEY = ["card_id", "window_start"]


def assign_windows(tx: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, time_col: str = "broker_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` (epoch-aligned tumbling windows
    of ``cfg.window_seconds`` on ``time_col``)."""
    ws = floor_ts(F.col(time_col), cfg.window_micros)
    return tx.withColumn("window_start", ws).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.lit(cfg.window_seconds * MICROS_PER_SECOND))
    )


def _windowed(tx: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Rows with windows: as given when they already carry ``window_start``
    (keeping their partitioning), else windowed on arrival time."""
    return tx if "window_start" in tx.columns else assign_windows(tx, cfg)


def windowed_messages(raw: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, time_col: str = "broker_time", keep_value: bool = False) -> DataFrame:
    """Valid messages of a topic, windowed and hash-partitioned by
    ``(card_id, window_start)``, one row per message.

    Copies of a record share card and window, so they are collapsed inside
    the partitioning that every window function needs anyway: the topic is
    shuffled once, not once for de-duplication and again for windows.
    """
    from cardwatch.operators.messages import parsed_rows, unique_valid

    rows = assign_windows(parsed_rows(raw, keep_value), cfg, time_col).repartition(*WINDOW_KEY)
    return unique_valid(rows, tuple(WINDOW_KEY))


def _w(order: list[str]) -> Window:
    return Window.partitionBy(*WINDOW_KEY).orderBy(*order)


def _whole(order: list[str]) -> Window:
    return _w(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _so_far(order: list[str]) -> Window:
    return _w(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def window_assignment(tx: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, order: list[str] | None = None) -> DataFrame:
    """Each transaction with its window, 1-based arrival position and window size."""
    order = order or ARRIVAL_ORDER
    df = _windowed(tx, cfg)
    return df.select(
        "*",
        F.row_number().over(_w(order)).alias("position"),
        F.count(F.lit(1)).over(_whole(order)).cast("int").alias("n"),
    )


def window_deltas(tx: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, order: list[str] | None = None) -> DataFrame:
    """Signed differences to the previous transaction of the same window:
    ``dt`` (ms), ``d1`` (latitude), ``d2`` (longitude), current minus previous."""
    order = order or ARRIVAL_ORDER
    w = _w(order)
    df = _windowed(tx, cfg)
    df = df.select(
        "*",
        (F.col("transaction_time") - F.lag("transaction_time").over(w)).alias("dt"),
        (F.col("location_1") - F.lag("location_1").over(w)).alias("d1"),
        (F.col("location_2") - F.lag("location_2").over(w)).alias("d2"),
        F.row_number().over(w).alias("_pos"),
    )
    return df.where(F.col("_pos") > 1).drop("_pos")


def is_micro(amount: Column, cfg: DetectorConfig) -> Column:
    return amount <= F.lit(cfg.micro_amount)


def is_round(amount: Column, cfg: DetectorConfig) -> Column:
    return (amount % F.lit(cfg.round_unit)) == F.lit(0.0)


def near_limit(amount: Column, limit: Column, share: float) -> Column:
    return (amount > F.lit(share) * limit) & (amount < limit)


def row_features(windowed: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, order: list[str] | None = None) -> DataFrame:
    """Per-row rule inputs for rows that already carry ``window_start``.

    Adds ``position``, ``n``, ``avg_diffs``, ``micro_count``, ``round_count``,
    ``same_count``, ``max_diff``, the baseline-free flags (``freq``, ``limit``,
    ``micro``, ``card_copy``, ``rounded``, ``identical``) and the running
    extremes the baseline rules need (``run_*``).
    """
    order = order or ARRIVAL_ORDER
    w, whole, so_far = _w(order), _whole(order), _so_far(order)
    amount, limit = F.col("amount"), F.col("card_limit")
    same_amount = Window.partitionBy(*WINDOW_KEY, "amount")

    # The same-amount count has its own partition spec; computing it first
    # lets every arrival-ordered window share one sort.
    step0 = windowed.select("*", F.count(F.lit(1)).over(same_amount).cast("int").alias("same_count"))
    step1 = step0.select(
        "*",
        F.row_number().over(w).cast("int").alias("position"),
        F.count(F.lit(1)).over(whole).cast("int").alias("n"),
        F.first("transaction_time").over(whole).alias("_first_t"),
        F.last("transaction_time").over(whole).alias("_last_t"),
        F.count_if(is_micro(amount, cfg)).over(whole).cast("int").alias("micro_count"),
        F.count_if(is_round(amount, cfg)).over(whole).cast("int").alias("round_count"),
        (F.col("location_1") - F.lag("location_1").over(w)).alias("_d1"),
        (F.col("location_2") - F.lag("location_2").over(w)).alias("_d2"),
        F.max(amount).over(so_far).alias("run_max_amount"),
        F.max("location_1").over(so_far).alias("run_max_loc1"),
        F.min("location_1").over(so_far).alias("run_min_loc1"),
        F.max("location_2").over(so_far).alias("run_max_loc2"),
        F.min("location_2").over(so_far).alias("run_min_loc2"),
        F.max(F.when(near_limit(amount, limit, cfg.limit_change_share), limit)).over(so_far).alias("run_max_raise_limit"),
        F.coalesce(F.max(near_limit(amount, limit, cfg.close_limit_share)).over(so_far), F.lit(False)).alias("run_near_limit"),
    )
    jump = F.greatest(F.lit(0.0), F.coalesce(F.col("_d1"), F.lit(0.0)), F.coalesce(F.col("_d2"), F.lit(0.0)))
    over_limit = F.coalesce(amount > limit, F.lit(False))
    repeated = F.col("same_count") >= F.lit(cfg.identical_min_rows)
    step2 = step1.select(
        "*",
        F.max(jump).over(whole).alias("max_diff"),
        F.min(F.when(over_limit, F.col("position"))).over(whole).alias("_first_limit"),
        F.min(F.when(repeated, F.col("position"))).over(whole).alias("_first_identical"),
    )
    n = F.col("n")
    avg_diffs = F.when(n >= F.lit(cfg.close_min_rows), (F.col("_last_t") - F.col("_first_t")) / (n - 1).cast("double")).otherwise(F.lit(0.0))
    return step2.select(
        *[c for c in step2.columns if not c.startswith("_")],
        avg_diffs.alias("avg_diffs"),
        (n >= F.lit(cfg.freq_min_rows)).alias("freq"),
        F.coalesce(F.col("position") >= F.col("_first_limit"), F.lit(False)).alias("limit"),
        (F.col("micro_count") >= F.lit(cfg.micro_min_rows)).alias("micro"),
        ((n >= F.lit(cfg.card_copy_min_rows)) & (F.col("max_diff") > F.lit(cfg.card_copy_degrees))).alias("card_copy"),
        (F.col("round_count") >= F.lit(cfg.round_min_rows)).alias("rounded"),
        F.coalesce(F.col("position") >= F.col("_first_identical"), F.lit(False)).alias("identical"),
    )


def window_features(tx: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, order: list[str] | None = None) -> DataFrame:
    """One row per card window with the statistics the rules use.

    The consecutive-pair jump needs the arrival order, so ``lag`` runs first;
    the per-amount and per-window aggregations then run on the same
    partitioning (``(card_id, window_start)``) without another exchange.
    """
    order = order or ARRIVAL_ORDER
    w = _w(order)
    df = _windowed(tx, cfg)
    arrival = F.struct(*[F.col(c) for c in order])
    df = df.select(
        "card_id",
        "window_start",
        "amount",
        "transaction_time",
        arrival.alias("_arr"),
        F.greatest(
            F.lit(0.0),
            F.coalesce(F.col("location_1") - F.lag("location_1").over(w), F.lit(0.0)),
            F.coalesce(F.col("location_2") - F.lag("location_2").over(w), F.lit(0.0)),
        ).alias("_jump"),
    )
    per_amount = df.groupBy(*WINDOW_KEY, "amount").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max("_jump").alias("_jump"),
        F.min(F.struct("_arr", "transaction_time")).alias("_first"),
        F.max(F.struct("_arr", "transaction_time")).alias("_last"),
        F.collect_list(F.struct("_arr", "amount")).alias("_amts"),
    )
    g = per_amount.groupBy(*WINDOW_KEY).agg(
        F.sum("_cnt").cast("int").alias("n"),
        F.sum(F.when(is_micro(F.col("amount"), cfg), F.col("_cnt")).otherwise(0)).cast("int").alias("micro_count"),
        F.sum(F.when(is_round(F.col("amount"), cfg), F.col("_cnt")).otherwise(0)).cast("int").alias("round_count"),
        F.max("_cnt").cast("int").alias("max_same"),
        F.max("_jump").alias("max_diff"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.flatten(F.collect_list("_amts")).alias("_amts"),
    )
    n = F.col("n")
    avg_diffs = F.when(
        n >= F.lit(cfg.close_min_rows),
        (F.col("_last.transaction_time") - F.col("_first.transaction_time")) / (n - 1).cast("double"),
    ).otherwise(F.lit(0.0))
    amounts = F.transform(F.array_sort(F.col("_amts")), lambda s: s["amount"])
    return g.select(
        "card_id",
        "window_start",
        "n",
        avg_diffs.alias("avg_diffs"),
        "micro_count",
        "round_count",
        "max_same",
        "max_diff",
        amounts.alias("amounts"),
    )


def window_amounts(rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """``(card_id, window_start) -> amounts`` in arrival order, one row per window."""
    order = order or ARRIVAL_ORDER
    arrival = F.struct(*[F.col(c) for c in order])
    g = rows.groupBy(*WINDOW_KEY).agg(F.collect_list(F.struct(arrival.alias("a"), F.col("amount").alias("x"))).alias("_l"))
    return g.select(*WINDOW_KEY, F.transform(F.array_sort("_l"), lambda s: s["x"]).alias("amounts_window"))


def busiest_windows(tx: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, top: int = 100) -> DataFrame:
    """The ``top`` card windows with the most transactions (ties: earlier
    window, then lower card id). Window sizes are pre-aggregated per partition
    before the shuffle, and the ranking is a top-k over one row per window."""
    counts = assign_windows(tx, cfg).groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).cast("int").alias("n"))
    ranked = counts.orderBy(F.col("n").desc(), F.col("window_start").asc(), F.col("card_id").asc()).limit(top)
    w = Window.orderBy(F.col("n").desc(), F.col("window_start").asc(), F.col("card_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "card_id", "window_start", "n")
