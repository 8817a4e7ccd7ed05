"""Detection: label every transaction with one of eleven labels.

Three ways to obtain a card's baseline feed the same rules:

``snapshot``       the stored history as it stands (one profile per card,
                   joined by ``card_id``)
``point_in_time``  for rows of the history itself: normal rows stored before
                   each window (as-of prefix sums, skew-safe)
``replay``         closed loop, like the live detector: history plus the normal
                   rows of all earlier windows (the fold in :mod:`.fold`); the
                   timeline of a card with very many rows is folded in
                   parallel segments iterated to an exact fixed point

Joins against per-card profiles are left to adaptive execution: the profile
table has one row per card, so AQE broadcasts it when its measured size is
under the broadcast threshold and otherwise runs a sort-merge join whose
skewed partitions (a hot card) it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.config import DEFAULT_CONFIG, DetectorConfig
from cardwatch.operators import fold as fold_mod
from cardwatch.operators import profile as P
from cardwatch.operators.rules import baseline_flags, classify
from cardwatch.operators.messages import parsed_rows, spread_invalid, unique_valid
from cardwatch.operators.windows import ARRIVAL_ORDER, WINDOW_KEY, assign_windows, row_features, windowed_messages
from cardwatch.sources.storage import cut_lineage, written

BASELINE_FREE = ["freq", "limit", "micro", "card_copy", "rounded", "identical"]

OUTPUT_COLUMNS = [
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
    "window_start",
    "position",
    "n",
    "avg_diffs",
    "max_diff",
    "micro_count",
    "round_count",
    "same_count",
    "avg_amount",
    "avg_loc1",
    "avg_loc2",
    "avg_time",
    "last_limit",
    "limit_change",
    "close_to_limit",
    "freq",
    "limit",
    "micro",
    "card_copy",
    "rounded",
    "identical",
    "geo",
    "value",
    "anomaly_name",
    "anomaly",
]


def attach_baseline(rows: DataFrame, baselines: DataFrame) -> DataFrame:
    """Left-join per-card baselines; cards without normal history get zeros."""
    j = rows.join(baselines, "card_id", "left")
    return j.select(
        *rows.columns,
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("avg_amount", "avg_loc1", "avg_loc2", "avg_time")],
        F.coalesce(F.col("last_limit"), F.lit(0)).alias("last_limit"),
    )


def features(tx: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, time_col: str = "broker_time", order: list[str] | None = None) -> DataFrame:
    """Valid transactions -> windowed rows with every baseline-free rule input."""
    return row_features(assign_windows(tx, cfg, time_col), cfg, order or ARRIVAL_ORDER)


def features_of_topic(raw: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, time_col: str = "broker_time", keep_value: bool = False) -> DataFrame:
    """Raw topic records -> windowed valid rows with every baseline-free rule
    input, with one exchange on ``(card_id, window_start)`` for both the
    de-duplication and the window functions."""
    return row_features(windowed_messages(raw, cfg, time_col, keep_value), cfg, ARRIVAL_ORDER)


def snapshot(tx: DataFrame, history: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label valid transactions against the stored history as it stands."""
    rows = attach_baseline(features(tx, cfg), P.baselines(history))
    return classify(rows, cfg).select(*OUTPUT_COLUMNS, *keep)


def snapshot_of_topic(raw: DataFrame, history: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG, keep_value: bool = False) -> DataFrame:
    """:func:`snapshot` straight from raw topic records (one exchange by window for
    de-duplication and windows); ``keep_value`` keeps the raw JSON text as
    ``raw_value``."""
    # Baselines come first: rows joined by card and then spread by window leave no card's windows in one task.
    rows = attach_baseline(spread_invalid(parsed_rows(raw, keep_value)), P.baselines(history))
    windowed = unique_valid(assign_windows(rows, cfg).repartition(*WINDOW_KEY), tuple(WINDOW_KEY))
    return classify(row_features(windowed, cfg), cfg).select(*OUTPUT_COLUMNS, *(["raw_value"] if keep_value else []))


# -- point in time -------------------------------------------------------------

HISTORY_ORDER = ["transaction_time", "amount", "location_1", "location_2", "card_limit", "user_id", "anomaly_flag"]


def _history_as_traffic(history: DataFrame) -> DataFrame:
    """History rows with a time, typed like parsed messages and windowed on
    their own transaction time (arrival order = time order)."""
    h = history.where(F.col("transaction_time").isNotNull())
    ts = F.timestamp_micros((F.col("transaction_time") * F.lit(1000)).cast("bigint"))
    return h.select(
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        ts.alias("broker_time"),
        "card_id",
        "user_id",
        F.col("location_1").cast("double").alias("location_1"),
        F.col("location_2").cast("double").alias("location_2"),
        F.col("amount").cast("double").alias("amount"),
        "card_limit",
        F.col("transaction_time").cast("double").alias("transaction_time"),
        F.col("transaction_time").alias("time_dec"),
        F.col("amount").alias("amount_dec"),
        F.col("location_1").alias("loc1_dec"),
        F.col("location_2").alias("loc2_dec"),
        "anomaly_flag",
    )


def prefix_profiles(rows: DataFrame) -> DataFrame:
    """For each (card, window) of history-typed rows, the profile of the normal
    rows stored strictly before the window.

    Two-level prefix scan so a hot card never sits in one task: per-window
    partial sums, per-(card, day) totals accumulated over the card's earlier
    days (one row per day), and a running sum over the windows of the same
    (card, day) bucket.
    """
    is_n = F.coalesce(F.col("anomaly_flag") == F.lit(P.NORMAL_FLAG), F.lit(False))
    u = rows.select(
        "card_id",
        "window_start",
        F.date_from_unix_date(F.floor(F.unix_micros("window_start") / F.lit(86_400_000_000)).cast("int")).alias("_day"),
        is_n.alias("_n"),
        P.unscaled(F.col("amount_dec"), P.AMOUNT_SCALE).alias("amount_u"),
        P.unscaled(F.col("loc1_dec"), P.LOC_SCALE).alias("loc1_u_row"),
        P.unscaled(F.col("loc2_dec"), P.LOC_SCALE).alias("loc2_u_row"),
        P.unscaled(F.col("time_dec"), P.TIME_SCALE).alias("time_u_row"),
        "card_limit",
    )

    def when_n(c: str) -> Column:
        return F.when(F.col("_n"), F.col(c))

    per_window = u.groupBy("card_id", "_day", "window_start").agg(
        F.count_if("_n").alias("normal_rows"),
        F.sum(when_n("amount_u")).alias("amount_c"),
        F.count(when_n("amount_u")).alias("amount_rows"),
        F.sum(when_n("loc1_u_row")).alias("loc1_u"),
        F.count(when_n("loc1_u_row")).alias("loc1_rows"),
        F.sum(when_n("loc2_u_row")).alias("loc2_u"),
        F.count(when_n("loc2_u_row")).alias("loc2_rows"),
        F.min(when_n("time_u_row")).alias("min_time_u"),
        F.max(when_n("time_u_row")).alias("max_time_u"),
        F.max_by(when_n("card_limit"), when_n("time_u_row")).alias("last_l"),
    )
    sums = ["normal_rows", "amount_c", "amount_rows", "loc1_u", "loc1_rows", "loc2_u", "loc2_rows"]

    def merged(frame: Window, prefix: str) -> list[Column]:
        return [F.sum(c).over(frame).alias(prefix + c) for c in sums] + [
            F.min("min_time_u").over(frame).alias(prefix + "min_time_u"),
            F.max("max_time_u").over(frame).alias(prefix + "max_time_u"),
            F.max_by("last_l", "max_time_u").over(frame).alias(prefix + "last_l"),
        ]

    per_day = per_window.groupBy("card_id", "_day").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.min("min_time_u").alias("min_time_u"),
        F.max("max_time_u").alias("max_time_u"),
        F.max_by("last_l", "max_time_u").alias("last_l"),
    )
    days_before = Window.partitionBy("card_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_prefix = per_day.select("card_id", "_day", *merged(days_before, "d_"))
    windows_before = Window.partitionBy("card_id", "_day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    win_prefix = per_window.select("card_id", "_day", "window_start", *merged(windows_before, "w_"))
    j = win_prefix.join(day_prefix, ["card_id", "_day"], "left")

    def add(c: str) -> Column:
        return F.coalesce(F.col("d_" + c), F.lit(0)) + F.coalesce(F.col("w_" + c), F.lit(0))

    later_day_part = F.col("w_max_time_u").isNotNull() & (F.col("d_max_time_u").isNull() | (F.col("w_max_time_u") >= F.col("d_max_time_u")))
    last = F.when(later_day_part, F.col("w_last_l")).otherwise(F.col("d_last_l"))
    return j.select(
        "card_id",
        "window_start",
        *[add(c).alias(c) for c in sums],
        F.least(F.col("d_min_time_u"), F.col("w_min_time_u")).alias("min_time_u"),
        F.greatest(F.col("d_max_time_u"), F.col("w_max_time_u")).alias("max_time_u"),
        add("normal_rows").alias("time_rows"),
        last.alias("last_limit"),
    )


def point_in_time(history: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Re-label the history's own rows: 10-second windows on
    ``transaction_time``, rows visited in time order, each window judged
    against the normal rows stored before it. Rows without a time belong to no
    window; they are returned without a window, flags or label."""
    traffic = _history_as_traffic(history)
    feats = row_features(assign_windows(traffic, cfg, "broker_time"), cfg, HISTORY_ORDER)
    prof = prefix_profiles(feats)
    base = prof.select("card_id", "window_start", *P.baseline_columns())
    j = feats.join(base, ["card_id", "window_start"], "left")
    out = classify(j, cfg)
    cols = [c for c in OUTPUT_COLUMNS if c not in ("kafka_partition", "kafka_offset", "broker_time")]
    timeless = history.where(F.col("transaction_time").isNull()).select(
        "card_id",
        "user_id",
        *[F.col(c).cast("double").alias(c) for c in ("location_1", "location_2", "amount", "transaction_time")],
        "card_limit",
        F.col("anomaly_flag").alias("stored_flag"),
    )
    return out.select(*cols, F.col("anomaly_flag").alias("stored_flag")).unionByName(timeless, allowMissingColumns=True)


# -- closed loop ---------------------------------------------------------------


def admission_units(c: str, precision: int, scale: int, factor: int) -> tuple[Column, Column]:
    """Exact units of a double once stored in a DECIMAL(precision, scale) column
    (rounded half-up), and whether it fits."""
    d = F.col(c).try_cast(f"decimal({precision},{scale})")
    units = (d * F.lit(factor)).cast("bigint")
    return F.coalesce(units, F.lit(0)).alias("a_" + c), units.isNotNull().alias("a_" + c + "_ok")


def seed_parts(history: DataFrame) -> DataFrame:
    """Seed profile columns (``s_*``) per card from the stored history."""
    parts = P.profile_parts(history)
    return parts.select(
        "card_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("s_" + c) for c in P.PROFILE_PARTS if c not in ("last_null_time", "last_time_u", "last_limit")],
        F.lit(True).alias("s_has_last"),
        F.coalesce(F.col("last_null_time"), F.lit(False)).alias("s_last_null_time"),
        F.coalesce(F.col("last_time_u"), F.lit(0)).cast("bigint").alias("s_last_time_u"),
        F.coalesce(F.col("last_limit"), F.lit(0)).cast("int").alias("s_last_limit"),
    )


def _fold_inputs(feats: DataFrame) -> DataFrame:
    """Window-feature rows -> the columns the fold reads (window key as
    micros, the baseline-free flag, running raise limit, storage units)."""
    free = F.lit(False)
    for r in BASELINE_FREE:
        free = free | F.col(r)
    prepared = feats.select(
        "*",
        F.unix_micros("window_start").alias("window_us"),
        free.alias("free_flag"),
        F.coalesce(F.col("run_max_raise_limit").cast("double"), F.lit(float("-inf"))).alias("run_raise"),
        *admission_units("amount", 15, 2, P.AMOUNT_SCALE),
        *admission_units("location_1", 10, 6, P.LOC_SCALE),
        *admission_units("location_2", 10, 6, P.LOC_SCALE),
        *admission_units("transaction_time", 17, 4, P.TIME_SCALE),
    )
    return prepared.withColumnsRenamed(
        {
            "a_location_1": "a_loc1",
            "a_location_1_ok": "a_loc1_ok",
            "a_location_2": "a_loc2",
            "a_location_2_ok": "a_loc2_ok",
            "a_transaction_time": "a_time",
            "a_transaction_time_ok": "a_time_ok",
        }
    )


def _fill_seed(rows: DataFrame) -> DataFrame:
    fill = [F.coalesce(F.col(c), F.lit(False if c in ("s_has_last", "s_last_null_time") else 0)).alias(c) for c in fold_mod.SEED_COLUMNS]
    return rows.select(*[c for c in rows.columns if c not in fold_mod.SEED_COLUMNS], *fill)


# Fold inputs that the labelled output does not need.
FOLD_ONLY = tuple(fold_mod.SEED_COLUMNS) + ("fold_group", "window_us", "free_flag", "run_raise")
STORAGE_UNITS = tuple(c for c in fold_mod.ADMIT_COLUMNS if c != "card_limit")


def _run_fold(prepared: DataFrame, sort_cols: list[str], cfg: DetectorConfig, keep_units: bool = False) -> DataFrame:
    """Sort inside partitions and run the Python fold (timestamps travel as
    epoch microseconds and come back as timestamps). Columns only the fold
    reads are not sent back; ``keep_units`` keeps the storage units."""
    prepared = prepared.sortWithinPartitions(*sort_cols)
    ts_cols = [f.name for f in prepared.schema.fields if isinstance(f.dataType, T.TimestampType)]
    prepared = prepared.select(*[F.unix_micros(c).alias(c) if c in ts_cols else F.col(c) for c in prepared.columns])
    drop = FOLD_ONLY + (() if keep_units else STORAGE_UNITS)
    fields = [T.StructField(f.name, f.dataType, True) for f in prepared.schema.fields if f.name not in drop]
    out_schema = T.StructType(fields + fold_mod.OUTPUT_FIELDS)

    def run(batches):
        return fold_mod.fold_batches(batches, cfg, drop)

    folded = prepared.mapInPandas(run, out_schema)
    return folded.select(*[F.timestamp_micros(c).alias(c) if c in ts_cols else F.col(c) for c in folded.columns])


MOST_ROWS = 2_000_000  # of one card that one task folds
HOUR_MICROS = 3_600_000_000


def replay(
    tx: DataFrame,
    history: DataFrame,
    cfg: DetectorConfig = DEFAULT_CONFIG,
    time_col: str = "broker_time",
    order: list[str] | None = None,
    partitions: int | None = None,
    keep: tuple[str, ...] = (),
    segment_days: float | None = None,
    most_rows: int = MOST_ROWS,
) -> DataFrame:
    """Closed-loop detection over a whole topic: each window's baseline is the
    stored history plus the normal rows of all the card's earlier windows.
    Pass an empty history (``history.where("false")``) to start cold.
    ``tx`` is either valid unique messages or ``messages.parsed_rows`` output,
    whose copies are then collapsed after the exchange by card.

    One hash exchange on ``card_id`` serves the seed join, the window features
    (a finer partitioning key) and the fold, which then folds every card in
    one task. A card with more than ``most_rows`` rows is too big for that: its
    timeline is cut into segments of about so many rows, which are folded in
    parallel and get the same labels (see :func:`replay_segmented`). With
    ``segment_days`` every card is cut, into segments of that length.
    """
    if segment_days:
        return replay_segmented(tx, history, segment_days, cfg, time_col, order, keep)
    if tx.count() > most_rows:  # else no card can have as many
        tx = written(tx, "replay")  # read several times from here on, but parsed once
        hours = _busy_hours(tx, most_rows, cfg, time_col)
        busy = hours.select("card_id").distinct()
        if not busy.isEmpty():
            split = replay_segmented(tx.join(busy, "card_id", "left_semi"), history, cfg=cfg, time_col=time_col, order=order, keep=keep, hours=hours)
            tx = tx.join(busy, "card_id", "left_anti")
            return _replay_whole_cards(tx, history, cfg, time_col, order, partitions, keep).unionByName(split)
    return _replay_whole_cards(tx, history, cfg, time_col, order, partitions, keep)


def _replay_whole_cards(
    tx: DataFrame, history: DataFrame, cfg: DetectorConfig, time_col: str, order: list[str] | None, partitions: int | None, keep: tuple[str, ...]
) -> DataFrame:
    """:func:`replay` with every card folded in one task."""
    order = order or ARRIVAL_ORDER
    seed = seed_parts(history)
    if "_valid" in tx.columns:
        tx = spread_invalid(tx)
    by_card = tx.repartition(partitions, "card_id") if partitions else tx.repartition("card_id")
    if "_valid" in tx.columns:
        # raw parsed records: collapse copies inside the card partitioning
        by_card = unique_valid(by_card, ("card_id",))
    rows = _fill_seed(by_card.join(seed, "card_id", "left"))
    feats = row_features(assign_windows(rows, cfg, time_col), cfg, order)
    prepared = _fold_inputs(feats).withColumn("fold_group", F.col("card_id").cast("bigint"))
    # Rows reach the fold sorted by card, window and arrival: the order the
    # window functions already produced, so this sort adds no work.
    folded = _run_fold(prepared, ["card_id", "window_start", *order], cfg)
    labelled = classify(folded, cfg)
    return labelled.select(*OUTPUT_COLUMNS, *keep, "fold_normal")


# -- closed loop over time segments ----------------------------------------------------

SEGMENT_KEY = ["card_id", "seg"]


def _hour() -> Column:
    """The hour in which a row's window starts; a window is never cut."""
    return F.floor(F.unix_micros("window_start") / F.lit(HOUR_MICROS)).cast("bigint")


def _busy_hours(tx: DataFrame, most_rows: int, cfg: DetectorConfig, time_col: str) -> DataFrame:
    """``card_id``, ``hour``, ``seg`` for cards with more than ``most_rows`` rows: a
    new segment starts with the first hour after each ``most_rows`` rows. Rows are
    counted by card and hour before they are shuffled."""
    counts = assign_windows(tx, cfg, time_col).where("card_id IS NOT NULL").groupBy("card_id", _hour().alias("hour")).count()
    card = Window.partitionBy("card_id")
    before = F.sum("count").over(card.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    seg = F.floor(F.coalesce(before, F.lit(0)) / F.lit(most_rows)).cast("bigint")
    return cut_lineage(counts.select("card_id", "hour", seg.alias("seg"), F.sum("count").over(card).alias("_rows")).where(F.col("_rows") > most_rows).drop("_rows"))


def _contributions(rows: DataFrame) -> DataFrame:
    """Per (card, segment): the profile parts its normal rows add."""
    def ok(v: str, flag: str) -> Column:
        return F.when(F.col(flag), F.col(v))

    return rows.groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("c_rows"),
        F.sum(ok("a_amount", "a_amount_ok")).alias("c_amount_c"),
        F.count_if("a_amount_ok").alias("c_amount_rows"),
        F.sum(ok("a_loc1", "a_loc1_ok")).alias("c_loc1_u"),
        F.count_if("a_loc1_ok").alias("c_loc1_rows"),
        F.sum(ok("a_loc2", "a_loc2_ok")).alias("c_loc2_u"),
        F.count_if("a_loc2_ok").alias("c_loc2_rows"),
        F.min(ok("a_time", "a_time_ok")).alias("c_min_t"),
        F.max(ok("a_time", "a_time_ok")).alias("c_max_t"),
        F.count_if("a_time_ok").alias("c_time_rows"),
        # of equal times the row that arrived last counts
        F.max_by(F.col("card_limit"), F.when(F.col("a_time_ok"), F.struct("a_time", "window_start", "position"))).alias("c_last_limit"),
    )


def _segment_starts(seed: DataFrame, segments: DataFrame, contrib: DataFrame) -> DataFrame:
    """Start profile (``s_*``) of every (card, segment): the seed plus the
    contributions of the card's earlier segments (a running sum over at most
    one row per segment)."""
    j = segments.join(contrib, SEGMENT_KEY, "left")
    before = Window.partitionBy("card_id").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    sums = ["rows", "amount_c", "amount_rows", "loc1_u", "loc1_rows", "loc2_u", "loc2_rows", "time_rows"]
    p = j.select(
        *SEGMENT_KEY,
        *[F.coalesce(F.sum(f"c_{c}").over(before), F.lit(0)).alias(f"p_{c}") for c in sums],
        F.min("c_min_t").over(before).alias("p_min_t"),
        F.max("c_max_t").over(before).alias("p_max_t"),
        F.max_by("c_last_limit", F.when(F.col("c_max_t").isNotNull(), F.struct("c_max_t", "seg"))).over(before).alias("p_last_limit"),
    )
    s = _fill_seed(p.join(seed, "card_id", "left"))
    seed_timed = F.col("s_time_rows") > 0
    part_timed = F.col("p_time_rows") > 0
    part_latest = part_timed & ~F.col("s_last_null_time") & (~F.col("s_has_last") | (F.col("p_max_t") >= F.col("s_last_time_u")))
    return s.select(
        *SEGMENT_KEY,
        (F.col("s_normal_rows") + F.col("p_rows")).alias("s_normal_rows"),
        (F.col("s_amount_c") + F.col("p_amount_c")).alias("s_amount_c"),
        (F.col("s_amount_rows") + F.col("p_amount_rows")).alias("s_amount_rows"),
        (F.col("s_loc1_u") + F.col("p_loc1_u")).alias("s_loc1_u"),
        (F.col("s_loc1_rows") + F.col("p_loc1_rows")).alias("s_loc1_rows"),
        (F.col("s_loc2_u") + F.col("p_loc2_u")).alias("s_loc2_u"),
        (F.col("s_loc2_rows") + F.col("p_loc2_rows")).alias("s_loc2_rows"),
        F.when(seed_timed & part_timed, F.least("s_min_time_u", "p_min_t"))
        .when(part_timed, F.col("p_min_t"))
        .otherwise(F.col("s_min_time_u"))
        .alias("s_min_time_u"),
        F.when(seed_timed & part_timed, F.greatest("s_max_time_u", "p_max_t"))
        .when(part_timed, F.col("p_max_t"))
        .otherwise(F.col("s_max_time_u"))
        .alias("s_max_time_u"),
        (F.col("s_time_rows") + F.col("p_time_rows")).alias("s_time_rows"),
        (F.col("s_has_last") | part_timed).alias("s_has_last"),
        F.col("s_last_null_time"),
        F.when(part_latest, F.col("p_max_t")).otherwise(F.col("s_last_time_u")).alias("s_last_time_u"),
        F.when(part_latest, F.coalesce(F.col("p_last_limit"), F.lit(0))).otherwise(F.col("s_last_limit")).alias("s_last_limit"),
    )


def _changed_segments(a: DataFrame, b: DataFrame) -> DataFrame:
    """(card, segment) keys whose start profile differs between two tables."""
    j = a.alias("a").join(b.alias("b"), SEGMENT_KEY, "full_outer")
    same = F.lit(True)
    for c in fold_mod.SEED_COLUMNS:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return j.where(~same).select(*SEGMENT_KEY)


def replay_segmented(
    tx: DataFrame,
    history: DataFrame,
    segment_days: float = 1.0,
    cfg: DetectorConfig = DEFAULT_CONFIG,
    time_col: str = "broker_time",
    order: list[str] | None = None,
    keep: tuple[str, ...] = (),
    hours: DataFrame | None = None,
) -> DataFrame:
    """Closed-loop detection with each card's timeline cut into segments of
    ``segment_days`` that are folded in parallel, so a hot card is spread
    over as many tasks as it has segments. ``hours`` (``card_id``, ``hour``,
    ``seg``) names the segments instead, to give them about equal numbers of rows.

    Every segment is folded from an assumed start profile; the true starts
    then follow from the earlier segments' normal rows, and the segments
    whose start changed are folded again, until no start changes. At that
    fixed point every segment starts from exactly the profile the sequential
    fold would reach, so the labels are the same; one last pass labels all
    rows. The first guess labels rows against the stored history's
    baselines; after round ``r`` at least the first ``r + 1`` segments of
    every card are exact, so the loop always ends, and each round only refolds the segments that
    changed. Inputs, contributions and starts are checkpointed to the shared
    folder between rounds.
    """
    order = order or ARRIVAL_ORDER
    seed = seed_parts(history)
    windowed = assign_windows(tx, cfg, time_col).repartition("card_id", "window_start")
    if "_valid" in tx.columns:
        windowed = unique_valid(windowed, ("card_id", "window_start"))
    feats = row_features(windowed, cfg, order)
    prepared = _fold_inputs(feats)
    if hours is None:
        seg_us = int(segment_days * 86_400_000_000)
        prepared = prepared.withColumn("seg", F.floor(F.col("window_us") / F.lit(seg_us)).cast("bigint"))
    else:
        prepared = prepared.withColumn("hour", _hour()).join(hours, ["card_id", "hour"]).drop("hour")
    prepared = prepared.withColumn("fold_group", F.col("card_id").cast("bigint") * F.lit(2**32) + F.col("seg"))
    prepared = cut_lineage(prepared.repartition(*SEGMENT_KEY))
    segments = cut_lineage(prepared.select(*SEGMENT_KEY).distinct())

    sort_cols = ["card_id", "seg", "window_start", *order]
    # First guess: rows normal under the stored history's baselines (a
    # snapshot labelling, computed for all segments at once).
    guess = attach_baseline(prepared, P.baselines(history))
    dependent = F.lit(False)
    for flag in baseline_flags(cfg).values():
        dependent = dependent | flag
    contrib = cut_lineage(_contributions(guess.where(~F.col("free_flag") & ~dependent)))
    starts = cut_lineage(_segment_starts(seed, segments, contrib))
    todo = segments
    while True:
        # Only segments whose start changed are folded again: a segment's
        # contribution depends on nothing else.
        rows = prepared.join(starts.join(todo, SEGMENT_KEY, "left_semi"), SEGMENT_KEY, "inner")
        folded = _run_fold(rows, sort_cols, cfg, keep_units=True)
        fresh = _contributions(folded.where(F.col("fold_normal")))
        contrib = cut_lineage(contrib.join(todo, SEGMENT_KEY, "left_anti").unionByName(fresh))
        following = cut_lineage(_segment_starts(seed, segments, contrib))
        todo = cut_lineage(_changed_segments(starts, following))
        starts = following
        if todo.count() == 0:
            break
    folded = _run_fold(prepared.join(starts, SEGMENT_KEY, "left"), sort_cols, cfg)
    labelled = classify(folded, cfg)
    return labelled.select(*OUTPUT_COLUMNS, *keep, "fold_normal")
