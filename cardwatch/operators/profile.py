"""Card baselines from the labelled history table.

A card's normal behaviour reduces to a constant-size, mergeable *profile*:

===============================  ==========================================
profile fields                   baseline value
===============================  ==========================================
``amount_c``, ``amount_rows``    ``avg_amount`` (sum in cents / rows)
``loc1_u``, ``loc1_rows``, ...   ``avg_loc1``, ``avg_loc2`` (micro-degrees)
``min_time_u``, ``max_time_u``,  ``avg_time = (max - min) / (k - 1)``: the
``time_rows``                    sorted gaps telescope, so no sort is needed
``last_key``, ``last_limit``     ``last_limit``: limit of the latest row
===============================  ==========================================

Sums are kept as exact integers in the units of the history columns (cents,
micro-degrees, 1/10000 ms); a mean is the exact quotient rounded once to a
double, so Spark and the Python fold of the closed-loop detector compute the
same bits. Profiles are built with ``groupBy`` partial aggregation, so a hot
card is pre-aggregated on every executor before anything is shuffled.

Only rows whose ``anomaly_flag`` is exactly ``'N'`` count; repeated rows
count each time and nulls are skipped per column. Zero means "no history".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.timeparts import utc_day_of_epoch_ms

NORMAL_FLAG = "N"

AMOUNT_SCALE = 100  # DECIMAL(15,2)
LOC_SCALE = 1_000_000  # DECIMAL(10,6)
TIME_SCALE = 10_000  # DECIMAL(17,4)

BASELINE_COLUMNS = ["avg_amount", "avg_loc1", "avg_loc2", "avg_time", "last_limit"]

# Integer profile columns, in the order the fold keeps them.
PROFILE_PARTS = [
    "normal_rows",
    "amount_c",
    "amount_rows",
    "loc1_u",
    "loc1_rows",
    "loc2_u",
    "loc2_rows",
    "min_time_u",
    "max_time_u",
    "time_rows",
    "last_null_time",
    "last_time_u",
    "last_limit",
]


def normal_history(history: DataFrame) -> DataFrame:
    """History rows that count as normal behaviour: ``anomaly_flag`` exactly
    ``'N'`` (case-sensitive, untrimmed). Repeated rows stay repeated."""
    return history.where(F.col("anomaly_flag") == F.lit(NORMAL_FLAG))


def unscaled(c: Column, scale: int) -> Column:
    """Exact integer units of a decimal column (e.g. cents of DECIMAL(15,2))."""
    return (c * F.lit(scale)).cast("bigint")


def with_units(rows: DataFrame) -> DataFrame:
    """Add the integer units of amount, locations and time to history-typed rows."""
    return rows.select(
        "*",
        unscaled(F.col("amount"), AMOUNT_SCALE).alias("amount_u"),
        unscaled(F.col("location_1"), LOC_SCALE).alias("loc1_u_row"),
        unscaled(F.col("location_2"), LOC_SCALE).alias("loc2_u_row"),
        unscaled(F.col("transaction_time"), TIME_SCALE).alias("time_u_row"),
    )


# A row without a time counts as the latest; it sorts above every real time.
LATEST_NULL_TIME = 2**63 - 1


def _latest_key() -> Column:
    return F.coalesce(F.col("time_u_row"), F.lit(LATEST_NULL_TIME))


def profile_aggs() -> list[Column]:
    """Aggregate expressions that build profile parts from ``with_units`` rows.

    Every buffer is fixed-width (longs, ints, booleans), so Spark plans a
    hash aggregate with partial aggregation before the shuffle.
    """
    return [
        F.count(F.lit(1)).alias("normal_rows"),
        F.sum("amount_u").alias("amount_c"),
        F.count("amount_u").alias("amount_rows"),
        F.sum("loc1_u_row").alias("loc1_u"),
        F.count("loc1_u_row").alias("loc1_rows"),
        F.sum("loc2_u_row").alias("loc2_u"),
        F.count("loc2_u_row").alias("loc2_rows"),
        F.min("time_u_row").alias("min_time_u"),
        F.max("time_u_row").alias("max_time_u"),
        F.count("time_u_row").alias("time_rows"),
        F.max(F.col("transaction_time").isNull()).alias("last_null_time"),
        F.max("time_u_row").alias("last_time_u"),
        F.max_by(F.col("card_limit"), _latest_key()).alias("last_limit"),
    ]


def profile_parts(history: DataFrame) -> DataFrame:
    """Per-card profile parts of the normal history rows."""
    return with_units(normal_history(history)).groupBy("card_id").agg(*profile_aggs())


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def baseline_columns(prefix: str = "") -> list[Column]:
    """Baseline values from profile-part columns (optionally prefixed)."""

    def p(c: str) -> Column:
        return F.col(f"{prefix}{c}")

    rows = p("amount_rows")
    return [
        F.coalesce(_ratio(p("amount_c"), rows * F.lit(AMOUNT_SCALE)), F.lit(0.0)).alias("avg_amount"),
        F.coalesce(_ratio(p("loc1_u"), p("loc1_rows") * F.lit(LOC_SCALE)), F.lit(0.0)).alias("avg_loc1"),
        F.coalesce(_ratio(p("loc2_u"), p("loc2_rows") * F.lit(LOC_SCALE)), F.lit(0.0)).alias("avg_loc2"),
        F.coalesce(
            F.when(
                p("time_rows") >= 2,
                (p("max_time_u") - p("min_time_u")).cast("double") / ((p("time_rows") - 1) * F.lit(TIME_SCALE)).cast("double"),
            ),
            F.lit(0.0),
        ).alias("avg_time"),
        F.coalesce(p("last_limit"), F.lit(0)).alias("last_limit"),
    ]


def baselines(history: DataFrame) -> DataFrame:
    """``card_id`` + the five baseline values, for cards with normal rows."""
    parts = profile_parts(history)
    return parts.select("card_id", *baseline_columns())


def card_profile(history: DataFrame) -> DataFrame:
    """One row per card present in the history: normal row count and baseline
    (zeros when the card has no normal rows)."""
    cards = history.select("card_id").distinct()
    parts = profile_parts(history)
    joined = cards.join(parts, "card_id", "left")
    return joined.select(
        "card_id",
        F.coalesce(F.col("normal_rows"), F.lit(0)).cast("bigint").alias("normal_rows"),
        *baseline_columns(),
    )


def latest_limit(history: DataFrame) -> DataFrame:
    """Each card's limit on its most recent normal row (a row without a time
    counts as the most recent; a null limit gives 0) and that row's time."""
    n = with_units(normal_history(history))
    g = n.groupBy("card_id").agg(
        F.max(F.col("transaction_time").isNull()).alias("_null_latest"),
        F.max("transaction_time").alias("_max_time"),
        F.max_by(F.col("card_limit"), _latest_key()).alias("_limit"),
    )
    return g.select(
        "card_id",
        F.when(~F.col("_null_latest"), F.col("_max_time")).alias("last_time"),
        F.coalesce(F.col("_limit"), F.lit(0)).alias("last_limit"),
    )


def history_flag_mix(history: DataFrame) -> DataFrame:
    """Per card: all rows, normal (``'N'``), anomalous (``'Y'``) and other rows
    (null included), and the first and last non-null times."""
    flag = F.col("anomaly_flag")
    is_n = F.coalesce(flag == F.lit("N"), F.lit(False))
    is_y = F.coalesce(flag == F.lit("Y"), F.lit(False))
    return history.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_n).alias("normal_rows"),
        F.count_if(is_y).alias("anomalous_rows"),
        F.count_if(~is_n & ~is_y).alias("other_rows"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Gap between each normal history row and the card's previous normal row
    in time order (repeated rows count; equal times give 0).

    Skew-safe two-level scan: rows are ordered inside (card, UTC day) buckets,
    so a hot card is spread over many tasks; the first row of a bucket takes
    its predecessor from the last time of the card's previous non-empty bucket
    (a table of one row per card and day).
    """
    n = normal_history(history).where(F.col("transaction_time").isNotNull())
    n = n.select("card_id", "transaction_time", utc_day_of_epoch_ms(F.col("transaction_time")).alias("_day"))
    in_bucket = Window.partitionBy("card_id", "_day").orderBy("transaction_time")
    rows = n.withColumn("_prev", F.lag("transaction_time").over(in_bucket))
    bucket_last = n.groupBy("card_id", "_day").agg(F.max("transaction_time").alias("_last"))
    by_day = Window.partitionBy("card_id").orderBy("_day")
    bucket_prev = bucket_last.select("card_id", "_day", F.lag("_last").over(by_day).alias("_bucket_prev"))
    out = rows.join(bucket_prev, ["card_id", "_day"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_bucket_prev"))
    return out.where(prev.isNotNull()).select(
        "card_id",
        "transaction_time",
        prev.alias("prev_time"),
        (F.col("transaction_time") - prev).cast("decimal(18,4)").alias("gap_ms"),
    )


def daily_card_summary(history: DataFrame) -> DataFrame:
    """Per card and UTC day of ``transaction_time``: mergeable partial sums of
    the normal rows, so baselines can be carried forward range by range."""
    n = normal_history(history).where(F.col("transaction_time").isNotNull())
    both = F.col("location_1").isNotNull() & F.col("location_2").isNotNull()
    return n.groupBy("card_id", utc_day_of_epoch_ms(F.col("transaction_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("normal_rows"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_rows"),
        F.sum(F.when(both, F.col("location_1"))).alias("loc1_sum"),
        F.sum(F.when(both, F.col("location_2"))).alias("loc2_sum"),
        F.count_if(both).alias("loc_rows"),
        F.min("transaction_time").alias("min_time"),
        F.max("transaction_time").alias("max_time"),
    )


def baseline_as_of(history: DataFrame) -> DataFrame:
    """Each card's baseline as it stood at the start of every UTC day on which
    it has a history row: only normal rows from earlier days count.

    Per-(card, day) partial sums are accumulated over the card's earlier days;
    a card has at most one row per calendar day, so the running window is small.
    """
    timed = with_units(history.where(F.col("transaction_time").isNotNull()))
    timed = timed.withColumn("day", utc_day_of_epoch_ms(F.col("transaction_time")))
    is_n = F.coalesce(F.col("anomaly_flag") == F.lit(NORMAL_FLAG), F.lit(False))
    daily = timed.groupBy("card_id", "day").agg(
        F.count_if(is_n).alias("d_rows"),
        F.sum(F.when(is_n, F.col("amount_u"))).alias("d_amount_c"),
        F.count(F.when(is_n, F.col("amount_u"))).alias("d_amount_rows"),
        F.sum(F.when(is_n, F.col("loc1_u_row"))).alias("d_loc1_u"),
        F.count(F.when(is_n, F.col("loc1_u_row"))).alias("d_loc1_rows"),
        F.sum(F.when(is_n, F.col("loc2_u_row"))).alias("d_loc2_u"),
        F.count(F.when(is_n, F.col("loc2_u_row"))).alias("d_loc2_rows"),
        F.min(F.when(is_n, F.col("time_u_row"))).alias("d_min_t"),
        F.max(F.when(is_n, F.col("time_u_row"))).alias("d_max_t"),
        F.max_by(F.when(is_n, F.col("card_limit")), F.when(is_n, F.col("time_u_row"))).alias("d_last_l"),
    )
    before = Window.partitionBy("card_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    acc = daily.select(
        "card_id",
        "day",
        F.coalesce(F.sum("d_rows").over(before), F.lit(0)).alias("normal_rows"),
        F.sum("d_amount_c").over(before).alias("amount_c"),
        F.coalesce(F.sum("d_amount_rows").over(before), F.lit(0)).alias("amount_rows"),
        F.sum("d_loc1_u").over(before).alias("loc1_u"),
        F.coalesce(F.sum("d_loc1_rows").over(before), F.lit(0)).alias("loc1_rows"),
        F.sum("d_loc2_u").over(before).alias("loc2_u"),
        F.coalesce(F.sum("d_loc2_rows").over(before), F.lit(0)).alias("loc2_rows"),
        F.min("d_min_t").over(before).alias("min_time_u"),
        F.max("d_max_t").over(before).alias("max_time_u"),
        F.max_by("d_last_l", "d_max_t").over(before).alias("last_limit"),
    )
    acc = acc.withColumn("time_rows", F.col("normal_rows"))
    return acc.select("card_id", "day", F.col("normal_rows").cast("bigint").alias("normal_rows"), *baseline_columns())


# -- mergeable stored profile -------------------------------------------------

STORED_PROFILE_COLUMNS = [
    "card_id",
    "normal_rows",
    "amount_sum",
    "amount_rows",
    "loc1_sum",
    "loc2_sum",
    "loc_rows",
    "min_time",
    "max_time",
    "time_rows",
    "last_limit",
]


def stored_profile(history: DataFrame) -> DataFrame:
    """The stored, mergeable profile of normal rows: sums and counts per card,
    ``last_limit`` = limit at ``max_time`` (0 if null)."""
    n = normal_history(history)
    both = F.col("location_1").isNotNull() & F.col("location_2").isNotNull()
    last = F.max_by(F.col("card_limit"), F.col("transaction_time"))
    return n.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("normal_rows"),
        F.sum("amount").cast("decimal(25,2)").alias("amount_sum"),
        F.count("amount").alias("amount_rows"),
        F.sum(F.when(both, F.col("location_1"))).cast("decimal(20,6)").alias("loc1_sum"),
        F.sum(F.when(both, F.col("location_2"))).cast("decimal(20,6)").alias("loc2_sum"),
        F.count_if(both).alias("loc_rows"),
        F.min("transaction_time").alias("min_time"),
        F.max("transaction_time").alias("max_time"),
        F.count("transaction_time").alias("time_rows"),
        F.coalesce(last, F.lit(0)).alias("last_limit"),
    )


def merge_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two stored profiles by card (update or insert): sums and counts
    add, extremes combine, and ``last_limit`` follows the later ``max_time``."""
    o = old.alias("o")
    n = new.alias("n")
    j = o.join(n, F.col("o.card_id") == F.col("n.card_id"), "full_outer")

    def add(c: str) -> Column:
        a, b = F.col(f"o.{c}"), F.col(f"n.{c}")
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)

    newer = F.col("n.max_time").isNotNull() & (F.col("o.max_time").isNull() | (F.col("n.max_time") >= F.col("o.max_time")))
    return j.select(
        F.coalesce(F.col("o.card_id"), F.col("n.card_id")).alias("card_id"),
        add("normal_rows").alias("normal_rows"),
        add("amount_sum").cast("decimal(25,2)").alias("amount_sum"),
        add("amount_rows").alias("amount_rows"),
        add("loc1_sum").cast("decimal(20,6)").alias("loc1_sum"),
        add("loc2_sum").cast("decimal(20,6)").alias("loc2_sum"),
        add("loc_rows").alias("loc_rows"),
        F.least(F.col("o.min_time"), F.col("n.min_time")).alias("min_time"),
        F.greatest(F.col("o.max_time"), F.col("n.max_time")).alias("max_time"),
        add("time_rows").alias("time_rows"),
        F.when(F.col("o.card_id").isNull(), F.col("n.last_limit"))
        .when(F.col("n.card_id").isNull(), F.col("o.last_limit"))
        .when(newer, F.col("n.last_limit"))
        .otherwise(F.col("o.last_limit"))
        .alias("last_limit"),
    )
