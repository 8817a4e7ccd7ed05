"""The ten detection rules and the one-label-per-row classifier.

Input rows carry :func:`cardwatch.operators.windows.row_features` and a
baseline (``avg_amount``, ``avg_loc1``, ``avg_loc2``, ``avg_time``,
``last_limit``). Window rules (``freq``, ``micro``, ``card_copy``,
``rounded``) hold for every row of a window; the others are *sticky*: they
hold from the first matching row to the end of its window. Sticky rules that
depend on the baseline are evaluated on running extremes of the rows so far,
which is exact: e.g. "some earlier row had ``amount > 5 * avg``" is
"the running maximum amount is ``> 5 * avg``".

Every flag is a plain column expression, so labelling is a narrow projection
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CONFIG, NORMAL_LABEL, RULES, DetectorConfig, label_of


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def baseline_flags(cfg: DetectorConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The four baseline-dependent sticky rules as columns."""
    avg_amount, avg1, avg2 = F.col("avg_amount"), F.col("avg_loc1"), F.col("avg_loc2")
    last_limit = F.col("last_limit")
    geo_reach = F.lit(cfg.geo_degrees)
    return {
        "limit_change": _false_if_null((last_limit != F.lit(0)) & (F.col("run_max_raise_limit") > last_limit)),
        "close_to_limit": _false_if_null(
            (F.col("n") >= F.lit(cfg.close_min_rows))
            & (F.col("avg_diffs") < F.lit(cfg.close_pace_share) * F.col("avg_time"))
            & F.col("run_near_limit")
        ),
        "geo": _false_if_null(
            (avg1 != F.lit(0.0))
            & (avg2 != F.lit(0.0))
            & (
                ((F.col("run_max_loc1") - avg1) > geo_reach)
                | ((avg1 - F.col("run_min_loc1")) > geo_reach)
                | ((F.col("run_max_loc2") - avg2) > geo_reach)
                | ((avg2 - F.col("run_min_loc2")) > geo_reach)
            )
        ),
        "value": _false_if_null((avg_amount > F.lit(0.0)) & (F.col("run_max_amount") > F.lit(cfg.value_factor) * avg_amount)),
    }


def with_rule_flags(rows: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the four baseline-dependent flags (the other six come with the features)."""
    flags = baseline_flags(cfg)
    return rows.select(*[c for c in rows.columns if c not in flags], *[v.alias(k) for k, v in flags.items()])


def label_column() -> Column:
    """The alert name: the first rule that holds, in priority order, else ``none``."""
    expr = None
    for rule in RULES:
        expr = (F.when(F.col(rule), F.lit(label_of(rule))) if expr is None else expr.when(F.col(rule), F.lit(label_of(rule))))
    return expr.otherwise(F.lit(NORMAL_LABEL))


def classify(rows: DataFrame, cfg: DetectorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the ten flags, ``anomaly_name`` and ``anomaly`` (``Y``/``N``)."""
    flagged = with_rule_flags(rows, cfg)
    named = flagged.withColumn("anomaly_name", label_column())
    return named.withColumn("anomaly", F.when(F.col("anomaly_name") == F.lit(NORMAL_LABEL), F.lit("N")).otherwise(F.lit("Y")))


def rule_hits(classified: DataFrame, rule: str) -> DataFrame:
    """Rows whose flag for ``rule`` holds (whatever their final label)."""
    return classified.where(F.col(rule)).select("kafka_partition", "kafka_offset", "card_id", "window_start")
