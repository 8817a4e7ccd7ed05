"""Alert envelopes, history rows, exports, idempotent appends and injection."""

import json
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.operators import inject as I
from cardwatch.plans import jobs
from cardwatch.sources import tables as TB


def test_export_messages_round_trip(spark, odd_dir):
    hist = TB.card_history(spark, odd_dir)
    rows = hist.collect()
    out = jobs.export_card_messages(spark, odd_dir).collect()
    assert len(out) == len(rows)
    got = Counter((r.key, json.dumps(json.loads(r.value, parse_float=Decimal), sort_keys=True, default=str)) for r in out)
    cols = ["card_id", "user_id", "location_1", "location_2", "amount", "card_limit", "transaction_time"]
    expected = Counter(
        (str(r.card_id), json.dumps({c: (None if r[c] is None else (Decimal(r[c]) if isinstance(r[c], Decimal) else r[c])) for c in cols}, sort_keys=True, default=str))
        for r in rows
    )
    assert got == expected


def test_bursts_have_their_sizes_and_shapes(spark, small_dir):
    injected = I.inject_anomalies(I.history_traffic(TB.card_history(spark, small_dir)), rate_percent=30)
    sizes = {r.scenario: r.n for r in injected.where("scenario > 0").groupBy("scenario", "seq").count().groupBy("scenario").agg(F.max("count").alias("n")).collect()}
    assert all(n == 1 for n in sizes.values())  # every (scenario, seq) is one row
    per_burst = injected.where("scenario > 0").groupBy("scenario", "card_id", F.expr("seq div 16")).count()
    got = {r.scenario: r["max(count)"] for r in per_burst.groupBy("scenario").agg(F.max("count")).collect()}
    for k, (_, rows) in I.SCENARIOS.items():
        assert got[k] == rows
    micro = injected.where("scenario = 7").select("amount").collect()
    assert all(r.amount <= 1 for r in micro)
    assert injected.select("card_id", "seq").distinct().count() == injected.count()


def test_scenarios_are_equally_likely_and_no_row_is_lost(spark, mid_dir):
    history = TB.card_history(spark, mid_dir)
    injected = I.inject_anomalies(I.history_traffic(history), rate_percent=30)
    bursts = {r.scenario: r["count"] for r in injected.where("burst_position = 0").groupBy("scenario").count().collect()}
    assert sum(bursts.values()) == history.count()
    planted = [bursts[k] for k in I.SCENARIOS]
    assert min(planted) > 0.7 * sum(planted) / len(planted) and max(planted) < 1.3 * sum(planted) / len(planted)


def test_planted_scenarios_are_detected(spark, small_dir):
    out = jobs.inject_and_detect(spark, small_dir)
    planted = out.where("scenario > 0").agg(F.sum("rows")).first()[0]
    matched = out.where("scenario > 0 and matches").agg(F.sum("rows")).first()[0] or 0
    assert planted > 0 and matched / planted > 0.5


def test_injection_is_deterministic(spark, small_dir):
    a = jobs.inject_anomalies(spark, small_dir)
    b = jobs.inject_anomalies(spark, small_dir)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_rule_overlap_and_window_summary_are_consistent(spark, small_dir):
    labelled = jobs.detect_snapshot(spark, small_dir)
    counts = {r.anomaly_name: r["count"] for r in labelled.groupBy("anomaly_name").count().collect()}
    for r in jobs.rule_overlap(spark, small_dir).collect():
        assert r.labelled == counts.get(f"{r.rule}_anomaly_flag", 0)
        assert r.flagged == r.labelled + r.masked
    summary = jobs.window_label_summary(spark, small_dir)
    assert summary.where(~F.col("normal_prefix")).count() == 0
    assert summary.agg(F.sum("n")).first()[0] == labelled.count()
