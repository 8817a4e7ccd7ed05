"""Alert monitoring jobs against a plain-Python reading of the alert topic."""

import json
import math
from collections import Counter

from cardwatch.plans import jobs
from cardwatch.sources import tables as TB


def _number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def usable_alerts(spark, base):
    rows = TB.alert_messages(spark, base).dropDuplicates(["kafka_partition", "kafka_offset"]).collect()
    out = []
    for r in rows:
        try:
            obj = json.loads(r.value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        ev = obj.get("event")
        if not (isinstance(obj.get("anomaly_name"), str) and isinstance(obj.get("anomaly"), str) and isinstance(ev, dict)):
            continue
        if not (_number(ev.get("amount")) and _number(ev.get("transaction_time"))):
            continue
        out.append((r, obj))
    return out


def test_unpack_matches_python(spark, odd_dir):
    expected = {(r.kafka_partition, r.kafka_offset): obj for r, obj in usable_alerts(spark, odd_dir)}
    got = {(r.kafka_partition, r.kafka_offset): r for r in jobs.unpack_alerts(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for k, obj in expected.items():
        g = got[k]
        assert g.anomaly_name == obj["anomaly_name"] and g.anomaly == obj["anomaly"]
        assert g.amount == float(obj["event"]["amount"])
        cid = obj["event"].get("card_id")
        assert g.card_id == (cid if isinstance(cid, int) and not isinstance(cid, bool) else None)
        for f in ("avg_amount", "last_limit", "avg_time", "avg_diffs", "max_diff", "avg_loc1", "avg_loc2"):
            v = obj.get(f)
            assert getattr(g, f) == (float(v) if _number(v) else None), f
        aw = obj.get("amounts_window")
        if isinstance(aw, list):
            assert g.amounts_window == [float(x) for x in aw]


def test_feeds_partition_usable_alerts(spark, odd_dir):
    a = jobs.anomaly_feed(spark, odd_dir).count()
    n = jobs.normal_feed(spark, odd_dir).count()
    assert a + n == len(usable_alerts(spark, odd_dir))


def test_top_cards_and_rates(spark, odd_dir):
    alerts = [obj for _, obj in usable_alerts(spark, odd_dir)]
    per_card = Counter()
    for a in alerts:
        cid = a["event"].get("card_id")
        if a["anomaly"] == "Y" and isinstance(cid, int) and not isinstance(cid, bool):
            per_card[cid] += 1
    ranked = sorted(per_card.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.card_id, r.anomalies) for r in jobs.top_alerted_cards(spark, odd_dir).orderBy("rank").collect()]
    assert got == ranked
    for r in jobs.anomaly_rate_by_card(spark, odd_dir).collect():
        assert math.isclose(r.rate, r.anomalies / r.alerts)


def test_quantiles_within_rank_band(spark, odd_dir):
    alerts = [obj for _, obj in usable_alerts(spark, odd_dir)]
    names = {r.anomaly_name for r in TB.anomaly_labels(spark, odd_dir).collect()}
    series = {}
    for a in alerts:
        s = a["anomaly_name"] if a["anomaly"] == "Y" else "none"
        if s in names:
            series.setdefault(s, []).append(float(a["event"]["amount"]))
    for r in jobs.approx_amount_quantiles_by_label(spark, odd_dir).collect():
        xs = sorted(series[r.anomaly_name])
        assert r.alerts == len(xs)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1
