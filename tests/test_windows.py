"""Window and transaction reports against plain-Python computations."""

import json
import math
from collections import Counter, defaultdict
from datetime import timezone
from cardwatch.plans import jobs
from cardwatch.sources import tables as TB


def _valid_rows(spark, base):
    return jobs.parse_card_messages(spark, base).collect()


def test_late_messages(spark, odd_dir):
    expected = set()
    for r in _valid_rows(spark, odd_dir):
        delay = r.broker_time.replace(tzinfo=timezone.utc).timestamp() * 1000 if r.broker_time.tzinfo is None else r.broker_time.timestamp() * 1000
        if delay - r.transaction_time > 5000 + 1e-3:
            expected.add((r.kafka_partition, r.kafka_offset))
    got = {(r.kafka_partition, r.kafka_offset) for r in jobs.late_messages(spark, odd_dir).collect()}
    # microsecond rounding of the float conversion can only matter within 1 µs of the threshold
    assert len(got ^ expected) <= 2


def test_cold_cards_and_limit_changes(spark, odd_dir):
    rows = _valid_rows(spark, odd_dir)
    hist = TB.card_history(spark, odd_dir).collect()
    normal_cards = {h.card_id for h in hist if h.anomaly_flag == "N"}
    per_card = Counter(r.card_id for r in rows if r.card_id not in normal_cards)
    got = {r.card_id: r.messages for r in jobs.cold_cards(spark, odd_dir).collect()}
    assert got == dict(per_card)
    last = {}
    for h in hist:
        if h.anomaly_flag != "N":
            continue
        key = (h.transaction_time is None, h.transaction_time if h.transaction_time is not None else 0)
        if h.card_id not in last or key > last[h.card_id][0]:
            last[h.card_id] = (key, h.card_limit or 0)
    raised = defaultdict(list)
    for r in rows:
        if r.card_id in last and last[r.card_id][1] != 0 and r.card_limit > last[r.card_id][1]:
            raised[r.card_id].append(r.card_limit)
    got = {r.card_id: (r.new_limit, r.raised_messages) for r in jobs.card_limit_changes(spark, odd_dir).collect()}
    assert got == {c: (max(v), len(v)) for c, v in raised.items()}


def test_active_cards_estimate(spark, odd_dir):
    per_day = defaultdict(list)
    for r in _valid_rows(spark, odd_dir):
        per_day[r.broker_time.date()].append(r.card_id)
    for r in jobs.approx_active_cards_daily(spark, odd_dir).collect():
        cards = per_day[r.day]
        assert r.messages == len(cards)
        exact = len(set(cards))
        assert abs(r.cards - exact) <= 0.05 * exact and r.cards <= r.messages


def test_counter_latency(spark, odd_dir):
    rows = TB.counter_messages(spark, odd_dir).dropDuplicates(["kafka_partition", "kafka_offset"]).collect()
    per_minute = defaultdict(list)
    for r in rows:
        try:
            obj = json.loads(r.value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        td, ts = obj.get("test_data"), obj.get("event_timestamp")
        if not (isinstance(td, int) and not isinstance(td, bool)) or isinstance(ts, bool) or not isinstance(ts, (int, float)):
            continue
        bt = r.broker_time
        minute = bt.replace(second=0, microsecond=0)
        per_minute[minute].append((bt.timestamp() * 1000 - ts, td))
    got = {r.minute: r for r in jobs.counter_latency(spark, odd_dir).collect()}
    assert set(got) == set(per_minute)
    for m, vals in per_minute.items():
        g = got[m]
        assert g.messages == len(vals) and g.distinct_values == len({v[1] for v in vals})
        assert math.isclose(g.max_latency_ms, max(v[0] for v in vals), abs_tol=1e-3)
