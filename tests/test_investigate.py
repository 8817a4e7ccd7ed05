"""Completeness, journeys, missed bursts and incidents against plain-Python readings of their definitions."""

import json
import math
from collections import Counter, defaultdict

import pytest

from cardwatch.operators import investigate as V
from cardwatch.plans import jobs

TOPICS = ("card_tx_messages", "alert_messages", "counter_messages")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_topic_completeness(spark, folder, monkeypatch):
    monkeypatch.setattr(V, "OFFSET_BLOCK", 7)
    expected = set()
    for topic in TOPICS:
        parts = defaultdict(Counter)
        for r in spark.read.parquet(f"{folder}/{topic}.parquet").select("kafka_partition", "kafka_offset").collect():
            parts[r[0]][r[1]] += 1
        for part, seen in parts.items():
            missing = [o for o in range(min(seen), max(seen)) if o not in seen]
            runs = sum(o - 1 in seen for o in missing)
            expected.add((topic, part, min(seen), max(seen), len(seen), seen.total() - len(seen), len(missing), runs))
    assert {tuple(r) for r in jobs.topic_completeness(spark, folder).collect()} == expected


def km(a, b):
    a1, a2, b1, b2 = (math.radians(x) for x in (*a, *b))
    dot = math.sin(a1) * math.sin(b1) + math.cos(a1) * math.cos(b1) * math.cos(b2 - a2)
    return 6371 * math.acos(max(-1, min(1, dot)))


def bursts(found):
    """(rule, key) of every message in a burst that its fixed window does not hold."""
    rules = {"freq": (10, lambda a: 0), "micro": (3, lambda a: 0 if a <= 1 else None), "rounded": (3, lambda a: 0 if a % 100 == 0 else None), "identical": (3, lambda a: a)}
    out = set()
    for rule, (least, of) in rules.items():
        groups = defaultdict(list)
        for key, us, card, amount in found:
            if of(amount) is not None:
                groups[card, of(amount)].append((us, key))
        for rows in groups.values():
            rows.sort()
            held = Counter(us // 10_000_000 for us, _ in rows)
            for start, _ in rows:
                span = [x for x in rows if start <= x[0] < start + 10_000_000]
                if len(span) >= least:
                    out |= {(rule, key) for us, key in span if held[us // 10_000_000] < least}
    return out


def test_bursts_at_every_border(spark):
    """Made-up messages, three a second, over several blocks of windows."""
    rows = [((0, i), i * 330_000 + (i * 7919 % 13) * 100_000, i % 3, float((1, 100, 7, 8, 250, 0.5)[i * 7919 % 101 % 6])) for i in range(5000)]
    data = [(*key, card, us, amount) for key, us, card, amount in rows]
    tx = spark.createDataFrame(data, "kafka_partition int, kafka_offset long, card_id int, us long, amount double").selectExpr("*", "timestamp_micros(us) AS broker_time")
    expected = bursts(rows)
    assert {rule for rule, _ in expected} == {"freq", "micro", "rounded", "identical"} and {(r.rule, (r.kafka_partition, r.kafka_offset)) for r in V.missed_bursts(tx).collect()} == expected


def test_alert_incidents(spark, folder):
    number = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    used = {}
    for r in spark.read.parquet(f"{folder}/alert_messages.parquet").collect():
        try:
            a = json.loads(r.value or "")
        except ValueError:
            continue
        e = a.get("event") if isinstance(a, dict) else None
        if isinstance(e, dict) and a.get("anomaly") == "Y" and isinstance(a.get("anomaly_name"), str) and all(type(e.get(k)) is int for k in ("card_id", "user_id")) and number(e.get("amount")) and number(e.get("transaction_time")):
            used[r.kafka_partition, r.kafka_offset] = (e["user_id"], float(e["transaction_time"]), e["card_id"], a["anomaly_name"], float(e["amount"]))
    incidents = []
    for x in sorted(used.values()):
        if not incidents or incidents[-1][-1][0] != x[0] or x[1] - incidents[-1][-1][1] > 86400000:
            incidents.append([])
        incidents[-1].append(x)
    expected = sorted((i[0][0], i[0][1], i[-1][1], len(i), len({x[2] for x in i}), sorted({x[3] for x in i}), max(x[4] for x in i)) for i in incidents)
    assert sorted(tuple(r) for r in jobs.alert_incidents(spark, folder).collect()) == expected
