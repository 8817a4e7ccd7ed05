"""Rule vectors worked out by hand from the rule definitions.

Each case is one card; rows are made up for the test. Single-window cases
run with a fixed baseline through both the Spark expressions and the Python
window classifier; multi-window cases run the closed-loop detector from a
cold start.
"""

from datetime import datetime, timezone
import pytest
from pyspark.sql import functions as F
from cardwatch.operators import detect as D
from cardwatch.operators import rules as R

T0 = int(datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp() * 1_000_000)
BASE = (100.0, 50.0, 20.0, 7500.0, 1500)
COLD = (0.0, 0.0, 0.0, 0.0, 0)

SCHEMA = (
    "kafka_partition int, kafka_offset bigint, broker_time timestamp, card_id int, user_id int, "
    "location_1 double, location_2 double, amount double, card_limit int, transaction_time double, event_time timestamp"
)


def row(amount=100.0, limit=1500, loc1=50.0, loc2=20.0, t=0.0):
    return dict(amount=amount, limit=limit, loc1=loc1, loc2=loc2, t=t)


SINGLE = {
    1: ([row()], BASE, ["none"]),
    2: ([row(500)], BASE, ["none"]),
    3: ([row(100), row(1000), row(90)], BASE, ["none", "value", "value"]),
    4: ([row(1500)], BASE, ["value"]),
    5: ([row(1501)], BASE, ["limit"]),
    6: ([row(1000), row(1501), row(90)], BASE, ["value", "limit", "limit"]),
    7: ([row(loc1=52.0)], BASE, ["none"]),
    8: ([row(loc1=52.5)], BASE, ["geo"]),
    9: ([row(loc2=90.0)], (100.0, 0.0, 20.0, 7500.0, 1500), ["none"]),
    10: ([row(150)] * 10, BASE, ["freq"] * 10),
    11: ([row(150)] * 9, BASE, ["identical"] * 9),
    12: ([row(1499), row(1498.99), row(1498.98), row(1498.97)], BASE, ["close_to_limit"] * 4),
    13: ([row(1499), row(1498.99), row(1498.98), row(1498.97)], COLD, ["none"] * 4),
    14: ([row(1499, t=0), row(1498, t=2500), row(1497, t=5000)], BASE, ["value"] * 3),
    15: ([row(loc2=20.0), row(loc2=24.0)], BASE, ["card_copy"] * 2),
    16: ([row(loc2=20.0), row(loc2=16.0)], BASE, ["none", "geo"]),
    17: ([row(100), row(0.99), row(0.98), row(1)], BASE, ["micro"] * 4),
    18: ([row(0), row(0), row(0)], BASE, ["micro"] * 3),
    19: ([row(a) for a in (300, 400, 500, 600, 700)], BASE, ["rounded"] * 5),
    20: ([row(100)] * 3, BASE, ["rounded"] * 3),
    21: ([row(a) for a in (90, 250, 250, 250, 80)], BASE, ["none"] + ["identical"] * 4),
    22: ([row(100), row(2850, limit=3000)], BASE, ["none", "limit_change"]),
    23: ([row(1501)], COLD, ["limit"]),
    24: ([row(1499, t=9000), row(90, t=20000), row(80, t=0)], BASE, ["close_to_limit"] * 3),
}

MULTI = {
    25: ([[row(100)], [row(1000)], [row(600)]], [["none"], ["value"], ["value"]]),
    26: ([[row(100)], [row(1000), row(90)], [row(490)]], [["none"], ["value", "value"], ["none"]]),
    27: ([[row(1400)], [row(1450)]], [["none"], ["none"]]),
    28: ([[row(loc1=50.0)], [row(loc1=55.0)], [row(loc1=55.0)]], [["none"], ["geo"], ["geo"]]),
    29: ([[row(100)], [row(100, limit=3000)], [row(2850, limit=3000)]], [["none"], ["none"], ["value"]]),
}


def full(label):
    return label if label == "none" else f"{label}_anomaly_flag"


def to_rows(card, windows):
    out = []
    offset = 0
    for w, rows in enumerate(windows):
        for p, r in enumerate(rows):
            ts = datetime.fromtimestamp((T0 + w * 10_000_000 + p * 1000) / 1e6, tz=timezone.utc)
            out.append((0, card * 1000 + offset, ts, card, 1, r["loc1"], r["loc2"], float(r["amount"]), r["limit"], float(r["t"]), ts))
            offset += 1
    return out


def labels_of(df):
    rows = df.orderBy("card_id", "kafka_offset").select("card_id", "anomaly_name").collect()
    got = {}
    for r in rows:
        got.setdefault(r.card_id, []).append(r.anomaly_name)
    return got


def test_single_window_vectors_spark(spark):
    data, bases = [], []
    for card, (rows, base, _) in SINGLE.items():
        data += to_rows(card, [rows])
        bases.append((card, *base))
    tx = spark.createDataFrame(data, SCHEMA)
    base_df = spark.createDataFrame(bases, "card_id int, avg_amount double, avg_loc1 double, avg_loc2 double, avg_time double, last_limit int")
    got = labels_of(R.classify(D.attach_baseline(D.features(tx), base_df)))
    for card, (_, _, expected) in SINGLE.items():
        assert got[card] == [full(x) for x in expected], card


def test_multi_window_vectors_closed_loop(spark):
    data = []
    for card, (windows, _) in MULTI.items():
        data += to_rows(card, windows)
    tx = spark.createDataFrame(data, SCHEMA)
    empty = spark.createDataFrame([], "card_id int, user_id int, location_1 decimal(10,6), location_2 decimal(10,6), amount decimal(15,2), card_limit int, transaction_time decimal(17,4), anomaly_flag string")
    out = D.replay(tx, empty)
    got = labels_of(out)
    for card, (_, expected) in MULTI.items():
        assert got[card] == [full(x) for w in expected for x in w], card
    # the fold's normal rows are exactly the rows the expressions label none
    assert out.where((F.col("anomaly") == "N") != F.col("fold_normal")).count() == 0


def test_window_boundary_splits_burst(spark):
    # 0.5 at 9998, 9999 and 10000 ms after an epoch-aligned start: two windows
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    data = []
    for i, ms in enumerate((9998, 9999, 10000)):
        ts = datetime.fromtimestamp(base.timestamp() + ms / 1000, tz=timezone.utc)
        data.append((0, i, ts, 30, 1, 50.0, 20.0, 0.5, 1500, float(ms), ts))
    tx = spark.createDataFrame(data, SCHEMA)
    empty = spark.createDataFrame([], "card_id int, user_id int, location_1 decimal(10,6), location_2 decimal(10,6), amount decimal(15,2), card_limit int, transaction_time decimal(17,4), anomaly_flag string")
    out = D.replay(tx, empty).orderBy("kafka_offset").collect()
    assert [r.anomaly_name for r in out] == ["none"] * 3
    assert [r.n for r in out] == [2, 2, 1]
