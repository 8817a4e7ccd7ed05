"""Message parsing against a plain-Python strict JSON reader."""
from pyspark.sql import functions as F

from cardwatch.functions import jsonfields as J
from cardwatch.functions.timeparts import ms_to_timestamp
from cardwatch.operators import messages as M
from cardwatch.sources import tables as TB

# Made-up message values covering the odd cases of the topic.
ODD_VALUES = [
    '{"card_id": 1, "user_id": 2, "location_1": 1.5, "location_2": -2, "amount": 10, "card_limit": 100, "transaction_time": 1740787285632.25}',
    '{"card_id": 1, "user_id": 2, "location_1": 1.5, "location_2": -2, "amount": 10, "card_limit": 100.0, "transaction_time": 1}',
    '{"card_id": 1, "user_id": 2, "location_1": 1.5, "location_2": -2, "amount": "10", "card_limit": 100, "transaction_time": 1}',
    '{"card_id": 1, "user_id": 2, "location_1": 1.5, "location_2": -2, "amount": true, "card_limit": 100, "transaction_time": 1}',
    '{"card_id": 1, "user_id": 2, "location_1": [1], "location_2": -2, "amount": 1, "card_limit": 100, "transaction_time": 1}',
    '{"card_id": 1, "user_id": 2, "location_1": 1, "location_2": {"a": 1}, "amount": 1, "card_limit": 100, "transaction_time": 1}',
    '{"card_id": 1, "user_id": 2, "location_1": 1, "location_2": 2, "amount": NaN, "card_limit": 100, "transaction_time": 1}',
    '{"card_id": 1, "user_id": 2, "location_1": 1, "location_2": 2, "amount": Infinity, "card_limit": 100, "transaction_time": 1}',
    '{"card_id": 1, "user_id": 2, "location_1": 1, "location_2": 2, "card_limit": 100, "transaction_time": 1}',
    '{"card_id": 1, "user_id": 2, "location_1": null, "location_2": 2, "amount": 1, "card_limit": 100, "transaction_time": 1}',
    '{"card_id": 99999999999, "user_id": 2, "location_1": 1, "location_2": 2, "amount": 1, "card_limit": 100, "transaction_time": 1}',
    '{"card_id": 1, "user_id": 2, "location_1": 1, "location_2": 2, "amount": 1.5e2, "card_limit": 100, "transaction_time": 1, "ocation_1": 5}',
    '{"card_id": 1, "user_id": 2',
    "ping",
    "   ",
    "",
    None,
    "[1, 2]",
    "null",
    '"text"',
    "12",
]


def test_every_message_is_valid_or_quarantined_once(spark, odd_dir):
    raw = TB.tx_messages(spark, odd_dir)
    valid = M.parse_card_messages(raw).select("kafka_partition", "kafka_offset")
    bad = M.quarantine_card_messages(raw).select("kafka_partition", "kafka_offset")
    keys = raw.select("kafka_partition", "kafka_offset").distinct()
    assert valid.count() + bad.count() == keys.count()
    assert valid.intersect(bad).count() == 0
    daily = M.message_quality_daily(raw).agg(F.sum("messages")).first()[0]
    assert daily == keys.count()


def test_values_equal_the_json_numbers(spark, odd_dir):
    import json

    raw = TB.tx_messages(spark, odd_dir)
    values = {(r.kafka_partition, r.kafka_offset): r.value for r in raw.collect()}
    for r in M.parse_card_messages(raw).collect():
        obj = json.loads(values[(r.kafka_partition, r.kafka_offset)])
        assert (r.card_id, r.user_id, r.card_limit) == (obj["card_id"], obj["user_id"], obj["card_limit"])
        for k in ("amount", "location_1", "location_2", "transaction_time"):
            assert getattr(r, k) == float(obj[k])


def test_whole_text_must_be_one_value(spark):
    good = ['{"a": 1}', ' {"a": [1, 2]} \n', '{"a": "]"}']
    bad = ['{"a": 1} {"a": 2}', '{"a": 1} junk }', "12 abc", '{"a": 1}] x', '{"a": 1}} x', '{"a": 1}, null', "1],[2", "", '{"a": 1']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", J.parse_strict(F.col("t")).isNotNull())
    assert {t for t, ok in df.collect() if ok} == set(good)


def test_ids_in_plain_digits(spark):
    values = {"1e3": "1000", "1e25": "1" + "0" * 25, "12.50": "12.5", "7": "7", '"x1"': "x1", "100": "100"}
    df = spark.createDataFrame([('{"id": ' + v + "}", t) for v, t in values.items()], "j string, due string")
    assert all(r[0] == r[1] for r in df.select(J.plain_text(J.parse_strict(F.col("j")), "id"), "due").collect())


def test_times_up_to_the_year_9999(spark):
    df = spark.createDataFrame([(253402300799999.0,), (253402300800000.0,), (1e14,)], "ms double").select(F.unix_millis(ms_to_timestamp(F.col("ms"))))
    assert [r[0] for r in df.collect()] == [253402300799999, None, 10**14]


def test_rejected_messages_are_stored_in_quarantine(spark, odd_dir, scratch):
    raw = TB.tx_messages(spark, odd_dir)
    valid, rejected = M.route_card_messages(raw, f"{scratch}/messages")
    for stored, direct in ((valid, M.parse_card_messages(raw)), (rejected, M.quarantine_card_messages(raw))):
        assert stored.columns == direct.columns
        rows = sorted(stored.collect(), key=str)
        assert rows and rows == sorted(direct.collect(), key=str)


def test_messages_without_a_card_are_spread(spark):
    rows = spark.range(5000).selectExpr("0 AS kafka_partition", "id AS kafka_offset", "IF(id < 10, 7, NULL) AS card_id")
    spread = M.spread_invalid(rows).groupBy("card_id").count().collect()
    assert {r["card_id"]: r["count"] for r in spread}[7] == 10
    assert max(r["count"] for r in spread) < 50
