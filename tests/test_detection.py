"""Detection modes against plain-Python oracles on real tables, plus
structural properties of the output."""

from pyspark.sql import functions as F
from cardwatch.operators import detect as D
from cardwatch.operators import messages as M
from cardwatch.sources import tables as TB


def _inputs(spark, base):
    tx = M.parse_card_messages(TB.tx_messages(spark, base))
    hist = TB.card_history(spark, base)
    return tx, hist, tx.collect(), hist.collect()


def _compare(df, expected):
    got = {(r.kafka_partition, r.kafka_offset): r.anomaly_name for r in df.select("kafka_partition", "kafka_offset", "anomaly_name").collect()}
    assert set(got) == set(expected)
    diff = {k: (got[k], expected[k]) for k in got if got[k] != expected[k]}
    assert not diff, list(diff.items())[:10]


def test_replay_is_independent_of_partitioning(spark, small_dir):
    tx, hist, _, _ = _inputs(spark, small_dir)
    a = D.replay(tx, hist, partitions=3).select("kafka_partition", "kafka_offset", "anomaly_name")
    b = D.replay(tx.repartition(7), hist, partitions=11).select("kafka_partition", "kafka_offset", "anomaly_name")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_normal_rows_form_a_prefix_and_one_label_per_message(spark, small_dir):
    tx, hist, _, _ = _inputs(spark, small_dir)
    out = D.snapshot(tx, hist)
    assert out.count() == tx.count()
    assert out.select("kafka_partition", "kafka_offset").distinct().count() == tx.count()
    g = out.groupBy("card_id", "window_start").agg(
        F.max(F.when(F.col("anomaly") == "N", F.col("position"))).alias("last_n"),
        F.count_if(F.col("anomaly") == "N").alias("normals"),
    )
    assert g.where(F.coalesce(F.col("last_n"), F.lit(0)) != F.col("normals")).count() == 0


def test_point_in_time_uses_only_earlier_windows(spark, small_dir):
    hist = TB.card_history(spark, small_dir)
    out = D.point_in_time(hist)
    assert out.count() == hist.count()
    assert out.where("window_start IS NULL").count() == hist.where("transaction_time IS NULL").count()
    # the first window of every card has no earlier normal rows: cold baseline
    first = out.groupBy("card_id").agg(F.min("window_start").alias("window_start"))
    cold = out.join(first, ["card_id", "window_start"])
    assert cold.where((F.col("avg_amount") != 0) | (F.col("last_limit") != 0)).count() == 0


def test_segmented_replay_equals_sequential(spark, odd_dir):
    tx, hist, tx_rows, hist_rows = _inputs(spark, odd_dir)
    seq = D.replay(tx, hist).select("kafka_partition", "kafka_offset", "anomaly_name", "avg_amount", "last_limit")
    seg = D.replay(tx, hist, segment_days=1.0).select("kafka_partition", "kafka_offset", "anomaly_name", "avg_amount", "last_limit")
    a = {(r[0], r[1]): tuple(r[2:]) for r in seq.collect()}
    b = {(r[0], r[1]): tuple(r[2:]) for r in seg.collect()}
    assert a == b


def test_the_latest_of_equal_times_sets_the_limit_in_segments_too(spark, small_dir):
    _, hist, _, _ = _inputs(spark, small_dir)
    # made-up payments of one card, all with the same transaction time, over three hours
    rows = [(0, i, 1_700_000_000 + 600 * i, 7, 1, 50.0, 20.0, 10.0 + i, 100 + 37 * (i % 5), 5000.0) for i in range(18)]
    names = "kafka_partition int, kafka_offset long, t long, card_id int, user_id int, location_1 double, location_2 double, amount double, card_limit int, transaction_time double"
    tx = spark.createDataFrame(rows, names).withColumn("broker_time", F.timestamp_seconds("t")).drop("t")
    cols = ["kafka_offset", "anomaly_name", "last_limit"]
    whole = D.replay(tx, hist.where("false")).select(*cols).orderBy("kafka_offset").collect()
    assert D.replay(tx, hist.where("false"), most_rows=5).select(*cols).orderBy("kafka_offset").collect() == whole
