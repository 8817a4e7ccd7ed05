"""Physical-plan properties the jobs rely on at scale."""

from cardwatch.operators import detect as D
from cardwatch.operators import messages as M
from cardwatch.plans import jobs
from cardwatch.sources import tables as TB
from cardwatch.streaming import ingest as IN


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_snapshot_shuffles_the_topic_once_by_card_and_window(spark, small_dir):
    plan = _plan(jobs.detect_snapshot(spark, small_dir))
    window_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(card_id" in line and "window_start" in line]
    assert len(window_exchanges) == 1


def test_profile_filter_and_columns_reach_the_scan(spark, small_dir):
    df = jobs.card_profile(spark, small_dir)
    lines = _formatted(df).splitlines()
    pushed = [i for i, line in enumerate(lines) if line.startswith("PushedFilters:") and "EqualTo(anomaly_flag,N)" in line]
    assert pushed
    schema = lines[pushed[0] + 1]
    assert schema.startswith("ReadSchema") and "user_id" not in schema
    plan = _plan(df)
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_replay_folds_without_an_extra_sort(spark, small_dir):
    plan = _plan(jobs.detect_replay(spark, small_dir))
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "MapInPandas" in line)
    window = next(i for i in range(at, len(lines)) if "Window " in lines[i] or "Window[" in lines[i])
    assert not any("Sort [" in line for line in lines[at:window])


def test_replay_of_a_large_topic_parses_it_once(spark, small_dir):
    tx = M.parsed_rows(TB.tx_messages(spark, small_dir))
    plan = _plan(D.replay(tx, TB.card_history(spark, small_dir), most_rows=600))  # fewer than the topic has, more than a card has
    assert "MapInPandas" in plan and "parseJson" not in plan


def test_snapshot_spreads_a_card_over_its_windows_after_the_join(spark, small_dir):
    lines = _plan(jobs.detect_snapshot(spark, small_dir)).splitlines()
    spread = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(card_id" in line and "window_start" in line)
    assert spread < next(i for i, line in enumerate(lines) if "Join" in line)


def test_ingest_finds_the_type_of_each_field_once(spark, small_dir):
    rows = IN.typed_transactions(TB.tx_messages(spark, small_dir))
    # once for each of the seven fields; the message's own type has a test of its own
    assert _plan(rows).count("schemaOfVariant(variant_get(") == 7
