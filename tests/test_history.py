"""History jobs against their SQL oracles in DuckDB, and their laws."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cardwatch.operators import profile as P
from cardwatch.plans import jobs, oracles
from cardwatch.sources import tables as TB

CASES = {
    "normal_history": oracles.NORMAL_HISTORY_SQL,
    "history_flag_mix": oracles.HISTORY_FLAG_MIX_SQL,
    "card_profile": oracles.CARD_PROFILE_SQL,
    "latest_limit": oracles.LATEST_LIMIT_SQL,
    "history_gaps": oracles.HISTORY_GAPS_SQL,
    "daily_card_summary": oracles.DAILY_CARD_SUMMARY_SQL,
}


def _norm(v):
    if hasattr(v, "is_finite"):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr([round(x, 6) if isinstance(x, float) else x for x in r]))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_oracle(spark, odd_dir, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW card_history AS SELECT * FROM read_parquet('{os.path.join(odd_dir, 'card_history.parquet')}')")
    expected = _rows(con.execute(CASES[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, odd_dir).collect())
    if name in ("latest_limit", "card_profile"):
        # ties on the latest time may pick any of the tied rows' limits
        got = [g[:-1] for g in got]
        expected = [e[:-1] for e in expected]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)


def test_gaps_telescope(spark, odd_dir):
    gaps = jobs.history_gaps(spark, odd_dir).groupBy("card_id").agg(F.sum("gap_ms").alias("s"))
    n = P.normal_history(TB.card_history(spark, odd_dir)).where(F.col("transaction_time").isNotNull())
    span = n.groupBy("card_id").agg((F.max("transaction_time") - F.min("transaction_time")).alias("span"))
    j = span.join(gaps, "card_id", "left").where(F.coalesce(F.col("s"), F.lit(0)) != F.col("span"))
    assert j.count() == 0


def test_profile_upsert_equals_one_pass(spark, odd_dir):
    merged = jobs.profile_upsert(spark, odd_dir)
    whole = P.stored_profile(TB.card_history(spark, odd_dir))
    cols = [c for c in P.STORED_PROFILE_COLUMNS if c != "last_limit"]
    assert merged.select(*cols).exceptAll(whole.select(*cols)).count() == 0
    assert whole.select(*cols).exceptAll(merged.select(*cols)).count() == 0


def test_baseline_as_of_matches_python(spark, odd_dir):
    from collections import defaultdict
    from datetime import date, timedelta
    from fractions import Fraction

    rows = [r for r in TB.card_history(spark, odd_dir).collect() if r.transaction_time is not None]
    by_card = defaultdict(list)
    for r in rows:
        by_card[r.card_id].append(r)
    got = {(r.card_id, r.day): r for r in jobs.baseline_as_of(spark, odd_dir).collect()}
    assert len(got) == len({(r.card_id, date(1970, 1, 1) + timedelta(days=int(r.transaction_time // 86400000))) for r in rows})
    for (card, day), g in list(got.items())[:400]:
        start = (day - date(1970, 1, 1)).days * 86400000
        prior = [r for r in by_card[card] if r.anomaly_flag == "N" and r.transaction_time < start]
        amounts = [r.amount for r in prior if r.amount is not None]
        exp = float(Fraction(sum(amounts)) / len(amounts)) if amounts else 0.0
        assert g.normal_rows == len(prior)
        assert math.isclose(g.avg_amount, exp, rel_tol=1e-12, abs_tol=1e-12)


def test_baseline_lookup_zero_for_cold_cards(spark, small_dir):
    out = jobs.baseline_lookup(spark, small_dir)
    cold = jobs.cold_cards(spark, small_dir).select("card_id")
    z = out.join(cold, "card_id").where((F.col("avg_amount") != 0) | (F.col("last_limit") != 0))
    assert z.count() == 0
