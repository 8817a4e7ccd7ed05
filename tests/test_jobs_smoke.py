"""Every named batch job runs on the small tables and gives its columns."""

import inspect

import pytest

from cardwatch.plans import jobs

INPUT_HELPERS = {"valid_messages", "history", "usable_alerts", "labels"}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in INPUT_HELPERS
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert df.columns
    assert df.count() >= 0
    assert len(set(df.columns)) == len(df.columns)
