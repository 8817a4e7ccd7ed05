"""The command-line runner lists the jobs and writes a job's result."""

import os

from cardwatch.__main__ import main


def test_writes_the_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "profile")
    assert main(["card_profile", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(small_dir, "card_history.parquet")).select("card_id").distinct().count()
