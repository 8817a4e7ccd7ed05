"""Run a named job and write its result as parquet.

    python -m cardwatch <job> <table_folder> <output_folder> [--master local[8]]
    python -m cardwatch --list

Batch jobs come from ``cardwatch.plans.jobs``, streaming jobs from
``cardwatch.streaming.jobs`` (run to the end of the available input).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cardwatch.plans import jobs as batch_jobs
from cardwatch.streaming import jobs as stream_jobs

INPUT_HELPERS = {"valid_messages", "history", "usable_alerts", "labels"}
STREAMING = {"detect_stream", "detect_stream_event_time", "ingest_card_messages", "ingest_counter_messages", "monitor_alerts", "stream_window_counts"}


def available() -> dict:
    found = {
        name: fn
        for name, fn in inspect.getmembers(batch_jobs, inspect.isfunction)
        if fn.__module__ == batch_jobs.__name__ and not name.startswith("_") and name not in INPUT_HELPERS
    }
    found.update({name: getattr(stream_jobs, name) for name in STREAMING})
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardwatch", description="Run a card-anomaly job on a folder of parquet tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available()
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.tables or not args.output:
        parser.error("give a job from --list, a table folder and an output folder")

    from pyspark.sql import SparkSession

    from cardwatch.session import RECOMMENDED, configure

    builder = SparkSession.builder.appName(f"cardwatch-{args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    spark = configure(builder.getOrCreate())
    jobs[args.job](spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
