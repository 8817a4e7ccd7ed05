"""Time conversions that do not depend on the session time zone.

Timestamps are instants; calendar parts (day, hour, minute) are always taken
in UTC by integer arithmetic on epoch microseconds, so results are the same
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MS_PER_DAY = 86_400_000

# Range of Spark's timestamps, from the start of year 1 to the end of year 9999, in epoch milliseconds.
MIN_EPOCH_MS, MAX_EPOCH_MS = -62_135_596_800_000, 253_402_300_799_999


def floor_ts(ts: Column, micros: int) -> Column:
    """Round a timestamp down to a multiple of ``micros`` since the epoch."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_of_epoch_ms(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond number (double or decimal)."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def day_start_ms(day: Column) -> Column:
    """Epoch milliseconds at the start (00:00 UTC) of a date."""
    return F.unix_date(day).cast("bigint") * F.lit(MS_PER_DAY)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp as a double, keeping the microsecond fraction."""
    return F.unix_micros(ts).cast("double") / F.lit(1000.0)


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds (any numeric type) truncated to whole ms, as a timestamp.

    Values that are null, non-finite or outside the representable range give null.
    """
    ok = (ms >= F.lit(MIN_EPOCH_MS)) & (ms < F.lit(MAX_EPOCH_MS + 1))
    return F.when(ok, F.timestamp_millis(ms.cast("double").cast("bigint")))


def ms_to_timestamp_ntz(ms: Column) -> Column:
    """As :func:`ms_to_timestamp`, but as UTC wall-clock time without a zone."""
    ok = (ms >= F.lit(MIN_EPOCH_MS)) & (ms < F.lit(MAX_EPOCH_MS + 1))
    micros = ms.cast("double").cast("bigint") * F.lit(MICROS_PER_MS)
    wall = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(ok, wall)
