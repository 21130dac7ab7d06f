"""Timestamp expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'year-month-day hour:minute:second', one space, fields may lack leading zeros,
# nothing before or after.
RECORD_TS = r"\A(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):([0-5]?\d):([0-5]?\d)\z"


def parse_record_ts(text: Column) -> Column:
    """Parse a history record time to TIMESTAMP_NTZ; NULL when it does not parse or the date does not exist.

    Built from the matched fields so that the result never depends on the
    session time zone.
    """
    parts = [F.regexp_extract(text, RECORD_TS, i) for i in range(1, 7)]
    ok = text.rlike(RECORD_TS)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"),
            parts[3].cast("int"), parts[4].cast("int"), parts[5].cast("decimal(8,6)"),
        ),
    )


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970-01-01 on its own clock, whatever the session's time zone."""
    since = ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    minutes = (F.extract(F.lit("DAY"), since) * F.lit(24) + F.extract(F.lit("HOUR"), since)) * 60 + F.extract(F.lit("MINUTE"), since)
    return minutes.cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), since) * 1_000_000).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole and fractional seconds from ``earlier`` to ``later``, both TIMESTAMP_NTZ."""
    return (micros_since_epoch(later) - micros_since_epoch(earlier)) / F.lit(1_000_000.0)


def format_record_ts(ts: Column) -> Column:
    """A TIMESTAMP_NTZ to the second, as text that does not depend on the session's time zone."""
    return F.substring(ts.cast("string"), 1, 19)
