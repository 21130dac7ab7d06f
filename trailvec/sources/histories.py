"""Unpacking packed request histories.

A packed history is one line per client: records joined by '||', each
record alternating names and values separated by '|'.  Nothing is escaped,
so a '|' inside a title makes the field count odd and the record is
skipped.  Unpacking is pure column work (split, posexplode, filter on the
name/value pairs), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.times import parse_record_ts

REQUIRED_FIELDS = ["ts", "id", "title", "lang"]


def _parse_record(record, index):
    """One record as a struct: position, text, odd field count, and the last value of each required name.

    The record is split once; names and values are the even and odd fields,
    and one pass over the pairs keeps the last value of every name.
    """
    fields = F.split(record, r"\|", -1)
    names = F.filter(fields, lambda x, i: i % 2 == 0)
    values = F.filter(fields, lambda x, i: i % 2 == 1)
    pairs = F.zip_with(names, values, lambda k, v: F.struct(k.alias("k"), v.alias("v")))
    empty = F.struct(*[F.lit(None).cast("string").alias(n) for n in REQUIRED_FIELDS])
    last = F.aggregate(pairs, empty, lambda acc, pair: F.struct(
        *[F.when(pair["k"] == n, pair["v"]).otherwise(acc[n]).alias(n) for n in REQUIRED_FIELDS]))
    return F.struct((index + 1).alias("position"), record.alias("record"),
                    (F.size(fields) % 2 == 1).alias("odd"), last.alias("f"))


def split_records(packed: DataFrame, column: str = "requests") -> DataFrame:
    """One row per record: (client_no, position from 1, record text, parsed fields, reason if malformed).

    ``client_no`` tells lines apart even when two lines are identical.  Each
    line is parsed by one ``transform`` over its records and flattened with
    ``inline``, so every record is split and scanned exactly once and later
    filters read plain columns.
    """
    lines = packed.select(F.monotonically_increasing_id().alias("client_no"), F.col(column).alias("_line"))
    parsed = F.transform(F.split("_line", r"\|\|", -1), _parse_record)
    recs = lines.select("client_no", F.inline(parsed))
    out = recs.select(
        "client_no", F.col("position").cast("int").alias("position"), "record", "odd",
        *[F.when(~F.col("odd"), F.col("f")[n]).alias(n) for n in REQUIRED_FIELDS],
    )
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | F.col(name).isNull()
    reason = F.when(F.col("odd"), "odd_fields").when(missing, "missing_field")
    return out.withColumn("skip_reason", reason).drop("odd")


def read_histories(packed: DataFrame, column: str = "requests") -> DataFrame:
    """Records kept by unpacking: (client_no, position, ts text, id, title, lang)."""
    recs = split_records(packed, column)
    return recs.where(F.col("skip_reason").isNull()).select("client_no", "position", *REQUIRED_FIELDS)


def parse_timestamps(records: DataFrame) -> DataFrame:
    """Parse record times; rows whose time does not parse are dropped."""
    return records.withColumn("ts", parse_record_ts(F.col("ts"))).where(F.col("ts").isNotNull())


def quarantine_records(packed: DataFrame, column: str = "requests") -> DataFrame:
    """Records the session job skips, with the reason: odd_fields, missing_field or bad_ts."""
    recs = split_records(packed, column)
    reason = F.coalesce(
        F.col("skip_reason"), F.when(parse_record_ts(F.col("ts")).isNull(), F.lit("bad_ts"))
    )
    return recs.select("client_no", "position", "record", reason.alias("reason")).where(F.col("reason").isNotNull())
