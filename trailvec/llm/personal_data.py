"""Finds personal data in texts, and the terms that give it away.

Addresses and numbers are found by their form.  Each value is a protected
entity; the words beside it are counted over the whole corpus.  An entity c
holds -log2 p(c) bits, and a term t tells log2(p(c, t) / (p(c) p(t))) of them.
A term that tells nearly all of an entity's bits discloses it, wherever it
stands: such terms are generalised, and removed if next to nothing is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root

#: What each kind looks like.  Every pattern takes a run of its characters in one go, so long runs take linear time.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])[A-Za-z0-9.-]*?(?=\.?+(?![A-Za-z0-9-]))",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PARTS = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|\z)){4}\z"
#: A word of letters between white space, punctuation around it left out.
TERM = r"\p{L}++(?:['’-]\p{L}++){0,5}+"
BEFORE, AFTER = r"(?<=(?<!\S)\p{P}{0,9})", r"(?=\p{P}*+(?!\S))"
CONTEXT_CHARS = 80
#: Numbers that are added up at once; longer lists are cut into such parts.
PART = 512


def running_sums(numbers: Column) -> Column:
    """For every number of a list the sum of those before it."""
    def sums(part: Column, start: Column) -> Column:
        first = F.struct(start.alias("total"), F.array().cast("array<bigint>").alias("before"))
        return F.aggregate(part, first, lambda done, x: F.struct(
            (done["total"] + x).alias("total"), F.concat(done["before"], F.array(done["total"])).alias("before")))

    def of_parts(whole: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(whole) / PART).cast("int")), lambda i: F.slice(whole, i * PART + 1, F.lit(PART)))
        first = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<array<bigint>>").alias("lists"))

        def added(done: Column, part: Column) -> Column:
            found = F.transform(F.array(sums(part, done["total"])), lambda s: F.struct(
                s["total"].alias("total"), F.concat(done["lists"], F.array(s["before"])).alias("lists")))
            return found[0]

        return F.flatten(F.aggregate(parts, first, added)["lists"])

    return F.transform(F.array(numbers), of_parts)[0]


def is_valid(kind: str, value: Column) -> Column:
    """Whether a value of that form is one: parts up to 255, digits that add up, or a phone number's length."""
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(9, 15)
    if kind == "card":
        digits = F.filter(F.split(F.reverse(F.translate(value, " -", "")), ""), lambda c: c != "")
        doubled = F.transform(digits, lambda c, i: c.cast("int") * (1 + i % 2))
        return F.aggregate(doubled, F.lit(0), lambda total, x: total + F.floor(x / 10).cast("int") + x % 10) % 10 == 0
    return F.lit(True)


def cut_at(text: Column, pattern: Column, then: Callable[[Column, Column], Column]) -> Column:
    """What ``then`` makes of all that fits a pattern and of the text between; that is one piece longer."""
    cut = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("between"))
    return F.transform(F.array(cut), lambda c: then(c["values"], c["between"]))[0]


def starts_of(values: Column, between: Column) -> Column:
    """Where each value starts in the text, in code points."""
    lengths = F.zip_with(between, values, lambda text, value: F.length(text) + F.coalesce(F.length(value), F.lit(0)))
    return F.zip_with(running_sums(lengths.cast("array<bigint>")), between, lambda before, text: before + F.length(text))


def found_values(kind: str) -> Column:
    """``kind``, ``start``, ``end``, ``value`` and ``beside`` (the text around it) of every value in ``text``."""
    def placed(values: Column, between: Column) -> Column:
        # A sign that belongs to no term marks the value and the places where the text is cut.
        beside = F.zip_with(between, F.slice(between, F.lit(2), F.size(between)), lambda left, right: F.concat(
            F.when(F.length(left) > CONTEXT_CHARS, "=").otherwise(""), F.right(left, F.lit(CONTEXT_CHARS)), F.lit("="),
            F.left(right, F.lit(CONTEXT_CHARS)), F.when(F.length(right) > CONTEXT_CHARS, "=").otherwise("")))
        rows = F.arrays_zip(values.alias("value"), starts_of(values, between).alias("start"), beside.alias("beside"))
        rows = F.filter(rows, lambda r: r["value"].isNotNull() & is_valid(kind, r["value"]))
        return F.transform(rows, lambda r: F.struct(
            F.lit(kind).alias("kind"), r["start"].cast("int").alias("start"), (r["start"] + F.length(r["value"])).cast("int").alias("end"),
            r["value"].alias("value"), r["beside"].alias("beside")))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,beside:string>>")
    return F.when(F.col("text").rlike(FORMS[kind]), cut_at(F.col("text"), F.lit(FORMS[kind]), placed)).otherwise(none)


def with_values(documents: DataFrame, text_column: str) -> DataFrame:
    """Adds ``text``, its hash ``text_key`` and the ``values`` of each kind, one list after the other."""
    rows = documents.select("*", F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return rows.select("*", F.xxhash64("text").alias("text_key"), F.concat(*map(found_values, FORMS)).alias("values"))


def terms_of(text: Column) -> Column:
    """The distinct terms of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(rf"(?<!\S)\p{{P}}{{0,9}}+({TERM}){AFTER}"), F.lit(1)))


def disclosing_terms(rows: DataFrame, least_texts: int, least_told: float, most_left: float) -> DataFrame:
    """``term`` and ``left``: how many bits of the entity that it discloses most it leaves open.

    Terms count that stand beside an entity in at least ``least_texts`` different
    texts, tell at least ``least_told`` bits of it and leave at most ``most_left``.
    """
    held = F.transform("values", lambda v: F.transform(terms_of(v["beside"]), lambda t: F.struct(v["value"].alias("value"), t.alias("term"))))
    private = rows.where(F.size("values") > 0).select("text_key", "values")
    pairs = private.select("text_key", F.inline(F.array_distinct(F.flatten(held)))).groupBy("value", "term", "text_key").agg(F.count("*").alias("copies"))
    pairs = pairs.groupBy("value", "term").agg(F.sum("copies").alias("together"), F.count("*").alias("texts")).where(F.col("texts") >= least_texts)
    entities = private.select(F.explode(F.array_distinct(F.transform("values", lambda v: v["value"]))).alias("value")).groupBy("value").agg(F.count("*").alias("n_value"))
    terms = rows.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    told = F.log2(F.col("together") * F.lit(float(rows.count())) / F.col("n_value") / F.col("n_term"))
    left = -F.log2(F.col("together") / F.col("n_term"))
    found = pairs.join(entities, "value").join(terms, "term").where((told >= least_told) & (left <= most_left))
    return found.groupBy("term").agg(F.min(left).alias("left"))


def kept_table(rows: DataFrame) -> DataFrame:
    """Writes rows to the shared folder and reads them back, so that a join knows their size when it is planned."""
    path = f"{checkpoint_root(rows.sparkSession)}/personal-data-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def any_of(terms: Column) -> Column:
    """The pattern of a list of terms as whole words; one that nothing fits for an empty list."""
    return F.when(F.size(terms) > 0, F.concat(F.lit(BEFORE + "(?:"), F.array_join(terms, "|"), F.lit(")" + AFTER))).otherwise(F.lit(r"\z\A."))


def places(text: Column, pattern: Column) -> Column:
    """``kind``, ``start`` and ``end`` of everything in the text that fits a pattern."""
    def placed(values: Column, between: Column) -> Column:
        rows = F.filter(F.arrays_zip(values.alias("value"), starts_of(values, between).alias("start")), lambda r: r["value"].isNotNull())
        return F.transform(rows, lambda r: F.struct(F.lit("term").alias("kind"), r["start"].cast("int").alias("start"),
                                                    (r["start"] + F.length(r["value"])).cast("int").alias("end")))

    return cut_at(text, pattern, placed)


def without(kind: str, text: Column) -> Column:
    """The text with the kind in brackets in place of each of its values."""
    def shown(value: Column) -> Column:
        return F.when(value.isNull(), "").when(is_valid(kind, value), f"[{kind}]").otherwise(value)

    return cut_at(text, F.lit(FORMS[kind]), lambda values, between: F.array_join(
        F.zip_with(between, values, lambda t, value: F.concat(t, shown(value))), ""))


def find_personal_data(documents: DataFrame, text_column: str = "text", least_texts: int = 3, least_told: float = 3.0,
                       most_left: float = 0.5, removed_left: float = 0.15) -> DataFrame:
    """All columns of ``documents`` with ``personal_data`` and ``sanitised_text``.

    ``personal_data`` lists ``kind``, ``start`` and ``end`` (in code points, end
    exclusive) of every e-mail address, IP address, payment card and phone number,
    then of every disclosing ``term``; kinds in this order, then by start.  Terms
    never overlap the other kinds.  ``sanitised_text`` has the kind in brackets
    in place of each; terms that leave at most ``removed_left`` bits are removed.

    A null text is empty and has no personal data.  Repeated rows are all
    returned, and count each as a document, but only different texts as evidence.
    Columns named like the two new ones are replaced.  An empty table gives an
    empty one.
    """
    own = [c for c in documents.columns if c not in ("personal_data", "sanitised_text")]
    packed = documents.select(F.struct(*own).alias("row"), F.col(text_column).alias("text_of_row"))
    rows = with_values(packed, "text_of_row").drop("text_of_row")
    terms = kept_table(disclosing_terms(rows, least_texts, least_told, most_left))
    held = (rows.select("text_key", F.explode(terms_of(F.col("text"))).alias("term")).join(terms, "term")
            .groupBy("text_key").agg(F.collect_set(F.struct("term", "left")).alias("terms")))
    marked = rows.join(kept_table(held), "text_key", "left")
    names = lambda keep: F.transform(F.filter(F.coalesce("terms", F.array()), keep), lambda t: t["term"])
    every, removed, general = (any_of(names(keep)) for keep in (
        lambda t: F.lit(True), lambda t: t["left"] <= removed_left, lambda t: t["left"] > removed_left))
    base = F.transform("values", lambda v: F.struct(v["kind"], v["start"], v["end"]))
    found = F.when(F.col("terms").isNull(), base).otherwise(F.concat(base, places(F.col("text"), every)))
    clean = reduce(lambda text, kind: without(kind, text), FORMS, F.col("text"))
    clean = F.regexp_replace(F.regexp_replace(clean, removed, F.lit("")), general, F.lit("[term]"))
    return marked.select("row.*", found.alias("personal_data"), clean.alias("sanitised_text"))
