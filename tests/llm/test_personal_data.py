"""Personal data against a plain search, and disclosing terms against counts by hand.

All addresses, numbers and names are made up for the tests.
"""

import random
import re

from pyspark.sql import functions as F

from trailvec.llm import personal_data
from trailvec.llm.personal_data import find_personal_data, running_sums

PLAIN_FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_sound(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit() and c.isascii()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return kind == "email" or 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def plain_search(text: str) -> list[tuple]:
    return [(kind, *m.span()) for kind, form in PLAIN_FORMS.items() for m in re.finditer(form, text) if is_sound(kind, m.group())]


def test_values_equal_a_plain_search(spark):
    random.seed(2)
    parts = ["a@b.c", ".", "-", "@", "1", "22", "255", "256", ".", "+1", " ", " ", "(55)", "4111 1111 1111 1111", "x_", "é", "😀", "b.co", "..",
             "0000", "5555555555554444", "\n", "a-b@c-d.e", "7.8", "+4912345678"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 25))) for _ in range(1500)]
    texts += ["x" * 50_000 + "@" + "a." * 20_000 + "b", "1 2 " * 40_000, "a@b.cd, " * 3000, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: [tuple(x) for x in r.personal_data if x.kind != "term"] for r in find_personal_data(rows).select("doc_id", "personal_data").collect()}
    assert found == {i: plain_search(text or "") for i, text in enumerate(texts)}


def test_terms_that_disclose_a_value(spark):
    texts = [f"{word} Write to Zebulon Quist: z.quist@mail.example today." for word in ("One.", "Two.", "Three.", "Four.")]
    texts += ["We met (Zebulon), and Quist's dog, not xZebulon.", "Quist wrote to Zebulon-Hill"] + [f"Write to me today, number {i}." for i in range(40)]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, value string, personal_data int")
    found = {r.doc_id: r for r in find_personal_data(rows, most_left=0.5, removed_left=0.3).collect()}
    words = {i: [r.text[x.start:x.end] for x in r.personal_data] for i, r in found.items()}
    # Of five texts with "Zebulon" four name the address; so do four of four or five with "Quist".
    assert words[0] == ["z.quist@mail.example", "Zebulon", "Quist"] and words[4] == ["Zebulon"] and words[5] == ["Quist"]
    assert not any(words[i] for i in range(6, len(texts)))
    assert found[0].sanitised_text == "One. Write to [term] [term]: [email] today." and found[0].value == "x"
    assert found[4].sanitised_text == "We met ([term]), and Quist's dog, not xZebulon."
    removed = {r.doc_id: r.sanitised_text for r in find_personal_data(rows, removed_left=0.4).collect()}
    assert removed[0] == "One. Write to  : [email] today."


def test_repeated_texts_are_no_evidence(spark):
    rows = spark.createDataFrame([("Zebulon z@mail.example",)] * 9 + [("other words",)] * 90, "text string")
    assert all(len(r.personal_data) == (r.text[0] == "Z") for r in find_personal_data(rows).collect())


def test_odd_documents(documents):
    found = find_personal_data(documents)
    assert found.columns == [*documents.columns, "personal_data", "sanitised_text"]
    assert found.where(F.size("personal_data") == 0).count() == documents.count()
    assert find_personal_data(documents.limit(0)).count() == 0


def test_running_sums_over_several_parts(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "PART", 4)
    rows = spark.range(14).select("id", running_sums(F.transform(F.sequence(F.lit(0), F.col("id")), lambda x: x + 5)).alias("sums"))
    assert all(r.sums == [sum(range(5, 5 + i)) for i in range(r.id + 1)] for r in rows.collect())
