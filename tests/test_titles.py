"""Recommendations and lost titles on rows made up for the test."""

from trailvec.operators.lost_titles import lost_titles

REDIRECT = "lang string, rd_from_page_title string, rd_to_page_title string"


def test_why_titles_are_lost(spark):
    views = [("en", t) for t in ("A", "A", "Item", "Loop", "End", "Self")] + [(None, "A")]
    redirects = [("en", "A", "B"), ("en", "B", "C"), ("en", "C", "D"), ("en", "D", "Item"), ("en", "Loop", "L2"), ("en", "L2", "L3"),
                 ("en", "L3", "L2"), ("en", "End", "E2"), ("en", "E2", "E3"), ("en", "Self", "Self"), ("de", "E3", "Item")]
    found = lost_titles(spark.createDataFrame(views, "lang string, raw_title string"), spark.createDataFrame(redirects, REDIRECT),
                        spark.createDataFrame([("en", "Item", "Q1")], "lang string, title string, id string"))
    assert {tuple(r) for r in found.collect()} == {
        ("en", "B", 2, "double redirect", "Item"), ("en", "L2", 1, "redirect loop", None), ("en", "E2", 1, "no item", None),
        ("en", "Self", 1, "redirect loop", None), (None, "A", 1, "no language", None)}
