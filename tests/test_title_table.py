"""The title table updated from entity dumps made up for the test."""

import bz2
import json

import pytest
from pyspark.sql import functions as F

from trailvec.plans.title_table import TITLE_SCHEMA, update_title_table
from trailvec.sources.versions import publish, read_published


def entity(key: str, **titles: object) -> str:
    return json.dumps({"id": key, "sitelinks": {site: {"title": title} for site, title in titles.items()}})


def write_dump(path, lines):
    path.write_bytes(bz2.compress(("[\n" + ",\n".join(lines) + "\n]\n").encode()))
    return str(path)


def test_titles_are_replaced_and_changes_listed(spark, tmp_path):
    table = str(tmp_path / "table")
    titles = lambda: {tuple(r) for r in read_published(spark, table, "titles", TITLE_SCHEMA).collect()}
    assert titles() == set()
    first = write_dump(tmp_path / "1.json.bz2", [entity("Q1", enwiki="A b", dewiki="A"), entity("Q2", enwiki="B", frwiki="B"), "{", '{"id": 5}x', "[]",
                                                 entity("Q3"), entity("Q4", enwiki=7), entity("Q1", enwiki="A b")])
    added = update_title_table(spark, first, ["en", "de"], table)
    assert titles() == {("Q1", "en", "A_b"), ("Q1", "de", "A"), ("Q2", "en", "B")}
    assert {tuple(r) for r in added.collect()} == {(*t, "added") for t in titles()}
    assert sorted(r.line for r in read_published(spark, table, "broken_lines", "line string").collect()) == ["[]", "{", '{"id": 5}x']

    second = write_dump(tmp_path / "2.json.bz2", [entity("Q1", enwiki="a b", dewiki="A")])
    changes = update_title_table(spark, second, ["en", "de"], table)
    assert {tuple(r) for r in changes.collect()} == {("Q1", "en", "A_b", "removed"), ("Q1", "en", "a_b", "added"), ("Q2", "en", "B", "removed")}


def test_a_stop_half_way_leaves_the_table_before(spark, tmp_path):
    table = str(tmp_path / "table")
    before = spark.createDataFrame([("Q1", "en", "A")], TITLE_SCHEMA)
    publish(spark, table, {"titles": before})
    with pytest.raises(Exception, match="stopped"):
        publish(spark, table, {"titles": before.withColumn("title", F.lit("B")),
                               "changes": before.withColumn("change", F.raise_error(F.lit("stopped")).cast("string"))})
    assert [tuple(r) for r in read_published(spark, table, "titles", TITLE_SCHEMA).collect()] == [("Q1", "en", "A")]
