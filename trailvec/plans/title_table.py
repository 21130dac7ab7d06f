"""The title table, kept up to date from full entity dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailvec.operators.titles import entity_titles
from trailvec.sources.entity_dump import read_entity_dump
from trailvec.sources.versions import publish, read_published

TITLE_SCHEMA = "id string, lang string, title string"
CHANGE_SCHEMA = f"{TITLE_SCHEMA}, change string"


def changed_titles(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for every title in only one of two tables: ``change`` is 'added' or 'removed'.  Nulls are equal."""
    both = old.select("id", "lang", "title", F.lit(False).alias("new")).union(new.select("id", "lang", "title", F.lit(True)))
    found = both.groupBy("id", "lang", "title").agg(F.min("new").alias("all_new"), F.max("new").alias("any_new"))
    return found.where("all_new = any_new").select("id", "lang", "title", F.when(F.col("all_new"), "added").otherwise("removed").alias("change"))


def update_title_table(spark: SparkSession, dump: str, langs: list[str], table: str) -> DataFrame:
    """Replace the title table by the titles of an entity dump and return what changed.

    The table is published with its ``changes`` and the ``broken_lines`` of the
    dump.  Until all three are written, readers see the table before.
    """
    entities = read_entity_dump(spark, dump)
    old = read_published(spark, table, "titles", TITLE_SCHEMA)
    new = entity_titles(entities.where("id IS NOT NULL").select("id", "entity"), langs)
    publish(spark, table, {"titles": new, "changes": changed_titles(old, new), "broken_lines": entities.where("id IS NULL").select("line")})
    return read_published(spark, table, "changes", CHANGE_SCHEMA)
