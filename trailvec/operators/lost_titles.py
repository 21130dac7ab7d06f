"""Viewed titles that lead to no item, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root


def lost_titles(titled: DataFrame, redirects: DataFrame, sitelinks: DataFrame) -> DataFrame:
    """``lang``, ``title``, ``views``, ``reason`` and ``target`` of every viewed title that has no item.

    ``titled`` are page views with their raw titles; one redirect of theirs is
    followed before the item is looked up, as the history job does.  From a title
    that has none, redirects are followed further: 'double redirect' if they lead
    to a title with an item (``target``), 'redirect loop' if they come back to one
    already passed, 'no item' if they end, and 'no language' without a language.

    Views are counted by title first, so a hot title is one row from then on.
    There is one join for each redirect of the longest chain, over the titles
    still on their way.
    """
    checkpoint_root(titled.sparkSession)
    known = sitelinks.select("lang", "title").distinct()
    hops = redirects.groupBy("lang", F.col("rd_from_page_title").alias("at")).agg(F.min("rd_to_page_title").alias("next"))
    hops = hops.join(known.select("lang", F.col("title").alias("next"), F.lit(True).alias("has_item")), ["lang", "next"], "left").checkpoint()

    counted = titled.groupBy("lang", "raw_title").agg(F.count("*").alias("views"))
    first = redirects.select("lang", F.col("rd_from_page_title").alias("raw_title"), F.col("rd_to_page_title").alias("to"))
    viewed = counted.join(first, ["lang", "raw_title"], "left").groupBy("lang", F.coalesce("to", "raw_title").alias("title")).agg(F.sum("views").alias("views"))
    lost = viewed.join(known, ["lang", "title"], "left_anti").checkpoint()

    on_way = lost.select("lang", "title", F.col("title").alias("at"), F.array("title").alias("passed"))
    ended = None
    while True:
        reason = (F.when(F.col("lang").isNull(), "no language").when(F.col("next").isNull(), "no item")
                  .when(F.col("has_item"), "double redirect").when(F.array_contains("passed", F.col("next")), "redirect loop"))
        moved = on_way.join(hops, ["lang", "at"], "left").withColumn("reason", reason).checkpoint()
        done = moved.where(F.col("reason").isNotNull()).select("lang", "title", "reason", F.when(F.col("has_item"), F.col("next")).alias("target"))
        ended = done if ended is None else ended.union(done)
        on_way = moved.where(F.col("reason").isNull()).select("lang", "title", F.col("next").alias("at"), F.array_append("passed", F.col("next")).alias("passed"))
        if on_way.isEmpty():
            break
    same = lost["lang"].eqNullSafe(ended["lang"]) & (lost["title"] == ended["title"])
    return lost.join(ended, same).select(lost["lang"], lost["title"], "views", "reason", "target")
