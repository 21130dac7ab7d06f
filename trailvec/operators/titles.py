"""Titles and language-neutral items: the sitelink table and lookups through it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.text import spaces_to_underscores
from trailvec.operators.neighbours import DEFAULT_BLOCK_ROWS, rank_pairs, score_pairs

# Language codes whose '<code>wiki' sitelinks become title rows.
SITELINK_LANGS = ["en", "de", "fr", "es", "ja", "ru", "it", "sv", "zh", "nl"]


def entity_titles(entities: DataFrame, langs: list[str] = SITELINK_LANGS) -> DataFrame:
    """Distinct (id, lang, title) of parsed entities (``id``, and ``entity`` as a variant), spaces turned to '_'."""
    sites = F.array(*[
        F.struct(F.lit(lang).alias("lang"),
                 F.try_variant_get(F.col("entity"), f"$.sitelinks.{lang}wiki.title", "variant").alias("title"))
        for lang in langs
    ])
    return (
        entities.select("id", F.explode(sites).alias("s"))
        .where(F.schema_of_variant("s.title") == "STRING")
        .select("id", F.col("s.lang").alias("lang"), spaces_to_underscores(F.col("s.title").cast("string")).alias("title"))
        .distinct()
    )


def extract_sitelinks(docs: DataFrame, langs: list[str] = SITELINK_LANGS, body: str = "body") -> DataFrame:
    """Flatten item API responses to distinct (id, lang, title) rows, spaces in titles turned to '_'.

    The response is taken apart level by level: the 'entities' object is
    read as a map from item id to the entity's JSON text, and each wanted
    site's title is read from that text, parsed once.  A malformed entity
    therefore loses only its own rows, and missing entities, sitelinks, sites
    or titles, and titles that are not strings, simply give no row.
    """
    entities = F.from_json(F.get_json_object(F.col(body), "$.entities"), "map<string,string>")
    per_entity = docs.select(F.explode(entities).alias("id", "entity")).select("id", F.try_parse_json("entity").alias("entity"))
    return entity_titles(per_entity, langs)


def titles_to_items(titles: DataFrame, sitelinks: DataFrame, lang: str, title_col: str = "title") -> DataFrame:
    """(title, id) for distinct query titles of one language that have an item."""
    q = titles.select(F.col(title_col).alias("title")).distinct()
    sl = sitelinks.where(F.col("lang") == lang).select("title", "id")
    return q.join(sl, "title", "inner").select("title", "id")


def items_to_titles(items: DataFrame, sitelinks: DataFrame, lang: str, id_col: str = "id") -> DataFrame:
    """(id, title) for distinct query items that have an article in one language."""
    q = items.select(F.col(id_col).alias("id")).distinct()
    sl = sitelinks.where(F.col("lang") == lang).select("id", "title")
    return q.join(sl, "id", "inner").select("id", "title")


def similar_to_chosen_titles(clean: DataFrame, sitelinks: DataFrame, titles: DataFrame, lang: str = "en", n: int = 30,
                             min_similarity: float = 0.6, skip: int = 1) -> DataFrame:
    """Most similar articles of the chosen ``titles`` (a column ``title``), with their item ids.

    Only the chosen articles' own vectors are scored against the table.  Titles
    compare exactly; those without an article or a vector give no rows.
    """
    known = sitelinks.where(F.col("lang") == lang).select("title", "id")
    chosen = known.join(titles.select("title").distinct(), "title", "left_semi")
    asked = clean.join(chosen.select(F.col("id").alias("token")).distinct(), "token", "left_semi")
    pairs = score_pairs(asked.select(F.col("token").alias("key"), F.col("vector").alias("vec")),
                        clean.select(F.col("token").alias("key"), F.col("vector").alias("vec")),
                        min_similarity, keep_top=n + skip)
    ranked = rank_pairs(pairs, n, skip, self_first=True)
    return (ranked.join(known.select(F.col("id").alias("neighbor"), "title"), "neighbor")
            .join(chosen.select(F.col("title").alias("query_title"), F.col("id").alias("query")), "query")
            .select("query_title", "rank", "neighbor", "title", "score"))


def similar_titles(clean: DataFrame, sitelinks: DataFrame, lang: str = "en", target: str | None = None,
                   n: int = 10, min_similarity: float = 0.7, skip: int = 1,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Most similar articles of every titled item of ``lang``, answered as titles in ``target``.

    Neighbours are ranked among item ids first; those without a title in
    the target language are dropped afterwards, so ranks may have gaps.
    """
    target = target or lang
    src = sitelinks.where(F.col("lang") == lang).select(F.col("title").alias("query_title"), F.col("id").alias("query"))
    queries = clean.join(src.select(F.col("query").alias("token")).distinct(), "token", "left_semi")
    pairs = score_pairs(queries.select(F.col("token").alias("key"), F.col("vector").alias("vec")),
                        clean.select(F.col("token").alias("key"), F.col("vector").alias("vec")),
                        min_similarity, keep_top=n + skip, block_rows=block_rows)
    ranked = rank_pairs(pairs, n, skip, self_first=True)
    tgt = sitelinks.where(F.col("lang") == target).select(F.col("id").alias("neighbor"), "title")
    return (
        ranked.join(tgt, "neighbor", "inner")
        .join(src, "query", "inner")
        .select("query_title", "rank", "title", "score")
    )
