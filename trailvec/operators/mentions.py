"""Articles that a text names but does not link to.

Titles are found through the words they consist of.  Each title is filed under
its rarest pair of neighbouring words (a title of one word under that), so that
"Battle of ..." is not looked up in every text with "battle of".  Texts are joined
to titles on these keys, and each text is then searched for its own candidates only.
No task or broadcast holds the table of titles.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.functions.text import underscores_to_spaces

#: A word: letters, combining marks and digits up to the next other character.
WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def word_keys(text: str) -> set[str]:
    """All words of a lower-cased text, and all pairs of neighbouring ones."""
    words = WORD.findall(text)
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def title_keys(name: str) -> set[str]:
    """The keys under which a lower-cased title may be filed: its pairs of words, or its only word."""
    keys = word_keys(name)
    return {k for k in keys if " " in k} or keys


def lower(text: str) -> str:
    """Lower case of each character on its own: a capital sigma becomes the same letter everywhere in a word."""
    return text.replace("Σ", "σ").lower()


def lowered(text: str) -> tuple[str, list[int] | None]:
    """The lower-cased text, and where each of its characters comes from, if that is not its own place."""
    low = lower(text)
    if len(low) == len(text):
        return low, None
    parts = [c.lower() for c in text]
    return "".join(parts), [i for i, part in enumerate(parts) for _ in part] + [len(text)]


def first_mention(low: str, name: str) -> int:
    """The first place of ``name`` in ``low`` with no letter, mark or digit beside it; -1 if there is none."""
    at = low.find(name)
    while at >= 0:
        end = at + len(name)
        if not (at and WORD.match(low[at - 1])) and not WORD.match(low[end:end + 1]):
            return at
        at = low.find(name, at + 1)
    return -1


def _with_keys(keys_of, column: str):
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf["keys"] = [sorted(keys_of(lower(text))) for text in pdf[column]]
            yield pdf.drop(columns="text", errors="ignore")
    return add


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = []
        for token, lang, text, titles in pdf[["token", "lang", "text", "titles"]].itertuples(index=False):
            low, origin = lowered(text)
            for title in titles:
                name = lower(title)
                at = first_mention(low, name)
                if at >= 0:
                    start, end = (at, at + len(name)) if origin is None else (origin[at], origin[at + len(name)])
                    found.append((token, lang, title, start, text[start:end]))
        yield pd.DataFrame(found, columns=["token", "lang", "title", "start", "anchor"])


def mentioned_titles(texts: DataFrame, titles: DataFrame) -> DataFrame:
    """``token``, ``lang``, ``title``, ``start`` and ``anchor`` of the first mention of every title in every text.

    ``texts`` has ``token``, ``lang`` and ``text``, ``titles`` has ``lang`` and ``title`` (with
    spaces).  A title is named where a piece of the text equals it but for case
    and has no letter, combining mark or digit beside it.  Titles inside longer
    ones count too; titles without a letter or digit are never named.  Rows with
    a null give nothing; texts that share token and language are each searched.
    """
    texts = texts.select("token", "lang", "text").dropna()
    titles = titles.select("lang", "title").dropna().distinct()
    filed = titles.mapInPandas(_with_keys(title_keys, "title"), "lang string, title string, keys array<string>")
    filed = filed.select("lang", "title", F.explode("keys").alias("key"))
    used = filed.groupBy("lang", "key").agg(F.count("*").alias("uses"))
    filed = filed.join(used, ["lang", "key"]).groupBy("lang", "title").agg(F.min_by("key", F.struct("uses", "key")).alias("key"))
    keyed = texts.mapInPandas(_with_keys(word_keys, "text"), "token string, lang string, keys array<string>")
    candidates = (keyed.select("token", "lang", F.explode("keys").alias("key")).join(filed, ["lang", "key"])
                  .groupBy("token", "lang").agg(F.collect_set("title").alias("titles")))
    return texts.join(candidates, ["token", "lang"]).mapInPandas(
        _search, "token string, lang string, title string, start int, anchor string")


def unlinked_mentions(texts: DataFrame, sitelinks: DataFrame, links: DataFrame) -> DataFrame:
    """For every article the items that its text names and it has no link to, with the earliest, longest piece that names each."""
    titles = sitelinks.select("id", "lang", underscores_to_spaces(F.col("title")).alias("title"))
    named = mentioned_titles(texts, titles).join(titles.withColumnRenamed("id", "target"), ["lang", "title"])
    linked = links.select(F.col("source").alias("token"), "target")
    unlinked = named.where("target <> token").join(linked, ["token", "target"], "left_anti")
    return unlinked.groupBy("token", "lang", "target").agg(
        F.min_by("anchor", F.struct("start", -F.length("anchor"), "anchor")).alias("anchor"))
