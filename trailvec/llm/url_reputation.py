"""Judges pages by explicit URL rules, and other pages by the reputation of their host.

The share of good pages of a host is shrunk towards that of its registered
domain, which is shrunk towards its suffix, and that towards all pages: each
level's posterior is the next one's beta prior.  How many pages a prior counts
for is estimated at each level from how far its groups lie apart.  A host is
blocked only when even the upper bound of its posterior is poor, so that little
evidence blocks nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end; empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null where none fits.

    A rule (``example.org/es/``, verdict) fits its host and all subdomains when
    the path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    ordered = sorted(rules, key=lambda r: len(r[0]))
    for text, decision in ordered:
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


#: Endings under which domains are registered, beside those of one label.
SUFFIXES = ("ac.jp", "ac.nz", "ac.uk", "ac.za", "co.id", "co.il", "co.in", "co.jp", "co.ke", "co.kr", "co.nz", "co.th", "co.uk", "co.za",
            "com.ar", "com.au", "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my", "com.ng", "com.pe", "com.ph", "com.pk",
            "com.pl", "com.sg", "com.tr", "com.tw", "com.ua", "com.vn", "edu.au", "edu.cn", "gov.au", "gov.br", "gov.cn", "gov.in",
            "gov.uk", "ne.jp", "net.au", "net.br", "net.nz", "nhs.uk", "or.jp", "or.kr", "org.au", "org.br", "org.nz", "org.uk", "org.za")


def domain_levels(host: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix that it is registered under; a numeric address is its own domain."""
    last = F.substring_index(host, ".", -1)
    listed = F.substring_index(host, ".", -2).isin(*suffixes)
    domain = F.when(host.rlike(r"\A[0-9.]+\z"), host).when(listed, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))
    return domain, F.when(listed, F.substring_index(host, ".", -2)).otherwise(last)


def prior_pages(groups: DataFrame, parent: str, least: float = 1.0, most: float = 1000.0) -> Column:
    """For how many judged pages the share of a ``parent`` counts in each of its groups.

    ``groups`` has a row for each group with judged pages: ``good``, ``judged`` and
    its parent.  By the method of moments: the more the groups' shares differ
    beyond what chance explains, the less the parent says about them.  Bounded to
    ``least`` and ``most``, which also holds where all groups agree.
    """
    share = F.col("good") / F.col("judged")
    sums = groups.where("judged > 0").groupBy(parent).agg(
        F.sum("good").alias("good"), F.sum("judged").alias("judged"), F.count("*").alias("groups"),
        F.sum(F.col("judged") * F.col("judged").cast("double")).alias("squares"), F.sum(F.col("judged") * share * share).alias("spread"))
    middle = F.col("good") / F.col("judged")
    noise = middle * (1 - middle)
    sums = sums.agg(F.sum(F.col("spread") - F.col("judged") * middle * middle - noise * (F.col("groups") - 1)).alias("beyond"),
                    F.sum(noise * (F.col("judged") - F.col("squares") / F.col("judged") - F.col("groups") + 1)).alias("full"))
    likeness = F.col("beyond") / F.col("full")  # of two pages of a group: 0 by chance alone, 1 if groups are all good or all bad
    found = F.when((F.col("full") > 0) & (likeness > 0), 1 / likeness - 1).otherwise(most)
    return sums.select(F.greatest(F.lit(least), F.least(F.lit(most), found))).scalar()


def host_reputation(outcomes: DataFrame, bound: float = 2.0, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``share`` of good pages and its ``upper`` bound for every ``host`` of ``outcomes``.

    ``outcomes`` has rows ``host``, ``good`` (true, false, or null for a page
    that nobody judged).  ``upper`` lies ``bound`` standard deviations of the beta
    posterior above its mean.  Counts are summed by host first, so a host with a
    third of all pages is a single row from then on.
    """
    hosts = outcomes.groupBy("host").agg(F.count_if("good").alias("good"), F.count("good").alias("judged"))
    domain, suffix = domain_levels(F.col("host"), suffixes)
    hosts = hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "good", "judged")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("good").alias("good"), F.sum("judged").alias("judged"))
    ends = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("judged").alias("judged")).withColumn("all", F.lit(0))
    every = ends.select((F.coalesce(F.sum("good"), F.lit(0)) + 1) / (F.coalesce(F.sum("judged"), F.lit(0)) + 2)).scalar()

    def shrunk(groups: DataFrame, parent: str) -> DataFrame:
        """``share`` of every group, towards its ``parent_share``, and the ``strength`` of that."""
        share = (F.col("good") + F.col("strength") * F.col("parent_share")) / (F.col("judged") + F.col("strength"))
        return groups.withColumn("strength", prior_pages(groups, parent)).withColumn("share", share)

    ends = shrunk(ends.withColumn("parent_share", every), "all").select("suffix", F.col("share").alias("parent_share"))
    domains = shrunk(domains.join(ends, "suffix"), "suffix").select("domain", "suffix", F.col("share").alias("parent_share"))
    judged = shrunk(hosts.join(domains, ["domain", "suffix"]), "domain")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("judged") + F.col("strength") + 1))
    return judged.select("host", "judged", "share", F.least(F.col("share") + bound * deviation, F.lit(1.0)).alias("upper"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], least_share: float = 0.5, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict`` and ``host_share`` of every page, beside its id.

    Pages that a rule fits get its verdict, and are the labelled outcomes from
    which hosts get their reputation.  Other pages are blocked where the upper
    bound of their host's share of allowed pages is below ``least_share``.

    A null url, or one without ``://``, has an empty host and path; such pages form one host.
    """
    url = F.col(url_column)
    rows = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select(id_column, "host", "path", rule.alias("rule"), verdict.alias("ruled"))
    reputation = host_reputation(rows.select("host", (F.col("ruled") == "allow").alias("good")))
    by_host = F.when(F.col("upper") < least_share, F.lit("block")).otherwise(F.lit("allow"))
    return rows.join(reputation, "host").select(id_column, "host", "path", "rule",
                                                F.coalesce("ruled", by_host).alias("verdict"), F.col("share").alias("host_share"))
