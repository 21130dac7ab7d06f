"""String expressions for request paths and titles."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' that is not followed by two hexadecimal digits.
MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"

WIKI_PREFIX = "/wiki/"


def has_malformed_escape(path: Column) -> Column:
    """True when the percent-encoded path holds a bad escape; NULL stays NULL."""
    return path.rlike(MALFORMED_ESCAPE)


def form_decode(path: Column) -> Column:
    """Form-style URL decoding: '+' is a space, %XX is a byte, bytes are UTF-8.

    Returns NULL for a malformed escape instead of failing the task.
    """
    return F.when(~has_malformed_escape(path), F.try_url_decode(path))


def title_from_path(path: Column, marker: str = WIKI_PREFIX) -> Column:
    """Raw article title of a request path: decode first, then take what follows the first marker.

    NULL for a malformed escape, '' when the decoded path has no marker.
    The decoded path is used once, so the decode runs once per evaluation.
    """
    pattern = "(?s)" + re.escape(marker) + "(.*)"
    return F.regexp_extract(form_decode(path), pattern, 1)


def spaces_to_underscores(title: Column) -> Column:
    return F.replace(title, F.lit(" "), F.lit("_"))


def underscores_to_spaces(title: Column) -> Column:
    return F.replace(title, F.lit("_"), F.lit(" "))


def contains_any(text: Column, patterns: list[str]) -> Column:
    """True when ``text`` contains any of the literal patterns (case-sensitive)."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | text.contains(p)
    return cond
