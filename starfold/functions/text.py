"""Text cleaning expressions: missing-value tokens, edge white space, lookups, defaults.

Every function takes and returns a :class:`~pyspark.sql.Column`, so the work stays
inside Spark's generated code and can be combined freely in ``select``/``withColumns``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a CSV extract uses for "no value". A field exactly equal to one of
# these reads as null (the common NA spellings of spreadsheet and CSV tools).
NA_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters removed from both ends by "strip": the Unicode White_Space set plus
# the ASCII information separators U+001C..U+001F (tab, newline, vertical tab,
# form feed, carriage return, separators, space, next line, no-break space,
# ogham space, the U+2000..U+200A spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
EDGE_WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_na_tokens(c: Column, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """Null when ``c`` is null or exactly equals a missing-value token, else ``c``."""
    return F.when(~c.isin(list(tokens)), c)


def strip_edges(c: Column, chars: str = EDGE_WHITESPACE) -> Column:
    """Remove every character of ``chars`` from both ends; inner characters stay."""
    return F.btrim(c, F.lit(chars))


def normalize_text(c: Column) -> Column:
    """Strip Unicode white space from both ends and lower-case. Idempotent."""
    return F.lower(strip_edges(c))


def canonicalize_values(c: Column, aliases: Mapping[str, str], default: str) -> Column:
    """Look up the normalized text in ``aliases``; unlisted or null gives ``default``."""
    table = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(table, normalize_text(c)), F.lit(default))


def default_blank(c: Column, default: str) -> Column:
    """Strip the edges; null, or empty after stripping, gives ``default``."""
    return F.coalesce(F.nullif(strip_edges(c), F.lit("")), F.lit(default))


def replace_sentinels(c: Column, sentinels: Iterable[str], default: str) -> Column:
    """Null or a value exactly equal to a sentinel gives ``default``; nothing is stripped."""
    return F.when(c.isNull() | c.isin(list(sentinels)), F.lit(default)).otherwise(c)
