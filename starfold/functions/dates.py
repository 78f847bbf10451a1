"""Mixed-format date parsing.

A source that writes dates in several layouts is parsed by trying each layout
in order; the first that yields a real calendar date wins. Spark's datetime
patterns match the whole text, reject impossible dates and accept one- or
two-digit days and months for ``d`` and ``M``.

A failed parse is expensive (the parser signals it with an exception), so each
layout is tried only on text of its shape: a regular expression derived from
the pattern (digits for ``y``, ``M`` and ``d``, three letters for ``MMM``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starfold.functions.text import strip_edges

ISO_DATE: str = "yyyy-MM-dd"


def shape_of(pattern: str) -> str:
    """Regular expression of the texts a date pattern can match.

    ``yyyy`` is four digits, ``d``/``dd``/``M``/``MM`` one or two digits, ``MMM``
    three letters; any other character stands for itself.
    """
    out = []
    for run in re.finditer(r"(y+|M+|d+|.)", pattern):
        tok = run.group(0)
        if tok[0] == "y":
            out.append(f"[0-9]{{{len(tok)}}}")
        elif tok[0] in "dM" and len(tok) <= 2:
            out.append("[0-9]{1,2}")
        elif tok == "MMM":
            out.append("[A-Za-z]{3}")
        else:
            out.append(re.escape(tok))
    return "^" + "".join(out) + "$"


def _try_format(s: Column, fmt: str) -> Column:
    return F.when(s.rlike(shape_of(fmt)), F.try_to_date(s, fmt))


def parse_mixed_dates(c: Column, formats: Sequence[str]) -> Column:
    """Strip the edges, then the first of ``formats`` that parses the whole text; else null."""
    s = strip_edges(c)
    return F.coalesce(*[_try_format(s, fmt) for fmt in formats])


def matched_format(c: Column, formats: Sequence[str], unparsed: str = "unparsed") -> Column:
    """Name of the first format that parses ``c``; ``unparsed`` when none does, null for null."""
    s = strip_edges(c)
    out = F.when(c.isNull(), F.lit(None).cast("string"))
    for fmt in formats:
        out = out.when(_try_format(s, fmt).isNotNull(), F.lit(fmt))
    return out.otherwise(F.lit(unparsed))


def format_date(c: Column, pattern: str = ISO_DATE) -> Column:
    """Render a date as text (ISO ``yyyy-MM-dd`` by default); null stays null."""
    return F.date_format(c, pattern)
