"""Text-to-number expressions with a strict "plain number" rule.

Spark's own cast accepts forms a source system never means as numbers (``1d``,
``NaN``, ``inf``, hexadecimal floats), so the text is guarded by a regular
expression first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional ASCII white space, optional sign, digits with an optional point and
# digits (or a point and digits), an optional exponent, optional white space.
PLAIN_NUMBER: str = r"^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$"


def coerce_numeric(c: Column) -> Column:
    """A double when the whole text is a plain number, else null."""
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_grouped_number(c: Column, separator: str = ",") -> Column:
    """Remove every grouping ``separator`` from the text, then apply :func:`coerce_numeric`."""
    return coerce_numeric(F.replace(c.cast("string"), F.lit(separator), F.lit("")))


def decimal_text(c: Column) -> Column:
    """A double as plain decimal text without an exponent; it reads back as the same double."""
    text = c.cast("string")
    part = lambda k: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", k)
    power = part(4).try_cast("int")
    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(part(1), whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~text.contains("E"), text).when(power > 0, large).otherwise(small)
