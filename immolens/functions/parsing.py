"""Column expressions that turn the scraper's text fields into numbers.

All of them stay inside Spark's generated code: no Python runs per row. A value
is only cast when it is a plain decimal number, so the result never depends on
the lenient extras of a cast (exponents, ``d``/``f`` suffixes, whitespace).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# The surface unit that adverts append to the area: space, m, superscript two.
AREA_SUFFIX = " m²"

# The two spellings of the villa type; the first is rewritten to the second.
VILLA_SPELLING = "villa & riad"
VILLA_CANONICAL = "villa&riad"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text) -> Column:
    """The text read as a double when it is a plain decimal number, else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_price(text) -> Column:
    """Price text to a double: every character but ASCII digits and '.' is deleted.

    '1 250 000 DH' is 1250000, '1,5 M DH' is 15, '1.250 DH' is 1.25,
    '-500 DH' is 500; '1.250.000 DH' and text without digits give null.
    """
    return decimal_or_null(F.regexp_replace(_col(text), r"[^0-9.]", ""))


def parse_area(text) -> Column:
    """Area text to an int: every ' m²' is removed, the rest truncated to an int.

    '85.5 m²' is 85; '120m²', '120 m2', '1 200 m²' and 'n/a' are null, and so is
    a value outside the int range.
    """
    return decimal_or_null(F.replace(_col(text), F.lit(AREA_SUFFIX), F.lit(""))).try_cast("int")


def parse_count(text) -> Column:
    """Bedrooms or bathrooms text to a double; '7+', '4+' and '' are null."""
    return decimal_or_null(text)


def unify_property_type(text) -> Column:
    """Rewrites exactly 'villa & riad' to 'villa&riad'; other labels pass through."""
    t = _col(text)
    return F.when(t == F.lit(VILLA_SPELLING), F.lit(VILLA_CANONICAL)).otherwise(t)


def missing(c, numeric: bool = False) -> Column:
    """True when a value is null, or NaN when ``numeric`` (a double column)."""
    x = _col(c)
    return (x.isNull() | F.isnan(x)) if numeric else x.isNull()
