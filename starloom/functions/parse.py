"""Cleaning and parsing of the feed's text values.

The feed exports every value as text. These expressions turn that text into typed values with
Spark's own casts, so they run inside whole-stage code generation. Anything that does not parse
becomes NULL; no row is ever dropped here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs): space, no-break space, ogham space mark,
# en quad through hair space (U+2000 to U+200A), narrow no-break space, medium mathematical
# space and ideographic space. Tabs and other controls are not in Zs and are kept.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# The three accepted timestamp layouts: yyyy-MM-dd HH:mm:ss, yyyy-MM-dd HH:mm and yyyy-MM-dd.
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\z"


#: A decimal or exponent numeral, ASCII white space around it allowed. Spark's cast to double
#: would also take NaN, infinities, type suffixes (12D) and hexadecimal floats.
NUMERAL = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strips edge Unicode spaces (keeping tabs and case); empty text becomes NULL."""
    text = _col(c)
    # Plain ASCII text, nearly all of it, needs only the cheap trim.
    plain = F.octet_length(text) == F.char_length(text)
    stripped = F.when(plain, F.trim(text)).otherwise(F.btrim(text, F.lit(SPACE_SEPARATORS)))
    return F.nullif(stripped, F.lit(""))


def rounded_int_from_text(text: Column) -> Column:
    """Already cleaned numeral text rounded half away from zero to an int (see
    :func:`parse_rounded_int`)."""
    return text.try_cast("decimal(38,0)").try_cast("int")


def money_from_text(text: Column) -> Column:
    """Already cleaned numeral text rounded half away from zero to ``decimal(18,2)``."""
    return text.try_cast("decimal(18,2)")


def float_id_from_text(text: Column) -> Column:
    """Already cleaned float-like identifier text as a bigint, rounding half to even."""
    # Whole numbers exported as floats, nearly all of them, need only the digits before ".0".
    plain = text.endswith(".0") & F.substring(text, -3, 1).between("0", "9")
    whole = F.when(plain, F.substring(text, F.lit(1), F.char_length(text) - 2)).try_cast("bigint")
    return F.coalesce(whole, F.when(text.rlike(NUMERAL), F.bround(text.try_cast("decimal(38,18)"))).try_cast("bigint"))


def timestamp_from_text(text: Column) -> Column:
    """Already cleaned timestamp text (three accepted layouts) as timestamp_ntz.

    Spark's cast alone would take other layouts too. Impossible dates and times (February 30, hour 24)
    become NULL, and the result never depends on the session time zone.
    """
    return F.when(text.rlike(TIMESTAMP_LAYOUT), text.try_cast("timestamp_ntz"))


def parse_rounded_int(c: str | Column) -> Column:
    """Cleaned decimal or exponent numeral, rounded half away from zero to an int.

    ``' 3 '`` is 3, ``'2.5'`` is 3, ``'-2.5'`` is -3, ``'1e1'`` is 10; ``'n/a'`` and values
    outside the int range are NULL. The cast to ``decimal(38,0)`` rounds half up on magnitude.
    """
    return rounded_int_from_text(clean_text(c))


def parse_money(c: str | Column) -> Column:
    """Cleaned numeral rounded half away from zero to two places, as ``decimal(18,2)``."""
    return money_from_text(clean_text(c))


def parse_float_id(c: str | Column) -> Column:
    """An identifier exported as a float (``'12345.0'``) as a bigint, rounding half to even."""
    return float_id_from_text(clean_text(c))


def parse_timestamp(c: str | Column) -> Column:
    """Cleaned ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd`` as timestamp_ntz."""
    return timestamp_from_text(clean_text(c))


def parse_raw_number(c: str | Column) -> Column:
    """Raw numeric reading for profiling: no trimming of Unicode spaces, no rounding.

    Spark's cast tolerates surrounding ASCII whitespace and accepts decimal and exponent
    numerals; anything else is NULL.
    """
    return F.when(_col(c).rlike(NUMERAL), _col(c).try_cast("double"))


def is_missing_raw(c: str | Column) -> Column:
    """A raw value is missing when it is NULL or exactly the empty string."""
    x = _col(c)
    return x.isNull() | (x == F.lit(""))


def starts_with_c(c: str | Column) -> Column:
    """True when the text starts with ``C`` or ``c`` (a cancellation invoice); NULL stays NULL."""
    return F.substring(_col(c), 1, 1).isin("C", "c")
