"""String cleaning and null-handling helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")


def strip_bom(text: Column | str) -> Column:
    """Remove a leading UTF-8 byte order mark (BOM), if present."""
    return F.substr(
        text, F.startswith(text, F.lit("\N{BYTE ORDER MARK}")).cast("int") + 1
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def or_default(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def matching(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null."""
    return null_if_empty(F.regexp_extract(text, rf"\A(?:{pattern})\z", 0))
