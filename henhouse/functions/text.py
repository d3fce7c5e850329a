"""Text and number repair expressions shared by the cleaning operators."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode whitespace (the White_Space property: tabs and line breaks
#: U+0009-U+000D, space, U+0085, no-break space U+00A0, U+1680, the spaces
#: U+2000-U+200A, line and paragraph separators U+2028-U+2029, U+202F,
#: U+205F, ideographic space U+3000) plus the byte-order mark U+FEFF.
WHITESPACE = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680,
                                      *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                                      0x3000, 0xFEFF])


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; null stays null.

    A character-set trim rather than a regular expression: it runs on every
    row of the largest tables, inside generated code.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def first_digits(col: Column) -> Column:
    """First run of ASCII digits read as a long, null when there is none or it is too long."""
    digits = F.regexp_extract(col.cast("string"), r"([0-9]+)", 1)
    return digits.try_cast("decimal(38,0)").try_cast("long")


def is_whole_number(text: Column) -> Column:
    """True when the text is an optionally signed integer (``12``, ``-3``, ``4.0``)."""
    return text.rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*$")


def to_long(text: Column) -> Column:
    """Whole-number text as a long, else null; so are numbers beyond a long."""
    return F.when(is_whole_number(text), F.trim(text).try_cast("decimal(38,6)").try_cast("long"))


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a double half-up on its shortest decimal text (2.675 gives 2.68); NaN and infinity are null."""
    dec = value.cast("string").try_cast("decimal(38,18)")
    return F.round(dec, scale).cast("double")


def normalize_name(name: str) -> str:
    """Column-name normalisation: NFKD, drop non-ASCII, space to ``_``, lower case."""
    ascii_only = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    return ascii_only.replace(" ", "_").lower()


def decimal_comma(text: Column) -> Column:
    """Read ``0,5`` and ``0.5`` alike as a double, null when not numeric."""
    t = F.regexp_replace(trim_ws(text), ",", ".")
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.cast("double"))
