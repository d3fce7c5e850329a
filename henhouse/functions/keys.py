"""Study, pen and subject keys as column expressions.

Raw study codes come in two spellings: dashed ``YY-N-LETTERS`` (``22-1-MEGA``)
and compact ``YYLETTERSN`` (``21AAAA24``), sometimes with stray whitespace.
Every table is rekeyed to one canonical id ``YYYY-LETTERS-NNN`` so that all
of them join on the same key.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from henhouse.functions.text import trim_ws

#: Dashed code: year, order number, project letters.
DASHED = r"^(\d+)-(\d+)-([^-\s]+)$"
#: Compact code: two-digit year, upper-case project letters, order number.
COMPACT = r"^(\d{2})([A-Z]+)(\d+)$"

#: The usual spellings: an order number of at most three digits, and at most spaces after the code.
PLAIN_DASHED = r"^[0-9]{2}-[0-9]{1,3}-[A-Za-z0-9]+ *\z"
PLAIN_COMPACT = r"^[0-9]{2}[A-Z]+[0-9]{1,3} *\z"

#: Default site code inside pen keys (``<study>_<site>_<pen>``).
DEFAULT_SITE = "S01"


def pad_number(value: Column, width: int) -> Column:
    """Zero-pad an integer to at least ``width`` characters without truncating.

    Same text as ``%0<width>d`` (a minus sign counts toward the width), built
    from string functions so it stays cheap on every row.
    """
    v = value.cast("long")
    digits = F.abs(v).cast("string")

    def padded(n: int) -> Column:
        return F.when(F.length(digits) >= n, digits).otherwise(F.lpad(digits, n, "0"))
    return F.when(v >= 0, padded(width)).when(v < 0, F.concat(F.lit("-"), padded(width - 1)))


def _full_year(year: Column) -> Column:
    return (F.when(F.length(year) == 4, year)
            .when(F.length(year) == 2, F.concat(F.lit("20"), year))
            .otherwise(F.concat(F.lit("200"), year)))


def dashed_study_id(code: Column) -> Column:
    """Canonical id of a dashed code, null when the code is not dashed."""
    c = trim_ws(code)
    parts = F.split(c, "-")
    return F.when(c.rlike(DASHED), F.concat_ws(
        "-", _full_year(F.get(parts, 0)), F.get(parts, 2),
        pad_number(F.get(parts, 1).cast("long"), 3)))


def compact_study_id(code: Column) -> Column:
    """Canonical id of a compact code, null when the code is not compact."""
    c = trim_ws(code)
    return F.when(c.rlike(COMPACT), F.concat_ws(
        "-", F.concat(F.lit("20"), F.substring(c, 1, 2)), F.regexp_extract(c, COMPACT, 2),
        pad_number(F.regexp_extract(c, COMPACT, 3).cast("long"), 3)))


def study_id(code: Column) -> Column:
    """Canonical study id of a raw code; an unrecognised code is kept trimmed.

    Evaluated on every row of the large tables, so each branch does one
    pattern test and then cheap splits; the branches run only when their
    test passes.
    """
    return F.coalesce(dashed_study_id(code), compact_study_id(code), trim_ws(code))


def stored_study_id(column: str) -> Column:
    """:func:`study_id` of a stored column, for tables of many rows.

    Evaluated on every row of the large tables, so the usual spellings take one
    pattern test and a few cuts of the text. Only the others are taken apart in
    full, within ``transform``: its body stays out of the generated code, which
    would otherwise be too long for the JVM to compile. It names the code many
    times, so a computed code would make plans grow out of hand.
    """
    code = F.col(column)

    def plain(letters: Column, order: Column) -> Column:
        return F.concat(F.lit("20"), F.substring(code, 1, 2), F.lit("-"), letters, F.lit("-"), F.lpad(order, 3, "0"))

    digits, capitals = F.lit(string.digits + " "), F.lit(string.ascii_uppercase)
    return (F.when(code.rlike(PLAIN_DASHED), plain(F.rtrim(F.substring_index(code, "-", -1)),
                                                   F.substring_index(F.substring(code, 4, 3), "-", 1)))
            .when(code.rlike(PLAIN_COMPACT), plain(F.btrim(code, digits), F.rtrim(F.ltrim(F.substring(code, F.lit(3), F.length(code)), capitals))))
            .otherwise(F.get(F.transform(F.array(trim_ws(code)), lambda c: F.coalesce(
                dashed_study_id(c), compact_study_id(c), c)), F.lit(0))))


def pool_id(study: Column, pen: Column, site: str = DEFAULT_SITE) -> Column:
    """Pen key ``EUPOOLID = <study>_<site>_<pen, at least 3 digits>``."""
    return F.concat(study, F.lit(f"_{site}_"), pad_number(pen, 3))


def subject_id(pool: Column, number: Column, temporary: bool = False) -> Column:
    """Bird key: ``<pool>_<number:05>``, with a trailing ``T`` when temporary."""
    suffix = F.lit("T") if temporary else F.lit("")
    return F.concat(pool, F.lit("_"), pad_number(number, 5), suffix)


def with_study_id(df, source: str = "study_code", target: str = "study_id"):
    """Add the canonical id column next to a raw code column."""
    return df.withColumn(target, study_id(F.col(source)))
