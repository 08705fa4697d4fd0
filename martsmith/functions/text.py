"""Text helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
#: return, space, next line, no-break space, ogham space mark, the en quad to hair space
#: range U+2000-U+200A, line separator, paragraph separator, narrow no-break space, medium
#: mathematical space and ideographic space.
UNICODE_WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0 "
                      + "".join(chr(c) for c in range(0x2000, 0x200B))
                      + "    　")


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of every kind, not only spaces.

    Spark's ``trim`` removes spaces alone and leaves tabs behind; this trims every Unicode
    White_Space character, without a regular expression.
    """
    c = _col(col).cast("string")
    # Trimming looks up each character in a list. Most text starts and ends with visible ASCII and needs none.
    return F.when(_starts_visible(c) & _starts_visible(F.substring(c, -1, 1)), c).otherwise(
        F.btrim(c, F.lit(UNICODE_WHITESPACE)))


def _starts_visible(c: Column) -> Column:
    return (c >= F.lit("!")) & (c < F.lit("\x7f"))


def blank_to_null(col: Column | str) -> Column:
    """The empty string becomes NULL; every other value, blanks included, is kept."""
    c = _col(col)
    return F.nullif(c, F.lit(""))


def slugify(value: str) -> str:
    """Make a value usable as a column name.

    Lower-cases, turns spaces and dashes into ``_``, drops any other character that is not a
    letter, digit or ``_``, and puts ``_`` before a leading digit.
    """
    s = re.sub(r"[ -]+", "_", str(value).lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    if s[:1].isdigit():
        s = "_" + s
    return s


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
