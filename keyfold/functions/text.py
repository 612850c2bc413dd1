"""Tests on stored text values, as JVM-side column expressions.

The strict gate counts a field as set only when it holds a character above
U+0020; tab, newline, carriage return and space alone leave it empty, while
no-break and ideographic spaces count as content.  The main-present gate
tests for the exact empty string instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character above U+0020 (Java regex syntax).
_ABOVE_SPACE = r"[^\x00-\x20]"

# Characters with the Unicode White_Space property: U+0009..U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_NOT_WHITE_SPACE = r"[^\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_content(c: Column | str) -> Column:
    """True when the value holds a character above U+0020 (null counts as empty)."""
    return F.coalesce(_col(c).rlike(_ABOVE_SPACE), F.lit(False))


def is_blank_strict(c: Column | str) -> Column:
    """Empty under the strict gate: null, "" or only characters at or below U+0020."""
    return ~has_content(c)


def is_empty(c: Column | str) -> Column:
    """Empty under the main-present gate: null or exactly ""."""
    return F.coalesce(_col(c), F.lit("")) == F.lit("")


def text_class(c: Column | str) -> Column:
    """Classify a value as null, empty, blank, other_space or filled.

    blank: not empty and every character at or below U+0020.
    other_space: every character is Unicode white space and one is above U+0020.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == F.lit(""), F.lit("empty"))
        .when(~c.rlike(_ABOVE_SPACE), F.lit("blank"))
        .when(~c.rlike(_NOT_WHITE_SPACE), F.lit("other_space"))
        .otherwise(F.lit("filled"))
    )


def gate_strict(feed: Column | str, main_info1: Column | str, main_info2: Column | str) -> Column:
    """Strict emission: every main update, and other updates once both main fields are set."""
    return (_col(feed) == F.lit("main")) | (has_content(main_info1) & has_content(main_info2))


def gate_main_present(main_info1: Column | str) -> Column:
    """Main-present emission: any update after which the first main field is not exactly ""."""
    return ~is_empty(main_info1)


def entity_norm(col: str) -> Column:
    """An id without surrounding characters up to U+0020, in upper case."""
    return F.upper(F.trim(F.col(col), F.lit("".join(map(chr, range(0x21))))))
