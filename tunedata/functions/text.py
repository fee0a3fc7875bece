"""Whitespace and end-of-text helpers shared by the truncation and quality rules.

Spark's ``trim`` removes only spaces and its ``\\s`` covers six characters, while
the rules are defined over Python's notion of whitespace. The helpers below
trim an explicit character set so the result matches ``str.strip()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts: controls 9-13 and 28-31,
# space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
PY_WHITESPACE = "".join(
    chr(c)
    for c in [
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ]
)

# Characters that end a complete sentence.
SENTENCE_END = "。！？.!?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(t: Column | str) -> Column:
    """``t.strip()`` with Python's whitespace set."""
    return F.btrim(_col(t), F.lit(PY_WHITESPACE))


def rstrip_ws(t: Column | str) -> Column:
    """``t.rstrip()`` with Python's whitespace set.

    Spark's two-argument SQL ``rtrim`` takes the characters to remove first.
    """
    return F.call_function("rtrim", F.lit(PY_WHITESPACE), _col(t))


def last_char(t: Column | str) -> Column:
    """Last code point of ``t``; ``''`` for an empty string.

    ``substring(t, -1, 1)`` rather than ``right(t, 1)``: the latter expands to
    a null check plus a substring, which evaluates its argument twice.
    """
    return F.substring(_col(t), -1, 1)


def last_visible_char(t: Column | str) -> Column:
    """Last character that is not whitespace; ``''`` when there is none."""
    return F.substring(rstrip_ws(t), -1, 1)


def char_in(ch: Column, chars: str) -> Column:
    """True when the one-character string ``ch`` is one of ``chars`` (false for ``''``)."""
    return (F.length(ch) == 1) & (F.instr(F.lit(chars), ch) > 0)


def count_of(t: Column | str, s: str) -> Column:
    """Number of non-overlapping occurrences of the single character ``s`` in ``t``."""
    t = _col(t)
    return F.length(t) - F.length(F.replace(t, F.lit(s), F.lit("")))


def has_content(t: Column | str) -> Column:
    """True when ``t`` holds a character that is not whitespace."""
    return F.length(strip_ws(t)) > 0


def utf8_length(t: Column | str) -> Column:
    """Length of ``t`` in UTF-8 bytes."""
    return F.octet_length(_col(t))
