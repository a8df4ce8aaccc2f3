"""ANSI-safe typing of the text cells of an interval export.

Every parser is a plain Column expression (regex gate + ``try_cast``), so it runs inside
whole-stage codegen and never aborts a job on a bad cell: unreadable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space accepted around a value: blank, tab, LF, VT, FF, CR.
WS = r"[ \t\n\x0B\f\r]"

# A count: optional sign, ASCII digits, an optional '.' fraction that is dropped.
COUNT_BODY = rf"{WS}*[+-]?[0-9]+(?:\.[0-9]*)?{WS}*"
COUNT_PATTERN = rf"\A{WS}*([+-]?[0-9]+)(?:\.[0-9]*)?{WS}*\z"

# A duration: three counts separated by ':'; anything after a third ':' is ignored.
DURATION_PATTERN = rf"\A{COUNT_BODY}:{COUNT_BODY}:{COUNT_BODY}(?::[\s\S]*)?\z"

# A decimal number: optional sign, digits with an optional '.' fraction, optional exponent.
NUMBER_PATTERN = rf"\A{WS}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WS}*\z"

# Pattern of a cell that counts as empty rather than bad: NULL or only ASCII blanks.
BLANK_PATTERN = rf"\A{WS}*\z"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _readable(text: Column, pattern: str) -> Column:
    """The number in a text that matches, else NULL: a cast of text that isn't a number raises an error inside, which takes far longer."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def to_int(c: Column | str) -> Column:
    """Text count -> int: trimmed, fraction truncated, NULL when unreadable or beyond 32 bits."""
    return _readable(_col(c), COUNT_PATTERN).try_cast("int")


def hms_to_seconds(c: Column | str) -> Column:
    """``H:MM:SS`` text -> whole seconds as int.

    The text is split on ':'; the first three parts are read as counts (parts after the
    third are ignored, minutes or seconds above 59 accepted). Fewer than three parts, an
    unreadable part, or a total outside 32-bit int gives NULL.

    One anchored regex validates all three parts at once; of a validated part, the text
    before the '.' is the count.
    """
    # Validation nulls the input, so the split and casts below stay unconditional and
    # Spark evaluates the shared split once per cell.
    valid = F.when(_col(c).rlike(DURATION_PATTERN), _col(c))
    parts = F.split(valid, ":")

    def part(i: int) -> Column:
        return F.substring_index(F.get(parts, F.lit(i)), ".", 1).try_cast("int").cast("long")

    return (part(0) * 3600 + part(1) * 60 + part(2)).try_cast("int")


def percent_to_double(c: Column | str) -> Column:
    """Percent text -> double in percent units: every '%' removed, the rest read as a number."""
    stripped = F.replace(_col(c), F.lit("%"), F.lit(""))
    return _readable(stripped, NUMBER_PATTERN).try_cast("double")


def is_blank(c: Column | str) -> Column:
    """True for a cell that is NULL or only ASCII blanks."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)
