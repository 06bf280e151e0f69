"""Reading and formatting talk durations.

Durations arrive as free text (``754``, `` 754 ``, ``754.3``, ``n/a``, ``12:34``
...). The topic catalog reads them as whole seconds and shows them as
``MM:SS`` with no hour field. Both steps are plain Column expressions, so they
stay inside whole-stage code generation and behave the same whether or not ANSI
mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a duration may have around it: spaces and ASCII control characters, such
# as tabs and line ends, which casts to numbers ignore too.
_AROUND = r"[\x00-\x20\x7F]*"
# Text accepted as a duration: optional sign, digits, and optionally a dot
# followed by digits. Group 1 is the integer part.
DURATION_PATTERN = rf"^{_AROUND}([+-]?[0-9]+)([.][0-9]+)?{_AROUND}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_seconds(c: Column | str) -> Column:
    """Duration text to a 32-bit integer of seconds, null when unreadable.

    The integer part is kept (``12.7`` gives 12, ``-1.5`` gives -1); values
    outside the 32-bit range, exponents, clock notation and empty text give
    null.
    """
    text = _col(c)
    whole = F.regexp_extract(text, DURATION_PATTERN, 1)
    return F.when(text.rlike(DURATION_PATTERN), whole.try_cast("int"))


def format_duration(seconds: Column | str) -> Column:
    """Whole seconds to ``MM:SS``; minutes are unbounded, null stays null.

    Minutes use floor division and seconds the non-negative remainder, so -1
    gives ``-1:59`` and 6000 gives ``100:00``. Each part has at least two
    characters, zero-padded after any sign.
    """
    s = _col(seconds).cast("long")
    minutes = F.floor(s / F.lit(60))
    rest = F.pmod(s, F.lit(60))
    return F.when(s.isNotNull(), F.format_string("%02d:%02d", minutes, rest))


def duration_category(c: Column | str) -> Column:
    """How :func:`parse_seconds` treats a raw duration.

    ``null`` (no text), ``unparsed`` (text that reads as null), ``negative``,
    ``truncated`` (a dot was dropped), ``clean`` (otherwise).
    """
    raw = _col(c)
    seconds = parse_seconds(raw)
    had_dot = F.regexp_extract(raw, DURATION_PATTERN, 2) != F.lit("")
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(seconds.isNull(), F.lit("unparsed"))
        .when(seconds < 0, F.lit("negative"))
        .when(had_dot, F.lit("truncated"))
        .otherwise(F.lit("clean"))
    )
