"""Text normalisation for dates, tags and speaker lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A run of letters and decimal digits of any script.
_WORD = r"[\p{L}\p{Nd}]+"
# ISO date prefix (yyyy-mm-dd...) and day/month/year dates.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DMY_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
# Separators between speaker names in one ``speakers`` value.
SPEAKER_SEPARATORS = r", | & "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Removes Unicode white space from both ends of the text."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def publish_month(c: Column | str) -> Column:
    """``yyyy-mm`` from a publication date, null when the date is unreadable.

    ISO text (``2019-03-04T17:00:00Z`` or ``2019-03-04``) keeps its first seven
    characters; ``dd/mm/yyyy`` becomes ``yyyy-mm``; anything else is null.
    """
    text = _col(c)
    return (
        F.when(text.rlike(_ISO_DATE), F.substring(text, 1, 7))
        .when(
            text.rlike(_DMY_DATE),
            F.concat(
                F.regexp_extract(text, _DMY_DATE, 3),
                F.lit("-"),
                F.regexp_extract(text, _DMY_DATE, 2),
            ),
        )
    )


def normal_tag(c: Column | str) -> Column:
    """Tag with surrounding white space removed, then lower-cased."""
    return F.lower(strip_space(c))


def words(c: Column | str) -> Column:
    """Array of the text's words in lower case, in order; none for null."""
    found = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(_WORD), 0)
    return F.transform(found, lambda w: F.lower(w))


def speaker_names(c: Column | str) -> Column:
    """Array of speaker names: split at ``, `` and `` & ``, trimmed, no ''."""
    parts = F.split(_col(c), SPEAKER_SEPARATORS)
    trimmed = F.transform(parts, lambda p: strip_space(p))
    return F.filter(trimmed, lambda p: p != F.lit(""))
