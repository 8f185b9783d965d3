"""Destination names built from record content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfold.sources.records import ColumnOrName

# Separator between the parts of a destination name, and the one character
# rewritten inside each part (dots become dashes).
DESTINATION_SEPARATOR = "$"
DOT, DASH = ".", "-"

# What a search index rejects in its name, what it rejects at the start, and
# the most bytes the name may take.
NOT_IN_INDEX_NAME = r'[$\p{IsWhite_Space}\p{Cc},"*\\<>|/?#:]'
NOT_FIRST_IN_INDEX_NAME = "^[-_+]+"
INDEX_NAME_BYTES = 255


def name_fragment(part: ColumnOrName) -> Column:
    """One part of a destination name: every dot becomes a dash, nothing else
    changes (no trimming, no case folding, no escaping)."""
    c = F.col(part) if isinstance(part, str) else part
    return F.replace(c, F.lit(DOT), F.lit(DASH))


def destination_name(*parts: ColumnOrName, sep: str = DESTINATION_SEPARATOR) -> Column:
    """Join name fragments with ``sep``; null when any part is null.

    ``concat_ws`` would skip a null part and give a plausible wrong name, so
    plain ``concat`` is used.
    """
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(name_fragment(p))
    return F.concat(*pieces)


def index_name(destination: ColumnOrName) -> Column:
    """The destination's name for a search index: in lower case, with ``_`` for
    characters that an index rejects and none of ``_-+`` in front. Null when
    nothing is left or it is too long, since a shortened name could be another's."""
    c = F.col(destination) if isinstance(destination, str) else destination
    name = F.regexp_replace(F.regexp_replace(F.lower(c), NOT_IN_INDEX_NAME, "_"), NOT_FIRST_IN_INDEX_NAME, "")
    return F.when(F.octet_length(name).between(1, INDEX_NAME_BYTES), name)
