"""Text cleaning helpers. Whitespace always means Unicode whitespace, not just the ASCII space."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    rlike,
    substring,
    substring_index,
    when,
)

from staywise.schema import UNKNOWN

ColumnOrName = Column | str

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"
HEADER_SEPARATOR_PATTERN = "[^a-z0-9]+"

_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
_ESCAPED = {_ESCAPE: f"{_ESCAPE}e", _SEPARATOR: f"{_ESCAPE}s"}


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def collection_literal(
    values: Sequence | Mapping, data_type: str = "array<string>"
) -> Column:
    """Build an array or map literal as a single constant-folded expression; ``lit`` creates one per element."""
    return from_json(lit(json.dumps(values)), data_type)


def is_not_blank(text: ColumnOrName) -> Column:
    """Return true if the string contains a non-whitespace character, or false if it is blank or null."""
    return coalesce(rlike(text, lit(f"[^{WHITE_SPACE_PATTERN}]")), lit(False))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty.

    Most values start and end with printable ASCII, and checking for that is much cheaper than trimming.
    """
    text_col = to_column(text)
    is_trimmed = text_col.between("!", "~") & substring(text_col, -1, 1).between(
        "!", "~"
    )
    return when(is_trimmed, text_col).when(
        is_not_blank(text_col), btrim(text_col, lit(WHITE_SPACE))
    )


def pad_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing leading and trailing whitespace."""
    return rf"\A{WHITE_SPACE_PATTERN}*+{pattern}{WHITE_SPACE_PATTERN}*+\z"


def normalize_category(text: ColumnOrName) -> Column:
    """Trim the string, replacing null and blank values with ``Unknown``."""
    return coalesce(trim_to_null(text), lit(UNKNOWN))


def first_matching_keyword(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the first entry in ``keywords`` that is a case-insensitive substring of the text, or ``Unknown``."""
    matches = [
        when(rlike(text, lit(rf"(?i)\Q{keyword}\E")), keyword) for keyword in keywords
    ]
    return coalesce(*matches, lit(UNKNOWN))


def normalise_header(name: ColumnOrName) -> Column:
    """Convert a header to snake case, so ``Animal ID`` and `` ANIMAL - ID* `` both become ``animal_id``."""
    return btrim(regexp_replace(lower(name), HEADER_SEPARATOR_PATTERN, "_"), lit("_"))


def pack_texts(texts: Sequence[ColumnOrName]) -> Column:
    """Pack nullable strings into one string. In a shuffle, a short string's offset and padding outweigh its data."""
    parts = []
    for text in texts:
        for raw, escaped in _ESCAPED.items():
            text = replace(text, lit(raw), lit(escaped))
        parts.append(coalesce(text, lit(_ESCAPE)))
    return concat_ws(_SEPARATOR, *parts)


def unpack_texts(packed: ColumnOrName, names: Sequence[str]) -> dict[str, Column]:
    """Unpack the output of :func:`pack_texts` into columns keyed by name. All are null if ``packed`` is null."""
    columns = {}
    for position, name in enumerate(names, 1):
        text = nullif(
            substring_index(
                substring_index(packed, _SEPARATOR, position), _SEPARATOR, -1
            ),
            lit(_ESCAPE),
        )
        for raw, escaped in reversed(_ESCAPED.items()):
            text = replace(text, lit(escaped), lit(raw))
        columns[name] = text
    return columns


def format_percent(percent: ColumnOrName, decimals: int = 2) -> Column:
    """Format a percentage for display, such as ``41.67%``, preserving nulls."""
    return when(isnotnull(percent), format_string(f"%.{decimals}f%%", percent))


def format_value_with_percent(value: ColumnOrName, percent: ColumnOrName) -> Column:
    """Format a value with its percentage, such as ``Stray (61.3%)``."""
    return concat(value, lit(" ("), format_percent(percent, 1), lit(")"))
