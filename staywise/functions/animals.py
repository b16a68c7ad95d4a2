"""Extract typed features from free-text animal descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    replace,
    rlike,
    when,
)

from staywise.functions.numbers import bin_label, flag
from staywise.functions.text import (
    WHITE_SPACE_PATTERN,
    ColumnOrName,
    first_matching_keyword,
    is_not_blank,
    pad_pattern,
)
from staywise.schema import UNKNOWN

# Number of days in each supported age unit.
DAYS_PER_UNIT = {"day": 1, "week": 7, "month": 30, "year": 365}
# Upper bin edges (in days) and labels for the age groups.
AGE_GROUP_EDGES = (180, 730, 2555)
AGE_GROUPS = ("baby", "young", "adult", "senior")

_SPACE = WHITE_SPACE_PATTERN
_AGE = pad_pattern(rf"([0-9]++){_SPACE}++(?i)(?:{'|'.join(DAYS_PER_UNIT)})s?")
# Matches text up to the first slash, excluding trailing whitespace.
_LIST_ITEM = rf"[^/]*[^/{_SPACE}]"
_FIRST_COLOR = rf"\A{_SPACE}*+({_LIST_ITEM})"
_FIRST_BREED = (
    rf"(?i)\A{_SPACE}*+({_LIST_ITEM}(?={_SPACE}++mix{_SPACE}*+(?:/|\z))|{_LIST_ITEM})"
)


def has_name(name: ColumnOrName) -> Column:
    """Return 1 if the animal has a name, or 0 if the name is null or blank."""
    return flag(is_not_blank(name))


def age_days(age: ColumnOrName) -> Column:
    """Convert an age such as ``3 weeks`` to days. Returns null unless it is one whole number and one unit."""
    unit_days = [
        when(rlike(age, lit(f"(?i){unit}")), days)
        for unit, days in DAYS_PER_UNIT.items()
    ]
    return _extract(age, _AGE).cast("double") * coalesce(*unit_days)


def age_group(days: ColumnOrName) -> Column:
    """Return the age group for an age in days, or ``Unknown`` for null."""
    return coalesce(bin_label(days, AGE_GROUP_EDGES, AGE_GROUPS), lit(UNKNOWN))


def sex(sex_text: ColumnOrName) -> Column:
    """Extract ``Female``, ``Male`` or ``Unknown`` from a string such as ``Spayed Female``."""
    return first_matching_keyword(sex_text, ("Female", "Male"))


def neuter_status(sex_text: ColumnOrName, merge_spayed: bool = False) -> Column:
    """Extract the neuter status: ``Neutered``, ``Spayed``, ``Intact`` or ``Unknown``.

    ``merge_spayed`` maps ``Spayed`` to ``Neutered`` so that the status does not encode sex.
    """
    status = first_matching_keyword(sex_text, ("Neutered", "Spayed", "Intact"))
    return replace(status, lit("Spayed"), lit("Neutered")) if merge_spayed else status


def primary_color(color: ColumnOrName) -> Column:
    """Return the first color in a value such as ``Black/White``, or ``Unknown`` if there is none."""
    return coalesce(_extract(color, _FIRST_COLOR), lit(UNKNOWN))


def primary_breed(breed: ColumnOrName) -> Column:
    """Return the first breed in a value such as ``Beagle Mix/Pug`` without its ``Mix`` suffix, or ``Unknown``."""
    return coalesce(_extract(breed, _FIRST_BREED), lit(UNKNOWN))


def is_mixed_breed(breed: ColumnOrName) -> Column:
    """Return 1 if the value lists multiple breeds or contains ``mix``, otherwise 0."""
    return coalesce(flag(rlike(breed, lit("(?i)/|mix"))), lit(0))


def _extract(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group, or null if the pattern does not match."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))
