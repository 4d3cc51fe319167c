"""Parsing of the bracketed tag list and the attributes taken from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.numbers import INTEGER_PATTERN
from staylens.functions.text import strip_unicode

# Trip tags and the trip type each one stands for.
TRIP_TAGS = {"Business trip": "Business", "Leisure trip": "Leisure"}

# The six party-type tags, in their usual listing order.
PARTY_TYPES = [
    "Couple",
    "Family with older children",
    "Family with young children",
    "Group",
    "Solo traveler",
    "Travelers with friends",
]

STAY_MARKER = "Stayed"


def parse_tags(col: Column) -> Column:
    """Tags as an array: brackets and apostrophes deleted, split on every
    comma, each piece stripped of surrounding Unicode white space.

    A null list counts as ''; ``[]`` gives ``['']``.  A comma inside a quoted
    tag splits it, exactly as the export's consumers always did.
    """
    bare = F.translate(F.coalesce(col, F.lit("")), "[]'", "")
    return F.transform(F.split(bare, ",", -1), strip_unicode)


def _last(tags: Column, predicate) -> Column:
    return F.try_element_at(F.filter(tags, predicate), F.lit(-1))


def visit_length(tags: Column) -> Column:
    """Nights stayed: the last tag containing 'Stayed', split on single
    spaces, second word read as an integer; NULL when unreadable."""
    last = _last(tags, lambda t: t.contains(STAY_MARKER))
    second = F.get(F.split(last, " ", -1), 1)
    return F.when(second.rlike(INTEGER_PATTERN), second.try_cast("int"))


def trip_type(tags: Column) -> Column:
    """'Business' or 'Leisure' from the last exact trip tag, else NULL."""
    last = _last(tags, lambda t: t.isin(list(TRIP_TAGS)))
    return F.substring_index(last, " ", 1)


def visitor_type(tags: Column) -> Column:
    """The last tag that is exactly one of the six party types, else NULL."""
    return _last(tags, lambda t: t.isin(PARTY_TYPES))
