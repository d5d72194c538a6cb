"""List-in-a-string helpers and text measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_space(c: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_items(text: Column, separator: str = ",") -> Column:
    """Split ``text`` at ``separator``, trim each item and drop empty items.

    NULL text gives NULL, which ``explode`` turns into no row.
    """
    items = F.transform(F.split(text, separator), trim_space)
    return F.filter(items, lambda x: x != "")


def distinct_items(text: Column, separator: str = ",") -> Column:
    """:func:`split_items` with repeated items removed."""
    return F.array_distinct(split_items(text, separator))


def is_blank(text: Column) -> Column:
    """True when the text is NULL, empty or only white space."""
    return text.isNull() | (F.trim(F.regexp_replace(text, r"\s+", "")) == "")


def char_length(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)
