"""Decoding of the listing export's attribute text.

Attribute values arrive as text in the export's own style: ``True``/``False``/``None``,
quoted values such as ``u'free'`` or ``'free'``, and dictionaries written as Python literals
such as ``{'garage': True, 'lot': False}``. Everything here is a regular expression over a
column, so decoding runs in the JVM without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five dictionary attributes and their documented keys, in documented order, with the
# column prefix each one gets when flattened.
DICT_ATTRIBUTES = {
    "Ambience": ("ambience", ["casual", "classy", "divey", "hipster", "intimate", "romantic",
                              "touristy", "trendy", "upscale"]),
    "BusinessParking": ("parking", ["garage", "lot", "street", "valet", "validated"]),
    "GoodForMeal": ("meal", ["breakfast", "brunch", "dessert", "dinner", "latenight", "lunch"]),
    "DietaryRestrictions": ("diet", ["dairy-free", "gluten-free", "halal", "kosher", "soy-free",
                                     "vegan", "vegetarian"]),
    "Music": ("music", ["background_music", "dj", "jukebox", "karaoke", "live", "no_music",
                        "video"]),
}

_KEY = r"""u?(?:'[^'\\]*'|"[^"\\]*")"""
_VALUE = rf"(?:True|False|None|true|false|null|-?[0-9]+(?:\.[0-9]+)?|{_KEY})"
_PAIR = rf"\s*{_KEY}\s*:\s*{_VALUE}\s*"
# A whole dictionary literal of booleans, None, numbers and texts (Python or JSON spelling).
BOOL_DICT_PATTERN = rf"^\s*\{{(?:{_PAIR}(?:,{_PAIR})*,?)?\s*\}}\s*$"


def strip_quotes(c: Column) -> Column:
    """Remove outer ``u'...'`` or ``'...'`` quotes; the text ``None`` becomes NULL."""
    stripped = F.regexp_replace(c, r"^u?'(.*)'$", "$1")
    return F.when(stripped != "None", stripped)


def is_true_text(c: Column) -> Column:
    """1 when the text is ``True`` or ``true``, else 0 (NULL included)."""
    return F.coalesce(c.isin("True", "true").cast("int"), F.lit(0))


def dict_value(text: Column, key: str) -> Column:
    """Boolean value of ``key`` inside a dictionary literal.

    True for ``True``/``true``, false for ``False``/``false``. NULL when the key is absent or
    None or no boolean, or when the text is NULL, ``None``, ``{}`` or not a flat dictionary. When a
    key is repeated, the last occurrence wins, as it does for a Python literal.
    """
    escaped = key.replace("-", r"\-")
    pattern = rf"""['"]{escaped}['"]\s*:\s*(True|False|None|true|false|null)"""
    found = F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), 1), F.lit(-1))
    valid = text.rlike(BOOL_DICT_PATTERN)
    value = (F.when(found.isin("True", "true"), F.lit(True))
             .when(found.isin("False", "false"), F.lit(False)))
    return F.when(valid, value)


def dict_flag(text: Column, key: str) -> Column:
    """1 when ``key`` is true inside the dictionary literal, else 0."""
    return F.coalesce(dict_value(text, key).cast("int"), F.lit(0))


def flattened_column_name(prefix: str, key: str) -> str:
    return f"{prefix}_{key.replace('-', '_')}"


def flatten_dict_columns(attributes: Column) -> list[Column]:
    """One boolean column per documented key of the five dictionary attributes."""
    out = []
    for attr, (prefix, keys) in DICT_ATTRIBUTES.items():
        for key in keys:
            out.append(dict_value(attributes[attr], key).alias(flattened_column_name(prefix, key)))
    return out
