"""Stable 64-bit surrogate keys.

A key is the 64-bit xxHash of an unambiguous text encoding of the natural key: each part is
written as ``<length>:<text>``, NULL as ``~``, and parts are joined by ``|``. Equal natural
keys therefore get equal ids on every run and cluster, independent of partitioning, and no
driver round trip or global sort is needed. Distinct keys could in principle collide; the
constraint check reports any collision as a primary-key violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode_part(c: Column) -> Column:
    text = c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def normalize_double(c: Column) -> Column:
    """Map -0.0 to 0.0, as Spark's grouping does, so the key text of equal groups agrees."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def key_text(*parts: Column) -> Column:
    """The unambiguous text encoding of a natural key."""
    return F.concat_ws("|", *[_encode_part(p) for p in parts])


def surrogate_key(*parts: Column) -> Column:
    """A 64-bit id naming the tuple ``parts``."""
    return F.xxhash64(key_text(*parts))
