"""Keep one row per key, choosing deterministically.

The choice is a ``min`` over a struct of ``(is_null, value)`` pairs, so columns compare left
to right, ascending, with NULLs last. Being an aggregate, it gets Spark's map-side partial
aggregation: a key that holds a third of all rows collapses inside each input task before
the shuffle, unlike a ``row_number`` window, which sorts every row of the key in one task.
The result is the same whatever the partitioning or retries, so lost tasks recompute it
exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_struct(order: Sequence[str | Column], payload: Sequence[str] = ()) -> Column:
    """A struct whose natural ordering is ``order`` ascending with NULLs last."""
    fields = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        fields += [col.isNull().alias(f"n{i}"), col.alias(f"v{i}")]
    fields += [F.col(p).alias(f"p_{p}") for p in payload]
    return F.struct(*fields)


def first_by_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns sort first (NULLs last).

    ``payload`` columns ride along from the chosen row and break remaining ties.
    """
    best = df.groupBy(*keys).agg(F.min(order_struct(order, payload)).alias("_first"))
    return best.select(
        *keys,
        *[F.col(f"_first.v{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_first.p_{p}").alias(p) for p in payload],
    )
