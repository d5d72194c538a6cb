"""Profiling of the nested listing records and flattening of their dictionary attributes.

The schema profile counts the declared columns and fields within Spark's generated code. Dictionary
attributes are Python literals that only a literal parser reads faithfully, so their texts are counted
first, and each distinct one is parsed once in a Python worker.
"""

from __future__ import annotations

import ast
import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.attributes import flatten_dict_columns
from marketlens.plans.warehouse import kept_business_rows

PROFILE_SCHEMA = "path string, type string, occurrences bigint"

# The record walker runs in Python workers; shipping this module's functions by value means
# executors need only PySpark, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_dict_text(text: str):
    """A dictionary parsed from Python-literal or JSON text, or None when it is neither."""
    for parse in (ast.literal_eval, json.loads):
        try:
            value = parse(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            continue
        if isinstance(value, dict):
            return value
    return None


def leaf_paths(value, prefix: str, found: set[tuple[str, str]]) -> None:
    """Add (path, type name) for every leaf under ``value``; an empty dictionary adds nothing."""
    if isinstance(value, str) and value.startswith("{"):
        parsed = parse_dict_text(value)
        value = value if parsed is None else parsed
    if isinstance(value, dict):
        for key, child in value.items():
            leaf_paths(child, f"{prefix}.{key}", found)
    else:
        found.add((prefix, type(value).__name__))


def _profile_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, type, occurrences) from the counts of dictionary-like texts."""
    for batch in batches:
        counts: Counter = Counter()
        for row in batch.to_pylist():
            found: set[tuple[str, str]] = set()
            leaf_paths(row["text"], row["path"], found)
            counts.update(dict.fromkeys(found, row["occurrences"]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([path for path, _ in counts], pa.string()), pa.array([name for _, name in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], names=["path", "type", "occurrences"])


#: Names of the value types in the profile.
TYPE_NAMES = {"string": "str", "tinyint": "int", "smallint": "int", "int": "int", "bigint": "int", "float": "float",
              "double": "float", "boolean": "bool"}


def _leaves(schema: StructType, parent: Column | None = None, prefix: str = "") -> Iterator[Column]:
    """For each declared leaf (path, type, text), NULL where it has no value; text is set where it may be a dictionary."""
    for field in schema:
        value = F.col(f"`{field.name}`") if parent is None else parent[field.name]
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, value, f"{prefix}{field.name}.")
            continue
        name = field.dataType.simpleString()
        text = F.when(value.startswith("{"), value) if name == "string" else F.lit(None).cast("string")
        yield F.when(value.isNotNull(), F.struct(
            F.lit(prefix + field.name).alias("path"), F.lit(TYPE_NAMES.get(name, name)).alias("type"), text.alias("text")))


def profile_json_schema(business: DataFrame) -> DataFrame:
    """Every leaf path of the raw listing records with its value type and record count."""
    leaves = business.select(F.inline(F.array_compact(F.array(*_leaves(business.schema)))))
    counted = leaves.groupBy("path", "type", "text").agg(F.count(F.lit(1)).alias("occurrences"))
    plain = counted.where("text IS NULL").drop("text")
    parsed = counted.where("text IS NOT NULL").select("path", "text", "occurrences").mapInArrow(_profile_texts, PROFILE_SCHEMA)
    return plain.unionByName(parsed).groupBy("path", "type").agg(
        F.sum("occurrences").cast("bigint").alias("occurrences"))


def flatten_attribute_dicts(business: DataFrame) -> DataFrame:
    """One boolean column per documented key of the five dictionary attributes, for each
    kept listing, read from the raw row the business dimension keeps."""
    kept = kept_business_rows(business)
    return kept.select("business_id", *flatten_dict_columns(F.col("attributes")))
