"""Readers of the six raw sources (plus friendships), always with a declared schema.

The default layout is one Parquet file or folder per source, ``<dir>/<name>.parquet``. JSON
lines, CSV with a header and JDBC tables are read with the same declared schemas, so the
builders never depend on schema inference.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketlens.schemas import RAW_DEFAULTS, RAW_KEYS, RAW_SCHEMAS

SOURCE_NAMES = ["business", "checkin", "tip", "reviewer", "elite", "review", "friend"]


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(source_dir, f"{name}.{fmt}")


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source from ``<source_dir>/<name>.<fmt>`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    path = source_path(source_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        return read_json(spark, path, name)
    if fmt == "csv":
        return read_csv(spark, path, name)
    raise ValueError(f"unsupported source format: {fmt}")


def read_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """JSON lines with the declared schema. Unparsable lines become all-NULL rows."""
    return spark.read.schema(RAW_SCHEMAS[name]).option("mode", "PERMISSIVE").json(path)


def read_csv(spark: SparkSession, path: str, name: str, multi_line: bool = True) -> DataFrame:
    """CSV with a header, matched to the declared schema by column name.

    Free text may hold quotes, commas and line breaks, so quoted fields may span lines and a
    doubled quote escapes a quote. Multi-line files cannot be split; pass
    ``multi_line=False`` for single-line exports that should be read in parallel.
    """
    schema = RAW_SCHEMAS[name]
    # An unquoted empty field is NULL; a quoted "" stays an empty string, which the cleaning
    # rules treat differently from NULL. No real value is the NUL character.
    raw = (spark.read.option("header", True).option("multiLine", multi_line)
           .option("emptyValue", "").option("nullValue", "\u0000")
           .option("escape", '"').option("enforceSchema", False)
           .schema(", ".join(f"`{f.name}` string" for f in schema.fields)).csv(path))
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_json_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """JSON lines with the declared schema, and ``unreadable``: the line itself if it is no record.

    Only a line that holds exactly one complete JSON object is a record. A value of another type than
    declared is NULL and leaves its record readable. Blank lines are no records at all.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    # In brackets, a line is an array of one object or cannot be parsed.
    parsed = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), ArrayType(RAW_SCHEMAS[name]))
    record = F.when(F.size("parsed") == 1, F.col("parsed")[0])
    return (lines.select("value", parsed.alias("parsed")).select("value", record.alias("record"))
            .select("record.*", F.when(F.col("record").isNull(), F.col("value")).alias("unreadable")))


def read_csv_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """CSV with a header and the declared columns in order, and ``unreadable``: the text of a record
    with more or fewer fields. Quoted fields may span lines, and a doubled quote escapes a quote."""
    schema = RAW_SCHEMAS[name]
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("emptyValue", "").option("nullValue", "\u0000").option("columnNameOfCorruptRecord", "unreadable")
           .schema(", ".join(f"`{f.name}` string" for f in schema.fields) + ", unreadable string").csv(path))
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields] + ["unreadable"])


def declared_columns(df: DataFrame, columns: list[tuple[str, str]], required: list[str], defaults: dict,
                     name: str) -> DataFrame:
    """``df`` with exactly the given (column, type) pairs; columns it lacks take their default or NULL."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"{name} lacks the required columns {', '.join(missing)}")
    return df.select([(F.col(f"`{n}`") if n in df.columns else F.lit(defaults.get(n))).cast(t).alias(n) for n, t in columns])


def append_exports(exports: Iterable[DataFrame], name: str) -> DataFrame:
    """Exports of one source, of any version, as one table with the declared columns.

    A column that an export lacks takes its declared default in every row; NULLs of columns that it
    has stay NULL. Neither the order of the columns nor that of the exports matters.
    """
    columns = [(f.name, f.dataType) for f in RAW_SCHEMAS[name].fields]
    return reduce(DataFrame.unionByName, [
        declared_columns(df, columns, RAW_KEYS[name], RAW_DEFAULTS.get(name, {}), name) for df in exports])


def read_jdbc(
    spark: SparkSession, url: str, table: str, name: str, properties: dict[str, str] | None = None,
    partition_column: str | None = None, lower_bound: int | None = None,
    upper_bound: int | None = None, num_partitions: int | None = None, fetch_size: int = 10000,
) -> DataFrame:
    """A database table read in parallel ranges of ``partition_column`` when given.

    Credentials belong in ``properties`` (user, password), which callers take from their own
    secret store or environment; nothing is read from fixed places here.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    schema = RAW_SCHEMAS[name]
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


class RawSources:
    """The raw source tables, each read lazily on first use with its declared schema."""

    def __init__(self, tables: dict[str, DataFrame] | None = None,
                 spark: SparkSession | None = None, source_dir: str | None = None,
                 fmt: str = "parquet"):
        self._tables = dict(tables or {})
        self._spark, self._dir, self._fmt = spark, source_dir, fmt

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> "RawSources":
        return cls(spark=spark, source_dir=source_dir, fmt=fmt)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._spark is None:
                raise KeyError(f"source {name} was not given")
            self._tables[name] = read_source(self._spark, self._dir, name, self._fmt)
        return self._tables[name]

    business = property(lambda self: self.table("business"))
    checkin = property(lambda self: self.table("checkin"))
    tip = property(lambda self: self.table("tip"))
    reviewer = property(lambda self: self.table("reviewer"))
    elite = property(lambda self: self.table("elite"))
    review = property(lambda self: self.table("review"))
    friend = property(lambda self: self.table("friend"))
