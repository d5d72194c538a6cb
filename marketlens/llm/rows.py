"""Shared helpers: reading the text tables and running a per-batch function over texts."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from marketlens.session import ensure_checkpoint_dir

#: Rows handed to a batch function at once, so that long texts keep a worker's memory small.
SLICE_ROWS = 512


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def release_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished steps deleted now.

    Spark deletes them once the driver's JVM has collected the plans that they belong to, which
    may otherwise not happen before the job's end.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


#: Slots by which a row is told apart from those that surely have no partner.
PARTNER_SLOTS = 1 << 20


def split_by_partner(df: DataFrame, ids: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose column ``key`` may occur in ``ids`` (column id), and all others.

    Spares most rows without a partner the way through a join's shuffle. The broadcast table
    has at most PARTNER_SLOTS rows, however many ids there are.
    """
    def slot(column: str):
        return F.pmod(F.xxhash64(column), F.lit(PARTNER_SLOTS)).alias("__slot")

    slots = F.broadcast(ids.select(slot("id")).distinct())
    keyed = df.select("*", slot(key))
    return (keyed.join(slots, "__slot", "left_semi").drop("__slot"),
            keyed.join(slots, "__slot", "left_anti").drop("__slot"))


def with_row_numbers(df: DataFrame, key: str, column: str, name: str = "__id") -> DataFrame:
    """``df`` with ``name`` (long): a number of its own for every row, also where keys repeat.

    The first row of each ``key`` has the key itself, by the order of ``column``. The key's other
    rows and those whose key is NULL are numbered after all keys, or before them where the keys
    leave no room above. Only these rows are written and sorted.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.withColumn(name, F.col(key).cast("long"))
    shared = keyed.groupBy(name).count().where(F.col(name).isNull() | (F.col("count") > 1))
    shared = shared.select(F.col(name).alias("id")).checkpoint()
    if shared.isEmpty():
        return keyed
    some, others = split_by_partner(keyed, shared, name)
    row = F.monotonically_increasing_id()
    # The last sort column only spreads a large group of equal rows over partitions.
    some = (some.withColumn("__row", row).orderBy(F.col(name).asc_nulls_last(), column, "__row")
            .withColumn("__row", row).withColumn("__part", F.shiftright("__row", 33)).checkpoint())
    starts, total = [], 0
    for part, n in some.groupBy("__part").count().orderBy("__part").collect():  # one row per partition
        starts.append((part, total))
        total += n
    low, high = keyed.agg(F.min(name), F.max(name)).first()
    base = 0 if high is None else high + 1 if high + total < 1 << 63 else low - total
    starts = df.sparkSession.createDataFrame(starts, "__part long, __start long")
    firsts = (some.where(F.col(name).isNotNull()).groupBy(name).agg(F.min("__row").alias("__row"))
              .select("__row", F.lit(True).alias("__first")))
    place = F.lit(base) + F.col("__start") + F.col("__row").bitwiseAND(F.lit((1 << 33) - 1))
    some = (some.join(F.broadcast(starts), "__part").join(firsts, "__row", "left")
            .withColumn(name, F.when(F.col("__first"), F.col(name)).otherwise(place)))
    return others.unionByName(some.select(others.columns))


#: Words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000


class WordTable(dict):
    """What ``compute`` gives for words, remembered for one task.

    Workers live on after a task, so what they keep beyond it would add up over a job's steps."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        value = self[word] = self.compute(word)
        return value

    def all(self, words: list) -> Iterator:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return map(self.__getitem__, words)


def give_back_memory() -> None:
    """Return what a finished task has freed to the system, since the worker stays for later steps."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def with_results(df: DataFrame, column: str, fields: str,
                 start: Callable[[], Callable[[list[str]], list]], slice_rows: int = SLICE_ROWS,
                 using: str | None = None) -> DataFrame:
    """``df`` with the columns ``fields`` computed from the text column ``column``.

    ``start`` runs once per task and returns a function from a list of texts (NULL becomes
    the empty text) to one list or Arrow array per new column. Columns of ``df`` that carry
    a new column's name are replaced; all others are kept as they are. The column ``using``, if
    named, is handed to the function as a second list and then dropped.
    """
    new = _parse_datatype_string(fields)
    names = {f.name.lower() for f in new.fields} | ({using.lower()} if using else set())
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    source = df.select(*[df[f.name] for f in kept], df[column].alias("__text"),
                       *([df[using].alias("__using")] if using else []))
    schema = StructType(kept + new.fields)
    n_kept = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, target = start(), to_arrow_schema(schema)
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                texts = [t or "" for t in part.column(n_kept).to_pylist()]
                made = [c if isinstance(c, pa.Array) else pa.array(c, type=target.field(n_kept + i).type)
                        for i, c in enumerate(
                            compute(texts, part.column(n_kept + 1).to_pylist()) if using else compute(texts))]
                columns = [part.column(i).cast(target.field(i).type) for i in range(n_kept)]
                yield pa.RecordBatch.from_arrays(columns + made, schema=target)
        del compute
        give_back_memory()

    return source.mapInArrow(run, schema)


def split_words(texts: list[str] | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where each text's words begin (one more at the end).

    Words are separated by ASCII white space; NULL texts have none."""
    if not isinstance(texts, pa.Array):
        texts = pa.array(texts, pa.large_string())
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, ends = lists.flatten(), np.asarray(lists.offsets)
    full = np.asarray(pc.greater(pc.binary_length(flat), 0))
    return flat.filter(pa.array(full)), np.r_[0, np.cumsum(full)][ends - ends[0]]
