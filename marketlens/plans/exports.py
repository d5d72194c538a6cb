"""Loading the sources from the files in which they are exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.plans.warehouse import build_fact_review
from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources.raw import append_exports, read_csv_records, read_json_records, source_path
from marketlens.sources.store import TableStore

#: The format of each flat export.
FLAT_EXPORTS = {"business": "json", "checkin": "json", "tip": "csv"}
_READERS = {"json": read_json_records, "csv": read_csv_records}


def load_flat_exports(spark: SparkSession, folder: str, store_root: str,
                      exports: dict[str, str] | None = None) -> DataFrame:
    """Write each export ``<folder>/<source>.<format>`` as a typed table of the store.

    Records that cannot be read do not stop the load: they are written, as they came, to the column
    unreadable of ``rejected_<source>``. Each export is read once. Returns (source, records, loaded, rejected, text_chars):
    text_chars is the length of all text in the loaded table's own columns.
    """
    store, report = TableStore(spark, store_root), []
    for name, fmt in (exports or FLAT_EXPORTS).items():
        records = _READERS[fmt](spark, source_path(folder, name, fmt), name)
        records = records.withColumn("loaded", F.col("unreadable").isNull())
        chars = [F.coalesce(F.char_length(f.name), F.lit(0)) for f in RAW_SCHEMAS[name].fields if f.dataType == StringType()]
        total = store.write(f"{name}_records", records, partition_by=["loaded"], counts={
            "loaded": F.count_if("loaded"), "chars": F.sum(F.when(F.col("loaded"), sum(chars, F.lit(0))))})
        counts, path = store.counts, store.path(f"{name}_records")
        store.register(name, f"{path}/loaded=true", counts["loaded"])
        store.register(f"rejected_{name}", f"{path}/loaded=false", total - counts["loaded"])
        report.append((name, total, counts["loaded"], total - counts["loaded"], counts["chars"]))
    store.publish()
    return spark.createDataFrame(report, "source string, records long, loaded long, rejected long, text_chars long")


def read_loaded_export(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """The table loaded from an export."""
    rows = TableStore(spark, store_root).read(name, ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMAS[name].fields))
    return rows.select([f.name for f in RAW_SCHEMAS[name].fields])


def fact_of_review_exports(exports: list[DataFrame], dim_business: DataFrame, dim_user: DataFrame) -> DataFrame:
    """One review fact from exports of several versions, of which older ones lack the vote columns."""
    return build_fact_review(append_exports(exports, "review"), dim_business, dim_user)
