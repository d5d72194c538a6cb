"""Merging review deliveries into the review fact by review id (last copy wins)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.warehouse import review_fact_rows
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.store import TableStore
from marketlens.streaming.ingest import FACT_REVIEW_DDL, qualifying_reviews

#: Parts in which the fact is stored; a delivery rewrites only those that its review ids fall into.
BUCKETS = 256


def last_per_review(rows: DataFrame) -> DataFrame:
    """The last row of each review id in arrival order (file, then row position).

    ``max_by`` over the arrival position is an aggregate, so repeated ids collapse map-side.
    """
    order = F.struct("_file", "_row")
    cols = [c for c in rows.columns if c not in ("review_id", "_file", "_row")]
    g = rows.groupBy("review_id").agg(F.max_by(F.struct(*cols), order).alias("last"))
    return g.select("review_id", *[F.col(f"last.{c}").alias(c) for c in cols])


def with_arrival(review: DataFrame) -> DataFrame:
    """Raw review rows with their file and position, the arrival order of a delivery."""
    return review.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("review_id"), F.lit(BUCKETS)).cast("int")


def merge_reviews(store: TableStore, delivery: DataFrame, dim_business: DataFrame,
                  dim_user: DataFrame, table: str = "fact_review") -> DataFrame:
    """Merge one delivery (rows with arrival columns) into the stored fact.

    Ids present in the delivery take the delivery's last qualifying row; other ids keep the
    stored row. Merging the same delivery again reproduces the same table. The fact is stored in
    BUCKETS parts by review id, each published as a table of its own; parts that no id of the
    delivery falls into are published again as they are.
    """
    spark = store.spark
    ensure_checkpoint_dir(spark)
    try:
        parts = {n: e for n, e in store.current()["tables"].items() if n.startswith(f"{table}/")}
    except FileNotFoundError:
        parts = {}
    latest = review_fact_rows(last_per_review(qualifying_reviews(delivery, dim_business, dim_user)))
    latest = latest.withColumn("bucket", _bucket()).checkpoint()
    touched = {f"{table}/{r.bucket}" for r in latest.select("bucket").distinct().collect()}
    if touched:
        stored = _read_parts(spark, [e for n, e in parts.items() if n in touched])
        merged = (stored.join(latest.select("review_id"), "review_id", "left_anti")
                  .withColumn("bucket", _bucket()).unionByName(latest))
        store.write(table, merged.hint("rebalance", F.col("bucket")), partition_by=["bucket"])
        written = store.written.pop(table)["path"]
        for r in spark.read.parquet(written).groupBy("bucket").count().collect():
            parts[f"{table}/{r.bucket}"] = {"path": f"{written}/bucket={r.bucket}", "rows": r["count"]}
    for name, entry in parts.items():
        store.register(name, entry["path"], entry["rows"])
    store.publish()
    return _read_parts(spark, list(parts.values()))


def _read_parts(spark: SparkSession, parts: list[dict]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], FACT_REVIEW_DDL)
    return spark.read.schema(FACT_REVIEW_DDL).parquet(*[e["path"] for e in parts])


def upsert_fact_review(spark: SparkSession, review: DataFrame, dim_business: DataFrame,
                       dim_user: DataFrame, store_root: str) -> DataFrame:
    """Merge the review export, as one delivery, into the review fact under ``store_root``."""
    return merge_reviews(TableStore(spark, store_root), with_arrival(review), dim_business,
                         dim_user)
