"""Streaming jobs over the raw exports.

Sources are read with their declared schemas by the file stream source, which tracks the
files it has read in its checkpoint. Check-in counts use Spark's state store (update mode);
review ingestion remembers delivered review ids through the committed fact itself. Every
output goes through :class:`CommittedBatches`, so a restart from the checkpoint replays at
most the last batch and never counts it twice. No watermark is set: late rows always count,
so state holds every (business, day) or (business, hour) key seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import date_key, parse_timestamp_text
from marketlens.plans.warehouse import CALENDAR_END, CALENDAR_START, known, review_fact_rows
from marketlens.schemas import RAW_SCHEMAS
from marketlens.streaming.sink import CommittedBatches


def read_stream(spark: SparkSession, source_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw source ``<source_dir>/<name>.parquet``, one file or a folder of part files, as a
    stream, with each row's file and position within it."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a single file as well as a folder.
    df = reader.parquet(f"{source_dir}/{name}.parque[t]")
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def _run(query_builder, checkpoint: str) -> None:
    """Read all that is there. Keys stay for good, so their state is kept on disk by RocksDB."""
    SparkSession.active().conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_visits(stream: DataFrame, dim_business: DataFrame) -> DataFrame:
    rows = known(stream, dim_business, "business_id")
    items = rows.select("business_id", F.explode(F.split(F.col("date"), ",")).alias("item"))
    return items.select("business_id", parse_timestamp_text(F.trim(F.col("item"))).alias("visit_ts")
                        ).where(F.col("visit_ts").isNotNull())


def _latest_per_key(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    return updates.groupBy(*keys).agg(F.max_by(value, "_batch").alias(value))


def stream_checkin_daily(spark: SparkSession, source_dir: str, dim_business: DataFrame,
                         output: str, checkpoint: str) -> DataFrame:
    """Maintain visits per known business and day from the check-in export as a stream.

    The stream keeps running counts in its state store and emits the keys a batch changed;
    the table holds those updates, and its current value per key is the latest update.
    """
    visits = stream_visits(read_stream(spark, source_dir, "checkin"), dim_business)
    counts = visits.groupBy("business_id", date_key(F.to_date("visit_ts")).alias("date_id")).agg(
        F.count(F.lit(1)).alias("checkins"))
    sink = CommittedBatches(spark, output)

    def write(df: DataFrame, batch_id: int) -> None:
        sink.write(df.withColumn("_batch", F.lit(batch_id)), batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    updates = sink.read("business_id string, date_id int, checkins bigint, _batch bigint")
    return _latest_per_key(updates, ["business_id", "date_id"], "checkins").select(
        "business_id", "date_id", F.col("checkins").cast("bigint"))


def stream_hourly_checkins(spark: SparkSession, source_dir: str, dim_business: DataFrame,
                           output: str, checkpoint: str) -> DataFrame:
    """Hourly visit counts per business in tumbling event-time windows aligned to the hour."""
    visits = stream_visits(read_stream(spark, source_dir, "checkin"), dim_business)
    counts = visits.groupBy("business_id", F.window("visit_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("visits"))
    sink = CommittedBatches(spark, output)

    def write(df: DataFrame, batch_id: int) -> None:
        sink.write(df.select("business_id", F.col("w.start").alias("window_start"), "visits",
                             F.lit(batch_id).alias("_batch")), batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    updates = sink.read("business_id string, window_start timestamp_ntz, visits bigint, "
                        "_batch bigint")
    return _latest_per_key(updates, ["business_id", "window_start"], "visits").select(
        "business_id", "window_start", F.col("visits").cast("bigint"))


FACT_COLUMNS = ["review_id", "business_id", "user_id", "date_id", "stars", "useful", "funny",
                "cool"]


def _fact_expressions() -> dict[str, Column]:
    """The review fact's converted columns (date key, whole stars) over raw review rows."""
    return {
        "business_id": F.col("business_id"), "user_id": F.col("user_id"),
        "date_id": date_key(F.col("date")),
        "stars": F.round(F.col("stars")).cast("int"),
        "useful": F.col("useful"), "funny": F.col("funny"), "cool": F.col("cool"),
    }


FACT_REVIEW_DDL = ("review_id string, business_id string, user_id string, date_id int, "
                   "stars int, useful bigint, funny bigint, cool bigint")


def qualifying_reviews(rows: DataFrame, dim_business: DataFrame, dim_user: DataFrame,
                       start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Review rows with an id, a known business and user, and a date inside the calendar."""
    ok = (F.col("review_id").isNotNull()
          & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return known(known(rows.where(ok), dim_business, "business_id"), dim_user, "user_id")


def _first_in_batch(rows: DataFrame) -> DataFrame:
    """The first row of each review id within one micro-batch, by file then row position."""
    w = Window.partitionBy("review_id").orderBy("_file", "_row")
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def _arrival() -> Column:
    return F.struct("_file", "_row")


def stream_review_ingest(spark: SparkSession, source_dir: str, dim_business: DataFrame,
                         dim_user: DataFrame, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each review id's first qualifying copy in arrival order, as a stream.

    The stream groups qualifying rows by review id and keeps the row with the smallest
    arrival position (file, then row) in Spark's state store, so every batch costs only its
    own rows and a later copy, however late, can never displace the first. Each batch emits
    the ids it touched; the table's current row per id is the latest emitted one, which is
    always the first copy.
    """
    rows = qualifying_reviews(read_stream(spark, source_dir, "review", max_files_per_trigger),
                              dim_business, dim_user)
    fact_cols = [c for c in FACT_COLUMNS if c != "review_id"]
    first = (rows.select("review_id", _arrival().alias("_pos"),
                         *[col.alias(name) for name, col in _fact_expressions().items()])
             .groupBy("review_id")
             .agg(F.min_by(F.struct(*fact_cols), F.col("_pos")).alias("first")))
    sink = CommittedBatches(spark, output)

    def write(df: DataFrame, batch_id: int) -> None:
        sink.write(df.select("review_id", "first.*", F.lit(batch_id).alias("_batch")), batch_id)

    _run(first.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    updates = sink.read(FACT_REVIEW_DDL + ", _batch bigint")
    latest = updates.groupBy("review_id").agg(F.max_by(F.struct(*fact_cols), "_batch").alias("r"))
    return latest.select("review_id", *[F.col(f"r.{c}").alias(c) for c in fact_cols])


def stream_review_ingest_with_city_partials(
    spark: SparkSession, source_dir: str, dim_business: DataFrame, dim_user: DataFrame,
    places: DataFrame, output: str, city_output: str, checkpoint: str,
) -> DataFrame:
    """Ingest first copies batch by batch and append each batch's new reviews' daily
    per-city partial counts.

    Each batch keeps its own first copy per id, then drops ids that earlier committed
    batches hold, so the batch knows exactly which reviews are new; a replayed batch
    recomputes exactly what it first wrote.
    """
    stream = read_stream(spark, source_dir, "review")
    fact = CommittedBatches(spark, output)
    cities = CommittedBatches(spark, city_output)

    def write(df: DataFrame, batch_id: int) -> None:
        if fact.committed(batch_id) and cities.committed(batch_id):
            return
        first = _first_in_batch(qualifying_reviews(df, dim_business, dim_user))
        seen = fact.read(FACT_REVIEW_DDL, before=batch_id).select("review_id")
        new = review_fact_rows(first.join(seen, "review_id", "left_anti")).persist()
        fact.write(new, batch_id)
        daily = (new.join(places, "business_id")
                 .groupBy("city", "state", "date_id")
                 .agg(F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("star_sum"),
                      F.count("stars").alias("star_n")))
        cities.write(daily, batch_id)
        new.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)
    return fact.read(FACT_REVIEW_DDL)


def daily_city_reviews(spark: SparkSession, city_output: str) -> DataFrame:
    """Current daily per-city review counts and mean stars from the committed partials."""
    parts = CommittedBatches(spark, city_output).read(
        "city string, state string, date_id int, reviews bigint, star_sum bigint, star_n bigint")
    g = parts.groupBy("city", "state", "date_id").agg(
        F.sum("reviews").alias("reviews"), F.sum("star_sum").alias("s"), F.sum("star_n").alias("n"))
    return g.select("city", "state", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
                    .alias("date"), F.col("reviews").cast("bigint"),
                    F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_stars"))
