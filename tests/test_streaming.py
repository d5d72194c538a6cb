import os

import pandas as pd
from pyspark.sql import functions as F

from marketlens.plans import activity
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import RawSources
from marketlens.sources.store import TableStore
from marketlens.streaming import ingest, upsert
from marketlens.streaming.sink import CommittedBatches

KEY = ["review_id", "business_id", "user_id", "date_id", "stars", "useful", "funny", "cool"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _dims(spark, d):
    return Warehouse.build(spark, RawSources.read(spark, d))


def test_checkin_stream_equals_batch_and_survives_restart(spark, odd, scratch):
    wh = _dims(spark, odd)
    out, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    first = ingest.stream_checkin_daily(spark, odd, wh.dim_business, out, ck)
    cols = ["business_id", "date_id", "checkins"]
    assert _rows(first, cols) == _rows(wh.fact_checkin, cols)
    again = ingest.stream_checkin_daily(spark, odd, wh.dim_business, out, ck)
    assert _rows(again, cols) == _rows(wh.fact_checkin, cols)


def test_hourly_stream_adds_up_to_daily_counts(spark, odd, scratch):
    wh = _dims(spark, odd)
    hourly = ingest.stream_hourly_checkins(spark, odd, wh.dim_business,
                                           os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    daily = (hourly.groupBy("business_id", F.date_format("window_start", "yyyyMMdd")
                            .cast("int").alias("date_id"))
             .agg(F.sum("visits").alias("checkins")))
    cols = ["business_id", "date_id", "checkins"]
    assert _rows(daily, cols) == _rows(wh.fact_checkin, cols)
    assert hourly.where(F.minute("window_start") != 0).count() == 0


def _expected_copy(spark, d, wh, last: bool):
    raw = upsert.with_arrival(spark.read.schema(RawSources.read(spark, d).review.schema)
                              .parquet(f"{d}/review.parquet"))
    q = ingest.qualifying_reviews(raw, wh.dim_business, wh.dim_user).toPandas()
    q = q.sort_values(["_file", "_row"])
    pick = q.groupby("review_id").tail(1) if last else q.groupby("review_id").head(1)
    pick = pick.assign(date_id=pd.to_datetime(pick["date"]).dt.strftime("%Y%m%d").astype(int),
                       stars=pick["stars"].apply(lambda s: None if pd.isna(s) else int(s + 0.5)))
    return sorted(tuple(None if pd.isna(v) else v for v in r)
                  for r in pick[KEY].itertuples(index=False))


def test_review_ingest_keeps_first_copy_across_restarts(spark, odd, scratch):
    wh = _dims(spark, odd)
    out, ck = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    want = _expected_copy(spark, odd, wh, last=False)
    got = ingest.stream_review_ingest(spark, odd, wh.dim_business, wh.dim_user, out, ck)
    assert _rows(got, KEY) == want
    again = ingest.stream_review_ingest(spark, odd, wh.dim_business, wh.dim_user, out, ck)
    assert _rows(again, KEY) == want


def test_upsert_keeps_last_copy_and_is_idempotent(spark, odd, scratch):
    wh = _dims(spark, odd)
    raw = RawSources.read(spark, odd).review
    root = os.path.join(scratch, "store")
    once = upsert.upsert_fact_review(spark, raw, wh.dim_business, wh.dim_user, root)
    want = _expected_copy(spark, odd, wh, last=True)
    assert _rows(once, KEY) == want
    twice = upsert.upsert_fact_review(spark, raw, wh.dim_business, wh.dim_user, root)
    assert _rows(twice, KEY) == want


def test_small_delivery_rewrites_only_its_own_parts(spark, odd, scratch):
    wh = _dims(spark, odd)
    raw = upsert.with_arrival(RawSources.read(spark, odd).review)
    root = os.path.join(scratch, "store")
    before = upsert.merge_reviews(TableStore(spark, root), raw, wh.dim_business, wh.dim_user)
    changed = [r.review_id for r in before.orderBy("review_id").limit(3).collect()]
    want = {r.review_id: 77 if r.review_id in changed else r.useful for r in before.collect()}
    old = TableStore(spark, root).current()["tables"]
    delivery = raw.where(F.col("review_id").isin(changed)).withColumn("useful", F.lit(77).cast("long"))
    after = upsert.merge_reviews(TableStore(spark, root), delivery, wh.dim_business, wh.dim_user)
    new = TableStore(spark, root).current()["tables"]
    assert {r.review_id: r.useful for r in after.collect()} == want and after.count() == len(want)
    assert old.keys() == new.keys() and 1 <= sum(old[n] != new[n] for n in old) <= 3


def test_daily_city_reviews_match_ingested_rows(spark, odd, scratch):
    wh = _dims(spark, odd)
    places = activity.business_places(wh, "city", "state")
    out = os.path.join(scratch, "t")
    fact = ingest.stream_review_ingest_with_city_partials(
        spark, odd, wh.dim_business, wh.dim_user, places, out, out + "_city",
        os.path.join(scratch, "c"))
    wh_first = _expected_copy(spark, odd, wh, last=False)
    assert _rows(fact, KEY) == wh_first
    got = ingest.daily_city_reviews(spark, out + "_city")
    want = (fact.join(places, "business_id")
            .groupBy("city", "state", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
                     .alias("date"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")))
    cols = ["city", "state", "date", "reviews", "avg_stars"]
    assert _rows(got.na.fill("~", ["city", "state"]), cols) == \
        _rows(want.na.fill("~", ["city", "state"]), cols)


def test_replayed_batch_is_written_once(spark, scratch):
    sink = CommittedBatches(spark, os.path.join(scratch, "sink"))
    df = spark.range(5).withColumnRenamed("id", "n")
    sink.write(df, 0)
    sink.write(df, 0)
    sink.write(df, 1)
    assert sink.read("n bigint").count() == 10
    assert sink.read("n bigint", before=1).count() == 5


def test_review_ingest_over_several_batches(spark, odd, scratch):
    import time

    import pyarrow.parquet as pq

    wh = _dims(spark, odd)
    table = pq.read_table(os.path.join(odd, "review.parquet"))
    folder = os.path.join(scratch, "deliveries", "review.parquet")
    os.makedirs(folder)
    third = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * third, third), os.path.join(folder, f"part-{i}.parquet"))
        time.sleep(1.1)
    got = ingest.stream_review_ingest(spark, os.path.dirname(folder), wh.dim_business, wh.dim_user,
                                      os.path.join(scratch, "t"), os.path.join(scratch, "c"),
                                      max_files_per_trigger=1)
    assert len(CommittedBatches(spark, os.path.join(scratch, "t")).paths()) == 3
    assert _rows(got, KEY) == _expected_copy(spark, odd, wh, last=False)


def test_jobs_go_on_with_added_files(spark, odd, scratch):
    """A second run of a job reads only the file that was added, and both files count."""
    import shutil

    import pyarrow.parquet as pq

    from marketlens import jobs

    for name in os.listdir(odd):
        if name != "review.parquet" and name.endswith(".parquet"):
            shutil.copy(os.path.join(odd, name), scratch)
    folder = os.path.join(scratch, "review.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(odd, "review.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    before = jobs.stream_review_ingest(spark, scratch).count()
    merged = jobs.upsert_fact_review(spark, scratch).count()
    pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))
    wh = _dims(spark, scratch)
    got = jobs.stream_review_ingest(spark, scratch)
    assert _rows(got, KEY) == _expected_copy(spark, scratch, wh, last=False)
    assert got.count() > before > 0
    stored = jobs._kept_folder(spark, scratch, "review_ingest", "review")
    assert len(CommittedBatches(spark, f"{stored}/table").paths()) == 2
    upserted = jobs.upsert_fact_review(spark, scratch)
    assert _rows(upserted, KEY) == _expected_copy(spark, scratch, wh, last=True)
    assert upserted.count() > merged > 0
