"""Erasing reviewers leaves what a load without their rows builds, and none of their ids in any file."""

from pyspark.sql import functions as F

from marketlens.plans.erasure import erase_users, erasure_report
from marketlens.plans.load import load_store
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import RawSources
from marketlens.sources.store import TableStore


def _sources(spark, folder):
    """The odd tables, with some reviews delivered a second time for another account."""
    raw = RawSources.read(spark, folder)
    other = raw.reviewer.where("user_id > 'K'").agg(F.min("user_id")).first()[0]
    again = raw.review.where("user_id < 'K'").withColumn("user_id", F.lit(other))
    return RawSources({"review": raw.review.unionByName(again), **{n: raw.table(n) for n in (
        "business", "checkin", "tip", "reviewer", "elite")}})


def test_erasure_equals_a_load_without_the_users(spark, odd, scratch):
    raw = _sources(spark, odd)
    users = raw.reviewer.where("user_id RLIKE '^[A-J]'").select("user_id")
    ids = {r[0] for r in users.collect()}
    loaded = load_store(TableStore(spark, scratch), raw)
    before = dict(loaded.written)
    erased = erase_users(loaded, users, raw.review)
    rest = RawSources({n: raw.table(n) if n in ("business", "checkin") else raw.table(n).join(users, "user_id", "left_anti")
                       for n in ("business", "checkin", "tip", "reviewer", "elite", "review")})
    want = Warehouse.build(spark, rest).loaded().tables()
    for name, table in want.items():
        got = erased.read_staged(name).select(table.columns)
        assert got.exceptAll(table).isEmpty() and table.exceptAll(got).isEmpty(), name
    assert erased.written["dim_user"]["rows"] < before["dim_user"]["rows"]
    report = {r.table_name: r for r in erasure_report(loaded, erased).collect()}
    assert report["fact_review"].total == want["fact_review"].agg(F.sum("useful")).first()[0]
    assert report["dim_date"].total is None and report["dim_user"].rows_after == want["dim_user"].count()

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(scratch)
    for path in [r.path for r in files.select("path").collect()]:
        stored = spark.read.parquet(path)
        if "user_id" in stored.columns:
            assert not ids & {r[0] for r in stored.select("user_id").collect()}, path

    again = erase_users(erased, users, raw.review)
    assert again is erased and len(ids) > 0
