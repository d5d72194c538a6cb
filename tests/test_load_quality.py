import os

import pandas as pd

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import constraints, load, quality
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import RawSources
from tests.compare import assert_same


def test_load_twice_gives_same_tables(spark, odd, scratch):
    raw = RawSources.read(spark, odd)
    root = os.path.join(scratch, "wh")
    first = {r.table_name: r.row_count for r in load.load_warehouse(spark, raw, root).collect()}
    second = {r.table_name: r.row_count for r in load.load_warehouse(spark, raw, root).collect()}
    assert first == second
    built = Warehouse.build(spark, raw).loaded()
    for name, df in built.tables().items():
        assert first[name] == df.count(), name
    back = load.read_warehouse(spark, root)
    assert back.fact_review.count() == first["fact_review"]
    assert constraints.check_constraints(back, lengths=False).where("violations > 0").count() == 0


def test_constraint_check_finds_planted_violations(spark, odd):
    wh = Warehouse.build(spark, RawSources.read(spark, odd))
    dup = wh.dim_user.limit(1)
    bad = Warehouse(**{**wh.tables(), "dim_user": wh.dim_user.unionByName(dup),
                       "bridge_business_category": wh.bridge_business_category.unionByName(
                           wh.bridge_business_category.limit(1).withColumn("category_id",
                                                                           F.lit(-1).cast("bigint")))})
    result = {(r.table_name, r.rule, r.column_name): r.violations
              for r in constraints.check_constraints(bad).collect()}
    assert result[("dim_user", "primary_key", "user_id")] == 2
    assert result[("bridge_business_category", "foreign_key", "category_id")] == 1
    clean = {(r.table_name, r.rule, r.column_name): r.violations
             for r in jobs.check_warehouse_constraints(spark, odd).collect()}
    assert clean[("dim_user", "primary_key", "user_id")] == 0
    assert len(clean) == len(result)


def test_quarantine_bad_reviews(spark, odd):
    assert_same(jobs.quarantine_bad_reviews(spark, odd), quality.QUARANTINE_BAD_REVIEWS_SQL, odd)


def test_quarantine_bad_tips(spark, odd):
    assert_same(jobs.quarantine_bad_tips(spark, odd), quality.QUARANTINE_BAD_TIPS_SQL, odd)


def test_orphan_fact_report(spark, odd):
    assert_same(jobs.orphan_fact_report(spark, odd), quality.ORPHAN_FACT_REPORT_SQL, odd)


def test_duplicate_review_versions_against_pandas(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "review.parquet"))
    raw = raw[raw.review_id.notna()]
    want = {}
    others = [c for c in quality.REVIEW_COLUMNS if c != "review_id"]
    for rid, g in raw.groupby("review_id"):
        if len(g) < 2:
            continue
        versions = len({tuple(None if pd.isna(v) else str(v) for v in r)
                        for r in g[others].itertuples(index=False)})
        differ = sorted(c for c in others
                        if len({None if pd.isna(v) else str(v) for v in g[c]}) > 1)
        want[rid] = (len(g), versions, differ)
    got = {r.review_id: (r.rows, r.versions, list(r.differing_columns))
           for r in jobs.duplicate_review_versions(spark, odd).collect()}
    assert got == want and got


def test_city_spelling_variants(spark, odd):
    assert_same(jobs.city_spelling_variants(spark, odd), quality.CITY_SPELLING_VARIANTS_SQL, odd)


def test_set_aside_rows_carry_their_reason(spark, odd, scratch):
    from marketlens.sources.store import TableStore
    raw = RawSources.read(spark, odd)
    root = os.path.join(scratch, "wh")
    load.load_warehouse(spark, raw, root)
    current = TableStore(spark, root).current()["tables"]
    built = Warehouse.build(spark, raw)
    bad = built.fact_review.where(~F.coalesce(F.col("date_id").between(20040101, 20251231),
                                              F.lit(False)))
    assert current["set_aside_fact_review"]["rows"] == bad.count() > 0
    aside = spark.read.parquet(current["set_aside_fact_review"]["path"])
    reasons = {r.set_aside_reason for r in aside.select("set_aside_reason").distinct().collect()}
    assert reasons <= {"missing_date", "out_of_calendar"} and reasons


def test_listings_without_complete_address_are_kept_out(spark, odd, scratch):
    from marketlens.sources.store import TableStore
    raw = RawSources.read(spark, odd).business
    root = os.path.join(scratch, "complete")
    rejected = load.load_complete_listings(spark, raw, root)
    assert_same(rejected, quality.QUARANTINE_INCOMPLETE_LISTINGS_SQL, odd)
    complete = raw.where("business_id IS NOT NULL AND name != '' AND address != '' AND city != '' AND state != '' AND postal_code != ''")
    table = TableStore(spark, root).read("dim_business")
    rows = lambda df: sorted(map(repr, df.select(table.columns).collect()))
    assert rows(table) == rows(load.build_dim_business(complete)) != []


def test_repeated_rows_are_equal_in_nested_columns_too(spark, odd):
    raw = RawSources.read(spark, odd)
    first = raw.business.where("attributes IS NOT NULL").limit(1)
    other = first.withColumn("attributes", F.col("attributes").withField("WiFi", F.lit("'paid elsewhere'")))
    tables = {n: raw.table(n) for n in ["checkin", "tip", "reviewer", "elite", "review", "friend"]}

    def repeated(business):
        rows = quality.validate_raw_sources(RawSources({**tables, "business": business})).where("issue = 'repeated_row'")
        return {r.source: r.rows for r in rows.collect()}

    got = repeated(first.unionByName(other))
    assert got["business"] == 0 and repeated(first.unionByName(first))["business"] == 1
    for name in ("checkin", "tip", "review"):
        rows = [repr(r) for r in raw.table(name).collect()]
        assert got[name] == len(rows) - len(set(rows))
