"""A store fed by deliveries must equal one load of all rows, however the rows are dealt."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans.deliveries import PartedTables, merge_delivery, read_merged_warehouse
from marketlens.plans.load import ConstraintViolation
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import RawSources

SOURCES = ["business", "checkin", "tip", "reviewer", "elite", "review"]


def _rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def _assert_equal(merged, built):
    for name, df in built.tables().items():
        assert _rows(merged.tables()[name].select(df.columns)) == _rows(df), name


def _dealt(raw, which):
    """Deliveries 0 and 1 of each source; ``which`` gives the number of a row."""
    return [RawSources({n: raw.table(n).where(which(n, raw.table(n)) == i) for n in SOURCES}) for i in range(2)]


SPLITS = {
    # Facts come first, nearly all listings and accounts later.
    "facts first": lambda name, df: (F.xxhash64(*df.columns) % 50 == 0).cast("int") if name in ("checkin", "tip", "review")
    else (F.xxhash64(*df.columns) % 50 != 0).cast("int"),
    "halves": lambda name, df: F.pmod(F.xxhash64(F.lit(name), *df.columns), F.lit(2)),
}


@pytest.mark.parametrize("split", SPLITS)
def test_two_deliveries_equal_one_load(spark, odd, scratch, split):
    raw = RawSources.read(spark, odd)
    built = Warehouse.build(spark, raw).loaded()
    root = os.path.join(scratch, "store")
    first, second = _dealt(raw, SPLITS[split])
    merge_delivery(spark, first, root, "a", parts=3)
    _assert_equal(read_merged_warehouse(spark, root), Warehouse.build(spark, first).loaded())
    counts = {r.table_name: (r.row_count, r.total) for r in merge_delivery(spark, second, root, "b").collect()}
    merged = read_merged_warehouse(spark, root)
    _assert_equal(merged, built)
    assert counts["fact_review"] == (built.fact_review.count(), built.fact_review.agg(F.sum("useful")).first()[0])
    assert counts["dim_user"] == (built.dim_user.count(), None)
    before = PartedTables(spark, root).entries
    assert {r.table_name: (r.row_count, r.total) for r in merge_delivery(spark, second, root, "b").collect()} == counts
    assert PartedTables(spark, root).entries == before


def test_a_small_delivery_rewrites_only_its_parts(spark, odd, scratch):
    raw = RawSources.read(spark, odd)
    root = os.path.join(scratch, "store")
    merge_delivery(spark, raw, root, "all", parts=8)
    before = PartedTables(spark, root).entries
    known = read_merged_warehouse(spark, root).fact_review.limit(1)
    one = raw.review.join(known.select("review_id"), "review_id", "left_semi").limit(1)
    nothing = {n: raw.table(n).limit(0) for n in SOURCES}
    merge_delivery(spark, RawSources({**nothing, "review": one}), root, "late copy")
    after = PartedTables(spark, root).entries
    changed = {n for n in before if before[n] != after.get(n)}
    assert len([n for n in changed if n.startswith("fact_review/")]) == 1
    assert not [n for n in changed if n.startswith(("fact_tip/", "fact_checkin/", "dim_business/", "dim_user/"))]
    _assert_equal(read_merged_warehouse(spark, root), Warehouse.build(spark, raw).loaded())


def test_a_broken_rule_publishes_nothing(spark, odd, scratch, monkeypatch):
    from marketlens.plans import deliveries
    root = os.path.join(scratch, "store")
    broken = spark.createDataFrame([("t", "r", "c", 1)], "table_name string, rule string, column_name string, violations long")
    monkeypatch.setattr(deliveries, "check_constraints", lambda *a, **k: broken)
    with pytest.raises(ConstraintViolation):
        merge_delivery(spark, RawSources.read(spark, odd), root, "all")
    assert PartedTables(spark, root).deliveries == []
