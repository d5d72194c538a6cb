"""Totals beyond 64-bit products, repeated listings, and dictionary texts in other spellings."""

import dataclasses

from pyspark.sql import functions as F

from marketlens.functions.attributes import dict_value
from marketlens.plans import constraints
from marketlens.plans.warehouse import Warehouse, build_dim_business
from marketlens.schemas import RAW_SCHEMAS


def test_repeated_listing_is_chosen_by_address_before_name(spark):
    # Made-up listings: the name that sorts first has the address that sorts last.
    names = RAW_SCHEMAS["business"].fieldNames()
    rows = [{"business_id": "b", "name": n, "address": a} for n, a in (("Alpha", "9 Road"), ("Beta", "1 Road"))]
    df = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], RAW_SCHEMAS["business"])
    assert [r.name for r in build_dim_business(df).select("name").collect()] == ["Beta"]


def test_dictionary_with_marked_keys_and_other_values(spark):
    texts = ["{u'garage': True, 'lot': 'big'}", "{'lot': 2, 'garage': False}", "{'garage': True", "{'garage': 'x'}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(dict_value(F.col("t"), "garage")).collect()] == [True, False, None, None]


def test_one_count_pass_per_table(spark, sf001):
    wh = Warehouse.from_sources(spark, sf001)
    rows = constraints.check_constraints(wh).where("rule in ('not_null', 'length')").collect()
    assert rows and len({(r.table_name, r.rule, r.column_name) for r in rows}) == len(rows)
