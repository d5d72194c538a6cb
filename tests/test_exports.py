"""Export files with damaged records, and exports that lack columns. All records here are made up."""

import os

import pytest

from marketlens.plans.exports import fact_of_review_exports, load_flat_exports, read_loaded_export
from marketlens.plans.load import conform
from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources.raw import append_exports
from marketlens.sources.store import TableStore

JSON_LINES = [
    '{"business_id":"a","date":"2020-01-01 10:00:00"}', '{"business_id":"a","date":"2020-01-01 10:00:00"}',
    ' {"date":" é\\n,\\"q\\"","business_id":null} ', '{"business_id":5,"date":{"x":1}}', "{}", "   ", "",
]
BAD_LINES = ['{"business_id":"b","date":"x"', '{"business_id":"b"} and more', '{"business_id":"b"}{"business_id":"c"}',
             '{"business_id":"b"},{"business_id":"c"}', '[{"business_id":"b"}]', "12", "null", "text", "}{"]
CSV = ('business_id,user_id,date,text,compliment_count\n'
       'a,u,2020-01-01,"He said ""good, cheap""\nand left", 3\n'
       ' a ,u,2020-01-01,é,0\n'
       'a,u,2020-01-01,short\n'
       'a,u,2020-01-01,"over\ntwo lines"\n'
       'a,u,2020-01-01,long,0,1\n'
       ',,,,\n')


def test_unreadable_records_are_set_aside(spark, scratch):
    for name, text in (("checkin.json", "\n".join([*JSON_LINES, *BAD_LINES])), ("tip.csv", CSV)):
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    root = os.path.join(scratch, "store")
    report = load_flat_exports(spark, scratch, root, {"checkin": "json", "tip": "csv"}).collect()
    chars = 2 * 20 + len(' é\n,"q"') + len('5{"x":1}')
    assert [tuple(r) for r in report] == [
        ("checkin", 14, 5, 9, chars), ("tip", 6, 3, 3, 2 + 10 + len('He said "good, cheap"\nand left 3') + 4 + 10 + 2)]
    store = TableStore(spark, root)
    assert sorted(r.unreadable for r in store.read("rejected_checkin").collect()) == sorted(BAD_LINES)
    assert {r.unreadable for r in store.read("rejected_tip").collect()} == {
        "a,u,2020-01-01,short", 'a,u,2020-01-01,"over\ntwo lines"', "a,u,2020-01-01,long,0,1"}
    tips = {tuple(r) for r in read_loaded_export(spark, root, "tip").collect()}
    assert tips == {("a", "u", "2020-01-01", 'He said "good, cheap"\nand left', " 3"), (" a ", "u", "2020-01-01", "é", "0"),
                    (None,) * 5}
    visits = read_loaded_export(spark, root, "checkin")
    assert visits.schema == RAW_SCHEMAS["checkin"] and visits.where("business_id = 'a'").count() == 2


def test_exports_without_votes_take_the_default_before_one_row_is_chosen(spark):
    rows = [("r1", "b", "u", 4.0, "2020-01-01", 5), ("r1", "b", "u", 4.0, "2020-01-01", None), ("r2", "b", "u", 4.0, "2020-01-01", None)]
    current = spark.createDataFrame(rows, "review_id string, business_id string, user_id string, stars double, date string, useful long"
                                    ).selectExpr("useful", "review_id", "business_id", "user_id", "stars", "to_date(date) date",
                                                 "1L funny", "2L cool")
    older = current.where("useful = 5").drop("useful", "funny", "cool").select("date", "stars", "user_id", "business_id", "review_id")
    business, user = (spark.createDataFrame([(i,)], f"{c} string") for i, c in (("b", "business_id"), ("u", "user_id")))
    want = {("r1", 0, 0, 0), ("r2", None, 1, 2)}
    for exports in ([current, older], [older, current]):
        fact = fact_of_review_exports(exports, business, user)
        assert {(r.review_id, r.useful, r.funny, r.cool) for r in fact.collect()} == want
    assert append_exports([older], "review").schema["spark_partition"].dataType.simpleString() == "int"
    with pytest.raises(ValueError, match="review_id"):
        append_exports([older.drop("review_id")], "review")


def test_tables_that_lack_columns_take_declared_defaults(spark):
    tip = spark.createDataFrame([("20200101", "b", "u")], "date_id string, business_id string, user_id string")
    assert [tuple(r) for r in conform(tip, "fact_tip").collect()] == [("b", "u", 20200101, 0)]
    user = spark.createDataFrame([("u",)], "user_id string")
    assert conform(user, "dim_user").first().asDict() == {
        "user_id": "u", "name": None, "joined_on": None, "review_count": None, "fans": None, "avg_stars": None,
        "is_elite": None, "elite_years": 0}
    with pytest.raises(ValueError, match="date_id"):
        conform(tip.drop("date_id"), "fact_tip")
