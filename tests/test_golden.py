"""Golden tests on a hand-sized warehouse whose expected values are worked out by hand.

All rows below are made up for the test (ids, names, places, texts).
"""

import datetime as dt

import pytest
from pyspark.sql import Row
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import ATTRIBUTE_KEYS, RAW_SCHEMAS, WEEKDAYS
from marketlens.sources.raw import RawSources


def _business(bid, name, address, city, state, postal, lat, lon, stars, is_open, cats, attrs):
    attributes = None if attrs is None else Row(**{k: attrs.get(k) for k in ATTRIBUTE_KEYS})
    hours = Row(**{d: None for d in WEEKDAYS})
    return (bid, name, address, city, state, postal, lat, lon, stars, 10, is_open, cats,
            attributes, hours)


def _golden_raw(spark):
    business = [
        _business("b1", "Koi", "1 Elm", "Mesa", "AZ", "85201", 33.0, -111.0, 4.5, 1,
                  "Restaurants, Japanese, Sushi Bars",
                  {"WiFi": "u'free'", "OutdoorSeating": "True", "RestaurantsPriceRange2": "2",
                   "BusinessParking": "{'garage': True, 'street': False}"}),
        _business("b2", "Koi", "2 Oak", "Mesa", "AZ", "85202", 34.0, -112.0, 3.0, 0,
                  "Restaurants, Ramen",
                  {"WiFi": "u'no'", "RestaurantsPriceRange2": "None", "BusinessParking": "None"}),
        _business("b3", "Galette", "", "Reno", "NV", "89501", 39.5, -119.8, 4.0, 1,
                  "Restaurants, Creperies, Vegan", None),
        _business("b4", "Bolt", "1 Elm", "Mesa", "AZ", "85201", 33.1, -111.0, 2.0, 1, None, {}),
        _business("b5", "", "5 Ash", "Reno", "NV", "89502", 39.6, -119.9, 1.0, 1,
                  "Restaurants, Thai", {}),
    ]
    checkin = [("b1", "2019-01-05 12:00:00, 2019-01-05 19:00:00, 2019-01-06 12:00:00, "
                      "2019-01-07 12:00:00, 2019-01-08 12:00:00"),
               ("b3", "2019-02-04 09:00:00"), ("bX", "2019-02-04 09:00:00")]
    reviewer_cols = [f.name for f in RAW_SCHEMAS["reviewer"].fields]

    def reviewer(uid, name, count, since, avg, fans):
        base = dict(user_id=uid, name=name, review_count=count,
                    member_since=dt.date.fromisoformat(since), average_stars=avg, fans=fans)
        return tuple(base.get(c) for c in reviewer_cols)

    users = [reviewer("u1", "A", 10, "2015-03-01", 4.0, 4),
             reviewer("u2", "B", 51, "2016-03-01", 3.5, 2),
             reviewer("u3", "C", 50, "2017-03-01", 2.0, 0)]
    elite = [("u1", 2018), ("u1", 2019)]

    def review(rid, bid, uid, stars, day, useful, funny, cool):
        return (rid, bid, uid, float(stars), dt.date.fromisoformat(day), "text", useful, funny,
                cool, 0)

    reviews = [review("r1", "b1", "u1", 5, "2019-01-05", 2, 1, 0),
               review("r1", "b1", "u1", 5, "2019-01-05", 2, 1, 0),
               review("r2", "b1", "u2", 4, "2019-01-07", 1, 0, 0),
               review("r3", "b2", "u3", 1, "2019-02-03", 0, 0, 0),
               review("r4", "b3", "u1", 3, "2019-02-04", 0, 0, 1),
               review("r5", "bX", "u1", 5, "2019-02-04", 0, 0, 0),
               review("r6", "b1", "uX", 5, "2019-02-04", 0, 0, 0)]
    tips = [("b1", "u1", "2019-01-05 10:00:00", 'ask for the "special", twice', "1"),
            ("b1", "u1", "2019-01-05 18:00:00", "two\nlines", "2"),
            ("bX", "u1", "2019-01-05 18:00:00", "orphan", "9")]
    raw = RawSources({
        "business": spark.createDataFrame(business, RAW_SCHEMAS["business"]),
        "checkin": spark.createDataFrame(checkin, RAW_SCHEMAS["checkin"]),
        "tip": spark.createDataFrame(tips, RAW_SCHEMAS["tip"]),
        "reviewer": spark.createDataFrame(users, RAW_SCHEMAS["reviewer"]),
        "elite": spark.createDataFrame(elite, RAW_SCHEMAS["elite"]),
        "review": spark.createDataFrame(reviews, RAW_SCHEMAS["review"]),
        "friend": spark.createDataFrame([], RAW_SCHEMAS["friend"]),
    })
    return raw


@pytest.fixture(scope="module")
def golden(spark):
    return Warehouse.build(spark, _golden_raw(spark)).loaded()


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_row_counts(golden):
    counts = {n: df.count() for n, df in golden.tables().items()}
    assert counts == {"dim_date": 8036, "dim_location": 5, "dim_business": 4, "dim_category": 6,
                      "bridge_business_category": 8, "dim_user": 3, "fact_review": 4,
                      "fact_checkin": 5, "fact_tip": 1}
    assert golden.fact_tip.first().compliments == 3


def test_flags_and_locations(golden):
    b = {r.business_id: r for r in golden.dim_business.collect()}
    assert b["b1"].parking_garage == 1 and b["b1"].wifi == "free" and b["b1"].price_tier == 2
    assert b["b2"].wifi == "no" and b["b2"].price_tier is None
    assert b["b3"].vegetarian == 1
    assert b["b1"].location_id != b["b4"].location_id
