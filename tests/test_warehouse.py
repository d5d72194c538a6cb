import pytest

from marketlens.plans import warehouse as wh
from marketlens.sources.raw import RawSources
from tests.compare import assert_same

DIRS = ["sf001", "odd"]


@pytest.fixture(params=DIRS)
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def built(spark, source_dir):
    return wh.Warehouse.build(spark, RawSources.read(spark, source_dir))


def test_dim_date(spark):
    d = wh.build_dim_date(spark)
    assert d.count() == 8036
    assert d.where("is_weekend = 1").count() == 2296
    row = d.where("date_id = 20190105").first()
    assert (row.year, row.quarter, row.month, row.day) == (2019, 1, 1, 5)
    assert (row.month_name, row.day_name, row.is_weekend) == ("January", "Saturday", 1)


def test_dim_date_matches_sql(spark, sf001):
    assert_same(wh.build_dim_date(spark), wh.DIM_DATE_SQL, sf001)


def test_dim_user(built, source_dir):
    assert_same(built.dim_user, wh.DIM_USER_SQL, source_dir)


def test_fact_review(built, source_dir):
    assert_same(built.fact_review, wh.FACT_REVIEW_SQL, source_dir)


def test_fact_checkin(built, source_dir):
    assert_same(built.fact_checkin, wh.FACT_CHECKIN_SQL, source_dir)


def test_fact_tip(built, source_dir):
    assert_same(built.fact_tip, wh.FACT_TIP_SQL, source_dir)


def test_dim_business_without_ids(built, source_dir):
    geo = built.dim_business.join(built.dim_location, "location_id", "left")
    cols = ["business_id", "name", *wh.LOCATION_COLUMNS] + wh.BUSINESS_COLUMNS[3:]
    assert_same(geo.select(cols), wh.DIM_BUSINESS_ROWS_SQL,
                source_dir, columns=cols)


def test_dim_location_without_ids(built, source_dir):
    cols = wh.LOCATION_COLUMNS
    assert_same(built.dim_location.select(cols),
                wh.DIM_LOCATION_ROWS_SQL, source_dir, columns=cols)
    assert built.dim_location.select("location_id").distinct().count() == built.dim_location.count()


def test_category_and_bridge(built, source_dir):
    named = built.bridge_business_category.join(built.dim_category, "category_id")
    assert_same(named.select("business_id", "category"),
                wh.BRIDGE_NAMES_SQL, source_dir)
    assert_same(built.dim_category.select("category"),
                wh.DIM_CATEGORY_NAMES_SQL, source_dir)
    assert built.bridge_business_category.join(
        built.dim_category, "category_id", "left_anti").count() == 0


def test_every_kept_location_exists(built):
    assert built.dim_business.join(built.dim_location, "location_id", "left_anti").count() == 0
