"""Physical-plan checks: no Cartesian products, and Python runs only where it must."""

import pytest

from marketlens import jobs
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import RawSources


@pytest.fixture(autouse=True)
def lazy_warehouse(monkeypatch):
    """Inspect whole plans from the raw files, not plans over a shared cached build."""
    monkeypatch.setattr(jobs, "_built",
                        lambda spark, d: Warehouse.build(spark, RawSources.read(spark, d)))

LAZY_JOBS = [
    "build_dim_location", "build_dim_business", "build_dim_category",
    "build_bridge_business_category", "build_dim_user", "build_fact_review",
    "build_fact_checkin", "build_fact_tip", "classify_cuisine_detailed", "classify_reviewer",
    "visits_by_state", "top_cities_by_visits", "market_tension", "cuisine_performance",
    "service_impact", "leaderboard_national_vs_state", "service_count_vs_rating",
    "services_by_price_tier", "reviewer_profiles", "top_cuisines_by_profile",
    "monthly_seasonality", "best_opening_month", "weekend_vs_weekday",
    "quarantine_bad_reviews", "quarantine_bad_tips", "orphan_fact_report",
    "duplicate_review_versions", "city_spelling_variants", "listed_vs_actual_rating",
    "reviewer_count_reconcile", "elite_vs_nonelite_gap", "elite_cohorts",
    "category_rating_by_state", "reviews_rollup_state_city_year", "business_yearly_ratings",
    "rolling_review_counts", "reviewer_activity_span", "reviewer_sessions",
    "traveling_reviewers", "checkin_hour_weekday_profile", "business_weekly_open_hours",
    "checkins_outside_opening_hours", "review_length_by_stars", "geo_grid_density",
    "friend_degree", "friends_shared_businesses", "approx_distinct_reviewers_by_city",
    "approx_review_length_quantiles_by_state", "approx_top_businesses_by_month",
    "stratified_review_sample", "flatten_attribute_dicts", "validate_raw_sources",
    "nearby_competitors", "business_engagement",
]
# near_duplicate_groups checkpoints its signatures while the plan is built, so it is
# checked on its result in test_textdup instead.
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cartesian_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not [w for w in FORBIDDEN if w in plan]


def test_service_impact_reads_listings_once(spark, sf001):
    # Cached builds from other tests would print their own scans inside the plan.
    spark.catalog.clearCache()
    assert _plan(jobs.service_impact(spark, sf001)).count("FileScan") == 1


def test_report_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.build_fact_review(spark, sf001))
    assert "PushedFilters: [IsNotNull(review_id)" in plan
    assert "text" not in plan.split("ReadSchema: struct<")[1].split(">")[0]


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.stratified_review_sample(spark, sf001))
    assert "WindowGroupLimit" in plan
