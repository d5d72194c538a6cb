import pytest

from marketlens import jobs
from marketlens.plans import activity as ac
from tests.compare import assert_same

CASES = [
    ("listed_vs_actual_rating", ac.LISTED_VS_ACTUAL_RATING_SQL),
    ("reviewer_count_reconcile", ac.REVIEWER_COUNT_RECONCILE_SQL),
    ("elite_vs_nonelite_gap", ac.ELITE_VS_NONELITE_GAP_SQL),
    ("elite_cohorts", ac.ELITE_COHORTS_SQL),
    ("category_rating_by_state", ac.CATEGORY_RATING_BY_STATE_SQL),
    ("reviews_rollup_state_city_year", ac.REVIEWS_ROLLUP_STATE_CITY_YEAR_SQL),
    ("business_yearly_ratings", ac.BUSINESS_YEARLY_RATINGS_SQL),
    ("rolling_review_counts", ac.ROLLING_REVIEW_COUNTS_SQL),
    ("reviewer_activity_span", ac.REVIEWER_ACTIVITY_SPAN_SQL),
    ("reviewer_sessions", ac.REVIEWER_SESSIONS_SQL),
    ("traveling_reviewers", ac.TRAVELING_REVIEWERS_SQL),
    ("checkin_hour_weekday_profile", ac.CHECKIN_HOUR_WEEKDAY_PROFILE_SQL),
    ("business_weekly_open_hours", ac.BUSINESS_WEEKLY_OPEN_HOURS_SQL),
    ("checkins_outside_opening_hours", ac.CHECKINS_OUTSIDE_OPENING_HOURS_SQL),
    ("category_cooccurrence", ac.CATEGORY_COOCCURRENCE_SQL),
    ("review_length_by_stars", ac.REVIEW_LENGTH_BY_STARS_SQL),
    ("geo_grid_density", ac.GEO_GRID_DENSITY_SQL),
    ("nearby_competitors", ac.NEARBY_COMPETITORS_SQL),
    ("business_engagement", ac.BUSINESS_ENGAGEMENT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    source_dir = request.getfixturevalue(folder)
    empty_ok = name == "elite_vs_nonelite_gap" and folder == "odd"
    assert_same(getattr(jobs, name)(spark, source_dir), sql, source_dir, tol=1e-9,
                allow_empty=empty_ok)
