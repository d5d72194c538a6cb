"""Demand reports against SQL over the raw tables, and the forecast against a constant one."""

import os

import pytest

from marketlens import jobs
from marketlens.plans import demand
from tests.compare import assert_same

REPORTS = {
    "elite_review_effect": demand.ELITE_REVIEW_EFFECT_SQL,
    "cuisine_demand_leakage": demand.CUISINE_DEMAND_LEAKAGE_SQL,
    "rating_words_by_cuisine": demand.RATING_WORDS_BY_CUISINE_SQL,
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_equal_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, folder), REPORTS[name], folder)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_a_constant(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = jobs.forecast_monthly_visits(spark, folder).collect()
    assert all(r.forecast >= 0 for r in rows) and len(rows) == 12 * len({r.state for r in rows})
    states = {r.state for r in rows}
    past, first = 0, 999999
    visits = jobs._loaded(spark, folder).fact_checkin.join(demand.business_places(jobs._loaded(spark, folder), "state"), "business_id")
    for r in visits.groupBy("state", (visits.date_id / 100).cast("int").alias("ym")).sum("checkins").collect():
        if r.ym < 202401 and r.state in states:
            past, first = past + r[2], min(first, r.ym)
    constant = past / (12 * (2024 - first // 100) - first % 100 + 1)
    by_month = lambda name: [sum(r[name] for r in rows if r.month == m) for m in range(1, 13)]
    actual = by_month("visits")
    error = sum(abs(a - f) for a, f in zip(actual, by_month("forecast")))
    assert error <= 0.5 * sum(abs(a - constant) for a in actual)
