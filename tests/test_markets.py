"""Market planning against SQL and brute force over the raw tables."""

import itertools
import os

import numpy as np
import pytest

from marketlens import jobs
from marketlens.operators.itemsets import frequent_sets
from marketlens.plans import markets
from marketlens.plans.fairness import fair_business_ratings
from marketlens.sources.store import TableStore
from marketlens.plans.load import default_store
from tests.compare import assert_same

REPORTS = {
    "build_activity_cube": markets.ACTIVITY_CUBE_SQL,
    "plan_restaurant_opening": markets.PLAN_RESTAURANT_OPENING_SQL,
    "restaurant_survival": markets.RESTAURANT_SURVIVAL_SQL,
}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_reports_equal_sql(spark, data_root, name, folder):
    source = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, source), REPORTS[name], source,
                allow_empty=name == "plan_restaurant_opening" and folder != "sf0.1")


def test_cube_replaces_its_earlier_copy(spark, odd):
    jobs.build_activity_cube(spark, odd)
    again = jobs.build_activity_cube(spark, odd)
    stored = TableStore(spark, default_store(spark, odd, "activity_cube")).read("activity_cube")
    assert stored.count() == again.count()


def test_trait_combinations_equal_brute_force(spark, sf001):
    got = {r.traits: r for r in jobs.rating_by_trait_combination(spark, sf001).collect()}
    wh = jobs._built(spark, sf001)
    families = {r.business_id: r.families for r in markets.restaurant_families(wh).collect()}
    listings = []
    for r in markets.restaurants(wh).collect():
        own = {s for s in markets.SERVICE_COUNT_FLAGS if r[s] == 1} | set(families.get(r.business_id, []))
        own |= {"wifi"} if "free" in (r.wifi or "") else set()
        own |= {f"price {r.price_tier}"} if r.price_tier is not None else set()
        listings.append((own, r.listed_stars))

    def mean(items):
        stars = [float(s) for own, s in listings if items <= own and s is not None]
        return sum(stars) / len(stars) if stars else None

    names = sorted(set().union(*(own for own, _ in listings)))
    common = lambda items: sum(items <= own for own, _ in listings) >= max(10, 0.05 * len(listings))
    for size in (1, 2):
        want = {", ".join(c) for c in itertools.combinations(names, size) if common(set(c))}
        assert want == {t for t in got if t.count(", ") == size - 1} and want
    for traits, row in list(got.items())[::25]:
        items = set(traits.split(", "))
        parts = [mean(items - {i}) for i in items]
        assert row.restaurants == sum(items <= own for own, _ in listings)
        assert row.avg_stars == pytest.approx(mean(items)) and row.gain == pytest.approx(mean(items) - max(parts), abs=1e-9)


def test_frequent_sets_of_any_size(spark):
    rows = [(["a", "b", "c"], 2), (["a", "c"], 1), (["b"], 3), ([], 9)]
    found = frequent_sets(spark.createDataFrame(rows, "items array<string>, n bigint"), "n", [], 2).collect()
    assert {tuple(r["items"]): r.n for r in found} == {
        ("a",): 3, ("b",): 5, ("c",): 3, ("a", "b"): 2, ("a", "c"): 3, ("b", "c"): 2, ("a", "b", "c"): 2}


def test_fair_ratings_equal_the_exact_solution(spark, sf001):
    got = {r.business_id: r for r in jobs.fair_business_ratings(spark, sf001).collect()}
    reviews = jobs._loaded(spark, sf001).fact_review.where("stars IS NOT NULL").select("business_id", "user_id", "stars").collect()
    businesses, users = ({k: i for i, k in enumerate(sorted({r[c] for r in reviews}))} for c in ("business_id", "user_id"))
    b, u = np.array([businesses[r[0]] for r in reviews]), np.array([users[r[1]] for r in reviews]) + len(businesses)
    stars = np.array([r[2] for r in reviews], float)
    equations, excess = 5.0 * np.eye(len(businesses) + len(users)), stars - stars.mean()
    right = np.zeros(len(equations))
    for i, j in ((b, b), (u, u), (b, u), (u, b)):
        np.add.at(equations, (i, j), 1.0)
    np.add.at(right, b, excess)
    np.add.at(right, u, excess)
    exact = stars.mean() + np.linalg.solve(equations, right)
    assert set(got) == set(businesses)
    for name, i in businesses.items():
        assert got[name].fair_stars == pytest.approx(exact[i], abs=1e-5)
        assert got[name].reviews == (b == i).sum() and got[name].plain_stars == pytest.approx(stars[b == i].mean())


def test_fair_ratings_of_no_reviews(spark):
    empty = spark.createDataFrame([], "business_id string, user_id string, stars int")
    assert fair_business_ratings(empty).count() == 0
