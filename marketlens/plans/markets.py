"""Planning of a restaurant: where to open, what to offer, when to start, and how long such places last.

Facts are reduced per restaurant (and month, year or user) before they meet places and cuisine families,
so a restaurant with a large share of all rows collapses inside the map tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import key_to_date
from marketlens.functions.numeric import exact_mean
from marketlens.operators.itemsets import frequent_sets
from marketlens.plans.activity import business_places
from marketlens.plans.demand import FAMILIES_SQL, restaurant_families
from marketlens.plans.reports import (
    SERVICE_COUNT_FLAGS, SERVICE_IMPACT_SERVICES, restaurants, review_totals,
)
from marketlens.plans.warehouse import Warehouse


def _with_families(businesses: DataFrame, wh: Warehouse) -> DataFrame:
    """Attach the array ``families``, NULL for a restaurant without any."""
    return businesses.join(restaurant_families(wh), "business_id", "left")


# ---------------------------------------------------------------- activity cube

def activity_cube(wh: Warehouse) -> DataFrame:
    """Reviews, visits and tips of restaurants, totalled for every combination of state, family and year.

    ``by_state``, ``by_family`` and ``by_year`` tell which of the three a row is grouped by. A fact counts
    once in a row, however many families its restaurant has. Customers are the distinct users who wrote
    its reviews or tips; they are brought down to one row per user, place and year before they are counted.
    """
    year = F.floor(F.col("date_id") / 10000).cast("int").alias("year")
    places = _with_families(restaurants(wh).select("business_id").join(business_places(wh, "state"), "business_id"), wh)
    measures = ["reviews", "star_sum", "star_n", "visits", "compliments"]

    def rows(df: DataFrame) -> DataFrame:
        missing = {c: F.lit(None).cast("bigint") for c in measures if c not in df.columns}
        if "user_id" not in df.columns:
            missing["user_id"] = F.lit(None).cast("string")
        return df.withColumns(missing).select("business_id", "year", "user_id", *measures)

    facts = reduce(DataFrame.unionByName, [
        rows(review_totals(wh.fact_review, "business_id", "user_id", year)),
        rows(wh.fact_checkin.groupBy("business_id", year).agg(F.sum("checkins").alias("visits"))),
        rows(wh.fact_tip.groupBy("business_id", "user_id", year).agg(F.sum("compliments").alias("compliments"))),
    ])
    per_place = facts.join(places, "business_id").groupBy("state", "families", "year", "user_id").agg(
        *(F.sum(c).alias(c) for c in measures))
    # One row for the totals over all families, and one for each family (or none).
    families = F.coalesce(F.col("families"), F.array(F.lit(None).cast("string")))
    member = lambda by_family, name: F.struct(F.lit(by_family).alias("by_family"), name.alias("family"))
    members = F.concat(F.array(member(False, F.lit(None).cast("string"))), F.transform(families, lambda f: member(True, f)))
    spread = per_place.select("state", "year", "user_id", *measures, F.inline(members))
    keys = ["by_family", "family", "state", "year"]
    sets = [[*keys[:2], *more] for more in ([], ["state"], ["year"], ["state", "year"])]
    cube = spread.groupingSets([[F.col(c) for c in s] for s in sets], *keys).agg(
        (F.grouping("state") == 0).alias("by_state"), (F.grouping("year") == 0).alias("by_year"),
        *(F.sum(c).alias(c) for c in measures), F.count_distinct("user_id").alias("customers"))
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return cube.select("by_state", "by_family", "by_year", "state", "family", "year", total("reviews"),
                       exact_mean(F.col("star_sum"), F.col("star_n")).alias("avg_stars"), total("visits"),
                       total("compliments"), "customers")


# ---------------------------------------------------------------- opening plan

def _offered(service: str) -> Column:
    """Whether a listing counts as offering ``service``, as the service report reads it."""
    if service in ("wifi", "alcohol"):
        return F.coalesce(F.col(service) != {"wifi": "no", "alcohol": "none"}[service], F.lit(False))
    return F.coalesce(F.col(service) == 1, F.lit(False))


def services_that_suit(wh: Warehouse) -> DataFrame:
    """(family, services): the services whose restaurants have a higher mean listed rating than the
    family's other restaurants, joined by commas."""
    flags = _with_families(restaurants(wh), wh).where("families IS NOT NULL").select(
        F.explode("families").alias("family"), "listed_stars", *(_offered(s).alias(s) for s in SERVICE_IMPACT_SERVICES))

    def better(service: str) -> Column:
        sides = [F.when(on, F.col("listed_stars")) for on in (F.col(service), ~F.col(service))]
        (s1, n1), (s0, n0) = ((F.sum(side), F.count(side)) for side in sides)
        return F.when((n1 > 0) & (n0 > 0) & (s1 * n0 > s0 * n1), F.lit(service))

    names = F.concat_ws(", ", *(better(s) for s in sorted(SERVICE_IMPACT_SERVICES)))
    return flags.groupBy("family").agg(names.alias("services"))


def _best_months(visits: DataFrame) -> DataFrame:
    """The month with the highest seasonality per market, from (city, state, month, reviews, checkins)."""
    market = Window.partitionBy("city", "state")
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    months = visits.withColumns({"tr": F.sum("reviews").over(market), "tc": F.sum("checkins").over(market)})
    # Shares of both totals on one denominator; a total of 0 leaves the other share alone.
    rank = wide("reviews") * F.greatest(wide("tc"), F.lit(1)) + wide("checkins") * F.greatest(wide("tr"), F.lit(1))
    return months.groupBy("city", "state").agg(F.min_by("month", F.struct((-rank).alias("rank"), "month")).alias("opening_month"))


def plan_restaurant_opening(wh: Warehouse, restaurants_above: int = 30) -> DataFrame:
    """How open each sizeable city is for a restaurant of each cuisine family, with what to offer and when.

    Cities have more than ``restaurants_above`` reviewed restaurants. ``tension`` is high where a family's
    restaurants there get many reviews and low ratings; ``services`` go with better ratings in the family
    everywhere; ``opening_month`` is the busiest month of all restaurants of the city.
    """
    places = restaurants(wh).select("business_id").join(business_places(wh, "city", "state"), "business_id")
    reviewed = places.join(review_totals(wh.fact_review, "business_id"), "business_id")
    markets = reviewed.groupBy("city", "state").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > restaurants_above)

    def in_market(rows: DataFrame, market: DataFrame) -> DataFrame:
        """Join on a city and state that may be NULL."""
        other = market.withColumnsRenamed({"city": "_city", "state": "_state"})
        return rows.join(other, F.col("city").eqNullSafe(F.col("_city")) & F.col("state").eqNullSafe(F.col("_state"))).drop("_city", "_state")

    month = (F.floor(F.col("date_id") / 100) % 100).cast("int").alias("month")
    activity = (wh.fact_review.groupBy("business_id", month).agg(F.count(F.lit(1)).alias("reviews"), F.lit(0).cast("bigint").alias("checkins"))
                .unionByName(wh.fact_checkin.groupBy("business_id", month).agg(
                    F.lit(0).cast("bigint").alias("reviews"), F.sum("checkins").alias("checkins"))))
    by_month = activity.join(places, "business_id").groupBy("city", "state", "month").agg(
        F.sum("reviews").alias("reviews"), F.sum("checkins").alias("checkins"))
    months = in_market(_best_months(by_month), markets.drop("n"))
    offers = (reviewed.join(restaurant_families(wh), "business_id").withColumn("family", F.explode("families"))
              .groupBy("city", "state", "family")
              .agg(F.count(F.lit(1)).alias("restaurants"), F.sum("reviews").alias("reviews"),
                   F.sum("star_sum").alias("star_sum"), F.sum("star_n").alias("star_n")))
    tension = F.col("reviews") / F.col("restaurants") * (5 - exact_mean(F.col("star_sum"), F.col("star_n")))
    return in_market(offers, months).join(services_that_suit(wh), "family").select(
        "city", "state", "family", "restaurants", tension.alias("tension"), "services", "opening_month")


# ---------------------------------------------------------------- traits

def rating_by_trait_combination(wh: Warehouse, min_restaurants: int = 10, min_percent: int = 5) -> DataFrame:
    """Every common combination of services, price tier and cuisine, with its rating and what it gains.

    ``gain`` is the mean rating above that of the best combination with one trait less; for a single
    trait, above the mean of all restaurants. Restaurants with equal traits are counted together first.
    """
    flags = [*((c, F.col(c) == 1) for c in SERVICE_COUNT_FLAGS), ("wifi", F.col("wifi").contains("free"))]
    names = F.array(*(F.when(on, F.lit(name)) for name, on in flags), F.concat(F.lit("price "), F.col("price_tier").cast("string")))
    traits = F.array_sort(F.array_compact(F.concat(names, F.coalesce("families", F.array().cast("array<string>")))))
    groups = _with_families(restaurants(wh), wh).groupBy(traits.alias("items")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("listed_stars").alias("s"), F.count("listed_stars").alias("sn")).checkpoint()
    everything = groups.agg(F.sum("n"), exact_mean(F.sum("s"), F.sum("sn"))).first()
    least = max(min_restaurants, -(-(everything[0] or 0) * min_percent // 100), 1)
    sets = frequent_sets(groups, "n", ["s", "sn"], least).select(
        "items", "n", exact_mean(F.col("s"), F.col("sn")).alias("avg_stars"))
    smaller = sets.where(F.size("items") > 1).select("items", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("items")),
        lambda i: F.concat(F.slice("items", F.lit(1), i - 1), F.slice("items", i + 1, F.size("items"))))).alias("part"))
    best_part = smaller.join(sets.select(F.col("items").alias("part"), F.col("avg_stars").alias("part_avg")), "part").groupBy(
        "items").agg(F.max("part_avg").alias("part_avg"))
    base = F.when(F.size("items") == 1, F.lit(everything[1]).cast("double")).otherwise(F.col("part_avg"))
    return sets.join(best_part, "items", "left").select(
        F.array_join("items", ", ").alias("traits"), F.col("n").alias("restaurants"), "avg_stars", (F.col("avg_stars") - base).alias("gain"))


# ---------------------------------------------------------------- survival

def restaurant_survival(wh: Warehouse) -> DataFrame:
    """Per cuisine family and year of age, the Kaplan-Meier share of restaurants that outlive it.

    A life runs from a restaurant's first to its last review, visit or tip. Open restaurants have only
    reached their age; closed ones ended at it.
    """
    days = reduce(DataFrame.unionByName, [
        fact.groupBy("business_id").agg(F.min("date_id").alias("first"), F.max("date_id").alias("last"))
        for fact in (wh.fact_review, wh.fact_checkin, wh.fact_tip)])
    lives = days.groupBy("business_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    age = F.floor(F.datediff(key_to_date(F.col("last")), key_to_date(F.col("first"))) / 365).cast("int")
    ages = (restaurants(wh).select("business_id", "is_open").join(lives, "business_id").join(restaurant_families(wh), "business_id")
            .select(F.explode("families").alias("family"), age.alias("age"), "is_open").groupBy("family", "age")
            .agg(F.count(F.lit(1)).alias("ended"), F.count_if(F.col("is_open") == 0).alias("closed")))
    # The calendar bounds the ages of a family, so its rows fit one window.
    every_age = ages.groupBy("family").agg(F.max("age").alias("oldest")).select(
        "family", F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("age"))
    filled = every_age.join(ages, ["family", "age"], "left").fillna(0, ["ended", "closed"])
    by_age = Window.partitionBy("family").orderBy("age")
    at_risk = F.sum("ended").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    risks = filled.withColumn("at_risk", at_risk)
    shares = F.collect_list(1 - F.col("closed") / F.col("at_risk")).over(by_age)
    return risks.select("family", "age", "at_risk", "closed",
                        F.aggregate(shares, F.lit(1.0), lambda product, share: product * share).alias("survival"))


# ---------------------------------------------------------------- expected results as SQL

ACTIVITY_CUBE_SQL = FAMILIES_SQL + """, facts AS (
  SELECT business_id, user_id, date_id, 1 AS review, stars, 0 AS visits, 0 AS compliments FROM loaded_review
  UNION ALL SELECT business_id, NULL, date_id, 0, NULL, checkins, 0 FROM loaded_checkin
  UNION ALL SELECT business_id, user_id, date_id, 0, NULL, 0, coalesce(compliments, 0) FROM loaded_tip),
placed AS (SELECT f.*, r.state, CAST(date_id // 10000 AS INTEGER) AS year FROM facts f JOIN restaurants r USING (business_id)),
spread AS (
  SELECT placed.*, false AS by_family, NULL AS family FROM placed
  UNION ALL SELECT placed.*, true, families.family FROM placed LEFT JOIN families USING (business_id))
SELECT grouping(state) = 0 AS by_state, by_family, grouping(year) = 0 AS by_year, state, family, year,
       CAST(sum(review) AS BIGINT) AS reviews, avg(stars) AS avg_stars, CAST(sum(visits) AS BIGINT) AS visits,
       CAST(sum(compliments) AS BIGINT) AS compliments, count(DISTINCT user_id) AS customers
FROM spread GROUP BY GROUPING SETS ((by_family, family), (by_family, family, state), (by_family, family, year),
                                    (by_family, family, state, year))
"""

_OFFERED_SQL = " UNION ALL ".join(
    f"SELECT business_id, listed_stars, '{s}' AS service, " + {
        "wifi": "coalesce(wifi <> 'no', false)", "alcohol": "coalesce(alcohol <> 'none', false)",
    }.get(s, f"coalesce({s} = 1, false)") + " AS offered FROM restaurants" for s in SERVICE_IMPACT_SERVICES)

PLAN_RESTAURANT_OPENING_SQL = FAMILIES_SQL + f""", reviewed AS (
  SELECT r.business_id, r.city, r.state, f.stars, f.date_id FROM loaded_review f JOIN restaurants r USING (business_id)),
markets AS (SELECT city, state FROM reviewed GROUP BY 1, 2 HAVING count(DISTINCT business_id) > 30),
offered AS ({_OFFERED_SQL}),
suited AS (
  SELECT family, service FROM offered JOIN families USING (business_id) GROUP BY 1, 2
  HAVING avg(listed_stars) FILTER (offered) > avg(listed_stars) FILTER (NOT offered)),
services AS (SELECT family, string_agg(service, ', ' ORDER BY service) AS services FROM suited GROUP BY 1),
events AS (
  SELECT city, state, date_id // 100 % 100 AS month, 1 AS reviews, 0 AS checkins FROM reviewed
  UNION ALL SELECT city, state, date_id // 100 % 100, 0, checkins FROM loaded_checkin JOIN restaurants USING (business_id)),
months AS (SELECT city, state, month, sum(reviews) AS r, sum(checkins) AS c FROM events GROUP BY 1, 2, 3),
totals AS (SELECT *, sum(r) OVER (PARTITION BY city, state) AS tr, sum(c) OVER (PARTITION BY city, state) AS tc FROM months),
best AS (
  SELECT city, state, CAST(month AS INTEGER) AS opening_month, row_number() OVER (PARTITION BY city, state
    ORDER BY r * greatest(tc, 1) + c * greatest(tr, 1) DESC, month) AS rn FROM totals)
SELECT v.city, v.state, f.family, count(DISTINCT business_id) AS restaurants,
       count(*) / count(DISTINCT business_id) * (5 - avg(v.stars)) AS tension,
       coalesce(any_value(s.services), '') AS services, any_value(b.opening_month) AS opening_month
FROM reviewed v JOIN families f USING (business_id)
JOIN markets m ON m.city IS NOT DISTINCT FROM v.city AND m.state IS NOT DISTINCT FROM v.state
JOIN best b ON b.rn = 1 AND b.city IS NOT DISTINCT FROM v.city AND b.state IS NOT DISTINCT FROM v.state
LEFT JOIN services s ON s.family = f.family
GROUP BY v.city, v.state, f.family
"""

RESTAURANT_SURVIVAL_SQL = FAMILIES_SQL + """, days AS (
  SELECT business_id, date_id FROM loaded_review UNION ALL SELECT business_id, date_id FROM loaded_checkin
  UNION ALL SELECT business_id, date_id FROM loaded_tip),
lives AS (
  SELECT business_id, (strptime(CAST(max(date_id) AS VARCHAR), '%Y%m%d')::DATE
                       - strptime(CAST(min(date_id) AS VARCHAR), '%Y%m%d')::DATE) // 365 AS age
  FROM days GROUP BY 1),
members AS (SELECT family, age, is_open FROM lives JOIN restaurants USING (business_id) JOIN families USING (business_id)),
grid AS (SELECT family, unnest(range(0, max(age) + 1)) AS age FROM members GROUP BY family),
counts AS (
  SELECT g.family, g.age, count(*) AS at_risk, count(*) FILTER (m.age = g.age AND is_open = 0) AS closed
  FROM grid g JOIN members m ON m.family = g.family AND m.age >= g.age GROUP BY 1, 2)
SELECT family, CAST(age AS INTEGER) AS age, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY family ORDER BY age) AS survival FROM counts
"""
