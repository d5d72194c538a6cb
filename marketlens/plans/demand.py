"""Demand for restaurants: where guests go, what they praise, and how many will come.

Reviews and visits are reduced per business before they meet places, cuisine families or words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import key_to_date
from marketlens.functions.numeric import exact_mean
from marketlens.operators.dedupe import first_by_order
from marketlens.plans.activity import business_places
from marketlens.plans.reports import business_families, restaurants
from marketlens.plans.taxonomy import family_case_sql
from marketlens.plans.warehouse import WAREHOUSE_TABLES_SQL, Warehouse


def restaurant_families(wh: Warehouse) -> DataFrame:
    """(business_id, families): the distinct detailed cuisine families of each restaurant that has any."""
    named = business_families(wh, restaurants(wh), "detailed").where(F.col("family").isNotNull())
    return named.groupBy("business_id").agg(F.sort_array(F.collect_set("family")).alias("families"))


# ---------------------------------------------------------------- forecast

def forecast_monthly_visits(wh: Warehouse, year: int = 2024, fit_years: int = 5,
                            pooled_visits: float = 200.0) -> DataFrame:
    """Each state's visits in the months of ``year``, beside a forecast from earlier visits only.

    The forecast is a straight line through the state's last ``fit_years`` years times a factor for the
    month of the year. A state's own factor counts by its visits, that of all states together like
    ``pooled_visits`` more. A state younger than two years has a level, but no slope.
    """
    start, span = 12 * year, 12 * fit_years
    per_month = wh.fact_checkin.groupBy("business_id", F.floor(F.col("date_id") / 100).alias("ym")).agg(
        F.sum("checkins").alias("v"))
    visits = business_places(wh, "state").join(per_month, "business_id").select(
        "state", "v", (F.floor(F.col("ym") / 100) * 12 + F.col("ym") % 100 - 1 - start).alias("x"))
    x, recent = F.col("x"), F.col("x").between(-span, -1)

    def total(value: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0))

    months = range(12)
    sums = visits.groupBy("state").agg(
        F.min(F.when(x < 0, x)).alias("first"), total(F.col("v"), recent).alias("sy"), total(F.col("v") * x, recent).alias("sxy"),
        F.array(*[total(F.col("v"), recent & (F.pmod(x, F.lit(12)) == m)) for m in months]).alias("past"),
        F.array(*[total(F.col("v"), x == m) for m in months]).alias("visits")).where("first IS NOT NULL")
    # Months without a visit count as zero, so the sums over x follow from the number of months alone.
    n = F.col("n")
    line = sums.withColumn("n", -F.greatest("first", F.lit(-span)).cast("double")).withColumns(
        {"sx": -n * (n + 1) / 2, "sxx": n * (n + 1) * (2 * n + 1) / 6})
    slope = F.when(n >= 24, F.expr("(n * sxy - sx * sy) / (n * sxx - sx * sx)")).otherwise(0.0)
    line = line.withColumn("slope", slope).withColumn("level", F.expr("(sy - slope * sx) / n"))

    def trend(at: int) -> Column:
        return F.greatest(F.col("level") + F.col("slope") * at, F.lit(0.0))

    rows = line.select("state", F.inline(F.array(*[F.struct(
        F.lit(m + 1).alias("month"), F.col("visits")[m].cast("bigint").alias("visits"), F.col("past")[m].alias("past"),
        sum((F.when(-n <= m - 12 * k, trend(m - 12 * k)).otherwise(0.0) for k in range(1, fit_years + 1)), F.lit(0.0)).alias("expected"),
        trend(m).alias("trend")) for m in months])))
    pooled = rows.groupBy("month").agg((F.sum("past") / F.nullif(F.sum("expected"), F.lit(0.0))).alias("pooled"))
    factor = (F.col("past") + pooled_visits * F.coalesce("pooled", F.lit(1.0))) / (F.col("expected") + pooled_visits)
    return rows.join(pooled, "month").select("state", "month", "visits", (F.col("trend") * factor).alias("forecast"))


# ---------------------------------------------------------------- elite reviewers

def elite_review_effect(wh: Warehouse, elite: DataFrame) -> DataFrame:
    """Ratings by ordinary reviewers before and after each business's first elite review.

    Reviews are reduced to one row per business and day first, so the fact is read once and the
    window over a business holds at most one row per calendar day.
    """
    pairs = elite.where("user_id IS NOT NULL AND year IS NOT NULL").select("user_id", "year", F.lit(True).alias("elite")).distinct()
    reviews = wh.fact_review.select("business_id", "user_id", "date_id", "stars", F.floor(F.col("date_id") / 10000).cast("int").alias("year"))
    ordinary = F.col("elite").isNull()
    days = reviews.join(pairs, ["user_id", "year"], "left").groupBy("business_id", "date_id").agg(
        F.count("elite").alias("elite_reviews"), F.count_if(ordinary).alias("n"),
        F.sum(F.when(ordinary, F.col("stars"))).alias("s"), F.count(F.when(ordinary, F.col("stars"))).alias("sn"))
    first = F.min(F.when(F.col("elite_reviews") > 0, F.col("date_id"))).over(Window.partitionBy("business_id"))
    days = days.withColumn("first", first).where("first IS NOT NULL")
    side = lambda column, on: F.sum(F.when(on, F.col(column)))
    before, after = F.col("date_id") < F.col("first"), F.col("date_id") > F.col("first")
    sides = days.groupBy("business_id", "first").agg(
        *(F.coalesce(side("n", on), F.lit(0)).alias(f"reviews_{name}") for name, on in (("before", before), ("after", after))),
        *(exact_mean(side("s", on), side("sn", on)).alias(f"avg_{name}") for name, on in (("before", before), ("after", after))))
    return sides.select("business_id", key_to_date(F.col("first")).alias("first_elite_date"), "reviews_before", "avg_before",
                        "reviews_after", "avg_after", (F.col("avg_after") - F.col("avg_before")).alias("change"))


# ---------------------------------------------------------------- residents

def cuisine_demand_leakage(wh: Warehouse) -> DataFrame:
    """Per city and cuisine family, the share of the residents' reviews that goes to restaurants elsewhere.

    A user lives where they review most restaurants. Reviews are counted per user and restaurant, then per
    home and restaurant, and only then fan out to families.
    """
    places = business_places(wh, "city", "state").join(restaurants(wh).select("business_id"), "business_id", "left_semi")
    families = places.join(restaurant_families(wh), "business_id")
    reviews = (wh.fact_review.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"))
               .join(places, "business_id"))
    by_place = reviews.groupBy("user_id", "city", "state").agg((-F.sum("n")).alias("less"))
    homes = first_by_order(by_place, ["user_id"], ["less", "city", "state"]).select(
        "user_id", F.col("city").alias("home_city"), F.col("state").alias("home_state"))
    flows = (reviews.select("user_id", "business_id", "n").join(homes, "user_id")
             .groupBy("home_city", "home_state", "business_id").agg(F.sum("n").alias("n")).join(families, "business_id"))
    away = ~(F.col("city").eqNullSafe(F.col("home_city")) & F.col("state").eqNullSafe(F.col("home_state")))
    visited = flows.select(F.col("home_city").alias("city"), F.col("home_state").alias("state"), F.explode("families").alias("family"),
                           "n", F.when(away, F.col("n")).otherwise(0).alias("elsewhere"), F.lit(0).alias("here"))
    local = families.select("city", "state", F.explode("families").alias("family"), F.lit(0).alias("n"),
                            F.lit(0).alias("elsewhere"), F.lit(1).alias("here"))
    return visited.unionByName(local).groupBy("city", "state", "family").agg(
        F.sum("n").alias("resident_reviews"), F.sum("elsewhere").alias("reviews_elsewhere"),
        F.sum("here").alias("local_restaurants")).where("resident_reviews > 0").withColumn(
        "leakage", 100 * F.col("reviews_elsewhere") / F.col("resident_reviews"))


# ---------------------------------------------------------------- words

def rating_words_by_cuisine(wh: Warehouse, review: DataFrame) -> DataFrame:
    """For each cuisine family and word, the reviews that use the word and how they rate.

    Words are the runs of letters of the lower-cased text. They are counted per set of families that a
    restaurant can have, so a review's words are not repeated for each family.
    """
    rated = (wh.fact_review.where("stars IS NOT NULL").select("review_id", "business_id", "stars")
             .join(restaurant_families(wh), "business_id").select("review_id", "families", "stars"))
    texts = (review.where("review_id IS NOT NULL AND text IS NOT NULL").groupBy("review_id").agg(F.min("text").alias("text")))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    used = rated.join(texts, "review_id").select("families", "stars", F.explode(words).alias("word"))

    def totals(rows: DataFrame, *keys: str) -> DataFrame:
        by_set = rows.groupBy("families", *keys).agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
        return by_set.select(F.explode("families").alias("family"), *keys, "n", "s").groupBy("family", *keys).agg(
            F.sum("n").alias("n"), F.sum("s").alias("s"))

    overall = totals(rated).select("family", exact_mean(F.col("s"), F.col("n")).alias("all_avg"))
    avg = exact_mean(F.col("s"), F.col("n"))
    return totals(used, "word").join(overall, "family").select(
        "family", "word", F.col("n").alias("reviews"), avg.alias("avg_stars"), (avg - F.col("all_avg")).alias("gap"))


# ---------------------------------------------------------------- expected results as SQL

FAMILIES_SQL = WAREHOUSE_TABLES_SQL + f""", families AS (
  SELECT DISTINCT business_id, {family_case_sql('category', 'detailed')} AS family
  FROM bridge_business_category WHERE business_id IN (SELECT business_id FROM restaurants)
    AND {family_case_sql('category', 'detailed')} IS NOT NULL)
"""

ELITE_REVIEW_EFFECT_SQL = WAREHOUSE_TABLES_SQL + """, flagged AS (
  SELECT r.business_id, r.date_id, r.stars,
         EXISTS (SELECT 1 FROM elite e WHERE e.user_id = r.user_id AND e.year = r.date_id // 10000) AS is_elite
  FROM loaded_review r),
firsts AS (SELECT business_id, min(date_id) AS f FROM flagged WHERE is_elite GROUP BY 1),
sides AS (
  SELECT business_id, f, count(date_id) FILTER (NOT is_elite AND date_id < f) AS reviews_before,
         avg(stars) FILTER (NOT is_elite AND date_id < f) AS avg_before,
         count(date_id) FILTER (NOT is_elite AND date_id > f) AS reviews_after,
         avg(stars) FILTER (NOT is_elite AND date_id > f) AS avg_after
  FROM flagged JOIN firsts USING (business_id) GROUP BY 1, 2)
SELECT business_id, CAST(strptime(CAST(f AS VARCHAR), '%Y%m%d') AS DATE) AS first_elite_date, reviews_before, avg_before,
       reviews_after, avg_after, avg_after - avg_before AS change FROM sides
"""

CUISINE_DEMAND_LEAKAGE_SQL = FAMILIES_SQL + """, visited AS (
  SELECT r.user_id, r.business_id, b.city, b.state FROM loaded_review r JOIN restaurants b USING (business_id)),
homes AS (
  SELECT user_id, city AS home_city, state AS home_state FROM (
    SELECT user_id, city, state, row_number() OVER (PARTITION BY user_id
      ORDER BY count(*) DESC, city ASC NULLS LAST, state ASC NULLS LAST) AS rn
    FROM visited GROUP BY 1, 2, 3) WHERE rn = 1),
flows AS (
  SELECT home_city AS city, home_state AS state, family, count(*) AS resident_reviews,
         count(*) FILTER (v.city IS DISTINCT FROM home_city OR v.state IS DISTINCT FROM home_state) AS reviews_elsewhere
  FROM visited v JOIN homes USING (user_id) JOIN families USING (business_id) GROUP BY 1, 2, 3),
locals AS (SELECT city, state, family, count(*) AS n FROM restaurants JOIN families USING (business_id) GROUP BY 1, 2, 3)
SELECT f.city, f.state, f.family, resident_reviews, reviews_elsewhere, coalesce(l.n, 0) AS local_restaurants,
       100.0 * reviews_elsewhere / resident_reviews AS leakage
FROM flows f LEFT JOIN locals l ON l.city IS NOT DISTINCT FROM f.city AND l.state IS NOT DISTINCT FROM f.state
  AND l.family = f.family
"""

RATING_WORDS_BY_CUISINE_SQL = FAMILIES_SQL + r""", rated AS (
  SELECT review_id, family, stars FROM loaded_review JOIN families USING (business_id) WHERE stars IS NOT NULL),
texts AS (SELECT review_id, min(text) AS text FROM review WHERE text IS NOT NULL GROUP BY 1),
words AS (SELECT review_id, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS word FROM texts)
SELECT family, word, count(*) AS reviews, avg(stars) AS avg_stars,
       avg(stars) - (SELECT avg(stars) FROM rated a WHERE a.family = r.family) AS gap
FROM rated r JOIN words USING (review_id) GROUP BY family, word
"""
