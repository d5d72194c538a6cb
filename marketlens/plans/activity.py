"""Activity analyses over the loaded warehouse: ratings against listings, reviewer
behaviour, elite effects, time windows, opening hours and geography.

Fact rows are first reduced to one row per (business, day), (user, business), (user, year)
and so on. Those partial aggregates bound every later window or join: a window over one
business's review days holds at most one row per calendar day, however many reviews a hot
business has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import DAY_NAMES, key_to_date
from marketlens.functions.numeric import exact_mean
from marketlens.functions.text import is_blank
from marketlens.operators.topk import top_k_per_group
from marketlens.plans.reports import restaurants, review_totals, with_place
from marketlens.plans.taxonomy import family_case_sql
from marketlens.plans.warehouse import (
    WAREHOUSE_TABLES_SQL, Warehouse, checkin_visits, kept_business_rows,
)


def _year(date_id: Column) -> Column:
    return F.floor(date_id / 10000).cast("int")


def _mean(total: str, count: str) -> Column:
    return exact_mean(F.col(total), F.col(count))


def business_places(wh: Warehouse, *cols: str) -> DataFrame:
    """business_id with location columns of the kept listing."""
    return with_place(wh.dim_business.select("business_id", "location_id"), wh, *cols).drop(
        "location_id")


# ---------------------------------------------------------------- listings and accounts

def listed_vs_actual_rating(wh: Warehouse) -> DataFrame:
    """Listed rating and count of each reviewed business against its loaded reviews."""
    t = review_totals(wh.fact_review, "business_id")
    b = wh.dim_business.select("business_id", F.col("listed_stars").cast("double"),
                               "listed_reviews")
    j = b.join(t, "business_id")
    avg = _mean("star_sum", "star_n")
    return j.select(
        "business_id", "listed_stars", "listed_reviews", F.col("reviews").cast("bigint"),
        avg.alias("avg_stars"), (F.col("listed_stars") - avg).alias("stars_gap"),
        (F.col("listed_reviews") - F.col("reviews")).cast("bigint").alias("reviews_gap"))


def reviewer_count_reconcile(wh: Warehouse, review: DataFrame) -> DataFrame:
    """Each user's stated review count against loaded reviews and raw review ids."""
    loaded = wh.fact_review.groupBy("user_id").agg(F.count(F.lit(1)).alias("loaded"))
    raw_ids = (review.where(F.col("review_id").isNotNull() & F.col("user_id").isNotNull())
               .select("user_id", "review_id").distinct()
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("raw_ids")))
    j = wh.dim_user.select("user_id", "review_count").join(loaded, "user_id", "left").join(
        raw_ids, "user_id", "left")
    loaded_n = F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint")
    return j.select(
        "user_id", F.col("review_count").alias("stated_reviews"), loaded_n.alias("loaded_reviews"),
        F.coalesce(F.col("raw_ids"), F.lit(0)).cast("bigint").alias("raw_review_ids"),
        (F.col("review_count") - loaded_n).cast("bigint").alias("difference"))


def _elite_pairs(elite: DataFrame) -> DataFrame:
    return (elite.where(F.col("user_id").isNotNull() & F.col("year").isNotNull())
            .select("user_id", "year").distinct())


def elite_vs_nonelite_gap(wh: Warehouse, elite: DataFrame, min_each: int = 5) -> DataFrame:
    """Per business, stars of reviewers elite in the review's year against everyone else."""
    per = (wh.fact_review.groupBy("business_id", "user_id", _year(F.col("date_id")).alias("year"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"),
                F.count("stars").alias("sn")))
    flagged = per.join(_elite_pairs(elite).withColumn("elite", F.lit(True)),
                       ["user_id", "year"], "left")
    e = F.col("elite").isNotNull()
    g = flagged.groupBy("business_id").agg(
        F.sum(F.when(e, F.col("n")).otherwise(0)).alias("en"),
        F.sum(F.when(e, F.col("s"))).alias("es"), F.sum(F.when(e, F.col("sn"))).alias("esn"),
        F.sum(F.when(~e, F.col("n")).otherwise(0)).alias("on"),
        F.sum(F.when(~e, F.col("s"))).alias("os"), F.sum(F.when(~e, F.col("sn"))).alias("osn"))
    g = g.where((F.col("en") >= min_each) & (F.col("on") >= min_each))
    ea, oa = _mean("es", "esn"), _mean("os", "osn")
    return g.select("business_id", F.col("en").cast("bigint").alias("elite_reviews"),
                    ea.alias("elite_avg"), F.col("on").cast("bigint").alias("other_reviews"),
                    oa.alias("other_avg"), (ea - oa).alias("gap"))


def elite_cohorts(wh: Warehouse, elite: DataFrame, first_year: int = 2004,
                  last_year: int = 2025) -> DataFrame:
    """Per elite year: elite users and the share of that year's loaded reviews they wrote."""
    pairs = (_elite_pairs(elite).where(F.col("year").between(first_year, last_year))
             .join(wh.dim_user.select("user_id"), "user_id", "left_semi"))
    per = (wh.fact_review.groupBy("user_id", _year(F.col("date_id")).alias("year"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"),
                F.count("stars").alias("sn")))
    year_totals = per.groupBy("year").agg(F.sum("n").alias("year_reviews"))
    by_elite = pairs.join(per, ["user_id", "year"], "left").groupBy("year").agg(
        F.count(F.lit(1)).alias("elite_users"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"),
        F.sum("s").alias("s"), F.sum("sn").alias("sn"))
    j = by_elite.join(year_totals, "year", "left")
    return j.select(
        F.col("year").cast("int"), F.col("elite_users").cast("bigint"),
        F.col("reviews").cast("bigint"), _mean("s", "sn").alias("avg_stars"),
        F.when(F.col("year_reviews") > 0,
               F.col("reviews") * 100.0 / F.col("year_reviews")).alias("share_of_year"))


# ---------------------------------------------------------------- categories and geography

def category_rating_by_state(wh: Warehouse, min_reviews: int = 50, k: int = 3) -> DataFrame:
    """The k best-rated categories per state by mean review stars (at least min_reviews)."""
    t = review_totals(wh.fact_review, "business_id")
    cats = wh.bridge_business_category.join(wh.dim_category, "category_id")
    g = (t.join(business_places(wh, "state"), "business_id").join(cats, "business_id")
         .groupBy("state", "category")
         .agg(F.sum("reviews").alias("reviews"), F.sum("star_sum").alias("s"),
              F.sum("star_n").alias("sn"))
         .where(F.col("reviews") >= min_reviews)
         .withColumn("avg_stars", _mean("s", "sn")))
    ranked = top_k_per_group(g, ["state"], [F.col("avg_stars").desc_nulls_last(),
                                            F.col("reviews").desc(), F.col("category").asc()], k)
    return ranked.select("state", F.col("rank").cast("int"), "category",
                         F.col("reviews").cast("bigint"), "avg_stars")


def reviews_rollup_state_city_year(wh: Warehouse) -> DataFrame:
    """Review counts and mean stars per year, rolled up from city to state to all."""
    t = review_totals(wh.fact_review, "business_id", _year(F.col("date_id")).alias("year"))
    j = t.join(business_places(wh, "state", "city"), "business_id")
    g = j.groupingSets(
        [["state", "city", "year"], ["state", "year"], ["year"]], "state", "city", "year",
    ).agg(F.sum("reviews").alias("reviews"), F.sum("star_sum").alias("s"),
          F.sum("star_n").alias("sn"), F.grouping_id("state", "city", "year").alias("gid"))
    level = (F.when(F.col("gid") == 0, "city").when(F.col("gid") == 2, "state")
             .otherwise("all"))
    return g.select(level.alias("level"), "state", "city", F.col("year").cast("int"),
                    F.col("reviews").cast("bigint"), _mean("s", "sn").alias("avg_stars"))


def geo_grid_density(wh: Warehouse, cell_degrees: float = 0.1) -> DataFrame:
    """Restaurants, listed rating, reviews and visits per latitude/longitude grid cell."""
    r = with_place(restaurants(wh).select("business_id", "location_id", "listed_stars"), wh,
                   "latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    scale = 1.0 / cell_degrees
    rv = wh.fact_review.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    ck = wh.fact_checkin.groupBy("business_id").agg(F.sum("checkins").alias("visits"))
    j = r.join(rv, "business_id", "left").join(ck, "business_id", "left")
    g = j.groupBy(F.floor(F.col("latitude") * scale).cast("int").alias("lat_cell"),
                  F.floor(F.col("longitude") * scale).cast("int").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.avg(F.col("listed_stars").cast("double")).alias("avg_listed_stars"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("visits"), F.lit(0)).cast("bigint").alias("visits"))
    return g.select("lat_cell", "lon_cell", F.col("restaurants").cast("bigint"),
                    "avg_listed_stars", "reviews", "visits")


def category_cooccurrence(wh: Warehouse) -> DataFrame:
    """Pairs of categories sharing a business, with the count and the lift.

    Pairs are formed within one listing's own category list, whose length is bounded by the
    listing (not by the data volume); a category's business count comes from a grouped
    count, and N (businesses with a category) is one scalar.
    """
    named = (wh.bridge_business_category.join(wh.dim_category, "category_id")
             .select("business_id", "category"))
    n_cat = named.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    total = named.select("business_id").distinct().count()
    a = named.select("business_id", F.col("category").alias("category_a"))
    b = named.select("business_id", F.col("category").alias("category_b"))
    pairs = (a.join(b, "business_id").where(F.col("category_a") < F.col("category_b"))
             .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("businesses")))
    na = n_cat.select(F.col("category").alias("category_a"), F.col("n").alias("na"))
    nb = n_cat.select(F.col("category").alias("category_b"), F.col("n").alias("nb"))
    j = pairs.join(na, "category_a").join(nb, "category_b")
    return j.select("category_a", "category_b", F.col("businesses").cast("bigint"),
                    (F.col("businesses") * F.lit(float(total))
                     / (F.col("na") * F.col("nb"))).alias("lift"))


def review_length_by_stars(review: DataFrame) -> DataFrame:
    """Text length and blank share per raw star value."""
    r = review.where(F.col("stars").isNotNull()).select(
        "stars", F.char_length("text").alias("len"), is_blank(F.col("text")).alias("blank"))
    g = r.groupBy("stars").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("len").alias("avg_chars"),
        F.max("len").cast("int").alias("max_chars"), F.count_if("blank").alias("blank"))
    return g.select("stars", F.col("rows").cast("bigint"), "avg_chars", "max_chars",
                    (F.col("blank") * 100.0 / F.col("rows")).alias("blank_share"))


# ---------------------------------------------------------------- time

def business_yearly_ratings(wh: Warehouse) -> DataFrame:
    """Yearly volume and mean stars per business, change from the previous reviewed year
    and a running review total. The window holds one row per reviewed year."""
    t = review_totals(wh.fact_review, "business_id", _year(F.col("date_id")).alias("year"))
    w = Window.partitionBy("business_id").orderBy("year")
    avg = _mean("star_sum", "star_n")
    out = t.select("business_id", "year", "reviews", avg.alias("avg_stars")).withColumn(
        "prev_avg_stars", F.lag("avg_stars").over(w)).withColumn(
        "cumulative_reviews", F.sum("reviews").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return out.select("business_id", F.col("year").cast("int"), F.col("reviews").cast("bigint"),
                      "avg_stars", "prev_avg_stars",
                      (F.col("avg_stars") - F.col("prev_avg_stars")).alias("change"),
                      F.col("cumulative_reviews").cast("bigint"))


def rolling_review_counts(wh: Warehouse) -> DataFrame:
    """Per business and review day: the day's reviews and trailing 7- and 28-day figures.

    The window ranges over day numbers, so days without reviews still count as days.
    """
    t = review_totals(wh.fact_review, "business_id", "date_id").withColumn(
        "date", key_to_date(F.col("date_id"))).withColumn("day", F.unix_date("date"))
    w = Window.partitionBy("business_id").orderBy("day")
    w7, w28 = w.rangeBetween(-6, 0), w.rangeBetween(-27, 0)
    return t.select(
        "business_id", "date", F.col("reviews").cast("bigint").alias("reviews_day"),
        F.sum("reviews").over(w7).cast("bigint").alias("reviews_7d"),
        F.sum("reviews").over(w28).cast("bigint").alias("reviews_28d"),
        exact_mean(F.sum("star_sum").over(w28), F.sum("star_n").over(w28)).alias("avg_stars_28d"))


def reviewer_activity_span(wh: Warehouse) -> DataFrame:
    """First and last review, active span, count, businesses and states per user."""
    per = wh.fact_review.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))
    j = per.join(business_places(wh, "state"), "business_id", "left")
    g = j.groupBy("user_id").agg(
        F.sum("n").alias("reviews"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.count(F.lit(1)).alias("businesses"), F.count_distinct("state").alias("states"))
    first, last = key_to_date(F.col("lo")), key_to_date(F.col("hi"))
    return g.select("user_id", F.col("reviews").cast("bigint"), first.alias("first_date"),
                    last.alias("last_date"), (F.datediff(last, first) + 1).alias("active_days"),
                    F.col("businesses").cast("bigint"), F.col("states").cast("bigint"))


def reviewer_sessions(wh: Warehouse, gap_days: int = 7) -> DataFrame:
    """Runs of each user's review days with at most ``gap_days`` between consecutive days."""
    days = wh.fact_review.groupBy("user_id", "date_id").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "day", F.unix_date(key_to_date(F.col("date_id"))))
    w = Window.partitionBy("user_id").orderBy("day")
    starts = days.withColumn(
        "new", F.coalesce((F.col("day") - F.lag("day").over(w) > gap_days).cast("int"), F.lit(1)))
    sessions = starts.withColumn(
        "session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bounds = sessions.groupBy("user_id", "session").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("n").alias("reviews"))
    day_session = sessions.select("user_id", "date_id", "session")
    per_business = (wh.fact_review.select("user_id", "date_id", "business_id").distinct()
                    .join(day_session, ["user_id", "date_id"])
                    .groupBy("user_id", "session")
                    .agg(F.count_distinct("business_id").alias("businesses")))
    j = bounds.join(per_business, ["user_id", "session"])
    return j.select("user_id", F.date_from_unix_date("first").alias("session_start"),
                    F.date_from_unix_date("last").alias("session_end"),
                    F.col("reviews").cast("bigint"), F.col("businesses").cast("bigint"))


def traveling_reviewers(wh: Warehouse, min_states: int = 2) -> DataFrame:
    """Users reviewing in several states, with their home state and its share."""
    per = wh.fact_review.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"))
    j = per.join(business_places(wh, "state"), "business_id").where(F.col("state").isNotNull())
    by_state = j.groupBy("user_id", "state").agg(F.sum("n").alias("n"))
    g = by_state.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("states"), F.sum("n").alias("reviews"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("state"))).alias("home"))
    return g.where(F.col("states") >= min_states).select(
        "user_id", F.col("states").cast("bigint"), F.col("reviews").cast("bigint"),
        F.col("home.state").alias("home_state"),
        (-F.col("home.neg") * 100.0 / F.col("reviews")).alias("home_share"))


# ---------------------------------------------------------------- visits and opening hours

def checkin_hour_weekday_profile(wh: Warehouse, checkin: DataFrame) -> DataFrame:
    """Visits by state, weekday and hour of day, from the raw visit timestamps."""
    v = checkin_visits(checkin, wh.dim_business)
    per = v.groupBy("business_id", F.date_format("visit_ts", "EEEE").alias("day_name"),
                    F.hour("visit_ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    j = per.join(business_places(wh, "state"), "business_id")
    return (j.groupBy("state", "day_name", "hour").agg(F.sum("n").cast("bigint").alias("visits"))
            .select("state", "day_name", F.col("hour").cast("int"), "visits"))


_HOURS_PATTERN = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})$"


def _day_minutes(text: Column) -> tuple[Column, Column]:
    """(open minute of day, minutes open) of one ``H:M-H:M`` text; closed gives (NULL, 0)."""
    parts = [F.regexp_extract(text, _HOURS_PATTERN, i) for i in range(1, 5)]
    nums = [F.when(p != "", p.cast("int")) for p in parts]
    valid = (text.rlike(_HOURS_PATTERN) & (nums[0] < 24) & (nums[1] < 60) & (nums[2] < 24)
             & (nums[3] < 60))
    opens = nums[0] * 60 + nums[1]
    closes = nums[2] * 60 + nums[3]
    minutes = F.when(closes > opens, closes - opens).otherwise(closes - opens + 1440)
    ok = F.coalesce(valid, F.lit(False))
    return F.when(ok, opens), F.when(ok, minutes).otherwise(0)


def weekly_hours(business: DataFrame) -> DataFrame:
    """business_id with (open minute, minutes) per weekday, for kept rows with hours."""
    kept = kept_business_rows(business).where(F.col("hours").isNotNull())
    cols = []
    for d in DAY_NAMES:
        o, m = _day_minutes(F.col("hours")[d])
        cols += [o.alias(f"open_{d}"), m.alias(f"min_{d}")]
    return kept.select("business_id", *cols)


def business_weekly_open_hours(business: DataFrame) -> DataFrame:
    """Open days, weekly open minutes and longest day of each kept business with hours."""
    h = weekly_hours(business)
    mins = [F.col(f"min_{d}") for d in DAY_NAMES]
    longest = F.array_max(F.array(*mins))
    longest_day = F.coalesce(*[F.when((m == longest) & (longest > 0), F.lit(d))
                               for d, m in zip(DAY_NAMES, mins)])
    open_days = sum((m > 0).cast("int") for m in mins)
    return h.select("business_id", open_days.cast("int").alias("open_days"),
                    sum(mins).cast("int").alias("weekly_open_minutes"),
                    longest_day.alias("longest_day"))


def checkins_outside_opening_hours(wh: Warehouse, business: DataFrame,
                                   checkin: DataFrame) -> DataFrame:
    """Share of each business's visits outside its stated opening hours.

    Visits are first counted per (business, weekday, minute of day), at most 10,080 rows
    per business, and only those counts meet the business's hours. A span that runs past
    midnight covers the start of the next weekday.
    """
    h = weekly_hours(business)
    v = checkin_visits(checkin, h)
    per = v.groupBy(
        "business_id",
        ((F.dayofweek("visit_ts") + 5) % 7).alias("dow"),
        (F.hour("visit_ts") * 60 + F.minute("visit_ts")).alias("m"),
    ).agg(F.count(F.lit(1)).alias("n"))
    j = per.join(h, "business_id")
    inside = F.lit(False)
    for i, d in enumerate(DAY_NAMES):
        prev = DAY_NAMES[(i - 1) % 7]
        o, mm = F.col(f"open_{d}"), F.col(f"min_{d}")
        po, pm = F.col(f"open_{prev}"), F.col(f"min_{prev}")
        same_day = (mm > 0) & (F.col("m") >= o) & (F.col("m") < o + mm)
        spill = (pm > 0) & (po + pm > 1440) & (F.col("m") < po + pm - 1440)
        inside = inside | ((F.col("dow") == i) & F.coalesce(same_day | spill, F.lit(False)))
    g = j.groupBy("business_id").agg(F.sum("n").alias("visits"),
                                     F.sum(F.when(~inside, F.col("n")).otherwise(0))
                                     .alias("outside"))
    return g.select("business_id", F.col("visits").cast("bigint"),
                    F.col("outside").cast("bigint").alias("outside_visits"),
                    (F.col("outside") * 100.0 / F.col("visits")).alias("pct_outside"))


def business_engagement(wh: Warehouse) -> DataFrame:
    """Per kept business: loaded reviews, mean stars, distinct reviewers, check-in visits,
    and tip-days (business, user, day) with their compliments.

    Each fact is reduced per business on its own and the results are left-joined to the
    dimension, so no fact row meets another fact's rows.
    """
    rv = wh.fact_review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("s"),
        F.count("stars").alias("sn"), F.count_distinct("user_id").alias("reviewers"))
    ck = wh.fact_checkin.groupBy("business_id").agg(F.sum("checkins").alias("visits"))
    tp = wh.fact_tip.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tip_days"), F.sum("compliments").alias("compliments"))
    j = (wh.dim_business.select("business_id").join(rv, "business_id", "left")
         .join(ck, "business_id", "left").join(tp, "business_id", "left"))
    zero = F.lit(0)
    return j.select(
        "business_id", F.coalesce("reviews", zero).cast("bigint").alias("reviews"),
        _mean("s", "sn").alias("avg_stars"),
        F.coalesce("reviewers", zero).cast("bigint").alias("reviewers"),
        F.coalesce("visits", zero).cast("bigint").alias("visits"),
        F.coalesce("tip_days", zero).cast("bigint").alias("tip_days"),
        F.coalesce("compliments", zero).cast("bigint").alias("compliments"))


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the raw sources stating what each analysis returns, written review
# by review.

_W = WAREHOUSE_TABLES_SQL
_RV = _W + """
, rv AS (
  SELECT f.*, CAST(strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         CAST(f.date_id // 10000 AS INTEGER) AS year, b.state, b.city
  FROM loaded_review f JOIN dim_business b USING (business_id))
"""

LISTED_VS_ACTUAL_RATING_SQL = _RV + """
SELECT business_id, CAST(b.listed_stars AS DOUBLE) AS listed_stars, b.listed_reviews,
       CAST(count(*) AS BIGINT) AS reviews, avg(rv.stars) AS avg_stars,
       CAST(b.listed_stars AS DOUBLE) - avg(rv.stars) AS stars_gap,
       CAST(b.listed_reviews - count(*) AS BIGINT) AS reviews_gap
FROM rv JOIN dim_business b USING (business_id)
GROUP BY business_id, b.listed_stars, b.listed_reviews
"""

REVIEWER_COUNT_RECONCILE_SQL = _W + """
SELECT u.user_id, u.review_count AS stated_reviews,
       CAST((SELECT count(*) FROM loaded_review f WHERE f.user_id = u.user_id) AS BIGINT) AS loaded_reviews,
       CAST((SELECT count(DISTINCT review_id) FROM review r WHERE r.user_id = u.user_id) AS BIGINT) AS raw_review_ids,
       CAST(u.review_count - (SELECT count(*) FROM loaded_review f WHERE f.user_id = u.user_id) AS BIGINT) AS difference
FROM dim_user u
"""

ELITE_VS_NONELITE_GAP_SQL = _RV + """
, e AS (SELECT DISTINCT user_id, year FROM elite),
t AS (SELECT rv.business_id, rv.stars, e.user_id IS NOT NULL AS is_elite
      FROM rv LEFT JOIN e ON e.user_id = rv.user_id AND e.year = rv.year)
SELECT business_id,
       CAST(count(*) FILTER (WHERE is_elite) AS BIGINT) AS elite_reviews,
       avg(stars) FILTER (WHERE is_elite) AS elite_avg,
       CAST(count(*) FILTER (WHERE NOT is_elite) AS BIGINT) AS other_reviews,
       avg(stars) FILTER (WHERE NOT is_elite) AS other_avg,
       avg(stars) FILTER (WHERE is_elite) - avg(stars) FILTER (WHERE NOT is_elite) AS gap
FROM t GROUP BY business_id
HAVING count(*) FILTER (WHERE is_elite) >= 5 AND count(*) FILTER (WHERE NOT is_elite) >= 5
"""

ELITE_COHORTS_SQL = _RV + """
, e AS (SELECT DISTINCT user_id, year FROM elite
        WHERE year BETWEEN 2004 AND 2025 AND user_id IN (SELECT user_id FROM dim_user)),
yr AS (SELECT year, count(*) AS n FROM rv GROUP BY year)
SELECT e.year, CAST(count(DISTINCT e.user_id) AS BIGINT) AS elite_users,
       CAST(count(rv.review_id) AS BIGINT) AS reviews, avg(rv.stars) AS avg_stars,
       100.0 * count(rv.review_id) / any_value(yr.n) AS share_of_year
FROM e LEFT JOIN rv ON rv.user_id = e.user_id AND rv.year = e.year
LEFT JOIN yr ON yr.year = e.year
GROUP BY e.year
"""

CATEGORY_RATING_BY_STATE_SQL = _RV + """
, g AS (SELECT rv.state, c.category, count(*) AS reviews, avg(rv.stars) AS avg_stars
        FROM rv JOIN bridge_business_category c USING (business_id)
        GROUP BY rv.state, c.category HAVING count(*) >= 50),
k AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY avg_stars DESC NULLS LAST,
             reviews DESC, category) AS rk FROM g)
SELECT state, CAST(rk AS INTEGER) AS rank, category, CAST(reviews AS BIGINT) AS reviews, avg_stars
FROM k WHERE rk <= 3
"""

REVIEWS_ROLLUP_STATE_CITY_YEAR_SQL = _RV + """
SELECT 'city' AS level, state, city, year, CAST(count(*) AS BIGINT) AS reviews, avg(stars) AS avg_stars
FROM rv GROUP BY state, city, year
UNION ALL
SELECT 'state', state, NULL, year, CAST(count(*) AS BIGINT), avg(stars) FROM rv GROUP BY state, year
UNION ALL
SELECT 'all', NULL, NULL, year, CAST(count(*) AS BIGINT), avg(stars) FROM rv GROUP BY year
"""

BUSINESS_YEARLY_RATINGS_SQL = _RV + """
, g AS (SELECT business_id, year, count(*) AS reviews, avg(stars) AS avg_stars FROM rv GROUP BY ALL)
SELECT business_id, year, CAST(reviews AS BIGINT) AS reviews, avg_stars,
       lag(avg_stars) OVER (PARTITION BY business_id ORDER BY year) AS prev_avg_stars,
       avg_stars - lag(avg_stars) OVER (PARTITION BY business_id ORDER BY year) AS change,
       CAST(sum(reviews) OVER (PARTITION BY business_id ORDER BY year) AS BIGINT) AS cumulative_reviews
FROM g
"""

ROLLING_REVIEW_COUNTS_SQL = _RV + """
, days AS (SELECT DISTINCT business_id, date FROM rv)
SELECT d.business_id, d.date,
       CAST(count(*) FILTER (WHERE rv.date = d.date) AS BIGINT) AS reviews_day,
       CAST(count(*) FILTER (WHERE rv.date > d.date - 7) AS BIGINT) AS reviews_7d,
       CAST(count(*) AS BIGINT) AS reviews_28d, avg(rv.stars) AS avg_stars_28d
FROM days d JOIN rv ON rv.business_id = d.business_id
 AND rv.date BETWEEN d.date - 27 AND d.date
GROUP BY d.business_id, d.date
"""

REVIEWER_ACTIVITY_SPAN_SQL = _RV + """
SELECT user_id, CAST(count(*) AS BIGINT) AS reviews, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS active_days,
       CAST(count(DISTINCT business_id) AS BIGINT) AS businesses,
       CAST(count(DISTINCT state) AS BIGINT) AS states
FROM rv GROUP BY user_id
"""

REVIEWER_SESSIONS_SQL = _RV + """
, d AS (SELECT DISTINCT user_id, date FROM rv),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date - prev > 7 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY date) AS session
      FROM (SELECT *, lag(date) OVER (PARTITION BY user_id ORDER BY date) AS prev FROM d))
SELECT s.user_id, min(s.date) AS session_start, max(s.date) AS session_end,
       CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT rv.business_id) AS BIGINT) AS businesses
FROM s JOIN rv ON rv.user_id = s.user_id AND rv.date = s.date
GROUP BY s.user_id, s.session
"""

TRAVELING_REVIEWERS_SQL = _RV + """
, st AS (SELECT user_id, state, count(*) AS n FROM rv WHERE state IS NOT NULL GROUP BY ALL),
h AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, state) AS rk,
             sum(n) OVER (PARTITION BY user_id) AS total, count(*) OVER (PARTITION BY user_id) AS states
      FROM st)
SELECT user_id, CAST(states AS BIGINT) AS states, CAST(total AS BIGINT) AS reviews,
       state AS home_state, 100.0 * n / total AS home_share
FROM h WHERE rk = 1 AND states >= 2
"""

CHECKIN_HOUR_WEEKDAY_PROFILE_SQL = _W + """
SELECT b.state, strftime(v.visit_ts, '%A') AS day_name, CAST(hour(v.visit_ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS visits
FROM visits v JOIN dim_business b USING (business_id)
WHERE v.visit_ts IS NOT NULL GROUP BY ALL
"""

_HOURS = _W + """
, days AS (
  SELECT business_id, d.day, d.pos,
         CASE d.day WHEN 'Monday' THEN hours.Monday WHEN 'Tuesday' THEN hours.Tuesday
                    WHEN 'Wednesday' THEN hours.Wednesday WHEN 'Thursday' THEN hours.Thursday
                    WHEN 'Friday' THEN hours.Friday WHEN 'Saturday' THEN hours.Saturday
                    ELSE hours.Sunday END AS txt
  FROM dim_business, (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4),
                             ('Friday', 5), ('Saturday', 6), ('Sunday', 7)) d(day, pos)
  WHERE hours IS NOT NULL),
parsed AS (
  SELECT business_id, day, pos,
         TRY_CAST(regexp_extract(txt, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) AS oh,
         TRY_CAST(regexp_extract(txt, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS om,
         TRY_CAST(regexp_extract(txt, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) AS ch,
         TRY_CAST(regexp_extract(txt, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 4) AS INTEGER) AS cm
  FROM days),
mins AS (
  SELECT business_id, day, pos, oh * 60 + om AS open_min,
         CASE WHEN oh < 24 AND om < 60 AND ch < 24 AND cm < 60 THEN
           CASE WHEN ch * 60 + cm > oh * 60 + om THEN ch * 60 + cm - oh * 60 - om
                ELSE ch * 60 + cm - oh * 60 - om + 1440 END ELSE 0 END AS minutes
  FROM parsed)
"""

BUSINESS_WEEKLY_OPEN_HOURS_SQL = _HOURS + """
SELECT business_id, CAST(count(*) FILTER (WHERE minutes > 0) AS INTEGER) AS open_days,
       CAST(sum(minutes) AS INTEGER) AS weekly_open_minutes,
       CASE WHEN max(minutes) > 0 THEN arg_min(day, CASE WHEN minutes = 0 THEN 99 ELSE pos - minutes * 10 END) END AS longest_day
FROM mins GROUP BY business_id
"""

CHECKINS_OUTSIDE_OPENING_HOURS_SQL = _HOURS + """
, v AS (
  SELECT business_id, visit_ts, (isodow(visit_ts)) AS pos,
         hour(visit_ts) * 60 + minute(visit_ts) AS m
  FROM visits WHERE visit_ts IS NOT NULL
    AND business_id IN (SELECT business_id FROM mins)),
inside AS (
  SELECT v.business_id, v.visit_ts, v.pos, v.m,
         EXISTS (SELECT 1 FROM mins s WHERE s.business_id = v.business_id AND s.minutes > 0 AND (
                 (s.pos = v.pos AND v.m >= s.open_min AND v.m < s.open_min + s.minutes)
              OR (s.pos = (v.pos + 5) % 7 + 1 AND s.open_min + s.minutes > 1440
                  AND v.m < s.open_min + s.minutes - 1440))) AS ok
  FROM v)
SELECT business_id, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS outside_visits,
       100.0 * count(*) FILTER (WHERE NOT ok) / count(*) AS pct_outside
FROM inside GROUP BY business_id
"""

CATEGORY_COOCCURRENCE_SQL = _W + """
, n AS (SELECT category, count(*) AS n FROM bridge_business_category GROUP BY category),
total AS (SELECT count(DISTINCT business_id) AS t FROM bridge_business_category)
SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS businesses,
       count(*) * any_value(total.t) * 1.0 / (any_value(na.n) * any_value(nb.n)) AS lift
FROM bridge_business_category a JOIN bridge_business_category b
  ON a.business_id = b.business_id AND a.category < b.category
JOIN n na ON na.category = a.category JOIN n nb ON nb.category = b.category, total
GROUP BY a.category, b.category
"""

REVIEW_LENGTH_BY_STARS_SQL = """
SELECT stars, CAST(count(*) AS BIGINT) AS rows, avg(length(text)) AS avg_chars,
       CAST(max(length(text)) AS INTEGER) AS max_chars,
       100.0 * count(*) FILTER (WHERE text IS NULL OR trim(regexp_replace(text, '[[:space:]]+', '', 'g')) = '') / count(*) AS blank_share
FROM review WHERE stars IS NOT NULL GROUP BY stars
"""

NEARBY_COMPETITORS_SQL = _W + """
, fam AS (SELECT business_id, list(DISTINCT family) AS families FROM (
            SELECT business_id, """ + family_case_sql("category", "detailed") + """ AS family
            FROM bridge_business_category) WHERE family IS NOT NULL GROUP BY business_id),
p AS (SELECT r.business_id, r.latitude AS lat, r.longitude AS lon, coalesce(f.families, []) AS families
      FROM restaurants r LEFT JOIN fam f USING (business_id)
      WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL),
d AS (SELECT a.business_id, b.business_id AS other, len(list_intersect(a.families, b.families)) > 0 AS same,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS km
      FROM p a JOIN p b ON a.business_id <> b.business_id)
SELECT p.business_id,
       CAST(count(d.other) FILTER (WHERE d.km <= 1.0) AS BIGINT) AS within_1km,
       CAST(count(d.other) FILTER (WHERE d.km <= 1.0 AND d.same) AS BIGINT) AS same_family_1km,
       min(d.km) FILTER (WHERE d.km <= 5.0) AS nearest_km
FROM p LEFT JOIN d USING (business_id) GROUP BY p.business_id
"""

BUSINESS_ENGAGEMENT_SQL = _W + """
SELECT b.business_id,
       CAST((SELECT count(*) FROM loaded_review f WHERE f.business_id = b.business_id) AS BIGINT) AS reviews,
       (SELECT avg(stars) FROM loaded_review f WHERE f.business_id = b.business_id) AS avg_stars,
       CAST((SELECT count(DISTINCT user_id) FROM loaded_review f WHERE f.business_id = b.business_id) AS BIGINT) AS reviewers,
       CAST(coalesce((SELECT sum(checkins) FROM loaded_checkin f WHERE f.business_id = b.business_id), 0) AS BIGINT) AS visits,
       CAST((SELECT count(*) FROM loaded_tip f WHERE f.business_id = b.business_id) AS BIGINT) AS tip_days,
       CAST(coalesce((SELECT sum(compliments) FROM loaded_tip f WHERE f.business_id = b.business_id), 0) AS BIGINT) AS compliments
FROM dim_business b
"""

GEO_GRID_DENSITY_SQL = _W + """
, r AS (SELECT * FROM restaurants WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT CAST(floor(latitude * 10.0) AS INTEGER) AS lat_cell, CAST(floor(longitude * 10.0) AS INTEGER) AS lon_cell,
       CAST(count(*) AS BIGINT) AS restaurants, avg(CAST(listed_stars AS DOUBLE)) AS avg_listed_stars,
       CAST(sum((SELECT count(*) FROM loaded_review f WHERE f.business_id = r.business_id)) AS BIGINT) AS reviews,
       CAST(coalesce(sum((SELECT sum(checkins) FROM loaded_checkin f WHERE f.business_id = r.business_id)), 0) AS BIGINT) AS visits
FROM r GROUP BY 1, 2
"""


def neighbour_counts(places: DataFrame, near_km: float, search_km: float) -> DataFrame:
    """(id, within, same_family, nearest_km) of ``places`` (id, lat, lon, families).

    Places at one point are counted, not paired: the distance join sees each point once, and
    families are compared by the distinct family sets of a point. A grid-bucketed join at
    ``near_km`` gives the counts; only points without any neighbour that close are searched
    again on a ``search_km`` grid, so dense areas never expand to the wider radius.
    """
    from marketlens.operators.spatial import pairs_within

    at = ["lat", "lon"]
    kinds = places.groupBy(*at, "families").agg(F.count(F.lit(1)).alias("n"))
    points = kinds.groupBy(*at).agg(F.sum("n").alias("total")).select(
        F.struct(*at).alias("id"), *at, "total")
    near = pairs_within(points, points.drop("total"), near_km).select(*at, "o_lat", "o_lon", "km")
    itself = points.select(*at, F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"),
                           F.when(F.col("total") > 1, F.lit(0.0)).alias("km"))
    around = (near.unionByName(itself)
              .join(kinds.select(F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"),
                                 F.col("families").alias("o_families"), "n"), ["o_lat", "o_lon"])
              .groupBy(*at, "o_families").agg(F.sum("n").alias("n"), F.min("km").alias("km")))
    shares = F.arrays_overlap("families", "o_families")
    stats = kinds.drop("n").join(around, at).groupBy(*at, "families").agg(
        (F.sum("n") - 1).alias("within"),
        (F.sum(F.when(shares, F.col("n")).otherwise(0))
         - F.when(F.size("families") > 0, 1).otherwise(0)).alias("same_family"),
        F.min("km").alias("nearest"))
    lonely = stats.where("within = 0").select(F.struct(*at).alias("id"), *at)
    far = (pairs_within(lonely, points.drop("total"), search_km)
           .groupBy(*at).agg(F.min("km").alias("nearest_far")))
    found = stats.join(far, at, "left").select(
        *at, "families", "within", "same_family",
        F.coalesce("nearest", "nearest_far").alias("nearest_km"))
    return places.join(found, [*at, "families"]).select("id", "within", "same_family", "nearest_km")


def nearby_competitors(wh: Warehouse, near_km: float = 1.0, search_km: float = 5.0) -> DataFrame:
    """Restaurants within ``near_km`` of each restaurant, those sharing a cuisine family, and
    the nearest one within ``search_km``."""
    from marketlens.plans.taxonomy import family_of

    r = with_place(restaurants(wh).select("business_id", "location_id"), wh,
                   "latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    fams = (wh.bridge_business_category.join(wh.dim_category, "category_id")
            .select("business_id", family_of(F.col("category"), "detailed").alias("family"))
            .where(F.col("family").isNotNull())
            .groupBy("business_id").agg(F.array_sort(F.collect_set("family")).alias("families")))
    places = (r.join(fams, "business_id", "left")
              .select(F.col("business_id").alias("id"), F.col("latitude").alias("lat"),
                      F.col("longitude").alias("lon"),
                      F.coalesce("families", F.array().cast("array<string>")).alias("families")))
    return neighbour_counts(places, near_km, search_km).select(
        F.col("id").alias("business_id"), F.col("within").cast("bigint").alias("within_1km"),
        F.col("same_family").cast("bigint").alias("same_family_1km"), "nearest_km")
