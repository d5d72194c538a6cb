"""Approximate dashboards and sampling for very large review volumes.

Distinct reviewers and length quantiles use mergeable sketches (HyperLogLog and KLL): one
sketch per business is built inside the map tasks, so a business holding a third of all
reviews is reduced before any shuffle, and only the sketches meet the business's city or
state. The review sample draws by a seeded hash of the review id, so it is reproducible and
independent of partitioning or retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.topk import top_k_per_group
from marketlens.plans.activity import business_places
from marketlens.plans.warehouse import WAREHOUSE_TABLES_SQL, Warehouse, known


def approx_distinct_reviewers_by_city(wh: Warehouse, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per (city, state); relative standard error ~0.8 %."""
    per_business = wh.fact_review.groupBy("business_id").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    j = per_business.join(business_places(wh, "city", "state"), "business_id")
    g = j.groupBy("city", "state").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return g.select("city", "state",
                    F.hll_sketch_estimate("sketch").cast("double").alias("reviewers_est"))


def approx_review_length_quantiles_by_state(wh: Warehouse, review: DataFrame,
                                            k: int = 4000) -> DataFrame:
    """Exact row count and KLL estimates of the 50th, 90th and 99th length percentiles.

    With k = 4000 the normalized rank error stays well under 0.5 %; the estimates are
    lengths retained from the data.
    """
    # Lengths are taken before the semi-join, so the join never carries review texts.
    lengths = review.where(F.col("text").isNotNull()).select(
        "business_id", F.char_length("text").cast("bigint").alias("len"))
    rows = known(lengths, wh.dim_business, "business_id")
    per_business = rows.groupBy("business_id").agg(
        F.kll_sketch_agg_bigint("len", k).alias("sketch"), F.count(F.lit(1)).alias("rows"))
    j = per_business.join(business_places(wh, "state"), "business_id")
    g = j.groupBy("state").agg(F.kll_merge_agg_bigint("sketch", k).alias("sketch"),
                               F.sum("rows").alias("rows"))
    q = [_quantile(F.col("sketch"), p) for p in (0.5, 0.9, 0.99)]
    return g.select("state", F.col("rows").cast("bigint"), q[0].alias("p50"), q[1].alias("p90"),
                    q[2].alias("p99"))


def _quantile(sketch, q: float, slack: float = 0.009):
    """A retained length whose rank lies within ``slack`` of q whenever one exists.

    Lengths repeat, so the smallest value reaching rank q (``hi``) can sit inside a long
    block of equal lengths whose rank overshoots. If the value reaching q + slack is larger,
    ``hi``'s rank is below q + slack and it is kept; otherwise the value reaching q - slack,
    when smaller than ``hi``, has a rank in [q - slack, q) and is taken instead.
    """
    def at(p: float):
        return F.kll_sketch_get_quantile_bigint(sketch, F.lit(min(max(p, 0.0), 1.0)))

    lo, hi, above = at(q - slack), at(q), at(q + slack)
    return F.when(above > hi, hi).when(lo < hi, lo).otherwise(hi).cast("int")


def approx_top_businesses_by_month(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k most-reviewed businesses of each calendar month (yyyyMM).

    (month, business) counts are exact: they are a partial aggregate whose size is bounded
    by businesses x months, far below the review volume, so no frequency sketch is needed
    and the estimate carries no error. Ties at the k-th place are broken by business id.
    """
    counts = wh.fact_review.groupBy(
        F.floor(F.col("date_id") / 100).cast("int").alias("month"), "business_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["month"], [F.col("n").desc(), F.col("business_id")], k)
    return ranked.select("month", "business_id", F.col("n").cast("double").alias("est_reviews"))


def stratified_review_sample(wh: Warehouse, k: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of up to k loaded reviews per state.

    Each review gets a pseudo-random key, the seeded 64-bit hash of its id; the k smallest
    keys of a state form a uniform sample without replacement. The row-number filter is
    planned as a partial per-partition limit before the shuffle, so a state holding a third
    of all reviews sends at most k rows per task, never the whole state.
    """
    places = business_places(wh, "state")
    rows = wh.fact_review.join(places, "business_id").withColumn(
        "draw", F.xxhash64(F.lit(seed), F.col("review_id")))
    ranked = top_k_per_group(rows, ["state"], [F.col("draw"), F.col("review_id")], k, "_n")
    return ranked.select("review_id", "state", "business_id", "user_id", "date_id", "stars")


# ---------------------------------------------------------------- exact targets
# DuckDB statements over the raw sources giving the exact values the estimates approximate.

_LOADED_PLACES_SQL = WAREHOUSE_TABLES_SQL + """
, rv AS (SELECT f.*, b.city, b.state FROM loaded_review f JOIN dim_business b USING (business_id))
"""
EXACT_DISTINCT_REVIEWERS_BY_CITY_SQL = _LOADED_PLACES_SQL + (
    "SELECT city, state, count(DISTINCT user_id) AS n FROM rv GROUP BY ALL")
REVIEW_LENGTHS_BY_STATE_SQL = WAREHOUSE_TABLES_SQL + """
SELECT b.state, length(r.text) AS len FROM review r JOIN dim_business b USING (business_id)
WHERE r.text IS NOT NULL
"""
EXACT_MONTH_BUSINESS_COUNTS_SQL = _LOADED_PLACES_SQL + """
SELECT CAST(date_id // 100 AS INTEGER) AS month, business_id, count(*) AS c FROM rv GROUP BY ALL
"""
LOADED_REVIEWS_PER_STATE_SQL = _LOADED_PLACES_SQL + (
    "SELECT state, count(*) AS n FROM rv GROUP BY ALL")
