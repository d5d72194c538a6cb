"""Runnable jobs: each takes a Spark session and the folder holding the raw sources
(``<dir>/<source>.parquet``) and returns the job's result as a DataFrame.

Jobs that describe the warehouse "as loaded" build it lazily from the sources, with fact
rows outside the calendar left out exactly as ``load_warehouse`` leaves them out; Catalyst
then prunes every column and table the job does not need. ``load_warehouse`` and
``refresh_dashboard`` write their tables under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    activity, approx, constraints, demand, fairness, load, markets, models, profiling, quality,
    reports, similar, social, taxonomy, textdup,
)
from marketlens.plans import warehouse as wh
from marketlens.session import shared_dir
from marketlens.sources.raw import RawSources
from marketlens.streaming import ingest, upsert


def _raw(spark: SparkSession, source_dir: str) -> RawSources:
    return RawSources.read(spark, source_dir)


# Warehouses built in this process, per (application, source folder, file fingerprint);
# only the most recent few stay cached.
_BUILT: dict[tuple, wh.Warehouse] = {}
_KEEP_BUILT = 2


def _fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    """The folder's full address, and names, sizes and modification times of all files below it,
    so changed input rebuilds."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        st = files.next()
        found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return fs.makeQualified(folder).toString(), *sorted(found)


def _built(spark: SparkSession, source_dir: str) -> wh.Warehouse:
    """The nine tables built from the sources, shared by the jobs of one application.

    Tables are persisted (memory, then disk) on first use, so a session running many jobs
    over the same sources builds the warehouse once; a lost cached block is recomputed from
    its lineage.
    """
    key = (spark.sparkContext.applicationId, _fingerprint(spark, source_dir))
    if key not in _BUILT:
        while len(_BUILT) >= _KEEP_BUILT:
            oldest = next(iter(_BUILT))
            for df in _BUILT.pop(oldest).tables().values():
                df.unpersist()
        built = wh.Warehouse.build(spark, _raw(spark, source_dir))
        _BUILT[key] = wh.Warehouse(**{n: df.persist(StorageLevel.MEMORY_AND_DISK)
                                      for n, df in built.tables().items()})
    return _BUILT[key]


def _loaded(spark: SparkSession, source_dir: str) -> wh.Warehouse:
    return _built(spark, source_dir).loaded()


# ---------------------------------------------------------------- warehouse tables

def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir).dim_location


def build_dim_business(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir).dim_business


def build_dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir).dim_category


def build_bridge_business_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir).bridge_business_category


def build_dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir).dim_user


def build_fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir).fact_review


def build_fact_checkin(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir).fact_checkin


def build_fact_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir).fact_tip


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    root = load.default_store(spark, source_dir, "warehouse")
    return load.load_warehouse(spark, _raw(spark, source_dir), root)


def check_warehouse_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraints.check_constraints(_built(spark, source_dir).checkpointed())


def refresh_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.refresh_dashboard(
        spark, _raw(spark, source_dir), load.default_store(spark, source_dir, "warehouse"),
        load.default_store(spark, source_dir, "dashboard"))


# ---------------------------------------------------------------- classification

def classify_cuisine_detailed(spark: SparkSession, source_dir: str) -> DataFrame:
    return taxonomy.classify_cuisine(_built(spark, source_dir).dim_category, "detailed")


def classify_cuisine_coarse(spark: SparkSession, source_dir: str) -> DataFrame:
    return taxonomy.classify_cuisine(_built(spark, source_dir).dim_category, "coarse")


def classify_reviewer(spark: SparkSession, source_dir: str) -> DataFrame:
    return taxonomy.classify_reviewer(_built(spark, source_dir).dim_user)


# ---------------------------------------------------------------- dashboard reports

def visits_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.visits_by_state(_loaded(spark, source_dir))


def top_cities_by_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_cities_by_visits(_loaded(spark, source_dir))


def market_tension(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.market_tension(_loaded(spark, source_dir))


def cuisine_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cuisine_performance(_loaded(spark, source_dir))


def service_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.service_impact(_loaded(spark, source_dir))


def leaderboard_national_vs_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.leaderboard_national_vs_state(_loaded(spark, source_dir))


def service_count_vs_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.service_count_vs_rating(_loaded(spark, source_dir))


def services_by_price_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.services_by_price_tier(_loaded(spark, source_dir))


def reviewer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reviewer_profiles(_loaded(spark, source_dir))


def profile_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profile_kpis(_loaded(spark, source_dir))


def top_cuisines_by_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_cuisines_by_profile(_loaded(spark, source_dir))


def monthly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_seasonality(_loaded(spark, source_dir))


def best_opening_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.best_opening_month(_loaded(spark, source_dir))


def weekend_vs_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekend_vs_weekday(_loaded(spark, source_dir))


# ---------------------------------------------------------------- data quality

def quarantine_bad_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _built(spark, source_dir)
    return quality.quarantine_bad_reviews(_raw(spark, source_dir).review, b.dim_business,
                                          b.dim_user)


def quarantine_bad_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _built(spark, source_dir)
    return quality.quarantine_bad_tips(_raw(spark, source_dir).tip, b.dim_business, b.dim_user)


def quarantine_incomplete_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.load_complete_listings(spark, _raw(spark, source_dir).business,
                                       load.default_store(spark, source_dir, "complete_listings"))


def orphan_fact_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_fact_report(_raw(spark, source_dir))


def duplicate_review_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_review_versions(_raw(spark, source_dir).review)


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.city_spelling_variants(_raw(spark, source_dir).business)


# ---------------------------------------------------------------- activity analyses

def listed_vs_actual_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.listed_vs_actual_rating(_loaded(spark, source_dir))


def reviewer_count_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.reviewer_count_reconcile(_loaded(spark, source_dir),
                                             _raw(spark, source_dir).review)


def elite_vs_nonelite_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.elite_vs_nonelite_gap(_loaded(spark, source_dir), _raw(spark, source_dir).elite)


def elite_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.elite_cohorts(_loaded(spark, source_dir), _raw(spark, source_dir).elite)


def category_rating_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.category_rating_by_state(_loaded(spark, source_dir))


def reviews_rollup_state_city_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.reviews_rollup_state_city_year(_loaded(spark, source_dir))


def geo_grid_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.geo_grid_density(_loaded(spark, source_dir))


def category_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.category_cooccurrence(_built(spark, source_dir))


def review_length_by_stars(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.review_length_by_stars(_raw(spark, source_dir).review)


def business_yearly_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.business_yearly_ratings(_loaded(spark, source_dir))


def rolling_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.rolling_review_counts(_loaded(spark, source_dir))


def reviewer_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.reviewer_activity_span(_loaded(spark, source_dir))


def reviewer_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.reviewer_sessions(_loaded(spark, source_dir))


def traveling_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.traveling_reviewers(_loaded(spark, source_dir))


def checkin_hour_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.checkin_hour_weekday_profile(_built(spark, source_dir),
                                                 _raw(spark, source_dir).checkin)


def business_weekly_open_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.business_weekly_open_hours(_raw(spark, source_dir).business)


def checkins_outside_opening_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return activity.checkins_outside_opening_hours(_built(spark, source_dir), raw.business,
                                                   raw.checkin)


# ---------------------------------------------------------------- friendship graph

def friend_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    return social.friend_degree(_raw(spark, source_dir).friend)


def friend_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return social.friend_components(_raw(spark, source_dir).friend)


def reviewer_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return social.reviewer_pagerank(_raw(spark, source_dir).friend)


def friends_shared_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    return social.friends_shared_businesses(_loaded(spark, source_dir),
                                            _raw(spark, source_dir).friend)


# ---------------------------------------------------------------- approximate and sampling

def approx_distinct_reviewers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_reviewers_by_city(_loaded(spark, source_dir))


def approx_review_length_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_review_length_quantiles_by_state(_built(spark, source_dir),
                                                          _raw(spark, source_dir).review)


def approx_top_businesses_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_businesses_by_month(_loaded(spark, source_dir))


def stratified_review_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.stratified_review_sample(_loaded(spark, source_dir))


# ---------------------------------------------------------------- profiling

def profile_json_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_json_schema(_raw(spark, source_dir).business)


def flatten_attribute_dicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.flatten_attribute_dicts(_raw(spark, source_dir).business)


# ---------------------------------------------------------------- streaming and merging

def _kept_folder(spark: SparkSession, source_dir: str, job: str, table: str) -> str:
    """The folder in which a job keeps what it has read of ``table`` so far.

    It stays the same while files are added to the table, so the next run goes on where the last
    one stopped. A table whose oldest file was replaced, or changed listings or reviewers, make
    the job start anew.
    """
    folder, *files = _fingerprint(spark, source_dir)
    read = [(time, path, size) for path, size, time in files if f"/{table}.parquet" in path]
    known = [f for f in files if "/business.parquet" in f[0] or "/reviewer.parquet" in f[0]]
    key = hashlib.sha256(repr((folder, min(read, default=None), known)).encode()).hexdigest()[:32]
    return f"{shared_dir(spark)}/marketlens/{job}/{key}"


def _stream_folders(spark: SparkSession, source_dir: str, job: str, table: str) -> tuple[str, str]:
    root = _kept_folder(spark, source_dir, job, table)
    return f"{root}/table", f"{root}/checkpoint"


def stream_checkin_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ck = _stream_folders(spark, source_dir, "checkin_daily", "checkin")
    return ingest.stream_checkin_daily(spark, source_dir, _built(spark, source_dir).dim_business,
                                       out, ck)


def stream_hourly_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ck = _stream_folders(spark, source_dir, "hourly_checkins", "checkin")
    return ingest.stream_hourly_checkins(spark, source_dir,
                                         _built(spark, source_dir).dim_business, out, ck)


def stream_review_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ck = _stream_folders(spark, source_dir, "review_ingest", "review")
    b = _built(spark, source_dir)
    return ingest.stream_review_ingest(spark, source_dir, b.dim_business, b.dim_user, out, ck)


def stream_daily_city_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ck = _stream_folders(spark, source_dir, "daily_city_reviews", "review")
    b = _built(spark, source_dir)
    places = activity.business_places(b, "city", "state")
    ingest.stream_review_ingest_with_city_partials(
        spark, source_dir, b.dim_business, b.dim_user, places, out, f"{out}_by_city", ck)
    return ingest.daily_city_reviews(spark, f"{out}_by_city")


def upsert_fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    b = _built(spark, source_dir)
    return upsert.upsert_fact_review(spark, _raw(spark, source_dir).review, b.dim_business,
                                     b.dim_user,
                                     _kept_folder(spark, source_dir, "upsert_fact_review", "review"))


# ---------------------------------------------------------------- models

def predict_review_stars_from_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.predict_review_stars_from_text(_loaded(spark, source_dir),
                                                 _raw(spark, source_dir).review)


def predict_listed_stars_from_services(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.predict_listed_stars_from_services(_raw(spark, source_dir).business)


def recommend_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.recommend_businesses(_loaded(spark, source_dir))


def cluster_businesses_by_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.cluster_businesses_by_attributes(_built(spark, source_dir),
                                                   _raw(spark, source_dir).business)


def reviewer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.reviewer_segments(_loaded(spark, source_dir))


def validate_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validate_raw_sources(_raw(spark, source_dir))


def nearby_competitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.nearby_competitors(_built(spark, source_dir))


def business_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.business_engagement(_loaded(spark, source_dir))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return textdup.near_duplicate_groups(_raw(spark, source_dir).review)


# ---------------------------------------------------------------- demand

def forecast_monthly_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.forecast_monthly_visits(_loaded(spark, source_dir))


def elite_review_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.elite_review_effect(_loaded(spark, source_dir), _raw(spark, source_dir).elite)


def cuisine_demand_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.cuisine_demand_leakage(_loaded(spark, source_dir))


def rating_words_by_cuisine(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.rating_words_by_cuisine(_loaded(spark, source_dir), _raw(spark, source_dir).review)


def similar_businesses_minhash(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar.similar_businesses(_loaded(spark, source_dir).fact_review)


# ---------------------------------------------------------------- markets

def build_activity_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.store_result(spark, "activity_cube", markets.activity_cube(_loaded(spark, source_dir)),
                             load.default_store(spark, source_dir, "activity_cube"))


def plan_restaurant_opening(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.plan_restaurant_opening(_loaded(spark, source_dir))


def rating_by_trait_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.rating_by_trait_combination(_built(spark, source_dir))


def restaurant_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return markets.restaurant_survival(_loaded(spark, source_dir))


def fair_business_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return fairness.fair_business_ratings(_loaded(spark, source_dir).fact_review)
