"""Builders of the star schema: five dimensions, one bridge and three facts.

Each builder is a pure function from raw DataFrames to a DataFrame with the declared types.
Facts are reduced to known businesses and users with semi-joins (no columns of the
dimension are needed), and every choice of one row per key is deterministic, so a rerun or
a recomputed partition gives identical rows.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.attributes import dict_flag, is_true_text, strip_quotes
from marketlens.functions.dates import (
    date_key, day_name, is_weekend, month_name, parse_day_text, parse_timestamp_text,
)
from marketlens.functions.keys import normalize_double, surrogate_key
from marketlens.functions.text import distinct_items, split_items
from marketlens.operators.dedupe import first_by_order
from marketlens.sources.raw import RawSources

CALENDAR_START = "2004-01-01"
CALENDAR_END = "2025-12-31"

LOCATION_COLUMNS = ["address", "city", "state", "postal_code", "latitude", "longitude"]


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def calendar_keys(start: str = CALENDAR_START, end: str = CALENDAR_END) -> tuple[int, int]:
    """The first and last ``date_id`` of the calendar."""
    return int(start.replace("-", "")), int(end.replace("-", ""))


# ---------------------------------------------------------------- dimensions

def build_dim_date(spark: SparkSession, start: str = CALENDAR_START,
                   end: str = CALENDAR_END) -> DataFrame:
    """Gap-free daily calendar from ``start`` to ``end``, both included.

    Days are generated by ``spark.range`` over day offsets, so the rows are produced in
    parallel rather than from one exploded array.
    """
    days = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days + 1
    d = spark.range(days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date"))
    return d.select(
        date_key(F.col("date")).alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        month_name(F.col("date")).alias("month_name"),
        F.dayofmonth("date").alias("day"),
        day_name(F.col("date")).alias("day_name"),
        is_weekend(F.col("date")).alias("is_weekend"),
    )


def location_values(business: DataFrame) -> list[Column]:
    """The six address values of a raw listing, empty text read as NULL."""
    return [
        _empty_to_null(F.col("address")).alias("address"),
        _empty_to_null(F.col("city")).alias("city"),
        _empty_to_null(F.col("state")).alias("state"),
        _empty_to_null(F.col("postal_code")).alias("postal_code"),
        F.col("latitude"), F.col("longitude"),
    ]


def location_id(df: DataFrame) -> Column:
    """The id of the address tuple held in ``df``'s six location columns."""
    return surrogate_key(
        F.col("address"), F.col("city"), F.col("state"), F.col("postal_code"),
        normalize_double(F.col("latitude")), normalize_double(F.col("longitude")),
    )


def build_dim_location(business: DataFrame) -> DataFrame:
    """Every distinct address tuple of the raw listings, kept or not, with its id."""
    tuples = business.select(*location_values(business)).distinct()
    return tuples.select(location_id(tuples).alias("location_id"), *LOCATION_COLUMNS)


# As the output's columns stand, with the address in place of its id.
BUSINESS_ORDER = [
    *LOCATION_COLUMNS, "name", "categories", "is_open", "listed_stars", "listed_reviews",
    "price_tier", "wifi", "alcohol", "parking_garage", "parking_street", "accepts_cards",
    "outdoor_seating", "vegetarian", "kid_friendly", "delivery", "takeout", "wheelchair",
]
BUSINESS_COLUMNS = [
    "business_id", "location_id", "name", "categories", "is_open", "listed_stars",
    "listed_reviews", "price_tier", "wifi", "alcohol", "parking_garage", "parking_street",
    "accepts_cards", "outdoor_seating", "vegetarian", "kid_friendly", "delivery", "takeout",
    "wheelchair",
]


def _json_true(text: Column, key: str) -> Column:
    """1 when ``text`` read as JSON holds ``True`` at ``key`` (Python literals never do)."""
    return F.coalesce((F.get_json_object(text, f"$.{key}") == "True").cast("int"), F.lit(0))


def _business_fields(business: DataFrame, raw_attributes: bool = False) -> list[Column]:
    a = F.col("attributes")
    categories = F.col("categories")
    vegetarian_category = (F.coalesce(categories.contains("Vegetarian"), F.lit(False))
                           | F.coalesce(categories.contains("Vegan"), F.lit(False)))
    if raw_attributes:
        fields = _business_fields(business)
        replaced = {
            "wifi": a["WiFi"].alias("wifi"), "alcohol": a["Alcohol"].alias("alcohol"),
            "parking_garage": _json_true(a["BusinessParking"], "garage").alias("parking_garage"),
            "parking_street": _json_true(a["BusinessParking"], "street").alias("parking_street"),
            "vegetarian": F.greatest(_json_true(a["DietaryRestrictions"], "vegetarian"),
                                     vegetarian_category.cast("int")).alias("vegetarian"),
        }
        names = ["business_id", "name", *LOCATION_COLUMNS] + BUSINESS_ORDER[7:]
        return [replaced.get(n, f) for n, f in zip(names, fields)]
    return [
        F.col("business_id"), F.col("name"), *location_values(business), categories,
        F.when(F.col("is_open") == 1, 1).otherwise(0).alias("is_open"),
        F.col("stars").try_cast("decimal(3,2)").alias("listed_stars"),
        F.col("review_count").alias("listed_reviews"),
        F.trim(a["RestaurantsPriceRange2"]).try_cast("int").alias("price_tier"),
        strip_quotes(a["WiFi"]).alias("wifi"),
        strip_quotes(a["Alcohol"]).alias("alcohol"),
        dict_flag(a["BusinessParking"], "garage").alias("parking_garage"),
        dict_flag(a["BusinessParking"], "street").alias("parking_street"),
        is_true_text(a["BusinessAcceptsCreditCards"]).alias("accepts_cards"),
        is_true_text(a["OutdoorSeating"]).alias("outdoor_seating"),
        F.greatest(dict_flag(a["DietaryRestrictions"], "vegetarian"),
                   vegetarian_category.cast("int")).alias("vegetarian"),
        is_true_text(a["GoodForKids"]).alias("kid_friendly"),
        is_true_text(a["RestaurantsDelivery"]).alias("delivery"),
        is_true_text(a["RestaurantsTakeOut"]).alias("takeout"),
        is_true_text(a["WheelchairAccessible"]).alias("wheelchair"),
    ]


def kept_business_rows(business: DataFrame, raw_attributes: bool = False) -> DataFrame:
    """The raw listing row kept for each business id, with its cleaned fields.

    Rows with a NULL id or a NULL or empty name are dropped. For a repeated id the row whose
    cleaned fields sort first (left to right, ascending, NULLs last) is kept; its raw
    ``attributes`` and ``hours`` come along for jobs that read the kept row.
    ``raw_attributes=True`` reads attributes as the original loading jobs did: dictionary
    text queried as JSON (so Python-literal dictionaries never set a flag) and wifi and
    alcohol kept as raw text.
    """
    candidates = (business
                  .where(F.col("business_id").isNotNull() & F.col("name").isNotNull()
                         & (F.col("name") != ""))
                  .select(*_business_fields(business, raw_attributes), "attributes", "hours"))
    kept = first_by_order(candidates, ["business_id"], BUSINESS_ORDER,
                          payload=["attributes", "hours"])
    return kept.withColumn("location_id", location_id(kept))


def build_dim_business(business: DataFrame, raw_attributes: bool = False) -> DataFrame:
    """One cleaned row per listing id, with its location id and lifted service flags."""
    return kept_business_rows(business, raw_attributes).select(*BUSINESS_COLUMNS)


def category_id(c: Column) -> Column:
    return surrogate_key(c)


def build_dim_category(dim_business: DataFrame) -> DataFrame:
    """Each distinct trimmed, non-empty category item of a kept business, with its id."""
    items = dim_business.select(F.explode(split_items(F.col("categories"))).alias("category"))
    return items.distinct().select(category_id(F.col("category")).alias("category_id"),
                                   "category")


def build_bridge_business_category(dim_business: DataFrame) -> DataFrame:
    """Distinct (business, category id) pairs of kept businesses.

    Items are de-duplicated inside each row's array, and business ids are unique in the
    dimension, so the pairs are distinct without a shuffle.
    """
    return dim_business.select(
        "business_id", F.explode(distinct_items(F.col("categories"))).alias("category"),
    ).select("business_id", category_id(F.col("category")).alias("category_id"))


USER_ORDER = ["name", "joined_on", "review_count", "fans", "avg_stars"]


def build_dim_user(reviewer: DataFrame, elite: DataFrame) -> DataFrame:
    """One row per reviewer id, with an elite flag and the number of elite rows.

    Elite rows are counted per exact user id before the join (a repeated pair, a NULL year
    and a two-digit year each count); ids with no account are dropped by the left join.
    """
    return with_elite_years(kept_user_rows(reviewer), elite_rows_per_user(elite))


def kept_user_rows(reviewer: DataFrame) -> DataFrame:
    """The account row kept for each reviewer id."""
    users = reviewer.where(F.col("user_id").isNotNull()).select(
        "user_id", "name", F.col("member_since").alias("joined_on"), "review_count", "fans",
        F.round(F.col("average_stars"), 2).try_cast("decimal(3,2)").alias("avg_stars"),
    )
    return first_by_order(users, ["user_id"], USER_ORDER)


def elite_rows_per_user(elite: DataFrame) -> DataFrame:
    return elite.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("elite_rows"))


def with_elite_years(users: DataFrame, elite_rows: DataFrame) -> DataFrame:
    years = F.coalesce(F.col("elite_rows"), F.lit(0)).cast("bigint")
    return users.join(elite_rows, "user_id", "left").select(
        "user_id", *USER_ORDER, (years > 0).cast("int").alias("is_elite"),
        years.alias("elite_years"),
    )


# ---------------------------------------------------------------- facts

REVIEW_ORDER = ["business_id", "user_id", "date_id", "stars", "useful", "funny", "cool"]


def known(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` exists in ``dim`` (a semi-join; ``dim`` keys are unique)."""
    return df.join(dim.select(key), key, "left_semi")


def review_fact_rows(review: DataFrame) -> DataFrame:
    """Raw reviews converted to the fact's columns, before filtering and de-duplication."""
    return review.select(
        "review_id", "business_id", "user_id",
        date_key(F.col("date")).alias("date_id"),
        F.round(F.col("stars")).cast("int").alias("stars"),
        "useful", "funny", "cool",
    )


def build_fact_review(review: DataFrame, dim_business: DataFrame,
                      dim_user: DataFrame) -> DataFrame:
    """One row per review id of a known business by a known user, without the text.

    Unknown ids are dropped first, so a review keeps a valid version even when another
    version points elsewhere; then the version whose columns sort first is kept.
    """
    valid = known(known(review.where(F.col("review_id").isNotNull()), dim_business,
                        "business_id"), dim_user, "user_id")
    return first_by_order(review_fact_rows(valid), ["review_id"], REVIEW_ORDER)


def checkin_visits(checkin: DataFrame, dim_business: DataFrame) -> DataFrame:
    """One row per valid visit timestamp (``timestamp_ntz``) of a known business.

    The semi-join runs before the explode, so unknown businesses' lists are never split.
    """
    return visit_rows(known(checkin, dim_business, "business_id"))


def visit_rows(checkin: DataFrame) -> DataFrame:
    """One row per valid visit timestamp (``timestamp_ntz``) of any business."""
    items = checkin.select("business_id", F.explode(F.split(F.col("date"), ",")).alias("item"))
    visits = items.select("business_id",
                          parse_timestamp_text(F.trim(F.col("item"))).alias("visit_ts"))
    return visits.where(F.col("visit_ts").isNotNull())


def visits_per_day(visits: DataFrame) -> DataFrame:
    return visits.groupBy(
        "business_id", date_key(F.to_date(F.col("visit_ts"))).alias("date_id"),
    ).agg(F.count(F.lit(1)).alias("checkins"))


def build_fact_checkin(checkin: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Visits per known business and day; repeated timestamps all count."""
    return visits_per_day(checkin_visits(checkin, dim_business))


def tip_rows(tip: DataFrame) -> DataFrame:
    return tip.select(
        "business_id", "user_id",
        date_key(parse_day_text(F.col("date"))).alias("date_id"),
        F.trim(F.col("compliment_count")).try_cast("int").alias("compliment_count"),
    )


def build_fact_tip(tip: DataFrame, dim_business: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Compliments summed per known business, known user and day with a readable date."""
    return compliments_per_day(known(known(tip, dim_business, "business_id"), dim_user, "user_id"))


def compliments_per_day(tip: DataFrame) -> DataFrame:
    return (tip_rows(tip).where(F.col("date_id").isNotNull())
            .groupBy("business_id", "user_id", "date_id")
            .agg(F.sum("compliment_count").cast("bigint").alias("compliments")))


# ---------------------------------------------------------------- the warehouse

@dataclass
class Warehouse:
    """The nine warehouse tables as DataFrames (lazy plans or tables read back)."""

    dim_date: DataFrame
    dim_location: DataFrame
    dim_business: DataFrame
    dim_category: DataFrame
    bridge_business_category: DataFrame
    dim_user: DataFrame
    fact_review: DataFrame
    fact_checkin: DataFrame
    fact_tip: DataFrame

    TABLES = ("dim_date", "dim_location", "dim_business", "dim_category",
              "bridge_business_category", "dim_user", "fact_review", "fact_checkin", "fact_tip")

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in self.TABLES}

    @classmethod
    def build(cls, spark: SparkSession, raw: RawSources, start: str = CALENDAR_START,
              end: str = CALENDAR_END, raw_attributes: bool = False) -> "Warehouse":
        """All nine tables as builders define them, fact rows with bad dates included."""
        dim_business = build_dim_business(raw.business, raw_attributes)
        dim_user = build_dim_user(raw.reviewer, raw.elite)
        return cls(
            dim_date=build_dim_date(spark, start, end),
            dim_location=build_dim_location(raw.business),
            dim_business=dim_business,
            dim_category=build_dim_category(dim_business),
            bridge_business_category=build_bridge_business_category(dim_business),
            dim_user=dim_user,
            fact_review=build_fact_review(raw.review, dim_business, dim_user),
            fact_checkin=build_fact_checkin(raw.checkin, dim_business),
            fact_tip=build_fact_tip(raw.tip, dim_business, dim_user),
        )

    def loaded(self, start: str = CALENDAR_START, end: str = CALENDAR_END) -> "Warehouse":
        """The tables as loaded: fact rows with a NULL or out-of-calendar date left out.

        The calendar is gap-free, so membership is a range test on ``date_id`` and needs no
        join.
        """
        lo, hi = calendar_keys(start, end)
        in_calendar = F.col("date_id").between(lo, hi)
        return Warehouse(
            self.dim_date, self.dim_location, self.dim_business, self.dim_category,
            self.bridge_business_category, self.dim_user,
            self.fact_review.where(in_calendar), self.fact_checkin.where(in_calendar),
            self.fact_tip.where(in_calendar),
        )

    def checkpointed(self) -> "Warehouse":
        """The same tables, each computed once and written to the session's reliable
        checkpoint folder, for jobs that scan every table several times."""
        from marketlens.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(self.dim_business.sparkSession)
        return Warehouse(**{n: df.checkpoint(eager=True) for n, df in self.tables().items()})

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """The loaded warehouse built lazily from the raw sources in ``source_dir``."""
        return cls.build(spark, RawSources.read(spark, source_dir)).loaded()


# ---------------------------------------------------------------- expected results as SQL

def _duck_dict_flag(text: str, key: str) -> str:
    from marketlens.functions.attributes import BOOL_DICT_PATTERN
    pattern = rf"""['"]{key}['"]\s*:\s*(True|False|None|true|false|null)"""
    return (f"CASE WHEN regexp_matches({text}, '{BOOL_DICT_PATTERN.replace(chr(39), chr(39) * 2)}')"
            f" AND list_extract(regexp_extract_all({text}, '{pattern.replace(chr(39), chr(39) * 2)}',"
            f" 1), -1) IN ('True', 'true') THEN 1 ELSE 0 END")


def _duck_true(text: str) -> str:
    return f"CASE WHEN {text} IN ('True', 'true') THEN 1 ELSE 0 END"


def _duck_strip(text: str) -> str:
    return f"nullif(regexp_replace({text}, '^u?''(.*)''$', '\\1'), 'None')"


def _duck_nulls_last(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


# DuckDB SQL over the raw sources (registered as views under their names) that states what
# the nine tables hold, ids aside: kept listings carry their six address values instead of a
# location id, and the bridge names categories instead of ids.
WAREHOUSE_TABLES_SQL = f"""
WITH
biz_candidates AS (
  SELECT business_id, name,
         nullif(address, '') AS address, nullif(city, '') AS city, nullif(state, '') AS state,
         nullif(postal_code, '') AS postal_code, latitude, longitude, categories,
         CASE WHEN is_open = 1 THEN 1 ELSE 0 END AS is_open,
         TRY_CAST(stars AS DECIMAL(3,2)) AS listed_stars,
         review_count AS listed_reviews,
         CASE WHEN regexp_full_match(trim(attributes.RestaurantsPriceRange2), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(attributes.RestaurantsPriceRange2) AS INTEGER) END AS price_tier,
         {_duck_strip('attributes.WiFi')} AS wifi,
         {_duck_strip('attributes.Alcohol')} AS alcohol,
         {_duck_dict_flag('attributes.BusinessParking', 'garage')} AS parking_garage,
         {_duck_dict_flag('attributes.BusinessParking', 'street')} AS parking_street,
         {_duck_true('attributes.BusinessAcceptsCreditCards')} AS accepts_cards,
         {_duck_true('attributes.OutdoorSeating')} AS outdoor_seating,
         greatest({_duck_dict_flag('attributes.DietaryRestrictions', 'vegetarian')},
                  CASE WHEN categories LIKE '%Vegetarian%' OR categories LIKE '%Vegan%'
                       THEN 1 ELSE 0 END) AS vegetarian,
         {_duck_true('attributes.GoodForKids')} AS kid_friendly,
         {_duck_true('attributes.RestaurantsDelivery')} AS delivery,
         {_duck_true('attributes.RestaurantsTakeOut')} AS takeout,
         {_duck_true('attributes.WheelchairAccessible')} AS wheelchair,
         attributes, hours
  FROM business
  WHERE business_id IS NOT NULL AND name IS NOT NULL AND name <> ''
),
dim_business AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY
      {_duck_nulls_last(BUSINESS_ORDER)}) AS rn
    FROM biz_candidates) WHERE rn = 1
),
dim_location AS (
  SELECT DISTINCT nullif(address, '') AS address, nullif(city, '') AS city,
         nullif(state, '') AS state, nullif(postal_code, '') AS postal_code, latitude, longitude
  FROM business
),
bridge_business_category AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id,
           regexp_replace(unnest(string_split(categories, ',')), '^\\s+|\\s+$', '', 'g') AS category
    FROM dim_business) WHERE category <> ''
),
dim_category AS (SELECT DISTINCT category FROM bridge_business_category),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
         CAST(day(d) AS INTEGER) AS day, strftime(d, '%A') AS day_name,
         CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 DAY) AS t(d)
),
user_candidates AS (
  SELECT user_id, name, member_since AS joined_on, review_count, fans,
         TRY_CAST(round(average_stars, 2) AS DECIMAL(3,2)) AS avg_stars
  FROM reviewer WHERE user_id IS NOT NULL
),
elite_rows AS (SELECT user_id, count(*) AS n FROM elite WHERE user_id IS NOT NULL GROUP BY user_id),
dim_user AS (
  SELECT u.user_id, u.name, u.joined_on, u.review_count, u.fans, u.avg_stars,
         CASE WHEN coalesce(e.n, 0) > 0 THEN 1 ELSE 0 END AS is_elite,
         CAST(coalesce(e.n, 0) AS BIGINT) AS elite_years
  FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
            {_duck_nulls_last(USER_ORDER)}) AS rn FROM user_candidates) WHERE rn = 1) u
  LEFT JOIN elite_rows e USING (user_id)
),
review_candidates AS (
  SELECT review_id, business_id, user_id, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id,
         CAST(round(stars) AS INTEGER) AS stars, useful, funny, cool
  FROM review
  WHERE review_id IS NOT NULL
    AND business_id IN (SELECT business_id FROM dim_business)
    AND user_id IN (SELECT user_id FROM dim_user)
),
fact_review AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
      {_duck_nulls_last(REVIEW_ORDER)}) AS rn FROM review_candidates) WHERE rn = 1
),
checkin_items AS (
  SELECT business_id, trim(unnest(string_split(date, ','))) AS item
  FROM checkin WHERE business_id IN (SELECT business_id FROM dim_business)
),
visits AS (
  SELECT business_id, TRY_STRPTIME(item, '%Y-%m-%d %H:%M:%S') AS visit_ts FROM checkin_items
  WHERE regexp_full_match(item, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
),
fact_checkin AS (
  SELECT business_id, CAST(strftime(visit_ts, '%Y%m%d') AS INTEGER) AS date_id,
         CAST(count(*) AS BIGINT) AS checkins
  FROM visits WHERE visit_ts IS NOT NULL GROUP BY ALL
),
tip_candidates AS (
  SELECT business_id, user_id,
         CASE WHEN regexp_full_match(date,
                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?)?')
              THEN TRY_STRPTIME(substr(date, 1, 10), '%Y-%m-%d') END AS day,
         CASE WHEN regexp_full_match(trim(compliment_count), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(compliment_count) AS INTEGER) END AS cc
  FROM tip
  WHERE business_id IN (SELECT business_id FROM dim_business)
    AND user_id IN (SELECT user_id FROM dim_user)
),
fact_tip AS (
  SELECT business_id, user_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id,
         CAST(sum(cc) AS BIGINT) AS compliments
  FROM tip_candidates WHERE day IS NOT NULL GROUP BY ALL
),
loaded_review AS (SELECT * FROM fact_review WHERE date_id BETWEEN {calendar_keys()[0]} AND {calendar_keys()[1]}),
loaded_checkin AS (SELECT * FROM fact_checkin WHERE date_id BETWEEN {calendar_keys()[0]} AND {calendar_keys()[1]}),
loaded_tip AS (SELECT * FROM fact_tip WHERE date_id BETWEEN {calendar_keys()[0]} AND {calendar_keys()[1]}),
restaurants AS (SELECT * FROM dim_business WHERE categories LIKE '%Restaurants%')
"""

DIM_DATE_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM dim_date"
DIM_USER_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM dim_user"
FACT_REVIEW_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM fact_review"
FACT_CHECKIN_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM fact_checkin"
FACT_TIP_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM fact_tip"
# Id-free forms of the tables whose ids are hashes: kept listings with their own address
# values, distinct address tuples, bridge pairs by category name, and category names.
DIM_BUSINESS_ROWS_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM dim_business"
DIM_LOCATION_ROWS_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM dim_location"
BRIDGE_NAMES_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM bridge_business_category"
DIM_CATEGORY_NAMES_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM dim_category"
