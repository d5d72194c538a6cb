"""Data-quality jobs over the raw sources: rejected rows, orphans, duplicate deliveries,
spelling variants and a rule-by-rule profile of every source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_day_text
from marketlens.plans.warehouse import CALENDAR_END, CALENDAR_START, WAREHOUSE_TABLES_SQL
from marketlens.sources.raw import RawSources


def _flag_known(df: DataFrame, ids: DataFrame, column: str, id_column: str, flag: str) -> DataFrame:
    """Left-join a boolean ``flag`` telling whether ``column`` is one of ``ids``."""
    keys = ids.select(F.col(id_column).alias(column)).withColumn(flag, F.lit(True))
    return df.join(keys, column, "left")


def _in_calendar(d: Column, start: str, end: str) -> Column:
    return d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def quarantine_bad_reviews(review: DataFrame, dim_business: DataFrame, dim_user: DataFrame,
                           start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Every raw review row the load rejects, with the first reason it fails.

    Reasons, in order: null_review_id, unknown_business, unknown_user, bad_date (NULL or
    outside the calendar). Repeated failing rows appear as often as they occur.
    """
    cols = ["review_id", "business_id", "user_id", "stars", "date"]
    df = review.select(*cols)
    df = _flag_known(df, dim_business, "business_id", "business_id", "_b")
    df = _flag_known(df, dim_user, "user_id", "user_id", "_u")
    reason = (F.when(F.col("review_id").isNull(), "null_review_id")
              .when(F.col("_b").isNull(), "unknown_business")
              .when(F.col("_u").isNull(), "unknown_user")
              .when(~F.coalesce(_in_calendar(F.col("date"), start, end), F.lit(False)),
                    "bad_date"))
    return df.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_bad_tips(tip: DataFrame, dim_business: DataFrame, dim_user: DataFrame,
                        start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Every raw tip the load rejects: unknown_business, unknown_user or bad_date.

    A date is bad when NULL, not ``yyyy-MM-dd`` optionally followed by a time, not a real
    day, or outside the calendar. An unreadable compliment count is not a reason.
    """
    cols = ["business_id", "user_id", "date", "text", "compliment_count"]
    df = _flag_known(tip.select(*cols), dim_business, "business_id", "business_id", "_b")
    df = _flag_known(df, dim_user, "user_id", "user_id", "_u")
    day = parse_day_text(F.col("date"))
    reason = (F.when(F.col("_b").isNull(), "unknown_business")
              .when(F.col("_u").isNull(), "unknown_user")
              .when(~F.coalesce(_in_calendar(day, start, end), F.lit(False)), "bad_date"))
    return df.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())


ADDRESS_COLUMNS = ["address", "city", "state", "postal_code"]


def incomplete_listing_reason(business: DataFrame) -> Column:
    """Why a load that needs complete addresses rejects a raw listing, or NULL if it does not.

    Text that is white space alone counts as filled, and coordinates may be missing.
    """
    empty = lambda name: F.coalesce(business[name] == "", F.lit(True))
    return (F.when(business["business_id"].isNull(), "null_business_id").when(empty("name"), "missing_name")
            .when(reduce(Column.__or__, map(empty, ADDRESS_COLUMNS)), "incomplete_address"))


# Reference columns of the raw facts and the source whose ids they name.
REFERENCES = [
    ("review", "business_id", "business"), ("review", "user_id", "reviewer"),
    ("tip", "business_id", "business"), ("tip", "user_id", "reviewer"),
    ("checkin", "business_id", "business"), ("elite", "user_id", "reviewer"),
    ("friend", "user_id", "reviewer"), ("friend", "friend_id", "reviewer"),
]


def orphan_fact_report(raw: RawSources) -> DataFrame:
    """Per raw source and reference column: orphan rows, distinct orphan values, NULL rows.

    Values are first counted per distinct value (a partial aggregate, so a hot id collapses
    map-side); only those distinct values meet the id set, in a left join with a flag.
    """
    ids = {
        "business": raw.business.where(F.col("business_id").isNotNull())
        .select(F.col("business_id").alias("v")).distinct().withColumn("known", F.lit(True)),
        "reviewer": raw.reviewer.where(F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("v")).distinct().withColumn("known", F.lit(True)),
    }
    parts = []
    for source, column, owner in REFERENCES:
        df = raw.table(source)
        per_value = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        flagged = per_value.join(ids[owner], "v", "left")
        orphan = F.col("v").isNotNull() & F.col("known").isNull()
        parts.append(flagged.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint")
            .alias("orphan_rows"),
            F.count_if(orphan).cast("bigint").alias("orphan_values"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
            .alias("null_rows"),
        ).select(F.lit(source).alias("source"), F.lit(column).alias("column_name"),
                 "orphan_rows", "orphan_values", "null_rows"))
    return reduce(DataFrame.unionByName, parts)


REVIEW_COLUMNS = ["review_id", "business_id", "user_id", "stars", "date", "text", "useful",
                  "funny", "cool", "spark_partition"]


def duplicate_review_versions(review: DataFrame) -> DataFrame:
    """Review ids delivered more than once, and which columns differ between copies.

    A column differs when its copies are not all equal, NULL differing from any value: its
    minimum and maximum differ, or a NULL sits beside a value. ``versions`` counts distinct
    rows (NULLs equal). Both are computed only for the repeated ids.
    """
    others = [c for c in REVIEW_COLUMNS if c != "review_id"]
    base = review.where(F.col("review_id").isNotNull())
    # Repeated ids are found from the id column alone, so long texts are shuffled only for
    # the (few) repeated rows.
    repeated = (base.groupBy("review_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("review_id"))
    base = base.join(repeated, "review_id", "left_semi")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in others:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"),
                 F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.count(c).alias(f"k_{c}")]
    g = base.groupBy("review_id").agg(*aggs).where(F.col("rows") > 1)
    differs = {c: (F.col(f"lo_{c}") != F.col(f"hi_{c}"))
               | ((F.col(f"n_{c}") > 0) & (F.col(f"k_{c}") > 0)) for c in others}
    differing = F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in sorted(others)]))
    versions = (base.distinct()
                .groupBy("review_id").agg(F.count(F.lit(1)).alias("versions")))
    return g.join(versions, "review_id").select(
        "review_id", F.col("rows").cast("bigint"), F.col("versions").cast("bigint"),
        differing.alias("differing_columns"))


def city_spelling_variants(business: DataFrame) -> DataFrame:
    """Cities spelled several ways that differ only in case or outer white space."""
    rows = business.where(F.col("city").isNotNull()).select(
        "state", "city",
        F.lower(F.regexp_replace(F.col("city"), r"^\s+|\s+$", "")).alias("city_key"))
    g = rows.groupBy("state", "city_key").agg(
        F.array_sort(F.collect_set("city")).alias("spellings"),
        F.count(F.lit(1)).alias("businesses"))
    return g.where(F.size("spellings") > 1).select(
        "state", "city_key", "spellings", F.col("businesses").cast("bigint"))


_ID = r"^[A-Za-z0-9_-]{22}$"


def _rules(source: str) -> list[tuple[str, str, Column]]:
    """(column, issue, failing-row predicate) for each declared rule of a raw source."""
    c = F.col

    def bad_id(name: str) -> tuple[str, str, Column]:
        return name, "bad_id_format", c(name).isNotNull() & ~c(name).rlike(_ID)

    if source == "business":
        return [
            ("business_id", "null", c("business_id").isNull()), bad_id("business_id"),
            ("name", "null_or_empty", c("name").isNull() | (F.trim(c("name")) == "")),
            ("name", "outer_spaces", c("name") != F.trim(c("name"))),
            ("address", "null_or_empty", c("address").isNull() | (c("address") == "")),
            ("city", "not_trimmed_title_case", c("city") != F.initcap(F.trim(c("city")))),
            ("state", "not_two_letters", c("state").isNull() | ~c("state").rlike("^[A-Z]{2}$")),
            ("postal_code", "null_or_empty", c("postal_code").isNull() | (c("postal_code") == "")),
            ("latitude", "missing_or_zero", c("latitude").isNull()
             | ((c("latitude") == 0) & (c("longitude") == 0))),
            ("stars", "not_half_step_1_to_5", c("stars").isNull()
             | ~(c("stars").between(1, 5) & ((c("stars") * 2) % 1 == 0))),
            ("categories", "null_or_empty", c("categories").isNull()
             | (F.trim(c("categories")) == "")),
            ("attributes", "null", c("attributes").isNull()),
            ("attributes.RestaurantsPriceRange2", "not_tier_1_to_4",
             c("attributes.RestaurantsPriceRange2").isNotNull()
             & ~c("attributes.RestaurantsPriceRange2").isin("1", "2", "3", "4")),
            ("hours", "null", c("hours").isNull()),
        ]
    if source == "checkin":
        items = F.transform(F.split(c("date"), ","), lambda x: F.trim(x))
        malformed = F.exists(items, lambda x: ~x.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"))
        return [("business_id", "null", c("business_id").isNull()), bad_id("business_id"),
                ("date", "null", c("date").isNull()),
                ("date", "malformed_item", F.coalesce(malformed, F.lit(False)))]
    if source == "tip":
        return [("business_id", "null", c("business_id").isNull()),
                ("user_id", "null", c("user_id").isNull()),
                ("date", "unreadable", parse_day_text(c("date")).isNull()),
                ("text", "null", c("text").isNull()),
                ("compliment_count", "not_an_integer",
                 F.trim(c("compliment_count")).try_cast("int").isNull())]
    if source == "reviewer":
        return [("user_id", "null", c("user_id").isNull()), bad_id("user_id"),
                ("name", "null", c("name").isNull()),
                ("review_count", "null_or_negative", c("review_count").isNull()
                 | (c("review_count") < 0)),
                ("member_since", "null", c("member_since").isNull()),
                ("average_stars", "outside_0_to_5", c("average_stars").isNull()
                 | ~c("average_stars").between(0, 5)),
                ("fans", "null", c("fans").isNull())]
    if source == "elite":
        return [("user_id", "null", c("user_id").isNull()),
                ("year", "null", c("year").isNull()),
                ("year", "outside_calendar", c("year").isNotNull()
                 & ~c("year").between(int(CALENDAR_START[:4]), int(CALENDAR_END[:4])))]
    if source == "review":
        return [("review_id", "null", c("review_id").isNull()), bad_id("review_id"),
                ("business_id", "null", c("business_id").isNull()),
                ("user_id", "null", c("user_id").isNull()),
                ("stars", "not_whole_1_to_5", c("stars").isNull()
                 | ~c("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0)),
                ("date", "null_or_outside_calendar", ~F.coalesce(
                    c("date").between(F.lit(CALENDAR_START).cast("date"),
                                      F.lit(CALENDAR_END).cast("date")), F.lit(False))),
                ("text", "blank", c("text").isNull() | (F.trim(c("text")) == "")),
                ("useful", "null", c("useful").isNull())]
    if source == "friend":
        return [("user_id", "null", c("user_id").isNull()),
                ("friend_id", "null_or_none_text", c("friend_id").isNull()
                 | (c("friend_id") == "None")),
                ("friend_id", "self_link", c("friend_id") == c("user_id"))]
    raise ValueError(source)


def validate_raw_sources(raw: RawSources) -> DataFrame:
    """Per source, column and issue, how many raw rows fail; one scan per source.

    Repeated rows are counted too, as (source, '*', 'repeated_row'): rows equal in every column, nested ones
    included. They are grouped by a 128-bit digest, so no texts are shuffled.
    """
    parts = []
    for source in ["business", "checkin", "tip", "reviewer", "elite", "review", "friend"]:
        df = raw.table(source)
        rules = _rules(source)
        counts = df.agg(F.count(F.lit(1)).alias("total"),
                        *[F.count_if(F.coalesce(p, F.lit(False))).alias(f"r{i}")
                          for i, (_, _, p) in enumerate(rules)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(issue).alias("issue"),
                     F.col(f"r{i}").alias("rows")) for i, (col, issue, _) in enumerate(rules)]))
        parts.append(counts.select(F.lit(source).alias("source"), F.col("total"),
                                   stack.alias("x")).select(
            "source", "x.column_name", "x.issue", F.col("x.rows").cast("bigint").alias("rows"),
            F.col("total").cast("bigint").alias("source_rows")))
        whole = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        repeats = (df.select(F.unhex(F.md5(whole)).alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows")))
        parts.append(repeats.select(F.lit(source).alias("source"), F.lit("*").alias("column_name"),
                                    F.lit("repeated_row").alias("issue"),
                                    F.col("rows").cast("bigint"),
                                    F.lit(None).cast("bigint").alias("source_rows")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the raw sources stating what the data-quality jobs return.

QUARANTINE_BAD_REVIEWS_SQL = WAREHOUSE_TABLES_SQL + f"""
SELECT review_id, business_id, user_id, stars, date,
  CASE WHEN review_id IS NULL THEN 'null_review_id'
       WHEN business_id IS NULL OR business_id NOT IN (SELECT business_id FROM dim_business) THEN 'unknown_business'
       WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dim_user) THEN 'unknown_user'
       WHEN date IS NULL OR date NOT BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}' THEN 'bad_date' END AS reason
FROM review WHERE reason IS NOT NULL
"""

QUARANTINE_BAD_TIPS_SQL = WAREHOUSE_TABLES_SQL + f"""
SELECT business_id, user_id, date, text, compliment_count,
  CASE WHEN business_id IS NULL OR business_id NOT IN (SELECT business_id FROM dim_business) THEN 'unknown_business'
       WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dim_user) THEN 'unknown_user'
       WHEN NOT coalesce(regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?)?')
            AND TRY_STRPTIME(substr(date, 1, 10), '%Y-%m-%d') BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}', false)
       THEN 'bad_date' END AS reason
FROM tip WHERE reason IS NOT NULL
"""

ORPHAN_FACT_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{column}' AS column_name,
           CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN
                (SELECT {key} FROM {owner} WHERE {key} IS NOT NULL)) AS BIGINT) AS orphan_rows,
           CAST(count(DISTINCT {column}) FILTER (WHERE {column} NOT IN
                (SELECT {key} FROM {owner} WHERE {key} IS NOT NULL)) AS BIGINT) AS orphan_values,
           CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_rows
    FROM {source}"""
    for source, column, owner, key in [
        (s, c, o, "business_id" if o == "business" else "user_id") for s, c, o in REFERENCES])

CITY_SPELLING_VARIANTS_SQL = """
SELECT state, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key,
       list_sort(list_distinct(list(city))) AS spellings, CAST(count(*) AS BIGINT) AS businesses
FROM business WHERE city IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT city) > 1
"""

QUARANTINE_INCOMPLETE_LISTINGS_SQL = """
SELECT * FROM (
  SELECT business_id, name, address, city, state, postal_code,
         CASE WHEN business_id IS NULL THEN 'null_business_id' WHEN coalesce(name, '') = '' THEN 'missing_name'
              WHEN coalesce(address, '') = '' OR coalesce(city, '') = '' OR coalesce(state, '') = ''
                OR coalesce(postal_code, '') = '' THEN 'incomplete_address' END AS reason
  FROM business) WHERE reason IS NOT NULL
"""
