"""The friendship graph: degrees, communities, influence and shared venues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import key_to_date
from marketlens.operators.graph import connected_components, pagerank, undirected_adjacency
from marketlens.plans.warehouse import WAREHOUSE_TABLES_SQL, Warehouse


def directed_links(friend: DataFrame) -> DataFrame:
    """Distinct (src, dst) links with both ids present, neither the text 'None', no self-link."""
    ok = (F.col("user_id").isNotNull() & F.col("friend_id").isNotNull()
          & (F.col("user_id") != "None") & (F.col("friend_id") != "None")
          & (F.col("user_id") != F.col("friend_id")))
    return friend.where(ok).select(F.col("user_id").alias("src"),
                                   F.col("friend_id").alias("dst")).distinct()


def friendships(friend: DataFrame) -> DataFrame:
    """Undirected friendships (a < b) with whether each direction is listed."""
    links = directed_links(friend)
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    return links.groupBy(a.alias("a"), b.alias("b")).agg(
        F.max(F.col("src") == a).alias("forward"), F.max(F.col("src") == b).alias("backward"))


def friend_degree(friend: DataFrame) -> DataFrame:
    """Friends per user, and how many of them are linked in both directions."""
    f = friendships(friend).withColumn("mutual", F.col("forward") & F.col("backward"))
    ends = (f.select(F.col("a").alias("user_id"), "mutual")
            .unionByName(f.select(F.col("b").alias("user_id"), "mutual")))
    g = ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"),
                                    F.count_if("mutual").alias("mutual_friends"))
    return g.select("user_id", F.col("friends").cast("bigint"),
                    F.col("mutual_friends").cast("bigint"),
                    (F.col("friends") - F.col("mutual_friends")).cast("bigint")
                    .alias("one_way_friends"))


def friend_components(friend: DataFrame) -> DataFrame:
    """Each user with a friend, its community (smallest member id) and the community size."""
    adj = undirected_adjacency(friendships(friend).select("a", "b"))
    comp = connected_components(adj)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("user_id"), "component",
                                                F.col("size").cast("bigint"))


def reviewer_pagerank(friend: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every user in the directed friendship graph."""
    ranks = pagerank(directed_links(friend), damping)
    return ranks.select(F.col("node").alias("user_id"), "rank")


def friends_shared_businesses(wh: Warehouse, friend: DataFrame) -> DataFrame:
    """Friend pairs who reviewed the same businesses: how many, and since when.

    Reviews are first reduced to one row per (user, business) with the first review day.
    Each pair expands only the friend with fewer reviewed businesses and probes the other
    friend's rows by exact (user, business) key, so the work per pair is the smaller of the
    two sets: a very active account with many friends is never expanded once per friend,
    and a venue reviewed by a third of all users never forms one group.
    """
    seen = wh.fact_review.groupBy("user_id", "business_id").agg(F.min("date_id").alias("first"))
    sizes = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (friendships(friend).select("a", "b")
             .join(sizes.select(F.col("user_id").alias("a"), F.col("n").alias("na")), "a")
             .join(sizes.select(F.col("user_id").alias("b"), F.col("n").alias("nb")), "b"))
    a_smaller = (F.col("na") < F.col("nb")) | ((F.col("na") == F.col("nb")) & (F.col("a") < F.col("b")))
    oriented = pairs.select(
        "a", "b", F.when(a_smaller, F.col("a")).otherwise(F.col("b")).alias("small"),
        F.when(a_smaller, F.col("b")).otherwise(F.col("a")).alias("large"))
    expanded = oriented.join(seen.select(F.col("user_id").alias("small"), "business_id",
                                         F.col("first").alias("first_small")), "small")
    both = expanded.join(seen.select(F.col("user_id").alias("large"), "business_id",
                                     F.col("first").alias("first_large")),
                         ["large", "business_id"])
    g = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"),
                                   F.min(F.least("first_small", "first_large")).alias("first"))
    return g.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"),
                    F.col("shared").cast("bigint").alias("shared_businesses"),
                    key_to_date(F.col("first")).alias("first_shared_date"))


# ---------------------------------------------------------------- expected results as SQL
# DuckDB statements over the raw sources stating what the degree and shared-venue jobs
# return.
_LINKS = """
links AS (
  SELECT DISTINCT user_id AS src, friend_id AS dst FROM friend
  WHERE user_id IS NOT NULL AND friend_id IS NOT NULL AND user_id <> 'None'
    AND friend_id <> 'None' AND user_id <> friend_id),
pairs AS (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b,
         bool_or(src < dst) AS fwd, bool_or(src > dst) AS bwd
  FROM links GROUP BY 1, 2)
"""

FRIEND_DEGREE_SQL = "WITH " + _LINKS + """
, ends AS (SELECT a AS user_id, fwd AND bwd AS mutual FROM pairs
           UNION ALL SELECT b, fwd AND bwd FROM pairs)
SELECT user_id, CAST(count(*) AS BIGINT) AS friends,
       CAST(count(*) FILTER (WHERE mutual) AS BIGINT) AS mutual_friends,
       CAST(count(*) FILTER (WHERE NOT mutual) AS BIGINT) AS one_way_friends
FROM ends GROUP BY user_id
"""

FRIENDS_SHARED_BUSINESSES_SQL = WAREHOUSE_TABLES_SQL + ", " + _LINKS + """
, seen AS (SELECT user_id, business_id, min(date_id) AS first FROM loaded_review GROUP BY ALL)
SELECT p.a AS user_a, p.b AS user_b, CAST(count(*) AS BIGINT) AS shared_businesses,
       CAST(strptime(CAST(min(least(x.first, y.first)) AS VARCHAR), '%Y%m%d') AS DATE) AS first_shared_date
FROM pairs p JOIN seen x ON x.user_id = p.a JOIN seen y ON y.user_id = p.b AND y.business_id = x.business_id
GROUP BY p.a, p.b
"""
