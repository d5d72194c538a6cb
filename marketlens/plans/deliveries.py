"""Upkeep of a stored warehouse by deliveries.

``merge_delivery`` brings one delivery of the six sources into a store. However the rows of the sources
are dealt over deliveries, and in whatever order these come, the nine tables end up as one load of all
rows would build them:

- Every table is kept in parts by key. A delivery's rows are first reduced to one row per key, then
  combined with what is stored in the parts that these keys fall into. Other parts stay as they are.
- Reviews, visits and tips whose listing or account is not known yet wait in tables of their own, already
  in the form of the fact, and join it with the delivery that makes their ids known.
- Nothing is visible before the last step, which publishes all tables and the delivery's name
  together. A delivery whose name was published is not merged again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.operators.dedupe import first_by_order
from marketlens.plans import warehouse as wh
from marketlens.plans.constraints import check_constraints
from marketlens.plans.load import ConstraintViolation, conform
from marketlens.schemas import SPECS_BY_NAME
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.raw import RawSources
from marketlens.sources.store import TableStore

#: Parts in which each table of a new store is kept.
PARTS = 32

FACT_TOTALS = {"fact_review": "useful", "fact_checkin": "checkins", "fact_tip": "compliments"}


class PartedTables:
    """Tables of a store, each kept in parts by the hash of its key."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark = spark
        self.store = TableStore(spark, root)
        try:
            current = self.store.current()
        except FileNotFoundError:
            current = {"tables": {}, "notes": {"parts": parts, "deliveries": []}}
        self.entries: dict[str, dict] = current["tables"]
        self.parts, self.deliveries = current["notes"]["parts"], current["notes"]["deliveries"]

    def part(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def read(self, table: str, schema: StructType, only: set[int] | None = None) -> DataFrame:
        """The rows of ``table``, or of some of its parts."""
        paths = [e["path"] for name, e in self.entries.items() if name.rpartition("/")[0] == table
                 and (only is None or int(name.rpartition("/")[2]) in only)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, table: str, key: str, rows: DataFrame, touched: set[int]) -> None:
        """Put ``rows`` in place of the parts ``touched``; no row may belong to another part."""
        for number in touched:
            self.entries.pop(f"{table}/{number}", None)
        if not touched:
            return
        self.store.write(table, rows.withColumn("part", self.part(key)).hint("rebalance", F.col("part")),
                         partition_by=["part"])
        written = self.store.written.pop(table)["path"]
        if self.spark.read.parquet(written).isEmpty():
            return
        for r in self.spark.read.parquet(written).groupBy("part").count().collect():  # at most one row a part
            self.entries[f"{table}/{r.part}"] = {"path": f"{written}/part={r.part}", "rows": r["count"]}

    def merge(self, table: str, key: str, fresh: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> set[int]:
        """Combine ``fresh`` rows with the stored ones of their parts; returns these parts."""
        fresh = fresh.checkpoint()
        touched = {r.part for r in fresh.select(self.part(key).alias("part")).distinct().collect()}
        stored = self.read(table, fresh.schema, touched)
        self.replace(table, key, combine(stored.unionByName(fresh)).select(fresh.columns), touched)
        return touched

    def publish(self, delivery: str) -> None:
        for name, entry in self.entries.items():
            self.store.register(name, entry["path"], entry["rows"])
        self.store.publish({"parts": self.parts, "deliveries": [*self.deliveries, delivery]})


@dataclass(frozen=True)
class Fact:
    """How a fact is kept: the key of its parts, the ids that must be known, and one row per key.

    ``waiting`` reduces rows that wait for their ids.
    """

    part_key: str
    ids: list[str]
    reduce: Callable[[DataFrame], DataFrame]
    waiting: Callable[[DataFrame], DataFrame]


def _first(keys: list[str], order: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: first_by_order(rows, keys, order)


def _sum(keys: list[str], column: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(F.sum(column).cast("bigint").alias(column))


_VISITS = _sum(["business_id", "date_id"], "checkins")
_COMPLIMENTS = _sum(["business_id", "user_id", "date_id"], "compliments")
FACTS = {
    # A version of a review counts once its own ids are known, so each one waits for itself.
    "fact_review": Fact("review_id", ["business_id", "user_id"], _first(["review_id"], wh.REVIEW_ORDER),
                        _first(["review_id", "business_id", "user_id"], wh.REVIEW_ORDER[2:])),
    "fact_checkin": Fact("business_id", ["business_id"], _VISITS, _VISITS),
    "fact_tip": Fact("business_id", ["business_id", "user_id"], _COMPLIMENTS, _COMPLIMENTS),
}


def _merge_listings(tables: PartedTables, business: DataFrame) -> None:
    locations = wh.build_dim_location(business)
    tables.merge("dim_location", "location_id", locations, DataFrame.distinct)
    # The address stays with the stored listing, since it takes part in the choice of one row per id.
    kept = wh.kept_business_rows(business).drop("attributes", "hours")
    one = _first(["business_id"], wh.BUSINESS_ORDER)

    def combine(rows: DataFrame) -> DataFrame:
        best = one(rows)
        return best.withColumn("location_id", wh.location_id(best))

    touched = tables.merge("dim_business", "business_id", kept, combine)
    listings = tables.read("dim_business", kept.schema, touched)
    tables.replace("bridge_business_category", "business_id", wh.build_bridge_business_category(listings), touched)
    # A replaced listing can take a category's last mention with it, so the names are gathered anew.
    names = wh.build_dim_category(tables.read("dim_business", kept.schema))
    tables.replace("dim_category", "category_id", names, set(range(tables.parts)))


def _merge_accounts(tables: PartedTables, reviewer: DataFrame, elite: DataFrame) -> None:
    users, years = wh.kept_user_rows(reviewer), wh.elite_rows_per_user(elite)
    touched = tables.merge("account", "user_id", users, _first(["user_id"], wh.USER_ORDER))
    touched |= tables.merge("elite_rows", "user_id", years, _sum(["user_id"], "elite_rows"))
    dim_user = wh.with_elite_years(tables.read("account", users.schema, touched),
                                   tables.read("elite_rows", years.schema, touched))
    tables.replace("dim_user", "user_id", dim_user, touched)


def _merge_fact(tables: PartedTables, name: str, fresh: DataFrame, known: dict[str, DataFrame]) -> None:
    """Bring new rows of a fact, and those that waited, to the fact or have them wait (on)."""
    fact = FACTS[name]
    fresh = conform(fresh, name)
    rows = fact.waiting(tables.read(f"waiting_{name}", fresh.schema).unionByName(fresh))
    for column in fact.ids:
        ids = known[column].select(column, F.lit(True).alias(f"known_{column}"))
        rows = rows.join(ids, column, "left")
    is_known = F.lit(True)
    for column in fact.ids:
        is_known &= F.coalesce(f"known_{column}", F.lit(False))
    rows = rows.withColumn("known", is_known).select(*fresh.columns, "known").checkpoint()
    tables.merge(name, fact.part_key, rows.where("known").drop("known"), fact.reduce)
    tables.replace(f"waiting_{name}", fact.part_key, rows.where("NOT known").drop("known"), set(range(tables.parts)))


def merge_delivery(spark: SparkSession, raw: RawSources, store_root: str, delivery: str,
                   parts: int = PARTS) -> DataFrame:
    """Merge a delivery of all six sources into the store and return what the store then holds.

    ``delivery`` names the delivery; one that the store already has changes nothing. An empty or new
    store is loaded. Raises ``ConstraintViolation``, and publishes nothing, if a table would break one of
    its rules. Returns (table_name, row_count, total): total adds up useful votes, visits or compliments.
    """
    ensure_checkpoint_dir(spark)
    tables = PartedTables(spark, store_root, parts)
    if delivery not in tables.deliveries:
        _merge_listings(tables, raw.business)
        _merge_accounts(tables, raw.reviewer, raw.elite)
        current = _warehouse(tables)
        known = {"business_id": current.dim_business, "user_id": current.dim_user}
        fresh = {
            "fact_review": wh.review_fact_rows(raw.review.where(F.col("review_id").isNotNull())),
            "fact_checkin": wh.visits_per_day(wh.visit_rows(raw.checkin)),
            "fact_tip": wh.compliments_per_day(raw.tip),
        }
        for name, rows in fresh.items():
            _merge_fact(tables, name, rows, known)
        broken = check_constraints(_warehouse(tables), lengths=False).where("violations > 0").collect()
        if broken:
            raise ConstraintViolation("; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in broken))
        tables.publish(delivery)
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                     (F.sum(FACT_TOTALS[name]) if name in FACT_TOTALS else F.lit(None)).cast("bigint").alias("total"))
              for name, df in _warehouse(tables).tables().items()]
    return reduce(DataFrame.unionByName, counts)


def read_merged_warehouse(spark: SparkSession, store_root: str) -> wh.Warehouse:
    """The nine tables as the published deliveries leave them."""
    return _warehouse(PartedTables(spark, store_root))


def _warehouse(tables: PartedTables) -> wh.Warehouse:
    """The nine tables; facts without a date in the calendar are stored but left out."""
    declared = {name: StructType.fromDDL(SPECS_BY_NAME[name].ddl) for name in wh.Warehouse.TABLES}
    read = {name: tables.read(name, schema) for name, schema in declared.items() if name != "dim_date"}
    return wh.Warehouse(dim_date=wh.build_dim_date(tables.spark), **read).loaded()
