"""Erasure of reviewers from a loaded warehouse.

Only tables with rows of these reviewers are written anew; all others keep their files. The files that
held such rows are deleted once the new tables are published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.deliveries import FACT_TOTALS
from marketlens.plans.load import conform, with_load_status, write_fact
from marketlens.plans.warehouse import CALENDAR_END, CALENDAR_START, Warehouse, build_fact_review
from marketlens.schemas import SPECS_BY_NAME
from marketlens.sources.store import TableStore

#: Stored tables that name users, as they are written.
USER_TABLES = ("dim_user", "fact_review_with_status", "fact_tip_with_status", "rejected_review", "rejected_tip")


def erase_users(loaded: TableStore, users: DataFrame, review: DataFrame,
                start: str = CALENDAR_START, end: str = CALENDAR_END) -> TableStore:
    """Remove ``users`` (column user_id; repeated and NULL ids are harmless) from a loaded store.

    ``loaded`` is the store as ``load_store`` or an earlier erasure in this process returned it; the
    result is the store to go on with. The tables are then what a load without any row of these users
    builds: a review id that was also delivered for another user is taken from ``review``, the raw
    reviews. Without a row to remove nothing is written. Snapshots that other runs left under the same
    root are not touched; whoever keeps them has to delete them.
    """
    users = users.select("user_id").where("user_id IS NOT NULL").distinct()
    store = TableStore(loaded.spark, loaded.root)
    store.written = dict(loaded.written)
    touched = [name for name in USER_TABLES if loaded.written[name]["rows"]
               and not loaded.read_staged(name).join(users, "user_id", "left_semi").isEmpty()]
    if not touched:
        return loaded
    for name in touched:
        rows = loaded.read_staged(name)
        kept = rows.join(users, "user_id", "left_anti").select(rows.columns)
        if name == "fact_review_with_status":
            freed = rows.join(users, "user_id", "left_semi").select("review_id")
            others = review.join(freed, "review_id", "left_semi").join(users, "user_id", "left_anti")
            again = build_fact_review(others, store.read_staged("dim_business"), store.read_staged("dim_user"))
            kept = kept.unionByName(with_load_status(conform(again, "fact_review"), start, end))
        if name.endswith("_with_status"):
            write_fact(store, name.removesuffix("_with_status"), kept)
        else:
            store.write(name, kept)
    store.publish()
    store.discard_unused(loaded)
    store.made |= loaded.made
    return store


def erasure_report(before: TableStore, after: TableStore) -> DataFrame:
    """Per warehouse table its rows before and after an erasure, and the useful votes, visits or compliments left."""
    def row(name: str) -> DataFrame:
        total = F.lit(None)
        if name in FACT_TOTALS:
            total = F.sum(FACT_TOTALS[name])
        return after.read_staged(name, SPECS_BY_NAME[name].ddl).agg(
            F.lit(name).alias("table_name"), F.lit(before.written[name]["rows"]).cast("bigint").alias("rows_before"),
            F.lit(after.written[name]["rows"]).cast("bigint").alias("rows_after"), total.cast("bigint").alias("total"))
    return reduce(DataFrame.unionByName, map(row, Warehouse.TABLES))
