"""Entry points that write: the warehouse load and the dashboard refresh.

``load_warehouse`` reads the raw sources with declared schemas, builds the nine tables,
sets fact rows with a missing or out-of-calendar date aside with their reason, checks keys,
NOT NULL, unique and foreign-key rules, and publishes the tables. Dimensions are written
first and read back, so the facts are built from the written dimensions rather than by
recomputing them, and the constraint check reads written files instead of re-running the
plans. Nothing becomes visible unless every check passes.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import reports
from marketlens.plans.constraints import check_constraints
from marketlens.plans.quality import (
    ADDRESS_COLUMNS, incomplete_listing_reason, quarantine_bad_reviews, quarantine_bad_tips,
)
from marketlens.plans.warehouse import (
    CALENDAR_END, CALENDAR_START, Warehouse, build_bridge_business_category, build_dim_business,
    build_dim_category, build_dim_date, build_dim_location, build_dim_user, build_fact_checkin,
    build_fact_review, build_fact_tip, calendar_keys,
)
from marketlens.schemas import SPECS_BY_NAME
from marketlens.session import shared_dir
from marketlens.sources.raw import RawSources, declared_columns
from marketlens.sources.store import TableStore


class ConstraintViolation(RuntimeError):
    """Raised when a built table breaks a declared rule; nothing is published."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns, cast to their declared types, in declared order.

    A column that ``df`` lacks takes its declared default, or is NULL where it may be. Raises
    ``ValueError`` if a key or another required column is missing.
    """
    spec = SPECS_BY_NAME[table]
    return declared_columns(df, spec.columns, [*spec.key, *spec.not_null], spec.defaults, table)


def with_load_status(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Mark each fact row ``loaded`` or not, with the reason a row is set aside."""
    lo, hi = calendar_keys(start, end)
    ok = F.coalesce(F.col("date_id").between(lo, hi), F.lit(False))
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(F.col("date_id").isNull(), "missing_date").otherwise("out_of_calendar"))
    return fact.withColumn("set_aside_reason", reason).withColumn("loaded", ok)


def default_store(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A stable folder per input under the shared folder, so reruns land beside each other."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "marketlens", purpose, digest)


def write_fact(store: TableStore, name: str, marked: DataFrame) -> None:
    """Write a fact marked by ``with_load_status``: one write, of which the loaded rows become the table.

    Rows outside the calendar land in a part of their own, with their reason.
    """
    total = store.write(f"{name}_with_status", marked, partition_by=["loaded"], counts={"ok": F.count_if("loaded")})
    good, base = store.counts["ok"], store.path(f"{name}_with_status")
    store.register(name, f"{base}/loaded=true", good)
    store.register(f"set_aside_{name}", f"{base}/loaded=false", total - good)


def load_warehouse(spark: SparkSession, raw: RawSources, store_root: str,
                   start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Build, check and publish the nine tables; return (table_name, row_count)."""
    store = load_store(TableStore(spark, store_root), raw, start, end)
    return spark.createDataFrame([(n, store.written[n]["rows"]) for n in Warehouse.TABLES],
                                 "table_name string, row_count bigint")


def load_store(store: TableStore, raw: RawSources, start: str = CALENDAR_START, end: str = CALENDAR_END) -> TableStore:
    """Build, check and publish the nine tables in ``store``."""
    spark = store.spark

    def write(name: str, df: DataFrame) -> DataFrame:
        store.write(name, conform(df, name))
        return store.read_staged(name)

    dim_date = write("dim_date", build_dim_date(spark, start, end))
    dim_location = write("dim_location", build_dim_location(raw.business))
    dim_business = write("dim_business", build_dim_business(raw.business))
    dim_category = write("dim_category", build_dim_category(dim_business))
    bridge = write("bridge_business_category", build_bridge_business_category(dim_business))
    dim_user = write("dim_user", build_dim_user(raw.reviewer, raw.elite))

    facts = {
        "fact_review": build_fact_review(raw.review, dim_business, dim_user),
        "fact_checkin": build_fact_checkin(raw.checkin, dim_business),
        "fact_tip": build_fact_tip(raw.tip, dim_business, dim_user),
    }
    loaded = {}
    for name, fact in facts.items():
        write_fact(store, name, with_load_status(conform(fact, name), start, end))
        spec = SPECS_BY_NAME[name]
        loaded[name] = conform(store.read_staged(name, spec.ddl), name)
    store.write("rejected_review", quarantine_bad_reviews(raw.review, dim_business, dim_user,
                                                          start, end))
    store.write("rejected_tip", quarantine_bad_tips(raw.tip, dim_business, dim_user, start, end))

    wh = Warehouse(dim_date, dim_location, dim_business, dim_category, bridge, dim_user,
                   loaded["fact_review"], loaded["fact_checkin"], loaded["fact_tip"])
    violations = check_constraints(wh, lengths=False).where(F.col("violations") > 0).collect()
    if violations:
        raise ConstraintViolation(
            "; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}"
                      for r in violations))
    store.publish()
    return store


def load_complete_listings(spark: SparkSession, business: DataFrame, store_root: str) -> DataFrame:
    """Build the business table from listings with a complete address alone; return the others.

    The raw listings are read once: one write deals them into accepted rows and rejected ones, which
    keep their reason as the table rejected_business. dim_business is then built from the accepted rows.
    """
    store = TableStore(spark, store_root)
    judged = business.withColumn("reason", incomplete_listing_reason(business))
    judged = judged.withColumn("accepted", F.col("reason").isNull())
    total = store.write("judged_business", judged, partition_by=["accepted"], counts={"accepted": F.count_if("accepted")})
    accepted, path = store.counts["accepted"], store.path("judged_business")
    store.register("accepted_business", f"{path}/accepted=true", accepted)
    store.register("rejected_business", f"{path}/accepted=false", total - accepted)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in judged.schema.fields if f.name != "accepted")
    store.write("dim_business", conform(build_dim_business(store.read_staged("accepted_business", ddl)), "dim_business"))
    store.publish()
    return store.read("rejected_business", ddl).select("business_id", "name", *ADDRESS_COLUMNS, "reason")


def read_warehouse(spark: SparkSession, store_root: str) -> Warehouse:
    """The currently published warehouse tables."""
    store = TableStore(spark, store_root)
    return Warehouse(**{n: conform(store.read(n, SPECS_BY_NAME[n].ddl), n)
                        for n in Warehouse.TABLES})


# Reports offered as named views after a refresh.
DASHBOARD_VIEWS = ["reviewer_profiles", "monthly_seasonality"]


def refresh_dashboard(spark: SparkSession, raw: RawSources, warehouse_root: str,
                      dashboard_root: str) -> DataFrame:
    """Load the warehouse, then write every dashboard report as a table.

    Reports read the published warehouse files, not the load's plans. Returns
    (report_name, row_count) and registers the profile and seasonality reports as views.
    """
    load_warehouse(spark, raw, warehouse_root)
    wh = read_warehouse(spark, warehouse_root)
    store = TableStore(spark, dashboard_root)
    counts = [(name, store.write(name, build(wh)))
              for name, build in reports.DASHBOARD_REPORTS.items()]
    store.publish()
    for name in DASHBOARD_VIEWS:
        store.read_staged(name).createOrReplaceTempView(name)
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def store_result(spark: SparkSession, name: str, result: DataFrame, store_root: str) -> DataFrame:
    """Write ``result`` as the table ``name``, in place of the copy that readers saw before, and return it."""
    store = TableStore(spark, store_root)
    store.write(name, result)
    store.publish()
    return store.read_staged(name)
