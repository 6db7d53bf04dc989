"""Batch jobs: the nightly cleaning run, the SQL reports, lifetime value, the
document-store and keyed-store loads and reports, chart data, JSON export and
ingest, and incremental merges.

Jobs write their tables into versioned stores (``shoplens.sources.store``)
under ``out_dir``, which defaults to a folder under the session's checkpoint
folder. A job returns its main result as a DataFrame read back from what it
stored, so the caller sees exactly what was written; its other results are
stored beside it and listed in ``JobOutput.tables``.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import month_of, parse_time
from shoplens.operators import activity, cleaning, customers, quality, sales, stats
from shoplens.schemas import EXPORT_TABLES, TABLES
from shoplens.session import work_dir
from shoplens.sources import json_io, store
from shoplens.sources.tables import ShopTables, conform


@dataclass
class JobOutput:
    """Where a job's tables went: the store folder, its committed version and the table names."""

    store: str
    version: int
    tables: list[str] = field(default_factory=list)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(store.table_path(self.store, self.version, table))


def store_for(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> str:
    if out_dir:
        return out_dir
    # One store per input folder, so jobs over different inputs never mix.
    folder = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return work_dir(spark, job, tag)


# ---------------------------------------------------------------- nightly batch


def run_shop_batch(spark: SparkSession, data_dir: str, out_dir: str) -> JobOutput:
    """Cleans orders and visits, stores them, and stores the affinity, cohort and cleaning reports."""
    t = ShopTables(spark, data_dir)
    orders, sessions, users = t.shop_orders, t.sessions, t.users
    cleaned = store.commit_tables(
        os.path.join(out_dir, "cleaned"),
        {"shop_orders": cleaning.clean_transactions(orders), "sessions": cleaning.clean_sessions(sessions)},
    )
    clean_orders = spark.read.parquet(store.table_path(os.path.join(out_dir, "cleaned"), cleaned, "shop_orders"))
    version = store.commit_tables(
        os.path.join(out_dir, "reports"),
        {
            "cleaning_report": cleaning.cleaning_report(orders, sessions).coalesce(1),
            "product_affinity": sales.product_affinity(clean_orders),
            "cohort_analysis": customers.cohort_analysis(clean_orders, users).coalesce(1),
        },
    )
    return JobOutput(os.path.join(out_dir, "reports"), version, ["cleaning_report", "product_affinity", "cohort_analysis"])


def shop_batch_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nightly batch over raw orders and visits; returns the cleaning report."""
    out = run_shop_batch(spark, data_dir, store_for(spark, "shop_batch_job", data_dir, out_dir))
    return out.read(spark, "cleaning_report").orderBy(F.col("dataset").desc())


# ---------------------------------------------------------------- SQL reports

# The four standard reports, written against the registered views. Rates and
# averages round half up from exact integer arithmetic.
SQL_REPORTS = {
    "revenue_by_category": """
        SELECT c.name AS category_name, CAST(SUM(i.subtotal) AS DECIMAL(18,2)) AS total_revenue,
               CAST(SUM(COALESCE(i.quantity, 0)) AS BIGINT) AS units_sold
        FROM transaction_items i
        JOIN products p ON i.product_id = p.product_id
        JOIN categories c ON p.category_id = c.category_id
        GROUP BY c.name
        ORDER BY total_revenue DESC, category_name""",
    "top_spenders": """
        SELECT s.user_id, u.geo_data.city AS city, u.geo_data.state AS state, u.geo_data.country AS country,
               s.order_count, s.total_spent
        FROM (SELECT user_id, COUNT(transaction_id) AS order_count,
                     CAST(SUM(total) AS DECIMAL(18,2)) AS total_spent
              FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id) s
        JOIN users u ON s.user_id = u.user_id
        ORDER BY s.total_spent DESC NULLS LAST, s.user_id
        LIMIT {n}""",
    "conversion_by_device": """
        SELECT device_type, total_sessions, converted_sessions,
               CAST((20000 * converted_sessions + total_sessions) DIV (2 * total_sessions) AS DOUBLE) / 100
                 AS conversion_rate_pct
        FROM (SELECT device_profile.type AS device_type, COUNT(*) AS total_sessions,
                     COUNT_IF(conversion_status = 'converted') AS converted_sessions
              FROM sessions GROUP BY device_profile.type)
        ORDER BY conversion_rate_pct DESC, device_type""",
    "order_value_by_payment_month": """
        SELECT month, payment_method,
               CAST(CASE WHEN n > 0 THEN SIGN(cents) * ((2 * ABS(cents) + n) DIV (2 * n)) / 100 END
                    AS DECIMAL(18,2)) AS avg_order_value,
               num_orders
        FROM (SELECT date_format(CASE WHEN timestamp RLIKE '{date_or_datetime}'
                                      THEN try_cast(timestamp AS TIMESTAMP_NTZ) END, 'yyyy-MM') AS month,
                     payment_method, CAST(SUM(total) * 100 AS BIGINT) AS cents, COUNT(total) AS n,
                     COUNT(*) AS num_orders
              FROM shop_orders GROUP BY 1, 2)
        ORDER BY month, avg_order_value DESC NULLS LAST, payment_method""",
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Registers the datasets and the one-row-per-line ``transaction_items`` view for SQL."""
    t = ShopTables(spark, data_dir)
    names = []
    for name in ("shop_orders", "products", "categories", "users", "sessions"):
        conform(t[name], name, nested=True).createOrReplaceTempView(name)
        names.append(name)
    sales.transaction_items(t.shop_orders).createOrReplaceTempView("transaction_items")
    return names + ["transaction_items"]


def run_sql_reports(spark: SparkSession, data_dir: str, out_dir: str, n: int = 10) -> JobOutput:
    """Registers the views and stores the four SQL reports."""
    from shoplens.functions.times import DATE_OR_DATETIME_PATTERN

    register_views(spark, data_dir)
    reports = {
        name: spark.sql(sql.format(n=n, date_or_datetime=DATE_OR_DATETIME_PATTERN.replace("\\", "\\\\"))).coalesce(1)
        for name, sql in SQL_REPORTS.items()
    }
    version = store.commit_tables(out_dir, reports)
    return JobOutput(out_dir, version, list(reports))


def sql_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four SQL reports; returns revenue by category."""
    out = run_sql_reports(spark, data_dir, store_for(spark, "sql_reports_job", data_dir, out_dir))
    return out.read(spark, "revenue_by_category").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("category_name").asc_nulls_last()
    )


# ---------------------------------------------------------------- lifetime value


def run_clv(spark: SparkSession, data_dir: str, out_dir: str, top_n: int = 15) -> tuple[JobOutput, JobOutput]:
    """Scores every user, stores the scores, then the top users and summary statistics over them."""
    t = ShopTables(spark, data_dir)
    scores = customers.customer_lifetime_value(
        t.users, customers.user_purchase_stats(t.shop_orders), customers.user_engagement(t.sessions)
    )
    scored = store.commit_tables(os.path.join(out_dir, "scores"), {"scores": scores})
    stored = spark.read.parquet(store.table_path(os.path.join(out_dir, "scores"), scored, "scores"))
    version = store.commit_tables(
        os.path.join(out_dir, "reports"),
        {
            "top_clv_users": customers.top_clv_users(stored, top_n).coalesce(1),
            "clv_summary": stats.exact_summary(stored, "estimated_annual_clv").coalesce(1),
        },
    )
    return (
        JobOutput(os.path.join(out_dir, "scores"), scored, ["scores"]),
        JobOutput(os.path.join(out_dir, "reports"), version, ["top_clv_users", "clv_summary"]),
    )


def clv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lifetime value of every user; top 15 and summary statistics are stored beside the scores."""
    scores, _reports = run_clv(spark, data_dir, store_for(spark, "clv_job", data_dir, out_dir))
    return scores.read(spark, "scores")


# ---------------------------------------------------------------- document store


class DuplicateUsersError(ValueError):
    """Raised when the users to load repeat a ``user_id``."""


def _order_layout(orders: DataFrame) -> DataFrame:
    month = month_of(parse_time("timestamp"))
    return store.clustered(orders.withColumn("order_month", month), ["order_month", "user_id", "timestamp"])


def _session_layout(sessions: DataFrame) -> DataFrame:
    month = month_of(parse_time("start_time"))
    return store.clustered(sessions.withColumn("start_month", month), ["start_month", "user_id", "start_time"])


def load_documents(spark: SparkSession, data_dir: str, out_dir: str) -> JobOutput:
    """Replace-loads the five datasets, users with purchase summaries, laid out for lookups.

    Orders and visits are stored under month folders and sorted by user, so
    time-range reads prune folders and user reads skip row groups; two
    product indexes (order lines and viewed products, sorted by product)
    serve lookups by product. Fails before writing anything if a user id
    repeats.
    """
    t = ShopTables(spark, data_dir)
    users = t.users
    if not cleaning.duplicate_keys(users, ["user_id"]).isEmpty():
        raise DuplicateUsersError("user_id repeats in users; nothing was written")
    orders, sessions = conform(t.shop_orders, "shop_orders", nested=True), conform(t.sessions, "sessions", nested=True)
    lines_by_product = orders.select(
        "transaction_id", "user_id", "timestamp", F.explode("items.product_id").alias("product_id")
    ).where(F.col("product_id").isNotNull())
    views_by_product = sessions.select(
        "session_id", "user_id", "start_time", F.explode(F.array_distinct("viewed_products")).alias("product_id")
    ).where(F.col("product_id").isNotNull())
    tables = {
        "categories": conform(t.categories, "categories", nested=True).coalesce(1),
        "products": store.clustered(conform(t.products, "products", nested=True), ["category_id", "product_id"]),
        "users": store.clustered(customers.users_with_purchase_summary(users, customers.user_purchase_stats(orders)), ["user_id"]),
        "sessions": (_session_layout(sessions), lambda w: w.partitionBy("start_month")),
        "shop_orders": (_order_layout(orders), lambda w: w.partitionBy("order_month")),
        "order_lines_by_product": store.clustered(lines_by_product, ["product_id", "timestamp"]),
        "session_views_by_product": store.clustered(views_by_product, ["product_id", "start_time"]),
    }
    version = store.commit_tables(out_dir, tables)
    return JobOutput(out_dir, version, list(tables))


def stored_document(spark: SparkSession, out: JobOutput, name: str) -> DataFrame:
    """A stored dataset without its layout columns."""
    df = out.read(spark, name)
    return df.drop("order_month", "start_month")


def document_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace-loads the five datasets; returns the stored row counts and total stock."""
    out = load_documents(spark, data_dir, store_for(spark, "document_load_job", data_dir, out_dir))
    stored = {name: stored_document(spark, out, name) for name in EXPORT_TABLES}
    return quality.dataset_summary(stored, stored["products"])


def run_document_reports(spark: SparkSession, data_dir: str, out_dir: str, n: int = 10) -> JobOutput:
    """Stores the four document-store reports."""
    t = ShopTables(spark, data_dir)
    items = sales.transaction_items(t.shop_orders)
    summary = customers.users_with_purchase_summary(t.users, customers.user_purchase_stats(t.shop_orders))
    reports = {
        "most_purchased_products": sales.most_purchased_products(items, t.products, n).coalesce(1),
        "most_viewed_products": activity.most_viewed_products(t.sessions, t.products, n).coalesce(1),
        "revenue_by_category_month": sales.revenue_by_category_month(items, t.products, t.categories).coalesce(1),
        "spend_buckets": customers.spend_buckets(summary).coalesce(1),
    }
    version = store.commit_tables(out_dir, reports)
    return JobOutput(out_dir, version, list(reports))


def document_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four document-store reports; returns the most purchased products."""
    out = run_document_reports(spark, data_dir, store_for(spark, "document_reports_job", data_dir, out_dir))
    return out.read(spark, "most_purchased_products").orderBy(
        F.col("total_quantity_sold").desc_nulls_last(), "product_id"
    )


# ---------------------------------------------------------------- keyed store


def visit_index(sessions: DataFrame) -> DataFrame:
    """The visit index in key order: visits are ranged by key once, and each range finds the last write of its keys."""
    ranged = activity.user_sessions(sessions).repartitionByRange("row_key")
    return activity.latest_per_row_key(ranged).sortWithinPartitions("row_key")


def load_keyed_store(spark: SparkSession, data_dir: str, out_dir: str) -> JobOutput:
    """Stores the visit index (one row per key) and the daily product counters, each in key order."""
    t = ShopTables(spark, data_dir)
    metrics = activity.product_daily_metrics(t.sessions, t.shop_orders)
    version = store.commit_tables(
        out_dir,
        {
            "user_sessions": visit_index(t.sessions),
            "product_daily_metrics": store.clustered(metrics, ["row_key"]),
        },
    )
    return JobOutput(out_dir, version, ["user_sessions", "product_daily_metrics"])


def keyed_store_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the keyed tables; returns the stored visit index."""
    out = load_keyed_store(spark, data_dir, store_for(spark, "keyed_store", data_dir, out_dir))
    return out.read(spark, "user_sessions")


def keyed_lookup(
    spark: SparkSession,
    keyed_store: str,
    user_id: str = "user_000000007",
    n: int = 10,
    product_id: str = "prod_00013",
    start: str = "20260701",
    end: str = "20260801",
) -> tuple[DataFrame, DataFrame]:
    """A user's newest visits and one product's counters over a day range, read by key from the store."""
    version = store.latest_version(spark, keyed_store)
    if version is None:
        raise FileNotFoundError(f"no keyed store under {keyed_store}")
    index = spark.read.parquet(store.table_path(keyed_store, version, "user_sessions"))
    metrics = spark.read.parquet(store.table_path(keyed_store, version, "product_daily_metrics"))
    return (
        activity.recent_sessions(index, user_id, n),
        activity.product_metrics_range(metrics, product_id, start, end),
    )


def keyed_lookup_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, **params) -> DataFrame:
    """Lookups over the keyed store (loaded first when absent), stored in its folder ``lookups``; returns the user's newest visits."""
    keyed_store = store_for(spark, "keyed_store", data_dir, out_dir)
    if store.latest_version(spark, keyed_store) is None:
        load_keyed_store(spark, data_dir, keyed_store)
    recent, counters = keyed_lookup(spark, keyed_store, **params)
    answers = os.path.join(keyed_store, "lookups")
    version = store.commit_tables(answers, {"recent_sessions": recent.coalesce(1), "product_metrics_range": counters.coalesce(1)})
    return JobOutput(answers, version).read(spark, "recent_sessions").orderBy("rank")


# ---------------------------------------------------------------- chart data


def run_chart_data(spark: SparkSession, data_dir: str, out_dir: str, n: int = 10) -> JobOutput:
    """Stores the data behind the four shop charts."""
    t = ShopTables(spark, data_dir)
    items = sales.transaction_items(t.shop_orders)
    charts = {
        "top_categories": sales.top_categories(sales.revenue_by_category(items, t.products, t.categories), n).coalesce(1),
        "monthly_revenue": sales.monthly_revenue(t.shop_orders).coalesce(1),
        "spend_tiers": customers.spend_tiers(t.shop_orders).coalesce(1),
        "conversion_rate_by_device": activity.conversion_rate_by_device(t.sessions).coalesce(1),
    }
    version = store.commit_tables(out_dir, charts)
    return JobOutput(out_dir, version, list(charts))


def chart_data_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data of the four shop charts; returns buyers per spend tier."""
    out = run_chart_data(spark, data_dir, store_for(spark, "chart_data_job", data_dir, out_dir))
    return out.read(spark, "spend_tiers").orderBy("tier_order")


# ---------------------------------------------------------------- JSON export and ingest


def export_json(spark: SparkSession, data_dir: str, out_dir: str, max_records: int = 100_000) -> JobOutput:
    """Writes each dataset as JSON Lines files of at most ``max_records`` records, nested fields kept."""
    t = ShopTables(spark, data_dir)
    tables = {
        name: (conform(t[name], name, nested=True), json_io.json_lines_writer(max_records)) for name in EXPORT_TABLES
    }
    version = store.commit_tables(out_dir, tables, fmt="json")
    return JobOutput(out_dir, version, list(tables))


def export_report(spark: SparkSession, out: JobOutput) -> DataFrame:
    """Per exported table: ``row_count`` and ``max_file_rows``, read back from the files."""
    parts = []
    for name in out.tables:
        per_file = json_io.records_per_file(spark, store.table_path(out.store, out.version, name))
        parts.append(
            per_file.agg(
                F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.max("records"), F.lit(0)).cast("long").alias("max_file_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "max_file_rows")
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def dataset_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports the five datasets as JSON Lines; returns per-table record counts and the largest file."""
    out = export_json(spark, data_dir, store_for(spark, "dataset_export_job", data_dir, out_dir))
    return export_report(spark, out)


def read_exported(spark: SparkSession, out: JobOutput, name: str) -> DataFrame:
    """An exported table read back with its declared schema."""
    return spark.read.schema(TABLES[name]).json(store.table_path(out.store, out.version, name))


def ingest_json(
    spark: SparkSession, raw_dir: str, out_dir: str, datasets=EXPORT_TABLES, multiline_dir: str | None = None
) -> tuple[JobOutput, DataFrame]:
    """Reads every JSON file of each dataset under ``raw_dir/<dataset>`` with its declared schema.

    Files under ``multiline_dir/<dataset>`` hold one array or record each, written over many lines.
    Stores each dataset as a columnar table and its non-fitting records in
    ``<dataset>_quarantine``; returns where they went and a per-dataset count
    of records read and quarantined. ``ShopTables`` opens the stored tables.
    """
    tables, parsed_sets = {}, []
    for name in datasets:
        records = json_io.json_records(spark, os.path.join(raw_dir, name))
        if multiline_dir is not None:
            records = records.unionByName(json_io.json_records(spark, os.path.join(multiline_dir, name), multiline=True))
        # Kept rows and quarantined records come from one parse of the files.
        parsed = json_io.parse_flagged(records, TABLES[name])
        parsed_sets.append(parsed.persist(StorageLevel.MEMORY_AND_DISK))
        tables[name], tables[f"{name}_quarantine"] = json_io.split_flagged(parsed, TABLES[name])
    try:
        version = store.commit_tables(out_dir, tables)
    finally:
        for parsed in parsed_sets:
            parsed.unpersist()
    out = JobOutput(out_dir, version, list(tables))
    parts = []
    for name in datasets:
        marked = out.read(spark, name).select(F.lit(0).alias("bad")).unionByName(
            out.read(spark, f"{name}_quarantine").select(F.lit(1).alias("bad"))
        )
        parts.append(
            marked.agg(
                F.count(F.lit(1)).cast("long").alias("rows_read"),
                F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("rows_quarantined"),
            ).select(F.lit(name).alias("dataset"), "rows_read", "rows_quarantined")
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return out, report


def exports_to_reports(spark: SparkSession, raw_dir: str, out_dir: str, multiline_dir: str | None = None) -> DataFrame:
    """From raw JSON exports to stored tables and every standard report; returns each user's lifetime value.

    The datasets are ingested into the store ``tables``. The nightly batch, the SQL reports, the document load and the
    lifetime values then read that store alone, and each keeps its results in a folder of its own under ``out_dir``.
    """
    tables = os.path.join(out_dir, "tables")
    _tables, report = ingest_json(spark, raw_dir, tables, multiline_dir=multiline_dir)
    store.commit_tables(os.path.join(out_dir, "ingest_report"), {"ingest_report": report.coalesce(1)})
    run_shop_batch(spark, tables, os.path.join(out_dir, "shop_batch"))
    run_sql_reports(spark, tables, os.path.join(out_dir, "sql_reports"))
    load_documents(spark, tables, os.path.join(out_dir, "documents"))
    scores, _reports = run_clv(spark, tables, os.path.join(out_dir, "clv"))
    return scores.read(spark, "scores")


# ---------------------------------------------------------------- incremental merges


def upsert_purchase_summary(
    spark: SparkSession, state_dir: str, batch_orders: DataFrame, users: DataFrame, batch_id: str
) -> int:
    """Merges a batch of orders into the stored users-with-summary table, keyed by ``user_id``.

    Counts and totals add, the latest purchase takes the later time; users
    absent from the batch and batch rows of unknown users change nothing. A
    batch id that was already applied is skipped, and the merge commits a new
    version only when complete. Returns the committed version.
    """
    if store.is_applied(spark, state_dir, batch_id):
        return store.latest_version(spark, state_dir)
    state = store.read_committed(spark, state_dir)
    delta = customers.user_purchase_stats(batch_orders).select(
        "user_id",
        F.col("total_spent").alias("d_total"),
        F.col("order_count").alias("d_count"),
        F.col("last_purchase_date").alias("d_last"),
    )
    merged = state.join(delta, "user_id", "left").select(
        "user_id",
        "geo_data",
        "registration_date",
        "last_active",
        customers.purchase_summary_struct(
            F.col("purchase_summary.total_spent") + F.coalesce("d_total", F.lit(0)),
            F.col("purchase_summary.order_count") + F.coalesce("d_count", F.lit(0)),
            F.greatest("purchase_summary.last_purchase_date", "d_last"),
        ).alias("purchase_summary"),
    )
    return store.commit(store.clustered(merged, ["user_id"]), state_dir, batch_id=batch_id)


def merge_product_daily_metrics(spark: SparkSession, state_dir: str, batch_orders: DataFrame, batch_id: str) -> int:
    """Adds a batch of orders into the stored daily product counters, keyed by ``row_key``.

    Existing days gain the batch's units and revenue, new days are inserted
    with no views or cart adds. A batch id already applied is skipped.
    Returns the committed version.
    """
    if store.is_applied(spark, state_dir, batch_id):
        return store.latest_version(spark, state_dir)
    state = store.read_committed(spark, state_dir)
    delta = activity.sum_metrics(activity.order_contributions(batch_orders)).select(
        "row_key",
        F.col("product_id").alias("d_product"),
        F.col("date_key").alias("d_day"),
        F.col("purchases").alias("d_purchases"),
        F.col("revenue").alias("d_revenue"),
    )
    merged = state.join(delta, "row_key", "full_outer").select(
        "row_key",
        F.coalesce("product_id", "d_product").alias("product_id"),
        F.coalesce("date_key", "d_day").alias("date_key"),
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("cart_adds", F.lit(0)).cast("long").alias("cart_adds"),
        (F.coalesce("purchases", F.lit(0)) + F.coalesce("d_purchases", F.lit(0))).cast("long").alias("purchases"),
        (F.coalesce("revenue", F.lit(0)) + F.coalesce("d_revenue", F.lit(0))).cast("decimal(18,2)").alias("revenue"),
    )
    return store.commit(store.clustered(merged, ["row_key"]), state_dir, batch_id=batch_id)
