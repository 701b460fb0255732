"""Runnable jobs: each takes a session and a folder of source tables and returns a DataFrame.

Jobs that publish tables write under the shared checkpoint folder of the
session (``spark.checkpoint.dir``), in a warehouse named after the source
folder, and return what they wrote as it reads back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import analytics, approx, buyers, history, learning, quality, recommend, reports, star, wording
from marketlake.operators.checks import check_unique
from marketlake.operators.cleaning import CLEANERS
from marketlake.operators.curated import zip_centroid
from marketlake.operators.raw import land
from marketlake.plans import pipeline
from marketlake.plans.pipeline import Tables
from marketlake.plans.store import LayerStore
from marketlake.settings import work_root
from marketlake.sources.tables import HISTORY_FILES, SOURCE_FILES, SOURCE_SCHEMAS, read_source, read_table


def warehouse_root(spark: SparkSession, folder: str) -> str:
    """The warehouse folder for a source folder, under the session's shared checkpoint folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/warehouse-{tag}"


def _store(spark: SparkSession, folder: str) -> LayerStore:
    return LayerStore(spark, warehouse_root(spark, folder))


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, folder, name) for name in SOURCE_SCHEMAS}


# -- cleaners ----------------------------------------------------------------


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).processed("customers")


def clean_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).processed("geolocation")


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).processed("order_items")


def clean_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).processed("order_payments")


def clean_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).processed("order_reviews")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).processed("orders")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).processed("products")


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).processed("sellers")


def clean_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).processed("product_category_translation")


# -- curated -------------------------------------------------------------------


def orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, folder).publish_table("curated", "orders_enriched", Tables(spark, folder).orders_enriched)


def order_items_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, folder).publish_table("curated", "order_items_enriched", Tables(spark, folder).order_items_enriched)


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, folder).publish_table("curated", "customer_summary", Tables(spark, folder).customer_summary)


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, folder).publish_table("curated", "delivery_performance", Tables(spark, folder).delivery_performance)


# -- star schema ---------------------------------------------------------------


def _publish_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    built = getattr(Tables(spark, folder), name)
    return _store(spark, folder).publish_table("warehouse", name, built, lambda dim: pipeline.verify_dimension(name, dim))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_dimension(spark, folder, "dim_date")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_dimension(spark, folder, "dim_customer")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_dimension(spark, folder, "dim_product")


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_dimension(spark, folder, "dim_seller")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _store(spark, folder).publish_table("warehouse", "fact_sales", t.fact_sales(), lambda fact: pipeline.verify_fact(fact, t.dims()))


# -- reports -------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(Tables(spark, folder).sales_lines)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories(Tables(spark, folder).sales_lines)


def review_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.review_distribution(Tables(spark, folder).sales_lines)


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_states(Tables(spark, folder).sales_lines)


# -- checks --------------------------------------------------------------------


def dimension_unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys held by more than one candidate dimension row, before any key is assigned."""
    t = Tables(spark, folder)
    parts = [
        check_unique(star.date_candidates(t.orders_enriched), "full_date", "dim_date"),
        check_unique(star.customer_candidates(t.orders_enriched), "customer_id", "dim_customer"),
        check_unique(star.product_candidates(t.order_items_enriched), "product_id", "dim_product"),
        check_unique(star.seller_candidates(t.order_items_enriched), "seller_id", "dim_seller"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return star.fact_key_violations(t.fact_rows(), t.dims())


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    # The rows are not numbered for this: a sale_id is a count of rows and never NULL.
    return pipeline.required_column_nulls({**t.dims(), "fact_sales": t.fact_rows().withColumn("sale_id", F.lit(0))})


# -- layer builds --------------------------------------------------------------


def raw_zone_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the nine sources into the raw layer and return the published raw rows."""
    store = _store(spark, folder)
    counts = pipeline.raw_zone_build(spark, _sources(spark, folder), store)
    run = store.current_run("raw")
    frames = [store.read("raw", table, run) for table, _ in counts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def processed_zone_build(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    pipeline.raw_zone_build(spark, _sources(spark, folder), store)
    return spark.createDataFrame(pipeline.processed_zone_build(store), pipeline.COUNT_SCHEMA)


def curated_zone_build(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    pipeline.raw_zone_build(spark, _sources(spark, folder), store)
    pipeline.processed_zone_build(store)
    return spark.createDataFrame(pipeline.curated_zone_build(store), pipeline.COUNT_SCHEMA)


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    pipeline.raw_zone_build(spark, _sources(spark, folder), store)
    pipeline.processed_zone_build(store)
    pipeline.curated_zone_build(store)
    return spark.createDataFrame(pipeline.star_schema_build(store), pipeline.COUNT_SCHEMA)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.warehouse_refresh(spark, folder, warehouse_root(spark, folder))


def run_dashboard_reports(store: LayerStore) -> DataFrame:
    """Run the four reports in one pass over one published warehouse version and publish their tables."""
    run = store.current_run("warehouse")
    lines = reports.published_lines(*[store.read("warehouse", name, run) for name in ("fact_sales", "dim_date", "dim_customer", "dim_product")])
    run_id, results = store.new_run_id(), reports.all_reports(lines)
    for name, df in results.items():
        store.write("reports", run_id, name, df)
    store.publish("reports", run_id, list(results), {"warehouse": run})
    rows = [(name, store.count("reports", run_id, name)) for name in results]
    return store.spark.createDataFrame(rows, "report_name string, row_count bigint")


def dashboard_reports(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    pipeline.warehouse_refresh(spark, folder, store.root)
    return run_dashboard_reports(store)


def latest_published(spark: SparkSession, folder: str, layer: str, table: str) -> DataFrame:
    """A table of the newest published version of a layer of this folder's warehouse."""
    return _store(spark, folder).read(layer, table)


# -- analyses ------------------------------------------------------------------


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.seller_scorecard(t.processed("order_items"), t.processed("orders"), t.processed("order_reviews"))


def seller_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    p = Tables(spark, folder).processed
    return analytics.seller_monthly_scorecard(p("order_items"), p("orders"), p("order_reviews"))


def freight_per_kg_by_route(spark: SparkSession, folder: str) -> DataFrame:
    p = Tables(spark, folder).processed
    return analytics.freight_per_kg_by_route(p("order_items"), p("products"), p("sellers"), p("orders"), p("customers"))


def fact_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.fact_revenue_reconciliation(t.processed("order_items"), t.sales_lines)


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.category_monthly_revenue(t.order_items_enriched, t.orders_enriched)


def state_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.state_monthly_revenue(t.order_items_enriched, t.orders_enriched)


def payment_type_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.payment_type_mix_monthly(t.processed("order_payments"), t.processed("orders"))


def installment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.installment_distribution(Tables(spark, folder).processed("order_payments"))


def delivery_delay_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.delivery_delay_by_state(t.processed("orders"), t.processed("customers"))


def seller_customer_state_flows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.seller_customer_state_flows(t.order_items_enriched, t.orders_enriched)


def freight_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.freight_share_by_category(Tables(spark, folder).order_items_enriched)


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.review_score_by_delay(t.processed("orders"), t.processed("order_reviews"))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_customers(Tables(spark, folder).orders_enriched)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_cohort_retention(Tables(spark, folder).orders_enriched)


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_status_funnel(Tables(spark, folder).processed("orders"))


def cumulative_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cumulative_monthly_revenue(monthly_revenue(spark, folder))


def category_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_revenue_growth(category_monthly_revenue(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_customers(Tables(spark, folder).orders_enriched)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products(Tables(spark, folder).order_items_enriched)


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.seller_customer_distance(
        t.order_items_enriched, t.orders_enriched, t.processed("sellers"), zip_centroid(t.processed("geolocation"))
    )


def estimated_vs_actual_delivery_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.estimated_vs_actual_delivery_monthly(Tables(spark, folder).processed("orders"))


def seller_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.seller_daily_sales(t.processed("order_items"), t.processed("orders"))


def category_pairs_in_orders(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_pairs_in_orders(Tables(spark, folder).order_items_enriched)


def review_response_hours(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.review_response_hours(Tables(spark, folder).processed("order_reviews"))


def category_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.category_review_scores(t.order_items_enriched, t.processed("order_reviews"))


def seller_delivery_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analytics.seller_delivery_punctuality(t.processed("order_items"), t.processed("orders"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.customer_rfm_scores(Tables(spark, folder).orders_enriched)


def customer_repeat_interval(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return buyers.customer_repeat_interval(t.processed("orders"), t.processed("customers"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    p = Tables(spark, folder).processed
    return recommend.product_recommendations(p("order_items"), p("orders"), p("customers"))


def review_complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    return wording.review_complaint_words(Tables(spark, folder).processed("order_reviews"))


# -- data quality ----------------------------------------------------------------


def _given_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = list(SOURCE_FILES.values()) + list(HISTORY_FILES)
    return {name: read_table(spark, folder, name) for name in names}


def source_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_null_profile(_given_tables(spark, folder))


def source_duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_duplicate_summary(_given_tables(spark, folder))


def rejected_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected source row with its reason to a quarantine table; count them per table and reason."""
    store = _store(spark, folder)
    frames = [
        quality.rejected_rows(read_source(spark, folder, name), name, file_name)
        for name, file_name in SOURCE_FILES.items()
    ]
    rejected = frames[0]
    for f in frames[1:]:
        rejected = rejected.unionByName(f)
    run_id = store.new_run_id()
    store.write("quarantine", run_id, "rejected_rows", rejected)
    store.publish("quarantine", run_id, ["rejected_rows"])
    return quality.rejected_counts(store.read("quarantine", "rejected_rows", run_id))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.orphan_references({name: t.processed(name) for name in SOURCE_SCHEMAS})


def review_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return quality.review_id_reuse(Tables(spark, folder).processed("order_reviews"))


def customer_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_id_conflicts(Tables(spark, folder).processed("customers"))


def payment_item_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.payment_item_reconciliation(
        t.processed("orders"), t.processed("order_items"), t.processed("order_payments")
    )


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.zip_centroids(Tables(spark, folder).processed("geolocation"))


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.untranslated_categories(
        t.processed("products"), t.processed("product_category_translation"), t.processed("order_items")
    )


def city_spelling_map(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of cities over the geolocation points, customers and sellers."""
    p = Tables(spark, folder).processed
    places = p("geolocation").select("state", "city")
    for name in ("customer", "seller"):
        places = places.union(p(f"{name}s").select(f"{name}_state", f"{name}_city"))
    return wording.city_spelling_map(places)


# -- history -------------------------------------------------------------------


def order_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return history.order_latest_state(read_table(spark, folder, "order_status_log"))


def order_change_versions(spark: SparkSession, folder: str) -> DataFrame:
    return history.change_versions(read_table(spark, folder, "order_status_log"))


def customer_scd2_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the batch of customer moves and publish the new dimension as a new snapshot."""
    store = _store(spark, folder)
    new_dim = history.scd2_apply(
        read_table(spark, folder, "customer_versions"), read_table(spark, folder, "customer_moves")
    )
    return store.publish_table("history", "customer_versions", new_dim)


def product_scd2_apply(
    spark: SparkSession, folder: str, first_load="2025-01-01 00:00:00", second_load="2025-02-01 00:00:00"
) -> DataFrame:
    """Publish the history of products over two loads of their table."""
    reload = spark.read.schema(SOURCE_SCHEMAS["products"]).parquet(f"{folder.rstrip('/')}/products_reload.parquet")
    versions = history.apply_product_load(None, Tables(spark, folder).processed("products"), first_load)
    versions = history.apply_product_load(versions, CLEANERS["products"](land(reload, second_load)), second_load)
    return _store(spark, folder).publish_table("history", "product_versions", versions)


def customer_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history.snapshot_as_of(read_table(spark, folder, "customer_versions"))


def customer_version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    new_dim = history.scd2_apply(
        read_table(spark, folder, "customer_versions"), read_table(spark, folder, "customer_moves")
    )
    return history.version_problems(new_dim)


def order_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history.order_customer_as_of(
        read_table(spark, folder, "order_status_log"), read_table(spark, folder, "customer_versions")
    )


# -- approximate -----------------------------------------------------------------


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monthly_buyers(Tables(spark, folder).orders_enriched)


def approx_delivery_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx.approx_delivery_hours_quantiles(t.processed("orders"), t.processed("customers"))


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_sellers(Tables(spark, folder).processed("order_items"))


# -- models --------------------------------------------------------------------


def low_review_model(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    model_path = f"{warehouse_root(spark, folder)}/models/low_review"
    return learning.low_review_scores(
        t.processed("orders"), t.processed("order_reviews"), t.processed("order_items"), model_path
    )


def zip_region_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return learning.zip_region_clusters(quality.zip_centroids(Tables(spark, folder).processed("geolocation")))


def category_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.category_revenue_forecast(category_monthly_revenue(spark, folder))


# -- files and databases -------------------------------------------------------


def warehouse_jdbc_export(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the five warehouse tables in the database named by the environment; rows written and read."""
    from marketlake.sources.jdbc import export_tables

    t = Tables(spark, folder)
    tables = {**t.dims(), "fact_sales": t.fact_sales()}
    keys = {name: star.DIMENSION_KEYS[name][1] for name in star.DIMENSION_KEYS}
    keys["fact_sales"] = "sale_id"
    return export_tables(spark, tables, keys)


def fact_sales_from_database(spark: SparkSession, partitions: int = 8) -> DataFrame:
    """Read the exported fact back from the database in parallel sale_id ranges, with the fact's types."""
    from marketlake.sources.jdbc import connection_from_env, read_in_ranges

    url, props = connection_from_env()
    return read_in_ranges(spark, url, "fact_sales", "sale_id", partitions, props, star.FACT_SCHEMA)


# -- change log tables -----------------------------------------------------------


def append_to_change_log(log_path: str, batch: DataFrame) -> None:
    """Append a batch of full row images (inserts, updates, tombstones) to the change-log table.

    Existing files are never rewritten; a batch is one more set of files.
    """
    batch.select(*history.LOG_COLUMNS).write.mode("append").parquet(log_path)


def merge_order_snapshot(path: str, batch: DataFrame) -> None:
    """Upsert a batch of changes into the order snapshot, a table of the newest rows of orders.

    Only the batch's own newest row of each order is written, tombstones
    included, and :func:`order_snapshot` reads the newest of those it finds.
    So a late, older row can't revive a deleted order, and the same batch
    again changes nothing.
    """
    history.newest_rows(batch).select(*history.LOG_COLUMNS).write.mode("append").parquet(path)


def order_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest live row of each order of a snapshot."""
    return history.order_latest_state(spark.read.parquet(path))


def compact_order_snapshot(spark: SparkSession, path: str, target: str) -> None:
    """Write a snapshot anew with one row per order, for readers after many batches."""
    merge_order_snapshot(target, spark.read.parquet(path))
