"""The layered refresh: sources -> raw -> processed -> curated -> warehouse.

:class:`Tables` derives every layer lazily from a folder of source tables,
for jobs that need a table without publishing anything.  The ``*_build``
functions write and publish whole layers through a :class:`LayerStore`:
every table of a layer is written first, checks run on the written tables,
and only then is the layer published, so a failure keeps the previous
version and readers never see a mix of two runs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.operators import cleaning, curated, reports, star
from marketlake.operators.checks import CheckFailed, check_not_null, check_unique, require_none, require_zero_nulls
from marketlake.operators.raw import land, raw_envelope, unpack_payload
from marketlake.plans.store import LayerStore
from marketlake.sources.tables import SOURCE_SCHEMAS, read_source

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
LAYER_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)

CURATED_TABLES = ("orders_enriched", "order_items_enriched", "customer_summary", "delivery_performance")
WAREHOUSE_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_seller", "fact_sales")

# Columns that must never be NULL, per warehouse table.
REQUIRED_COLUMNS = {
    "dim_date": (
        "date_id",
        "full_date",
        "year",
        "quarter",
        "month",
        "month_name",
        "week",
        "day",
        "day_name",
        "is_weekend",
    ),
    "dim_customer": ("customer_sk", "customer_id"),
    "dim_product": ("product_sk", "product_id"),
    "dim_seller": ("seller_sk", "seller_id"),
    "fact_sales": ("sale_id", "order_id", "order_item_id"),
}


# Large tables are written in pieces, so that a load of new rows leaves most of them as they are:
# by month where new rows belong to recent months, else by a hash of the order.
PIECES = {
    "orders_enriched": "date_format(order_purchase_timestamp, 'yyyyMM')",
    "order_items_enriched": "pmod(xxhash64(order_id), 32)",
    "customer_summary": "date_format(last_order_date, 'yyyyMM')",
    "delivery_performance": "date_format(order_purchase_timestamp, 'yyyyMM')",
    "fact_sales": "floor(date_id / 31)",  # ids follow the dates
}


class Tables:
    """Every layer derived lazily from the source tables of one folder.

    Cleaners read the sources as landed (the JSON round trip of the raw zone
    gives back the same rows), so analyses skip it.
    """

    def __init__(self, spark: SparkSession, folder: str, loaded_at=None):
        self.spark = spark
        self.folder = folder
        self.loaded_at = loaded_at
        self._processed: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    def processed(self, name: str) -> DataFrame:
        if name not in self._processed:
            self._processed[name] = cleaning.CLEANERS[name](land(self.source(name), self.loaded_at))
        return self._processed[name]

    @cached_property
    def orders_enriched(self) -> DataFrame:
        p = self.processed
        return curated.orders_enriched(p("orders"), p("customers"), p("order_payments"))

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        p = self.processed
        return curated.order_items_enriched(
            p("order_items"), p("products"), p("product_category_translation"), p("sellers")
        )

    @cached_property
    def customer_summary(self) -> DataFrame:
        p = self.processed
        return curated.customer_summary(p("customers"), p("geolocation"), p("orders"), p("order_payments"))

    @cached_property
    def delivery_performance(self) -> DataFrame:
        p = self.processed
        return curated.delivery_performance(p("orders"), p("customers"), p("order_reviews"))

    # The dimensions and the fact all read the two enriched tables; they are
    # checkpointed once to the shared checkpoint folder so that the star schema
    # reads them instead of recomputing their joins for every dimension.
    @cached_property
    def star_orders(self) -> DataFrame:
        return self.orders_enriched.checkpoint(eager=True)

    @cached_property
    def star_items(self) -> DataFrame:
        return self.order_items_enriched.checkpoint(eager=True)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.star_orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.star_orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.star_items)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return star.dim_seller(self.star_items)

    def prepare_star(self) -> None:
        """Checkpoint the two enriched tables, then number the four dimensions, each step as concurrent jobs."""
        run_together({"orders": lambda: self.star_orders, "items": lambda: self.star_items})
        run_together(
            {
                "dim_date": lambda: self.dim_date,
                "dim_customer": lambda: self.dim_customer,
                "dim_product": lambda: self.dim_product,
                "dim_seller": lambda: self.dim_seller,
            }
        )

    def dims(self) -> dict[str, DataFrame]:
        self.prepare_star()
        return {
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_seller": self.dim_seller,
        }

    @cached_property
    def sales_lines(self) -> DataFrame:
        """The lines of the sales fact for a report, without building the star schema."""
        return reports.source_lines({name: self.processed(name) for name in SOURCE_SCHEMAS})

    def _fact(self, build: Callable[..., DataFrame]) -> DataFrame:
        return build(self.star_items, self.star_orders, *self.dims().values(), self.processed("order_reviews"))

    def fact_rows(self) -> DataFrame:
        """The fact without ``sale_id``, for checks that don't need the rows numbered."""
        return self._fact(star.fact_rows)

    def fact_sales(self) -> DataFrame:
        return self._fact(star.fact_sales)


def run_together(tasks: dict[str, Callable[[], object]], threads: int = 4) -> dict[str, object]:
    """Run independent Spark jobs from a few driver threads so their tasks share the cluster.

    Every task runs to completion; the first error is raised afterwards, so
    a caller publishes only when all of them succeeded.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        results, errors = {}, []
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results


def _write_and_count(store: LayerStore, layer: str, run_id: str, tables: dict[str, Callable[[], DataFrame]]):
    def task(name: str, build: Callable[[], DataFrame]) -> Callable[[], int]:
        def run() -> int:
            store.write(layer, run_id, name, build(), PIECES.get(name))
            return store.count(layer, run_id, name)

        return run

    counts = run_together({name: task(name, build) for name, build in tables.items()})
    return [(name, counts[name]) for name in tables]


def raw_zone_build(
    spark: SparkSession, sources: dict[str, DataFrame], store: LayerStore, loaded_at=None
) -> list[tuple[str, int]]:
    """Land each source as ``raw_<name>`` and publish the raw layer; returns rows per table."""
    run_id = store.new_run_id()
    builders = {f"raw_{name}": (lambda df=df, name=name: raw_envelope(df, name, loaded_at)) for name, df in sources.items()}
    counts = _write_and_count(store, "raw", run_id, builders)
    store.publish("raw", run_id, [t for t, _ in counts])
    return counts


def processed_zone_build(store: LayerStore) -> list[tuple[str, int]]:
    """Clean every published raw table into the processed layer, publishing all nine or none."""
    raw_run = store.current_run("raw")
    run_id = store.new_run_id()
    builders = {
        name: (
            lambda name=name, schema=schema: cleaning.CLEANERS[name](
                unpack_payload(store.read("raw", f"raw_{name}", raw_run), schema)
            )
        )
        for name, schema in SOURCE_SCHEMAS.items()
    }
    counts = _write_and_count(store, "processed", run_id, builders)
    store.publish("processed", run_id, [t for t, _ in counts], {"raw": raw_run})
    return counts


def curated_zone_build(store: LayerStore) -> list[tuple[str, int]]:
    """Build the four curated tables from the published processed layer and publish them together."""
    run = store.current_run("processed")

    def p(name: str) -> DataFrame:
        return store.read("processed", name, run)

    tables = {
        "orders_enriched": lambda: curated.orders_enriched(p("orders"), p("customers"), p("order_payments")),
        "order_items_enriched": lambda: curated.order_items_enriched(
            p("order_items"), p("products"), p("product_category_translation"), p("sellers")
        ),
        "customer_summary": lambda: curated.customer_summary(
            p("customers"), p("geolocation"), p("orders"), p("order_payments")
        ),
        "delivery_performance": lambda: curated.delivery_performance(p("orders"), p("customers"), p("order_reviews")),
    }
    run_id = store.new_run_id()
    counts = _write_and_count(store, "curated", run_id, tables)
    store.publish("curated", run_id, [t for t, _ in counts], {"processed": run})
    return counts


def star_schema_build(store: LayerStore) -> list[tuple[str, int]]:
    """Build, check and publish the four dimensions and the fact from the published curated layer.

    Dimensions are written first and the fact is built from the written
    dimensions, so its keys match them.  Not-NULL, uniqueness and reference
    checks run on the written tables; any violation raises
    :class:`CheckFailed` and nothing is published.
    """
    cur = store.current_run("curated")
    proc = store.built_from("curated")["processed"]
    orders_e = store.read("curated", "orders_enriched", cur)
    items_e = store.read("curated", "order_items_enriched", cur)
    reviews = store.read("processed", "order_reviews", proc)
    run_id = store.new_run_id()
    builders = {
        "dim_date": lambda: star.dim_date(orders_e),
        "dim_customer": lambda: star.dim_customer(orders_e),
        "dim_product": lambda: star.dim_product(items_e),
        "dim_seller": lambda: star.dim_seller(items_e),
    }
    _write_and_count(store, "warehouse", run_id, builders)
    dims = {name: store.read_run("warehouse", run_id, name) for name in builders}
    fact = star.fact_sales(
        items_e, orders_e, dims["dim_date"], dims["dim_customer"], dims["dim_product"], dims["dim_seller"], reviews
    )
    store.write("warehouse", run_id, "fact_sales", fact, PIECES["fact_sales"])
    written = {name: store.read_run("warehouse", run_id, name) for name in WAREHOUSE_TABLES}
    verify_warehouse(written)
    counts = [(name, written[name].count()) for name in WAREHOUSE_TABLES]
    store.publish("warehouse", run_id, list(WAREHOUSE_TABLES), {"curated": cur, "processed": proc})
    return counts


def required_column_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required warehouse column, zero counts included."""
    out = None
    for name, cols in REQUIRED_COLUMNS.items():
        part = check_not_null(tables[name], cols, name)
        out = part if out is None else out.unionByName(part)
    return out


def verify_dimension(name: str, dim: DataFrame) -> None:
    """Raise :class:`CheckFailed` unless a dimension's required columns are set and both of its keys unique."""
    require_zero_nulls(check_not_null(dim, REQUIRED_COLUMNS[name], name), "required column is NULL")
    for key in star.DIMENSION_KEYS[name]:
        require_none(check_unique(dim, key, name), f"{name}: repeated {key}")


def verify_fact(fact: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Raise :class:`CheckFailed` unless the fact's required columns are set and its keys exist in the dimensions."""
    require_zero_nulls(check_not_null(fact, REQUIRED_COLUMNS["fact_sales"], "fact_sales"), "required column is NULL")
    require_none(star.fact_key_violations(fact, dims), "fact key without dimension row")


def verify_warehouse(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`CheckFailed` unless the warehouse passes every not-NULL, uniqueness and reference check.

    The checks are independent jobs and run together.
    """
    checks: dict[str, Callable[[], None]] = {
        "not_null": lambda: require_zero_nulls(required_column_nulls(tables), "required column is NULL")
    }
    for name, (natural, surrogate) in star.DIMENSION_KEYS.items():
        for key in (natural, surrogate):
            checks[f"{name}.{key}"] = (
                lambda name=name, key=key: require_none(check_unique(tables[name], key, name), f"{name}: repeated {key}")
            )
    checks["fact_sales.sale_id"] = lambda: require_none(
        check_unique(tables["fact_sales"], "sale_id", "fact_sales"), "fact_sales: repeated sale_id"
    )
    dims = {name: tables[name] for name in star.DIMENSION_KEYS}
    checks["references"] = lambda: require_none(
        star.fact_key_violations(tables["fact_sales"], dims), "fact key without dimension row"
    )
    run_together(checks)


def warehouse_refresh(spark: SparkSession, folder: str, root: str, loaded_at=None) -> DataFrame:
    """Rebuild every layer from the source tables in ``folder`` into ``root``; rows written per table.

    Errors propagate.  Each layer is published only after it is complete, so
    a rerun after a failure starts from the sources and gives the
    uninterrupted result.
    """
    store = LayerStore(spark, root)
    sources = {name: read_source(spark, folder, name) for name in SOURCE_SCHEMAS}
    rows = [("raw", t, n) for t, n in raw_zone_build(spark, sources, store, loaded_at)]
    rows += [("processed", t, n) for t, n in processed_zone_build(store)]
    rows += [("curated", t, n) for t, n in curated_zone_build(store)]
    rows += [("warehouse", t, n) for t, n in star_schema_build(store)]
    return spark.createDataFrame(rows, LAYER_COUNT_SCHEMA)


# SQL over the source tables stating the row counts each build reports.
def _counts_sql(layer: str | None, tables: dict[str, str]) -> str:
    prefix = f"'{layer}' AS layer, " if layer else ""
    return "\nUNION ALL\n".join(
        f"SELECT {prefix}'{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {rel}"
        for name, rel in tables.items()
    )


_PROCESSED_RELATIONS = {
    "customers": "c_customers",
    "geolocation": "c_geolocation",
    "order_items": "c_order_items",
    "order_payments": "c_order_payments",
    "order_reviews": "c_order_reviews",
    "orders": "c_orders",
    "products": "c_products",
    "sellers": "c_sellers",
    "product_category_translation": "c_translation",
}
_RAW_RELATIONS = {
    f"raw_{name}": file_name
    for name, file_name in {
        "customers": "customers",
        "geolocation": "geolocation",
        "order_items": "order_items",
        "order_payments": "order_payments",
        "order_reviews": "order_reviews",
        "orders": "shop_orders",
        "products": "products",
        "sellers": "sellers",
        "product_category_translation": "category_translation",
    }.items()
}
_CURATED_RELATIONS = {name: name for name in CURATED_TABLES}
_WAREHOUSE_RELATIONS = {
    "dim_date": "(SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) FROM orders_enriched "
    "WHERE order_purchase_timestamp IS NOT NULL)",
    "dim_customer": "(SELECT DISTINCT customer_id, customer_city, customer_state, zip_code_prefix FROM orders_enriched)",
    "dim_product": "(SELECT DISTINCT product_id, product_category_name, product_category_en, product_weight_g, "
    "product_length_cm, product_height_cm, product_width_cm FROM order_items_enriched WHERE product_id IS NOT NULL)",
    "dim_seller": "(SELECT DISTINCT seller_id, seller_city, seller_state FROM order_items_enriched "
    "WHERE seller_id IS NOT NULL)",
    "fact_sales": "fact",
}


def _warehouse_sql(body: str) -> str:
    from marketlake.operators.curated import curated_sql
    from marketlake.operators.reports import FACT_BY_NATURAL_KEY_SQL

    return curated_sql(f", fact AS ({FACT_BY_NATURAL_KEY_SQL})\n{body}")


PROCESSED_ZONE_BUILD_SQL = _warehouse_sql(_counts_sql(None, _PROCESSED_RELATIONS))
CURATED_ZONE_BUILD_SQL = _warehouse_sql(_counts_sql(None, _CURATED_RELATIONS))
STAR_SCHEMA_BUILD_SQL = _warehouse_sql(_counts_sql(None, _WAREHOUSE_RELATIONS))
WAREHOUSE_REFRESH_SQL = _warehouse_sql(
    "\nUNION ALL\n".join(
        [
            _counts_sql("raw", _RAW_RELATIONS),
            _counts_sql("processed", _PROCESSED_RELATIONS),
            _counts_sql("curated", _CURATED_RELATIONS),
            _counts_sql("warehouse", _WAREHOUSE_RELATIONS),
        ]
    )
)


__all__ = [
    "CheckFailed",
    "Tables",
    "curated_zone_build",
    "processed_zone_build",
    "raw_zone_build",
    "required_column_nulls",
    "star_schema_build",
    "verify_warehouse",
    "warehouse_refresh",
]
