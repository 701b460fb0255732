"""Checks that find real violations, and what is published when one fails."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.operators import history, star
from marketlake.operators.quality import duplicate_summary
from marketlake.plans import pipeline
from marketlake.plans.store import LayerStore


def new_store(spark, **options) -> LayerStore:
    return LayerStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shop", **options)


def test_version_problems_are_found(spark):
    d = lambda day: dt.datetime(2024, 1, day)
    rows = [
        (1, d(1), d(3), False), (1, d(4), None, True),  # a gap
        (2, d(1), d(5), False), (2, d(4), None, True),  # an overlap
        (3, d(1), None, False),  # open, not current
        (4, d(2), d(2), False), (4, d(2), None, True),  # an empty range, and two versions with one start
        (5, d(1), d(2), False), (5, d(2), None, True),  # sound
    ]
    found = history.version_problems(spark.createDataFrame(rows, "customer_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"))
    assert {tuple(r) for r in found.collect()} == {(1, "gap_or_overlap"), (2, "gap_or_overlap"), (3, "bad_current"), (4, "bad_range"), (4, "duplicate_start")}


def test_tables_published_alone_do_not_hide_each_other(spark):
    store = new_store(spark)
    store.publish_table("history", "product_versions", spark.range(3))
    store.publish_table("history", "customer_versions", spark.range(1))
    assert store.read("history.product_versions", "product_versions").count() == 3


def test_warehouses_have_their_own_databases(spark):
    one, two = new_store(spark), new_store(spark)
    one.publish_table("curated", "t", spark.range(1))
    two.publish_table("curated", "t", spark.range(5))
    assert [spark.table(f"{s.current_database('curated.t')}.t").count() for s in (one, two)] == [1, 5]


def test_a_table_published_alone_leaves_the_layer_as_it_is(spark):
    """Customer 1 has key 1 in the layer; a later table of customers alone gives key 1 to another."""
    store = new_store(spark)
    run = store.new_run_id()
    customers = spark.createDataFrame([(1, "one"), (2, "two")], "sk long, name string")
    store.write("warehouse", run, "customers", customers)
    store.write("warehouse", run, "sales", spark.createDataFrame([(1, 10), (2, 20), (1, 30)], "sk long, price long"), pieces="price % 3")
    store.publish("warehouse", run, ["customers", "sales"])
    database = store.current_database("warehouse")
    renumbered = spark.createDataFrame([(1, "zero"), (2, "one"), (3, "two")], "sk long, name string")
    store.publish_table("warehouse", "customers", renumbered)
    assert store.current_database("warehouse") == database == store.database("warehouse", store.current_run("warehouse"))
    joined = spark.sql(f"SELECT name, price FROM {database}.sales JOIN {database}.customers USING (sk)")
    assert sorted(map(tuple, joined.collect())) == [("one", 10), ("one", 30), ("two", 20)]
    for table in ("customers", "sales"):
        by_name = spark.table(f"{database}.{table}")
        assert by_name.columns == store.read("warehouse", table).columns
        assert by_name.exceptAll(store.read("warehouse", table)).isEmpty()
    assert spark.table(f"{store.current_database('warehouse.customers')}.customers").count() == 3


def test_a_version_names_folders_of_an_earlier_one(spark):
    store = new_store(spark)
    rows = spark.range(10).withColumn("v", F.col("id") * 2)
    store.write("curated", "r1", "t", rows, pieces="id % 5")
    store.publish("curated", "r1", ["t"])
    held = store.folders_with("curated", "r1", "t", spark.createDataFrame([(3,), (99,)], "id long"))
    assert len(held) == 1 and len(store.folders("curated", "r1", "t")) == 5
    store.write("curated", "r2", "t", rows.where("id = 3"), keep=[f for f in store.folders("curated", "r1", "t") if f not in held])
    store.publish("curated", "r2", ["t"])
    again = LayerStore(spark, store.root)
    for found in (again.read("curated", "t"), spark.table(f"{again.current_database('curated')}.t")):
        assert sorted(r.id for r in found.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 9]
    assert again.read("curated", "t", "r1").count() == 10
    store.write("curated", "r3", "t", rows.limit(0), pieces="id % 5")
    assert store.read_run("curated", "r3", "t").columns == ["id", "v"]


def test_pieces_are_written_by_the_tasks_that_hold_their_rows(spark):
    """No further shuffle gathers a piece's rows, and files are compressed well."""
    store = new_store(spark)
    store.write("curated", "r1", "t", spark.range(0, 1000, 1, 4), pieces="id % 2")
    files = [file.removeprefix("file://") for file in store.read_run("curated", "r1", "t").inputFiles()]
    assert len(files) == 4 * 2
    assert {pq.read_metadata(file).row_group(0).column(0).compression for file in files} == {"ZSTD"}


def test_a_catalog_that_fails_is_an_error(spark, monkeypatch):
    store = new_store(spark)
    monkeypatch.setattr(LayerStore, "database", lambda self, layer, run_id=None: "no`name")
    with pytest.raises(Exception):
        store.publish_table("curated", "t", spark.range(1))
    with pytest.raises(LookupError):
        store.current_run("curated.t")


def test_layers_remember_what_they_were_built_from(spark):
    store = new_store(spark, register_catalog=False)
    store.write("curated", "r1", "t", spark.range(1))
    store.publish("curated", "r1", ["t"], {"processed": "r0"})
    assert store.built_from("curated") == {"processed": "r0"}


def test_keys_do_not_follow_the_settings(spark, sf0001):
    """Two builds under other shuffle and split settings give the same warehouse."""
    found = []
    for shuffle, split in (("4", "128m"), ("7", "64k")):
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            store = new_store(spark, register_catalog=False)
            pipeline.warehouse_refresh(spark, sf0001, store.root)
            tables = [("warehouse", t) for t in pipeline.WAREHOUSE_TABLES] + [("raw", "raw_orders"), ("raw", "raw_order_items")]
            found.append({t: sorted(map(str, store.read(layer, t).collect())) for layer, t in tables})
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1]


def test_an_empty_table_has_no_rows(spark):
    assert duplicate_summary(spark.range(0), "t").first().row_count == 0


def test_dimension_keys_of_reports_are_natural(spark):
    rows = spark.createDataFrame([("c1", "x", "SP", "1")], "customer_id string, customer_city string, customer_state string, zip_code_prefix string")
    assert star.dim_customer(rows, numbered=False).first().customer_sk == "c1"
