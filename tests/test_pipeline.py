"""Invariants of the layered refresh: reruns, failures and the raw round trip."""

from __future__ import annotations

import tempfile

import pytest

from marketlake.operators.raw import unpack_payload
from marketlake.plans import pipeline
from marketlake.plans.pipeline import WAREHOUSE_TABLES
from marketlake.plans.store import LayerStore
from marketlake.sources.tables import SOURCE_SCHEMAS, read_source


def _root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_refreshes_write_identical_tables(spark, sf0001):
    first, second = _root(), _root()
    c1 = sorted(map(tuple, pipeline.warehouse_refresh(spark, sf0001, first, "2025-01-01 00:00:00").collect()))
    c2 = sorted(map(tuple, pipeline.warehouse_refresh(spark, sf0001, second, "2025-01-01 00:00:00").collect()))
    assert c1 == c2
    s1, s2 = LayerStore(spark, first, register_catalog=False), LayerStore(spark, second, register_catalog=False)
    for table in WAREHOUSE_TABLES:
        assert _same(s1.read("warehouse", table), s2.read("warehouse", table)), table
    for name in SOURCE_SCHEMAS:
        assert _same(s1.read("raw", f"raw_{name}"), s2.read("raw", f"raw_{name}")), name


def test_raw_payloads_parse_back_to_the_sources(spark, sf0001):
    root = _root()
    store = LayerStore(spark, root, register_catalog=False)
    sources = {name: read_source(spark, sf0001, name) for name in SOURCE_SCHEMAS}
    counts = dict(pipeline.raw_zone_build(spark, sources, store))
    for name, schema in SOURCE_SCHEMAS.items():
        raw = store.read("raw", f"raw_{name}")
        assert counts[f"raw_{name}"] == sources[name].count()
        ids = sorted(r.raw_id for r in raw.select("raw_id").collect())
        assert ids == list(range(1, len(ids) + 1))
        assert _same(unpack_payload(raw, schema).drop("ingestion_timestamp"), sources[name]), name


def test_corrupt_payload_keeps_the_published_layer(spark, sf0001):
    root = _root()
    store = LayerStore(spark, root, register_catalog=False)
    sources = {name: read_source(spark, sf0001, name) for name in SOURCE_SCHEMAS}
    pipeline.raw_zone_build(spark, sources, store)
    pipeline.processed_zone_build(store)
    published = store.current_run("processed")
    # A raw version whose orders table holds one unreadable document, made up for the test.
    raw_run = store.new_run_id()
    tables = []
    for name in SOURCE_SCHEMAS:
        df = store.read("raw", f"raw_{name}")
        if name == "orders":
            df = df.limit(5).union(spark.createDataFrame([(99, None, "orders", "{not json")], df.schema))
        store.write("raw", raw_run, f"raw_{name}", df)
        tables.append(f"raw_{name}")
    store.publish("raw", raw_run, tables)
    with pytest.raises(Exception):
        pipeline.processed_zone_build(store)
    assert store.current_run("processed") == published


def test_kept_plus_rejected_rows_equal_the_source(spark, sf001):
    from marketlake.operators.cleaning import CLEANERS
    from marketlake.operators.quality import rejected_rows
    from marketlake.operators.raw import land
    from marketlake.sources.tables import SOURCE_FILES

    for name, file_name in SOURCE_FILES.items():
        source = read_source(spark, sf001, name)
        kept = CLEANERS[name](land(source)).count()
        rejected = rejected_rows(source, name, file_name)
        assert kept + rejected.count() == source.count(), name
        assert rejected.where("reason IS NULL").count() == 0, name
