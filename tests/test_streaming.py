"""Streaming jobs over files that arrive in two groups, with a stop and a restart in between."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from marketlake.operators import history
from marketlake.operators.keys import position_ids
from marketlake.operators.raw import unpack_payload
from marketlake.plans import jobs
from marketlake.sources.tables import SOURCE_SCHEMAS, read_table
from marketlake.streaming import jobs as streams


def _pieces(df, root: str, n: int, fmt: str) -> list[str]:
    """Write ``df`` in stored row order as ``n`` single-file pieces; return the data file paths."""
    numbered = position_ids(df, "_row")
    total = df.count()
    out = []
    for i in range(n):
        target = f"{root}/stage{i}"
        lo, hi = i * total // n, (i + 1) * total // n
        part = numbered.where((F.col("_row") > lo) & (F.col("_row") <= hi)).orderBy("_row").drop("_row").coalesce(1)
        if fmt == "csv":
            part.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
                "ignoreTrailingWhiteSpace", False
            ).csv(target)
        else:
            part.write.parquet(target)
        out += [os.path.join(target, f) for f in os.listdir(target) if f.startswith("part-")]
    return out


def _arrive(files: list[str], incoming: str) -> None:
    os.makedirs(incoming, exist_ok=True)
    for f in files:
        shutil.move(f, os.path.join(incoming, os.path.basename(os.path.dirname(f)) + os.path.splitext(f)[1]))


def test_latest_state_and_daily_counts_streams(spark, sf0001):
    log = read_table(spark, sf0001, "order_status_log").select(*history.LOG_COLUMNS)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _pieces(log, root, 4, "parquet")
    for group in (files[:2], files[2:]):
        _arrive(group, f"{root}/in")
        streams.latest_state_stream(spark, f"{root}/in", f"{root}/state", f"{root}/ck_state")
        streams.status_change_counts_stream(spark, f"{root}/in", f"{root}/counts", f"{root}/ck_counts")
    live = jobs.order_snapshot(spark, f"{root}/state")
    expected = history.order_latest_state(log)
    assert live.exceptAll(expected).count() == 0 and expected.exceptAll(live).count() == 0
    counts = streams.status_changes(spark, f"{root}/counts")
    batch = streams.daily_status_changes(log)
    assert counts.exceptAll(batch).count() == 0 and batch.exceptAll(counts).count() == 0


def test_landing_stream_lands_each_row_once(spark, sf0001):
    schema = SOURCE_SCHEMAS["orders"]
    orders = read_table(spark, sf0001, "shop_orders").select(*[f.name for f in schema.fields])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _pieces(orders, root, 3, "csv")
    for group in (files[:1], files[1:]):
        _arrive(group, f"{root}/in")
        streams.raw_landing_stream(spark, f"{root}/in", schema, f"{root}/raw", f"{root}/ck")
    landed = streams.read_landed(spark, f"{root}/raw")
    assert landed.select("raw_id").distinct().count() == landed.count() == orders.count()
    back = unpack_payload(landed, schema).drop("ingestion_timestamp")
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_day_windows_follow_the_wall_clock_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2021, 3, 1, 23, 30),)], "t timestamp_ntz")
        out = df.select(streams.instant_wall_day(F.window(streams.wall_clock_instant(F.col("t")), "1 day").start)).first()[0]
        assert out == dt.datetime(2021, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
