"""Shared types, defaults and session helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money and measures keep two fractional digits; coordinates twenty.
MONEY = T.DecimalType(18, 2)
COORD = T.DecimalType(24, 20)

# Load time used when a caller does not give one.
DEFAULT_LOADED_AT = "2025-01-01 00:00:00"


def timestamp_literal(value: str | _dt.datetime | _dt.date | None) -> Column:
    """A wall-clock (no time zone) timestamp literal, independent of the session zone."""
    if value is None:
        value = DEFAULT_LOADED_AT
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast(T.TimestampNTZType())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; a session without one
    must be given one with ``SparkContext.setCheckpointDir`` first.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")


def work_root(spark: SparkSession, name: str = "marketlake") -> str:
    """A folder under the shared checkpoint folder for this library's tables."""
    return checkpoint_dir(spark).rstrip("/") + "/" + name
