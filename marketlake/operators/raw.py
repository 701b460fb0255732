"""Raw zone: every source row kept as a JSON document with lineage columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import json_pack
from marketlake.operators.keys import position_ids
from marketlake.settings import timestamp_literal

RAW_COLUMNS = ("raw_id", "ingestion_timestamp", "source_table", "payload")


def raw_envelope(df: DataFrame, source_table: str, loaded_at=None, with_ids: bool = True) -> DataFrame:
    """Wrap each row as ``raw_id, ingestion_timestamp, source_table, payload``.

    Repeated rows are kept.  ``payload`` holds every column, NULLs included
    as JSON null.  ``raw_id`` is dense from 1 and follows the files and their
    rows where ``df`` is a Parquet scan (see :func:`position_ids`); pass
    ``with_ids=False`` when only the payload is needed.
    """
    landed = df.select(
        timestamp_literal(loaded_at).alias("ingestion_timestamp"),
        F.lit(source_table).alias("source_table"),
        json_pack(*[f"`{c}`" for c in df.columns]).alias("payload"),
    )
    if not with_ids:
        return landed
    return position_ids(landed, "raw_id", ["payload"]).select(*RAW_COLUMNS)


def unpack_payload(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse raw payloads back into source columns plus ``ingestion_timestamp``.

    A payload that is not a JSON object of the schema fails the job instead
    of turning into NULLs.
    """
    parsed = raw.select(
        F.from_json("payload", schema, {"mode": "FAILFAST"}).alias("_row"), "ingestion_timestamp", "payload"
    )
    checked = parsed.select(
        F.when(F.col("_row").isNull(), F.raise_error(F.concat(F.lit("unreadable payload: "), F.col("payload"))))
        .otherwise(F.col("_row"))
        .alias("_row"),
        "ingestion_timestamp",
    )
    return checked.select(*[F.col("_row").getField(f.name).alias(f.name) for f in schema.fields], "ingestion_timestamp")


def land(df: DataFrame, loaded_at=None) -> DataFrame:
    """Source rows with the ``ingestion_timestamp`` a landing at ``loaded_at`` would give them."""
    return df.withColumn("ingestion_timestamp", timestamp_literal(loaded_at))
