"""Dense surrogate keys (1, 2, 3, ...) without a single-partition sort.

A global ``row_number()`` moves every row into one task.  These helpers
number rows inside buckets (or files) in parallel and add the row counts of
the buckets before them.  The ids follow from the rows alone: neither the
session's settings nor the number of buckets changes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS = "_ml_pos"
_FILE = "_ml_file"
_START = "_ml_start"
_BUCKET = "_ml_bucket"
_HASH = "_ml_hash"
_MULT = "_ml_copies"
_FIRST = "_ml_first"
_PIECE = "_ml_piece"
_MOST_SENT = 100_000  # rows of bucket or file starts that are sent to every task


def _with_starts(df: DataFrame, counts: DataFrame, key: str, kind: str) -> DataFrame:
    """Add the number of rows before each bucket or file, in the order of ``key``."""
    starts, total = [], 0
    for name, n in sorted(tuple(r) for r in counts.collect()):
        starts.append((name, total))
        total += n
    offsets = df.sparkSession.createDataFrame(starts, f"{key} {kind}, {_START} long")
    return df.join(F.broadcast(offsets) if len(starts) <= _MOST_SENT else offsets, key)


def position_ids(df: DataFrame, id_col: str, order_cols: Sequence[str] | None = None) -> DataFrame:
    """Number rows 1..n by file path and row position, without a shuffle.

    Parquet scans tell both for each row, so the ids don't depend on how files
    are split.  Rows from elsewhere are numbered by their contents instead
    (see :func:`bucket_ids`), in the order of ``order_cols``.
    """
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_POS))
    except AnalysisException:
        return bucket_ids(df, id_col, order_cols or df.columns)
    counts = placed.groupBy(_FILE).agg(F.max(_POS) + 1)
    new_id = (F.col(_START) + F.col(_POS) + 1).cast("long")
    return _with_starts(placed, counts, _FILE, "string").select(new_id.alias(id_col), *[F.col(f"`{c}`") for c in df.columns])


def bucket_ids(
    df: DataFrame,
    id_col: str,
    order_cols: Sequence[str],
    bucket: Column | None = None,
    bits: int = 12,
    rows_distinct: bool = False,
    chunk: int = 1_000_000,
    checkpoint: bool = False,
) -> DataFrame:
    """Dense ids from the row contents, the same on every run however Spark splits the work.

    Identical rows are first counted together (a partial aggregate, so a
    group of copies holding a large share of the rows never sits in one
    task); skip that with ``rows_distinct`` when rows are already unique.
    Distinct rows are ordered by a hash of ``order_cols``, then by these and
    the other columns.  Buckets are ``2 ** bits`` ranges of the hash, so their
    number changes how the work is spread and never an id.  A given ``bucket``
    expression that rises with ``order_cols`` (such as a month index for
    dates) makes the ids follow that order instead.
    A row seen ``m`` times takes ``m`` consecutive ids; only groups longer
    than ``chunk`` are shuffled again, to expand them in several tasks.
    With ``checkpoint``, the distinct rows and their counts are checkpointed
    to the shared checkpoint folder, so the bucket counts and the numbering
    read them instead of computing ``df`` twice.
    """
    cols = list(df.columns)
    order = list(order_cols) + [c for c in cols if c not in order_cols]
    q = [F.col(f"`{c}`") for c in cols]
    if rows_distinct:
        counted = df.withColumn(_MULT, F.lit(1).cast("long"))
    else:
        counted = df.groupBy(*q).agg(F.count(F.lit(1)).alias(_MULT))
    hashed = F.xxhash64(*[F.col(f"`{c}`") for c in order_cols]) if bucket is None else F.lit(0).cast("long")
    keyed = counted.withColumn(_HASH, hashed)
    keyed = keyed.withColumn(_BUCKET, F.shiftright(_HASH, 64 - bits) if bucket is None else bucket.cast("long"))
    if checkpoint:
        keyed = keyed.checkpoint(eager=True)
    before = (
        Window.partitionBy(_BUCKET)
        .orderBy(_HASH, *[F.asc_nulls_first(f"`{c}`") for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first = F.col(_START) + F.coalesce(F.sum(_MULT).over(before), F.lit(0)) + F.lit(1)
    placed = _with_starts(keyed, keyed.groupBy(_BUCKET).agg(F.sum(_MULT)), _BUCKET, "long")
    firsts = placed.select(*q, _MULT, first.cast("long").alias(_FIRST))
    if rows_distinct:
        return firsts.select(F.col(_FIRST).alias(id_col), *q)
    last = F.col(_FIRST) + F.col(_MULT) - 1
    short = firsts.where(F.col(_MULT) <= chunk).select(F.explode(F.sequence(F.col(_FIRST), last)).alias(id_col), *q)
    last_piece = F.floor((F.col(_MULT) - 1) / F.lit(chunk)).cast("long")
    pieces = firsts.where(F.col(_MULT) > chunk).withColumn(_PIECE, F.explode(F.sequence(F.lit(0).cast("long"), last_piece)))
    lo = F.col(_FIRST) + F.col(_PIECE) * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk) - 1, last)
    spread = pieces.repartition(_FIRST, _PIECE).select(F.explode(F.sequence(lo, hi)).alias(id_col), *q)
    return short.unionByName(spread)
