"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are split into four blocks. Fingerprints that differ in
at most two bits agree in at least two blocks, so joining on each pair of
blocks finds every close pair; its distance is then checked. Documents are
reduced to distinct fingerprints first, so copies are never paired.

Blocks that many fingerprints share are not expanded into pairs. Two
fingerprints within two bits have a common neighbour at one bit or less from
both, so there each fingerprint is filed under itself and its 64 neighbours. A
file holds at most 65 fingerprints, all within two bits of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.components import connected_components
from marketlake.llm.frames import join_counted, spare_name, text_digest

SEED = 42
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
PAIRED = 32  # fingerprints in a block that are still compared pair by pair
STRIDE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, STRIDE):
        n = min(STRIDE, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, (next(runs) for _ in range(n)) if total > STRIDE else runs, repeat(SEED)), np.uint64, n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """The frame with a fingerprint column of type long."""
    schema = T.StructType([*docs.schema, T.StructField(name, T.LongType())])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(at)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=schema.names)

    return docs.mapInArrow(run, schema)


def block(number: Column, k: int) -> Column:
    return F.shiftrightunsigned(number, k * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)


def close_links(prints: DataFrame) -> DataFrame:
    """Links a, b that join every two of the distinct fingerprints that differ in one or two bits, directly or over others as close."""
    at = F.col("fingerprint")
    filed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair"), (block(at, i) * (1 << BLOCK_BITS) + block(at, j)).alias("bits"))
        for k, (i, j) in enumerate(combinations(range(BLOCKS), 2))
    ])).alias("shared")).select("fingerprint", "shared.*")
    sizes = filed.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1")
    filed = filed.join(sizes, ["pair", "bits"]).checkpoint()
    few = filed.where(F.col("n") <= PAIRED).select("pair", "bits", "fingerprint")
    pairs = few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), ["pair", "bits"])
    pairs = pairs.where("a > b and bit_count(a ^ b) <= 2").select("a", "b")
    many = filed.where(F.col("n") > PAIRED).select("fingerprint").distinct()
    near = F.array(at, *[at.bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")) for i in range(64)])
    files = many.select("fingerprint", F.explode(near).alias("file")).groupBy("file").agg(F.collect_set("fingerprint").alias("held"))
    chained = files.where(F.size("held") > 1).select(F.explode("held").alias("a"), F.array_min("held").alias("b")).where("a > b")
    return pairs.union(chained).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its fingerprint and component_id, the smallest id reachable over close fingerprints.

    ``max_bits`` is 0 (equal fingerprints only) or 2. Texts without words have
    fingerprint 0 and link like any other. Rows without an id belong to
    components but never name one. One row per input row.
    """
    rows = with_fingerprints(docs.select(F.col(id_col), F.col(text_col)), shingle, text_col).select(id_col, "fingerprint").checkpoint()
    named = components_of(rows, max_bits, F.col(id_col)).checkpoint()
    return join_counted(rows, named, "fingerprint", "rows").select(id_col, "fingerprint", F.col("kept").alias("component_id"))


def components_of(rows: DataFrame, max_bits: int, value: Column) -> DataFrame:
    """For each distinct fingerprint its number of rows, and the smallest ``value`` in its component as ``kept``."""
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    prints = rows.groupBy("fingerprint").agg(F.min(value).alias("kept"), F.count("*").alias("rows"))
    if max_bits == 0:
        return prints
    roots = connected_components(close_links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    placed = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return placed.drop("kept").join(placed.groupBy("root").agg(F.min("kept").alias("kept")), "root").select("fingerprint", "rows", "kept")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest id stays, with all its columns.

    Of rows that repeat an id and its text, one stays. Rows without an id stay
    only where their component has no other.
    """
    name = spare_name(docs, "digest")
    rows = with_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle)
    rows = rows.select("id", text_digest("text").alias("digest"), "fingerprint").checkpoint()
    first = F.struct(F.col("id").isNull().alias("last"), F.col("id"), F.col("digest"))
    kept = components_of(rows, max_bits, first).select(F.col("kept.id").alias("kept_id"), F.col("kept.digest").alias("kept_digest")).distinct()
    marked = docs.withColumn(name, text_digest(text_col))
    found = marked.join(kept, F.col(id_col).eqNullSafe(F.col("kept_id")) & (F.col(name) == F.col("kept_digest")))
    return found.dropDuplicates([id_col, name]).select(*docs.columns)
