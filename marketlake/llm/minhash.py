"""Near-duplicate documents by b-bit MinHash, confirmed on their whole sets of word shingles.

A set has 512 minima, each under a hash of its own, of which the lowest eight
bits are kept. Eight minima fill a 64-bit word, and each of the 64 words is a
band: sets that agree in one are candidates. Two sets with a similarity of 0.8
miss each other in all bands once in 130,000 cases, more similar ones less
often. The share of equal bytes in both signatures, less what agrees by chance,
estimates the similarity with a standard error under 0.02. Candidates that may
reach the bound are compared on their full sets.

Documents with the same set are one node, so copies are never paired. The nodes
of a band value are first compared with one of them only, the centre, which is
the one that meets most others, and of these centres a node meets the one it
shares most bands with. An original has more in common with its copies than
they have with each other, so this joins most groups with one link a node.
Afterwards only nodes that are still in different groups are compared with each
other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.frames import join_counted, text_digest
from marketlake.llm.repeats import WordHashes

SHINGLE = 4
PERCENT = 80
BANDS, MINIMA = 64, 8
FACTORS = np.random.default_rng(13).integers(0, 1 << 31, BANDS * MINIMA, np.uint64).astype(np.uint32) * np.uint32(2) + np.uint32(1)
STRIDE = 2048  # shingles hashed at once
ERRORS = 4  # standard errors by which an estimate may stay below the bound
PART = 2000  # nodes of one band value that are compared in one task
SLICE = 1000
WORTH = 20  # turns go on while more than one in so many compared pairs is similar


def shingles(text: str | None, length: int, known: WordHashes) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``length`` words; of the whole text if it has fewer, none without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(length, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = found * np.uint64(0x9E3779B97F4A7C15) + each[k : k + len(found)]
    return np.unique(found)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The lowest bytes of the set's minima, eight in each number."""
    each, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(each), STRIDE):
        np.minimum(least, np.multiply.outer(FACTORS, each[start : start + STRIDE]).min(axis=1), out=least)
    return least.astype(np.uint8).view(np.int64)


def sketched(docs: DataFrame, length: int) -> DataFrame:
    """Of documents (id, digest, text) the id, digest, number of shingles, a hash of the whole set and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                sets = [shingles(t.as_py(), length, known) for t in batch.column(2)]
                nodes = [int(known_set(s)) for s in sets]
                bands = pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()), bands], names=["id", "digest", "n_shingles", "node", "bands"])

    return docs.mapInArrow(run, "id long, digest long, n_shingles long, node long, bands array<long>")


def known_set(hashes: np.ndarray) -> np.int64:
    """A 64-bit hash of a whole set."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64).view(np.int64)


def similarity(a: str, b: str) -> Column:
    """The estimated similarity of two signatures: the share of equal bytes, less what agrees by chance."""
    merged = " | ".join(["z", *(f"shiftrightunsigned(z, {k})" for k in range(1, 8))])  # a byte's last bit tells if it has any
    differing = F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, z) -> n + bit_count(({merged}) & {0x0101010101010101}))")
    equal = 1 - differing / (BANDS * MINIMA)
    return (equal - 1 / 256) / (1 - 1 / 256)


def bound(percent: int) -> float:
    """The estimate from which two sets may be similar enough."""
    share = percent / 100
    return share - ERRORS * (share * (1 - share) / (BANDS * MINIMA)) ** 0.5


def confirmed(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs a, b of nodes whose full sets have at least ``percent`` of their shingles in common."""
    met = pairs.select("a", "b")
    for side in ("a", "b"):
        met = met.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch, sets, kept = whole.slice(start, SLICE), {}, []
                for a, b, *both in zip(*(column.to_pylist() for column in batch.columns)):
                    x, y = (sets[n] if n in sets else sets.setdefault(n, shingles(text, length, known)) for n, text in zip((a, b), both))
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    if 100 * common >= percent * (len(x) + len(y) - common):
                        kept.append((a, b))
                yield pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in kept], pa.int64()) for side in (0, 1)], names=["a", "b"])

    return met.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def groups(docs: DataFrame, sets: DataFrame, length: int, percent: int) -> DataFrame:
    """Each node with its root, which all nodes share that similar sets join, directly or over others.

    ``docs`` has the columns digest and text; ``sets`` a row for each node with
    its signature and the digest of one of its texts.
    """
    filed = sets.select("node", F.posexplode("bands").alias("band", "word"))
    shared = filed.groupBy("band", "word").agg(F.count("*").alias("held")).where("held > 1")
    filed = filed.join(shared, ["band", "word"]).checkpoint()
    fellows = filed.groupBy("node").agg(F.sum("held").alias("fellows"))
    wanted = sets.join(fellows, "node").select("node", "digest", "bands", "fellows").checkpoint()
    texts = docs.groupBy("digest").agg(F.any_value("text").alias("text")).join(wanted.select("node", "digest"), "digest").select("node", "text").checkpoint()

    def likely(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(wanted.select(F.col("node").alias(side), F.col("bands").alias(f"bands_{side}")), side)
        return pairs.where(similarity("bands_a", "bands_b") >= bound(percent)).select("a", "b")

    def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
        """The roots of all nodes after the groups of linked nodes are joined."""
        for side in ("a", "b"):
            links = links.join(roots.withColumnsRenamed({"node": side, "root": f"{side}_root"}), side)
        last = connected_components(links.select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))).withColumnsRenamed({"root": "last", "node": "root"})
        return roots.join(last, "root", "left").select("node", F.coalesce("last", "root").alias("root")).checkpoint()

    roots = wanted.select("node", F.col("node").alias("root"))
    for turn in count():
        # The centre of a band value is the node that meets most others, as the original of many copies does; in later turns it varies.
        weight = F.col("fellows") * (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1000)) if turn else 1)
        placed = filed.join(roots.join(wanted.select("node", "fellows"), "node"), "node")
        centres = placed.groupBy("band", "word").agg(F.max(F.struct(weight.alias("weight"), "node", "root")).alias("centre"), F.min("root").alias("least"), F.max("root").alias("most"))
        mixed = placed.join(centres.where("least <> most").select("band", "word", "centre"), ["band", "word"]).checkpoint()
        filed = mixed.select("band", "word", "node", "held")
        shared = mixed.where("root <> centre.root").groupBy(F.col("node").alias("a"), F.col("centre.node").alias("b")).agg(F.count("*").alias("common"))
        tried = likely(shared.groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b"))).checkpoint()
        links = confirmed(tried, texts, length, percent).checkpoint()
        found = links.count()
        if found:
            roots = merged(roots, links)
        if found * WORTH <= tried.count():
            break

    placed = filed.join(roots, "node")
    mixed = placed.groupBy("band", "word").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most").drop("least", "most")
    placed = placed.join(mixed, ["band", "word"]).join(wanted.select("node", "bands"), "node")
    parts = F.ceil(F.col("held") / PART).cast("int")
    left = placed.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).alias("l")
    right = placed.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("r")
    here = F.expr("l.band = r.band and l.word = r.word and l.part = r.part and l.node > r.node and l.root <> r.root")
    first = F.expr("array_position(zip_with(l.bands, r.bands, (x, y) -> x = y), true) = l.band + 1")  # a pair that shares several bands counts once
    rest = left.join(right, here & first & (similarity("l.bands", "r.bands") >= bound(percent))).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    return sets.select("node").join(merged(roots, confirmed(rest, texts, length, percent)), "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with n_shingles, component_id and kept.

    Documents are linked if at least ``percent`` of the shingles that one of the
    two has are in both; n_shingles counts distinct ones. ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the document that has it.
    Null, empty and blank texts have no shingles and link with nothing. Rows
    without an id belong to groups but name one only where it has no other, and
    rows that share an id are judged by their texts. One row per input row;
    other columns are left out.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), text_digest(text_col).alias("digest"), F.col(text_col).alias("text"))
    rows = sketched(source, shingle).checkpoint()
    filled = rows.where("n_shingles > 0")
    sets = filled.groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("rows"), F.min("digest").alias("digest"), F.any_value("bands").alias("bands")).checkpoint()
    placed = sets.select("node", "least", "rows").join(groups(source.select("digest", "text"), sets, shingle, percent), "node")
    named = placed.join(placed.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "rows", "component_id").checkpoint()
    grouped = join_counted(filled.select("id", "n_shingles", "node"), named, "node", "rows").select("id", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.union(alone).select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
