"""Approximate nearest neighbours by cross-polytope hashing.

A table rotates every unit vector by random signs and fast Hadamard transforms
and files it under the signed axis it then points along. A second rotation
chooses a drawer of that file, again by the nearest axis, and the more vectors
there are, the more drawers a file has. So a query meets a share of all vectors
that falls as the table grows. It looks into the drawers that lie nearest to it
in each table, and what it finds there is ranked by the exact inner product.
Queries that find too few vectors there are compared with all of them. Files are
split into parts, and so are the queries of a file, so none has to fit into one
task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 10
PROBES = 64  # drawers that a query looks into in each table
FILE_ROWS = 20_000  # vectors, and queries, in one part of a file
BLOCK_ROWS = 1000  # vectors in one part where a query is compared with all
ROUNDS = 3


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row (id, vector) for each id; without null, zero and non-finite vectors.

    Of vectors that share an id, the smallest in component order counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & vector.isNotNull()).where(sound)
    return rows.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector).alias("vector"))


def rotations(width: int, tables: int, seed: int) -> np.ndarray:
    """Random signs of each table and round, for vectors padded to a power of two."""
    padded = 1 << max(0, width - 1).bit_length()
    return np.random.default_rng(seed).choice([-1.0, 1.0], (tables, ROUNDS, padded))


def polytope(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Coordinates along all signed axes after one table's pseudo-rotation; the scale is left out."""
    turned = np.pad(vectors, ((0, 0), (0, signs.shape[1] - vectors.shape[1])))
    for flips in signs:
        turned, span = turned * flips, 1
        while span < turned.shape[1]:
            halves = turned.reshape(len(turned), -1, 2, span)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(len(turned), -1)
            span *= 2
    return np.concatenate([turned, -turned], axis=1)


def drawers_of(vectors: int) -> int:
    """Drawers in a file, about the fourth root of the number of vectors and a power of two."""
    return 2 ** max(1, round(np.log2(max(vectors, 2)) / 4))


def distances(vectors: np.ndarray, signs: np.ndarray, most: int) -> np.ndarray:
    """How far each unit vector is from the first signed axes of a rotation, from 0 for its nearest."""
    along = polytope(vectors, signs)
    half = along.shape[1] // 2
    along = along / np.linalg.norm(along[:, :half], axis=1)[:, None]
    used = min(half, max(1, most // 2))
    along = np.concatenate([along[:, :used], along[:, half : half + used]], axis=1)
    return (along.max(axis=1)[:, None] - along) ** 2


def filed(rows: DataFrame, tables: int, probes: int, drawers: int, seed: int) -> DataFrame:
    """Each vector once for each table and file in which its nearest drawers lie, with these; vectors of each length have their own files."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for width, alike in whole.groupby(whole["vector"].map(len)):
                signs = rotations(width, 2 * tables, seed)
                for start in range(0, len(alike), 500):
                    batch = alike.iloc[start : start + 500]
                    vectors = np.stack(batch["vector"].to_numpy())
                    for table in range(tables):
                        axes, inner = distances(vectors, signs[2 * table], 1 << 30), distances(vectors, signs[2 * table + 1], drawers)
                        if probes == 1:
                            who, file, within = np.arange(len(batch)), axes.argmin(axis=1), [[d] for d in inner.argmin(axis=1).tolist()]
                        else:
                            both = (axes[:, :, None] + inner[:, None, :]).reshape(len(batch), -1)
                            most = min(probes, both.shape[1])
                            places = np.sort(np.argpartition(both, most - 1, axis=1)[:, :most], axis=1)
                            found = np.stack([np.repeat(np.arange(len(batch)), most), places.ravel() // inner.shape[1]])
                            begins = np.flatnonzero(np.concatenate([[True], (found[:, 1:] != found[:, :-1]).any(axis=0)]))
                            who, file = found[:, begins]
                            within = np.split(places.ravel() % inner.shape[1], begins[1:])
                        yield pd.DataFrame({"width": width, "file": table * axes.shape[1] + file, "drawers": within, "id": batch["id"].to_numpy()[who], "vector": batch["vector"].to_numpy()[who]})

    return rows.mapInPandas(run, "width int, file long, drawers array<int>, id long, vector array<double>")


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Which are the k highest finite scores of each row; of equal ones the first."""
    most = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - most, axis=1)[:, scores.shape[1] - most, None]
    above, level = scores > least, scores == least
    return (above | level & (level.cumsum(axis=1) <= most - above.sum(axis=1)[:, None])) & (scores > -np.inf)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", tables: int = TABLES, probes: int = PROBES, seed: int = 1) -> DataFrame:
    """The k vectors found nearest to each query, or all where there are fewer: query_id, rank from 1, the neighbour's id and score.

    ``is_query`` is a condition on the column ``id``. Nearness is the inner
    product of the original vectors in double precision, ties go to the smaller
    id, and a query never finds itself. Vectors are compared with those of their
    own length. Copies of a vector tie, so of each distinct vector
    only the k + 1 smallest ids can be among the results; the others are left
    out of the search.
    """
    rows = usable(vectors, id_col, vector_col)
    copies = Window.partitionBy("vector").orderBy("id")
    kept = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or found.empty:
            return pd.DataFrame({"query_id": [], "neighbour": [], "score": []})
        found = found.sort_values("id")
        ids, there, out = found["id"].to_numpy(), np.stack(found["vector"].to_numpy()), []
        drawer = np.array([d[0] for d in found["drawers"]])
        held = {d: np.flatnonzero(drawer == d) for d in np.unique(drawer).tolist()}
        for start in range(0, len(queries), 500):
            some = queries.iloc[start : start + 500]
            own, vectors = some["id"].to_numpy()[:, None], np.stack(some["vector"].to_numpy())
            scores, wanted = np.full((len(some), len(ids)), -np.inf), np.zeros((len(some), 1 + max(held)), bool)
            looked = np.concatenate(some["drawers"].to_numpy())
            asker = np.repeat(np.arange(len(some)), some["drawers"].map(len))
            wanted[asker[looked <= max(held)], looked[looked <= max(held)]] = True
            for d, rows in held.items():
                asking = np.flatnonzero(wanted[:, d])
                scores[np.ix_(asking, rows)] = np.einsum("qd,nd->qn", vectors[asking], there[rows])
            scores[own == ids] = -np.inf
            who, where = np.nonzero(highest(scores, k))
            out.append(pd.DataFrame({"query_id": own.ravel()[who], "neighbour": ids[where], "score": scores[who, where]}))
        return pd.concat(out)

    def split(rows: DataFrame, most: int, name: str) -> DataFrame:
        """The number of parts for the rows of each file; at most one row for each length, table and signed axis."""
        return F.broadcast(rows.groupBy("width", "file").agg(F.ceil(F.count("*") / most).cast("int").alias(name)))

    def best(asked: DataFrame, shelved: DataFrame, most: int) -> DataFrame:
        parts, shares = split(shelved, most, "parts"), split(asked, FILE_ROWS, "shares")
        own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        placed = lambda rows: rows.join(parts, ["width", "file"]).join(shares, ["width", "file"])
        shelved = placed(shelved).withColumn("part", own("parts")).withColumn("share", every("shares")).drop("parts", "shares")
        asked = placed(asked).withColumn("share", own("shares")).withColumn("part", every("parts")).drop("parts", "shares")
        met = asked.groupBy("width", "file", "part", "share").cogroup(shelved.groupBy("width", "file", "part", "share")).applyInPandas(search, "query_id long, neighbour long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour")
        ranked = met.groupBy("query_id", "neighbour").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), F.col("neighbour").alias(id_col), "score")

    def in_one_file(rows: DataFrame) -> DataFrame:
        return rows.select(F.size("vector").alias("width"), F.lit(0).alias("file"), F.array(F.lit(0)).alias("drawers"), F.col("id").alias("id"), F.col("vector").alias("vector"))

    queries = rows.where(is_query)
    drawers = drawers_of(kept.count())
    found = best(filed(queries, tables, probes, drawers, seed), filed(kept, tables, 1, drawers, seed), FILE_ROWS).checkpoint()
    full = found.where(F.col("rank") == k).select("query_id")
    short = queries.join(full, queries["id"] == full["query_id"], "left_anti").checkpoint()
    if short.isEmpty():
        return found
    return found.join(full, "query_id", "left_semi").unionByName(best(in_one_file(short), in_one_file(kept), BLOCK_ROWS))
