"""K-means clusters of vectors, exact and repeatable because everything is an integer.

Vectors are turned into integers once and packed into blocks: for each
dimension the values that occur, and for each vector the places of its values
among them. A round makes a table of the squared difference between every such
value and each centroid, looks the vectors up in it and adds up. Only sums and
counts of the clusters leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 8192  # vectors in a block; their places fit two bytes


def integers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """One row for each vector: its components times ``scale``, rounded down.

    They stop where a squared distance would no longer fit a long, for 64
    dimensions at 2**27.
    """
    most = int((2.0**62 / width) ** 0.5 / 2)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(np.clip(values * scale, -most, most)).astype(np.int64).reshape(-1, width)


def packed(rows: DataFrame, width: int, scale: int) -> DataFrame:
    """Blocks of vectors (id, vector): their ids, how many values each dimension has, these values, and each vector's places among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                found = [np.unique(column, return_inverse=True) for column in integers(batch.column(1), width, scale).T]
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                    "sizes": pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                    "known": [np.concatenate([values for values, _ in found]).tobytes()],
                    "places": [np.stack([places for _, places in found]).astype(np.uint16).tobytes()],
                })

    return rows.mapInArrow(run, "ids array<long>, sizes array<int>, known binary, places binary")


def unpacked(block: dict) -> tuple[list[np.ndarray], np.ndarray]:
    """The values of each dimension, and for each dimension the places of all vectors."""
    values = np.split(np.frombuffer(block["known"], np.int64), np.cumsum(block["sizes"])[:-1])
    return values, np.frombuffer(block["places"], np.uint16).reshape(len(values), -1)


def nearest_centroid(values: list[np.ndarray], places: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a block its centroid, the first among equally near ones, and the squared distance."""
    total = np.zeros((places.shape[1], len(centroids)), np.int64)
    for dimension, occurring in enumerate(values):
        squares = (occurring[:, None] - centroids[:, dimension]) ** 2
        total += squares[places[dimension]]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def over_blocks(blocks: DataFrame, made: Callable[[dict], dict], schema: str) -> DataFrame:
    """What ``made`` returns for each block, as rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(made(batch.slice(row, 1).to_pylist()[0]))

    return blocks.mapInArrow(run, schema)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""

    def sums(block: dict) -> dict:
        values, places = unpacked(block)
        cluster, _ = nearest_centroid(values, places, centroids)
        own = [np.flatnonzero(cluster == c) for c in range(len(centroids))]
        total = [[int(occurring[places[d, rows]].sum()) for d, occurring in enumerate(values)] for rows in own]
        return {"cluster": np.repeat(range(len(own)), len(values)), "dimension": np.tile(range(len(values)), len(own)), "total": np.ravel(total), "rows": np.repeat([len(r) for r in own], len(values))}

    each = over_blocks(blocks, sums, "cluster long, dimension long, total long, rows long")
    added = each.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("rows"))
    result = centroids.copy()
    for cluster, dimension, total, rows in added.collect():  # one row for each centroid and dimension
        if rows:
            result[cluster, dimension] = int(total) // rows
    return result


def clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of each vector and its squared distance to the centroid.

    Columns: the id, cluster from 0, distance, cluster_inertia and inertia (the
    distances summed over the cluster and over all vectors), and centroid, the
    cluster's integers. Vectors of another length than ``width``, null ones and
    those with null or non-finite components are left out. The k vectors whose
    ids have the smallest hashes are the first centroids, fewer if there are
    fewer; rows that share an id follow their components. Repeated rows and rows
    without an id count like any other. No vectors give no rows.
    """
    spark, vector = vectors.sparkSession, F.col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(vector.isNotNull() & (F.size(vector) == width)).where(sound).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [row.vector for row in rows.orderBy(order, "vector").limit(k).collect()]
    if not first:
        return spark.createDataFrame([], f"`{id_col}` long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = integers(pa.array(first), width, scale)
    blocks = packed(rows, width, scale).checkpoint()
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def placed(block: dict) -> dict:
        cluster, distance = nearest_centroid(*unpacked(block), centroids)
        return {"id": pa.array(block["ids"], pa.int64()), "cluster": cluster, "distance": distance}

    found = over_blocks(blocks, placed, "id long, cluster long, distance long").checkpoint()
    totals = {c: int(n) for c, n in found.groupBy("cluster").agg(F.sum("distance")).collect()}  # at most k rows
    described = spark.createDataFrame([(c, n, sum(totals.values()), centroids[c].tolist()) for c, n in totals.items()], "cluster long, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(described), "cluster").select(F.col("id").alias(id_col), F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid")

