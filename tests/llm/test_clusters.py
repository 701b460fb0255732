"""Clusters of vectors against k-means in plain Python."""

import hashlib
import math
import random

from marketlake.llm import centroids, queries

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_clusters(rows: list[tuple], width: int, k: int = 8, rounds: int = 10) -> list[tuple]:
    sound = [(i, v) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    sound.sort(key=lambda r: (digest(f"3:{'' if r[0] is None else r[0]}"), r[1]))
    points = [[math.floor(1024 * x) for x in v] for _, v in sound]
    centres = [list(p) for p in points[:k]]

    def nearest(p: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        own = [nearest(p)[1] for p in points]
        for n in range(len(centres)):
            members = [p for p, c in zip(points, own) if c == n]
            if members:
                centres[n] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(p)) for (i, _), p in zip(sound, points)]
    inertia = lambda n=None: sum(d for _, d, c in found if n in (None, c))
    return [(i, c, d, inertia(c), inertia(), centres[c]) for i, d, c in found]


def test_clusters_of_odd_vectors(spark):
    dice = random.Random(4)
    vector = lambda: [dice.randrange(-64, 64) / 32 for _ in range(5)]
    rows = [(i, vector()) for i in range(300)]
    rows += [(7, rows[7][1]), (7, vector()), (None, vector()), (None, rows[3][1]), *((400 + i, rows[0][1]) for i in range(40))]
    rows += [(500, None), (501, []), (502, [1.0] * 4), (503, [0.0] * 5), (504, [1.0, None, 1.0, 1.0, 1.0]), (505, [math.nan] * 5), (506, [math.inf] * 5)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = centroids.clusters(frame.repartition(5), width=5)
    assert sorted(str(tuple(r)) for r in found.collect()) == sorted(map(str, plain_clusters(rows, 5)))
    assert centroids.clusters(frame.limit(0)).count() == 0
    assert centroids.clusters(frame.where("vec_id < 3"), width=5).select("cluster").distinct().count() == 3


def test_huge_components_have_a_distance(spark):
    frame = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 0.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert all(r.distance >= 0 for r in centroids.clusters(frame, width=2, k=1).collect())


def test_query_over_vectors(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in queries.read(spark, sf0001, "embeddings").collect()]
    found = queries.vector_clusters(spark, sf0001).collect()
    expected = plain_clusters(rows, 64)
    assert len(found) == len(expected)
    plain = {row[0]: row for row in expected}
    for r in found:
        i, cluster, distance, own, total, centre = plain[r.vec_id]
        assert tuple(r) == (i, cluster, distance, own, total, digest(",".join(map(str, centre))))
