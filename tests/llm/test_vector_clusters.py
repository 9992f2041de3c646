import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.llm.queries import embedding_clusters
from surveyspark.llm.vector_clusters import cluster_vectors, interval_tables, pack_cells, unpack_cells


def plain_clusters(rows, k=40, rounds=5):
    """vec_id -> all result columns, with every distance calculated."""
    ids = [i for i, _ in rows]
    x = np.array([[math.floor(256 * float(v)) for v in e] for _, e in rows], dtype=np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:k]].copy()
    for i in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in set(cluster) if i < rounds else ():
            centroids[c] = x[cluster == c].sum(axis=0) // (cluster == c).sum()
    distance = distance[np.arange(len(x)), cluster]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {i: (c, d, distance[cluster == c].sum(), distance.sum(), names[c])
            for i, c, d in zip(ids, cluster, distance)}


def as_dict(found):
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def test_clusters_match_all_distances(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet")
            .select("vec_id", "embedding").collect()]
    assert as_dict(embedding_clusters(spark, small_dir)) == plain_clusters(rows)


def test_separated_groups_ties_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 4)) * 50
    good = [(i, (centres[i % 6] + rng.normal(size=4)).round(3).tolist()) for i in range(300)]
    good += [(1000 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(50)]  # ties
    good += [(2000, [-500_000.0, 0.0, 1e-9, -1e-9])]
    bad = [(3000, None), (3001, []), (3002, [1.0] * 3), (3003, [1.0, None, 1.0, 1.0]),
           (3004, [1.0, math.nan, 1.0, 1.0]), (3005, [math.inf, 1.0, 1.0, 1.0]), (3006, [1e300, 1.0, 1.0, 1.0])]
    rows = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>").withColumn(
        "cluster", F.lit("x")).repartition(3)
    assert as_dict(cluster_vectors(rows, k=8, dimensions=4)) == plain_clusters(good, k=8)
    few = rows.filter("vec_id IN (0, 1, 2, 3000)")
    assert as_dict(cluster_vectors(few, k=8, dimensions=4)) == plain_clusters(good[:3], k=8)
    assert cluster_vectors(few.union(few), k=8, dimensions=4).count() == 6
    assert cluster_vectors(few.withColumn("vec_id", F.lit(None)), k=2, dimensions=4).count() == 3
    assert cluster_vectors(rows.filter("vec_id = 3000"), dimensions=4).count() == 0


@pytest.mark.parametrize("dimensions", [1, 5, 64])
def test_cells_and_intervals(dimensions):
    rng = np.random.default_rng(dimensions)
    x = rng.integers(-90, 90, (200, dimensions))
    bounds = np.sort(rng.integers(-80, 80, (dimensions, 63)), axis=1)
    bounds = np.column_stack([np.full(dimensions, -90), bounds, np.full(dimensions, 90)])
    cells = np.stack([np.searchsorted(b[1:-1], v, side="right") for b, v in zip(bounds, x.T)], axis=1)
    assert (unpack_cells(pack_cells(cells), dimensions) == cells).all()
    centroids = rng.integers(-90, 90, (7, dimensions))
    tables = interval_tables(bounds, centroids)
    total = sum(t[c] for t, c in zip(tables, cells.T))
    exact = -2 * x @ centroids.T
    assert (total[:, :7] <= exact).all() and (exact <= total[:, 7:]).all()
