"""k-means over a vector-approximation file.

Components become whole numbers.  The vectors are written to binary files, one
a task; the table that every round reads holds only a small approximation of
each: per component the number of the cell it lies in, 6 bits, and the squared
length.  From a centroid and the cells' bounds follow lookup tables whose sums
are the ends of the interval that the vector's distance lies in.  The nearest
centroid is often clear from the intervals.  Only where they overlap is the
full vector fetched, by reads of byte ranges.

Sums and counts of the clusters are exact.  After the first round only vectors
that changed their cluster are added and taken away.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.shared_files import create_folder, shared_file
from surveyspark.sources.storage import delete_folder, discard, run_dir, write_and_read

SCALE = 256
CELL_BITS = 6
CELLS = 1 << CELL_BITS
#: Larger components (scaled) are not accepted: squared distances must fit in 64 bits.
LARGEST = 1 << 27
#: Vectors up to this many places apart are fetched by one read.
MAX_GAP = 256

_INDEX = "vec_id long, path string, place long, length long, cells binary, cluster int, was int"


def scaled_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id, vector`` of the rows whose embedding is complete and finite, as whole numbers."""
    whole = f"transform(embedding, x -> try_cast(floor({SCALE} * double(x)) AS int))"
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(
        f"""size(embedding) = {dimensions} AND forall(embedding, x ->
            x IS NOT NULL AND abs(double(x)) < {LARGEST / SCALE}D)"""
    ).select("vec_id", F.expr(whole).alias("vector"))


def cell_bounds(vectors: DataFrame) -> np.ndarray:
    """For each component the smallest number in each cell, and one more than the largest of all.

    Cells hold about equally many vectors.
    """
    shares = [i / CELLS for i in range(1, CELLS)]
    found = vectors.select(F.posexplode("vector").alias("pos", "x")).groupBy("pos").agg(
        F.min("x"), F.percentile_approx("x", shares, 1000), F.max("x") + 1)
    return np.array([[low, *inner, high] for _, low, inner, high in sorted(found.collect())], dtype=np.int64)


def pack_cells(cells: np.ndarray) -> list[bytes]:
    """Rows of cell numbers as ``CELL_BITS`` bits each."""
    bits = np.unpackbits(cells.astype(np.uint8)[:, :, None], axis=2)[:, :, 8 - CELL_BITS :]
    return [row.tobytes() for row in np.packbits(bits.reshape(len(cells), -1), axis=1)]


def unpack_cells(packed: list[bytes], dimensions: int) -> np.ndarray:
    data = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(len(packed), -1)
    bits = np.unpackbits(data, axis=1, count=dimensions * CELL_BITS).reshape(-1, dimensions, CELL_BITS)
    return bits @ (1 << np.arange(CELL_BITS - 1, -1, -1))


def write_vectors(vectors: DataFrame, bounds: np.ndarray, folder: str) -> DataFrame:
    """Write the vectors to files in ``folder``; returns their approximations and places.

    A task that runs again writes a new file; only files that the index names count.
    """
    create_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.vectors"
        system, name = shared_file(path)
        at = 0
        with system.open_output_stream(name, compression=None) as out:
            for batch in batches:
                n = batch.num_rows
                rows = batch.column("vector").flatten().to_numpy().reshape(n, len(bounds))
                out.write(rows.astype("<i4").tobytes())
                cells = np.stack([np.searchsorted(b[1:-1], x, side="right")
                                  for b, x in zip(bounds, rows.T, strict=True)], axis=1)
                none = pa.nulls(n, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id"), pa.array([path] * n, pa.string()),
                    pa.array(np.arange(at, at + n)), pa.array((rows.astype(np.int64) ** 2).sum(axis=1)),
                    pa.array(pack_cells(cells), pa.binary()), none, none,
                ], ["vec_id", "path", "place", "length", "cells", "cluster", "was"])
                at += n

    return write_and_read(vectors.mapInArrow(write, _INDEX), "approximations")


def fetch_vectors(paths: np.ndarray, places: np.ndarray, dimensions: int) -> np.ndarray:
    """The full vectors at some places of files; neighbours are fetched by one read."""
    found = np.empty((len(places), dimensions), dtype=np.int64)
    size = 4 * dimensions
    for path in np.unique(paths):
        rows = np.flatnonzero(paths == path)
        rows = rows[np.argsort(places[rows], kind="stable")]
        system, name = shared_file(path)
        with system.open_input_file(name) as file:
            for group in np.split(rows, np.flatnonzero(np.diff(places[rows]) > MAX_GAP) + 1):
                first, last = int(places[group[0]]), int(places[group[-1]])
                data = file.read_at((last - first + 1) * size, first * size)
                found[group] = np.frombuffer(data, dtype="<i4").reshape(-1, dimensions)[places[group] - first]
    return found


def _vectors_of(batch: pa.RecordBatch, rows: np.ndarray, dimensions: int) -> np.ndarray:
    paths, places = (batch.column(c).to_numpy(zero_copy_only=False)[rows] for c in ("path", "place"))
    return fetch_vectors(paths.astype(str), places, dimensions)


def interval_tables(bounds: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """What a component in a cell adds to a distance: at least (first half of a row) and at most.

    The vector's squared length is left out, as it is the same for every centroid.
    """
    ends = [-2 * b[:, :, None] * centroids.T[:, None, :] for b in (bounds[:, :-1], bounds[:, 1:] - 1)]
    return np.concatenate([np.minimum(*ends), np.maximum(*ends)], axis=2)


def _assign(bounds: np.ndarray, centroids: np.ndarray) -> Callable:
    """Give every index row the number of its nearest centroid; of equally near ones the smallest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, squares, k = interval_tables(bounds, centroids), (centroids ** 2).sum(axis=1), len(centroids)
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = unpack_cells(batch.column("cells").to_pylist(), len(bounds))
            total = np.tile(squares, (len(cells), 2))
            for table, cell in zip(tables, cells.T, strict=True):
                total += table[cell]
            possible = total[:, :k] <= total[:, k:].min(axis=1)[:, None]
            nearest = possible.argmax(axis=1)
            unclear = np.flatnonzero(possible.sum(axis=1) > 1)
            if len(unclear):
                exact = squares - 2 * (_vectors_of(batch, unclear, len(bounds)) @ centroids.T)
                nearest[unclear] = exact.argmin(axis=1)
            kept = [batch.column(c) for c in ("vec_id", "path", "place", "length", "cells")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(nearest.astype(np.int32)), batch.column("cluster")],
                ["vec_id", "path", "place", "length", "cells", "cluster", "was"])

    return run


def _changes(index: DataFrame, k: int, dimensions: int) -> np.ndarray:
    """What the vectors that changed their cluster add to each cluster's sums and, last, its count."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), dtype=np.int64)
        for batch in batches:
            rows = _vectors_of(batch, np.arange(batch.num_rows), dimensions)
            rows = np.column_stack([rows, np.ones(len(rows), dtype=np.int64)])
            for column, sign in (("cluster", 1), ("was", -1)):
                cluster = batch.column(column).fill_null(-1).to_numpy()
                for c in np.unique(cluster[cluster >= 0]):
                    total[c] += sign * rows[cluster == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(list(total))],
                                         ["cluster", "sums"])

    sums = (
        index.filter("NOT cluster <=> was").mapInArrow(add_up, "cluster int, sums array<long>")
        .select("cluster", F.posexplode("sums").alias("pos", "x"))
        .groupBy("cluster", "pos").agg(F.sum("x")).collect()  # a row for each component of a centroid
    )
    total = np.zeros((k, dimensions + 1), dtype=np.int64)
    for cluster, pos, x in sums:
        total[cluster, pos] = x
    return total


def _with_distances(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _vectors_of(batch, np.arange(batch.num_rows), centroids.shape[1])
            distance = ((rows - centroids[batch.column("cluster").to_numpy()]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("cluster"), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(rows: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64,
                    seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each usable row.

    Reads ``vec_id`` and ``embedding``.  Rows whose embedding is null, has
    another length, or has a null, non-finite or huge component (2^19 or more)
    are left out.  Components count as ``floor(256 * x)``.  The first centroids
    are the ``k`` vectors with the smallest hash of their id, those without an
    id last (fewer, if there are fewer vectors).  Repeated rows count one by
    one.  ``distance`` is squared; its sums are null if they exceed 64 bits.
    """
    spark = rows.sparkSession
    vectors = scaled_vectors(rows, dimensions)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(hashed.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([r["vector"] for r in first], dtype=np.int64)
    bounds = cell_bounds(vectors)
    folder = run_dir(spark, "vectors")
    index = write_vectors(vectors, bounds, folder)
    sums = np.zeros((len(centroids), dimensions + 1), dtype=np.int64)
    for i in range(rounds + 1):
        assigned = write_and_read(
            index.select("vec_id", "path", "place", "length", "cells", "cluster")
            .mapInArrow(_assign(bounds, centroids), _INDEX), "approximations")
        discard(index)
        index = assigned
        if i < rounds:
            sums += _changes(index, len(centroids), dimensions)
            used = sums[:, -1] > 0
            centroids[used] = sums[used, :-1] // sums[used, -1:]

    found = write_and_read(
        index.mapInArrow(_with_distances(centroids), "vec_id long, cluster int, distance long"), "clusters")
    discard(index)
    delete_folder(spark, folder)
    names = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string")
    per_cluster = (
        found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
        .withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy()))
    )
    return found.join(F.broadcast(per_cluster.join(names, "cluster")), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
