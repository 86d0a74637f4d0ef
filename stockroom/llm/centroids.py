"""Centroid clustering of integer vectors by lookup tables.

Vectors are rounded to integers once. In each round the squared difference of every
occurring integer to every centroid is tabulated, for each dimension; a distance is then a
sum of table entries, gathered for many vectors at once. All arithmetic is exact, so the
result does not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.batches import stored

# Integers are clamped here, so that a squared distance over thousands of dimensions fits 64 bits.
LARGEST = 1 << 25
CHUNK_ROWS = 4096


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, dimensions: int,
                    scale: int) -> DataFrame:
    """Columns ``id`` and ``cells``: each component x as floor(scale * x), little-endian int32.

    Vectors of another length, and those with a null, infinite or undefined component, are
    left out. Components beyond ``LARGEST`` / ``scale`` count as that bound.
    """
    kind = rows.schema[id_col].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            fits = np.flatnonzero(vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dimensions)
            batch = batch.take(pa.array(fits))
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            values = values.astype(np.float64).reshape(-1, dimensions)  # nulls become undefined
            finite = np.isfinite(values).all(axis=1)
            cells = np.clip(np.floor(values[finite] * scale), -LARGEST, LARGEST).astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").filter(pa.array(finite)), pa.array([row.tobytes() for row in cells], pa.binary())], ["id", "cells"])

    return rows.select(rows[id_col].alias("id"), rows[vector_col].cast("array<double>").alias("vector")).mapInArrow(
        convert, f"id {kind}, cells binary")


def nearest(cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller on ties, and its squared distance."""
    occurring, places = np.unique(cells, return_inverse=True)
    places = places.reshape(cells.shape)
    distances = np.zeros((len(cells), len(centroids)), np.int64)
    for dimension in range(cells.shape[1]):
        table = (occurring[:, None] - centroids[None, :, dimension]) ** 2
        distances += table[places[:, dimension]]
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(cells)), found]


def _cells_of(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("cells").to_pylist()), "<i4").reshape(-1, dimensions).astype(np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""
    size, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(size, np.int64), np.zeros((size, dimensions), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                cells = _cells_of(batch.slice(start, CHUNK_ROWS), dimensions)
                found, _ = nearest(cells, centroids)
                counts += np.bincount(found, minlength=size)
                for cluster in np.unique(found):
                    sums[cluster] += cells[found == cluster].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(size), "n": counts, "sums": list(sums)})

    # One row of sums for each task and centroid, whatever the number of vectors.
    parts = vectors.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(d))) for d in range(dimensions)]).alias("sums"))
    out = centroids.copy()
    for row in totals.filter("n > 0").collect():
        out[row.cluster] = np.array(row.sums) // row.n
    return out


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, id_col: str = "vec_id",
                    vector_col: str = "embedding", dimensions: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Nearest centroid of every vector after ``rounds`` rounds of k-means.

    The first centroids are the vectors whose ids have the smallest SHA-256 of
    ``<seed>:<id>``. Each round replaces a centroid by the floored mean of its vectors. Returns
    id, ``cluster``, squared ``distance``, the sums of distances over the cluster and over all
    rows (``cluster_inertia``, ``inertia``), and ``centroid``, the components of its centroid.

    Vectors that ``integer_vectors`` leaves out get no row. Repeated rows count as often as they
    occur, and a null id is hashed as empty text. With fewer vectors than ``clusters`` there are
    as many centroids as vectors, and an empty table gives no rows. Other columns are ignored.
    """
    vectors = stored(integer_vectors(rows, id_col, vector_col, dimensions, scale), "integer-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "cells").limit(clusters).collect()
    centroids = np.frombuffer(b"".join(r.cells for r in first), "<i4").reshape(-1, dimensions).astype(np.int64)
    if first:
        for _ in range(rounds):
            centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                piece = batch.slice(start, CHUNK_ROWS)
                found, distance = nearest(_cells_of(piece, dimensions), centroids)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(found.astype(np.int32)), pa.array(distance)],
                    ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    placed = stored(vectors.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clustered-vectors")
    sums = {r[0]: r[1] for r in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    inertia = F.lit([sums.get(c, 0) for c in range(len(centroids))] or [0]).cast("array<bigint>")
    centers = F.array(*[F.lit(c.tolist()).cast("array<bigint>") for c in centroids])
    return placed.select(
        F.col("id").alias(id_col), "cluster", "distance", F.get(inertia, "cluster").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("bigint").alias("inertia"),
        (F.get(centers, "cluster") if first else F.lit(None).cast("array<bigint>")).alias("centroid"))
