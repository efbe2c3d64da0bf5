"""Clustering of vectors by exact distances from bit planes.

Components become whole numbers in two's complement.  Bit i of all 64
components of a vector is packed into one 64-bit word, its plane i.  The dot
product of two vectors is then a weighted sum of the bits that their planes
have in common, over all pairs of planes; the sign bit weighs negatively.  So
distances to the centroids are exact, and ties are real ties.

The planes are written once, at about one byte for each component and row, and
every round reads only them.  A task sends one row of sums for each cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.llm.common import slices, staged, table

COMPONENTS = 64
#: Planes of a number at most, so that distances fit in a 64-bit number.
MOST_PLANES = 28
#: Vectors whose distances are computed together.
ROWS_TOGETHER = 4096
_NAMES = [f"c{i}" for i in range(COMPONENTS)]


def packed(values: np.ndarray) -> np.ndarray:
    """The bit planes of rows of COMPONENTS whole numbers, lowest plane first and
    the sign last, as many as the largest number needs."""
    size = max(int(values.max(initial=0)), int(-values.min(initial=0)) - 1).bit_length() + 1
    if size > MOST_PLANES:
        raise ValueError(f"a scaled component needs {size} bits; {MOST_PLANES} are the most whose distances fit in 64 bits")
    bits = (values[:, None, :] >> np.arange(size)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def _weights(size: int) -> list[int]:
    return [*(1 << i for i in range(size - 1)), -(1 << (size - 1))]


def unpacked(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that ``packed`` was given."""
    found = np.zeros((len(planes), COMPONENTS), np.int64)
    for i, weight in enumerate(_weights(planes.shape[1])):
        column = np.ascontiguousarray(planes[:, i]).view(np.uint8).reshape(-1, 8)
        found += np.unpackbits(column, axis=1, bitorder="little") * np.int64(weight)
    return found


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot product of every row of ``planes`` with every one of ``others``."""
    found = np.zeros((len(planes), len(others)), np.int64)
    for i, weight in enumerate(_weights(planes.shape[1])):
        own = np.zeros(found.shape, np.int64)
        for j, other in enumerate(_weights(others.shape[1])):
            own += np.bitwise_count(planes[:, i, None] & others[None, :, j]) * np.int64(other)
        found += own * weight
    return found


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, the smallest of equal ones,
    and the squared distance to it."""
    others = packed(centroids)
    to_own = (centroids * centroids).sum(1)
    cluster, distance = np.zeros(len(planes), np.int64), np.zeros(len(planes), np.int64)
    for start in range(0, len(planes), ROWS_TOGETHER):
        rows = slice(start, start + ROWS_TOGETHER)
        own = unpacked(planes[rows])
        apart = (own * own).sum(1)[:, None] + to_own - 2 * dot_products(planes[rows], others)
        cluster[rows] = apart.argmin(1)
        distance[rows] = apart.min(1)
    return cluster, distance


def _plane_rows(scale: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            vectors = batch.column("vector")
            whole = np.flatnonzero(vectors.value_lengths().fill_null(0).to_numpy() == COMPONENTS)
            # a null component is no number either
            flat = vectors.take(pa.array(whole)).flatten().cast(pa.float64()).fill_null(math.nan)
            values = flat.to_numpy().reshape(-1, COMPONENTS)
            good = np.isfinite(values).all(1)
            scaled = np.floor(values[good] * scale)
            if np.abs(scaled).max(initial=0) >= 1 << MOST_PLANES:
                raise ValueError(f"a component times {scale} has more than {MOST_PLANES} bits")
            planes = packed(scaled.astype(np.int64))
            row = planes.astype("<u8").tobytes()
            width = planes.shape[1] * 8
            yield pa.record_batch(
                [batch.column("id").take(pa.array(whole[good])), pa.array([row[i : i + width] for i in range(0, len(row), width)], pa.binary())],
                ["id", "planes"],
            )

    return run


def _by_width(rows: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with equally many planes, and their places in the batch."""
    widths = pc.binary_length(rows).to_numpy()
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        yield at, np.frombuffer(b"".join(rows.take(pa.array(at)).to_pylist()), "<u8").reshape(len(at), -1)


def _sums(centroids: np.ndarray):
    """How many vectors each cluster has in a task, and the sum of each component."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for _, planes in _by_width(batch.column("planes")):
                cluster, _ = nearest(planes, centroids)
                counts += np.bincount(cluster, minlength=len(centroids))
                order = np.argsort(cluster, kind="stable")
                own, first = np.unique(cluster[order], return_index=True)
                sums[own] += np.add.reduceat(unpacked(planes[order]), first)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found]), *(pa.array(c) for c in sums[found].T)], ["cluster", "n", *_NAMES])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows, np.int64)
            for at, planes in _by_width(batch.column("planes")):
                cluster[at], distance[at] = nearest(planes, centroids)
            yield pa.record_batch([batch.column("id"), pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def centroid_clusters(vectors: DataFrame, id_column: str, vector_column: str, k: int = 40, rounds: int = 5, scale: float = 256.0, seed: str = "2") -> tuple[DataFrame, DataFrame]:
    """Cluster vectors of COMPONENTS components, each taken as floor(scale * x).

    The first centroids are the ``k`` vectors whose id has the smallest SHA-256
    after ``seed`` and a colon.  Each round moves every centroid that has vectors
    to the floor of their mean.  Returns two tables: the vectors (id_column,
    cluster, distance: squared, to the centroid), and the clusters that have
    vectors (cluster, n, inertia: the sum of their distances, centroid).

    Vectors that are null, have another number of components, or have a null or
    non-finite one are left out.  Repeated rows count each time.  A missing id
    counts as empty text when the first centroids are drawn; ids that several
    rows share are drawn in the order of their contents.  With fewer than ``k``
    vectors there are as many centroids as vectors, and an empty table gives
    two empty ones.
    """
    spark = vectors.sparkSession
    own = T.StructType([T.StructField("id", vectors.schema[id_column].dataType)])
    named = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    planes = staged(named.mapInArrow(_plane_rows(scale), T.StructType([*own, T.StructField("planes", T.BinaryType())])), "vector-planes")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    # k rows
    first = planes.orderBy(drawn, "planes").limit(k).select("planes").collect()
    centroids = np.zeros((len(first), COMPONENTS), np.int64)
    for i, row in enumerate(first):
        centroids[i] = unpacked(np.frombuffer(bytes(row["planes"]), "<u8").reshape(1, -1))[0]
    fields = "cluster long, n long, " + ", ".join(f"{n} long" for n in _NAMES)
    for _ in range(rounds if len(first) else 0):
        sums = planes.mapInArrow(_sums(centroids), fields).groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(n).alias(n) for n in _NAMES))
        # one row for each cluster
        for row in sums.collect():
            centroids[row["cluster"]] = [row[n] // row["n"] for n in _NAMES]
    found = T.StructType([*own, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    members = staged(planes.mapInArrow(_assigned(centroids), found), "vector-clusters") if len(first) else spark.createDataFrame([], found)
    places = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    clusters = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia"))
    return members.withColumnRenamed("id", id_column), clusters.join(F.broadcast(places), "cluster")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster and how tight that is."""
    members, clusters = centroid_clusters(table(spark, folder, "embeddings"), "vec_id", "embedding")
    # at most k rows
    clusters = clusters.withColumn("whole", F.sum("inertia").over(Window.partitionBy(F.lit(0))))
    described = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.col("whole").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return members.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
