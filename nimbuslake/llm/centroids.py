"""Clustering vectors around centroids with exact integer distances.

Components become integers, so every sum is exact and the result doesn't depend
on how the vectors are dealt out. Each vector keeps its dot product with every
centroid. After a round most centroids move in few components, if at all: the
products are updated from those components alone, and the nearest centroid
follows from them and the centroids' own lengths. Only sums per centroid reach
the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.sources.storage import Files, new_work_dir

LARGEST = 2 ** 27  #: component, with which no distance of up to 64 components overflows


def integer_vectors(vectors: DataFrame, size: int = 64, scale: int = 256, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """(vec_id, x): vectors of exactly ``size`` components, none null, NaN or
    infinite, each component times ``scale`` rounded down. Others are left out.
    A component beyond ``LARGEST`` fails the job, as distances would overflow."""
    e = F.col(embedding)
    sound = (F.size(e) == size) & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(e, lambda x: F.floor(x.cast("double") * scale))
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) <= LARGEST, x.cast("int"))
                        .otherwise(F.raise_error(F.lit("a vector's component is too large")).cast("int")))
    return vectors.where(F.coalesce(sound, F.lit(False))).select(F.col(vec_id).alias("vec_id"), whole.alias("x"))


def first_centroids(vectors: DataFrame, k: int, seed: str, size: int) -> np.ndarray:
    """The ``k`` vectors whose ids, after ``seed``, have the smallest hashes; all, if fewer."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(name.alias("name"), "x").orderBy("name", "x").limit(k).collect()
    return np.array([r.x for r in rows], np.int64).reshape(len(rows), size)


def moved(x: np.ndarray, dots: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """``dots``, the products of vectors ``x`` with ``old``, updated to ``new``
    from the components in which a centroid changed."""
    change = new - old
    for j in np.flatnonzero(change.any(axis=1)):
        at = np.flatnonzero(change[j])
        dots[:, j] += x[:, at] @ change[j, at]
    return dots


def nearest(dots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid by squared distance, the first of several."""
    return np.argmin((centroids ** 2).sum(axis=1) - 2 * dots, axis=1)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(rows, -1)


def _assigned(state: DataFrame, old: np.ndarray, new: np.ndarray, kind: str) -> DataFrame:
    """``state`` moved on from centroids ``old`` to ``new``, each vector with its ``cluster`` and ``distance``."""
    schema = f"vec_id {state.schema['vec_id'].dataType.simpleString()}, x array<int>, dots array<{kind}>, cluster int, distance bigint"

    def run(batches):
        for rows in batches:
            if not (n := rows.num_rows):
                continue
            x = _matrix(rows.column("x"), n)
            before = _matrix(rows.column("dots"), n) if "dots" in rows.schema.names else np.zeros((n, len(new)), np.int64)
            dots = moved(x, before, old, new)
            cluster = nearest(dots, new)
            distance = (x ** 2).sum(axis=1) - 2 * dots[np.arange(n), cluster] + (new ** 2).sum(axis=1)[cluster]
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * len(new))
            flat = pa.array(dots.ravel().astype(np.int32 if kind == "int" else np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("x"), pa.ListArray.from_arrays(ends, flat), pa.array(cluster.astype(np.int32)),
                 pa.array(distance)], names=["vec_id", "x", "dots", "cluster", "distance"])

    return state.mapInArrow(run, schema)


def _sums(batches):
    """Per batch and cluster: how many vectors, the sum of their distances and of each component."""
    for rows in batches:
        if not (n := rows.num_rows):
            continue
        x, cluster, distance = _matrix(rows.column("x"), n), rows.column("cluster").to_numpy(), rows.column("distance").to_numpy()
        values = np.column_stack([np.ones(n, np.int64), distance, x])
        order = np.argsort(cluster, kind="stable")
        found, begin = np.unique(cluster[order], return_index=True)
        total = np.add.reduceat(values[order], begin, axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(found, total.shape[1])), pa.array(np.tile(np.arange(total.shape[1], dtype=np.int32), len(found))),
             pa.array(total.ravel())], names=["cluster", "part", "total"])


def cluster_sums(state: DataFrame, k: int, size: int) -> np.ndarray:
    """A row for each cluster: vectors, summed distance, and the sum of each component."""
    parts = state.select("cluster", "distance", "x").mapInArrow(_sums, "cluster int, part int, total bigint")
    out = np.zeros((k, size + 2), np.int64)
    for r in parts.groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
        out[r.cluster, r.part] = r.total
    return out


def clustered(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: str = "2", size: int = 64, scale: int = 256,
              **columns) -> DataFrame:
    """Each sound vector with its ``cluster``, squared ``distance``, the distances
    summed over the cluster, ``cluster_inertia``, and over all, ``inertia``, and
    ``centroid``, the final centroid's components.

    ``rounds`` times every vector goes to its nearest centroid, the first of
    several, and every centroid that has any moves to their mean, rounded down;
    then vectors are assigned once more. Repeated rows count each time. Without a
    sound vector there are no rows. Every round's products are written to the
    session's shared folder, and those of the round before are removed."""
    spark, state = vectors.sparkSession, integer_vectors(vectors, size, scale, **columns)
    new = first_centroids(state, k, seed, size)
    if not len(new):
        new = np.zeros((1, size), np.int64)
    most = state.agg(F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()[0] or 0
    kind = "int" if size * most * most < 2 ** 31 else "bigint"
    old, last = np.zeros_like(new), None
    for step in range(rounds + 1):
        path = new_work_dir(spark, "centroid-products")
        _assigned(state, old, new, kind).write.parquet(path)
        state = spark.read.parquet(path)
        if last:
            Files(spark).delete(last)
        last, sums = path, cluster_sums(state, len(new), size)
        n = sums[:, :1]
        mean = np.where(n > 0, sums[:, 2:] // np.maximum(n, 1), new)
        if step == rounds or (mean == new).all():  # no further round would change anything
            break
        old, new = new, mean
    inertia = sum(sums[:, 1].tolist())
    about = spark.createDataFrame([(j, int(sums[j, 1]), inertia, new[j].tolist()) for j in range(len(new))],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid array<int>")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sound embeddings of 64 components in 40 clusters, with a hash of each final centroid."""
    found = clustered(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    return found.select("*", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")).drop("centroid")
