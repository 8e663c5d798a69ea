"""Cluster embeddings around centroids by Lloyd's rounds, with few distances computed after the first.

Every vector keeps its exact distances to all centroids from the round in which it was last
compared. A centroid can have come nearer or gone away by no more than the straight line between
where it stood then and where it stands now, so the centroids of all rounds are kept and the
bounds are loosened by that line's length. It is never longer than the path over the rounds
between, which simpler bounds add up. Only where the loosened bounds leave the nearest centroid
open is a vector compared with all centroids again.

After Newling and Fleuret, "Fast k-means with accurate bounds" (2016).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import Rounds
from tidemark.llm.whitening import floor_scaled, valid_vectors, vector_rows

SCALE = 1024
# Squared distances of such entries fit 64 bits for vectors of up to 128 of them.
LARGEST_ENTRY = 1 << 27
# Bounds are doubles; a lead within this share counts as open.
ROUNDING = 1e-9
STATE = "x array<bigint>, cluster int, compared_in int, distances array<bigint>, distance bigint"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to every centroid."""
    return np.column_stack([((x - c) ** 2).sum(axis=1) for c in centroids])


def settled_by_bounds(cluster: np.ndarray, compared_in: np.ndarray, distances: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Whether a vector's old centroid must still be its only nearest one in the last round of ``history``."""
    moved = np.sqrt(((history[-1] - history) ** 2).sum(axis=2))[compared_in]
    then, rows = np.sqrt(distances), np.arange(len(cluster))
    farthest = then[rows, cluster] + moved[rows, cluster]
    nearest = then - moved
    nearest[rows, cluster] = np.inf
    return farthest < nearest.min(axis=1) * (1 - ROUNDING) - ROUNDING


def assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """Every vector's nearest centroid of the last round of ``history``, of equal ones the first, and its distance."""
    now, size = len(history) - 1, history.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vector_rows(batch["x"], size)
            if np.abs(x).max(initial=0) > LARGEST_ENTRY:
                raise ValueError(f"embedding entries must stay within {LARGEST_ENTRY} after scaling")
            if now:
                cluster, compared_in = (batch[c].to_numpy().copy() for c in ("cluster", "compared_in"))
                distances = vector_rows(batch["distances"], history.shape[1]).copy()
                open_rows = np.flatnonzero(~settled_by_bounds(cluster, compared_in, distances, history))
            else:
                cluster, compared_in = np.zeros((2, len(x)), dtype=np.int32)
                distances, open_rows = np.zeros((len(x), history.shape[1]), dtype=np.int64), np.arange(len(x))
            distances[open_rows] = squared_distances(x[open_rows], history[-1])
            cluster[open_rows], compared_in[open_rows] = distances[open_rows].argmin(axis=1), now
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * history.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["x"], pa.array(cluster), pa.array(compared_in), pa.ListArray.from_arrays(offsets, pa.array(distances.ravel())),
                 pa.array(((x - history[-1][cluster]) ** 2).sum(axis=1))],
                ["vec_id", "x", "cluster", "compared_in", "distances", "distance"])

    id_type = state.schema["vec_id"].dataType.simpleString()
    return state.mapInArrow(run, f"vec_id {id_type}, {STATE}")


def next_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid's vectors' mean, rounded down; a centroid without vectors stays.

    Tasks add up their own vectors, so one cluster may hold any share of all rows.
    """
    count, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros((count, size), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for batch in batches:
            x, cluster = vector_rows(batch["x"], size), batch["cluster"].to_numpy()
            for c in range(count):
                totals[c] += x[cluster == c].sum(axis=0)
            members += np.bincount(cluster, minlength=count)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count * size)), pa.array(totals.ravel()), pa.array(np.repeat(members, size))],
                                         ["cell", "total", "members"])

    sums = (state.select("x", "cluster").mapInArrow(add_up, "cell bigint, total bigint, members bigint").groupBy("cell")
            .agg(F.sum(F.col("total").cast("decimal(19,0)")).alias("total"), F.sum("members").alias("members")))
    moved = centroids.ravel().copy()
    for row in sums.where("members > 0").collect():
        moved[row["cell"]] = int(row["total"]) // row["members"]
    return moved.reshape(count, size)


def cluster_embeddings(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = SCALE,
                       seed: str = "3") -> DataFrame:
    """Clusters of ``embeddings(vec_id, embedding)``: rows ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)``.

    Vectors are compared as integers ``floor(scale * embedding)``, so results are the same on any
    cluster. The first centroids are the vectors whose ids, after ``seed`` and a colon, have the least SHA-256.
    ``distance`` is the squared distance to the vector's own centroid, ``cluster_inertia`` and
    ``inertia`` its sums over the cluster and over all, ``centroid_sha256`` the digest of the centroid's entries.

    Null vectors, those with null or non-finite entries and those without exactly ``dimensions``
    entries are left out. Of equally near centroids the lower number wins. Repeated rows are kept and
    weigh as often as they occur. With fewer vectors than ``clusters`` each is a centroid; an empty table gives no rows.
    Other columns are ignored.
    """
    vectors = (valid_vectors(embeddings.select("vec_id", "embedding"), dimensions)
               .select("vec_id", floor_scaled(F.col("embedding"), scale).alias("x")))
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(by_hash, "x").limit(clusters).collect()
    if not first:
        return vectors.selectExpr("vec_id", "cast(null as int) as cluster", "cast(null as bigint) as distance",
                                  "cast(null as bigint) as cluster_inertia", "cast(null as bigint) as inertia", "cast(null as string) as centroid_sha256")
    history = np.array([[row["x"] for row in first]], dtype=np.int64)
    table = Rounds(embeddings.sparkSession, "clusters")
    state = table.replace(assign(vectors, history))
    for _ in range(rounds):
        moved = next_centroids(state, history[-1])
        if (moved == history[-1]).all():
            # Nothing can change any more.
            break
        history = np.concatenate([history, moved[None]])
        state = table.replace(assign(state, history))
    inertia = {row["cluster"]: row["inertia"] for row in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    of_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return state.select("vec_id", "cluster", "distance", of_cluster([inertia.get(c, 0) for c in range(len(first))]).cast("bigint").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
