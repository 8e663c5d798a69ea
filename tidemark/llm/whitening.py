"""Whiten embeddings: project them on their leading principal components, each scaled to variance one.

Spark gathers the covariance; its size depends on the vectors' length alone. The leading
eigenvalues are then found by spectrum slicing. The signs of the pivots of an LDL^T factorization of
``V - s I`` tell how many eigenvalues exceed ``s``, so halving an interval isolates the k-th
eigenvalue. Rayleigh quotient iteration takes it to double precision in a few steps, and two
more counts just beside the result certify that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written

SCALE = 256
RESULT_COLUMNS = "component int, n bigint, deviation bigint, whitened double, explained double"
# The choice between pivots of one and of two rows that bounds growth best.
PIVOT_SHARE = (1 + 17 ** 0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDL^T factorization."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal, off = np.abs(np.diag(rest)), np.abs(np.tril(rest, -1))
        largest = off.max()
        if diagonal.max() >= PIVOT_SHARE * largest:
            pivot = [int(diagonal.argmax())]
            above += int(rest[pivot[0], pivot[0]] > 0)
            if diagonal.max() == 0:
                return above
        else:
            # A pivot of two rows with a large entry beside the diagonal has one eigenvalue of each sign.
            pivot = list(np.unravel_index(off.argmax(), off.shape))
            above += 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` eigenvalues of a positive semi-definite matrix from the largest down, and unit eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out. Equal eigenvalues get orthogonal vectors.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    rounding = 8 * size * np.finfo(float).eps * scale
    rank = eigenvalues_above(matrix, rounding)
    starts = np.random.default_rng(0)
    values, vectors = [], np.empty((size, 0))
    for k in range(1, min(count, rank) + 1):
        low, above_low, high, above_high = rounding, rank, 2 * scale, 0
        certified = False
        while not certified:
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if high - low > rounding:
                low, above_low, high, above_high = (middle, above, high, above_high) if above >= k else (low, above_low, middle, above)
            # Equal eigenvalues are never alone in an interval; the narrowest one has to do.
            if above_low - above_high == 1 or high - low <= rounding:
                value, vector = _rayleigh_iteration(matrix, (low + high) / 2, starts.standard_normal(size), vectors, rounding)
                certified = eigenvalues_above(matrix, value + rounding) < k <= eigenvalues_above(matrix, value - rounding)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh_iteration(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, rounding: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, from a start ``vector``, orthogonal to the vectors already ``found``."""
    for step in range(30):
        vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= rounding / 16:
            break
        # The first steps keep the shift, which draws the vector towards the eigenvalue in the interval.
        near = shift if step < 3 else value
        try:
            vector = np.linalg.solve(matrix - near * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (near + rounding) * np.eye(len(matrix)), vector)
    return value, vector


def valid_vectors(embeddings: DataFrame, size: int | None = None) -> DataFrame:
    """Rows whose ``embedding`` holds numbers only: not null, and no null or non-finite entry."""
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    vector = F.col("embedding")
    kept = embeddings.where(vector.isNotNull() & F.forall(vector, entry_ok))
    return kept if size is None else kept.where(F.size("embedding") == size)


def floor_scaled(vector: Column, scale: int) -> Column:
    """Every entry times ``scale``, rounded down to an integer."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def vector_rows(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of an Arrow column as the rows of one array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def covariance(fit: DataFrame, sums: list[int], n: int) -> np.ndarray:
    """Covariance of the vectors ``x``, centred before multiplying, with divisor ``n``.

    Every task multiplies its own vectors; Spark adds the products up, so that only one matrix
    reaches the driver.
    """
    size, means = len(sums), np.array([s / n for s in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = vector_rows(batch.column(0), size) - means
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = fit.select("x").mapInArrow(products, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    matrix = np.zeros(size * size)
    for row in cells.collect():
        matrix[row["cell"]] = row["value"] / n
    matrix = matrix.reshape(size, size)
    return (matrix + matrix.T) / 2


def _projected(vectors: DataFrame, sums: list[int], n: int, weights: np.ndarray, explained: np.ndarray) -> DataFrame:
    """One row per vector ``x`` and component, with the vector's ``vec_id``."""
    size, count = weights.shape
    means = np.array([s / n for s in sums])
    exact = np.array(sums, dtype=object)

    def deviations(x: np.ndarray) -> list[int | None]:
        widest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
        # Python's own integers where 64 bits might not do; a sum beyond them is null.
        apart = n * x - exact.astype(np.int64) if size * widest ** 2 < 1 << 63 else n * x.astype(object) - exact
        return [d if d < 1 << 63 else None for d in (apart ** 2).sum(axis=1).tolist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = vector_rows(batch.column(1), size), np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(len(rows), n)), pa.array(deviations(x), pa.int64()).take(pa.array(rows)),
                 pa.array(((x - means) @ weights).ravel()), pa.array(np.tile(explained, len(batch)))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(run, f"vec_id {id_type}, {RESULT_COLUMNS}")


def whiten(embeddings: DataFrame, components: int = 4, scale: int = SCALE) -> DataFrame:
    """Whitened coordinates of every vector on the leading components.

    ``embeddings(vec_id, embedding)`` gives rows ``(vec_id, component, n, deviation, whitened,
    explained, identity_error)``, one per vector and component. Vectors are compared as integers
    ``x = floor(scale * embedding)``. Means and covariance are taken over the ``n`` distinct
    vectors, so copies weigh nothing. ``deviation`` is the exact sum of ``(n * x - S)^2`` with ``S``
    the sum of all vectors, null beyond 64 bits; ``explained`` is the component's share of the
    variance; ``identity_error`` is how far the covariance of the whitened vectors is from the identity.

    Null vectors and those with null or non-finite entries are left out. Vectors of different
    lengths have no common covariance: only those of the most frequent length, the largest of
    several, are whitened. Repeated rows are kept. There are fewer components where the vectors
    span fewer dimensions, and no rows for an empty table or a single vector. Other columns are ignored.
    """
    valid = valid_vectors(embeddings.select("vec_id", "embedding"))
    lengths = valid.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    vectors = valid.where(F.size("embedding") == (common["size"] if common else 0)).select("vec_id", floor_scaled(F.col("embedding"), scale).alias("x"))
    fit = written(vectors.select("x").distinct(), "distinct-vectors")
    # Decimals, so that no sum can overflow.
    entries = (fit.select(F.posexplode("x").alias("place", "entry")).groupBy("place")
               .agg(F.sum(F.col("entry").cast("decimal(19,0)")).alias("total"), F.count("entry").alias("n")).orderBy("place").collect())
    sums, n = [int(row["total"]) for row in entries], entries[0]["n"] if entries else 0
    variance = covariance(fit, sums, n) if n else np.zeros((0, 0))
    values, axes = leading_eigenpairs(variance, components)
    if not len(values):
        return valid.limit(0).selectExpr("vec_id", *(f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in RESULT_COLUMNS.split(", ")),
                                         "cast(null as double) as identity_error")
    weights, explained = axes / np.sqrt(values), values / np.trace(variance)
    error = _identity_error(fit, sums, n, weights)
    return _projected(vectors, sums, n, weights, explained).withColumn("identity_error", F.lit(error))


def _identity_error(fit: DataFrame, sums: list[int], n: int, weights: np.ndarray) -> float:
    """The largest entry by which the covariance of the whitened fit list departs from the identity."""
    size, count = weights.shape
    means = np.array([s / n for s in sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = ((vector_rows(batch.column(0), size) - means) @ weights).T
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [f"w{k}" for k in range(count)])

    whitened = fit.select("x").mapInArrow(project, ", ".join(f"w{k} double" for k in range(count)))
    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(f"w{i}", f"w{j}").alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(found[f"c{i}_{j}"] - (i == j)) for i, j in pairs)
