"""Whitening of embeddings: uncorrelated components of unit variance.

Three passes over the vectors, which stay where they are: exact sums per dimension, the
covariance about the mean, and the projection on its leading eigenvectors.  Only sums and
matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderguard.llm.eigen import leading_eigenvectors

#: Vectors are measured in steps of 1 / SCALE and shifted by OFFSET, so that sums are whole numbers.
SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: A component with a smaller share of the total variance is rounding noise.
LEAST_SHARE = 1e-12
#: Rows that are turned into a matrix at once.
BLOCK_ROWS = 4096


def usable_vectors(table: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and holds only finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return table.where(F.col(vector_column).isNotNull() & F.forall(vector_column, finite))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """A matrix with a row of whole numbers for each vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return (np.floor(SCALE * flat) + OFFSET).astype(np.int64).reshape(len(vectors), -1)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            yield whole_numbers(batch.column(0).slice(at, BLOCK_ROWS))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part``, a matrix of one shape for any rows, over all vectors.

    Each task sends one matrix, row by row, and Spark adds the rows up.  Tasks are merged
    until there are a few per core, so that their matrices don't grow with the data.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for matrix in _matrices(batches):
            total = part(matrix) if total is None else total + part(matrix)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["line", "sums"])

    tasks = vectors.coalesce(4 * vectors.sparkSession.sparkContext.defaultParallelism)
    sums = (tasks.mapInArrow(run, f"line int, sums array<{kind}>").select("line", F.posexplode("sums").alias("place", "value"))
            .groupBy("line", "place").agg(F.sum("value").alias("value")).toPandas())
    if not len(sums):
        return np.zeros((0, 0))
    out = np.zeros((sums.line.max() + 1, sums.place.max() + 1), sums.value.dtype)
    out[sums.line, sums.place] = sums.value
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict:
    """Means and components of usable vectors (a table with one column, the vector).

    Vectors of different lengths are an error.  The model holds ``n``, the ``sums`` per dimension,
    the unit ``vectors`` as columns, their ``variances`` by falling size and the ``total``
    variance.  Components without variance are left out, so there can be fewer than asked
    for; without any vector there are none.
    """
    shortest, longest = vectors.select(F.size(vectors.columns[0]).alias("size")).agg(F.min("size"), F.max("size")).first()
    if shortest != longest:
        raise ValueError("all vectors must have one length")
    sums = _summed(vectors, lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]), "bigint")
    if not sums.size:
        return {"n": 0, "sums": np.zeros(0, np.int64), "vectors": np.zeros((0, 0)), "variances": np.zeros(0), "total": 0.0}
    n, sums = int(sums[1, 0]), sums[0]
    centred = lambda x: (n * x - sums) / n
    covariance = _summed(vectors, lambda x: centred(x).T @ centred(x), "double") / n
    variances, axes = leading_eigenvectors(covariance, components)
    total = float(np.trace(covariance))
    real = variances > LEAST_SHARE * total
    return {"n": n, "sums": sums, "vectors": axes[:, real], "variances": variances[real], "total": total}


def _whitened(x: np.ndarray, model: dict) -> np.ndarray:
    return (model["n"] * x - model["sums"]) / model["n"] @ (model["vectors"] / np.sqrt(model["variances"]))


def identity_error(vectors: DataFrame, model: dict) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    k = len(model["variances"])
    if not k:
        return 0.0
    mean = _summed(vectors, lambda x: _whitened(x, model).sum(axis=0, keepdims=True), "double") / model["n"]
    centred = lambda x: _whitened(x, model) - mean
    return float(np.abs(_summed(vectors, lambda x: centred(x).T @ centred(x), "double") / model["n"] - np.eye(k)).max())


def whiten(table: DataFrame, model: dict, vector_column: str = "embedding") -> DataFrame:
    """``table``'s usable rows with whitened (one number per component) and deviation.

    ``deviation`` is the exact squared distance from the mean, times n squared, in steps of
    the whole numbers; one that exceeds 64 bits is an error.  The vector is left out, as are
    columns that already have one of these names.
    """
    shared = table.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<whitened array<double>, deviation bigint>")
    def project(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for array in arrays:
            answers = [pa.array([], pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())]))]
            for at in range(0, len(array), BLOCK_ROWS):
                x = whole_numbers(array.slice(at, BLOCK_ROWS))
                apart = model["n"] * x - model["sums"]
                if len(x) and (apart.astype(float) ** 2).sum(axis=1).max() >= 2.0 ** 63:
                    raise OverflowError("the exact deviation of a vector exceeds 64 bits")
                answers.append(pa.StructArray.from_arrays(
                    [pa.array(list(_whitened(x, model)), pa.list_(pa.float64())), pa.array((apart ** 2).sum(axis=1))], names=["whitened", "deviation"]))
            yield pa.concat_arrays(answers)

    rows = usable_vectors(table, vector_column).drop("whitened", "deviation")
    return rows.withColumn("_answer", project(F.col(vector_column))).select("*", "_answer.*").drop("_answer", vector_column)
