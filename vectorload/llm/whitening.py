"""Whiten embeddings using shifted CholeskyQR (Fukaya et al., 2020).

Forming a covariance matrix squares the condition number and loses any direction about 10^8 times
weaker than the strongest, so the centred rows are orthogonalised instead. Each pass solves them
against the triangular factors found so far and accumulates the Gram matrix of the result, whose
Cholesky factor becomes the next factor. A small diagonal shift prevents numerical breakdown. The
product R of the factors has the same singular values and right singular vectors as the rows.

Rows are never shuffled or persisted. Each pass collects one d x d matrix to the driver, where d is
the vector dimension.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload.functions.columns import column
from vectorload.llm.tasks import Columns, map_partitions

MAX_DIMENSION = 4096

_ROUNDOFF = np.finfo(np.float64).eps / 2
# Larger entries could overflow a sum of squares.
_MAX_ENTRY_MAGNITUDE = 1e140
# Each shifted pass gains about five digits, so this many passes reach the precision of the input.
_MAX_PASSES = 4
# A Gram matrix with at most this condition number is factorised to full precision.
_CONDITION_NUMBER_THRESHOLD = 100


@dataclass(frozen=True)
class Whitening:
    """The fitted ``mean`` and principal ``components`` (one per row) of ``n_rows`` vectors.

    Components are unit vectors, sorted by descending ``variances`` (divisor ``n_rows``) and signed
    so that their largest-magnitude entry is positive. Components with equal variance form an
    arbitrary orthogonal basis of their subspace.
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def project(self, vectors: pa.Array) -> np.ndarray:
        """Whiten an array of valid vectors, returning one row per vector."""
        return _centre_vectors(vectors, self.mean) @ (
            self.components.T / np.sqrt(self.variances)
        )


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its entries are numbers below 10^140 in magnitude."""
    in_range = F.forall(
        vector, lambda entry: F.abs(entry.cast("double")) < _MAX_ENTRY_MAGNITUDE
    )
    return F.coalesce(in_range, F.lit(False))


def fit_whitening(
    rows: DataFrame, vector_col: str = "embedding", n_components: int | None = None
) -> Whitening:
    """Fit a whitening transform on ``vector_col``, keeping at most ``n_components``.

    Scans the input three times, or up to five if it is ill-conditioned. Vectors that fail
    :func:`is_valid_vector` are skipped, duplicates are kept, and short or empty vectors are
    zero-padded. Directions that vary only by rounding error are dropped, so empty input, a single
    row or identical rows yield no components. Other columns are not read.
    """
    vectors = _select_valid_vectors(rows, vector_col)
    n_rows, mean = _count_and_mean(vectors)
    factors = _triangular_factors(vectors, n_rows, mean) if len(mean) else []
    if not factors:
        return Whitening(n_rows, mean, np.empty((0, len(mean))), np.empty(0), 0.0)

    _, singular_values, directions = np.linalg.svd(
        functools.reduce(np.matmul, reversed(factors))
    )
    stddevs = singular_values / np.sqrt(n_rows)
    noise_floor = (
        (len(mean) + np.sqrt(n_rows)) * _ROUNDOFF * (stddevs[0] + np.abs(mean).max())
    )
    components = directions[stddevs > noise_floor][:n_components]
    largest = np.take_along_axis(components, np.abs(components).argmax(1)[:, None], 1)
    variances = stddevs**2
    return Whitening(
        n_rows,
        mean,
        components * np.sign(largest),
        variances[: len(components)],
        variances.sum(),
    )


def whiten(
    rows: DataFrame,
    model: Whitening,
    vector_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Add the whitened ``vector_col`` as ``output_col``, replacing any column with that name.

    The output is null for invalid vectors. Entries beyond the fitted dimension are ignored.
    """

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return _to_list_array(model.project(vectors))

    is_valid = is_valid_vector(column(vector_col))
    entries = F.when(is_valid, column(vector_col).cast("array<double>")).otherwise(
        F.array()
    )
    return rows.withColumn(output_col, F.when(is_valid, project(entries)))


def identity_error(
    rows: DataFrame, model: Whitening, vector_col: str = "embedding"
) -> float:
    """Return the maximum deviation of the training rows' whitened covariance from the identity."""
    size = len(model.components)
    if not size:
        return 0.0
    gram = _compute_gram_matrix(
        _select_valid_vectors(rows, vector_col), model.project, size
    )
    return float(np.abs(gram / model.n_rows - np.eye(size)).max())


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``Q @ upper = rows`` for Q by recursive block substitution."""
    if len(upper) == 1:
        return rows / upper[0, 0]
    half = len(upper) // 2
    left = solve_triangular(rows[:, :half], upper[:half, :half])
    right = solve_triangular(
        rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
    )
    return np.hstack([left, right])


def _select_valid_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    vectors = rows.select(column(vector_col).cast("array<double>").alias("vector"))
    return vectors.filter(is_valid_vector(F.col("vector")))


def _count_and_mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    # Prepend 1 to each vector so that the first sum is the row count.
    entries = vectors.select(F.posexplode(F.array_prepend("vector", 1.0)))
    sums = entries.groupBy("pos").sum("col").sort("pos").take(MAX_DIMENSION + 2)
    if len(sums) > MAX_DIMENSION + 1:
        raise ValueError(f"Vectors may have at most {MAX_DIMENSION} entries")
    n_rows, *totals = [total for _, total in sums] or [0]
    return int(n_rows), np.array(totals) / max(n_rows, 1)


def _triangular_factors(
    vectors: DataFrame, n_rows: int, mean: np.ndarray
) -> list[np.ndarray]:
    """Return the factors that orthonormalise the centred rows when applied in order.

    The list is empty if all centred rows are zero.
    """
    size, factors = len(mean), []
    tolerance = 11 * _ROUNDOFF * size * (np.sqrt(n_rows) + size + 1)
    while len(factors) < _MAX_PASSES:
        gram = _compute_gram_matrix(
            vectors, functools.partial(_orthogonalise, mean, tuple(factors)), size
        )
        min_eigval, max_eigval = np.linalg.eigvalsh(gram)[[0, -1]]
        if max_eigval <= 0:
            break
        shift = (
            tolerance * max_eigval
            if not factors or min_eigval <= tolerance * max_eigval
            else 0.0
        )
        factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)
        if not shift and max_eigval <= _CONDITION_NUMBER_THRESHOLD * min_eigval:
            break
    return factors


def _orthogonalise(mean: np.ndarray, factors: tuple, vectors: pa.Array) -> np.ndarray:
    return functools.reduce(solve_triangular, factors, _centre_vectors(vectors, mean))


def _compute_gram_matrix(
    vectors: DataFrame, transform: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Compute the transformed vectors' Gram matrix. Each task shuffles only its upper triangle."""

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        gram = np.zeros((size, size))
        for batch in batches:
            block = transform(batch["vector"])
            gram += block.T @ block
        flat_indices = np.flatnonzero(np.triu(gram))
        yield [flat_indices, gram.ravel()[flat_indices]]

    partial_sums = map_partitions(
        vectors, compute_partial_gram, "cell int, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((size, size))
    upper.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return upper + np.triu(upper, 1).T


def _centre_vectors(vectors: pa.Array, mean: np.ndarray) -> np.ndarray:
    if not len(mean):
        return np.zeros((len(vectors), 0))
    entries = pc.list_slice(
        vectors, 0, len(mean), return_fixed_size_list=True
    ).flatten()
    return entries.fill_null(0.0).to_numpy().reshape(-1, len(mean)) - mean


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())
