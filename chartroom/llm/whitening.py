"""PCA whitening of embeddings, using an exact covariance matrix that is reproducible across runs and clusters.

Vectors are first quantized to an integer grid. Tasks then accumulate only sums of squares of centred values: one for
each dimension, and one for the sum of each pair of dimensions. The polarisation identity

    Cov(a, b) = (Var(a + b) - Var(a) - Var(b)) / 2

gives every cross-covariance. In floating point this would risk catastrophic cancellation. Integer arithmetic is
exact and independent of task completion order. Only the final matrix is rounded, for ``eigh``.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    floor,
    greatest,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from chartroom.llm.arrays import list_array, struct_array
from chartroom.llm.rows import with_fields
from chartroom.scaling.scratch import materialize, temporary_scratch

_LONG_LIMIT, _DECIMAL_LIMIT = 2**63, 10**38
# Tasks split arbitrary-precision sums into digits of this many bits so that Spark can aggregate them as longs.
_DIGIT_BITS = 32


@dataclass(frozen=True)
class Centroid:
    """Exact mean of ``n`` quantized points, stored as ``whole + remainder / n`` per dimension."""

    n: int
    whole: np.ndarray
    remainder: np.ndarray

    def offsets(self, points: pa.Array) -> np.ndarray:
        """Return ``points - whole`` as int64, or as Python integers if sums of products could overflow."""
        matrix = points.flatten().to_numpy().reshape(len(points), len(self.whole))
        offset_bound = 1 + np.abs(matrix.astype(float) - self.whole).max(initial=0)
        fits_int64 = (
            4 * offset_bound * max(offset_bound, self.n) * max(matrix.shape)
            < _LONG_LIMIT / 2
        )
        return (
            matrix - self.whole
            if fits_int64
            else matrix.astype(object) - self.whole.astype(object)
        )


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model fitted on embeddings quantized as ``floor(resolution * value)``.

    ``axes`` has one unit eigenvector column for each of the descending ``eigenvalues``. ``trace`` is the total
    variance. ``identity_error`` is the maximum absolute difference between the whitened covariance of the
    training points and the identity matrix.
    """

    resolution: int
    centre: Centroid
    axes: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """Explained variance ratio of each component."""
        return [value / self.trace for value in self.eigenvalues.tolist()]

    def project(self, offsets: np.ndarray) -> np.ndarray:
        """Project the output of :meth:`Centroid.offsets` to whitened coordinates."""
        return (
            (offsets.astype(float) - self.centre.remainder / self.centre.n)
            @ self.axes
            / np.sqrt(self.eigenvalues)
        )


def fit_whitening(
    vectors: DataFrame, *, components: int | None = None, resolution: int = 256
) -> Whitening:
    """Fit a whitening model on the ``embedding`` column, keeping the top ``components`` axes (all by default).

    Quantized points are deduplicated so that duplicates do not bias the axes. All rows are read, but the data
    collected to the driver scales with the number of dimension pairs rather than the row count.

    Null or empty vectors are excluded, as are those with an element that is null, non-finite or overflows a long
    when quantized. If lengths differ, only the most common is used, with ties going to the longest. Zero-variance
    directions cannot be whitened and are dropped, so empty input or a single point yields no axes. Each axis's
    largest-magnitude entry is positive. Equal eigenvalues get an arbitrary but deterministic orthonormal basis.
    """
    if resolution < 1 or (components is not None and components < 1):
        raise ValueError("components and resolution must be positive")
    with temporary_scratch(vectors.sparkSession):
        quantized = vectors.where(_fits_grid(resolution)).select(
            _quantize_embedding(resolution).alias("point")
        )
        points = materialize(quantized.distinct())
        centroid = _compute_centroid(points)
        if centroid.n < 2:
            return Whitening(
                resolution,
                centroid,
                np.zeros((len(centroid.whole), 0)),
                np.zeros(0),
                0.0,
            )
        points = points.where(size("point") == len(centroid.whole))
        covariance = compute_covariance(points, centroid)
        model = Whitening(
            resolution,
            centroid,
            *_compute_principal_axes(covariance, components),
            covariance.trace().item(),
        )
        return replace(model, identity_error=_compute_identity_error(points, model))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, the projection of each ``embedding`` onto the principal axes, scaled to unit variance.

    Also adds ``deviation``, the quantized point's squared distance from the centroid, multiplied by ``n`` squared
    to make it an integer. The value is exact, or null if it exceeds 38 digits. No shuffle is needed.

    Both are null for vectors that :func:`fit_whitening` would exclude. Null IDs and duplicate rows are processed
    normally, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    centroid = model.centre

    def whiten_points(points: pa.Array) -> pa.Array:
        offsets = centroid.offsets(points.drop_null())
        whitened = model.project(offsets)
        deviations = [
            value if value < _DECIMAL_LIMIT else None
            for value in _scaled_squared_distances(offsets, centroid)
        ]
        results = struct_array(
            whitened=list_array(
                np.arange(len(whitened) + 1) * whitened.shape[1], whitened.ravel()
            ),
            deviation=pa.array(deviations, pa.decimal128(38, 0)),
        )
        is_null = points.is_null().to_numpy(zero_copy_only=False)
        return results.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

    is_valid = _fits_grid(model.resolution) & (size("embedding") == len(centroid.whole))
    whiten_udf = arrow_udf(
        whiten_points, "struct<whitened: array<double>, deviation: decimal(38, 0)>"
    )
    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every filter on its result.
    return with_fields(
        vectors,
        whiten_udf.asNondeterministic()(
            when(is_valid, _quantize_embedding(model.resolution))
        ),
    )


def compute_covariance(points: DataFrame, centroid: Centroid) -> np.ndarray:
    """Compute the population covariance matrix of the quantized ``point`` column. Each entry is correctly rounded."""
    n_dims = len(centroid.whole)
    rows, cols = np.triu_indices(n_dims)

    def sum_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_dims * (n_dims + 1) // 2, object)
        shift = 0
        for batch in batches:
            sums += _sums_of_squares(centroid.offsets(batch["point"])).astype(object)
        while len(cells := np.flatnonzero(sums)):
            digits = (sums[cells] % (1 << _DIGIT_BITS)).astype(np.int64)
            yield pa.record_batch(
                [cells, np.full(len(cells), shift), digits], ["cell", "place", "digit"]
            )
            sums = sums >> _DIGIT_BITS
            shift = shift + _DIGIT_BITS

    digit_sums = (
        points.mapInArrow(sum_squares, "cell long, place long, digit long")
        .groupBy("cell", "place")
        .sum("digit")
    )
    cells, shifts, digits = (
        column.to_numpy() for column in digit_sums.toArrow().columns
    )
    square_sums = np.zeros(len(rows), object)
    np.add.at(square_sums, cells, digits.astype(object) << shifts.astype(object))

    # Tasks centred on the integer part of the mean. Correct for the fractional part, giving n^2 times each variance.
    is_off_diagonal = rows != cols
    remainder = centroid.remainder.astype(object)
    variances = (
        centroid.n * square_sums
        - (remainder[rows] + is_off_diagonal * remainder[cols]) ** 2
    )
    diagonal = variances[~is_off_diagonal]
    scaled_covariance = np.where(
        is_off_diagonal, variances - diagonal[rows] - diagonal[cols], 2 * variances
    )
    covariance = np.empty((n_dims, n_dims))
    covariance[rows, cols] = covariance[cols, rows] = scaled_covariance / (
        2 * centroid.n**2
    )
    return covariance


def _sums_of_squares(offsets: np.ndarray) -> np.ndarray:
    """Return sums of squares for each dimension and each pairwise sum, as a row-major upper triangle."""
    dimensions = np.ascontiguousarray(offsets.T)
    rows = []
    for i, values in enumerate(dimensions):
        terms = dimensions[i:] + values
        terms[0] = values
        rows.append(np.einsum("ij,ij->i", terms, terms))
    return np.concatenate(rows)


def _scaled_squared_distances(offsets: np.ndarray, centroid: Centroid) -> np.ndarray:
    """Sum ``(n * offset - remainder) ** 2`` per row, expanded so that only the final steps need arbitrary precision."""
    squares = np.einsum("ij,ij->i", offsets, offsets)
    products = offsets @ centroid.remainder.astype(offsets.dtype)
    constant = sum(value**2 for value in centroid.remainder.tolist())
    return (
        centroid.n**2 * squares.astype(object)
        - 2 * centroid.n * products.astype(object)
        + constant
    )


def _fits_grid(resolution: int) -> Column:
    """Check that ``embedding`` can be quantized to longs. Never returns null. Spark sorts NaN above infinity."""
    max_abs = greatest(
        F.abs(array_max("embedding").cast("double")),
        F.abs(array_min("embedding").cast("double")),
    )
    return coalesce(
        (max_abs < _LONG_LIMIT / resolution) & ~exists("embedding", isnull), lit(False)
    )


def _quantize_embedding(resolution: int) -> Column:
    return transform("embedding", lambda x: floor(x.cast("double") * resolution))


def _compute_centroid(points: DataFrame) -> Centroid:
    """Compute the mean of the points with the most common dimensionality."""
    length_counts = points.groupBy(size("point").alias("width")).count()
    n_dims, n = length_counts.orderBy(desc("count"), desc("width")).first() or (0, 0)
    entries = points.where(size("point") == n_dims).select(
        posexplode("point").alias("dimension", "entry")
    )
    sums = sorted(
        entries.groupBy("dimension")
        .agg(F.sum(col("entry").cast("decimal(38, 0)")))
        .collect()
    )
    return Centroid(
        n,
        *np.array([divmod(int(total), n) for _, total in sums], np.int64)
        .reshape(n_dims, 2)
        .T,
    )


def _compute_principal_axes(
    covariance: np.ndarray, components: int | None
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    # Eigenvalues below this tolerance are within the rounding error of the largest one.
    tolerance = 8 * len(eigenvalues) * np.finfo(float).eps * eigenvalues[-1]
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:components]
    axes = eigenvectors[:, top_indices]
    return (
        axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))]),
        eigenvalues[top_indices],
    )


def _compute_identity_error(points: DataFrame, model: Whitening) -> float:
    n_components = len(model.eigenvalues)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((n_components, n_components))
        for batch in batches:
            whitened = model.project(model.centre.offsets(batch["point"]))
            products += whitened.T @ whitened
        rows, cols = np.triu_indices(n_components)
        yield pa.record_batch(
            [rows, cols, products[rows, cols]], ["first", "second", "product"]
        )

    residual = F.sum("product") / model.centre.n - (col("first") == col("second")).cast(
        "int"
    )
    cells = points.mapInArrow(
        sum_products, "first long, second long, product double"
    ).groupBy("first", "second")
    return cells.agg(F.abs(residual).alias("miss")).agg(F.max("miss")).first()[0]
