"""PCA whitening of embeddings, based on an exact scatter matrix and its exact spectrum.

Vectors are quantised to integers. Each task sums their outer products without rounding and Spark
aggregates the partial sums, so the fit is independent of partitioning, row order and the magnitude
of the mean. No vectors are shuffled. The driver collects one square matrix of the embedding
dimension, then distributes the per-prime and per-root work of ``spectrum`` across tasks.

Exact sums can also be persisted, added and subtracted, so a growing corpus can be refitted
incrementally from each batch's ``compute_moment_table`` output without rereading any vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import localcontext
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, covar_pop, lit

from closebook.llm.spectrum import Eigenpair, leading_eigenpairs
from closebook.llm.tasks import (
    rebatch_by_size,
    map_batches,
    map_in_tasks,
    with_computed_columns,
)
from closebook.llm.vectors import (
    is_finite,
    max_abs_ceil,
    quantise_matrix,
    padded,
    cast_to_fit,
)

# Sums are split into limbs of this many bits to avoid overflow in Spark.
_LIMB_BITS = 62

_DEVIATION_DIGITS = 38


def _filter_finite_embeddings(df: DataFrame) -> DataFrame:
    return df.filter(is_finite(col("embedding")))


def _exact_gram_matrix(points: np.ndarray) -> np.ndarray:
    """Compute ``points.T @ points`` exactly, using float64 when it can represent every sum."""
    bound = len(points) * max_abs_ceil(points) ** 2
    if bound < 1 << 53:
        doubles = points.astype(np.float64)
        return (doubles.T @ doubles).astype(np.int64).astype(object)
    integers = cast_to_fit(bound, points)
    return (integers.T @ integers).astype(object)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], scale: int
) -> Iterator[list]:
    moments = np.zeros((1, 1), object)
    for batch in rebatch_by_size(batches, "embedding"):
        points = quantise_matrix(padded(batch["embedding"], len(moments) - 1), scale)
        gram = _exact_gram_matrix(np.insert(points, 0, 1, axis=1))
        gram[: len(moments), : len(moments)] += moments
        moments = gram
    rows, columns = np.triu_indices(len(moments))
    signs = np.sign(moments[rows, columns])
    magnitudes = np.abs(moments[rows, columns])
    for shift in range(0, max_abs_ceil(magnitudes).bit_length(), _LIMB_BITS):
        limbs = signs * ((magnitudes >> shift) % (1 << _LIMB_BITS))
        yield [rows, columns, np.full(len(rows), shift), limbs.astype(np.int64)]


def _summed(limbs_df: DataFrame) -> DataFrame:
    limb_sum = F.sum(col("limb").cast("decimal(38,0)")).alias("limb")
    return limbs_df.groupBy("scale", "one", "other", "shift").agg(limb_sum)


def compute_moment_table(
    df: DataFrame, scale: int = 1024, removed: bool = False
) -> DataFrame:
    """Compute a fit's sufficient statistics, as a table sized by the embedding dimension alone.

    The table holds the sum of the outer products of ``(1, x)``. A union of such tables represents
    all their rows, minus the rows of tables built with ``removed=True``. Rows are filtered as in
    ``fit_whitening``, and the table is empty if none remain.
    """
    if scale < 1:
        raise ValueError("the scale must be at least 1")
    partial_sums = map_batches(
        _filter_finite_embeddings(df).select("embedding"),
        partial(_compute_partition_moments, scale=scale),
        "one int, other int, shift int, limb long",
    )
    limb = -col("limb") if removed else col("limb")
    return _summed(
        partial_sums.withColumns({"scale": lit(scale).cast("long"), "limb": limb})
    )


def _collect_moment_matrix(moments_df: DataFrame, scale: int) -> np.ndarray:
    """Collect a moment table into a symmetric matrix whose first row holds the count and sums."""
    sums = _summed(moments_df).toArrow()
    if mismatched_scales := set(sums["scale"].unique().to_pylist()) - {scale}:
        raise ValueError(
            f"moments on the scales {sorted(mismatched_scales)} cannot be fitted on {scale}"
        )
    size = sums["other"].to_numpy().max(initial=0) + 1
    upper = np.zeros((size, size), object)
    for i, j, shift, limb_sum in zip(
        *(column.to_pylist() for column in sums.columns[1:])
    ):
        upper[i, j] += int(limb_sum) << shift
    return upper + np.triu(upper, 1).T


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening fitted to ``count`` vectors quantised by ``scale``, with per-dimension ``sums``.

    ``trace`` and the eigenvalues of ``components`` refer to the scatter matrix, defined here as
    the covariance times the squared count.
    """

    scale: int
    count: int
    sums: np.ndarray
    trace: int
    components: tuple[Eigenpair, ...]

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(component.value / self.trace) for component in self.components]

    def _centred(self, embeddings: pa.Array) -> np.ndarray:
        """Mean-centre as ``count * x - sums``; scaling by the count keeps the values integral."""
        points = quantise_matrix(padded(embeddings, len(self.sums)), self.scale)
        bound = (self.count + 1) * max_abs_ceil(points) + max_abs_ceil(self.sums)
        centred = cast_to_fit(bound, points) * self.count
        centred[:, : len(self.sums)] -= cast_to_fit(bound, self.sums)
        return centred

    def _projected(self, centred: np.ndarray) -> np.ndarray:
        """Project in float64, or in Decimal if rounding would swamp a low-variance component."""
        max_abs = max_abs_ceil(centred)
        with localcontext(prec=40 + max_abs.bit_length() // 3):
            scaled = [
                component.vector / component.value.sqrt()
                for component in self.components
            ]
            weights = np.array(scaled, object).reshape(len(scaled), len(self.sums)).T
            if (
                centred.dtype != object
                and max_abs * np.abs(weights).max(initial=0) < 1 << 16
            ):
                return centred.astype(np.float64) @ weights.astype(np.float64)
            return (centred.astype(object) @ weights).astype(np.float64)

    def transform(self, embeddings: pa.Array) -> list:
        """Return the whitened coordinates and the deviation of each vector."""
        centred = self._centred(embeddings)
        coordinates = self._projected(centred[:, : len(self.sums)])
        offsets = np.arange(len(centred) + 1, dtype=np.int32) * len(self.components)
        integers = cast_to_fit(centred.shape[1] * max_abs_ceil(centred) ** 2, centred)
        deviations = (integers * integers).sum(axis=1).tolist()
        return [
            pa.ListArray.from_arrays(offsets, coordinates.ravel()),
            [value if value < 10**_DEVIATION_DIGITS else None for value in deviations],
        ]


def fit_whitening(
    df: DataFrame, components: int = 8, scale: int = 1024
) -> WhiteningModel:
    """Fit PCA whitening to ``floor(scale * x)`` of each ``embedding``, using population covariance.

    Vectors that are null or contain a null or non-finite entry are excluded. Shorter vectors are
    zero-padded, and rows are not deduplicated. Components are sorted by descending eigenvalue, and
    repeated eigenvalues get an orthonormal basis of their eigenspace. Zero-variance directions
    cannot be whitened, so rank-deficient data yields fewer components: none if the table is empty
    or all vectors are identical.
    """
    return fit_whitening_from_moments(
        compute_moment_table(df, scale), components, scale
    )


def fit_whitening_from_moments(
    moments_df: DataFrame, components: int = 8, scale: int = 1024
) -> WhiteningModel:
    """Fit from a union of ``compute_moment_table`` results, exactly as if from the source rows.

    The model has the dimension of the longest vector ever added. Removing rows that were never
    added raises ``ValueError`` if it leaves a negative count or a negative variance.
    """
    if components < 1:
        raise ValueError("there must be at least 1 component")
    moments = _collect_moment_matrix(moments_df, scale)
    count, sums = moments[0, 0], moments[0, 1:]
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)
    if min([count, *scatter.diagonal()]) < 0:
        raise ValueError(
            "rows have been removed from these moments that were never added"
        )
    eigenpairs = leading_eigenpairs(
        scatter, components, partial(map_in_tasks, moments_df.sparkSession)
    )
    return WhiteningModel(
        scale, count, sums, sum(scatter.diagonal()), tuple(eigenpairs)
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Keep the rows with a finite ``embedding`` and add ``whitened`` and ``deviation`` columns.

    ``whitened`` has one coordinate per component. ``deviation`` is the exact squared norm of
    ``count * x - sums``, which ranks outliers without rounding; it is null beyond 38 digits.
    No id column is required, and duplicate rows are preserved.
    """
    schema = f"whitened array<double>, deviation decimal({_DEVIATION_DIGITS},0)"
    return with_computed_columns(
        _filter_finite_embeddings(df), col("embedding"), model.transform, schema
    )


def identity_error(df: DataFrame, components: int) -> float:
    """Return the max absolute difference between the ``whitened`` covariance and the identity."""
    coordinates = col("whitened")
    errors = (
        F.abs(covar_pop(coordinates[i], coordinates[j]) - int(i == j))
        for i, j in combinations_with_replacement(range(components), 2)
    )
    return df.agg(array_max(array(lit(0.0), *errors))).first()[0]
