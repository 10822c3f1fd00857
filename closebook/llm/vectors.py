"""Convert vector columns to matrices and quantise them to overflow-safe integers."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite entries."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(True)


def padded(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as the rows of a matrix, right-padding shorter ones with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    entries = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), entries.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = entries
    return matrix


def max_abs_ceil(matrix: np.ndarray) -> int:
    """Return the maximum absolute value in a matrix, rounded up."""
    return math.ceil(np.abs(matrix).max(initial=0, keepdims=True).item())


def cast_to_fit(bound: int, integers: np.ndarray) -> np.ndarray:
    """Cast to int64 if ``bound`` fits, otherwise to slower arbitrary-precision Python ints."""
    return integers.astype(np.int64 if bound < 1 << 63 else object, copy=False)


def quantise_matrix(matrix: np.ndarray, scale: int) -> np.ndarray:
    """Compute ``floor(scale * x)`` for each entry of a matrix of finite values."""
    doubles = matrix.astype(np.float64)
    if max_abs_ceil(doubles) * scale < 1 << 62:
        return np.floor(doubles * scale).astype(np.int64)
    return np.frompyfunc(lambda entry: math.floor(Fraction(entry) * scale), 1, 1)(
        doubles
    )
