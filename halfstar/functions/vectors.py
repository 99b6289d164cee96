"""Small dense linear algebra on array columns.

Sums across rows use one built-in aggregate per element, so they benefit from map-side partial
aggregation. Per-row operations are vectorized with NumPy over Arrow batches.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two array columns."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(size)))


def weighted_sum(vector: str, weight: str, size: int) -> Column:
    """Aggregate function: sum an array column element-wise, weighted by a SQL expression."""
    return _array_expr(f"sum(({weight}) * {vector}[{i}])" for i in range(size))


def outer_product_sum(vector: str, size: int) -> Column:
    """Aggregate function: sum each vector's outer product with itself, as a packed lower triangle."""
    return _array_expr(
        f"sum({vector}[{i}] * {vector}[{j}])" for i, j in zip(*np.tril_indices(size))
    )


def random_vector(key: str, size: int, scale: str = "1") -> Column:
    """Generate a pseudorandom vector in ``[-scale, scale]`` that is deterministic for each key."""
    return _array_expr(
        f"({scale}) * xxhash64({key}, {i}) / pow(2, 63)" for i in range(size)
    )


def multiply_by_matrix(vector: Column | str, matrix: np.ndarray) -> Column:
    """Multiply each row's vector by a small constant matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        product = (
            vectors.flatten().to_numpy().reshape(len(vectors), len(matrix)) @ matrix
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, product.ravel())

    return multiply(vector)


def make_quantizer(step: float) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that rounds values to multiples of ``step`` (a no-op if ``step`` is 0)."""
    # Adding 0.0 normalizes -0.0 to 0.0, so all zeros have the same byte representation.
    return lambda values: np.rint(values / step) * step + 0.0 if step else values


def quantize_vector(vector: Column, step: float) -> Column:
    """Round each element of a vector to a multiple of ``step`` (a no-op if ``step`` is 0)."""
    quantize = make_quantizer(step)

    @F.arrow_udf("array<double>")
    def quantize_batch(vectors: pa.Array) -> pa.Array:
        offsets = vectors.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            offsets - offsets[0], quantize(vectors.flatten().to_numpy())
        )

    return quantize_batch(vector) if step else vector


def solve_ridge(gram: str, moment: str, penalty: Column, size: int) -> Column:
    """Solve ``(gram + penalty * I) x = moment`` per row, with ``gram`` as a packed lower triangle."""

    @F.arrow_udf("array<double>")
    def solve(
        packed_grams: pa.Array, moments: pa.Array, penalties: pa.Array
    ) -> pa.Array:
        n, (i, j) = len(moments), np.tril_indices(size)
        systems = np.empty((n, size, size))
        systems[:, i, j] = systems[:, j, i] = (
            packed_grams.flatten().to_numpy().reshape(n, len(i))
        )
        systems += penalties.to_numpy()[:, None, None] * np.eye(size)
        solutions = np.linalg.solve(
            systems, moments.flatten().to_numpy().reshape(n, size, 1)
        )
        return pa.ListArray.from_arrays(
            np.arange(n + 1, dtype=np.int32) * size, solutions.ravel()
        )

    return solve(gram, moment, penalty)


def _array_expr(elements) -> Column:
    return F.expr(f"array({', '.join(elements)})")
