"""Truncated SVD of an uncentred sparse matrix by subspace iteration (Halko, Martinsson and Tropp, 2011).

Spark's built-in solver refines one vector per pass and needs about a thousand passes for 300 components.
Refining all components at once takes about five.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.features.vectors import FEATURE_COLUMNS, to_feature_block
from tagloom.operators.sampling import SEED
from tagloom.plans.blocks import Block, Blocks, Sums
from tagloom.plans.matrices import multiply, sparse_matrix, to_coo, to_lists
from tagloom.plans.parallel import driver_memory

SVD_RANK = 300

# Oversampling speeds up convergence of the trailing requested components.
_N_OVERSAMPLES = 100
# Iteration stops once the relative gain in the captured sum of squares falls below this tolerance.
_MIN_GAIN = 0.01
_MAX_PASSES = 30
# A total variance below this is treated as floating-point error.
_VARIANCE_EPSILON = 1e-12
# The QR decomposition holds about five double-precision copies of the basis.
_DRIVER_BYTES_PER_ELEMENT = 40


def fit_svd_components(
    features_df: DataFrame, n_sparse: int, rank: int = SVD_RANK, seed: int = SEED
) -> np.ndarray:
    """Compute the leading right singular vectors of the sparse features, as orthonormal columns.

    Returns `rank` vectors, or fewer if the matrix has fewer rows or columns.
    """
    if n_sparse == 0:
        return np.zeros((0, 0))
    with Blocks(
        features_df.select(*FEATURE_COLUMNS),
        lambda batch: to_feature_block(batch, n_sparse, 0),
    ) as blocks:
        rank = min(rank, blocks.n_rows, n_sparse)
        subspace_dim = min(rank + _N_OVERSAMPLES, blocks.n_rows, n_sparse)
        with driver_memory(_DRIVER_BYTES_PER_ELEMENT * n_sparse * subspace_dim):
            return _run_subspace_iteration(blocks, n_sparse, subspace_dim, rank, seed)


def _run_subspace_iteration(
    blocks: Blocks, n_sparse: int, subspace_dim: int, rank: int, seed: int
) -> np.ndarray:
    subspace = np.random.default_rng(seed).standard_normal(
        (n_sparse, subspace_dim), np.float32
    )
    sum_squares = 0.0
    for _ in range(_MAX_PASSES):
        basis = _whiten(subspace)
        [subspace] = blocks.total(_gram_product, basis)
        eigenvalues = np.linalg.eigvalsh(basis.T @ subspace)
        # Shifting the spectrum down suppresses the unwanted components faster (Feng et al., 2024).
        subspace -= basis * (eigenvalues[0] / 2)
        prev_sum_squares = sum_squares
        sum_squares = eigenvalues[-rank:].sum()
        if sum_squares - prev_sum_squares <= _MIN_GAIN * sum_squares:
            break
    basis = np.linalg.qr(subspace.astype(np.float64)).Q
    [gram] = blocks.total(_projected_gram, np.ascontiguousarray(basis))
    return basis @ np.linalg.eigh(gram).eigenvectors[:, : -rank - 1 : -1]


def _gram_product(block: Block, basis: np.ndarray) -> Sums:
    return (multiply(block.transposed, multiply(block.sparse, basis)),)


def _projected_gram(block: Block, basis: np.ndarray) -> Sums:
    projected = multiply(block.sparse, basis, np.float64)
    return (projected.T @ projected,)


def _whiten(matrix: np.ndarray) -> np.ndarray:
    """Return nearly orthonormal columns with the same span, at a fraction of the cost of a QR decomposition."""
    matrix_f64 = matrix.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix_f64.T @ matrix_f64)
    floor = max(eigenvalues[-1] * 1e-12, np.finfo(np.float32).tiny)
    return (
        matrix_f64 @ (eigenvectors / np.sqrt(np.maximum(eigenvalues, floor)))
    ).astype(np.float32)


def project(vector: Column, components: Broadcast) -> Column:
    """Project an (indices, weights) struct onto the broadcast SVD components."""

    def project_batch(vectors: pa.Array) -> pa.Array:
        sparse = sparse_matrix(
            *to_coo(vectors.field("indices"), vectors.field("weights")), len(vectors)
        )
        return to_lists(multiply(sparse, components.value[0], np.float64))

    return F.arrow_udf(project_batch, "array<double>")(vector)


def explained_variance(original_df: DataFrame, reduced_df: DataFrame) -> DataFrame:
    """Return the singular value of each component in `reduced_df` and the fraction of original variance it explains."""
    n_rows = original_df.count()
    weight = F.col("weights")
    column_variances = (
        original_df.select(F.inline(F.arrays_zip("indices", "weights")))
        .groupBy("indices")
        .agg(
            (F.sum(weight * weight) / n_rows - (F.sum(weight) / n_rows) ** 2).alias(
                "variance"
            )
        )
    )
    total_variance = column_variances.agg(F.sum("variance")).first()[0] or 0.0

    coordinate = F.col("coordinate")
    variance_ratio = (
        F.var_pop(coordinate) / total_variance
        if total_variance > _VARIANCE_EPSILON
        else F.lit(0.0)
    )
    return (
        reduced_df.select(F.posexplode_outer("dense").alias("position", "coordinate"))
        .groupBy((F.col("position") + 1).alias("component"))
        .agg(
            F.sqrt(F.sum(coordinate * coordinate)).alias("singular_value"),
            variance_ratio.alias("variance_ratio"),
        )
        .filter(F.col("component").isNotNull())
        .withColumn(
            "cumulative_ratio",
            F.least(
                F.sum("variance_ratio").over(Window.orderBy("component")), F.lit(1.0)
            ),
        )
    )
