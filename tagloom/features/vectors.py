"""Feature vector layout and conversions.

A feature table has a sparse part, `indices` and `weights`, and a dense part, `dense`. Either may be
empty. Storing them separately lets the dense part use BLAS and avoids storing an index per element.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.plans.blocks import Block
from tagloom.plans.matrices import (
    multiply,
    multiply_into,
    sparse_matrix,
    to_coo,
    to_matrix,
    transposed_matrix,
)

FEATURE_COLUMNS = ("indices", "weights", "dense")


class FeatureShape(NamedTuple):
    """The number of sparse and of dense features."""

    n_sparse: int
    n_dense: int

    @property
    def n_features(self) -> int:
        return self.n_sparse + self.n_dense


def l2_normalize(vector: Column) -> Column:
    """Scale a numeric array to unit L2 norm in double precision. A zero vector remains zero."""
    norm = F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    # Keep the norm outside the lambda so it is computed once per row, not once per element.
    divisors = F.array_repeat(
        F.greatest(norm, F.lit(sys.float_info.min)), F.size(vector)
    )
    return F.zip_with(vector, divisors, lambda x, divisor: x / divisor)


def concat_features(shape: FeatureShape) -> tuple[Column, Column]:
    """Concatenate the sparse and dense features, in that order, into `indices` and `weights` columns."""
    dense_indices = F.slice(
        F.sequence(F.lit(shape.n_sparse), F.lit(shape.n_features)), 1, shape.n_dense
    )
    return F.concat("indices", dense_indices).alias("indices"), F.concat(
        "weights", "dense"
    ).alias("weights")


def to_ml_vector(shape: FeatureShape) -> Column:
    """Assemble the sparse and dense features into one sparse Spark ML vector."""
    size = shape.n_features

    def assemble(indices: pa.Array, values: pa.Array) -> pa.Array:
        is_dense = pa.array(np.zeros(len(indices), np.int8))
        sizes = pa.array(np.full(len(indices), size, np.int32))
        return pa.StructArray.from_arrays(
            [is_dense, sizes, indices, values], ["type", "size", "indices", "values"]
        )

    return F.arrow_udf(assemble, VectorUDT())(*concat_features(shape))


def to_single_precision(features_df: DataFrame) -> DataFrame:
    """Cast feature values to float32, the precision `to_feature_block` uses, to reduce data transfer."""
    return features_df.withColumns(
        {name: F.col(name).cast("array<float>") for name in ("weights", "dense")}
    )


def to_feature_block(batch: pa.RecordBatch, n_sparse: int, n_dense: int) -> Block:
    """Convert an Arrow batch of features to a float32 block for `forward` and `backward`."""
    rows, columns, values = to_coo(batch["indices"], batch["weights"])
    values = values.astype(np.float32)
    return Block(
        sparse=sparse_matrix(rows, columns, values, batch.num_rows),
        transposed=transposed_matrix(rows, columns, values, n_sparse),
        dense=to_matrix(batch["dense"], n_dense).astype(np.float32),
    )


def forward(block: Block, coefficients: np.ndarray) -> np.ndarray:
    """Multiply the block's feature matrix, with a trailing intercept column of ones, by `coefficients`."""
    n_sparse = block.transposed.n_rows
    margins = multiply(block.sparse, coefficients)
    margins += block.dense @ coefficients[n_sparse:-1]
    margins += coefficients[-1]
    return margins


def backward(block: Block, row_values: np.ndarray) -> np.ndarray:
    """Multiply the transpose of the block's feature matrix, including the intercept column, by `row_values`."""
    n_sparse = block.transposed.n_rows
    product = np.zeros(
        (n_sparse + block.dense.shape[1] + 1, row_values.shape[1]), np.float32
    )
    product[n_sparse:-1], product[-1] = block.dense.T @ row_values, row_values.sum(
        axis=0
    )
    return multiply_into(product, block.transposed, row_values)


def square_features(block: Block) -> Block:
    """Return a block with the features squared element-wise, for use with `backward`."""
    groups = [
        (rows, columns, values * values)
        for rows, columns, values in block.transposed.groups
    ]
    return Block(
        transposed=Block(n_rows=block.transposed.n_rows, groups=groups),
        dense=block.dense * block.dense,
    )
