"""Truncated SVD of a sparse matrix with any number of rows."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import register_module_by_value
from quotelake.sources.scratch import releasing_stashes, checkpoint_to_parquet

register_module_by_value(__name__)

# Oversampling: extra vectors multiplied in each pass, which greatly reduces the number of passes.
EXTRA_VECTORS = 29

# Maximum error of a result, relative to the largest squared singular value.
TOLERANCE = 1e-11


class Decomposition(NamedTuple):
    """The largest singular `values`, each with a row of `vectors` indexed by sorted `columns`."""

    columns: list
    values: np.ndarray
    vectors: np.ndarray
    sum_of_squares: float


def right_singular_vectors(
    entries_df: DataFrame,
    row_key: str,
    column_key: str,
    value_col: str,
    num_components: int,
) -> Decomposition:
    """Compute the truncated SVD of a sparse matrix in coordinate (COO) format.

    Values and vectors beyond the matrix rank are zero. Tasks repeatedly multiply a block of vectors
    by their rows and the transpose until convergence. Memory per process is linear in the number
    of columns.
    """
    column_totals = (
        entries_df.groupBy(column_key)
        .agg(F.sum(F.pow(value_col, 2)).alias("squares"))
        .toArrow()
    )
    labels = column_totals.sort_by(column_key)[column_key]
    values = np.zeros(num_components)
    vectors = np.zeros((num_components, len(labels)))
    if not len(labels):
        return Decomposition([], values, vectors, 0.0)

    positions = pa.table({column_key: labels, "position": np.arange(len(labels))})
    indexed_df = entries_df.join(
        F.broadcast(entries_df.sparkSession.createDataFrame(positions)), column_key
    )
    entry = F.struct("position", F.col(value_col).alias("value"))
    with releasing_stashes():
        sparse_rows = checkpoint_to_parquet(
            indexed_df.groupBy(row_key)
            .agg(F.collect_list(entry).alias("cells"))
            .drop(row_key)
        )
        eigenvalues, eigenvectors = _leading_eigenvectors(
            partial(_multiply_gramian, sparse_rows), len(labels), num_components
        )

    rank = int((eigenvalues > eigenvalues[0] * len(labels) * np.finfo(float).eps).sum())
    values[:rank], vectors[:rank] = np.sqrt(eigenvalues[:rank]), eigenvectors.T[:rank]
    # Signs are arbitrary. Make each vector's largest-magnitude entry positive for reproducibility.
    dominant_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    sum_of_squares = float(column_totals["squares"].to_numpy().sum())
    return Decomposition(
        labels.to_pylist(), values, vectors * np.sign(dominant_entries), sum_of_squares
    )


def _leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], dimension: int, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading eigenpairs by block Davidson iteration.

    Each iteration keeps the best vectors so far and extends the basis with their residuals.
    """
    block_size = min(num_components + EXTRA_VECTORS, dimension)
    block = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimension, block_size))
    ).Q
    basis = images = np.zeros((dimension, 0))
    while block.shape[1]:
        basis = np.hstack([basis, block])
        images = np.hstack([images, multiply(block)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ images)
        eigenvalues = eigenvalues[::-1][: 4 * block_size]
        rotation = rotation[:, ::-1][:, : 4 * block_size]
        basis = basis @ rotation
        images = images @ rotation
        residuals = (images - basis * eigenvalues)[:, :block_size]
        residual_norms = np.linalg.norm(residuals, axis=0)
        is_unconverged = residual_norms > TOLERANCE * eigenvalues[0]
        if not is_unconverged[:num_components].any():
            break
        block = _orthonormalize_against(
            residuals[:, is_unconverged] / residual_norms[is_unconverged], basis
        )
    return eigenvalues[:num_components], basis[:, :num_components]


def _orthonormalize_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize `vectors` against `basis`. A second pass removes rounding errors."""
    for _ in range(2):
        left_vectors, singular_values, _ = np.linalg.svd(
            vectors - basis @ (basis.T @ vectors), False
        )
        vectors = left_vectors[:, singular_values > 1e-8]
    return vectors


def _multiply_gramian(sparse_rows: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute `A.T @ A @ block` for the sparse matrix `A` and a block of column vectors."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(block.shape)
        for batch in batches:
            row_indices = batch["cells"].value_parent_indices().to_numpy()
            col_indices, values = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            for vector, result in zip(block.T, product.T):
                row_products = np.bincount(row_indices, values * vector[col_indices])
                result += np.bincount(
                    col_indices, values * row_products[row_indices], len(block)
                )
        yield pa.record_batch(
            {"entry": np.arange(product.size), "part": product.ravel()}
        )

    partial_products_df = sparse_rows.mapInArrow(
        multiply_partition, "entry bigint, part double"
    )
    entries = (
        partial_products_df.groupBy("entry").agg(F.sum("part").alias("total")).toArrow()
    )
    return entries.sort_by("entry")["total"].to_numpy().reshape(block.shape)
