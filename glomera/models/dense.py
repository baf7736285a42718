"""Convert sparse model input to dense matrices, one Arrow batch at a time.

Spark's higher-order array functions are interpreted element by element, which costs more than evaluating the trees.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_dense_matrix(
    codes: pa.Array, values: pa.Array, feature_codes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot per-row code and value lists into a (features, rows) matrix and a boolean mask of measured values."""
    feature_indices = pc.index_in(codes.flatten(), pa.array(feature_codes, pa.int64()))
    flat_values = values.flatten()
    row_indices = np.repeat(
        np.arange(len(codes)), codes.value_lengths().fill_null(0).to_numpy()
    )
    is_valid = pc.and_(feature_indices.is_valid(), flat_values.is_valid())
    coords = (
        feature_indices.filter(is_valid).to_numpy(),
        row_indices[is_valid.to_numpy(zero_copy_only=False)],
    )
    matrix = np.zeros((len(feature_codes), len(codes)))
    is_measured = np.zeros((len(feature_codes), len(codes)), bool)
    matrix[coords], is_measured[coords] = flat_values.filter(is_valid).to_numpy(), True
    return matrix, is_measured


def bin_features(
    matrix: np.ndarray, is_measured: np.ndarray, borders: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return each value's bin index: 0 if missing, otherwise 1 plus the number of borders at or below the value."""
    bins = np.zeros(matrix.shape, np.int32)
    for feature_bins, values, mask, feature_borders in zip(
        bins, matrix, is_measured, borders
    ):
        feature_bins[mask] = (
            np.searchsorted(feature_borders, values[mask], side="right") + 1
        )
    return bins


def to_sparse_vectors(bins: np.ndarray, vector_type: pa.StructType) -> pa.Array:
    """Convert a (features, rows) matrix to one sparse Spark ML vector per row."""
    n_features, n_rows = bins.shape
    row_indices, feature_indices = np.nonzero(bins.T)
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, n_features),
        "indices": pa.ListArray.from_arrays(offsets, feature_indices),
        "values": pa.ListArray.from_arrays(offsets, bins[feature_indices, row_indices]),
    }
    return pa.record_batch(fields).to_struct_array().cast(vector_type)


def to_row_lists(matrix: np.ndarray, is_measured: np.ndarray | None = None) -> pa.Array:
    """Convert a (features, rows) matrix to one list per row, with nulls where ``is_measured`` is false."""
    flat_values = pa.array(
        matrix.T.ravel(), mask=None if is_measured is None else ~is_measured.T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(matrix.shape[1] + 1, dtype=np.int32) * len(matrix), flat_values
    )
