"""Sparse representation of design vectors.

At most one indicator is set per categorical feature. A *sparse* vector is therefore a struct of the
leading numeric values (``numbers``), the active one-hot indices (``ones``, -1 where a feature has
none) and the full ``width``. This stores one value per feature, regardless of cardinality. Learners
accept ``features`` in this form or as dense arrays, treated as sparse vectors with empty ``ones``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, size, struct
from pyspark.sql.types import ArrayType

# Up to this width, dense matrix products are faster than indexed weight lookups.
_MAX_NARROW_WIDTH = 256


def sparse_features(rows: DataFrame, precision: str = "double") -> Column:
    """Return the ``features`` column of ``rows`` as sparse vectors, converting dense arrays."""
    features = col("features")
    if isinstance(rows.schema["features"].dataType, ArrayType):
        features = struct(features, array(), size(features))
    schema = f"struct<numbers: array<{precision}>, ones: array<int>, width: int>"
    return features.cast(schema).alias("features")


def feature_width(rows: DataFrame) -> int:
    """Return the number of design columns. ``rows`` must not be empty."""
    return rows.select(sparse_features(rows)["width"]).first()[0]


@dataclass(frozen=True)
class SparseRows:
    """A block of sparse vectors that acts as a matrix on either side of ``@``."""

    numbers: np.ndarray
    ones: np.ndarray
    width: int

    # Makes NumPy defer ``matrix @ rows`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> SparseRows:
        def to_matrix(lists: pa.Array) -> np.ndarray:
            return (
                lists.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(lists), len(lists[0]))
            )

        numbers, ones, width = vectors.flatten()
        return cls(to_matrix(numbers), to_matrix(ones), width[0].as_py())

    @property
    def parts(self) -> tuple[np.ndarray, np.ndarray, int]:
        """The fields as a tuple, which is the format cached on executors."""
        return self.numbers, self.ones, self.width

    def __getitem__(self, rows: np.ndarray) -> SparseRows:
        return SparseRows(
            self.numbers.take(rows, axis=0), self.ones.take(rows, axis=0), self.width
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return self.numbers @ weights[: self.numbers.shape[1]] + self._looked_up(
            weights
        )

    def __rmatmul__(self, factors: np.ndarray) -> np.ndarray:
        def sum_by_indicator(row: np.ndarray) -> np.ndarray:
            return np.bincount(
                bin_indices, np.repeat(row, self.ones.shape[1]), self.width + 1
            )[1:]

        bin_indices = self.ones.ravel() + np.intp(1)
        sums = np.apply_along_axis(sum_by_indicator, -1, factors).astype(factors.dtype)
        sums[..., : self.numbers.shape[1]] = factors @ self.numbers
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``self @ weights`` row-wise, as a matrix product may round equal rows differently."""
        weighted = self.numbers * weights[: self.numbers.shape[1]]
        return weighted.sum(axis=1) + self._looked_up(weights)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return a dense matrix of the given column indices, which must be in ascending order."""
        numeric_columns = columns[columns < self.numbers.shape[1]]
        matrix = np.zeros((len(self.numbers), len(columns)), self.numbers.dtype)
        matrix[:, : len(numeric_columns)] = self.numbers.take(numeric_columns, axis=1)
        position_by_column = np.full(self.width + 1, -1)
        position_by_column[columns] = np.arange(len(columns))
        positions = position_by_column[self.ones]
        flat_indices = positions + len(columns) * np.arange(len(matrix))[:, np.newaxis]
        matrix.put(flat_indices[positions >= 0], 1)
        return matrix

    def dense_if_narrow(self) -> SparseRows | np.ndarray:
        """Return a dense matrix if narrow enough to speed up repeated products, otherwise ``self``."""
        if self.width > _MAX_NARROW_WIDTH:
            return self
        # A trailing padding column absorbs the writes for index -1.
        matrix = np.zeros((len(self.numbers), self.width + 1), self.numbers.dtype)
        matrix[:, : self.numbers.shape[1]] = self.numbers
        row_starts = np.arange(0, matrix.size, self.width + 1)
        matrix.ravel()[row_starts.repeat(self.ones.shape[1]) + self.ones.ravel()] = 1
        return matrix[:, :-1]

    def squared(self) -> SparseRows:
        """Return the element-wise square."""
        return replace(self, numbers=self.numbers**2)

    def with_constant(self) -> SparseRows:
        """Return these rows with an intercept column of ones appended."""
        ones = np.pad(self.ones, [(0, 0), (0, 1)], constant_values=self.width)
        return SparseRows(self.numbers, ones, self.width + 1)

    def _looked_up(self, weights: np.ndarray) -> np.ndarray | int:
        padded_weights = np.concatenate([weights, np.zeros_like(weights[:1])])
        return sum(padded_weights[indices] for indices in self.ones.T)
