"""Sufficient statistics for least-squares fits: counts, means and covariances.

Built-in Spark aggregates compute them in one pass. Moments of disjoint groups can be merged, so a
single pass grouped by fold or month covers every fit in a hyperparameter search or backtest.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# A standard deviation this small relative to the mean is floating-point noise in a constant column.
CONSTANT_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, means and population covariances of a set of columns."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> "Moments":
        """Return the moments of an empty dataset."""
        num_columns = len(columns)
        return cls(
            tuple(columns),
            0,
            np.zeros(num_columns),
            np.zeros((num_columns, num_columns)),
        )

    @classmethod
    def from_row(cls, columns: Sequence[str], row: Row) -> "Moments":
        """Build moments from a result row of :func:`moment_aggregates`."""
        if not row.row_count:
            return cls.empty(columns)
        covariance = np.zeros((len(columns), len(columns)))
        upper_indices = np.triu_indices(len(columns))
        covariance[upper_indices] = covariance.T[upper_indices] = row.covariances
        return cls(tuple(columns), row.row_count, np.array(row.means), covariance)

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(
            self.columns, count, self.mean + weight * delta, within_cov + between_cov
        )

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments for a subset of columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        covariance = self.covariance[np.ix_(indices, indices)]
        return Moments(tuple(columns), self.count, self.mean[indices], covariance)

    @property
    def spread(self) -> np.ndarray:
        """Population standard deviations; exactly zero for constant columns."""
        stddev = np.sqrt(np.abs(np.diag(self.covariance)))
        return np.where(stddev > CONSTANT_TOLERANCE * np.abs(self.mean), stddev, 0.0)


def merge_moments(group_moments: Iterable[Moments], columns: Sequence[str]) -> Moments:
    """Merge the moments of disjoint groups of rows."""
    return sum(group_moments, Moments.empty(columns))


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build moment aggregates over non-null numeric columns, for batch or streaming queries."""
    pairs = combinations_with_replacement(columns, 2)
    return [
        F.count("*").alias("row_count"),
        F.array(*(F.avg(name) for name in columns)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("covariances"),
    ]


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` over the whole DataFrame."""
    return Moments.from_row(columns, df.agg(*moment_aggregates(columns)).first())


def compute_moments_by_group(
    df: DataFrame, group_col: Column | str, columns: Sequence[str]
) -> Mapping:
    """Compute moments per value of a low-cardinality column, such as a split, fold or month.

    Values absent from the data map to empty moments.
    """
    summaries = df.groupBy(group_col).agg(*moment_aggregates(columns)).collect()
    moments_by_group = {row[0]: Moments.from_row(columns, row) for row in summaries}
    return defaultdict(lambda: Moments.empty(columns), moments_by_group)
