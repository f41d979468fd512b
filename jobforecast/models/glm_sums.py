"""Aggregate per-iteration statistics for many generalized linear models in a single pass."""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (variance power, whether the model uses the log link, held-out fold)
GlmKind = tuple[int, bool, int]

# Rows are processed in blocks whose intermediate arrays fit in the CPU cache.
_BLOCK_ROWS = 2000


@dataclass(frozen=True)
class GlmSums:
    """A model's deviance, score vector, expected and observed information, and held-out errors.

    The deviance is NaN if the coefficients produce an invalid mean for any row.
    """

    deviance: float
    held_out_rmse: float
    held_out_mae: float
    score: np.ndarray
    expected: np.ndarray
    observed: np.ndarray

    @classmethod
    def unpack(cls, totals: np.ndarray, num_coefs: int) -> "GlmSums":
        """Unpack one row of :meth:`_DesignBlock.sums`."""
        deviance, squared_error, absolute_error, held_out_count = totals[:4].tolist()
        upper_idx = np.triu_indices(num_coefs)
        info_matrices = np.zeros((2, num_coefs, num_coefs))
        for matrix, values in zip(
            info_matrices, np.split(totals[4 + num_coefs :], 2), strict=True
        ):
            matrix[upper_idx] = matrix.T[upper_idx] = values
        return cls(
            (
                max(deviance, 0.0)
                if np.isfinite(np.delete(totals, [1, 2])).all()
                else math.nan
            ),
            math.sqrt(squared_error / held_out_count) if held_out_count else math.nan,
            absolute_error / held_out_count if held_out_count else math.nan,
            totals[4 : 4 + num_coefs],
            *info_matrices,
        )


def supports_label_sign(var_power: int, sign):
    """Check whether a family supports a label sign: any for Gaussian, >= 0 Poisson, > 0 gamma."""
    return sign >= var_power - 1


def pack_design_blocks(design: DataFrame) -> DataFrame:
    """Pack (fold, label, model inputs...) rows into binary matrices, one per output row.

    Serializing individual rows to Python costs more than aggregating them, so it is done once and
    reused across passes.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy() for column in batch.columns]
            ).astype(float)
            blocks = np.split(values, range(_BLOCK_ROWS, len(values), _BLOCK_ROWS))
            yield pa.record_batch({"block": [block.tobytes() for block in blocks]})

    return design.mapInArrow(pack_batches, "block binary")


def sum_over_rows(
    design: DataFrame,
    kinds: Sequence[GlmKind],
    coefficients: np.ndarray,
    observed: bool,
) -> list[GlmSums]:
    """Aggregate the statistics for each model, defined by a kind and a row of ``coefficients``.

    ``design`` is the output of :func:`pack_design_blocks`. The observed information matrix is
    computed only if ``observed`` is true.
    """
    num_models, num_coefs = coefficients.shape
    shape = (num_models, 4 + num_coefs + num_coefs * (num_coefs + 1))
    model_groups = defaultdict(lambda: defaultdict(list))
    for model_id, (var_power, log_link, held_out) in enumerate(kinds):
        model_groups[held_out, var_power][log_link].append(model_id)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for block in _unpack_blocks(batches, 2 + num_coefs):
            for (held_out, var_power), models_by_link in model_groups.items():
                design_block = _DesignBlock(block, held_out, var_power)
                for log_link, model_ids in models_by_link.items():
                    totals[model_ids] += design_block.sums(
                        coefficients[model_ids], var_power, log_link, observed
                    )
        yield pa.record_batch({"slot": np.arange(totals.size), "value": totals.ravel()})

    partial_sums_df = design.mapInArrow(aggregate_partition, "slot long, value double")
    sums_table = (
        partial_sums_df.groupBy("slot")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("slot")
    )
    return [
        GlmSums.unpack(row, num_coefs)
        for row in sums_table["value"].to_numpy().reshape(shape)
    ]


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch["block"]:
            yield np.frombuffer(block.as_buffer()).reshape(-1, num_columns)


class _DesignBlock:
    """A block of the design matrix, split into training rows and held-out rows."""

    def __init__(self, block: np.ndarray, held_out: int, var_power: int):
        is_held_out = block[:, 0] == held_out
        is_train = ~is_held_out & supports_label_sign(var_power, np.sign(block[:, 1]))
        self.label = block[is_train, 1]
        self.inputs = block[is_train, 2:]
        self.test_label = block[is_held_out, 1]
        self.test_inputs = block[is_held_out, 2:]
        left_idx, right_idx = np.triu_indices(self.inputs.shape[1])
        self.products = self.inputs[:, left_idx] * self.inputs[:, right_idx]

    def sums(
        self, coefficients: np.ndarray, var_power: int, log_link: bool, observed: bool
    ) -> np.ndarray:
        """Return one row of sums per model. Working arrays have shape (models, observations)."""
        with np.errstate(all="ignore"):
            mean, test_mean = (
                coefficients @ self.inputs.T,
                coefficients @ self.test_inputs.T,
            )
            if log_link:
                mean, test_mean = np.exp(mean), np.exp(test_mean)
            residual = self.label - mean
            weight = mean ** (2 - var_power) if log_link else (1 / mean) ** var_power
            score = weight * (residual / mean if log_link else residual)
            expected_info = observed_info = weight @ self.products
            if observed and var_power != log_link:
                correction = (var_power - log_link) * weight * residual / mean
                observed_info = expected_info + correction @ self.products
            return np.column_stack(
                [
                    _unit_deviances(self.label, mean, var_power).sum(axis=1),
                    np.square(test_mean - self.test_label).sum(axis=1),
                    np.abs(test_mean - self.test_label).sum(axis=1),
                    np.full(len(coefficients), len(self.test_label)),
                    score @ self.inputs,
                    expected_info,
                    observed_info,
                ]
            )


def _unit_deviances(label: np.ndarray, mean: np.ndarray, var_power: int) -> np.ndarray:
    if var_power == 0:
        return np.square(label - mean)
    ratio = np.where(label > 0, label, 1) / mean
    if var_power == 1:
        return 2 * (label * np.log(ratio) - (label - mean))
    return 2 * (ratio - 1 - np.log(ratio))
