"""Solver for sparse, symmetric, positive definite systems whose matrices are stored in a DataFrame.

Uses the preconditioned conjugate gradient method, with one scan per iteration. As in Spark's own
linear models, the driver holds vectors with one value per unknown and never the full matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the preconditioner's leading dense block; the rest is diagonal. This affects only the iteration count.
COUPLED_UNKNOWNS = 400


class ConvergenceError(ArithmeticError):
    """Raised when the residual does not reach the tolerance within the iteration limit."""


def solve(
    entries: DataFrame,
    ridge: np.ndarray,
    tolerance: float = 1e-11,
    max_steps: int = 500,
) -> np.ndarray:
    """Solve ``(A + diag(ridge)) x = b`` for several systems at once.

    ``ridge`` and the result have shape ``(n_unknowns, n_systems)``. ``entries`` is the materialized
    upper triangle of ``A`` as ``(row, column, values)``, with one value per system and ``b`` as an
    extra matrix column. Unknowns that co-occur with many others should come first.
    """
    n_unknowns, n_systems = ridge.shape
    block_size = min(n_unknowns, COUPLED_UNKNOWNS)
    driver_entries = entries.filter(
        f"column < {block_size} OR column IN (row, {n_unknowns})"
    )
    row, column, values = _to_numpy_arrays(driver_entries.toArrow(), n_systems)

    residual = np.zeros(ridge.shape)
    diagonal = ridge.copy()
    residual[row[column == n_unknowns]] = values[column == n_unknowns]
    diagonal[row[row == column]] += values[row == column]
    diagonal[diagonal == 0] = 1  # Unknowns that appear in no equation stay 0.
    block = np.zeros((block_size, block_size, n_systems))
    in_block = column < block_size
    block[row[in_block], column[in_block]] = block[column[in_block], row[in_block]] = (
        values[in_block]
    )
    block[np.diag_indices(block_size)] = diagonal[:block_size]

    def precondition(vector: np.ndarray) -> np.ndarray:
        block_solution = np.linalg.solve(block.T, vector[:block_size].T[:, :, None])[
            :, :, 0
        ].T
        return np.vstack([block_solution, vector[block_size:] / diagonal[block_size:]])

    matrix = entries.filter(f"column < {n_unknowns}")
    solution = np.zeros(ridge.shape)
    direction = precondition(residual)
    norm_sq = initial_norm_sq = (residual * direction).sum(axis=0)
    for _ in range(max_steps + 1):
        unconverged = ~(norm_sq <= tolerance**2 * initial_norm_sq)
        if not unconverged.any():
            return solution
        product = _multiply(matrix, direction) + ridge * direction
        step_size = np.divide(
            norm_sq,
            (direction * product).sum(axis=0),
            np.zeros(n_systems),
            where=unconverged,
        )
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        norm_sq, prev_norm_sq = (residual * preconditioned).sum(axis=0), norm_sq
        direction = (
            preconditioned
            + np.divide(norm_sq, prev_norm_sq, np.zeros(n_systems), where=unconverged)
            * direction
        )
    raise ConvergenceError(
        f"{n_unknowns} equations were not solved in {max_steps} steps"
    )


def sum_vectors_by_key(df: DataFrame, key: list[str], n_systems: int) -> DataFrame:
    """Sum the ``values`` arrays element-wise for each key."""
    sums = ", ".join(f"sum(values[{system}])" for system in range(n_systems))
    return df.groupBy(*key).agg(F.expr(f"array({sums}) AS values"))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _multiply(matrix: DataFrame, vector: np.ndarray) -> np.ndarray:
    n_systems = vector.shape[1]

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, column, values = _to_numpy_arrays(
                pa.Table.from_batches([batch]), n_systems
            )
            terms = np.vstack(
                [
                    values * vector[column],
                    values * vector[row] * (row != column)[:, None],
                ]
            )
            unique_rows, inverse_indices = np.unique(
                np.concatenate([row, column]), return_inverse=True
            )
            sums = np.column_stack(
                [np.bincount(inverse_indices, system_terms) for system_terms in terms.T]
            )
            yield pa.record_batch({"row": unique_rows, "values": to_list_array(sums)})

    partial_sums = matrix.mapInArrow(
        multiply_batches, "row bigint, values array<double>"
    )
    row, values = _to_numpy_arrays(
        sum_vectors_by_key(partial_sums, ["row"], n_systems).toArrow(), n_systems
    )
    product = np.zeros(vector.shape)
    product[row] = values
    return product


def _to_numpy_arrays(table: pa.Table, n_systems: int) -> list[np.ndarray]:
    *keys, values = (column.combine_chunks() for column in table.columns)
    return [
        *(key.to_numpy() for key in keys),
        values.flatten().to_numpy().reshape(-1, n_systems),
    ]
