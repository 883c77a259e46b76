"""Leading singular values and right singular vectors of a sparse matrix held as a table of cells.

A block Krylov method: starting from a random block of vectors, each round multiplies by the matrix
and its transpose, which are two joins of the cells with one row per column and per row of the
matrix, and makes the result orthogonal to all blocks before.  The vectors stay distributed, one
array per column of the matrix; only products of blocks, a few hundred numbers wide, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.splits import uniform_hash
from quarry.session import shared_root

#: Rows of vectors that one task handles; each holds some hundred numbers.
VECTORS_PER_TASK = 20_000


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of arrays of equal length as a matrix with one row per array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _apply(rows: DataFrame, change: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``rows`` of ``(id, basis, block)`` with ``block`` changed row by row, stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                new = change(_matrix(batch.column(1)), _matrix(batch.column(2)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(new), pa.list_(pa.float64()))],
                                                 names=["id", "basis", "block"])

    return rows.mapInArrow(run, rows.schema).checkpoint()


def _products(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``basis.T @ block`` and ``block.T @ block`` over all rows; each task sends one matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                basis, block = _matrix(batch.column(1)), _matrix(batch.column(2))
                part = np.hstack([basis, block]).T @ block
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64())), pa.array([total.shape[1]])], names=["m", "width"])

    parts = rows.mapInArrow(run, "m array<double>, width long").collect()
    total = sum(np.array(part.m).reshape(-1, part.width) for part in parts)
    return total[:-total.shape[1]], total[-total.shape[1]:]


def _times(cells: DataFrame, vectors: DataFrame, source: str, target: str, width: int) -> DataFrame:
    """The cells' matrix (or its transpose) times ``vectors`` ``(id, block)``."""
    sums = [F.sum(F.col("value") * F.col("block")[i]).alias(f"_{i}") for i in range(width)]
    joined = cells.join(vectors.select(F.col("id").alias(source), "block"), source)
    return joined.groupBy(F.col(target).alias("id")).agg(*sums).select("id", F.array(*(f"_{i}" for i in range(width))).alias("block"))


def _orthonormal(rows: DataFrame, floor: float) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``rows`` with ``block`` made orthonormal and orthogonal to ``basis``, what it held of the basis,
    and the factor that restores the rest.  Directions shorter than ``floor`` are dropped."""
    held, back = 0.0, None
    for _ in range(2):  # rounding leaves a little of the basis, which the second pass removes
        inside, square = _products(rows)
        held = held + (inside if back is None else inside @ back)
        lengths, turn = np.linalg.eigh(square - inside.T @ inside)
        keep = lengths > max(floor ** 2, 1e-13 * abs(lengths[-1]))
        if not keep.any():
            return rows, held, np.zeros((0, held.shape[1]))
        root = np.sqrt(lengths[keep])
        shrink, restore = turn[:, keep] / root, (turn[:, keep] * root).T
        rows = _apply(rows, lambda basis, block, inside=inside, shrink=shrink: (block - basis @ inside) @ shrink)
        back, floor = restore if back is None else restore @ back, 0.0
    return rows, held, back


def right_singular_vectors(cells: DataFrame, k: int, tolerance: float = 1e-3, extra: int = 10, seed: int = 1,
                           max_rounds: int = 50) -> tuple[DataFrame, np.ndarray]:
    """``(id, vector)`` per column of the matrix, and the singular values, largest first.

    ``cells`` has ``row``, ``column`` (long) and ``value``, one row per non-zero cell.  Rounds go on
    until ``A.T A v`` differs from ``s * s * v`` by at most ``tolerance * s * s`` for each of the ``k``
    vectors; not getting there in ``max_rounds`` is an error.  There are fewer vectors where the matrix
    has fewer non-zero singular values, and none without cells.
    """
    shared_root(cells.sparkSession)
    cells = cells.select("row", "column", F.col("value").cast("double")).checkpoint()
    width = k + extra
    start = F.array(*(uniform_hash(seed, F.lit(i), F.col("column")) - 0.5 for i in range(width)))
    rows = cells.select("column").distinct().select(F.col("column").alias("id"), F.array().cast("array<double>").alias("basis"), start.alias("block"))
    rows = rows.checkpoint()
    if rows.isEmpty():
        return rows.select("id", F.col("basis").alias("vector")), np.zeros(0)
    parts = 1 + rows.count() // VECTORS_PER_TASK
    rows = rows.repartition(parts)
    rows, _, _ = _orthonormal(rows, 0.0)
    projected = np.zeros((0, 0))
    for _ in range(max_rounds):
        block = rows.select("id", "block")
        size = len(rows.first().block)
        product = _times(cells, _times(cells, block, "column", "row", size), "row", "column", size)
        rows = (rows.select("id", F.concat("basis", "block").alias("basis")).join(product, "id")).repartition(parts).checkpoint()
        scale = np.sqrt(projected[0, 0]) if projected.size else 0.0
        rows, held, rest = _orthonormal(rows, 1e-9 * scale ** 2)
        # The product's share in the basis is the next column of A.T A as the basis sees it.
        grown = np.zeros((len(held), len(held)))
        grown[:len(projected), :len(projected)] = projected
        grown[:, -size:], grown[-size:, :] = held, held.T
        projected = grown
        squares, turn = np.linalg.eigh(projected)
        best = [i for i in np.argsort(-squares)[:k] if squares[i] > 1e-12 * squares[-1]]
        errors = np.linalg.norm(rest @ turn[-size:, best], axis=0)
        if np.all(errors <= tolerance * squares[best]):
            turned = _apply(rows, lambda basis, block: basis @ turn[:, best])
            return turned.select("id", F.col("block").alias("vector")), np.sqrt(squares[best])
    raise RuntimeError(f"singular vectors did not settle in {max_rounds} rounds")
