"""Secondary cell suppression: suppress enough cells and totals that sensitive cells cannot be derived.

Each cell or total is a sum of inner cells, represented as a binary incidence vector. A cell can be derived if
and only if its vector is a linear combination of released vectors. For a two-dimensional table these vectors form
a totally unimodular matrix, so the check can be done over GF(2), using bitmasks and XOR.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# `grouping_id` values for a two-dimensional cube: one bit is set for each aggregated dimension.
INNER, OVER_COLUMNS, OVER_ROWS, OVER_BOTH = range(4)


def flag_releasable_cells(
    cells: DataFrame, key: Sequence[str], row_dim: str, column_dim: str
) -> DataFrame:
    """Add a `released` flag to cells with `grain`, `entities` and `too_few`, treating each `key` as one table.

    Totals are processed first, then cells by descending entity count. Each is released unless it would disclose a
    `too_few` cell, so every secondary suppression is necessary. Amounts are not used, so the suppression pattern
    leaks nothing about them. A task holds one table, whose size depends on its two dimensions, not on data volume.
    """
    order = [
        ("grain", "descending"),
        ("entities", "descending"),
        (row_dim, "ascending"),
        (column_dim, "ascending"),
    ]

    def add_flag(table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        vectors = _to_incidence_vectors(
            list(
                zip(*(table[col].to_pylist() for col in ("grain", row_dim, column_dim)))
            )
        )
        return table.append_column(
            "released",
            pa.array(_check_releasable(vectors, table["too_few"].to_pylist())),
        )

    return cells.groupBy(*key).applyInArrow(
        add_flag, cells.withColumn("released", F.lit(None).cast("boolean")).schema
    )


def _to_incidence_vectors(cells: list[tuple]) -> list[int]:
    vectors = dict.fromkeys(cells, 0)
    for bit, (_, row, column) in enumerate(cell for cell in cells if cell[0] == INNER):
        for cell in (
            (INNER, row, column),
            (OVER_COLUMNS, row, None),
            (OVER_ROWS, None, column),
            (OVER_BOTH, None, None),
        ):
            vectors[cell] |= 1 << bit
    return list(vectors.values())


def _check_releasable(vectors: list[int], sensitive_flags: list[bool]) -> list[bool]:
    """Flag releasable cells by Gaussian elimination, reducing each vector against the basis of released cells."""
    sensitive = {
        vector for vector, is_sensitive in zip(vectors, sensitive_flags) if is_sensitive
    }
    basis, released = [], []
    for vector in vectors:
        for pivot, basis_vector in basis:
            vector ^= basis_vector if vector & pivot else 0
        released.append(vector not in sensitive)
        if released[-1] and (pivot := vector & -vector):
            basis.append((pivot, vector))
            sensitive = {
                residual ^ vector if residual & pivot else residual
                for residual in sensitive
            }
    return released
