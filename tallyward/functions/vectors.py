"""Embedding arithmetic in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, as_column, let
from tallyward.functions.numbers import finite_or_null


def unit_vector(embedding: ColumnOrName, dimensions: int) -> Column:
    """L2-normalize an embedding. Return null unless it has `dimensions` finite values, not all zero."""
    values = as_column(embedding).cast("array<double>")
    l2_norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
    return let(
        finite_or_null(l2_norm),
        lambda norm: F.when(
            (F.size(values) == dimensions) & (norm > 0),
            F.transform(values, lambda x: x / norm),
        ),
    )
