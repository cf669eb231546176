"""Small helpers for composing column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, so nested lambdas do not re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def case_when(key: ColumnOrName, cases: Mapping) -> Column:
    """Build a CASE expression that maps `key` to a value or column in `cases`, or null if there is no match."""
    expr = F.when(F.lit(False), None)
    for case, value in cases.items():
        expr = expr.when(as_column(key) == case, value)
    return expr


def distinct_non_null(values: ColumnOrName) -> Column:
    """Remove nulls and duplicates from an array."""
    return F.array_distinct(F.array_compact(values))


def to_comma_separated(values: ColumnOrName) -> Column:
    """Join an array's sorted, distinct, non-null elements with commas. A null array yields an empty string."""
    return F.concat_ws(",", F.sort_array(F.array_distinct(values)))
