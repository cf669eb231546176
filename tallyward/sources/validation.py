"""Schema and constraint validation for input tables, run before any downstream processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.sources.tables import SCHEMAS


class InvalidInput(ValueError):
    """Raised when an input table violates its declared schema or constraints."""


def check_table(
    rows: DataFrame, name: str, unique: str, optional: Sequence[str] = ()
) -> None:
    """Raise on a schema mismatch with table `name`, duplicates in `unique`, or nulls outside `optional` columns."""
    actual_types = dict(rows.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected}"
        for column, expected in expected_types.items()
        if actual_types.get(column) != expected
    ]
    if mismatches:
        raise InvalidInput(f"{name}: {'; '.join(mismatches)}")

    checks = {
        f"null {column}": F.count_if(F.isnull(column))
        for column in expected_types
        if column not in optional
    }
    checks[f"a repeated {unique}"] = F.count("*") - 1
    counts_per_key = rows.groupBy(unique).agg(
        *(count.alias(label) for label, count in checks.items())
    )
    totals = (
        counts_per_key.agg(*(F.sum(label).alias(label) for label in checks))
        .first()
        .asDict()
    )
    if violations := [
        f"{count} rows with {label}" for label, count in totals.items() if count
    ]:
        raise InvalidInput(f"{name}: {'; '.join(violations)}")
