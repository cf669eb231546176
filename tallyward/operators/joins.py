"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.sources.workspace import materialize

SALT_COLUMNS = ("_row", "_column")


def lookup(
    rows: DataFrame,
    values: DataFrame,
    key: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join the lookup table `values`, which has few rows per key, to `rows`, which may have hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
    is not true of a side just grouped by the join key. Null-safe equality forces a new shuffle on that
    side: Spark then broadcasts it if it is small at runtime, and otherwise splits the skewed partitions.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    values = (
        values if match_nulls else values.dropna(subset=list(key))
    ).withColumnsRenamed(key_aliases)
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(values, join_condition, how).drop(*key_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_cell: int = 1024,
) -> DataFrame:
    """Run a salted inner or left join for keys that may have many rows on both sides.

    Such keys produce far more output than input, which adaptive query execution cannot detect. Neither side
    is broadcast: that would defeat the salting, and Spark's size estimate ignores the replicated rows.
    """
    left, right = add_salt_columns(left, right, key, (rows_per_cell, rows_per_cell))
    return left.join(right.hint("merge"), [*key, *SALT_COLUMNS], how).drop(
        *SALT_COLUMNS
    )


def add_salt_columns(
    left: DataFrame, right: DataFrame, key: Sequence[str], cell_shape: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMNS` to both sides so that each left/right pair of rows sharing a key matches exactly once.

    A hot key is split into a grid whose cells hold about `cell_shape` left and right rows. Each left
    row is replicated across one grid row, and each right row across one grid column.
    """
    left_counts, right_counts = (
        df.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias(salt_column))
        for df, salt_column in zip((left, right), SALT_COLUMNS)
    )
    bucket_counts = {
        salt_column: F.ceil(F.col(salt_column) / bucket_size)
        for salt_column, bucket_size in zip(SALT_COLUMNS, cell_shape)
    }
    hot_keys = materialize(
        left_counts.join(right_counts, list(key))
        .withColumns(bucket_counts)
        .where("_row * _column > 1")
    )

    def add_salt(rows: DataFrame, hash_column: str, replica_column: str) -> DataFrame:
        hash_inputs = [
            name
            for name, dtype in rows.dtypes
            if "array<" not in dtype and "map<" not in dtype
        ]
        num_buckets, num_replicas = (
            F.coalesce(salt_column, F.lit(1))
            for salt_column in (hash_column, replica_column)
        )
        salted = lookup(rows, hot_keys, key).withColumn(
            hash_column, F.pmod(F.xxhash64(*hash_inputs), num_buckets)
        )
        return salted.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )

    return add_salt(left, "_row", "_column"), add_salt(right, "_column", "_row")
