"""Top-N rows per group. Spark also applies the limit before the shuffle, so skewed groups stay small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, with a 1-based rank in `rank_col`."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    return top_per_key(df, key, order, 1, "_rank").drop("_rank")
