"""Skew-tolerant row numbers, running sums and lagged values.

A window function sends each group to a single task. These operators range-partition by `(key, order)`
instead, which keeps partitions balanced regardless of key or time skew. They compute within each
partition, then propagate one summary row per partition to later partitions containing the same key.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName
from tallyward.functions.times import interval_lit
from tallyward.operators.joins import lookup
from tallyward.sources.workspace import materialize


def with_row_number(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, or a global row number if `key` is empty."""
    partitioned = _place(df, key, order)
    range_stats = partitioned.groupBy("_range", *key).agg(
        F.count("*").alias("_size"), F.min("_place").alias("_first")
    )
    preceding_count = F.zeroifnull(F.sum("_size").over(_preceding_ranges_window(key)))
    # Row IDs are consecutive within a partition, so a key's row numbers are its IDs plus a constant offset.
    # Without a key there is only one offset per partition, so the offsets can be broadcast.
    offsets = range_stats.select(
        "_range", *key, (preceding_count + 1 - F.col("_first")).alias("_shift")
    )
    joined = lookup(
        partitioned,
        offsets if key else F.broadcast(offsets),
        ["_range", *key],
        match_nulls=True,
    )
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def with_batch_number(
    df: DataFrame, order: Sequence[ColumnOrName], size: int, first: int = 1
) -> DataFrame:
    """Add `batch_no`, assigning the ordered rows to batches of `size` numbered from `first`."""
    batch_no = F.call_function("div", F.col("batch_no") - 1, F.lit(size)) + first
    return with_row_number(df, [], order, "batch_no").withColumn("batch_no", batch_no)


def with_previous_value(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null `value` from preceding rows with the same key, for lags and as-of joins."""
    with_carry = _with_carry(
        _place(df, key, order),
        key,
        summary=F.max_by(value, F.when(value.isNotNull(), F.col("_place"))),
        accumulate=lambda summary: F.last(summary, ignorenulls=True),
    )
    local_previous = F.last(value, ignorenulls=True).over(
        _current_range_window(key, through=-1)
    )
    return with_carry.select(
        *df.columns, F.coalesce(local_previous, "_carry").alias(output_col)
    )


def with_running_sum(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the running sum of `value` per key, including the current row."""
    with_carry = _with_carry(
        _place(df, key, order), key, summary=F.sum(value), accumulate=F.sum
    )
    local_sum = F.sum(value).over(_current_range_window(key, through=Window.currentRow))
    return with_carry.select(
        *df.columns,
        (F.zeroifnull(local_sum) + F.zeroifnull("_carry")).alias(output_col)
    )


def rolling_sum(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value: ColumnOrName,
    duration: timedelta,
    output_col: str,
) -> DataFrame:
    """Return one row per key and time `t`, with the sum of `value` over `(t - duration, t]`.

    Each amount is added to a running sum at its timestamp and subtracted `duration` later, so the cost
    is independent of the number of rows in a window.
    """
    amounts = df.groupBy(*key, time_col).agg(F.sum(value).alias("_amount"))
    entry_event = F.struct(
        F.col(time_col), F.lit(True).alias("_enters"), F.col("_amount")
    )
    exit_event = F.struct(
        (F.col(time_col) + interval_lit(duration)).alias(time_col),
        F.lit(False).alias("_enters"),
        (-F.col("_amount")).alias("_amount"),
    )
    deltas = amounts.select(*key, F.inline(F.array(entry_event, exit_event)))
    return (
        with_running_sum(deltas, key, [time_col, "_enters"], "_amount", output_col)
        .where("_enters")
        .select(*key, time_col, output_col)
    )


def _place(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and materialize with partition and row IDs, as sampled bounds would change on recomputation."""
    partitioned = df.repartitionByRange(*key, *order).sortWithinPartitions(*key, *order)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_cols))


def _with_carry(
    partitioned: DataFrame,
    key: Sequence[str],
    summary: Column,
    accumulate: Callable[[Column], Column],
) -> DataFrame:
    """Add `_carry`, the key's cumulative aggregate over preceding partitions."""
    summaries = partitioned.groupBy("_range", *key).agg(summary.alias("_summary"))
    carry = accumulate(F.col("_summary")).over(_preceding_ranges_window(key))
    carries = summaries.select("_range", *key, carry.alias("_carry")).where(
        F.isnotnull("_carry")
    )
    # Only a partition's first key can appear in an earlier one, so this broadcasts at most one row per partition.
    return lookup(partitioned, F.broadcast(carries), ["_range", *key], match_nulls=True)


def _current_range_window(key: Sequence[str], through: int):
    return (
        Window.partitionBy("_range", *key)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, through)
    )


def _preceding_ranges_window(key: Sequence[str]):
    """Return a window over the summaries of preceding partitions (at most one per key and partition)."""
    return (
        Window.partitionBy(*key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
