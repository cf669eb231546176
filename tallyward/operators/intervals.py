"""Set operations on half-open integer intervals `[start, end)`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def symmetric_difference(
    intervals: DataFrame, key: Sequence[str], side_column: str
) -> DataFrame:
    """Return, per key, the maximal intervals covered by exactly one side, as given by the boolean `side_column`.

    Intervals may be duplicated, nested, overlapping or adjacent. A sweep line avoids a self-join: each interval
    emits +1 at its start and -1 at its end, and each key's distinct positions are scanned once, in a single task.
    """
    deltas = intervals.select(
        *key,
        side_column,
        F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias("start", "step")
    )
    window = Window.partitionBy(*key).orderBy("start")
    side_indicators = F.col(side_column).cast("int"), (~F.col(side_column)).cast("int")
    covered_by_true, covered_by_false = (
        F.sum(F.sum(F.col("step") * indicator)).over(window) > 0
        for indicator in side_indicators
    )
    coverage = deltas.groupBy(*key, "start").agg(
        covered_by_true.alias("by_true"), covered_by_false.alias("by_false")
    )
    states = coverage.select(
        *key,
        "start",
        F.when(F.col("by_true") != F.col("by_false"), F.col("by_true")).alias(
            side_column
        )
    )
    transitions = states.withColumn(
        "is_turn", ~F.lag(side_column).over(window).eqNullSafe(F.col(side_column))
    ).where("is_turn")
    return transitions.select(
        *key, side_column, "start", F.lead("start").over(window).alias("end")
    ).dropna(subset=side_column)


def split_into_aligned_blocks(intervals: DataFrame, bits: int) -> DataFrame:
    """Split each interval within `0..2**bits` into the fewest blocks whose power-of-two `size` divides their `start`.

    A block is kept if it fits in the interval but its parent block, of twice the size, does not. For each size,
    only the first and last blocks that fit can qualify.
    """
    start = F.col("start")
    end = F.col("end")
    size = F.col("size")

    def fits_in_interval(block_start: Column, block_size: Column) -> Column:
        return (block_start >= start) & (block_start + block_size <= end)

    block_sizes = F.array(
        *(F.lit(1 << power).cast("bigint") for power in range(bits + 1))
    )
    candidate_starts = F.array_distinct(
        F.array(start + F.pmod(-start, size), end - end % size - size)
    )
    intervals_by_size = intervals.withColumn("size", F.explode(block_sizes)).where(
        size <= end - start
    )
    candidates = intervals_by_size.withColumn("block", F.explode(candidate_starts))
    block_start = F.col("block")
    maximal_blocks = candidates.where(
        fits_in_interval(block_start, size)
        & ~fits_in_interval(block_start - block_start % (2 * size), 2 * size)
    )
    return maximal_blocks.withColumn("start", block_start).drop("end", "block")
