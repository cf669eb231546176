"""Streaming jobs over hourly charges.

Late charges must always be counted, so neither job uses a watermark. State holds one total per account
and day or cycle, so it does not grow with the number of charges. The number of `state_partitions` is
fixed when a query first starts, and each partition writes files in every micro-batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyward.cost.billing import get_daily_table, aggregate_daily_usage
from tallyward.cost.quotas import (
    CYCLE_KEY,
    MONITORS,
    ResourceMonitor,
    assign_charges_to_monitors,
    find_reached_thresholds,
)
from tallyward.functions.numbers import credit_sum
from tallyward.sources.stored import (
    PartitionedTable,
    append_missing,
    read_parquet_or_empty,
)
from tallyward.sources.tables import empty_table
from tallyward.streaming import runner


@dataclass(frozen=True)
class DailyMetering:
    """Incrementally updates the daily credits table; each micro-batch rewrites only the affected month partitions."""

    output_dir: str
    state_partitions: int = 8

    def start(self, charges: DataFrame, every: str | None = None) -> StreamingQuery:
        def write_batch(batch_df: DataFrame) -> None:
            self._table(batch_df.sparkSession).upsert(batch_df)

        with runner.state_partitions(charges.sparkSession, self.state_partitions):
            return runner.start(
                aggregate_daily_usage(charges), write_batch, self.output_dir, every
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table(spark).read()

    def _table(self, spark: SparkSession) -> PartitionedTable:
        schema = aggregate_daily_usage(empty_table(spark, "metering_history")).schema
        return get_daily_table(spark, f"{self.output_dir}/daily_credits", schema)


@dataclass(frozen=True)
class QuotaThresholdMonitor:
    """Appends each threshold crossing exactly once, in the micro-batch that causes it.

    Totals use a built-in aggregation, so a skewed account's charges are partially aggregated before the
    shuffle; a custom stateful function would have to receive them all in one task.
    """

    output_dir: str
    monitors: Sequence[ResourceMonitor] = MONITORS
    state_partitions: int = 8

    def start(self, charges: DataFrame, every: str | None = None) -> StreamingQuery:
        def write_batch(batch_df: DataFrame) -> None:
            append_missing(
                batch_df, f"{self.output_dir}/crossings", [*CYCLE_KEY, "threshold_pct"]
            )

        with runner.state_partitions(charges.sparkSession, self.state_partitions):
            return runner.start(
                self._reached(charges), write_batch, self.output_dir, every
            )

    def read(self, spark: SparkSession) -> DataFrame:
        schema = self._reached(empty_table(spark, "metering_history")).schema
        return read_parquet_or_empty(spark, f"{self.output_dir}/crossings", schema)

    def _reached(self, charges: DataFrame) -> DataFrame:
        by_cycle = assign_charges_to_monitors(
            charges.where(F.col("credits_used") > 0), self.monitors
        ).groupBy(*CYCLE_KEY)
        totals = by_cycle.agg(credit_sum("credits_used").alias("credits_at_emit"))
        reached_thresholds = find_reached_thresholds(
            totals, "credits_at_emit", self.monitors
        )
        return reached_thresholds.select(
            *CYCLE_KEY, "threshold_pct", "trigger_action", "credits_at_emit"
        )
