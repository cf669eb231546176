"""Streaming job that closes credit quota cycles and writes a statement for each.

Only open cycles are kept in state. An event-time timeout closes a cycle once the watermark (the latest
`visible_at` seen) passes its closing time. Charges that arrive afterwards are added to the stored statement.

Spark drops rows whose event time is behind the watermark, but no charge may be lost. Charge rows therefore have a
null event time: each task pre-aggregates its charges by cycle and emits one extra row to advance the watermark.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain
from operator import add

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyward.cost.quotas import (
    CYCLE_KEY,
    MONITORS,
    ResourceMonitor,
    assign_charges_to_monitors,
)
from tallyward.functions.columns import case_when
from tallyward.functions.numbers import CREDITS_TYPE
from tallyward.functions.times import (
    ceil_time,
    epoch_micros,
    epoch_seconds,
    interval_lit,
)
from tallyward.sources.files import Folder
from tallyward.sources.stored import PartitionedTable
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize
from tallyward.streaming import runner

_SUM_COLUMNS = ("credits_used", "late_charges", "late_credits")
_CYCLE_TOTALS_SCHEMA = f"""
    account_name string, monitor_name string, cycle_start date, credits_used {CREDITS_TYPE}, late_charges bigint,
    late_credits {CREDITS_TYPE}"""
_STATE_SCHEMA = f"cycles array<struct<{_CYCLE_TOTALS_SCHEMA}>>"


@dataclass(frozen=True)
class QuotaCycleCloser:
    """Closes each cycle `grace` after it ends and writes statements to `<output_dir>/statements`, partitioned by month.

    Cycles with the same closing time are hashed into `state_partitions` buckets, each sharing one timeout and
    Python call. Use roughly one state partition per 10,000 accounts.
    """

    output_dir: str
    monitors: Sequence[ResourceMonitor] = MONITORS
    grace: timedelta = timedelta(hours=3)
    state_partitions: int = 8

    def start(self, charges: DataFrame, every: str | None = None) -> StreamingQuery:
        partial_sums = (
            self._partial_sums(charges)
            .withWatermark("clock", "0 seconds")
            .where(F.isnull("clock"))
        )
        bucket = F.pmod(F.xxhash64("account_name"), F.lit(self.state_partitions))
        updates = (
            partial_sums.withColumn("group", bucket)
            .groupBy("closing_ms", "group")
            .applyInPandasWithState(
                _update_cycle_state,
                _CYCLE_TOTALS_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        # Timeouts fire in the micro-batch after the watermark advances, so that batch must run even without new data.
        required_conf = {
            "spark.sql.shuffle.partitions": self.state_partitions,
            "spark.sql.streaming.noDataMicroBatches.enabled": True,
        }
        with runner.settings(charges.sparkSession, required_conf):
            return runner.start_with_batch_id(
                updates, self._book, self.output_dir, every
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return every cycle with a charge: statements for closed cycles and running totals for open ones."""
        closed = (
            self._statements(spark)
            .read()
            .drop("last_batch")
            .withColumn("is_closed", F.lit(True))
        )
        still_open = self.open_cycles(spark).join(closed, list(CYCLE_KEY), "left_anti")
        cycles = closed.unionByName(still_open.withColumn("is_closed", F.lit(False)))
        quota = case_when(
            "monitor_name", {monitor.name: monitor.quota for monitor in self.monitors}
        )
        remaining = (
            (quota - F.col("credits_used"))
            .cast(CREDITS_TYPE)
            .alias("remaining_credits")
        )
        return cycles.select(
            *CYCLE_KEY,
            "credits_used",
            remaining,
            "late_charges",
            "late_credits",
            "is_closed",
        )

    def open_cycles(self, spark: SparkSession) -> DataFrame:
        """Read the running totals of all open cycles from the state store."""
        checkpoint = Folder(spark, f"{self.output_dir}/checkpoint")
        if not checkpoint.find("commits/[0-9]*"):
            return create_small_df(spark, [], _CYCLE_TOTALS_SCHEMA)
        state_df = (
            spark.read.format("statestore")
            .load(checkpoint.path)
            .select(F.inline("value.groupState.cycles"))
        )
        return state_df.groupBy(*CYCLE_KEY).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )

    def _partial_sums(self, charges: DataFrame) -> DataFrame:
        """Pre-aggregate charges to one row per cycle in each task to limit skew from large accounts."""
        cycle_ends = {
            monitor.name: monitor.cycle_end(F.col("cycle_start"))
            for monitor in self.monitors
        }
        closing_time = case_when("monitor_name", cycle_ends) + interval_lit(self.grace)
        is_late = F.col("visible_at") > closing_time
        credits = F.col("credits_used").cast(CREDITS_TYPE)
        amounts = assign_charges_to_monitors(charges, self.monitors).select(
            *CYCLE_KEY,
            (1000 * epoch_seconds(closing_time)).alias("closing_ms"),
            credits.alias("credits_used"),
            is_late.cast("bigint").alias("late_charges"),
            F.when(is_late, credits).otherwise(0).alias("late_credits"),
        )
        df = amounts.unionByName(
            charges.select(_watermark_event_time().alias("clock")).dropna(),
            allowMissingColumns=True,
        )
        return df.mapInArrow(_sum_per_cycle, df.schema)

    def _book(self, updates: DataFrame, batch_id: int) -> None:
        """Add closed-cycle totals and late charges to the statements. Idempotent when a micro-batch is replayed."""
        statements = self._statements(updates.sparkSession)
        updates = materialize(updates)
        if months := statements.partitions_of(updates):
            by_cycle = updates.unionByName(
                statements.read(months), allowMissingColumns=True
            ).groupBy(*CYCLE_KEY)
            needs_update = F.bool_or(F.isnull("last_batch")) & ~F.max(
                "last_batch"
            ).eqNullSafe(batch_id)
            totals = by_cycle.agg(
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
                needs_update.alias("is_due"),
            )
            statements.upsert(
                totals.where("is_due").withColumn(
                    "last_batch", F.lit(batch_id).cast("bigint")
                )
            )

    def _statements(self, spark: SparkSession) -> PartitionedTable:
        month = F.trunc("cycle_start", "month").alias("cycle_month")
        schema = f"{_CYCLE_TOTALS_SCHEMA}, last_batch bigint"
        return PartitionedTable(
            spark, f"{self.output_dir}/statements", schema, CYCLE_KEY, month
        )


def _watermark_event_time() -> Column:
    """Round `visible_at` up to watermark (millisecond) precision, so a time just after a closing time stays after it."""
    return F.timestamp_micros(
        epoch_micros(ceil_time("visible_at", timedelta(milliseconds=1)))
    )


def _sum_per_cycle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_sums = []
    for batch in batches:
        grouped = pa.concat_tables([*partial_sums, pa.table(batch)]).group_by(
            [*CYCLE_KEY, "closing_ms"], use_threads=False
        )
        aggregated = grouped.aggregate(
            [*((name, "sum") for name in _SUM_COLUMNS), ("clock", "max")]
        )
        partial_sums = [aggregated.rename_columns(batch.column_names)]
    for aggregated in partial_sums:
        yield from aggregated.to_batches()


def _update_cycle_state(
    group: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Accumulate open cycles in state; emit totals when a cycle closes, and pass through charges for closed cycles."""
    closing_ms = int(group[0])
    columns = [*CYCLE_KEY, *_SUM_COLUMNS]
    totals = {}
    state_rows = state.get[0] if state.exists else []
    new_batches = (zip(*(pdf[name].tolist() for name in columns)) for pdf in arrivals)
    for account, monitor, start, *amounts in chain(
        state_rows, chain.from_iterable(new_batches)
    ):
        totals[account, monitor, start] = list(
            map(add, totals.get((account, monitor, start), (0, 0, 0)), amounts)
        )
    cycles = [(*cycle_key, *amounts) for cycle_key, amounts in totals.items()]
    if closing_ms >= state.getCurrentWatermarkMs():
        state.update((cycles,))
        state.setTimeoutTimestamp(closing_ms)
    else:
        state.remove()
        yield pd.DataFrame(cycles, columns=columns)
