"""Streaming jobs over exported login events.

Neither job uses a watermark, because one bad timestamp could advance it past all valid events. Instead, each
batch is deduplicated against the stored events for its dates, so files can arrive out of order and arbitrarily late.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyward.audit.detections import filter_failed_logins
from tallyward.functions.times import MICROSECOND, ceil_time, floor_time, interval_lit
from tallyward.sources.stored import PartitionedTable
from tallyward.sources.workspace import materialize
from tallyward.streaming import runner

# Login events normally become visible within this delay.
EXPECTED_LAG = timedelta(hours=3)

_EVENT_SCHEMA = """
    event_id bigint, event_timestamp timestamp_ntz, user_name string, client_ip string, is_success string,
    error_code string, is_late boolean"""
_FINDING_SCHEMA = "user_name string, window_start timestamp_ntz, window_end timestamp_ntz, failure_count bigint"
_WINDOW_KEY = ["user_name", "window_start"]


@dataclass(frozen=True)
class LoginIngest:
    """Ingests login events into a deduplicated table partitioned by date."""

    output_dir: str
    expected_lag: timedelta = EXPECTED_LAG

    def start(self, logins: DataFrame, every: str | None = None) -> StreamingQuery:
        def write_batch(batch_df: DataFrame) -> None:
            _event_table(batch_df.sparkSession, f"{self.output_dir}/events").insert(
                batch_df
            )

        return runner.start(
            _with_late_flag(logins, self.expected_lag),
            write_batch,
            self.output_dir,
            every,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return _event_table(spark, f"{self.output_dir}/events").read()


@dataclass(frozen=True)
class BruteForceDetector:
    """Maintains an outbox with one finding per user and sliding window that reaches the failed login threshold.

    Each micro-batch stores its new failures and recounts the affected windows, so a finding is emitted
    immediately and updated as more failures arrive. Failures that became visible later than `expected_lag`
    are quarantined in a separate table.
    """

    output_dir: str
    failures: int = 5
    window: timedelta = timedelta(minutes=10)
    slide: timedelta = timedelta(minutes=5)
    expected_lag: timedelta = EXPECTED_LAG

    def start(self, logins: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.slide > self.window:
            raise ValueError("windows must not slide by more than their length")
        failed_logins = _with_late_flag(filter_failed_logins(logins), self.expected_lag)
        return runner.start(failed_logins, self._take_in, self.output_dir, every)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._outbox(spark).read()

    def _take_in(self, batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        batch_df = materialize(batch_df)
        on_time = batch_df.where(~F.col("is_late"))
        failures = _event_table(spark, f"{self.output_dir}/failures")
        _event_table(spark, f"{self.output_dir}/too_late").insert(
            batch_df.where("is_late")
        )
        failures.insert(on_time)

        day_offsets = range(-self.window.days - 1, self.window.days + 2)
        events = failures.read(
            {
                day + timedelta(offset)
                for day in failures.partitions_of(on_time)
                for offset in day_offsets
            }
        )
        counts = (
            events.select("user_name", self._starts())
            .groupBy(*_WINDOW_KEY)
            .agg(F.count("*").alias("failure_count"))
        )
        affected_windows = on_time.select("user_name", self._starts()).distinct()
        findings = counts.where(F.col("failure_count") >= self.failures).join(
            affected_windows, _WINDOW_KEY, "left_semi"
        )
        self._outbox(spark).upsert(
            findings.withColumn(
                "window_end", F.col("window_start") + interval_lit(self.window)
            )
        )

    def _starts(self) -> Column:
        """Explode each event into the start times of the sliding windows that contain it."""
        first_start = ceil_time(
            F.col("event_timestamp") - interval_lit(self.window - MICROSECOND),
            self.slide,
        )
        window_starts = F.sequence(
            first_start,
            floor_time("event_timestamp", self.slide),
            interval_lit(self.slide),
        )
        return F.explode(window_starts).alias("window_start")

    def _outbox(self, spark: SparkSession) -> PartitionedTable:
        month = F.trunc(F.to_date("window_start"), "month").alias("window_month")
        return PartitionedTable(
            spark, f"{self.output_dir}/outbox", _FINDING_SCHEMA, _WINDOW_KEY, month
        )


def _event_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        _EVENT_SCHEMA,
        ["event_id"],
        F.to_date("event_timestamp").alias("event_date"),
    )


def _with_late_flag(logins: DataFrame, expected_lag: timedelta) -> DataFrame:
    return logins.withColumn(
        "is_late",
        F.col("visible_at") > F.col("event_timestamp") + interval_lit(expected_lag),
    )
