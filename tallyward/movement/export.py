"""Scheduled export of the audit logs as compressed JSON lines.

Rows arrive hours after their event time, so each run exports an overlapping lookback window and the
consumer deduplicates. A row can be missed unless `lookback >= arrival lag + schedule interval`.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.functions.times import (
    MICROSECOND,
    ceil_time,
    floor_time,
    timestamp_lit,
    interval_lit,
    floor_div_interval,
)
from tallyward.movement.feeds import Feed
from tallyward.sources.stored import Landing
from tallyward.sources.tables import empty_table

_JSON_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class ExportWindow:
    """The event-time window of an export. A run at time T covers `[T - lookback, T - settle)`."""

    lookback: timedelta = timedelta(hours=3)
    settle: timedelta = timedelta(minutes=5)

    def first_run(self, feed: Feed) -> Column:
        """Return the first run time at which a row is both visible and older than the `settle` delay."""
        eligible_at = F.col(feed.time_column) + interval_lit(self.settle + MICROSECOND)
        return ceil_time(F.greatest("visible_at", eligible_at), feed.export_every)

    def last_run(self, feed: Feed) -> Column:
        return floor_time(
            F.col(feed.time_column) + interval_lit(self.lookback), feed.export_every
        )


def get_export_landing(spark: SparkSession, feed: Feed, output_dir: str) -> Landing:
    return Landing(spark, f"{output_dir}/{feed.name}", "json", **_JSON_OPTIONS)


def record_schema(spark: SparkSession, feed: Feed) -> StructType:
    run_time = F.lit(None).cast("timestamp_ntz").alias("run_time")
    return (
        empty_table(spark, feed.name)
        .select(run_time, feed.id_column, feed.time_column, *feed.audit_columns)
        .schema
    )


def export_feed(
    rows: DataFrame,
    feed: Feed,
    now: datetime,
    output_dir: str,
    window: ExportWindow = ExportWindow(),
    skip_empty_accesses: bool = False,
) -> DataFrame:
    """Execute all pending runs due by `now` and return the `summarize_runs` output for all runs to date.

    Run times are derived per row, so backfilling any number of runs takes one pass over the log. The output
    files are committed to the feed's directory atomically with the checkpoint watermark, and only those
    new files are read back for the summary.
    """
    exports = get_export_landing(rows.sparkSession, feed, output_dir)
    summaries = Landing(rows.sparkSession, f"{output_dir}/run_summaries/{feed.name}")
    first_run = window.first_run(feed)
    last_run = F.least(window.last_run(feed), timestamp_lit(now))
    watermark = datetime.min
    if checkpoint := exports.checkpoint():
        watermark = datetime.fromisoformat(checkpoint["through"])
        rows = rows.where(
            F.col(feed.time_column) > timestamp_lit(watermark - window.lookback)
        )
        first_run = F.greatest(
            first_run,
            ceil_time(timestamp_lit(watermark + MICROSECOND), feed.export_every),
        )
    if skip_empty_accesses and "direct_objects_accessed" in rows.columns:
        rows = rows.where(F.size("direct_objects_accessed") > 0)

    columns = (feed.id_column, feed.time_column, *feed.audit_columns)
    pending = (
        rows.select(*columns, first_run.alias("first"), last_run.alias("last"))
        .where("first <= last")
        .distinct()
    )
    records = pending.select(
        F.explode(F.sequence("first", "last", interval_lit(feed.export_every))).alias(
            "run_time"
        ),
        *columns,
    )
    if now > watermark:
        exports.append(records, lambda _: {"through": now.isoformat()})
    for load in exports.loads_ahead_of(summaries):
        summaries.append(summarize_runs(exports.read(records.schema, load), feed))
    return summaries.read(summarize_runs(records, feed).schema)


def summarize_runs(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the record count and event-time range of each export run."""
    runs = records.groupBy("run_time").agg(
        F.count("*").alias("row_count"),
        F.min(feed.time_column).alias("first_event_time"),
        F.max(feed.time_column).alias("last_event_time"),
    )
    return runs.select(F.lit(feed.name).alias("feed"), "*")


def find_export_gaps(
    rows: DataFrame, feed: Feed, window: ExportWindow = ExportWindow()
) -> DataFrame:
    """For each day, count the late-arriving rows that every run missed and compute the lookback needed to include them."""
    minute = timedelta(minutes=1)
    export_lag = window.first_run(feed) - F.col(feed.time_column)
    daily_stats = (
        rows.select(
            feed.id_column,
            F.to_date(feed.time_column).alias("event_date"),
            export_lag.alias("wait"),
        )
        .distinct()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("wait") > interval_lit(window.lookback)).alias(
                "missed_count"
            ),
            floor_div_interval(
                F.max("wait") + interval_lit(minute - MICROSECOND), minute
            ).alias("needed_lookback_minutes"),
        )
    )
    return daily_stats.select(F.lit(feed.name).alias("feed"), "*")
