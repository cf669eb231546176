"""Incremental loads into landing tables, using an increasing id or timestamp as the cursor.

The source can be any DataFrame, and the checkpoint filter is pushed down to it. A load's rows and its
checkpoint are committed atomically. Late-arriving rows behind the cursor are never loaded; use the
windowed export where that matters.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.times import MICROSECOND, ceil_time, timestamp_lit
from tallyward.movement.feeds import Feed
from tallyward.operators.joins import lookup
from tallyward.operators.ordered import with_batch_number
from tallyward.operators.ranking import first_per_key
from tallyward.sources.stored import Landing


def pull_by_id(
    source: DataFrame, id_column: str, landing: Landing, schedule: Iterable[datetime]
) -> DataFrame:
    """Run the pulls scheduled after the last completed pull and return the landing table.

    Each pull appends the distinct rows with an id above the checkpoint and `visible_at` at or before the
    pull time. Rows are tagged with the pull's `run_no` and its highest loaded id as `checkpoint_after`.
    """
    for pull_time in sorted(schedule):
        last_time, last_id = _read_checkpoint(landing)
        if pull_time > last_time:
            pending = source.where(
                (F.col(id_column) > last_id)
                & (F.col("visible_at") <= timestamp_lit(pull_time))
            ).drop("visible_at")
            _append_with_checkpoint(
                pending.distinct().withColumn("run_no", F.lit(landing.loads() + 1)),
                id_column,
                landing,
                pull_time,
            )
    landed = landing.read(
        source.drop("visible_at").withColumn("run_no", F.lit(0)).schema
    )
    return lookup(
        landed,
        landed.groupBy("run_no").agg(F.max(id_column).alias("checkpoint_after")),
        ["run_no"],
    )


def catch_up_by_id(
    source: DataFrame,
    id_column: str,
    landing: Landing,
    interval: timedelta,
    now: datetime,
) -> DataFrame:
    """Run all pending pulls of a fixed-interval schedule in one pass. The source must have one row per id.

    Returns every row visible to any pull so far, with its `pull_time`, whether it `landed` or was
    skipped, and `checkpoint_after`.
    """
    last_time, last_id = _read_checkpoint(landing)
    scheduled = source.withColumn("pull_time", ceil_time("visible_at", interval)).drop(
        "visible_at"
    )
    is_due = F.col("pull_time") <= timestamp_lit(now)
    if now > last_time:
        pull_time = F.greatest(
            "pull_time", ceil_time(timestamp_lit(last_time + MICROSECOND), interval)
        )
        pending = (
            scheduled.where(F.col(id_column) > last_id)
            .withColumn("pull_time", pull_time)
            .where(is_due)
        )
        is_above_watermark = F.col(id_column) > F.col("highest")
        _append_with_checkpoint(
            _with_high_watermark(pending, F.col(id_column), -1)
            .where(is_above_watermark)
            .drop("highest"),
            id_column,
            landing,
            now,
        )

    landed = landing.read(scheduled.schema).select(
        id_column, F.col("pull_time").alias("landed_by")
    )
    status_columns = {
        "landed": F.isnotnull("landed_by"),
        "pull_time": F.coalesce("landed_by", "pull_time"),
    }
    report = (
        scheduled.where(is_due)
        .join(landed, id_column, "left")
        .withColumns(status_columns)
        .drop("landed_by")
    )
    report = _with_high_watermark(
        report, F.when(F.col("landed"), F.col(id_column)), Window.currentRow
    )
    return report.withColumnRenamed("highest", "checkpoint_after")


def backfill_by_id(source: DataFrame, feed: Feed, landing: Landing) -> DataFrame:
    """Load all rows after the stored checkpoint in the feed's numbered batches and return the landing table.

    The checkpoint is a (time, id) pair, so rows sharing a timestamp are not lost at a batch boundary. All
    batches are assigned by one distributed sort of just these two columns, instead of one query per batch.
    """
    event_time = F.col(feed.time_column)
    row_id = F.col(feed.id_column)
    if checkpoint := landing.checkpoint():
        checkpoint_time = timestamp_lit(datetime.fromisoformat(checkpoint["time"]))
        source = source.where(
            (event_time >= checkpoint_time)
            & ((event_time > checkpoint_time) | (row_id > checkpoint["id"]))
        )

    def get_next_checkpoint(landed: DataFrame) -> dict:
        last_row = (
            landed.select(event_time, row_id, "batch_no")
            .orderBy(event_time.desc(), row_id.desc())
            .first()
        )
        return (
            {
                "time": last_row[0].isoformat(),
                "id": last_row[1],
                "batch_no": last_row[2],
            }
            if last_row
            else checkpoint
        )

    first_batch = checkpoint.get("batch_no", 0) + 1
    batches = with_batch_number(
        source.select(event_time, row_id).distinct(),
        [event_time, row_id],
        feed.pull_batch_rows,
        first_batch,
    )
    batched_rows = first_per_key(source, [feed.id_column], [event_time]).join(
        batches.drop(feed.time_column), feed.id_column
    )
    landing.append(batched_rows, get_next_checkpoint)
    return landing.read(batched_rows.schema)


def pull_by_time(landed: DataFrame, feed: Feed) -> DataFrame:
    """Summarize each batch with its row count and the time and id of its first and last rows."""
    cursor = F.struct(
        F.col(feed.time_column).alias("time"), F.col(feed.id_column).alias("id")
    )
    batches = landed.groupBy("batch_no").agg(
        F.count("*").alias("row_count"),
        F.min(cursor)["time"].alias("first_time"),
        F.min(cursor)["id"].alias(f"first_{feed.id_column}"),
        F.max(cursor)["time"].alias("last_time"),
        F.max(cursor)["id"].alias(f"last_{feed.id_column}"),
    )
    return batches.select(F.lit(feed.name).alias("feed"), "*")


def _read_checkpoint(landing: Landing) -> tuple[datetime, int]:
    checkpoint = landing.checkpoint()
    return (
        (datetime.fromisoformat(checkpoint["time"]), checkpoint["id"])
        if checkpoint
        else (datetime.min, 0)
    )


def _append_with_checkpoint(
    df: DataFrame, id_column: str, landing: Landing, pull_time: datetime
) -> None:
    max_id = F.coalesce(F.max(id_column), F.lit(_read_checkpoint(landing)[1]))
    landing.append(
        df,
        lambda landed: {
            "time": pull_time.isoformat(),
            "id": landed.agg(max_id).first()[0],
        },
    )


def _with_high_watermark(df: DataFrame, id_expr: Column, frame_end: int) -> DataFrame:
    """Add `highest`, the running maximum id up to `frame_end`, or 0. The window runs over one row per pull."""
    running_window = Window.orderBy("pull_time").rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    pulls = df.groupBy("pull_time").agg(F.max(id_expr).alias("highest"))
    return lookup(
        df,
        pulls.withColumn(
            "highest", F.zeroifnull(F.max("highest").over(running_window))
        ),
        ["pull_time"],
    )
