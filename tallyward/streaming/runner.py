"""Helpers for starting streaming queries and backfilling them from a stored log."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyward.functions.times import epoch_micros
from tallyward.sources.files import Folder


class StreamingJob(Protocol):
    """A job that stores its tables and checkpoints in `output_dir` and resumes from them on each start."""

    output_dir: str

    def start(self, df: DataFrame, /, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"). If omitted, process available data and stop."""


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files recursively from `path`, reading each file once."""
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .load(path, recursiveFileLookup=True)
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to `write_batch`. The last batch may be replayed after a restart."""
    return start_with_batch_id(
        stream_df, lambda batch_df, _: write_batch(batch_df), output_dir, every
    )


def start_with_batch_id(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Like `start`, but also pass the batch ID to `write_batch` so it can detect replays."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def replay(
    log_df: DataFrame, arrival_col: str, job: StreamingJob, batches: int = 3
) -> None:
    """Backfill a job from a stored log, split into `batches` chunks of equal duration by `arrival_col`.

    The log is partitioned once into the job's output directory. Each chunk is then moved to the landing
    directory, and the job resumes from its checkpoint to process it, as in a scheduled run. Rerunning an
    interrupted backfill continues with the pending chunks; rerunning a completed one is a no-op.
    """
    spark = log_df.sparkSession
    backfill_dir = Folder(spark, f"{job.output_dir}/backfill")
    if not backfill_dir.find("waiting"):
        arrival_us = epoch_micros(arrival_col)
        min_us, max_us = log_df.agg(
            F.zeroifnull(F.min(arrival_us)), F.zeroifnull(F.max(arrival_us))
        ).first()
        chunk_col = F.call_function(
            "div", (arrival_us - min_us) * batches, F.lit(max_us - min_us + 1)
        )
        staging_dir = f"splitting-{uuid.uuid4().hex}"
        log_df.withColumn("stretch", chunk_col).write.partitionBy("stretch").parquet(
            f"{backfill_dir.path}/{staging_dir}"
        )
        backfill_dir.create("landed")
        backfill_dir.move(staging_dir, "waiting")

    stream_df = read_file_stream(spark, f"{backfill_dir.path}/landed", log_df.schema)
    pending_chunks = sorted(
        int(name.removeprefix("stretch="))
        for name in backfill_dir.names("waiting/stretch=*")
    )
    if backfill_dir.find("landed/*") or not pending_chunks:
        job.start(stream_df).awaitTermination()
    for chunk_id in pending_chunks:
        backfill_dir.move(f"waiting/stretch={chunk_id}", f"landed/{chunk_id}")
        job.start(stream_df).awaitTermination()


def state_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Set the number of state store partitions for queries first started within this context."""
    return settings(spark, {"spark.sql.shuffle.partitions": num_partitions})


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override the session config. Queries started within this context keep the overrides."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
