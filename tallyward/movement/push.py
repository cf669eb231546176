"""Push findings to a log receiver.

Delivery is at-least-once: a retried task resends its batches, so receivers must deduplicate by finding id.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.times import epoch_seconds
from tallyward.operators.ordered import with_batch_number
from tallyward.sources.stored import Landing, append_missing, read_parquet_or_empty
from tallyward.sources.workspace import materialize, new_temp_path

log = logging.getLogger(__name__)

# Takes one batch of JSON events, oldest first, and returns whether the receiver accepted each event.
Sender = Callable[[list[str]], Sequence[bool]]

EVENT_FIELDS = ("detection_name", "severity", "user_name", "details", "finding_id")


@dataclass(frozen=True)
class PushReport:
    """Delivery attempts with a `delivered` flag per finding, plus success and failure counts."""

    attempts: DataFrame
    pushed: int
    failed: int


def to_events(findings: DataFrame, source_type: str = "warehouse:finding") -> DataFrame:
    """Add `event_time`, in epoch seconds, and `payload`, the JSON event sent to the receiver."""
    event = F.struct(
        F.col("event_time").alias("time"),
        F.lit(source_type).alias("sourcetype"),
        F.struct(*EVENT_FIELDS).alias("event"),
    )
    timestamped = findings.withColumn("event_time", epoch_seconds("detected_at"))
    return timestamped.withColumn(
        "payload", F.to_json(event, {"ignoreNullFields": "false"})
    )


def outbox(findings: DataFrame, batch_size: int = 500) -> DataFrame:
    """Convert findings to events and assign batch numbers, oldest first."""
    df = findings.select("detected_at", *EVENT_FIELDS)
    return to_events(with_batch_number(df, ["detected_at", "finding_id"], batch_size))


@dataclass(frozen=True)
class DeliveryConfig:
    """Delivery settings. Batches are sent oldest first, in groups of `parallel_batches`; 1 sends them sequentially.

    If `send` raises, the whole batch is marked as failed.
    """

    send: Sender
    batch_size: int = 500
    parallel_batches: int = 32

    def offer(
        self, findings: DataFrame, record_attempts: Callable[[DataFrame], object]
    ) -> PushReport:
        """Try to send each finding once. `record_attempts` receives each group's attempts before the next starts."""
        send = self.send

        def send_batch(batch: pa.Table) -> pa.Table:
            batch = batch.sort_by(
                [("detected_at", "ascending"), ("finding_id", "ascending")]
            )
            try:
                delivered = pa.array(
                    send(batch["payload"].to_pylist()), pa.bool_()
                ).fill_null(False)
                return batch.append_column("delivered", delivered)
            except Exception:
                log.exception("a batch of %d findings could not be sent", len(batch))
                return batch.append_column("delivered", pa.array([False] * len(batch)))

        events = materialize(outbox(findings, self.batch_size))
        schema = events.withColumn("delivered", F.lit(None).cast("boolean")).schema
        # Write the results immediately; otherwise every later action would recompute them and resend the batches.
        attempt_log = Landing(
            findings.sparkSession,
            f"{new_temp_path(findings.sparkSession, 'push')}/attempts",
        )
        for first_batch in range(
            1,
            (events.agg(F.max("batch_no")).first()[0] or 0) + 1,
            self.parallel_batches,
        ):
            batch_group = events.where(
                F.col("batch_no").between(
                    first_batch, first_batch + self.parallel_batches - 1
                )
            )
            batches = batch_group.repartition(
                self.parallel_batches, "batch_no"
            ).groupBy("batch_no")
            attempt_log.append(batches.applyInArrow(send_batch, schema))
            record_attempts(attempt_log.read(schema, attempt_log.loads()))
        attempts = attempt_log.read(schema)
        pushed, failed = attempts.agg(
            F.count_if("delivered"), F.count_if(~F.col("delivered"))
        ).first()
        log.info("findings pushed: %d, failed: %d", pushed, failed)
        return PushReport(attempts, pushed, failed)


def push_findings(
    findings: DataFrame, delivery: DeliveryConfig, output_dir: str
) -> PushReport:
    """Send findings not already flagged or recorded as `pushed`, and record the successful deliveries.

    Failed deliveries are retried on the next run.
    """
    path = f"{output_dir}/pushed_findings"
    pushed_ids = read_parquet_or_empty(
        findings.sparkSession, path, findings.select("finding_id").schema
    )

    def record_delivered(attempts: DataFrame) -> None:
        append_missing(
            attempts.where("delivered").select("finding_id"), path, ["finding_id"]
        )

    return delivery.offer(
        findings.where(~F.col("pushed")).join(pushed_ids, "finding_id", "left_anti"),
        record_delivered,
    )
