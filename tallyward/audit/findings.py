"""The findings table that stores results from all detections, and a reader for posture scanner findings."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.audit import detections, reports
from tallyward.functions import json_values
from tallyward.functions.columns import ColumnOrName, as_column, case_when
from tallyward.functions.times import (
    Period,
    epoch_micros,
    timestamp_lit,
    is_within_lookback,
)
from tallyward.movement.push import DeliveryConfig, PushReport
from tallyward.operators.joins import lookup
from tallyward.sources.staged import parse_json_records, get_latest_records
from tallyward.sources.stored import Landing, PartitionedTable
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

# Maps each detection to its severity and a description of what its `event_count` measures.
DETECTIONS = {
    "brute_force": ("HIGH", "Failed sign-ins"),
    "reconnaissance": ("MEDIUM", "Queries on the schema catalog"),
    "unapproved_export": ("HIGH", "Copies to an outside stage"),
    "impossible_travel": ("HIGH", "Sign-ins too far from the one before"),
    "transfer_spike": ("MEDIUM", "Days with far more data sent than usual"),
    "unexpected_role": ("LOW", "Roles never used before"),
    "sensitive_access": ("LOW", "Reads of personal data"),
    "privilege_escalation": ("HIGH", "Powerful grants"),
}

# A case is a run's unit of evaluation: one detection for one user on one day.
CASE_KEY = ["detection_name", "user_name", "day"]

_STORED_FINDING_SCHEMA = """
    detection_name string, user_name string, detected_at timestamp_ntz, event_count bigint, offers int,
    pushed_at timestamp_ntz, finding_id string, severity string, details string, first_run int, withdrawn_in int,
    last_wave int"""
_DELIVERY_ATTEMPT_SCHEMA = (
    "finding_id string, detected_at timestamp_ntz, accepted_at timestamp_ntz, wave int"
)

SCANNER_FINDING_SCHEMA = {
    "finding_id": json_values.integer,
    "detection_name": json_values.text,
    "severity": json_values.text,
    "user_name": json_values.text,
    "details": json_values.text,
    "detected_at": json_values.iso_time,
    "status": json_values.text,
    "pushed": json_values.boolean,
}


def build_findings(hits_by_detection: Mapping[str, DataFrame]) -> DataFrame:
    """Convert each detection's `(user_name, detected_at, event_count)` rows to findings with deterministic IDs."""
    columns = ("user_name", "detected_at", "event_count")
    labeled_dfs = (
        df.select(F.lit(name).alias("detection_name"), *columns)
        for name, df in hits_by_detection.items()
    )
    natural_key = F.concat_ws(
        "|", "detection_name", epoch_micros("detected_at").cast("string"), "user_name"
    )
    severity, count_label = (
        case_when("detection_name", dict(zip(DETECTIONS, values)))
        for values in zip(*DETECTIONS.values())
    )
    return reduce(DataFrame.union, labeled_dfs).select(
        "*",
        F.sha2(natural_key, 256).alias("finding_id"),
        severity.alias("severity"),
        F.concat_ws(": ", count_label, F.col("event_count").cast("string")).alias(
            "details"
        ),
    )


def count_by_user_and_time(
    hits: DataFrame, time_col: ColumnOrName, user_col: str = "user_name"
) -> DataFrame:
    """Count a detection's rows per user and timestamp."""
    grouped = hits.groupBy(
        F.col(user_col).alias("user_name"), as_column(time_col).alias("detected_at")
    )
    return grouped.agg(F.count("*").alias("event_count"))


def run_detections(logins: DataFrame, queries: DataFrame) -> DataFrame:
    """Run the brute-force, reconnaissance and export detections and return their combined findings."""
    return build_findings(
        {
            "brute_force": detections.brute_force(logins),
            "reconnaissance": detections.reconnaissance(queries),
            "unapproved_export": detections.detect_unapproved_exports(queries),
        }
    )


def build_grant_findings(grants: DataFrame, now: datetime) -> DataFrame:
    escalations = reports.find_privilege_escalations(grants, now)
    return build_findings(
        {
            "privilege_escalation": count_by_user_and_time(
                escalations, "created_on", "grantee_name"
            )
        }
    )


def filter_by_cases(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Keep the rows whose detection, user and `detected_at` date match one of the cases."""
    dated_df = df.withColumn("day", F.to_date("detected_at"))
    return lookup(
        dated_df, cases.select(*CASE_KEY), CASE_KEY, "left_semi", match_nulls=True
    ).drop("day")


class FindingsTable:
    """Stores one row per finding, with its delivery attempt count and the time the log receiver accepted it.

    The table is partitioned by day, and each update reads and writes only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        partition_col = F.to_date("detected_at").alias("detected_on")
        self._table = PartitionedTable(
            spark, path, _STORED_FINDING_SCHEMA, ["finding_id"], partition_col
        )
        self._attempts = Landing(spark, f"{path}_attempts")
        self._no_attempts = create_small_df(spark, [], _DELIVERY_ATTEMPT_SCHEMA)

    def read(self) -> DataFrame:
        """Return the findings that have not been withdrawn."""
        return (
            self.history()
            .where(F.isnull("withdrawn_in"))
            .drop("first_run", "withdrawn_in")
        )

    def history(self) -> DataFrame:
        """Return all findings, including withdrawn ones, with their `first_run` and `withdrawn_in` run numbers."""
        return self._table.read().drop("last_wave")

    def merge(
        self,
        findings: DataFrame,
        run_number: int | None = None,
        evaluated_cases: DataFrame | None = None,
    ) -> None:
        """Upsert findings. New ones start unpushed; late-arriving rows update counts but not delivery status.

        If `evaluated_cases` is given, `findings` must be the run's complete result for those cases. Any other
        stored findings in those cases are withdrawn.
        """
        if evaluated_cases is None:
            findings = materialize(findings)
            stored, join_type = (
                self._table.read(self._table.partitions_of(findings)),
                "left",
            )
        else:
            days = [
                day for (day,) in evaluated_cases.select("day").distinct().collect()
            ]
            stored, join_type = (
                filter_by_cases(self._table.read(days), evaluated_cases),
                "full",
            )
        current_run = F.lit(run_number).cast("int")
        insert_defaults = {
            "offers": F.lit(0),
            "last_wave": F.lit(0),
            "first_run": current_run,
        }
        incoming = findings.withColumns(insert_defaults)
        joined = incoming.alias("found").join(
            stored.alias("stored"), "finding_id", join_type
        )
        merged_cols = {name: F.col(f"stored.{name}") for name in stored.columns}
        merged_cols |= {
            name: F.coalesce(merged_cols[name], f"found.{name}")
            for name in incoming.columns
        }
        merged_cols["event_count"] = F.coalesce(
            "found.event_count", "stored.event_count"
        )
        merged_cols["withdrawn_in"] = F.when(F.isnull("found.event_count"), current_run)
        active_event_count = F.when(
            F.isnull("stored.withdrawn_in"), F.col("stored.event_count")
        )
        changed = joined.where(
            ~active_event_count.eqNullSafe(F.col("found.event_count"))
        )
        self._table.upsert(
            changed.select(
                *(column.alias(name) for name, column in merged_cols.items())
            )
        )

    def push(
        self,
        delivery: DeliveryConfig,
        now: datetime,
        lookback: timedelta = timedelta(hours=2),
    ) -> PushReport:
        """Send recent unpushed findings to the receiver and mark the accepted ones as pushed.

        Each delivery wave only appends to the attempt log. The logged attempts are applied to the table together
        at the end or, if this push is interrupted, at the start of the next one.
        """

        def log_attempts(attempts: DataFrame) -> None:
            status_cols = {
                "accepted_at": F.when(F.col("delivered"), timestamp_lit(now)),
                "wave": F.lit(self._attempts.loads() + 1),
            }
            self._attempts.append(
                attempts.withColumns(status_cols).select(*self._no_attempts.columns),
                lambda _: checkpoint,
            )

        checkpoint = self._apply_attempts()
        recent = self._table.read(Period((now - lookback).date(), now.date()).days())
        pending = recent.where(
            F.isnull("pushed_at")
            & F.isnull("withdrawn_in")
            & is_within_lookback("detected_at", now, lookback)
        )
        report = delivery.offer(pending, log_attempts)
        self._apply_attempts()
        return report

    def _apply_attempts(self) -> dict:
        """Apply the last push's attempts (one per finding) to the table, then advance and return the checkpoint."""
        last_applied = self._attempts.checkpoint().get("applied", 0)
        last_wave = self._attempts.loads()
        if last_applied < last_wave:
            wave_dfs = (
                self._attempts.read(self._no_attempts.schema, wave)
                for wave in range(last_applied + 1, last_wave + 1)
            )
            attempts = reduce(DataFrame.union, wave_dfs)
            stored = self._table.read(self._table.partitions_of(attempts))
            attempted = stored.join(attempts.drop("detected_at"), "finding_id").where(
                "wave > last_wave"
            )
            status_cols = {
                "offers": F.col("offers") + 1,
                "pushed_at": F.col("accepted_at"),
                "last_wave": F.col("wave"),
            }
            self._table.upsert(attempted.withColumns(status_cols))
            self._attempts.append(
                self._no_attempts, lambda _: {"applied": last_wave + 1}
            )
        return self._attempts.checkpoint()


def get_open_scanner_findings(
    lines: DataFrame, now: datetime, lookback: timedelta | None = timedelta(hours=2)
) -> DataFrame:
    """Return scanner findings whose latest record is open. Set `lookback` to None to include findings of any age."""
    records = parse_json_records(lines, "findings", SCANNER_FINDING_SCHEMA).dropna(
        subset=["finding_id", "detected_at"]
    )
    open_findings = (
        get_latest_records(records, ["finding_id"])
        .where(F.col("status") == "OPEN")
        .select(*SCANNER_FINDING_SCHEMA)
    )
    return (
        open_findings.where(is_within_lookback("detected_at", now, lookback))
        if lookback
        else open_findings
    )
