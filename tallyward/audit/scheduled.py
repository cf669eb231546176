"""An incremental job that runs the seven log detections every few minutes on newly visible rows.

Each run reduces its new rows to *signals*, such as a user's failed logins per timestamp or bytes sent per day, and
inserts them into a table partitioned by detection and day. A finding depends only on the same user's signals
within the detection's lookback window. A run therefore re-evaluates only the users and days its signals affect,
however late the rows arrive, and creates, updates or withdraws their findings. Earlier log rows are not needed.
"""

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.audit import detections
from tallyward.audit.findings import (
    CASE_KEY,
    FindingsTable,
    build_findings,
    filter_by_cases,
    count_by_user_and_time,
)
from tallyward.functions.addresses import EARTH_RADIUS_KM
from tallyward.functions.columns import case_when
from tallyward.functions.times import timestamp_lit, interval_lit
from tallyward.sources.files import Folder
from tallyward.sources.stored import (
    PartitionedTable,
    hash_bucket,
    resolve_current_path,
    replace_folder,
)
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize, run_concurrently

_SIGNAL_SCHEMA = """
    detection_name string, user_name string, detected_at timestamp_ntz, event_count bigint, bytes_sent bigint,
    event_id bigint, place struct<latitude double, longitude double>, run int, signal_id binary"""
_ROLE_USAGE_SCHEMA = "user_name string, role_name string, first_seen timestamp_ntz"


@dataclass(frozen=True)
class AuditLogs:
    """The three audit logs, IP geolocation ranges and sensitive columns. Duplicate rows share the same `visible_at`."""

    logins: DataFrame
    queries: DataFrame
    accesses: DataFrame
    locations: DataFrame
    sensitive: DataFrame

    def where(self, condition: Column) -> "AuditLogs":
        filtered_logs = (
            log.where(condition) for log in (self.logins, self.queries, self.accesses)
        )
        return AuditLogs(*filtered_logs, self.locations, self.sensitive)

    def last_visible(self) -> datetime | None:
        timestamp_dfs = (
            log.select("visible_at")
            for log in (self.logins, self.queries, self.accesses)
        )
        return (
            reduce(DataFrame.union, timestamp_dfs).agg(F.max("visible_at")).first()[0]
        )


@dataclass(frozen=True)
class _IncrementalRun:
    """State of a run that processes rows with `since < visible_at <= through`. Timestamps are ISO 8601 strings."""

    number: int = 0
    since: str = datetime.min.isoformat()
    through: str = datetime.min.isoformat()
    took_all: bool = False
    role_baseline: str | None = None
    is_finished: bool = True


@dataclass(frozen=True)
class _DetectionRule:
    """A function that derives findings from signals (`judge`) and the lookback window it needs (`reach`)."""

    judge: Callable[[DataFrame], DataFrame]
    reach: timedelta = timedelta(0)


def _detect_count_threshold(count: int, signals: DataFrame) -> DataFrame:
    totals = signals.groupBy("user_name", "detected_at").agg(
        F.sum("event_count").alias("event_count")
    )
    return totals.where(F.col("event_count") >= count)


def _detect_impossible_travel(signals: DataFrame) -> DataFrame:
    geolocated_logins = signals.select(
        "event_id", "user_name", F.col("detected_at").alias("event_timestamp"), "place"
    )
    return count_by_user_and_time(
        detections.detect_impossible_travel(geolocated_logins), "event_timestamp"
    )


def _detect_transfer_spikes(signals: DataFrame) -> DataFrame:
    by_user_day = signals.groupBy(
        "user_name", F.to_date("detected_at").alias("transfer_date")
    )
    spikes = detections.detect_daily_spikes(
        by_user_day.agg(F.sum("bytes_sent").alias("bytes_sent"))
    )
    return count_by_user_and_time(spikes, F.col("transfer_date").cast("timestamp_ntz"))


_RULES = {
    "brute_force": _DetectionRule(detections.bursts, detections.FAILURE_WINDOW),
    "reconnaissance": _DetectionRule(
        partial(_detect_count_threshold, detections.RECONNAISSANCE_THRESHOLD)
    ),
    "unapproved_export": _DetectionRule(partial(_detect_count_threshold, 1)),
    # The lookback is the time needed to reach any point on Earth at the maximum speed.
    "impossible_travel": _DetectionRule(
        _detect_impossible_travel,
        timedelta(hours=math.ceil(math.pi * EARTH_RADIUS_KM / detections.MAX_KMH)),
    ),
    "transfer_spike": _DetectionRule(
        _detect_transfer_spikes, timedelta(days=detections.BASELINE_DAYS)
    ),
    "unexpected_role": _DetectionRule(partial(_detect_count_threshold, 1)),
    "sensitive_access": _DetectionRule(partial(_detect_count_threshold, 1)),
}


class DetectionJob:
    """Runs the detections incrementally. All state is stored in `output_dir`, so any session can resume the job."""

    def __init__(self, spark: SparkSession, output_dir: str, role_buckets: int = 16):
        self._spark = spark
        self._progress = f"{output_dir}/progress"
        partition_col = F.concat_ws(
            "-", "detection_name", F.to_date("detected_at").cast("string")
        ).alias("detection_day")
        self._signals = PartitionedTable(
            spark,
            f"{output_dir}/signals",
            _SIGNAL_SCHEMA,
            ["run", "signal_id"],
            partition_col,
        )
        bucket_col = hash_bucket("user_name", role_buckets)
        self._roles = PartitionedTable(
            spark,
            f"{output_dir}/roles_seen",
            _ROLE_USAGE_SCHEMA,
            ["user_name", "role_name"],
            bucket_col,
        )
        self.findings = FindingsTable(spark, f"{output_dir}/findings")

    def run(
        self, logs: AuditLogs, role_baseline: date, through: datetime | None = None
    ) -> int:
        """Process rows that became visible since the last run, up to `through` if given, and return the run number.

        A role is unexpected if it is first used on or after `role_baseline`. Completed runs are not repeated.
        An interrupted run is completed first, using its original parameters.
        """
        last_run = self._last_run()
        if not last_run.is_finished:
            self._carry_out(last_run, logs)
        watermark = datetime.fromisoformat(last_run.through)
        end = (
            through
            or logs.where(F.col("visible_at") > timestamp_lit(watermark)).last_visible()
            or watermark
        )
        if end <= watermark and (through or last_run.took_all):
            return last_run.number
        run = _IncrementalRun(
            last_run.number + 1,
            last_run.through,
            end.isoformat(),
            not through,
            str(role_baseline),
            is_finished=False,
        )
        self._note(run)
        self._carry_out(run, logs)
        return run.number

    def history(self) -> DataFrame:
        """Return every finding raised by a run, with the first and last run in which it was active."""
        last_run = F.coalesce(F.col("withdrawn_in") - 1, F.lit(self._last_run().number))
        return (
            self.findings.history()
            .dropna(subset="first_run")
            .select(
                "detection_name",
                "user_name",
                "detected_at",
                "first_run",
                last_run.alias("last_run"),
                "event_count",
                F.isnotnull("withdrawn_in").alias("withdrawn"),
            )
        )

    def _carry_out(self, run: _IncrementalRun, logs: AuditLogs) -> None:
        """Execute a run in idempotent steps. Roles are upserted last, since a retry would not see stored roles as new."""
        since, through = (
            timestamp_lit(datetime.fromisoformat(bound))
            for bound in (run.since, run.through)
        )
        new_logs = logs.where(
            (F.col("visible_at") > since) & (F.col("visible_at") <= through)
        )
        first_role_uses = materialize(self._first_uses(new_logs.queries))
        signals = materialize(_extract_signals(new_logs, first_role_uses, run))
        cases, _ = run_concurrently(
            self._spark,
            partial(materialize, _find_affected_cases(signals)),
            partial(self._signals.insert, signals),
        )
        evaluated_cases = cases.where("is_judged")
        self.findings.merge(
            filter_by_cases(self._judge(cases, run), evaluated_cases),
            run.number,
            evaluated_cases,
        )
        self._roles.upsert(first_role_uses)
        self._note(replace(run, is_finished=True))

    def _judge(self, cases: DataFrame, run: _IncrementalRun) -> DataFrame:
        """Evaluate the detection rules on all stored signals for these cases and return the findings."""
        partitions = self._signals.partitions_of(
            cases.withColumnRenamed("day", "detected_at")
        )
        in_baseline = F.col("detected_at") < timestamp_lit(
            date.fromisoformat(run.role_baseline)
        )
        is_baseline_role = (F.col("detection_name") == "unexpected_role") & in_baseline
        signals = materialize(
            filter_by_cases(
                self._signals.read(partitions)
                .drop("signal_id")
                .where(~is_baseline_role),
                cases,
            )
        )
        tasks = (
            partial(rule.judge, signals.where(F.col("detection_name") == name))
            for name, rule in _RULES.items()
        )
        return build_findings(dict(zip(_RULES, run_concurrently(self._spark, *tasks))))

    def _first_uses(self, queries: DataFrame) -> DataFrame:
        """Return user-role pairs that are new or were used earlier than their stored first use (`before`)."""
        by_user_role = queries.dropna(subset=["user_name", "role_name"]).groupBy(
            "user_name", "role_name"
        )
        known_roles = self._roles.read().withColumnRenamed("first_seen", "before")
        role_uses = by_user_role.agg(F.min("start_time").alias("first_seen")).join(
            known_roles, ["user_name", "role_name"], "left"
        )
        return role_uses.where("before IS NULL OR first_seen < before")

    def _last_run(self) -> _IncrementalRun:
        folder = Folder(self._spark, resolve_current_path(self._spark, self._progress))
        return (
            _IncrementalRun(**json.loads(folder.read_text("run.json")))
            if folder.find("run.json")
            else _IncrementalRun()
        )

    def _note(self, run: _IncrementalRun) -> None:
        run_json = json.dumps(asdict(run))
        replace_folder(
            self._spark,
            self._progress,
            lambda path: Folder(self._spark, path).write_text("run.json", run_json),
        )


def _extract_signals(
    new_logs: AuditLogs, first_role_uses: DataFrame, run: _IncrementalRun
) -> DataFrame:
    """Extract each detection's signals from the new rows, timestamped at the point they could raise a finding."""
    day_end = F.date_add("transfer_date", 1).cast("timestamp_ntz")
    # When an earlier first use arrives, retract the count at the previously stored timestamp.
    count_deltas = F.stack(F.lit(2), "first_seen", F.lit(1), "before", F.lit(-1)).alias(
        "detected_at", "event_count"
    )
    signals_by_rule = {
        "brute_force": detections.count_login_failures(new_logs.logins),
        "reconnaissance": detections.reconnaissance(new_logs.queries, probes=1),
        "unapproved_export": detections.detect_unapproved_exports(new_logs.queries),
        "impossible_travel": detections.geolocate_logins(
            new_logs.logins, new_logs.locations
        ).withColumnRenamed("event_timestamp", "detected_at"),
        "transfer_spike": detections.aggregate_daily_transfers(
            new_logs.queries
        ).withColumn("detected_at", day_end),
        "unexpected_role": first_role_uses.select(
            "user_name", "role_name", count_deltas
        ).dropna(),
        "sensitive_access": count_by_user_and_time(
            detections.find_sensitive_reads(new_logs.accesses, new_logs.sensitive),
            "query_start_time",
        ),
    }
    empty_df = create_small_df(first_role_uses.sparkSession, [], _SIGNAL_SCHEMA)
    labeled_dfs = (
        df.withColumn("detection_name", F.lit(name))
        for name, df in signals_by_rule.items()
    )
    signals = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs, empty_df
    )
    key_cols = ("detection_name", "user_name", "role_name", "detected_at", "event_id")
    natural_key = F.array(*(F.col(name).cast("string") for name in key_cols))
    metadata_cols = {
        "run": F.lit(run.number),
        "signal_id": F.unhex(F.md5(F.to_json(natural_key))),
    }
    return signals.withColumns(metadata_cols).select(*empty_df.columns)


def _find_affected_cases(signals: DataFrame) -> DataFrame:
    """Return the cases the signals can affect, flagged `is_judged`, plus the earlier cases they depend on."""
    lookback = case_when(
        "detection_name",
        {name: interval_lit(rule.reach) for name, rule in _RULES.items()},
    )
    by_case = signals.groupBy(
        "detection_name", "user_name", F.to_date("detected_at").alias("own_day")
    )
    start = F.col("own_day").cast("timestamp_ntz") - lookback
    end = F.max("detected_at") + lookback
    day_ranges = by_case.agg(
        F.sequence(F.unix_date(F.to_date(start)), F.unix_date(F.to_date(end))).alias(
            "days"
        )
    )
    cases = day_ranges.withColumn("day", F.explode("days")).withColumn(
        "day", F.date_from_unix_date("day")
    )
    return cases.groupBy(*CASE_KEY).agg(
        F.bool_or(F.col("day") >= F.col("own_day")).alias("is_judged")
    )
