"""Audit data export and ingestion plans. Rerunning a plan with the same `output_dir` resumes from its saved state."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.audit.findings import get_open_scanner_findings
from tallyward.movement import export, ingest, pulls, push
from tallyward.movement.feeds import ACCESSES, FEEDS, LOGINS, QUERIES, Feed
from tallyward.plans import sql_parts
from tallyward.plans.audit import OPEN_FINDINGS_SQL
from tallyward.plans.defaults import NOW, resolve_output_dir
from tallyward.sources.staged import build_file_parts, reassemble_files
from tallyward.sources.stored import Landing
from tallyward.sources.tables import read_table
from tallyward.sources.workspace import materialize, run_concurrently

PULL_TIMES = (datetime(2026, 6, 1, 12), NOW, datetime(2026, 6, 21))

_FEED_ROWS = """(
    SELECT 'login_history' AS feed, event_id::VARCHAR AS id, event_timestamp AS event_time, visible_at
    FROM login_history
    UNION SELECT 'query_history', query_id, start_time, visible_at FROM query_history
    UNION SELECT 'access_history', query_id, query_start_time, visible_at FROM access_history)"""

_FEED_RUNS = f"""(
    SELECT * FROM (
        SELECT *, unnest(generate_series(
            date_trunc('hour', event_time), greatest(event_time, visible_at) + INTERVAL 3 HOUR,
            to_minutes(if(feed = 'login_history', 30, 60)))) AS run_time
        FROM {_FEED_ROWS})
    WHERE visible_at <= run_time AND event_time < run_time - INTERVAL 5 MINUTE)"""


def audit_window_export(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    skip_empty_accesses: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all pending scheduled JSON exports of the three audit logs and return a summary of each run."""
    output_dir = resolve_output_dir(spark, output_dir)

    def run_export(feed: Feed) -> DataFrame:
        feed_df = read_table(spark, data_dir, feed.name)
        return export.export_feed(
            feed_df, feed, now, output_dir, skip_empty_accesses=skip_empty_accesses
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(run_export, feed) for feed in FEEDS)),
    )


AUDIT_WINDOW_EXPORT_SQL = f"""
    SELECT feed, run_time, count(*) AS row_count, min(event_time) AS first_event_time,
           max(event_time) AS last_event_time
    FROM {_FEED_RUNS}
    WHERE event_time >= run_time - INTERVAL 3 HOUR AND run_time <= '2026-06-18 18:00:00' GROUP BY 1, 2"""


def audit_export_round_trip(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the audit logs, ingest the files into tables deduplicated by ID, and return the ingested records."""
    output_dir = resolve_output_dir(spark, output_dir)

    def export_and_ingest(feed: Feed) -> DataFrame:
        export.export_feed(
            read_table(spark, data_dir, feed.name), feed, now, f"{output_dir}/exports"
        )
        table = ingest.ingest_exports(
            spark, feed, f"{output_dir}/exports", f"{output_dir}/tables"
        )
        record_id = F.col(feed.id_column).cast("string")
        event_time = F.col(feed.time_column)
        return table.withColumns(
            {"feed": F.lit(feed.name), "record_id": record_id, "event_time": event_time}
        )

    tables = run_concurrently(
        spark, *(partial(export_and_ingest, feed) for feed in FEEDS)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables
    ).select(
        "feed",
        "record_id",
        "event_time",
        "user_name",
        "client_ip",
        "query_text",
        F.array_size("base_objects_accessed").alias("base_object_count"),
        "copies",
        "first_run",
    )


AUDIT_EXPORT_ROUND_TRIP_SQL = f"""
    SELECT feed, id AS record_id, event_time, coalesce(l.user_name, q.user_name, a.user_name) AS user_name,
           client_ip, query_text, len(base_objects_accessed)::INT AS base_object_count, copies, first_run
    FROM (SELECT feed, id, event_time, count(*) AS copies, min(run_time) AS first_run FROM {_FEED_RUNS}
          WHERE event_time >= run_time - INTERVAL 3 HOUR AND run_time <= '2026-06-18 18:00:00' GROUP BY 1, 2, 3)
    LEFT JOIN (SELECT 'login_history' AS feed, event_id::VARCHAR AS id, * FROM {sql_parts.LOGINS}) l USING (feed, id)
    LEFT JOIN (SELECT 'query_history' AS feed, query_id AS id, * FROM {sql_parts.QUERIES}) q USING (feed, id)
    LEFT JOIN (SELECT 'access_history' AS feed, query_id AS id, * FROM {sql_parts.ACCESSES}) a USING (feed, id)"""


def export_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving audit rows that miss every export window and compute the lookback needed to include them."""
    gaps = (
        export.find_export_gaps(read_table(spark, data_dir, feed.name), feed)
        for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, gaps)


EXPORT_GAP_AUDIT_SQL = f"""
    SELECT feed, event_time::DATE AS event_date, count(*) AS row_count,
           count(*) FILTER (minutes_waited > 180) AS missed_count,
           ceil(max(minutes_waited))::BIGINT AS needed_lookback_minutes
    FROM (SELECT feed, id, event_time,
                 (epoch_us(min(run_time)) - epoch_us(event_time)) / 60e6 AS minutes_waited
          FROM {_FEED_RUNS} GROUP BY 1, 2, 3)
    GROUP BY 1, 2"""


def audit_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new session exports into the session table, deduplicating by session and quarantining invalid lines."""
    return ingest.ingest_sessions(
        read_table(spark, data_dir, "stage_lines"),
        resolve_output_dir(spark, output_dir),
    )


AUDIT_EXPORT_INGEST_SQL = f"""
    SELECT {sql_parts.json_integer("j", "session_id")} AS session_id,
           {sql_parts.json_time("j", "created_on")} AS created_on, j ->> 'user_name' AS user_name,
           j ->> 'authentication_method' AS authentication_method,
           j ->> 'client_application_id' AS client_application_id,
           j ->> 'client_application_version' AS client_application_version,
           j ->> 'client_net_address' AS client_net_address,
           count(*) OVER (PARTITION BY session_id) AS copies,
           min(landed_at) OVER (PARTITION BY session_id) AS first_landed_at
    FROM {sql_parts.json_lines("sessions")} WHERE session_id IS NOT NULL AND created_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id
                               ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1"""


def login_pull_by_rising_id(
    spark: SparkSession,
    data_dir: str,
    schedule: Sequence[datetime] = PULL_TIMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the incremental pulls scheduled after the last run, each loading logins with IDs above the checkpoint."""
    columns = [LOGINS.time_column, *LOGINS.audit_columns, "client_version"]
    logins = read_table(spark, data_dir, LOGINS.name).select(
        "event_id", *columns, "visible_at"
    )
    landing = Landing(spark, f"{resolve_output_dir(spark, output_dir)}/{LOGINS.name}")
    pulled_logins = pulls.pull_by_id(logins, "event_id", landing, schedule)
    return pulled_logins.select("event_id", "run_no", "checkpoint_after", *columns)


LOGIN_PULL_BY_RISING_ID_SQL = f"""
    WITH pulls AS (
        SELECT *, lag(checkpoint_after, 1, 0) OVER (ORDER BY run_no) AS checkpoint_before
        FROM (SELECT *, (SELECT greatest(max(event_id), 0) FROM login_history WHERE visible_at <= pull_time)
                            AS checkpoint_after
              FROM (VALUES (1, TIMESTAMP '2026-06-01 12:00:00'), (2, TIMESTAMP '2026-06-18 18:00:00'),
                           (3, TIMESTAMP '2026-06-21 00:00:00')) schedule(run_no, pull_time)))
    SELECT event_id, run_no, checkpoint_after, event_timestamp, {", ".join(LOGINS.audit_columns)},
           client_version
    FROM {sql_parts.LOGINS} JOIN pulls ON visible_at <= pull_time AND event_id > checkpoint_before"""


def session_pull_by_rising_id(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the pending 15-minute incremental pulls by session ID and flag sessions that the checkpoint skipped."""
    sessions = ingest.deduplicate_sessions(read_table(spark, data_dir, "stage_lines"))
    landing = Landing(spark, f"{resolve_output_dir(spark, output_dir)}/pulled_sessions")
    pull_results = pulls.catch_up_by_id(
        materialize(sessions), "session_id", landing, timedelta(minutes=15), now
    )
    id_column, *detail_columns = ingest.SESSION_FIELDS
    return pull_results.select(
        id_column, "pull_time", "landed", "checkpoint_after", *detail_columns
    )


SESSION_PULL_BY_RISING_ID_SQL = f"""
    WITH seen AS (
        SELECT {sql_parts.json_integer("j", "session_id")} AS session_id,
               {sql_parts.json_time("j", "created_on")} AS created_on, j,
               time_bucket(INTERVAL 15 MINUTE, landed_at - INTERVAL 1 MICROSECOND) + INTERVAL 15 MINUTE AS pull_time
        FROM {sql_parts.json_lines("sessions")} WHERE session_id IS NOT NULL AND created_on IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY landed_at, file_path, line_no) = 1)
    SELECT session_id, pull_time,
           session_id > (SELECT greatest(max(session_id), 0) FROM seen WHERE pull_time < s.pull_time) AS landed,
           (SELECT greatest(max(session_id), 0) FROM seen WHERE pull_time <= s.pull_time) AS checkpoint_after,
           created_on, j ->> 'user_name' AS user_name, j ->> 'authentication_method' AS authentication_method,
           j ->> 'client_application_id' AS client_application_id,
           j ->> 'client_application_version' AS client_application_version,
           j ->> 'client_net_address' AS client_net_address
    FROM seen s WHERE pull_time <= '2026-06-18 18:00:00'"""


def history_pull_by_rising_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the query and access logs into landing tables in fixed-size batches and return a summary of each batch."""
    output_dir = resolve_output_dir(spark, output_dir)

    def pull_feed(feed: Feed) -> DataFrame:
        landing = Landing(spark, f"{output_dir}/{feed.name}")
        return pulls.pull_by_time(
            pulls.backfill_by_id(read_table(spark, data_dir, feed.name), feed, landing),
            feed,
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, partial(pull_feed, QUERIES), partial(pull_feed, ACCESSES)
        ),
    )


HISTORY_PULL_BY_RISING_TIME_SQL = f"""
    SELECT feed, (n - 1) // if(feed = 'query_history', 10000, 5000) + 1 AS batch_no, count(*) AS row_count,
           arg_min(event_time, n) AS first_time, arg_min(id, n) AS first_query_id,
           arg_max(event_time, n) AS last_time, arg_max(id, n) AS last_query_id
    FROM (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY event_time, id) AS n
          FROM {_FEED_ROWS} WHERE feed <> 'login_history')
    GROUP BY 1, 2"""


def findings_outbox(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the JSON events that a push would send, for pull-based receivers."""
    findings = get_open_scanner_findings(
        read_table(spark, data_dir, "stage_lines"), now
    )
    return push.outbox(findings.where(~F.col("pushed"))).select(
        "finding_id", "batch_no", "payload"
    )


_DUE_FINDINGS = f"""(
    SELECT *, (row_number() OVER (ORDER BY detected_at, finding_id) - 1) // 500 + 1 AS batch_no,
           epoch_us(detected_at) // 1000000 AS event_time
    FROM ({OPEN_FINDINGS_SQL}) WHERE NOT pushed)"""

FINDINGS_OUTBOX_SQL = f"""
    SELECT finding_id, batch_no,
           json_object('time', event_time, 'sourcetype', 'warehouse:finding', 'event',
                       struct_pack(detection_name, severity, user_name, details, finding_id))::VARCHAR AS payload
    FROM {_DUE_FINDINGS}"""


def _dry_run_receiver(events: list[str]) -> list[bool]:
    """Simulate delivery without sending, rejecting IDs divisible by 7 so a dry run also exercises failure handling."""
    return [json.loads(event)["event"]["finding_id"] % 7 != 0 for event in events]


def findings_push(
    spark: SparkSession,
    data_dir: str,
    send: push.Sender | None = None,
    now: datetime = NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Push recent open findings to a log receiver and record the accepted ones. Omit `send` for a dry run.

    A dry run stores its state in a separate directory, so a real run still sends those findings.
    """
    output_dir = resolve_output_dir(spark, output_dir) + ("" if send else "/rehearsal")
    findings = get_open_scanner_findings(
        read_table(spark, data_dir, "stage_lines"), now
    )
    return push.push_findings(
        findings, push.DeliveryConfig(send or _dry_run_receiver), output_dir
    ).attempts.select(
        "finding_id",
        "batch_no",
        "event_time",
        "detection_name",
        "severity",
        "user_name",
        "details",
        "delivered",
    )


FINDINGS_PUSH_SQL = f"""
    SELECT finding_id, batch_no, event_time, detection_name, severity, user_name, details,
           finding_id % 7 <> 0 AS delivered
    FROM {_DUE_FINDINGS}"""


def reassemble_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the text of each staged file from its lines."""
    return reassemble_files(read_table(spark, data_dir, "stage_lines"))


REASSEMBLE_STAGED_FILES_SQL = """
    SELECT file_path, count(*) AS line_count,
           string_agg(rtrim(line_text, ' '), chr(10) ORDER BY line_no) AS file_text
    FROM stage_lines WHERE rtrim(line_text, ' ') <> '' GROUP BY 1"""


def staged_file_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each staged file in numbered parts, which scales to files of any size."""
    return build_file_parts(read_table(spark, data_dir, "stage_lines"))


STAGED_FILE_PARTS_SQL = """
    SELECT file_path, line_no // 4096 AS part_no, count(*) AS line_count,
           string_agg(rtrim(line_text, ' '), chr(10) ORDER BY line_no) AS text
    FROM stage_lines WHERE rtrim(line_text, ' ') <> '' GROUP BY 1, 2"""
