"""Audit plans: log reports and security detections."""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.audit import detections, findings, reports
from tallyward.audit.scheduled import AuditLogs, DetectionJob
from tallyward.catalog.lineage import read_tagged_columns
from tallyward.movement.push import DeliveryConfig, Sender
from tallyward.network.locations import read_locations
from tallyward.plans import sql_parts
from tallyward.plans.defaults import NOW, TODAY, resolve_output_dir
from tallyward.plans.sql_parts import (
    ACCESSES,
    LOGINS,
    QUERIES,
    ipv4,
    qualify_latest_line,
    sorted_list,
)
from tallyward.sources.tables import read_table, read_tables
from tallyward.sources.workspace import materialize

PUSH_LEAD_TIMES = (timedelta(minutes=15), timedelta(0))
DETECTION_TIMES = tuple(
    NOW - timedelta(minutes=minutes) for minutes in (60, 45, 30, 15, 0)
)

_LAST_DAY = "BETWEEN '2026-06-17 18:00:00' AND '2026-06-18 18:00:00'"
_LAST_HOUR = "BETWEEN '2026-06-18 17:00:00' AND '2026-06-18 18:00:00'"


def failed_logins(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return failed login attempts from the last 24 hours."""
    return reports.failed_logins(read_table(spark, data_dir, "login_history"), now)


FAILED_LOGINS_SQL = f"""
    SELECT event_id, event_timestamp, user_name, client_ip, error_code, error_message
    FROM {LOGINS} WHERE is_success = 'NO' AND event_timestamp {_LAST_DAY}"""


def oauth_logins(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the last hour's logins from the BI client or with an OAuth token, to monitor an SSO rollout."""
    return reports.find_sso_logins(read_table(spark, data_dir, "login_history"), now)


OAUTH_LOGINS_SQL = f"""
    SELECT event_id, event_timestamp, user_name, client_application_id, first_authentication_factor,
           is_success, error_message
    FROM {LOGINS} WHERE event_timestamp {_LAST_HOUR}
     AND (contains(lower(client_application_id), 'power')
          OR first_authentication_factor = 'OAUTH_ACCESS_TOKEN')"""


def privilege_escalations(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return grants of ownership, account-level privileges or ACCOUNTADMIN from the last 24 hours."""
    return reports.find_privilege_escalations(
        read_table(spark, data_dir, "role_grants"), now
    )


PRIVILEGE_ESCALATIONS_SQL = f"""
    SELECT DISTINCT * FROM role_grants
    WHERE created_on {_LAST_DAY}
      AND (privilege IN {reports.ELEVATED_PRIVILEGES} OR granted_role = 'ACCOUNTADMIN')"""


def user_recent_queries(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each user's queries from the last ten minutes, with the role used."""
    return reports.get_recent_queries(read_table(spark, data_dir, "query_history"), now)


USER_RECENT_QUERIES_SQL = f"""
    SELECT query_id, user_name,
           row_number() OVER (PARTITION BY user_name ORDER BY start_time DESC, query_id) AS recency_rank,
           start_time, role_name, query_type, query_text
    FROM {QUERIES}
    WHERE user_name IS NOT NULL
      AND start_time > '2026-06-18 17:50:00' AND start_time <= '2026-06-18 18:00:00'"""


def errors_with_queries(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Join each application error log line to the referenced user's queries from the last hour."""
    return reports.join_errors_with_queries(
        *read_tables(spark, data_dir, "stage_lines", "query_history"), now
    )


ERRORS_WITH_QUERIES_SQL = f"""
    SELECT file_path, line_no, query_id, user_name, warehouse_name, total_elapsed_time
    FROM (SELECT *, nullif(regexp_extract(line_text, 'user_id=([A-Z_]+)', 1), '') AS user_name
          FROM stage_lines WHERE folder = 'app_errors')
    LEFT JOIN (FROM {QUERIES} WHERE start_time {_LAST_HOUR}) USING (user_name)"""


def external_engine_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest table accesses by external engines."""
    return reports.get_external_accesses(read_table(spark, data_dir, "access_history"))


EXTERNAL_ENGINE_ACCESS_SQL = f"""
    SELECT query_id, query_start_time, user_name,
           {sorted_list("[o.object_name FOR o IN direct_objects_accessed]")} AS direct_objects,
           {sorted_list("[o.object_name FOR o IN base_objects_accessed]")} AS base_objects,
           {sorted_list("[o.object_name FOR o IN objects_modified]")} AS modified_objects
    FROM {ACCESSES} WHERE access_source = 'EXTERNAL_ENGINE' ORDER BY 2 DESC, 1 LIMIT 20"""


def open_findings(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the security posture scanner's open findings from the last two hours."""
    return findings.get_open_scanner_findings(
        read_table(spark, data_dir, "stage_lines"), now
    )


OPEN_FINDINGS_SQL = f"""
    WITH latest AS (
        SELECT {sql_parts.json_integer("j", "finding_id")} AS finding_id,
               j ->> 'detection_name' AS detection_name, j ->> 'severity' AS severity,
               j ->> 'user_name' AS user_name, j ->> 'details' AS details,
               {sql_parts.json_time("j", "detected_at")} AS detected_at, j ->> 'status' AS status,
               TRY_CAST(j ->> 'pushed' AS BOOLEAN) AS pushed
        FROM {sql_parts.json_lines("findings")}
        WHERE finding_id IS NOT NULL AND detected_at IS NOT NULL {qualify_latest_line("finding_id")})
    SELECT * FROM latest
    WHERE status = 'OPEN' AND detected_at BETWEEN '2026-06-18 16:00:00' AND '2026-06-18 18:00:00'"""


def detect_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each timestamp at which a user had five or more failed logins within ten minutes."""
    return detections.brute_force(read_table(spark, data_dir, "login_history"))


DETECT_BRUTE_FORCE_SQL = """
    SELECT a.user_name, a.event_timestamp AS detected_at, count(DISTINCT b.event_id) AS event_count
    FROM login_history a JOIN login_history b ON a.user_name = b.user_name
     AND b.event_timestamp > a.event_timestamp - INTERVAL 10 MINUTE AND b.event_timestamp <= a.event_timestamp
    WHERE a.is_success = 'NO' AND b.is_success = 'NO' GROUP BY 1, 2 HAVING event_count >= 5"""


def detect_reconnaissance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ten-minute tumbling windows in which a user queried INFORMATION_SCHEMA at least ten times."""
    return detections.reconnaissance(read_table(spark, data_dir, "query_history"))


DETECT_RECONNAISSANCE_SQL = f"""
    SELECT user_name, time_bucket(INTERVAL 10 MINUTE, start_time) + INTERVAL 10 MINUTE AS detected_at,
           count(*) AS event_count
    FROM {QUERIES} WHERE user_name IS NOT NULL AND contains(upper(query_text), 'INFORMATION_SCHEMA')
    GROUP BY 1, 2 HAVING event_count >= 10"""


def detect_unapproved_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unloads to an external stage by users other than service accounts."""
    return detections.detect_unapproved_exports(
        read_table(spark, data_dir, "query_history")
    )


DETECT_UNAPPROVED_EXPORT_SQL = f"""
    SELECT user_name, start_time AS detected_at, count(*) AS event_count FROM {QUERIES}
    WHERE query_type = 'UNLOAD' AND execution_status = 'SUCCESS' AND left(user_name, 4) <> 'SVC_'
    GROUP BY 1, 2"""


def security_findings_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the brute-force, reconnaissance and export detections, and merge the results into the findings table."""
    table = findings.FindingsTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/findings"
    )
    table.merge(
        findings.run_detections(
            *read_tables(spark, data_dir, "login_history", "query_history")
        )
    )
    return table.read().drop("offers", "pushed_at")


SECURITY_FINDINGS_RUN_SQL = f"""
    SELECT detection_name, user_name, detected_at, event_count,
           sha256(concat_ws('|', detection_name, epoch_us(detected_at), user_name)) AS finding_id,
           severity, counted || ': ' || event_count AS details
    FROM (SELECT 'brute_force' AS detection_name, 'HIGH' AS severity, 'Failed sign-ins' AS counted, *
          FROM ({DETECT_BRUTE_FORCE_SQL})
          UNION ALL SELECT 'reconnaissance', 'MEDIUM', 'Queries on the schema catalog', *
          FROM ({DETECT_RECONNAISSANCE_SQL})
          UNION ALL SELECT 'unapproved_export', 'HIGH', 'Copies to an outside stage', *
          FROM ({DETECT_UNAPPROVED_EXPORT_SQL}))"""


def detect_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive logins by a user from locations too far apart to fly between in the elapsed time."""
    logins, lines = read_tables(spark, data_dir, "login_history", "stage_lines")
    return detections.impossible_travel(logins, read_locations(lines))


DETECT_IMPOSSIBLE_TRAVEL_SQL = f"""
    WITH ranges AS (
        SELECT file_path, line_no, {ipv4("split_part(cidr, '/', 1)")} AS network,
               2 ** (32 - TRY_CAST(split_part(cidr, '/', 2) AS INT)) AS size,
               radians(TRY_CAST(latitude AS DOUBLE)) AS y, radians(TRY_CAST(longitude AS DOUBLE)) AS x
        FROM {sql_parts.csv_lines("ip_locations", "cidr", "latitude", "longitude")}),
    located AS (
        SELECT event_id, user_name, event_timestamp, x, y
        FROM (SELECT *, {ipv4("client_ip")} AS address FROM {LOGINS})
        JOIN ranges ON floor(address / size) = floor(network / size) AND size >= 1 AND isfinite(x + y)
        WHERE is_success = 'YES' AND user_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY size, file_path DESC, line_no DESC) = 1)
    SELECT event_id, user_name, event_timestamp, lag(event_id) OVER w AS previous_event_id,
           2 * 6371 * asin(sqrt(sin((y - lag(y) OVER w) / 2) ** 2
               + cos(y) * cos(lag(y) OVER w) * sin((x - lag(x) OVER w) / 2) ** 2)) AS distance_km,
           (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w)) / 1e6 AS gap_seconds
    FROM located WINDOW w AS (PARTITION BY user_name ORDER BY event_timestamp, event_id)
    QUALIFY distance_km >= 500 AND distance_km > 900 * gap_seconds / 3600"""


def detect_transfer_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a user's data egress exceeded three times their daily average for the prior week."""
    return detections.detect_transfer_spikes(
        read_table(spark, data_dir, "query_history")
    )


DETECT_TRANSFER_SPIKE_SQL = f"""
    WITH sent AS (
        SELECT user_name, start_time::DATE AS transfer_date,
               sum(bytes_sent_over_the_network)::BIGINT AS bytes_sent
        FROM {QUERIES} WHERE bytes_sent_over_the_network > 0 GROUP BY 1, 2)
    SELECT d.*, count(*) AS baseline_days, avg(b.bytes_sent) AS baseline_mean
    FROM sent d JOIN sent b ON b.user_name = d.user_name AND d.transfer_date - b.transfer_date BETWEEN 1 AND 7
    GROUP BY 1, 2, 3 HAVING d.bytes_sent * count(*) > 3 * sum(b.bytes_sent)"""


def detect_unexpected_role(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Detect roles that a user first ran queries under in the last week."""
    return detections.detect_unexpected_roles(
        read_table(spark, data_dir, "query_history"), today - timedelta(weeks=1)
    )


DETECT_UNEXPECTED_ROLE_SQL = f"""
    WITH known AS (FROM {QUERIES} WHERE user_name IS NOT NULL AND role_name IS NOT NULL),
    baseline AS (FROM known WHERE start_time < '2026-06-11')
    SELECT user_name, role_name, min(start_time) AS first_seen, count(*) AS query_count,
           user_name NOT IN (SELECT user_name FROM baseline) AS is_new_user
    FROM known ANTI JOIN baseline USING (user_name, role_name) GROUP BY 1, 2"""


def detect_sensitive_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reads of columns tagged as PII, whether direct or through a view."""
    accesses, lines = read_tables(spark, data_dir, "access_history", "stage_lines")
    return detections.find_sensitive_reads(accesses, read_tagged_columns(lines))


DETECT_SENSITIVE_ACCESS_SQL = f"""
    SELECT DISTINCT query_id, object_name, column_name, user_name, query_start_time
    FROM (SELECT *, upper(entry.object_name) AS object_name, upper(unnest(entry.column_names)) AS column_name
          FROM (SELECT *, unnest(base_objects_accessed) AS entry FROM access_history))
    JOIN {sql_parts.SENSITIVE_COLUMNS} USING (object_name, column_name)"""


def _read_audit_logs(spark: SparkSession, data_dir: str) -> AuditLogs:
    *logs, lines = read_tables(
        spark,
        data_dir,
        "login_history",
        "query_history",
        "access_history",
        "stage_lines",
    )
    return AuditLogs(
        *logs,
        materialize(read_locations(lines)),
        materialize(read_tagged_columns(lines)),
    )


def _role_baseline_date(now: datetime) -> date:
    return now.date() - timedelta(weeks=1)


def _dry_run_sender(is_first_push: bool, events: list[str]) -> list[bool]:
    """Simulate delivery, rejecting some findings by timestamp minute so that a dry run also exercises retries."""
    return [
        json.loads(event)["time"] // 60 % 60 % (3 if is_first_push else 7) != 0
        for event in events
    ]


def security_detect_and_push(
    spark: SparkSession,
    data_dir: str,
    send: Sender | None = None,
    now: datetime = NOW,
    push_leads: Sequence[timedelta] = PUSH_LEAD_TIMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge all eight detections into the findings table, push recent findings, and mark the accepted ones.

    Logs are processed incrementally, skipping rows handled by earlier runs. One push runs at each `push_leads`
    offset before `now`. Without `send` this is a dry run, which writes its tables to a separate directory.
    """
    job = DetectionJob(
        spark, resolve_output_dir(spark, output_dir) + ("" if send else "/rehearsal")
    )
    job.run(_read_audit_logs(spark, data_dir), _role_baseline_date(now))
    table = job.findings
    table.merge(
        findings.build_grant_findings(read_table(spark, data_dir, "role_grants"), now)
    )
    for push_index, lead_time in enumerate(push_leads):
        table.push(
            DeliveryConfig(send or partial(_dry_run_sender, push_index == 0)),
            now - lead_time,
        )
    return table.read()


def _merged_hits_sql(
    name: str,
    severity: str,
    label: str,
    sql: str,
    time_col: str,
    user_col: str = "user_name",
) -> str:
    return f"""
    SELECT '{name}', {user_col}, {time_col} AS detected_at, count(*),
           sha256(concat_ws('|', '{name}', epoch_us(detected_at), {user_col})), '{severity}', '{label}: ' || count(*)
    FROM ({sql}) GROUP BY 2, 3"""


_ALL_FINDINGS_SQL = " UNION ALL ".join(
    [
        SECURITY_FINDINGS_RUN_SQL,
        _merged_hits_sql(
            "impossible_travel",
            "HIGH",
            "Sign-ins too far from the one before",
            DETECT_IMPOSSIBLE_TRAVEL_SQL,
            "event_timestamp",
        ),
        _merged_hits_sql(
            "transfer_spike",
            "MEDIUM",
            "Days with far more data sent than usual",
            DETECT_TRANSFER_SPIKE_SQL,
            "(transfer_date + 1)::TIMESTAMP",
        ),
        _merged_hits_sql(
            "unexpected_role",
            "LOW",
            "Roles never used before",
            DETECT_UNEXPECTED_ROLE_SQL,
            "first_seen",
        ),
        _merged_hits_sql(
            "sensitive_access",
            "LOW",
            "Reads of personal data",
            DETECT_SENSITIVE_ACCESS_SQL,
            "query_start_time",
        ),
        _merged_hits_sql(
            "privilege_escalation",
            "HIGH",
            "Powerful grants",
            PRIVILEGE_ESCALATIONS_SQL,
            "created_on",
            "grantee_name",
        ),
    ]
)

SECURITY_DETECT_AND_PUSH_SQL = f"""
    SELECT detection_name, user_name, detected_at, event_count, in_first::INT + in_second::INT AS offers,
           CASE WHEN taken_first THEN TIMESTAMP '2026-06-18 17:45:00'
                WHEN in_second AND minute(detected_at) % 7 <> 0 THEN TIMESTAMP '2026-06-18 18:00:00' END AS pushed_at,
           finding_id, severity, details
    FROM (SELECT *, detected_at BETWEEN '2026-06-18 15:45:00' AND '2026-06-18 17:45:00' AS in_first,
                 in_first AND minute(detected_at) % 3 <> 0 AS taken_first,
                 NOT taken_first AND detected_at BETWEEN '2026-06-18 16:00:00' AND '2026-06-18 18:00:00' AS in_second
          FROM ({_ALL_FINDINGS_SQL}))"""


def security_detections_scheduled(
    spark: SparkSession,
    data_dir: str,
    schedule: Sequence[datetime] = DETECTION_TIMES,
    process_remaining: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the seven log detections at each scheduled time, on the rows that became visible since the last run.

    With `process_remaining`, a final run processes rows that became visible after the schedule ends. Returns all
    findings from all runs, with the runs that detected each one and whether late-arriving data retracted it.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    logs = _read_audit_logs(spark, data_dir)
    for run_time in schedule:
        DetectionJob(spark, output_dir).run(
            logs, _role_baseline_date(run_time), through=run_time
        )
    if process_remaining:
        DetectionJob(spark, output_dir).run(logs, _role_baseline_date(schedule[-1]))
    return DetectionJob(spark, output_dir).history()


def _findings_of_run_sql(run_number: int, cutoff: datetime | str) -> str:
    """Build SQL for a full run over the rows visible at `cutoff`, using CTEs that shadow the log tables."""
    log_tables = ("login_history", "query_history", "access_history")
    ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE visible_at <= '{cutoff}')"
        for table in log_tables
    )
    return f"(WITH {ctes} SELECT {run_number} AS run, * FROM ({_ALL_FINDINGS_SQL}))"


SECURITY_DETECTIONS_SCHEDULED_SQL = f"""
    SELECT detection_name, user_name, detected_at, min(run) AS first_run, max(run) AS last_run,
           arg_max(event_count, run) AS event_count, max(run) < 6 AS withdrawn
    FROM ({" UNION ALL ".join(_findings_of_run_sql(*run) for run in enumerate([*DETECTION_TIMES, "infinity"], 1))})
    WHERE detection_name <> 'privilege_escalation' GROUP BY 1, 2, 3"""
