"""Incremental runs produce the same findings as a single full run. All users and events are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from tallyward.audit.scheduled import AuditLogs, DetectionJob
from tallyward.movement.push import DeliveryConfig
from tallyward.plans.defaults import NOW
from tallyward.sources.stored import PartitionedTable
from tallyward.sources.tables import create_small_df
from tests.support import collect_sorted_rows, table

BASELINE = date(2026, 6, 11)
QUARTER = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MIDNIGHT = datetime(2026, 6, 18)

# Three locations on the equator, spaced about 445 km apart, and one on the far side of the globe.
LONGITUDES = {1: 0.0, 2: 4.0, 3: 8.0, 4: 179.0}


def make_login(
    event_id: int, user: str, event_time: datetime, location_id: int | None = None
) -> dict:
    """Build a successful login from the given location, or a failed login if no location is given."""
    outcome = (
        {"is_success": "YES", "client_ip": f"{location_id}.0.0.1"}
        if location_id
        else {"is_success": "NO"}
    )
    return {
        "event_id": event_id,
        "user_name": user,
        "event_timestamp": event_time,
    } | outcome


def query(
    query_id: str,
    start_time: datetime,
    role: str | None = None,
    sent: int | None = None,
) -> dict:
    defaults = {"user_name": "ANA", "execution_status": "SUCCESS"}
    return defaults | {
        "query_id": query_id,
        "start_time": start_time,
        "role_name": role,
        "bytes_sent_over_the_network": sent,
    }


def make_audit_logs(spark, visible_at: datetime, rows: list[dict]) -> AuditLogs:
    rows = [row | {"visible_at": visible_at} for row in rows]
    logins, queries = (
        [row for row in rows if key in row] for key in ("event_id", "query_id")
    )
    locations = [
        (8, prefix, {"latitude": 0.0, "longitude": longitude})
        for prefix, longitude in LONGITUDES.items()
    ]
    return AuditLogs(
        table(spark, "login_history", logins),
        table(spark, "query_history", queries),
        table(spark, "access_history", []),
        create_small_df(
            spark,
            locations,
            "prefix_length int, prefix long, place struct<latitude double, longitude double>",
        ),
        create_small_df(spark, [], "object_name string, column_name string"),
    )


def test_late_rows_create_update_and_retract_findings_incrementally(
    spark, tmp_path, monkeypatch
):
    def run_job(run_number: int, rows: list[dict], session=spark) -> int:
        run_time = NOW + run_number * QUARTER
        return DetectionJob(session, str(tmp_path)).run(
            make_audit_logs(session, run_time, rows), BASELINE, run_time
        )

    failures = [make_login(n, "BO", MIDNIGHT) for n in (1, 2, 3, 4, 4)]
    travel_logins = [
        make_login(10, "CY", NOW - QUARTER, 1),
        make_login(12, "CY", NOW, 3),
        make_login(21, "DI", MIDNIGHT + HOUR, 4),
    ]
    transfers = [
        query("usual", NOW - 7 * DAY, sent=10),
        query("much", NOW, "ADMIN", sent=100),
    ]
    run_job(
        1,
        [
            *failures,
            *travel_logins,
            *transfers,
            make_login(0, "BO", NOW - 30 * DAY),
            query("old", NOW - 30 * DAY, sent=1),
        ],
    )

    files_read = set()
    original_read = PartitionedTable.read

    def spy_read(*args):
        files_read.update((df := original_read(*args)).inputFiles())
        return df

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    stopover_login = make_login(11, "CY", NOW - QUARTER / 2, 2)
    departure_login = make_login(20, "DI", MIDNIGHT - 21 * HOUR, 1)
    late_queries = [
        query("more", NOW - 7 * DAY, sent=40),
        query("first", NOW - 8 * DAY, "ADMIN"),
    ]
    run_job(
        2,
        [
            make_login(5, "BO", MIDNIGHT - QUARTER / 2),
            stopover_login,
            departure_login,
            *late_queries,
        ],
        spark.newSession(),
    )
    last_batch = [make_login(6, "BO", MIDNIGHT), query("still more", NOW, sent=51)]
    run_job(3, last_batch)
    assert any("2026-06-17" in file for file in files_read) and not any(
        "2026-05" in file for file in files_read
    )

    job = DetectionJob(spark, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    assert (
        run_job(3, last_batch) == run_job(1, failures) == 3
        and set(tmp_path.rglob("*")) == paths_before
    )
    assert collect_sorted_rows(job.history()) == [
        ("brute_force", "BO", MIDNIGHT, 2, 3, 6, False),
        ("impossible_travel", "CY", NOW, 1, 1, 1, True),
        ("impossible_travel", "DI", MIDNIGHT + HOUR, 2, 3, 1, False),
        ("transfer_spike", "ANA", MIDNIGHT + DAY, 1, 3, 1, False),
        ("unexpected_role", "ANA", NOW, 1, 1, 1, True),
    ]
    assert (
        job.findings.push(
            DeliveryConfig(lambda events: [True] * len(events)), NOW, lookback=DAY
        ).pushed
        == 2
    )


def test_interrupted_run_resumes_without_double_counting(
    spark, tmp_path, stop_before_rename
):
    logs = make_audit_logs(
        spark,
        NOW,
        [*(make_login(n, "BO", NOW) for n in range(5)), query("q", NOW, "ADMIN")],
    )
    job = DetectionJob(spark, str(tmp_path))
    for table_name in ("findings", "roles_seen"):
        with stop_before_rename(table_name):
            job.run(logs, BASELINE)
    assert job.run(logs, BASELINE) == job.run(logs, BASELINE) == 1
    expected = [
        ("brute_force", "BO", NOW, 1, 1, 5, False),
        ("unexpected_role", "ANA", NOW, 1, 1, 1, False),
    ]
    assert collect_sorted_rows(job.history()) == expected


def test_interrupted_push_does_not_resend_findings(spark, tmp_path, stop_before_rename):
    job = DetectionJob(spark, str(tmp_path))
    job.run(
        make_audit_logs(
            spark,
            NOW,
            [query(role, NOW - n * QUARTER, role) for n, role in enumerate("AB")],
        ),
        BASELINE,
    )
    serial_config = DeliveryConfig(
        lambda events: [True], batch_size=1, parallel_batches=1
    )
    with stop_before_rename("findings"):
        job.findings.push(serial_config, NOW)
    assert job.findings.push(serial_config, NOW).attempts.isEmpty()
    assert (
        collect_sorted_rows(job.findings.read(), "offers", "pushed_at")
        == [(1, NOW)] * 2
    )
    assert len(list(tmp_path.glob("_replaced/findings/*/*.parquet"))) == 1
