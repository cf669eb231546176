"""Test that jobs that move or merge audit data recover from interruptions without data loss or duplicates."""

import gzip
import json
from dataclasses import replace
from datetime import datetime, timedelta

from tallyward.audit import findings
from tallyward.functions.times import timestamp_lit
from tallyward.movement import export, ingest, pulls, push
from tallyward.movement.feeds import ACCESSES, LOGINS, QUERIES
from tallyward.plans import audit
from tallyward.plans import movement as plans
from tallyward.plans.defaults import NOW
from tallyward.sources.stored import Landing
from tallyward.sources.tables import create_small_df, read_table
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    create_stage_lines_df,
    stored,
    table,
)


def test_export_resumes_without_modifying_committed_files(
    spark, odd_dir, tmp_path, stop_before_rename
):
    def run_export(now: datetime):
        return plans.audit_window_export(spark, odd_dir, now, output_dir=str(tmp_path))

    run_export(NOW - timedelta(hours=1))
    committed_files = {file: file.read_bytes() for file in tmp_path.rglob("*.json.gz")}
    with stop_before_rename("query_history"):
        run_export(NOW - timedelta(minutes=20))
    run_export(NOW)
    assert_matches_sql(run_export(NOW), odd_dir, plans.AUDIT_WINDOW_EXPORT_SQL)
    assert committed_files and all(
        file.read_bytes() == content for file, content in committed_files.items()
    )
    counts_df = (
        spark.read.json(str(tmp_path / "query_history"), "run_time timestamp_ntz")
        .groupBy("run_time")
        .count()
    )
    runs = collect_sorted_rows(
        run_sql(odd_dir, plans.AUDIT_WINDOW_EXPORT_SQL), "feed", "run_time", "row_count"
    )
    assert collect_sorted_rows(counts_df) == [
        (time, count) for feed, time, count in runs if feed == "query_history"
    ]


def test_exports_are_ingested_exactly_once_across_runs(
    spark, odd_dir, tmp_path, stop_before_rename
):
    logins_df = read_table(spark, odd_dir, LOGINS.name)
    export_dir = str(tmp_path / "out")
    table_dir = str(tmp_path / "in")
    export.export_feed(logins_df, LOGINS, NOW - timedelta(hours=1), export_dir)
    with stop_before_rename("load=1"):
        ingest.ingest_exports(spark, LOGINS, export_dir, table_dir)
    export.export_feed(logins_df, LOGINS, NOW, export_dir)
    for _ in range(2):
        ingest.ingest_exports(spark, LOGINS, export_dir, table_dir)
    exported = collect_sorted_rows(
        run_sql(odd_dir, plans.AUDIT_EXPORT_ROUND_TRIP_SQL),
        "feed",
        "record_id",
        "copies",
        "first_run",
    )
    expected = sorted(
        (int(record_id), *rest)
        for feed, record_id, *rest in exported
        if feed == LOGINS.name
    )
    assert (
        stored(spark, tmp_path / "in" / LOGINS.name, "event_id", "copies", "first_run")
        == expected
    )


def test_export_round_trip_preserves_records(spark, tmp_path):
    start_time = datetime(2025, 10, 5, 2, 30, 0, 123456)
    objects = [{"object_name": 'a\n"é" 📣 ', "column_names": [None, ""]}, None]
    defaults = {
        "query_start_time": start_time,
        "visible_at": start_time + timedelta(hours=2),
        "base_objects_accessed": [],
    }
    accesses = [
        defaults | {"query_id": "a", "direct_objects_accessed": objects},
        defaults | {"query_id": "b"},
    ]
    source_df = table(spark, "access_history", accesses)
    columns = ("query_id", "query_start_time", *ACCESSES.audit_columns)

    def export_and_read(folder: str, **options):
        export.export_feed(source_df, ACCESSES, NOW, str(tmp_path / folder), **options)
        return export.get_export_landing(spark, ACCESSES, str(tmp_path / folder)).read(
            export.record_schema(spark, ACCESSES)
        )

    assert collect_sorted_rows(export_and_read("all"), *columns) == collect_sorted_rows(
        source_df, *columns
    )
    records = [
        json.loads(line)
        for file in tmp_path.rglob("*.json.gz")
        for line in gzip.open(file)
    ]
    assert [list(record) for record in records] == [["run_time", *columns]] * 2
    assert collect_sorted_rows(
        export_and_read("some", skip_empty_accesses=True), "query_id"
    ) == [("a",)]


def test_incremental_ingest_matches_full_load(
    spark, odd_dir, tmp_path, stop_before_rename
):
    lines_df = read_table(spark, odd_dir, "stage_lines")
    full_dir = tmp_path / "once"
    incremental_dir = tmp_path / "turns"
    ingest.ingest_sessions(lines_df, str(full_dir))
    ingest.ingest_sessions(
        lines_df.where("file_path = 'sessions/b'"), str(incremental_dir)
    )
    with stop_before_rename("sessions"):
        ingest.ingest_sessions(
            lines_df.where("file_path <> 'sessions/B'"), str(incremental_dir)
        )
    with stop_before_rename("quarantine"):
        ingest.ingest_sessions(lines_df, str(incremental_dir))
    ingest.ingest_sessions(lines_df, str(incremental_dir))
    assert_matches_sql(
        ingest.ingest_sessions(lines_df, str(incremental_dir)),
        odd_dir,
        plans.AUDIT_EXPORT_INGEST_SQL,
    )
    columns = ("file_path", "line_no", "reason", "line_text")
    assert stored(spark, incremental_dir / "quarantine", *columns) == stored(
        spark, full_dir / "quarantine", *columns
    )
    assert len(set(stored(spark, full_dir / "quarantine", "reason"))) == 3


def test_pull_by_id_resumes_from_checkpoint(
    spark, odd_dir, tmp_path, stop_before_rename
):
    plans.login_pull_by_rising_id(spark, odd_dir, plans.PULL_TIMES[:1], str(tmp_path))
    with stop_before_rename("login_history"):
        plans.login_pull_by_rising_id(spark, odd_dir, output_dir=str(tmp_path))
    plans.login_pull_by_rising_id(spark, odd_dir, plans.PULL_TIMES[:2], str(tmp_path))
    landed_df = plans.login_pull_by_rising_id(
        spark, odd_dir, plans.PULL_TIMES[2:], str(tmp_path)
    )
    assert_matches_sql(landed_df, odd_dir, plans.LOGIN_PULL_BY_RISING_ID_SQL)


def test_empty_pull_leaves_checkpoint_unchanged(spark, tmp_path):
    landing = Landing(spark, tmp_path / "landing")
    checkpoints = []
    for hours, row_count in enumerate((1, 5, 3)):
        source_df = spark.range(row_count).withColumn("visible_at", timestamp_lit(NOW))
        pulls.pull_by_id(source_df, "id", landing, [NOW + timedelta(hours=hours)])
        checkpoints.append(landing.checkpoint()["id"])
    assert checkpoints == [0, 4, 4]
    assert stored(spark, tmp_path / "landing", "id", "run_no") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_catch_up_skips_late_arriving_ids_below_checkpoint(
    spark, tmp_path, stop_before_rename
):
    interval = timedelta(minutes=15)
    landing = Landing(spark, tmp_path / "landing")
    arrival_minute_by_id = {0: 0, 5: 0, 2: -14, 4: 1, 7: 15, 6: 16, 8: 31, 9: 46}
    rows = [
        (row_id, NOW + timedelta(minutes=minute))
        for row_id, minute in arrival_minute_by_id.items()
    ]
    source_df = create_small_df(spark, rows, "id bigint, visible_at timestamp_ntz")
    pulls.catch_up_by_id(source_df, "id", landing, interval, NOW + timedelta(minutes=5))
    with stop_before_rename("landing"):
        pulls.catch_up_by_id(source_df, "id", landing, interval, NOW + interval)
    result_df = pulls.catch_up_by_id(
        source_df, "id", landing, interval, NOW + 3 * interval
    )
    assert collect_sorted_rows(
        result_df, "id", "pull_time", "landed", "checkpoint_after"
    ) == [
        (0, NOW, False, 5),
        (2, NOW, True, 5),
        (4, NOW + interval, False, 7),
        (5, NOW, True, 5),
        (6, NOW + 2 * interval, False, 7),
        (7, NOW + interval, True, 7),
        (8, NOW + 3 * interval, True, 8),
    ]
    assert stored(spark, tmp_path / "landing", "id") == [(2,), (5,), (7,), (8,)]


def test_backfill_keeps_same_timestamp_rows_across_batch_boundaries_and_restarts(
    spark, tmp_path
):
    feed = replace(QUERIES, pull_batch_rows=2)
    landing = Landing(spark, tmp_path / "landing")
    start_time = datetime(2025, 10, 5, 2, 30, 0, 1)
    for ids in ("", "abca", "abcde", "abcde"):
        source_df = table(
            spark,
            "query_history",
            [{"query_id": query_id, "start_time": start_time} for query_id in ids],
        )
        landed_df = pulls.backfill_by_id(source_df, feed, landing)
    assert collect_sorted_rows(landed_df, "query_id", "batch_no") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
        ("d", 3),
        ("e", 3),
    ]
    assert landing.checkpoint() == {
        "time": "2025-10-05T02:30:00.000001",
        "id": "e",
        "batch_no": 3,
    }


def create_scanner_findings_df(spark, count: int):
    """Create `count` synthetic open findings, where higher IDs have earlier detection times."""
    records = [
        {
            "finding_id": n,
            "detected_at": (NOW - timedelta(seconds=n)).isoformat(),
            "status": "OPEN",
            "pushed": False,
        }
        for n in range(count)
    ]
    return findings.get_open_scanner_findings(
        create_stage_lines_df(spark, "findings", {"scan.json": records}), NOW
    )


def test_push_retries_only_failed_findings(spark, tmp_path):
    received_dir = tmp_path / "received"
    received_dir.mkdir()

    def send_with_failures(events: list[str]) -> list[bool]:
        ids = [json.loads(event)["event"]["finding_id"] for event in events]
        with (received_dir / "-".join(map(str, ids))).open("x") as file:
            file.write(events[0])
        if 0 in ids:
            raise ConnectionError("the receiver is away")
        return [finding_id != 3 for finding_id in ids]

    pending_df = create_scanner_findings_df(spark, 5)
    first_report = push.push_findings(
        pending_df,
        push.DeliveryConfig(send_with_failures, batch_size=2, parallel_batches=1),
        str(tmp_path),
    )
    assert (first_report.pushed, first_report.failed) == (3, 2)
    files_in_send_order = sorted(
        received_dir.iterdir(), key=lambda file: file.stat().st_mtime_ns
    )
    assert [file.name for file in files_in_send_order] == ["4-3", "2-1", "0"]
    assert json.loads((received_dir / "0").read_text()) == {
        "time": 1781805600,
        "sourcetype": "warehouse:finding",
        "event": {
            "detection_name": None,
            "severity": None,
            "user_name": None,
            "details": None,
            "finding_id": 0,
        },
    }
    for expected_retries in ([(0,), (3,)], []):
        report = push.push_findings(
            pending_df,
            push.DeliveryConfig(lambda events: [True] * len(events)),
            str(tmp_path),
        )
        assert collect_sorted_rows(report.attempts, "finding_id") == expected_retries


def test_merge_preserves_finding_id_and_pushed_at(spark, tmp_path):
    def detect_failed_logins(**failure_counts: int):
        users = [user for user, count in failure_counts.items() for _ in range(count)]
        defaults = {"event_timestamp": NOW, "is_success": "NO"}
        rows = [
            defaults | {"event_id": event_id, "user_name": user}
            for event_id, user in enumerate(users)
        ]
        return findings.run_detections(
            table(spark, "login_history", rows), table(spark, "query_history", [])
        )

    findings_table = findings.FindingsTable(spark, str(tmp_path / "findings"))
    findings_table.merge(detect_failed_logins(ANA=5, BO=4))
    findings_table.push(push.DeliveryConfig(lambda events: [True] * len(events)), NOW)
    for _ in range(2):
        findings_table.merge(detect_failed_logins(ANA=6, BO=5))
    assert collect_sorted_rows(
        findings_table.read(), "user_name", "event_count", "pushed_at"
    ) == [("ANA", 6, NOW), ("BO", 5, None)]


def test_detect_and_push_rerun_retries_only_rejected_findings(spark, odd_dir, tmp_path):
    def detect_and_push(rejected_detection: str) -> list[tuple]:
        def send(events: list[str]) -> list[bool]:
            return [
                json.loads(event)["event"]["detection_name"] != rejected_detection
                for event in events
            ]

        audit.security_detect_and_push(
            spark, odd_dir, send, push_leads=[timedelta(0)], output_dir=str(tmp_path)
        )
        return stored(
            spark,
            tmp_path / "findings",
            "finding_id",
            "detection_name",
            "offers",
            "pushed_at",
        )

    first = detect_and_push(rejected_detection="sensitive_access")
    second = detect_and_push(rejected_detection="")
    assert len({detection for _, detection, _, _ in first}) == 8
    assert {
        detection
        for _, detection, attempts, pushed_at in first
        if attempts and not pushed_at
    } == {"sensitive_access"}
    assert second == [
        (*row[:2], 2, NOW) if row[2:] == (1, None) else row for row in first
    ]
