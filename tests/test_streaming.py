"""Streaming results match the batch results regardless of micro-batch boundaries or restarts."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyward.plans import streams
from tallyward.plans.defaults import NOW
from tallyward.search.access import search_as_user
from tallyward.sources.tables import SCHEMAS
from tallyward.streaming import runner
from tallyward.streaming.logins import BruteForceDetector, LoginIngest
from tallyward.streaming.metering import DailyMetering, QuotaThresholdMonitor
from tallyward.streaming.quota_cycles import QuotaCycleCloser
from tallyward.streaming.search_index import IndexRefresh
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    stored,
    table,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes rows to a JSON landing file and runs the job from its checkpoint."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(
        job: runner.StreamingJob, table_name: str, *rows: dict
    ) -> None:
        file_path = landing_dir / f"{len(list(landing_dir.iterdir()))}.json"
        file_path.write_text(
            "\n".join(
                json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows
            )
        )
        job.start(
            runner.read_file_stream(
                spark, str(landing_dir), SCHEMAS[table_name], "json"
            )
        ).awaitTermination()

    return write_and_ingest


def failure(event_id: int, lag: timedelta = timedelta(0), at=NOW) -> dict:
    return {
        "event_id": event_id,
        "user_name": "ANA",
        "is_success": "NO",
        "event_timestamp": at,
        "visible_at": at + lag,
    }


@pytest.mark.parametrize(
    ("plan", "table_name", "sql"),
    [
        (
            streams.stream_daily_metering,
            "daily_credits",
            streams.STREAM_DAILY_METERING_SQL,
        ),
        (streams.stream_brute_force, "outbox", streams.STREAM_BRUTE_FORCE_SQL),
        (
            streams.stream_search_index_refresh,
            "segment=2",
            streams.STREAM_SEARCH_INDEX_REFRESH_SQL,
        ),
        (
            streams.stream_quota_cycle_close,
            "statements",
            streams.STREAM_QUOTA_CYCLE_CLOSE_SQL,
        ),
    ],
    ids=["metering", "brute_force", "index", "cycles"],
)
def test_backfill_resumes_after_mid_batch_failure(
    spark, odd_dir, tmp_path, stop_before_rename, plan, table_name, sql
):
    with stop_before_rename(table_name):
        plan(spark, odd_dir, batches=2, output_dir=str(tmp_path))
    assert_matches_sql(
        plan(spark, odd_dir, batches=2, output_dir=str(tmp_path)), odd_dir, sql
    )


def test_quota_crossings_are_emitted_once_between_threshold_and_final_total(
    spark, odd_dir
):
    actual = collect_sorted_rows(streams.stream_quota_triggers(spark, odd_dir))
    expected = collect_sorted_rows(run_sql(odd_dir, streams.QUOTA_CROSSINGS_SQL))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert all(
        threshold <= row[5] <= final_total
        for row, (*_, threshold, final_total) in zip(actual, expected)
    )


def test_quota_crossing_is_emitted_in_same_batch_and_not_duplicated_on_replay(
    spark, tmp_path, land
):
    job = QuotaThresholdMonitor(str(tmp_path))
    charge = {
        "account_name": "A",
        "service_type": "WAREHOUSE_METERING",
        "resource_monitor": "DEV_TEAM",
    }
    charge["start_time"] = NOW
    land(job, "metering_history", charge | {"credits_used": 170})
    assert collect_sorted_rows(job.read(spark), "threshold_pct", "credits_at_emit") == [
        (80, 170)
    ]

    # Delete the checkpoint commit so Spark replays the batch even though its rows are already in the table.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    land(
        job,
        "metering_history",
        charge | {"credits_used": 30},
        charge | {"credits_used": -50},
    )
    assert collect_sorted_rows(job.read(spark), "threshold_pct", "credits_at_emit") == [
        (80, 170),
        (100, 200),
    ]


def test_running_stream_keeps_one_current_row_per_day(spark, tmp_path):
    def append_charge(credits: int) -> None:
        charge = {
            "account_name": "A",
            "service_type": "S",
            "start_time": NOW,
            "credits_used": credits,
        }
        table(spark, "metering_history", [charge]).write.mode("append").parquet(
            str(tmp_path / "landing")
        )

    append_charge(1)
    job = DailyMetering(str(tmp_path))
    landing_dir = str(tmp_path / "landing")
    query = job.start(
        runner.read_file_stream(spark, landing_dir, SCHEMAS["metering_history"]),
        every="100 milliseconds",
    )
    try:
        for credits in (10, 100):
            query.processAllAvailable()
            append_charge(credits)
        query.processAllAvailable()
    finally:
        query.stop()
    assert stored(
        spark, tmp_path / "daily_credits", "charge_count", "credits_used"
    ) == [(3, 111)]


def test_login_ingest_deduplicates_across_files_and_keeps_late_events(
    spark, tmp_path, land
):
    job = LoginIngest(str(tmp_path))
    month = timedelta(days=30)
    land(job, "login_history", failure(1), failure(1))
    land(job, "login_history", failure(1), failure(2, lag=month, at=NOW - month))
    assert collect_sorted_rows(job.read(spark), "event_id", "is_late") == [
        (1, False),
        (2, True),
    ]
    land(
        job,
        "login_history",
        failure(3, at=NOW - month),
        failure(2, lag=month, at=NOW - month),
    )
    assert stored(spark, tmp_path / "events", "event_id") == [(1,), (2,), (3,)]


def test_brute_force_is_detected_despite_future_dated_and_out_of_order_events(
    spark, tmp_path, land
):
    job = BruteForceDetector(str(tmp_path))
    midnight = datetime(2026, 5, 1)
    before_midnight = midnight - timedelta(minutes=1)
    land(
        job,
        "login_history",
        failure(99, lag=-timedelta(days=5), at=NOW + timedelta(days=5)),
    )
    land(
        job,
        "login_history",
        *map(failure, range(6)),
        *(failure(n, at=before_midnight) for n in (10, 11, 12)),
    )
    land(job, "login_history", *(failure(n, at=midnight) for n in (13, 14)))
    expected = [
        (midnight - timedelta(minutes=5), 5),
        (NOW - timedelta(minutes=5), 6),
        (NOW, 6),
    ]
    assert (
        stored(spark, tmp_path / "outbox", "window_start", "failure_count") == expected
    )


def test_failed_logins_accumulate_across_files_and_too_late_events_are_quarantined(
    spark, tmp_path, land
):
    job = BruteForceDetector(str(tmp_path))
    max_lateness = timedelta(hours=3)
    land(
        job,
        "login_history",
        *map(failure, range(4)),
        failure(9, lag=max_lateness + timedelta(seconds=1)),
    )
    assert job.read(spark).isEmpty()
    land(job, "login_history", failure(3), failure(4, lag=max_lateness))
    assert collect_sorted_rows(job.read(spark), "window_start", "failure_count") == [
        (NOW - timedelta(minutes=5), 5),
        (NOW, 5),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "too_late")), "event_id"
    ) == [(9,)]


def test_index_refresh_applies_region_changes_deletes_and_acl_updates(
    spark, tmp_path, land
):
    def revision(doc_id: int, revision_id: int, **changes) -> dict:
        defaults = {
            "content_text": "plan",
            "data_region": "AMER",
            "authorized_ids": ["old"],
            "is_deleted": False,
        }
        return defaults | {"doc_id": doc_id, "revision_id": revision_id} | changes

    job = IndexRefresh(str(tmp_path))
    land(
        job,
        "doc_revisions",
        revision(1, 1),
        revision(2, 5, is_deleted=True),
        revision(3, 3),
    )
    initial_files = set(tmp_path.glob("index/*/*/*/*.parquet"))
    moved_revision = revision(1, 6, data_region="EMEA", authorized_ids=["new"])
    land(job, "doc_revisions", moved_revision, revision(2, 2), revision(3, 3))
    index = job.read(spark)
    assert collect_sorted_rows(index.postings(), "boundary", "doc_id") == [
        ("AMER", 3),
        ("EMEA", 1),
    ]
    new_entry_files = map(
        str, set(tmp_path.glob("index/*/entries/*/*.parquet")) - initial_files
    )
    assert all(file.exists() for file in initial_files)
    assert collect_sorted_rows(spark.read.parquet(*new_entry_files), "doc_id") == [(1,)]

    requests_df = table(
        spark,
        "agent_requests",
        [{"request_id": 1, "user_name": "ANA", "question": "plan"}],
    )
    users_df = table(
        spark, "account_users", [{"user_name": "ANA", "account_ids": ["new"]}]
    )
    assert collect_sorted_rows(
        search_as_user(index, requests_df, users_df).where(~F.col("refused")), "doc_id"
    ) == [(1,)]


def test_closed_cycles_are_evicted_from_state_and_apply_late_charges_exactly_once(
    spark, tmp_path, land, stop_after
):
    def charge(
        credits: int,
        start_time: datetime,
        visible_at: datetime,
        service: str = "WAREHOUSE_METERING",
    ) -> dict:
        timestamps = {"start_time": start_time, "visible_at": visible_at}
        return {
            "account_name": "MAIN",
            "service_type": service,
            "credits_used": credits,
        } | timestamps

    job = QuotaCycleCloser(str(tmp_path), state_partitions=2)
    may = datetime(2026, 5, 1)
    june = datetime(2026, 6, 1)
    close_time = june + timedelta(hours=3)
    columns = ("cycle_start", "credits_used", "late_charges", "late_credits")
    assert job.read(spark).isEmpty()
    land(
        job,
        "metering_history",
        charge(10, may, may),
        charge(5, may, close_time),
        charge(1, june, june),
    )
    assert collect_sorted_rows(job.open_cycles(spark), *columns) == [
        (may.date(), 15, 0, 0),
        (june.date(), 1, 0, 0),
    ]

    land(
        job,
        "metering_history",
        charge(99, june, close_time + timedelta(microseconds=1), "AI_SERVICES"),
    )
    assert collect_sorted_rows(job.open_cycles(spark), "cycle_start") == [
        (june.date(),)
    ]
    assert stored(spark, tmp_path / "statements", *columns) == [(may.date(), 15, 0, 0)]

    with stop_after(1):
        land(
            job,
            "metering_history",
            charge(-4, may, NOW),
            charge(100, may, may),
            charge(2, june, june),
        )
    land(job, "metering_history")
    assert collect_sorted_rows(job.open_cycles(spark), "cycle_start") == [
        (june.date(),)
    ]
    expected = [
        (may.date(), 111, 1, -4, 4889, True),
        (june.date(), 3, 0, 0, 4997, False),
    ]
    assert (
        collect_sorted_rows(job.read(spark), *columns, "remaining_credits", "is_closed")
        == expected
    )
