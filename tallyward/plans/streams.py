"""Plans that backfill a streaming job from the stored log and return the job's output table.

To run a job continuously on incoming files, call its `start` with `runner.read_file_stream(...)` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans.budgets import MONITORED_CHARGES_SQL
from tallyward.plans.defaults import resolve_output_dir
from tallyward.plans.sql_parts import DOCUMENTS, LOGINS, tokenize_sql
from tallyward.sources.tables import read_table
from tallyward.streaming.logins import BruteForceDetector, LoginIngest
from tallyward.streaming.metering import DailyMetering, QuotaThresholdMonitor
from tallyward.streaming.quota_cycles import QuotaCycleCloser
from tallyward.streaming.runner import replay
from tallyward.streaming.search_index import IndexRefresh


def stream_login_dedup(
    spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Stream login files into a table deduplicated by event, including late-arriving events."""
    job = LoginIngest(resolve_output_dir(spark, output_dir))
    replay(read_table(spark, data_dir, "login_history"), "visible_at", job, batches)
    return job.read(spark)


STREAM_LOGIN_DEDUP_SQL = f"""
    SELECT event_id, event_timestamp, user_name, client_ip, is_success, error_code,
           visible_at > event_timestamp + INTERVAL 3 HOUR AS is_late
    FROM {LOGINS}"""


def stream_brute_force(
    spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Count failed logins per user in sliding windows and emit a finding for each window that reaches the threshold."""
    job = BruteForceDetector(resolve_output_dir(spark, output_dir))
    replay(read_table(spark, data_dir, "login_history"), "visible_at", job, batches)
    return job.read(spark)


STREAM_BRUTE_FORCE_SQL = f"""
    SELECT user_name, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS failure_count
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_timestamp) - to_minutes(unnest([0, 5]))
                        AS window_start FROM {LOGINS})
    WHERE is_success = 'NO' AND user_name IS NOT NULL AND visible_at <= event_timestamp + INTERVAL 3 HOUR
    GROUP BY 1, 2 HAVING failure_count >= 5"""


def stream_daily_metering(
    spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily credits table from hourly charges, regardless of how late they arrive."""
    job = DailyMetering(resolve_output_dir(spark, output_dir))
    replay(read_table(spark, data_dir, "metering_history"), "visible_at", job, batches)
    return job.read(spark)


STREAM_DAILY_METERING_SQL = """
    SELECT account_name, start_time::DATE AS usage_date, service_type, count(*) AS charge_count,
           sum(credits_used) AS credits_used, sum(credits_used_compute) AS credits_used_compute,
           coalesce(sum(credits_used_cloud_services), 0) AS credits_used_cloud_services
    FROM metering_history GROUP BY 1, 2, 3"""


def stream_quota_triggers(
    spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals per quota and cycle as charges arrive, and emit each threshold crossing once."""
    job = QuotaThresholdMonitor(resolve_output_dir(spark, output_dir))
    replay(read_table(spark, data_dir, "metering_history"), "visible_at", job, batches)
    return job.read(spark)


# Identifies the threshold crossings only. The running total emitted with each depends on micro-batch boundaries.
QUOTA_CROSSINGS_SQL = f"""
    SELECT account_name, monitor_name, cycle_start, threshold_pct, trigger_action,
           quota * threshold_pct * 0.01 AS threshold_credits, sum(credits_used) AS final_credits
    FROM {MONITORED_CHARGES_SQL} WHERE credits_used > 0
    GROUP BY 1, 2, 3, 4, 5, 6 HAVING final_credits >= threshold_credits"""


def stream_quota_cycle_close(
    spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Emit a closing statement per quota cycle as charges arrive, and update it even for very late charges."""
    job = QuotaCycleCloser(resolve_output_dir(spark, output_dir))
    replay(read_table(spark, data_dir, "metering_history"), "visible_at", job, batches)
    return job.read(spark)


STREAM_QUOTA_CYCLE_CLOSE_SQL = f"""
    SELECT account_name, monitor_name, cycle_start, sum(credits) AS credits_used,
           quota - sum(credits) AS remaining_credits, count(*) FILTER (visible_at > closing) AS late_charges,
           coalesce(sum(credits) FILTER (visible_at > closing), 0) AS late_credits,
           closing < (SELECT max(visible_at) FROM metering_history) AS is_closed
    FROM (SELECT DISTINCT usage_id, account_name, monitor_name, cycle_start, quota, credits_used AS credits, visible_at,
                 cycle_start + if(monitor_name = 'ETL_WEEKLY', to_days(7), to_months(1)) + to_hours(3) AS closing
          FROM {MONITORED_CHARGES_SQL})
    GROUP BY account_name, monitor_name, cycle_start, quota, closing"""


def stream_search_index_refresh(
    spark: SparkSession, data_dir: str, batches: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the regional search indexes on document edits, moves, deletions and ACL changes."""
    job = IndexRefresh(resolve_output_dir(spark, output_dir))
    replay(read_table(spark, data_dir, "doc_revisions"), "updated_at", job, batches)
    postings = (
        job.read(spark)
        .postings_with_frequency("revision_id")
        .withColumnRenamed("boundary", "data_region")
    )
    return postings.select(
        "data_region", "term", "doc_id", "revision_id", "term_count", "doc_frequency"
    )


STREAM_SEARCH_INDEX_REFRESH_SQL = f"""
    SELECT data_region, term, doc_id, revision_id, count(*) AS term_count,
           count(*) OVER (PARTITION BY data_region, term) AS doc_frequency
    FROM (SELECT *, unnest({tokenize_sql("content_text")}) AS term FROM {DOCUMENTS})
    WHERE data_region IN ('AMER', 'EMEA', 'APAC') GROUP BY 1, 2, 3, 4"""
