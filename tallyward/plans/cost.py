"""Cost plans: credit and token usage, cost attribution, and warehouse performance."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.cost import attribution, billing, model_usage, workload
from tallyward.functions.times import Period
from tallyward.plans.defaults import NOW, TODAY, resolve_output_dir
from tallyward.plans.sql_parts import QUERIES, exact_ratio, json_integer
from tallyward.sources.stored import write_table
from tallyward.sources.tables import read_table

ASSISTANT_SERVICE_PREFIX = "CODE_ASSISTANT"

_THIS_MONTH = "BETWEEN '2026-06-01' AND '2026-06-18'"
_LAST_30_DAYS = "BETWEEN '2026-05-19' AND '2026-06-18'"
_LAST_WEEK = "BETWEEN '2026-06-11' AND '2026-06-18'"
_CLOUD_CREDITS_SQL = "coalesce(sum(credits_used_cloud_services), 0)"

REQUESTS_WITH_TOKENS_SQL = f"""(
    SELECT *, {json_integer("j", "input")} AS input_tokens, {json_integer("j", "output")} AS output_tokens,
           {json_integer("j", "cache_read_input")} AS cached_tokens
    FROM (SELECT *, TRY_CAST(tokens_granular AS JSON) AS j FROM agent_requests))"""


def _read_metering_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metering_history")


def _get_daily_billing(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return billing.compute_daily_billing(
        _read_metering_history(spark, data_dir), period
    )


def metering_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    days: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily billing table, or recompute only `days`, with the cloud services allowance applied."""
    return billing.write_billing_rollup(
        _read_metering_history(spark, data_dir),
        today,
        resolve_output_dir(spark, output_dir),
        days,
    )


METERING_DAILY_ROLLUP_SQL = f"""
    SELECT *, if(service_type = 'WAREHOUSE_METERING',
                 -least(credits_used_cloud_services, round(credits_used_compute * 0.1, 6)), 0)
                  AS credits_adjustment_cloud_services,
           credits_used + credits_adjustment_cloud_services AS credits_billed,
           credits_used_cloud_services + credits_adjustment_cloud_services AS billed_cloud_services
    FROM (SELECT account_name, start_time::DATE AS usage_date, service_type,
                 sum(credits_used) AS credits_used, sum(credits_used_compute) AS credits_used_compute,
                 {_CLOUD_CREDITS_SQL} AS credits_used_cloud_services
          FROM metering_history GROUP BY 1, 2, 3)"""

_DAILY_ROLLUP_SUBQUERY = f"({METERING_DAILY_ROLLUP_SQL})"


def cost_daily_trend(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return used and billed credits by account, day and service for the last 30 days."""
    period = Period.last_days(today, 30)
    return billing.daily_trend(_get_daily_billing(spark, data_dir, period), period)


COST_DAILY_TREND_SQL = f"""
    SELECT account_name, usage_date, service_type, credits_used, credits_billed
    FROM {_DAILY_ROLLUP_SUBQUERY} WHERE usage_date {_LAST_30_DAYS}"""


def cost_service_daily(
    spark: SparkSession,
    data_dir: str,
    service: str = billing.AI_SERVICES,
    today: date = TODAY,
) -> DataFrame:
    """Return daily credits for `service` over the last 90 days."""
    period = Period.last_days(today, 90)
    return billing.daily_trend(
        _get_daily_billing(spark, data_dir, period), period, service
    )


COST_SERVICE_DAILY_SQL = f"""
    SELECT account_name, usage_date, service_type, credits_used, credits_billed
    FROM {_DAILY_ROLLUP_SUBQUERY} WHERE service_type = 'AI_SERVICES' AND usage_date BETWEEN '2026-03-20' AND '2026-06-18'"""


def cloud_services_billed(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return daily cloud services credits billed in excess of the allowance over the past month."""
    period = Period.last_months(today, 1)
    return billing.cloud_services_billed(
        _get_daily_billing(spark, data_dir, period), period
    )


CLOUD_SERVICES_BILLED_SQL = f"""
    SELECT account_name, usage_date, credits_used_cloud_services, credits_adjustment_cloud_services,
           billed_cloud_services
    FROM {_DAILY_ROLLUP_SUBQUERY}
    WHERE credits_adjustment_cloud_services < 0 AND usage_date BETWEEN '2026-05-18' AND '2026-06-18'"""


def cost_by_service(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each service's share of credits for the last 30 days and write the coding assistant credits table."""
    daily_billing = _get_daily_billing(spark, data_dir, Period.last_days(today, 30))
    assistant_credits = billing.services_with_prefix(
        daily_billing, ASSISTANT_SERVICE_PREFIX
    )
    write_table(
        assistant_credits, f"{resolve_output_dir(spark, output_dir)}/assistant_credits"
    )
    return billing.service_shares(daily_billing)


COST_BY_SERVICE_SQL = f"""
    SELECT service_type, sum(credits_used) AS total_credits_used, sum(credits_billed) AS total_credits_billed,
           {exact_ratio("100 * sum(credits_billed)", "sum(sum(credits_billed)) OVER ()", 1)} AS pct_of_total
    FROM {_DAILY_ROLLUP_SUBQUERY} WHERE usage_date {_LAST_30_DAYS} GROUP BY 1"""


def cost_by_service_prefix(
    spark: SparkSession,
    data_dir: str,
    prefix: str = ASSISTANT_SERVICE_PREFIX,
    today: date = TODAY,
) -> DataFrame:
    """Return credits over the last 30 days for each service type that starts with `prefix`."""
    return billing.services_with_prefix(
        _get_daily_billing(spark, data_dir, Period.last_days(today, 30)), prefix
    )


COST_BY_SERVICE_PREFIX_SQL = f"""
    SELECT service_type, sum(credits_used) AS total_credits FROM metering_history
    WHERE starts_with(service_type, 'CODE_ASSISTANT') AND start_time::DATE {_LAST_30_DAYS} GROUP BY 1"""


def cost_month_over_month(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare each service's month-to-date billed credits with the full previous month."""
    return billing.month_over_month(
        _get_daily_billing(
            spark, data_dir, Period(Period.previous_month(today).first, today)
        ),
        today,
    )


COST_MONTH_OVER_MONTH_SQL = f"""
    SELECT service_type, coalesce(june, 0) AS credits_this_month, coalesce(may, 0) AS credits_last_month,
           credits_this_month - credits_last_month AS delta,
           {exact_ratio("100 * delta", "credits_last_month", 1)} AS pct_change
    FROM (SELECT service_type, sum(credits_billed) AS june FROM {_DAILY_ROLLUP_SUBQUERY}
          WHERE usage_date {_THIS_MONTH} GROUP BY 1)
    FULL JOIN (SELECT service_type, sum(credits_billed) AS may FROM {_DAILY_ROLLUP_SUBQUERY}
               WHERE usage_date BETWEEN '2026-05-01' AND '2026-05-31' GROUP BY 1) USING (service_type)"""


def ai_services_monthly(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return monthly AI services credits for the last 12 months."""
    monthly_credits = billing.monthly_trend(
        _get_daily_billing(spark, data_dir, Period.last_months(today, 12)),
        billing.AI_SERVICES,
    )
    return monthly_credits.withColumnsRenamed(
        {"credits_used": "ai_credits_used", "credits_billed": "ai_credits_billed"}
    )


AI_SERVICES_MONTHLY_SQL = """
    SELECT date_trunc('month', start_time)::DATE AS usage_month, sum(credits_used) AS ai_credits_used,
           sum(credits_used) AS ai_credits_billed
    FROM metering_history
    WHERE service_type = 'AI_SERVICES' AND start_time::DATE BETWEEN '2025-06-18' AND '2026-06-18'
    GROUP BY 1"""


def cost_non_warehouse(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return month-to-date credits for serverless and background services."""
    return billing.non_warehouse_services(
        _get_daily_billing(spark, data_dir, Period.month_to_date(today))
    )


COST_NON_WAREHOUSE_SQL = f"""
    SELECT service_type, sum(credits_used) AS credits_used, sum(m.credits_used) AS credits_billed
    FROM metering_history m
    WHERE service_type NOT IN ('WAREHOUSE_METERING', 'WAREHOUSE_METERING_READER')
      AND start_time::DATE {_THIS_MONTH} GROUP BY 1"""


def cost_by_warehouse(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the top 25 warehouses by month-to-date credits."""
    return attribution.top_warehouses(
        _read_metering_history(spark, data_dir), Period.month_to_date(today)
    )


COST_BY_WAREHOUSE_SQL = f"""
    SELECT warehouse_name, sum(credits_used_compute) AS compute_credits,
           {_CLOUD_CREDITS_SQL} AS cloud_services_credits, sum(credits_used) AS total_credits,
           count(DISTINCT start_time::DATE) AS active_days
    FROM metering_history
    WHERE service_type = 'WAREHOUSE_METERING' AND warehouse_name IS NOT NULL
      AND start_time::DATE {_THIS_MONTH}
    GROUP BY 1 ORDER BY total_credits DESC, 1 LIMIT 25"""


def cost_warehouse_daily(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return daily credits per warehouse for the last 30 days."""
    daily_credits = attribution.aggregate_daily_warehouse_credits(
        _read_metering_history(spark, data_dir), Period.last_days(today, 30)
    )
    return daily_credits.drop("cloud_services_credits").orderBy(
        F.desc("usage_date"), F.desc("total_credits"), "warehouse_name"
    )


COST_WAREHOUSE_DAILY_SQL = f"""
    SELECT start_time::DATE AS usage_date, warehouse_name, sum(credits_used_compute) AS compute_credits,
           sum(credits_used) AS total_credits
    FROM metering_history
    WHERE service_type = 'WAREHOUSE_METERING' AND warehouse_name IS NOT NULL AND usage_date {_LAST_30_DAYS}
    GROUP BY 1, 2"""


def top_queries_by_cost(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the 20 most expensive queries per warehouse for the last week."""
    return attribution.top_queries(
        _read_metering_history(spark, data_dir), Period.last_days(today, 7)
    )


TOP_QUERIES_BY_COST_SQL = f"""
    SELECT warehouse_name, query_id,
           row_number() OVER (PARTITION BY warehouse_name ORDER BY sum(credits_used) DESC, query_id)::INT
               AS cost_rank,
           sum(credits_used) AS total_credits, sum(credits_used_compute) AS compute_credits,
           {_CLOUD_CREDITS_SQL} AS cloud_services_credits
    FROM metering_history
    WHERE warehouse_name IS NOT NULL AND query_id IS NOT NULL AND query_start_time::DATE {_LAST_WEEK}
    GROUP BY 1, 2 QUALIFY cost_rank <= 20"""


def cost_volume_vs_unit(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Split each warehouse's cost change (last two weeks vs. the prior two) into volume and unit cost effects."""
    prior_period = Period.last_days(today - timedelta(weeks=2), 13)
    current_period = Period.last_days(today, 13)
    return attribution.compute_price_volume_variance(
        _read_metering_history(spark, data_dir), prior_period, current_period
    )


COST_VOLUME_VS_UNIT_SQL = f"""
    WITH totals AS (
        SELECT warehouse_name, count(DISTINCT query_id) FILTER (query_start_time < '2026-06-05') AS n0,
               count(DISTINCT query_id) FILTER (query_start_time >= '2026-06-05') AS n1,
               coalesce(sum(credits_used) FILTER (query_start_time < '2026-06-05'), 0) AS c0,
               coalesce(sum(credits_used) FILTER (query_start_time >= '2026-06-05'), 0) AS c1
        FROM metering_history
        WHERE warehouse_name IS NOT NULL AND query_id IS NOT NULL
          AND query_start_time::DATE BETWEEN '2026-05-22' AND '2026-06-18' GROUP BY 1)
    SELECT warehouse_name, n0 AS queries_before, n1 AS queries_after, c0 AS credits_before,
           c1 AS credits_after,
           if(n0 = 0, round(c1, 4)::DOUBLE, {exact_ratio("(n1 - n0) * c0", "n0", 4)}) AS volume_effect,
           if(n0 = 0, 0, {exact_ratio("(c1 - c0) * n0 - (n1 - n0) * c0", "n0", 4)}) AS unit_cost_effect
    FROM totals"""


def credit_chargeback_by_role(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return month-to-date warehouse credits by account and role, including unattributed credits."""
    queries = read_table(spark, data_dir, "query_history")
    return attribution.chargeback_by_role(
        _read_metering_history(spark, data_dir), queries, Period.month_to_date(today)
    )


CREDIT_CHARGEBACK_BY_ROLE_SQL = f"""
    SELECT account_name, role_name, sum(credits_used) AS total_credits,
           count(DISTINCT query_id) AS query_count,
           {exact_ratio("100 * sum(credits_used)", "sum(sum(credits_used)) OVER account", 1)}
               AS pct_of_account
    FROM metering_history m LEFT JOIN {QUERIES} USING (query_id)
    WHERE service_type = 'WAREHOUSE_METERING' AND m.start_time::DATE {_THIS_MONTH}
    GROUP BY 1, 2 WINDOW account AS (PARTITION BY account_name)"""


def cost_by_user(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the top 30 (user, warehouse) pairs by month-to-date cloud services credits."""
    return workload.top_users(
        read_table(spark, data_dir, "query_history"), Period.month_to_date(today)
    )


COST_BY_USER_SQL = f"""
    SELECT user_name, warehouse_name, count(*) AS query_count,
           {exact_ratio("sum(total_elapsed_time)", "1000", 0)}::BIGINT AS total_elapsed_sec,
           {exact_ratio("sum(total_elapsed_time)", "3600000", 2)} AS total_hours,
           sum(credits_used_cloud_services) AS cloud_credits,
           avg(total_elapsed_time) / 1000 AS avg_elapsed_sec
    FROM {QUERIES}
    WHERE execution_status = 'SUCCESS' AND warehouse_name IS NOT NULL AND start_time::DATE {_THIS_MONTH}
    GROUP BY 1, 2 ORDER BY cloud_credits DESC NULLS LAST, 1 NULLS LAST, 2 LIMIT 30"""


def long_running_queries(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the last week's 25 slowest successful queries exceeding ten minutes, as tuning candidates."""
    return workload.find_long_running_queries(
        read_table(spark, data_dir, "query_history"), Period.last_days(today, 7)
    )


LONG_RUNNING_QUERIES_SQL = f"""
    SELECT query_id, user_name, warehouse_name, warehouse_size, query_type,
           round(total_elapsed_time * 0.001)::BIGINT AS elapsed_seconds,
           round(compilation_time * 0.001)::BIGINT AS compile_seconds,
           round(execution_time * 0.001)::BIGINT AS execute_seconds,
           partitions_scanned, partitions_total, left(query_text, 200) AS query_preview
    FROM {QUERIES}
    WHERE execution_status = 'SUCCESS' AND total_elapsed_time > 600000 AND start_time::DATE {_LAST_WEEK}
    ORDER BY total_elapsed_time DESC, query_id LIMIT 25"""


def query_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p95 and p99 query latency by warehouse and week."""
    return workload.latency_percentiles(read_table(spark, data_dir, "query_history"))


def queue_load_hourly(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each warehouse's top 24 hours by average queue depth over the last week."""
    return workload.find_peak_queue_hours(
        read_table(spark, data_dir, "query_history"), Period.last_days(today, 7)
    )


QUEUE_LOAD_HOURLY_SQL = f"""
    WITH waits AS (
        SELECT warehouse_name, epoch_us(start_time) AS since, since + 1000 * queued_overload_time AS till
        FROM {QUERIES} WHERE warehouse_name IS NOT NULL AND queued_overload_time > 0),
    slots AS (
        SELECT slot, epoch_us(slot) AS opens, opens + 300000000 AS closes
        FROM range(TIMESTAMP '2026-06-11', TIMESTAMP '2026-06-19', INTERVAL 5 MINUTE) s(slot)),
    loads AS (
        SELECT warehouse_name, slot, sum(least(till, closes) - greatest(since, opens)) AS waited
        FROM waits JOIN slots ON since < closes AND till > opens GROUP BY 1, 2)
    SELECT warehouse_name, date_trunc('hour', slot) AS load_hour, sum(waited) / 3600e6 AS avg_queued,
           max(waited) / 300e6 AS peak_queued
    FROM loads GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY warehouse_name ORDER BY sum(waited) DESC, load_hour) <= 24"""


def recent_model_calls(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the ten latest model calls from the last ten minutes to verify that traffic is arriving."""
    return model_usage.get_recent_calls(
        read_table(spark, data_dir, "agent_requests"), now
    )


RECENT_MODEL_CALLS_SQL = f"""
    SELECT request_id, start_time, model_name, user_name, inference_region, input_tokens, output_tokens
    FROM {REQUESTS_WITH_TOKENS_SQL} WHERE start_time BETWEEN '2026-06-18 17:50:00' AND '2026-06-18 18:00:00'
    ORDER BY start_time DESC, request_id LIMIT 10"""


def tokens_by_model(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return today's request and token counts per model."""
    return model_usage.tokens_by_model(
        read_table(spark, data_dir, "agent_requests"), Period(today, today)
    )


TOKENS_BY_MODEL_SQL = f"""
    SELECT model_name, count(*) AS requests, sum(input_tokens)::BIGINT AS input_tokens,
           sum(output_tokens)::BIGINT AS output_tokens, sum(cached_tokens)::BIGINT AS cached_tokens
    FROM {REQUESTS_WITH_TOKENS_SQL} WHERE start_time::DATE = '2026-06-18' GROUP BY 1"""


def assistant_credits_by_user(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return coding assistant credits and request counts by user and surface for the last seven days."""
    return model_usage.assistant_credits(
        read_table(spark, data_dir, "agent_requests"), now
    )


ASSISTANT_CREDITS_BY_USER_SQL = """
    SELECT surface, user_name, sum(token_credits) AS total_credits, count(*) AS requests
    FROM agent_requests
    WHERE surface IN ('CLI', 'DESKTOP', 'WEB')
      AND start_time BETWEEN '2026-06-11 18:00:00' AND '2026-06-18 18:00:00'
    GROUP BY 1, 2"""
