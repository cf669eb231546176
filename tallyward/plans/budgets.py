"""Plans that check usage against budgets, quotas and limits. Enforcement is left to the caller."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.cost import attribution, budgets, forecast, model_usage, quotas
from tallyward.cost.budgets import Budget
from tallyward.functions.times import Period
from tallyward.plans.cost import REQUESTS_WITH_TOKENS_SQL
from tallyward.plans.defaults import NOW, resolve_output_dir
from tallyward.plans.sql_parts import exact_ratio
from tallyward.sources.stored import write_table
from tallyward.sources.tables import read_table, read_tables

# Send an email warning first, then page once the budget itself is projected to be exceeded.
BUDGETS = (Budget(), Budget(threshold_pct=110, integration="budget_pager"))

MONITORED_CHARGES_SQL = """(
    SELECT *, date_trunc(if(monitor_name = 'ETL_WEEKLY', 'week', 'month'), start_time)::DATE AS cycle_start
    FROM metering_history
    JOIN (VALUES ('ACCOUNT', 5000, 70, 'NOTIFY'), ('ACCOUNT', 5000, 90, 'NOTIFY'),
                 ('ACCOUNT', 5000, 100, 'SUSPEND'), ('ACCOUNT', 5000, 110, 'SUSPEND_IMMEDIATE'),
                 ('ANALYTICS', 500, 75, 'NOTIFY'), ('ANALYTICS', 500, 100, 'SUSPEND'),
                 ('ANALYTICS', 500, 115, 'SUSPEND_IMMEDIATE'),
                 ('DEV_TEAM', 200, 80, 'NOTIFY'), ('DEV_TEAM', 200, 100, 'SUSPEND_IMMEDIATE'),
                 ('ETL_WEEKLY', 150, 80, 'NOTIFY'), ('ETL_WEEKLY', 150, 100, 'SUSPEND')
         ) thresholds(monitor_name, quota, threshold_pct, trigger_action)
      ON monitor_name IN ('ACCOUNT', resource_monitor)
    WHERE service_type = 'WAREHOUSE_METERING')"""


def budget_forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = Budget(),
    output_dir: str | None = None,
) -> DataFrame:
    """Project each account's month-end credits daily and log an alert for each day above the threshold."""
    output_dir = resolve_output_dir(spark, output_dir)
    projections = budgets.project_month_end(
        read_table(spark, data_dir, "metering_history"), budget
    )
    notification_log = budgets.log_alerts(projections, output_dir, budget)
    write_table(
        budgets.latest_notifications(notification_log, budget.integration),
        f"{output_dir}/latest_notifications",
    )
    return projections


BUDGET_FORECAST_ALERTS_SQL = """
    SELECT *, month_to_date / day(usage_date) * day(last_day(usage_date)) AS projected_credits,
           month_to_date * day(last_day(usage_date)) > 800 * day(usage_date) AS alert
    FROM (SELECT account_name, usage_date, sum(credits_used) AS day_credits,
                 sum(sum(credits_used)) OVER (PARTITION BY account_name, date_trunc('month', usage_date)
                                              ORDER BY usage_date) AS month_to_date
          FROM (SELECT *, start_time::DATE AS usage_date FROM metering_history) GROUP BY 1, 2)"""


def notification_history(
    spark: SparkSession,
    data_dir: str,
    integration: str = Budget.integration,
    monitored_budgets: Sequence[Budget] = BUDGETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored notification log for all budgets and return one integration's latest 20 entries."""
    charges = read_table(spark, data_dir, "metering_history")
    output_dir = resolve_output_dir(spark, output_dir)
    for budget in monitored_budgets:
        budgets.log_alerts(
            budgets.project_month_end(charges, budget), output_dir, budget
        )
    return budgets.latest_notifications(
        spark.read.parquet(f"{output_dir}/notification_log"), integration
    )


NOTIFICATION_HISTORY_SQL = f"""
    SELECT (usage_date + 1)::TIMESTAMP AS created, 'QUEUED' AS status, 'BUDGET' AS message_source,
           'budget_email' AS integration_name, account_name, usage_date,
           printf('%s is heading for %.2f credits this month, above 80%% of 1000',
                  account_name, projected_credits) AS message
    FROM ({BUDGET_FORECAST_ALERTS_SQL}) WHERE alert ORDER BY usage_date DESC, account_name LIMIT 20"""


def month_end_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = date(2026, 5, 10),
    budget: Budget = Budget(),
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each account's month-end credits from charges through `cutoff_date`.

    Also writes the forecast error alongside that of a linear baseline.
    """
    charges = read_table(spark, data_dir, "metering_history")
    predictions = forecast.forecast_month_end(charges, cutoff_date)
    comparison = forecast.with_actuals(
        predictions, charges, Period.whole_month(cutoff_date)
    )
    write_table(
        forecast.forecast_errors(comparison),
        f"{resolve_output_dir(spark, output_dir)}/forecast_errors",
    )
    alert = (F.col("predicted_credits") > budget.threshold).alias("alert")
    return comparison.select(
        "account_name", "month_to_date", "actual_credits", "predicted_credits", alert
    )


def resource_monitor_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each credit quota reached its notify and suspend thresholds in each cycle."""
    return quotas.find_fired_triggers(read_table(spark, data_dir, "metering_history"))


RESOURCE_MONITOR_TRIGGERS_SQL = f"""
    SELECT account_name, monitor_name, cycle_start, threshold_pct, trigger_action,
           min(start_time) AS fired_at, arg_min(used, start_time) AS credits_at_fire
    FROM (SELECT *, sum(credits_used) OVER (
                        PARTITION BY account_name, monitor_name, cycle_start, threshold_pct
                        ORDER BY start_time) AS used
          FROM {MONITORED_CHARGES_SQL})
    WHERE used * 100 >= quota * threshold_pct GROUP BY 1, 2, 3, 4, 5"""


def resource_monitor_usage(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the used and remaining credits for each quota in the current cycle."""
    return quotas.compute_current_usage(
        read_table(spark, data_dir, "metering_history"), now
    )


RESOURCE_MONITOR_USAGE_SQL = f"""
    SELECT account_name, monitor_name, cycle_start, quota AS credit_quota, sum(credits_used) AS used_credits,
           greatest(quota - used_credits, 0) AS remaining_credits,
           {exact_ratio("100 * used_credits", "quota", 1)} AS used_pct
    FROM {MONITORED_CHARGES_SQL}
    WHERE threshold_pct = 100 AND start_time < '2026-06-18 18:00:00'
      AND cycle_start = if(monitor_name = 'ETL_WEEKLY', DATE '2026-06-15', DATE '2026-06-01')
    GROUP BY 1, 2, 3, 4"""


def warehouse_quota_state(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each warehouse's state: running, or suspended by its own quota or the account quota."""
    return quotas.compute_warehouse_states(
        read_table(spark, data_dir, "metering_history"), now
    )


WAREHOUSE_QUOTA_STATE_SQL = """
    WITH charges AS (
        FROM metering_history
        WHERE service_type = 'WAREHOUSE_METERING' AND start_time < '2026-06-18 18:00:00'),
    warehouses AS (
        SELECT account_name, warehouse_name, resource_monitor AS monitor_name
        FROM charges WHERE warehouse_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_name, warehouse_name
                                   ORDER BY start_time DESC, usage_id DESC) = 1),
    used AS (
        SELECT w.*, sum(if(start_time >= '2026-06-01', credits_used, 0)) AS account_credits,
               sum(if(resource_monitor = monitor_name AND start_time >=
                      if(monitor_name = 'ETL_WEEKLY', DATE '2026-06-15', DATE '2026-06-01'), credits_used, 0))
                   FILTER (monitor_name IS NOT NULL) AS monitor_credits
        FROM warehouses w JOIN charges USING (account_name) GROUP BY ALL)
    SELECT *, CASE WHEN account_credits >= 5500 OR (monitor_name = 'ANALYTICS' AND monitor_credits >= 575)
                     OR (monitor_name = 'DEV_TEAM' AND monitor_credits >= 200) THEN 'SUSPEND_IMMEDIATE'
                   WHEN account_credits >= 5000 OR (monitor_name = 'ANALYTICS' AND monitor_credits >= 500)
                     OR (monitor_name = 'ETL_WEEKLY' AND monitor_credits >= 150) THEN 'SUSPEND'
                   ELSE 'RUNNING' END AS quota_state
    FROM used"""


def runaway_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queries that used more than 20 credits and the hour in which each crossed that threshold."""
    return attribution.runaway_queries(read_table(spark, data_dir, "metering_history"))


RUNAWAY_QUERIES_SQL = """
    SELECT query_id, min(warehouse_name) AS warehouse_name, min(start_time) FILTER (used > 20) AS crossed_at,
           arg_min(used, start_time) FILTER (used > 20) AS credits_at_crossing,
           sum(credits_used) AS total_credits
    FROM (SELECT *, sum(credits_used) OVER (PARTITION BY query_id ORDER BY start_time) AS used
          FROM metering_history WHERE query_id IS NOT NULL)
    GROUP BY 1 HAVING max(used) > 20"""


def token_spend_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily API token spend, applying the cache discount, and flag totals above $2."""
    return model_usage.daily_api_spend(read_table(spark, data_dir, "agent_requests"))


TOKEN_SPEND_BREACHES_SQL = f"""
    SELECT user_name, start_time::DATE AS usage_date, count(*) AS requests,
           count(*) - count(input_price) AS unpriced_requests,
           (0.000001 * coalesce(sum(
                coalesce(input_tokens, 0) * input_price + coalesce(output_tokens, 0) * output_price
                + coalesce(cached_tokens, 0) * input_price * if(cached_tokens >= 1024, 0.1, 1.0)), 0)
           )::DECIMAL(38, 7) AS spend_usd,
           spend_usd > 2 AS is_breach
    FROM {REQUESTS_WITH_TOKENS_SQL}
    LEFT JOIN (VALUES ('quill-large', 12, 60), ('quill-medium', 4, 20), ('quill-small', 1, 4)
              ) prices(model_name, input_price, output_price) USING (model_name)
    WHERE surface = 'API' AND user_name IS NOT NULL GROUP BY 1, 2"""


def rolling_user_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each assistant request against the user's rolling 24-hour credit limit for that surface."""
    return model_usage.check_rolling_limits(
        *read_tables(spark, data_dir, "agent_requests", "account_users")
    )


ROLLING_USER_LIMIT_SQL = """
    SELECT *, CASE WHEN credit_limit < 0 THEN false WHEN credit_limit = 0 THEN true
                   ELSE rolling_credits >= credit_limit END AS is_blocked
    FROM (SELECT r.request_id, r.user_name, r.surface,
                 coalesce(CASE r.surface WHEN 'CLI' THEN credit_limits.cli WHEN 'WEB' THEN credit_limits.web
                                         ELSE credit_limits.desktop END, 20) AS credit_limit,
                 coalesce(sum(o.token_credits), 0) AS rolling_credits
          FROM agent_requests r LEFT JOIN account_users u ON u.user_name = r.user_name
          JOIN agent_requests o ON o.user_name = r.user_name AND o.surface = r.surface
           AND o.start_time > r.start_time - INTERVAL 24 HOUR AND o.start_time <= r.start_time
          WHERE r.surface IN ('CLI', 'DESKTOP', 'WEB') GROUP BY 1, 2, 3, 4)"""
