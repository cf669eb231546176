import math
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyward.cost import billing, budgets, forecast, quotas, recipients, workload
from tallyward.functions.times import Period
from tallyward.plans import budgets as budget_plans
from tallyward.plans import cost as cost_plans
from tallyward.plans.defaults import NOW, TODAY
from tallyward.sources.tables import create_small_df, read_table
from tests.support import (
    assert_matches_sql,
    evaluate,
    read_input_rows,
    collect_sorted_rows,
    stored,
    table,
)


def create_charges_df(spark, *charges: tuple):
    """Create a metering history DataFrame from `(time, credits[, warehouse[, monitor]])` tuples."""
    columns = ("start_time", "credits_used", "warehouse_name", "resource_monitor")
    defaults = {
        "account_name": "A",
        "service_type": "WAREHOUSE_METERING",
        "credits_used_compute": Decimal(0),
    }
    return table(
        spark,
        "metering_history",
        [defaults | dict(zip(columns, charge)) for charge in charges],
    )


def test_rollup_rerun_overwrites_only_requested_dates(spark, tmp_path):
    day1 = datetime(2026, 6, 1)
    day2 = datetime(2026, 6, 2)
    billing.write_billing_rollup(
        create_charges_df(spark, (day1, 1), (day2, 2)), TODAY, str(tmp_path)
    )
    corrected_df = create_charges_df(spark, (day1, 10), (day2, 20), (day2, 1))
    daily_df = billing.write_billing_rollup(
        corrected_df, TODAY, str(tmp_path), days=Period(day2.date(), day2.date())
    )
    assert collect_sorted_rows(daily_df, "usage_date", "credits_used") == [
        (day1.date(), 1),
        (day2.date(), 21),
    ]
    billing.write_billing_rollup(
        create_charges_df(spark),
        TODAY,
        str(tmp_path),
        days=Period(date(2026, 5, 31), day1.date()),
    )
    assert stored(spark, tmp_path / "metering_daily", "usage_date", "credits_used") == [
        (day2.date(), 21)
    ]


@pytest.mark.parametrize(
    ("plan", "reports"),
    [
        (
            cost_plans.metering_daily_rollup,
            {
                "daily_trend": cost_plans.COST_DAILY_TREND_SQL,
                "ai_services_daily": cost_plans.COST_SERVICE_DAILY_SQL,
                "cloud_services_billed": cost_plans.CLOUD_SERVICES_BILLED_SQL,
            },
        ),
        (
            cost_plans.cost_by_service,
            {"assistant_credits": cost_plans.COST_BY_SERVICE_PREFIX_SQL},
        ),
        (
            budget_plans.budget_forecast_alerts,
            {"latest_notifications": budget_plans.NOTIFICATION_HISTORY_SQL},
        ),
    ],
)
def test_plans_write_secondary_reports(spark, odd_dir, tmp_path, plan, reports):
    plan(spark, odd_dir, output_dir=str(tmp_path))
    for name, sql in reports.items():
        assert (
            assert_matches_sql(spark.read.parquet(str(tmp_path / name)), odd_dir, sql)
            > 0
        )


def test_alert_logging_is_idempotent_and_skips_muted_budgets(spark, tmp_path):
    charges_df = create_charges_df(
        spark, (datetime(2026, 6, 3), 110), (datetime(2026, 6, 10), 290)
    )
    active_budget, muted_budget = (
        budgets.Budget(threshold_pct=110, muted=muted) for muted in (False, True)
    )
    projections_df = budgets.project_month_end(charges_df, muted_budget)
    assert collect_sorted_rows(projections_df, "projected_credits", "alert") == [
        (1100, False),
        (1200, True),
    ]
    log_counts = [
        budgets.log_alerts(projections_df, str(tmp_path), budget).count()
        for budget in (muted_budget, active_budget, active_budget)
    ]
    assert log_counts == [0, 1, 1]


def test_notification_history_filters_log_by_integration(spark, odd_dir, tmp_path):
    pager_history_df = budget_plans.notification_history(
        spark, odd_dir, "budget_pager", output_dir=str(tmp_path)
    )
    assert {
        message.split(", ")[-1]
        for (message,) in collect_sorted_rows(pager_history_df, "message")
    } == {"above 110% of 1000"}
    assert (
        len(set(stored(spark, tmp_path / "notification_log", "integration_name"))) == 2
    )
    assert budget_plans.notification_history(
        spark, odd_dir, "unknown", [], str(tmp_path)
    ).isEmpty()


def test_warehouses_on_same_monitor_share_quota(spark):
    day1 = datetime(2026, 6, 1)
    day2 = datetime(2026, 6, 2)
    charges_df = create_charges_df(
        spark,
        (day1, 400, "W1", "TEAM"),
        (day2, 200, "W2", "TEAM"),
        (day2, 900, "W3", None),
    )
    monitors = [quotas.ResourceMonitor("TEAM", 500, "monthly", {100: quotas.SUSPEND})]
    assert collect_sorted_rows(
        quotas.find_fired_triggers(charges_df, monitors), "fired_at", "credits_at_fire"
    ) == [(day2, 600)]
    states = collect_sorted_rows(
        quotas.compute_warehouse_states(charges_df, NOW, monitors),
        "warehouse_name",
        "quota_state",
    )
    assert states == [("W1", "SUSPEND"), ("W2", "SUSPEND"), ("W3", "RUNNING")]


def test_trigger_recipients_are_account_admins_and_monitor_subscribers(spark):
    charges_df = create_charges_df(spark, (NOW, 130, "W", "ETL_WEEKLY"))
    triggers_df = quotas.find_fired_triggers(
        charges_df.union(charges_df.withColumn("account_name", F.lit("B")))
    )
    grant_rows = [
        ("ana", "USER", "OPS"),
        ("OPS", "ROLE", "ACCOUNTADMIN"),
        ("outsider", "USER", "ACCOUNTADMIN"),
    ]
    subscriber_rows = [
        ("A", "ETL_WEEKLY", "ana"),
        ("A", "ETL_WEEKLY", "bo"),
        ("A", "ETL_WEEKLY", "bo"),
        ("A", "DEV_TEAM", "cy"),
    ]
    subscribers_df = create_small_df(
        spark,
        subscriber_rows,
        "account_name string, monitor_name string, user_name string",
    )
    users_df = table(
        spark,
        "account_users",
        [{"user_name": name} for name in ("ana", "bo", "cy", "outsider")],
    )
    grants_df = create_small_df(
        spark, grant_rows, "grantee_name string, granted_to string, granted_role string"
    )
    recipients_df = recipients.resolve_trigger_recipients(
        triggers_df, subscribers_df, subscribers_df, users_df, grants_df
    )
    expected = [("A", "ana", "ADMIN"), ("A", "bo", "LISTED"), ("B", None, None)]
    assert (
        collect_sorted_rows(recipients_df, "account_name", "user_name", "reason")
        == expected
    )


@pytest.mark.parametrize(
    ("frequency", "cycles"),
    [
        ("daily", ["02-27", "02-28", "03-30"]),
        ("weekly", ["02-21", "02-28", "03-28"]),
        ("monthly", ["01-31", "02-28", "02-28"]),
    ],
)
def test_quota_cycles_align_to_anchor_timestamp(spark, frequency, cycles):
    monitor = quotas.ResourceMonitor(
        "M", 1, frequency, {}, anchor=datetime(2026, 1, 31, 6)
    )
    timestamps = [
        datetime(2026, 2, 28, 5),
        datetime(2026, 2, 28, 6),
        datetime(2026, 3, 30, 12),
    ]
    actual = evaluate(
        spark, monitor.cycle_start(F.col("t")), "t timestamp_ntz", timestamps
    )
    assert actual == [date.fromisoformat(f"2026-{cycle}") for cycle in cycles]


def assert_percentiles_hold(actual: list[tuple], queries: list[dict]) -> None:
    groups = defaultdict(dict)
    for query in queries:
        elapsed = query["total_elapsed_time"]
        day = query["start_time"].date()
        if query["execution_status"] == "SUCCESS" and None not in (
            query["warehouse_name"],
            elapsed,
        ):
            groups[query["warehouse_name"], day - timedelta(day.weekday())][
                query["query_id"]
            ] = elapsed
    assert {row[:2]: row[2] for row in actual} == {
        group: len(latencies) for group, latencies in groups.items()
    }
    for warehouse, week, count, *estimates in actual:
        latencies = list(groups[warehouse, week].values())
        assert estimates == sorted(estimates) and set(estimates) <= set(latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                sum(latency < estimate for latency in latencies) / count
                <= quantile + 0.01
            )
            assert (
                sum(latency <= estimate for latency in latencies) / count
                >= quantile - 0.01
            )


def test_latency_percentiles_for_small_groups(spark, odd_dir):
    actual = collect_sorted_rows(cost_plans.query_latency_percentiles(spark, odd_dir))
    assert_percentiles_hold(actual, read_input_rows(odd_dir, "query_history"))


def test_approximate_latency_percentiles_for_large_group(spark, as_if_large):
    defaults = {"warehouse_name": "W", "execution_status": "SUCCESS", "start_time": NOW}
    queries = [
        defaults | {"query_id": str(n), "total_elapsed_time": n * n % 99991}
        for n in range(30000)
    ]
    assert_percentiles_hold(
        collect_sorted_rows(
            workload.latency_percentiles(table(spark, "query_history", queries))
        ),
        queries,
    )


def test_forecast_outperforms_linear_baseline_on_holdout_month(
    spark, data_root, tmp_path
):
    rows = collect_sorted_rows(
        budget_plans.month_end_spend_forecast(
            spark, str(data_root / "sf0.1"), output_dir=str(tmp_path)
        )
    )
    model_error = statistics.median(
        abs(predicted - float(actual)) for _, _, actual, predicted, _ in rows
    )
    baseline_error = statistics.median(
        abs(float(month_to_date) * 3.1 - float(actual))
        for _, month_to_date, actual, _, _ in rows
    )
    assert len(rows) >= 20 and model_error < baseline_error
    assert all(
        predicted >= month_to_date and alert == (predicted > 800)
        for _, month_to_date, _, predicted, alert in rows
    )
    [(account_count, reported_model_error, reported_baseline_error)] = stored(
        spark, tmp_path / "forecast_errors"
    )
    assert account_count == len(rows) and reported_model_error < reported_baseline_error


def test_forecast_does_not_extrapolate_early_month_spike(spark):
    days = [datetime(2025, 9, 1) + timedelta(offset) for offset in range(273)]
    spikes = [(day, 300) for day in days if day.day == 3 and day.month % 2]
    charges_df = create_charges_df(spark, *((day, 10) for day in days), *spikes)
    [(_, month_to_date, predicted, linear_baseline)] = collect_sorted_rows(
        forecast.forecast_month_end(charges_df, date(2026, 5, 10))
    )
    assert (month_to_date, linear_baseline) == (
        400,
        1240,
    ) and predicted == pytest.approx(610, rel=0.1)


def test_forecast_ignores_charges_after_cutoff_date(spark, odd_dir):
    charges_df = read_table(spark, odd_dir, "metering_history")
    cutoff_date = date(2026, 5, 10)
    forecasts = collect_sorted_rows(
        forecast.forecast_month_end(charges_df, cutoff_date)
    )
    assert forecasts == collect_sorted_rows(
        forecast.forecast_month_end(
            charges_df.where("start_time < '2026-05-11'"), cutoff_date
        )
    )
    assert all(
        math.isfinite(predicted) and predicted >= float(month_to_date)
        for _, month_to_date, predicted, _ in forecasts
    )


def test_forecast_falls_back_to_linear_baseline_without_history(spark):
    forecast_df = forecast.forecast_month_end(
        create_charges_df(spark, (datetime(2026, 5, 2), 100)), date(2026, 5, 10)
    )
    assert collect_sorted_rows(forecast_df) == [("A", 100, 310, 310)]
