"""Test each plan against its reference SQL, and check invariants shared by all plans."""

import inspect
import re
from datetime import UTC, datetime, timedelta

import pytest

from tallyward import cli
from tallyward.plans import all_plans
from tests.support import assert_matches_sql, physical_plan, collect_sorted_rows

PLANS = all_plans()
SQL_BY_PLAN = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert (
        assert_matches_sql(
            PLANS[name](spark, str(data_dir)), data_dir, SQL_BY_PLAN[name]
        )
        > 0
    )


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_reference_sql_on_edge_cases_without_cross_join(
    spark, odd_dir, as_if_large, name
):
    result_df = PLANS[name](spark, odd_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        physical_plan(result_df),
    )
    assert assert_matches_sql(result_df, odd_dir, SQL_BY_PLAN[name]) > 0


@pytest.mark.parametrize(
    ("name", "descending_by"),
    [
        ("roas_by_channel", "roas"),
        ("ctr_by_channel", "ctr_pct"),
        ("recent_spend_by_channel", "total_spend"),
        ("spend_by_objective", "total_spend"),
        ("revenue_by_region", "revenue"),
        ("cost_by_service", "total_credits_billed"),
        ("ai_services_monthly", "usage_month"),
        ("tokens_by_model", "input_tokens"),
        ("failed_logins", "event_timestamp"),
    ],
)
def test_report_is_sorted(spark, odd_dir, name, descending_by):
    values = PLANS[name](spark, odd_dir).toArrow()[descending_by].to_pylist()
    sorted_non_nulls = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert values == sorted_non_nulls + [None] * values.count(None)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(PLANS["roas_by_channel"](spark, odd_dir))
    assert (
        "GreaterThanOrEqual(perf_date,2026-01-01), LessThanOrEqual(perf_date,2026-06-18)"
        in plan
    )
    assert (
        "ReadSchema: struct<channel_name:string,perf_date:date,spend:decimal(12,2),revenue:decimal(14,2)>"
        in plan
    )
    plan = physical_plan(PLANS["ai_services_monthly"](spark, odd_dir))
    assert (
        "EqualTo(service_type,AI_SERVICES)" in plan
        and "GreaterThanOrEqual(start_time,2025-06-18" in plan
    )
    plan = physical_plan(PLANS["queue_load_hourly"](spark, odd_dir))
    assert (
        "GreaterThanOrEqual(start_time,2026-06-08" in plan
        and "LessThan(start_time,2026-06-19" in plan
    )


def test_top_k_per_group_applies_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit.* 20, Partial",
        physical_plan(PLANS["top_queries_by_cost"](spark, odd_dir)),
    )


def test_cli_lists_all_plans(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )


def test_cli_runs_plan_as_of_given_time(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "run",
            "campaign_status",
            odd_dir,
            "--now",
            "2030-01-01T00:00",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "result")), "status")
    ) == {("Completed",)}


def test_cli_defaults_to_current_time(spark, monkeypatch):
    captured_times = []

    def stub_plan(spark, data_dir, now=None):
        captured_times.append(now)
        return spark.range(0)

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(cli, "all_plans", lambda: {"plan": stub_plan})
    cli.main(["run", "plan", "."])
    assert abs(datetime.now(UTC) - captured_times[0].replace(tzinfo=UTC)) < timedelta(
        minutes=5
    )


@pytest.mark.parametrize(
    "arguments",
    [["no_such_plan", "."], ["funnel_measures", ".", "--now", "2026-01-01"]],
)
def test_cli_rejects_unknown_plan_or_unsupported_option(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
