from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyward.campaigns import mart, planning, targets
from tallyward.metrics.definitions import build_campaign_model
from tallyward.metrics.model import UnknownNameError
from tallyward.plans import campaigns
from tallyward.plans.defaults import TODAY
from tallyward.sources.tables import read_tables
from tallyward.sources.validation import InvalidInput
from tests.support import (
    read_input_rows,
    collect_sorted_rows,
    create_stage_lines_df,
    stored,
    table,
)

MODEL = build_campaign_model(TODAY)


@pytest.fixture
def star_tables(spark, odd_dir):
    return read_tables(spark, odd_dir, *campaigns.STAR_TABLES)


def test_rebuild_overwrites_mart(spark, star_tables, tmp_path):
    initial_kpi_rows = collect_sorted_rows(
        mart.build_mart(*star_tables, TODAY, str(tmp_path)).kpi
    )
    rebuilt_mart = mart.build_mart(*star_tables, TODAY, str(tmp_path))
    assert (
        initial_kpi_rows
        == collect_sorted_rows(rebuilt_mart.kpi)
        == stored(spark, tmp_path / "campaign_kpi", *rebuilt_mart.kpi.columns)
    )
    expected_counts = {
        "dim_client": 9,
        "dim_campaign": 20,
        "fact_daily_performance": 300,
        "campaign_kpi": len(initial_kpi_rows),
    }
    assert rebuilt_mart.row_counts == expected_counts
    statuses = stored(spark, tmp_path / "dim_campaign", "end_date", "status")
    assert all(
        status == ("Active" if end_date >= TODAY else "Completed")
        for end_date, status in statuses
    )


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda clients_df: clients_df.drop("tier"), "tier is missing"),
        (
            lambda clients_df: clients_df.withColumn("client_id", F.lit("1")),
            "client_id is string, expected bigint",
        ),
        (
            lambda clients_df: clients_df.union(clients_df.limit(2)),
            "2 rows with a repeated client_id",
        ),
        (
            lambda clients_df: clients_df.withColumn(
                "tier", F.lit(None).cast("string")
            ),
            "9 rows with null tier",
        ),
    ],
)
def test_invalid_input_raises_without_writing_output(
    star_tables, tmp_path, spoil, complaint
):
    facts_df, campaigns_df, clients_df = star_tables
    with pytest.raises(InvalidInput, match=complaint):
        mart.build_mart(facts_df, campaigns_df, spoil(clients_df), TODAY, str(tmp_path))
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("count_last_day", "share"), [(False, "100.00"), (True, "90.91")]
)
def test_budget_is_allocated_evenly_across_flight_days(spark, count_last_day, share):
    campaign = {
        "budget": Decimal(1000),
        "start_date": date(2026, 1, 1),
        "end_date": date(2026, 1, 11),
    }
    flight_days_df = planning.explode_flight_days(
        table(spark, "dim_campaign", [campaign]),
        campaigns.PLANNING_CALENDAR,
        count_last_day,
    )
    assert (
        collect_sorted_rows(flight_days_df, "daily_budget_allocation")
        == [(Decimal(share),)] * 11
    )


def test_invalid_targets_report_specific_validation_errors(spark):
    lines = [
        "header",
        "a,2026-01,1.5",
        "end of report",
        ",2026-01,1",
        "a,2026-13,1",
        "a,2026-01,n/a",
        " ",
    ]
    errors = collect_sorted_rows(
        targets.read_targets(
            create_stage_lines_df(spark, "targets", {"plan.csv": lines})
        ),
        "line_no",
        "fault",
    )
    assert errors == [
        (2, None),
        (3, "not exactly three fields"),
        (4, "no client name"),
        (5, "the month is not YYYY-MM"),
        (6, "the target is not an amount"),
    ]


def test_every_target_line_is_either_joined_or_quarantined(spark, odd_dir, tmp_path):
    joined_rows = collect_sorted_rows(
        campaigns.uploaded_targets_join(spark, odd_dir, output_dir=str(tmp_path)),
        "file_path",
        "line_no",
    )
    lines = [
        row
        for row in read_input_rows(odd_dir, "stage_lines")
        if row["folder"] == "targets"
    ]
    expected = [
        (row["file_path"], row["line_no"])
        for row in lines
        if row["line_no"] > 1 and row["line_text"]
    ]
    assert sorted(
        joined_rows + stored(spark, tmp_path / "quarantine", "file_path", "line_no")
    ) == sorted(expected)


def test_ratio_metrics_are_computed_as_ratio_of_sums(spark):
    amounts = [(10, 50), (90, 90)]
    defaults = {"perf_date": TODAY, "impressions": 9, "clicks": 0}
    rows = [
        defaults | {"spend": spend, "revenue": revenue} for spend, revenue in amounts
    ]
    result_df = MODEL.query(
        table(spark, "fact_daily_performance", rows), [], ["ROAS", "CTR", "CPC"]
    )
    assert collect_sorted_rows(result_df) == [(1.4, 0.0, None)]


def test_synonyms_resolve_to_canonical_names(star_tables):
    joined_df = mart.join_dimensions(*star_tables)
    by_synonym_df = MODEL.query(
        joined_df,
        ["Industry", "quarter"],
        ["ad spend", "pacing"],
        ["running", "this year"],
    )
    by_name_df = MODEL.query(
        joined_df,
        ["vertical", "perf_quarter"],
        ["m_spend", "m_budget_utilization_pct"],
        ["active", "this_year"],
    )
    assert by_synonym_df.columns == by_name_df.columns and collect_sorted_rows(
        by_synonym_df
    ) == collect_sorted_rows(by_name_df)


@pytest.mark.parametrize(
    "request_",
    [
        (["color"], ["m_spend"]),
        ([], ["spend"]),
        ([], ["m_budget_allocation"]),
        ([], ["m_spend"], ["new"]),
    ],
)
def test_rejects_unknown_raw_and_private_names(star_tables, request_):
    with pytest.raises(UnknownNameError):
        MODEL.query(mart.join_dimensions(*star_tables), *request_)


@pytest.mark.parametrize(
    "grains",
    [
        {"all": []},
        {"all": [], "a": ["status", "year"], "same": ["year", "status"], "b": ["day"]},
    ],
)
def test_every_grain_sums_to_grand_total(star_tables, grains):
    joined_df = mart.join_dimensions(*star_tables)
    totals_df = (
        MODEL.query_grains(joined_df, grains, ["m_spend"], ["all_dates"])
        .groupBy("grain")
        .sum("m_spend")
    )
    assert dict(collect_sorted_rows(totals_df)) == dict.fromkeys(
        grains, joined_df.agg(F.sum("spend")).first()[0]
    )
