"""All questions, answers and table names in these tests are synthetic."""

import itertools
from collections import Counter
from datetime import date, timedelta

import pandas as pd
import pytest

from tallyward.agents import answers, evaluation
from tallyward.campaigns.mart import join_dimensions
from tallyward.catalog import descriptions, popularity
from tallyward.metrics.definitions import build_campaign_model
from tallyward.operators.inference import BatchModel
from tallyward.plans import agents, catalog
from tallyward.plans.campaigns import CAMPAIGN_MART_BUILD_SQL
from tallyward.plans.defaults import NOW, TODAY
from tallyward.search.index import SearchIndex
from tallyward.sources.tables import create_small_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sort_rows,
    read_input_rows,
    collect_sorted_rows,
    run_sql,
    create_stage_lines_df,
    stored,
    table,
)


def test_weekly_user_estimates_are_exact_on_edge_case_data(spark, odd_dir):
    assert_matches_sql(
        catalog.asset_weekly_users_approx(spark, odd_dir),
        odd_dir,
        catalog.EXACT_WEEKLY_USERS_SQL,
    )


def test_weekly_user_estimates_are_within_tolerance_at_high_cardinality(spark):
    table_access = {"base_objects_accessed": [{"object_name": "T"}]}
    rows = [
        table_access
        | {"user_name": str(user), "query_start_time": NOW + timedelta(day)}
        for day in range(9)
        for user in range(day * 2000, day * 2000 + 4000)
    ]
    estimates = [
        users
        for _, _, users in collect_sorted_rows(
            popularity.estimate_rolling_users(table(spark, "access_history", rows))
        )
    ]
    assert estimates == pytest.approx(
        [4000 + 2000 * min(day, 6) for day in range(9)], rel=0.03
    )


def test_table_that_dominates_on_all_signals_ranks_higher(spark, odd_dir):
    ranked = collect_sorted_rows(catalog.rank_assets(spark, odd_dir))
    assert [row[:-1] for row in ranked] == collect_sorted_rows(
        run_sql(odd_dir, catalog.ASSET_SIGNALS_SQL)
    )
    for _, rows in itertools.groupby(ranked, lambda row: row[0]):
        by_rank = {row[-1]: (*row[2:5], row[5] or NOW.min) for row in rows}
        assert sorted(by_rank) == list(range(1, len(by_rank) + 1))
        for higher, lower in itertools.combinations(
            (by_rank[rank] for rank in sorted(by_rank)), 2
        ):
            assert higher == lower or any(a > b for a, b in zip(higher, lower))


def test_descriptions_summarize_usage_lineage_and_tags(spark):
    access = {
        "query_id": "q",
        "user_name": "ANA",
        "base_objects_accessed": [
            {"object_name": "d.s.t", "column_names": ["email", None]},
            None,
        ],
        "objects_modified": [
            {
                "object_name": "D.S.U",
                "column_name": "C",
                "source_columns": ["D.S.T.EMAIL"],
            }
        ],
    }
    uppercase_model = BatchModel(
        lambda: lambda batch: pd.DataFrame({"loud": batch["description"].str.upper()}),
        "loud string",
    )
    descriptions_df = descriptions.describe_assets(
        table(spark, "access_history", [access, access]),
        table(spark, "query_history", [{"query_id": "q", "role_name": "R"}]),
        create_stage_lines_df(
            spark, "column_tags", {"tags.csv": ["header", "D.S.T,EMAIL,PII"]}
        ),
        uppercase_model,
    )
    roles_text = "Roles that read it: 1, most often R."
    readers_text = f"Readers: 1, most often ANA. {roles_text}"
    expected = [
        "Column C of D.S.U. Sources: 1, chiefly D.S.T.EMAIL.",
        f"Column EMAIL of D.S.T. Tags: 1, such as PII. Feeds: 1, chiefly D.S.U.C. {roles_text}",
        f"Table D.S.T. Known columns: 1, most used EMAIL. Tags: 1, such as PII. Feeds: 1, chiefly D.S.U. {readers_text}",
        "Table D.S.U. Known columns: 1, most used C. Sources: 1, chiefly D.S.T.",
    ]
    assert collect_sorted_rows(descriptions_df, "description", "loud") == [
        (text, text.upper()) for text in expected
    ]


def test_description_reader_counts_match_sql_on_edge_case_data(spark, odd_dir):
    tables_df = catalog.catalog_descriptions(spark, odd_dir).where(
        "column_name IS NULL AND reader_count > 0"
    )
    expected = run_sql(odd_dir, catalog.ASSET_POPULARITY_SQL)
    assert collect_sorted_rows(
        tables_df, "object_name", "reader_count"
    ) == collect_sorted_rows(expected, "object_name", "user_count")


MAY = ("2026-05-01", "2026-05-31")
JUNE = ("2026-06-01", "2026-06-18")
A_YEAR = ("2025-06-18", "2026-06-18")
DISPLAY = "channel_name=Display"
PAID_SEARCH = "channel_name=Paid Search"
# Expected rows per question: (metric, period start, period end, selection, breakdown value, metric value).
METRIC_CASES = {
    "List cost per click per channel in May.": [
        ("m_cpc", *MAY, None, "Display", 2.5),
        ("m_cpc", *MAY, None, "Paid Search", None),
    ],
    "Spend in May 2025": [("m_spend", "2025-05-01", "2025-05-31", None, None, 700)],
    "spend last quarter, in Q1": [
        ("m_spend", "2026-01-01", "2026-03-31", None, None, 200)
    ],
    "Social Media spend": [
        ("m_spend", *A_YEAR, "channel_name=Social Media", None, None)
    ],
    "Spend yesterday?": [("m_spend", "2026-06-17", "2026-06-17", None, None, None)],
    "Display and Paid Search spend and clicks in May": [
        ("m_clicks", *MAY, DISPLAY, None, 4),
        ("m_clicks", *MAY, PAID_SEARCH, None, 0),
        ("m_spend", *MAY, DISPLAY, None, 10),
        ("m_spend", *MAY, PAID_SEARCH, None, 30),
    ],
    "Total spend this month vs. last month": [
        ("m_spend", *MAY, None, None, 40),
        ("m_spend", *JUNE, None, None, 5),
    ],
    "ACME ltd: spend, and the brief?": [
        ("m_spend", *A_YEAR, "client_name=Acme, Ltd", None, 35)
    ],
    "Display spend for Acme and the notes about spring": [
        ("m_spend", *A_YEAR, f"{DISPLAY}; client_name=Acme", None, 210)
    ],
    "How has Display spend trended by quarter?": [
        ("m_spend", *A_YEAR, DISPLAY, "2026-01-01", 200),
        ("m_spend", *A_YEAR, DISPLAY, "2026-04-01", 10),
    ],
    "Spend by client and channel this month": [
        ("m_spend", *JUNE, None, "Paid Search; Acme, Ltd", 5)
    ],
    "Which channel has the highest spend this month?": [
        ("m_spend", *JUNE, None, "Paid Search", 5)
    ],
    "Which clients are pacing badly?": [
        ("m_budget_utilization_pct", *A_YEAR, "status=Active", None, None)
    ],
    "What was spend regarding Display last month?": [
        ("m_spend", *MAY, DISPLAY, None, 10)
    ],
    "Tell me about spend last month": [("m_spend", *MAY, None, None, 40)],
    "Show the notes about loyalty and the spend in May": [
        ("m_spend", *MAY, None, None, 40)
    ],
    "Spend in May and the strategy behind Display": [
        ("m_spend", *MAY, None, None, 40),
        ("m_spend", *MAY, DISPLAY, None, 10),
    ],
}
# Expected rows per question: (qualifier, rank, breakdown value, metric value).
RANKING_CASES = {
    "Top 1 clients by spend this year": [("highest 1", 1, "Acme", 210)],
    "The 2 lowest days by spend this year": [
        ("lowest 2", 1, "2026-06-18", 5),
        ("lowest 2", 2, "2026-05-31", 10),
    ],
    "Which channel has the best CPC?": [
        ("best", 1, "Paid Search", 35),
        ("best", 2, "Display", 52.5),
    ],
    "Bottom 5 channels by CPC in May": [
        ("lowest 5", 1, "Display", 2.5),
        ("lowest 5", 2, "Paid Search", None),
    ],
    "Which clients have spend over budget?": [("over budget", None, "Acme", 210)],
    "Which clients are under budget and completed?": [
        ("under budget", None, "Acme, Ltd", 87.5)
    ],
}
# Expected result per question: (route, unresolved terms, retrieved document titles).
ROUTING_CASES = {
    "Spend in May 2025": ("METRICS", None, []),
    "ACME ltd: spend, and the brief?": ("BOTH", None, ["Second"]),
    "loyalty": ("DOCUMENTS", None, ["Second"]),
    "Which brief mentions spend?": ("DOCUMENTS", None, ["First"]),
    "???": ("DOCUMENTS", None, []),
    "loyalty cost": ("UNRESOLVED", "loyalty", ["Second"]),
    "What was spend regarding podcasts?": ("UNRESOLVED", "podcasts", []),
    "Top 500 clients by clicks": ("UNRESOLVED", "500", []),
    "Clicks for Acne": ("UNRESOLVED", "acne", []),
    "CTR without Display by weekday": ("UNRESOLVED", "without weekday", []),
    "Highest revenue in May 2031": ("UNRESOLVED", "highest 2031", []),
}


@pytest.fixture(scope="module")
def answered(spark) -> dict[str, list[dict]]:
    client_rows = [
        {"client_id": 1, "client_name": "Acme"},
        {"client_id": 2, "client_name": "Acme, Ltd"},
    ]
    clients_df = table(spark, "dim_client", client_rows)
    fact_rows = [
        (1, "Display", date(2025, 5, 2), 700, 0),
        (1, "Display", date(2026, 3, 31), 200, 0),
        (1, "Display", date(2026, 5, 31), 10, 4),
        (2, "Paid Search", date(2026, 5, 1), 30, 0),
        (2, "Paid Search", TODAY, 5, 1),
    ]
    columns = ("client_id", "channel_name", "perf_date", "spend", "clicks")
    defaults = {"campaign_id": 1, "daily_budget_allocation": 20}
    facts_df = table(
        spark,
        "fact_daily_performance",
        [dict(zip(columns, row)) | defaults for row in fact_rows],
    )
    joined_df = join_dimensions(
        facts_df,
        table(spark, "dim_campaign", [{"campaign_id": 1, "status": "Completed"}]),
        clients_df,
    )
    documents = [
        (1, "Acme", "First", "spend brief"),
        (2, "Acme, Ltd", "Second", "the brief on loyalty"),
    ]
    corpus_df = create_small_df(
        spark,
        documents,
        "doc_id bigint, client_name string, title string, content_text string",
    )
    questions = [*(METRIC_CASES | RANKING_CASES | ROUTING_CASES), None]
    requests_df = table(
        spark,
        "agent_requests",
        [{"request_id": n, "question": text} for n, text in enumerate(questions)],
    )
    index = SearchIndex.build(corpus_df, ["title", "client_name"])
    answer_rows = (
        answers.answer_questions(
            requests_df,
            build_campaign_model(TODAY),
            joined_df,
            clients_df,
            index,
            TODAY,
        )
        .toArrow()
        .to_pylist()
    )
    return {
        text: [row for row in answer_rows if row["request_id"] == request_id]
        for request_id, text in enumerate(questions)
    }


@pytest.mark.parametrize("question", METRIC_CASES)
def test_answer_includes_all_requested_metrics(answered, question):
    metric_rows = [
        (row["metric"], str(row["period_start"]), str(row["period_end"]))
        + (row["selection"], row["breakdown_value"], row["metric_value"])
        for row in answered[question]
        if row["metric"]
    ]
    assert sort_rows(metric_rows) == METRIC_CASES[question]


@pytest.mark.parametrize("question", RANKING_CASES)
def test_breakdown_applies_requested_ranking_limit_and_filter(answered, question):
    columns = ("qualifier", "figure_rank", "breakdown_value", "metric_value")
    assert (
        sort_rows(
            tuple(row[column] for column in columns) for row in answered[question]
        )
        == RANKING_CASES[question]
    )


@pytest.mark.parametrize("question", ROUTING_CASES)
def test_routes_questions_and_returns_metrics_only_when_resolved(answered, question):
    route, unresolved, titles = ROUTING_CASES[question]
    rows = answered[question]
    assert {(row["route"], row["unresolved"]) for row in rows} == {(route, unresolved)}
    assert [row["title"] for row in rows if row["title"]] == titles
    assert any(row["metric"] for row in rows) == (route in ("METRICS", "BOTH"))
    assert not answered[None]


def test_routing_ignores_case_whitespace_and_punctuation(spark, odd_dir):
    routes = dict(
        collect_sorted_rows(
            agents.business_question_answers(spark, odd_dir), "question_id", "route"
        )
    )
    assert {
        (row["question"], routes.get(row["question_id"]))
        for row in read_input_rows(odd_dir, "business_questions")
    } == {
        ("Spend per channel in May?", "METRICS"),
        (" SPEND  per channel, in may", "METRICS"),
        ("Clicks in euros", "UNRESOLVED"),
        ("the brief", "DOCUMENTS"),
        ("", "DOCUMENTS"),
        (None, None),
    }


def test_answers_cover_all_questions_and_match_sql_on_edge_case_data(spark, odd_dir):
    actual = agents.agent_question_answers(spark, odd_dir).toArrow()
    questions = {
        row["request_id"]: row["question"]
        for row in read_input_rows(odd_dir, "agent_requests")
    }
    assert set(collect_sorted_rows(actual, "request_id")) == {
        (request_id,) for request_id in questions if questions[request_id] is not None
    }

    facts = run_sql(odd_dir, CAMPAIGN_MART_BUILD_SQL)
    may_spend = Counter()
    for month, channel, spend in collect_sorted_rows(
        facts, "perf_month", "channel_name", "spend"
    ):
        if month == date(2026, 5, 1):
            may_spend[channel] += spend
    request_ids = [
        request_id
        for request_id in questions
        if questions[request_id] == "Spend per channel in May?"
    ]
    metric_rows = [
        row
        for row in collect_sorted_rows(
            actual, "request_id", "breakdown_value", "metric_value"
        )
        if row[0] in request_ids
    ]
    assert metric_rows
    assert_same_rows(
        metric_rows,
        [
            (n, channel, float(spend))
            for n in request_ids
            for channel, spend in may_spend.items()
        ],
    )


def test_evaluation_reports_skipped_lines_and_answers_without_rubric(spark):
    ground_truth_df = create_stage_lines_df(
        spark, "eval_truth", {"a": [{"question_id": "q"}, "{"]}
    )
    run_lines = [
        {"run": "r"},
        {"question_id": "q"},
        {"run": "r", "question_id": "new"},
        " ",
    ]
    runs_df = create_stage_lines_df(spark, "eval_runs", {"a": run_lines})
    recordings = evaluation.Recordings.read(ground_truth_df.union(runs_df))
    skipped = collect_sorted_rows(recordings.skipped_lines(), "line_no", "reason")
    assert skipped == [(1, "no question_id"), (2, "no run"), (2, "not one JSON object")]
    assert collect_sorted_rows(recordings.answers_without_rubric()) == [("r", "new")]


def test_eval_comparison_writes_changed_questions(spark, data_root, tmp_path):
    runs_df = agents.compare_eval_runs(
        spark, str(data_root / "sf0.01"), output_dir=str(tmp_path)
    )
    changes = stored(spark, tmp_path / "changed_questions", "run_name", "change")
    assert changes
    for run, improved, regressed in collect_sorted_rows(
        runs_df, "run_name", "improved", "regressed"
    ):
        assert (
            changes.count((run, "IMPROVED")),
            changes.count((run, "REGRESSED")),
        ) == (improved, regressed)
