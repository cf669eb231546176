"""Test plans against hand-calculated results, covering boundaries, ties and nulls. All data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyward.plans import all_plans
from tallyward.plans.defaults import NOW, TODAY
from tallyward.sources.tables import SCHEMAS
from tests.support import arrow_table, assert_same_rows, collect_sorted_rows

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
JUNE = datetime(2026, 6, 1)
WAREHOUSE_CHARGE = {
    "account_name": "A",
    "service_type": "WAREHOUSE_METERING",
    "credits_used_compute": 0,
}


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def make_stage_lines(folder: str, *lines: str) -> list[dict]:
    return rows(
        "line_no line_text",
        *enumerate(lines, 1),
        folder=folder,
        file_path=folder,
        landed_at=NOW,
    )


def make_role_grants(*grants: tuple) -> list[dict]:
    """Build role grant rows from `(grantee, role)` pairs. Lowercase grantees are treated as users."""
    typed_grants = (
        (grantee, role, "USER" if grantee.islower() else "ROLE")
        for grantee, role in grants
    )
    return rows(
        "grantee_name granted_role granted_to",
        *typed_grants,
        privilege="USAGE",
        granted_on="ROLE",
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on the given tables, with all others empty, and return the named columns."""

    def run_plan(
        plan_name: str, columns: str = "", **tables: list[dict]
    ) -> list[tuple]:
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, tables.get(name, [])), tmp_path / f"{name}.parquet"
            )
        return collect_sorted_rows(
            all_plans()[plan_name](spark, str(tmp_path)), *columns.split()
        )

    return run_plan


def test_roas_is_ratio_of_sums_rounded_half_away_from_zero(run):
    facts = rows(
        "channel_name perf_date spend revenue",
        ("Up", date(2026, 1, 1), 199, 0),
        ("Up", TODAY, 1, 201),
        ("Up", date(2025, 12, 31), 5, 5),
        ("Down", TODAY, -200, 201),
        ("Free", TODAY, 0, 9),
        ("Later", TODAY + DAY, 1, 1),
    )
    assert run("roas_by_channel", fact_daily_performance=facts) == [
        ("Down", -1.01),
        ("Free", None),
        ("Up", 1.01),
    ]


def test_budget_and_click_thresholds_are_exclusive(run):
    budgets = [(1, "At", 100), (2, "Over", 100), (3, "None", 0)]
    performance = [(1, 100, 1000), (2, Decimal("100.05"), 1001), (3, 1, 0)]
    tables = {
        "dim_client": rows("client_id client_name", (1, "Acme")),
        "dim_campaign": rows(
            "campaign_id campaign_name budget", *budgets, status="Active"
        ),
        "fact_daily_performance": rows(
            "campaign_id spend clicks",
            *performance,
            client_id=1,
            channel_name="Audio",
            perf_date=TODAY,
            conversions=10,
        ),
    }
    over_budget = run(
        "over_budget_campaigns", "campaign_name budget_utilization_pct", **tables
    )
    assert over_budget == [("None", None), ("Over", 100.1)]
    assert run("bottom_campaigns_by_cvr", "campaign_name cvr_pct", **tables) == [
        ("Over", 1.0)
    ]


def test_prior_period_is_null_when_previous_month_has_no_data(run):
    monthly_spend = [
        (date(2026, month, 28), spend) for month, spend in ((1, 8), (2, 9), (4, 5))
    ]
    facts = rows("perf_date spend", *monthly_spend, client_id=1, revenue=0)
    actual = run(
        "metric_period_compare",
        "grain spend prior_spend spend_change_pct",
        fact_daily_performance=facts,
    )
    assert actual == [
        ("month", 5, None, None),
        ("month", 8, None, None),
        ("month", 9, 8, 12.5),
        ("quarter", 5, 17, -70.6),
        ("quarter", 17, None, None),
        ("year", 22, None, None),
    ]


def test_cloud_allowance_is_daily_and_new_services_have_null_change_pct(run):
    charges = rows(
        "service_type start_time credits_used credits_used_compute credits_used_cloud_services",
        ("WAREHOUSE_METERING", JUNE - TICK, 105, 100, 5),
        ("WAREHOUSE_METERING", JUNE, 100, 100, None),
        ("WAREHOUSE_METERING", JUNE + HOUR, 30, 0, 30),
        ("NEW", NOW, 1, 0, 1),
        ("STOPPED", datetime(2026, 5, 1), 7, 7, None),
        account_name="A",
    )
    assert run("cost_month_over_month", metering_history=charges) == [
        ("NEW", 1, 0, 1, None),
        ("STOPPED", 0, 7, -7, -100),
        ("WAREHOUSE_METERING", 120, 100, 20, 20),
    ]


def test_cost_change_is_split_into_volume_and_unit_cost_effects(run):
    period_start = datetime(2026, 6, 5)
    charges = rows(
        "warehouse_name query_id query_start_time credits_used",
        *(
            ("W", query, period_start - TICK, credits)
            for query, credits in (("a", 4), ("a", 2), ("b", 2), ("c", 2))
        ),
        ("W", "d", period_start, 9),
        ("W", None, period_start, 50),
        ("New", "e", NOW, 3),
        ("Old", "f", datetime(2026, 5, 22) - TICK, 3),
    )
    expected = [("New", 0, 1, 0, 3, 3, 0), ("W", 3, 1, 10, 9, -6.6667, 5.6667)]
    assert run("cost_volume_vs_unit", metering_history=charges) == expected


def test_unattributed_charges_are_grouped_under_null_role(run):
    charges = [("a", 1), ("a", 2), ("no role", 1), ("unknown", 2), (None, 2)]
    actual = run(
        "credit_chargeback_by_role",
        metering_history=rows(
            "query_id credits_used", *charges, start_time=JUNE, **WAREHOUSE_CHARGE
        ),
        query_history=rows(
            "query_id role_name",
            ("a", "R"),
            ("a", "R"),
            ("no role", None),
            start_time=JUNE - 99 * DAY,
        ),
    )
    assert actual == [("A", None, 5, 2, 62.5), ("A", "R", 3, 1, 37.5)]


def test_runaway_queries_sum_same_timestamp_charges_before_checking_cap(run):
    usage = [
        ("over", 0, 20),
        ("over", 1, 1),
        ("over", 2, -5),
        ("tied", 0, 25),
        ("tied", 0, -5),
    ]
    charges = rows(
        "query_id start_time credits_used",
        *((query, JUNE + n * HOUR, used) for query, n, used in usage),
    )
    assert run("runaway_queries", metering_history=charges) == [
        ("over", None, JUNE + HOUR, 21, 16)
    ]


def test_queue_time_is_split_across_overlapping_intervals_and_hours(run):
    week_start = datetime(2026, 6, 11)
    waits = [
        ("early", week_start - 3 * DAY, 3 * DAY + 6 * MINUTE),
        ("across", week_start + 59 * MINUTE, 4 * MINUTE),
    ]
    waits = [
        (query, start, wait // timedelta(milliseconds=1))
        for query, start, wait in waits
    ]
    queries = rows(
        "query_id start_time queued_overload_time", *waits, *waits, warehouse_name="W"
    )
    expected = [("W", week_start, 7 / 60, 1.0), ("W", week_start + HOUR, 3 / 60, 0.6)]
    assert_same_rows(run("queue_load_hourly", query_history=queries), expected)


def test_rolling_limit_includes_ties_and_excludes_usage_exactly_one_day_old(run):
    calls = [
        ("ana", "CLI", NOW - DAY, 15),
        ("ana", "CLI", NOW, 15),
        ("ana", "CLI", NOW, 5),
        ("ana", "WEB", NOW, 99),
    ]
    calls += [
        ("ana", "DESKTOP", NOW, None),
        ("ana", "API", NOW, 1),
        ("ANA", "CLI", NOW, 19),
    ]
    actual = run(
        "rolling_user_limit",
        "request_id credit_limit rolling_credits is_blocked",
        agent_requests=rows(
            "request_id user_name surface start_time token_credits",
            *((n, *call) for n, call in enumerate(calls)),
        ),
        account_users=rows(
            "user_name credit_limits", ("ana", {"web": -1, "desktop": 0})
        ),
    )
    expected_cli_rows = [(0, 20, 15, False), (1, 20, 20, True), (2, 20, 20, True)]
    assert actual == [
        *expected_cli_rows,
        (3, -1, 99, False),
        (4, 0, 0, True),
        (6, 20, 19, False),
    ]


def test_cache_discount_starts_at_1024_tokens(run):
    calls = rows(
        "user_name model_name tokens_granular",
        ("at", "quill-small", '{"input": 1000000, "output": 250000}'),
        ("cached", "quill-small", '{"cache_read_input": 1024, "input": "7"}'),
        ("uncached", "quill-small", '{"cache_read_input": 1023}'),
        ("unpriced", None, '{"input": 9000000}'),
        surface="API",
        start_time=NOW,
    )
    assert run(
        "token_spend_breaches",
        "user_name unpriced_requests spend_usd is_breach",
        agent_requests=calls,
    ) == [
        ("at", 0, 2, False),
        ("cached", 0, Decimal("0.0001024"), False),
        ("uncached", 0, Decimal("0.001023"), False),
        ("unpriced", 1, 0, False),
    ]


def test_transfer_spike_must_exceed_three_times_active_day_mean(run):
    transfers = [
        ("ana", 0, 900),
        ("ana", 1, 10),
        ("ana", 8, 31),
        ("bo", 1, 10),
        ("bo", 2, 0),
        ("bo", 3, 30),
    ]
    transfers = [
        (f"{user}{days}", user, JUNE + days * DAY, bytes_sent)
        for user, days, bytes_sent in transfers
    ]
    queries = rows(
        "query_id user_name start_time bytes_sent_over_the_network",
        *transfers,
        transfers[-1],
    )
    assert run("detect_transfer_spike", query_history=queries) == [
        ("ana", date(2026, 6, 9), 31, 1, 10)
    ]


def test_unexpected_role_detection_includes_start_of_trailing_week(run):
    week_start = datetime(2026, 6, 11)
    uses = [
        ("a", "ana", "OLD", week_start - TICK),
        ("b", "ana", "OLD", NOW),
        ("c", "ana", "NEW", week_start),
    ]
    uses += [("d", "bo", "OLD", NOW)]
    actual = run(
        "detect_unexpected_role",
        query_history=rows("query_id user_name role_name start_time", *uses, uses[2]),
    )
    assert actual == [("ana", "NEW", week_start, 1, False), ("bo", "OLD", NOW, 1, True)]


def test_impossible_travel_compares_successful_logins_geolocated_by_longest_prefix(run):
    ip_locations = make_stage_lines(
        "ip_locations", "header", "10.0.0.0/8,0,0", "10.1.0.0/16,0,9"
    )
    attempts = [
        (0, "10.0.0.1", "YES"),
        (1, "11.0.0.1", "YES"),
        (2, "10.1.0.1", "NO"),
        (60, "10.1.0.1", "YES"),
    ]
    attempts = [
        (minutes, NOW + minutes * MINUTE, *rest)
        for minutes, *rest in [*attempts, (127, "10.2.0.1", "YES")]
    ]
    logins = rows(
        "event_id event_timestamp client_ip is_success", *attempts, user_name="ana"
    )
    columns = "event_id previous_event_id distance_km"
    actual = run(
        "detect_impossible_travel",
        columns,
        login_history=logins,
        stage_lines=ip_locations,
    )
    assert actual == [(60, 0, pytest.approx(1000.754, abs=0.001))]


def test_user_ip_allowlist_overrides_account_allowlist(run):
    attempts = [
        ("ana", "192.0.2.255"),
        ("ana", "10.0.0.1"),
        ("bo", "10.255.255.255"),
        (None, "11.0.0.0"),
        ("bo", None),
    ]
    actual = run(
        "network_policy_audit",
        "event_id policy_level violation",
        login_history=rows(
            "event_id user_name client_ip",
            *((n, *attempt) for n, attempt in enumerate(attempts)),
        ),
        account_users=rows(
            "user_name allowed_ip_list",
            ("ana", ["192.0.2.77/24", "10.0.0.0/33"]),
            ("bo", []),
        ),
    )
    assert actual == [
        (1, "USER", "OUTSIDE_RANGES"),
        (3, "ACCOUNT", "OUTSIDE_RANGES"),
        (4, "ACCOUNT", "NOT_IPV4"),
    ]


def test_export_misses_rows_when_first_eligible_run_is_over_three_hours_later(run):
    logins = rows(
        "event_id visible_at",
        (1, NOW + 3 * HOUR),
        (2, NOW + 3 * HOUR + TICK),
        event_timestamp=NOW,
    )
    assert run("export_gap_audit", login_history=logins * 2) == [
        ("login_history", TODAY, 2, 1, 210)
    ]


def test_recent_queries_exclude_window_start_and_break_ties_by_id(run):
    starts = [
        ("edge", NOW - 10 * MINUTE),
        ("b", NOW),
        ("a", NOW),
        ("a", NOW),
        ("c", NOW - MINUTE),
        ("d", NOW + TICK),
    ]
    queries = rows("query_id start_time", *starts, user_name="ana")
    assert run(
        "user_recent_queries", "query_id recency_rank", query_history=queries
    ) == [("a", 1), ("b", 2), ("c", 3)]


def test_purchase_is_attributed_to_last_strictly_earlier_touch_within_a_week(run):
    events = rows(
        "event_id user_id event_type ts",
        *((user, user, "purchase", NOW) for user in (1, 2, 3)),
        (10, 1, "view", NOW - 7 * DAY),
        (11, 1, "click", NOW),
        (20, 2, "click", NOW - 7 * DAY - TICK),
        *(
            (event, 3, event_type, NOW - HOUR)
            for event, event_type in ((30, "click"), (31, "view"), (31, "click"))
        ),
    )
    actual = run(
        "conversion_attribution", "conversion_id touch_id touch_type", events=events
    )
    assert actual == [(1, 10, "view"), (2, None, None), (3, 31, "click")]


def test_function_entitlement_requires_privilege_and_role_not_granted_via_public(run):
    role_grants = make_role_grants(
        ("PUBLIC", "AI_FULL_USER"), ("ana", "TEAM"), ("TEAM", "AI_FUNCTIONS_USER")
    )
    privileges = rows(
        "grantee_name privilege granted_on object_name",
        ("PUBLIC", "USE AI FUNCTIONS", "ACCOUNT", None),
        *(
            ("TEAM", f"USE AI FUNCTION {name}", "ACCOUNT", None)
            for name in ("AI_AGG", "AI_EXTRACT")
        ),
        *(
            (role, "USAGE", "MODEL", model)
            for role, model in (("TEAM", "b"), ("PUBLIC", "a"), ("TEAM", None))
        ),
        granted_to="ROLE",
    )
    actual = run(
        "function_entitlements",
        role_grants=role_grants + privileges,
        account_users=rows("user_name", ("ana",)),
    )
    assert actual == [
        ("ana", "AI_AGG", True, False, False, "a,b"),
        ("ana", "AI_CLASSIFY", False, True, False, "a,b"),
        ("ana", "AI_COMPLETE", False, True, False, "a,b"),
        ("ana", "AI_EXTRACT", True, True, True, "a,b"),
    ]


def test_row_access_deduplicates_queries_and_ignores_public_role(run):
    queries = [
        ("ana", "SUB", 1),
        ("ana", None, 10),
        ("bo", "TEAM", 100),
        ("bo", "PUBLIC", 1000),
        (None, "SUB", None),
    ]
    actual = run(
        "row_access_per_person",
        account_users=rows("user_name default_role", ("ana", None), ("bo", "SUB")),
        role_grants=make_role_grants(
            ("ana", "TEAM"),
            ("ana", "SUB"),
            ("TEAM", "SUB"),
            ("SUB", "TEAM"),
            ("SUB", "PUBLIC"),
        ),
        query_history=rows(
            "query_id user_name role_name total_elapsed_time",
            *((str(row), *row) for row in queries * 2),
            start_time=NOW,
        ),
    )
    assert actual == [("ana", TODAY, 4, 2, 111), ("bo", TODAY, 2, 2, 1100)]


def test_agent_exposure_includes_privileges_inherited_by_caller_role(run):
    table_grants = [
        ("BASE", "SELECT", "d.s.t"),
        ("PUBLIC", "OWNERSHIP", "D.S.U"),
        ("TEAM", "INSERT", "D.S.V"),
    ]
    privileges = rows(
        "grantee_name privilege object_name",
        *table_grants,
        granted_to="ROLE",
        granted_on="TABLE",
    )
    reads = [("a", "ana"), ("a", "ana"), ("b", "bo")]
    actual = run(
        "agent_exposure_audit",
        account_users=rows("user_name default_role", ("ana", "TEAM"), ("bo", None)),
        role_grants=make_role_grants(("TEAM", "BASE")) + privileges,
        access_history=rows(
            "query_id user_name",
            *reads,
            base_objects_accessed=[{"object_name": "D.s.T"}] * 2,
        ),
        stage_lines=make_stage_lines(
            "column_tags",
            "header",
            "d.s.t,mail,PII",
            "D.S.T,MAIL,PII",
            "D.S.U,PAY,FINANCIAL",
        )
        + make_stage_lines(
            "metric_definitions", '{"object_name": "d.s.u"}', '{"object_name": "D.S.T"'
        ),
    )
    assert actual == [("TEAM", "D.S.T", False, 1, 1), ("TEAM", "D.S.U", True, 0, 0)]


def test_definition_conflicts_ignore_case_and_whitespace(run):
    metrics = [
        ("b", "Net  Sales", "A - B"),
        ("a", "net sales ", "a-b"),
        ("a", "net sales", "a"),
        ("a", "cost", "c"),
    ]
    lines = (
        f'{{"team": "{team}", "metric": "{name}", "expression": "{formula}"}}'
        for team, name, formula in metrics
    )
    actual = run(
        "definition_conflicts",
        stage_lines=make_stage_lines("metric_definitions", *lines),
    )
    assert actual == [("net sales", "a", 2, 1, "a"), ("net sales", "a-b", 2, 2, "a")]


def test_cost_by_user_counts_distinct_successful_queries_in_current_month(run):
    queries = rows(
        "query_id user_name warehouse_name execution_status start_time total_elapsed_time credits_used_cloud_services",
        ("a", "ANA", "W", "SUCCESS", JUNE, 17_500, 1),
        ("a", "ANA", "W", "SUCCESS", JUNE, 17_500, 1),
        ("b", "ANA", "W", "SUCCESS", NOW + 6 * HOUR - TICK, 1000, None),
        ("c", "ANA", "W", "SUCCESS", JUNE - TICK, 9, 9),
        ("d", "ANA", "W", "FAIL", JUNE, 9, 9),
        ("e", "ANA", None, "SUCCESS", JUNE, 9, 9),
        ("f", None, "W", "SUCCESS", JUNE, None, None),
    )
    expected = [
        (None, "W", 1, None, None, None, None),
        ("ANA", "W", 2, 19, 0.01, 1, 9.25),
    ]
    assert run("cost_by_user", query_history=queries) == expected


def test_oauth_logins_match_on_client_application_or_authentication_factor(run):
    logins = rows(
        "event_id event_timestamp client_application_id first_authentication_factor",
        (1, NOW - HOUR, "emPOWERed", None),
        (2, NOW, None, "OAUTH_ACCESS_TOKEN"),
        (2, NOW, None, "OAUTH_ACCESS_TOKEN"),
        (3, NOW, "notebook", "oauth_access_token"),
        (4, NOW - HOUR - TICK, "power", None),
        (5, NOW + TICK, "power", None),
    )
    assert run("oauth_logins", "event_id", login_history=logins) == [(1,), (2,)]


def test_external_engine_access_returns_latest_twenty_with_distinct_objects(run):
    objects = [{"object_name": name} for name in ("b", "B", None, "b")]
    tied = ((f"q{n:02}", NOW, "EXTERNAL_ENGINE") for n in (0, *range(25)))
    excluded = ("newer", NOW + TICK, "NATIVE"), ("a", NOW - TICK, "EXTERNAL_ENGINE")
    accesses = rows(
        "query_id query_start_time access_source",
        *tied,
        *excluded,
        direct_objects_accessed=objects,
    )
    actual = run(
        "external_engine_access",
        "query_id direct_objects base_objects",
        access_history=accesses,
    )
    assert actual == [(f"q{n:02}", "B,b", "") for n in range(20)]


def test_relationships_use_first_alias_declaration_and_ignore_string_literals(run):
    queries = rows(
        "query_id user_name start_time query_text",
        (
            "1",
            "ANA",
            JUNE,
            "from d.s.b y\njoin\td.s.a AS x on y.k=x.id and x.id = y.k where 'x.n = y.n' = x.t",
        ),
        (
            "2",
            None,
            NOW,
            "FROM D.S.A p JOIN D.S.B q ON p.id = q.k AND p.day = q.day AND p.a = p.b JOIN D.S.C p",
        ),
        (
            "3",
            "ANA",
            JUNE,
            "from d.s.a c join d.s.a p on c.up = p.id join s.b q on q.k=c.id rejoin d.s.c r, r.k=c.k",
        ),
        query_type="SELECT",
        execution_status="SUCCESS",
    )
    assert run("model_relationships_from_sql", query_history=queries + queries[:1]) == [
        ("D.S.A", "DAY", "D.S.B", "DAY", 1, 0, NOW, False),
        ("D.S.A", "ID", "D.S.A", "UP", 1, 1, JUNE, True),
        ("D.S.A", "ID", "D.S.B", "K", 2, 1, NOW, True),
    ]
