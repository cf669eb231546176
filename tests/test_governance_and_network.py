"""All names and addresses in these tests are synthetic."""

import itertools

import pytest
from pyspark.sql import functions as F

from tallyward.governance import policies, provisioning, roles, sharing
from tallyward.network import allowlists
from tallyward.plans import governance, network
from tallyward.sources.tables import create_small_df
from tests.support import collect_sorted_rows, create_stage_lines_df, stored, table


def role_grants(spark, *grants: tuple):
    """Create grants from `(grantee, role)` or `(grantee, privilege, object_type, object)`; lowercase grantees are users."""
    columns_by_length = {
        2: ("grantee_name", "granted_role"),
        4: ("grantee_name", "privilege", "granted_on", "object_name"),
    }
    rows = [dict(zip(columns_by_length[len(grant)], grant)) for grant in grants]
    grantee_types = (
        {"granted_to": "USER" if row["grantee_name"].islower() else "ROLE"}
        for row in rows
    )
    return table(
        spark,
        "role_grants",
        [row | grantee_type for row, grantee_type in zip(rows, grantee_types)],
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_publish_applies_row_and_masking_policies_per_consumer(
    spark, tmp_path, file_format
):
    rows = [
        ("AMER", "ana@client.example"),
        ("EMEA", "bo@client.example"),
        (None, "abc"),
    ]
    source_df = create_small_df(spark, rows, "data_region string, contact_email string")
    policy = policies.TablePolicy(
        policies.REGION_ROW_POLICY, {"contact_email": policies.EMAIL_MASK}
    )
    for active_policy in (policies.TablePolicy(), policy, policy):
        published_df = sharing.publish(
            source_df,
            active_policy,
            governance.CONSUMER_ROLES,
            str(tmp_path),
            file_format,
        )
    assert published_df.count() == 5
    for role, expected in {
        "AMER_ANALYST": [("AMER", "***@client.example")],
        "APAC_ANALYST": [],
    }.items():
        assert (
            collect_sorted_rows(
                spark.read.load(
                    str(tmp_path / role), file_format, recursiveFileLookup=True
                )
            )
            == expected
        )


def test_filters_rows_by_user_entitlements(spark):
    metrics_df = create_small_df(
        spark, [("AMER", 1), ("EMEA", 2), (None, 3)], "region string, value int"
    )
    entitlement_rows = [("ANA", "AMER"), ("ANA", "AMER"), ("ANA", None), ("BO", "EMEA")]
    entitlements_df = create_small_df(
        spark, entitlement_rows, "user_name string, region string"
    )
    assert collect_sorted_rows(
        policies.filter_by_entitlements(metrics_df, entitlements_df, "region", "ANA")
    ) == [("AMER", 1)]
    assert policies.filter_by_entitlements(
        metrics_df, entitlements_df, "region", "ana"
    ).isEmpty()


@pytest.mark.parametrize(
    ("by", "metric"),
    [
        ("client_id", "total_spend"),
        ("CAMPAIGN_ID % 2", "total_spend"),
        ("channel_name", "max(perf_id)"),
        ("channel_name", "max(struct(*))"),
        ("channel_name", "collect_list(spend)"),
        ("channel_name", "sum(if(client_id = 1, spend, 0))"),
        ("channel_name", "sum(if(perf_date = '2026-06-01', spend, 0))"),
    ],
)
def test_aggregation_policy_rejects_dimensions_and_metrics_outside_allowlist(
    spark, by, metric
):
    facts_df = table(spark, "fact_daily_performance", [])
    for convert in (str, F.expr):
        with pytest.raises(sharing.PolicyViolation):
            governance.BENCHMARK_POLICY.aggregate(facts_df, [by], [convert(metric)])


@pytest.mark.parametrize("by", [[], ["channel_name"]])
def test_aggregation_policy_requires_minimum_distinct_clients_per_group(spark, by):
    facts_df = table(
        spark,
        "fact_daily_performance",
        [{"client_id": client, "spend": 2} for client in (1, 1, 2, 3)],
    )
    aggregated_df = governance.BENCHMARK_POLICY.aggregate(facts_df, by, ["total_spend"])
    assert collect_sorted_rows(aggregated_df, "entity_count", "total_spend") == [(3, 8)]
    assert governance.BENCHMARK_POLICY.aggregate(
        facts_df.where("client_id < 3"), by, ["total_spend"]
    ).isEmpty()


def test_overlap_counts_distinct_people_and_suppresses_small_audiences(spark):
    exposures = [(1, device) for device in [*range(14), 0, 99, None]] + [
        (2, device) for device in range(8)
    ]
    overlap_df = sharing.compute_audience_overlap(
        create_small_df(spark, exposures, "campaign_id int, device_id int"),
        create_small_df(
            spark,
            [(device, device // 2) for device in range(20)] * 2,
            "device_id int, person_id int",
        ),
        create_small_df(
            spark, [(person,) for person in (0, 0, 1, 2, 3, 4, None)], "person_id int"
        ),
    )
    assert collect_sorted_rows(overlap_df) == [(1, 7, 5, 5 / 7)]


def test_revoke_impact_excludes_roles_reachable_through_other_grants(spark):
    users_df = table(
        spark, "account_users", [{"user_name": "ana"}, {"user_name": "bo"}]
    )
    grants_df = role_grants(
        spark,
        ("ana", "CHAT"),
        ("bo", "CHAT"),
        ("CHAT", "READ"),
        ("READ", "READ"),
        ("bo", "READ"),
    )
    requests_df = table(spark, "agent_requests", [{"user_name": "bo"}] * 2)
    impact_df = roles.assess_revoke_impact(
        users_df, grants_df, requests_df, F.col("granted_role") == "CHAT"
    )
    assert collect_sorted_rows(impact_df) == [
        ("ana", "CHAT", 0),
        ("ana", "READ", 0),
        ("bo", "CHAT", 2),
    ]


def test_agent_access_combines_public_and_default_role_privileges(spark):
    grants, expected = [("TEAM", "BASE")], []
    for index, grantees in enumerate(
        itertools.product(["PUBLIC", "BASE", "OTHER"], repeat=3)
    ):
        agent = f"D{index}.S.A"
        objects = [
            ("DATABASE", f"D{index}"),
            ("SCHEMA", f"D{index}.S"),
            ("AGENT", agent),
        ]
        grants += [
            ("PUBLIC", "LISTED", "AGENT", agent),
            *((grantee, "USAGE", *obj) for grantee, obj in zip(grantees, objects)),
        ]
        expected += [("ana", agent)] * ("OTHER" not in grantees) + [("bo", agent)] * (
            set(grantees) == {"PUBLIC"}
        )
    users_df = table(
        spark,
        "account_users",
        [{"user_name": "ana", "default_role": "TEAM"}, {"user_name": "bo"}],
    )
    assert collect_sorted_rows(
        roles.find_accessible_agents(users_df, role_grants(spark, *grants))
    ) == sorted(expected)


def test_provisioning_is_idempotent(spark, tmp_path):
    existing_users = [
        {
            "user_name": "ANA",
            "login_name": "ANA@staff.example",
            "default_role": "ANALYST",
        },
        {"user_name": "BO", "login_name": "bo", "email": "bo@staff.example"},
    ]
    roster = [
        "header",
        "ana@staff.example,,",
        "bo@staff.example,,",
        "Cy@staff.example,Cy,",
        ",No Login,",
        "footer",
        "",
    ]
    lines_df = create_stage_lines_df(spark, "roster", {"people.csv": roster})
    users_df = table(spark, "account_users", existing_users)
    for _ in range(2):
        assert (
            provisioning.provision_users(lines_df, users_df, str(tmp_path)).provisioned
            == 2
        )
    assert stored(
        spark, tmp_path / "account_users", "user_name", "login_name", "default_role"
    ) == [
        ("ANA", "ANA@staff.example", "ANALYST"),
        ("BO", "bo", None),
        ("cy@staff.example", "cy@staff.example", "CHAT_USER"),
    ]
    expected_access = [
        (user, "CHAT_USER", "CHAT") for user in ("ANA", "cy@staff.example")
    ]
    assert stored(spark, tmp_path / "user_access") == expected_access
    expected_rejects = [(5, "no login"), (6, "not exactly three fields")]
    assert (
        stored(spark, tmp_path / "quarantine", "line_no", "reason") == expected_rejects
    )


def test_firewall_rules_sync_with_published_ranges(spark, tmp_path, stop_before_rename):
    def sync_rules(*snapshots: str | None):
        """Sync rules from snapshots in which each letter is an IP range; None represents a truncated snapshot."""
        lines = [
            (
                "[{"
                if prefixes is None
                else [{"ipv4_prefix": prefix} for prefix in prefixes]
            )
            for prefixes in snapshots
        ]
        parsed_df = allowlists.parse_egress_snapshots(
            create_stage_lines_df(
                spark, "egress", {"ranges.json": lines}, account="MAIN"
            )
        )
        rules_df = allowlists.sync_firewall_rules(
            allowlists.get_latest_snapshots(parsed_df, 2), str(tmp_path)
        )
        return "".join(prefix for _, prefix in collect_sorted_rows(rules_df))

    assert (
        sync_rules("ab", "bc")
        == sync_rules("ab", "bc", None)
        == sync_rules(None)
        == "bc"
    )
    with stop_before_rename("rule_log"):
        sync_rules("cd")
    assert sync_rules("cd", "") == ""
    log_rows = stored(spark, tmp_path / "rule_log", "rule_action", "ip_cidr_range")
    assert log_rows == [("ADD", prefix) for prefix in "cd"] + [
        ("REMOVE", prefix) for prefix in "abcd"
    ]


@pytest.mark.parametrize("renames", [1, 2])
def test_account_without_snapshot_retains_rules_after_interrupted_sync(
    spark, tmp_path, stop_after, renames
):
    def sync_rules(account: str, prefix: str) -> list[tuple]:
        lines_df = create_stage_lines_df(
            spark, "egress", {"ranges.json": [[{"ipv4_prefix": prefix}]]}, account
        )
        latest_snapshots_df = allowlists.get_latest_snapshots(
            allowlists.parse_egress_snapshots(lines_df), 2
        )
        return collect_sorted_rows(
            allowlists.sync_firewall_rules(latest_snapshots_df, str(tmp_path))
        )

    sync_rules("SIDE", "a")
    with stop_after(renames):
        sync_rules("MAIN", "b")
    assert sync_rules("MAIN", "b") == [("MAIN", "b"), ("SIDE", "a")]
    assert stored(spark, tmp_path / "rule_log", "rule_action", "ip_cidr_range") == [
        ("ADD", "a"),
        ("ADD", "b"),
    ]


def test_endpoint_allowlist_writes_current_endpoints_and_invalid_snapshots(
    spark, odd_dir, tmp_path
):
    history_df = network.endpoint_allowlist(spark, odd_dir, output_dir=str(tmp_path))
    current_df = spark.read.parquet(str(tmp_path / "current_endpoints"))
    assert collect_sorted_rows(current_df) == collect_sorted_rows(
        history_df.where("is_current"), *current_df.columns
    )
    reasons = set(stored(spark, tmp_path / "unreadable_snapshots", "reason"))
    assert reasons == {("no account",), ("not a JSON array of objects",)}
