"""Governance plans: policies and sharing, entitlements, and user provisioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.campaigns.mart import client_quarters, aggregate_client_totals
from tallyward.catalog.definitions import get_modelled_tables
from tallyward.catalog.lineage import read_tagged_columns
from tallyward.catalog.popularity import extract_table_reads
from tallyward.functions.numbers import MONEY_TYPE
from tallyward.governance import exposure, policies, provisioning, roles, sharing
from tallyward.governance.policies import (
    EMAIL_MASK,
    REGION_ROW_POLICY,
    REVENUE_MASK,
    TablePolicy,
)
from tallyward.governance.release import JoinSpec, ReleasePolicy, CrosstabRequest
from tallyward.metrics.model import Dimension, MetricModel, Ratio, Total
from tallyward.plans import sql_parts
from tallyward.plans.defaults import resolve_output_dir
from tallyward.plans.sql_parts import (
    csv_lines,
    exact_ratio,
    qualify_latest_line,
    sorted_list,
)
from tallyward.sources.stored import write_table
from tallyward.sources.tables import read_table, read_tables

CONSUMER_ROLES = ("GLOBAL_ANALYST", "AMER_ANALYST", "EMEA_ANALYST", "APAC_ANALYST")
MASK_VIEWER_ROLES = ("DATA_STEWARD", "FINANCE_ADMIN", "GLOBAL_ANALYST")
WATCHED_ROLES = ("ACCOUNTADMIN", roles.AI_FULL_USER, roles.AI_FUNCTIONS_USER)

_SPEND = Total("total_spend", "spend", MONEY_TYPE)
_REVENUE = Total("total_revenue", "revenue", MONEY_TYPE)
_MONTH = Dimension("perf_month", expression="trunc(perf_date, 'month')")
BENCHMARK_POLICY = sharing.AggregationPolicy(
    entity="client_id",
    min_entities=3,
    offered=MetricModel(
        [Dimension("channel_name"), _MONTH],
        [
            _SPEND,
            _REVENUE,
            Ratio("roas", _REVENUE, _SPEND, 2),
            Total("fact_rows", "1", "bigint"),
        ],
    ),
)

CLIENT_JOIN = JoinSpec("dim_client", [("client_id", "client_id")])
SPEND_POLICY = ReleasePolicy(
    entity="client_id",
    min_entities=3,
    dimensions=("perf_date", "channel_name", "channel_type", "vertical", "tier"),
    measures=("spend", "revenue"),
    joins=(CLIENT_JOIN,),
)
DAILY_SPEND = CrosstabRequest(
    "spend",
    rows="vertical",
    columns="channel_name",
    per=("perf_date",),
    joins=(CLIENT_JOIN,),
)

_MASKED_EMAIL_SQL = """
    if(contains(contact_email[2:], '@'), '***@' || string_split(contact_email, '@')[-1], contact_email)"""
_GRANTED_TO_PUBLIC_SQL = "granted_to = 'ROLE' AND grantee_name = 'PUBLIC'"


def _region_access_sql(role_col: str) -> str:
    return f"""({role_col} = 'GLOBAL_ANALYST'
        OR (data_region IN ('AMER', 'EMEA') AND {role_col} = data_region || '_ANALYST'))"""


def _held_roles_sql(grants_table: str = "role_grants") -> str:
    """Build a subquery that resolves each user's effective roles by breadth-first traversal of the grants."""
    return f"""(
        WITH RECURSIVE held(user_name, role_name, depth) USING KEY (user_name, role_name) AS (
            SELECT user_name, 'PUBLIC', 0 FROM account_users
            UNION ALL
            SELECT DISTINCT user_name, granted_role, depth + 1
            FROM (SELECT *, unnest(['ROLE ' || role_name, 'USER ' || user_name]) AS grantee FROM held) h
            JOIN {grants_table} g ON grantee = granted_to || ' ' || grantee_name
            WHERE granted_role IS NOT NULL AND NOT EXISTS (
                FROM recurring.held r WHERE r.user_name = h.user_name AND r.role_name = g.granted_role))
        FROM held)"""


def governed_share_publish(
    spark: SparkSession,
    data_dir: str,
    consumer_roles: Sequence[str] = CONSUMER_ROLES,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish quarterly client metrics as one table per consumer role, filtered by region with emails masked."""
    quarterly_metrics = client_quarters(
        *read_tables(spark, data_dir, "fact_daily_performance", "dim_client")
    )
    policy = TablePolicy(REGION_ROW_POLICY, {"contact_email": EMAIL_MASK})
    return sharing.publish(
        quarterly_metrics, policy, consumer_roles, resolve_output_dir(spark, output_dir)
    )


GOVERNED_SHARE_PUBLISH_SQL = f"""
    SELECT consumer_role, client_id, date_trunc('quarter', perf_date)::DATE AS perf_quarter, data_region,
           {_MASKED_EMAIL_SQL} AS contact_email, sum(revenue) AS revenue,
           count(DISTINCT campaign_id) AS campaign_count
    FROM fact_daily_performance JOIN dim_client USING (client_id),
         unnest({list(CONSUMER_ROLES)}) consumers(consumer_role)
    WHERE {_region_access_sql("consumer_role")} GROUP BY 1, 2, 3, 4, 5"""


def column_masks_by_role(
    spark: SparkSession, data_dir: str, viewer_roles: Sequence[str] = MASK_VIEWER_ROLES
) -> DataFrame:
    """Return each client's email and revenue as visible to each role, to verify column masking."""
    client_totals = aggregate_client_totals(
        *read_tables(spark, data_dir, "fact_daily_performance", "dim_client")
    )
    policy = TablePolicy(
        masks={"contact_email": EMAIL_MASK, "total_revenue": REVENUE_MASK}
    )
    unmasked_totals = client_totals.select(
        "client_id", "contact_email", "fact_rows", "total_revenue"
    )
    return policy.as_seen_by_each(unmasked_totals, viewer_roles, "viewer_role")


COLUMN_MASKS_BY_ROLE_SQL = f"""
    SELECT viewer_role, client_id,
           if(viewer_role = 'DATA_STEWARD', contact_email, {_MASKED_EMAIL_SQL}) AS contact_email,
           count(perf_id) AS fact_rows, sum(revenue) FILTER (viewer_role = 'FINANCE_ADMIN') AS total_revenue
    FROM dim_client LEFT JOIN fact_daily_performance USING (client_id),
         unnest({list(MASK_VIEWER_ROLES)}) viewers(viewer_role)
    GROUP BY 1, 2, 3"""


def viewer_row_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign totals visible to each user's default role under the region row access policy."""
    users, facts, clients = read_tables(
        spark, data_dir, "account_users", "fact_daily_performance", "dim_client"
    )
    return policies.compute_viewer_totals(
        users, aggregate_client_totals(facts, clients)
    )


VIEWER_ROW_ACCESS_SQL = f"""
    SELECT user_name, default_role, seen.*
    FROM account_users, LATERAL (
        SELECT count(*) AS visible_rows, count(DISTINCT client_id) AS visible_clients,
               coalesce(sum(spend), 0) AS visible_spend
        FROM fact_daily_performance JOIN dim_client USING (client_id)
        WHERE {_region_access_sql("default_role")}) seen"""


def restricted_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly channel benchmarks, suppressing groups with fewer than three distinct clients."""
    facts = read_table(spark, data_dir, "fact_daily_performance")
    metrics = ["total_spend", "total_revenue", "roas"]
    return BENCHMARK_POLICY.aggregate(
        facts, ["channel_name", "perf_month"], metrics, count_as="client_count"
    )


RESTRICTED_AGGREGATE_SQL = f"""
    SELECT channel_name, date_trunc('month', perf_date)::DATE AS perf_month,
           count(DISTINCT client_id) AS client_count, sum(spend) AS total_spend,
           sum(revenue) AS total_revenue, {exact_ratio("sum(revenue)", "sum(spend)", 2)} AS roas
    FROM fact_daily_performance GROUP BY 1, 2 HAVING client_count >= 3"""


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last ad view or click within a seven-day lookback window."""
    return sharing.last_touch_attribution(read_table(spark, data_dir, "events"))


CONVERSION_ATTRIBUTION_SQL = """
    WITH seen AS (
        SELECT DISTINCT event_id, ts, user_id, event_type FROM events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL)
    SELECT c.event_id AS conversion_id, c.user_id, c.ts AS converted_at, t.event_id AS touch_id,
           t.event_type AS touch_type, t.ts AS touched_at
    FROM seen c LEFT JOIN seen t ON t.user_id = c.user_id AND t.event_type IN ('view', 'click')
     AND t.ts < c.ts AND t.ts >= c.ts - INTERVAL 7 DAY
    WHERE c.event_type = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY c.event_id, c.user_id, c.ts
                               ORDER BY t.ts DESC, t.event_id DESC, t.event_type) = 1"""


def effective_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's roles, whether granted directly or inherited through other roles or PUBLIC."""
    return roles.resolve_effective_roles(
        *read_tables(spark, data_dir, "account_users", "role_grants")
    )


EFFECTIVE_ROLES_SQL = f"SELECT * FROM {_held_roles_sql()}"


def row_access_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage metrics per user, restricted to their own queries and those of their teams."""
    return exposure.aggregate_usage_by_viewer(
        *read_tables(spark, data_dir, "account_users", "role_grants", "query_history")
    )


ROW_ACCESS_PER_PERSON_SQL = f"""
    WITH seen AS (
        SELECT h.user_name AS viewer, query_id
        FROM {_held_roles_sql()} h JOIN query_history USING (role_name) WHERE role_name <> 'PUBLIC'
        UNION SELECT user_name, query_id FROM account_users JOIN query_history USING (user_name))
    SELECT viewer, start_time::DATE AS usage_date, count(*) AS visible_queries,
           count(*) FILTER (user_name = viewer) AS own_queries,
           coalesce(sum(total_elapsed_time), 0)::BIGINT AS elapsed_ms
    FROM seen JOIN {sql_parts.QUERIES} USING (query_id) GROUP BY 1, 2"""


def agent_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the tables an agent can read with its caller's default role for metric model coverage, PII and usage."""
    users, grants, stage_lines = read_tables(
        spark, data_dir, "account_users", "role_grants", "stage_lines"
    )
    table_reads = extract_table_reads(read_table(spark, data_dir, "access_history"))
    return exposure.assess_agent_exposure(
        users,
        grants,
        get_modelled_tables(stage_lines),
        read_tagged_columns(stage_lines),
        table_reads,
    )


AGENT_EXPOSURE_AUDIT_SQL = f"""
    WITH RECURSIVE acting(role_name, held) AS (
        SELECT default_role, unnest([default_role, 'PUBLIC']) FROM account_users WHERE default_role IS NOT NULL
        UNION SELECT role_name, granted_role
        FROM acting JOIN role_grants ON granted_to = 'ROLE' AND grantee_name = held)
    SELECT *,
           EXISTS (FROM {sql_parts.json_lines("metric_definitions")}
                   WHERE upper(j ->> 'object_name') = e.object_name) AS modelled,
           (SELECT count(*) FROM {sql_parts.SENSITIVE_COLUMNS} t WHERE t.object_name = e.object_name) AS pii_columns,
           (SELECT count(DISTINCT query_id) FROM {sql_parts.TABLE_READS} r JOIN account_users USING (user_name)
            WHERE r.object_name = e.object_name AND default_role = e.role_name) AS read_count
    FROM (SELECT DISTINCT role_name, upper(object_name) AS object_name
          FROM acting JOIN role_grants ON granted_to = 'ROLE' AND grantee_name = held
          WHERE granted_on = 'TABLE' AND privilege IN ('SELECT', 'OWNERSHIP') AND object_name IS NOT NULL) e"""


def privileged_role_holders(
    spark: SparkSession, data_dir: str, privileged_roles: Sequence[str] = WATCHED_ROLES
) -> DataFrame:
    """Count admin and AI role holders by the directly held role that confers access, to show what to restrict first."""
    return roles.count_role_holders(
        *read_tables(spark, data_dir, "account_users", "role_grants"), privileged_roles
    )


POWERFUL_ROLE_HOLDERS_SQL = f"""
    WITH RECURSIVE routes(role_name, held_through) AS (
        SELECT name, name FROM unnest({list(WATCHED_ROLES)}) watched(name)
        UNION SELECT role_name, grantee_name
        FROM routes JOIN role_grants ON granted_to = 'ROLE' AND granted_role = held_through)
    SELECT role_name, held_through, count(*) AS user_count
    FROM routes JOIN (
        SELECT user_name, 'PUBLIC' AS held_through FROM account_users
        UNION SELECT user_name, granted_role
        FROM account_users JOIN role_grants ON granted_to = 'USER' AND grantee_name = user_name
    ) USING (held_through) GROUP BY 1, 2"""


def function_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AI functions and models each user would retain if PUBLIC's default AI access were revoked."""
    users, grants = read_tables(spark, data_dir, "account_users", "role_grants")
    is_ai_access = (F.col("granted_role") == roles.AI_FULL_USER) | (
        F.col("privilege") == roles.ALL_FUNCTIONS_PRIVILEGE
    )
    remaining_grants = roles.without(
        grants, roles.is_grant_to("ROLE", roles.PUBLIC) & is_ai_access
    )
    return roles.function_entitlements(users, remaining_grants)


FUNCTION_ENTITLEMENTS_SQL = f"""
    WITH remaining AS (
        FROM role_grants
        WHERE ({_GRANTED_TO_PUBLIC_SQL} AND (granted_role = 'AI_FULL_USER' OR privilege = 'USE AI FUNCTIONS'))
              IS NOT true),
    rights AS (
        SELECT user_name, function_name,
               count(*) FILTER (privilege IN ('USE AI FUNCTIONS', 'USE AI FUNCTION ' || function_name)) > 0
                   AS has_privilege,
               bool_or(role_name = 'AI_FULL_USER'
                       OR (role_name = 'AI_FUNCTIONS_USER' AND function_name <> 'AI_AGG')) AS has_ai_role,
               list(object_name) FILTER (privilege = 'USAGE' AND granted_on = 'MODEL') AS models
        FROM {_held_roles_sql("remaining")}
        LEFT JOIN remaining ON granted_to = 'ROLE' AND grantee_name = role_name,
        unnest(['AI_COMPLETE', 'AI_CLASSIFY', 'AI_EXTRACT', 'AI_AGG']) f(function_name) GROUP BY 1, 2)
    SELECT * EXCLUDE (models), has_privilege AND has_ai_role AS can_call,
           if(list_contains(models, 'ALL_MODELS'), 'ALL_MODELS', {sorted_list("models")}) AS model_names
    FROM rights"""


def agent_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated agents that each user can access with their default role."""
    return roles.find_accessible_agents(
        *read_tables(spark, data_dir, "account_users", "role_grants")
    )


AGENT_VISIBILITY_SQL = """
    WITH RECURSIVE acting(user_name, role_name) AS (
        SELECT user_name, unnest([default_role, 'PUBLIC']) FROM account_users
        UNION SELECT user_name, granted_role
        FROM acting JOIN role_grants ON granted_to = 'ROLE' AND grantee_name = role_name),
    usable AS (
        SELECT DISTINCT user_name, granted_on, object_name, string_split(object_name, '.') AS parts
        FROM acting JOIN role_grants ON granted_to = 'ROLE' AND grantee_name = role_name
        WHERE privilege = 'USAGE')
    SELECT a.user_name, a.object_name AS agent_name
    FROM usable a
    JOIN usable s ON s.user_name = a.user_name AND s.granted_on = 'SCHEMA' AND s.parts = a.parts[1:2]
    JOIN usable d ON d.user_name = a.user_name AND d.granted_on = 'DATABASE' AND d.parts = a.parts[1:1]
    WHERE a.granted_on = 'AGENT' AND len(a.parts) = 3 AND a.object_name IN (
        SELECT object_name FROM role_grants WHERE privilege = 'LISTED' AND granted_on = 'AGENT')"""


def revoke_impact(
    spark: SparkSession,
    data_dir: str,
    role: str = roles.AI_FULL_USER,
    from_role: str = roles.PUBLIC,
) -> DataFrame:
    """Return the roles each user would lose if `role` were revoked from `from_role`, with their AI request count."""
    is_revoked = roles.is_grant_to("ROLE", from_role) & (F.col("granted_role") == role)
    return roles.assess_revoke_impact(
        *read_tables(spark, data_dir, "account_users", "role_grants", "agent_requests"),
        is_revoked,
    )


REVOKE_IMPACT_SQL = f"""
    WITH remaining AS (FROM role_grants WHERE ({_GRANTED_TO_PUBLIC_SQL} AND granted_role = 'AI_FULL_USER') IS NOT true)
    SELECT user_name, role_name AS lost_role,
           (SELECT count(*) FROM agent_requests r WHERE r.user_name = b.user_name) AS request_count
    FROM {_held_roles_sql()} b ANTI JOIN {_held_roles_sql("remaining")} USING (user_name, role_name)"""


def users_bulk_provision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Provision chat users for new roster entries, leave existing users unchanged, and flag login name mismatches."""
    stage_lines, users = read_tables(spark, data_dir, "stage_lines", "account_users")
    return provisioning.provision_users(
        stage_lines, users, resolve_output_dir(spark, output_dir)
    ).outcomes


USERS_BULK_PROVISION_SQL = f"""
    WITH people AS (
        SELECT lower(login_name) AS person, display_name, email,
               count(*) OVER (PARTITION BY person) AS roster_lines
        FROM {csv_lines("roster", "login_name", "display_name", "email")} WHERE person IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY person ORDER BY file_path, line_no) = 1)
    SELECT person AS login_name, display_name, email, roster_lines,
           if(by_login IS NOT NULL, 'EXISTS', if(by_email IS NOT NULL, 'WRONG_LOGIN', 'CREATED')) AS outcome,
           coalesce(by_login, by_email, person) AS user_name
    FROM people,
         LATERAL (SELECT min(user_name) AS by_login FROM account_users u WHERE lower(u.login_name) = person),
         LATERAL (SELECT min(user_name) AS by_email FROM account_users u WHERE lower(u.email) = person)"""


def ai_grant_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the actions needed to reconcile AI grants with the intended access levels, without applying them."""
    actions = provisioning.reconcile_ai_grants(
        *read_tables(spark, data_dir, "stage_lines", "role_grants")
    )
    return write_table(
        actions.orderBy("access_level", "role_name"),
        f"{resolve_output_dir(spark, output_dir)}/grant_actions",
    )


AI_GRANT_RECONCILE_SQL = f"""
    WITH intended AS (
        SELECT upper(name) AS role_name, access_level
        FROM {csv_lines("access_levels", "name", "access_level", "justification")}
        WHERE name IS NOT NULL AND access_level IS NOT NULL {qualify_latest_line("role_name")}),
    held AS (
        SELECT DISTINCT grantee_name AS role_name, granted_role AS access_level FROM role_grants
        WHERE granted_to = 'ROLE' AND granted_role IN ('AI_FULL_USER', 'AI_FUNCTIONS_USER'))
    SELECT role_name, access_level,
           CASE WHEN access_level NOT IN ('AI_FULL_USER', 'AI_FUNCTIONS_USER') THEN 'UNKNOWN_LEVEL'
                WHEN held.role_name IS NULL THEN 'GRANT' WHEN intended.role_name IS NULL THEN 'NOT_INTENDED'
                ELSE 'KEEP' END AS grant_action
    FROM intended FULL JOIN held USING (role_name, access_level)"""


def user_account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose settings would cause single sign-on to fail."""
    return provisioning.find_sso_misconfigurations(
        *read_tables(spark, data_dir, "account_users", "role_grants")
    )


USER_ACCOUNT_AUDIT_SQL = """
    SELECT * FROM (
        SELECT user_name, login_name, email, default_role, default_warehouse,
               (login_name NOT LIKE '%@%') IS true AS login_not_email,
               default_role IS NULL AS no_default_role, (disabled = 'true') IS true AS is_disabled,
               (default_role <> 'PUBLIC') IS true AND NOT EXISTS (
                   FROM role_grants
                   WHERE granted_to = 'USER' AND grantee_name = user_name AND granted_role = default_role
               ) AS default_role_not_granted
        FROM account_users)
    WHERE login_not_email OR no_default_role OR is_disabled OR default_role_not_granted"""


def restricted_totals_release(
    spark: SparkSession,
    data_dir: str,
    request: CrosstabRequest = DAILY_SPEND,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily spend by vertical and channel with totals, protecting small groups from differencing attacks."""
    facts, clients = read_tables(
        spark, data_dir, "fact_daily_performance", "dim_client"
    )
    path = f"{resolve_output_dir(spark, output_dir)}/released_totals"
    return SPEND_POLICY.release(facts, {"dim_client": clients}, request, path)


# Unsuppressed spend for all groups. Only small groups are flagged, as SQL cannot express complementary suppression.
DAILY_SPEND_GROUPS_SQL = """
    SELECT perf_date, vertical, channel_name, count(DISTINCT client_id) < 3 AS too_few, sum(spend) AS total_spend
    FROM fact_daily_performance JOIN dim_client USING (client_id) GROUP BY perf_date, CUBE (vertical, channel_name)"""
