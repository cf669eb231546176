"""Standard reports on the audit logs.

The logs can contain duplicate rows. Each report filters rows and selects columns before
deduplicating, to minimize the amount of data shuffled.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import to_comma_separated
from tallyward.functions.times import timestamp_lit, is_within_lookback
from tallyward.operators.joins import salted_join
from tallyward.operators.ordered import with_row_number

# Privileges that give the grantee control of an object or of the account.
ELEVATED_PRIVILEGES = (
    "OWNERSHIP",
    "CREATE USER",
    "CREATE ROLE",
    "MANAGE GRANTS",
    "IMPORTED PRIVILEGES",
)
ADMIN_ROLES = ("ACCOUNTADMIN",)

# Captures the user name in an application log line.
LOG_USER_PATTERN = r"user_id=([A-Z_]+)"


def failed_logins(
    logins: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return recent failed login attempts, newest first."""
    return (
        logins.where(
            (F.col("is_success") == "NO")
            & is_within_lookback("event_timestamp", now, lookback)
        )
        .select(
            "event_id",
            "event_timestamp",
            "user_name",
            "client_ip",
            "error_code",
            "error_message",
        )
        .distinct()
        .orderBy(F.desc("event_timestamp"), "event_id")
    )


def find_sso_logins(
    logins: DataFrame,
    now: datetime,
    client: str = "power",
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return recent logins that used an OAuth token or whose application ID contains `client` (case-insensitive)."""
    matches_client = F.lower("client_application_id").contains(client.lower())
    uses_oauth = F.col("first_authentication_factor") == "OAUTH_ACCESS_TOKEN"
    return (
        logins.where(
            is_within_lookback("event_timestamp", now, lookback)
            & (matches_client | uses_oauth)
        )
        .select(
            "event_id",
            "event_timestamp",
            "user_name",
            "client_application_id",
            "first_authentication_factor",
            "is_success",
            "error_message",
        )
        .distinct()
        .orderBy(F.desc("event_timestamp"), "event_id")
    )


def find_privilege_escalations(
    grants: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(days=1),
    admin_roles: Sequence[str] = ADMIN_ROLES,
) -> DataFrame:
    """Return recent grants of an elevated privilege or an admin role, newest first."""
    is_elevated = F.col("privilege").isin(*ELEVATED_PRIVILEGES) | F.col(
        "granted_role"
    ).isin(list(admin_roles))
    return (
        grants.where(is_within_lookback("created_on", now, lookback) & is_elevated)
        .distinct()
        .orderBy(F.desc("created_on"))
    )


def get_recent_queries(
    queries: DataFrame, now: datetime, lookback: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return recent queries, ranked per user from newest to oldest."""
    detail_cols = ("start_time", "role_name", "query_type", "query_text")
    is_recent = (F.col("start_time") > timestamp_lit(now - lookback)) & (
        F.col("start_time") <= timestamp_lit(now)
    )
    recent_queries = queries.where(is_recent & F.isnotnull("user_name")).select(
        "query_id", "user_name", *detail_cols
    )
    ranked = with_row_number(
        recent_queries.distinct(),
        ["user_name"],
        [F.desc("start_time"), "query_id"],
        "recency_rank",
    )
    return ranked.select("query_id", "user_name", "recency_rank", *detail_cols)


def join_errors_with_queries(
    lines: DataFrame,
    queries: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Left join application error lines to recent queries on the user name extracted from each line."""
    user_name = F.nullif(F.regexp_extract("line_text", LOG_USER_PATTERN, 1), F.lit(""))
    errors = lines.where(F.col("folder") == "app_errors").select(
        "file_path", "line_no", user_name.alias("user_name")
    )
    recent_queries = (
        queries.where(is_within_lookback("start_time", now, lookback))
        .select("query_id", "user_name", "warehouse_name", "total_elapsed_time")
        .distinct()
    )
    return salted_join(errors, recent_queries, ["user_name"], "left").select(
        "file_path", "line_no", *recent_queries.columns
    )


def get_external_accesses(accesses: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest accesses by external engines, with the objects they accessed or modified."""
    return (
        accesses.where(F.col("access_source") == "EXTERNAL_ENGINE")
        .select(
            "query_id",
            "query_start_time",
            "user_name",
            to_comma_separated("direct_objects_accessed.object_name").alias(
                "direct_objects"
            ),
            to_comma_separated("base_objects_accessed.object_name").alias(
                "base_objects"
            ),
            to_comma_separated("objects_modified.object_name").alias(
                "modified_objects"
            ),
        )
        .distinct()
        .orderBy(F.desc("query_start_time"), "query_id")
        .limit(limit)
    )
