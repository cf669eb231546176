"""Provision users from uploaded rosters and reconcile grants against intended access levels."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.governance.roles import (
    AI_FULL_USER,
    AI_FUNCTIONS_USER,
    PUBLIC,
    get_role_grants,
)
from tallyward.sources.staged import (
    parse_csv_records,
    get_latest_records,
    build_quarantine_rows,
)
from tallyward.sources.stored import append_missing, write_table
from tallyward.sources.workspace import run_concurrently

log = logging.getLogger(__name__)

CHAT_ROLE, CHAT_INTERFACE = "CHAT_USER", "CHAT"


@dataclass(frozen=True)
class ProvisioningResult:
    outcomes: DataFrame
    provisioned: int


def roster_outcomes(roster: DataFrame, users: DataFrame) -> DataFrame:
    """Classify each roster login as EXISTS (login match), WRONG_LOGIN (email match only) or CREATED (no match)."""
    deduplicated_roster = (
        roster.where(F.isnotnull("login_name"))
        .groupBy(F.lower("login_name").alias("login_name"))
        .agg(
            F.min_by(
                F.struct("display_name", "email"), F.struct("file_path", "line_no")
            ).alias("first_record"),
            F.count("*").alias("roster_lines"),
        )
    )
    matches = (
        users.select(
            "user_name",
            F.posexplode(F.array("login_name", "email")).alias("by_email", "address"),
        )
        .groupBy(F.lower("address").alias("login_name"))
        .agg(F.min(F.struct("by_email", "user_name")).alias("match"))
    )
    outcome = (
        F.when(F.isnull("match"), "CREATED")
        .when(F.col("match.by_email") == 0, "EXISTS")
        .otherwise("WRONG_LOGIN")
    )
    return deduplicated_roster.join(matches, "login_name", "left").select(
        "login_name",
        "first_record.*",
        "roster_lines",
        outcome.alias("outcome"),
        F.coalesce("match.user_name", "login_name").alias("user_name"),
    )


def provision_users(
    lines: DataFrame, users: DataFrame, output_dir: str, warehouse: str | None = None
) -> ProvisioningResult:
    """Provision roster members as chat users in a persisted copy of the user table.

    Existing users are never modified, and WRONG_LOGIN entries are left for manual review.
    The job is idempotent: each step adds only what is missing.
    """
    spark = users.sparkSession
    roster = parse_csv_records(lines, "roster", ["login_name", "display_name", "email"])
    reason = F.when(~F.col("is_readable"), "not exactly three fields").when(
        F.isnull("login_name"), "no login"
    )
    outcomes = write_table(
        roster_outcomes(roster, users), f"{output_dir}/roster_outcomes"
    )

    to_create = outcomes.where(F.col("outcome") == "CREATED").join(
        users, "user_name", "left_anti"
    )
    new_users = to_create.select(
        "user_name", "login_name", "display_name", "email"
    ).withColumns(
        {
            "default_role": F.lit(CHAT_ROLE),
            "default_warehouse": F.lit(warehouse),
            "disabled": F.lit("false"),
        }
    )
    all_users = users.unionByName(new_users, allowMissingColumns=True)
    provisioned = outcomes.where(F.col("outcome") != "WRONG_LOGIN")
    access = provisioned.select(
        "user_name",
        F.lit(CHAT_ROLE).alias("granted_role"),
        F.lit(CHAT_INTERFACE).alias("allowed_interface"),
    )
    *_, provisioned_count = run_concurrently(
        spark,
        partial(
            write_table,
            build_quarantine_rows(roster, reason),
            f"{output_dir}/quarantine",
        ),
        partial(
            append_missing, all_users, f"{output_dir}/account_users", ["user_name"]
        ),
        partial(
            append_missing,
            access.distinct(),
            f"{output_dir}/user_access",
            access.columns,
        ),
        provisioned.count,
    )
    log.info("provisioned %d people", provisioned_count)
    return ProvisioningResult(outcomes, provisioned_count)


def reconcile_ai_grants(
    lines: DataFrame,
    grants: DataFrame,
    levels: Sequence[str] = (AI_FULL_USER, AI_FUNCTIONS_USER),
) -> DataFrame:
    """Compare each role's intended AI access level with its direct grants."""
    records = parse_csv_records(
        lines, "access_levels", ["role_name", "access_level", "justification"]
    )
    records = records.dropna(subset=["role_name", "access_level"]).withColumn(
        "role_name", F.upper("role_name")
    )
    intended = get_latest_records(records, ["role_name"]).select(
        "role_name", "access_level", F.lit(True).alias("intended")
    )
    actual = (
        get_role_grants("ROLE", grants)
        .toDF("role_name", "access_level")
        .withColumn("intended", F.lit(False))
    )
    actual = actual.where(F.col("access_level").isin(list(levels)))
    action = (
        F.when(~F.col("access_level").isin(list(levels)), "UNKNOWN_LEVEL")
        .when(F.bool_and("intended"), "GRANT")
        .when(F.bool_or("intended"), "KEEP")
        .otherwise("NOT_INTENDED")
    )
    return (
        intended.unionByName(actual)
        .groupBy("role_name", "access_level")
        .agg(action.alias("grant_action"))
    )


def find_sso_misconfigurations(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Return users whose settings break single sign-on, with one flag column per type of misconfiguration."""
    user_grants = (
        get_role_grants("USER", grants)
        .toDF("user_name", "default_role")
        .withColumn("granted", F.lit(True))
    )
    flags = {
        "login_not_email": ~F.col("login_name").contains("@"),
        "no_default_role": F.isnull("default_role"),
        "is_disabled": F.col("disabled") == "true",
        "default_role_not_granted": (F.col("default_role") != PUBLIC)
        & F.isnull("granted"),
    }
    return (
        users.join(user_grants.distinct(), ["user_name", "default_role"], "left")
        .withColumns({name: flag.eqNullSafe(True) for name, flag in flags.items()})
        .where(F.greatest(*flags))
        .select(
            "user_name",
            "login_name",
            "email",
            "default_role",
            "default_warehouse",
            *flags,
        )
    )
