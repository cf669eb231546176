"""Notification recipients for credit quota triggers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.governance.roles import find_users_with_role
from tallyward.operators.joins import lookup, salted_join
from tallyward.sources.workspace import materialize

ADMIN_ROLE = "ACCOUNTADMIN"
_MONITOR_KEY = ["account_name", "monitor_name"]


def resolve_trigger_recipients(
    triggers: DataFrame,
    members: DataFrame,
    subscribers: DataFrame,
    users: DataFrame,
    grants: DataFrame,
) -> DataFrame:
    """Join each trigger to its recipients' `user_name`, `email` and `reason`, which are null if it has none.

    Account `members`, keyed by `(account_name, user_name)`, are notified for all of the account's monitors if
    they have the admin role (ADMIN). Other users are notified for the monitors listed for them in
    `subscribers`, keyed by `(account_name, monitor_name, user_name)` (LISTED).
    """
    triggers = materialize(triggers)
    admins = lookup(
        members,
        find_users_with_role(users, grants, ADMIN_ROLE),
        ["user_name"],
        "left_semi",
    )
    admins = materialize(
        admins.select(
            "account_name", "user_name", F.lit("ADMIN").alias("reason")
        ).distinct()
    )
    candidates = salted_join(
        triggers.select(*_MONITOR_KEY).distinct(), admins, ["account_name"]
    ).unionByName(
        subscribers.select(*_MONITOR_KEY, "user_name", F.lit("LISTED").alias("reason"))
    )
    deduplicated = candidates.groupBy(*_MONITOR_KEY, "user_name").agg(
        F.min("reason").alias("reason")
    )
    recipients = materialize(
        lookup(deduplicated, users.select("user_name", "email"), ["user_name"])
    )
    return salted_join(triggers, recipients, _MONITOR_KEY, "left").select(
        *_MONITOR_KEY,
        "cycle_start",
        "threshold_pct",
        "user_name",
        "trigger_action",
        "fired_at",
        "email",
        "reason"
    )
