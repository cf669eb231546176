"""Row access and column masking policies.

A policy on a DataFrame is not a security boundary: anyone who can read the underlying files can bypass it.
Use `sharing.publish` for enforcement. Roles not listed in a policy are denied by default.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup


@dataclass(frozen=True)
class RowPolicy:
    """Restricts each role to rows with its allowed `column` values. Unrestricted roles can access all rows."""

    column: str
    unrestricted_roles: Sequence[str]
    values_by_role: Mapping[str, Sequence[str]]

    @property
    def roles(self) -> list[str]:
        return list(dict.fromkeys([*self.unrestricted_roles, *self.values_by_role]))

    def allows(self, role: Column) -> Column:
        is_allowed = role.isin(list(self.unrestricted_roles))
        for role_name, values in self.values_by_role.items():
            is_allowed |= (role == role_name) & F.col(self.column).isin(list(values))
        return is_allowed


def hide_mailbox(address: Column) -> Column:
    """Mask the local part of an email address, up to the last `@`. Values without an `@` are unchanged."""
    return F.regexp_replace(address, r"(?s)\A.+@", "***@")


def hide_value(value: Column) -> Column:
    return F.lit(None)


@dataclass(frozen=True)
class MaskingPolicy:
    """Masks a column with `hide` for all non-exempt roles."""

    hide: Callable[[Column], Column]
    exempt_roles: Sequence[str]

    def apply(self, value: Column, role: Column) -> Column:
        return F.when(role.isin(list(self.exempt_roles)), value).otherwise(
            self.hide(value)
        )


@dataclass(frozen=True)
class TablePolicy:
    """A table's row policy and column masks. Rows are filtered first, using the unmasked values."""

    rows: RowPolicy | None = None
    masks: Mapping[str, MaskingPolicy] = field(default_factory=dict)

    def as_seen_by(self, df: DataFrame, role: str | Column) -> DataFrame:
        """Apply the policy for one role. A literal role name allows constant folding and predicate pushdown."""
        role = F.lit(role)
        visible_rows = df.where(self.rows.allows(role)) if self.rows else df
        return visible_rows.withColumns(
            {name: mask.apply(F.col(name), role) for name, mask in self.masks.items()}
        )

    def as_seen_by_each(
        self, df: DataFrame, roles: Sequence[str], role_column: str
    ) -> DataFrame:
        """Apply the policy for each role in a single table scan."""
        per_role = df.select(F.explode(F.lit(list(roles))).alias(role_column), "*")
        return self.as_seen_by(per_role, F.col(role_column))


# Default policies and their authorized roles.
REGION_ROW_POLICY = RowPolicy(
    "data_region",
    ["GLOBAL_ANALYST"],
    {"AMER_ANALYST": ["AMER"], "EMEA_ANALYST": ["EMEA"]},
)
EMAIL_MASK = MaskingPolicy(hide_mailbox, ["DATA_STEWARD", "COMPLIANCE_ADMIN"])
REVENUE_MASK = MaskingPolicy(hide_value, ["FINANCE_ADMIN"])


def filter_by_entitlements(
    df: DataFrame, entitlements: DataFrame, column: str, user_name: str
) -> DataFrame:
    """Apply a per-user row policy: keep rows whose `column` value is listed for `user_name` in `entitlements`."""
    allowed_values = (
        entitlements.where(F.col("user_name") == user_name).select(column).distinct()
    )
    return lookup(df, allowed_values, [column], "left_semi")


def compute_viewer_totals(
    users: DataFrame, client_totals: DataFrame, policy: RowPolicy = REGION_ROW_POLICY
) -> DataFrame:
    """Compute the dashboard totals visible to each user under their default role.

    Totals are aggregated per policy role rather than per user, which bounds the broadcast size.
    """
    clients_with_facts = client_totals.where(F.col("fact_rows") > 0)
    visible_clients = TablePolicy(policy).as_seen_by_each(
        clients_with_facts, policy.roles, "default_role"
    )
    aggregations = {
        "visible_rows": F.sum("fact_rows"),
        "visible_clients": F.count("*"),
        "visible_spend": F.sum("total_spend"),
    }
    role_totals = visible_clients.groupBy("default_role").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return users.join(F.broadcast(role_totals), "default_role", "left").select(
        "user_name",
        "default_role",
        *(F.zeroifnull(name).alias(name) for name in aggregations)
    )
