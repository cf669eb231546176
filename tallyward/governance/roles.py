"""Resolve users' effective permissions from the role graph.

Role inheritance is resolved first and users are joined last, because users far outnumber roles and
thousands of them share the same few. Each graph traversal starts from the roles being queried.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import case_when, to_comma_separated, distinct_non_null
from tallyward.operators.graph import find_reachable_nodes
from tallyward.operators.joins import lookup, salted_join
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize, run_concurrently

PUBLIC = "PUBLIC"
AI_FULL_USER = "AI_FULL_USER"
AI_FUNCTIONS_USER = "AI_FUNCTIONS_USER"
ALL_FUNCTIONS_PRIVILEGE = "USE AI FUNCTIONS"
ALL_MODELS = "ALL_MODELS"

# Roles authorized for each function. AI_FUNCTIONS_USER excludes aggregate functions.
AI_FUNCTION_ROLES = {
    "AI_COMPLETE": (AI_FULL_USER, AI_FUNCTIONS_USER),
    "AI_CLASSIFY": (AI_FULL_USER, AI_FUNCTIONS_USER),
    "AI_EXTRACT": (AI_FULL_USER, AI_FUNCTIONS_USER),
    "AI_AGG": (AI_FULL_USER,),
}


def is_grant_to(grantee_type: str, grantee_name: str | None = None) -> Column:
    """Return a predicate matching grants by grantee type (USER or ROLE) and, optionally, grantee name."""
    matches_type = F.col("granted_to") == grantee_type
    return (
        matches_type
        if grantee_name is None
        else matches_type & (F.col("grantee_name") == grantee_name)
    )


def get_role_grants(grantee_type: str, grants: DataFrame) -> DataFrame:
    """Return `(grantee_name, granted_role)` for role grants to the given grantee type (USER or ROLE)."""
    return grants.where(is_grant_to(grantee_type) & F.isnotnull("granted_role")).select(
        "grantee_name", "granted_role"
    )


def without(grants: DataFrame, is_revoked: Column) -> DataFrame:
    """Return the grants that remain after removing those matching `is_revoked`."""
    return grants.where(~is_revoked.eqNullSafe(True))


def resolve_inherited_roles(roles: DataFrame, grants: DataFrame) -> DataFrame:
    """Return `(holder, role_name, depth)`, pairing each role with itself and its inherited roles at minimum depth."""
    edges = get_role_grants("ROLE", grants).toDF("source", "target")
    return find_reachable_nodes(edges, roles.toDF("node")).withColumnsRenamed(
        {"origin": "holder", "node": "role_name"}
    )


def resolve_effective_roles(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Return `(user_name, role_name, depth)` for each user's direct and inherited roles."""
    direct = materialize(_get_direct_roles(users, grants))
    inherited = resolve_inherited_roles(
        direct.select("holder"), grants
    ).withColumnRenamed("depth", "further")
    paths = salted_join(direct, inherited, ["holder"]).groupBy("user_name", "role_name")
    return paths.agg(F.min(F.col("depth") + F.col("further")).alias("depth"))


def find_users_with_role(users: DataFrame, grants: DataFrame, role: str) -> DataFrame:
    """Return the `user_name` of every user who has the role, directly or through inheritance."""
    holders = _propagate_to_inheriting_roles(
        create_small_df(grants.sparkSession, [(role,)], "role_name string"), grants
    )
    return (
        lookup(_get_direct_roles(users, grants), holders, ["holder"], "left_semi")
        .select("user_name")
        .distinct()
    )


def count_role_holders(
    users: DataFrame, grants: DataFrame, monitored_roles: Sequence[str]
) -> DataFrame:
    """Count the users of each monitored role, grouped by the direct role (`held_through`) that confers it."""
    roles = create_small_df(
        grants.sparkSession,
        [(role, role) for role in monitored_roles],
        "role_name string, watched string",
    )
    user_counts = (
        _get_direct_roles(users, grants)
        .groupBy("holder")
        .agg(F.count_distinct("user_name").alias("user_count"))
    )
    holders = _propagate_to_inheriting_roles(roles, grants).join(user_counts, "holder")
    return holders.select(
        F.col("watched").alias("role_name"),
        F.col("holder").alias("held_through"),
        "user_count",
    )


def assess_revoke_impact(
    users: DataFrame, grants: DataFrame, requests: DataFrame, is_revoked: Column
) -> DataFrame:
    """Return the roles each user would lose if the matching grants were revoked, with their model request count."""
    revoked_roles = grants.where(is_revoked).select("granted_role")
    affected_roles = resolve_inherited_roles(revoked_roles, grants).select(
        "role_name", F.col("role_name").alias("lost_role")
    )

    def resolve_user_roles(active_grants: DataFrame) -> DataFrame:
        holders = _propagate_to_inheriting_roles(affected_roles, active_grants)
        return salted_join(
            _get_direct_roles(users, active_grants), holders, ["holder"]
        ).select("user_name", "lost_role")

    tasks = (
        partial(resolve_user_roles, active_grants)
        for active_grants in (grants, without(grants, is_revoked))
    )
    before, after = run_concurrently(grants.sparkSession, *tasks)
    lost_roles = before.subtract(after)
    request_counts = requests.groupBy("user_name").agg(
        F.count("*").alias("request_count")
    )
    return lookup(lost_roles, request_counts, ["user_name"]).fillna(0, "request_count")


def function_entitlements(
    users: DataFrame,
    grants: DataFrame,
    function_roles: Mapping[str, Sequence[str]] = AI_FUNCTION_ROLES,
) -> DataFrame:
    """Report whether each user has the privilege and role each AI function requires, and which models they can use."""
    privileges = {
        name: [ALL_FUNCTIONS_PRIVILEGE, f"USE AI FUNCTION {name}"]
        for name in function_roles
    }
    relevant_privileges = sorted(
        {privilege for names in privileges.values() for privilege in names}
    )
    relevant_roles = sorted(
        {role for roles in function_roles.values() for role in roles}
    )
    is_model_grant = (F.col("privilege") == "USAGE") & (F.col("granted_on") == "MODEL")
    ai_grants = grants.where(
        is_grant_to("ROLE")
        & (F.col("privilege").isin(relevant_privileges) | is_model_grant)
    )
    model = F.when(is_model_grant, F.col("object_name")).alias("model")
    ai_roles = create_small_df(
        grants.sparkSession, [(role,) for role in relevant_roles], "role_name string"
    )
    entitlements = ai_grants.select(
        F.col("grantee_name").alias("role_name"), "privilege", model
    ).unionByName(
        ai_roles.withColumn("ai_role", F.col("role_name")), allowMissingColumns=True
    )
    user_entitlements = (
        salted_join(
            _get_direct_roles(users, grants),
            _propagate_to_inheriting_roles(entitlements, grants),
            ["holder"],
            "left",
        )
        .groupBy("user_name")
        .agg(
            *(
                F.collect_set(col_name).alias(f"{col_name}s")
                for col_name in ("privilege", "ai_role", "model")
            )
        )
    )

    def has_any(granted_col: str, accepted: Mapping[str, Sequence[str]]) -> Column:
        return case_when(
            "function_name",
            {
                name: F.arrays_overlap(granted_col, F.lit(list(accepted[name])))
                for name in accepted
            },
        )

    has_privilege = has_any("privileges", privileges)
    has_role = has_any("ai_roles", function_roles)
    return user_entitlements.withColumn(
        "function_name", F.explode(F.lit(list(function_roles)))
    ).select(
        "user_name",
        "function_name",
        has_privilege.alias("has_privilege"),
        has_role.alias("has_ai_role"),
        (has_privilege & has_role).alias("can_call"),
        F.when(F.array_contains("models", ALL_MODELS), ALL_MODELS)
        .otherwise(to_comma_separated("models"))
        .alias("model_names"),
    )


def find_accessible_agents(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the curated agents each user can access, which requires USAGE on the agent, its schema and its database.

    Requirements that PUBLIC satisfies are removed once per agent, so they never fan out across roles.
    """
    usage_grants = grants.where(
        is_grant_to("ROLE")
        & (F.col("privilege") == "USAGE")
        & F.col("granted_on").isin("AGENT", "SCHEMA", "DATABASE")
    ).select(
        F.col("grantee_name").alias("role_name"),
        F.concat("granted_on", F.lit(" "), "object_name").alias("need"),
    )
    active_roles = users.withColumn(
        "holder", F.explode(distinct_non_null(F.array("default_role", F.lit(PUBLIC))))
    )
    effective_grants = _propagate_to_inheriting_roles(usage_grants.dropna(), grants)

    is_listed = (F.col("privilege") == "LISTED") & (F.col("granted_on") == "AGENT")
    curated_agents = grants.where(
        is_listed & (F.size(F.split("object_name", r"\.")) == 3)
    )
    requirements = F.array(
        *(
            F.concat(
                F.lit(f"{object_type} "),
                F.substring_index("object_name", ".", num_parts),
            )
            for object_type, num_parts in (("AGENT", 3), ("SCHEMA", 2), ("DATABASE", 1))
        )
    )
    agents = materialize(
        curated_agents.select(
            F.col("object_name").alias("agent_name"),
            F.posexplode(requirements).alias("level", "need"),
        )
        .transform(lookup, effective_grants.where(F.col("holder") == PUBLIC), ["need"])
        .groupBy("agent_name")
        .agg(
            F.sort_array(
                F.collect_set(F.when(F.isnull("holder"), F.struct("level", "need")))
            )["need"].alias("unmet")
        )
    )

    # Join on the most specific unmet requirement to find candidate roles, then filter on the rest (at most two).
    candidates = salted_join(
        agents.withColumn("need", F.get("unmet", 0)), effective_grants, ["need"]
    )
    for index in (1, 2):
        checked = lookup(
            candidates.withColumn("need", F.get("unmet", index)),
            effective_grants.withColumn("met", F.lit(True)),
            ["holder", "need"],
        )
        candidates = checked.where(F.isnull("need") | F.col("met")).drop("met")
    public_agents = agents.where(F.size("unmet") == 0).select(
        "agent_name", F.lit(PUBLIC).alias("holder")
    )
    accessible = candidates.select("agent_name", "holder").unionByName(public_agents)
    return salted_join(
        active_roles.select("user_name", "holder"), accessible, ["holder"]
    ).select("user_name", "agent_name")


def _get_direct_roles(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Return `(user_name, holder, depth)`, with PUBLIC at depth 0 and directly granted roles at depth 1."""
    granted_roles = (
        get_role_grants("USER", grants)
        .toDF("user_name", "holder")
        .withColumn("depth", F.lit(1))
    )
    public_roles = users.select(
        "user_name", F.lit(PUBLIC).alias("holder"), F.lit(0).alias("depth")
    )
    return granted_roles.join(users, "user_name", "left_semi").unionByName(public_roles)


def _propagate_to_inheriting_roles(
    attributes: DataFrame, grants: DataFrame
) -> DataFrame:
    """Propagate each `role_name`'s attributes to itself and every role inheriting it, as distinct `holder` rows."""
    reversed_edges = get_role_grants("ROLE", grants).toDF("target", "source")
    inheriting_roles = find_reachable_nodes(
        reversed_edges, attributes.select(F.col("role_name").alias("node"))
    )
    propagated = salted_join(
        inheriting_roles.select("origin", "node").toDF("role_name", "holder"),
        attributes.distinct(),
        ["role_name"],
    )
    return materialize(propagated.drop("role_name").distinct())
