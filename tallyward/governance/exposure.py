"""Warehouse data exposure to users and the agents acting on their behalf."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.governance.roles import (
    PUBLIC,
    resolve_effective_roles,
    resolve_inherited_roles,
    is_grant_to,
)
from tallyward.operators.joins import lookup, salted_join
from tallyward.sources.workspace import materialize

READ_PRIVILEGES = ("SELECT", "OWNERSHIP")


def aggregate_usage_by_viewer(
    users: DataFrame, grants: DataFrame, queries: DataFrame
) -> DataFrame:
    """Aggregate daily usage over the queries visible to each user: their own and those run under their roles.

    Queries are pre-aggregated by role and day, so individual queries are never joined to viewers.
    """
    daily_usage = materialize(
        queries.select(
            "query_id", "user_name", "role_name", "start_time", "total_elapsed_time"
        )
        .distinct()
        .groupBy("user_name", "role_name", F.to_date("start_time").alias("usage_date"))
        .agg(
            F.count("*").alias("queries"), F.sum("total_elapsed_time").alias("elapsed")
        )
    )
    user_roles = materialize(
        resolve_effective_roles(users, grants).where(F.col("role_name") != PUBLIC)
    )
    sums = [F.sum(name).alias(name) for name in ("queries", "elapsed")]
    role_usage = salted_join(
        user_roles,
        daily_usage.groupBy("role_name", "usage_date").agg(*sums),
        ["role_name"],
    )

    # Avoid double counting: queries a user ran under one of their roles are already included in `role_usage`.
    user_usage = lookup(
        daily_usage, users.select("user_name"), ["user_name"], "left_semi"
    )
    user_usage = user_usage.join(user_roles, ["user_name", "role_name"], "left")
    unmatched_metrics = {
        name: F.when(F.isnull("depth"), F.col(name)) for name in ("queries", "elapsed")
    }
    user_usage = user_usage.withColumns({"own": F.col("queries"), **unmatched_metrics})
    metric_columns = {
        "visible_queries": "queries",
        "own_queries": "own",
        "elapsed_ms": "elapsed",
    }
    return (
        role_usage.unionByName(user_usage, allowMissingColumns=True)
        .groupBy(F.col("user_name").alias("viewer"), "usage_date")
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(name)
                for name, column in metric_columns.items()
            )
        )
    )


def assess_agent_exposure(
    users: DataFrame,
    grants: DataFrame,
    modelled_tables: DataFrame,
    pii_columns: DataFrame,
    reads: DataFrame,
) -> DataFrame:
    """List the tables an agent could read under each default role, with their risk indicators.

    `modelled_tables` lists tables by `object_name`, `pii_columns` lists each table's PII-tagged columns,
    and `reads` records table access by user and query.
    """
    callers = users.select(
        "user_name", F.col("default_role").alias("caller_role")
    ).dropna()
    seed_roles = callers.select(
        "caller_role", F.explode(F.array("caller_role", F.lit(PUBLIC))).alias("holder")
    ).distinct()
    inherited_roles = resolve_inherited_roles(seed_roles.select("holder"), grants)
    effective_roles = salted_join(seed_roles, inherited_roles, ["holder"]).select(
        "caller_role", "role_name"
    )
    can_read = (
        is_grant_to("ROLE")
        & (F.col("granted_on") == "TABLE")
        & F.col("privilege").isin(*READ_PRIVILEGES)
    )
    read_grants = (
        grants.where(can_read)
        .select("grantee_name", F.upper("object_name"))
        .toDF("role_name", "object_name")
    )
    exposed_tables = salted_join(
        materialize(effective_roles.distinct()),
        read_grants.dropna().distinct(),
        ["role_name"],
    )

    modelled_flags = modelled_tables.select(
        "object_name", F.lit(True).alias("modelled")
    ).distinct()
    pii_counts = pii_columns.groupBy("object_name").agg(
        F.count_distinct("column_name").alias("pii_columns")
    )
    role_reads = lookup(reads, callers, ["user_name"], "inner").groupBy(
        "caller_role", "object_name"
    )
    return (
        exposed_tables.select("caller_role", "object_name")
        .distinct()
        .join(
            role_reads.agg(F.count_distinct("query_id").alias("read_count")),
            ["caller_role", "object_name"],
            "left",
        )
        .transform(
            lookup,
            modelled_flags.join(pii_counts, "object_name", "full"),
            ["object_name"],
        )
        .fillna({"modelled": False, "pii_columns": 0, "read_count": 0})
        .select(
            F.col("caller_role").alias("role_name"),
            "object_name",
            "modelled",
            "pii_columns",
            "read_count",
        )
    )
