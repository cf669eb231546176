"""Attribute credit usage to warehouses, queries and roles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.cost.billing import WAREHOUSE_METERING
from tallyward.functions.numbers import CREDITS_TYPE, credit_sum, percent, ratio
from tallyward.functions.times import Period
from tallyward.operators.joins import lookup
from tallyward.operators.ranking import top_per_key

_CREDIT_COLUMNS = {
    "compute_credits": "credits_used_compute",
    "cloud_services_credits": "credits_used_cloud_services",
    "total_credits": "credits_used",
}


def filter_warehouse_charges(charges: DataFrame) -> DataFrame:
    return charges.where(F.col("service_type") == WAREHOUSE_METERING)


def aggregate_daily_warehouse_credits(charges: DataFrame, period: Period) -> DataFrame:
    """Sum compute, cloud services and total credits per date and warehouse."""
    return (
        filter_warehouse_charges(charges)
        .where(period.has_time("start_time") & F.isnotnull("warehouse_name"))
        .groupBy(F.to_date("start_time").alias("usage_date"), "warehouse_name")
        .agg(
            *(
                credit_sum(column).alias(name)
                for name, column in _CREDIT_COLUMNS.items()
            )
        )
    )


def top_warehouses(charges: DataFrame, period: Period, limit: int = 25) -> DataFrame:
    """Return the top warehouses by total credits, with their number of active days."""
    return (
        aggregate_daily_warehouse_credits(charges, period)
        .groupBy("warehouse_name")
        .agg(
            *(credit_sum(name).alias(name) for name in _CREDIT_COLUMNS),
            F.count("*").alias("active_days")
        )
        .orderBy(F.desc("total_credits"), "warehouse_name")
        .limit(limit)
    )


def top_queries(charges: DataFrame, start_period: Period, limit: int = 20) -> DataFrame:
    """Return the most expensive queries per warehouse, summing all hourly charges for each query."""
    query_credits = (
        _filter_query_charges(charges)
        .where(start_period.has_time("query_start_time"))
        .groupBy("warehouse_name", "query_id")
        .agg(
            *(
                credit_sum(column).alias(name)
                for name, column in _CREDIT_COLUMNS.items()
            )
        )
    )
    ranked = top_per_key(
        query_credits,
        ["warehouse_name"],
        [F.desc("total_credits"), "query_id"],
        limit,
        "cost_rank",
    )
    return ranked.select(
        "warehouse_name",
        "query_id",
        "cost_rank",
        "total_credits",
        "compute_credits",
        "cloud_services_credits",
    )


def compute_price_volume_variance(
    charges: DataFrame, baseline: Period, comparison: Period
) -> DataFrame:
    """Split each warehouse's credit variance into a volume effect at baseline unit cost and a unit cost effect."""
    in_baseline = baseline.has_time("query_start_time")
    in_comparison = comparison.has_time("query_start_time")
    per_query = (
        _filter_query_charges(charges)
        .where(in_baseline | in_comparison)
        .groupBy("warehouse_name", "query_id")
        .agg(
            F.sum(F.when(in_baseline, F.col("credits_used"))).alias("before"),
            F.sum(F.when(in_comparison, F.col("credits_used"))).alias("after"),
        )
    )
    per_warehouse = per_query.groupBy("warehouse_name").agg(
        F.count("before").alias("queries_before"),
        F.count("after").alias("queries_after"),
        credit_sum("before").alias("credits_before"),
        credit_sum("after").alias("credits_after"),
    )
    old_count = F.col("queries_before")
    new_count = F.col("queries_after")
    old_credits = F.col("credits_before")
    new_credits = F.col("credits_after")
    volume_effect = ratio((new_count - old_count) * old_credits, old_count, 4)
    unit_cost_effect = ratio(
        new_credits * old_count - new_count * old_credits, old_count, 4
    )
    return per_warehouse.withColumns(
        {
            "volume_effect": F.coalesce(
                volume_effect, F.round(new_credits, 4).cast("double")
            ),
            "unit_cost_effect": F.zeroifnull(unit_cost_effect),
        }
    )


def chargeback_by_role(
    charges: DataFrame, queries: DataFrame, period: Period
) -> DataFrame:
    """Sum warehouse credits per account and query role; unattributed credits have a null role.

    Charges are pre-aggregated per query, which also reduces the many null `query_id` rows to one per account.
    """
    charges = filter_warehouse_charges(charges).where(period.has_time("start_time"))
    per_query = charges.groupBy("account_name", "query_id").agg(
        F.sum("credits_used").alias("credits")
    )
    per_role = (
        per_query.join(
            queries.select("query_id", "role_name").dropDuplicates(["query_id"]),
            "query_id",
            "left",
        )
        .groupBy("account_name", "role_name")
        .agg(
            credit_sum("credits").alias("total_credits"),
            F.count("query_id").alias("query_count"),
        )
    )
    per_account = charges.groupBy("account_name").agg(
        F.sum("credits_used").alias("account_credits")
    )
    return (
        lookup(per_role, per_account, ["account_name"])
        .withColumn("pct_of_account", percent("total_credits", "account_credits", 1))
        .drop("account_credits")
    )


def runaway_queries(charges: DataFrame, credit_limit: int = 20) -> DataFrame:
    """Find queries whose cumulative credits exceeded the limit, with the hour they first exceeded it."""
    hourly_credits = (
        charges.where(F.isnotnull("query_id"))
        .groupBy("query_id", "start_time", "warehouse_name")
        .agg(F.sum("credits_used").alias("credits"))
    )
    running_total = (
        F.sum("credits")
        .over(Window.partitionBy("query_id").orderBy("start_time"))
        .cast(CREDITS_TYPE)
    )
    over_limit_time = F.when(F.col("running") > credit_limit, F.col("start_time"))
    return (
        hourly_credits.withColumn("running", running_total)
        .groupBy("query_id")
        .agg(
            F.min("warehouse_name").alias("warehouse_name"),
            F.min(over_limit_time).alias("crossed_at"),
            F.min_by("running", over_limit_time).alias("credits_at_crossing"),
            credit_sum("credits").alias("total_credits"),
        )
        .where(F.isnotnull("crossed_at"))
    )


def _filter_query_charges(charges: DataFrame) -> DataFrame:
    return charges.where(F.isnotnull("warehouse_name") & F.isnotnull("query_id"))
