"""The campaign data mart: three star schema tables and a denormalized KPI table for dashboards."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import money_sum
from tallyward.sources.stored import write_table
from tallyward.sources.validation import check_table
from tallyward.sources.workspace import run_concurrently

log = logging.getLogger(__name__)

MEASURES = (
    "impressions",
    "clicks",
    "conversions",
    "spend",
    "revenue",
    "daily_budget_allocation",
)


@dataclass(frozen=True)
class Mart:
    kpi: DataFrame
    row_counts: dict[str, int]


def build_mart(
    facts: DataFrame,
    campaigns: DataFrame,
    clients: DataFrame,
    today: date,
    output_dir: str,
) -> Mart:
    """Validate the inputs, then overwrite the mart's four tables. Nothing is written if validation fails."""
    spark = facts.sparkSession
    run_concurrently(
        spark,
        partial(
            check_table,
            clients,
            "dim_client",
            "client_id",
            ["client_comment", "data_region", "contact_email"],
        ),
        partial(check_table, campaigns, "dim_campaign", "campaign_id"),
        partial(check_table, facts, "fact_daily_performance", "perf_id"),
    )
    campaigns = with_current_status(campaigns, today)
    tables = {
        "dim_client": (clients, []),
        "dim_campaign": (campaigns, []),
        "fact_daily_performance": (facts, []),
        "campaign_kpi": (campaign_kpi(facts, campaigns, clients), ["perf_quarter"]),
    }
    write_tasks = (
        partial(write_table, df, f"{output_dir}/{name}", partition_cols)
        for name, (df, partition_cols) in tables.items()
    )
    written_tables = dict(zip(tables, run_concurrently(spark, *write_tasks)))
    counts = dict(row_counts(written_tables).collect())
    log.info("campaign mart written to %s: %s", output_dir, counts)
    return Mart(
        written_tables["campaign_kpi"].select(*tables["campaign_kpi"][0].columns),
        counts,
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one `(table_name, row_count)` row per table."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def with_current_status(campaigns: DataFrame, today: date) -> DataFrame:
    """Recompute `status` from the end date, since the stored value goes stale."""
    return campaigns.withColumn(
        "status", F.when(F.col("end_date") >= today, "Active").otherwise("Completed")
    )


def join_dimensions(
    facts: DataFrame, campaigns: DataFrame, clients: DataFrame
) -> DataFrame:
    """Join campaign and client attributes on the fact table's foreign keys, dropping unmatched facts.

    Both dimensions grow with the business, so neither has a broadcast hint. Spark broadcasts a dimension
    while it is small, and otherwise splits the partitions of a skewed client or campaign key.
    """
    campaign_attributes = campaigns.select(
        "campaign_id",
        "campaign_name",
        "objective",
        *(
            F.col(name).alias(f"campaign_{name}")
            for name in ("budget", "start_date", "end_date", "status")
        ),
    )
    client_attributes = clients.select("client_id", "client_name", "vertical", "tier")
    return facts.join(campaign_attributes, "campaign_id").join(
        client_attributes, "client_id"
    )


def campaign_kpi(
    facts: DataFrame, campaigns: DataFrame, clients: DataFrame
) -> DataFrame:
    """Enrich facts with their calendar, campaign, client and channel attributes."""
    return join_dimensions(facts, campaigns, clients).select(
        "perf_id",
        "perf_date",
        F.trunc("perf_date", "month").alias("perf_month"),
        F.trunc("perf_date", "quarter").alias("perf_quarter"),
        F.year("perf_date").alias("perf_year"),
        "campaign_id",
        "campaign_name",
        "objective",
        "campaign_budget",
        "campaign_start_date",
        "campaign_end_date",
        "campaign_status",
        "client_id",
        "client_name",
        "vertical",
        "tier",
        "channel_name",
        "channel_type",
        *MEASURES,
    )


def aggregate_monthly_facts(facts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Sum measures per key and month, with `perf_date` set to the first day of the month.

    This greatly reduces the row count when daily granularity is not needed.
    """
    return facts.groupBy(
        *key_cols, F.trunc("perf_date", "month").alias("perf_date")
    ).agg(*(F.sum(name).alias(name) for name in MEASURES))


def client_quarters(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return quarterly revenue and campaign count for each known client, with its region and contact email."""
    totals = facts.groupBy(
        "client_id", F.trunc("perf_date", "quarter").alias("perf_quarter")
    ).agg(
        money_sum("revenue").alias("revenue"),
        F.count_distinct("campaign_id").alias("campaign_count"),
    )
    return totals.join(clients, "client_id").select(
        "client_id",
        "perf_quarter",
        "data_region",
        "contact_email",
        "revenue",
        "campaign_count",
    )


def aggregate_client_totals(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return every client with its fact count, spend and revenue. Spend and revenue are null if it has no facts."""
    totals = facts.groupBy("client_id").agg(
        F.count("*").alias("fact_rows"),
        money_sum("spend").alias("total_spend"),
        money_sum("revenue").alias("total_revenue"),
    )
    return clients.join(totals, "client_id", "left").fillna(0, "fact_rows")
