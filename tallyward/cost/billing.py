"""The daily billing table and its downstream reports."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.functions.numbers import CREDITS_TYPE, credit_sum, percent
from tallyward.functions.times import Period
from tallyward.sources.stored import PartitionedTable, write_tables

WAREHOUSE_METERING = "WAREHOUSE_METERING"
WAREHOUSE_SERVICES = (WAREHOUSE_METERING, "WAREHOUSE_METERING_READER")
AI_SERVICES = "AI_SERVICES"

DAILY_KEY = ("account_name", "usage_date", "service_type")

# Cloud services are free up to this share of a day's warehouse compute.
FREE_CLOUD_SHARE = Decimal("0.10")


def aggregate_daily_usage(charges: DataFrame) -> DataFrame:
    """Sum hourly charges per account, day and service. Accepts batch or streaming DataFrames."""
    credit_columns = (
        "credits_used",
        "credits_used_compute",
        "credits_used_cloud_services",
    )
    return (
        charges.withColumn("usage_date", F.to_date("start_time"))
        .groupBy(*DAILY_KEY)
        .agg(
            F.count("*").alias("charge_count"),
            *(credit_sum(name).alias(name) for name in credit_columns),
        )
    )


def compute_daily_billing(
    charges: DataFrame,
    period: Period | None = None,
    free_share: Decimal = FREE_CLOUD_SHARE,
) -> DataFrame:
    """Compute daily usage net of the cloud services allowance, optionally filtered to `period`."""
    usage = aggregate_daily_usage(
        charges.where(period.has_time("start_time")) if period else charges
    ).drop("charge_count")
    cloud_credits = F.col("credits_used_cloud_services")
    allowance = F.least(
        cloud_credits, (F.col("credits_used_compute") * free_share).cast(CREDITS_TYPE)
    )
    adjustment = F.when(
        F.col("service_type") == WAREHOUSE_METERING, -allowance
    ).otherwise(0)
    return usage.withColumns(
        {
            "credits_adjustment_cloud_services": adjustment,
            "credits_billed": F.col("credits_used") + adjustment,
            "billed_cloud_services": cloud_credits + adjustment,
        }
    )


def get_daily_table(
    spark: SparkSession, path: str, schema: StructType
) -> PartitionedTable:
    """Return a daily-grain table partitioned by month."""
    return PartitionedTable(
        spark,
        path,
        schema,
        DAILY_KEY,
        F.trunc("usage_date", "month").alias("usage_month"),
    )


def write_billing_rollup(
    charges: DataFrame, today: date, output_dir: str, days: Period | None = None
) -> DataFrame:
    """Write the daily billing table and its three standard reports, and return the table.

    If `days` is set, only those dates are recomputed and overwritten, even if now empty; other dates are preserved.
    """
    billing_rows = compute_daily_billing(charges, days)
    table = get_daily_table(
        charges.sparkSession, f"{output_dir}/metering_daily", billing_rows.schema
    )
    if days:
        unchanged_rows = table.read(days.months()).where(~days.has_date("usage_date"))
        table.replace(unchanged_rows.unionByName(billing_rows), days.months())
    else:
        table.replace(billing_rows)
    daily = table.read()
    reports = {
        "daily_trend": daily_trend(daily, Period.last_days(today, 30)),
        "ai_services_daily": daily_trend(
            daily, Period.last_days(today, 90), AI_SERVICES
        ),
        "cloud_services_billed": cloud_services_billed(
            daily, Period.last_months(today, 1)
        ),
    }
    write_tables(output_dir, reports)
    return daily


def daily_trend(
    daily: DataFrame, period: Period, service: str | None = None
) -> DataFrame:
    """Return daily credits, newest first, optionally filtered to one service."""
    filtered = daily.where(F.col("service_type") == service) if service else daily
    return (
        filtered.where(period.has_date("usage_date"))
        .select(*DAILY_KEY, "credits_used", "credits_billed")
        .orderBy(
            F.desc("usage_date"),
            F.desc("credits_billed"),
            "account_name",
            "service_type",
        )
    )


def cloud_services_billed(daily: DataFrame, period: Period) -> DataFrame:
    """Return days with an allowance applied, sorted by billed cloud services credits (which may be zero)."""
    return (
        daily.where(
            period.has_date("usage_date")
            & (F.col("credits_adjustment_cloud_services") < 0)
        )
        .select(
            "account_name",
            "usage_date",
            "credits_used_cloud_services",
            "credits_adjustment_cloud_services",
            "billed_cloud_services",
        )
        .orderBy(F.desc("billed_cloud_services"), "account_name", "usage_date")
    )


def service_shares(daily: DataFrame) -> DataFrame:
    """Return used and billed credits per service, with each service's percentage of total billed credits."""
    per_service = _sum_credits(daily, "service_type", prefix="total_")
    total_billed = per_service.agg(F.sum("total_credits_billed")).scalar()
    shares = per_service.withColumn(
        "pct_of_total", percent("total_credits_billed", total_billed, 1)
    )
    return shares.orderBy(F.desc("total_credits_billed"), "service_type")


def services_with_prefix(daily: DataFrame, prefix: str) -> DataFrame:
    """Sum used credits for each service type starting with `prefix`, such as the coding assistant services."""
    return (
        daily.where(F.col("service_type").startswith(prefix))
        .groupBy("service_type")
        .agg(credit_sum("credits_used").alias("total_credits"))
        .orderBy(F.desc("total_credits"), "service_type")
    )


def non_warehouse_services(daily: DataFrame) -> DataFrame:
    """Sum credits for serverless and background services, which warehouse quotas do not cover."""
    per_service = _sum_credits(
        daily.where(~F.col("service_type").isin(*WAREHOUSE_SERVICES)), "service_type"
    )
    return per_service.orderBy(F.desc("credits_billed"), "service_type")


def monthly_trend(daily: DataFrame, service: str) -> DataFrame:
    """Return one service's credits per calendar month, newest first."""
    service_usage = daily.where(F.col("service_type") == service).withColumn(
        "usage_month", F.trunc("usage_date", "month")
    )
    return _sum_credits(service_usage, "usage_month").orderBy(F.desc("usage_month"))


def month_over_month(daily: DataFrame, today: date) -> DataFrame:
    """Compare month-to-date billed credits with the full previous month, without normalizing for period length."""
    current = Period.month_to_date(today)
    previous = Period.previous_month(today)
    return (
        daily.where(Period(previous.first, current.last).has_date("usage_date"))
        .groupBy("service_type")
        .agg(
            credit_sum(
                F.when(current.has_date("usage_date"), F.col("credits_billed"))
            ).alias("credits_this_month"),
            credit_sum(
                F.when(previous.has_date("usage_date"), F.col("credits_billed"))
            ).alias("credits_last_month"),
        )
        .withColumn("delta", F.col("credits_this_month") - F.col("credits_last_month"))
        .withColumn("pct_change", percent("delta", "credits_last_month", 1))
    )


def _sum_credits(daily: DataFrame, group_key: str, prefix: str = "") -> DataFrame:
    credit_columns = ("credits_used", "credits_billed")
    return daily.groupBy(group_key).agg(
        *(credit_sum(name).alias(prefix + name) for name in credit_columns)
    )
