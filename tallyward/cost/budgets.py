"""Monthly budgets. Budgets only trigger alerts; they never block usage."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.numbers import credit_sum
from tallyward.sources.stored import append_missing


@dataclass(frozen=True)
class Budget:
    """Credit budget per account and calendar month across all services, with its alert settings."""

    credits: int = 1000
    threshold_pct: int = 80
    integration: str = "budget_email"
    muted: bool = False

    @property
    def threshold(self) -> Decimal:
        return Decimal(self.credits) * self.threshold_pct / 100


def project_month_end(charges: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Project month-end credits for each account and day from the month-to-date run rate."""
    daily_credits = charges.groupBy(
        "account_name", F.to_date("start_time").alias("usage_date")
    ).agg(credit_sum("credits_used").alias("day_credits"))
    month_window = Window.partitionBy(
        "account_name", F.trunc("usage_date", "month")
    ).orderBy("usage_date")
    days_elapsed = F.dayofmonth("usage_date")
    scaled_credits = F.col("month_to_date") * F.dayofmonth(F.last_day("usage_date"))
    return daily_credits.withColumn(
        "month_to_date", F.sum("day_credits").over(month_window)
    ).withColumns(
        {
            "projected_credits": scaled_credits.cast("double") / days_elapsed,
            "alert": scaled_credits > days_elapsed * budget.threshold,
        }
    )


def build_notifications(projections: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Build one notification per alert, timestamped at the end of its usage date; none if the budget is muted."""
    message = F.format_string(
        f"%s is heading for %.2f credits this month, above {budget.threshold_pct}%% of {budget.credits}",
        "account_name",
        "projected_credits",
    )
    return projections.where(F.col("alert") & F.lit(not budget.muted)).select(
        F.date_add("usage_date", 1).cast("timestamp_ntz").alias("created"),
        F.lit("QUEUED").alias("status"),
        F.lit("BUDGET").alias("message_source"),
        F.lit(budget.integration).alias("integration_name"),
        "account_name",
        "usage_date",
        message.alias("message"),
    )


def log_alerts(
    projections: DataFrame, output_dir: str, budget: Budget = Budget()
) -> DataFrame:
    """Append alerts that are not already in the notification log, and return the log."""
    dedup_keys = ["integration_name", "account_name", "usage_date"]
    return append_missing(
        build_notifications(projections, budget),
        f"{output_dir}/notification_log",
        dedup_keys,
    )


def latest_notifications(
    log: DataFrame, integration: str, limit: int = 20
) -> DataFrame:
    return (
        log.where(F.col("integration_name") == integration)
        .orderBy(F.desc("created"), "account_name")
        .limit(limit)
    )
