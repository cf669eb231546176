"""Regression-based forecast of month-end credits.

Straight-line projections are noisy early in the month: one expensive query can double them. Instead, the run rate
for the rest of the month is fitted on all accounts' past months as a linear combination of the month-to-date
and historical run rates of the account. The fit also captures month-over-month growth shared across accounts.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.numbers import credit_sum
from tallyward.functions.times import Period
from tallyward.sources.workspace import materialize

_RUN_RATE_FEATURES = ("pace_so_far", "earlier_pace")


def forecast_month_end(
    charges: DataFrame,
    as_of_date: date,
    history_months: int = 6,
    monthly_decay: float = 0.7,
) -> DataFrame:
    """Return each account's `month_to_date`, `predicted_credits` and `straight_line` from charges through `as_of_date`."""
    current_month = Period.month_to_date(as_of_date)
    observed_charges = charges.where(F.col("start_time") < current_month.end())
    snapshots = materialize(
        _build_monthly_snapshots(observed_charges, as_of_date, history_months)
    )
    age_months = F.months_between(F.lit(current_month.first), "month")
    coefficients = _fit_weighted_least_squares(
        snapshots.where((age_months > 0) & (F.col("days_left") > 0)).withColumn(
            "weight", F.pow(monthly_decay, age_months)
        )
    )

    predicted_rate = sum(
        coefficient * F.col(name)
        for name, coefficient in zip(_RUN_RATE_FEATURES, coefficients)
    )
    run_rate = F.greatest(F.coalesce(predicted_rate, "pace_so_far"), F.lit(0))
    month_to_date = F.col("month_to_date").cast("double")
    return snapshots.where(age_months == 0).select(
        "account_name",
        "month_to_date",
        (month_to_date + run_rate * F.col("days_left")).alias("predicted_credits"),
        (month_to_date + F.col("pace_so_far") * F.col("days_left")).alias(
            "straight_line"
        ),
    )


def with_actuals(forecast: DataFrame, charges: DataFrame, month: Period) -> DataFrame:
    """Add `actual_credits`, each account's total usage for the month."""
    per_account = charges.where(month.has_time("start_time")).groupBy("account_name")
    joined = forecast.join(
        per_account.agg(credit_sum("credits_used").alias("actual_credits")),
        "account_name",
        "left",
    )
    return joined.withColumn("actual_credits", F.zeroifnull("actual_credits"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the median absolute error of the model and of the straight-line baseline."""

    def median_absolute_error(prediction_column: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(prediction_column) - F.col("actual_credits")), 0.5
        )

    return forecast.agg(
        F.count("*").alias("accounts"),
        median_absolute_error("predicted_credits").alias("model_error"),
        median_absolute_error("straight_line").alias("straight_line_error"),
    )


def _build_monthly_snapshots(
    charges: DataFrame, as_of_date: date, history_months: int
) -> DataFrame:
    """Snapshot every month since an account's first charge at the same day of month, including months with no usage."""
    usage_date = F.to_date("start_time")
    monthly_usage = charges.groupBy(
        "account_name", F.trunc(usage_date, "month").alias("month")
    ).agg(
        F.struct(
            credit_sum(
                F.when(
                    F.dayofmonth(usage_date) <= as_of_date.day, F.col("credits_used")
                )
            ).alias("early"),
            credit_sum("credits_used").alias("whole"),
        ).alias("credits")
    )
    per_account = monthly_usage.groupBy("account_name").agg(
        F.min("month").alias("first_month"),
        F.map_from_entries(F.collect_list(F.struct("month", "credits"))).alias(
            "by_month"
        ),
    )
    month_spine = F.sequence(
        "first_month", F.lit(as_of_date.replace(day=1)), F.expr("INTERVAL 1 MONTH")
    )
    month_to_date, month_total = (
        F.zeroifnull(F.col("by_month")[F.col("month")][field])
        for field in ("early", "whole")
    )
    days_in_month = F.dayofmonth(F.last_day("month"))
    history_window = (
        Window.partitionBy("account_name")
        .orderBy("month")
        .rowsBetween(-history_months, -1)
    )
    return per_account.withColumn("month", F.explode(month_spine)).select(
        "account_name",
        "month",
        month_to_date.alias("month_to_date"),
        (days_in_month - as_of_date.day).alias("days_left"),
        (month_to_date.cast("double") / as_of_date.day).alias("pace_so_far"),
        F.avg(month_total.cast("double") / days_in_month)
        .over(history_window)
        .alias("earlier_pace"),
        F.try_divide(
            (month_total - month_to_date).cast("double"), days_in_month - as_of_date.day
        ).alias("later_pace"),
    )


def _fit_weighted_least_squares(training_data: DataFrame) -> list[float]:
    """Fit weighted least squares on relative errors so that the largest account does not dominate.

    Spark aggregates the normal equations. Light ridge regularization towards the straight-line baseline
    keeps them solvable when there is no history.
    """
    scale = 1 + sum(F.abs(name) for name in _RUN_RATE_FEATURES) / len(
        _RUN_RATE_FEATURES
    )
    products = [
        F.col("weight") * F.col(a) * F.col(b) / scale**2
        for a in _RUN_RATE_FEATURES
        for b in (*_RUN_RATE_FEATURES, "later_pace")
    ]
    sums = (
        training_data.dropna(subset="earlier_pace")
        .agg(*(F.zeroifnull(F.sum(product)) for product in products))
        .first()
    )
    normal_equations = np.reshape(sums, (len(_RUN_RATE_FEATURES), -1))
    reg_param = 0.01
    prior = np.array([1.0, 0.0])
    coefficients = np.linalg.solve(
        normal_equations[:, :-1] + reg_param * np.eye(len(_RUN_RATE_FEATURES)),
        normal_equations[:, -1] + reg_param * prior,
    )
    return coefficients.round(6).tolist()
