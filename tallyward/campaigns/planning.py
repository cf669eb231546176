"""Campaign planning: daily budget allocations and planned funnel metrics."""

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import case_when
from tallyward.functions.numbers import MONEY_TYPE
from tallyward.functions.times import Period


class PlanningRates(NamedTuple):
    """Clicks per impression, conversions per click, cost per thousand impressions and return on ad spend."""

    ctr: float
    cvr: float
    cpm: float
    roas: float


CHANNEL_RATES = {
    "Paid Search": PlanningRates(0.04, 0.03, 11.5, 4),
    "Social Media": PlanningRates(0.015, 0.02, 17.5, 2.25),
    "Display": PlanningRates(0.002, 0.0075, 5, 1.5),
    "Connected TV": PlanningRates(0, 0, 35, 1),
    "Streaming Audio": PlanningRates(0.003, 0.0075, 15, 1.5),
}


def explode_flight_days(
    campaigns: DataFrame, period: Period, count_last_day: bool = False
) -> DataFrame:
    """Return one row per campaign and flight date within `period`, with its daily budget allocation.

    By booking convention the budget is divided by `end_date - start_date`, so a full flight's allocations
    exceed the budget by one day's amount. Set `count_last_day` to divide by the inclusive day count instead.
    """
    start = F.greatest("start_date", F.lit(period.first))
    end = F.least("end_date", F.lit(period.last))
    num_days = F.greatest(
        F.datediff("end_date", "start_date") + int(count_last_day), F.lit(1)
    )
    active_campaigns = campaigns.where(start <= end).withColumn(
        "share", (F.col("budget") / num_days).cast("decimal(12,2)")
    )
    return active_campaigns.select(
        "campaign_id",
        F.explode(F.sequence(start, end)).alias("flight_date"),
        "client_id",
        "channel_name",
        F.col("share").alias("daily_budget_allocation"),
    )


def compute_planned_funnel(
    facts: DataFrame, rates: Mapping[str, PlanningRates] = CHANNEL_RATES
) -> DataFrame:
    """Compute each fact's planned metrics from its impressions and channel rates, using exact decimal arithmetic."""
    per_impression = {"clicks": {}, "conversions": {}, "spend": {}, "revenue": {}}
    for channel, channel_rates in rates.items():
        ctr, cvr, cpm, roas = (Decimal(str(rate)) for rate in channel_rates)
        per_impression["clicks"][channel] = ctr
        per_impression["conversions"][channel] = ctr * cvr
        per_impression["spend"][channel] = cpm / 1000
        per_impression["revenue"][channel] = cpm / 1000 * roas
    planned = {
        name: F.col("impressions") * case_when("channel_name", by_channel)
        for name, by_channel in per_impression.items()
    }
    return facts.where(F.col("channel_name").isin(*rates)).select(
        "perf_id",
        F.floor(planned["clicks"]).cast("bigint").alias("planned_clicks"),
        F.floor(planned["conversions"]).cast("bigint").alias("planned_conversions"),
        planned["spend"].cast(MONEY_TYPE).alias("planned_spend"),
        planned["revenue"].cast(MONEY_TYPE).alias("planned_revenue"),
    )
