"""Standard campaign reports.

Ratios are always computed from summed measures. Facts are pre-aggregated by key before any join, so a skewed
client or campaign contributes only a few rows. Reports then group by name, which combines same-named entities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.campaigns.mart import join_dimensions
from tallyward.functions.numbers import money_sum, percent, ratio, whole
from tallyward.functions.times import Period

# Connected TV ads are not clickable, so this channel is excluded from click-through and conversion rates.
CONNECTED_TV = "Connected TV"

_CAMPAIGN_NAME_COLUMNS = ("campaign_name", "client_name", "channel_name")


def roas_by_channel(facts: DataFrame, period: Period) -> DataFrame:
    """Compute return on ad spend (ROAS) per channel, highest first."""
    by_channel = facts.where(period.has_date("perf_date")).groupBy("channel_name")
    return by_channel.agg(_roas()).orderBy(F.desc("roas"), "channel_name")


def ctr_by_channel(facts: DataFrame, period: Period) -> DataFrame:
    """Compute click-through rate (CTR) per channel as a percentage, highest first."""
    return (
        _filter_clickable_facts(facts, period)
        .groupBy("channel_name")
        .agg(
            percent(F.sum("clicks"), F.sum("impressions"), 3).alias("ctr_pct"),
            _total("impressions"),
            _total("clicks"),
        )
        .orderBy(F.desc("ctr_pct"), "channel_name")
    )


def spend_by_channel(facts: DataFrame, period: Period) -> DataFrame:
    """Compute spend, revenue and ROAS per channel, highest spend first."""
    return (
        facts.where(period.has_date("perf_date"))
        .groupBy("channel_name")
        .agg(_total("spend"), _total("revenue"), _roas())
        .orderBy(F.desc("total_spend"), "channel_name")
    )


def quarterly_trend(facts: DataFrame, channel: str = CONNECTED_TV) -> DataFrame:
    """Compute quarterly spend, impressions and cost per thousand impressions (CPM) for one channel."""
    return (
        facts.where(F.col("channel_name") == channel)
        .groupBy(F.trunc("perf_date", "quarter").alias("perf_quarter"))
        .agg(
            _total("spend"),
            _total("impressions"),
            ratio(F.sum("spend"), F.sum("impressions"), 2, times=1000).alias("cpm"),
        )
        .orderBy("perf_quarter")
    )


def spend_by_objective(
    facts: DataFrame, campaigns: DataFrame, period: Period
) -> DataFrame:
    """Compute spend, revenue, ROAS and the number of delivering campaigns per objective, highest spend first."""
    return (
        _sum_measures(
            facts.where(period.has_date("perf_date")),
            ["campaign_id"],
            "spend",
            "revenue",
        )
        .join(campaigns, "campaign_id")
        .groupBy("objective")
        .agg(
            _total("spend"),
            _total("revenue"),
            _roas(),
            F.count("*").alias("campaign_count"),
        )
        .orderBy(F.desc("total_spend"), "objective")
    )


def top_clients_by_roas(
    facts: DataFrame, clients: DataFrame, period: Period, limit: int = 10
) -> DataFrame:
    """Return the clients with the highest ROAS."""
    return (
        _sum_measures(
            facts.where(period.has_date("perf_date")), ["client_id"], "spend", "revenue"
        )
        .join(clients, "client_id")
        .groupBy("client_name", "vertical")
        .agg(_roas(), _total("spend"), _total("revenue"))
        .orderBy(F.desc("roas"), "client_name", "vertical")
        .limit(limit)
    )


def over_budget_campaigns(
    facts: DataFrame, campaigns: DataFrame, clients: DataFrame, limit: int = 20
) -> DataFrame:
    """Return active campaigns whose lifetime spend exceeds their budget, highest utilization first.

    Campaigns with spend against a zero budget sort before all others.
    """
    spend = _sum_measures(facts, ["campaign_id", "client_id", "channel_name"], "spend")
    return (
        join_dimensions(spend, campaigns.where(F.col("status") == "Active"), clients)
        .groupBy(*_CAMPAIGN_NAME_COLUMNS, F.col("campaign_budget").alias("budget"))
        .agg(money_sum("spend").alias("total_spend"))
        .where(F.col("total_spend") > F.col("budget"))
        .withColumn("budget_utilization_pct", percent("total_spend", "budget", 1))
        .orderBy(
            F.desc_nulls_first("budget_utilization_pct"),
            *_CAMPAIGN_NAME_COLUMNS,
            "budget",
        )
        .limit(limit)
    )


def bottom_campaigns_by_cvr(
    facts: DataFrame,
    campaigns: DataFrame,
    clients: DataFrame,
    period: Period,
    click_threshold: int = 1000,
    limit: int = 5,
) -> DataFrame:
    """Return the campaigns with the lowest conversion rate (CVR).

    Only campaigns with more than `click_threshold` clicks are included, so that the rate is meaningful.
    """
    totals = _sum_measures(
        _filter_clickable_facts(facts, period),
        ["campaign_id", "client_id", "channel_name"],
        "clicks",
        "conversions",
    )
    return (
        join_dimensions(totals, campaigns, clients)
        .groupBy(*_CAMPAIGN_NAME_COLUMNS)
        .agg(
            percent(F.sum("conversions"), F.sum("clicks"), 2).alias("cvr_pct"),
            _total("clicks"),
            _total("conversions"),
        )
        .where(F.col("total_clicks") > click_threshold)
        .orderBy("cvr_pct", *_CAMPAIGN_NAME_COLUMNS)
        .limit(limit)
    )


def _filter_clickable_facts(facts: DataFrame, period: Period) -> DataFrame:
    return facts.where(
        period.has_date("perf_date") & (F.col("channel_name") != CONNECTED_TV)
    )


def _sum_measures(facts: DataFrame, key_cols: list[str], *measures: str) -> DataFrame:
    return facts.groupBy(*key_cols).agg(*(F.sum(name).alias(name) for name in measures))


def _total(measure: str) -> Column:
    return whole(F.sum(measure)).alias(f"total_{measure}")


def _roas() -> Column:
    return ratio(F.sum("revenue"), F.sum("spend"), 2).alias("roas")
