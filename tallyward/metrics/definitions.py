"""Metric model definitions for campaigns and orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import MONEY_TYPE, finite_or_null
from tallyward.functions.times import Period
from tallyward.metrics.model import Dimension, MetricModel, NamedFilter, Ratio, Total

# Campaign dimensions, with their business synonyms and declared values.
CAMPAIGN_DIMENSIONS = (
    Dimension("perf_date", ["date", "day", "performance date"]),
    Dimension("perf_month", ["month", "calendar month"], "trunc(perf_date, 'month')"),
    Dimension(
        "perf_quarter",
        ["quarter", "fiscal quarter", "Q1", "Q2", "Q3", "Q4"],
        "trunc(perf_date, 'quarter')",
    ),
    Dimension("perf_year", ["year", "annual"], "year(perf_date)"),
    Dimension("campaign_name", ["campaign", "ad campaign", "campaign name"]),
    Dimension(
        "objective",
        ["campaign objective", "goal", "campaign goal", "campaign type"],
        values=["Brand Awareness", "Lead Generation", "Direct Response", "Retargeting"],
    ),
    Dimension(
        "status",
        ["campaign_status", "active", "completed", "campaign status"],
        "campaign_status",
        values=["Active", "Completed"],
    ),
    Dimension("campaign_start_date", ["start date", "launch date", "flight start"]),
    Dimension("campaign_end_date", ["end date", "flight end", "expiry date"]),
    Dimension("client_name", ["client", "advertiser", "account", "brand"]),
    Dimension(
        "vertical",
        ["industry", "sector", "category"],
        values=["Retail", "Finance", "Healthcare", "Technology", "Consumer Goods"],
    ),
    Dimension(
        "tier",
        ["client tier", "account tier", "segment", "size"],
        values=["Enterprise", "Mid-Market", "SMB"],
    ),
    Dimension(
        "channel_name",
        ["channel", "media channel", "media type", "placement"],
        values=[
            "Paid Search",
            "Social Media",
            "Display",
            "Connected TV",
            "Streaming Audio",
        ],
    ),
    Dimension(
        "channel_type",
        ["channel category", "media category", "medium"],
        values=["Digital", "Video", "Audio"],
    ),
    Dimension("perf_week", ["week"], "trunc(perf_date, 'week')"),
    Dimension("client_id"),
)

# Campaign metrics, with their business synonyms.
_IMPRESSIONS = Total(
    "m_impressions",
    "impressions",
    "bigint",
    ["total impressions", "impressions delivered", "reach"],
)
_CLICKS = Total("m_clicks", "clicks", "bigint", ["total clicks", "link clicks"])
_CONVERSIONS = Total(
    "m_conversions",
    "conversions",
    "bigint",
    ["total conversions", "actions", "acquisitions"],
)
_SPEND = Total(
    "m_spend",
    "spend",
    MONEY_TYPE,
    ["total spend", "media spend", "ad spend", "cost", "investment"],
)
_REVENUE = Total(
    "m_revenue",
    "revenue",
    MONEY_TYPE,
    ["total revenue", "attributed revenue", "return"],
)
_ALLOCATION = Total(
    "m_budget_allocation", "daily_budget_allocation", MONEY_TYPE, private=True
)

CAMPAIGN_METRICS = (
    _IMPRESSIONS,
    _CLICKS,
    _CONVERSIONS,
    _SPEND,
    _REVENUE,
    _ALLOCATION,
    Ratio(
        "m_roas",
        _REVENUE,
        _SPEND,
        2,
        synonyms=["ROAS", "return on ad spend", "return on investment", "ROI"],
    ),
    Ratio(
        "m_ctr_pct",
        _CLICKS,
        _IMPRESSIONS,
        3,
        100,
        ["CTR", "click through rate", "click rate"],
    ),
    Ratio(
        "m_cpm",
        _SPEND,
        _IMPRESSIONS,
        2,
        1000,
        ["CPM", "cost per thousand", "cost per mille", "cost per impression"],
    ),
    Ratio(
        "m_cpc",
        _SPEND,
        _CLICKS,
        2,
        synonyms=["CPC", "cost per click", "cost per visit"],
    ),
    Ratio(
        "m_cvr_pct",
        _CONVERSIONS,
        _CLICKS,
        2,
        100,
        ["CVR", "conversion rate", "click to conversion rate"],
    ),
    Ratio(
        "m_budget_utilization_pct",
        _SPEND,
        _ALLOCATION,
        1,
        100,
        [
            "budget utilization",
            "budget pacing",
            "pacing",
            "spend vs budget",
            "budget burn",
        ],
    ),
    Total("net_return", "revenue - spend", MONEY_TYPE, ["net return", "profit"]),
    Total("fact_rows", "1", "bigint"),
)

ORDER_MODEL = MetricModel(
    dimensions=[
        Dimension("region_name", ["region"]),
        Dimension("order_date", ["date"]),
    ],
    metrics=[
        Total("revenue", "amount", "double", ["total_revenue"]),
        Total("order_count", "1", "bigint"),
    ],
)


def build_campaign_model(today: date) -> MetricModel:
    """Build the model for campaign facts joined to their dimensions. The date filter defaults to the last 12 months."""
    periods = {
        "this_month": Period.month_to_date(today),
        "this_quarter": Period.quarter_to_date(today),
        "this_year": Period.year_to_date(today),
        "last_30_days": Period.last_days(today, 30),
        "last_12_months": Period.last_months(today, 12),
    }
    filters = [
        NamedFilter("active", "campaign_status = 'Active'", synonyms=["running"]),
        NamedFilter("enterprise", "tier = 'Enterprise'"),
        NamedFilter("all_dates", "true", limits_dates=True, synonyms=["all time"]),
    ]
    for name, period in periods.items():
        condition = f"perf_date BETWEEN DATE '{period.first}' AND DATE '{period.last}'"
        filters.append(
            NamedFilter(
                name, condition, limits_dates=True, synonyms=[name.replace("_", " ")]
            )
        )
    return MetricModel(
        CAMPAIGN_DIMENSIONS, CAMPAIGN_METRICS, filters, default_period="last_12_months"
    )


def join_orders_to_regions(
    orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join each order to its customer's sales region, producing the input for `ORDER_MODEL`."""
    nation_regions = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
    customer_regions = customers.join(
        nation_regions, F.col("c_nationkey") == F.col("n_nationkey")
    )
    return orders.join(
        customer_regions, F.col("o_custkey") == F.col("c_custkey")
    ).select(
        F.col("r_name").alias("region_name"),
        F.to_date("o_orderdate").alias("order_date"),
        finite_or_null("o_totalprice").alias("amount"),
    )
