"""Plans that query the metric models."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.campaigns.mart import join_dimensions, aggregate_monthly_facts
from tallyward.functions.numbers import percent
from tallyward.metrics import analyses
from tallyward.metrics.definitions import (
    ORDER_MODEL,
    build_campaign_model,
    join_orders_to_regions,
)
from tallyward.plans.campaigns import STAR_TABLES
from tallyward.plans.defaults import TODAY
from tallyward.plans.sql_parts import DOCUMENTS, STAR_JOIN, exact_ratio
from tallyward.search.documents import current_documents
from tallyward.sources.tables import read_table, read_tables

DASHBOARD_GRAINS = {
    "total": [],
    "channel": ["channel"],
    "segment": ["vertical", "tier"],
    "objective_month": ["objective", "month"],
    "client_month": ["client", "month"],
}
DASHBOARD_METRICS = (
    "m_impressions",
    "m_clicks",
    "m_conversions",
    "m_spend",
    "m_revenue",
    "m_roas",
    "m_ctr_pct",
    "m_cpm",
    "m_cpc",
    "m_cvr_pct",
    "m_budget_utilization_pct",
)
FILTER_REQUESTS = ([], ["active"], ["this_year"], ["enterprise", "this_year"])


def metrics_at_any_grain(
    spark: SparkSession,
    data_dir: str,
    grains: Mapping[str, Sequence[str]] = DASHBOARD_GRAINS,
    metrics: Sequence[str] = DASHBOARD_METRICS,
    filters: Sequence[str] = ("all_dates",),
    today: date = TODAY,
) -> DataFrame:
    """Compute campaign metrics at multiple grains in one pass, resolving requested fields by name or synonym."""
    enriched_facts = join_dimensions(*read_tables(spark, data_dir, *STAR_TABLES))
    return build_campaign_model(today).query_grains(
        enriched_facts, grains, metrics, filters
    )


METRICS_AT_ANY_GRAIN_SQL = f"""
    SELECT CASE WHEN grouping(channel_name) = 0 THEN 'channel' WHEN grouping(tier) = 0 THEN 'segment'
                WHEN grouping(objective) = 0 THEN 'objective_month'
                WHEN grouping(client_name) = 0 THEN 'client_month' ELSE 'total' END AS grain,
           channel_name, vertical, tier, objective, client_name, perf_month,
           sum(impressions)::BIGINT AS m_impressions, sum(clicks)::BIGINT AS m_clicks,
           sum(conversions)::BIGINT AS m_conversions, sum(spend) AS m_spend, sum(revenue) AS m_revenue,
           {exact_ratio("sum(revenue)", "sum(spend)", 2)} AS m_roas,
           {exact_ratio("100 * sum(clicks)", "sum(impressions)", 3)} AS m_ctr_pct,
           {exact_ratio("1000 * sum(spend)", "sum(impressions)", 2)} AS m_cpm,
           {exact_ratio("sum(spend)", "sum(clicks)", 2)} AS m_cpc,
           {exact_ratio("100 * sum(conversions)", "sum(clicks)", 2)} AS m_cvr_pct,
           {exact_ratio("100 * sum(spend)", "sum(daily_budget_allocation)", 1)} AS m_budget_utilization_pct
    FROM (SELECT *, date_trunc('month', perf_date)::DATE AS perf_month FROM {STAR_JOIN})
    GROUP BY GROUPING SETS (
        (), (channel_name), (vertical, tier), (objective, perf_month), (client_name, perf_month))
    HAVING count(*) > 0"""


def metric_period_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's monthly, quarterly and yearly spend and ROAS with the immediately preceding period."""
    facts = aggregate_monthly_facts(
        read_table(spark, data_dir, "fact_daily_performance"), ["client_id"]
    )
    metrics = {"spend": "m_spend", "roas": "m_roas"}
    comparison = analyses.compare_periods(
        build_campaign_model(TODAY), facts, "perf_date", ["client_id"], metrics
    )
    return comparison.withColumn(
        "spend_change_pct",
        percent(F.col("spend") - F.col("prior_spend"), "prior_spend", 1),
    )


METRIC_PERIOD_COMPARE_SQL = f"""
    WITH periods AS (
        SELECT client_id, grain, months, date_trunc(grain, perf_date)::DATE AS period_start,
               sum(spend) AS spend, {exact_ratio("sum(revenue)", "sum(f.spend)", 2)} AS roas
        FROM fact_daily_performance f, (VALUES ('month', 1), ('quarter', 3), ('year', 12)) g(grain, months)
        GROUP BY 1, 2, 3, 4)
    SELECT n.client_id, n.grain, n.period_start, n.spend, n.roas, p.spend AS prior_spend,
           p.roas AS prior_roas, {exact_ratio("100 * (n.spend - p.spend)", "p.spend", 1)} AS spend_change_pct
    FROM periods n LEFT JOIN periods p ON p.client_id = n.client_id AND p.grain = n.grain
     AND p.period_start = n.period_start - to_months(n.months)"""


def metric_named_filters(
    spark: SparkSession,
    data_dir: str,
    filter_sets: Sequence[Sequence[str]] = FILTER_REQUESTS,
    today: date = TODAY,
) -> DataFrame:
    """Compute net return by channel for each set of named filters; the date range defaults to the last 12 months."""
    enriched_facts = join_dimensions(*read_tables(spark, data_dir, *STAR_TABLES))
    filters_by_request = {
        "+".join(filters) or "none": filters for filters in filter_sets
    }
    return build_campaign_model(today).query_requests(
        enriched_facts, filters_by_request, ["channel"], ["fact_rows", "net_return"]
    )


METRIC_NAMED_FILTERS_SQL = f"""
    SELECT request_name, channel_name, count(*) AS fact_rows, sum(revenue - spend) AS net_return
    FROM {STAR_JOIN}, (VALUES ('none'), ('active'), ('this_year'), ('enterprise+this_year')) r(request_name)
    WHERE perf_date BETWEEN if(request_name LIKE '%this_year', DATE '2026-01-01', DATE '2025-06-18')
                        AND DATE '2026-06-18'
      AND (request_name <> 'active' OR status = 'Active')
      AND (request_name NOT LIKE 'enterprise%' OR tier = 'Enterprise')
    GROUP BY 1, 2"""


def metric_across_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budget, delivery and document totals per client without double counting from join fan-out."""
    facts, campaigns, clients, revisions = read_tables(
        spark, data_dir, *STAR_TABLES, "doc_revisions"
    )
    return analyses.client_overview(
        clients, campaigns, facts, current_documents(revisions)
    )


METRIC_ACROSS_TABLES_SQL = f"""
    SELECT *, {exact_ratio("100 * total_spend", "total_budget", 1)} AS budget_used_pct
    FROM (SELECT client_id, client_name FROM dim_client) k,
    LATERAL (SELECT count(*) AS campaign_count, coalesce(sum(budget), 0) AS total_budget
             FROM dim_campaign WHERE client_id = k.client_id),
    LATERAL (SELECT coalesce(sum(spend), 0) AS total_spend, coalesce(sum(revenue), 0) AS total_revenue
             FROM fact_daily_performance WHERE client_id = k.client_id),
    LATERAL (SELECT count(*) AS document_count FROM {DOCUMENTS} WHERE client_id = k.client_id)"""


def metric_level_of_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client count and the total, maximum and mean client spend by vertical and quarter."""
    facts, clients = read_tables(
        spark, data_dir, "fact_daily_performance", "dim_client"
    )
    monthly_facts = aggregate_monthly_facts(facts, ["client_id"]).join(
        clients, "client_id"
    )
    spend_stats = analyses.aggregate_level_of_detail(
        build_campaign_model(TODAY),
        monthly_facts,
        ["client_id"],
        ["vertical", "quarter"],
        "m_spend",
        ["all_dates"],
    )
    return spend_stats.withColumnsRenamed(
        {
            "members": "client_count",
            "total": "total_spend",
            "highest": "max_client_spend",
            "mean": "mean_client_spend",
        }
    )


METRIC_LEVEL_OF_DETAIL_SQL = """
    SELECT vertical, perf_quarter, count(*) AS client_count, sum(total) AS total_spend,
           max(total) AS max_client_spend, avg(total) AS mean_client_spend
    FROM (SELECT vertical, date_trunc('quarter', perf_date)::DATE AS perf_quarter, client_id,
                 sum(spend) AS total
          FROM fact_daily_performance JOIN dim_client USING (client_id) GROUP BY 1, 2, 3)
    GROUP BY 1, 2"""


def dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per value of each enumerated dimension and flag values not declared in the model."""
    return build_campaign_model(TODAY).profile(
        join_dimensions(*read_tables(spark, data_dir, *STAR_TABLES))
    )


DIMENSION_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension_name, {name} AS dimension_value, count(perf_id) AS fact_rows,
           list_contains({values}, {name}) AS is_declared
    FROM {STAR_JOIN} FULL JOIN (SELECT unnest({values}) AS {name}) USING ({name}) GROUP BY {name}"""
    for name, values in {
        "objective": [
            "Brand Awareness",
            "Lead Generation",
            "Direct Response",
            "Retargeting",
        ],
        "status": ["Active", "Completed"],
        "vertical": ["Retail", "Finance", "Healthcare", "Technology", "Consumer Goods"],
        "tier": ["Enterprise", "Mid-Market", "SMB"],
        "channel_name": [
            "Paid Search",
            "Social Media",
            "Display",
            "Connected TV",
            "Streaming Audio",
        ],
        "channel_type": ["Digital", "Video", "Audio"],
    }.items()
)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per sales region."""
    orders = join_orders_to_regions(
        *read_tables(spark, data_dir, "orders", "customer", "nation", "region")
    )
    return ORDER_MODEL.query(orders, ["region"], ["revenue", "order_count"]).orderBy(
        F.desc("revenue"), "region_name"
    )


REVENUE_BY_REGION_SQL = """
    SELECT r_name AS region_name, sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS revenue,
           count(*) AS order_count
    FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey GROUP BY 1"""
