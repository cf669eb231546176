"""Campaign plans: the mart, planning tables, standard reports and uploaded targets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.campaigns import mart, planning, reports, targets
from tallyward.campaigns.deployment import CampaignCatalog
from tallyward.functions.times import Period
from tallyward.plans.defaults import TODAY, resolve_output_dir
from tallyward.plans.sql_parts import STAR_JOIN, csv_lines, exact_ratio
from tallyward.sources.staged import build_quarantine_rows
from tallyward.sources.stored import write_table
from tallyward.sources.tables import read_table, read_tables, table_path
from tallyward.sources.workspace import materialize

STAR_TABLES = ("fact_daily_performance", "dim_campaign", "dim_client")
PLANNING_CALENDAR = Period(date(2025, 1, 1), date(2026, 6, 30))

_ROAS_SQL = f"{exact_ratio('sum(revenue)', 'sum(spend)', 2)} AS roas"
_ROUNDED_TOTALS_SQL = "round(sum(spend))::BIGINT AS total_spend, round(sum(revenue))::BIGINT AS total_revenue"
_THIS_YEAR = "perf_date BETWEEN '2026-01-01' AND '2026-06-18'"
_TARGETS_SQL = csv_lines("targets", "client_name", "target_month", "spend_target")
_NORMALIZED_NAME_SQL = "trim(regexp_replace(lower(client_name), ' +', ' ', 'g'), ' ')"


def campaign_mart_build(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate and load the campaign star schema, recompute campaign status and write the denormalized KPI table."""
    raw_tables = [
        spark.read.parquet(table_path(data_dir, name)) for name in STAR_TABLES
    ]
    return mart.build_mart(
        *raw_tables, today, resolve_output_dir(spark, output_dir)
    ).kpi


CAMPAIGN_MART_BUILD_SQL = f"""
    SELECT perf_id, perf_date, date_trunc('month', perf_date)::DATE AS perf_month,
           date_trunc('quarter', perf_date)::DATE AS perf_quarter, year(perf_date)::INT AS perf_year,
           campaign_id, campaign_name, objective, budget AS campaign_budget,
           start_date AS campaign_start_date, end_date AS campaign_end_date,
           if(end_date >= '2026-06-18', 'Active', 'Completed') AS campaign_status,
           client_id, client_name, vertical, tier, channel_name, channel_type,
           impressions, clicks, conversions, spend, revenue, daily_budget_allocation
    FROM {STAR_JOIN}"""


def campaign_catalog_deploy(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    schema: str = "campaign_analytics",
    output_dir: str | None = None,
) -> DataFrame:
    """Deploy the star schema as catalog tables with a KPI view.

    Loads prior months first, then the remaining facts, and reports after each load.
    """
    facts, campaigns, clients = (
        spark.read.parquet(table_path(data_dir, name)) for name in STAR_TABLES
    )
    catalog = CampaignCatalog(spark, schema)
    catalog.deploy(campaigns, clients, today, resolve_output_dir(spark, output_dir))

    def load_and_report(load_no: int, batch: DataFrame) -> DataFrame:
        catalog.load(batch)
        return materialize(
            catalog.client_quarters().select(F.lit(load_no).alias("load_no"), "*")
        )

    is_prior_month = F.col("perf_date") < Period.month_to_date(today).first
    return load_and_report(1, facts.where(is_prior_month)).union(
        load_and_report(2, facts.where(~is_prior_month))
    )


CAMPAIGN_CATALOG_DEPLOY_SQL = f"""
    SELECT load_no, client_id, perf_quarter, client_name, count(*) AS fact_rows,
           count(DISTINCT campaign_id) AS campaign_count, sum(spend) AS total_spend, sum(revenue) AS total_revenue
    FROM ({CAMPAIGN_MART_BUILD_SQL}), (VALUES (1), (2)) loads(load_no)
    WHERE load_no = 2 OR perf_date < '2026-06-01' GROUP BY ALL"""


def campaign_status(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return all campaigns, replacing the stored status with one derived from the end date."""
    return mart.with_current_status(read_table(spark, data_dir, "dim_campaign"), today)


CAMPAIGN_STATUS_SQL = """
    SELECT * REPLACE (if(end_date >= '2026-06-18', 'Active', 'Completed') AS status) FROM dim_campaign"""


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the star schema tables and the document feed as a post-load sanity check."""
    return mart.row_counts(
        {
            name: read_table(spark, data_dir, name)
            for name in (*STAR_TABLES, "doc_revisions")
        }
    )


LOAD_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in (*STAR_TABLES, "doc_revisions")
)


def campaign_flight_days(
    spark: SparkSession, data_dir: str, calendar: Period = PLANNING_CALENDAR
) -> DataFrame:
    """Allocate each campaign's budget across its flight dates."""
    return planning.explode_flight_days(
        read_table(spark, data_dir, "dim_campaign"), calendar
    )


CAMPAIGN_FLIGHT_DAYS_SQL = f"""
    SELECT campaign_id, day::DATE AS flight_date, client_id, channel_name,
           {exact_ratio("budget", "greatest(end_date - start_date, 1)", 2)}::DECIMAL(12, 2)
               AS daily_budget_allocation
    FROM dim_campaign
    JOIN generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY) days(day)
      ON day BETWEEN start_date AND end_date"""


def funnel_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive planned clicks, conversions, spend and revenue from delivered impressions and planning rates."""
    return planning.compute_planned_funnel(
        read_table(spark, data_dir, "fact_daily_performance")
    )


FUNNEL_MEASURES_SQL = """
    SELECT perf_id, floor(impressions * ctr)::BIGINT AS planned_clicks,
           floor(impressions * ctr * cvr)::BIGINT AS planned_conversions,
           round(impressions * 0.001 * cpm, 2)::DECIMAL(38, 2) AS planned_spend,
           round(impressions * 0.001 * cpm * roas, 2)::DECIMAL(38, 2) AS planned_revenue
    FROM fact_daily_performance
    JOIN (VALUES ('Paid Search', 0.04, 0.03, 11.5, 4), ('Social Media', 0.015, 0.02, 17.5, 2.25),
                 ('Display', 0.002, 0.0075, 5, 1.5), ('Connected TV', 0, 0, 35, 1),
                 ('Streaming Audio', 0.003, 0.0075, 15, 1.5)) rates(channel_name, ctr, cvr, cpm, roas)
    USING (channel_name)"""


def roas_by_channel(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Rank channels by year-to-date return on ad spend (ROAS)."""
    return reports.roas_by_channel(
        read_table(spark, data_dir, "fact_daily_performance"),
        Period.year_to_date(today),
    )


ROAS_BY_CHANNEL_SQL = f"""
    SELECT channel_name, {_ROAS_SQL} FROM fact_daily_performance WHERE {_THIS_YEAR} GROUP BY channel_name"""


def over_budget_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 active, over-budget campaigns by budget utilization."""
    return reports.over_budget_campaigns(*read_tables(spark, data_dir, *STAR_TABLES))


OVER_BUDGET_CAMPAIGNS_SQL = f"""
    SELECT campaign_name, client_name, channel_name, budget, sum(spend) AS total_spend,
           {exact_ratio("100 * sum(spend)", "budget", 1)} AS budget_utilization_pct
    FROM {STAR_JOIN} WHERE status = 'Active'
    GROUP BY 1, 2, 3, 4 HAVING sum(spend) > budget
    ORDER BY 6 DESC NULLS FIRST, 1, 2, 3, 4 LIMIT 20"""


def ctr_by_channel(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the year-to-date click-through rate for each clickable channel."""
    return reports.ctr_by_channel(
        read_table(spark, data_dir, "fact_daily_performance"),
        Period.year_to_date(today),
    )


CTR_BY_CHANNEL_SQL = f"""
    SELECT channel_name, {exact_ratio("100 * sum(clicks)", "sum(impressions)", 3)} AS ctr_pct,
           sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks
    FROM fact_daily_performance WHERE {_THIS_YEAR} AND channel_name <> 'Connected TV' GROUP BY 1"""


def recent_spend_by_channel(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return spend, revenue and ROAS per channel for the last 30 days."""
    facts = read_table(spark, data_dir, "fact_daily_performance")
    return reports.spend_by_channel(facts, Period.last_days(today, 30))


RECENT_SPEND_BY_CHANNEL_SQL = f"""
    SELECT channel_name, {_ROUNDED_TOTALS_SQL}, {_ROAS_SQL}
    FROM fact_daily_performance WHERE perf_date BETWEEN '2026-05-19' AND '2026-06-18' GROUP BY 1"""


def bottom_campaigns_by_cvr(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the bottom five campaigns by year-to-date conversion rate, among those with over 1,000 clicks."""
    return reports.bottom_campaigns_by_cvr(
        *read_tables(spark, data_dir, *STAR_TABLES), Period.year_to_date(today)
    )


BOTTOM_CAMPAIGNS_BY_CVR_SQL = f"""
    SELECT campaign_name, client_name, channel_name,
           {exact_ratio("100 * sum(conversions)", "sum(clicks)", 2)} AS cvr_pct,
           sum(clicks)::BIGINT AS total_clicks, sum(conversions)::BIGINT AS total_conversions
    FROM {STAR_JOIN} WHERE {_THIS_YEAR} AND channel_name <> 'Connected TV'
    GROUP BY 1, 2, 3 HAVING sum(clicks) > 1000 ORDER BY 4, 1, 2, 3 LIMIT 5"""


def channel_quarterly_trend(
    spark: SparkSession, data_dir: str, channel: str = reports.CONNECTED_TV
) -> DataFrame:
    """Return quarterly spend, impressions and cost per thousand impressions (CPM) for one channel."""
    return reports.quarterly_trend(
        read_table(spark, data_dir, "fact_daily_performance"), channel
    )


CHANNEL_QUARTERLY_TREND_SQL = f"""
    SELECT date_trunc('quarter', perf_date)::DATE AS perf_quarter, round(sum(spend))::BIGINT AS total_spend,
           sum(impressions)::BIGINT AS total_impressions,
           {exact_ratio("1000 * sum(spend)", "sum(impressions)", 2)} AS cpm
    FROM fact_daily_performance WHERE channel_name = 'Connected TV' GROUP BY 1"""


def top_clients_by_roas(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the top ten clients by quarter-to-date ROAS."""
    facts, clients = read_tables(
        spark, data_dir, "fact_daily_performance", "dim_client"
    )
    return reports.top_clients_by_roas(facts, clients, Period.quarter_to_date(today))


TOP_CLIENTS_BY_ROAS_SQL = f"""
    SELECT client_name, vertical, {_ROAS_SQL}, {_ROUNDED_TOTALS_SQL}
    FROM fact_daily_performance JOIN dim_client USING (client_id)
    WHERE perf_date BETWEEN '2026-04-01' AND '2026-06-18'
    GROUP BY 1, 2 ORDER BY 3 DESC NULLS LAST, 1, 2 LIMIT 10"""


def spend_by_objective(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return year-to-date spend, revenue, ROAS and campaign count per objective."""
    facts, campaigns = read_tables(
        spark, data_dir, "fact_daily_performance", "dim_campaign"
    )
    return reports.spend_by_objective(facts, campaigns, Period.year_to_date(today))


SPEND_BY_OBJECTIVE_SQL = f"""
    SELECT objective, {_ROUNDED_TOTALS_SQL}, {_ROAS_SQL}, count(DISTINCT campaign_id) AS campaign_count
    FROM fact_daily_performance JOIN dim_campaign USING (campaign_id) WHERE {_THIS_YEAR} GROUP BY 1"""


def client_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each manually entered name in the uploaded targets to the most similar client."""
    lines, clients = read_tables(spark, data_dir, "stage_lines", "dim_client")
    return targets.match_client_names(targets.read_targets(lines), clients)


CLIENT_NAME_MATCH_SQL = f"""
    WITH names AS (
        SELECT NULL AS client_id, NULL AS client_name, {_NORMALIZED_NAME_SQL} AS name FROM {_TARGETS_SQL}
        UNION SELECT client_id, client_name, {_NORMALIZED_NAME_SQL} FROM dim_client),
    grams AS (
        SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS g
        FROM names WHERE name <> ''),
    pairs AS (
        SELECT t.name, k.client_id, k.client_name,
               len(list_intersect(t.g, k.g)) / len(list_distinct(t.g || k.g)) AS similarity
        FROM grams t, grams k WHERE t.client_id IS NULL AND k.client_id IS NOT NULL AND len(t.g) > 0)
    SELECT t.name AS typed_name, p.client_id, p.client_name, similarity
    FROM grams t LEFT JOIN pairs p ON p.name = t.name AND similarity >= 0.5
    WHERE t.client_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY t.name ORDER BY similarity DESC, p.client_id) = 1"""


def uploaded_targets_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join uploaded monthly spend targets to actual spend and write invalid lines to a quarantine table."""
    lines, clients, facts = read_tables(
        spark, data_dir, "stage_lines", "dim_client", "fact_daily_performance"
    )
    uploaded_targets = targets.read_targets(lines)
    write_table(
        build_quarantine_rows(uploaded_targets, uploaded_targets["fault"]),
        f"{resolve_output_dir(spark, output_dir)}/quarantine",
    )
    return targets.compare_targets_with_spend(uploaded_targets, clients, facts)


UPLOADED_TARGETS_JOIN_SQL = rf"""
    WITH valid AS (
        SELECT file_path, line_no, TRY_CAST(target_month || '-01' AS DATE) AS first_day,
               TRY_CAST(spend_target AS DECIMAL(38, 2)) AS amount, {_NORMALIZED_NAME_SQL} AS name
        FROM {_TARGETS_SQL}
        WHERE regexp_full_match(target_month, '\d{{4}}-\d\d')
          AND regexp_full_match(spend_target, '\d{{1,12}}(\.\d\d?)?')),
    identified AS (
        SELECT *, (SELECT min(client_id) FROM dim_client WHERE {_NORMALIZED_NAME_SQL} = name) AS client_id
        FROM valid WHERE name IS NOT NULL AND first_day IS NOT NULL)
    SELECT file_path, line_no, first_day AS target_month, amount AS spend_target, m.client_id,
           if(m.client_id IS NULL, NULL, coalesce(sum(spend), 0)) AS actual_spend,
           actual_spend - amount AS spend_gap
    FROM identified m LEFT JOIN fact_daily_performance f
      ON f.client_id = m.client_id AND date_trunc('month', perf_date) = first_day
    GROUP BY 1, 2, 3, 4, 5"""
