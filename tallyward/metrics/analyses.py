"""Multi-step aggregations: period-over-period, cross-table and level-of-detail analyses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.columns import case_when
from tallyward.functions.numbers import money_sum, percent
from tallyward.metrics.model import MetricModel

MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def compare_periods(
    model: MetricModel,
    df: DataFrame,
    date_column: str,
    dimensions: Sequence[str],
    metrics: Mapping[str, str],
    grains: Sequence[str] = tuple(MONTHS_PER_GRAIN),
) -> DataFrame:
    """Compute metrics per calendar period, with the preceding period's value in `prior_<name>`.

    `metrics` maps output names to metrics. The prior value is null if that period has no rows; it never
    falls back to an older period. Each window partition has one row per period, regardless of input size.
    """
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc(date_column, grain).alias("period_start"),
        )
        for grain in grains
    )
    totals = (
        df.select("*", F.inline(F.array(*periods)))
        .groupBy(*model.group_columns(dimensions), "grain", "period_start")
        .agg(
            *(
                model.metric(metric).column().alias(name)
                for name, metric in metrics.items()
            )
        )
    )
    window = Window.partitionBy(
        *(model.dimension(name).name for name in dimensions), "grain"
    ).orderBy("period_start")
    is_consecutive = F.add_months(
        F.lag("period_start").over(window), case_when("grain", MONTHS_PER_GRAIN)
    ) == F.col("period_start")
    return totals.withColumns(
        {
            f"prior_{name}": F.when(is_consecutive, F.lag(name).over(window))
            for name in metrics
        }
    )


def aggregate_level_of_detail(
    model: MetricModel,
    df: DataFrame,
    detail_dimensions: Sequence[str],
    dimensions: Sequence[str],
    metric: str,
    filters: Sequence[str] = (),
) -> DataFrame:
    """Compute a metric per `detail_dimensions` group, then roll it up to `dimensions` as count, sum, max and mean."""
    metric_name = model.metric(metric).name
    return (
        model.query(df, [*dimensions, *detail_dimensions], [metric], filters)
        .groupBy(*(model.dimension(name).name for name in dimensions))
        .agg(
            F.count("*").alias("members"),
            F.sum(metric_name).alias("total"),
            F.max(metric_name).alias("highest"),
        )
        .withColumn("mean", F.col("total").cast("double") / F.col("members"))
    )


def aggregate_across_tables(
    entities: DataFrame, join_key: str, *tables: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Left-join aggregates from several tables to `entities`, using 0 where a table has no matching rows.

    Each table is aggregated before the join, so join fan-out cannot inflate the totals.
    """
    for df, aggregates in tables:
        totals = df.groupBy(join_key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        entities = entities.join(totals, join_key, "left").withColumns(
            {name: F.zeroifnull(name) for name in aggregates}
        )
    return entities


def client_overview(
    clients: DataFrame, campaigns: DataFrame, facts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Summarize campaign count, budget, spend, revenue and document count for each client."""
    overview = aggregate_across_tables(
        clients.select("client_id", "client_name"),
        "client_id",
        (
            campaigns,
            {"campaign_count": F.count("*"), "total_budget": money_sum("budget")},
        ),
        (
            facts,
            {"total_spend": money_sum("spend"), "total_revenue": money_sum("revenue")},
        ),
        (documents, {"document_count": F.count("*")}),
    )
    return overview.withColumn(
        "budget_used_pct", percent("total_spend", "total_budget", 1)
    )
