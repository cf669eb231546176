"""Answer a table of business questions using the metric model, document search or both.

A question that names a metric returns one value per metric, period, client and segment it mentions. Breakdowns
are ranked, limited or filtered by budget status on request. A question that asks for reasons or strategy, or
names no metric, returns documents. A question with an unrecognized qualifier returns documents and the
unresolved words, but no metric values.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.agents.questions import (
    BUDGET_CONDITIONS,
    PACING_METRIC,
    build_metric_requests,
    parse_questions,
)
from tallyward.campaigns.mart import MEASURES
from tallyward.functions.columns import case_when
from tallyward.functions.numbers import money_sum, ratio
from tallyward.functions.text import normalize_text
from tallyward.functions.times import Period
from tallyward.metrics.model import MetricModel
from tallyward.operators.joins import lookup, salted_join
from tallyward.operators.ordered import with_row_number
from tallyward.search.index import SearchIndex
from tallyward.search.keywords import Bm25, merge_scopes
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

# Search scope for questions that name no client.
_ALL_CLIENTS = ""

_METRIC_RESULT_SCHEMA = """
    wording string, metric string, period_start date, period_end date, selection string, breakdown string,
    breakdown_value string, metric_value double, qualifier string, figure_rank bigint"""

# Lower is better for these metrics. Higher is better for all others except pacing.
_COST_METRICS = ("m_cpm", "m_cpc")


def answer_questions(
    requests: DataFrame,
    model: MetricModel,
    star: DataFrame,
    clients: DataFrame,
    index: SearchIndex,
    today: date,
    limit: int = 5,
) -> DataFrame:
    """Return one row per request and metric value or document; a request with neither gets one empty row.

    `star` holds the model's fact rows, and `index` must have the attributes `title` and `client_name`. Each
    metric row includes its period and `selection`, and its value is null if there is no matching delivery data.
    """
    questions = materialize(
        parse_questions(
            _normalize_questions(requests).select("wording").distinct(),
            model,
            clients,
            today,
        )
    )
    metric_results = _compute_metrics(
        materialize(build_metric_requests(questions, model)), model, star
    )

    searches = questions.where(F.col("route") != "METRICS").select(
        F.col("wording").alias("request_id"),
        F.col("topic").alias("question"),
        F.explode_outer("clients").alias("scope"),
    )
    scopes = F.array_distinct(F.array(F.lit(_ALL_CLIENTS), "client_name"))
    scoped_docs = index.documents.withColumn("scope", F.explode(scopes))
    hits = merge_scopes(
        Bm25().search_scopes(
            index, searches.fillna(_ALL_CLIENTS, "scope"), limit, scoped_docs
        ),
        limit,
    )
    documents = index.with_attributes(
        hits.withColumnRenamed("request_id", "wording"), "title"
    )

    results = metric_results.unionByName(documents, allowMissingColumns=True)
    answers = materialize(
        questions.select("wording", "route", "unresolved").join(
            results, "wording", "left"
        )
    )
    return salted_join(_normalize_questions(requests), answers, ["wording"]).drop(
        "wording"
    )


def join_metrics_with_documents(
    facts: DataFrame,
    clients: DataFrame,
    index: SearchIndex,
    period: Period,
    question: str,
    limit: int = 5,
) -> DataFrame:
    """Join each client's spend and ROAS to its documents matching `question`; `index` needs `client_id` and `title`."""
    client_metrics = (
        facts.where(period.has_date("perf_date"))
        .groupBy("client_id")
        .agg(
            money_sum("spend").alias("total_spend"),
            ratio(F.sum("revenue"), F.sum("spend"), 2).alias("roas"),
        )
        .join(clients, "client_id", "left_semi")
    )
    client_id = F.col("client_id")
    searches = clients.select(
        client_id.alias("request_id"),
        client_id.alias("scope"),
        F.lit(question).alias("question"),
    )
    hits = Bm25().search_scopes(
        index, searches, limit, index.documents.withColumn("scope", client_id)
    )
    documents = index.with_attributes(hits, "title").withColumnRenamed(
        "scope", "client_id"
    )
    return client_metrics.join(documents, "client_id", "left").select(
        "client_id",
        F.zeroifnull("result_rank").alias("result_rank"),
        "total_spend",
        "roas",
        "doc_id",
        "title",
        "score",
    )


def _normalize_questions(requests: DataFrame) -> DataFrame:
    return requests.where(F.isnotnull("question")).select(
        "request_id", normalize_text("question").alias("wording")
    )


def _compute_metrics(
    metric_requests: DataFrame, model: MetricModel, star: DataFrame
) -> DataFrame:
    """Compute metric values for the output of `build_metric_requests`.

    Facts are aggregated at every requested grain in one pass before being joined to the requests. Only the
    distinct periods and dimension combinations are collected to the driver; both are bounded by the vocabulary.
    """
    periods = metric_requests.select("first", "last").distinct().collect()
    if not periods:
        return create_small_df(star.sparkSession, [], _METRIC_RESULT_SCHEMA)
    groupings = [
        tuple(row)
        for row in metric_requests.select("selection.dimension", "breakdowns")
        .distinct()
        .collect()
    ]
    grouping_keys = ["selection", "breakdowns"]
    request_keys = ["selection", "breakdowns", "first", "last"]
    metrics = [metric.name for metric in model.public_metrics()]
    totals = materialize(
        lookup(
            _aggregate_by_interval(star, model, periods, groupings),
            metric_requests.select(*request_keys).distinct(),
            grouping_keys,
            "inner",
        )
        .where(F.col("stretch").between(F.col("first"), F.col("last")))
        .groupBy(*request_keys, "breakdown_values")
        .agg(
            *model.metric_columns(metrics),
            (F.sum("spend") - F.sum("daily_budget_allocation")).alias("overspend")
        )
    )
    value = case_when("metric", {name: F.col(name).cast("double") for name in metrics})
    budget_filter = F.isnull("budget_test") | (
        F.signum("overspend") == case_when("budget_test", BUDGET_CONDITIONS)
    )
    results = salted_join(metric_requests, totals, request_keys, "left").where(
        budget_filter
    )
    results = _rank_metrics(
        results.select(
            *metric_requests.columns, "breakdown_values", value.alias("metric_value")
        ),
        metric_requests,
    )
    ranking = F.concat_ws(" ", "ranking.order", F.col("ranking.count").cast("string"))
    qualifiers = F.array_compact(F.array(F.nullif(ranking, F.lit("")), "budget_test"))
    selection = F.transform(
        "selection",
        lambda segment: F.concat(segment.dimension, F.lit("="), segment.value),
    )
    return results.select(
        "wording",
        "metric",
        F.col("first").alias("period_start"),
        F.col("last").alias("period_end"),
        _join_labels(selection).alias("selection"),
        _join_labels(F.col("breakdowns")).alias("breakdown"),
        _join_labels(F.col("breakdown_values")).alias("breakdown_value"),
        "metric_value",
        _join_labels(qualifiers).alias("qualifier"),
        "figure_rank",
    )


def _rank_metrics(results: DataFrame, metric_requests: DataFrame) -> DataFrame:
    """Add `figure_rank` to rows that request a `ranking`, keeping the top N groups if it specifies a count."""
    unranked = results.where(F.isnull("ranking")).withColumn(
        "figure_rank", F.lit(None).cast("bigint")
    )
    if metric_requests.dropna(subset="ranking").isEmpty():
        return unranked
    value = F.col("metric_value")
    score = case_when(
        "metric",
        {PACING_METRIC: -F.abs(value - 100)} | dict.fromkeys(_COST_METRICS, -value),
    ).otherwise(value)
    sort_key = case_when(
        "ranking.order",
        {"highest": -value, "lowest": value, "best": -score, "worst": score},
    )
    order_by = [sort_key.asc_nulls_last(), "breakdown_values"]
    ranked = with_row_number(
        results.dropna(subset="ranking"),
        metric_requests.columns,
        order_by,
        "figure_rank",
    )
    return unranked.unionByName(
        ranked.where("ranking.count IS NULL OR figure_rank <= ranking.count")
    )


def _aggregate_by_interval(
    star: DataFrame,
    model: MetricModel,
    periods: list,
    groupings: list[tuple[list, list]],
) -> DataFrame:
    """Sum measures for each grouping of filter and breakdown dimensions, per interval between period boundaries."""
    boundaries = sorted(
        {day for first, last in periods for day in (first, last + timedelta(1))}
    )
    interval_start = F.coalesce(
        *(F.when(F.col("perf_date") >= day, day) for day in reversed(boundaries))
    ).alias("stretch")
    dimensions = sorted(
        {name for selected, breakdowns in groupings for name in selected + breakdowns}
    )
    dimension_cols = (
        model.dimension(name).column().cast("string").alias(name) for name in dimensions
    )
    sums = [F.sum(name).alias(name) for name in MEASURES]
    date_range = Period(boundaries[0], boundaries[-1] - timedelta(1))
    preaggregated = (
        star.where(date_range.has_date("perf_date"))
        .groupBy(interval_start, *dimension_cols)
        .agg(*sums)
    )

    def get_grain_id(names: list[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in names
        )

    grains = {
        get_grain_id(selected + breakdowns): sorted({*selected, *breakdowns})
        for selected, breakdowns in groupings
    }
    by_grain = preaggregated.groupingSets(
        [["stretch", *names] for names in grains.values()], "stretch", *dimensions
    )
    grain_lookup = create_small_df(
        star.sparkSession,
        [
            (get_grain_id(selected + breakdowns), selected, breakdowns)
            for selected, breakdowns in groupings
        ],
        "grain bigint, selected array<string>, breakdowns array<string>",
    )

    def get_dimension_value(name: Column) -> Column:
        return case_when(
            name, {dimension: F.col(dimension) for dimension in dimensions}
        ).cast("string")

    selection = F.transform(
        "selected",
        lambda name: F.struct(
            name.alias("dimension"), get_dimension_value(name).alias("value")
        ),
    )
    labels = {
        "selection": selection,
        "breakdown_values": F.transform("breakdowns", get_dimension_value),
    }
    return (
        by_grain.agg(F.grouping_id().alias("grain"), *sums)
        .join(grain_lookup, "grain")
        .withColumns(labels)
    )


def _join_labels(labels: Column) -> Column:
    return F.when(F.size(labels) > 0, F.array_join(labels, "; ", "unknown"))
