"""Query runtime and queueing metrics for tuning and sizing warehouses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import CREDITS_TYPE, ratio, whole
from tallyward.functions.times import (
    MICROSECOND,
    Period,
    floor_time,
    interval_lit,
    floor_div_interval,
)
from tallyward.operators.ranking import top_per_key

LOAD_INTERVAL = timedelta(minutes=5)
_HOUR = timedelta(hours=1)
_MILLISECOND = timedelta(milliseconds=1)


def top_users(queries: DataFrame, period: Period, limit: int = 30) -> DataFrame:
    """Return the user and warehouse pairs that used the most cloud services credits."""
    elapsed_ms = F.sum("total_elapsed_time")
    return (
        _filter_successful_queries(queries)
        .where(period.has_time("start_time") & F.isnotnull("warehouse_name"))
        .select(
            "query_id",
            "user_name",
            "warehouse_name",
            "total_elapsed_time",
            "credits_used_cloud_services",
        )
        .distinct()
        .groupBy("user_name", "warehouse_name")
        .agg(
            F.count("*").alias("query_count"),
            whole(elapsed_ms, 1000).alias("total_elapsed_sec"),
            ratio(elapsed_ms, F.lit(_HOUR // _MILLISECOND), 2).alias("total_hours"),
            F.sum("credits_used_cloud_services")
            .cast(CREDITS_TYPE)
            .alias("cloud_credits"),
            (F.avg("total_elapsed_time") / 1000).alias("avg_elapsed_sec"),
        )
        .orderBy(
            F.desc_nulls_last("cloud_credits"),
            F.asc_nulls_last("user_name"),
            "warehouse_name",
        )
        .limit(limit)
    )


def find_long_running_queries(
    queries: DataFrame,
    period: Period,
    threshold: timedelta = timedelta(minutes=10),
    limit: int = 25,
    preview_length: int = 200,
) -> DataFrame:
    """Return the slowest successful queries above `threshold`, with a timing breakdown and query text preview."""
    return (
        _filter_successful_queries(queries)
        .where(
            period.has_time("start_time")
            & (F.col("total_elapsed_time") > threshold // _MILLISECOND)
        )
        .select(
            "total_elapsed_time",
            "query_id",
            "user_name",
            "warehouse_name",
            "warehouse_size",
            "query_type",
            whole("total_elapsed_time", 1000).alias("elapsed_seconds"),
            whole("compilation_time", 1000).alias("compile_seconds"),
            whole("execution_time", 1000).alias("execute_seconds"),
            "partitions_scanned",
            "partitions_total",
            F.substring("query_text", 1, preview_length).alias("query_preview"),
        )
        .distinct()
        .orderBy(F.desc("total_elapsed_time"), "query_id")
        .limit(limit)
        .drop("total_elapsed_time")
    )


def latency_percentiles(queries: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50/p95/p99 latency per warehouse and week, using mergeable sketches with rank error `1/accuracy`."""
    week = F.trunc(F.to_date("start_time"), "week").alias("week_start")
    runs = _filter_successful_queries(queries).where(
        F.isnotnull("warehouse_name") & F.isnotnull("total_elapsed_time")
    )
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "total_elapsed_time", [p / 100 for p in percentiles], accuracy
    )
    return (
        runs.select("query_id", "warehouse_name", week, "total_elapsed_time")
        .distinct()
        .groupBy("warehouse_name", "week_start")
        .agg(
            F.count("*").alias("query_count"),
            *(quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
        )
    )


def find_peak_queue_hours(
    queries: DataFrame, period: Period, limit: int = 24
) -> DataFrame:
    """Return each warehouse's top hours by average queue depth, with each hour's peak five-minute load.

    Queue waits are split at five-minute interval boundaries. An interval's load is its total wait time
    divided by its duration, which is the mean number of queued queries.
    """
    wait_end = F.col("start_time") + interval_lit(_MILLISECOND) * F.col(
        "queued_overload_time"
    )
    # The maximum wait determines the scan's lookback; computing it reads only one column.
    max_wait_ms = queries.agg(F.max("queued_overload_time")).first()[0] or 0
    lookback_days = min(
        max(max_wait_ms, 0) // (timedelta(days=1) // _MILLISECOND) + 1,
        period.first.toordinal() - 1,
    )
    waits = (
        queries.where(
            Period(period.first - timedelta(lookback_days), period.last).has_time(
                "start_time"
            )
        )
        .where(F.isnotnull("warehouse_name") & (F.col("queued_overload_time") > 0))
        .select(
            "query_id",
            "warehouse_name",
            F.greatest("start_time", period.start()).alias("since"),
            F.least(wait_end, period.end()).alias("until"),
        )
        .where(F.col("since") < F.col("until"))
        .distinct()
    )
    intervals = F.sequence(
        floor_time("since", LOAD_INTERVAL),
        F.col("until") - interval_lit(MICROSECOND),
        interval_lit(LOAD_INTERVAL),
    )
    overlap = F.least(
        "until", F.col("interval") + interval_lit(LOAD_INTERVAL)
    ) - F.greatest("since", "interval")
    hourly_load = (
        waits.withColumn("interval", F.explode(intervals))
        .groupBy("warehouse_name", "interval")
        .agg(F.sum(floor_div_interval(overlap, MICROSECOND)).alias("waited"))
        .groupBy("warehouse_name", floor_time("interval", _HOUR).alias("load_hour"))
        .agg(
            (F.sum("waited") / (_HOUR // MICROSECOND)).alias("avg_queued"),
            (F.max("waited") / (LOAD_INTERVAL // MICROSECOND)).alias("peak_queued"),
        )
    )
    return top_per_key(
        hourly_load,
        ["warehouse_name"],
        [F.desc("avg_queued"), "load_hour"],
        limit,
        "place",
    ).drop("place")


def _filter_successful_queries(queries: DataFrame) -> DataFrame:
    return queries.where(F.col("execution_status") == "SUCCESS")
