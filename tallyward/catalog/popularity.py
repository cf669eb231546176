"""Table usage statistics and usage-based ranking."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.columns import distinct_non_null
from tallyward.governance.roles import is_grant_to
from tallyward.operators.joins import lookup
from tallyward.operators.ordered import with_row_number
from tallyward.sources.workspace import materialize


class SignalWeights(NamedTuple):
    """Score weights for matched search terms, having a metric definition, log query count and read recency."""

    relevance: float = 4.0
    authority: float = 2.0
    popularity: float = 1.0
    freshness: float = 1.0


def extract_table_reads(accesses: DataFrame) -> DataFrame:
    """Return one row per access log row and base table read. Duplicate log rows are preserved."""
    table_names = distinct_non_null(
        F.transform("base_objects_accessed.object_name", lambda name: F.upper(name))
    )
    return accesses.select(
        "query_id",
        "user_name",
        "query_start_time",
        F.explode(table_names).alias("object_name"),
    )


def aggregate_table_usage(accesses: DataFrame) -> DataFrame:
    """Compute the query count, user count and last read time per table."""
    per_user = (
        extract_table_reads(accesses)
        .distinct()
        .groupBy("object_name", "user_name")
        .agg(
            F.count("*").alias("queries"), F.max("query_start_time").alias("last_read")
        )
    )
    return per_user.groupBy("object_name").agg(
        F.sum("queries").alias("query_count"),
        F.count("user_name").alias("user_count"),
        F.max("last_read").alias("last_read"),
    )


def rank_by_popularity(accesses: DataFrame) -> DataFrame:
    """Return table usage with a dense rank by query count; only the distinct counts are sorted."""
    usage = materialize(aggregate_table_usage(accesses))
    ranks = with_row_number(
        usage.select("query_count").distinct(),
        [],
        [F.desc("query_count")],
        "popularity_rank",
    )
    return lookup(usage, ranks, ["query_count"])


def estimate_rolling_users(
    accesses: DataFrame, window_days: int = 7, log2_buckets: int = 14
) -> DataFrame:
    """Estimate distinct users over the trailing `window_days` for each table and day with a read.

    Merges one HyperLogLog sketch per table and day over the window to avoid shuffling individual users. The
    default sketch size has a standard error of 0.8%, and low cardinalities are nearly exact.
    """
    daily_sketches = (
        extract_table_reads(accesses.where(F.isnotnull("user_name")))
        .groupBy("object_name", F.to_date("query_start_time").alias("read_date"))
        .agg(F.hll_sketch_agg(F.xxhash64("user_name"), log2_buckets).alias("users"))
    )
    window = (
        Window.partitionBy("object_name")
        .orderBy(F.unix_date("read_date"))
        .rangeBetween(1 - window_days, 0)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("users").over(window))
    return daily_sketches.select(
        "object_name", "read_date", estimate.alias("weekly_users")
    )


def rank_for_search(
    grants: DataFrame,
    accesses: DataFrame,
    modelled_tables: DataFrame,
    search_terms: Sequence[str],
    today: date,
    weights: SignalWeights = SignalWeights(),
) -> DataFrame:
    """Rank the tables granted to each role by a weighted sum of four signals.

    Ties are broken on the individual signals, so a table that is better on one and worse on none always ranks higher.
    """
    is_readable = (
        is_grant_to("ROLE")
        & (F.col("privilege") == "SELECT")
        & (F.col("granted_on") == "TABLE")
    )
    readable_tables = grants.where(is_readable & F.isnotnull("object_name")).select(
        F.col("grantee_name").alias("role_name"),
        F.upper("object_name").alias("object_name"),
    )
    relevance = sum(
        (
            F.col("object_name").contains(term.upper()).cast("int")
            for term in search_terms
        ),
        F.lit(0),
    )
    signals = (
        readable_tables.distinct()
        .withColumn("relevance", relevance)
        .transform(
            lookup,
            modelled_tables.withColumn("is_modelled", F.lit(True)),
            ["object_name"],
        )
        .transform(
            lookup, aggregate_table_usage(accesses).drop("user_count"), ["object_name"]
        )
        .fillna({"is_modelled": False, "query_count": 0})
    )
    days_since_read = F.greatest(
        F.datediff(F.lit(today), F.to_date("last_read")), F.lit(0)
    )
    score = (
        weights.relevance * F.col("relevance")
        + weights.authority * F.col("is_modelled").cast("int")
        + weights.popularity * F.log1p("query_count")
        + weights.freshness
        * F.when(F.isnotnull("last_read"), 1 / (1 + days_since_read)).otherwise(0)
    )
    order_by = [
        score.desc(),
        *map(F.desc, ("relevance", "is_modelled", "query_count", "last_read")),
        "object_name",
    ]
    ranked = with_row_number(signals, ["role_name"], order_by, "result_rank")
    return ranked.withColumn("result_rank", F.col("result_rank").cast("int"))
