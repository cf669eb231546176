"""Share data through per-consumer tables and privacy-preserving aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.times import interval_lit
from tallyward.governance.policies import TablePolicy
from tallyward.metrics.model import MetricModel, UnknownNameError
from tallyward.operators.joins import lookup
from tallyward.operators.ordered import with_previous_value
from tallyward.sources.stored import write_table
from tallyward.sources.workspace import materialize, run_concurrently


class PolicyViolation(PermissionError):
    """Raised when a request would expose data that a policy protects."""


@dataclass(frozen=True)
class AggregationPolicy:
    """A policy that releases only groups with at least `min_entities` distinct entities.

    Requests select dimensions, sums and ratios from `offered` by name. Custom expressions are not allowed,
    because they could list a group's rows or isolate a single row's value.
    """

    entity: str
    min_entities: int
    offered: MetricModel

    def aggregate(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        metrics: Sequence[str],
        count_as: str = "entity_count",
    ) -> DataFrame:
        try:
            group_cols = self.offered.group_columns(map(str, group_by))
            metric_cols = self.offered.metric_columns(map(str, metrics))
        except UnknownNameError as exc:
            raise PolicyViolation(str(exc)) from exc
        totals = df.groupBy(*group_cols).agg(
            F.count_distinct(self.entity).alias(count_as), *metric_cols
        )
        return totals.where(F.col(count_as) >= self.min_entities)


def publish(
    df: DataFrame,
    policy: TablePolicy,
    consumers: Sequence[str],
    output_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite each consumer role's table with the data visible to that role, and return the union of the tables.

    The source is read once, and the policy is applied before any write, including intermediate results.
    Each consumer's directory, `<output_dir>/<role>`, only ever contains its current share.
    """
    visible_df = materialize(policy.as_seen_by_each(df, consumers, "consumer_role"))

    def publish_to(role: str) -> DataFrame:
        share_df = visible_df.where(F.col("consumer_role") == role).drop(
            "consumer_role"
        )
        written_df = write_table(
            share_df, f"{output_dir}/{role}", file_format=file_format
        )
        return written_df.select(F.lit(role).alias("consumer_role"), "*")

    shares = run_concurrently(
        df.sparkSession, *(partial(publish_to, role) for role in consumers)
    )
    return reduce(DataFrame.unionByName, shares)


def compute_audience_overlap(
    impressions: DataFrame,
    identities: DataFrame,
    customers: DataFrame,
    min_matched: int = 5,
) -> DataFrame:
    """Compute each campaign's publisher reach and its overlap with the advertiser's customers.

    The inputs come from three parties: `(campaign_id, device_id)`, `(device_id, person_id)` and `(person_id)`.
    To protect individuals, only aggregates are returned and campaigns below `min_matched` are suppressed.
    """
    devices = impressions.select("campaign_id", "device_id").dropna().distinct()
    audience = lookup(
        devices,
        identities.select("device_id", "person_id").dropna().distinct(),
        ["device_id"],
        "inner",
    )
    customer_flags = customers.select(
        "person_id", F.lit(True).alias("is_customer")
    ).distinct()
    return (
        lookup(
            audience.select("campaign_id", "person_id").distinct(),
            customer_flags,
            ["person_id"],
        )
        .groupBy("campaign_id")
        .agg(F.count("*").alias("reach"), F.count("is_customer").alias("matched"))
        .where(F.col("matched") >= min_matched)
        .withColumn("match_rate", F.col("matched") / F.col("reach"))
    )


def last_touch_attribution(
    events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each purchase to the user's most recent prior view or click within the lookback window.

    Purchases and touches are sorted into one sequence to avoid joining each purchase to every touch.
    On equal timestamps, purchases sort first and the touch that takes precedence sorts last.
    """
    journey = events.where(
        F.col("event_type").isin("purchase", "view", "click")
    ).dropna(subset=["user_id", "ts"])
    journey = journey.select("event_id", "user_id", "ts", "event_type").distinct()
    is_touch = F.col("event_type") != "purchase"
    order_by = ["ts", is_touch, "event_id", F.desc("event_type")]
    touch_struct = F.when(is_touch, F.struct("event_id", "event_type", "ts"))
    with_last_touch = with_previous_value(
        journey, ["user_id"], order_by, touch_struct, "touch"
    )
    attributed_touch = F.when(
        F.col("touch.ts") >= F.col("ts") - interval_lit(lookback), F.col("touch")
    )
    return with_last_touch.where(~is_touch).select(
        F.col("event_id").alias("conversion_id"),
        "user_id",
        F.col("ts").alias("converted_at"),
        attributed_touch["event_id"].alias("touch_id"),
        attributed_touch["event_type"].alias("touch_type"),
        attributed_touch["ts"].alias("touched_at"),
    )
