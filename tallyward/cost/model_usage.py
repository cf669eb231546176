"""Token usage, credit usage and credit limits for hosted model requests."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions import json_values
from tallyward.functions.columns import case_when
from tallyward.functions.numbers import CREDITS_TYPE
from tallyward.functions.times import Period, is_within_lookback
from tallyward.operators.joins import lookup
from tallyward.operators.ordered import rolling_sum

ASSISTANT_SURFACES = ("CLI", "DESKTOP", "WEB")


class TokenPrice(NamedTuple):
    """Prices in USD per million tokens."""

    input: int | Decimal
    output: int | Decimal


TOKEN_PRICES = {
    "quill-large": TokenPrice(12, 60),
    "quill-medium": TokenPrice(4, 20),
    "quill-small": TokenPrice(1, 4),
}

# Cached input is billed at this fraction of the input price when a request has at least MIN_CACHED_TOKENS cached.
CACHED_PRICE_SHARE = Decimal("0.1")
MIN_CACHED_TOKENS = 1024

_TOKEN_COUNT_COLUMNS = {
    "input": "input_tokens",
    "output": "output_tokens",
    "cache_read_input": "cached_tokens",
}


def with_token_counts(requests: DataFrame) -> DataFrame:
    """Add `input_tokens`, `output_tokens` and `cached_tokens`. Missing or malformed counts are null."""
    counts = json_values.parse_to_columns(
        "tokens_granular", dict.fromkeys(_TOKEN_COUNT_COLUMNS, json_values.integer)
    )
    return requests.select("*", counts.alias(*_TOKEN_COUNT_COLUMNS.values()))


def get_recent_calls(
    requests: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(minutes=10),
    limit: int = 10,
) -> DataFrame:
    """Return the latest calls in the lookback window with their token counts."""
    call_columns = (
        "request_id",
        "start_time",
        "model_name",
        "user_name",
        "inference_region",
    )
    return (
        with_token_counts(
            requests.where(is_within_lookback("start_time", now, lookback))
        )
        .select(*call_columns, "input_tokens", "output_tokens")
        .orderBy(F.desc("start_time"), "request_id")
        .limit(limit)
    )


def tokens_by_model(requests: DataFrame, period: Period) -> DataFrame:
    """Aggregate request and token counts per model, ordered by input tokens descending."""
    return (
        with_token_counts(requests.where(period.has_time("start_time")))
        .groupBy("model_name")
        .agg(
            F.count("*").alias("requests"),
            *(F.sum(name).alias(name) for name in _TOKEN_COUNT_COLUMNS.values()),
        )
        .orderBy(F.desc("input_tokens"), "model_name")
    )


def assistant_credits(
    requests: DataFrame, now: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Aggregate credits and request counts per assistant surface and user."""
    return (
        requests.where(
            F.col("surface").isin(*ASSISTANT_SURFACES)
            & is_within_lookback("start_time", now, lookback)
        )
        .groupBy("surface", "user_name")
        .agg(
            F.sum("token_credits").cast(CREDITS_TYPE).alias("total_credits"),
            F.count("*").alias("requests"),
        )
        .orderBy("surface", F.desc("total_credits"), "user_name")
    )


def with_token_cost(
    requests: DataFrame, prices: Mapping[str, TokenPrice] = TOKEN_PRICES
) -> DataFrame:
    """Add each request's exact `cost_usd`, which is null for a model without a price."""
    per_token = {
        model: TokenPrice(*(Decimal(rate).scaleb(-6) for rate in price))
        for model, price in prices.items()
    }
    input_price = case_when(
        "model_name", {model: price.input for model, price in per_token.items()}
    )
    output_price = case_when(
        "model_name", {model: price.output for model, price in per_token.items()}
    )
    input_tokens, output_tokens, cached_tokens = (
        F.zeroifnull(name) for name in _TOKEN_COUNT_COLUMNS.values()
    )
    cache_multiplier = F.when(
        cached_tokens >= MIN_CACHED_TOKENS, CACHED_PRICE_SHARE
    ).otherwise(Decimal(1))
    cost = (
        input_tokens + cached_tokens * cache_multiplier
    ) * input_price + output_tokens * output_price
    return with_token_counts(requests).withColumn("cost_usd", cost)


def daily_api_spend(
    requests: DataFrame,
    threshold_usd: int | Decimal = 2,
    prices: Mapping[str, TokenPrice] = TOKEN_PRICES,
) -> DataFrame:
    """Aggregate daily API spend per user and flag days that exceed the threshold."""
    return (
        with_token_cost(
            requests.where((F.col("surface") == "API") & F.isnotnull("user_name")),
            prices,
        )
        .groupBy("user_name", F.to_date("start_time").alias("usage_date"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.isnull("cost_usd")).alias("unpriced_requests"),
            F.zeroifnull(F.sum("cost_usd")).cast("decimal(38,7)").alias("spend_usd"),
        )
        .withColumn("is_breach", F.col("spend_usd") > threshold_usd)
    )


def check_rolling_limits(
    requests: DataFrame,
    users: DataFrame,
    default_limit: int = 20,
    window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Check each assistant request against its user's rolling limit. Negative means unlimited; 0 always blocks."""
    keys = ["user_name", "surface"]
    requests = requests.where(
        F.col("surface").isin(*ASSISTANT_SURFACES) & F.isnotnull("user_name")
    )
    rolling_totals = rolling_sum(
        requests, keys, "start_time", "token_credits", window, "rolling_credits"
    )
    user_limits = {
        surface: F.col(f"credit_limits.{surface.lower()}")
        for surface in ASSISTANT_SURFACES
    }
    limit = F.coalesce(case_when("surface", user_limits), F.lit(default_limit))
    return (
        lookup(requests, rolling_totals, [*keys, "start_time"], "inner")
        .join(users.select("user_name", "credit_limits"), "user_name", "left")
        .select(
            "request_id",
            *keys,
            limit.alias("credit_limit"),
            F.col("rolling_credits").cast(CREDITS_TYPE),
            ((limit == 0) | ((limit > 0) & (F.col("rolling_credits") >= limit))).alias(
                "is_blocked"
            ),
        )
    )
