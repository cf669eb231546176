"""Rules for detecting suspicious behaviour in the audit logs.

The logs are heavily skewed towards service users, so no rule runs a window over all of a user's raw events.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.addresses import great_circle_km
from tallyward.functions.times import (
    MICROSECOND,
    floor_time,
    timestamp_lit,
    interval_lit,
    floor_div_interval,
)
from tallyward.network.locations import with_location
from tallyward.operators.joins import lookup
from tallyward.operators.ordered import with_previous_value, rolling_sum

FAILURES = 5
FAILURE_WINDOW = timedelta(minutes=10)
RECONNAISSANCE_THRESHOLD = 10
MAX_KMH, MIN_KM = 900, 500
SPIKE_FACTOR, BASELINE_DAYS = 3, 7


def filter_failed_logins(logins: DataFrame) -> DataFrame:
    return logins.where((F.col("is_success") == "NO") & F.isnotnull("user_name"))


def brute_force(
    logins: DataFrame, failures: int = FAILURES, window: timedelta = FAILURE_WINDOW
) -> DataFrame:
    """Return each timestamp at which a user has at least `failures` failed logins in the trailing window."""
    return bursts(count_login_failures(logins), failures, window)


def count_login_failures(logins: DataFrame) -> DataFrame:
    grouped = filter_failed_logins(logins).groupBy(
        "user_name", F.col("event_timestamp").alias("detected_at")
    )
    return grouped.agg(F.count_distinct("event_id").alias("event_count"))


def bursts(
    counts: DataFrame, failures: int = FAILURES, window: timedelta = FAILURE_WINDOW
) -> DataFrame:
    totals = rolling_sum(
        counts, ["user_name"], "detected_at", "event_count", window, "event_count"
    )
    return totals.where(F.col("event_count") >= failures)


def reconnaissance(
    queries: DataFrame,
    probes: int = RECONNAISSANCE_THRESHOLD,
    window: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return the end of each tumbling window in which a user queried `information_schema` at least `probes` times."""
    return (
        queries.where(
            F.isnotnull("user_name")
            & F.lower("query_text").contains("information_schema")
        )
        .groupBy(
            "user_name",
            (floor_time("start_time", window) + interval_lit(window)).alias(
                "detected_at"
            ),
        )
        .agg(F.count_distinct("query_id").alias("event_count"))
        .where(F.col("event_count") >= probes)
    )


def detect_unapproved_exports(
    queries: DataFrame, approved_prefix: str = "SVC_"
) -> DataFrame:
    """Detect successful unloads to an external stage by non-service users."""
    is_export = (F.col("query_type") == "UNLOAD") & (
        F.col("execution_status") == "SUCCESS"
    )
    return (
        queries.where(is_export & ~F.col("user_name").startswith(approved_prefix))
        .groupBy("user_name", F.col("start_time").alias("detected_at"))
        .agg(F.count_distinct("query_id").alias("event_count"))
    )


def impossible_travel(
    logins: DataFrame,
    locations: DataFrame,
    max_kmh: int = MAX_KMH,
    min_km: int = MIN_KM,
) -> DataFrame:
    """Detect logins that imply travel faster than `max_kmh` since the user's previous login.

    Distances under `min_km` are ignored because they may be geolocation errors.
    """
    return detect_impossible_travel(
        geolocate_logins(logins, locations), max_kmh, min_km
    )


def geolocate_logins(logins: DataFrame, locations: DataFrame) -> DataFrame:
    successful_logins = logins.where(
        (F.col("is_success") == "YES") & F.isnotnull("user_name")
    )
    geolocated_logins = with_location(successful_logins, "client_ip", locations)
    return geolocated_logins.select(
        "event_id", "user_name", "event_timestamp", "place"
    ).distinct()


def detect_impossible_travel(
    geolocated_logins: DataFrame, max_kmh: int = MAX_KMH, min_km: int = MIN_KM
) -> DataFrame:
    login = F.struct("event_id", "event_timestamp", "place")
    login_pairs = with_previous_value(
        geolocated_logins,
        ["user_name"],
        ["event_timestamp", "event_id"],
        login,
        "previous",
    )
    gap_seconds = (
        floor_div_interval(
            F.col("event_timestamp") - F.col("previous.event_timestamp"), MICROSECOND
        )
        / 1e6
    )
    return login_pairs.select(
        "event_id",
        "user_name",
        "event_timestamp",
        F.col("previous.event_id").alias("previous_event_id"),
        great_circle_km(F.col("previous.place"), F.col("place")).alias("distance_km"),
        gap_seconds.alias("gap_seconds"),
    ).where(
        (F.col("distance_km") >= min_km)
        & (F.col("distance_km") * 3600 > F.col("gap_seconds") * max_kmh)
    )


def detect_transfer_spikes(
    queries: DataFrame, factor: int = SPIKE_FACTOR, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Detect days when a user sent over `factor` times their mean bytes per active day in the prior `baseline_days`."""
    return detect_daily_spikes(
        aggregate_daily_transfers(queries), factor, baseline_days
    )


def aggregate_daily_transfers(queries: DataFrame) -> DataFrame:
    return (
        queries.where(
            F.isnotnull("user_name") & (F.col("bytes_sent_over_the_network") > 0)
        )
        .select(
            "query_id",
            "user_name",
            F.to_date("start_time").alias("transfer_date"),
            "bytes_sent_over_the_network",
        )
        .distinct()
        .groupBy("user_name", "transfer_date")
        .agg(F.sum("bytes_sent_over_the_network").alias("bytes_sent"))
    )


def detect_daily_spikes(
    daily_transfers: DataFrame,
    factor: int = SPIKE_FACTOR,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    baseline_window = (
        Window.partitionBy("user_name")
        .orderBy(F.unix_date("transfer_date"))
        .rangeBetween(-baseline_days, -1)
    )
    bytes_sent = F.col("bytes_sent").cast("decimal(19,0)")
    return (
        daily_transfers.withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window),
                "baseline": F.sum(bytes_sent).over(baseline_window),
            }
        )
        .where(bytes_sent * F.col("baseline_days") > F.col("baseline") * factor)
        .withColumn(
            "baseline_mean", F.col("baseline").cast("double") / F.col("baseline_days")
        )
        .drop("baseline")
    )


def detect_unexpected_roles(queries: DataFrame, baseline_until: date) -> DataFrame:
    """Return user and role pairs first seen on or after `baseline_until`."""
    valid_queries = queries.where(F.isnotnull("user_name") & F.isnotnull("role_name"))
    is_baseline = F.col("start_time") < timestamp_lit(baseline_until)
    # Baseline queries are not counted, so their ids stay out of the shuffle.
    user_roles = valid_queries.groupBy("user_name", "role_name").agg(
        F.min("start_time").alias("first_seen"),
        F.count_distinct(F.when(~is_baseline, F.col("query_id"))).alias("query_count"),
    )
    baseline_users = (
        valid_queries.where(is_baseline)
        .select("user_name", F.lit(False).alias("is_new_user"))
        .distinct()
    )
    new_user_roles = user_roles.where(
        F.col("first_seen") >= timestamp_lit(baseline_until)
    )
    return lookup(new_user_roles, baseline_users, ["user_name"]).fillna(
        True, "is_new_user"
    )


def find_sensitive_reads(
    accesses: DataFrame, sensitive_columns: DataFrame
) -> DataFrame:
    """Return each query's reads of `sensitive_columns`, matching on base objects to include reads through views."""
    reads = (
        accesses.select(
            "query_id",
            "user_name",
            "query_start_time",
            F.inline("base_objects_accessed"),
        )
        .withColumn("column_name", F.explode("column_names"))
        .select(
            "query_id",
            F.upper("object_name").alias("object_name"),
            F.upper("column_name").alias("column_name"),
            "user_name",
            "query_start_time",
        )
    )
    return lookup(
        reads, sensitive_columns, ["object_name", "column_name"], "left_semi"
    ).distinct()
