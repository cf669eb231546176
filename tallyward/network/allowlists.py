"""Sync firewall allowlists with the host and IP range snapshots that each account publishes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.functions import json_values
from tallyward.functions.columns import distinct_non_null
from tallyward.operators.joins import lookup
from tallyward.operators.ranking import top_per_key
from tallyward.sources.staged import parse_json_snapshots, build_quarantine_rows
from tallyward.sources.stored import Landing, read_parquet_or_empty, write_table

ENDPOINT_FIELDS = {
    "type": json_values.text,
    "host": json_values.text,
    "port": json_values.integer,
}
EGRESS_RANGE_FIELDS = {
    "ipv4_prefix": json_values.text,
    "effective": json_values.iso_time,
    "expires": json_values.iso_time,
}

_ENDPOINT_KEY = ["account_name", "endpoint_type", "host", "port"]
_RULE_KEY = ["account_name", "ip_cidr_range"]

_RULES_SCHEMA = """
    account_name string, landed_at timestamp_ntz, ranges array<string>, added array<string>, removed array<string>,
    log_load int"""


def parse_endpoint_snapshots(lines: DataFrame) -> DataFrame:
    return parse_json_snapshots(lines, "endpoints", ENDPOINT_FIELDS)


def parse_egress_snapshots(lines: DataFrame) -> DataFrame:
    return parse_json_snapshots(lines, "egress", EGRESS_RANGE_FIELDS)


def get_invalid_snapshots(snapshots: DataFrame) -> DataFrame:
    reason = F.when(F.isnull("account_name"), "no account").when(
        ~F.col("is_readable"), "not a JSON array of objects"
    )
    return build_quarantine_rows(snapshots, reason)


def get_latest_snapshots(snapshots: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` valid snapshots per account, ranked by `age` with 1 as the newest."""
    order_by = [F.desc("landed_at"), F.desc("file_path"), F.desc("line_no")]
    latest = top_per_key(
        snapshots.where("is_readable"), ["account_name"], order_by, count, "age"
    )
    return latest.select("account_name", "landed_at", "age", "entries")


def current_endpoints(snapshots: DataFrame) -> DataFrame:
    """Return the endpoints that each account's firewall must currently allow."""
    return _explode_endpoints(get_latest_snapshots(snapshots, 1)).drop("landed_at")


def endpoint_history(snapshots: DataFrame) -> DataFrame:
    """Return every endpoint ever listed, with its snapshot count, last seen time and `is_current` flag."""
    history = (
        _explode_endpoints(snapshots)
        .groupBy(*_ENDPOINT_KEY)
        .agg(
            F.count("*").alias("snapshot_count"), F.max("landed_at").alias("last_seen")
        )
    )
    current = current_endpoints(snapshots).withColumn("is_current", F.lit(True))
    return lookup(history, current, _ENDPOINT_KEY, match_nulls=True).fillna(
        False, "is_current"
    )


def explode_ranges(snapshots: DataFrame) -> DataFrame:
    """Return one row per IP range in each egress snapshot."""
    ranges = snapshots.select(
        "*",
        F.inline("entries").alias("ip_cidr_range", "effective_date", "expiration_date"),
    )
    return ranges.where(F.isnotnull("ip_cidr_range")).drop("entries")


def diff_rules(latest_snapshots: DataFrame, today: date) -> DataFrame:
    """Compare each account's two latest egress snapshots: the newest (published) and the previous (installed)."""
    is_published = F.col("age") == 1

    def aggregate_preferring_published(agg_func, column_name: str):
        published_value = agg_func(F.when(is_published, F.col(column_name)))
        return (
            F.when(F.bool_or(is_published), published_value)
            .otherwise(agg_func(column_name))
            .alias(column_name)
        )

    action = (
        F.when(F.bool_and(is_published), "ADD")
        .when(F.bool_or(is_published), "KEEP")
        .otherwise("REMOVE")
    )
    changes = (
        explode_ranges(latest_snapshots)
        .groupBy(*_RULE_KEY)
        .agg(
            action.alias("rule_action"),
            aggregate_preferring_published(F.min, "effective_date"),
            aggregate_preferring_published(F.max, "expiration_date"),
        )
    )
    return with_expiry_status(changes, "expiration_date", today)


def with_expiry_status(
    df: DataFrame, expiry_column: str, today: date, warning_days: int = 7
) -> DataFrame:
    """Add `days_remaining` and `expiry_status`, both null for a row that does not expire."""
    days_remaining = F.datediff(F.to_date(expiry_column), F.lit(today))
    status = (
        F.when(days_remaining < 0, "EXPIRED")
        .when(days_remaining <= warning_days, "EXPIRING_SOON")
        .when(days_remaining > warning_days, "ACTIVE")
    )
    return df.withColumns({"days_remaining": days_remaining, "expiry_status": status})


def sync_firewall_rules(latest_snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Sync the stored firewall rules with the published ranges, log each change, and return the rules.

    `latest_snapshots` holds each account's last two snapshots. A new account uses its installed snapshot as
    the baseline, and an account without a valid snapshot keeps its rules. Updated rules are stored with their
    diff and target log load number, so if a run fails between the two writes, the next run completes the log.
    """
    spark = latest_snapshots.sparkSession
    path = f"{output_dir}/firewall_rules"
    rule_log = Landing(spark, f"{output_dir}/rule_log")

    def log_pending_changes(rules: DataFrame) -> None:
        if not (
            unlogged := rules.where(F.col("log_load") > rule_log.loads())
        ).isEmpty():
            ranges_by_action = F.create_map(
                F.lit("ADD"), "added", F.lit("REMOVE"), "removed"
            )
            changes = unlogged.select(
                "*", F.explode(ranges_by_action).alias("rule_action", "changed")
            )
            cidr_range = F.explode("changed").alias("ip_cidr_range")
            rule_log.append(
                changes.select("account_name", "landed_at", "rule_action", cidr_range)
            )

    rules = read_parquet_or_empty(spark, path, StructType.fromDDL(_RULES_SCHEMA))
    log_pending_changes(rules)
    ranges = F.sort_array(distinct_non_null("entries.ipv4_prefix"))
    published = latest_snapshots.where("age = 1").select(
        "account_name", "landed_at", ranges.alias("ranges")
    )
    installed = latest_snapshots.where("age = 2").select(
        "account_name", ranges.alias("installed")
    )
    previous_ranges = F.coalesce("stored", "installed", F.array())
    updated_rules = (
        published.join(
            rules.select("account_name", F.col("ranges").alias("stored")),
            "account_name",
            "left",
        )
        .where(~F.equal_null("stored", "ranges"))
        .join(installed, "account_name", "left")
        .withColumns(
            {
                "added": F.array_except("ranges", previous_ranges),
                "removed": F.array_except(previous_ranges, "ranges"),
            }
        )
        .withColumn("log_load", F.lit(rule_log.loads() + 1))
        .select(*rules.columns)
    )
    rules = write_table(
        rules.join(updated_rules, "account_name", "left_anti").unionByName(
            updated_rules
        ),
        path,
    )
    log_pending_changes(rules)
    return rules.select("account_name", F.explode("ranges").alias("ip_cidr_range"))


def _explode_endpoints(snapshots: DataFrame) -> DataFrame:
    endpoints = F.transform(
        "entries", lambda entry: entry.withField("port", entry["port"].try_cast("int"))
    )
    return snapshots.select(
        "account_name",
        F.inline(F.array_distinct(endpoints)).alias("endpoint_type", "host", "port"),
        "landed_at",
    )
