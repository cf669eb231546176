"""Geolocate login IP addresses and check them against each user's allowed IP ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.addresses import ipv4_to_long, ipv4_prefix, ipv4_range
from tallyward.functions.numbers import finite_or_null
from tallyward.operators.joins import lookup
from tallyward.sources.staged import parse_csv_records, get_latest_records


def read_locations(lines: DataFrame) -> DataFrame:
    """Return `(prefix_length, prefix, place)` for each geolocated CIDR range."""
    records = parse_csv_records(
        lines, "ip_locations", ["cidr", "latitude", "longitude"]
    ).where(F.col("cidr").contains("/"))
    coordinates = {
        name: finite_or_null(F.col(name).try_cast("double"))
        for name in ("latitude", "longitude")
    }
    ranges = records.withColumns(coordinates).select(
        "*", F.inline(F.array(ipv4_range("cidr")))
    )
    ranges = get_latest_records(
        ranges.dropna(subset=["prefix", *coordinates]), ["prefix_length", "prefix"]
    )
    return ranges.select(
        "prefix_length", "prefix", F.struct(*coordinates).alias("place")
    )


def with_location(df: DataFrame, ip_column: str, locations: DataFrame) -> DataFrame:
    """Add `place` by longest prefix match, dropping rows whose address matches no range.

    Avoids a range join by looking up each distinct address at every prefix length in use.
    """
    prefix_lengths = locations.agg(F.collect_set("prefix_length")).scalar()
    ip_locations = (
        df.select(ip_column)
        .distinct()
        .withColumns({"number": ipv4_to_long(ip_column), "lengths": prefix_lengths})
        .withColumn("prefix_length", F.explode("lengths"))
        .withColumn("prefix", ipv4_prefix("number", "prefix_length"))
        .transform(lookup, locations, ["prefix_length", "prefix"], "inner")
        .groupBy(ip_column)
        .agg(F.max_by("place", "prefix_length").alias("place"))
    )
    return lookup(df, ip_locations, [ip_column], "inner")


def find_policy_violations(
    logins: DataFrame, users: DataFrame, account_ranges: Sequence[str] = ("10.0.0.0/8",)
) -> DataFrame:
    """Return login attempts from outside the allowed ranges. A user's allowlist overrides the account's."""
    user_allowlists = users.where(F.size("allowed_ip_list") > 0).select(
        "user_name", F.transform("allowed_ip_list", ipv4_range).alias("own_ranges")
    )
    account_allowlist = F.array(*(ipv4_range(F.lit(entry)) for entry in account_ranges))
    is_allowed = F.exists(
        F.coalesce("own_ranges", account_allowlist),
        lambda cidr: ipv4_prefix("number", cidr["prefix_length"]) == cidr["prefix"],
    )
    return (
        logins.withColumn("number", ipv4_to_long("client_ip"))
        .join(user_allowlists, "user_name", "left")
        .where(~is_allowed.eqNullSafe(True))
        .select(
            "event_id",
            "user_name",
            "client_ip",
            "is_success",
            F.when(F.isnull("own_ranges"), "ACCOUNT")
            .otherwise("USER")
            .alias("policy_level"),
            F.when(F.isnull("number"), "NOT_IPV4")
            .otherwise("OUTSIDE_RANGES")
            .alias("violation"),
        )
        .distinct()
    )
