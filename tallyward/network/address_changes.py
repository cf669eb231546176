"""Detect changes in the addresses covered by published IP ranges, regardless of how they are split or formatted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.addresses import ipv4_range, long_to_ipv4
from tallyward.operators.intervals import (
    split_into_aligned_blocks,
    symmetric_difference,
)
from tallyward.operators.ordered import with_row_number

_SNAPSHOT_KEY = ["account_name", "file_path", "line_no"]


def find_address_changes(snapshots: DataFrame) -> DataFrame:
    """Return the minimal CIDR blocks each egress snapshot opens or closes relative to the account's previous one.

    Entries that are not valid IPv4 addresses or ranges are ignored. Each snapshot pair is compared
    independently, so a single account's history is distributed across all tasks.
    """
    ranges = F.array_distinct(
        F.array_compact(F.transform("entries.ipv4_prefix", ipv4_range))
    )
    valid_snapshots = snapshots.where("is_readable").select(
        *_SNAPSHOT_KEY, "landed_at", ranges.alias("now")
    )
    numbered = with_row_number(
        valid_snapshots,
        ["account_name"],
        ["landed_at", "file_path", "line_no"],
        "number",
    )
    previous = numbered.select(
        "account_name",
        (F.col("number") + 1).alias("number"),
        F.col("now").alias("before"),
    )
    snapshot_pairs = numbered.join(previous, ["account_name", "number"], "left")

    ranges_by_side = F.create_map(F.lit(True), "now", F.lit(False), "before")
    exploded_ranges = snapshot_pairs.select(
        *_SNAPSHOT_KEY, F.explode(ranges_by_side).alias("is_new", "ranges")
    ).select("*", F.inline("ranges"))
    block_size = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), 32 - F.col("prefix_length")
    )
    intervals = exploded_ranges.withColumns(
        {
            "start": F.col("prefix") * block_size,
            "end": (F.col("prefix") + 1) * block_size,
        }
    )
    prefix_length = (32 - F.bit_count(F.col("size") - 1)).cast("string")
    return split_into_aligned_blocks(
        symmetric_difference(intervals, _SNAPSHOT_KEY, "is_new"), bits=32
    ).select(
        "file_path",
        "line_no",
        F.concat_ws("/", long_to_ipv4("start"), prefix_length).alias("ip_cidr_range"),
        "account_name",
        F.when(F.col("is_new"), "OPENED").otherwise("CLOSED").alias("address_change"),
        F.col("size").alias("address_count"),
    )
