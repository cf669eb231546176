"""Balanced, stable sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference list over the slots of a prime-sized lookup table, and shards claim
their preferred free slot round-robin. Slot counts therefore differ by at most one, and adding or
removing a shard remaps few other keys. Assigning a key takes one hash and one lookup.
"""

from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice
from math import isqrt

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.corpus import wrap_in_struct
from tallyward.sources.tables import create_small_df

# Caps the broadcast size while still allowing about 100 slots per shard for 10,000 shards.
MAX_SLOTS = 1 << 20


def build_lookup_table(shards: Iterable[str], num_slots: int = 65537) -> list[str]:
    """Return the shard assigned to each slot. The result depends on the shard names, not on their order."""
    names = sorted(set(shards))
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % divisor == 0 for divisor in range(2, isqrt(num_slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
    if not 1 <= len(names) <= num_slots:
        raise ValueError("there must be at least one shard, and a slot for each")
    lookup_table: list = [None] * num_slots
    round_robin = cycle([(name, slot_permutation(name, num_slots)) for name in names])
    for name, preferences in islice(round_robin, num_slots):
        lookup_table[
            next(slot for slot in preferences if lookup_table[slot] is None)
        ] = name
    return lookup_table


def slot_permutation(shard: str, num_slots: int) -> Iterator[int]:
    """Return a shard's slots in preference order. Any stride visits every slot because `num_slots` is prime."""
    offset, stride = (xxhash.xxh64_intdigest(shard.encode(), seed) for seed in (1, 2))
    return (
        position % num_slots
        for position in count(offset % num_slots, stride % (num_slots - 1) + 1)
    )


def assign_shards(
    df: DataFrame, lookup_table: list[str], key: str = "doc_id"
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle, replacing any existing columns with those names.

    The slot is the XXH64 (seed 42, signed) of the key cast to string, modulo the table size, so it does
    not depend on the key's type, on other rows or on the partitioning. Rows with equal keys share a
    shard, and a null key is treated as an empty string.
    """
    lookup_df = create_small_df(
        df.sparkSession, list(enumerate(lookup_table)), "slot bigint, shard string"
    )
    slot = F.pmod(
        F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit(""))),
        F.lit(len(lookup_table)),
    ).alias("slot")
    sharded_df = wrap_in_struct(df.drop("slot", "shard"), slot).join(
        F.broadcast(lookup_df), "slot", "left"
    )
    return sharded_df.select("row.*", "slot", "shard")


def write_shards(
    df: DataFrame, lookup_table: list[str], path: str, key: str = "doc_id"
) -> DataFrame:
    """Write `df` to a new directory as Parquet, partitioned as `shard=<name>`, and return the data read back.

    A shard that is too large for one task is split across several files.
    """
    sharded_df = assign_shards(df, lookup_table, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
