"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order hierarchical index.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance `d` agree on `k` of any
`d + k` bit blocks, so each choice of blocks partitions the fingerprints into groups that can be indexed
independently. Each group is sorted in Gray order, indexed and searched within one task.

Oversized groups, such as those caused by templated pages, are searched in tiles. This usually merges most of
a group into one component, and only the few unmerged members must be compared against every tile. If many
remain, the group is partitioned again in the same way, using blocks of the bits that still vary within it.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.components import find_component_roots
from tallyward.llm.corpus import (
    document_key,
    compute_num_groups,
    limit_text_batches,
    join_decisions_to_documents,
    apply_text_udf,
)
from tallyward.llm.gray_index import GrayIndex
from tallyward.llm.words import WordSpans
from tallyward.operators.joins import lookup
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

_FINGERPRINTS_PER_TASK = 100_000
_LINKS = "member bigint, leader bigint"


def fingerprints(
    texts: list[bytes], shingle_words: int, seed: int = 42
) -> Iterator[int]:
    """Yield each text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII is lowercased. A text with too few words is a single shingle, and one with none has fingerprint 0.
    """
    words = WordSpans([b" ".join(text.lower().split()) for text in texts])
    word_counts = np.diff(words.bounds)
    last_words = np.arange(len(words.starts)) + np.repeat(
        np.minimum(word_counts, shingle_words) - 1, word_counts
    )
    in_bounds = last_words < np.repeat(words.bounds[1:], word_counts)
    hashes = words.xxh64(
        words.starts[in_bounds], words.ends[last_words[in_bounds]], seed
    ).astype("<u8", copy=False)
    for text_hashes in np.split(
        hashes, np.flatnonzero(in_bounds).searchsorted(words.bounds)
    )[1:-1]:
        bit_counts = (
            np.unpackbits(text_hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.min_scalar_type(len(text_hashes)))
        )
        yield int.from_bytes(
            np.packbits(bit_counts > len(text_hashes) // 2).tobytes(),
            "little",
            signed=True,
        )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int, group_size: int = 4096
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id, fingerprint, component_id, component, document` per input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; no such pair is missed.
    `component` is the smallest fingerprint in the connected component, and `component_id` the smallest id,
    null only if all ids are null. Null and empty texts have fingerprint 0, which is matched like any other.
    Repeated rows count as duplicates; a shared id alone does not connect rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 31"
        )
    limit_text_batches(documents.sparkSession)
    fingerprint = apply_text_udf(
        lambda texts: fingerprints(texts, shingle_words), "bigint"
    )
    hashed_df = materialize(
        documents.select(document_key(), fingerprint.alias("fingerprint"))
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("document.doc_id").alias("first_id"))
    )

    roots = find_component_roots(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance, group_size)
    )
    members = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component")
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clustered_df = lookup(
        hashed_df, lookup(members, component_ids, ["component"]), ["fingerprint"]
    )
    return clustered_df.select(
        "document.doc_id", "fingerprint", "component_id", "component", "document"
    )


def drop_near_duplicates(documents: DataFrame, near_duplicates: DataFrame) -> DataFrame:
    """Keep exactly one document per component from `find_near_duplicates`: the one with the smallest id."""
    first_document = F.min_by(
        "document", F.struct(F.isnull("doc_id"), "document")
    ).alias("document")
    representatives = (
        near_duplicates.groupBy("component").agg(first_document).select("document")
    )
    return join_decisions_to_documents(
        documents, document_key(), representatives
    ).select("row.*")


def find_spanning_edges(
    codes: DataFrame, max_distance: int, group_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within `max_distance`."""
    masks = block_masks(max_distance, groups=4 * codes.count() / group_size)
    to_split = codes.withColumns(
        {"group": F.lit(0), "masks": F.lit(masks).cast("array<bigint>")}
    )
    edges = create_small_df(codes.sparkSession, [], _LINKS)
    fingerprint = F.col("fingerprint")
    while True:
        # A hash collision only merges two groups, so no matches are lost.
        group = F.xxhash64(
            "group", "mask", fingerprint.bitwiseAND(F.col("mask"))
        ).alias("group")
        members = materialize(
            to_split.withColumn("mask", F.explode("masks")).select(group, fingerprint)
        )
        tile_counts = members.groupBy("group").agg(
            F.ceil(F.count("*") / group_size).alias("tiles")
        )
        large_groups = materialize(tile_counts.where("tiles > 1"))
        members = lookup(members, large_groups, ["group"]).withColumn(
            "tile", F.pmod(F.xxhash64("group", fingerprint), "tiles")
        )
        new_edges = _search_tiles(members, max_distance)
        if large_groups.isEmpty():
            return edges.union(new_edges)
        edges = edges.union(materialize(new_edges))

        unresolved_df = materialize(
            _flag_unmerged_members(
                members.dropna(subset="tiles"), find_component_roots(edges)
            )
        )
        must_split = (F.col("outsiders") > group_size) & (
            F.bit_count("varying") > max_distance
        )
        target_tiles = F.when(
            F.col("is_outsider"), F.sequence(F.lit(0), F.col("tiles") - 1)
        ).otherwise(F.array("tile"))
        replicated_df = unresolved_df.where(~must_split).withColumn(
            "tile", F.explode(target_tiles)
        )
        edges = edges.union(materialize(_search_tiles(replicated_df, max_distance)))
        groups_to_split = (
            unresolved_df.where(must_split).select("group", "varying").distinct()
        )
        if groups_to_split.isEmpty():
            return edges
        group_masks = groups_to_split.select(
            "group",
            _split_bits_into_masks(F.col("varying"), max_distance + 1).alias("masks"),
        )
        to_split = lookup(unresolved_df, group_masks, ["group"], "inner")


def block_masks(max_distance: int, groups: float) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within `max_distance` are equal under at least one.

    Up to four blocks are combined, until a mask distinguishes about `groups` values.
    """
    blocks_per_mask = next(
        (k for k in (1, 2, 3) if 2 ** (64 * k / (max_distance + k)) >= groups), 4
    )
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(range(64), max_distance + blocks_per_mask)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _search_tiles(members: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect the near-duplicate fingerprints within each `(group, tile)`."""

    def find_edges(cell: pa.Table) -> pa.Table:
        index = GrayIndex(
            cell["search"].to_numpy(), cell["fingerprint"].to_numpy().view(np.uint64)
        )
        codes = index.fingerprints.view(np.int64)
        roots = codes[index.connect(max_distance)]
        return pa.table(
            {"member": codes[codes != roots], "leader": roots[codes != roots]}
        )

    search_df = members.select(
        F.xxhash64("group", "tile").alias("search"), "fingerprint"
    )
    num_cells = compute_num_groups(
        members.sparkSession, search_df.count(), _FINGERPRINTS_PER_TASK
    )
    return (
        search_df.withColumn("cell", F.pmod("search", F.lit(num_cells)))
        .groupBy("cell")
        .applyInArrow(find_edges, _LINKS)
    )


def _flag_unmerged_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of groups with multiple components, flagging those outside their group's largest one."""
    members = members.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    component_stats = members.groupBy("group", "root").agg(
        F.count("*").alias("size"),
        F.bit_and("fingerprint").alias("in_all"),
        F.bit_or("fingerprint").alias("in_any"),
    )
    group_stats = component_stats.groupBy("group").agg(
        F.max(F.struct("size", "root"))["root"].alias("main_root"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.bit_and("in_all").bitwiseXOR(F.bit_or("in_any")).alias("varying"),
    )
    unresolved_df = lookup(
        members, group_stats.where("outsiders > 0"), ["group"], "inner"
    )
    return unresolved_df.withColumn("is_outsider", F.col("root") != F.col("main_root"))


def _split_bits_into_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across `num_masks` bitmasks."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(bits, pos) == 1
    )
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def build_mask(block: Column) -> Column:
        block_positions = F.filter(
            positions, lambda _, index: index % num_masks == block
        )
        return F.aggregate(
            block_positions,
            zero,
            lambda acc, pos: acc.bitwiseOR(F.call_function("shiftleft", one, pos)),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)
