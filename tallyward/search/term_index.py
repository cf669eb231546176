"""Regional inverted indexes, sorted by term and refreshed incrementally from changed documents.

Each refresh atomically adds one *segment*, an immutable directory. It holds positive postings for the changed
documents and negative postings for the revisions they replace. All statistics are sums of these signed
deltas, so unchanged documents are not recounted or rewritten.

A segment has four tables. The first three are partitioned into evenly sized *shards*, which are read on demand:

- `entries`: each document's attributes and term counts, keyed by document ID.
- `postings`: each term's posting list, split into *blocks*. A document's postings all share one block number.
- `blocks`: block metadata keyed by term: document count, maxima for score upper bounds, and postings location.
- `sizes`: document count and total document length per region.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup
from tallyward.search.access import REGION_BY_ROLE
from tallyward.search.documents import latest_revisions, filter_newer_revisions
from tallyward.search.index import SearchIndex, build_index_entries
from tallyward.sources.files import Folder
from tallyward.sources.stored import replace_folder
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize, run_concurrently

ATTRIBUTES = ("revision_id", "authorized_ids", "doc_type", "data_region", "title")
BLOCK_KEY = ["boundary", "term", "block"]

_MIN_SHARDS = 8

_TABLE_SCHEMAS = {
    "entries": """
        boundary string, doc_id bigint, revision_id bigint, authorized_ids array<string>, doc_type string,
        data_region string, title string, term_counts array<struct<term string, term_count bigint>>,
        doc_length bigint, block bigint, replaced_revision bigint""",
    "postings": """
        boundary string, term string, block bigint,
        postings array<struct<doc_id bigint, revision_id bigint, term_count bigint, doc_length bigint, sign int>>""",
    "blocks": """
        boundary string, term string, block bigint, documents bigint, max_count bigint, max_density double,
        segment int, postings_shard bigint""",
    "sizes": "boundary string, documents bigint, total_length bigint",
}


@dataclass(frozen=True)
class Segment:
    """A delta on top of segment `base` (0 for an empty index). `size` counts its entries and postings."""

    number: int
    base: int
    shards: int
    size: int


class IndexVersion(SearchIndex):
    """A snapshot of the index, isolated from later refreshes. Usable wherever a `SearchIndex` is expected."""

    def __init__(self, spark: SparkSession, path: str, segments: Sequence[Segment]):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.segments = list(segments)

    @property
    def number(self) -> int:
        return self.segments[-1].number if self.segments else 0

    @cached_property
    def documents(self) -> DataFrame:
        entries = self.read("entries")
        replaced = entries.select(
            "doc_id", F.col("replaced_revision").alias("revision_id")
        ).dropna()
        current = entries.dropna(subset="boundary").join(
            replaced, replaced.columns, "left_anti"
        )
        return current.drop("block", "replaced_revision")

    @cached_property
    def statistics(self) -> DataFrame:
        return self.statistics_from(self.read("blocks"))

    def statistics_from(self, blocks: DataFrame) -> DataFrame:
        """Compute statistics for the terms in `blocks`, which must include every block of those terms."""
        doc_frequencies = blocks.groupBy("boundary", "term").agg(
            F.sum("documents").alias("doc_frequency")
        )
        corpus_stats = (
            self.read("sizes")
            .groupBy("boundary")
            .agg(
                F.sum("documents").alias("corpus_size"),
                F.try_divide(F.sum("total_length"), F.sum("documents")).alias(
                    "mean_length"
                ),
            )
        )
        return lookup(
            doc_frequencies.where("doc_frequency > 0"), corpus_stats, ["boundary"]
        )

    def entries_of(self, documents: DataFrame) -> DataFrame:
        """Return the latest entry for each `doc_id`, including tombstones."""
        return latest_revisions(
            self._find("entries", documents.select("doc_id").distinct())
        )

    def blocks_of(self, terms: DataFrame) -> DataFrame:
        """Return block metadata from all segments for the given `(boundary, term)` pairs, without postings."""
        return self._find("blocks", terms.select("boundary", "term").distinct())

    def postings_of(self, blocks: DataFrame) -> DataFrame:
        """Return the live postings in `blocks`, which must include all `blocks_of` rows for each block."""
        shards_by_segment = defaultdict(list)
        for segment, shard in (
            blocks.select("segment", "postings_shard").distinct().collect()
        ):
            shards_by_segment[segment].append(shard)
        deltas = (
            self.read("postings", shards_by_segment)
            .join(blocks, BLOCK_KEY, "left_semi")
            .select(*BLOCK_KEY, F.inline("postings"))
        )
        net_postings = deltas.groupBy(*deltas.drop("sign").columns).agg(
            F.sum("sign").alias("sign")
        )
        return net_postings.where("sign > 0").drop("sign")

    def read(
        self, table: str, shards_by_segment: Mapping[int, Collection[int]] | None = None
    ) -> DataFrame:
        """Read a table across all segments, optionally pruned to the shards listed for each segment number."""
        if shards_by_segment is None:
            paths = [
                f"{self._folder.path}/segment={segment.number}/{table}"
                for segment in self.segments
            ]
        else:
            patterns = (
                f"segment={n}/{table}/shard={{{','.join(map(str, shards))}}}"
                for n, shards in shards_by_segment.items()
            )
            paths = [
                path for pattern in patterns for path in self._folder.find(pattern)
            ]
        if not paths:
            return create_small_df(self._spark, [], _TABLE_SCHEMAS[table])
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
            *paths, recursiveFileLookup=True
        )

    def _find(self, table: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`. Only shard IDs are collected to the driver, at most one per directory."""
        shards_by_count = defaultdict(list)
        if shard_counts := sorted({segment.shards for segment in self.segments}):
            exploded_keys = keys.withColumn("shards", F.explode(F.lit(shard_counts)))
            for count, shard in (
                exploded_keys.select(
                    "shards", _hash_shard(keys.columns, F.col("shards"))
                )
                .distinct()
                .collect()
            ):
                shards_by_count[count].append(shard)
        shards_by_segment = {
            segment.number: shards_by_count[segment.shards] for segment in self.segments
        }
        return self.read(table, shards_by_segment).join(keys, keys.columns, "left_semi")


@dataclass(frozen=True)
class TermIndex:
    """An inverted index at `path`, which need not exist yet. Supports a single writer and concurrent readers.

    The newest segments are merged once there are at least `segments_per_merge` and the first is no larger than
    the rest combined. This keeps the segment count low and write amplification logarithmic.
    """

    path: str
    regions: Sequence[str] = tuple(REGION_BY_ROLE.values())
    block_documents: int = 1024
    shard_postings: int = 4_000_000
    segments_per_merge: int = 8

    def open(self, spark: SparkSession) -> IndexVersion:
        folder, segments = Folder(spark, self.path), []
        segment_number = max(
            (int(name.removeprefix("segment=")) for name in folder.names("segment=*")),
            default=0,
        )
        while segment_number:
            segments.insert(
                0,
                Segment(
                    **json.loads(
                        folder.read_text(f"segment={segment_number}/segment.json")
                    )
                ),
            )
            segment_number = segments[0].base
        return IndexVersion(spark, self.path, segments)

    def refresh(self, revisions: DataFrame) -> int:
        """Apply revisions newer than the stored ones and return the number of changed documents.

        Edits, region moves, deletes and access list changes are all handled the same way. A document that belongs
        in no index keeps a tombstone (an entry without terms) so that an older revision cannot restore it.
        """
        version = self.open(revisions.sparkSession)
        stored = version.entries_of(revisions)
        is_indexed = ~F.col("is_deleted") & F.col("data_region").isin(
            list(self.regions)
        )
        masked_cols = {
            name: F.when(is_indexed, F.col(name))
            for name in ("content_text", *ATTRIBUTES[1:])
        }
        entries = build_index_entries(
            filter_newer_revisions(revisions, stored).withColumns(masked_cols),
            ATTRIBUTES,
            "data_region",
        )
        num_changed = self._add_segment(
            version.number + 1, version.number, entries, stored
        )
        self._merge_newest(revisions.sparkSession)
        return num_changed

    def _merge_newest(self, spark: SparkSession) -> None:
        """Compact the newest segments, if eligible, by applying their latest entries as a refresh of the older ones."""
        segments = self.open(spark).segments
        for start in range(len(segments) - self.segments_per_merge + 1):
            if segments[start].size <= sum(
                segment.size for segment in segments[start + 1 :]
            ):
                older, newer = (
                    IndexVersion(spark, self.path, group)
                    for group in (segments[:start], segments[start:])
                )
                entries = newer.read("entries").drop("block", "replaced_revision")
                self._add_segment(
                    newer.number + 1,
                    older.number,
                    latest_revisions(entries),
                    older.entries_of(entries),
                )
                return

    def _add_segment(
        self,
        segment_number: int,
        base_number: int,
        entries: DataFrame,
        stored: DataFrame,
    ) -> int:
        """Write `entries` as a new segment, with negative deltas for the `stored` entries they replace."""
        spark = entries.sparkSession
        changes = materialize(
            entries.join(
                stored.select("doc_id", F.struct("*").alias("old")), "doc_id", "left"
            )
        )
        num_new_terms, num_old_terms = (
            F.zeroifnull(F.array_size(name))
            for name in ("term_counts", "old.term_counts")
        )
        num_changed, size = changes.agg(
            F.count("*"), F.sum(1 + num_new_terms + num_old_terms)
        ).first()
        if not num_changed:
            return 0
        segment = Segment(
            segment_number,
            base_number,
            max(-(-size // self.shard_postings), _MIN_SHARDS),
            size,
        )

        block_counts = changes.groupBy("boundary").agg(
            F.ceil(F.count("*") / self.block_documents).alias("blocks")
        )
        new_entries = lookup(changes, block_counts, ["boundary"]).select(
            *entries.columns,
            (F.pmod(F.hash("doc_id"), "blocks") + (segment_number << 32)).alias(
                "block"
            ),
            F.col("old.revision_id").alias("replaced_revision"),
        )
        deltas = new_entries.withColumn("sign", F.lit(1)).unionByName(
            changes.select("old.*", F.lit(-1).alias("sign"))
        )
        tables = {
            "entries": new_entries.withColumn(
                "shard", _hash_shard(["doc_id"], F.lit(segment.shards))
            ),
            **self._signed_tables(deltas.dropna(subset="boundary"), segment),
        }

        def write_segment(staging_path: str) -> None:
            run_concurrently(
                spark,
                *(
                    partial(_write, rows, f"{staging_path}/{name}")
                    for name, rows in tables.items()
                ),
            )
            Folder(spark, staging_path).write_text(
                "segment.json", json.dumps(asdict(segment))
            )

        replace_folder(spark, f"{self.path}/segment={segment_number}", write_segment)
        return num_changed

    def _signed_tables(
        self, deltas: DataFrame, segment: Segment
    ) -> dict[str, DataFrame]:
        by_block = deltas.select("*", F.inline("term_counts")).groupBy(*BLOCK_KEY)
        num_shards = F.lit(segment.shards)
        added_term_count = F.when(F.col("sign") > 0, F.col("term_count"))
        # Spread long posting lists over consecutive shards so that frequent terms do not skew shard sizes.
        shard_offset = F.floor(
            F.col("block") / max(self.shard_postings // self.block_documents // 2, 1)
        )
        term_shard = _hash_shard(["boundary", "term"], num_shards)
        postings_shard = F.pmod(term_shard + shard_offset, num_shards)
        postings = F.collect_list(
            F.struct("doc_id", "revision_id", "term_count", "doc_length", "sign")
        )
        return {
            "postings": by_block.agg(
                F.sort_array(postings).alias("postings"), postings_shard.alias("shard")
            ),
            "blocks": by_block.agg(
                F.sum("sign").alias("documents"),
                F.max(added_term_count).alias("max_count"),
                F.max(added_term_count / F.col("doc_length")).alias("max_density"),
                F.lit(segment.number).alias("segment"),
                postings_shard.alias("postings_shard"),
                term_shard.alias("shard"),
            ),
            "sizes": deltas.groupBy("boundary").agg(
                F.sum("sign").alias("documents"),
                F.sum(F.col("sign") * F.col("doc_length")).alias("total_length"),
            ),
        }


def _hash_shard(key_cols: Sequence[str], num_shards: Column) -> Column:
    return F.pmod(F.xxhash64(*key_cols), num_shards)


def _write(rows: DataFrame, path: str) -> None:
    if "shard" in rows.columns:
        sorted_rows = rows.hint("rebalance", "shard").sortWithinPartitions(
            "shard", *rows.columns[:3]
        )
        sorted_rows.write.partitionBy("shard").parquet(path)
    else:
        rows.write.parquet(path)
