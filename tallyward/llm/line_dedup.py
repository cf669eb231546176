"""Incremental, reversible line-level deduplication across documents.

A counts table tracks the exact number of documents containing each line. Sharded cuckoo filters store only
the lines whose count has reached the threshold, using a few bytes each. During cleaning, each distinct input
line is probed against its shard's filter, and only the hits are looked up in the counts table. Deleting a
document decrements its lines' counts, and lines that fall below the threshold are removed from the filters.
"""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.corpus import (
    wrap_in_struct,
    doc_id,
    document_key,
    limit_text_batches,
    make_row_udf,
    to_utf8_bytes,
)
from tallyward.llm.cuckoo import CuckooFilter, digests_to_keys
from tallyward.operators.joins import lookup
from tallyward.sources.files import Folder
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

_TABLE_SCHEMAS = {
    "references": "doc_id bigint, key binary",
    "counts": "key binary, documents bigint, owner bigint",
    "filters": "shard bigint, tags binary",
}


@dataclass(frozen=True)
class DuplicateLineRule:
    """A line is shared if, once normalized, it has at least `min_chars` code points and occurs in `min_documents` or more.

    Lines are split on `\\n` and normalized by stripping ASCII whitespace and lowercasing A-Z.
    An index doubles `shards` until the average number of shared lines per shard is within `lines_per_shard`.
    """

    min_chars: int = 40
    min_documents: int = 5
    shards: int = 256
    lines_per_shard: int = 500_000

    def keys(self, text: bytes) -> list[bytes | None]:
        """Return the 128-bit digest of each normalized line, or None for those shorter than `min_chars`."""
        lines = map(bytes.strip, text.lower().split(b"\n"))
        return [
            (
                xxhash.xxh3_128_digest(line)
                if len(line.decode()) >= self.min_chars
                else None
            )
            for line in lines
        ]

    def distinct_keys(self, text: bytes) -> list[bytes]:
        return list(filter(None, dict.fromkeys(self.keys(text))))

    def each_key(self) -> Column:
        """Explode a document's text into one row per distinct line `key`."""
        return F.explode(
            make_row_udf(self.distinct_keys, "array<binary>")(to_utf8_bytes())
        ).alias("key")

    def shard_of_key(self) -> Column:
        return (
            F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("bigint") % self.shards
        ).alias("shard")


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of document lines. `insert` and `delete` return a new index and leave this one usable.

    Rows with the same id, including null, count as one document. An update reads only the new texts, and
    rewrites the counts and filters.
    """

    rule: DuplicateLineRule
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, rule: DuplicateLineRule) -> Self:
        return cls(
            rule,
            *(create_small_df(spark, [], schema) for schema in _TABLE_SCHEMAS.values()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        rule = DuplicateLineRule(
            **json.loads(Folder(spark, path).read_text("rule.json"))
        )
        return cls(
            rule,
            *(
                spark.read.schema(schema).parquet(f"{path}/{name}")
                for name, schema in _TABLE_SCHEMAS.items()
            ),
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        Folder(self.counts.sparkSession, path).write_text(
            "rule.json", json.dumps(asdict(self.rule))
        )

    def insert(self, documents: DataFrame) -> Self:
        """Add documents. Existing ids are skipped, so inserts are idempotent; to replace a document, delete it first."""
        limit_text_batches(documents.sparkSession)
        incoming_refs = documents.select(doc_id(), self.rule.each_key()).distinct()
        new_refs = materialize(
            _filter_by_doc_ids(incoming_refs, self.references, "left_anti")
        )
        deltas = new_refs.select(
            "key", F.lit(1).alias("change"), F.col("doc_id").alias("owner")
        )
        return self._updated(self.references.unionByName(new_refs), self.counts, deltas)

    def delete(self, documents: DataFrame) -> Self:
        """Remove documents by id, as if they had never been inserted. Unknown ids are ignored."""
        ids = materialize(documents.select(doc_id()).distinct())
        decrements = _filter_by_doc_ids(self.references, ids, "left_semi").select(
            "key", F.lit(-1).alias("change")
        )
        remaining_refs = materialize(
            _filter_by_doc_ids(self.references, ids, "left_anti")
        )
        # An affected line's owner may have been deleted, so recompute it from the remaining references.
        affected_keys = decrements.select(
            "key", F.lit(True).alias("touched")
        ).distinct()
        owner_candidates = lookup(
            remaining_refs, affected_keys, ["key"], "left_semi"
        ).withColumnRenamed("doc_id", "owner")
        counts = self.counts.join(affected_keys, "key", "left")
        counts = counts.withColumn(
            "owner", F.when(F.isnull("touched"), F.col("owner"))
        ).drop("touched")
        return self._updated(
            remaining_refs,
            counts,
            decrements.unionByName(owner_candidates, allowMissingColumns=True),
        )

    def report(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id, n_lines, n_dropped` and the cleaned `text` for each input row.

        A shared line is kept only in its owner, the indexed document with the largest id that contains it. A null
        or empty text counts as one empty line and is unchanged; a text with all lines dropped becomes empty.
        """
        line_count = (
            F.regexp_count(
                F.coalesce(F.col("row.text").cast("string"), F.lit("")), F.lit("\n")
            )
            + 1
        )
        cleaned_df = self._cleaned(documents.select(doc_id(), "text"))
        return cleaned_df.select(
            "row.doc_id",
            line_count.cast("bigint").alias("n_lines"),
            "n_dropped",
            "text",
        )

    def clean(self, documents: DataFrame) -> DataFrame:
        """Return the documents with text cleaned as in `report`. Updates `n_chars`, if present, for shortened texts."""
        row = F.col("row").withField("text", F.col("text"))
        if "n_chars" in documents.columns:
            length = F.length("text").cast(documents.schema["n_chars"].dataType)
            row = row.withField(
                "n_chars",
                F.when(F.col("n_dropped") > 0, length).otherwise(F.col("row.n_chars")),
            )
        return self._cleaned(documents).select(row.alias("row")).select("row.*")

    def _updated(
        self, references: DataFrame, counts: DataFrame, deltas: DataFrame
    ) -> Self:
        previous_count = F.zeroifnull(F.sum("documents"))
        totals = materialize(
            counts.unionByName(deltas, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                (previous_count + F.zeroifnull(F.sum("change"))).alias("documents"),
                F.max("owner").alias("owner"),
                (previous_count >= self.rule.min_documents).alias("was_shared"),
            )
        )
        rule = self.rule
        existing_filters = self.filters
        num_shared_lines = totals.where(self._is_shared()).count()
        while num_shared_lines > rule.shards * rule.lines_per_shard:
            rule = replace(rule, shards=2 * rule.shards)
            existing_filters = existing_filters.limit(0)
        lines = totals.select(
            rule.shard_of_key(),
            "key",
            "was_shared",
            self._is_shared().alias("is_shared"),
        )
        by_shard = (
            lines.where("was_shared or is_shared")
            .groupBy("shard")
            .cogroup(existing_filters.groupBy("shard"))
        )
        filters = materialize(
            by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        return type(self)(
            rule, references, totals.where("documents > 0").drop("was_shared"), filters
        )

    def _cleaned(self, documents: DataFrame) -> DataFrame:
        """Drop shared lines owned by other documents, returning `(row, text, n_dropped)` for each input row."""
        limit_text_batches(documents.sparkSession)
        rule = self.rule
        line_keys = materialize(documents.select(document_key(), rule.each_key()))
        shared_lines = self._suspects(line_keys).join(
            self.counts.where(self._is_shared()), "key"
        )
        duplicates = lookup(line_keys, shared_lines, ["key"], "inner").where(
            ~F.col("document.doc_id").eqNullSafe(F.col("owner"))
        )
        drop_keys_df = materialize(
            duplicates.groupBy("document").agg(F.collect_set("key").alias("lost"))
        )

        def drop_lines(
            text: bytes | None, drop_keys: list[bytes] | None
        ) -> tuple[str | None, int]:
            if not drop_keys:
                return None, 0
            lines, drop_keys = text.split(b"\n"), set(drop_keys)
            retained_lines = [
                line
                for line, key in zip(lines, rule.keys(text))
                if key not in drop_keys
            ]
            return b"\n".join(retained_lines).decode(), len(lines) - len(retained_lines)

        text_to_clean = F.when(F.isnotnull("lost"), to_utf8_bytes("row.text"))
        result = make_row_udf(drop_lines, "struct<text string, n_dropped bigint>")(
            text_to_clean, "lost"
        ).alias("left")
        cleaned_df = lookup(
            wrap_in_struct(documents, document_key()), drop_keys_df, ["document"]
        ).select("row", result)
        text = F.coalesce("left.text", F.col("row.text").cast("string")).alias("text")
        return cleaned_df.select("row", text, "left.n_dropped")

    def _suspects(self, line_keys: DataFrame) -> DataFrame:
        """Return the distinct keys that pass their shard's filter. Large inputs are salted to bound the group size."""
        num_salts = (
            line_keys.count() // (self.rule.shards * self.rule.lines_per_shard) + 1
        )
        salt = F.pmod(F.hash("key"), F.lit(num_salts)).alias("part")
        keys = (
            line_keys.select("key")
            .distinct()
            .select(self.rule.shard_of_key(), salt, "key")
        )
        filters = self.filters.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        cogrouped = keys.groupBy("shard", "part").cogroup(
            filters.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_probe_filter, "key binary")

    def _is_shared(self) -> Column:
        return F.col("documents") >= self.rule.min_documents


def _filter_by_doc_ids(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    return lookup(
        df, ids_df.select("doc_id").distinct(), ["doc_id"], how, match_nulls=True
    )


def _update_filter(shard: tuple, lines: pa.Table, stored: pa.Table) -> pa.Table:
    """Update a shard's filter for lines that crossed the threshold. Rebuild it from the counts if missing or full."""
    keys = digests_to_keys(lines["key"].to_numpy())
    was_shared, is_shared = (
        lines[name].to_numpy().astype(bool) for name in ("was_shared", "is_shared")
    )
    if len(stored):
        cuckoo_filter = CuckooFilter(stored["tags"][0].as_py())
        cuckoo_filter.delete(keys[was_shared & ~is_shared])
    if not len(stored) or not cuckoo_filter.insert(keys[is_shared & ~was_shared]):
        cuckoo_filter = CuckooFilter.holding(keys[is_shared])
    return pa.table({"shard": [shard[0].as_py()], "tags": [cuckoo_filter.to_bytes()]})


def _probe_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the keys that may be in the shard's filter. A shard without a filter has no shared lines."""
    if not len(stored):
        return keys.select(["key"])[:0]
    cuckoo_filter = CuckooFilter(stored["tags"][0].as_py())
    return keys.select(["key"]).filter(
        cuckoo_filter.may_hold(digests_to_keys(keys["key"].to_numpy()))
    )
