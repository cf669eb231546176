"""Predefined jobs that take `(spark, data_dir)`. Each applies one operator to a full table with standard settings.

Texts and token ids are reported as digests, which is enough to audit or compare runs. Each
`<PLAN>_SQL` constant is a DuckDB reference query that the tests compare with the plan's result.
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm import alignment
from tallyward.llm.clustering import cluster_vectors
from tallyward.llm.corpus import to_utf8_bytes
from tallyward.llm.exact_dedup import find_exact_duplicates
from tallyward.llm.line_dedup import LineIndex, DuplicateLineRule
from tallyward.llm.mixing import plan_mix, round_robin_weights
from tallyward.llm.neighbours import SearchConfig, find_nearest_neighbours
from tallyward.llm.packing import assemble_sequences, pack_pieces
from tallyward.llm.sharding import build_lookup_table, write_shards
from tallyward.llm.simhash import find_near_duplicates
from tallyward.llm.substring_dedup import remove_duplicate_spans
from tallyward.llm.tokens import tokenize_documents
from tallyward.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic_documents
from tallyward.sources.tables import table_path
from tallyward.sources.workspace import new_temp_path

SEQUENCE_TOKENS = 2048
SHARED_LINES = DuplicateLineRule(min_chars=40, min_documents=5)
NEAR_COPIES = {"shingle_words": 4, "max_distance": 4}
MIX = {"weigh": round_robin_weights([5, 2, 1]), "budget_share": 1.5, "max_epochs": 2}

_LOWER_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% held out for evaluation."""
    return read_corpus(spark, data_dir, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position and checksum of each piece. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    pieces = _tokenize_into_pieces(documents, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_token_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences planned by `pack_documents`, with their token ids and document boundaries."""
    return assemble_sequences(
        pack_pieces(_tokenize_into_pieces(documents, tokenizer_dir), SEQUENCE_TOKENS)
    )


def _tokenize_into_pieces(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return tokenize_documents(documents, tokenizer_file, SEQUENCE_TOKENS, end_id=0)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_dir)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and mark the document with the largest id in each group as kept."""
    duplicates = find_exact_duplicates(
        read_corpus(spark, data_dir), normalize=bytes.lower, keep_largest=True
    )
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DEDUP_SQL = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = max(doc_id) OVER same AS kept, sha256(form) AS text_sha256
    FROM (SELECT doc_id, translate(coalesce(text, ''), {_LOWER_SQL}) AS form FROM documents)
    WINDOW same AS (PARTITION BY form)"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of 40 or more characters found in five or more documents, except from the one with the largest id."""
    documents = read_corpus(spark, data_dir)
    deduplicated = (
        LineIndex.empty(spark, SHARED_LINES).insert(documents).report(documents)
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(to_utf8_bytes(), 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = rf"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
    lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER_SQL}) AS key
        FROM lines),
    marked AS (
        SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS gone
        FROM keyed WINDOW same AS (PARTITION BY key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT gone), '')) AS kept_sha256
    FROM marked GROUP BY doc_id"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word span that occurs more than once."""
    deduplicated = remove_duplicate_spans(read_corpus(spark, data_dir), window=35)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
    WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    passages AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS complete
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    counted AS (SELECT *, complete AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM passages),
    marked AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM counted)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. `predicted` uses a 0.5 threshold; `rejected` uses the per-language one."""
    scored = flag_toxic_documents(
        read_corpus(spark, data_dir), read_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose SimHashes (four-word shingles) are within Hamming distance 4."""
    components = find_near_duplicates(read_corpus(spark, data_dir), **NEAR_COPIES)
    return components.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def projected_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine similarity, of each vector whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, SearchConfig(neighbours=5)
    )


def projected_nearest_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write all documents to balanced shards and return a manifest of each shard's contents."""
    table = build_lookup_table(
        f"shard-{shard_index:05}" for shard_index in range(shards)
    )
    written = write_shards(
        read_corpus(spark, data_dir),
        table,
        output_dir or new_temp_path(spark, "shards"),
    )
    num_bytes = F.length(to_utf8_bytes()).cast("bigint").alias("n_bytes")
    return written.select(
        "doc_id",
        "shard",
        "slot",
        num_bytes,
        F.sha2(to_utf8_bytes(), 256).alias("text_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a 5:2:1 source mix with a budget of 1.5 times the corpus size, capped at two epochs per source."""
    mix_plan = plan_mix(read_corpus(spark, data_dir), **MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the 64-dimensional vectors into eight clusters, using ten iterations."""
    result = cluster_vectors(
        read_corpus(spark, data_dir, "embeddings"),
        dimensions=64,
        clusters=8,
        rounds=10,
        seed=3,
    )
    cluster_stats = result.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(result.clusters.agg(F.try_sum("inertia")).first()[0])
        .cast("bigint")
        .alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    enriched = result.assignments.join(F.broadcast(cluster_stats), "cluster")
    return enriched.select(*result.assignments.columns, *cluster_stats.columns[1:])


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus frequency of its links."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    aligned = alignment.align_tokens(
        read_corpus(spark, data_dir),
        alignment.ByteLevelTokenizer.from_file(tokenizer_path / "byte_bpe_50k.json"),
        alignment.PieceTokenizer.from_file(tokenizer_path / "piece_bpe_32k.model"),
    )
    digest = alignment.format_groups(
        lambda text: text and hashlib.sha256(text.encode()).hexdigest()
    )
    return alignment.with_link_support(aligned, alignment.count_links(aligned)).select(
        "doc_id",
        alignment.entries("a_ids").alias("n_a"),
        alignment.entries("b_ids").alias("n_b"),
        alignment.entries("a_sizes").alias("n_groups"),
        alignment.entries("a_sizes").alias("n_links"),
        "n_best",
        "count_sum",
        digest.alias("groups_sha256"),
    )
