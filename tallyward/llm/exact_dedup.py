"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts its digests into runs and assigns them to holders (logical reducers). In each round,
holders whose ids differ only in the last base-`fan_in` digit exchange runs: each takes one slice of their
shared digest range, merges the runs it receives, and keeps one entry per text. Each digest slice is thus
reduced along its own binomial tree, and no holder stores more than about one partition's worth of entries.
Even a text with a billion duplicates takes only one entry per run.
"""

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.corpus import (
    document_key,
    compute_num_groups,
    limit_text_batches,
    join_decisions_to_documents,
    make_row_udf,
    find_run_starts,
    to_utf8_bytes,
)
from tallyward.operators.joins import lookup
from tallyward.sources.workspace import materialize

# `identity` is a text's SHA-256 digest followed by an independent 128-bit verification hash. Runs are
# sorted by digest, and two entries are merged only if both the digest and the verification hash match.
_DIGEST_BYTES, _IDENTITY_BYTES = 32, 48
_PREFERENCE = ("id_missing", "id_order", "row_no")
_NUMBERS = (*_PREFERENCE, "group_size")
_ENTRY = np.dtype(
    [("identity", f"S{_IDENTITY_BYTES}"), *((name, "<i8") for name in _NUMBERS)]
)
_RUNS = "holder bigint, slice bigint, entries binary"


class DigestCollision(RuntimeError):
    """Raised when two different texts have the same digest and verification hash."""


def identify(text: bytes) -> bytes:
    return hashlib.sha256(text).digest() + xxhash.xxh3_128_digest(text)


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[bytes], bytes] = bytes,
    keep_largest: bool = False,
    compare_texts: bool = True,
    fan_in: int = 16,
    entries_per_holder: int = 500_000,
) -> DataFrame:
    """Find exact duplicates, returning `doc_id, keep_id, group_size, kept, digest, document` for each input row.

    Texts are duplicates if their UTF-8 bytes match after `normalize`; `digest` is the normalized text's SHA-256.
    The row with the smallest id is kept, or the one with the largest if `keep_largest` is set. Null ids sort
    last either way. Repeated rows all count towards `group_size`, and exactly one row per group is `kept`.
    Null and empty texts are duplicates of each other.

    With `compare_texts`, a final step compares the texts in each group byte for byte and raises
    `DigestCollision` on a mismatch. This is the only step that shuffles text.
    """
    if fan_in < 2:
        raise ValueError("a merge needs a fan-in of at least 2")
    limit_text_batches(documents.sparkSession)
    identity = make_row_udf(lambda text: identify(normalize(text)), "binary")(
        to_utf8_bytes()
    ).alias("identity")
    hashed_df = materialize(
        documents.select(
            document_key(), identity, F.monotonically_increasing_id().alias("row_no")
        )
    )

    def apply_sort_direction(value: Column) -> Column:
        return F.bitwise_not(value) if keep_largest else value

    doc_id_col = F.col("document.doc_id")
    entries = hashed_df.select(
        "identity",
        doc_id_col.isNull().cast("bigint").alias("id_missing"),
        F.zeroifnull(apply_sort_direction(doc_id_col)).alias("id_order"),
        "row_no",
        F.lit(1).alias("group_size"),
    )
    num_holders = compute_num_groups(
        documents.sparkSession, hashed_df.count(), entries_per_holder
    )
    canonical_df = _tree_merge(entries, num_holders, fan_in).select(
        "identity",
        F.when(F.col("id_missing") == 0, apply_sort_direction(F.col("id_order"))).alias(
            "keep_id"
        ),
        F.col("row_no").alias("kept_row_no"),
        "group_size",
    )
    joined_df = materialize(lookup(hashed_df, canonical_df, ["identity"]))
    if compare_texts:
        _verify_duplicate_texts(
            documents, joined_df.where(F.col("group_size") > 1), normalize
        )
    return joined_df.select(
        doc_id_col,
        "keep_id",
        "group_size",
        (F.col("row_no") == F.col("kept_row_no")).alias("kept"),
        F.substring("identity", 1, _DIGEST_BYTES).alias("digest"),
        "document",
    )


def drop_exact_duplicates(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marked as `kept`."""
    return join_decisions_to_documents(
        documents, document_key(), decisions.where("kept").select("document")
    ).select("row.*")


def _tree_merge(entries: DataFrame, num_holders: int, fan_in: int) -> DataFrame:
    def sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch_index, batch in enumerate(batches):
            run = np.empty(len(batch), _ENTRY)
            for name in _ENTRY.names:
                run[name] = batch[name].to_numpy(zero_copy_only=False)
            holder = (
                xxhash.xxh64_intdigest(f"{partition_id}/{batch_index}".encode())
                % num_holders
            )
            yield from _partition_run(
                _merge_runs(run), holder, fan_in, slices=fan_in
            ).to_batches()

    def make_merge_step(slices: int) -> Callable:
        return lambda key, runs: _partition_run(
            _merge_runs(_deserialize_runs(runs)), key[0].as_py(), fan_in, slices
        )

    def merge_final_runs(runs: pa.Table) -> pa.Table:
        run = _merge_runs(_deserialize_runs(runs))
        identities = pa.array(
            run["identity"].astype(f"V{_IDENTITY_BYTES}").tolist(), pa.binary()
        )
        return pa.table(
            {"identity": identities, **{name: run[name].copy() for name in _NUMBERS}}
        )

    runs, slices = entries.mapInArrow(sort_into_runs, _RUNS), fan_in
    while slices < num_holders:
        slices *= fan_in
        runs = runs.groupBy("holder", "slice").applyInArrow(
            make_merge_step(slices), _RUNS
        )
    schema = ", ".join(["identity binary", *(f"{name} bigint" for name in _NUMBERS)])
    return runs.groupBy("slice").applyInArrow(merge_final_runs, schema)


def _deserialize_runs(runs: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(runs["entries"].to_pylist()), _ENTRY)


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    """Merge concatenated runs, keeping the preferred entry for each text and summing its group sizes."""
    # NumPy's stable sort of strings is a natural merge sort: it finds the sorted runs and merges them.
    merged = runs[np.argsort(runs["identity"], kind="stable")]
    starts = find_run_starts(merged["identity"])
    sizes = np.diff(starts, append=len(merged))
    canonical = merged[starts]
    canonical["group_size"] = np.add.reduceat(merged["group_size"], starts)
    is_candidate = np.ones(len(merged), bool)
    for name in _PREFERENCE:
        canonical[name] = np.minimum.reduceat(
            np.where(is_candidate, merged[name], np.iinfo(np.int64).max), starts
        )
        is_candidate &= merged[name] == np.repeat(canonical[name], sizes)
    return canonical


def _partition_run(run: np.ndarray, holder: int, fan_in: int, slices: int) -> pa.Table:
    """Range-partition a run into `slices` digest ranges and assign each part to its holder for the next round."""
    leading_bits = run["identity"].astype("S4").view(">u4").astype(np.int64)
    slice_ids = (leading_bits * slices) >> 32
    starts = find_run_starts(slice_ids)
    parts = [part.tobytes() for part in np.split(run, starts)[1:]]
    next_holders = np.full(len(starts), holder // fan_in)
    return pa.table(
        {
            "holder": next_holders,
            "slice": slice_ids[starts],
            "entries": pa.array(parts, pa.binary()),
        }
    )


def _verify_duplicate_texts(
    documents: DataFrame, members: DataFrame, normalize: Callable[[bytes], bytes]
) -> None:
    """Raise `DigestCollision` if a duplicate group contains different normalized texts.

    A frequent text may occur in every task, so a salted two-stage aggregation avoids sending all copies to one task.
    """
    num_salts = math.isqrt(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    identities = members.select("document", "identity").distinct()
    texts = documents.select(document_key(), to_utf8_bytes().alias("text")).join(
        identities, "document"
    )
    normalized_text = make_row_udf(lambda text: normalize(text), "binary")(
        "text"
    ).alias("form")
    salted_df = texts.select(
        "identity",
        normalized_text,
        (F.spark_partition_id() % num_salts).alias("branch"),
    ).distinct()
    # Counting the branches prevents the optimizer from collapsing the two aggregations into one.
    distinct_texts = (
        salted_df.groupBy("identity", "form")
        .agg(F.count("*").alias("branches"))
        .where("branches > 0")
    )
    if (
        collision := distinct_texts.groupBy("identity")
        .count()
        .where(F.col("count") > 1)
        .first()
    ):
        raise DigestCollision(
            f"different texts have the digest {collision.identity[:_DIGEST_BYTES].hex()}"
        )
