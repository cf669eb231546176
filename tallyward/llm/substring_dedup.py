"""Substring deduplication using Rabin-Karp hashes of every sliding window of words.

1. Each chunk of documents hashes its windows and partitions them into buckets, sending one message per bucket.
   A window is serialized as its hash and delta-encoded position, which compresses to about ten bytes.
2. Each bucket counts its hashes and responds to each chunk with the positions of its duplicate windows.
3. Each chunk merges those windows into maximal intervals per document.

With very many buckets, each message would hold only one or two windows, so messages are routed through *relays*.
A relay collects the windows for a range of buckets from many chunks, resolves duplicates among them, partitions
the rest as a chunk would, and routes the responses back. This keeps messages large for corpora of up to
several hundred terabytes.

A window is identified by the bucket or range it is first assigned to and by a second, 64-bit hash. The collision
probability per window is about 1 in 10^13 without relays, and 1 in 3 * 10^9 at 100 TB.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.llm.corpus import (
    document_key,
    compute_num_groups,
    limit_text_batches,
    make_row_udf,
    find_run_starts,
    slices_by_size,
    to_utf8_bytes,
)
from tallyward.llm.words import WordSpans
from tallyward.operators.joins import lookup

# Odd multipliers of the two polynomial hashes modulo 2^64.
_IDENTITY_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD1342543DE82EF95

_DOCUMENT_TYPE = "struct<doc_id bigint, text_hash bigint>"
# A bucket message has `hashes` and `places` (window positions). Each chunk also sends itself a metadata row with its
# `documents`, their `first_words` offsets, and the `places` of known duplicates. A relay's own rows have no `chunk`.
_MESSAGE_SCHEMA = f"""
    bucket int, chunk bigint, relay int, hashes binary, places binary, documents array<{_DOCUMENT_TYPE}>,
    first_words array<bigint>"""
_SPANS_SCHEMA = (
    f"document {_DOCUMENT_TYPE}, spans array<struct<start bigint, end bigint>>"
)

_BUCKETS_PER_TASK = 8


def find_duplicate_spans(
    documents: DataFrame,
    window: int,
    chunk_bytes: int = 4 << 20,
    bucket_bytes: int = 12 << 20,
    fan_out: int = 8192,
) -> DataFrame:
    """Return `(document, spans)` for each document with a sequence of `window` words that also occurs elsewhere.

    Spans are half-open intervals `[start, end)` of 0-based word positions, and are never overlapping or adjacent.
    Chunks hold about `chunk_bytes` of text, and there is at least one bucket per `bucket_bytes` of text.
    Relays are used when more than `fan_out` buckets are needed, which does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    limit_text_batches(documents.sparkSession)
    texts = documents.select(document_key(), to_utf8_bytes().alias("text"))
    min_buckets = math.ceil(
        (texts.agg(F.sum(F.length("text"))).first()[0] or 1) / bucket_bytes
    )
    # Buckets are few and large, so assign the same number to each task to avoid the skew of hash partitioning.
    num_tasks = compute_num_groups(texts.sparkSession, min_buckets, _BUCKETS_PER_TASK)
    range_size = math.isqrt(min_buckets) + 1 if min_buckets > fan_out else 1
    num_ranges = math.ceil(num_tasks * math.ceil(min_buckets / num_tasks) / range_size)
    message_schema, span_schema = (
        to_arrow_schema(StructType.fromDDL(schema))
        for schema in (_MESSAGE_SCHEMA, _SPANS_SCHEMA)
    )

    def to_message_table(columns: dict) -> pa.Table:
        null_columns = {
            field.name: pa.nulls(len(columns["places"]), field.type)
            for field in message_schema
        }
        return pa.table(null_columns | columns, schema=message_schema)

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for chunk_slice in slices_by_size(batch["text"], chunk_bytes):
                for columns in _partition_chunk(
                    batch[chunk_slice], next(chunk_ids), window, num_ranges, range_size
                ):
                    yield from to_message_table(columns).to_batches()

    def relay_messages(key: tuple, received: pa.Table) -> pa.Table:
        relay_id = key[0].as_py()
        messages = received.filter(pc.field("hashes").is_valid()).sort_by("chunk")
        hashes = _decode_hashes(messages)
        bucket_ids = (
            relay_id
            - relay_id % range_size
            + ((hashes * _BUCKET_BASE >> 32) * range_size >> 32)
        )
        known_duplicates, bucket_messages = _build_bucket_messages(
            hashes, bucket_ids, np.arange(len(hashes))
        )
        senders = {
            name: received[name] for name in received.column_names if name != "hashes"
        }
        parts = (
            senders,
            {"bucket": [relay_id], "places": known_duplicates},
            bucket_messages,
        )
        return pa.concat_tables(
            to_message_table(part | {"relay": np.full(len(part["places"]), relay_id)})
            for part in parts
        )

    def find_duplicate_windows(received: pa.Table) -> pa.Table:
        is_metadata = pc.field("hashes").is_null()
        responses = _build_responses(
            messages := received.filter(~is_metadata),
            _is_duplicate(_decode_hashes(messages)),
        )
        return pa.concat_tables(
            [received.filter(is_metadata), to_message_table(responses)]
        )

    def relay_responses(received: pa.Table) -> pa.Table:
        is_metadata = pc.field("documents").is_valid()
        is_relay_row = pc.field("chunk").is_null()
        senders = received.filter(~is_metadata & ~is_relay_row).sort_by("chunk")
        is_duplicate = np.zeros(
            len(_from_binary_array(senders["places"])[0]) // 4, bool
        )
        is_duplicate[_delta_decode(received.filter(is_relay_row)["places"])[0]] = True
        return pa.concat_tables(
            [
                received.filter(is_metadata),
                to_message_table(_build_responses(senders, is_duplicate)),
            ]
        )

    def merge_windows(responses: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_merge_windows(responses, window)), span_schema
        )

    # Sort so that a retried task produces the same chunks regardless of input row order.
    messages = texts.sortWithinPartitions("document").mapInArrow(
        partition_windows, _MESSAGE_SCHEMA
    )
    if range_size > 1:
        messages = (
            messages.repartitionById(num_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(relay_messages, _MESSAGE_SCHEMA)
        )
    responses = (
        messages.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_duplicate_windows, _MESSAGE_SCHEMA)
    )
    if range_size > 1:
        responses = responses.groupBy("relay").applyInArrow(
            relay_responses, _MESSAGE_SCHEMA
        )
    return (
        responses.groupBy("chunk")
        .applyInArrow(merge_windows, _SPANS_SCHEMA)
        .dropDuplicates(["document"])
    )


def remove_duplicate_spans(
    documents: DataFrame, window: int, **size_options: int
) -> DataFrame:
    """Remove duplicate spans, returning `doc_id, n_words, n_removed, spans` and the remaining `text` per input row.

    Every occurrence of a duplicate window is removed, even within one document, and duplicates are detected on
    the original input. The remaining words are joined by single spaces. A text with fewer than `window` words keeps
    them all, and a null text becomes empty. A repeated row counts as a second occurrence; ids do not affect matching.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """

    def remove_spans(text: bytes, spans: list[dict]) -> tuple[int, int, str]:
        words = text.split()
        bounds = [0, *(bound for span in spans for bound in span.values()), len(words)]
        segments = [
            words[start:end]
            for start, end in zip(bounds[::2], bounds[1::2])
            if start < end
        ]
        return (
            len(words),
            len(words) - sum(map(len, segments)),
            b" ".join(map(b" ".join, segments)).decode(),
        )

    texts = documents.select(document_key(), to_utf8_bytes().alias("text"))
    texts_with_spans = lookup(
        texts, find_duplicate_spans(documents, window, **size_options), ["document"]
    )
    texts_with_spans = texts_with_spans.withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    deduplicated = make_row_udf(
        remove_spans, "struct<n_words bigint, n_removed bigint, text string>"
    )("text", "spans")
    return texts_with_spans.withColumn("left", deduplicated).select(
        "document.doc_id", "left.*", "spans"
    )


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute `values[0] * base ** (window - 1) + ... + values[window - 1]` modulo 2^64 for every window.

    The rolling update is vectorized as a difference of two prefix sums.
    """
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), b, np.uint64))
        for b in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.cumulative_sum(values * inverse_powers, include_initial=True)
    return (prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]


def _partition_chunk(
    batch: pa.RecordBatch, chunk_id: int, window: int, num_ranges: int, range_size: int
) -> tuple[dict, dict]:
    """Build the columns of a chunk's metadata row and messages. Each range has `range_size` relays, or one bucket."""
    words = WordSpans(batch["text"].to_pylist())
    tokens = words.xxh64(words.starts, words.ends)
    positions = np.flatnonzero(
        np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(tokens))
        >= window
    )
    hashes = rolling_hashes(tokens, window, _IDENTITY_BASE)[positions]
    bucket_ids = (
        rolling_hashes(tokens, window, _BUCKET_BASE)[positions] >> 32
    ) * num_ranges >> 32
    known_duplicates, bucket_messages = _build_bucket_messages(
        hashes, bucket_ids.astype(np.min_scalar_type(num_ranges)), positions
    )
    chunk_hash = xxhash.xxh64_intdigest(chunk_id.to_bytes(8))
    metadata = {
        "bucket": [chunk_hash % (num_ranges * range_size)],
        "chunk": [chunk_id],
        "places": known_duplicates,
        "documents": [batch["document"].to_pylist()],
        "first_words": [words.bounds[:-1]],
    }
    receivers = (
        bucket_messages["bucket"].astype(np.int64) * range_size
        + chunk_hash % range_size
    )
    return metadata, bucket_messages | {
        "bucket": receivers,
        "chunk": np.full(len(receivers), chunk_id),
    }


def _build_bucket_messages(
    hashes: np.ndarray, bucket_ids: np.ndarray, positions: np.ndarray
) -> tuple[pa.Array, dict]:
    """Return the encoded positions of known duplicates, and the columns of one message per bucket for the rest."""
    # Two occurrences are enough to detect a duplicate. Sending no more keeps common passages from skewing a bucket.
    order = np.flatnonzero(_is_duplicate(hashes))
    order = order[np.lexsort((bucket_ids[order], hashes[order]))]
    equals_previous = (np.diff(hashes[order]) == 0) & (np.diff(bucket_ids[order]) == 0)
    is_redundant = np.zeros(len(positions), bool)
    is_redundant[order[2:]] = equals_previous[1:] & equals_previous[:-1]

    send_indices = np.flatnonzero(~is_redundant)
    send_indices = send_indices[np.argsort(bucket_ids[send_indices], kind="stable")]
    starts = find_run_starts(bucket_ids[send_indices])
    bounds = np.append(starts, len(send_indices))
    return _delta_encode(positions[is_redundant], np.array([0, is_redundant.sum()])), {
        "bucket": bucket_ids[send_indices[starts]],
        "hashes": _to_binary_array(hashes[send_indices].astype("<u8"), 8 * bounds),
        "places": _delta_encode(positions[send_indices], bounds),
    }


def _decode_hashes(messages: pa.Table) -> np.ndarray:
    return _from_binary_array(messages["hashes"])[0].view("<u8")


def _build_responses(messages: pa.Table, is_duplicate: np.ndarray) -> dict:
    """Build the response columns, holding the positions of each sender's duplicate windows."""
    positions, bounds = _delta_decode(messages["places"])
    bounds = np.flatnonzero(is_duplicate).searchsorted(bounds)
    senders = {
        name: messages[name].filter(np.diff(bounds) > 0) for name in ("chunk", "relay")
    }
    return senders | {
        "places": _delta_encode(positions[is_duplicate], np.unique(bounds))
    }


def _is_duplicate(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    adjacent_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[adjacent_matches]] = is_duplicate[
        order[adjacent_matches + 1]
    ] = True
    return is_duplicate


def _merge_windows(responses: pa.Table, window: int) -> Iterator[dict]:
    [metadata] = responses.select(["documents", "first_words"]).drop_null().to_pylist()
    positions = np.sort(_delta_decode(responses["places"])[0])
    by_document = np.split(positions, positions.searchsorted(metadata["first_words"]))[
        1:
    ]
    for document, doc_offset, doc_positions in zip(
        metadata["documents"], metadata["first_words"], by_document
    ):
        if len(doc_positions):
            runs = np.split(
                doc_positions - doc_offset,
                np.flatnonzero(np.diff(doc_positions) > window) + 1,
            )
            yield {
                "document": document,
                "spans": [{"start": run[0], "end": run[-1] + window} for run in runs],
            }


def _delta_encode(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each ascending segment between consecutive bounds as one binary value.

    Bytes are grouped by significance, lowest first, so that shuffle compression sees long runs of zeros.
    """
    deltas = np.diff(values, prepend=0)
    starts = bounds[bounds < len(values)]
    deltas[starts] = values[starts]
    packed = np.empty(4 * len(values), np.uint8)
    for byte, positions in enumerate(_byte_positions(bounds)):
        packed[positions] = (deltas >> 8 * byte).astype(np.uint8)
    return _to_binary_array(packed, 4 * bounds)


def _delta_decode(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed, offsets = _from_binary_array(values)
    bounds = offsets // 4
    deltas = sum(
        packed[positions].astype(np.int64) << 8 * byte
        for byte, positions in enumerate(_byte_positions(bounds))
    )
    prefix_sums = np.cumulative_sum(deltas, include_initial=True)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def _byte_positions(bounds: np.ndarray) -> Iterator[np.ndarray]:
    sizes = np.diff(bounds)
    low_byte_positions = np.arange(bounds[-1]) + np.repeat(3 * bounds[:-1], sizes)
    stride = np.repeat(sizes, sizes)
    return (low_byte_positions + byte * stride for byte in range(4))


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets."""
    offsets = np.cumulative_sum(
        pc.binary_length(values).to_numpy(), dtype=np.int64, include_initial=True
    )
    return np.frombuffer(b"".join(values.to_numpy()), np.uint8), offsets
