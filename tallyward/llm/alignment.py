"""Align the output of two tokenizers, A and B, on the same text using pointer jumping.

Tokens with overlapping byte ranges form a *group*: a minimal span whose boundaries both tokenizers share.
Each token points to the rightmost overlapping token from the other tokenizer. Pointer doubling then resolves
every token to the last one in its group, in a number of steps logarithmic in the group's length.

The last A token and last B token of a group form a *link*. Link counts over a corpus map token ids from one
vocabulary to the other, which is needed for cross-tokenizer distillation.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyward.llm.corpus import (
    doc_id,
    limit_text_batches,
    release_memory,
    slices_by_size,
    to_utf8_bytes,
)
from tallyward.llm.tokens import TOKEN_DTYPE, Encoder, plain_text_encoder
from tallyward.sources.workspace import materialize

# Each column holds packed little-endian unsigned 32-bit integers.
ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")

_ENCODE_BATCH_BYTES = 4 << 20
_ALIGN_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level tokenizer from the `tokenizers` library. A space is prepended to each text before encoding."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteLevelTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"))

    def encoder(self) -> Encoder:
        encode = plain_text_encoder(self.definition)
        return lambda texts: encode([b" " + text for text in texts])

    def token_bytes(self) -> list[bytes]:
        """Return each token id's bytes. The vocabulary stores visible Latin-1 bytes as is and the rest from U+0100 up."""
        visible_bytes = [
            value for value in range(256) if chr(value).isprintable() and value != 0x20
        ]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(visible_bytes)), 256)
        )
        id_to_token = {
            token_id: token
            for token, token_id in json.loads(self.definition)["model"]["vocab"].items()
        }
        return [
            id_to_token.get(i, "")
            .translate(codepoint_to_byte)
            .encode("latin-1", "replace")
            for i in range(max(id_to_token) + 1)
        ]


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece tokenizer. The model itself prepends a space to each text."""

    model: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceTokenizer":
        return cls(Path(path).read_bytes())

    def encoder(self) -> Encoder:
        """Return an encoder. If no piece spans words, each distinct word is encoded once, which yields the same ids."""
        processor = SentencePieceProcessor(model_proto=self.model)
        if any(
            "▁" in piece.lstrip("▁")
            for piece in processor.id_to_piece(list(range(processor.vocab_size())))
        ):
            return lambda texts: [
                np.array(processor.encode(text.decode()), TOKEN_DTYPE) for text in texts
            ]

        def encode(texts: list[bytes]) -> list[np.ndarray]:
            words, word_offsets = _pretokenize(texts)
            unique_words = pc.utf8_slice_codeunits(words.dictionary, 1)
            chunks = (
                unique_words[start : start + 4096].to_pylist()
                for start in range(0, len(unique_words), 4096)
            )
            ids = [
                pa.array(processor.encode(chunk, num_threads=1), pa.list_(pa.uint32()))
                for chunk in chunks
            ]
            ids_per_word = pa.concat_arrays(ids).take(words.indices)
            return np.split(
                ids_per_word.values.to_numpy(),
                ids_per_word.offsets.to_numpy()[word_offsets[1:]],
            )

        return encode

    def token_bytes(self) -> list[bytes]:
        processor = SentencePieceProcessor(model_proto=self.model)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        return [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]


AnyTokenizer = ByteLevelTokenizer | PieceTokenizer


def align_tokens(
    documents: DataFrame, tokenizer_a: AnyTokenizer, tokenizer_b: AnyTokenizer
) -> DataFrame:
    """Return one row per input row with `doc_id` and each tokenizer's token ids and per-group token counts.

    A text yields no tokens if it is null or empty, or if either tokenization does not decode to the text with
    a leading space. Texts are never truncated. Rows are aligned independently, even with null or duplicate ids.
    Other columns are ignored, and empty input produces empty output. The result is materialized so that
    reusing it does not repeat tokenization. Tokenizer files are only needed on the driver.
    """
    vocabularies = [
        pa.array(tokenizer.token_bytes(), pa.large_binary())
        for tokenizer in (tokenizer_a, tokenizer_b)
    ]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = None
        for batch in batches:
            encoders = encoders or [tokenizer_a.encoder(), tokenizer_b.encoder()]
            for chunk in (
                batch[row_slice]
                for row_slice in slices_by_size(batch["text"], _ENCODE_BATCH_BYTES)
            ):
                texts = chunk["text"].to_pylist()
                tokens = [encode(texts) for encode in encoders]
                for row_slice in slices_by_size(chunk["text"], _ALIGN_BATCH_BYTES):
                    aligned = _align(
                        texts[row_slice],
                        [ids[row_slice] for ids in tokens],
                        vocabularies,
                    )
                    yield pa.record_batch(
                        [chunk["doc_id"][row_slice], *aligned],
                        ["doc_id", *ALIGNMENT_COLUMNS],
                    )
        del encoders
        release_memory()

    limit_text_batches(documents.sparkSession)
    schema = ", ".join(
        ["doc_id bigint", *(f"{name} binary" for name in ALIGNMENT_COLUMNS)]
    )
    return materialize(
        documents.select(doc_id(), to_utf8_bytes().alias("text")).mapInArrow(
            align_partition, schema
        ),
        "zstd",
    )


def label_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's zero-based group index, given the end offsets of two tokenizations of the same bytes."""
    a_to_b = b_ends.searchsorted(a_ends)
    b_to_a = a_ends.searchsorted(b_ends)
    # Tokens with the same end offset point at each other. Break the cycle by making A's a self-pointing terminal.
    is_terminal = b_ends[a_to_b] == a_ends
    successor = np.concatenate(
        [np.where(is_terminal, np.arange(len(a_ends)), len(a_ends) + a_to_b), b_to_a]
    )
    while not np.array_equal(doubled := successor[successor], successor):
        successor = doubled
    labels = (np.cumsum(is_terminal) - 1)[successor]
    return labels[: len(a_ends)], labels[len(a_ends) :]


def count_links(aligned: DataFrame) -> DataFrame:
    """Return `(a_id, b_id, links, is_best)` for each linked id pair. `is_best` flags each B id's highest count.

    When two tokens end at the same offset, one is a suffix of the other. The number of pairs is therefore bounded
    by the total length of the vocabulary entries, regardless of corpus size, and each task emits a pair only once.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.schema({"pair": pa.int64(), "links": pa.int64()}).empty_table()
        for batch in batches:
            batch_counts = pa.table(
                np.unique(_encode_linked_pairs(*batch.columns), return_counts=True),
                totals.column_names,
            )
            merged = (
                pa.concat_tables([totals, batch_counts])
                .group_by("pair", use_threads=False)
                .aggregate([("links", "sum")])
            )
            totals = merged.rename_columns({"links_sum": "links"})
        yield from totals.to_batches()

    limit_text_batches(aligned.sparkSession)
    partial_counts = aligned.select(*ALIGNMENT_COLUMNS).mapInArrow(
        count_partition, "pair bigint, links bigint"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("links").alias("links"))
    a_id = F.shiftright("pair", 32).cast("int")
    b_id = F.col("pair").bitwiseAND(2**32 - 1).cast("int")
    is_best = F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
    return counts.select(a_id.alias("a_id"), b_id.alias("b_id"), "links").withColumn(
        "is_best", is_best
    )


def with_link_support(aligned: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add `n_best`, the number of a row's links flagged `is_best`, and `count_sum`, the sum of its links' counts.

    `link_counts` is the output of `count_links` for this or another corpus. Missing pairs count as 0.
    """
    pair = (F.shiftleft(F.col("a_id").cast("bigint"), 32) + F.col("b_id")).alias("pair")
    lookup_table = (
        link_counts.select(pair, "links", F.col("is_best").cast("bigint"))
        .toArrow()
        .combine_chunks()
    )
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(lookup_table)

    def compute_support(*columns: pa.Array) -> pa.Array:
        matches = broadcast_counts.value.take(
            pc.index_in(_encode_linked_pairs(*columns), broadcast_counts.value["pair"])
        )
        _, offsets = _unpack(columns[-1])
        prefix_sums = (
            np.cumulative_sum(matches[name].fill_null(0), include_initial=True)
            for name in ("is_best", "links")
        )
        return pa.StructArray.from_arrays(
            [np.diff(sums[offsets]) for sums in prefix_sums], ["n_best", "count_sum"]
        )

    limit_text_batches(aligned.sparkSession)
    support = F.arrow_udf(compute_support, "n_best bigint, count_sum bigint")(
        *ALIGNMENT_COLUMNS
    )
    return aligned.withColumns(
        {name: support[name] for name in ("n_best", "count_sum")}
    )


def entries(column: str) -> Column:
    """Return the number of integers packed into one of the `ALIGNMENT_COLUMNS`."""
    return (F.length(column) / TOKEN_DTYPE.itemsize).cast("bigint")


def format_groups(convert: Callable[[str], str] = str) -> Column:
    """Format an aligned row's groups as `a1,a2|b1;a3|b2,b3` and apply `convert` to the resulting string."""

    def join_segments(
        values: pa.Array, offsets: np.ndarray, separator: str
    ) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(offsets, values), separator)

    def format_ids(ids: pa.Array, sizes: pa.Array) -> pa.Array:
        offsets = np.cumulative_sum(
            _unpack(sizes)[0], dtype=np.int64, include_initial=True
        )
        return join_segments(pa.array(_unpack(ids)[0]).cast(pa.string()), offsets, ",")

    def format_batch(
        a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
    ) -> pa.Array:
        groups = pc.binary_join_element_wise(
            format_ids(a_ids, a_sizes), format_ids(b_ids, b_sizes), "|"
        )
        return pa.array(
            map(convert, join_segments(groups, _unpack(a_sizes)[1], ";").to_pylist()),
            pa.string(),
        )

    return F.arrow_udf(format_batch, "string")(*ALIGNMENT_COLUMNS)


def _pretokenize(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split space-prefixed texts before each run of spaces. Return the words and each text's first word index."""
    data = b" " + b" ".join(texts)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    is_space = np.frombuffer(data, np.uint8) == 0x20
    is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
    # Keep a single trailing space attached to its word, because the model emits no tokens for an empty string.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words.dictionary_encode(), boundaries.searchsorted(offsets[:-1])


def _align(
    texts: list[bytes], tokens: list[list[np.ndarray]], vocabularies: list[pa.Array]
) -> list[pa.Array]:
    """Compute the `ALIGNMENT_COLUMNS`. The texts are aligned as a single sequence, since no token spans two texts."""
    is_valid = np.array([len(text) > 0 for text in texts])
    tokenizations = []
    for ids_per_text, vocabulary in zip(tokens, vocabularies):
        ids = np.concatenate(ids_per_text)
        counts = np.array([len(text_ids) for text_ids in ids_per_text])
        token_bytes = pa.LargeListArray.from_arrays(
            np.cumulative_sum(counts, include_initial=True), vocabulary.take(ids)
        )
        decoded_texts = pc.binary_join(
            token_bytes, pa.scalar(b"", vocabulary.type)
        ).to_pylist()
        is_valid &= [
            decoded == b" " + text for decoded, text in zip(decoded_texts, texts)
        ]
        tokenizations.append(
            (ids, counts, pc.binary_length(token_bytes.values).to_numpy())
        )

    id_columns, end_offsets = [], []
    for ids, counts, lengths in tokenizations:
        token_mask = np.repeat(is_valid, counts)
        offsets = np.cumulative_sum(counts * is_valid, include_initial=True)
        id_columns.append(_pack(ids[token_mask], offsets))
        end_offsets.append(np.cumsum(lengths[token_mask]))
    a_sizes, b_sizes = map(np.bincount, label_groups(*end_offsets))
    group_offsets = np.cumulative_sum(b_sizes, include_initial=True).searchsorted(
        offsets
    )
    return [*id_columns, _pack(a_sizes, group_offsets), _pack(b_sizes, group_offsets)]


def _encode_linked_pairs(
    a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
) -> np.ndarray:
    """Pack each group's last A id and last B id into the high and low 32 bits of an int64."""
    a_last, b_last = (
        _unpack(ids)[0][np.cumsum(_unpack(sizes)[0], dtype=np.int64) - 1]
        for ids, sizes in ((a_ids, a_sizes), (b_ids, b_sizes))
    )
    return a_last.astype(np.int64) << 32 | b_last


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    values = values.astype(TOKEN_DTYPE, copy=False)
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat integer array and its row offsets, including the final end offset."""
    rows = column.to_pylist()
    return (
        np.frombuffer(b"".join(rows), TOKEN_DTYPE),
        np.cumsum([0, *map(len, rows)]) // TOKEN_DTYPE.itemsize,
    )
