"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyward.llm.corpus import (
    TEXT_BATCH_BYTES,
    doc_id,
    limit_text_batches,
    release_memory,
    slices_by_size,
    to_utf8_bytes,
)
from tallyward.llm.words import is_white_space

TOKEN_DTYPE = np.dtype("<u4")
TOKEN_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Maps a batch of UTF-8 texts to one array of token ids per text.
Encoder = Callable[[list[bytes]], list[np.ndarray]]

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# New Unicode versions add letters and digits above U+07FF, so libraries may split that range differently.
_FALLBACK_CHAR_PATTERN = r"[^\x00-\x{7FF}]"
# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_LONG_WORD_BYTES = 1024


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str | Path, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents into one `TOKEN_CHUNK_SCHEMA` row per chunk, with `ids` packed as little-endian uint32.

    `end_id` is appended to every document, so null or empty text yields only that id. Documents longer
    than `max_length` are split: the first chunk holds the remainder and all others are full.
    `start` is the chunk's token offset in the document. Rows are processed independently, even with null
    or duplicate ids. The tokenizer file only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_factory = _select_encoder_factory(json.loads(tokenizer_json))
    schema = to_arrow_schema(StructType.fromDDL(TOKEN_CHUNK_SCHEMA))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or encoder_factory(_load(tokenizer_json))
            for row_slice in slices_by_size(batch["text"], 2 * TEXT_BATCH_BYTES):
                rows = zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    encode(batch["text"][row_slice].to_pylist()),
                )
                chunks = [
                    (key, *chunk)
                    for key, ids in rows
                    for chunk in _split_into_chunks(ids, end_id, max_length)
                ]
                yield pa.record_batch(list(zip(*chunks)), schema=schema)
        del encode
        release_memory()

    limit_text_batches(documents.sparkSession)
    return documents.select(doc_id(), to_utf8_bytes().alias("text")).mapInArrow(
        tokenize_partition, TOKEN_CHUNK_SCHEMA
    )


def plain_text_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from a tokenizer's JSON definition, treating special-token strings as ordinary text."""
    encoder_factory = (
        _build_word_encoder
        if _is_plain_byte_level_bpe(json.loads(tokenizer_json))
        else _build_text_encoder
    )
    tokenizer = _load(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return encoder_factory(tokenizer)


def extract_merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map a byte-level BPE model's token bytes to ids, or return None if rank-based merging could change the output.

    Rank-based merging joins any adjacent pair that forms a token, lowest id first. This is equivalent to applying
    the tokenizer's merge list if ids increase along that list and every token's bytes encode to that single token.
    """
    pairs = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    merged = ["".join(pair) for pair in pairs]
    ids_increasing = all(
        model["vocab"][first] < model["vocab"][second]
        for first, second in pairwise(merged)
    )
    if model.get("dropout") or model.get("ignore_merges") or not ids_increasing:
        return None
    bpe = BPE(model["vocab"], pairs, cache_capacity=0)
    if any(len(bpe.tokenize(token)) > 1 for token in merged):
        return None
    # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
    alphabet = sorted(ByteLevel.alphabet())
    to_byte = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    return {
        token.translate(to_byte).encode("latin-1"): model["vocab"][token]
        for token in chain(alphabet, merged)
    }


def _split_into_chunks(
    tokens: np.ndarray, end_id: int, max_length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    ids = np.append(tokens, TOKEN_DTYPE.type(end_id))
    ends = range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield chunk_index, start, end - start, ids[start:end].tobytes()


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _select_encoder_factory(config: dict) -> Callable[[Tokenizer], Encoder]:
    if not _is_plain_byte_level_bpe(config):
        return _build_text_encoder
    return partial(_build_word_encoder, ranks=extract_merge_ranks(config["model"]))


def _build_text_encoder(tokenizer: Tokenizer) -> Encoder:
    def encode(texts: list[bytes]) -> list[np.ndarray]:
        return [
            np.array(
                tokenizer.encode(text.decode(), add_special_tokens=False).ids,
                TOKEN_DTYPE,
            )
            for text in texts
        ]

    return encode


def _build_word_encoder(
    tokenizer: Tokenizer, ranks: dict[bytes, int] | None = None
) -> Encoder:
    """Build an encoder that encodes each distinct word once, producing the same ids several times faster.

    Given `ranks` from `extract_merge_ranks`, words are encoded with tiktoken. Words that are long, contain an
    added token or match `_FALLBACK_CHAR_PATTERN` fall back to `tokenizer`.
    """
    # In a byte-level vocabulary, each character represents one byte.
    length_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    token_lengths = np.zeros(max(length_by_id) + 1, np.int64)
    token_lengths[list(length_by_id)] = list(length_by_id.values())
    encoding = ranks and tiktoken.Encoding(
        "ranked", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    added_token_patterns = (
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    fallback_pattern = "|".join([_FALLBACK_CHAR_PATTERN, *added_token_patterns])

    def run_tokenizer(words: pa.Array) -> Iterator[list[int]]:
        for start in range(0, len(words), 512):
            batch = words[start : start + 512].to_numpy(zero_copy_only=False).tolist()
            yield tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids

    def run_tiktoken(words: pa.Array) -> Iterator[list[int]]:
        for start in range(0, len(words), 512):
            yield from map(
                encoding.encode_ordinary,
                words[start : start + 512].to_numpy(zero_copy_only=False),
            )

    def encode_with(
        words: pa.Array, encode_fn: Callable[[pa.Array], Iterator[list[int]]]
    ) -> pa.ListArray:
        ids = np.fromiter(chain.from_iterable(encode_fn(words)), TOKEN_DTYPE)
        word_offsets = np.cumulative_sum(
            pc.binary_length(words).to_numpy(), include_initial=True
        )
        token_offsets = np.searchsorted(
            np.cumulative_sum(token_lengths[ids], include_initial=True), word_offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)

    def encode_words(words: pa.Array) -> pa.ListArray:
        if not encoding:
            return encode_with(words, run_tokenizer)
        needs_fallback = pc.binary_length(words).to_numpy() > _LONG_WORD_BYTES
        needs_fallback |= pc.match_substring_regex(words, fallback_pattern).to_numpy(
            zero_copy_only=False
        )
        fast_idx = np.flatnonzero(~needs_fallback)
        fallback_idx = np.flatnonzero(needs_fallback)
        encoded = [
            encode_with(words.take(fast_idx), run_tiktoken),
            encode_with(words.take(fallback_idx), run_tokenizer),
        ]
        return pa.concat_arrays(encoded).take(
            np.append(fast_idx, fallback_idx).argsort(kind="stable")
        )

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = _word_bounds(np.frombuffer(data, np.uint8), text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = encode_words(words.dictionary).take(words.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets[1:-1])],
        )

    return encode


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: where whitespace starts, and between `a-z` and `.` or `,`."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev, curr = data[:-1], data[1:]
    is_boundary[1:-1] = is_white_space(curr) & (prev > 0x20)
    is_boundary[1:-1] |= (
        ((curr == ord(".")) | (curr == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    # Non-ASCII whitespace has lead byte C2, E1, E2 or E3, so after such a character the run may have already started.
    is_boundary[2:][prev == 0xC2] = False
    is_boundary[3:][(data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose input is safe to split at `_word_bounds`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(
            re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
