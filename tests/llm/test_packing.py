import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyward.llm import plans
from tallyward.llm.packing import assemble_sequences, pack_pieces
from tallyward.llm.packing_plan import build_linear_groups, plan_packing
from tallyward.llm.tokens import TOKEN_DTYPE, extract_merge_ranks, tokenize_documents
from tests.llm.corpora import create_documents_df
from tests.support import sort_rows, read_input_rows, collect_sorted_rows

EOS_TOKEN_ID = 7


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(
    rows, capacity: int, tokenizer_path: Path, end: int = EOS_TOKEN_ID
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    chunks = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]
        start = 0
        for chunk_idx in range(-(-len(ids) // capacity)):
            length = (len(ids) - start) % capacity or capacity
            chunks.append(
                (
                    doc_id,
                    chunk_idx,
                    start,
                    length,
                    np.array(ids[start : start + length], TOKEN_DTYPE).tobytes(),
                )
            )
            start += length
    return sort_rows(chunks)


def assert_gapless(placements: list[tuple], capacity: int) -> int:
    """Assert `(sequence, offset, length)` rows are contiguous and within capacity; return the sequence count."""
    next_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == next_offsets[sequence] <= capacity - length
        next_offsets[sequence] += length
    return len(next_offsets)


def count_planned_sequences(
    lengths: list[int], capacity: int, num_groups: int = 200, small_share: float = 0.25
) -> int:
    placements, ranks = [], []
    for step in plan_packing(Counter(lengths), capacity, num_groups, small_share):
        for chunk_idx in range(step.pieces):
            sequence, slot = divmod(chunk_idx, step.per_sequence)
            placements.append(
                (
                    step.first_sequence + sequence,
                    step.first_offset + slot * step.length,
                    step.length,
                )
            )
            ranks.append((step.length, step.first_rank + chunk_idx))
    assert sorted(ranks) == sorted(
        (length, rank) for length, n in Counter(lengths).items() for rank in range(n)
    )
    return assert_gapless(placements, capacity)


def test_edge_case_documents_round_trip_through_packed_sequences(
    documents, rows, as_if_large
):
    chunks_df = tokenize_documents(documents, tokenizer_file(), 256, EOS_TOKEN_ID)
    packed_df = pack_pieces(
        chunks_df.withColumns({"offset": chunks_df.piece, "rank": chunks_df.piece}), 256
    )
    assert collect_sorted_rows(packed_df, *chunks_df.columns) == reference_chunks(
        rows, 256, tokenizer_file()
    )
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    assert (
        assert_gapless(placements, 256)
        <= 1.03 * sum(length for *_, length in placements) / 256
    )

    unpacked = [
        (doc_id, ids[4 * start : end and 4 * end])
        for _, ids, doc_ids, offsets in collect_sorted_rows(
            assemble_sequences(packed_df)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], None])
    ]
    assert sort_rows(unpacked) == collect_sorted_rows(packed_df, "doc_id", "ids")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_at_all_boundary_types(spark, name):
    rng = random.Random(4)
    fragments = [
        *"ab9Zé広📣.,'! \n\t\r\x0b\x1c\x00\x7f\x85\xa0   　—",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(3000)
    ]
    chunks_df = tokenize_documents(
        create_documents_df(spark, rows), tokenizer_file(name), 16, EOS_TOKEN_ID
    )
    assert collect_sorted_rows(chunks_df) == reference_chunks(
        rows, 16, tokenizer_file(name)
    )


def test_rank_based_bpe_matches_tokenizer_for_supported_characters(spark):
    assert extract_merge_ranks(json.loads(tokenizer_file().read_bytes())["model"])
    rows = [
        (code_point, "a{0}'s 1{0}1 !{0}! {0}{0} \n\n{0}b".format(chr(code_point)))
        for code_point in range(0x900)
    ]
    chunks_df = tokenize_documents(
        create_documents_df(spark, rows), tokenizer_file(), 64, EOS_TOKEN_ID
    )
    assert collect_sorted_rows(chunks_df) == reference_chunks(
        rows, 64, tokenizer_file()
    )


@pytest.mark.parametrize(
    "tokens, merges",
    [
        pytest.param(
            ["bc", "ab"], [("a", "b"), ("b", "c")], id="ids against the order of merges"
        ),
        pytest.param(
            ["ab", "bc", "abc"],
            [("a", "b"), ("b", "c"), ("a", "bc")],
            id="a token that no text reaches",
        ),
    ],
)
def test_rank_incompatible_vocabulary_falls_back_to_tokenizer(
    spark, tmp_path, tokens, merges
):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*sorted(ByteLevel.alphabet()), *tokens])
    }
    tokenizer = Tokenizer(BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tokenizer_path := tmp_path / "tokenizer.json"))
    assert extract_merge_ranks(json.loads(tokenizer.to_str())["model"]) is None
    rows = [(1, "abc bc ab"), (2, "cabcab")]
    assert collect_sorted_rows(
        tokenize_documents(
            create_documents_df(spark, rows), tokenizer_path, 16, EOS_TOKEN_ID
        )
    ) == reference_chunks(rows, 16, tokenizer_path)


def test_token_ids_match_tokenizer_for_long_words_and_whitespace_runs(spark):
    rows = [(1, f"one{' ' * 1_200_000}two"), (2, f"one {'ab' * 50_000} two")]
    chunks_df = tokenize_documents(
        create_documents_df(spark, rows), tokenizer_file(), 2048, EOS_TOKEN_ID
    )
    assert collect_sorted_rows(chunks_df) == reference_chunks(
        rows, 2048, tokenizer_file()
    )


def test_packing_handles_empty_input(no_documents):
    assert assemble_sequences(
        pack_pieces(
            tokenize_documents(no_documents, tokenizer_file(), 8, EOS_TOKEN_ID), 8
        )
    ).isEmpty()


def test_linear_groups_have_equal_cardinality_and_round_up():
    groups = build_linear_groups({90: 1, 80: 4, 70: 3}, groups=3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 2), (70, 1)],
        70: [(70, 2)],
    }


def test_configuration_packing_finds_optimum_missed_by_greedy():
    lengths = [510] * 600 + [270] * 600 + [260] * 600 + [230] * 1200
    assert count_planned_sequences(lengths, 1000, small_share=1) == 1100
    assert count_planned_sequences(lengths, 1000, small_share=0.1) == 900


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), max_size=150), st.integers(1, 12))
def test_plan_assigns_each_chunk_exactly_once(lengths, num_groups):
    assert count_planned_sequences(lengths, 60, num_groups) <= len(lengths)


def test_plan_for_trillions_of_chunks_has_few_steps_and_low_padding():
    counts = {length: 10**13 // (length + 50) for length in range(1, 513)}
    plan = plan_packing(counts, 512, 100, 0.25)
    num_sequences = max(
        step.first_sequence + step.pieces // step.per_sequence for step in plan
    )
    assert len(plan) < 5000 and num_sequences * 512 < 1.01 * sum(
        length * count for length, count in counts.items()
    )


@pytest.mark.parametrize("length", [0, 9, None])
def test_plan_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_packing({length: 1}, 8, 4, 0.25)


def test_best_fit_plan_packs_all_chunks_near_lower_bound(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")
    ]
    expected_chunks = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(rows, 2048, tokenizer_file(), end=0)
    ]
    packed_table = plans.best_fit_packing(spark, str(data_dir)).toArrow()
    assert (
        collect_sorted_rows(
            packed_table, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected_chunks
    )
    num_sequences = assert_gapless(
        collect_sorted_rows(packed_table, "sequence_id", "offset", "length"), 2048
    )
    assert num_sequences <= sum(chunk[3] for chunk in expected_chunks) / 2048 + 3
