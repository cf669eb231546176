import hashlib
import os
import re
from bisect import bisect_left
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyward.llm import alignment, plans
from tests.llm.corpora import create_documents_df
from tests.support import sort_rows, read_input_rows, collect_sorted_rows

# Synthetic texts covering special token literals, the SentencePiece space marker, and multi-token characters.
EDGE_CASE_TEXTS = [
    "a <|endoftext|> b<|endoftext|>",
    "<s> </s> <unk> <0x41>",
    "low▁bar",
    "  two  spaces  ",
    " ",
    "one last space ",
    "indent\n" + " " * 37 + "x \n ",
    "日本語のテキスト 🧑\u200d🚀 ﬁ é\xad\xa0x y",
    "it's 12345.678,\r\nthey'll\x7f\x85",
    "ab" * 3000,
    "=" * 500,
]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def pair():
    return (
        alignment.ByteLevelTokenizer.from_file(tokenizer_file("byte_bpe_50k.json")),
        alignment.PieceTokenizer.from_file(tokenizer_file("piece_bpe_32k.model")),
    )


@cache
def plain_tokenizers():
    tokenizer_a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    remapped = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    char_to_byte = {
        chr(256 + remapped.index(value) if value in remapped else value): value
        for value in range(256)
    }
    return (
        tokenizer_a,
        char_to_byte,
        SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")),
    )


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    tokenizer_a, char_to_byte, tokenizer_b = plain_tokenizers()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    a_bytes = [
        bytes(char_to_byte[char] for char in tokenizer_a.id_to_token(token_id))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in tokenizer_b.id_to_piece(b_ids)
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    end_offsets = [
        list(accumulate(map(len, token_bytes))) for token_bytes in (a_bytes, b_bytes)
    ]
    boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in boundaries]
    for side, ids in enumerate((a_ids, b_ids)):
        for token_id, end in zip(ids, end_offsets[side]):
            groups[bisect_left(boundaries, end)][side].append(token_id)
    return groups


def serialize_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_report(rows) -> list[tuple]:
    aligned = [(doc_id, reference_groups(text)) for doc_id, text, *_ in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return sort_rows(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(groups),
            sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(link_counts[a[-1], b[-1]] for a, b in groups),
            (
                hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups in aligned
    )


@given(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59)))
def test_label_groups_splits_at_common_boundaries(a_offsets, b_offsets):
    sides = [sorted({*offsets, 60}) for offsets in (a_offsets, b_offsets)]
    common = sorted(a_offsets & b_offsets)
    actual = alignment.label_groups(*map(np.array, sides))
    assert [labels.tolist() for labels in actual] == [
        [bisect_left(common, end) for end in ends] for ends in sides
    ]


def test_million_staggered_tokens_form_one_group():
    a_ends = np.arange(2, 2_000_001, 2)
    assert not np.concatenate(
        alignment.label_groups(a_ends, np.append(a_ends - 1, a_ends[-1]))
    ).any()


def test_plan_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = reference_report(
        (row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")
    )
    assert (
        collect_sorted_rows(plans.tokenizer_alignment(spark, str(data_dir))) == expected
    )


@pytest.mark.parametrize("kind", ["odd", "without tokens", "empty"])
def test_plan_matches_reference_on_edge_cases(spark, rows, tmp_path, kind):
    tables = {
        "odd": [*rows, *enumerate(EDGE_CASE_TEXTS, 900)],
        "without tokens": [(1, None), (2, ""), (3, "▁")],
        "empty": [],
    }
    create_documents_df(spark, tables[kind]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        plans.tokenizer_alignment(spark, str(tmp_path))
    ) == reference_report(tables[kind])


def test_swapping_tokenizers_swaps_alignment_sides(spark, pair):
    aligned = alignment.align_tokens(
        create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))), *reversed(pair)
    )
    expected = [
        (i, serialize_groups((b, a) for a, b in reference_groups(text)))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_sorted_rows(aligned.select("doc_id", alignment.format_groups()))
        == expected
    )


def test_link_support_accepts_counts_from_another_corpus(spark, pair):
    baseline, target = (
        alignment.align_tokens(create_documents_df(spark, [(1, text)]), *pair)
        for text in ("the the", "of the")
    )
    result = alignment.with_link_support(target, alignment.count_links(baseline))
    assert collect_sorted_rows(result, "n_best", "count_sum") == [(1, 2)]
