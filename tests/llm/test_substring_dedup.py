import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallyward.llm.substring_dedup import remove_duplicate_spans, rolling_hashes
from tallyward.llm.words import WordSpans
from tests.llm.corpora import create_documents_df
from tests.support import sort_rows, physical_plan, collect_sorted_rows


def reference_substring_dedup(rows, window: int) -> list[tuple]:
    def build_ngrams(words: list[bytes]) -> list[bytes]:
        return [
            b" ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    tokenized_docs = [(row.doc_id, (row.text or "").encode().split()) for row in rows]
    ngram_counts = Counter(
        ngram for _, words in tokenized_docs for ngram in build_ngrams(words)
    )
    report = []
    for doc_id, words in tokenized_docs:
        removed_positions = {
            start + n
            for start, ngram in enumerate(build_ngrams(words))
            if ngram_counts[ngram] > 1
            for n in range(window)
        }
        retained_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        report.append(
            (doc_id, len(words), len(removed_positions), retained_text.decode())
        )
    return sort_rows(report)


@pytest.mark.parametrize(
    ("window", "chunk_bytes"), [(35, 1 << 20), (35, 2000), (3, 2000), (1, 1 << 20)]
)
def test_span_removal_matches_brute_force(
    documents, rows, as_if_large, window, chunk_bytes
):
    deduplicated_df = remove_duplicate_spans(documents, window, chunk_bytes=chunk_bytes)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text"
    ) == reference_substring_dedup(rows, window)


@pytest.mark.parametrize("window", [35, 2, 100_000])
def test_multi_stage_shuffle_preserves_results(documents, rows, window):
    deduplicated_df = remove_duplicate_spans(
        documents, window, chunk_bytes=2000, bucket_bytes=20_000, fan_out=4
    )
    assert physical_plan(deduplicated_df).count("FlatMapGroupsInArrow") == 4
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text"
    ) == reference_substring_dedup(rows, window)


def test_windows_merge_into_maximal_spans_and_never_cross_documents(spark):
    texts = ["a b c d e f x a b c", "a b c", "d e f", "p q", "r p", "q r"]
    single_partition_df = create_documents_df(spark, list(enumerate(texts))).coalesce(1)
    actual = collect_sorted_rows(
        remove_duplicate_spans(single_partition_df, 3), "doc_id", "spans", "text"
    )
    assert actual[0] == (0, [{"start": 0, "end": 6}, {"start": 7, "end": 10}], "x")
    assert [text for *_, text in actual[1:]] == ["", "", *texts[3:]]


def test_substring_dedup_handles_empty_input(no_documents):
    assert remove_duplicate_spans(no_documents, 35).isEmpty()


def test_rolling_hashes_match_polynomial_definition():
    values = [random.Random(seed).getrandbits(64) for seed in range(9)]
    expected = [
        sum(values[start + n] * 77 ** (3 - n) for n in range(4)) % 2**64
        for start in range(6)
    ]
    assert rolling_hashes(np.array(values, np.uint64), 4, 77).tolist() == expected


@pytest.mark.parametrize("seed", [0, 42])
def test_xxh64_matches_xxhash_library_across_input_lengths(seed):
    word = bytes(random.Random(seed).choices(range(33, 256), k=100))
    words = WordSpans([word[:length] for length in range(1, 101)])
    expected = [xxhash.xxh64_intdigest(word[:length], seed) for length in range(1, 101)]
    assert words.xxh64(words.starts, words.ends, seed).tolist() == expected
