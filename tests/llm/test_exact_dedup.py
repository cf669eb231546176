import hashlib
from collections import Counter, defaultdict

import pytest

from tallyward.llm import exact_dedup
from tallyward.llm.exact_dedup import (
    DigestCollision,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import create_documents_df
from tests.support import sort_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("normalize", "keep_largest", "fan_in"), [(bytes, False, 2), (bytes.lower, True, 3)]
)
def test_duplicate_groups_match_reference(
    documents, rows, as_if_large, configure, normalize, keep_largest, fan_in
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    groups = defaultdict(list)
    for row in rows:
        groups[hashlib.sha256(normalize((row.text or "").encode())).digest()].append(
            row.doc_id
        )
    keep_ids = {
        digest: (max if keep_largest else min)(set(ids) - {None}, default=None)
        for digest, ids in groups.items()
    }
    expected = [
        (doc_id, keep_ids[digest], len(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]

    duplicates = find_exact_duplicates(
        documents, normalize, keep_largest, fan_in=fan_in
    )
    assert collect_sorted_rows(
        duplicates, "doc_id", "keep_id", "group_size", "digest"
    ) == sort_rows(expected)
    assert collect_sorted_rows(duplicates.where("kept"), "digest", "doc_id") == sorted(
        keep_ids.items()
    )
    deduplicated = drop_exact_duplicates(documents, duplicates)
    assert Counter(collect_sorted_rows(deduplicated, "doc_id")) == Counter(
        (doc_id,) for doc_id in keep_ids.values()
    )
    assert set(collect_sorted_rows(deduplicated)) <= set(collect_sorted_rows(documents))


def test_equal_digests_are_not_merged_when_secondary_hash_differs(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "identify", lambda text: bytes(32) + text.ljust(16, b"\0")
    )
    duplicates = find_exact_duplicates(
        create_documents_df(spark, list(enumerate("abab"))), fan_in=2
    )
    assert collect_sorted_rows(duplicates, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_raises_on_digest_collision(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "identify", lambda text: bytes(48))
    with pytest.raises(DigestCollision):
        find_exact_duplicates(create_documents_df(spark, list(enumerate("ab"))))


def test_empty_input_returns_empty_result(no_documents):
    assert drop_exact_duplicates(
        no_documents, find_exact_duplicates(no_documents)
    ).isEmpty()
