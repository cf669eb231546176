import hashlib
from collections import Counter
from itertools import islice

import pytest
import xxhash

from tallyward.llm import plans
from tallyward.llm.sharding import (
    assign_shards,
    build_lookup_table,
    slot_permutation,
    write_shards,
)
from tests.support import read_input_rows, physical_plan, collect_sorted_rows, stored

SHARD_NAMES = [f"shard-{i}" for i in range(20)]


def test_lookup_table_assigns_preferred_free_slots_round_robin():
    preferences = {name: list(islice(slot_permutation(name, 11), 11)) for name in "abc"}
    expected = {}
    for name in "abcabcabcab":
        expected[next(slot for slot in preferences[name] if slot not in expected)] = (
            name
        )
    assert all(
        sorted(permutation) == list(range(11)) for permutation in preferences.values()
    )
    assert build_lookup_table("cabb", 11) == [expected[slot] for slot in range(11)]


def test_lookup_table_is_balanced_and_adding_a_shard_remaps_few_other_slots():
    before = build_lookup_table(SHARD_NAMES[1:])
    after = build_lookup_table(SHARD_NAMES)
    assert max(Counter(after).values()) - min(Counter(after).values()) == 1
    assert sum(
        new not in (old, SHARD_NAMES[0]) for old, new in zip(before, after)
    ) < 0.01 * len(after)


@pytest.mark.parametrize(
    ("shards", "slots"), [("ab", 9), ("", 7), ("abc", 2), ("ab", 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_size_or_shard_count(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_write_shards_partitions_rows_by_key_hash(spark, documents, tmp_path):
    lookup_table = build_lookup_table("abc", 101)
    written_df = write_shards(
        documents.withColumn("shard", documents.lang),
        lookup_table,
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(written_df, *documents.columns) == collect_sorted_rows(
        documents
    )
    for name in "abc":
        for doc_id, slot in stored(
            spark, tmp_path / "out" / f"shard={name}", "doc_id", "slot"
        ):
            digest = xxhash.xxh64_digest(
                b"" if doc_id is None else str(doc_id).encode(), 42
            )
            assert (
                slot == int.from_bytes(digest, signed=True) % 101
                and lookup_table[slot] == name
            )


def test_assign_shards_does_not_shuffle(documents, as_if_large):
    assert "hashpartitioning" not in physical_plan(
        assign_shards(documents, build_lookup_table("ab", 7))
    )


def test_write_shards_handles_empty_input(no_documents, tmp_path):
    assert write_shards(
        no_documents, build_lookup_table("ab", 7), str(tmp_path / "out")
    ).isEmpty()


def test_sharding_plan_preserves_all_texts_and_balances_shards(spark, data_root):
    data_dir = data_root / "sf0.01"
    written_table = plans.projected_nearest_neighbours(spark, str(data_dir)).toArrow()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(data_dir, "documents")
    }
    assert collect_sorted_rows(written_table, "doc_id", "text_sha256") == sorted(
        (doc_id, hashlib.sha256(texts[doc_id]).hexdigest()) for doc_id in texts
    )
    shard_sizes = Counter(collect_sorted_rows(written_table, "shard"))
    assert len(shard_sizes) == 64 and max(shard_sizes.values()) < 2.5 * len(texts) / 64
