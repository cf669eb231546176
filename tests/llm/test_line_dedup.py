import random
from collections import defaultdict

import pytest

from tallyward.llm.cuckoo import CuckooFilter, digests_to_keys
from tallyward.llm.line_dedup import LineIndex, DuplicateLineRule
from tests.llm.corpora import CONFLICTING_COLUMNS, create_documents_df
from tests.support import sort_rows, collect_sorted_rows

RULE = DuplicateLineRule(min_chars=40, min_documents=5, shards=2)


def reference_line_dedup(rows) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().lower().decode().strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for row in rows:
        for line in (row.text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(row.doc_id)
    owner_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    report = []
    for row in rows:
        lines = (row.text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), row.doc_id) == row.doc_id
        ]
        report.append(
            (
                row.doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                row.text and "\n".join(retained_lines),
            )
        )
    return sort_rows(report)


@pytest.fixture(scope="module")
def index(spark, documents):
    return LineIndex.empty(spark, RULE).insert(documents)


def test_report_matches_brute_force(index, documents, rows, as_if_large):
    actual = collect_sorted_rows(index.report(documents))
    assert actual == reference_line_dedup(rows) and any(
        n_dropped for _, _, n_dropped, _ in actual
    )


def test_index_reshards_on_growth_and_filters_stay_correct(spark, documents, rows):
    initial_index = LineIndex.empty(
        spark, DuplicateLineRule(shards=1, lines_per_shard=3)
    ).insert(documents.where("doc_id < 100"))
    resharded_index = initial_index.insert(documents)
    duplicate_keys = collect_sorted_rows(
        resharded_index.counts.where("documents >= 5"), "key"
    )
    assert (
        initial_index.rule.shards < resharded_index.rule.shards
        and len(duplicate_keys) <= 3 * resharded_index.rule.shards
    )
    assert (
        collect_sorted_rows(resharded_index._suspects(resharded_index.references))
        == duplicate_keys
    )
    assert collect_sorted_rows(
        resharded_index.report(documents)
    ) == reference_line_dedup(rows)


def test_clean_preserves_schema_and_passthrough_columns(index, documents, rows):
    cleaned_df = index.clean(documents)
    texts = [(doc_id, text) for doc_id, *_, text in reference_line_dedup(rows)]
    expected = [
        (doc_id, text, None if text is None else len(text), *CONFLICTING_COLUMNS)
        for doc_id, text in texts
    ]
    assert cleaned_df.dtypes == documents.dtypes
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_chars", *CONFLICTING_COLUMNS
    ) == sort_rows(expected)


def test_delete_and_reinsert_round_trip(spark, index, documents, rows, tmp_path):
    index.save(str(tmp_path))
    deleted_df = documents.where("doc_id > 250")
    remaining_df = documents.where("doc_id <= 250 OR doc_id IS NULL")
    reduced_index = LineIndex.load(spark, str(tmp_path)).delete(deleted_df)
    assert collect_sorted_rows(
        reduced_index.report(remaining_df)
    ) == reference_line_dedup([row for row in rows if (row.doc_id or 0) <= 250])

    candidate_keys = collect_sorted_rows(reduced_index._suspects(index.references))
    assert candidate_keys == collect_sorted_rows(
        reduced_index.counts.where("documents >= 5"), "key"
    )
    assert 0 < len(candidate_keys) < index.counts.where("documents >= 5").count()

    restored_index = reduced_index.insert(documents)
    assert collect_sorted_rows(restored_index.counts) == collect_sorted_rows(
        index.counts
    )
    assert collect_sorted_rows(
        restored_index.report(documents)
    ) == reference_line_dedup(rows)


def test_line_is_counted_once_per_document(spark):
    line = "x" * 40
    documents = create_documents_df(
        spark, [(doc_id, f"{line}\n{line}") for doc_id in (1, 2, 3, 4, 4)]
    )
    assert set(
        collect_sorted_rows(
            LineIndex.empty(spark, RULE).insert(documents).report(documents),
            "n_dropped",
        )
    ) == {(0,)}


def test_line_dedup_handles_empty_input(spark, no_documents):
    assert (
        LineIndex.empty(spark, RULE)
        .insert(no_documents)
        .delete(no_documents)
        .clean(no_documents)
        .isEmpty()
    )


def test_cuckoo_filter_has_no_false_negatives_deletes_keys_and_reports_overflow():
    keys = digests_to_keys([random.Random(1).randbytes(16 * 40_000)])
    cuckoo = CuckooFilter.holding(keys[:6000])
    assert cuckoo.insert(keys[6000:7500])
    cuckoo.delete(keys[:2000])
    matches = CuckooFilter(cuckoo.to_bytes()).may_hold(keys)
    assert matches[2000:7500].all() and matches.sum() < 5500 + 20
    assert not CuckooFilter(cuckoo.to_bytes()).insert(keys[7500:])
