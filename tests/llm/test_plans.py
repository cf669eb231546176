"""Test the predefined jobs against their reference SQL, and the corpus pipeline end to end."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tallyward.llm import plans
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize
from tests.support import assert_matches_sql, read_input_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "plan", [plans.exact_dedup, plans.line_dedup, plans.substring_dedup]
)
def test_plan_matches_reference_sql(spark, data_root, plan):
    data_dir = data_root / "sf0.01"
    assert (
        assert_matches_sql(
            plan(spark, str(data_dir)),
            data_dir,
            getattr(plans, f"{plan.__name__.upper()}_SQL"),
        )
        > 0
    )


def test_each_stage_processes_previous_stage_output(spark, data_root, monkeypatch):
    stage_outputs, data_dir = [], data_root / "sf0.01"

    def materialize_and_capture(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    packed_df = corpus_pipeline.run(spark, str(data_dir))
    assert all(
        df.dtypes == plans.read_corpus(spark, str(data_dir)).dtypes
        for df in stage_outputs[:-1]
    )
    filtered, cleaned, deduplicated, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_outputs[:-1]
    )

    filter_outcomes = Counter(
        (row["toxic"], row["doc_id"] in dict(filtered))
        for row in read_input_rows(data_dir, "labels")
    )
    assert (
        filter_outcomes[1, False] > 4 * filter_outcomes[1, True]
        and filter_outcomes[0, True] > 50 * filter_outcomes[0, False]
    )
    assert dict(cleaned).keys() == dict(filtered).keys() and cleaned != filtered
    assert set(deduplicated) < set(cleaned) and len(
        {text for _, text in deduplicated}
    ) == len(deduplicated)
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(text.split()) for _, text in rows) for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.001)
    assert collect_sorted_rows(packed_df.where("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]


def test_training_sequences_match_pipeline_chunk_placements(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    chunks = [
        (sequence_id, start, doc_id, zlib.crc32(ids[4 * start : end and 4 * end]))
        for sequence_id, ids, doc_ids, offsets in collect_sorted_rows(
            corpus_pipeline.training_sequences(spark, data_dir)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], None])
    ]
    placements = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir),
        "sequence_id",
        "offset",
        "doc_id",
        "ids_crc32",
    )
    assert placements and sorted(chunks) == placements


@pytest.mark.parametrize("table", ["documents", "no_documents"])
def test_stages_handle_edge_case_and_empty_input(spark, request, tmp_path, table):
    create_small_df(spark, [(None, None)], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    input_df = current_df = request.getfixturevalue(table)
    for _, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == input_df.dtypes
        current_df = materialize(stage(spark, current_df, str(tmp_path)))
    assert current_df.isEmpty() == input_df.isEmpty()
