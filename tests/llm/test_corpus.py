import pyarrow as pa
import pytest

from tallyward.llm import corpus
from tallyward.sources.workspace import materialize
from tests.support import physical_plan


def test_joining_decisions_shuffles_each_side_once(documents, as_if_large):
    decisions = materialize(documents.select(corpus.document_key()).distinct())
    joined = corpus.join_decisions_to_documents(
        documents, corpus.document_key(), decisions
    )
    assert physical_plan(joined).count("Exchange") == 2


def test_seeded_sample_is_prefix_of_deterministic_order(spark):
    all_rows = corpus.seeded_sample(spark.range(0, 5000, 1, 1), 9000, 3, "id").collect()
    assert (
        len(all_rows) == 5000
        and corpus.seeded_sample(spark.range(0, 5000, 1, 7), 40, 3, "id").collect()
        == all_rows[:40]
    )


def test_limit_text_batches_preserves_configured_batch_size(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    corpus.limit_text_batches(session)
    assert session.conf.get(conf_key) == str(corpus.TEXT_BATCH_BYTES)
    session.conf.set(conf_key, "100m")
    corpus.limit_text_batches(session)
    assert session.conf.get(conf_key) == "100m"


@pytest.mark.parametrize("lengths", [[], [0, 0], [5] * 9, [1, 100, 0, 1, 30]])
def test_slices_cover_all_texts_and_respect_target_size(lengths):
    parts = [
        lengths[part]
        for part in corpus.slices_by_size(
            pa.array(map(bytes, lengths), pa.binary()), 12
        )
    ]
    assert sum(parts, []) == lengths and all(
        part and sum(part[:-1]) <= 12 for part in parts
    )
