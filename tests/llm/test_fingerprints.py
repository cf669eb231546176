import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyward.llm.fingerprints import (
    Sketcher,
    containment,
    estimate_containment,
    merge,
    estimate_jaccard,
    union,
)
from tallyward.sources.tables import create_small_df
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import (
    assert_same_rows,
    evaluate,
    sort_rows,
    physical_plan,
    collect_sorted_rows,
)


def reference_sketch(text: str | None, sketcher: Sketcher = Sketcher()) -> list[int]:
    words = (text or "").encode().lower().split()
    size = sketcher.shingle_words
    shingles = {
        b" ".join(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }
    hashes = {
        xxhash.xxh64_intdigest(shingle, sketcher.seed) // 2 for shingle in shingles
    }
    return sorted(value for value in hashes if value < sketcher.fraction * 2**63)


@pytest.mark.parametrize(
    "sketcher", [Sketcher(), Sketcher(1, 3, seed=7), Sketcher(1e-9, 1)]
)
def test_sketches_match_reference_and_preserve_rows_and_columns(
    documents, rows, sketcher
):
    sketched = sketcher.with_sketch(documents)
    assert sketched.columns == [
        *documents.columns,
        "sketch",
    ] and "Exchange" not in physical_plan(sketched)
    assert collect_sorted_rows(sketched, "doc_id", "sketch") == sort_rows(
        (doc_id, reference_sketch(text, sketcher)) for doc_id, text, *_ in rows
    )


def test_handles_empty_input_and_blank_texts(spark, no_documents):
    sketched = Sketcher().with_sketch(no_documents)
    assert (
        sketched.isEmpty() and estimate_containment(sketched, merge(sketched)).isEmpty()
    )
    blank_docs = create_documents_df(spark, [(1, None), (2, " ")]).withColumn(
        "sketch", F.lit("replaced")
    )
    assert collect_sorted_rows(Sketcher().with_sketch(blank_docs), "sketch") == [
        ([],),
        ([],),
    ]


def test_coarsened_sketch_matches_sketch_built_with_same_fraction(documents):
    coarse_sketcher = Sketcher(1 / 50)
    df = coarse_sketcher.with_sketch(Sketcher().with_sketch(documents, name="fine"))
    assert all(
        expected == actual
        for expected, actual in collect_sorted_rows(
            df.select("sketch", coarse_sketcher.coarsen("fine"))
        )
    )


def test_containment_detects_excerpt_despite_low_jaccard(spark):
    rng, sketcher = random.Random(1), Sketcher()
    excerpt = generate_text(rng, 800)
    unrelated = generate_text(rng, 800)
    book = f"{generate_text(rng, 50_000)} {excerpt} {generate_text(rng, 50_000)}"
    pairs = create_small_df(
        spark,
        [(page, book) for page in (unrelated, f"{excerpt} {unrelated}", excerpt)],
        "page string, book string",
    )
    pairs = sketcher.with_sketch(
        sketcher.with_sketch(pairs, "page", "page"), "book", "book"
    )
    metrics = (
        containment("page", "book"),
        estimate_jaccard("page", "book"),
        sketcher.distinct_shingles("book"),
    )
    containment_scores, jaccard_scores, shingle_counts = zip(
        *collect_sorted_rows(pairs.select(*metrics))
    )
    assert containment_scores == (0, pytest.approx(0.5, abs=0.1), 1)
    assert max(jaccard_scores) < 0.01 and shingle_counts[0] == pytest.approx(
        100_800, rel=0.03
    )


def test_similarity_and_union_handle_empty_sketches(spark):
    pairs = [([], []), ([], [1]), ([1], []), ([1, 3], [1, 2])]
    schema = "a array<bigint>, b array<bigint>"
    assert evaluate(spark, containment("a", "b"), schema, pairs) == [
        None,
        None,
        0,
        1 / 2,
    ]
    assert evaluate(spark, estimate_jaccard("a", "b"), schema, pairs) == [
        None,
        0,
        0,
        1 / 3,
    ]
    assert evaluate(spark, union("a", "b"), schema, pairs) == [[], [1], [1], [1, 2, 3]]


def test_merged_sketches_are_unions_and_contain_their_documents(
    documents, rows, as_if_large
):
    sketched = Sketcher().with_sketch(documents)
    source_hashes = {
        (row.source, value) for row in rows for value in reference_sketch(row.text)
    }
    assert collect_sorted_rows(merge(sketched, ["source"])) == sort_rows(source_hashes)

    web_hashes = {value for source, value in source_hashes if source == "web"}
    hashes_by_doc = {}
    for row in rows:
        hashes_by_doc.setdefault(row.doc_id, set()).update(reference_sketch(row.text))
    expected = [
        (
            doc_id,
            len(hashes),
            len(hashes & web_hashes) / len(hashes) if hashes else None,
        )
        for doc_id, hashes in hashes_by_doc.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            estimate_containment(sketched, merge(sketched.where("source = 'web'")))
        ),
        expected,
    )


@pytest.mark.parametrize("settings", [(0, 5), (1.5, 5), (0.5, 0)])
def test_raises_on_invalid_settings(settings):
    with pytest.raises(ValueError):
        Sketcher(*settings)
