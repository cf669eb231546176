"""An incrementally refreshed index matches a full rebuild, and refreshes and searches skip most of its data."""

import pytest
from pyspark.sql import functions as F

from tallyward.plans.search import SEARCH_BY_BOUNDARY_SQL
from tallyward.search.access import search_as_user, search_within_role_boundary
from tallyward.search.block_max import BlockMaxBm25
from tallyward.search.documents import current_documents
from tallyward.search.index import SearchIndex, build_index_entries
from tallyward.search.keywords import Bm25
from tallyward.search.term_index import IndexVersion, TermIndex
from tallyward.sources.tables import create_small_df, read_table, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    table,
)

RESULT_COLUMNS = ("request_id", "result_rank", "doc_id", "score")


def make_revision(
    doc_id: int,
    revision_id: int,
    text: str,
    region: str = "AMER",
    is_deleted: bool = False,
) -> dict:
    ids = {"doc_id": doc_id, "revision_id": revision_id}
    return ids | {"content_text": text, "data_region": region, "is_deleted": is_deleted}


def create_search_requests_df(spark, *questions: str | None):
    rows = [
        (request_id, "AMER", question) for request_id, question in enumerate(questions)
    ]
    return create_small_df(
        spark, rows, "request_id bigint, scope string, question string"
    )


def assert_matches_full_rebuild(version: IndexVersion, revisions) -> None:
    corpus = current_documents(revisions).where(
        F.col("data_region").isin("AMER", "EMEA", "APAC")
    )
    rebuilt = SearchIndex.of(
        build_index_entries(corpus, ["revision_id"], "data_region")
    )
    assert_same_rows(
        collect_sorted_rows(version.statistics), collect_sorted_rows(rebuilt.statistics)
    )
    expected = rebuilt.postings("revision_id")
    for actual in (
        version.postings("revision_id"),
        version.postings_of(version.read("blocks")),
    ):
        assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
            expected
        )


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of every `IndexVersion.read` call, keyed by table name."""
    files_by_table = {}
    original_read = IndexVersion.read

    def spy_read(version, name, shards=None):
        df = original_read(version, name, shards)
        files_by_table.setdefault(name, set()).update(df.inputFiles())
        return df

    monkeypatch.setattr(IndexVersion, "read", spy_read)
    return files_by_table


@pytest.fixture(scope="module")
def large_index(spark, tmp_path_factory):
    """Build an index where all documents share four common terms and three documents also contain a rare term."""
    texts = [
        "the " * (1 + n % 3) + "of a plan" + (" zebra" if n in (7, 2000, 4001) else "")
        for n in range(4800)
    ]
    index = TermIndex(
        str(tmp_path_factory.mktemp("index")), block_documents=100, shard_postings=200
    )
    index.refresh(
        table(
            spark,
            "doc_revisions",
            [make_revision(n, n, text) for n, text in enumerate(texts)],
        )
    )
    return index


def test_out_of_order_refreshes_with_segment_merges_match_full_rebuild(
    spark, odd_dir, tmp_path
):
    revisions, requests, users = read_tables(
        spark, odd_dir, "doc_revisions", "agent_requests", "account_users"
    )
    index = TermIndex(str(tmp_path), block_documents=2, segments_per_merge=2)
    for predicate in ("> 2", "= 0", "BETWEEN 1 AND 2"):
        index.refresh(revisions.where(f"revision_id % 12 {predicate}"))
    version, requests = index.open(spark), requests.where("tool_name = 'SEARCH'")
    assert [(segment.number, segment.base) for segment in version.segments] == [
        (1, 0),
        (4, 1),
    ]
    assert_matches_full_rebuild(version, revisions)

    actual = search_within_role_boundary(
        version, requests, limit=2, ranking=BlockMaxBm25()
    ).drop("revision_id")
    top_two_sql = f"FROM ({SEARCH_BY_BOUNDARY_SQL}) WHERE result_rank <= 2"
    assert_matches_sql(
        actual.withColumnRenamed("boundary", "data_region"), odd_dir, top_two_sql
    )
    authorized_results = (
        search_as_user(version, requests, users, ranking=ranking)
        for ranking in (BlockMaxBm25(), Bm25())
    )
    assert_same_rows(
        *(
            collect_sorted_rows(results, *RESULT_COLUMNS)
            for results in authorized_results
        )
    )


def test_refresh_from_another_session_applies_edits_region_changes_and_deletions(
    spark, tmp_path
):
    initial = [
        make_revision(1, 1, "plan plan"),
        make_revision(2, 2, "plan"),
        make_revision(3, 3, "plan b"),
        make_revision(4, 4, "plan b c"),
    ]
    updates = [
        make_revision(1, 5, "other"),
        make_revision(2, 6, "plan", is_deleted=True),
        make_revision(3, 7, "plan b", "EMEA"),
    ]
    index = TermIndex(str(tmp_path), block_documents=1)
    other_session = spark.newSession()
    assert index.refresh(table(spark, "doc_revisions", initial)) == 4
    old_version = index.open(spark)
    assert (
        TermIndex(str(tmp_path)).refresh(
            table(
                other_session, "doc_revisions", [*updates, make_revision(4, 0, "stale")]
            )
        )
        == 3
    )
    paths_before = set(tmp_path.rglob("*"))
    assert (
        index.refresh(table(spark, "doc_revisions", initial + updates)) == 0
        and set(tmp_path.rglob("*")) == paths_before
    )

    for version, expected_top_hit in (
        (old_version, (1, 1)),
        (index.open(spark), (4, 4)),
    ):
        results = BlockMaxBm25().search_scopes(
            version, create_search_requests_df(spark, "PLAN", "stale", "", None), 1
        )
        assert collect_sorted_rows(results, "doc_id", "revision_id") == [
            expected_top_hit
        ]


def test_interrupted_refresh_leaves_index_unchanged(
    spark, odd_dir, tmp_path, stop_before_rename
):
    revisions = read_table(spark, odd_dir, "doc_revisions")
    index = TermIndex(str(tmp_path))
    with stop_before_rename("segment=1"):
        index.refresh(revisions)
    assert (
        BlockMaxBm25()
        .search_scopes(index.open(spark), create_search_requests_df(spark, "budget"), 5)
        .isEmpty()
    )
    index.refresh(revisions)
    assert_matches_full_rebuild(index.open(spark), revisions)


@pytest.mark.parametrize(("limit", "largest_share"), [(3, 0.2), (4, 1)])
def test_common_term_blocks_are_pruned_when_rare_term_determines_top_k(
    spark, large_index, files_read, limit, largest_share
):
    version = large_index.open(spark)
    requests = create_search_requests_df(spark, "the zebra")
    actual = collect_sorted_rows(
        BlockMaxBm25().search_scopes(version, requests, limit), *RESULT_COLUMNS
    )
    assert "entries" not in files_read and len(files_read["blocks"]) <= 2 * len(
        version.segments
    )
    assert (
        spark.read.parquet(*files_read["postings"]).count()
        <= largest_share * version.read("postings").count()
    )
    assert len(actual) == limit
    assert_same_rows(
        actual,
        collect_sorted_rows(
            Bm25().search_scopes(version, requests, limit), *RESULT_COLUMNS
        ),
    )


def test_small_refresh_reads_few_files_and_writes_small_segment(
    spark, large_index, files_read
):
    large_index.refresh(
        table(
            spark,
            "doc_revisions",
            [make_revision(n, 10_000 + n, "new plan") for n in range(100, 105)],
        )
    )
    assert files_read.keys() == {"entries"} and len(files_read["entries"]) <= 5
    old_segment, new_segment = large_index.open(spark).segments
    assert old_segment.shards > 100 and new_segment.size == 5 * (1 + 2 + 4)
