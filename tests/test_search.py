import json
import math
import random
import re
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.plans import search as plans
from tallyward.search import access, classifier, documents, filters, keywords, semantic
from tallyward.search.index import SearchIndex
from tallyward.search.keywords import Bm25
from tallyward.sources.tables import create_small_df, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    physical_plan,
    collect_sorted_rows,
    stored,
    table,
)


@pytest.fixture(scope="module")
def corpus(spark, odd_dir):
    return documents.current_documents(read_table(spark, odd_dir, "doc_revisions"))


@pytest.fixture(scope="module")
def index(corpus):
    return SearchIndex.build(
        corpus, ["doc_type", "data_region", "authorized_ids", "embedding"]
    )


@pytest.fixture(scope="module")
def requests(spark, odd_dir):
    return read_table(spark, odd_dir, "agent_requests").where("tool_name = 'SEARCH'")


@pytest.fixture(scope="module")
def users(spark, odd_dir):
    return read_table(spark, odd_dir, "account_users")


def read_current_documents(data_dir) -> list[dict]:
    revisions = sorted(
        read_input_rows(data_dir, "doc_revisions"), key=lambda row: row["revision_id"]
    )
    return [
        row
        for row in {row["doc_id"]: row for row in revisions}.values()
        if not row["is_deleted"]
    ]


def read_search_requests(data_dir) -> list[dict]:
    return [
        row
        for row in read_input_rows(data_dir, "agent_requests")
        if row["tool_name"] == "SEARCH"
    ]


def passes(node, document: dict) -> bool:
    """Return whether a document matches a filter. Raise ValueError if any part of the filter is invalid."""
    match list(node.items()) if isinstance(node, dict) else None:
        case [("@and" | "@or" as operator, [_, *_] as operands)]:
            return (all if operator == "@and" else any)(
                [passes(operand, document) for operand in operands]
            )
        case [("@eq", {"doc_type": str()} | {"data_region": str()} as condition)] if (
            len(condition) == 1
        ):
            return all(document[name] == value for name, value in condition.items())
        case [("@contains", {"authorized_ids": str(account)} as condition)] if (
            len(condition) == 1
        ):
            return account in (document["authorized_ids"] or [])
    raise ValueError(node)


def reference_filtered_search(data_dir, accounts: dict | None = None) -> list[tuple]:
    """Compute the expected filtered BM25 results by brute force.

    If `accounts` (user name to account ID) is given, also include unfiltered requests and rank only the
    documents that the user's account is authorized to read.
    """

    def count_terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    doc_terms = [
        (row, count_terms(row["content_text"]))
        for row in read_current_documents(data_dir)
    ]
    doc_freq = Counter(term for _, counts in doc_terms for term in counts)
    mean_length = sum(counts.total() for _, counts in doc_terms) / len(doc_terms)

    def score_term(term: str, counts: Counter) -> float:
        idf = math.log(
            1 + (len(doc_terms) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * counts[term]
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / mean_length))
        )

    results = []
    for request in (
        row
        for row in read_search_requests(data_dir)
        if accounts or row["search_filter"] is not None
    ):
        filter_json, account = request["search_filter"], (accounts or {}).get(
            request["user_name"]
        )
        try:
            candidates = [
                (row, counts)
                for row, counts in doc_terms
                if filter_json is None or passes(json.loads(filter_json), row)
            ]
            if accounts and account is None:
                raise ValueError("no account")
        except ValueError:
            results.append((request["request_id"], 0, True, None, None))
            continue
        candidates = [
            (row, counts)
            for row, counts in candidates
            if not accounts or account in (row["authorized_ids"] or [])
        ]
        query_terms = count_terms(request["question"])
        scores = {
            row["doc_id"]: sum(score_term(term, counts) for term in query_terms)
            for row, counts in candidates
        }
        top_docs = sorted(
            (doc for doc in scores if scores[doc]),
            key=lambda doc: (-round(scores[doc], 6), doc),
        )[:10]
        results += [
            (request["request_id"], rank, False, doc, scores[doc])
            for rank, doc in enumerate(top_docs, 1)
        ]
    return results


def test_filtered_search_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        collect_sorted_rows(plans.search_filtered(spark, data_dir)),
        reference_filtered_search(data_dir),
    )


def test_filtered_search_matches_brute_force_on_edge_cases(
    index, requests, odd_dir, as_if_large
):
    assert_same_rows(
        collect_sorted_rows(filters.search_filtered(index, requests)),
        reference_filtered_search(odd_dir),
    )


def test_filters_nest_to_any_depth():
    nested = (
        '{"@and": [{"@or": [' * 10000
        + '{"@eq": {"doc_type": "brief"}}'
        + "]}]}" * 10000
    )
    assert filters.FilterAttributes().read(nested).passes(["doc_type=brief"])
    assert not filters.FilterAttributes().read(nested).passes(["doc_type=Brief"])


@pytest.mark.parametrize(
    "text",
    [
        "",
        "X,X",
        "X X",
        "X]}",
        '{"@or":[X,]}',
        '{"@or":[,X]}',
        '{"@or":[X X]}',
        '{"@or":[X',
        '{"":[X]}',
        "[X]",
    ],
)
def test_rejects_malformed_filters(text):
    assert (
        filters.FilterAttributes().read(text.replace("X", '{"@eq":{"doc_type":"a"}}'))
        is None
    )


def test_stored_index_applies_access_control_and_filters_without_source_documents(
    spark, odd_dir, tmp_path
):
    index_dir = str(tmp_path / "index")
    plans.secure_index_build(spark, odd_dir, index_dir)
    for name in ("agent_requests", "account_users"):
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path)
    results = plans.secure_search_stored_index(
        spark.newSession(), str(tmp_path), ["content_text"], index_dir
    )

    accounts = {
        user["user_name"]: min(set(user["account_ids"] or []) - {None}, default=None)
        for user in read_input_rows(odd_dir, "account_users")
    }
    reasons = {
        row["request_id"]: (
            "NO_ACCOUNT" if accounts.get(row["user_name"]) is None else "BAD_FILTER"
        )
        for row in read_search_requests(odd_dir)
    }
    texts = {
        row["doc_id"]: row["content_text"] for row in read_current_documents(odd_dir)
    }
    expected = [
        (
            request,
            rank,
            reasons[request] if refused else None,
            doc,
            texts.get(doc),
            score,
        )
        for request, rank, refused, doc, score in reference_filtered_search(
            odd_dir, accounts
        )
    ]
    assert_same_rows(collect_sorted_rows(results), expected)
    with pytest.raises(ValueError, match="colour"):
        plans.secure_search_stored_index(spark, str(tmp_path), ["colour"], index_dir)


def test_filters_cannot_bypass_access_control(spark):
    acls = {1: ["mine"], 2: ["theirs"], 3: ["mine", "theirs"]}
    rows = [
        {"doc_id": doc, "content_text": "plan", "authorized_ids": acl}
        for doc, acl in acls.items()
    ]
    index = SearchIndex.build(
        table(spark, "doc_revisions", rows), plans.FILTER_ATTRIBUTES
    )
    own_filter, other_filter = (
        json.dumps({"@contains": {"authorized_ids": account}})
        for account in ("mine", "theirs")
    )
    search_filters = [
        None,
        other_filter,
        f'{{"@or": [{own_filter}, {other_filter}]}}',
        f'{own_filter}], "@and": [{other_filter}',
        f"{own_filter}, {other_filter}",
    ]
    defaults = {"user_name": "ANA", "question": "plan"}
    request_rows = [
        defaults | {"request_id": n, "search_filter": filter_json}
        for n, filter_json in enumerate(search_filters)
    ]
    users = table(
        spark,
        "account_users",
        [{"user_name": "ANA", "account_ids": ["theirs", "mine"]}],
    )
    results = filters.search_securely(
        index, table(spark, "agent_requests", request_rows), users
    )
    expected = [(0, 1, None), (0, 3, None), (1, 3, None), (2, 1, None), (2, 3, None)]
    assert collect_sorted_rows(
        results, "request_id", "doc_id", "refusal"
    ) == expected + [(n, None, "BAD_FILTER") for n in (3, 4)]


def test_small_tiles_preserve_ranking_and_apply_top_k_before_shuffle(
    index, requests, users, odd_dir, monkeypatch
):
    monkeypatch.setattr(keywords, "_TILE_SHAPE", (9, 7))
    monkeypatch.setattr(keywords, "_SCORES_AT_ONCE", 20)
    results = access.search_as_user(index, requests, users)
    post_scoring_plan = (
        physical_plan(results)
        .split("FlatMapCoGroupsInArrow")[0]
        .rsplit("Exchange", 1)[1]
    )
    assert re.search(r"WindowGroupLimit.* 10, Partial", post_scoring_plan)
    assert_matches_sql(results, odd_dir, plans.SEARCH_AS_USER_SQL)


def test_request_cannot_spoof_account(index, requests, users, odd_dir):
    forged = requests.withColumns(
        {"scope": F.lit("org-a"), "account_ids": F.lit(["org-a"])}
    )
    assert_matches_sql(
        access.search_as_user(index, forged, users), odd_dir, plans.SEARCH_AS_USER_SQL
    )
    assert_matches_sql(
        access.search_all_accounts(index, forged, users),
        odd_dir,
        plans.SEARCH_MULTI_ACCOUNT_SQL,
    )


def test_rebuilt_index_is_searchable_from_another_session(spark, tmp_path):
    for texts in ([(1, "old words")], [(2, "new words"), (3, "")]):
        SearchIndex.build(
            create_small_df(spark, texts, "doc_id bigint, content_text string"),
            path=str(tmp_path),
        )
    other_session = spark.newSession()
    request_df = create_small_df(
        other_session, [(9, "WORDS")], "request_id bigint, question string"
    )
    assert collect_sorted_rows(
        Bm25().search(SearchIndex.load(other_session, str(tmp_path)), request_df, 5),
        "doc_id",
    ) == [(2,)]


def test_index_build_rejects_unknown_attribute_column(corpus):
    with pytest.raises(ValueError, match="colour"):
        SearchIndex.build(corpus, ["doc_type", "colour"])


def test_regional_index_contains_only_documents_from_its_region(
    spark, odd_dir, tmp_path
):
    plans.search_by_boundary(spark, odd_dir, output_dir=str(tmp_path))
    partition_dirs = {
        path.name.split("=")[1]: path for path in tmp_path.glob("index/documents/*=*")
    }
    assert set(partition_dirs) == {"AMER", "EMEA", "APAC"}
    for region, path in partition_dirs.items():
        expected = [
            (row["doc_id"],)
            for row in read_current_documents(odd_dir)
            if row["data_region"] == region
        ]
        assert_same_rows(
            collect_sorted_rows(spark.read.parquet(str(path)), "doc_id"), expected
        )


def test_document_store_merge_is_order_independent(
    spark, odd_dir, corpus, tmp_path, stop_before_rename
):
    revisions = read_table(spark, odd_dir, "doc_revisions")
    store = documents.DocumentStore(
        spark, str(tmp_path / "store"), documents_per_part=16
    )
    newer = revisions.where("revision_id >= 70")
    older = revisions.where("revision_id < 70")
    store.merge(newer)
    rows_before = collect_sorted_rows(store.documents(), "revision_id")
    with stop_before_rename("store"):
        store.merge(older)
    assert collect_sorted_rows(store.documents(), "revision_id") == rows_before
    store.merge(older)
    files_before = set(tmp_path.rglob("*.parquet"))
    store.merge(newer)
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert store.documents().dtypes == revisions.dtypes
    columns = ("revision_id", "authorized_ids")
    assert collect_sorted_rows(store.documents(), *columns) == collect_sorted_rows(
        corpus, *columns
    )


def test_assign_readers_replaces_authorized_ids(spark):
    docs_df = table(
        spark,
        "doc_revisions",
        [{"doc_id": doc_id, "authorized_ids": ["old"]} for doc_id in (1, 2, 3)],
    )
    pairs = [(1, "b"), (1, "a"), (1, "b"), (2, None), (9, "x")]
    assignments = create_small_df(spark, pairs, "doc_id bigint, account_id string")
    actual = collect_sorted_rows(
        documents.assign_readers(docs_df, assignments), "doc_id", "authorized_ids"
    )
    assert actual == [(1, ["a", "b"]), (2, []), (3, ["old"])]


def assert_high_recall(
    actual: list[tuple], corpus_rows: list[dict], request_rows: list[dict]
) -> None:
    def normalize_valid_embeddings(rows: list[dict], key: str) -> dict:
        vectors = {
            row[key]: np.array(row["embedding"] or [], dtype=float) for row in rows
        }
        norms = {
            row_id: np.linalg.norm(vector)
            for row_id, vector in vectors.items()
            if len(vector) == 16
        }
        return {
            row_id: vectors[row_id] / norm
            for row_id, norm in norms.items()
            if 0 < norm < math.inf
        }

    doc_vectors = normalize_valid_embeddings(corpus_rows, "doc_id")
    query_vectors = normalize_valid_embeddings(request_rows, "request_id")
    results = defaultdict(list)
    for request, rank, doc, similarity in actual:
        assert (
            similarity == pytest.approx(query_vectors[request] @ doc_vectors[doc])
            and rank == len(results[request]) + 1
        )
        results[request].append((-similarity, doc))
    assert results.keys() == query_vectors.keys()
    doc_matrix = np.array(list(doc_vectors.values()))
    hits = 0
    for request, ranked in results.items():
        assert ranked == sorted(ranked) and len({doc for _, doc in ranked}) == min(
            10, len(doc_vectors)
        )
        kth_similarity = np.sort(doc_matrix @ query_vectors[request])[-len(ranked)]
        hits += sum(
            -neg_similarity >= kth_similarity - 1e-9 for neg_similarity, _ in ranked
        )
    assert hits / len(actual) >= 0.95


def test_approximate_knn_recall_on_edge_cases(spark, odd_dir):
    actual = collect_sorted_rows(plans.search_semantic_approx(spark, odd_dir))
    assert_high_recall(
        actual, read_current_documents(odd_dir), read_search_requests(odd_dir)
    )


@pytest.mark.parametrize(
    ("spread", "copies"), [(20000, 0), (2000, 1000), (0, 30), (3, 0)]
)
def test_approximate_knn_recall_on_random_and_duplicate_vectors(spark, spread, copies):
    rng = np.random.default_rng(5)
    vectors = (
        rng.normal(size=(spread, 16)).astype("float32").tolist() + [[1.0] * 16] * copies
    )
    corpus_rows = [
        {"doc_id": doc_id, "embedding": vector} for doc_id, vector in enumerate(vectors)
    ]
    request_rows = [
        {"request_id": n, "embedding": rng.normal(size=16).astype("float32").tolist()}
        for n in range(150)
    ]
    results = semantic.search_approximate_knn(
        table(spark, "doc_revisions", corpus_rows),
        table(spark, "agent_requests", request_rows),
    )
    assert_high_recall(collect_sorted_rows(results), corpus_rows, request_rows)


def test_classifier_beats_majority_baseline_and_saved_model_is_reusable(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    predictions = plans.document_type_classifier(
        spark, data_dir, output_dir=str(tmp_path)
    )
    rows = collect_sorted_rows(predictions)
    accuracy = sum(actual == predicted for _, actual, predicted, _ in rows) / len(rows)
    majority_baseline = max(Counter(actual for _, actual, _, _ in rows).values()) / len(
        rows
    )
    assert accuracy >= majority_baseline + 0.4
    correct_count = sum(
        count * recall for _, count, recall in stored(spark, tmp_path / "accuracy")
    )
    assert correct_count == pytest.approx(accuracy * len(rows))

    texts = documents.current_documents(
        read_table(spark, data_dir, "doc_revisions")
    ).select("doc_id", "content_text")
    saved_model_predictions = classifier.predict(
        spark.read.parquet(str(tmp_path / "model")),
        texts.join(predictions, "doc_id", "left_semi"),
    )
    assert collect_sorted_rows(saved_model_predictions) == collect_sorted_rows(
        predictions, "doc_id", "predicted_type", "confidence"
    )


def test_classifier_learns_single_discriminative_term_among_noise(spark):
    rng = random.Random(1)
    term_by_label = {"brief": "Größe", "client_note": "広告", "creative_copy": "q3"}
    rows = [
        {
            "doc_id": n,
            "doc_type": label,
            "content_text": " ".join(
                [*map(str, rng.sample(range(500), 30)), term_by_label[label]]
            ),
        }
        for n, label in enumerate(rng.choices(list(term_by_label), k=400))
    ]
    labelled = table(
        spark,
        "doc_revisions",
        [*rows, {"doc_id": -1, "doc_type": "brief", "content_text": ""}],
    )
    predictions = classifier.predict(
        classifier.train(labelled.where("doc_id < 300")),
        labelled.where("doc_id >= 300"),
    )
    assert collect_sorted_rows(predictions, "doc_id", "predicted_type") == [
        (row["doc_id"], row["doc_type"]) for row in rows[300:]
    ]


def test_classifier_is_consistent_for_identical_texts_and_predicts_nothing_when_untrained(
    corpus,
):
    predictions = classifier.predict(
        classifier.train(corpus, min_chi_square_per_type=0), corpus
    ).join(corpus, "doc_id")
    rows = collect_sorted_rows(
        predictions, "content_text", "predicted_type", "confidence"
    )
    assert len(rows) == corpus.count() and len(set(rows)) == len(
        {text for text, _, _ in rows}
    )
    assert all(0 <= confidence <= 1 for _, _, confidence in rows)
    assert classifier.predict(classifier.train(corpus.limit(0)), corpus).isEmpty()
