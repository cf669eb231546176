"""Document plans: storage, indexing, search and classification.

When `index_dir` is set, a search plan uses the index that `secure_index_build` wrote there and never
reads the source documents. Otherwise, the plan builds its own index first.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.agents.answers import join_metrics_with_documents
from tallyward.functions.columns import to_comma_separated
from tallyward.functions.times import Period, timestamp_lit
from tallyward.operators.inference import BatchModel, apply_model
from tallyward.plans.defaults import TODAY, resolve_output_dir
from tallyward.plans.sql_parts import DOCUMENTS, exact_ratio, sorted_list, tokenize_sql
from tallyward.search import access, classifier, documents, filters, semantic
from tallyward.search.block_max import BlockMaxBm25
from tallyward.search.documents import CORPUS_ATTRIBUTES
from tallyward.search.index import SearchIndex
from tallyward.search.keywords import Bm25
from tallyward.search.term_index import TermIndex
from tallyward.sources.stored import write_table
from tallyward.sources.tables import read_table, read_tables
from tallyward.sources.workspace import materialize, new_temp_path

FILTER_ATTRIBUTES = ("doc_type", "data_region", "authorized_ids")
REFRESH_DATES = (date(2026, 5, 22), date(2026, 6, 1), date(2026, 6, 11))

_REQUESTS = "(SELECT * FROM agent_requests WHERE tool_name = 'SEARCH')"
_RANK = "row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, doc_id)::INT"
_AUTHORIZED_DOCS = f"""(
    SELECT DISTINCT request_id, doc_id
    FROM (SELECT request_id, unnest(account_ids) AS id FROM {_REQUESTS} JOIN account_users USING (user_name))
    JOIN (SELECT doc_id, unnest(authorized_ids) AS id FROM {DOCUMENTS}) USING (id))"""


def _postings_sql(corpus: str = DOCUMENTS) -> str:
    return f"""(
        SELECT doc_id, term, count(*) AS term_count,
               (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS doc_length,
               count(*) OVER (PARTITION BY term) AS doc_frequency
        FROM (SELECT doc_id, unnest({tokenize_sql("content_text")}) AS term FROM {corpus}) GROUP BY 1, 2)"""


def _bm25_sql(corpus: str = DOCUMENTS, requests: str = _REQUESTS) -> str:
    """Build SQL for the BM25 score of every request-document pair that shares a term."""
    return f"""(
        SELECT request_id, doc_id,
               sum(ln(1 + (n - doc_frequency + 0.5) / (doc_frequency + 0.5)) * 2.2 * term_count
                   / (term_count + 1.2 * (0.25 + 0.75 * doc_length / mean_length))) AS score
        FROM (SELECT request_id, unnest(list_distinct({tokenize_sql("question")})) AS term FROM {requests})
        JOIN {_postings_sql(corpus)} USING (term),
        (SELECT count(*) AS n, avg(len({tokenize_sql("content_text")})) AS mean_length FROM {corpus})
        GROUP BY 1, 2)"""


def _read_current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.current_documents(read_table(spark, data_dir, "doc_revisions"))


def _read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_requests").where(
        F.col("tool_name") == "SEARCH"
    )


def _index(
    spark: SparkSession, data_dir: str, index_dir: str | None, *attributes: str
) -> SearchIndex:
    if index_dir:
        return SearchIndex.load(spark, index_dir)
    return SearchIndex.build(_read_current_documents(spark, data_dir), attributes)


def document_store_merge(
    spark: SparkSession,
    data_dir: str,
    backlog_until: date = date(2026, 3, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the backlog of revisions, and then the newer ones, into the stored document table."""
    revisions = read_table(spark, data_dir, "doc_revisions")
    store = documents.DocumentStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/documents"
    )
    is_backlog = F.col("updated_at") < timestamp_lit(backlog_until)
    store.merge(revisions.where(is_backlog))
    store.merge(revisions.where(~is_backlog))
    return store.documents().select(
        "doc_id",
        "revision_id",
        "client_id",
        "campaign_id",
        "doc_type",
        "title",
        "content_text",
        "data_region",
        to_comma_separated("authorized_ids").alias("readers"),
        "updated_at",
    )


DOCUMENT_STORE_MERGE_SQL = f"""
    SELECT doc_id, revision_id, client_id, campaign_id, doc_type, title, content_text, data_region,
           {sorted_list("authorized_ids")} AS readers, updated_at
    FROM {DOCUMENTS}"""


def acl_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's readers, overriding its ACL with explicit assignments where they exist."""
    assigned_docs = documents.assign_readers(
        _read_current_documents(spark, data_dir),
        read_table(spark, data_dir, "doc_assignments"),
    )
    return assigned_docs.select(
        "doc_id", to_comma_separated("authorized_ids").alias("readers")
    )


ACL_ASSIGN_SQL = f"""
    SELECT doc_id, {sorted_list("coalesce(assigned, authorized_ids)")} AS readers
    FROM {DOCUMENTS}
    LEFT JOIN (SELECT doc_id, list(account_id) AS assigned FROM doc_assignments GROUP BY 1) USING (doc_id)"""


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus to index by enriching the current documents with their client, campaign and channel."""
    clients, campaigns = read_tables(spark, data_dir, "dim_client", "dim_campaign")
    return documents.search_corpus(
        _read_current_documents(spark, data_dir), clients, campaigns
    )


SEARCH_CORPUS_SQL = f"""
    SELECT doc_id, content_text, title, doc_type, client_name,
           coalesce(c.campaign_name, 'N/A') AS campaign_name, coalesce(c.channel_name, 'N/A') AS channel_name,
           created_date
    FROM {DOCUMENTS} JOIN dim_client USING (client_id) LEFT JOIN dim_campaign c USING (campaign_id)"""


def search_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus and its keyword index, which later sessions can open with `SearchIndex.load`."""
    output_dir = resolve_output_dir(spark, output_dir)
    corpus = write_table(search_corpus(spark, data_dir), f"{output_dir}/corpus")
    index = SearchIndex.build(
        corpus, [*CORPUS_ATTRIBUTES, "title"], path=f"{output_dir}/index"
    )
    return index.postings_with_frequency(*CORPUS_ATTRIBUTES).select(
        "term",
        "doc_id",
        "term_count",
        "doc_length",
        "doc_frequency",
        *CORPUS_ATTRIBUTES,
    )


SEARCH_INDEX_BUILD_SQL = f"""
    WITH corpus AS ({SEARCH_CORPUS_SQL})
    SELECT term, doc_id, term_count, doc_length, doc_frequency, doc_type, client_name, campaign_name,
           channel_name
    FROM {_postings_sql("corpus")} JOIN corpus USING (doc_id)"""


def secure_index_build(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Write an index with ACLs, filter attributes, text and embeddings, and return its term statistics."""
    attributes = [*FILTER_ATTRIBUTES, "client_id", "title", "content_text", "embedding"]
    return SearchIndex.build(
        _read_current_documents(spark, data_dir), attributes, path=index_dir
    ).statistics.drop("boundary")


SECURE_INDEX_BUILD_SQL = f"""
    SELECT DISTINCT term, doc_frequency, corpus.* FROM {_postings_sql()},
    (SELECT count(*) AS corpus_size, avg(len({tokenize_sql("content_text")})) AS mean_length FROM {DOCUMENTS}) corpus"""


def secure_search_stored_index(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("title", "content_text"),
    index_dir: str | None = None,
) -> DataFrame:
    """Search a stored index, restricted by both the caller's account and the request's filter, returning `columns`."""
    if index_dir is None:
        secure_index_build(spark, data_dir, index_dir := new_temp_path(spark, "index"))
    users = read_table(spark, data_dir, "account_users")
    return filters.search_securely(
        SearchIndex.load(spark, index_dir),
        _read_search_requests(spark, data_dir),
        users,
        columns,
    )


def search_top_k(
    spark: SparkSession, data_dir: str, limit: int = 5, index_dir: str | None = None
) -> DataFrame:
    """Return the top `limit` documents in the full corpus by BM25 score for each search request."""
    index = _index(spark, data_dir, index_dir, "title")
    results = index.with_attributes(
        Bm25().search(index, _read_search_requests(spark, data_dir), limit), "title"
    )
    return results.select("request_id", "result_rank", "doc_id", "title", "score")


SEARCH_TOP_K_SQL = f"""
    SELECT request_id, {_RANK} AS result_rank, doc_id, title, score
    FROM {_bm25_sql()} JOIN {DOCUMENTS} USING (doc_id) QUALIFY result_rank <= 5"""


def search_as_user(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Search within the account that the user table maps each caller to; unmapped callers are rejected."""
    index = _index(spark, data_dir, index_dir, "authorized_ids")
    return access.search_as_user(
        index,
        _read_search_requests(spark, data_dir),
        read_table(spark, data_dir, "account_users"),
    )


SEARCH_AS_USER_SQL = f"""
    WITH callers AS (
        SELECT request_id, list_min(account_ids) AS account_id
        FROM {_REQUESTS} LEFT JOIN account_users USING (user_name))
    SELECT request_id, {_RANK} AS result_rank, false AS refused, account_id, doc_id, score
    FROM {_bm25_sql()} JOIN callers USING (request_id) JOIN {DOCUMENTS} USING (doc_id)
    WHERE list_contains(authorized_ids, account_id) QUALIFY result_rank <= 10
    UNION ALL SELECT request_id, 0, true, NULL, NULL, NULL FROM callers WHERE account_id IS NULL"""


def search_multi_account(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Search all documents that any of the caller's accounts is authorized to read."""
    index = _index(spark, data_dir, index_dir, "authorized_ids")
    return access.search_all_accounts(
        index,
        _read_search_requests(spark, data_dir),
        read_table(spark, data_dir, "account_users"),
    )


SEARCH_MULTI_ACCOUNT_SQL = f"""
    SELECT request_id, {_RANK} AS result_rank, doc_id, score
    FROM {_bm25_sql()} JOIN {_AUTHORIZED_DOCS} USING (request_id, doc_id) QUALIFY result_rank <= 10"""


def search_by_boundary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an isolated index per region and route each search to the index that the caller's role can access."""
    corpus = _read_current_documents(spark, data_dir).where(
        F.col("data_region").isin(*access.REGION_BY_ROLE.values())
    )
    index = SearchIndex.build(
        corpus,
        boundary="data_region",
        path=f"{resolve_output_dir(spark, output_dir)}/index",
    )
    return access.search_within_role_boundary(
        index, _read_search_requests(spark, data_dir)
    ).withColumnRenamed("boundary", "data_region")


_REGIONAL_RESULTS = " UNION ALL ".join(
    f"""
    SELECT request_id, {_RANK} AS result_rank, false AS refused, '{region}' AS data_region, doc_id, score
    FROM {_bm25_sql(f"(FROM {DOCUMENTS} WHERE data_region = '{region}')")} JOIN {_REQUESTS} USING (request_id)
    WHERE role_name = '{region}_ANALYST' QUALIFY result_rank <= 10"""
    for region in ("AMER", "EMEA", "APAC")
)

SEARCH_BY_BOUNDARY_SQL = f"""
    {_REGIONAL_RESULTS}
    UNION ALL SELECT request_id, 0, true, NULL, NULL, NULL FROM {_REQUESTS}
    WHERE coalesce(role_name, '') NOT IN ('AMER_ANALYST', 'EMEA_ANALYST', 'APAC_ANALYST')"""


def search_refresh_and_answer(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = REFRESH_DATES,
    index_dir: str | None = None,
) -> DataFrame:
    """Refresh the regional term indexes with each period's revisions, then run that period's searches against them.

    `cutoff_dates` splits the full timeline into periods. An existing index at `index_dir` is updated incrementally.
    """
    index = TermIndex(index_dir or new_temp_path(spark, "index"))
    period_results = []
    revisions = read_table(spark, data_dir, "doc_revisions")
    requests = _read_search_requests(spark, data_dir)
    for refresh_no, period in enumerate(pairwise([None, *cutoff_dates, None]), 1):
        index.refresh(_filter_time_range(revisions, "updated_at", *period))
        period_requests = _filter_time_range(requests, "start_time", *period)
        results = access.search_within_role_boundary(
            index.open(spark), period_requests, ranking=BlockMaxBm25()
        )
        period_results.append(
            results.withColumns(
                {"refresh_no": F.lit(refresh_no), "data_region": F.col("boundary")}
            )
        )
    return reduce(DataFrame.unionByName, period_results).select(
        "request_id",
        "result_rank",
        "refresh_no",
        "refused",
        "data_region",
        "doc_id",
        "revision_id",
        "score",
    )


def _filter_time_range(
    df: DataFrame, time_column: str, start: date | None, end: date | None
) -> DataFrame:
    filtered_df = df.where(F.col(time_column) >= timestamp_lit(start)) if start else df
    return (
        filtered_df.where(F.col(time_column) < timestamp_lit(end))
        if end
        else filtered_df
    )


# Each period rebuilds the index from all revisions before its end, using a CTE that shadows the `doc_revisions` table.
SEARCH_REFRESH_AND_ANSWER_SQL = " UNION ALL ".join(
    f"""(
    WITH doc_revisions AS (FROM main.doc_revisions WHERE updated_at < '{end}'),
    agent_requests AS (FROM main.agent_requests WHERE start_time >= '{start}' AND start_time < '{end}')
    SELECT request_id, result_rank, {refresh_no} AS refresh_no, refused, found.data_region, doc_id, revision_id, score
    FROM ({SEARCH_BY_BOUNDARY_SQL}) found LEFT JOIN {DOCUMENTS} USING (doc_id))"""
    for refresh_no, (start, end) in enumerate(
        pairwise(["-infinity", *REFRESH_DATES, "infinity"]), 1
    )
)


def search_filtered(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Search using each request's nested attribute filter; invalid filters are rejected."""
    index = _index(spark, data_dir, index_dir, *FILTER_ATTRIBUTES)
    return filters.search_filtered(index, _read_search_requests(spark, data_dir))


def search_hybrid(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Run keyword and vector search over the caller's documents and combine them with reciprocal rank fusion."""
    index = _index(spark, data_dir, index_dir, "authorized_ids", "embedding")
    return semantic.search_hybrid(
        index,
        _read_search_requests(spark, data_dir),
        read_table(spark, data_dir, "account_users"),
    )


SEARCH_HYBRID_SQL = f"""
    WITH keyword AS (FROM {_bm25_sql()} JOIN {_AUTHORIZED_DOCS} USING (request_id, doc_id)),
    vectors AS (
        SELECT request_id, doc_id, r.embedding::DOUBLE[] AS a, d.embedding::DOUBLE[] AS b
        FROM {_AUTHORIZED_DOCS} JOIN {_REQUESTS} r USING (request_id) JOIN {DOCUMENTS} d USING (doc_id)),
    cosines AS (
        SELECT request_id, doc_id, list_sum([a[i] * b[i] FOR i IN range(1, 17)])
               / nullif(sqrt(list_sum([x * x FOR x IN a]) * list_sum([x * x FOR x IN b])), 0) AS score
        FROM vectors WHERE len(a) = 16 AND len(b) = 16 AND list_count(a) = 16 AND list_count(b) = 16),
    lists AS (
        SELECT request_id, doc_id, {_RANK} AS place FROM keyword
        UNION ALL SELECT request_id, doc_id, {_RANK} FROM cosines WHERE isfinite(score))
    SELECT request_id, {_RANK} AS result_rank, doc_id, score
    FROM (SELECT request_id, doc_id, sum(1 / (60 + place)) AS score
          FROM lists WHERE place <= 50 GROUP BY 1, 2)
    QUALIFY result_rank <= 10"""


def search_semantic_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents per request by approximate nearest neighbor search, avoiding all-pairs scoring."""
    return semantic.search_approximate_knn(
        _read_current_documents(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def metrics_with_documents(
    spark: SparkSession,
    data_dir: str,
    question: str = "budget pacing concern",
    today: date = TODAY,
    index_dir: str | None = None,
) -> DataFrame:
    """Return each client's quarter-to-date metrics with its five documents most relevant to `question`."""
    facts, clients = read_tables(
        spark, data_dir, "fact_daily_performance", "dim_client"
    )
    index = _index(spark, data_dir, index_dir, "client_id", "title")
    return join_metrics_with_documents(
        facts, clients, index, Period.quarter_to_date(today), question
    )


_CLIENT_QUESTIONS = "(SELECT client_id AS request_id, 'budget pacing concern' AS question FROM dim_client)"

METRICS_WITH_DOCUMENTS_SQL = f"""
    WITH figures AS (
        SELECT client_id, sum(spend) AS total_spend, {exact_ratio("sum(revenue)", "sum(spend)", 2)} AS roas
        FROM fact_daily_performance JOIN dim_client USING (client_id)
        WHERE perf_date BETWEEN '2026-04-01' AND '2026-06-18' GROUP BY 1),
    best AS (
        SELECT client_id, {_RANK} AS place, doc_id, title, score
        FROM {_bm25_sql(requests=_CLIENT_QUESTIONS)} JOIN {DOCUMENTS} USING (doc_id)
        WHERE client_id = request_id QUALIFY place <= 5)
    SELECT client_id, coalesce(place, 0) AS result_rank, total_spend, roas, doc_id, title, score
    FROM figures LEFT JOIN best USING (client_id)"""


def batch_model_apply(
    spark: SparkSession, data_dir: str, model: BatchModel | None = None
) -> DataFrame:
    """Run batch inference on the text of every document, using a keyword classifier by default."""
    model = model or classifier.build_keyword_model()
    results = apply_model(
        _read_current_documents(spark, data_dir), ["doc_id"], ["content_text"], model
    )
    return results.withColumn("failed", F.isnotnull("model_error")).drop("model_error")


BATCH_MODEL_APPLY_SQL = f"""
    WITH counts AS (
        SELECT doc_id, label, len(words) = 0 AS failed, len([w FOR w IN words IF list_contains(cues, w)]) AS n
        FROM (SELECT doc_id, {tokenize_sql("content_text")} AS words FROM {DOCUMENTS}),
             (VALUES ('brief', ['goal', 'kpi']), ('channel_strategy', ['bidding', 'placement']),
                     ('client_note', ['meeting', 'renewal']), ('creative_copy', ['headline', 'slogan'])
             ) cue_words(label, cues))
    SELECT doc_id, if(failed, NULL, if(n > 0, label, 'unknown')) AS model_label,
           if(failed, NULL, n) AS cue_count, failed
    FROM counts QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, label) = 1"""


def document_type_classifier(
    spark: SparkSession,
    data_dir: str,
    train_until: date = date(2026, 2, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Train on older documents and predict the types of newer ones, writing the model and its per-type accuracy."""
    output_dir = resolve_output_dir(spark, output_dir)
    corpus = materialize(
        _read_current_documents(spark, data_dir).select(
            "doc_id", "doc_type", "content_text", "created_date"
        )
    )
    is_training = F.col("created_date") < train_until
    model = write_table(
        classifier.train(corpus.where(is_training)), f"{output_dir}/model"
    )
    predictions = classifier.predict(model, corpus.where(~is_training))
    labels = corpus.select("doc_id", F.col("doc_type").alias("actual_type"))
    labeled_predictions = write_table(
        labels.join(predictions, "doc_id"), f"{output_dir}/predictions"
    )
    write_table(
        classifier.accuracy_by_type(labeled_predictions), f"{output_dir}/accuracy"
    )
    return labeled_predictions
