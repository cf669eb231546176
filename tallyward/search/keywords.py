"""Exact BM25 ranking (Robertson and Zaragoza, 2009) for a batch of searches.

A search runs in a *scope*: an index boundary or any set of documents, such as those accessible to one
account. Queries are matched to documents within their scope, so access control applies before the limit
and unauthorized documents are never scored. Duplicate queries are scored only once per scope.

A query with a common term matches much of its scope, so joining on terms would approach a cross join of
queries and documents. Scopes are split into tiles instead. Each task accumulates its tile's scores in arrays
and emits only the top k per query, so the full set of query-document pairs is never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import terms
from tallyward.operators.joins import lookup
from tallyward.operators.ranking import top_per_key
from tallyward.operators.tiles import SCORE_DECIMALS, top_k_per_tile, top_k_indices
from tallyward.search.index import GLOBAL_SCOPE, SearchIndex
from tallyward.sources.workspace import materialize

QUESTION = ["scope", "probe_id"]

# Tile size as (queries, documents), and the number of scores a task holds in memory at a time.
_TILE_SHAPE = (16384, 4096)
_SCORES_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Bm25:
    k1: float = 1.2
    b: float = 0.75

    def search(self, index: SearchIndex, requests: DataFrame, limit: int) -> DataFrame:
        """Search an unpartitioned index, returning `(request_id, result_rank, doc_id, score)` for each `question`."""
        # Spark would constant-fold a plain literal out of the join conditions, resulting in a cross join.
        searches = requests.withColumn("scope", F.explode(F.lit([GLOBAL_SCOPE])))
        return self.search_scopes(index, searches, limit).drop("scope")

    def search_scopes(
        self,
        index: SearchIndex,
        searches: DataFrame,
        limit: int,
        members: DataFrame | None = None,
    ) -> DataFrame:
        """Rank documents for each `(request_id, scope, question)` row using their boundary's statistics.

        Scopes default to the index boundaries. To define custom scopes, pass `members`: rows of
        `index.documents`, repeated once for each `scope` the document belongs to.
        """
        if members is None:
            members = index.documents.withColumn("scope", F.col("boundary"))
        scope = F.col("scope").cast(members.schema["scope"].dataType)
        tokenized_searches = with_terms(searches.withColumn("scope", scope))
        boundaries = members.select("scope", "boundary").distinct()
        query_terms = lookup(
            explode_query_terms(tokenized_searches), boundaries, ["scope"], "inner"
        )
        queries = build_weighted_queries(
            lookup(query_terms, index.statistics, ["boundary", "term"], "inner")
        )
        return self.rank(
            tokenized_searches, materialize(queries), members, "boundary", limit
        )

    def rank(
        self,
        tokenized_searches: DataFrame,
        queries: DataFrame,
        documents: DataFrame,
        partition_column: str,
        limit: int,
    ) -> DataFrame:
        """Return each request's top `documents` sharing its query's scope and `partition_column`, within one boundary."""
        partition_key = F.struct("scope", partition_column).alias("scope")
        probes = queries.select(
            partition_key, "probe_id", F.col("weighted_terms").alias("probe")
        )
        item = F.struct("term_counts", "doc_length").alias("item")
        items = documents.select(partition_key, F.col("doc_id").alias("item_id"), item)
        tile_results = top_k_per_tile(
            probes, items, self._rank_tile, limit, _TILE_SHAPE
        )
        scores = tile_results.select(
            "scope.scope", "probe_id", F.col("item_id").alias("doc_id"), "score"
        )
        results = lookup(
            tokenized_searches, select_top_k(scores, QUESTION, limit), QUESTION, "inner"
        )
        return results.select("request_id", "result_rank", "scope", "doc_id", "score")

    def saturation[T: (Column, np.ndarray)](
        self, term_count: T, relative_length: T
    ) -> T:
        """Compute the saturated, length-normalized term frequency, before IDF weighting."""
        return (
            (self.k1 + 1)
            * term_count
            / (term_count + self.k1 * (1 - self.b + self.b * relative_length))
        )

    def _rank_tile(
        self, queries: pa.Array, documents: pa.Array, limit: int
    ) -> Iterator[tuple]:
        query_terms = queries.flatten()
        doc_terms = documents.field("term_counts")
        vocabulary = query_terms.field("term").dictionary_encode()
        term_ids = (
            pc.index_in(doc_terms.flatten().field("term"), vocabulary.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        postings = np.flatnonzero(term_ids >= 0)
        postings = postings[term_ids[postings].argsort(kind="stable")]
        term_offsets = term_ids[postings].searchsorted(
            np.arange(len(vocabulary.dictionary) + 1)
        )
        doc_indices = doc_terms.value_parent_indices().to_numpy()[postings]
        relative_lengths = (
            documents.field("doc_length").to_numpy()[doc_indices]
            / query_terms[0]["mean_length"].as_py()
        )
        tf_weights = self.saturation(
            doc_terms.flatten().field("term_count").to_numpy()[postings],
            relative_lengths,
        )

        query_indices = queries.value_parent_indices().to_numpy()
        idf = query_terms.field("rarity").to_numpy()
        posting_starts = term_offsets[vocabulary.indices]
        posting_counts = np.diff(term_offsets)[vocabulary.indices]
        num_docs = len(documents)
        batch_size = max(_SCORES_AT_ONCE // len(documents), 1)
        for start in range(0, len(queries), batch_size):
            batch = slice(*query_indices.searchsorted([start, start + batch_size]))
            num_queries = min(batch_size, len(queries) - start)
            counts = posting_counts[batch]
            posting_indices = np.arange(counts.sum()) + np.repeat(
                posting_starts[batch] - np.cumsum(counts) + counts, counts
            )
            score_indices = (
                np.repeat((query_indices[batch] - start) * num_docs, counts)
                + doc_indices[posting_indices]
            )
            scores = np.bincount(
                score_indices,
                np.repeat(idf[batch], counts) * tf_weights[posting_indices],
                num_queries * num_docs,
            )
            scores = scores.reshape(num_queries, num_docs)
            top_indices = top_k_indices(
                np.where(scores > 0, scores, -1.0), np.arange(num_docs), num_docs, limit
            )
            top_scores = np.take_along_axis(scores, top_indices, axis=1)
            yield start + np.nonzero(top_scores)[0], top_indices[
                top_scores > 0
            ], top_scores[top_scores > 0]


def with_terms(searches: DataFrame) -> DataFrame:
    """Tokenize queries into `(request_id, scope, terms, probe_id)`. Queries with the same terms share a `probe_id`."""
    tokenized_searches = searches.select(
        "request_id",
        "scope",
        F.sort_array(F.array_distinct(terms("question"))).alias("terms"),
    )
    return tokenized_searches.withColumn(
        "probe_id", F.unhex(F.md5(F.array_join("terms", " ")))
    )


def explode_query_terms(tokenized_searches: DataFrame) -> DataFrame:
    return tokenized_searches.select(
        *QUESTION, F.explode("terms").alias("term")
    ).distinct()


def rarity() -> Column:
    """Compute a term's inverse document frequency (IDF) from the index statistics columns."""
    return F.log(
        1
        + (F.col("corpus_size") - F.col("doc_frequency") + 0.5)
        / (F.col("doc_frequency") + 0.5)
    )


def build_weighted_queries(query_terms: DataFrame) -> DataFrame:
    """Aggregate query terms and their statistics into one `weighted_terms` row per query and boundary."""
    weighted_terms = F.sort_array(
        F.collect_list(F.struct("term", rarity().alias("rarity"), "mean_length"))
    )
    return query_terms.groupBy(*QUESTION, "boundary").agg(
        weighted_terms.alias("weighted_terms")
    )


def select_top_k(scores: DataFrame, key: list[str], limit: int) -> DataFrame:
    """Return the top documents per key. Scores are rounded for comparison so summation order cannot affect ties."""
    return top_per_key(
        scores,
        key,
        [F.rint(F.col("score") * 10**SCORE_DECIMALS).desc(), "doc_id"],
        limit,
        "result_rank",
    )


def merge_scopes(results: DataFrame, limit: int) -> DataFrame:
    """Merge per-scope rankings into one per request, deduplicating documents by highest score."""
    per_request = results.select("request_id", "doc_id", "score").repartition(
        "request_id"
    )
    deduplicated = per_request.groupBy("request_id", "doc_id").agg(
        F.max("score").alias("score")
    )
    return select_top_k(deduplicated, ["request_id"], limit).select(
        "request_id", "result_rank", "doc_id", "score"
    )


def _select_candidate_postings(
    query_terms: DataFrame, impacts: DataFrame, limit: int
) -> DataFrame:
    """Return the postings that could put a document in a query's top k, with their `weaker` and `stronger` terms.

    The `limit`-th impact of any posting list is a lower bound on the top `limit` scores. Each document is
    attributed to its matching term with the highest upper bound, so only weaker terms can add to that posting.
    """
    top_postings = top_per_key(
        impacts, _LIST, [F.desc("impact")], limit, "place"
    ).groupBy(*_LIST)
    kth_impact = F.zeroifnull(F.max(F.when(F.col("place") == limit, F.col("impact"))))
    term_bounds = top_postings.agg(
        F.max("impact").alias("best"), kth_impact.alias("assured")
    )

    query_window = Window.partitionBy(*_QUESTION)
    weaker_terms_window = query_window.orderBy("best", "term").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stronger_terms_window = query_window.orderBy("best", "term").rowsBetween(
        1, Window.unboundedFollowing
    )
    required_impact = (
        F.max("assured").over(query_window)
        - F.zeroifnull(F.sum("best").over(weaker_terms_window))
        - 2 * 10**-SCORE_DECIMALS
    )
    probes = lookup(query_terms, term_bounds, _LIST, "inner").select(
        *query_terms.columns,
        "best",
        required_impact.alias("needed"),
        F.collect_list("term").over(weaker_terms_window).alias("weaker"),
        F.collect_list("term").over(stronger_terms_window).alias("stronger"),
    )
    probes = materialize(probes.where("best >= needed").drop("best"))
    min_thresholds = probes.groupBy(*_LIST).agg(F.min("needed").alias("least_needed"))
    candidates = (
        lookup(impacts, min_thresholds, _LIST, "inner")
        .where("impact >= least_needed")
        .drop("least_needed")
    )
    return salted_join(probes, candidates, _LIST).where("impact >= needed")


def _score_candidates(candidates: DataFrame, impacts: DataFrame) -> DataFrame:
    """Compute the full score once for each query and candidate document."""
    impact_by_term = F.map_from_entries(
        F.collect_list(F.struct("term", "impact"))
    ).alias("held")
    joined = lookup(
        candidates,
        impacts.groupBy("scope", "doc_id").agg(impact_by_term),
        ["scope", "doc_id"],
    )
    has_stronger_term = F.exists(
        "stronger", lambda term: F.try_element_at("held", term).isNotNull()
    )
    score = F.aggregate(
        "weaker",
        "impact",
        lambda acc, term: acc + F.zeroifnull(F.try_element_at("held", term)),
    )
    return joined.where(~has_stronger_term).select(
        *_QUESTION, "doc_id", score.alias("score")
    )
