"""Exact BM25 ranking with block-max pruning, which skips index blocks that cannot contain a top-k result.

Stored maxima give an upper bound on a term's score contribution in each block (Ding and Suel, 2011). Each query
term's highest-bound blocks are read first to establish a score threshold for the query. The remaining blocks are
read only if a document in them could reach that threshold, as in MaxScore (Turtle and Flood, 1995). A rare term
therefore prunes nearly all blocks of common terms, but a query with only common terms still scans their posting lists.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup, salted_join
from tallyward.operators.ranking import top_per_key
from tallyward.operators.tiles import SCORE_DECIMALS
from tallyward.search.keywords import (
    QUESTION,
    Bm25,
    rarity,
    explode_query_terms,
    build_weighted_queries,
    with_terms,
)
from tallyward.search.term_index import BLOCK_KEY, IndexVersion
from tallyward.sources.workspace import materialize

_POSTING_LIST_KEY = ["boundary", "term"]


@dataclass(frozen=True)
class BlockMaxBm25(Bm25):
    """Block-max ranker that returns the same results as `Bm25`, plus each match's `revision_id`."""

    def search_scopes(
        self,
        index: IndexVersion,
        searches: DataFrame,
        limit: int,
        members: DataFrame | None = None,
    ) -> DataFrame:
        """Rank documents per scope. With `members`, skip pruning: boundary-wide thresholds do not hold for a subset."""
        if members is not None:
            return index.with_attributes(
                super().search_scopes(index, searches, limit, members), "revision_id"
            )
        tokenized_searches = materialize(with_terms(searches))
        query_terms = explode_query_terms(tokenized_searches).withColumn(
            "boundary", F.col("scope")
        )
        blocks = index.blocks_of(query_terms)
        upper_bound = self._impact(
            F.col("max_count"), F.col("max_count") / F.col("max_density")
        )
        blocks = materialize(
            lookup(
                blocks, index.statistics_from(blocks), _POSTING_LIST_KEY, "inner"
            ).withColumn("bound", upper_bound)
        )

        query_terms = materialize(
            _with_min_required_impact(
                lookup(
                    query_terms,
                    self._lists(index, blocks, limit),
                    _POSTING_LIST_KEY,
                    "inner",
                )
            )
        )
        query_blocks = materialize(
            lookup(
                _select_candidate_blocks(query_terms, blocks),
                build_weighted_queries(query_terms),
                QUESTION,
                "inner",
            )
        )
        block_keys = query_blocks.select(
            "boundary", F.explode("weighted_terms.term").alias("term"), "block"
        ).distinct()
        postings = index.postings_of(
            materialize(blocks.join(block_keys, BLOCK_KEY, "left_semi"))
        )
        documents = postings.groupBy(
            F.col("boundary").alias("scope"),
            "block",
            F.struct("doc_id", "revision_id").alias("doc_id"),
            "doc_length",
        ).agg(F.collect_list(F.struct("term", "term_count")).alias("term_counts"))
        results = self.rank(
            tokenized_searches, query_blocks, materialize(documents), "block", limit
        )
        return results.select(
            "request_id",
            "result_rank",
            "scope",
            "doc_id.doc_id",
            "score",
            "doc_id.revision_id",
        )

    def _impact(self, term_count: Column, doc_length: Column) -> Column:
        return rarity() * self.saturation(term_count, doc_length / F.col("mean_length"))

    def _lists(self, index: IndexVersion, blocks: DataFrame, limit: int) -> DataFrame:
        """Return term statistics with an upper bound on impact (`best`) and a top-`limit` lower bound (`assured`)."""
        statistics = (
            F.first(name).alias(name)
            for name in ("doc_frequency", "corpus_size", "mean_length")
        )
        term_stats = blocks.groupBy(*_POSTING_LIST_KEY).agg(
            F.max("bound").alias("best"), *statistics
        )
        top_blocks = top_per_key(
            blocks, _POSTING_LIST_KEY, [F.desc("bound"), "block"], limit, "place"
        )
        postings = lookup(
            index.postings_of(blocks.join(top_blocks, BLOCK_KEY, "left_semi")),
            term_stats,
            _POSTING_LIST_KEY,
        )
        impacts = postings.withColumn(
            "assured", self._impact(F.col("term_count"), F.col("doc_length"))
        )
        kth_impacts = top_per_key(
            impacts, _POSTING_LIST_KEY, [F.desc("assured")], limit, "place"
        ).where(F.col("place") == limit)
        return term_stats.join(
            kth_impacts.select(*_POSTING_LIST_KEY, "assured"), _POSTING_LIST_KEY, "left"
        )


def _with_min_required_impact(query_terms: DataFrame) -> DataFrame:
    """Add `needed`: the minimum impact a term must have for a document with no higher-bound term to reach the top k."""
    query_window = Window.partitionBy(*QUESTION)
    weaker_terms_window = query_window.orderBy("best", "term").rowsBetween(
        Window.unboundedPreceding, -1
    )
    threshold = (
        F.zeroifnull(F.max("assured").over(query_window)) - 2 * 10**-SCORE_DECIMALS
    )
    return query_terms.withColumn(
        "needed", threshold - F.zeroifnull(F.sum("best").over(weaker_terms_window))
    )


def _select_candidate_blocks(query_terms: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return `(scope, probe_id, block)` for blocks where any query term can reach its minimum required impact."""
    essential_terms = query_terms.where("best >= needed").select(
        *QUESTION, *_POSTING_LIST_KEY, "needed"
    )
    term_blocks = salted_join(
        essential_terms, blocks.select(*BLOCK_KEY, "bound"), _POSTING_LIST_KEY
    )
    return term_blocks.where("bound >= needed").select(*QUESTION, "block").distinct()
