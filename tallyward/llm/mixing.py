"""Mix sources to target weights, filling each source's word budget with whole documents.

Each source is first repeated for as many full epochs as its target allows. For the remainder, its documents are
grouped by exact size, a bounded knapsack sets a quota per size, and a seeded ordering selects the documents.
"""

import heapq
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.corpus import WORD_PATTERN, document_key, join_decisions_to_documents
from tallyward.operators.joins import lookup
from tallyward.operators.ordered import with_row_number
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightingFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingFunction:
    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources.sparkSession, list(weights.items()), "source string, weight double"
        )
        return lookup(sources, weights_df, ["source"], match_nulls=True).fillna(
            {"weight": default}
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightingFunction:
    """Assign the weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources, [], [F.col("source").asc_nulls_last()], "weight"
        )
        weight_index = ((F.col("weight") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )

    return add_weights


def plan_mix(
    documents: DataFrame,
    weigh: WeightingFunction,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return a sampling plan with one row per input row: `doc_id, source, size, source_size, target, copies, document`.

    Sizes are in words. A budget of `budget_share` times the total word count is split across sources by weight.
    Each source is capped at `max_epochs` times its own size, and the excess is redistributed to the others.
    Copy counts within a source differ by at most one, and the selection is deterministic for a given seed.

    A null source is treated as a regular source. Duplicate rows and rows with a null id are included. Empty
    or null text has size 0 and is only selected in full epochs; a source with no words gets no budget.
    """
    size = F.zeroifnull(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    ).cast("bigint")
    rows = documents.select(_key().alias("document"), size.alias("size"))
    rows = materialize(
        rows.select(
            "*", "document.source", F.xxhash64("document", F.lit(seed)).alias("draw")
        )
    )
    size_counts = materialize(
        rows.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sources = size_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    targets = _allocate_budget(materialize(weigh(sources)), budget_share, max_epochs)

    def compute_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        epochs, remainder = divmod(
            round(group["target"][0].as_py()), group["source_size"][0].as_py() or 1
        )
        extra = fit_budget(
            group["size"].to_numpy(),
            group["documents"].to_numpy(),
            remainder,
            np.random.default_rng(seed),
        )
        return group.append_column(
            "epochs", pa.array([epochs] * len(group))
        ).append_column("extra", pa.array(extra))

    # Groups stay small: one row per distinct size, so at most sqrt(2W) + 1 rows for a source of W words.
    schema = "source string, size long, documents long, source_size long, target double, epochs long, extra long"
    quotas = (
        lookup(size_counts, targets, ["source"], match_nulls=True)
        .groupBy("source")
        .applyInArrow(compute_quotas, schema)
    )
    ranked = with_row_number(rows, ["source", "size"], ["draw"], "rank")
    copies = F.col("epochs") + (F.col("rank") <= F.col("extra")).cast("bigint")
    return lookup(ranked, quotas, ["source", "size"], match_nulls=True).select(
        "document.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "document",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its copy count from `plan_mix`. Copies keep the original id."""
    copy_counts = (
        plan.where("copies > 0")
        .groupBy("document")
        .agg(F.sum("copies").alias("copies"))
    )
    selected = join_decisions_to_documents(documents, _key(), copy_counts)
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select, up to `counts`, so that the total is closest to `budget`.

    A knapsack alone could fill the budget with only long or only short documents. To avoid that bias, the
    solver starts from a proportional sample of all sizes and adds or removes documents from there.
    """
    fractions, integer_parts = np.modf(
        counts * min(budget / max(int(sizes @ counts), 1), 1)
    )
    selected = integer_parts.astype(np.int64) * (sizes > 0)
    remaining_budget = budget - int(sizes @ selected)
    # Rounding down would drop all rare sizes, so round up at random, weighted by the fractional part.
    candidates = np.flatnonzero(fractions * sizes > 0)
    draws = rng.random(len(candidates))
    odds_ratios = (
        draws / (1 - draws) * (1 - fractions[candidates]) / fractions[candidates]
    )
    for index in candidates[np.argsort(odds_ratios)]:
        if sizes[index] <= remaining_budget:
            selected[index] += 1
            remaining_budget -= sizes[index]
    return solve_bounded_knapsack(sizes, counts, budget, selected)


def solve_bounded_knapsack(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    initial: np.ndarray | None = None,
) -> np.ndarray:
    """Return the count to select per size so that the total is closest to `budget`, preferring the lower total on ties.

    `initial` warm-starts the search. It does not affect the total, but the returned counts stay close to it.
    """
    selected = np.zeros(len(sizes), np.int64) if initial is None else initial.copy()
    size_gcd = int(np.gcd.reduce(sizes[counts > 0])) or 1
    ideal_total = (budget + (size_gcd - 1) // 2) // size_gcd * size_gcd
    best_cost, best_path = None, None
    for total, path in _balanced_totals(
        sizes.tolist(), selected.tolist(), (counts - selected).tolist(), budget
    ):
        if best_cost is None or (abs(total - budget), total) < best_cost:
            best_cost = (abs(total - budget), total)
            best_path = path
        if total == ideal_total:
            break
    while best_path:
        best_path, index, delta = best_path
        selected[index] += delta
    return selected


def _balanced_totals(
    sizes: list[int], selected: list[int], available: list[int], budget: int
) -> Iterator[tuple]:
    """Yield each candidate total with its backtracking path, a linked list of `(previous path, size index, 1 or -1)`.

    The optimum is reachable by adding documents only while under budget and removing them only while over budget
    (Pisinger, 1999). The DP table therefore only spans the largest size on either side of the budget. Selected
    documents are numbered and removed in reverse order; each total keeps the path that leaves the most removable.
    """
    selected_indices = [
        index for index, count in enumerate(selected) if count and sizes[index]
    ]
    prefix_sums = np.cumsum(
        [selected[index] for index in selected_indices], dtype=np.int64
    ).tolist()
    initial_total = sum(size * count for size, count in zip(sizes, selected))
    states = {initial_total: (prefix_sums[-1] if prefix_sums else 0, None)}
    yield initial_total, None

    def update_state(total: int, removable: int, path: tuple) -> Iterator[tuple]:
        previous_removable = states.get(total, (-1,))[0]
        if removable > previous_removable:
            states[total] = removable, path
            if total < budget:
                under_budget.add(total)
            elif total not in over_budget:
                over_budget[total] = max(previous_removable, 0)
                heapq.heappush(max_heap, -total)
            yield total, path

    for index in sorted(
        (index for index, size in enumerate(sizes) if size and available[index]),
        key=sizes.__getitem__,
    ):
        under_budget = {total for total in states if total < budget}
        for _ in range(available[index]):
            if not (frontier := [(total, *states[total]) for total in under_budget]):
                break
            under_budget, over_budget, max_heap = set(), {}, []
            for total, removable, path in frontier:
                yield from update_state(
                    total + sizes[index], removable, (path, index, 1)
                )
            while max_heap:
                removable, path = states[total := -heapq.heappop(max_heap)]
                for pos in range(
                    bisect_right(prefix_sums, over_budget[total]),
                    bisect_right(prefix_sums, removable - 1) + bool(removable),
                ):
                    yield from update_state(
                        total - sizes[selected_indices[pos]],
                        min(removable, prefix_sums[pos]) - 1,
                        (path, selected_indices[pos], -1),
                    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _key() -> Column:
    return document_key().withField("source", F.col("source").cast("string"))
