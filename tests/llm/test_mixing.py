import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import plans
from tallyward.llm.mixing import (
    apply_mix,
    fit_budget,
    named_weights,
    solve_bounded_knapsack,
    plan_mix,
    round_robin_weights,
)
from tests.llm.corpora import create_documents_df
from tests.support import sort_rows, read_input_rows, collect_sorted_rows


def reference_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        shares = {
            name: (budget - sum(capped.values()))
            * weights[name]
            / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        if not (
            over_cap := {
                name: max_epochs * sizes[name]
                for name in uncapped
                if shares[name] > max_epochs * sizes[name]
            }
        ):
            return capped | shares
        capped |= over_cap


def test_mix_matches_reference_on_edge_case_documents(documents, rows, as_if_large):
    word_counts = [len((row.text or "").encode().split()) for row in rows]
    sizes = Counter()
    for row, count in zip(rows, word_counts):
        sizes[row.source] += count
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)),
            itertools.cycle([5, 2, 1]),
        )
    )
    targets = reference_mixing_targets(sizes, weights, 0.12 * sum(word_counts), 2)

    plan_df = plan_mix(
        documents, round_robin_weights([5, 2, 1]), budget_share=0.12, max_epochs=2
    )
    plan_rows = collect_sorted_rows(plan_df.drop("document"))
    assert sort_rows(row[:3] for row in plan_rows) == sort_rows(
        (row.doc_id, row.source, n) for row, n in zip(rows, word_counts)
    )
    docs_by_source = defaultdict(list)
    for _, source, size, source_size, target, copies in plan_rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        docs_by_source[source].append((size, copies))
    for source, source_docs in docs_by_source.items():
        epochs, subset_sums = round(targets[source]) // sizes[source], {0}
        for size, _ in source_docs:
            subset_sums |= {total + size for total in subset_sums}
        min_error = min(
            abs(epochs * sizes[source] + total - targets[source])
            for total in subset_sums
        )
        assert (
            abs(sum(size * copies for size, copies in source_docs) - targets[source])
            <= min_error + 1
        )
        assert {copies for _, copies in source_docs} <= {epochs, min(epochs + 1, 2)}

    mixed_table = apply_mix(documents, plan_df).toArrow()
    assert collect_sorted_rows(mixed_table, "doc_id") == sort_rows(
        row[:1] for row in plan_rows for _ in range(row[-1])
    )
    assert set(collect_sorted_rows(mixed_table)) <= set(collect_sorted_rows(documents))


def test_sampling_equal_size_documents_depends_on_seed_not_partitioning(spark):
    rows = [(n, "a b c", "en", "web") for n in range(60)] + [
        (60, "d", "en", "unwanted"),
        (61, "", "en", "blank"),
    ]
    documents = create_documents_df(spark, rows)
    weight_fn = named_weights({"web": 1, "blank": 1})

    def sample_doc_ids(num_partitions: int, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            plan_mix(
                documents.repartition(num_partitions), weight_fn, 0.5, seed=seed
            ).where("copies > 0"),
            "doc_id",
        )

    baseline = sample_doc_ids(1, seed=0)
    assert (
        len(baseline) == 30
        and max(baseline) < (60,)
        and baseline == sample_doc_ids(7, seed=0) != sample_doc_ids(7, seed=1)
    )


def test_mixing_handles_empty_input(no_documents):
    assert apply_mix(
        no_documents, plan_mix(no_documents, round_robin_weights([1]))
    ).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_knapsack_finds_total_closest_to_budget(available, budget):
    sizes, counts = np.array(list(available.items())).T
    totals = [
        sizes @ choice
        for choice in itertools.product(*(range(count + 1) for count in counts))
    ]
    selected_counts = solve_bounded_knapsack(sizes, counts, budget)
    assert (selected_counts <= counts).all() and sizes @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.integers(0, 30) | st.integers(1, 90_000),
        st.integers(1, 4),
        min_size=1,
        max_size=5,
    ),
    st.floats(0, 1),
    st.integers(0, 9),
)
def test_fit_budget_finds_closest_total_for_long_documents_with_any_seed(
    available, budget_share, seed
):
    sizes, counts = np.array(list(available.items())).T
    budget = int(budget_share * (sizes @ counts))
    totals = [
        sizes @ choice
        for choice in itertools.product(*(range(count + 1) for count in counts))
    ]
    selected_counts = fit_budget(sizes, counts, budget, np.random.default_rng(seed))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert sizes @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


@pytest.mark.parametrize(
    ("available", "budget", "nearest"),
    [
        ({40_000: 1, 50_000: 1, 60_000: 1}, 90_000, 90_000),
        ({49_999: 10**6, 60_000: 10**6}, 5 * 10**10 + 1, 5 * 10**10 + 1),
        (
            {1: 1, 2048: 10**9, 4096: 10**9, 61_440: 3},
            2048 * 10**9 + 700,
            2048 * 10**9 + 1,
        ),
    ],
)
def test_fit_budget_handles_hard_to_reach_and_infeasible_budgets(
    available, budget, nearest
):
    sizes, counts = np.array(list(available.items())).T
    assert {
        sizes @ fit_budget(sizes, counts, budget, np.random.default_rng(seed))
        for seed in range(4)
    } == {nearest}


def test_source_mixing_plan_meets_every_target(spark, data_root):
    data_dir = data_root / "sf0.1"
    sizes = Counter()
    sampled_sizes = Counter()
    for row in read_input_rows(data_dir, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    weights = dict(zip(sorted(sizes), itertools.cycle([5, 2, 1])))
    for source, size, sampled_words in collect_sorted_rows(
        plans.source_mixing(spark, str(data_dir)), "source", "size", "taken"
    ):
        assert sampled_words in (0, size, 2 * size)
        sampled_sizes[source] += sampled_words
    assert sampled_sizes == pytest.approx(
        reference_mixing_targets(sizes, weights, 1.5 * sizes.total(), 2), abs=0.501
    )


def test_fit_budget_meets_large_budget_exactly_without_length_bias():
    sizes = np.arange(1, 20_001)
    counts = np.maximum(10**12 // sizes**3, 1)
    budget = int(sizes @ counts) * 3 // 10
    selected_counts = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert (
        sizes @ selected_counts == budget
        and ((0 <= selected_counts) & (selected_counts <= counts)).all()
    )
    for size_range in (slice(100), slice(10_000, None)):
        assert selected_counts[size_range].sum() / counts[
            size_range
        ].sum() == pytest.approx(0.3, abs=0.02)
