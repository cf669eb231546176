"""Test that suppressed small groups cannot be derived from a release and that no cell is suppressed unnecessarily."""

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import groupby, product

import numpy as np
import pytest

from tallyward.governance.release import JoinSpec
from tallyward.governance.sharing import PolicyViolation
from tallyward.plans import governance
from tallyward.plans.governance import DAILY_SPEND, SPEND_POLICY
from tests.support import collect_sorted_rows, run_sql, stored, table


def assert_safe_and_minimal(rows: list[tuple]) -> int:
    """Assert that no small group can be derived and that every secondary suppression is necessary.

    Derivability is checked with linear algebra over the real numbers. Return the number of secondary
    suppressions, i.e. rows suppressed in addition to the small groups.
    """
    secondary_count = 0
    for _, day_rows in groupby(rows, key=lambda row: row[0]):
        _, verticals, channels, is_small, is_released, _ = map(list, zip(*day_rows))
        cells = list(zip(verticals, channels))
        inner_cells = [cell for cell in cells if None not in cell]
        agg_matrix = np.array(
            [
                [v in (None, a) and c in (None, b) for a, b in inner_cells]
                for v, c in cells
            ],
            float,
        )
        is_small, is_released = np.array(is_small), np.array(is_released)

        def discloses_small_group(mask: np.ndarray) -> bool:
            projection = (
                agg_matrix[is_small]
                @ np.linalg.pinv(agg_matrix[mask], rtol=1e-9)
                @ agg_matrix[mask]
            )
            return (
                np.isclose(projection, agg_matrix[is_small], atol=1e-6)
                .all(axis=1)
                .any()
            )

        assert not discloses_small_group(is_released)
        for suppressed_index in np.flatnonzero(~is_released & ~is_small):
            assert discloses_small_group(
                is_released | (np.arange(len(agg_matrix)) == suppressed_index)
            )
            secondary_count += 1
    return secondary_count


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_release_has_exact_totals_with_safe_and_minimal_suppression(
    spark, data_root, odd_dir, tmp_path, tables
):
    data_dir = odd_dir if tables == "odd" else str(data_root / tables)
    actual = collect_sorted_rows(
        governance.restricted_totals_release(spark, data_dir, output_dir=str(tmp_path))
    )
    expected = collect_sorted_rows(run_sql(data_dir, governance.DAILY_SPEND_GROUPS_SQL))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[5] for row in actual] == [
        sql_row[4] if row[4] else None for row, sql_row in zip(actual, expected)
    ]
    assert stored(spark, tmp_path / "released_totals") == [
        (*row[:3], row[5]) for row in actual if row[4]
    ]
    assert assert_safe_and_minimal(actual) > 0


def test_release_is_safe_and_independent_of_partitioning_for_sparse_and_dense_tables(
    spark,
):
    rng = random.Random(1)
    clients = [{"client_id": n, "vertical": "ABCD"[n // 3]} for n in range(12)]
    facts = [
        {
            "perf_date": date.fromordinal(738000 + day),
            "channel_name": channel,
            "client_id": 3 * vertical + n,
        }
        | {"spend": Decimal(rng.randint(-5, 5))}
        for day, vertical, channel in product(range(120), range(4), "wxyz")
        for n in range(rng.choices([0, 1, 3], [day % 4, 1, 1 + day // 15])[0])
    ]
    dimensions = {"dim_client": table(spark, "dim_client", clients)}
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            SPEND_POLICY.totals(
                table(spark, "fact_daily_performance", rows).repartition(n),
                dimensions,
                DAILY_SPEND,
            )
        )
        for n, rows in ((1, facts), (5, facts[::-1]))
    )
    assert (
        single_partition_rows == multi_partition_rows
        and assert_safe_and_minimal(single_partition_rows) > 100
    )


@pytest.mark.parametrize(
    "change",
    [
        {"joins": [JoinSpec("dim_client", [("campaign_id", "client_id")])]},
        {
            "joins": [
                JoinSpec(
                    "dim_client",
                    [("client_id", "client_id"), ("channel_name", "client_name")],
                )
            ]
        },
        {"joins": [JoinSpec("dim_client", [("client_id", "client_id")], "left_anti")]},
        {"joins": [JoinSpec("dim_client", [])]},
        {"joins": [JoinSpec("dim_campaign", [("client_id", "client_id")])]},
        {"rows": "client_id"},
        {"rows": "CLIENT_ID"},
        {"rows": "channel_name"},
        {"columns": "campaign_id"},
        {"per": ["perf_date", "perf_id"]},
        {"measure": "client_id"},
    ],
)
def test_policy_violations_are_rejected_before_reading_data(change):
    with pytest.raises(PolicyViolation):
        SPEND_POLICY.totals(None, {}, replace(DAILY_SPEND, **change))
