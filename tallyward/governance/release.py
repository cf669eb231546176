"""Release a crosstab and its totals under join, projection and aggregation policies."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import money_sum
from tallyward.governance.sharing import PolicyViolation
from tallyward.operators.joins import lookup
from tallyward.operators.suppression import flag_releasable_cells
from tallyward.sources.stored import write_table
from tallyward.sources.workspace import materialize


@dataclass(frozen=True)
class JoinSpec:
    """A join from the protected table to `table`. `on` lists the join keys as (protected, joined) column pairs."""

    table: str
    on: Collection[tuple[str, str]]
    how: str = "inner"

    def __post_init__(self):
        object.__setattr__(self, "on", frozenset(self.on))


@dataclass(frozen=True)
class CrosstabRequest:
    """A `rows` by `columns` crosstab that sums `measure` for each value of `per`. All four refer to column names."""

    measure: str
    rows: str
    columns: str
    per: Sequence[str]
    joins: Sequence[JoinSpec] = ()


@dataclass(frozen=True)
class ReleasePolicy:
    """An allowlist for queries on a protected table. Anything unlisted is rejected before any data is read.

    Joined tables must be unique on the join key. The privacy guarantee covers a single release: combining
    two releases of different shapes can reveal suppressed values.
    """

    entity: str
    min_entities: int
    dimensions: Collection[str]
    measures: Collection[str]
    joins: Collection[JoinSpec] = ()

    def check(self, request: CrosstabRequest) -> None:
        if disallowed := [join for join in request.joins if join not in self.joins]:
            raise PolicyViolation(f"the join policy does not allow {disallowed[0]}")
        group_cols = [*request.per, request.rows, request.columns]
        if disallowed := [
            name
            for name in group_cols
            if name not in self.dimensions or group_cols.count(name) > 1
        ]:
            raise PolicyViolation(f"a release may not be grouped by {disallowed}")
        if request.measure not in self.measures:
            raise PolicyViolation(f"a release may not return {request.measure!r}")

    def totals(
        self,
        protected: DataFrame,
        lookup_tables: Mapping[str, DataFrame],
        request: CrosstabRequest,
    ) -> DataFrame:
        """Return every non-empty group at all four grains, with `too_few`, `released` and `total_<measure>`.

        Rolled-up dimensions and suppressed totals are null. Groups with too few entities are suppressed, and
        complementary suppression prevents their totals from being recovered by subtraction.
        """
        self.check(request)
        group_cols = [*request.per, request.rows, request.columns]
        total_col = f"total_{request.measure}"
        keys = {self.entity, *(left for join in request.joins for left, _ in join.on)}
        base_grain = sorted({*keys, *group_cols} & set(protected.columns))
        df = protected.groupBy(*base_grain).agg(F.sum(request.measure).alias(total_col))
        for join in request.joins:
            lookup_cols = [
                name
                for name in group_cols
                if name in lookup_tables[join.table].columns and name not in df.columns
            ]
            lookup_df = lookup_tables[join.table].select(
                *(F.col(right).alias(left) for left, right in join.on), *lookup_cols
            )
            df = lookup(df, lookup_df, [left for left, _ in join.on], "inner")

        grouping_sets = [
            [*request.per, *grain]
            for grain in (group_cols[-2:], [request.rows], [request.columns], [])
        ]
        cells = df.groupingSets(grouping_sets, *group_cols).agg(
            F.grouping_id().alias("grain"),
            F.count_distinct(self.entity).alias("entities"),
            money_sum(total_col).alias(total_col),
        )
        cells = cells.withColumn("too_few", F.col("entities") < self.min_entities)
        flagged = flag_releasable_cells(
            cells, request.per, request.rows, request.columns
        )
        return flagged.select(
            *group_cols,
            "too_few",
            "released",
            F.when(F.col("released"), F.col(total_col)).alias(total_col),
        )

    def release(
        self,
        protected: DataFrame,
        lookup_tables: Mapping[str, DataFrame],
        request: CrosstabRequest,
        path: str,
    ) -> DataFrame:
        """Overwrite the consumer's table at `path` with the released rows, and return `totals` for the data steward."""
        totals = materialize(self.totals(protected, lookup_tables, request))
        write_table(totals.where("released").drop("too_few", "released"), path)
        return totals
