"""A semantic layer that defines dimensions, metrics and filters in one place.

Callers select them by name or synonym, and the model translates the request into a plain `groupBy().agg()`.
Definitions are Spark SQL expressions evaluated against the caller's DataFrame.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import case_when
from tallyward.functions.numbers import ratio
from tallyward.sources.tables import create_small_df


class UnknownNameError(ValueError):
    """Raised when a request names a dimension, metric or filter that the model does not expose."""


@dataclass(frozen=True)
class Dimension:
    """An attribute to group by. `values` declares its full value set, if it has one."""

    name: str
    synonyms: Sequence[str] = ()
    expression: str | None = None
    values: Sequence[str] = ()

    def column(self) -> Column:
        return F.expr(self.expression or self.name)


@dataclass(frozen=True)
class Total:
    """The sum of an expression. Private totals can be used in ratios but cannot be queried directly."""

    name: str
    expression: str
    data_type: str
    synonyms: Sequence[str] = ()
    private: bool = False

    def column(self) -> Column:
        return F.sum(F.expr(self.expression)).cast(self.data_type)


@dataclass(frozen=True)
class Ratio:
    """The ratio of two totals, scaled by `times`. Computed after aggregation, so it is correct at any grain."""

    name: str
    numerator: Total
    denominator: Total
    places: int
    times: int = 1
    synonyms: Sequence[str] = ()
    private: bool = False

    def column(self) -> Column:
        return ratio(
            self.numerator.column(), self.denominator.column(), self.places, self.times
        )


@dataclass(frozen=True)
class NamedFilter:
    """A reusable filter condition. If `limits_dates` is set, it overrides the model's default period."""

    name: str
    condition: str
    limits_dates: bool = False
    synonyms: Sequence[str] = ()


@dataclass(frozen=True)
class MetricModel:
    """A metric model with case-insensitive names. `default_period` names the date filter used if a request has none."""

    dimensions: Sequence[Dimension]
    metrics: Sequence[Total | Ratio]
    filters: Sequence[NamedFilter] = ()
    default_period: str | None = None

    def dimension(self, name: str) -> Dimension:
        return _find("dimension", name, self.dimensions)

    def metric(self, name: str) -> Total | Ratio:
        return _find("metric", name, self.public_metrics())

    def public_metrics(self) -> list[Total | Ratio]:
        return [metric for metric in self.metrics if not metric.private]

    def condition(self, filters: Iterable[str]) -> Column:
        """Combine the named filters with AND, adding the default period if none of them is a date filter."""
        selected = [_find("filter", name, self.filters) for name in filters]
        if self.default_period and not any(
            named_filter.limits_dates for named_filter in selected
        ):
            selected.append(_find("filter", self.default_period, self.filters))
        return reduce(
            and_,
            (F.expr(named_filter.condition) for named_filter in selected),
            F.lit(True),
        )

    def group_columns(self, dimensions: Iterable[str]) -> list[Column]:
        return [
            dimension.column().alias(dimension.name)
            for dimension in map(self.dimension, dimensions)
        ]

    def metric_columns(self, metrics: Iterable[str]) -> list[Column]:
        return [
            metric.column().alias(metric.name) for metric in map(self.metric, metrics)
        ]

    def query(
        self,
        df: DataFrame,
        dimensions: Sequence[str],
        metrics: Sequence[str],
        filters: Sequence[str] = (),
    ) -> DataFrame:
        """Compute the metrics grouped by the dimensions, returning a single row if there are no dimensions."""
        grouped = df.where(self.condition(filters)).groupBy(
            *self.group_columns(dimensions)
        )
        return grouped.agg(*self.metric_columns(metrics))

    def query_grains(
        self,
        df: DataFrame,
        grains: Mapping[str, Sequence[str]],
        metrics: Sequence[str],
        filters: Sequence[str] = (),
    ) -> DataFrame:
        """Compute the metrics at several named grains in one pass. Dimensions outside a row's grain are null."""
        dims_by_grain = {
            grain: {self.dimension(name).name for name in names}
            for grain, names in grains.items()
        }
        all_dims = [
            self.dimension(name).name for names in grains.values() for name in names
        ]
        distinct_dims = [
            name for i, name in enumerate(all_dims) if name not in all_dims[i + 1 :]
        ]
        if not distinct_dims:
            labels = F.explode(F.lit(list(grains))).alias("grain")
            return self.query(df, [], metrics, filters).select(labels, "*")

        grouping_sets, labels = {}, {}
        for grain, names in dims_by_grain.items():
            grouping_id = sum(
                1 << bit
                for bit, name in enumerate(reversed(distinct_dims))
                if name not in names
            )
            grouping_sets[grouping_id] = [
                name for name in distinct_dims if name in names
            ]
            labels.setdefault(grouping_id, []).append(grain)
        totals = (
            df.where(self.condition(filters))
            .withColumns(
                {name: self.dimension(name).column() for name in distinct_dims}
            )
            .groupingSets(list(grouping_sets.values()), *distinct_dims)
            .agg(F.grouping_id().alias("_set"), *self.metric_columns(metrics))
        )
        grain = F.explode(
            case_when(
                "_set",
                {grouping_id: F.lit(names) for grouping_id, names in labels.items()},
            )
        )
        return totals.select(grain.alias("grain"), "*").drop("_set")

    def query_requests(
        self,
        df: DataFrame,
        requests: Mapping[str, Sequence[str]],
        dimensions: Sequence[str],
        metrics: Sequence[str],
    ) -> DataFrame:
        """Compute the metrics for several named filter sets in one pass."""
        conditions = {
            name: self.condition(filters) for name, filters in requests.items()
        }
        matched_requests = F.array(
            *(F.when(condition, name) for name, condition in conditions.items())
        )
        tagged = df.where(reduce(or_, conditions.values())).withColumn(
            "request_name", F.explode(matched_requests)
        )
        grouped = tagged.dropna(subset="request_name").groupBy(
            "request_name", *self.group_columns(dimensions)
        )
        return grouped.agg(*self.metric_columns(metrics))

    def profile(self, df: DataFrame) -> DataFrame:
        """Count rows per value of each enumerated dimension and flag undeclared values."""
        enumerated = [dimension for dimension in self.dimensions if dimension.values]
        names = [dimension.name for dimension in enumerated]
        combinations = df.groupBy(*self.group_columns(names)).agg(
            F.count("*").alias("fact_rows")
        )
        observed = combinations.unpivot(
            "fact_rows", names, "dimension_name", "dimension_value"
        )
        declared = create_small_df(
            df.sparkSession,
            [
                (dimension.name, value, 0, True)
                for dimension in enumerated
                for value in dimension.values
            ],
            "dimension_name string, dimension_value string, fact_rows bigint, is_declared boolean",
        )
        return (
            observed.withColumn("is_declared", F.lit(False))
            .unionByName(declared)
            .groupBy("dimension_name", "dimension_value")
            .agg(
                F.sum("fact_rows").alias("fact_rows"),
                F.bool_or("is_declared").alias("is_declared"),
            )
        )


def _find(kind: str, name: str, candidates: Sequence):
    for candidate in candidates:
        if name.casefold() in (
            alias.casefold() for alias in (candidate.name, *candidate.synonyms)
        ):
            return candidate
    raise UnknownNameError(
        f"no {kind} is called {name!r}; choose from {[candidate.name for candidate in candidates]}"
    )
