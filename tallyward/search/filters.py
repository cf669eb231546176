"""Search with per-request attribute filters.

A filter is JSON: `{"@eq": {attribute: text}}`, `{"@contains": {array attribute: text}}`, or `@and` or
`@or` over a non-empty list of filters. Evaluating every filter on every document would be a cross join.
Instead, documents are grouped into equivalence classes by the predicates they satisfy. Each filter is
evaluated once per candidate class, and the matching classes become the search scopes. Filters have no
negation, so every document in a matching class matches, regardless of any other predicates it satisfies.
"""

import json
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import distinct_non_null
from tallyward.operators.joins import lookup, salted_join
from tallyward.search.access import with_first_account, append_denied_requests
from tallyward.search.index import SearchIndex
from tallyward.search.keywords import Bm25, merge_scopes
from tallyward.sources.workspace import materialize

# The four token types of the filter grammar. Spaces in the pattern match any JSON whitespace.
_STRING_PATTERN = r'"(?:[^"\\]|\\.)*+"'
_TOKEN_PATTERN = re.compile(
    (
        rf" (?:\{{ (?P<test>{_STRING_PATTERN}) : \{{ (?P<name>{_STRING_PATTERN}) : (?P<value>{_STRING_PATTERN}) \}} \}}"
        rf"|\{{ (?P<link>{_STRING_PATTERN}) : \[|(?P<end>\] \}})|(?P<comma>,)) "
    ).replace(" ", r"[ \t\n\r]*+")
)


class _ParsedFilter(NamedTuple):
    """A parsed filter. `steps` holds `attribute=text` predicates and `(operator, arity)` pairs in postfix order."""

    steps: tuple[str | tuple[str, int], ...]
    equalities: frozenset[str]
    entries: frozenset[str]
    needs_several_entries: bool

    def passes(self, satisfied_predicates: Collection[str]) -> bool:
        stack = []
        for step in self.steps:
            match step:
                case (logical_op, arity):
                    stack[-arity:] = [
                        (all if logical_op == "@and" else any)(stack[-arity:])
                    ]
                case predicate:
                    stack.append(predicate in satisfied_predicates)
        return stack[0]


@dataclass(frozen=True)
class FilterAttributes:
    """Allowlist of filterable scalar (`single`) and array (`lists`) attributes."""

    single: Sequence[str] = ("doc_type", "data_region")
    lists: Sequence[str] = ("authorized_ids",)

    def read(self, search_filter: str) -> _ParsedFilter | None:
        """Parse an arbitrarily nested filter, returning None if any part of it is invalid.

        Uses an explicit stack because a recursive JSON parser would limit the nesting depth.
        """
        allowed = {"@eq": self.single, "@contains": self.lists}
        predicates = {"@eq": set(), "@contains": set()}
        # Each frame holds an open logical operator and the number of array entries each of its operands needs.
        stack: list[tuple[str, list[int]]] = [("", [])]
        steps, position, expects_filter = [], 0, True
        while token := _TOKEN_PATTERN.match(search_filter, position):
            try:
                literals = token.group("test", "name", "value", "link")
                comparison_op, name, value, logical_op = (
                    literal and json.loads(literal) for literal in literals
                )
            except ValueError:
                return None
            if expects_filter and logical_op in ("@and", "@or"):
                stack.append((logical_op, []))
            elif expects_filter and name in allowed.get(comparison_op, ()):
                predicates[comparison_op].add(f"{name}={value}")
                steps.append(f"{name}={value}")
                stack[-1][1].append(int(comparison_op == "@contains"))
            elif (
                expects_filter
                or len(stack) == 1
                or not (token["end"] or token["comma"])
            ):
                return None
            elif token["end"]:
                closed_op, entry_counts = stack.pop()
                steps.append((closed_op, len(entry_counts)))
                stack[-1][1].append(
                    sum(entry_counts) if closed_op == "@and" else max(entry_counts)
                )
            position = token.end()
            expects_filter = bool(logical_op or token["comma"])
        if expects_filter or len(stack) > 1 or position < len(search_filter):
            return None
        [entry_counts] = stack[0][1]
        return _ParsedFilter(
            tuple(steps),
            frozenset(predicates["@eq"]),
            frozenset(predicates["@contains"]),
            entry_counts > 1,
        )


def search_filtered(
    index: SearchIndex,
    requests: DataFrame,
    attributes: FilterAttributes = FilterAttributes(),
    limit: int = 10,
    ranking: Bm25 = Bm25(),
) -> DataFrame:
    """Rank the documents that match each request's `search_filter`. Requests with an invalid filter are denied."""
    requests = requests.where(F.isnotnull("search_filter"))
    filters = materialize(
        _with_filter_conditions(requests.select("search_filter").distinct(), attributes)
    )
    classes = materialize(
        _build_equivalence_classes(index.documents, filters, attributes)
    )

    @F.pandas_udf("boolean")
    def matches_filter(filter_texts: pd.Series, scopes: pd.Series) -> pd.Series:
        parse_filter = cache(attributes.read)
        return pd.Series(
            [
                parse_filter(text).passes(json.loads(scope))
                for text, scope in zip(filter_texts, scopes)
            ]
        )

    filter_keys = filters.select(
        "search_filter",
        F.explode(F.concat("equalities", "entry_groups")).alias("reached_by"),
    )
    class_keys = classes.select(
        "scope", F.explode("reached_by").alias("reached_by")
    ).distinct()
    candidates = (
        salted_join(filter_keys, class_keys, ["reached_by"])
        .select("search_filter", "scope")
        .distinct()
    )
    # Sort by filter so that each filter is parsed once per batch rather than once per class.
    evaluated = candidates.sortWithinPartitions("search_filter").withColumn(
        "passes", matches_filter("search_filter", "scope")
    )
    matching_scopes = materialize(evaluated).where("passes").drop("passes")

    searches = lookup(requests, matching_scopes, ["search_filter"], "inner")
    members = index.documents.join(
        classes.select("scope", "doc_id").distinct(), "doc_id"
    )
    results = ranking.search_scopes(index, searches, limit, members)
    denied_requests = lookup(
        requests, filters.where(F.isnull("equalities")), ["search_filter"], "left_semi"
    )
    return append_denied_requests(merge_scopes(results, limit), denied_requests)


def search_securely(
    index: SearchIndex,
    requests: DataFrame,
    users: DataFrame,
    columns: Sequence[str] = (),
    attributes: FilterAttributes = FilterAttributes(),
    limit: int = 10,
) -> DataFrame:
    """Rank the documents that are accessible to the caller's first account and match the request's optional filter.

    Results include the requested index `columns`. A request with no account (checked first) or an invalid
    filter gets a single row with a `refusal` reason. The filter is validated in isolation before it is
    combined with the account predicate under `@and`, so it cannot widen access.
    """
    columns = [name for name in dict.fromkeys(columns) if name != "doc_id"]
    index.require(columns)

    @F.pandas_udf("boolean")
    def is_valid(filter_texts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                pd.isna(text) or attributes.read(text) is not None
                for text in filter_texts
            ],
            dtype=bool,
        )

    denial_reason = F.when(F.isnull("scope"), "NO_ACCOUNT").when(
        ~is_valid("search_filter"), "BAD_FILTER"
    )
    validated = materialize(
        with_first_account(requests, users, "search_filter").withColumn(
            "refusal", denial_reason
        )
    )
    acl_filter = F.to_json(
        F.struct(F.struct(F.col("scope").alias("authorized_ids")).alias("@contains"))
    )
    combined_filter = F.concat(
        F.lit('{"@and":['), F.concat_ws(",", acl_filter, "search_filter"), F.lit("]}")
    )
    searches = validated.where(F.isnull("refusal")).select(
        "request_id", "question", combined_filter.alias("search_filter")
    )
    attributes_with_acl = FilterAttributes(
        attributes.single, sorted({*attributes.lists, "authorized_ids"})
    )
    results = index.with_attributes(
        search_filtered(index, searches, attributes_with_acl, limit), *columns
    )
    denials = validated.dropna(subset="refusal").select(
        "request_id", F.lit(0).alias("result_rank"), "refusal"
    )
    return denials.unionByName(results, allowMissingColumns=True).select(
        *denials.columns, "doc_id", *columns, "score"
    )


def _with_filter_conditions(
    filters: DataFrame, attributes: FilterAttributes
) -> DataFrame:
    """Add each filter's `@eq` predicates and its `@contains` predicates, grouped for joint evaluation; null if invalid."""

    @F.pandas_udf("equalities array<array<string>>, entry_groups array<array<string>>")
    def extract_predicates(filter_texts: pd.Series) -> pd.DataFrame:
        def group_predicates(parsed: _ParsedFilter | None) -> tuple:
            if parsed is None:
                return None, None
            entries = sorted(parsed.entries)
            entry_groups = (
                [entries]
                if parsed.needs_several_entries
                else [[entry] for entry in entries]
            )
            return [[equality] for equality in sorted(parsed.equalities)], entry_groups

        return pd.DataFrame(
            [group_predicates(attributes.read(text)) for text in filter_texts],
            columns=["equalities", "entry_groups"],
        )

    return filters.withColumn("found", extract_predicates("search_filter")).select(
        "search_filter", "found.*"
    )


def _build_equivalence_classes(
    documents: DataFrame, filters: DataFrame, attributes: FilterAttributes
) -> DataFrame:
    """Return `(scope, doc_id, reached_by)`. `scope` is a JSON list of predicates; `reached_by` holds filter join keys.

    Every document belongs to the class defined by its scalar attributes. For each group of array entries
    it overlaps, it also belongs to the class defined by those attributes plus the overlapping entries.
    """

    def to_predicates(name: str, values: Column) -> Column:
        return F.transform(
            distinct_non_null(values), lambda value: F.concat(F.lit(f"{name}="), value)
        )

    def concat_arrays(arrays: list[Column]) -> Column:
        return F.concat(F.array().cast("array<string>"), *arrays)

    doc_predicates = documents.select(
        "doc_id",
        concat_arrays(
            [to_predicates(name, F.array(name)) for name in attributes.single]
        ).alias("equalities"),
        concat_arrays(
            [to_predicates(name, F.col(name)) for name in attributes.lists]
        ).alias("entries"),
    )
    scalar_classes = doc_predicates.select(
        F.to_json("equalities").alias("scope"),
        "doc_id",
        F.transform("equalities", lambda equality: F.array(equality)).alias(
            "reached_by"
        ),
    )
    groups = filters.select(F.explode("entry_groups").alias("group")).distinct()
    groups = groups.select(
        "group",
        F.xxhash64("group").alias("group_hash"),
        F.explode("group").alias("entry"),
    )
    array_classes = salted_join(
        doc_predicates.withColumn("entry", F.explode("entries")), groups, ["entry"]
    ).select(
        F.to_json(F.concat("equalities", F.array_intersect("group", "entries"))).alias(
            "scope"
        ),
        "doc_id",
        F.array("group").alias("reached_by"),
    )
    return scalar_classes.unionByName(array_classes)
