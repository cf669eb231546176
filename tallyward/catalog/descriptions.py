"""Generate table and column descriptions from metadata in the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.catalog.definitions import read_definitions
from tallyward.catalog.lineage import (
    column_tags,
    extract_logged_edges,
    read_external_edges,
)
from tallyward.functions.text import normalize_name
from tallyward.operators.inference import BatchModel, apply_model

_ASSET_KEY = ["object_name", "column_name"]

# One sentence template per relation type, formatted with the number of related items and the most frequent one.
_DESCRIPTION_TEMPLATES = {
    "column": "Known columns: %d, most used %s.",
    "tag": "Tags: %d, such as %s.",
    "source": "Sources: %d, chiefly %s.",
    "consumer": "Feeds: %d, chiefly %s.",
    "metric": 'Metrics defined on it: %d, such as "%s".',
    "reader": "Readers: %d, most often %s.",
    "role": "Roles that read it: %d, most often %s.",
}


def describe_assets(
    accesses: DataFrame,
    queries: DataFrame,
    lines: DataFrame,
    model: BatchModel | None = None,
) -> DataFrame:
    """Return one row per table (null `column_name`) and per column, with relation counts and a `description`.

    An optional `model`, such as an LLM, receives the asset name and description; its outputs are added as columns.
    """
    relations = (
        _extract_read_relations(accesses, queries)
        .union(_extract_lineage_relations(accesses, lines))
        .union(_extract_declared_relations(lines))
    )
    relation_counts = (
        relations.dropna(subset="object_name")
        .groupBy(*_ASSET_KEY, "relation", "related")
        .count()
    )

    agg_exprs, sentences = [], []
    for relation, template in _DESCRIPTION_TEMPLATES.items():
        is_match = (F.col("relation") == relation) & F.isnotnull("related")
        sort_key = F.when(is_match, F.struct(-F.col("count"), "related"))
        agg_exprs += [
            F.count_if(is_match).alias(f"{relation}_count"),
            F.min_by("related", sort_key).alias(relation),
        ]
        sentences.append(
            F.when(
                F.isnotnull(relation),
                F.format_string(template, f"{relation}_count", relation),
            )
        )
    intro = F.when(F.isnull("column_name"), F.format_string("Table %s.", "object_name"))
    intro = intro.otherwise(
        F.format_string("Column %s of %s.", "column_name", "object_name")
    )

    profiles = relation_counts.groupBy(*_ASSET_KEY).agg(*agg_exprs)
    descriptions = profiles.withColumn(
        "description", F.concat_ws(" ", intro, *sentences)
    ).drop(*_DESCRIPTION_TEMPLATES)
    return (
        apply_model(
            descriptions, descriptions.columns, [*_ASSET_KEY, "description"], model
        )
        if model
        else descriptions
    )


def _extract_read_relations(accesses: DataFrame, queries: DataFrame) -> DataFrame:
    """Extract each table's readers and accessed columns, and the roles used to read each table and column."""
    accessed_objects = accesses.select(
        "query_id", "user_name", F.inline("base_objects_accessed")
    ).distinct()
    reads = accessed_objects.join(
        queries.select("query_id", "role_name").distinct(), "query_id", "left"
    )
    columns_with_null = F.array_union(
        F.coalesce("column_names", F.array()), F.array(F.lit(None))
    )
    table = F.upper("object_name")
    column = F.upper("column_name")
    return _explode_relations(
        reads.withColumn("column_name", F.explode(columns_with_null)),
        (table, None, "reader", F.when(column.isNull(), F.col("user_name"))),
        (table, column, "role", F.col("role_name")),
        (table, None, "column", column),
    )


def _extract_lineage_relations(accesses: DataFrame, lines: DataFrame) -> DataFrame:
    """Extract the upstream sources and downstream consumers of each table and column."""
    source, target = F.col("source"), F.col("target")
    source_table, target_table = (
        F.regexp_replace(endpoint, r"\.[^.]*$", "") for endpoint in (source, target)
    )
    source_column, target_column = (
        F.substring_index(endpoint, ".", -1) for endpoint in (source, target)
    )
    return _explode_relations(
        extract_logged_edges(accesses)
        .unionByName(read_external_edges(lines))
        .where(source != target)
        .distinct(),
        (target_table, target_column, "source", source),
        (target_table, None, "source", F.nullif(source_table, target_table)),
        (target_table, None, "column", target_column),
        (source_table, source_column, "consumer", target),
        (source_table, None, "consumer", F.nullif(target_table, source_table)),
        (source_table, None, "column", source_column),
    )


def _extract_declared_relations(lines: DataFrame) -> DataFrame:
    """Extract the user-defined tags and metrics on tables and columns."""
    table = F.upper("object_name")
    column = F.col("column_name")
    tag = F.col("tag")
    tags = _explode_relations(
        column_tags(lines),
        (table, column, "tag", tag),
        (table, None, "tag", tag),
        (table, None, "column", column),
    )
    return tags.unionByName(
        _explode_relations(
            read_definitions(lines), (table, None, "metric", normalize_name("metric"))
        )
    )


def _explode_relations(df: DataFrame, *relation_specs: tuple) -> DataFrame:
    """Explode each row into one `(object_name, column_name, relation, related)` row per spec."""
    names = (*_ASSET_KEY, "relation", "related")
    fields = (
        [F.lit(value).cast("string").alias(name) for name, value in zip(names, spec)]
        for spec in relation_specs
    )
    return df.select(F.inline(F.array(*map(F.struct, fields))))
