"""Detect conflicts and coverage gaps in the teams' metric definitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.catalog.popularity import extract_table_reads
from tallyward.functions import json_values
from tallyward.functions.text import normalize_sql
from tallyward.operators.joins import lookup
from tallyward.sources.staged import parse_json_records

DEFINITION_SCHEMA = dict.fromkeys(
    ("team", "metric", "expression", "object_name"), json_values.string
)

_WHITESPACE_PATTERN = r"[ \t\n\r]+"


def read_definitions(lines: DataFrame) -> DataFrame:
    return parse_json_records(lines, "metric_definitions", DEFINITION_SCHEMA).select(
        *DEFINITION_SCHEMA
    )


def get_modelled_tables(lines: DataFrame) -> DataFrame:
    """Return the `object_name` of every table with at least one metric definition."""
    return (
        read_definitions(lines)
        .select(F.upper("object_name").alias("object_name"))
        .dropna()
        .distinct()
    )


def find_conflicting_definitions(definitions: DataFrame) -> DataFrame:
    """Return one row per formula for metrics with multiple formulas, ignoring case and whitespace."""
    formulas = (
        definitions.dropna(subset=["team", "metric", "expression"])
        .groupBy(
            F.trim(F.regexp_replace(F.lower("metric"), _WHITESPACE_PATTERN, " ")).alias(
                "metric_name"
            ),
            F.regexp_replace(F.lower("expression"), _WHITESPACE_PATTERN, "").alias(
                "formula"
            ),
        )
        .agg(
            F.count_distinct("team").alias("team_count"),
            F.min("team").alias("first_team"),
        )
    )
    conflicts = (
        formulas.groupBy("metric_name")
        .agg(F.count("*").alias("formula_count"))
        .where("formula_count > 1")
    )
    return lookup(formulas, conflicts, ["metric_name"], "inner").select(
        "metric_name", "formula", "formula_count", "team_count", "first_team"
    )


def compute_metric_coverage(
    accesses: DataFrame, modelled_tables: DataFrame
) -> DataFrame:
    """Compute the percentage of queried tables that have a metric definition, per database."""
    return (
        extract_table_reads(accesses)
        .select("object_name")
        .distinct()
        .join(
            modelled_tables.withColumn("is_modelled", F.lit(True)),
            "object_name",
            "left",
        )
        .groupBy(F.substring_index("object_name", ".", 1).alias("database_name"))
        .agg(
            F.count("*").alias("table_count"),
            F.count("is_modelled").alias("modelled_count"),
        )
        .withColumn(
            "coverage_pct", 100 * F.col("modelled_count") / F.col("table_count")
        )
    )


def find_uncovered_query_patterns(
    queries: DataFrame,
    accesses: DataFrame,
    modelled_tables: DataFrame,
    limit: int = 100,
) -> DataFrame:
    """Return the most frequent patterns of successful SELECTs that read a table without a metric definition."""
    uncovered_ids = (
        lookup(
            extract_table_reads(accesses), modelled_tables, ["object_name"], "left_anti"
        )
        .select("query_id")
        .distinct()
    )
    is_successful_select = (F.col("query_type") == "SELECT") & (
        F.col("execution_status") == "SUCCESS"
    )
    return (
        queries.where(is_successful_select & F.isnotnull("query_text"))
        .transform(lookup, uncovered_ids, ["query_id"], "left_semi")
        .groupBy(normalize_sql("query_text").alias("query_pattern"), "user_name")
        .agg(F.count_distinct("query_id").alias("queries"))
        .groupBy("query_pattern")
        .agg(
            F.sum("queries").alias("query_count"),
            F.count("user_name").alias("user_count"),
        )
        .orderBy(F.desc("query_count"), "query_pattern")
        .limit(limit)
    )
