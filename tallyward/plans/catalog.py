"""Catalog plans: lineage, popularity, metric coverage and descriptions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.catalog import (
    definitions,
    dependencies,
    descriptions,
    lineage,
    popularity,
    relationships,
)
from tallyward.operators.inference import BatchModel
from tallyward.plans.defaults import TODAY
from tallyward.plans.sql_parts import (
    QUERIES,
    SENSITIVE_COLUMNS,
    TABLE_READS,
    csv_lines,
    json_lines,
)
from tallyward.sources.tables import read_table, read_tables

_LOGGED_EDGES_SQL = """
    SELECT upper(unnest(entry.source_columns)) AS source,
           upper(entry.object_name || '.' || entry.column_name) AS target
    FROM (SELECT unnest(objects_modified) AS entry FROM access_history)"""

_HAS_METRIC_SQL = f"""
    EXISTS (FROM {json_lines("metric_definitions")} WHERE upper(j ->> 'object_name') = object_name)"""

_PATHS_CTE = """
    paths(source, target, depth) USING KEY (source, target) AS (
        SELECT DISTINCT source, source, 0 FROM edges
        UNION ALL
        SELECT DISTINCT p.source, e.target, depth + 1 FROM paths p JOIN edges e ON e.source = p.target
        WHERE e.target IS NOT NULL
          AND NOT EXISTS (FROM recurring.paths r WHERE r.source = p.source AND r.target = e.target))"""


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitive column lineage from the access log and external systems."""
    return lineage.compute_transitive_lineage(
        *read_tables(spark, data_dir, "access_history", "stage_lines")
    )


COLUMN_LINEAGE_SQL = f"""
    WITH RECURSIVE edges AS (FROM (
        {_LOGGED_EDGES_SQL}
        UNION SELECT upper(source), upper(target) FROM {csv_lines("lineage", "source", "target")})), {_PATHS_CTE}
    SELECT source AS source_column, target AS target_column, depth FROM paths WHERE depth > 0"""


def sensitive_columns_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are derived from personal data but not tagged as sensitive."""
    accesses, lines = read_tables(spark, data_dir, "access_history", "stage_lines")
    return lineage.find_untagged_descendants(
        accesses, lineage.read_tagged_columns(lines)
    )


SENSITIVE_COLUMNS_DOWNSTREAM_SQL = f"""
    WITH RECURSIVE edges AS (SELECT DISTINCT * FROM ({_LOGGED_EDGES_SQL})), {_PATHS_CTE},
    tagged AS (SELECT object_name || '.' || column_name AS name FROM {SENSITIVE_COLUMNS})
    SELECT target AS target_column, depth, source AS nearest_source
    FROM paths JOIN tagged ON source = name ANTI JOIN tagged t ON target = t.name
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY depth, source) = 1"""


def asset_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tables by the number of queries that read them, including user count and last read time."""
    return popularity.rank_by_popularity(read_table(spark, data_dir, "access_history"))


ASSET_POPULARITY_SQL = f"""
    SELECT object_name, count(*) AS query_count, count(DISTINCT user_name) AS user_count,
           max(query_start_time) AS last_read, dense_rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
    FROM {TABLE_READS} GROUP BY 1"""


def asset_weekly_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users over a trailing 7-day window for each table and day."""
    return popularity.estimate_rolling_users(
        read_table(spark, data_dir, "access_history")
    )


# Exact distinct counts for comparison with the estimates.
EXACT_WEEKLY_USERS_SQL = f"""
    WITH days AS (
        SELECT DISTINCT object_name, query_start_time::DATE AS read_date, user_name
        FROM {TABLE_READS} WHERE user_name IS NOT NULL)
    SELECT object_name, d.read_date, count(DISTINCT w.user_name) AS weekly_users
    FROM days d JOIN days w USING (object_name) WHERE d.read_date - w.read_date BETWEEN 0 AND 6 GROUP BY 1, 2"""


def rank_assets(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("MART", "INVOICES", "PAYMENTS"),
    today: date = TODAY,
) -> DataFrame:
    """Rank each role's readable tables for a catalog search by relevance, authority, usage and freshness."""
    grants, accesses, lines = read_tables(
        spark, data_dir, "role_grants", "access_history", "stage_lines"
    )
    return popularity.rank_for_search(
        grants, accesses, definitions.get_modelled_tables(lines), keywords, today
    )


# Input signals for the search ranking.
ASSET_SIGNALS_SQL = f"""
    SELECT role_name, object_name,
           len([w FOR w IN ['MART', 'INVOICES', 'PAYMENTS'] IF contains(object_name, w)])::INT AS relevance,
           {_HAS_METRIC_SQL} AS is_modelled, coalesce(query_count, 0) AS query_count, last_read
    FROM (SELECT DISTINCT grantee_name AS role_name, upper(object_name) AS object_name FROM role_grants
          WHERE granted_to = 'ROLE' AND privilege = 'SELECT' AND granted_on = 'TABLE')
    LEFT JOIN ({ASSET_POPULARITY_SQL}) USING (object_name) WHERE object_name IS NOT NULL"""


def definition_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics with conflicting definitions, listing each formula and the teams that use it."""
    return definitions.find_conflicting_definitions(
        definitions.read_definitions(read_table(spark, data_dir, "stage_lines"))
    )


DEFINITION_CONFLICTS_SQL = rf"""
    SELECT metric_name, formula, count(*) OVER (PARTITION BY metric_name) AS formula_count,
           count(DISTINCT team) AS team_count, min(team) AS first_team
    FROM (SELECT trim(regexp_replace(lower(j ->> 'metric'), '[ \t\n\r]+', ' ', 'g'), ' ') AS metric_name,
                 regexp_replace(lower(j ->> 'expression'), '[ \t\n\r]', '', 'g') AS formula,
                 j ->> 'team' AS team
          FROM {json_lines("metric_definitions")}
          WHERE json_type(j, ['$.team', '$.metric', '$.expression']) = ['VARCHAR', 'VARCHAR', 'VARCHAR'])
    GROUP BY 1, 2 QUALIFY formula_count > 1"""


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of queried tables in each database that have a metric definition."""
    accesses, lines = read_tables(spark, data_dir, "access_history", "stage_lines")
    return definitions.compute_metric_coverage(
        accesses, definitions.get_modelled_tables(lines)
    )


MODEL_COVERAGE_SQL = f"""
    SELECT split_part(object_name, '.', 1) AS database_name, count(*) AS table_count,
           count(*) FILTER (is_modelled) AS modelled_count, 100 * modelled_count / table_count AS coverage_pct
    FROM (SELECT DISTINCT object_name, {_HAS_METRIC_SQL} AS is_modelled FROM {TABLE_READS}) GROUP BY 1"""


def frequent_query_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 query patterns on tables without a metric, as candidates for new metrics and filters."""
    queries, accesses, lines = read_tables(
        spark, data_dir, "query_history", "access_history", "stage_lines"
    )
    return definitions.find_uncovered_query_patterns(
        queries, accesses, definitions.get_modelled_tables(lines)
    )


FREQUENT_QUERY_PATTERNS_SQL = rf"""
    SELECT trim(regexp_replace(regexp_replace(regexp_replace(lower(query_text),
               $$'([^']|'')*'$$, '?', 'g'), '\b[0-9]+\b', '?', 'g'), '[\s\v]+', ' ', 'g'), ' ')
               AS query_pattern,
           count(*) AS query_count, count(DISTINCT user_name) AS user_count
    FROM {QUERIES}
    WHERE query_type = 'SELECT' AND execution_status = 'SUCCESS' AND query_text IS NOT NULL
      AND query_id IN (SELECT query_id FROM {TABLE_READS} WHERE NOT {_HAS_METRIC_SQL})
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100"""


def catalog_descriptions(
    spark: SparkSession, data_dir: str, rewrite_model: BatchModel | None = None
) -> DataFrame:
    """Describe each table and column from its tags, lineage and usage, optionally rewording with `rewrite_model`."""
    accesses, queries, lines = read_tables(
        spark, data_dir, "access_history", "query_history", "stage_lines"
    )
    return descriptions.describe_assets(accesses, queries, lines, rewrite_model)


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cycles in role grants and column lineage, and assign each role and column a topological layer.

    Layers are computed after collapsing each cycle into a single node.
    """
    grants, accesses, lines = read_tables(
        spark, data_dir, "role_grants", "access_history", "stage_lines"
    )
    graphs = {
        "ROLE": dependencies.build_role_edges(grants),
        "LINEAGE": lineage.build_lineage_edges(accesses, lines),
    }
    return dependencies.find_cycles_and_layers(graphs)


def _cycles_sql(graph_name: str, edges_sql: str) -> str:
    return f"""(
    WITH RECURSIVE edges AS (SELECT DISTINCT * FROM ({edges_sql}) WHERE source IS NOT NULL AND target IS NOT NULL),
    {_PATHS_CTE},
    mutual AS (
        SELECT p.source AS node, p.target AS other
        FROM paths p JOIN paths q ON (q.target, q.source) = (p.source, p.target)
        UNION SELECT target, target FROM edges),
    members AS (SELECT node, min(other) AS name, count(*) AS size FROM mutual GROUP BY 1),
    links AS (
        SELECT DISTINCT s.name AS above, t.name AS below
        FROM edges JOIN members s ON s.node = source JOIN members t ON t.node = target WHERE s.name <> t.name),
    chains(name, length) AS (
        SELECT name, 0 FROM members UNION SELECT below, length + 1 FROM chains JOIN links ON above = name)
    SELECT '{graph_name}' AS graph_name, node AS node_name, name AS group_name, size AS group_size,
           size > 1 OR node IN (SELECT source FROM edges WHERE source = target) AS in_cycle, layer
    FROM members JOIN (SELECT name, max(length) AS layer FROM chains GROUP BY 1) USING (name))"""


_ROLE_EDGES_SQL = "SELECT grantee_name AS source, granted_role AS target FROM role_grants WHERE granted_to = 'ROLE'"
_COLUMN_EDGES_SQL = f"""
    {_LOGGED_EDGES_SQL} UNION SELECT upper(source), upper(target) FROM {csv_lines("lineage", "source", "target")}"""

DEPENDENCY_CYCLES_SQL = f"{_cycles_sql('ROLE', _ROLE_EDGES_SQL)} UNION ALL {_cycles_sql('LINEAGE', _COLUMN_EDGES_SQL)}"


def model_relationships_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer draft metric model relationships: joined tables, join keys and the most common join per table pair."""
    return relationships.infer_relationships(
        read_table(spark, data_dir, "query_history")
    )


# Extracts joins token by token rather than by pattern matching. A token is a dotted identifier or any other
# single non-whitespace character.
MODEL_RELATIONSHIPS_FROM_SQL_SQL = rf"""
    WITH statements AS (
        SELECT query_id, user_name, start_time,
               regexp_extract_all(regexp_replace(upper(query_text), $$'[^']*'$$, ' ', 'g'), '\w+(\.\w+)*|\S') AS words
        FROM {QUERIES} WHERE query_type = 'SELECT' AND execution_status = 'SUCCESS'),
    phrases AS (SELECT * EXCLUDE (words), unnest([words[i:i + 3] FOR i IN range(1, len(words))]) AS w FROM statements),
    aliases AS (
        SELECT query_id, name, arg_min(words[i + 1], i) AS table_name
        FROM (SELECT *, words[i + if(words[i + 2] = 'AS', 3, 2)] AS name
              FROM (SELECT *, unnest([i FOR i IN range(1, len(words)) IF words[i] IN ('FROM', 'JOIN')]) AS i
                    FROM statements))
        WHERE regexp_full_match(words[i + 1], '\w+\.\w+\.\w+') GROUP BY 1, 2),
    pairs AS (
        SELECT e.*, list_sort([[a.table_name, x[-1]], [b.table_name, y[2]]]) AS sides
        FROM (SELECT *, string_split(w[1], '.') AS x, string_split(w[3], '.') AS y FROM phrases WHERE w[2] = '=') e
        JOIN aliases a ON a.query_id = e.query_id AND a.name = x[-2]
        JOIN aliases b ON b.query_id = e.query_id AND b.name = y[1]
        WHERE a.name <> b.name AND len(y) > 1)
    SELECT *, query_count = max(query_count) OVER (PARTITION BY left_table, right_table) AS is_usual
    FROM (SELECT sides[1][1] AS left_table, sides[1][2] AS left_column, sides[2][1] AS right_table,
                 sides[2][2] AS right_column, count(DISTINCT query_id) AS query_count,
                 count(DISTINCT user_name) AS user_count, max(start_time) AS last_used
          FROM pairs GROUP BY ALL)"""
