"""Infer candidate relationships for a metric model from the joins in the query history.

Table aliases and column equality predicates are extracted with regular expressions. The SQL is not parsed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_IDENTIFIER_PATTERN = "[A-Z0-9_]++"
# Both patterns capture inside a lookahead so that matches can overlap, as in `a.x = b.y = c.z`.
_ALIAS_PATTERN = rf"(?<![A-Z0-9_])(?:FROM|JOIN)(?=\s++({_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN})\s++(?:AS\s++)?({_IDENTIFIER_PATTERN}))"
_EQUALITY_PATTERN = rf"(?<![A-Z0-9_])(?=({_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}\s*+=\s*+{_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}))"

_TABLE_PAIR_KEY = ["left_table", "right_table"]
_COLUMN_PAIR_KEY = ["left_table", "left_column", "right_table", "right_column"]


def extract_join_keys(queries: DataFrame) -> DataFrame:
    """Explode each query into one row per equi-join predicate, with the key that sorts first on the left."""
    cleaned_sql = F.regexp_replace(
        F.upper("query_text"), r"'[^']*+'|(?U:[\s&&[^\x00-\x7F]])", " "
    )
    candidates = queries.where(F.col("query_text").contains("=")).withColumn(
        "text", F.explode(F.array(cleaned_sql))
    )
    tables, aliases = (
        F.regexp_extract_all("text", F.lit(_ALIAS_PATTERN), group) for group in (1, 2)
    )
    with_aliases = candidates.select(
        "*",
        F.inline(F.array(F.struct(tables.alias("tables"), aliases.alias("aliases")))),
    )
    equalities = F.regexp_extract_all("text", F.lit(_EQUALITY_PATTERN), 1)
    predicates = with_aliases.where(F.size("aliases") > 1).withColumn(
        "equality", F.explode(equalities)
    )
    lhs_alias, lhs_column, rhs_alias, rhs_column = (
        F.split("equality", r"\W+")[i] for i in range(4)
    )

    def resolve_column(alias: Column, column: Column) -> Column:
        table = F.get("tables", (F.array_position("aliases", alias) - 1).cast("int"))
        return F.struct(table.alias("table"), column.alias("column"))

    operands = resolve_column(lhs_alias, lhs_column), resolve_column(
        rhs_alias, rhs_column
    )
    key_exprs = (
        operand[field]
        for operand in (F.least(*operands), F.greatest(*operands))
        for field in ("table", "column")
    )
    key_pairs = predicates.where(lhs_alias != rhs_alias).withColumns(
        dict(zip(_COLUMN_PAIR_KEY, key_exprs))
    )
    return key_pairs.select(*queries.columns, *_COLUMN_PAIR_KEY).dropna(
        subset=_TABLE_PAIR_KEY
    )


def infer_relationships(queries: DataFrame) -> DataFrame:
    """Count successful SELECTs and users per join key pair, and flag the most frequent join for each table pair."""
    is_successful_select = (F.col("query_type") == "SELECT") & (
        F.col("execution_status") == "SUCCESS"
    )
    per_user = extract_join_keys(queries.where(is_successful_select)).groupBy(
        *_COLUMN_PAIR_KEY, "user_name"
    )
    join_usage = (
        per_user.agg(
            F.count_distinct("query_id").alias("queries"),
            F.max("start_time").alias("last_used"),
        )
        .groupBy(*_COLUMN_PAIR_KEY)
        .agg(
            F.sum("queries").alias("query_count"),
            F.count("user_name").alias("user_count"),
            F.max("last_used").alias("last_used"),
        )
    )
    return join_usage.withColumn(
        "is_usual",
        F.col("query_count")
        == F.max("query_count").over(Window.partitionBy(*_TABLE_PAIR_KEY)),
    )
