"""Column lineage. Columns are named DATABASE.SCHEMA.TABLE.COLUMN, in upper case."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.graph import find_nearest_origins, find_shortest_paths
from tallyward.sources.staged import parse_csv_records


def extract_logged_edges(accesses: DataFrame) -> DataFrame:
    """Extract `(source, target)` column lineage edges from the writes in the access log."""
    writes = accesses.select(F.inline("objects_modified")).withColumn(
        "source", F.explode("source_columns")
    )
    return writes.select(
        F.upper("source").alias("source"),
        F.upper(_qualified_column_name()).alias("target"),
    ).dropna()


def read_external_edges(lines: DataFrame) -> DataFrame:
    """Read the `(source, target)` lineage edges reported by external systems."""
    records = parse_csv_records(lines, "lineage", ["source", "target"])
    return records.select(
        F.upper("source").alias("source"), F.upper("target").alias("target")
    ).dropna()


def column_tags(lines: DataFrame) -> DataFrame:
    """Return the distinct `(object_name, column_name, tag)` rows."""
    records = parse_csv_records(
        lines, "column_tags", ["object_name", "column_name", "tag"]
    )
    normalized_names = (
        F.upper(name).alias(name) for name in ("object_name", "column_name")
    )
    return records.select(*normalized_names, "tag").dropna().distinct()


def read_tagged_columns(lines: DataFrame, tag: str = "PII") -> DataFrame:
    return column_tags(lines).where(F.col("tag") == tag).drop("tag")


def build_lineage_edges(accesses: DataFrame, lines: DataFrame) -> DataFrame:
    return extract_logged_edges(accesses).unionByName(read_external_edges(lines))


def compute_transitive_lineage(accesses: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair each column with all of its downstream columns across systems, with the shortest path length."""
    return find_shortest_paths(build_lineage_edges(accesses, lines)).toDF(
        "source_column", "target_column", "depth"
    )


def find_untagged_descendants(
    accesses: DataFrame, tagged_columns: DataFrame
) -> DataFrame:
    """Find columns downstream of a tagged column that lack its tag, with the nearest tagged source."""
    origins = tagged_columns.select(_qualified_column_name().alias("node"))
    return find_nearest_origins(extract_logged_edges(accesses), origins).toDF(
        "target_column", "depth", "nearest_source"
    )


def _qualified_column_name() -> Column:
    return F.concat("object_name", F.lit("."), "column_name")
