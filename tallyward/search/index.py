"""Keyword index stored as one row per document, with its attributes and term counts.

The index is partitioned by document rather than by term: a batch of searches touches most terms anyway,
common terms cause no partition skew, and a document update replaces exactly one row. A second
table stores precomputed ranking statistics, so they are not recomputed at query time.

For frequently updated documents or small query batches, see `term_index`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.text import term_counts
from tallyward.operators.joins import lookup
from tallyward.sources.stored import resolve_current_path, replace_folder
from tallyward.sources.workspace import new_temp_path

# Boundary value shared by all documents in an unpartitioned index.
GLOBAL_SCOPE = "all"


def build_index_entries(
    corpus: DataFrame, attributes: Sequence[str] = (), boundary: str | None = None
) -> DataFrame:
    """Build index rows from a corpus with `doc_id` and `content_text` columns."""
    if missing_columns := [name for name in attributes if name not in corpus.columns]:
        raise ValueError(f"attributes {missing_columns} are not columns of the corpus")
    entries = corpus.select(
        (F.col(boundary) if boundary else F.lit(GLOBAL_SCOPE)).alias("boundary"),
        "doc_id",
        *attributes,
        term_counts("content_text").alias("term_counts"),
    )
    doc_length = F.aggregate(
        "term_counts.term_count",
        F.lit(0).cast("bigint"),
        lambda acc, count: acc + count,
    )
    return entries.withColumn("doc_length", doc_length)


@dataclass(frozen=True)
class SearchIndex:
    """Indexed documents and their term statistics, computed independently for each `boundary` value."""

    documents: DataFrame
    statistics: DataFrame

    @classmethod
    def of(cls, entries: DataFrame) -> "SearchIndex":
        """Create an index, computing `doc_frequency` per term and `corpus_size` and `mean_length` per boundary."""
        corpus_stats = entries.groupBy("boundary").agg(
            F.count("*").alias("corpus_size"), F.avg("doc_length").alias("mean_length")
        )
        terms = entries.select("boundary", F.explode("term_counts.term").alias("term"))
        frequencies = terms.groupBy("boundary", "term").agg(
            F.count("*").alias("doc_frequency")
        )
        return cls(entries, lookup(frequencies, corpus_stats, ["boundary"]))

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        attributes: Sequence[str] = (),
        boundary: str | None = None,
        path: str | None = None,
    ) -> "SearchIndex":
        """Index a corpus, overwriting the index at `path` if given. Searches never reread the source text."""
        path = path or new_temp_path(corpus.sparkSession, "index")
        entries = build_index_entries(corpus, attributes, boundary).where(
            F.isnotnull("boundary")
        )
        # An empty partitioned table has no data files to infer the schema from.
        partition_columns = (
            ["boundary_folder"]
            if boundary and not corpus.dropna(subset=boundary).isEmpty()
            else []
        )

        def write_tables(staging_path: str) -> None:
            _write(entries, f"{staging_path}/documents", partition_columns)
            staged_index = cls.of(
                _read(corpus.sparkSession, f"{staging_path}/documents")
            )
            _write(
                staged_index.statistics, f"{staging_path}/statistics", partition_columns
            )

        replace_folder(corpus.sparkSession, path, write_tables)
        return cls.load(corpus.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        path = resolve_current_path(spark, path)
        return cls(
            _read(spark, f"{path}/documents"), _read(spark, f"{path}/statistics")
        )

    def postings(self, *attributes: str) -> DataFrame:
        """Return one row per document and distinct term."""
        return self.documents.select(
            "boundary", "doc_id", F.inline("term_counts"), "doc_length", *attributes
        )

    def postings_with_frequency(self, *attributes: str) -> DataFrame:
        frequencies = self.statistics.select("boundary", "term", "doc_frequency")
        return lookup(self.postings(*attributes), frequencies, ["boundary", "term"])

    def with_attributes(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Join document attributes onto a DataFrame with a `doc_id` column, such as search results."""
        self.require(attributes)
        return lookup(df, self.documents.select("doc_id", *attributes), ["doc_id"])

    def require(self, attributes: Sequence[str]) -> None:
        if missing_columns := [
            name for name in attributes if name not in self.documents.columns
        ]:
            raise ValueError(f"the index does not hold the columns {missing_columns}")


def _write(df: DataFrame, path: str, partition_columns: Sequence[str]) -> None:
    """Write Parquet, keeping `boundary` in the data files because partition directory names do not preserve its type."""
    df.withColumns(
        dict.fromkeys(partition_columns, F.col("boundary"))
    ).write.partitionBy(*partition_columns).parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path, recursiveFileLookup=True)
