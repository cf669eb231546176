"""Streaming job that refreshes the regional search indexes as document revisions arrive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyward.search.access import REGION_BY_ROLE
from tallyward.search.term_index import IndexVersion, TermIndex
from tallyward.streaming import runner


@dataclass(frozen=True)
class IndexRefresh:
    """Refreshes the term index in `<output_dir>/index` once per micro-batch. The index stays searchable throughout."""

    output_dir: str
    regions: Sequence[str] = tuple(REGION_BY_ROLE.values())

    def start(self, revisions: DataFrame, every: str | None = None) -> StreamingQuery:
        return runner.start(revisions, self._index().refresh, self.output_dir, every)

    def read(self, spark: SparkSession) -> IndexVersion:
        return self._index().open(spark)

    def _index(self) -> TermIndex:
        return TermIndex(f"{self.output_dir}/index", self.regions)
