"""A table with upserts by key, for data whose changes are not clustered by date."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.operators.ordered import with_row_number
from tallyward.sources.stored import PartitionedTable
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize


class KeyedTable:
    """A table that permanently assigns new keys, in ascending order, to partitions of `rows_per_part` rows.

    Updating a row rewrites one partition, regardless of table size or key distribution. The partition lookup
    scans only the key column, and only in files that overlap the incoming batch's key range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        rows_per_part: int,
    ):
        empty_df = create_small_df(spark, [], schema)
        self._columns = empty_df.columns
        self._key = key
        self._rows_per_part = rows_per_part
        storage_schema = empty_df.withColumn("part", F.lit(0).cast("bigint")).schema
        self._table = PartitionedTable(
            spark, path, storage_schema, [key], F.col("part").alias("part_folder")
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return self._table.read(partitions).drop("part")

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the partitions that contain any key in `rows`."""
        return self._table.partitions_of(
            self._parts_near(rows).join(rows, self._key, "left_semi")
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. The input must have one row per key."""
        rows = materialize(rows.select(*self._columns))
        if rows.isEmpty():
            return
        keys = materialize(
            rows.select(self._key).join(self._parts_near(rows), self._key, "left")
        )
        new_keys = with_row_number(
            keys.where(F.isnull("part")), [], [self._key], "place"
        )
        partition = F.call_function(
            "div",
            F.col("place") + (self._table.read().count() - 1),
            F.lit(self._rows_per_part),
        )
        assignments = keys.dropna(subset="part").union(
            new_keys.select(self._key, partition)
        )
        affected_partitions = self._table.partitions_of(assignments)
        unchanged_rows = self._table.read(affected_partitions).join(
            keys, self._key, "left_anti"
        )
        self._table.replace(
            unchanged_rows.unionByName(rows.join(assignments, self._key)),
            affected_partitions,
        )

    def _parts_near(self, rows: DataFrame) -> DataFrame:
        min_key, max_key = rows.agg(F.min(self._key), F.max(self._key)).first()
        return (
            self._table.read()
            .select(self._key, "part")
            .where(F.col(self._key).between(min_key, max_key))
        )
