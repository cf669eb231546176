"""Output tables stored as plain directories that expose only the current rows to any reader.

New files are written to `_staging`, next to the table, so a job can read the table it overwrites. A single
rename commits them. After that, this module's readers find them even before they reach their final path, and
the next writer completes any pending renames. A failure therefore leaves either the old rows or the new ones.
Replaced data is archived under `_replaced` and never deleted. Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.sources.files import Folder
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize, run_concurrently

_CHECKPOINT = "_checkpoint.json"


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at `path` and return the rows as written."""
    table = _TableFolder(rows.sparkSession, path, file_format)
    table.commit(table.stage(rows, partition_by))
    return table.scan(rows.schema).select(*rows.columns)


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Atomically replace a directory of tables. `write_fn` receives the staging path to write them to."""
    folder = _TableFolder(spark, path)
    staging_dir = folder.new_staging_name()
    write_fn(f"{folder.parent.path}/{staging_dir}")
    folder.commit(staging_dir)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the location of the latest committed data, which is `path` unless its writer was interrupted."""
    folder = _TableFolder(spark, path)
    return f"{folder.parent.path}/{folder.current()}"


def write_tables(
    output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite several independent tables under `output_dir` concurrently."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write_table, rows, f"{output_dir}/{name}")
        for name, rows in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    return _TableFolder(spark, path).scan(schema)


def append_missing(rows: DataFrame, path: str, identity: Sequence[str]) -> DataFrame:
    """Idempotently append the rows whose `identity` key is not in the table yet, and return the table."""
    existing_keys = read_parquet_or_empty(rows.sparkSession, path, rows.schema).select(
        *identity
    )
    rows.join(existing_keys, list(identity), "left_anti").select(
        *rows.columns
    ).write.mode("append").parquet(path)
    return read_parquet_or_empty(rows.sparkSession, path, rows.schema)


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return a hash partition column for changes not clustered by date. A table's bucket count must stay fixed."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).alias("bucket")


class PartitionedTable:
    """A Parquet table partitioned by `partition`, a named date or numeric expression determined by the key.

    Updates read and write only the affected partitions. Retrying an interrupted update completes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partition: Column,
    ):
        self._folder = _TableFolder(spark, path)
        self._key = list(key)
        self._partition = partition
        self._schema = create_small_df(spark, [], schema).select("*", partition).schema
        *self._columns, self._partition_name = self._schema.names

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        return self._folder.scan_partitions(self._schema, partitions).select(
            *self._columns
        )

    def partitions_of(self, rows: DataFrame) -> list:
        return [value for (value,) in rows.select(self._partition).distinct().collect()]

    def insert(self, rows: DataFrame) -> None:
        """Deduplicate `rows` by key and insert those whose key is not in the table yet."""
        self._folder.finish_renames()
        existing_keys = self.read(self.partitions_of(rows)).select(*self._key)
        new_rows = self._located(
            rows.dropDuplicates(self._key).join(existing_keys, self._key, "left_anti")
        )
        rebalanced = new_rows.hint("rebalance", self._partition_name)
        rebalanced.write.mode("append").partitionBy(self._partition_name).parquet(
            self._folder.path
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key."""
        rows = materialize(rows.select(*self._columns))
        if partitions := self.partitions_of(rows):
            self.replace(
                self.read(partitions)
                .join(rows, self._key, "left_anti")
                .unionByName(rows),
                partitions,
            )

    def replace(self, rows: DataFrame, partitions: Iterable | None = None) -> None:
        """Overwrite the given partitions with `rows`, or the whole table if `partitions` is None."""
        staging_dir = self._folder.stage(self._located(rows), [self._partition_name])
        for value in partitions or ():
            self._folder.parent.create(f"{staging_dir}/{self._partition_name}={value}")
        self._folder.commit(staging_dir, whole=partitions is None)

    def _located(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._columns, self._partition)


class Landing:
    """An append-only table. Each load is committed atomically with its checkpoint as the directory `load=<n>`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ):
        self._folder = _TableFolder(spark, path, file_format, **options)

    def loads(self) -> int:
        return len(self._folder.parent.find(f"{self._folder.name}/load=*"))

    def loads_ahead_of(self, downstream: "Landing") -> range:
        """Return the load numbers that `downstream` has not processed yet. Loads must correspond one-to-one."""
        return range(downstream.loads() + 1, self.loads() + 1)

    def checkpoint(self) -> dict:
        """Return the latest load's checkpoint (e.g. a source offset), or an empty dict before the first load."""
        latest_load = self.loads()
        checkpoint_file = f"{self._folder.name}/load={latest_load}/{_CHECKPOINT}"
        return (
            json.loads(self._folder.parent.read_text(checkpoint_file))
            if latest_load
            else {}
        )

    def read(self, schema: StructType, load: int | None = None) -> DataFrame:
        return self._folder.scan(
            schema, load and f"{self._folder.name}/load={load}"
        ).select(*schema.names)

    def append(
        self, rows: DataFrame, checkpoint_fn: Callable[[DataFrame], dict] | None = None
    ) -> None:
        """Append the next load. `checkpoint_fn` computes its checkpoint from the written rows."""
        staging_dir = self._folder.stage(rows)
        checkpoint = (
            checkpoint_fn(self._folder.scan(rows.schema, staging_dir))
            if checkpoint_fn
            else {}
        )
        self._folder.parent.write_text(
            f"{staging_dir}/{_CHECKPOINT}", json.dumps(checkpoint)
        )
        self._folder.put_in_place(staging_dir, f"load={self.loads() + 1}")


class _TableFolder:
    """A table directory with staged commits. Directory names are relative to `parent`, which contains the table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ):
        self.path = str(path).rstrip("/")
        parent, separator, self.name = self.path.rpartition("/")
        self.parent = Folder(spark, parent if separator else ".")
        self._spark = spark
        self._options = {"format": file_format, **options}
        self._ready_table, self._ready_partitions = (
            f"_staging/{self.name}/{name}" for name in ("whole", "ready")
        )

    def current(self) -> str:
        return self._ready_table if self.parent.find(self._ready_table) else self.name

    def scan(self, schema: StructType, folder: str | None = None) -> DataFrame:
        return self._load(self.parent.find(folder or self.current()), schema)

    def scan_partitions(self, schema: StructType, values: Iterable | None) -> DataFrame:
        """Read the given partitions without listing the others. The last schema field is the partition column."""
        if values is None and not self.parent.find(self._ready_partitions):
            return self.scan(schema)
        pattern = f"{schema.names[-1]}={{{'*' if values is None else ','.join(map(str, values))}}}"
        matches = [
            self.parent.find(f"{base_dir}/{pattern}")
            for base_dir in (self.current(), self._ready_partitions)
        ]
        latest_paths = {
            path.rpartition("/")[2]: path for paths in matches for path in paths
        }
        return self._load(list(latest_paths.values()), schema[:-1])

    def new_staging_name(self) -> str:
        return f"_staging/{self.name}/{uuid.uuid4().hex}"

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        staging_dir = self.new_staging_name()
        writer = (
            rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
            if partition_by
            else rows.write
        )
        writer.save(f"{self.parent.path}/{staging_dir}", **self._options)
        return staging_dir

    def commit(self, staging_dir: str, whole: bool = True) -> None:
        """Commit staged data, replacing the entire table if `whole` is true and only the staged partitions if not."""
        self.finish_renames()
        if self.parent.find(self.name):
            self.parent.move(
                staging_dir, self._ready_table if whole else self._ready_partitions
            )
            self.finish_renames()
        else:
            self.put_in_place(staging_dir)

    def finish_renames(self) -> None:
        if self.parent.find(self._ready_table):
            self.put_in_place(self._ready_table)
        if self.parent.find(self._ready_partitions):
            for name in self.parent.names(f"{self._ready_partitions}/*=*"):
                self.put_in_place(f"{self._ready_partitions}/{name}", name)
            self.set_aside(self._ready_partitions)

    def put_in_place(self, staging_dir: str, subfolder: str | None = None) -> None:
        target = f"{self.name}/{subfolder}" if subfolder else self.name
        if self.parent.find(target):
            self.set_aside(target)
        self.parent.move(staging_dir, target)

    def set_aside(self, folder: str) -> None:
        self.parent.move(folder, f"_replaced/{self.name}/{uuid.uuid4().hex}")

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_small_df(self._spark, [], schema)
        return self._spark.read.load(paths, schema=schema, **self._options)
