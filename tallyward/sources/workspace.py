"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

import tempfile
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without the setting."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyward-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application and hour so old data can be expired."""
    parent = f"{spark.sparkContext.applicationId}/{time.strftime('%Y-%m-%dT%H', time.gmtime())}"
    return f"{get_shared_dir(spark).rstrip('/')}/tallyward/{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet in the shared directory and read it back.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column pruning,
    and Spark chooses join strategies from actual file sizes rather than estimates.
    """
    path = new_temp_path(rows.sparkSession, "step")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
