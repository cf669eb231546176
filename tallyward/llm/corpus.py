"""Shared helpers for the corpus operators: text encoding, document keys, Arrow UDFs and batch sizing."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyward.operators.ranking import first_per_key

# A word is a sequence of characters other than ASCII whitespace, consistent with `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TEXT_BATCH_BYTES = 8 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Encode a text column as UTF-8. Nulls become empty, and invalid bytes become the replacement character."""
    return F.make_valid_utf8(_text_or_empty(text_col)).cast("binary")


def document_key() -> Column:
    """Build a join key from the id and text hash, so results match their rows even with null or duplicate ids."""
    return F.struct(
        doc_id(), F.xxhash64(_text_or_empty("text")).alias("text_hash")
    ).alias("document")


def wrap_in_struct(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with `columns`."""
    return df.select(F.struct("*").alias("row"), *columns)


def join_decisions_to_documents(
    documents: DataFrame, join_key: Column, decisions: DataFrame
) -> DataFrame:
    """Join each decision to the `row` of one document matching `join_key`. Expects one decision per `document`."""
    # Match the key types up front. Even a nullability mismatch adds a cast to the join, which reshuffles the texts.
    join_key = join_key.cast(decisions.schema["document"].dataType).alias("document")
    unique_documents = first_per_key(
        wrap_in_struct(documents, join_key), ["document"], [F.lit(0)]
    )
    return unique_documents.join(decisions, "document")


def seeded_sample(df: DataFrame, size: int, seed: int, *key_cols: str) -> DataFrame:
    """Sample at most `size` rows, ordered by a seeded hash of `key_cols` and independent of partitioning.

    Prefiltering to about twice the sample size keeps every partition from sending `size` rows to a single task.
    """
    unit_hash = F.xxhash64(*key_cols, F.lit(seed)) / 2.0**64 + 0.5
    return (
        df.where(unit_hash <= (2 * size + 50) / max(df.count(), 1))
        .orderBy(unit_hash, *key_cols)
        .limit(size)
    )


def limit_text_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures one.

    Several copies of each batch are held off-heap, and Spark's default size assumes short rows.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, TEXT_BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS, so an idle Python worker does not hold its peak usage through later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def make_row_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on the values of each row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply, spark_type)


def apply_text_udf(func: Callable[[list[bytes]], Iterable], result_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in chunks of about 1 MiB."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[chunk].to_pylist()) for chunk in slices_by_size(texts, 1 << 20)
        )
        values = pa.array(list(chain.from_iterable(results)), arrow_type)
        release_memory()
        return values

    return F.arrow_udf(apply, spark_type)(to_utf8_bytes())


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split an array into evenly sized slices of whole texts, each exceeding `target_bytes` by at most its last text."""
    offsets = np.cumulative_sum(
        pc.binary_length(texts).to_numpy(), dtype=np.int64, include_initial=True
    )
    total_bytes = offsets[-1] + 1
    starts = find_run_starts(
        offsets[:-1] * -(-total_bytes // target_bytes) // total_bytes
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def compute_num_groups(
    spark: SparkSession, total_size: int, max_group_size: int
) -> int:
    """Return the number of groups needed to stay within `max_group_size`, at least one per shuffle partition."""
    return max(
        -(-total_size // max_group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))
