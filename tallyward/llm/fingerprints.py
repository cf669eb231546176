"""Document fingerprints as threshold-scaled sketches (Broder, 1997; "FracMinHash" in Irber et al., 2022).

A sketch is the sorted list of all shingle hashes in the lowest `fraction` of the hash range. The same shingles
are sampled from every text, regardless of length. Unlike fixed-size sketches, this supports containment queries
such as finding a paragraph in a book, and the sketch of a collection is the union of its texts' sketches.

A proportion `p` estimated from `n` hashes has a standard error of at most `sqrt(p * (1 - p) / n)`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName
from tallyward.llm.corpus import (
    doc_id,
    limit_text_batches,
    release_memory,
    slices_by_size,
    to_utf8_bytes,
)
from tallyward.llm.words import WordSpans
from tallyward.operators.joins import lookup


@dataclass(frozen=True)
class Sketcher:
    """Builds FracMinHash sketches of texts.

    Sketches are comparable only if built with the same settings; `coarsen` downsamples others to this `fraction`.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by single spaces; a shorter
    text forms a single shingle. A shingle's hash is the upper 63 bits of its XXH64.
    """

    fraction: float = 1 / 8
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs a fraction above 0 and up to 1, and shingles of at least one word"
            )

    def with_sketch(
        self, df: DataFrame, text_col: str = "text", name: str = "sketch"
    ) -> DataFrame:
        """Add or replace the column `name` with a sketch of the full text in `text_col`.

        Requires no shuffle and preserves all rows, including duplicates and rows with nulls. Equal texts have
        equal sketches. Null, empty and blank texts produce an empty sketch, and short texts may too.
        """

        def sketch(texts: pa.Array) -> pa.Array:
            results = [
                self._sketches(texts[chunk].to_pylist())
                for chunk in slices_by_size(texts, 1 << 20)
            ]
            release_memory()
            return pa.concat_arrays(results)

        limit_text_batches(df.sparkSession)
        return df.withColumn(
            name, F.arrow_udf(sketch, "array<bigint>")(to_utf8_bytes(text_col))
        )

    def coarsen(self, sketch: ColumnOrName) -> Column:
        """Downsample a sketch built with a larger fraction to this sketcher's `fraction`."""
        return F.filter(sketch, lambda value: value <= self._highest_hash)

    def distinct_shingles(self, sketch: ColumnOrName) -> Column:
        """Estimate the number of distinct shingles in the sketched text."""
        return F.size(sketch) / self.fraction

    @property
    def _highest_hash(self) -> int:
        return int(self.fraction * 2**63) - 1

    def _sketches(self, texts: list[bytes]) -> pa.ListArray:
        words = WordSpans([b" ".join(text.lower().split()) for text in texts])
        text_ids = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        positions = np.arange(len(text_ids))
        text_ends = words.bounds[1:][text_ids]
        first_word = np.flatnonzero(
            (positions + self.shingle_words <= text_ends)
            | (positions == words.bounds[text_ids])
        )
        last_word = (
            np.minimum(first_word + self.shingle_words, text_ends[first_word]) - 1
        )
        hashes = (
            words.xxh64(words.starts[first_word], words.ends[last_word], self.seed) >> 1
        ).view(np.int64)

        sampled = np.flatnonzero(hashes <= self._highest_hash)
        sampled = sampled[np.lexsort((hashes[sampled], text_ids[first_word[sampled]]))]
        hashes = hashes[sampled]
        text_ids = text_ids[first_word[sampled]]
        is_first = (np.diff(hashes, prepend=-1) != 0) | (
            np.diff(text_ids, prepend=-1) != 0
        )
        return pa.ListArray.from_arrays(
            text_ids[is_first].searchsorted(np.arange(len(texts) + 1)), hashes[is_first]
        )


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of `query` shingles that occur in `reference`; null if the `query` sketch is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; null if both sketches are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )


def union(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def merge(sketches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge sketches per group or globally, returning one row per `hash` so no task holds a group's whole sketch."""
    return sketches.select(*group_cols, F.explode("sketch").alias("hash")).distinct()


def estimate_containment(sketches: DataFrame, merged_sketch: DataFrame) -> DataFrame:
    """Estimate each document's containment in a merged sketch, returning `(doc_id, n_hashes, containment)`.

    Rows with the same id, including null, count as one document. The estimate is null for an empty sketch.
    """
    hashes = sketches.select(
        doc_id(), F.explode_outer("sketch").alias("hash")
    ).distinct()
    known_hashes = merged_sketch.select(
        "hash", F.lit(True).alias("is_known")
    ).distinct()
    match_ratio = F.try_divide(F.count("is_known"), F.count("hash")).alias(
        "containment"
    )
    return (
        lookup(hashes, known_hashes, ["hash"])
        .groupBy("doc_id")
        .agg(F.count("hash").alias("n_hashes"), match_ratio)
    )
