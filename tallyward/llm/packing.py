"""Bin-pack document pieces into as few training sequences as possible, without splitting them further."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.corpus import wrap_in_struct
from tallyward.llm.packing_plan import Placement, plan_packing
from tallyward.operators.ordered import with_row_number
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    groups: int = 200,
    small_fraction: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Add `sequence_id` and `offset` columns to pieces that have a `doc_id`, a `piece` number and a `length`.

    Large lengths are rounded up within `groups` groups of equal cardinality, the optimal configurations of
    the rounded sizes are filled with actual pieces, and small pieces are placed by best fit. Only the
    count per length is collected to the driver, at most `capacity` rows. The broadcast plan has
    a few rows per length, and fewer than `8 * capacity ** 2` rows regardless of the input.

    Pieces are contiguous from offset 0. Pieces of equal length are ordered by a hash seeded with `seed`,
    and ranked using range partitioning, so skewed lengths are safe. Duplicate rows and null ids
    are packed like any other row. Input columns are preserved, but existing `sequence_id` and `offset`
    columns are replaced. Raises `ValueError` if a length is not between 1 and `capacity`.
    """
    sort_key = F.xxhash64("doc_id", "piece", F.lit(seed)).alias("draw")
    rows = materialize(
        wrap_in_struct(
            pieces.drop("sequence_id", "offset"),
            F.col("length").cast("bigint"),
            sort_key,
        )
    )
    length_counts = dict(rows.groupBy("length").count().collect())
    placements = plan_packing(length_counts, capacity, groups, small_fraction)
    plan = create_small_df(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )

    # Bucket the range join: with as many rank buckets as placements per length, each piece joins about two placements.
    placement_counts = Counter(placement.length for placement in placements)
    bucket_widths = [
        (length, -(-length_counts[length] // num_buckets))
        for length, num_buckets in placement_counts.items()
    ]
    bucket_widths = F.broadcast(
        create_small_df(
            pieces.sparkSession, bucket_widths, "length bigint, width bigint"
        )
    )
    buckets = F.expr(
        "sequence(first_rank div width, (first_rank + pieces - 1) div width)"
    )
    plan = (
        plan.join(bucket_widths, "length")
        .withColumn("stretch", F.explode(buckets))
        .drop("width")
    )
    ranked = with_row_number(rows, ["length"], ["draw"], "rank").join(
        bucket_widths, "length"
    )
    joined = ranked.withColumn("stretch", F.expr("(rank - 1) div width")).join(
        F.broadcast(plan), ["length", "stretch"]
    )
    relative_rank = F.col("rank") - 1 - F.col("first_rank")
    return joined.where(
        (relative_rank >= 0) & (relative_rank < F.col("pieces"))
    ).select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + relative_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token `ids` of packed pieces into `(sequence_id, ids, doc_ids, offsets)` rows.

    The offsets are the document boundaries needed for an attention mask. Each aggregation group holds only one sequence.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
