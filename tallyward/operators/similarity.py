"""Fuzzy matching of input names to reference names by trigram Jaccard similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import trigrams
from tallyward.operators.joins import lookup, salted_join
from tallyward.operators.ranking import first_per_key
from tallyward.sources.workspace import materialize

# Prevents floating-point error from pruning a pair that lies exactly on the threshold.
_FLOAT_TOLERANCE = 1e-9


def best_name_match(
    input_df: DataFrame, reference_df: DataFrame, threshold: float
) -> DataFrame:
    """Return `(name, match_id, similarity)` for each input `name` whose best match reaches `threshold`.

    `reference_df` has `match_id` and `name`; ties are broken by the lowest ID. The result is exact.
    With trigrams sorted by ascending frequency, sufficiently similar names must share a trigram in their
    prefixes, so frequent trigrams are rarely used as join keys (prefix filtering; Xiao et al., 2008).
    Two cheap upper bounds on the overlap then prune most candidates before their trigrams are compared.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    reference_df = reference_df.groupBy(trigrams("name").alias("grams")).agg(
        F.min("match_id").alias("match_id")
    )
    input_df = input_df.select("name").distinct().withColumn("grams", trigrams("name"))
    names = lookup(input_df, reference_df, ["grams"]).unionByName(
        reference_df, allowMissingColumns=True
    )
    names = materialize(names.where(F.size("grams") > 0))
    is_exact_match = F.isnotnull("name") & F.isnotnull("match_id")
    exact_matches = names.where(is_exact_match).select(
        "name", "match_id", F.lit(1.0).alias("similarity")
    )

    prefixes = materialize(_build_prefix_index(names.where(~is_exact_match), threshold))
    candidates = salted_join(
        prefixes.where(F.isnotnull("name")).select(
            "gram", "name", F.col("facts").alias("typed")
        ),
        prefixes.where(F.isnull("name")).select(
            "gram", "match_id", F.col("facts").alias("known")
        ),
        ["gram"],
    )
    total_size = F.size("typed.grams") + F.size("known.grams")
    hamming_distance = F.bit_count(F.col("typed.bits").bitwiseXOR(F.col("known.bits")))
    max_overlap = F.least(
        "typed.left_over", "known.left_over", (total_size - hamming_distance) / 2
    )
    fuzzy_matches = (
        candidates.where(
            max_overlap >= total_size * (threshold / (1 + threshold)) - _FLOAT_TOLERANCE
        )
        .withColumn(
            "shared",
            F.explode(F.array(F.size(F.array_intersect("typed.grams", "known.grams")))),
        )
        .select(
            "name",
            "match_id",
            (F.col("shared") / (total_size - F.col("shared"))).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )
    return exact_matches.unionByName(
        first_per_key(fuzzy_matches, ["name"], [F.desc("similarity"), "match_id"])
    )


def _build_prefix_index(names: DataFrame, threshold: float) -> DataFrame:
    """Return one row for each of a name's rarest trigrams, with a `facts` struct used to bound the overlap.

    `left_over` counts that trigram and the more frequent ones. `bits` is a bitmap of trigram hashes, so
    each bit that differs between two names implies a trigram that they do not share.
    """
    grams = names.select("name", "match_id", F.explode("grams").alias("gram"))
    gram_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("gram"), 64)
    )
    grams_by_frequency = F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"]
    signatures = (
        lookup(grams, grams.groupBy("gram").count(), ["gram"])
        .groupBy("name", "match_id")
        .agg(grams_by_frequency.alias("grams"), F.bit_or(gram_bit).alias("bits"))
    )
    suffix_length = F.size("grams") - F.col("place")
    return (
        signatures.select("*", F.posexplode("grams").alias("place", "gram"))
        .where(suffix_length >= F.size("grams") * threshold - _FLOAT_TOLERANCE)
        .select(
            "gram",
            "name",
            "match_id",
            F.struct("grams", "bits", suffix_length.alias("left_over")).alias("facts"),
        )
    )
