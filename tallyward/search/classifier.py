"""Document type classification using naive Bayes or keyword matching."""

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import terms
from tallyward.operators.inference import BatchModel
from tallyward.operators.joins import lookup

DOC_TYPE_KEYWORDS = {
    "brief": ("goal", "kpi"),
    "channel_strategy": ("bidding", "placement"),
    "client_note": ("meeting", "renewal"),
    "creative_copy": ("headline", "slogan"),
}

# Sentinel term treated as present in every document. Its weights are the class priors.
_PRIOR_TERM = ""


def train(documents: DataFrame, min_chi_square_per_type: float = 4.0) -> DataFrame:
    """Fit naive Bayes on term presence and return the model as a `(term, doc_type, weight)` table.

    Chi-square feature selection drops uninformative terms, which would only add noise.
    Weights are decimals, so their sums and the resulting predictions do not depend on row order.
    """
    doc_terms = documents.select(
        "doc_type", F.array_distinct(terms("content_text")).alias("terms")
    )
    class_stats = doc_terms.groupBy("doc_type").agg(
        F.count("*").alias("documents"), (F.sum(F.size("terms")) + 1).alias("volume")
    )
    counts = (
        doc_terms.select("doc_type", F.explode("terms").alias("term"))
        .groupBy("term", "doc_type")
        .count()
        .groupBy("term")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("doc_type", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn(
            "types",
            class_stats.agg(
                F.sort_array(F.collect_list(F.struct("doc_type", "volume")))
            ).scalar(),
        )
    )
    total_volume = F.aggregate(
        "types.volume", F.lit(0.0), lambda acc, volume: acc + volume
    )
    contingency_cells = F.transform(
        "types",
        lambda stats: F.struct(
            stats["doc_type"].alias("doc_type"),
            F.zeroifnull(F.col("counts")[stats["doc_type"]]).alias("seen"),
            (F.col("total") * (stats["volume"] / total_volume)).alias("expected"),
        ),
    )
    chi_square = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc
        + (cell["seen"] - cell["expected"]) ** 2 / cell["expected"],
    )
    selected_terms = counts.withColumn("cells", contingency_cells).where(
        chi_square >= F.size("cells") * min_chi_square_per_type
    )
    weights = selected_terms.select("term", F.inline("cells")).select(
        "term",
        "doc_type",
        F.log((F.col("seen") + 1) / (F.col("expected") + 1)).alias("weight"),
    )
    priors = class_stats.select(
        F.lit(_PRIOR_TERM).alias("term"), "doc_type", F.log("documents").alias("weight")
    )
    return weights.unionByName(priors).withColumn(
        "weight", F.col("weight").cast("decimal(8,6)")
    )


def predict(model: DataFrame, documents: DataFrame) -> DataFrame:
    """Return `(doc_id, predicted_type, confidence)` based only on the text. An empty model produces no rows."""
    doc_terms = documents.select(
        "doc_id",
        F.explode(F.array_union(terms("content_text"), F.lit([_PRIOR_TERM]))).alias(
            "term"
        ),
    )
    scored = (
        lookup(doc_terms, model, ["term"], "inner")
        .groupBy("doc_id", "doc_type")
        .agg((-F.sum("weight")).alias("surprise"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("surprise", "doc_type"))).alias(
                "types"
            )
        )
    )
    top_class = F.col("types")[0]
    normalizer = F.aggregate(
        "types.surprise",
        F.lit(0.0),
        lambda acc, neg_score: acc + F.exp(top_class["surprise"] - neg_score),
    )
    return scored.select(
        "doc_id",
        top_class["doc_type"].alias("predicted_type"),
        (1 / normalizer).alias("confidence"),
    )


def accuracy_by_type(predictions: DataFrame) -> DataFrame:
    """Compute per-class accuracy from rows with `actual_type` and `predicted_type`."""
    is_correct = (F.col("predicted_type") == F.col("actual_type")).cast("int")
    return predictions.groupBy("actual_type").agg(
        F.count("*").alias("documents"), F.avg(is_correct).alias("accuracy")
    )


def build_keyword_model(
    keywords: Mapping[str, Sequence[str]] = DOC_TYPE_KEYWORDS,
) -> BatchModel:
    """Build a rule-based model that picks the first label with the most keyword hits and raises on text with no words."""

    def predict_batch(batch: pd.DataFrame) -> pd.DataFrame:
        if not batch["content_text"].str.contains(r"[^\W_]", na=False).all():
            raise ValueError("a text has no words")
        token_lists = batch["content_text"].str.lower().str.findall(r"[^\W_]+")
        counts = pd.DataFrame(
            {
                label: [
                    sum(map(tokens.count, keywords[label])) for tokens in token_lists
                ]
                for label in keywords
            }
        )
        max_counts = counts.max(axis=1)
        return pd.DataFrame(
            {
                "model_label": counts.idxmax(axis=1).where(max_counts > 0, "unknown"),
                "cue_count": max_counts,
            }
        )

    return BatchModel(lambda: predict_batch, "model_label string, cue_count bigint")
