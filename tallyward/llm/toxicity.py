"""Toxicity filtering with a CNN classifier trained on a bounded sample and per-language thresholds.

`labels` has the columns `doc_id` and `toxic` (0 or 1). Rows with any other value or a null id are ignored.
A document with multiple labels is toxic if any of them is 1.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.llm.corpus import (
    wrap_in_struct,
    doc_id,
    document_key,
    limit_text_batches,
    apply_text_udf,
    release_memory,
    seeded_sample,
    to_utf8_bytes,
)
from tallyward.llm.text_cnn import TextCnn, TrainingConfig, train
from tallyward.operators.joins import lookup
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize, run_concurrently

DEFAULT_THRESHOLD = 0.5
# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 1000


class LabelledExample(NamedTuple):
    doc_id: int
    text: bytes
    toxic: int


def sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = 2500,
    max_bytes_per_label: int = 12 << 20,
    seed: int = 0,
) -> list[LabelledExample]:
    """Return a seeded, stratified sample of untruncated texts, capped by `max_per_label` and `max_bytes_per_label`."""
    matched_labels = materialize(
        _clean_labels(labels).join(documents.select(doc_id()), "doc_id", "left_semi")
    )
    strata = (matched_labels.where(F.col("toxic") == label) for label in (0, 1))
    clean_rows, toxic_rows = (
        seeded_sample(stratum, max_per_label, seed, "doc_id").collect()
        for stratum in strata
    )
    sampled_ids = [
        (*row, rank)
        for rows in (clean_rows, toxic_rows)
        for rank, row in enumerate(rows)
    ]
    sampled_ids = create_small_df(
        documents.sparkSession, sampled_ids, "doc_id bigint, toxic int, turn int"
    )

    texts = documents.select(doc_id(), to_utf8_bytes().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    texts = texts.where(F.length("text") <= max_bytes_per_label)
    sample = texts.groupBy("toxic", "turn", "doc_id").agg(F.max("text").alias("text"))
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy("turn")
    )
    sample = sample.withColumn("bytes", cumulative_bytes).where(
        F.col("bytes") <= max_bytes_per_label
    )
    return [
        LabelledExample(row.doc_id, bytes(row.text), row.toxic)
        for row in sorted(sample.collect())
    ]


def fit_classifier(
    sample: Sequence[LabelledExample], config: TrainingConfig = TrainingConfig()
) -> TextCnn:
    """Train the classifier. With an empty sample, the model gives every text the same low score."""
    return train(
        [example.text for example in sample],
        [example.toxic for example in sample],
        config,
    )


def out_of_fold_scores(
    spark: SparkSession,
    sample: Sequence[LabelledExample],
    config: TrainingConfig = TrainingConfig(),
    num_folds: int = 3,
) -> DataFrame:
    """Return `(doc_id, unseen)`, scoring each example with a model trained on the other folds (one task per fold)."""
    sample_bc = spark.sparkContext.broadcast([tuple(example) for example in sample])

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            train_set = [
                LabelledExample(*example)
                for i, example in enumerate(sample_bc.value)
                if i % num_folds != fold
            ]
            ids, texts, _ = zip(*sample_bc.value[fold::num_folds])
            scores = list(
                chain.from_iterable(
                    map(fit_classifier(train_set, config).score, batched(texts, 64))
                )
            )
            release_memory()
            yield pa.record_batch({"doc_id": ids, "unseen": scores})

    fold_ids = spark.range(min(num_folds, len(sample)), numPartitions=num_folds)
    return materialize(fold_ids.mapInArrow(score_folds, "doc_id bigint, unseen double"))


def score_documents(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Return `(document, lang, score)` per row. Scores depend only on the full text; null is treated as empty."""
    limit_text_batches(documents.sparkSession)
    score = apply_text_udf(model.score, "double").alias("score")
    return documents.select(document_key(), F.col("lang").cast("string"), score)


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the `(lang, threshold)` that minimizes errors over all labelled documents in each language.

    Ties go to the threshold closest to the default. Languages with fewer than `min_examples` of either
    label are omitted. Scores are bucketed and counted first, so `THRESHOLD_STEPS` bounds each window partition.
    """
    bucket = F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    counts = (
        lookup(
            scores.select("document.doc_id", "lang", bucket),
            _clean_labels(labels),
            ["doc_id"],
            "inner",
        )
        .groupBy("lang", "step")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    lang_window = Window.partitionBy("lang")
    bucket_window = lang_window.orderBy("step")
    # Any threshold in (previous bucket, current bucket] rejects the current bucket and all higher ones.
    lower_bound = F.coalesce(F.lag("step").over(bucket_window) + 1, F.lit(0))
    threshold = (
        F.least(
            F.greatest(lower_bound, F.lit(DEFAULT_THRESHOLD * THRESHOLD_STEPS)), "step"
        )
        / THRESHOLD_STEPS
    )
    false_negatives, true_negatives = (
        F.sum(label).over(bucket_window) - F.col(label) for label in ("toxic", "clean")
    )
    candidates = counts.select(
        "lang",
        threshold.alias("threshold"),
        (false_negatives + F.sum("clean").over(lang_window) - true_negatives).alias(
            "errors"
        ),
        F.least(
            F.sum("toxic").over(lang_window), F.sum("clean").over(lang_window)
        ).alias("examples"),
    )
    sort_key = F.struct(
        "errors", F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = candidates.where(F.col("examples") >= min_examples)
    return eligible.groupBy("lang").agg(
        F.min_by("threshold", sort_key).alias("threshold")
    )


def flag_toxic_documents(
    documents: DataFrame,
    labels: DataFrame,
    model: TextCnn | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Score and flag each input row, returning `doc_id, lang, score, threshold, rejected, document`.

    A null `lang` is treated as its own language, and languages with too few labels use the default threshold.
    Duplicate rows and rows with null ids are scored too. Models are overconfident on their training data, so
    calibration uses out-of-fold scores for those examples. When passing a `model`, supply held-out labels.
    """
    sample = (
        [] if model else sample_training_examples(documents, labels, seed=config.seed)
    )
    oof_scores, model = run_concurrently(
        documents.sparkSession,
        lambda: out_of_fold_scores(documents.sparkSession, sample, config),
        lambda: model or fit_classifier(sample, config),
    )
    scores = materialize(score_documents(documents, model))
    calibration_df = scores.select("*", "document.doc_id").join(
        F.broadcast(oof_scores), "doc_id", "left"
    )
    thresholds = calibrate_thresholds(
        calibration_df.withColumn("score", F.coalesce("unseen", "score")), labels
    )
    with_thresholds = lookup(
        scores, materialize(thresholds), ["lang"], match_nulls=True
    )
    with_thresholds = with_thresholds.fillna({"threshold": DEFAULT_THRESHOLD})
    is_rejected = (F.col("score") >= F.col("threshold")).alias("rejected")
    return with_thresholds.select(
        "document.doc_id", "lang", "score", "threshold", is_rejected, "document"
    )


def drop_rejected(documents: DataFrame, toxicity_flags: DataFrame) -> DataFrame:
    """Drop the documents that `flag_toxic_documents` marked as rejected."""
    rejected_keys = toxicity_flags.where("rejected").select("document")
    return (
        wrap_in_struct(documents, document_key())
        .join(rejected_keys, "document", "left_anti")
        .select("row.*")
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = (
        labels.select(doc_id(), F.col("toxic").cast("int"))
        .dropna()
        .where(F.col("toxic").isin(0, 1))
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
