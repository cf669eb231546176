"""The insults in these tests are synthetic nonsense words."""

import math
import random
from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm import plans, text_cnn, toxicity
from tallyward.llm.text_cnn import TrainingConfig
from tallyward.sources.tables import create_small_df
from tests.llm.corpora import generate_text
from tests.support import read_input_rows, collect_sorted_rows

INSULTS = ("grobnik", "zarfle", "Blörg")
SMALL_TRAINING_CONFIG = TrainingConfig(hash_bits=16, min_steps=1000)


def generate_toxic_text(rng: random.Random, num_words: int, num_insults: int) -> str:
    words = generate_text(rng, num_words).split() + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(words, len(words)))


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model():
    rng, labels = random.Random(1), [0, 0, 1] * 100
    return text_cnn.train(
        [generate_toxic_text(rng, rng.randint(5, 200), y).encode() for y in labels],
        labels,
        SMALL_TRAINING_CONFIG,
    )


def test_held_out_documents_have_high_recall_and_low_false_positive_rate(
    spark, data_root
):
    scores_df = plans.toxicity_scores(spark, str(data_root / "sf0.1"))
    scored_rows = collect_sorted_rows(
        scores_df, "doc_id", "held_out", "predicted", "rejected"
    )
    ground_truth = {
        row["doc_id"]: row["toxic"]
        for row in read_input_rows(data_root / "sf0.1", "labels")
    }
    labels, *decisions = np.array(
        [
            (ground_truth[doc_id], *rest)
            for doc_id, held_out, *rest in scored_rows
            if held_out and doc_id in ground_truth
        ]
    ).T
    for decision in decisions:
        assert (
            decision[labels == 1].mean() > 0.85 and decision[labels == 0].mean() < 0.01
        )


def test_detects_insults_regardless_of_position_case_or_punctuation(model):
    clean_text = generate_text(random.Random(2), 30_000)
    texts = [
        clean_text,
        "",
        "?!",
        f"{clean_text} grobnik",
        f"«BLÖRG»! {clean_text}",
        "zarfle",
    ]
    assert [
        score > 0.5 for score in model.score([text.encode() for text in texts])
    ] == [False] * 3 + [True] * 3


def test_batch_scores_match_individual_scores(model):
    texts = [b"ka mi", b"", b"zarfle s"]
    assert model.score(texts) == [model.score([text])[0] for text in texts]


def test_scores_depend_on_embeddings(model):
    texts = [b"ka zarfle mi", b"ka kas mi"]
    toxic_score, clean_score = model.score(texts)
    assert (
        toxic_score > 0.5 > clean_score
        and len(set(replace(model, embeddings=0 * model.embeddings).score(texts))) == 1
    )


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    return text_cnn.TextCnn(
        *(rng.normal(0, 0.3, shape) for shape in [(8, 64), (4, 3, 8), (4,), (2, 4), ()])
    )


def test_score_matches_reference_implementation(random_model, monkeypatch):
    monkeypatch.setattr(text_cnn, "_BLOCK", 64)
    embeddings, kernel, filter_bias, weights, logit = astuple(random_model)
    text = generate_text(random.Random(6), 150).encode()
    word_vectors = [
        embeddings.flat[buckets]
        for buckets in text_cnn.hash_words_to_buckets([text], *embeddings.shape)[0].T
    ]
    for taps, bias, (max_pool_weight, mean_pool_weight) in zip(
        kernel, filter_bias, weights.T
    ):
        activations = [
            max(
                bias + sum(tap @ vector for tap, vector in zip(taps, word_vectors[i:])),
                0,
            )
            for i in range(160)
        ]
        logit += (
            max_pool_weight * max(activations)
            + mean_pool_weight
            * sum(max(activations[i : i + 32]) for i in range(0, 160, 32))
            / 5
        )
    assert random_model.score([text]) == pytest.approx([1 / (1 + math.exp(-logit))])


def test_gradients_match_finite_differences(random_model):
    vectors = np.random.default_rng(1).normal(0, 1, (8, 66))
    parameters = (
        random_model.kernel,
        random_model.filter_bias,
        random_model.weights,
        random_model.bias,
        vectors,
    )

    def compute_perturbed_loss(
        parameter: np.ndarray, index: tuple, delta: float
    ) -> float:
        parameter[index] += delta
        probability = random_model.probability(random_model.peaks(vectors))
        parameter[index] -= delta
        return -math.log(probability)

    for parameter, gradient in zip(
        parameters, text_cnn.gradients(random_model, vectors, 1)
    ):
        numerical_gradient = [
            (
                compute_perturbed_loss(parameter, index, 1e-6)
                - compute_perturbed_loss(parameter, index, -1e-6)
            )
            / 2e-6
            for index in np.ndindex(parameter.shape)
        ]
        assert np.ravel(gradient) == pytest.approx(numerical_gradient, abs=1e-6)


def test_out_of_fold_scores_have_no_label_leakage(spark):
    rng = random.Random(7)
    sample = [
        toxicity.LabelledExample(n, generate_toxic_text(rng, 9, n % 2).encode(), n % 2)
        for n in range(30)
    ]
    mislabelled = [sample[0]._replace(toxic=1), *sample[1:]]
    before, after = (
        dict(
            collect_sorted_rows(
                toxicity.out_of_fold_scores(spark, examples, SMALL_TRAINING_CONFIG)
            )
        )
        for examples in (sample, mislabelled)
    )
    assert [n for n in range(30) if before[n] == after[n]] == list(range(0, 30, 3))


def test_wider_filters_learn_word_order_only_with_trained_embeddings():
    rng, labels = random.Random(3), [0, 1] * 300
    texts = [
        f"{generate_text(rng, 4)} {['rats you', 'you rats'][label]} {generate_text(rng, 4)}".encode()
        for label in labels
    ]

    def compute_accuracy(config: TrainingConfig) -> float:
        return np.mean(
            np.round(
                text_cnn.train(texts[:500], labels[:500], config).score(texts[500:])
            )
            == labels[500:]
        )

    assert (
        compute_accuracy(TrainingConfig()) > 0.95
        and compute_accuracy(TrainingConfig(embedding_rate=0)) < 0.7
    )


def test_stem_is_counted_once_per_distinct_word_in_text():
    def compute_unseen_form_odds(toxic_text: bytes) -> float:
        trained_model = text_cnn.train(
            [toxic_text, generate_text(random.Random(4), 40).encode()],
            [1, 0],
            replace(SMALL_TRAINING_CONFIG, max_epochs=0),
        )
        return trained_model.embed(
            text_cnn.hash_words_to_buckets(
                [b"grobnikful"], *trained_model.embeddings.shape
            )[0]
        ).max()

    once = b"grobniks aa bb"
    repeated = b"grobniks grobniks aa bb"
    inflected = b"grobniks grobniked grobniky"
    assert (
        0
        < compute_unseen_form_odds(once)
        == compute_unseen_form_odds(repeated)
        < compute_unseen_form_odds(inflected) - 0.5
    )


def test_hash_collisions_and_empty_texts_yield_valid_probabilities():
    rng, labels = random.Random(5), [0, 1] * 10
    texts = [
        b"",
        b"",
        *(generate_toxic_text(rng, 60, label).encode() for label in labels[2:]),
    ]
    trained_model = text_cnn.train(texts, labels, TrainingConfig(hash_bits=8))
    assert all(0 <= score <= 1 for score in trained_model.score(texts))


def test_edge_case_documents_are_scored_by_text_only(
    spark, documents, rows, model, as_if_large
):
    input_df = documents.withColumn(
        "text", F.when(F.col("source") == "code", "you zarfle").otherwise(F.col("text"))
    )
    flagged_df = toxicity.flag_toxic_documents(
        input_df,
        create_labels_df(
            spark, [(None, 1), (rows[0].doc_id, None), (rows[1].doc_id, 0)]
        ),
        model,
    )
    texts = [
        ("you zarfle" if row.source == "code" else row.text or "").encode()
        for row in rows
    ]
    assert [
        score for (score,) in collect_sorted_rows(flagged_df, "score")
    ] == pytest.approx(sorted(model.score(texts)), abs=1e-5)
    assert collect_sorted_rows(
        toxicity.drop_rejected(input_df, flagged_df)
    ) == collect_sorted_rows(documents.where("source IS DISTINCT FROM 'code'"))


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    scores_by_lang = {
        "en": (0.1, 0.2, 0.8, 0.9),
        "fr": (0.1, 0.15, 0.3, 0.4),
        None: (0.6, 0.7, 0.9, 1),
        "de": (0.1, 0.2, 0.3),
    }
    rows = [
        (lang, score, int(index > 1))
        for lang, scores in scores_by_lang.items()
        for index, score in enumerate(scores)
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scores_df = create_small_df(
        spark, rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    thresholds_df = toxicity.calibrate_thresholds(
        scores_df.withColumn("document", F.struct("doc_id")), scores_df, min_examples=2
    )
    assert collect_sorted_rows(thresholds_df) == [
        (None, 0.701),
        ("en", 0.5),
        ("fr", 0.3),
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, documents, rows
):
    labels_df = create_labels_df(
        spark, [(row.doc_id, index % 2) for index, row in enumerate(rows)]
    )
    first, second = (
        toxicity.sample_training_examples(documents.repartition(n), labels_df, 20, 3000)
        for n in (1, 5)
    )
    assert first == second
    assert all(
        0
        < sum(len(text) for _, text, example_label in first if example_label == label)
        <= 3000
        for label in (0, 1)
    )


def test_empty_labels_reject_nothing_and_empty_input_returns_no_rows(
    spark, documents, no_documents
):
    assert set(
        collect_sorted_rows(
            toxicity.flag_toxic_documents(documents, create_labels_df(spark, [])),
            "rejected",
        )
    ) == {(False,)}
    assert toxicity.flag_toxic_documents(
        no_documents, create_labels_df(spark, [(1, 1)])
    ).isEmpty()
