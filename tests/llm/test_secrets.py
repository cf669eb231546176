"""All credentials in this module are fake: random strings created for testing."""

import hashlib
import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from tallyward.llm import secrets
from tallyward.sources.tables import create_small_df
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import physical_plan, collect_sorted_rows

FINDING_SCHEMA = (
    "candidate string, path string, before string, after string, is_secret boolean"
)
FAKE_SECRET = "q7Zp2LxW9vB4nT6yH1cK8mR3"


def generate_findings(spark, count: int, seed: int):
    """Generate labelled findings where each type of false positive differs from a true secret in one attribute."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        path = rng.choice(["app/settings", "deploy/settings", "web", None])
        secret = {
            "candidate": key,
            "path": path,
            "before": f"{generate_text(rng, 2)} token = ",
            "after": generate_text(rng, 2),
        }
        false_positive_overrides = [
            {"candidate": key[:9]},
            {"candidate": "".join(sorted(key))},
            {
                "candidate": "".join(
                    word.title() for word in rng.choices(secrets.DICTIONARY, k=5)
                )
            },
            {"path": "tests/settings"},
            {"before": f"{generate_text(rng, 2)} commit = "},
        ]
        override = rng.choice([{}, rng.choice(false_positive_overrides)])
        rows.append((*(secret | override).values(), not override))
    return create_small_df(
        spark,
        [*rows, (None, None, None, None, True), (FAKE_SECRET, None, None, None, None)],
        FINDING_SCHEMA,
    )


@pytest.fixture(scope="module")
def forest(spark):
    return secrets.fit_forest(generate_findings(spark, 3000, seed=1), max_findings=2000)


def test_forest_rejects_all_false_positive_types_in_holdout_set(spark, forest):
    holdout_df = generate_findings(spark, 1000, seed=2).dropna(
        subset=["candidate", "is_secret"]
    )
    scored_df = secrets.score_candidates(holdout_df, forest, "is_secret")
    assert (
        sum(
            is_secret == (score >= 0.5)
            for is_secret, score in collect_sorted_rows(scored_df)
        )
        >= 980
    )


def test_finds_candidates_with_correct_offsets_anywhere_in_text(spark, documents, rows):
    long_text = generate_text(random.Random(3), 50_000)
    texts = {
        1: f"📣 token = \"{FAKE_SECRET}\"\npwd:'hunter2!!' x=short {FAKE_SECRET}",
        2: f"{long_text} {FAKE_SECRET}",
        3: FAKE_SECRET,
        4: None,
        None: "",
    }
    actual = collect_sorted_rows(
        secrets.find_candidates(
            create_documents_df(spark, [*texts.items(), (3, FAKE_SECRET)]), "source"
        )
    )
    expected = [
        (1, 11, FAKE_SECRET),
        (1, 42, "hunter2!!"),
        (1, 61, FAKE_SECRET),
        (2, len(long_text) + 1, FAKE_SECRET),
        (3, 0, FAKE_SECRET),
    ]
    assert [
        (doc_id, start, candidate) for doc_id, _, start, candidate, *_ in actual
    ] == expected
    for doc_id, _, start, candidate, before, after in actual:
        assert texts[doc_id][start - len(before) :].startswith(
            before + candidate + after
        )
    assert secrets.find_candidates(documents, "source").isEmpty()


def test_finds_assigned_value_and_context_across_long_whitespace_runs(spark):
    prefix = "my_long_service_password" + " " * 200 + "=" + " \t" * 100 + '"'
    text = f'{prefix}Zq8#kT2m!x9w"{" " * 100}one two three'
    actual = collect_sorted_rows(
        secrets.find_candidates(create_documents_df(spark, [(1, text)]), "source")
    )
    assert actual[1][2:] == (
        len(prefix),
        "Zq8#kT2m!x9w",
        prefix[3:],
        f'"{" " * 100}one two',
    )


def test_candidates_match_reference_scan(spark):
    def reference_scan(text: str):
        offset = 0
        while offset < len(text):
            value = text[offset + 1 :].lstrip(" \t")
            value = value[value[:1] in ("'", '"') :]
            assigned_value = re.split("[ \t\n'\"]", value)[0]
            candidate = re.split("[^A-Za-z0-9+/_-]", text[offset:])[0]
            if text[offset] in "=:" and len(assigned_value) >= 8:
                offset = len(text) - len(value)
                candidate = assigned_value
            elif len(candidate) < 16:
                offset += 1
                continue
            yield offset, candidate
            offset += len(candidate)

    rng = random.Random(4)
    texts = [
        "".join(rng.choices([*"=: \t\n'\"é📣", "   ", "aB3_", "x/y+z-19"], k=60))
        for _ in range(200)
    ]
    candidates_df = secrets.find_candidates(
        create_documents_df(spark, list(enumerate(texts))), "source"
    )
    expected = [
        (doc_id, *hit)
        for doc_id, text in enumerate(texts)
        for hit in reference_scan(text)
    ]
    assert (
        collect_sorted_rows(candidates_df, "doc_id", "start", "candidate") == expected
    )


def test_forest_sql_probabilities_match_fitted_model(spark, monkeypatch):
    models = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[-1],
    )
    forest = secrets.fit_forest(
        generate_findings(spark, 200, seed=3), trees=5, max_depth=4, context_words=8
    )
    features_df = secrets.features(
        generate_findings(spark, 200, seed=4).dropna(),
        forest.context_words,
        forest.dictionary,
    )
    predictions_df = models[0].transform(
        VectorAssembler(inputCols=features_df.columns, outputCol="features").transform(
            features_df
        )
    )
    sql_probability_col = forest.probability(features_df.columns).alias("sql")
    comparison_df = predictions_df.select(
        sql_probability_col, vector_to_array("probability")[1].alias("model")
    )
    sql_scores, model_scores = zip(*collect_sorted_rows(comparison_df))
    assert len(set(sql_scores)) > 5 and sql_scores == pytest.approx(
        model_scores, abs=1e-12
    )


def test_large_forest_compiles_without_codegen_fallback(spark, configure):
    configure({"spark.sql.codegen.fallback": "false"})
    nodes = []
    for length_threshold in range(2000):
        left_idx = len(nodes) + 1
        right_idx = len(nodes) + 2
        leaves = secrets.Node(0, 0.0, left_idx, left_idx, 0.0), secrets.Node(
            0, 0.0, right_idx, right_idx, 1.0
        )
        nodes += [
            secrets.Node(0, float(length_threshold), left_idx, right_idx, 0.5),
            *leaves,
        ]
    stump_forest = secrets.SecretForest(
        tuple(nodes), tuple(range(0, len(nodes), 3)), 2, (), secrets.DICTIONARY
    )
    findings_df = secrets.scan(
        create_documents_df(spark, [(1, FAKE_SECRET), (2, FAKE_SECRET * 100)]),
        stump_forest,
        "source",
    )
    assert collect_sorted_rows(findings_df, "doc_id", "score") == [
        (1, len(FAKE_SECRET) / 2000),
        (2, 1.0),
    ]


def test_scan_classifies_without_leaking_secrets_or_using_python_udfs(spark, forest):
    rows = [
        (None, f"token = {FAKE_SECRET}", None, None),
        (2, f"commit = {FAKE_SECRET}"),
        (3, f"token = {FAKE_SECRET}", "en", "tests/a"),
    ]
    documents = create_documents_df(spark, rows)
    findings_df = secrets.scan(documents, forest, "source")
    assert collect_sorted_rows(findings_df, "doc_id", "start", "is_secret") == [
        (None, 8, True),
        (2, 9, False),
        (3, 8, False),
    ]
    assert set(collect_sorted_rows(findings_df, "sha256")) == {
        (hashlib.sha256(FAKE_SECRET.encode()).hexdigest(),)
    }
    assert FAKE_SECRET not in str(collect_sorted_rows(findings_df))
    plan = physical_plan(
        secrets.score_candidates(secrets.find_candidates(documents, "source"), forest)
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "UDF", "RDD"))


def test_extracts_candidate_features(spark):
    finding_df = create_small_df(
        spark,
        [("myToken-42", "a/Tests.py", "one two three key=", "", True)],
        FINDING_SCHEMA,
    )
    context_words = ["path:tests", "before:key", "before:one", "after:key"]
    assert collect_sorted_rows(
        secrets.features(finding_df, context_words, ["to", "token"])
    ) == [(10, 0.4, 0.2, 0.1, 0.1, 0, 0.5, 1, 1, 0, 0)]


def test_untrained_forest_flags_all_candidates_and_handles_empty_input(
    spark, no_documents
):
    untrained_forest = secrets.fit_forest(create_small_df(spark, [], FINDING_SCHEMA))
    assert collect_sorted_rows(
        secrets.scan(
            create_documents_df(spark, [(1, FAKE_SECRET)]), untrained_forest, "source"
        ),
        "is_secret",
    ) == [(True,)]
    assert secrets.scan(no_documents, untrained_forest, "source").isEmpty()
