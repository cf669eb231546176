"""Secret scanning: a regex extracts candidates, and a random forest filters out the false positives.

The features are a candidate's length, character class transitions, dictionary word coverage, path and
surrounding words. The forest is trained with MLlib, flattened into a node table and evaluated as a column
expression, so a scan uses only built-in functions and starts no Python worker.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm.corpus import document_key, seeded_sample
from tallyward.sources.workspace import materialize, new_temp_path

# A candidate is an assigned value of eight or more characters, or any run of 16 or more key characters.
_ASSIGNMENT = r"""[=:][ \t]*+["']?+"""
# Java's regex engine matches explicitly listed characters with one table lookup, but tests ranges sequentially.
_KEY_CHARACTER = f"[{string.ascii_letters}{string.digits}+/_-]"
_CANDIDATE = _ASSIGNMENT + r"""[^\s"']{8,}|""" + _KEY_CHARACTER + "{16,}"
_WORDS_BEFORE, _WORDS_AFTER = 3, 2

# Words that are common in identifiers and placeholders in code and config, but not in random strings.
DICTIONARY = tuple("""
    access account add admin and api app application auth base build cache change check class client code com config
    connection context count create data database default demo dummy env error event example fake false field file for
    format get handler here host http index info input insert item key list local log manager max message model name
    new none not null number object org output page password path placeholder private public read redacted replace
    request response result sample secret server service session set size source state status string system test text
    the this time todo token true type update url user value version with www xxx your
    """.split())


class Node(NamedTuple):
    """A decision tree node: go `left` if `feature` is at most `threshold`, else `right`. A leaf points to itself."""

    feature: int
    threshold: float
    left: int
    right: int
    secret_share: float


@dataclass(frozen=True)
class SecretForest:
    """A flattened random forest: the `nodes` of all trees, their root indices and the feature vocabularies."""

    nodes: tuple[Node, ...]
    roots: tuple[int, ...]
    depth: int
    context_words: tuple[str, ...]
    dictionary: tuple[str, ...]

    def probability(self, feature_columns: Sequence[str]) -> Column:
        """Return the fraction of secrets in the leaf that a row of `features` reaches, averaged over all trees.

        The nodes are array literals, so Spark's generated code does not grow with the forest.
        """

        def mean_probability(inputs: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = (
                    inputs.values[inputs.feature[node]] <= inputs.threshold[node]
                )
                return F.when(goes_left, inputs.left[node]).otherwise(
                    inputs.right[node]
                )

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + inputs.secret_share[
                        F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
                    ]
                )

            return F.aggregate(
                _array_literal(self.roots), F.lit(0.0), add_tree_score
            ) / len(self.roots)

        fields = [
            _array_literal(values).alias(name)
            for name, values in zip(Node._fields, zip(*self.nodes))
        ]
        # As a lambda argument these are evaluated once per row. Inlined, they could be re-evaluated at every step.
        return F.transform(
            F.array(F.struct(F.array(*feature_columns).alias("values"), *fields)),
            mean_probability,
        )[0]


def find_candidates(documents: DataFrame, path_column: str = "path") -> DataFrame:
    """Extract candidates as `(doc_id, path, start, candidate, before, after)`; `start` is a 0-based code point offset.

    `before` holds up to three preceding words and `after` up to two following ones, at any distance, bounded by
    the neighbouring candidates. Texts are scanned in full. Null texts, empty texts and empty input yield no
    candidates. Rows are deduplicated by id, path and text.
    """
    text = F.col("text").cast("string")
    split_df = documents.where(text.rlike(_CANDIDATE)).select(
        document_key(),
        F.col(path_column).cast("string").alias("path"),
        F.regexp_extract_all(text, F.lit(_CANDIDATE), 0).alias("hit"),
        F.split(text, _CANDIDATE).alias("gap"),
    )
    previous_hits = F.array_prepend("hit", "")
    next_gaps = F.slice("gap", 2, F.size("hit"))
    parts = F.arrays_zip(
        "hit", "gap", previous_hits.alias("previous_hit"), next_gaps.alias("next_gap")
    )
    hits = split_df.select(
        "document", "path", F.posexplode(parts).alias("number", "part")
    ).where(F.isnotnull("part.hit"))
    assignment_prefix = F.regexp_extract("part.hit", f"^{_ASSIGNMENT}", 0)
    reversed_before = _first_words(
        F.reverse(F.concat("part.previous_hit", "part.gap")), _WORDS_BEFORE
    )
    candidates = hits.select(
        "document",
        "path",
        "number",
        (F.length("part.gap") + F.length("part.hit")).alias("advance"),
        F.substr("part.hit", F.length(assignment_prefix) + 1).alias("candidate"),
        F.concat(F.reverse(reversed_before), assignment_prefix).alias("before"),
        _first_words(F.col("part.next_gap"), _WORDS_AFTER).alias("after"),
    ).dropDuplicates()
    end = F.sum("advance").over(
        Window.partitionBy("document", "path").orderBy("number")
    )
    start = (end - F.length("candidate")).alias("start")
    return candidates.select(
        "document.doc_id", "path", start, "candidate", "before", "after"
    )


def fit_forest(
    findings: DataFrame,
    max_findings: int = 10_000,
    trees: int = 20,
    max_depth: int = 8,
    context_words: int = 48,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Train on a seeded sample of at most `max_findings` rows of `(candidate, path, before, after, is_secret)`.

    Findings with a null candidate or label are skipped. If there are no false positives, training is skipped
    and every candidate is classified as a secret. The findings should cover every kind of secret and benign
    string expected in a scan, as the forest is unreliable on out-of-distribution input.
    """
    labelled = findings.select(
        "candidate",
        "path",
        "before",
        "after",
        F.col("is_secret").cast("double").alias("label"),
    )
    labelled = labelled.dropna(subset=["candidate", "label"])
    # The sample contains secrets, so cache it rather than write it to the shared directory.
    sample = seeded_sample(labelled, max_findings, seed, *labelled.columns).cache()
    try:
        min_label, max_label = sample.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            leaf = Node(0, 0.0, 0, 0, secret_share=float(min_label != 0))
            return SecretForest((leaf,), (0,), 0, (), tuple(dictionary))
        word_counts = (
            sample.select(F.explode(_context_features()).alias("word"))
            .groupBy("word")
            .count()
        )
        vocab = tuple(
            row.word
            for row in word_counts.orderBy(F.desc("count"), "word")
            .limit(context_words)
            .collect()
        )
        training_df = features(sample, vocab, dictionary, "label")
        feature_columns = training_df.columns[1:]
        classifier = RandomForestClassifier(
            numTrees=trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        model = classifier.fit(
            VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
                training_df
            )
        )
    finally:
        sample.unpersist()
    model.save(path := new_temp_path(findings.sparkSession, "forest"))
    nodes, roots = _flatten_trees(findings.sparkSession.read.parquet(f"{path}/data"))
    return SecretForest(nodes, roots, max_depth, vocab, tuple(dictionary))


def features(
    candidates: DataFrame,
    context_words: Sequence[str],
    dictionary: Sequence[str],
    *keep_columns: str,
) -> DataFrame:
    """Return `keep_columns` followed by the feature columns of each candidate."""
    candidate = F.col("candidate")
    length = F.greatest(F.length("candidate"), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return (
            F.length(candidate) - F.length(F.regexp_replace(candidate, pattern, ""))
        ) / length

    num_runs = F.regexp_count(
        candidate, F.lit(r"\p{Ll}+|\p{Lu}+|\d+|[^\p{Ll}\p{Lu}\d]+")
    )
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    return candidates.withColumn("context", _context_features()).select(
        *keep_columns,
        F.length(candidate).alias("length"),
        ((num_runs - 1) / length).alias("transitions"),
        match_ratio(r"\d").alias("digits"),
        match_ratio(r"\p{Lu}").alias("capitals"),
        match_ratio(r"[^\p{L}\d]").alias("signs"),
        candidate.rlike(r"^//[^/:@]*+:[^/@]++@").cast("int").alias("login_in_url"),
        match_ratio(f"(?iu){dictionary_pattern}").alias("dictionary_coverage"),
        *(
            F.array_contains("context", word).cast("int").alias(f"word_{n}")
            for n, word in enumerate(context_words)
        ),
    )


def score_candidates(
    candidates: DataFrame, forest: SecretForest, *keep_columns: str
) -> DataFrame:
    """Return `keep_columns` and `score`, the predicted probability that the candidate is a secret."""
    features_df = features(
        candidates, forest.context_words, forest.dictionary, *keep_columns
    )
    return features_df.select(
        *keep_columns,
        forest.probability(features_df.columns[len(keep_columns) :]).alias("score"),
    )


def scan(
    documents: DataFrame,
    forest: SecretForest,
    path_column: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate, without its plaintext: `doc_id, path, start, length, sha256, score, is_secret`.

    A null path contributes no context words, and a null id stays null. See also `find_candidates`.
    """
    scored = score_candidates(
        find_candidates(documents, path_column),
        forest,
        "doc_id",
        "path",
        "start",
        "candidate",
    )
    length = F.length("candidate").alias("length")
    digest = F.sha2("candidate", 256).alias("sha256")
    # Materialize so that predicate pushdown on the score does not evaluate the forest a second time.
    findings = materialize(
        scored.select("doc_id", "path", "start", length, digest, "score")
    )
    return findings.withColumn("is_secret", F.col("score") >= threshold)


def _first_words(text: Column, count: int) -> Column:
    return F.regexp_extract(text, rf"^(?:\P{{L}}*+\p{{L}}++){{1,{count}}}", 0)


def _context_features() -> Column:
    """Return the path's words, the three before the candidate and the two after, prefixed by source column."""

    def tokenize(column: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(F.coalesce(column, F.lit(""))), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{column}:"), word))

    before = F.slice(F.reverse(tokenize("before")), 1, _WORDS_BEFORE)
    after = F.slice(tokenize("after"), 1, _WORDS_AFTER)
    return F.array_distinct(F.concat(tokenize("path"), before, after))


def _array_literal(values: Sequence[int] | Sequence[float]) -> Column:
    """Build an array column from a single literal instead of one expression per element."""
    element_type = "int" if isinstance(values[0], int) else "double"
    return F.split(F.lit(" ".join(map(repr, values))), " ").cast(
        f"array<{element_type}>"
    )


def _flatten_trees(saved_nodes: DataFrame) -> tuple[tuple[Node, ...], tuple[int, ...]]:
    """Return the nodes of a saved forest, indexed consecutively across trees, and the root indices."""
    nodes_by_key = {
        (row.treeID, row.nodeData.id): row.nodeData for row in saved_nodes.collect()
    }
    indices = {key: index for index, key in enumerate(sorted(nodes_by_key))}

    def build_node(tree_id: int, node_id: int) -> Node:
        node = nodes_by_key[tree_id, node_id]
        secret_share = node.impurityStats[1] / sum(node.impurityStats)
        if node.leftChild < 0:
            return Node(
                0,
                0.0,
                indices[tree_id, node_id],
                indices[tree_id, node_id],
                secret_share,
            )
        children = indices[tree_id, node.leftChild], indices[tree_id, node.rightChild]
        return Node(
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold[0],
            *children,
            secret_share,
        )

    return tuple(build_node(*key) for key in indices), tuple(
        indices[tree_id, node_id] for tree_id, node_id in indices if node_id == 0
    )
