"""Small test corpora with many edge cases. All texts are synthetic."""

import random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

# Extra columns whose names collide with columns that the operators use.
CONFLICTING_COLUMNS = "row document keys lost size score rank copies identity fingerprint spans _rank _range n_dropped".split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame backed by multiple files, adding `n_chars` and the conflicting columns."""
    schema = "doc_id bigint, text string, lang string, source string"
    df = create_small_df(spark, [Document(*row) for row in rows], schema)
    extra_columns = {
        "n_chars": F.length("text").cast("bigint"),
        **{name: F.lit(name) for name in CONFLICTING_COLUMNS},
    }
    return materialize(df.withColumns(extra_columns).repartition(4))


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "Lo", "mi", "ñu", "Ré", "s"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Generate a corpus in which a third of the rows duplicate one text and others share lines and passages."""
    rng = random.Random(2)
    lines = [generate_text(rng, 9) for _ in range(12)] + ["é" * 39, "é" * 40]
    passage = generate_text(rng, 50)
    duplicate_text = generate_text(rng, 45)
    base_words = generate_text(rng, 400).split()

    def make_text_with_shared_lines() -> str:
        doc_lines = [
            *rng.choices(lines, k=2),
            generate_text(rng, 20),
            rng.choice(["", "", passage, passage[:120]]),
        ]
        return "\n".join(
            rng.choice([line, f" \t{line}\r", line.replace("k", "K")])
            for line in doc_lines
        )

    def make_near_duplicate() -> str:
        index = rng.randrange(len(base_words))
        return " ".join([*base_words[:index], "changed", *base_words[index + 1 :]])

    texts = [make_text_with_shared_lines() for _ in range(35)] + [
        make_near_duplicate() for _ in range(8)
    ]
    texts += [
        rng.choice([duplicate_text, duplicate_text.replace("k", "K")])
        for _ in range(30)
    ] + [duplicate_text.upper()]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "\n",
        "one",
        "two\x0bwords",
        "nul\x00 \x1c   📣",
        "echo " * 80,
    ]
    texts += [f"{generate_text(rng, 60_000)}\n{lines[0]}\n{passage}"]
    ids = rng.sample(range(-50, 500), len(texts))
    sources = ["web"] * 4 + ["books", "Books", "code", "écrits", None]
    rows = [
        Document(doc_id, text, rng.choice(["en", "fr", None]), rng.choice(sources))
        for doc_id, text in zip(ids, texts)
    ]
    max_id_doc = Document(2**63 - 1, generate_text(rng, 40))
    duplicate_id_rows = [max_id_doc, max_id_doc, rows[0], Document(ids[1], texts[2])]
    return [
        *rows,
        *duplicate_id_rows,
        Document(None, duplicate_text),
        Document(None, lines[1]),
    ]
