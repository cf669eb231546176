"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir` is the
input table directory. Every stage except the last preserves its input columns, regardless of their names.
Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyward.llm import plans
from tallyward.llm.line_dedup import LineIndex
from tallyward.llm.mixing import apply_mix, plan_mix
from tallyward.llm.simhash import drop_near_duplicates, find_near_duplicates
from tallyward.llm.toxicity import drop_rejected, flag_toxic_documents
from tallyward.session import build_session
from tallyward.sources.workspace import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null text is scored as empty text, a null language forms its own group, and duplicate rows are kept or
    dropped together.
    """
    return drop_rejected(
        docs, flag_toxic_documents(docs, plans.read_training_labels(spark, sf_dir))
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in many documents, without dropping any document.

    Null and empty texts are unchanged. Rows with the same id, including a null id, count as one document.
    """
    return LineIndex.empty(spark, plans.SHARED_LINES).insert(docs).clean(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Duplicate rows form a group, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs, find_near_duplicates(docs, **plans.NEAR_COPIES))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, so that each appears zero, one or two times.

    A null source forms its own group, duplicate rows count separately, and a text without words has size zero.
    """
    return apply_mix(docs, plan_mix(docs, **plans.MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its sequence and offset.

    A null or empty text produces a single chunk containing only the end token.
    """
    return plans.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training input: one row per sequence packed by `run`, with its token ids."""
    return plans.build_token_sequences(_apply_stages(STAGES[:-1], spark, sf_dir))


def _apply_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = plans.read_corpus(spark, sf_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Screen, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write the token sequences, not each piece's place",
    )
    args = parser.parse_args()
    job = training_sequences if args.sequences else run
    job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
