"""Score an agent's recorded answers against verified questions and compare runs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions import json_values
from tallyward.functions.text import normalize_text
from tallyward.operators.joins import lookup
from tallyward.sources.staged import (
    parse_json_records,
    get_latest_records,
    build_quarantine_rows,
)
from tallyward.sources.workspace import materialize, run_concurrently

RUBRIC_SCHEMA = {
    "question_id": json_values.text,
    "question": json_values.text,
    "expected_tool": json_values.text,
    "expected_output": json_values.text,
    "min_value": json_values.number,
    "max_value": json_values.number,
    "forbidden": json_values.text_list,
    "must_refuse": json_values.boolean,
}
ANSWER_SCHEMA = {
    "run": json_values.text,
    "question_id": json_values.text,
    "tool": json_values.text,
    "tool_output": json_values.text,
    "value": json_values.number,
    "response": json_values.text,
    "refused": json_values.boolean,
    "error": json_values.text,
}


@dataclass(frozen=True)
class Recordings:
    """Rubric and answer lines, each parsed once. Invalid lines have their rejection reason in `fault`."""

    rubric_lines: DataFrame
    answer_lines: DataFrame

    @classmethod
    def read(cls, lines: DataFrame) -> "Recordings":
        def parse(
            folder: str, schema: json_values.JsonSchema, reject_reason: Column
        ) -> DataFrame:
            validation_cols = {
                "fault": reject_reason,
                "line_text": F.when(reject_reason.isNotNull(), F.col("line_text")),
            }
            return materialize(
                parse_json_records(lines, folder, schema).withColumns(validation_cols)
            )

        reject_reason = F.when(~F.col("is_readable"), "not one JSON object").when(
            F.isnull("question_id"), "no question_id"
        )
        parse_rubrics = partial(parse, "eval_truth", RUBRIC_SCHEMA, reject_reason)
        parse_answers = partial(
            parse,
            "eval_runs",
            ANSWER_SCHEMA,
            reject_reason.when(F.isnull("run"), "no run"),
        )
        return cls(*run_concurrently(lines.sparkSession, parse_rubrics, parse_answers))

    def answers_with_rubrics(self) -> DataFrame:
        """Join the latest answer per run and question to the latest rubric for that question."""
        return self._joined("inner")

    def answers_without_rubric(self) -> DataFrame:
        return self._joined("left_anti").select("run_name", "question_id")

    def skipped_lines(self) -> DataFrame:
        rubrics, answers = (
            build_quarantine_rows(df, F.col("fault"))
            for df in (self.rubric_lines, self.answer_lines)
        )
        return rubrics.unionByName(answers)

    def _joined(self, how: str) -> DataFrame:
        rubrics = get_latest_records(
            self.rubric_lines.where(F.isnull("fault")), ["question_id"]
        ).select(*RUBRIC_SCHEMA)
        answers = get_latest_records(
            self.answer_lines.where(F.isnull("fault")), ["run", "question_id"]
        ).select(*ANSWER_SCHEMA)
        answers = answers.fillna(False, "refused").withColumnRenamed("run", "run_name")
        return lookup(
            answers, rubrics.fillna(False, "must_refuse"), ["question_id"], how
        )


def score(answers: DataFrame) -> DataFrame:
    """Return a pass/fail flag per answer stage, so failures can be traced to routing, tool output or response text."""
    has_forbidden_phrase = F.exists(
        "forbidden", lambda phrase: F.lower("response").contains(F.lower(phrase))
    )
    checks = {
        "tool_ok": F.equal_null("tool", "expected_tool"),
        "output_ok": F.equal_null("tool_output", "expected_output"),
        "value_ok": _value_in_range(),
        "text_ok": ~has_forbidden_phrase.eqNullSafe(True),
        "refusal_ok": F.col("refused") == F.col("must_refuse"),
    }
    passed = F.least(*checks) & F.isnull("error")
    return answers.withColumns(checks).select(
        "run_name", "question_id", *checks, passed.alias("passed")
    )


def compare_with_baseline(answers: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Return each answer's correctness and its `change` from the baseline run: IMPROVED, REGRESSED or null."""
    is_correct = (
        F.isnull("error")
        & (F.col("refused") == F.col("must_refuse"))
        & _value_in_range()
    )
    scores = answers.select(
        "run_name",
        "question_id",
        is_correct.alias("is_correct"),
        F.isnotnull("error").alias("has_error"),
    )
    baseline_scores = scores.where(F.col("run_name") == baseline).select(
        "question_id", F.col("is_correct").alias("was_correct")
    )
    current_correct = F.col("is_correct")
    baseline_correct = F.col("was_correct")
    change = F.when(current_correct & ~baseline_correct, "IMPROVED").when(
        baseline_correct & ~current_correct, "REGRESSED"
    )
    return lookup(scores, baseline_scores, ["question_id"]).select(
        *scores.columns, change.alias("change")
    )


def summarise_runs(comparisons: DataFrame) -> DataFrame:
    """Aggregate each run's success rate, error count and changes from the baseline."""
    return comparisons.groupBy("run_name").agg(
        F.count("*").alias("answered"),
        F.count_if("is_correct").alias("correct_count"),
        F.count_if("has_error").alias("structural_errors"),
        (100 * F.count_if("is_correct") / F.count("*")).alias("success_pct"),
        F.count_if(F.col("change") == "IMPROVED").alias("improved"),
        F.count_if(F.col("change") == "REGRESSED").alias("regressed"),
    )


def find_unverified_questions(
    requests: DataFrame, lines: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the most frequent data questions without a verified answer, ignoring case and punctuation."""
    question = normalize_text("question").alias("question")
    verified = (
        parse_json_records(lines, "eval_truth", {"question": json_values.text})
        .select(question)
        .distinct()
    )
    return (
        requests.where(F.col("tool_name") == "ANALYST")
        .groupBy(question)
        .agg(
            F.count("*").alias("times_asked"),
            F.count_distinct("user_name").alias("user_count"),
        )
        .where(F.col("question") != "")
        .join(verified, "question", "left_anti")
        .orderBy(F.desc("times_asked"), "question")
        .limit(limit)
    )


def _value_in_range() -> Column:
    meets_min = F.isnull("min_value") | (F.col("value") >= F.col("min_value"))
    meets_max = F.isnull("max_value") | (F.col("value") <= F.col("max_value"))
    return (meets_min & meets_max).eqNullSafe(True)
