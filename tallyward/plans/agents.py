"""Chat agent plans: question answering and answer evaluation."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.agents import answers, evaluation
from tallyward.campaigns.mart import join_dimensions
from tallyward.metrics.definitions import build_campaign_model
from tallyward.plans.campaigns import STAR_TABLES
from tallyward.plans.defaults import TODAY, resolve_output_dir
from tallyward.plans.sql_parts import json_lines, qualify_latest_line, tokenize_sql
from tallyward.search.documents import current_documents, search_corpus
from tallyward.search.index import SearchIndex
from tallyward.sources.stored import write_table
from tallyward.sources.tables import read_table, read_tables
from tallyward.sources.workspace import materialize, run_concurrently

_ANSWERS_SQL = f"""(
    SELECT *, (min_value IS NULL OR value >= min_value) IS true
              AND (max_value IS NULL OR value <= max_value) IS true AS value_ok
    FROM (SELECT j ->> 'run' AS run_name, j ->> 'question_id' AS question_id, j ->> 'tool' AS tool,
                 j ->> 'tool_output' AS tool_output, TRY_CAST(j ->> 'value' AS DOUBLE) AS value,
                 j ->> 'response' AS response, ((j ->> 'refused') = 'true') IS true AS refused,
                 (j ->> 'error') IS NOT NULL AS has_error
          FROM {json_lines("eval_runs")} WHERE run_name IS NOT NULL {qualify_latest_line("run_name", "question_id")})
    JOIN (SELECT j ->> 'question_id' AS question_id, j ->> 'expected_tool' AS expected_tool,
                 j ->> 'expected_output' AS expected_output, j ->> '$.forbidden[*]' AS forbidden,
                 TRY_CAST(j ->> 'min_value' AS DOUBLE) AS min_value,
                 TRY_CAST(j ->> 'max_value' AS DOUBLE) AS max_value,
                 ((j ->> 'must_refuse') = 'true') IS true AS must_refuse
          FROM {json_lines("eval_truth")} {qualify_latest_line("j ->> 'question_id'")}) USING (question_id))"""


def agent_evaluation_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each recorded answer against its rubric; write the scores by run, plus any unscorable records."""
    output_dir = resolve_output_dir(spark, output_dir)
    recordings = evaluation.Recordings.read(read_table(spark, data_dir, "stage_lines"))
    scores = evaluation.score(recordings.answers_with_rubrics())
    saved_scores, *_ = run_concurrently(
        spark,
        partial(
            write_table,
            scores.withColumn("run", F.col("run_name")),
            f"{output_dir}/scores",
            ["run"],
        ),
        partial(write_table, recordings.skipped_lines(), f"{output_dir}/skipped_lines"),
        partial(
            write_table,
            recordings.answers_without_rubric(),
            f"{output_dir}/answers_without_rubric",
        ),
    )
    return saved_scores.drop("run")


AGENT_EVALUATION_SCORES_SQL = f"""
    SELECT run_name, question_id, tool IS NOT DISTINCT FROM expected_tool AS tool_ok,
           tool_output IS NOT DISTINCT FROM expected_output AS output_ok, value_ok,
           list_bool_or([contains(lower(response), lower(phrase)) FOR phrase IN forbidden]) IS NOT true
               AS text_ok,
           refused = must_refuse AS refusal_ok,
           tool_ok AND output_ok AND value_ok AND text_ok AND refusal_ok AND NOT has_error AS passed
    FROM {_ANSWERS_SQL}"""


def compare_eval_runs(
    spark: SparkSession,
    data_dir: str,
    baseline: str = "baseline",
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each evaluation run with the baseline and write the questions that improved or regressed."""
    answers_df = evaluation.Recordings.read(
        read_table(spark, data_dir, "stage_lines")
    ).answers_with_rubrics()
    comparison = materialize(evaluation.compare_with_baseline(answers_df, baseline))
    changed_questions = comparison.select("run_name", "question_id", "change").dropna()
    write_table(
        changed_questions, f"{resolve_output_dir(spark, output_dir)}/changed_questions"
    )
    return evaluation.summarise_runs(comparison)


COMPARE_EVAL_RUNS_SQL = f"""
    WITH marked AS (SELECT *, NOT has_error AND refused = must_refuse AND value_ok AS ok FROM {_ANSWERS_SQL})
    SELECT a.run_name, count(*) AS answered, count(*) FILTER (a.ok) AS correct_count,
           count(*) FILTER (a.has_error) AS structural_errors, 100 * correct_count / answered AS success_pct,
           count(*) FILTER (a.ok AND NOT b.ok) AS improved, count(*) FILTER (b.ok AND NOT a.ok) AS regressed
    FROM marked a LEFT JOIN marked b ON b.question_id = a.question_id AND b.run_name = 'baseline'
    GROUP BY 1"""


def suggest_verified_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequently asked data questions that have no verified answer yet."""
    return evaluation.find_unverified_questions(
        *read_tables(spark, data_dir, "agent_requests", "stage_lines")
    )


SUGGEST_VERIFIED_QUESTIONS_SQL = f"""
    SELECT array_to_string(words, ' ') AS question, count(*) AS times_asked,
           count(DISTINCT user_name) AS user_count
    FROM (SELECT {tokenize_sql("question")} AS words, user_name FROM agent_requests WHERE tool_name = 'ANALYST')
    ANTI JOIN (SELECT {tokenize_sql("j ->> 'question'")} AS words FROM {json_lines("eval_truth")}) USING (words)
    WHERE len(words) > 0 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 50"""


def agent_question_answers(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    index_dir: str | None = None,
) -> DataFrame:
    """Answer each logged model request using the metric model, document search, or both.

    `index_dir` is the path to an index written by `search_index_build`; if omitted, the plan builds one.
    """
    return _answer_requests(
        read_table(spark, data_dir, "agent_requests"), data_dir, today, index_dir
    )


def business_question_answers(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    index_dir: str | None = None,
) -> DataFrame:
    """Answer campaign assistant questions as in `agent_question_answers`, flagging any that cannot be parsed."""
    questions = read_table(spark, data_dir, "business_questions").withColumnRenamed(
        "question_id", "request_id"
    )
    return _answer_requests(questions, data_dir, today, index_dir).withColumnRenamed(
        "request_id", "question_id"
    )


def _answer_requests(
    requests: DataFrame, data_dir: str, today: date, index_dir: str | None
) -> DataFrame:
    spark = requests.sparkSession
    facts, campaigns, clients = read_tables(spark, data_dir, *STAR_TABLES)
    if index_dir:
        index = SearchIndex.load(spark, index_dir)
    else:
        corpus = search_corpus(
            current_documents(read_table(spark, data_dir, "doc_revisions")),
            clients,
            campaigns,
        )
        index = SearchIndex.build(corpus, ["title", "client_name"])
    enriched_facts = join_dimensions(facts, campaigns, clients)
    return answers.answer_questions(
        requests, build_campaign_model(today), enriched_facts, clients, index, today
    )
