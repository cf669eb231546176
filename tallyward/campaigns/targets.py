"""Monthly spend targets that planners enter manually and upload as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import MONEY_TYPE
from tallyward.functions.text import normalize_name
from tallyward.operators.joins import lookup
from tallyward.operators.similarity import best_name_match
from tallyward.sources.staged import parse_csv_records


def read_targets(lines: DataFrame) -> DataFrame:
    """Parse and validate the uploaded lines. `fault` holds the validation error, or null for a valid row."""
    records = parse_csv_records(
        lines, "targets", ["client_name", "target_month", "spend_target"]
    )
    is_valid_month = F.col("target_month").rlike(r"\A(?!0000)\d{4}-(0[1-9]|1[0-2])\z")
    is_valid_amount = F.col("spend_target").rlike(r"\A\d{1,12}(\.\d{1,2})?\z")
    return records.withColumn(
        "fault",
        F.when(~F.col("is_readable"), "not exactly three fields")
        .when(F.isnull("client_name"), "no client name")
        .when(~is_valid_month.eqNullSafe(True), "the month is not YYYY-MM")
        .when(~is_valid_amount.eqNullSafe(True), "the target is not an amount"),
    )


def compare_targets_with_spend(
    targets: DataFrame, clients: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compare each valid target with its client's actual monthly spend. Unmatched targets are kept with null actuals."""
    valid_targets = targets.where(F.isnull("fault")).select(
        "file_path",
        "line_no",
        normalize_name("client_name").alias("name"),
        F.col("target_month").cast("date"),
        F.col("spend_target").cast(MONEY_TYPE),
    )
    client_ids = clients.groupBy(normalize_name("client_name").alias("name")).agg(
        F.min("client_id").alias("client_id")
    )
    monthly_spend = facts.groupBy(
        "client_id", F.trunc("perf_date", "month").alias("target_month")
    ).agg(F.sum("spend").alias("spend"))
    actual_spend = F.when(F.isnotnull("client_id"), F.zeroifnull("spend")).cast(
        MONEY_TYPE
    )
    return lookup(
        lookup(valid_targets, client_ids, ["name"]),
        monthly_spend,
        ["client_id", "target_month"],
    ).select(
        "file_path",
        "line_no",
        "target_month",
        "spend_target",
        "client_id",
        actual_spend.alias("actual_spend"),
        (actual_spend - F.col("spend_target")).alias("spend_gap"),
    )


def match_client_names(
    targets: DataFrame, clients: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Fuzzy match each distinct input name to the most similar client, with nulls if none meets `threshold`."""
    normalized_name = normalize_name("client_name").alias("name")
    input_names = targets.select(normalized_name).where(F.col("name") != "").distinct()
    matches = best_name_match(
        input_names,
        clients.select(F.col("client_id").alias("match_id"), normalized_name),
        threshold,
    )
    matched_clients = matches.withColumnRenamed("match_id", "client_id").join(
        clients, "client_id"
    )
    return input_names.join(matched_clients, "name", "left").select(
        F.col("name").alias("typed_name"), "client_id", "client_name", "similarity"
    )
