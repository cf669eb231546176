"""Parse typed records from the landing area, which stores uploaded and exported files as numbered lines.

The parsers drop only blank lines. A malformed line has `is_readable` set to false and all fields set to
null, so that jobs can skip or quarantine it. For duplicate JSON keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions import json_values
from tallyward.functions.json_values import JsonSchema
from tallyward.functions.times import to_utc_ntz
from tallyward.operators.ordered import with_row_number
from tallyward.operators.ranking import first_per_key
from tallyward.sources.files import Folder


def read_landing_area(spark: SparkSession, root: str) -> DataFrame:
    """Read text, CSV and JSON files at `<root>/<folder>/[<account>/]<file>` as `stage_lines` rows.

    Large files are read in splits, and their lines are numbered across the splits.
    """
    root_depth = (
        Folder(spark, root).find(".")[0].split(":", 1)[1].strip("/").count("/") + 1
    )
    path_parts = F.array_remove(
        F.split(F.regexp_replace("_metadata.file_path", "^[^:]+:", ""), "/"), ""
    )
    path_parts = F.slice(path_parts, root_depth + 1, F.size(path_parts))
    relative_path = F.url_decode(
        F.replace(F.array_join(path_parts, "/"), F.lit("+"), F.lit("%2B"))
    )
    lines = spark.read.text(root, recursiveFileLookup=True).select(
        relative_path.alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place_in_split"),
        to_utc_ntz("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line_text"),
    )
    return with_row_number(
        lines, ["file_path"], ["split_start", "place_in_split"], "line_no"
    ).select(
        "file_path",
        "line_no",
        F.regexp_extract("file_path", "^([^/]+)/", 1).alias("folder"),
        F.nullif(F.regexp_extract("file_path", "^[^/]+/([^/]+)/", 1), F.lit("")).alias(
            "account_name"
        ),
        "landed_at",
        "line_text",
    )


def build_file_parts(lines: DataFrame, lines_per_part: int = 4096) -> DataFrame:
    """Group each file's text into numbered parts of bounded size, dropping blank lines and trailing spaces."""
    part_no = F.call_function("div", F.col("line_no"), F.lit(lines_per_part))
    non_blank_lines = lines.withColumn("text", F.rtrim("line_text")).where(
        F.col("text") != ""
    )
    return non_blank_lines.groupBy("file_path", part_no.alias("part_no")).agg(
        F.count("*").alias("line_count"),
        _concat_text_ordered_by("line_no").alias("text"),
    )


def reassemble_files(lines: DataFrame, lines_per_part: int = 4096) -> DataFrame:
    """Return one row per file with its full text. Use `build_file_parts` for files over Spark's 2 GB value limit.

    A large file's lines are sorted and concatenated in parallel; the final aggregation only combines the parts.
    """
    return (
        build_file_parts(lines, lines_per_part)
        .groupBy("file_path")
        .agg(
            F.sum("line_count").alias("line_count"),
            _concat_text_ordered_by("part_no").alias("file_text"),
        )
    )


def parse_csv_records(
    lines: DataFrame, folder: str, fields: Sequence[str]
) -> DataFrame:
    """Parse the lines after the header into exactly `fields`. Values are trimmed, and empty ones become null."""
    schema = ", ".join(f"{name} string" for name in [*fields, "_misfit"])
    record = F.from_csv(
        "line_text", schema, {"escape": '"', "columnNameOfCorruptRecord": "_misfit"}
    )
    is_valid = F.col("_record._misfit").isNull()
    values = {
        name: F.when(is_valid, F.nullif(F.trim(f"_record.{name}"), F.lit("")))
        for name in fields
    }
    parsed = _parse(lines.where(F.col("line_no") > 1), folder, record)
    return parsed.withColumns({**values, "is_readable": is_valid}).drop("_record")


def parse_json_records(lines: DataFrame, folder: str, schema: JsonSchema) -> DataFrame:
    """Parse each line as a JSON object, with one column per field in `schema`."""
    parsed = _parse(
        lines, folder, json_values.members(json_values.parse("line_text"), schema)
    )
    return parsed.select(
        *lines.columns, "_record.*", F.col("_record").isNotNull().alias("is_readable")
    )


def parse_json_snapshots(
    lines: DataFrame, folder: str, schema: JsonSchema
) -> DataFrame:
    """Lines that each hold one account's JSON array of objects, as the list `entries`."""
    entries = json_values.parse_object_array(json_values.parse("line_text"), schema)
    parsed = _parse(lines, folder, F.when(F.col("account_name").isNotNull(), entries))
    return parsed.withColumnRenamed("_record", "entries").withColumn(
        "is_readable", F.isnotnull("entries")
    )


def get_latest_records(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest record per key, by file path and line number, so later uploads override earlier ones."""
    return first_per_key(records, key_cols, [F.desc("file_path"), F.desc("line_no")])


def build_quarantine_rows(records: DataFrame, reason: Column) -> DataFrame:
    """Return quarantine rows for the records with a non-null `reason`."""
    return records.select(
        "file_path", "line_no", reason.alias("reason"), "line_text"
    ).dropna(subset="reason")


def _parse(lines: DataFrame, folder: str, record: Column) -> DataFrame:
    """Add `_record` via a generator, which blocks predicate pushdown so that lines are not parsed twice."""
    lines.sparkSession.conf.set(json_values.ALLOW_DUPLICATE_KEYS_CONF, "true")
    non_blank_lines = lines.where(
        (F.col("folder") == folder) & F.col("line_text").rlike(r"\S")
    )
    return non_blank_lines.withColumn("_record", F.explode(F.array(record)))


def _concat_text_ordered_by(order_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, "text")))["text"], "\n"
    )
