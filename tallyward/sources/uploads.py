"""Ingest uploaded CSV and JSON files with multiline support, accounting for every record and file.

A CSV header must list exactly the schema's fields, in any order and case. A JSON file holds one object or an
array of objects; missing fields are null and extra fields are ignored. Fields are read as strings and then
cast, so a bad value invalidates only its own record. These files are not splittable: each is read by one task.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyward.operators.joins import lookup
from tallyward.sources.stored import write_tables
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

FILE_PATTERNS = {"csv": "*.[cC][sS][vV]", "json": "*.[jJ][sS][oO][nN]"}

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
# Quotes are escaped by doubling. By default, Spark also treats "" as null and NUL as an escape character.
# Override both with Unicode noncharacters, which are reserved for internal use and should not appear in input.
_CSV_DIALECT = {
    "escape": '"',
    "nullValue": "\ufdd0",
    "charToEscapeQuoteEscaping": "\ufdd1",
}


@dataclass(frozen=True)
class Uploads:
    """Ingestion results. `valid` has `(file_path, record_no, record)`, where `record` is a struct of the schema.

    `quarantine` has the same columns, populated where parseable, plus a `reason` and the `raw` text. An unreadable
    file yields one row with a null `record_no`. `files` has read, valid and quarantined record counts per file.
    """

    valid: DataFrame
    quarantine: DataFrame
    files: DataFrame


def ingest_uploads(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    output_dir: str,
    patterns: Mapping[str, str] = FILE_PATTERNS,
) -> Uploads:
    """Read all files under `folder` and overwrite the three output tables. `patterns` maps formats to file globs."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_dfs = (
        _read_raw_rows(spark, folder, schema, file_format, pattern)
        for file_format, pattern in patterns.items()
    )
    raw_rows = materialize(reduce(DataFrame.union, raw_dfs))
    file_uris = spark.read.text(folder, recursiveFileLookup=True).inputFiles()
    all_files = create_small_df(
        spark, [(uri,) for uri in file_uris], "uri string"
    ).select(_uri_to_path("uri"))
    files = materialize(_inspect_files(all_files, raw_rows, schema))

    records = _cast_to_schema(
        lookup(raw_rows, files.where(F.isnull("file_fault")), ["file_path"], "inner"),
        schema,
    )
    invalid_files = files.dropna(subset="file_fault").select(
        "file_path", F.col("file_fault").alias("reason")
    )
    tables = {
        "records": records.where(F.isnull("reason")).drop("reason", "raw"),
        "quarantine": records.dropna(subset="reason").unionByName(
            invalid_files, allowMissingColumns=True
        ),
    }
    valid_df, quarantine_df = write_tables(output_dir, tables).values()
    counts = files.select("file_path", "file_fault", "read_records")
    for count_col, df in (
        ("valid_records", valid_df),
        ("quarantined_records", quarantine_df),
    ):
        counts_per_file = df.groupBy("file_path").agg(
            F.count("record_no").alias(count_col)
        )
        counts = counts.join(counts_per_file, "file_path", "left").fillna(0, count_col)
    return Uploads(
        valid_df, quarantine_df, write_tables(output_dir, {"files": counts})["files"]
    )


def _read_raw_rows(
    spark: SparkSession, folder: str, schema: StructType, file_format: str, pattern: str
) -> DataFrame:
    """Read each row, including CSV headers, as a string array. `place` values are consecutive within a file."""
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*schema.names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    reader = spark.read.options(
        multiLine=True,
        recursiveFileLookup=True,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    rows = reader.load(
        folder, file_format, string_schema, pathGlobFilter=pattern, **_CSV_DIALECT
    )
    return rows.select(
        _uri_to_path("_metadata.file_path"),
        F.monotonically_increasing_id().alias("place"),
        F.lit(file_format == "csv").alias("is_csv"),
        F.array(*(F.col(f"`{name}`") for name in schema.names)).alias("texts"),
        F.col(_CORRUPT_RECORD_COLUMN).alias("corrupt"),
    )


def _uri_to_path(uri_col: str) -> Column:
    encoded_path = F.regexp_replace(uri_col, "^[^:/]+:(//[^/]*)?", "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_path"
    )


def _inspect_files(
    all_files: DataFrame, raw_rows: DataFrame, schema: StructType
) -> DataFrame:
    """Return each file's error (if any), record count, first record offset and schema field `positions`."""
    file_stats = raw_rows.groupBy("file_path").agg(
        F.min("place").alias("place"), F.count("*").alias("rows")
    )
    files = all_files.join(
        file_stats.join(raw_rows, ["file_path", "place"]), "file_path", "left"
    )
    header = F.transform("texts", lambda name: F.lower(F.btrim(name, F.lit(" \ufeff"))))
    header_positions = F.array(
        *(F.array_position(header, name.lower()).cast("int") for name in schema.names)
    )
    positions = F.when(F.col("is_csv"), header_positions).otherwise(
        F.sequence(F.lit(1), F.lit(len(schema)))
    )
    file_error = (
        F.when(F.isnull("rows"), "empty, or neither CSV nor JSON")
        .when(~F.col("is_csv") & F.isnotnull("corrupt"), "not a JSON array of objects")
        .when(
            F.isnotnull("corrupt") | F.array_contains(positions, 0),
            "the header does not name the declared fields",
        )
    )
    num_header_rows = F.col("is_csv").cast("int")
    return files.select(
        "file_path",
        file_error.alias("file_fault"),
        F.when(file_error.isNull(), F.col("rows") - num_header_rows)
        .otherwise(0)
        .alias("read_records"),
        (F.col("place") + num_header_rows).alias("first_place"),
        positions.alias("positions"),
    )


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast raw values to `schema` and flag errors. Strings are unchanged; blanks become null for other types."""
    values, cast_errors = [], []
    for index, field in enumerate(schema):
        raw_value = F.element_at("texts", F.col("positions")[index])
        values.append(raw_value.try_cast(field.dataType).alias(field.name))
        cast_failed = raw_value.try_cast(field.dataType).isNull() & (
            F.trim(raw_value) != ""
        )
        cast_errors.append(
            F.when(cast_failed, f"{field.name} is no {field.dataType.simpleString()}")
        )
    error_message = F.nullif(F.concat_ws("; ", *cast_errors), F.lit(""))
    return rows.where("place >= first_place").select(
        "file_path",
        (F.col("place") - F.col("first_place") + 1).alias("record_no"),
        F.struct(*values).alias("record"),
        F.when(F.isnotnull("corrupt"), f"not exactly {len(schema)} fields")
        .otherwise(error_message)
        .alias("reason"),
        F.coalesce("corrupt", F.to_json("texts")).alias("raw"),
    )
