"""Ingest overlapping JSON exports into deduplicated session, event and query tables.

Each stored row tracks the last load merged into it, so retrying a merge after an interruption does not
double-count duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions import json_values
from tallyward.movement.export import get_export_landing, record_schema
from tallyward.movement.feeds import Feed
from tallyward.operators.joins import lookup
from tallyward.operators.ranking import first_per_key
from tallyward.sources.keyed import KeyedTable
from tallyward.sources.staged import parse_json_records, build_quarantine_rows
from tallyward.sources.stored import Landing, PartitionedTable
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

SESSION_FIELDS = {
    "session_id": json_values.integer,
    "created_on": json_values.iso_time,
    "user_name": json_values.text,
    "authentication_method": json_values.text,
    "client_application_id": json_values.text,
    "client_application_version": json_values.text,
    "client_net_address": json_values.text,
}

_DEDUP_ORDER = ("landed_at", "file_path", "line_no")
_NON_KEY_COLUMNS = tuple(name for name in SESSION_FIELDS if name != "session_id")


def ingest_sessions(
    lines: DataFrame, output_dir: str, sessions_per_partition: int = 1_000_000
) -> DataFrame:
    """Ingest new files and return the session table.

    Lines are parsed once and appended to `received_lines` as a load, which is then upserted into the
    session table. A load is complete once its invalid lines have been quarantined.
    """
    spark = lines.sparkSession
    received, quarantine = (
        Landing(spark, f"{output_dir}/{name}")
        for name in ("received_lines", "quarantine")
    )
    schema = _validate_lines(lines).schema
    ingested_files = received.read(schema).select("file_path").distinct()
    received.append(
        _validate_lines(lookup(lines, ingested_files, ["file_path"], "left_anti"))
    )

    def to_session_rows(records: DataFrame, load_id: int) -> DataFrame:
        first_landed_at = F.col("landed_at").alias("first_landed_at")
        return records.where(F.isnull("fault")).select(
            *SESSION_FIELDS,
            *_DEDUP_ORDER,
            *_load_metadata_columns(load_id),
            first_landed_at,
        )

    table_schema = to_session_rows(received.read(schema), 0).schema
    sessions = KeyedTable(
        spark,
        f"{output_dir}/sessions",
        table_schema,
        "session_id",
        sessions_per_partition,
    )
    for load_id in received.loads_ahead_of(quarantine):
        records = received.read(schema, load_id)
        latest_record = F.max(F.struct(*_DEDUP_ORDER, *_NON_KEY_COLUMNS))
        _upsert_load(
            to_session_rows(records, load_id),
            sessions,
            load_id,
            "session_id",
            latest_record,
            "first_landed_at",
        )
        quarantine.append(build_quarantine_rows(records, F.col("fault")))
    return sessions.read().drop(*_DEDUP_ORDER, "last_load")


def deduplicate_sessions(lines: DataFrame) -> DataFrame:
    """Return the first valid record for each session, with its landing time as `visible_at`."""
    first_records = first_per_key(
        _validate_lines(lines).where(F.isnull("fault")), ["session_id"], _DEDUP_ORDER
    )
    return first_records.select(*SESSION_FIELDS, F.col("landed_at").alias("visible_at"))


def ingest_exports(
    spark: SparkSession, feed: Feed, export_dir: str, output_dir: str
) -> DataFrame:
    """Ingest the feed's new export files and return its table: one row per id, with `copies` and `first_run`."""
    exports = get_export_landing(spark, feed, export_dir)
    ingested_files = Landing(spark, f"{output_dir}/ingested_files/{feed.name}")
    schema = record_schema(spark, feed)

    def to_table_rows(records: DataFrame, load_id: int) -> DataFrame:
        return records.select(
            *schema.names[1:],
            *_load_metadata_columns(load_id),
            F.col("run_time").alias("first_run"),
        )

    table_schema = to_table_rows(create_small_df(spark, [], schema), 0).schema
    event_date = F.to_date(feed.time_column).alias("event_date")
    table = PartitionedTable(
        spark, f"{output_dir}/{feed.name}", table_schema, [feed.id_column], event_date
    )
    for load_id in exports.loads_ahead_of(ingested_files):
        records = exports.read(schema, load_id)
        any_record = F.any_value(F.struct(feed.time_column, *feed.audit_columns))
        _upsert_load(
            materialize(to_table_rows(records, load_id)),
            table,
            load_id,
            feed.id_column,
            any_record,
            "first_run",
        )
        ingested_files.append(
            create_small_df(
                spark, [(path,) for path in records.inputFiles()], "file_path string"
            )
        )
    return table.read().drop("last_load")


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Parse session lines and record any validation error in `fault`. Only invalid lines keep their raw text."""
    error_reason = (
        F.when(~F.col("is_readable"), "not one complete JSON object")
        .when(F.isnull("session_id"), "session_id is not an integer")
        .when(F.isnull("created_on"), "created_on is not an ISO time")
    )
    invalid_text = F.when(error_reason.isNotNull(), F.col("line_text"))
    return parse_json_records(lines, "sessions", SESSION_FIELDS).withColumns(
        {"fault": error_reason, "line_text": invalid_text}
    )


def _load_metadata_columns(load_id: int) -> tuple[Column, Column]:
    return F.lit(1).cast("bigint").alias("copies"), F.lit(load_id).alias("last_load")


def _upsert_load(
    incoming: DataFrame,
    table: PartitionedTable | KeyedTable,
    load_id: int,
    key: str,
    record_agg: Column,
    first_seen_column: str,
) -> None:
    """Upsert a load and update `copies`. The aggregate `record_agg` selects each key's other columns as a struct."""
    existing = table.read(table.partitions_of(incoming)).withColumn(
        "merged_load", F.col("last_load")
    )
    merged = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            record_agg.alias("record"),
            F.sum("copies").alias("copies"),
            F.min(first_seen_column).alias(first_seen_column),
            F.max("last_load").alias("last_load"),
            F.zeroifnull(F.max("merged_load")).alias("merged_load"),
        )
    )
    table.upsert(
        merged.where(
            (F.col("last_load") == load_id) & (F.col("merged_load") < load_id)
        ).select("*", "record.*")
    )
