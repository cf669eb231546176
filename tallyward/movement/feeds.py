"""Audit feed definitions and their export and pull settings."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Feed:
    """An audit log feed. Rows with the same id are duplicates."""

    name: str
    id_column: str
    time_column: str
    audit_columns: tuple[str, ...]
    export_every: timedelta = timedelta(hours=1)
    pull_batch_rows: int = 10000


# Each feed lists the columns that consumers receive in addition to the id and timestamp.
LOGINS = Feed(
    "login_history",
    "event_id",
    "event_timestamp",
    (
        "user_name",
        "client_ip",
        "reported_client_type",
        "is_success",
        "error_code",
        "error_message",
        "first_authentication_factor",
        "second_authentication_factor",
    ),
    export_every=timedelta(minutes=30),
)
QUERIES = Feed(
    "query_history",
    "query_id",
    "start_time",
    (
        "query_text",
        "database_name",
        "schema_name",
        "query_type",
        "user_name",
        "role_name",
        "warehouse_name",
        "execution_status",
        "error_message",
        "end_time",
        "total_elapsed_time",
        "bytes_scanned",
        "rows_produced",
    ),
)
ACCESSES = Feed(
    "access_history",
    "query_id",
    "query_start_time",
    (
        "user_name",
        "direct_objects_accessed",
        "base_objects_accessed",
        "objects_modified",
    ),
    pull_batch_rows=5000,
)

FEEDS = (LOGINS, QUERIES, ACCESSES)
