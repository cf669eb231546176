"""Input tables and their declared schemas. Each table is stored at `<data_dir>/<name>.parquet`."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OBJECTS_READ_TYPE = "array<struct<object_name string, column_names array<string>>>"

SCHEMAS = {
    "dim_client": """
        client_id bigint, client_name string, vertical string, tier string, client_comment string,
        data_region string, contact_email string""",
    "dim_campaign": """
        campaign_id bigint, client_id bigint, channel_name string, campaign_name string, objective string,
        budget decimal(12,2), start_date date, end_date date, status string""",
    "fact_daily_performance": """
        perf_id bigint, campaign_id bigint, channel_name string, channel_type string, client_id bigint,
        perf_date date, impressions bigint, clicks bigint, conversions bigint, spend decimal(12,2),
        revenue decimal(14,2), daily_budget_allocation decimal(12,2)""",
    "doc_revisions": """
        revision_id bigint, doc_id bigint, client_id bigint, campaign_id bigint, doc_type string,
        title string, content_text string, created_date date, data_region string,
        authorized_ids array<string>, embedding array<float>, is_deleted boolean, updated_at timestamp_ntz""",
    "agent_requests": """
        request_id bigint, start_time timestamp_ntz, user_name string, role_name string, surface string,
        model_name string, inference_region string, tokens_granular string, token_credits decimal(18,6),
        tool_name string, question string, search_filter string, embedding array<float>""",
    "query_history": """
        query_id string, query_text string, database_name string, schema_name string, query_type string,
        user_name string, role_name string, warehouse_name string, warehouse_size string,
        execution_status string, error_message string, start_time timestamp_ntz, end_time timestamp_ntz,
        total_elapsed_time bigint, queued_overload_time bigint, compilation_time bigint,
        execution_time bigint, bytes_scanned bigint, bytes_sent_over_the_network bigint,
        rows_produced bigint, partitions_scanned bigint, partitions_total bigint,
        credits_used_cloud_services decimal(18,6), visible_at timestamp_ntz""",
    "access_history": f"""
        query_id string, query_start_time timestamp_ntz, user_name string, access_source string,
        direct_objects_accessed {_OBJECTS_READ_TYPE}, base_objects_accessed {_OBJECTS_READ_TYPE},
        objects_modified array<struct<object_name string, column_name string, source_columns array<string>>>,
        object_modified_by_ddl string, visible_at timestamp_ntz""",
    "login_history": """
        event_id bigint, event_timestamp timestamp_ntz, user_name string, client_ip string,
        reported_client_type string, client_application_id string, client_version string, is_success string,
        error_code string, error_message string, first_authentication_factor string,
        second_authentication_factor string, visible_at timestamp_ntz""",
    "metering_history": """
        usage_id bigint, account_name string, service_type string, start_time timestamp_ntz,
        warehouse_name string, resource_monitor string, query_id string, query_start_time timestamp_ntz,
        credits_used decimal(18,6), credits_used_compute decimal(18,6),
        credits_used_cloud_services decimal(18,6), visible_at timestamp_ntz""",
    "account_users": """
        user_name string, login_name string, display_name string, email string, default_role string,
        default_warehouse string, disabled string, account_ids array<string>, allowed_ip_list array<string>,
        credit_limits struct<cli bigint, desktop bigint, web bigint>""",
    "role_grants": """
        grantee_name string, granted_to string, granted_role string, privilege string, granted_on string,
        object_name string, granted_by string, created_on timestamp_ntz""",
    "stage_lines": """
        file_path string, line_no bigint, folder string, account_name string, landed_at timestamp_ntz,
        line_text string""",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, props string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int, c_acctbal double",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "doc_assignments": "assignment_id bigint, doc_id bigint, account_id string",
    "business_questions": "question_id bigint, asked_at timestamp_ntz, user_name string, question string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return create_small_df(spark, [], SCHEMAS[name])


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. of settings) via Arrow, so it has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
