"""DuckDB SQL fragments shared by the plans' queries."""

LOGINS = "(SELECT DISTINCT * FROM login_history)"
QUERIES = "(SELECT DISTINCT * FROM query_history)"
ACCESSES = "(SELECT DISTINCT * FROM access_history)"

DOCUMENTS = """(
    SELECT * FROM doc_revisions
    WHERE NOT is_deleted AND revision_id IN (SELECT max(revision_id) FROM doc_revisions GROUP BY doc_id))"""

STAR_JOIN = """(
    SELECT f.*, c.campaign_name, c.objective, c.budget, c.start_date, c.end_date, c.status,
           k.client_name, k.vertical, k.tier
    FROM fact_daily_performance f
    JOIN dim_campaign c ON c.campaign_id = f.campaign_id
    JOIN dim_client k ON k.client_id = f.client_id)"""

TABLE_READS = """(
    SELECT DISTINCT query_id, user_name, query_start_time, upper(entry.object_name) AS object_name
    FROM (SELECT *, unnest(base_objects_accessed) AS entry FROM access_history)
    WHERE entry.object_name IS NOT NULL)"""


def exact_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a ratio rounded half away from zero, using integers because DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"(({operand})::DECIMAL(38, 6) * 1000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    scaled_quotient = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"((sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DOUBLE / {10**scale})"


def tokenize_sql(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def sorted_list(values: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct({values})), ','), '')"


def csv_lines(folder: str, *fields: str) -> str:
    """Build SQL that parses a folder's CSV lines with exactly these fields. Values are trimmed, and null if empty."""
    pattern = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(fields)) + "$"
    select_list = ", ".join(
        f"""nullif(trim(replace(regexp_replace(regexp_extract(line_text, '{pattern}', {group_index}),
            '^"|"$', '', 'g'), '""', '"'), ' '), '') AS {name}"""
        for group_index, name in enumerate(fields, 1)
    )
    return f"""(
        SELECT file_path, line_no, {select_list} FROM stage_lines
        WHERE folder = '{folder}' AND line_no > 1 AND regexp_matches(line_text, '{pattern}'))"""


def json_lines(folder: str, json_type: str = "OBJECT") -> str:
    """Build SQL that selects a folder's lines of the given JSON type, parsed into column `j`."""
    return f"""(
        SELECT *, TRY_CAST(line_text AS JSON) AS j FROM stage_lines
        WHERE folder = '{folder}' AND json_type(TRY_CAST(line_text AS JSON)) = '{json_type}')"""


def json_integer(json: str, field: str) -> str:
    return f"""(CASE WHEN json_type({json}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({json} ->> '{field}' AS BIGINT) END)"""


def json_time(json: str, field: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({json} ->> '{field}', '\d{{4}}-\d\d-\d\dT[\d:.]+')
        THEN TRY_CAST({json} ->> '{field}' AS TIMESTAMP) END)"""


def qualify_latest_line(*keys: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY file_path DESC, line_no DESC) = 1"


def ipv4(text: str) -> str:
    """Build SQL that converts a dotted-decimal IPv4 address to an integer, or null if it is invalid."""
    octets = f"TRY_CAST(string_split({text}, '.') AS BIGINT[])"
    return rf"""(CASE WHEN regexp_full_match({text}, '\d{{1,3}}(\.\d{{1,3}}){{3}}') AND list_max({octets}) < 256
        THEN (({octets}[1] * 256 + {octets}[2]) * 256 + {octets}[3]) * 256 + {octets}[4] END)"""


SENSITIVE_COLUMNS = f"""(
    SELECT DISTINCT upper(object_name) AS object_name, upper(column_name) AS column_name
    FROM {csv_lines("column_tags", "object_name", "column_name", "tag")} WHERE tag = 'PII')"""
