"""Network plans: firewall allowlists and logins from outside the allowed IP ranges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.network import allowlists, locations
from tallyward.network.address_changes import find_address_changes
from tallyward.plans.defaults import TODAY, resolve_output_dir
from tallyward.plans.sql_parts import LOGINS, ipv4, json_integer, json_lines, json_time
from tallyward.sources.stored import write_tables
from tallyward.sources.tables import read_table, read_tables


def _entries_sql(folder: str) -> str:
    """Build SQL that unnests a folder's valid snapshots into entries `e`; `age` is 1 for each account's latest."""
    return f"""(
        SELECT *, unnest(j -> '$[*]') AS e
        FROM (SELECT *, row_number() OVER (PARTITION BY account_name
                                           ORDER BY landed_at DESC, file_path DESC, line_no DESC) AS age
              FROM {json_lines(folder, "ARRAY")}
              WHERE account_name IS NOT NULL AND list_has_all(['OBJECT'], json_type(j, '$[*]'))))"""


_RANGES = f"""(
    SELECT account_name, landed_at, age, e ->> 'ipv4_prefix' AS ip_cidr_range,
           {json_time("e", "effective")} AS effective_date,
           {json_time("e", "expires")} AS expiration_date
    FROM {_entries_sql("egress")} WHERE ip_cidr_range IS NOT NULL)"""

_EXPIRY = """
    (expiration_date::DATE - DATE '2026-06-18')::INT AS days_remaining,
    CASE WHEN days_remaining > 7 THEN 'ACTIVE' WHEN days_remaining >= 0 THEN 'EXPIRING_SOON'
         WHEN days_remaining < 0 THEN 'EXPIRED' END AS expiry_status"""


def endpoint_allowlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current endpoints and invalid snapshots, and return each account's host and port history."""
    snapshots = allowlists.parse_endpoint_snapshots(
        read_table(spark, data_dir, "stage_lines")
    )
    tables = {
        "current_endpoints": allowlists.current_endpoints(snapshots).orderBy(
            "account_name", "endpoint_type", "host"
        ),
        "unreadable_snapshots": allowlists.get_invalid_snapshots(snapshots),
    }
    write_tables(resolve_output_dir(spark, output_dir), tables)
    return allowlists.endpoint_history(snapshots)


ENDPOINT_ALLOWLIST_SQL = f"""
    SELECT account_name, e ->> 'type' AS endpoint_type, e ->> 'host' AS host,
           TRY_CAST({json_integer("e", "port")} AS INT) AS port, count(DISTINCT age) AS snapshot_count,
           max(landed_at) AS last_seen, min(age) = 1 AS is_current
    FROM {_entries_sql("endpoints")} GROUP BY 1, 2, 3, 4"""


def egress_range_expiry(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each account's currently published egress ranges with their expiry status."""
    latest_snapshots = allowlists.get_latest_snapshots(
        allowlists.parse_egress_snapshots(read_table(spark, data_dir, "stage_lines")), 1
    )
    return allowlists.with_expiry_status(
        allowlists.explode_ranges(latest_snapshots).drop("age"),
        "expiration_date",
        today,
    )


EGRESS_RANGE_EXPIRY_SQL = (
    f"SELECT * EXCLUDE (age), {_EXPIRY} FROM {_RANGES} WHERE age = 1"
)


def egress_allowlist_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Sync the stored firewall rules, log the changes, and return egress ranges to add, remove or keep per account."""
    output_dir = resolve_output_dir(spark, output_dir)
    snapshots = allowlists.parse_egress_snapshots(
        read_table(spark, data_dir, "stage_lines")
    )
    tables = {
        "last_snapshots": allowlists.get_latest_snapshots(snapshots, 2),
        "unreadable_snapshots": allowlists.get_invalid_snapshots(snapshots),
    }
    latest_snapshots = write_tables(output_dir, tables)["last_snapshots"]
    allowlists.sync_firewall_rules(latest_snapshots, output_dir)
    return allowlists.diff_rules(latest_snapshots, today)


EGRESS_ALLOWLIST_REFRESH_SQL = f"""
    WITH listed AS (
        SELECT account_name, ip_cidr_range, age, min(effective_date) AS since, max(expiration_date) AS till
        FROM {_RANGES} GROUP BY 1, 2, 3)
    SELECT account_name, ip_cidr_range,
           if(i.age IS NULL, 'ADD', if(p.age IS NULL, 'REMOVE', 'KEEP')) AS rule_action,
           if(p.age IS NULL, i.since, p.since) AS effective_date,
           if(p.age IS NULL, i.till, p.till) AS expiration_date, {_EXPIRY}
    FROM (FROM listed WHERE age = 1) p
    FULL JOIN (FROM listed WHERE age = 2) i USING (account_name, ip_cidr_range)"""


def egress_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net IP addresses added or removed by each egress snapshot, as a minimal set of ranges."""
    return find_address_changes(
        allowlists.parse_egress_snapshots(read_table(spark, data_dir, "stage_lines"))
    )


def network_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login attempts from outside the user's allowed IP ranges."""
    return locations.find_policy_violations(
        *read_tables(spark, data_dir, "login_history", "account_users")
    )


NETWORK_POLICY_AUDIT_SQL = rf"""
    WITH attempts AS (
        SELECT l.*, {ipv4("client_ip")} AS address,
               if(len(allowed_ip_list) > 0, 'USER', 'ACCOUNT') AS policy_level,
               if(len(allowed_ip_list) > 0, allowed_ip_list, ['10.0.0.0/8']) AS entries
        FROM {LOGINS} l LEFT JOIN account_users USING (user_name)),
    tests AS (
        SELECT event_id, address, {ipv4("split_part(entry, '/', 1)")} AS network,
               2 ** (32 - coalesce(TRY_CAST(split_part(entry, '/', 2) AS INT), 32)) AS size
        FROM (SELECT *, unnest(entries) AS entry FROM attempts)
        WHERE regexp_full_match(entry, '[^/]+(/\d\d?)?'))
    SELECT event_id, user_name, client_ip, is_success, policy_level,
           if(address IS NULL, 'NOT_IPV4', 'OUTSIDE_RANGES') AS violation
    FROM attempts ANTI JOIN (FROM tests WHERE size >= 1 AND floor(address / size) = floor(network / size))
    USING (event_id)"""
