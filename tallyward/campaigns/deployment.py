"""Deploy the campaign star schema to the session catalog as named tables and a KPI view.

Facts and campaigns use the same bucketing on `campaign_id`, so the view joins them without a shuffle. Clients are
not bucketed: one client may own a large share of the facts, and only a shuffle join can split such a skewed key.

The tables are external, and each deployment writes to new directories. Replacing or dropping them deletes no files.
"""

import logging
import re
import uuid
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.campaigns.mart import MEASURES, row_counts, with_current_status
from tallyward.sources.tables import empty_table
from tallyward.sources.validation import check_table
from tallyward.sources.workspace import run_concurrently

log = logging.getLogger(__name__)

CLIENTS = "dim_client"
CAMPAIGNS = "dim_campaign"
FACTS = "fact_daily_performance"
KPI_VIEW = "campaign_kpi"

_KPI_SQL = f"""
    SELECT perf_id, perf_date, trunc(perf_date, 'month') AS perf_month, trunc(perf_date, 'quarter') AS perf_quarter,
           year(perf_date) AS perf_year, campaign_id, campaign_name, objective, budget AS campaign_budget,
           start_date AS campaign_start_date, end_date AS campaign_end_date, status AS campaign_status,
           client_id, client_name, vertical, tier, channel_name, channel_type, {", ".join(MEASURES)}
    FROM {{schema}}.{FACTS}
    JOIN (SELECT * EXCEPT (client_id, channel_name) FROM {{schema}}.{CAMPAIGNS}) USING (campaign_id)
    JOIN {{schema}}.{CLIENTS} USING (client_id)"""

_CLIENT_QUARTERS_SQL = """
    SELECT client_id, perf_quarter, client_name, count(*) AS fact_rows, count(DISTINCT campaign_id) AS campaign_count,
           CAST(sum(spend) AS DECIMAL(38, 2)) AS total_spend, CAST(sum(revenue) AS DECIMAL(38, 2)) AS total_revenue
    FROM IDENTIFIER(:view) GROUP BY client_id, perf_quarter, client_name"""


@dataclass(frozen=True)
class CampaignCatalog:
    """Manages the campaign tables and KPI view in one catalog `schema`.

    The bucketed join runs one task per bucket. `buckets` defaults to the number of shuffle partitions.
    """

    spark: SparkSession
    schema: str = "campaign_analytics"
    buckets: int | None = None

    def __post_init__(self):
        if not re.fullmatch(r"\w+", self.schema, re.ASCII):
            raise ValueError(f"{self.schema!r} is no plain name for a schema")

    def deploy(
        self, campaigns: DataFrame, clients: DataFrame, today: date, output_dir: str
    ) -> None:
        """Create or replace the dimensions, an empty fact table and the view. Nothing is replaced if validation fails."""
        run_concurrently(
            self.spark,
            partial(
                check_table,
                clients,
                CLIENTS,
                "client_id",
                ["client_comment", "data_region", "contact_email"],
            ),
            partial(check_table, campaigns, CAMPAIGNS, "campaign_id"),
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {{place}}",
            place=f"{output_dir}/schema",
        )
        self._refuse_managed_tables()
        version = uuid.uuid4().hex
        num_buckets = self.buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )

        def create_table(name: str, df: DataFrame) -> None:
            writer = df.write
            if name != CLIENTS:
                writer = df.repartition(num_buckets, "campaign_id").write.bucketBy(
                    num_buckets, "campaign_id"
                )
            writer.saveAsTable(
                self.name_of(f"{name}_{version}"),
                "parquet",
                path=f"{output_dir}/{name}/{version}",
            )

        empty_facts = empty_table(self.spark, FACTS)
        tables = {
            CLIENTS: clients,
            CAMPAIGNS: with_current_status(campaigns, today),
            FACTS: empty_facts,
        }
        run_concurrently(
            self.spark,
            *(partial(create_table, name, df) for name, df in tables.items()),
        )
        for name in map(self.name_of, tables):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"ALTER TABLE {name}_{version} RENAME TO {name}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name_of(KPI_VIEW)} AS {_KPI_SQL.format(schema=self.schema)}"
        )

    def load(self, facts: DataFrame) -> dict[str, int]:
        """Idempotently append the facts that are not yet stored and return each table's row count."""
        check_table(facts, FACTS, "perf_id")
        stored = self.spark.table(self.name_of(FACTS))
        min_date, max_date = facts.agg(F.min("perf_date"), F.max("perf_date")).first()
        new_facts = facts.join(
            stored.where(F.col("perf_date").between(min_date, max_date)),
            "perf_id",
            "left_anti",
        )
        table_metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name_of(FACTS)}"
        ).collect()
        num_buckets = next(
            int(row.data_type)
            for row in table_metadata
            if row.col_name == "Num Buckets"
        )
        new_facts.select(*stored.columns).repartition(
            num_buckets, "campaign_id"
        ).write.insertInto(self.name_of(FACTS))
        counts = self.row_counts()
        log.info("facts loaded into %s: %s", self.schema, counts)
        return counts

    def row_counts(self) -> dict[str, int]:
        tables = {
            name: self.spark.table(self.name_of(name))
            for name in (CLIENTS, CAMPAIGNS, FACTS)
        }
        return dict(row_counts(tables).collect())

    def client_quarters(self) -> DataFrame:
        """Query the KPI view for each client's fact count, campaign count, spend and revenue per quarter."""
        return self.spark.sql(_CLIENT_QUARTERS_SQL, {"view": self.name_of(KPI_VIEW)})

    def tear_down(self) -> None:
        """Drop the view and the three tables, leaving their data files and all other catalog objects intact."""
        self._refuse_managed_tables()
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name_of(KPI_VIEW)}")
        for name in (FACTS, CAMPAIGNS, CLIENTS):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(name)}")

    def name_of(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def _refuse_managed_tables(self) -> None:
        """Raise if a target table is managed: this class did not deploy it, and dropping it would delete its files."""
        for name in map(self.name_of, (CLIENTS, CAMPAIGNS, FACTS)):
            if (
                self.spark.catalog.tableExists(name)
                and self.spark.catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise ValueError(f"{name} exists and is no external table")
