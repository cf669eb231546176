import re

import pytest

from tallyward.campaigns.deployment import CampaignCatalog
from tallyward.plans.campaigns import CAMPAIGN_MART_BUILD_SQL, STAR_TABLES
from tallyward.plans.defaults import TODAY
from tallyward.sources.tables import read_tables
from tallyward.sources.validation import InvalidInput
from tests.support import assert_matches_sql, physical_plan, collect_sorted_rows


@pytest.fixture
def star(spark, odd_dir):
    return read_tables(spark, odd_dir, *STAR_TABLES)


@pytest.fixture
def catalog(spark, star, tmp_path):
    campaign_catalog = CampaignCatalog(
        spark, re.sub(r"\W", "", tmp_path.name), buckets=3
    )
    campaign_catalog.deploy(*star[1:], TODAY, str(tmp_path))
    return campaign_catalog


def test_view_reflects_loads_and_joins_campaigns_without_shuffle(
    spark, odd_dir, star, catalog, as_if_large
):
    facts_df = star[0]
    view = catalog.name_of("campaign_kpi")
    definition = collect_sorted_rows(spark.sql(f"DESCRIBE EXTENDED {view}"))
    assert (
        spark.catalog.getTable(view).tableType == "VIEW" and spark.table(view).isEmpty()
    )
    assert (
        catalog.load(facts_df.where("perf_id < 100"))["fact_daily_performance"] == 100
    )
    assert catalog.load(facts_df) == {
        "dim_client": 9,
        "dim_campaign": 20,
        "fact_daily_performance": 300,
    }
    assert_matches_sql(
        spark.newSession().sql(f"SELECT * FROM {view}"),
        odd_dir,
        CAMPAIGN_MART_BUILD_SQL,
    )
    assert collect_sorted_rows(spark.sql(f"DESCRIBE EXTENDED {view}")) == definition

    plan = physical_plan(spark.table(view))
    assert "SortMergeJoin [campaign_id" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "client_id",
        "client_id",
    ]


def test_redeploy_replaces_all_objects_unless_validation_fails(
    spark, star, catalog, tmp_path
):
    facts_df, campaigns_df, clients_df = star
    counts = catalog.load(facts_df)
    report = collect_sorted_rows(catalog.client_quarters())
    files = list(tmp_path.rglob("*.parquet"))
    with pytest.raises(InvalidInput):
        catalog.deploy(campaigns_df, clients_df.union(clients_df), TODAY, str(tmp_path))
    with pytest.raises(InvalidInput):
        catalog.load(facts_df.union(facts_df))
    assert catalog.row_counts() == counts
    catalog.deploy(campaigns_df, clients_df, TODAY, str(tmp_path))
    assert catalog.client_quarters().isEmpty()
    assert (catalog.load(facts_df), collect_sorted_rows(catalog.client_quarters())) == (
        counts,
        report,
    )
    assert all(file.exists() for file in files)


def test_teardown_drops_only_deployed_objects_and_preserves_data_files(
    spark, star, catalog, tmp_path
):
    spark.range(1).write.saveAsTable(catalog.name_of("notes"))
    files = list(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        catalog.tear_down()
    assert [
        table.name
        for table in spark.catalog.listTables(catalog.schema)
        if not table.isTemporary
    ] == ["notes"]
    assert all(file.exists() for file in files)

    spark.range(1).write.saveAsTable(catalog.name_of("dim_client"))
    with pytest.raises(ValueError, match="no external table"):
        catalog.tear_down()
    with pytest.raises(ValueError, match="plain name"):
        CampaignCatalog(spark, "a; DROP SCHEMA b")
