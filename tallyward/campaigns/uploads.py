"""Enrich uploaded records with the name and spend of the campaign they reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import MONEY_TYPE
from tallyward.functions.times import Period
from tallyward.operators.joins import lookup
from tallyward.sources.uploads import Uploads


def with_quarter_spend(
    uploads: Uploads, key: str, campaigns: DataFrame, facts: DataFrame, period: Period
) -> DataFrame:
    """Return every uploaded record with its `record_status`, campaign name and campaign spend for the period.

    A record is MATCHED if its `campaign_id` exists and UNMATCHED otherwise. INVALID records retain only their `key`.
    """
    campaign_spend = (
        facts.where(period.has_date("perf_date"))
        .groupBy("campaign_id")
        .agg(F.sum("spend").alias("spend"))
    )
    campaign_lookup = campaigns.join(campaign_spend, "campaign_id", "left").select(
        "campaign_id",
        F.lit("MATCHED").alias("record_status"),
        "campaign_name",
        F.zeroifnull("spend").cast(MONEY_TYPE).alias("quarter_spend"),
    )
    valid = uploads.valid.select("record.*")
    invalid = uploads.quarantine.dropna(subset="record_no").select(f"record.{key}")
    return (
        lookup(valid, campaign_lookup, ["campaign_id"])
        .fillna("UNMATCHED", "record_status")
        .unionByName(
            invalid.withColumn("record_status", F.lit("INVALID")),
            allowMissingColumns=True,
        )
        .select(
            key,
            "record_status",
            *valid.drop(key).columns,
            "campaign_name",
            "quarter_spend",
        )
    )
