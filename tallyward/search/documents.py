"""Campaign documents, ingested as full revisions. The highest revision ID takes precedence regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup
from tallyward.operators.ranking import first_per_key
from tallyward.sources.keyed import KeyedTable
from tallyward.sources.tables import SCHEMAS

CORPUS_ATTRIBUTES = ("doc_type", "client_name", "campaign_name", "channel_name")

DOCUMENTS_PER_PART = 32_768


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each document, including tombstones."""
    return first_per_key(revisions, ["doc_id"], [F.desc("revision_id")])


def current_documents(revisions: DataFrame) -> DataFrame:
    return latest_revisions(revisions).where(~F.col("is_deleted"))


def filter_newer_revisions(revisions: DataFrame, target: DataFrame) -> DataFrame:
    """Return each document's latest revision if `target`, keyed by `doc_id`, has an older one or none."""
    stored_revisions = target.select("doc_id", F.col("revision_id").alias("stored"))
    joined = latest_revisions(revisions).join(stored_revisions, "doc_id", "left")
    return joined.where(
        F.isnull("stored") | (F.col("revision_id") > F.col("stored"))
    ).select(*revisions.columns)


class DocumentStore:
    """Persistent document table. Deletes are kept as tombstones so late-arriving older revisions cannot undo them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        documents_per_part: int = DOCUMENTS_PER_PART,
    ):
        self._table = KeyedTable(
            spark, path, SCHEMAS["doc_revisions"], "doc_id", documents_per_part
        )

    def merge(self, revisions: DataFrame) -> None:
        """Apply the inserts, updates and deletes in `revisions`."""
        self._table.upsert(
            filter_newer_revisions(
                revisions, self._table.read(self._table.partitions_of(revisions))
            )
        )

    def documents(self) -> DataFrame:
        return self._table.read().where(~F.col("is_deleted"))


def assign_readers(documents: DataFrame, assignments: DataFrame) -> DataFrame:
    """Overwrite document ACLs from `(doc_id, account_id)` assignments, leaving unlisted documents unchanged.

    A document listed only with a null account gets an empty ACL, which denies all access.
    """
    new_acls = assignments.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("account_id")).alias("assigned")
    )
    existing_acl = (
        F.col("authorized_ids")
        if "authorized_ids" in documents.columns
        else F.lit(None)
    )
    joined = lookup(documents, new_acls, ["doc_id"])
    return joined.withColumn(
        "authorized_ids", F.coalesce("assigned", existing_acl)
    ).drop("assigned")


def search_corpus(
    documents: DataFrame, clients: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return the documents of known clients, enriched with filterable attributes."""
    return (
        documents.join(clients.select("client_id", "client_name"), "client_id")
        .join(
            campaigns.select("campaign_id", "campaign_name", "channel_name"),
            "campaign_id",
            "left",
        )
        .fillna("N/A", ["campaign_name", "channel_name"])
        .select("doc_id", "content_text", "title", *CORPUS_ATTRIBUTES, "created_date")
    )
