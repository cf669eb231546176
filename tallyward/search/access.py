"""Access-controlled search. Permissions come from stored mappings, never from the request."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import case_when, distinct_non_null
from tallyward.search.index import SearchIndex
from tallyward.search.keywords import Bm25, merge_scopes

REGION_BY_ROLE = {
    "AMER_ANALYST": "AMER",
    "EMEA_ANALYST": "EMEA",
    "APAC_ANALYST": "APAC",
}


def explode_document_acl(documents: DataFrame) -> DataFrame:
    """Return one row per document and authorized account, with the account as `scope`."""
    return documents.withColumn("scope", F.explode(distinct_non_null("authorized_ids")))


def explode_caller_accounts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per request and caller account, with the account as `scope`."""
    user_requests = requests.drop("account_ids").join(
        users.select("user_name", "account_ids"), "user_name"
    )
    return user_requests.withColumn(
        "scope", F.explode(distinct_non_null("account_ids"))
    )


def with_first_account(
    requests: DataFrame, users: DataFrame, *columns: str
) -> DataFrame:
    """Select each request's ID, user, question and `columns`, with the user's lowest account ID (or null) as `scope`."""
    accounts = users.select("user_name", F.array_min("account_ids").alias("scope"))
    return requests.select("request_id", "user_name", "question", *columns).join(
        accounts, "user_name", "left"
    )


def search_as_user(
    index: SearchIndex,
    requests: DataFrame,
    users: DataFrame,
    limit: int = 10,
    ranking: Bm25 = Bm25(),
) -> DataFrame:
    """Search within the caller's first account. Callers without an account are denied."""
    searches = with_first_account(requests, users)
    results = ranking.search_scopes(
        index,
        searches.dropna(subset="scope"),
        limit,
        explode_document_acl(index.documents),
    )
    return append_denied_requests(
        results, searches.where(F.isnull("scope"))
    ).withColumnRenamed("scope", "account_id")


def search_all_accounts(
    index: SearchIndex,
    requests: DataFrame,
    users: DataFrame,
    limit: int = 10,
    ranking: Bm25 = Bm25(),
) -> DataFrame:
    """Search the documents accessible to any of the caller's accounts."""
    searches = explode_caller_accounts(requests, users)
    return merge_scopes(
        ranking.search_scopes(
            index, searches, limit, explode_document_acl(index.documents)
        ),
        limit,
    )


def search_within_role_boundary(
    index: SearchIndex,
    requests: DataFrame,
    boundary_by_role: Mapping[str, str] = REGION_BY_ROLE,
    limit: int = 10,
    ranking: Bm25 = Bm25(),
) -> DataFrame:
    """Search the boundary mapped to the caller's role. Unmapped roles are denied."""
    searches = requests.withColumn("scope", case_when("role_name", boundary_by_role))
    results = ranking.search_scopes(index, searches.dropna(subset="scope"), limit)
    return append_denied_requests(
        results, searches.where(F.isnull("scope"))
    ).withColumnRenamed("scope", "boundary")


def append_denied_requests(results: DataFrame, denied_requests: DataFrame) -> DataFrame:
    """Append a rank-0 row for each denied request to distinguish a denial from an empty result."""
    denials = denied_requests.select(
        "request_id", F.lit(0).alias("result_rank"), F.lit(True).alias("refused")
    )
    return denials.unionByName(
        results.withColumn("refused", F.lit(False)), allowMissingColumns=True
    )
