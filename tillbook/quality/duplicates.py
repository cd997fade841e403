"""Duplicate detection for customers, transactions and loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_text
from tillbook.operators.components import connected_components
from tillbook.operators.hot_keys import lookup_join, with_group_aggregates
from tillbook.operators.near_matches import find_one_edit_edges
from tillbook.operators.relational import aggregate_ignoring_case
from tillbook.sources.workspace import materialize


def dq_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return duplicate name and birth date pairs. Matching is case-insensitive and null-safe."""
    row_count = F.count("*").alias("duplicate_count")
    return (
        aggregate_ignoring_case(
            customers, ["first_name", "last_name"], [row_count], ["birth_date"]
        )
        .filter(F.col("duplicate_count") > 1)
        .select("first_name", "last_name", "birth_date", "duplicate_count")
    )


def dq_repeated_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions matching one with a lower id, ignoring case, padding and the fraud flag.

    `original_id` is the lowest id in the group, and `group_size` includes the original. Takes the
    stored table because cleaning makes null and blank cities indistinguishable.
    """
    required_cols = ["account_id", "transaction_date", "amount"]
    text_cols = [
        "transaction_type",
        "direction",
        "merchant_category",
        "channel",
        "city",
    ]
    return _find_duplicates(transactions, "transaction_id", required_cols, text_cols)


def dq_repeated_loans(loans: DataFrame) -> DataFrame:
    """Return loans matching one with a lower id on borrower, start date, amount and type."""
    return _find_duplicates(
        loans, "loan_id", ["customer_id", "start_date", "loan_amount"], ["loan_type"]
    )


def duplicate_customer_clusters(customers: DataFrame) -> DataFrame:
    """Return each customer with the lowest id and size of their cluster of probable duplicates.

    Two records match when they share a birth date and their lowercased full names are at most one
    edit apart. Clusters are the connected components of these matches. Records missing a birth
    date, first name or last name form singleton clusters.
    """
    is_comparable = (
        F.col("birth_date").isNotNull()
        & (F.col("first_name") != "")
        & (F.col("last_name") != "")
    ).eqNullSafe(True)
    full_name = F.concat_ws(" ", F.lower("first_name"), F.lower("last_name")).alias(
        "name"
    )
    candidates = customers.filter(is_comparable).select(
        "customer_id", "birth_date", full_name
    )

    # Collapse exact duplicates into one identity, keyed by the lowest id, before fuzzy matching.
    records = materialize(
        with_group_aggregates(
            candidates,
            ["birth_date", "name"],
            identity=F.min("customer_id"),
            copies=F.count("*"),
        )
    )
    identities = records.filter(F.col("customer_id") == F.col("identity"))
    clustered_df = lookup_join(
        records, _build_fuzzy_clusters(identities), ["identity"], "customer_id", "left"
    )

    singletons = customers.filter(~is_comparable).select(
        "customer_id", "customer_id", F.lit(1)
    )
    return clustered_df.select(
        "customer_id",
        F.coalesce("master", "identity").alias("master_customer_id"),
        F.coalesce("members", "copies").alias("cluster_size"),
    ).union(singletons)


def _find_duplicates(
    df: DataFrame, key: str, required_cols: list[str], text_cols: list[str]
) -> DataFrame:
    """Return all rows in each duplicate group except the one with the lowest `key`.

    Rows are grouped by non-null `required_cols` and normalized `text_cols`.
    """
    normalized_cols = [normalize_text(name).alias(name) for name in text_cols]
    candidates = df.dropna(subset=required_cols).select(
        key, *required_cols, *normalized_cols
    )
    grouped_df = with_group_aggregates(
        candidates,
        [*required_cols, *text_cols],
        original_id=F.min(key),
        group_size=F.count("*"),
    )
    return grouped_df.filter(F.col(key) != F.col("original_id")).drop(*text_cols)


def _build_fuzzy_clusters(identities: DataFrame) -> DataFrame:
    """Return the cluster's `master` id and `members` count for each identity with a fuzzy match."""
    components = connected_components(
        find_one_edit_edges(identities, "identity", "birth_date", "name")
    )
    matched_df = materialize(
        components.withColumnRenamed("node", "identity").join(
            identities.select("identity", "copies"), "identity"
        )
    )
    clusters = with_group_aggregates(
        matched_df, ["component"], master=F.min("identity"), members=F.sum("copies")
    )
    return clusters.select("identity", "master", "members")
