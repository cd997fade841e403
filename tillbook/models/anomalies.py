"""Unsupervised anomaly scoring of transactions against each customer's history.

Each score component is a surprisal: the negative log-likelihood of the transaction's channel,
category, place or amount given the customer's *other* transactions. Short histories are smoothed
with a bank-wide prior, so a new customer isn't anomalous just for being new.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero
from tillbook.functions.text import UNKNOWN_CITY
from tillbook.models.context import with_customer_context
from tillbook.operators.hot_keys import HotKeys, lookup_join
from tillbook.sources.workspace import stage
from tillbook.views.bank import Bank

_BEHAVIOUR_FEATURES = ("channel", "category", "place")

# Weight of the bank-wide prior, as a pseudo-count of transactions per customer or category.
_GLOBAL_PRIOR_WEIGHT = 5
# Priors for a customer with no history: the share of transactions in the home city, and the
# variance of the log amount around its expected value.
_HOME_SHARE = 0.8
_AMOUNT_VARIANCE = 1.0
# For category means, clip log amounts to this many standard deviations from the global mean.
_WINSORIZE_LIMIT = 3


def unusual_behavior_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's `unusual_score` and the four components that sum to it.

    Components are non-negative, and 0 where the value is missing. Transactions with no matching
    customer are scored as one group. The fraud flag isn't used.
    """
    bank = Bank(spark, data_dir)
    features = stage(
        _extract_behaviour_features(
            with_customer_context(bank.transactions, bank.accounts, bank.customers)
        )
    )
    enriched = features.withColumn("pull", _winsorized_size(features))
    global_stats = stage(_compute_global_stats(enriched))
    for feature in _BEHAVIOUR_FEATURES:
        enriched = _with_global_stats(enriched, global_stats, feature)
    enriched = enriched.withColumn(
        "excess", F.col("size") - _smoothed_mean_size(global_stats)
    )
    scoring_input = _with_customer_stats(
        enriched, HotKeys.find(features, ["customer_id"])
    )

    at_home = F.col("is_at_home")
    place_share = F.col("place_share")
    away_share = F.when(~at_home, 1 - _HOME_SHARE).otherwise(1) * place_share
    components = {
        "amount_score": _amount_surprisal(),
        "channel_score": _feature_surprisal("channel", F.col("channel_share")),
        "category_score": _feature_surprisal("category", F.col("category_share")),
        "place_score": _feature_surprisal(
            "place", F.when(at_home, _HOME_SHARE).otherwise(away_share)
        ),
    }
    return scoring_input.withColumns(components).select(
        "transaction_id",
        "customer_id",
        *components,
        sum(map(F.col, components)).alias("unusual_score"),
    )


def _extract_behaviour_features(transactions: DataFrame) -> DataFrame:
    """Select the features, hashing strings to keep rows narrow since only equality matters."""
    known_city = F.nullif("city_clean", F.lit(UNKNOWN_CITY))
    text_columns = zip(
        _BEHAVIOUR_FEATURES,
        (F.lower("channel"), F.lower("merchant_category"), known_city),
    )
    return transactions.select(
        "transaction_id",
        "customer_id",
        "is_at_home",
        F.log1p("amount_abs").alias("size"),
        *[
            F.when(text != "", F.hash(text)).alias(feature)
            for feature, text in text_columns
        ],
    )


def _winsorized_size(df: DataFrame) -> Column:
    """Return the winsorized log amount, used to compute baselines for other transactions.

    Without clipping, one outlier would make every other amount in a small category look too low.
    The transaction's own score uses the unclipped value.
    """
    mean, variance = (
        value or 0.0 for value in df.agg(F.avg("size"), F.var_pop("size")).first()
    )
    max_deviation = _WINSORIZE_LIMIT * math.sqrt(variance + _AMOUNT_VARIANCE)
    log_amount = F.col("size")
    low = mean - max_deviation
    high = mean + max_deviation
    return (
        F.when(log_amount < low, low)
        .when(log_amount > high, high)
        .otherwise(log_amount)
    )


def _compute_global_stats(df: DataFrame) -> DataFrame:
    """Aggregate bank-wide statistics per feature and value, including null.

    `share` is the fraction of all transactions; `sizes` and `total` are the count and sum of the
    winsorized log amounts.
    """
    share = F.count("*") / df.select(F.count("*")).scalar()
    return (
        df.unpivot("pull", list(_BEHAVIOUR_FEATURES), "habit", "value")
        .groupBy("habit", F.xxhash64("value").alias("value"))
        .agg(
            share.alias("share"),
            F.count("pull").alias("sizes"),
            F.sum("pull").alias("total"),
        )
    )


def _with_global_stats(
    df: DataFrame, global_stats: DataFrame, feature: str
) -> DataFrame:
    stat_columns = [
        F.col(stat).alias(f"{feature}_{stat}") for stat in ("share", "sizes", "total")
    ]
    feature_stats = global_stats.filter(F.col("habit") == feature).select(
        "value", *stat_columns
    )
    keyed = df.withColumn("value", F.xxhash64(feature))
    return lookup_join(keyed, feature_stats, ["value"], "transaction_id").drop("value")


def _smoothed_mean_size(global_stats: DataFrame) -> Column:
    """Return the category's leave-one-out mean log amount, shrunk towards the global mean."""
    global_mean = global_stats.select(
        F.try_divide(F.sum("total"), F.sum("sizes"))
    ).scalar()
    total = F.col("category_total") - F.col("pull") + _GLOBAL_PRIOR_WEIGHT * global_mean
    return total / (F.col("category_sizes") - 1 + _GLOBAL_PRIOR_WEIGHT)


def _with_customer_stats(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    residual = F.col("excess")
    customer_aggs = {
        "history": F.count("*"),
        "excess_count": F.count(residual),
        "excess_sum": F.sum(residual),
        "excess_squares": F.sum(residual**2),
    }
    feature_aggs = {
        (feature,): {f"{feature}_count": F.count("*")}
        for feature in _BEHAVIOUR_FEATURES
    }
    return hot_keys.with_subtotals(
        df, {**feature_aggs, (): customer_aggs}, row_id="transaction_id"
    )


def _feature_surprisal(feature: str, prior_share: Column) -> Column:
    pseudo_count = _GLOBAL_PRIOR_WEIGHT * prior_share
    n_matching = F.col(f"{feature}_count") - 1
    n_others = F.col("history") - 1
    surprisal = F.log((n_others + _GLOBAL_PRIOR_WEIGHT) / (n_matching + pseudo_count))
    return F.when(F.col(feature).isNull(), 0.0).otherwise(surprisal)


def _amount_surprisal() -> Column:
    """Return the amount's surprisal under a heavy-tailed Student's t (four degrees of freedom)."""
    residual = F.col("excess")
    weight = F.col("excess_count") - 1 + _GLOBAL_PRIOR_WEIGHT
    mean = (F.col("excess_sum") - residual) / weight
    sum_squares = (
        F.col("excess_squares") - residual**2 + _GLOBAL_PRIOR_WEIGHT * _AMOUNT_VARIANCE
    )
    variance = sum_squares / weight - mean**2
    return coalesce_zero(2.5 * F.log1p((residual - mean) ** 2 / variance / 4))
