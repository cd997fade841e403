"""Predict which customers will go 90 days without a transaction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.rules import INACTIVITY_DAYS
from tillbook.models import training
from tillbook.settings import REPORTING_DATE
from tillbook.sources.tables import store
from tillbook.sources.workspace import materialize, output_folder
from tillbook.views.activity import account_owners
from tillbook.views.bank import Bank

# Training cutoffs, in days before the scoring cutoff: the latest one whose labels were known by
# then, and the same season a year earlier.
_TRAINING_LAGS = (INACTIVITY_DAYS, 365)
_COUNT_WINDOW_DAYS = {
    "last_month": 30,
    "last_quarter": 90,
    "last_half": 180,
    "last_year": 365,
}
_COUNT_FEATURES = (*_COUNT_WINDOW_DAYS, "ever")
_NUMERIC_FEATURES = (*_COUNT_FEATURES, "days_since_last", "days_since_first", "missed")


def inactivity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Predict each customer's probability of being inactive for the 90 days up to `as_of`.

    `went_idle` is the observed outcome. Features use only transaction dates up to the cutoff, 90
    days before `as_of`; statuses and closing dates would cause target leakage. The model, scores
    and evaluation metrics are written to `<output_dir>/inactivity`.
    """
    folder = f"{output_folder(spark, output_dir)}/inactivity"
    bank = Bank(spark, data_dir, as_of)
    cutoff = as_of - timedelta(days=INACTIVITY_DAYS)
    cutoffs = [cutoff - timedelta(days=lag) for lag in (0, *_TRAINING_LAGS)]
    histories = _build_histories(bank.transactions, bank.accounts, cutoffs)
    features = materialize(
        _build_features(histories.join(bank.customers, "customer_id", "left_semi"))
    )

    examples = features.filter(F.col("cutoff") < cutoff).withColumns(
        {training.LABEL: F.col("went_idle").cast("int"), training.WEIGHT: F.lit(1)}
    )
    model_path = training.train(
        training.logistic_regression(), examples, _NUMERIC_FEATURES, [], folder
    )

    predictions = training.apply_model(
        model_path, features.filter(F.col("cutoff") == cutoff)
    ).select(
        "customer_id",
        "went_idle",
        training.positive_probability().alias("idle_probability"),
    )
    scores = store(predictions, f"{folder}/scores")
    metrics = training.evaluate_classifier(scores, "went_idle", "idle_probability")
    store(metrics.withColumn("model_path", F.lit(model_path)), f"{folder}/quality")
    return scores


def _build_histories(
    transactions: DataFrame, accounts: DataFrame, cutoffs: list[date]
) -> DataFrame:
    """Aggregate activity before and after each cutoff, per customer with a transaction by then."""
    age_days = F.datediff("cutoff", "transaction_date")
    per_account = (
        transactions.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .filter(age_days >= -INACTIVITY_DAYS)
        .groupBy("account_id", "cutoff")
        .agg(
            *[
                F.count_if(age_days.between(0, days - 1)).alias(name)
                for name, days in _COUNT_WINDOW_DAYS.items()
            ],
            F.count_if(age_days >= 0).alias("ever"),
            F.count_if(age_days < 0).alias("afterwards"),
            F.min(F.when(age_days >= 0, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
        )
    )
    return (
        per_account.join(account_owners(accounts), "account_id")
        .groupBy("customer_id", "cutoff")
        .agg(
            *[F.sum(name).alias(name) for name in (*_COUNT_FEATURES, "afterwards")],
            F.min("days_since_last").alias("days_since_last"),
            F.max("days_since_first").alias("days_since_first"),
        )
        .filter(F.col("ever") > 0)
    )


def _build_features(histories: DataFrame) -> DataFrame:
    """Build the label and the log-scaled features.

    `missed` is the expected number of transactions since the last one, at the customer's usual rate.
    """
    days_inactive = F.col("days_since_last")
    daily_rate = F.col("ever") / (
        F.col("days_since_first") - days_inactive + INACTIVITY_DAYS
    )
    return histories.withColumn("missed", days_inactive * daily_rate).select(
        "customer_id",
        "cutoff",
        (F.col("afterwards") == 0).alias("went_idle"),
        *[F.log1p(name).alias(name) for name in _NUMERIC_FEATURES],
    )
