"""Score transactions for fraud review."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.models import training
from tillbook.models.context import with_customer_context
from tillbook.settings import REPORTING_DATE
from tillbook.sources.tables import store
from tillbook.sources.workspace import materialize, output_folder, stage
from tillbook.views.bank import Bank

_TEXT_FEATURES = ("transaction_type", "direction", "merchant_category", "channel")
_CATEGORICAL_FEATURES = (
    *_TEXT_FEATURES,
    "customer_segment",
    "is_at_home",
    "has_amount",
)
_NUMERIC_FEATURES = ("log_amount",)
_BINS_PER_LOG_UNIT = 2
_MAX_BROADCAST_COMBINATIONS = 500_000


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Predict the fraud probability of transactions from twelve months before `as_of` onward.

    A logistic regression is trained on the fraud flags of older transactions. The model, scores and
    evaluation metrics are written to `<output_dir>/fraud_scores`.
    """
    folder = f"{output_folder(spark, output_dir)}/fraud_scores"
    bank = Bank(spark, data_dir, as_of)
    features = _build_features(bank)
    is_recent = F.col("transaction_date") >= month_start(as_of, -12)

    # Aggregate transactions with identical features and label into one weighted example, so the
    # history is scanned once and the optimizer iterates only over distinct combinations.
    examples = materialize(
        features.filter(~is_recent & F.col("is_fraud_flag").isNotNull())
        .groupBy(
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES,
            F.col("is_fraud_flag").cast("int").alias(training.LABEL),
        )
        .agg(F.count("*").alias(training.WEIGHT))
    )
    model_path = training.train(
        training.logistic_regression(),
        examples,
        _NUMERIC_FEATURES,
        _CATEGORICAL_FEATURES,
        folder,
    )

    predictions = training.apply_model(model_path, features.filter(is_recent)).select(
        "transaction_id",
        "is_fraud_flag",
        training.positive_probability().alias("fraud_score"),
    )
    scores = store(predictions, f"{folder}/scores")
    metrics = training.evaluate_classifier(scores, "is_fraud_flag", "fraud_score")
    store(metrics.withColumn("model_path", F.lit(model_path)), f"{folder}/quality")
    return scores


def _build_features(bank: Bank) -> DataFrame:
    """Build the transaction and customer features for every transaction.

    The customer join may shuffle every transaction. Transaction features repeat, so combinations
    are dictionary-encoded and only their ids are shuffled, unless there are too many to broadcast.
    """
    transactions = bank.transactions.select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "city_clean",
        "is_fraud_flag",
        _transaction_features().alias("own"),
    )
    combinations = transactions.select("own").distinct()
    feature_lookup = stage(
        combinations.withColumn("kind", F.monotonically_increasing_id())
    )
    if feature_lookup.count() > _MAX_BROADCAST_COMBINATIONS:
        enriched = with_customer_context(transactions, bank.accounts, bank.customers)
    else:
        encoded = transactions.join(F.broadcast(feature_lookup), "own").drop("own")
        enriched = with_customer_context(encoded, bank.accounts, bank.customers)
        enriched = enriched.join(F.broadcast(feature_lookup), "kind")
    return enriched.select(
        "transaction_id",
        "transaction_date",
        "is_fraud_flag",
        "own.*",
        F.lower("customer_segment").alias("customer_segment"),
        "is_at_home",
    )


def _transaction_features() -> Column:
    log_amount = F.rint(F.log1p("amount_abs") * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
    return F.struct(
        *[F.lower(name).alias(name) for name in _TEXT_FEATURES],
        F.col("amount").isNotNull().alias("has_amount"),
        F.coalesce(log_amount, F.lit(0.0)).alias("log_amount"),
    )
