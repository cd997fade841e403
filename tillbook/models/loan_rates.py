"""Predict the expected interest rate of a loan."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start, months_crossed
from tillbook.functions.money import log_size
from tillbook.models import training
from tillbook.operators.hot_keys import lookup_join
from tillbook.settings import REPORTING_DATE
from tillbook.sources.tables import store
from tillbook.sources.workspace import materialize, output_folder
from tillbook.views.bank import Bank

_CATEGORICAL_FEATURES = ("loan_type", "customer_segment", "has_amount", "has_end")
_NUMERIC_FEATURES = ("log_amount", "log_term", "start_years")


def loan_rate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return the predicted rate and residual for loans from twelve months before `as_of` onward.

    A linear regression is trained on older loans, using loan type, customer segment, amount, term
    and start date. The model, scores and evaluation metrics are written to
    `<output_dir>/loan_rates`.
    """
    folder = f"{output_folder(spark, output_dir)}/loan_rates"
    bank = Bank(spark, data_dir, as_of)
    cutoff = month_start(as_of, -12)
    features = materialize(_build_features(bank.loans, bank.customers, cutoff))
    is_recent = F.col("start_date") >= cutoff
    rate = F.col("interest_rate").cast("double")

    examples = features.filter(~is_recent & rate.isNotNull()).withColumns(
        {training.LABEL: rate, training.WEIGHT: F.lit(1)}
    )
    regression = LinearRegression(
        labelCol=training.LABEL,
        weightCol=training.WEIGHT,
        predictionCol="expected_rate",
        solver="normal",
        regParam=1e-3,
    )
    model_path = training.train(
        regression, examples, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, folder
    )

    predictions = training.apply_model(model_path, features.filter(is_recent)).select(
        "loan_id",
        "interest_rate",
        "expected_rate",
        (rate - F.col("expected_rate")).alias("rate_gap"),
    )
    scores = store(predictions, f"{folder}/scores")
    metrics = scores.agg(
        F.count("rate_gap").alias("rows_count"),
        F.avg("rate_gap").alias("mean_gap"),
        F.avg(F.abs("rate_gap")).alias("mean_absolute_gap"),
    )
    store(metrics.withColumn("model_path", F.lit(model_path)), f"{folder}/quality")
    return scores


def _build_features(loans: DataFrame, customers: DataFrame, cutoff: date) -> DataFrame:
    segments = customers.select("customer_id", "customer_segment")
    return lookup_join(loans, segments, ["customer_id"], "loan_id", "left").withColumns(
        {
            "loan_type": F.lower("loan_type"),
            "customer_segment": F.lower("customer_segment"),
            "has_amount": F.col("loan_amount").isNotNull(),
            "has_end": F.col("end_date").isNotNull(),
            "log_amount": log_size("loan_amount"),
            "log_term": log_size(months_crossed("start_date", "end_date")),
            "start_years": F.datediff("start_date", F.lit(cutoff)) / 365.25,
        }
    )
