"""Shared feature assembly, persistence and evaluation helpers for supervised models."""

import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL, WEIGHT = "label", "weight"

# Feature hashing handles unseen and misspelt categories without a vocabulary.
_NUM_HASHED_FEATURES = 512
_NEGLIGIBLE_WEIGHT = 1e-6
_SCORE_DECIMALS = 5


def logistic_regression() -> LogisticRegression:
    """Build a lightly regularised classifier.

    The penalty limits overfitting on rare categories while keeping probabilities calibrated.
    """
    return LogisticRegression(labelCol=LABEL, weightCol=WEIGHT, regParam=3e-4, tol=1e-3)


def train(
    estimator: Estimator,
    training_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    output_dir: str,
) -> str:
    """Fit a model on labelled, weighted examples and return the path it is saved to.

    Each call saves to a new path under `output_dir`.
    """
    stages, input_cols = [], list(numeric_cols)
    if categorical_cols:
        stages.append(
            FeatureHasher(
                inputCols=list(categorical_cols),
                outputCol="hashed",
                numFeatures=_NUM_HASHED_FEATURES,
            )
        )
        input_cols.append("hashed")
    stages += [VectorAssembler(inputCols=input_cols, outputCol="features"), estimator]

    model_path = f"{output_dir}/models/{uuid.uuid4().hex}"
    Pipeline(stages=stages).fit(_with_neutral_examples(training_df, numeric_cols)).save(
        model_path
    )
    return model_path


def apply_model(model_path: str, df: DataFrame) -> DataFrame:
    """Load a saved model and add its predictions."""
    return PipelineModel.load(model_path).transform(df)


def positive_probability() -> Column:
    """Return the predicted probability of the positive class (label 1)."""
    return vector_to_array(F.col("probability"))[1]


def evaluate_classifier(
    scored_df: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Return one row with ROC AUC, Brier score and calibration metrics for the labelled rows.

    Scores are rounded to five decimals to bound the number of rows sorted for the ROC curve.
    """
    score = F.col("level")
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts_df = scored_df.groupBy(
        F.round(score_col, _SCORE_DECIMALS).alias("level")
    ).agg(
        F.count_if(label_col).cast("double").alias("positives"),
        F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    row_count = F.sum(positives + negatives)
    squared_error = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    concordant_pairs = F.sum(positives * F.col("outranked"))
    return score_counts_df.withColumn("outranked", negatives_below).agg(
        F.coalesce(row_count, F.lit(0)).cast("long").alias("rows_count"),
        F.try_divide(F.sum(positives), row_count).alias("positive_share"),
        F.try_divide(F.sum(score * (positives + negatives)), row_count).alias(
            "mean_score"
        ),
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_area"
        ),
        F.try_divide(squared_error, row_count).alias("brier_score"),
    )


def _with_neutral_examples(
    training_df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Add one near-zero-weight example per class so empty or single-class data can be fitted."""
    neutral_df = training_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias(LABEL),
        F.lit(_NEGLIGIBLE_WEIGHT).alias(WEIGHT),
        *[F.lit(0.0).alias(name) for name in numeric_cols],
    )
    return training_df.unionByName(neutral_df, allowMissingColumns=True)
