"""A quality classifier: an additive model with pairwise interactions over text features."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.additive_model import AdditiveModel, fit_additive_model
from tillbook.llm.batches import map_texts, matrix_to_list_array
from tillbook.llm.corpus import bounded_sample
from tillbook.llm.text_features import FEATURES, text_features

# Favor recall: dropping a good document costs more than keeping a borderline one.
MIN_QUALITY_SCORE = 0.3


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Train on at most `max_examples` documents whose `quality` in `labels` is 0 or 1.

    Other labels and null ids are ignored. Duplicate labels or documents count once, and a document
    with both labels is an example of both classes. Features are computed on the executors, so the
    text is never collected. With no training examples, the model scores every text 0.5.
    """
    int_labels = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    valid_labels = int_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sample = F.broadcast(bounded_sample(valid_labels, "doc_id", max_examples))
    features = map_texts(
        lambda texts: matrix_to_list_array(text_features(texts)), "array<double>"
    )
    featurized = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .withColumn("features", features)
    )
    examples = featurized.drop("text").distinct()
    table = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(matrix, table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`, 1 if `score >= threshold`.

    The score depends only on the text, so identical texts score the same. Null and empty texts are
    scored as texts without words. No shuffle is needed.
    """
    scored = docs.withColumn("score", _score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality_documents(
    docs: DataFrame, model: AdditiveModel, threshold: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, unchanged."""
    return docs.filter(_score(model) >= threshold)


def _score(model: AdditiveModel) -> Column:
    return map_texts(
        lambda texts: pa.array(model.probabilities(text_features(texts))), "double"
    )
