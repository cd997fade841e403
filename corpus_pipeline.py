"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory, from which it
reads only training data for its models. All stages but the last return the `documents` schema:
extra columns are dropped, and `n_chars` is kept in sync with the text. Stages accept nulls in any
column and duplicate rows, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import DOCUMENT_COLUMNS, in_fold, read_corpus_table
from tillbook.llm.domains import fit_domain_classifier, with_domain_posteriors
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.mixing import fit_mixture, repeat_by_copies
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.quality import fit_quality_model, drop_low_quality_documents
from tillbook.llm.queries import packing_plan
from tillbook.sources.workspace import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null and empty texts are scored as usual.

    The classifier is trained on the `documents` and `labels` tables in `sf_dir`, excluding the one
    fold in five that is held out for testing.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(5, 0))
    model = fit_quality_model(read_corpus_table(spark, sf_dir, "documents"), labels)
    return drop_low_quality_documents(docs.select(*DOCUMENT_COLUMNS), model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Documents with no lines removed, including null and empty ones, pass through unchanged.
    """
    cleaned_df = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.col("lines_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of near duplicates.

    Exact duplicates belong to the same group, and all texts without words form a single group.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each language is weighted by the square root of its size.

    The total token count is roughly preserved, and upsampled documents keep their IDs. Domain
    membership is predicted from the text, so documents without a `lang` are resampled too. If no
    document has a `lang`, every row is returned once.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    classifier = fit_domain_classifier(docs, "lang")
    mixture = fit_mixture(with_domain_posteriors(docs, classifier), classifier.domains)
    return repeat_by_copies(mixture.rows).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of all rows, including duplicates, into sequences of at most 2048 tokens.

    A null or blank text yields a single piece containing only the separator token.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("mix_to_target_weights", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
