from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tillbook.llm.corpus import read_corpus_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with columns the operators create, some differing only in case.
CONFLICTING_COLUMNS = """Score predicted lang_pred label name fields found fingerprint component key row words
    word text_hash row_hash lines line rank copy copies rate n_tokens posteriors kind start owner
    count lines_removed size shard""".split()


@pytest.fixture(scope="session")
def documents(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from (id, text[, lang[, source]]) tuples.

    The DataFrame also includes `CONFLICTING_COLUMNS` to expose column name collisions.
    """

    def make_documents(*rows: tuple) -> DataFrame:
        padded = [(*row, None, None)[:4] for row in rows]
        docs = spark.createDataFrame(
            [(*row, len(row[1] or "")) for row in padded], DOCUMENTS_SCHEMA
        )
        return docs.selectExpr(
            "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
        ).coalesce(2)

    return make_documents


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(spark, sample_corpus) -> DataFrame:
    return read_corpus_table(spark, sample_corpus, "documents")
