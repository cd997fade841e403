"""Queries that run the corpus operators on a data directory with their default settings.

The directory holds `documents`, `labels`, `pages` and `embeddings` as Parquet; a query needs only
the tables that it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import in_fold, read_corpus_table
from tillbook.llm.domains import fit_domain_classifier, with_domain_posteriors
from tillbook.llm.extraction import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from tillbook.llm.fingerprints import fingerprint_to_hex
from tillbook.llm.language import fit_language_filters, identify_languages
from tillbook.llm.line_dedup import remove_repeated_lines
from tillbook.llm.mixing import fit_mixture
from tillbook.llm.near_duplicates import find_near_duplicate_groups
from tillbook.llm.packing import pack_pieces
from tillbook.llm.quality import fit_quality_model, score_quality
from tillbook.llm.search import quantize, top_inner_products
from tillbook.llm.secret_scan import EXAMPLE, LIVE, SECRET_RULES, scan_for_secrets
from tillbook.llm.tokens import tokenize_into_pieces

# Reference implementation of `nearest_embeddings` in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, returning `doc_id`, `held_out`, `lang_pred` and `score`.

    A third of the documents are held out of training to evaluate accuracy.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, returning `doc_id`, `held_out`, `score` and `predicted`.

    A fifth of the labels are held out of training to evaluate accuracy.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, returning `page_id`, `url`, `text` and `n_chars`."""
    pages = read_corpus_table(spark, data_dir, "pages")
    weights = fit_token_weights(label_by_markup(pages))
    return extract_main_text(pages, weights).select("page_id", "url", "text", "n_chars")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's repeated runs of lines; return `doc_id`, `text`, `lines_removed`."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, returning `doc_id`, `fingerprint` and `component_id`."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", fingerprint_to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, treating its source as the owner.

    Returns `doc_id`, the span counts per base rule (`n_assign`, `n_access`, `n_hex`), a digest of
    those spans (`base_sha256`), all `spans` as `kind:start:end`, and the number that look live
    (`n_live`) or are widely copied (`n_example`).
    """
    scanned = scan_for_secrets(read_corpus_table(spark, data_dir, "documents"))

    def count_spans(field: str, value: str) -> Column:
        matching = F.filter("spans", lambda span: span[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    base_spans = F.filter("spans", lambda span: span["kind"] != LIVE)
    return scanned.select(
        "doc_id",
        *[count_spans("kind", rule.kind) for rule in SECRET_RULES if rule.base],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("kind", LIVE),
        count_spans("verdict", EXAMPLE),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each id divisible by 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def mixing_rates(
    spark: SparkSession, data_dir: str, domain_col: str = "lang"
) -> DataFrame:
    """Compute document sampling rates that upsample small domains and preserve the token total.

    The columns are `doc_id`, `n_tokens`, `posteriors` by domain, `rate` and `copies`.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_domain_classifier(docs, domain_col)
    classified = with_domain_posteriors(docs, classifier).select(
        "doc_id", "n_tokens", "posteriors"
    )
    domain_names = F.lit(list(classifier.domains)).cast("array<string>")
    with_rates = fit_mixture(classified, classifier.domains).rows
    return with_rates.withColumn(
        "posteriors", F.map_from_arrays(domain_names, "posteriors")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences; see `packing_plan`."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, returning one row per piece.

    The columns are `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`.
    The token ids are replaced with a checksum to avoid shuffling them.
    """
    pieces = tokenize_into_pieces(docs)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
