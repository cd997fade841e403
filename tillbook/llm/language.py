"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are interleaved, one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of
all languages that contain it. The predicted language is the one that matches the most n-grams in
the text, after correcting for each filter's false positive rate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    TokenizedBatch,
    encode_characters,
    count_features,
    map_texts,
    matrix_to_list_array,
)
from tillbook.llm.corpus import sample_per_class, flatten_struct
from tillbook.sources.workspace import stage

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 5
_NUM_HASHES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters where language `i` uses bit `i % 8` of each slot in row `i // 8` of `masks`."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, batch: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and the estimated fraction found in each language."""
        ngrams, word_indices = letter_grams(batch.vocabulary)
        slots = _hash_to_slots(ngrams, self.masks.shape[1])
        n_words = len(batch.vocabulary)
        hits = np.zeros((batch.n_texts, len(self.languages)))
        for row, masks in enumerate(self.masks):
            match_masks = np.bitwise_and.reduce(masks[slots])
            for language in range(8 * row, min(8 * row + 8, len(self.languages))):
                is_match = (match_masks >> language % 8) & 1
                hits[:, language] = batch.total(
                    np.bincount(word_indices, is_match, n_words)
                )
        ngram_counts = batch.total(np.bincount(word_indices, minlength=n_words))
        hit_rates = hits / np.maximum(ngram_counts, 1)[:, None]
        fp_rates = self.false_positive_rates
        return ngram_counts, (hit_rates - fp_rates) / np.maximum(
            1 - fp_rates, np.finfo(float).eps
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        ngram_counts, coverage = self.coverage(TokenizedBatch.of(texts))
        # Append a column for UNDETERMINED, which ranks highest only for texts with no letters.
        coverage = np.column_stack(
            [coverage, np.where(ngram_counts > 0, -np.inf, np.inf)]
        )
        best = coverage.argmax(axis=1)
        scores = np.where(
            best < len(self.languages), coverage.max(axis=1).clip(0, 1), 0.0
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_filters(
    docs: DataFrame,
    docs_per_language: int = 5_000,
    slots: int = 2**22,
    min_relative_frequency: float = 0.3,
) -> LanguageFilters:
    """Fit the filters on the `text` and `lang` of about `docs_per_language` documents each.

    An n-gram is added to a language's filter if its frequency there is at least
    `min_relative_frequency` times its highest frequency in any language. This excludes quotations
    and foreign boilerplate. Rows without a `lang` are ignored. Only the filters, `slots` bits each,
    are collected to the driver.
    """
    if slots % 64:
        raise ValueError("slots must be a multiple of 64")
    class_sizes, sample = sample_per_class(docs, "lang", docs_per_language)
    ngrams = _select_frequent_ngrams(
        stage(count_features(sample, letter_grams)), min_relative_frequency
    )
    filters = _build_bloom_filters(ngrams, len(class_sizes), slots)

    masks = np.zeros((len(class_sizes) // 8 + 1, slots), np.uint8)
    for language, packed_bits in enumerate(filters):
        bits = np.unpackbits(packed_bits.view(np.uint8), bitorder="little")
        masks[language // 8] |= bits << language % 8
    fill_ratios = np.bitwise_count(filters).sum(axis=1) / slots
    return LanguageFilters(tuple(class_sizes), masks, fill_ratios**_NUM_HASHES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the text's n-grams found in that language.

    Only the text is used. If it is null or has no letters, or if no language was fitted, the result
    is `und` with score 0. Ties go to the first language by name. Does not shuffle.
    """
    return flatten_struct(
        docs, map_texts(filters.predict, "lang_pred string, score double")
    )


def letter_grams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed 1- to 5-grams of each run of letters, and their source word indices.

    Case is ignored, and the boundaries of a run count as characters.
    """
    padded = [f" {word}" for word in vocabulary.to_pylist()] + [" " * _MAX_NGRAM_LENGTH]
    codes, char_to_word = encode_characters(
        padded, lambda char: ord(char.lower()[0]) if char.isalpha() else 0
    )
    codes, is_letter = codes.view(np.uint64), codes > 0
    n_starts = len(codes) - _MAX_NGRAM_LENGTH

    hashes = np.ones(n_starts, np.uint64)
    has_letter = np.zeros(n_starts, bool)
    within_run = np.ones(n_starts, bool)
    ngrams, word_indices = [], []
    for offset in range(_MAX_NGRAM_LENGTH):
        ends = slice(offset, offset + n_starts)
        hashes = (hashes + codes[ends]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        has_letter |= is_letter[ends]
        starts = np.flatnonzero(has_letter & within_run)
        ngrams.append(hashes[starts])
        word_indices.append(char_to_word[starts])
        if offset:
            within_run &= is_letter[ends]
    return np.concatenate(ngrams), np.concatenate(word_indices)


def _select_frequent_ngrams(
    counts: DataFrame, min_relative_frequency: float
) -> DataFrame:
    totals = counts.groupBy("label").agg(F.sum("count").alias("total"))
    frequency = F.col("count") / F.col("total")
    relative_frequency = frequency / F.max(frequency).over(
        Window.partitionBy("feature")
    )
    ngrams = counts.join(F.broadcast(totals), "label").withColumn(
        "relative", relative_frequency
    )
    return ngrams.filter(F.col("relative") >= min_relative_frequency)


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> np.ndarray:
    """Map each n-gram to its slots by double hashing with the two halves of its hash."""
    base = ngrams.astype(np.uint32)
    step = (ngrams >> np.uint64(32)).astype(np.uint32)
    return np.stack([(base + probe * step) % n_slots for probe in range(_NUM_HASHES)])


def _build_bloom_filters(
    ngrams: DataFrame, n_languages: int, n_slots: int
) -> np.ndarray:
    """Return one row of 64-bit words per language, with the bits for its n-grams set."""

    def compute_slots(features: pa.Array) -> pa.Array:
        slots = _hash_to_slots(features.to_numpy().view(np.uint64), n_slots)
        return matrix_to_list_array(slots.T.astype(np.int64))

    slot = F.explode(F.arrow_udf(compute_slots, "array<long>")("feature")).alias("slot")
    grouped = ngrams.select("label", slot).groupBy(
        "label", F.shiftright("slot", 6).alias("word")
    )
    packed_words = grouped.agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))"))
    ).toArrow()
    labels, word_offsets, bits = (column.to_numpy() for column in packed_words.columns)
    filters = np.zeros((n_languages, n_slots // 64), np.uint64)
    filters[labels, word_offsets] = bits.view(np.uint64)
    return filters
