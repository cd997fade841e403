"""Surface features that separate prose from spam, lists and noise in space-delimited languages."""

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import TokenizedBatch, encode_characters

FEATURES = (
    "log_words",
    "mean_word_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "exclamation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "log_line_length",
    "repeated_line_share",
    "finished_line_share",
)

_SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _EXCLAMATION, _SYMBOL = _KINDS = range(6)
_PROSE_PUNCTUATION = ".,;:'\"()-–—’“”«»。、"
_SENTENCE_ENDS = tuple('.!?"”»。')
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per full text. Texts without words get all zeros."""
    words = TokenizedBatch.of(texts)
    line_features = np.array(
        [_line_features(text) for text in texts.to_pylist()]
    ).reshape(-1, 3)
    word_features = [
        np.log1p(words.counts()),
        *_spelling_features(words),
        *_repetition_features(words),
    ]
    return np.column_stack([*word_features, line_features])


def _spelling_features(words: TokenizedBatch) -> list[np.ndarray]:
    char_classes, word_indices = encode_characters(
        words.vocabulary.to_pylist(), _classify_char
    )
    vocab_size = len(words.vocabulary)
    class_counts = np.bincount(
        char_classes * vocab_size + word_indices, minlength=len(_KINDS) * vocab_size
    )
    class_counts = class_counts.reshape(len(_KINDS), vocab_size)
    n_letters = class_counts[_SMALL] + class_counts[_CAPITAL]
    n_words = np.maximum(words.counts(), 1)
    n_chars = words.total(class_counts.sum(axis=0))
    return [
        n_chars / n_words,
        *(
            words.total(class_counts[char_class]) / np.maximum(n_chars, 1)
            for char_class in _KINDS[1:]
        ),
        words.total((n_letters > 0) & (n_letters <= 3)) / n_words,
        words.total(n_letters == 0) / n_words,
    ]


def _repetition_features(words: TokenizedBatch) -> list[np.ndarray]:
    word_ids = words.ids.astype(np.uint64)
    text_ids = words.texts.astype(np.uint64)
    # Keys pack the text index into the high bits and a word id or trigram hash into the low bits.
    text_bits = np.uint64(words.n_texts.bit_length())
    low_bits = np.uint64(64) - text_bits

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices.astype(np.int64), minlength=words.n_texts)

    word_keys, frequencies = np.unique(
        text_ids << low_bits | word_ids, return_counts=True
    )
    max_frequency = np.zeros(words.n_texts, np.int64)
    np.maximum.at(max_frequency, word_keys >> low_bits, frequencies)
    adjacent_repeats = text_ids[1:][
        (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    hashes = (
        (word_ids[:-2] * _HASH_MULTIPLIER + word_ids[1:-1]) * _HASH_MULTIPLIER
        + word_ids[2:]
    ) * _HASH_MULTIPLIER
    trigram_keys = np.sort(
        (text_ids[2:] << low_bits | hashes >> text_bits)[text_ids[2:] == text_ids[:-2]]
    )
    trigram_repeats = (
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> low_bits
    )

    counts = (
        count_per_text(word_keys >> low_bits),
        max_frequency,
        count_per_text(adjacent_repeats),
        count_per_text(trigram_repeats),
    )
    n_words = np.maximum(words.counts(), 1)
    return [count / n_words for count in counts]


def _line_features(text: str) -> tuple[float, float, float]:
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    if not lines:
        return 0.0, 0.0, 0.0
    n_terminated = sum(line.endswith(_SENTENCE_ENDS) for line in lines)
    return (
        np.log1p(len(text) / len(lines)),
        1 - len(set(lines)) / len(lines),
        n_terminated / len(lines),
    )


def _classify_char(char: str) -> int:
    if char.isalpha():
        return _CAPITAL if char.isupper() else _SMALL
    if char.isdigit():
        return _DIGIT
    if char in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    return _EXCLAMATION if char in "!?" else _SYMBOL
