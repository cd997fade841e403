"""Utilities for processing Arrow text batches in size-bounded chunks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import text_or_empty

CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TokenizedBatch:
    """Texts split on ASCII whitespace, dictionary-encoded to process each distinct token once."""

    vocabulary: pa.Array
    ids: np.ndarray  # vocabulary index of each token, in order
    offsets: (
        np.ndarray
    )  # start offset of each text in `ids`, followed by the final end offset

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        token_chunks, counts = [], [[0]]
        for chunk in chunks(texts):
            trimmed = pc.ascii_trim_whitespace(chunk)
            tokens = pc.ascii_split_whitespace(
                pc.if_else(pc.equal(trimmed, ""), None, trimmed)
            )
            token_chunks.append(tokens.flatten())
            counts.append(tokens.value_lengths().fill_null(0).to_numpy())
        encoded = pa.chunked_array(token_chunks).dictionary_encode()
        vocabulary = encoded.chunks[-1].dictionary if len(encoded) else texts[:0]
        ids = pa.chunked_array([part.indices for part in encoded.chunks], pa.int32())
        return cls(vocabulary, ids.to_numpy(), np.concatenate(counts).cumsum())

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(self.n_texts), self.counts())

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def frequencies(self) -> np.ndarray:
        """Return the number of occurrences of each vocabulary entry."""
        return np.bincount(self.ids, minlength=len(self.vocabulary))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, indexed by vocabulary entry, over the tokens of each text."""
        return np.bincount(self.texts, values[self.ids], self.n_texts)


def encode_characters(
    strings: list[str], encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code and source string index of every character in `strings`."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points, minlength=1)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [encode_char(chr(point)) for point in distinct_points]
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return lookup[code_points], np.repeat(np.arange(len(strings)), lengths)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totalling less than `limit` excluding its last item."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(starts // limit)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)])


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield the texts in order, in chunks of about `limit` bytes, without splitting any text."""
    for start, stop in chunk_ranges(pc.binary_length(texts).to_numpy(), limit):
        yield decodable(texts[start:stop])


def decodable(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark does not reject, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in texts.cast("binary").to_pylist()]
        )
    return texts


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply `func` to chunks of a text column as an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts)])

    return F.arrow_udf(apply, return_type)(text_or_empty(column))


def count_features(
    sample_df: DataFrame,
    extract_features: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Count feature occurrences per label, returning `label`, `feature` and `count` columns.

    `extract_features` takes a vocabulary and returns 64-bit features and their vocabulary indices.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                for chunk in chunks(batch["text"].filter(labels == label)):
                    tokens = TokenizedBatch.of(chunk)
                    raw_features, token_ids = extract_features(tokens.vocabulary)
                    features, inverse = np.unique(raw_features, return_inverse=True)
                    counts = np.bincount(
                        inverse, tokens.frequencies()[token_ids]
                    ).astype(np.int64)
                    columns = [
                        np.full(len(features), label),
                        features.view(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["label", "feature", "count"])

    texts = sample_df.select("label", text_or_empty().alias("text"))
    partial_counts_df = texts.mapInArrow(
        count_partition, "label int, feature long, count long"
    )
    return partial_counts_df.groupBy("label", "feature").agg(
        F.sum("count").alias("count")
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
