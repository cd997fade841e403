"""Turning documents into token ids, and long ones into pieces that fit a sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tillbook.llm.batches import TokenizedBatch, chunks, chunk_ranges
from tillbook.llm.corpus import text_or_empty

SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 32 * 2**20
_BYTES_PER_CALL = 2**14
_STEMS_PER_CALL = 1000
_WORDS_PER_BATCH = 2**18
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[[:punct:]]*)$"
_PROBE_TEXT = "  It's 12 O'CLOCK,  Émile;\tsee (b)...\r\nNo.1 straße?! x"


class Encoder:
    """Encodes whole texts, without special tokens.

    A tokenizer that ignores case and spacing and marks the ends of words gives a word the same ids
    wherever it stands. For such a one, each different word of a batch is encoded once, which is
    several times faster. Any other is run on the texts as they are.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        # Stems are lower-case letters already, so the model takes them without further preparation.
        self._stem_tokenizer = Tokenizer(self._tokenizer.model)
        self._stem_tokenizer.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *added])
        expected = [self._encode_each(probe)]
        self.by_words = (
            bool(self._suffix) and list(self._encode_by_words(probe)) == expected
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each text, a few texts at a time."""
        if self.by_words:
            return self._encode_by_words(texts)
        return map(self._encode_each, chunks(texts))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = (
            _encode_batch(self._tokenizer, part.to_pylist())
            for part in chunks(texts, _BYTES_PER_CALL)
        )
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.uint32())) for ids in encoded]
        )

    def _encode_by_words(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        words = TokenizedBatch.of(texts)
        # Arrow would hold on to the memory of the split texts, which the next steps can't reuse.
        pa.default_memory_pool().release_unused()
        encoded = self._encode_words(words.vocabulary)
        counts = words.counts()
        for start, stop in chunk_ranges(counts, _WORDS_PER_BATCH):
            in_order = words.ids[words.offsets[start] : words.offsets[stop]]
            yield _concat_lists(encoded.take(in_order), counts[start:stop])

    def _encode_words(self, vocabulary: pa.Array) -> pa.ListArray:
        # "Word", "word," and "WORD!" share a stem. A word of any other shape is all tail.
        split = pc.extract_regex(vocabulary, _PLAIN_WORD_PATTERN)
        stems = pc.utf8_lower(pc.struct_field(split, "stem")).dictionary_encode()
        tails = pc.coalesce(
            pc.struct_field(split, "tail"), vocabulary
        ).dictionary_encode()
        halves = pa.concat_arrays(
            [
                self._encode_stems(stems.dictionary).take(stems.indices),
                self._encode_each(tails.dictionary).take(tails.indices),
            ]
        )
        size = len(vocabulary)
        in_turn = halves.take(np.arange(2 * size).reshape(2, size).T.ravel())
        return _concat_lists(in_turn, np.full(size, 2))

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Many stems go in one call, and are told apart by their word ends."""
        bounds = [*range(0, max(len(stems), 1), _STEMS_PER_CALL), len(stems)]
        lines = pc.binary_join(pa.ListArray.from_arrays(bounds, stems), " ").to_pylist()
        ids = np.concatenate(
            [
                np.array(*_encode_batch(self._stem_tokenizer, [line]), _TOKEN_ID_DTYPE)
                for line in lines
            ]
        )
        used = np.flatnonzero(np.bincount(ids))
        closing = [
            i for i in used if self._tokenizer.id_to_token(i).endswith(self._suffix)
        ]
        offsets = np.append(0, np.flatnonzero(np.isin(ids, closing)) + 1)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
) -> DataFrame:
    """Each row's token ids and a closing `separator_id`, in pieces of up to `sequence_length`.

    A piece has `doc_id`, `piece` (from 0), `start`, `length` and `token_ids`, as little-endian
    unsigned 32-bit numbers. Only the last piece of a document can be short; a null or blank text is
    one piece with just the separator. The tokenizer file, by default `DEFAULT_TOKENIZER` in the
    folder that `TOKENIZER_DIR` names, need only exist where this function is called.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(definition)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in chunks(batch["text"], _CHUNK_BYTES):
                for encoded in encoder.encode(texts):
                    yield _build_piece_batch(
                        doc_ids[: len(encoded)], encoded, sequence_length, separator_id
                    )
                    doc_ids = doc_ids[len(encoded) :]

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, token_ids binary"
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, limit: int, separator_id: int
) -> pa.RecordBatch:
    counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE, copy=False),
        counts.cumsum(),
        separator_id,
    )
    n_pieces = counts // limit + 1
    rows = np.repeat(np.arange(len(counts)), n_pieces)
    pieces = np.arange(len(rows)) - (n_pieces.cumsum() - n_pieces)[rows]
    lengths = np.minimum(counts[rows] + 1 - pieces * limit, limit)
    offsets = (np.append(0, lengths.cumsum()) * _TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    token_ids = pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    return pa.record_batch(
        [
            doc_ids.take(rows),
            pieces.astype(np.int32),
            pieces * limit,
            lengths,
            token_ids,
        ],
        ["doc_id", "piece", "start", "length", "token_ids"],
    )


def _encode_batch(tokenizer: Tokenizer, strings: list[str]) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists, `counts[i]` of them into list `i`."""
    offsets = lists.offsets.to_numpy()[np.append(0, counts.cumsum())]
    return pa.ListArray.from_arrays(offsets, lists.values)
