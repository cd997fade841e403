"""Tests for tokenizing documents into pieces and bin packing them into sequences."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.brute_force import sequence_lengths
from tests.support import assert_same_rows, collect_rows
from tillbook.llm.bin_packing import Island, lower_bound, n_bins
from tillbook.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from tillbook.llm.queries import packed_pieces
from tillbook.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_into_pieces

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows: list[tuple], max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            pieces.append(
                (doc_id, start // max_length, start, len(chunk), chunk.tobytes())
            )
    return pieces


@pytest.mark.parametrize(
    "name, by_words", [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_words):
    rng = random.Random(0)
    fragments = [
        *"aZéÿßİΣ 7.,!'\n\t\x0b\x1c\x85\u00a0\u0301\u030c漢😀",
        "'s",
        "'LL",
        "The",
        "<|endoftext|>",
    ]
    texts = [
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
    ]
    encoder = Encoder(tokenizer_file(name).read_text(encoding="utf-8"))
    expected = Tokenizer.from_file(str(tokenizer_file(name))).encode_batch(
        texts, False, False
    )
    assert encoder.by_words == by_words
    encoded = pa.chunked_array(encoder.encode(pa.array(texts)))
    assert encoded.to_pylist() == [encoding.ids for encoding in expected]
    assert next(encoder.encode(pa.array(["", ""]))).to_pylist() == [[], []]


def test_corpus_packing_is_lossless_and_near_optimal(
    spark, sample_corpus, sample_documents
):
    pieces = packed_pieces(spark, sample_corpus).collect()
    expected = expected_pieces(collect_rows(sample_documents, "doc_id", "text"), 2048)
    assert_same_rows(
        [row[:5] for row in pieces], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048
    assert (
        len(lengths) <= lower_bound(np.array([row.length for row in pieces]), 2048) + 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip_through_packed_sequences(documents):
    rows = [(1, None), (2, ""), (None, "a " * 7), (3, "b " * 8), (3, "long " * 900)]
    rows += [(4, "the same row")] * 100
    pieces_df = tokenize_into_pieces(documents(*rows), sequence_length=8)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS offset"),
        8,
        EvolutionConfig(shard_size=40),
    )
    packed_rows = packed_df.collect()
    sequences = dict(
        collect_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )

    assert max(sequence_lengths(packed_rows)) == 8
    assert len({row.sequence_id >> 32 for row in packed_rows if row.doc_id == 4}) > 1
    unpacked = [
        (*r[:4], sequences[r.sequence_id][4 * r.offset :][: 4 * r.length])
        for r in packed_rows
    ]
    assert_same_rows(unpacked, expected_pieces(rows, 8))


def make_triplet_sizes(bin_count: int) -> np.ndarray:
    """Return sizes that exactly fill `bin_count` bins of 1,000, an optimum that best fit misses."""
    pairs = np.random.default_rng(0).integers([380, 250], [490, 260], (bin_count, 2))
    return np.sort(np.append(pairs, 1000 - pairs.sum(axis=1)))


def test_crossover_produces_valid_packings():
    island = Island(make_triplet_sizes(40), 1000, np.random.default_rng(0))
    island.seed(population=4)
    for _ in range(100):
        child = island.cross(island.packings[-1], island.packings[0])
        loads = np.bincount(child, island.sizes)
        assert 0 < loads.min() and loads.max() <= 1000
        island.admit([child], population=4)


def test_island_model_beats_best_fit_and_is_independent_of_partitioning(spark):
    sizes = make_triplet_sizes(40)
    baseline = Island(sizes, 1000, np.random.default_rng(0))
    baseline.seed(population=1)
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, int(size)) for doc_id, size in enumerate(sizes)], PIECES_SCHEMA
    )
    single_partition, multi_partition = (
        pack_pieces(pieces_df.repartition(n), 1000).collect() for n in (1, 5)
    )
    assert sorted(single_partition) == sorted(multi_partition)
    assert (
        lower_bound(sizes, 1000)
        == 40
        <= len(sequence_lengths(single_partition))
        < n_bins(baseline.packings[0])
    )


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(Exception, match="doesn't fit"):
        pack_pieces(spark.createDataFrame([(1, 0, 9)], PIECES_SCHEMA), 8)
