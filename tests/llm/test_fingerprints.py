"""Tests for weighted SimHash fingerprints and permuted-block neighbour search."""

import random
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.support import assert_same_rows, collect_rows
from tillbook.llm.fingerprints import (
    fingerprint_texts,
    find_near_fingerprint_pairs,
    with_neighbour_counts,
)
from tillbook.llm.tiles import to_signed_long


def test_fingerprints_match_brute_force(documents, capsys):
    long_text = " ".join(map(str, range(70_000)))
    texts = [
        None,
        "",
        " \n",
        "one",
        "Größe ÄNDERT sich",
        "x" * 99 + " a b a b",
        long_text,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id"), (3, "one")]
    result = fingerprint_texts(documents(*rows))
    expected = {
        (doc_id, to_signed_long(brute_force.weighted_fingerprint(text)))
        for doc_id, text in rows
    }
    assert_same_rows(collect_rows(result), list(expected))
    result.explain()
    assert "EvalPython" not in capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("radius, key_blocks", [(3, 3), (5, 1), (0, 2)])
def test_finds_each_pair_within_radius_exactly_once(spark, radius, key_blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(250):
        flipped_bits = rng.sample(range(64), rng.randrange(4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    df = spark.createDataFrame(
        [(to_signed_long(value),) for value in fingerprints], "fingerprint long"
    )

    expected = [
        (*sorted([to_signed_long(a), to_signed_long(b)]), (a ^ b).bit_count())
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]
    pairs_df = find_near_fingerprint_pairs(
        df, radius, key_blocks=key_blocks, block_size=4
    )
    assert_same_rows(collect_rows(pairs_df), expected)


def test_neighbour_counts_include_duplicates_and_propagate_nulls(spark):
    rows = [(value, "extra", "extra") for value in (0, 0, 7, 15, -1, None)]
    rows = spark.createDataFrame(
        rows, "fingerprint long, n_near string, row_hash string"
    )
    counts = collect_rows(with_neighbour_counts(rows), "fingerprint", "n_near")
    assert_same_rows(counts, [(0, 2), (0, 2), (7, 3), (15, 1), (-1, 0), (None, None)])


def test_empty_input_returns_no_fingerprints(documents):
    assert with_neighbour_counts(fingerprint_texts(documents())).isEmpty()
