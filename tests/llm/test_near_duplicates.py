"""Tests for SimHash near-duplicate detection against brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import assert_same_rows, collect_by_key, collect_rows
from tillbook.llm import near_duplicates, queries
from tillbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillbook.llm.tiles import to_signed_long


def expected_component_ids(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = brute_force.reference_components(
        set(fingerprints.values()), max_distance
    )
    min_doc_ids = {}
    return {
        doc_id: min_doc_ids.setdefault(components[fingerprints[doc_id]], doc_id)
        for doc_id in sorted(fingerprints)
    }


def test_near_duplicate_groups_match_brute_force(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    texts = collect_by_key(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id", "text"
    )
    fingerprints = {
        doc_id: brute_force.shingle_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in expected_component_ids(fingerprints, 3).items()
    ]
    assert_same_rows(collect_rows(queries.near_duplicates(spark, corpus_dir)), expected)


def test_fingerprints_match_brute_force_for_edge_case_texts(documents):
    long_text = " ".join(map(str, range(70_000)))
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "A\x0bB",
        "É é\u00a0x\x1cy z",
        "a b c a b c",
        long_text,
    ]
    fingerprints_df = documents(*enumerate(texts)).select(
        near_duplicates.shingle_simhash()
    )
    assert collect_rows(fingerprints_df) == [
        (to_signed_long(brute_force.shingle_fingerprint(text)),) for text in texts
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_distance", [3, 6])
def test_finds_connected_components_in_chains_and_skewed_shards(
    documents, monkeypatch, max_distance
):
    rng = random.Random(max_distance)
    skewed = [
        sum(rng.getrandbits(1) << bit for bit in range(0, 64, 3)) for _ in range(200)
    ]
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        changed_bytes = rng.sample(range(8), max_distance + (rng.random() < 0.1))
        chain.append(
            chain[-1] ^ sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes)
        )
    fingerprints = dict(enumerate(skewed + chain + chain[:1] * 200))

    monkeypatch.setattr(
        near_duplicates, "shingle_simhash", lambda _: F.col("text").cast("long")
    )
    docs = documents(
        *[
            (doc_id, str(to_signed_long(value)))
            for doc_id, value in fingerprints.items()
        ]
    )
    groups_df = find_near_duplicate_groups(
        docs, max_distance=max_distance, block_size=3
    )
    assert collect_by_key(
        groups_df, "doc_id", "component_id"
    ) == expected_component_ids(fingerprints, max_distance)


def test_keeps_one_unmodified_row_per_group(documents):
    rows = [
        *[(5, "The same words here", "b"), (5, "The same words here", "a")] * 2,
        *[(None, "the SAME\nwords here"), (7, "the same words here")],
        *[
            (5, "Another text, same id"),
            (None, "Only without an id"),
            (None, "Only without an id"),
        ],
        *[(9, None), (8, " ")],
    ]
    deduplicated_df = drop_near_duplicates(documents(*rows))
    expected_df = documents(rows[1], rows[6], rows[7], rows[10])
    assert deduplicated_df.columns == expected_df.columns
    assert_same_rows(collect_rows(deduplicated_df), collect_rows(expected_df))


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents()).isEmpty()
