"""Tests for the suffix array and line deduplication against brute-force sorting and scanning."""

import random
from bisect import bisect_left
from itertools import pairwise
from os.path import commonprefix

import pytest

from tests.llm import brute_force
from tests.support import assert_same_rows, collect_by_key, collect_rows
from tillbook.llm.line_dedup import find_duplicate_runs, remove_repeated_lines
from tillbook.llm.suffix_array import build_suffix_array

LONG_LINE = "A line that is long enough to count."


@pytest.fixture
def sequences(monkeypatch) -> list[list[int]]:
    """Return sequences with few distinct lines, so runs overlap heavily, and force small blocks."""
    monkeypatch.setattr("tillbook.llm.suffix_array._LEAST_BLOCK", 1)
    rng = random.Random(0)
    samples = [
        rng.choices(range(5), [9, 3, 2, 1, 1], k=rng.randint(1, 12)) for _ in range(80)
    ]
    return [*samples, [0] * 15, [1, 2] * 7, *samples[:5]]


def test_suffix_ranks_and_common_prefixes_match_brute_force(spark, sequences):
    rows = [
        (doc_id, 0, line_no, line, 0, line + 1)
        for doc_id, sequence in enumerate(sequences)
        for line_no, line in enumerate(sequence)
    ]
    schema = "doc_id int, text_hash int, line_no int, line_hash long, line_check long, chars long"
    suffix_array = build_suffix_array(spark.createDataFrame(rows, schema))

    suffixes = {
        (doc_id, line_no): sequences[doc_id][line_no:]
        for doc_id, _, line_no, *_ in rows
    }
    sorted_suffixes = sorted(suffixes.values())
    expected_ranks = [
        (*position, bisect_left(sorted_suffixes, suffix))
        for position, suffix in suffixes.items()
    ]
    assert_same_rows(
        collect_rows(suffix_array.suffixes, "doc_id", "line_no", "rank"), expected_ranks
    )
    expected_lcp = [
        (rank, len(prefix), sum(prefix) + len(prefix))
        for rank, pair in enumerate(pairwise(sorted_suffixes), 1)
        if pair[0] != pair[1] and (prefix := commonprefix(pair))
    ]
    lcp_df = suffix_array.entries.filter("common_lines > 0")
    assert_same_rows(
        collect_rows(lcp_df, "rank", "common_lines", "common_chars"), expected_lcp
    )


@pytest.mark.usefixtures("as_if_large")
def test_line_deduplication_matches_brute_force(documents, sequences):
    texts = ["\n".join("x" * line for line in sequence) for sequence in sequences]
    texts += [f"{texts[i]}\nunique {i}\n{texts[i + 1]}" for i in range(9)]
    cleaned_df = remove_repeated_lines(documents(*enumerate(texts)), min_chars=8)
    expected = dict(enumerate(brute_force.remove_repeated_runs(texts, 8)))
    assert collect_by_key(cleaned_df, "doc_id", "text") == expected


def test_reports_full_duplicate_run_with_source(documents):
    docs = documents(
        (1, f"Intro\nOh.\n{LONG_LINE}\nYes."),
        (2, f"Oh.\n{LONG_LINE}\nYes.\nOutro\nYes."),
    )
    assert collect_rows(find_duplicate_runs(docs).drop("text_hash")) == [
        (2, 0, 3, 1, 1)
    ]


def test_keeps_only_first_occurrence_of_short_lines_in_many_documents(documents):
    texts = [f"Story {doc_id}\n\n}}\nEnd {doc_id}" for doc_id in range(98)]
    dialogue = "\n".join(f"Question {i}\nYes." for i in range(150))
    rows = [(doc_id, f"{text}\nRead more") for doc_id, text in enumerate(texts)]
    rows += [
        (98, f"Read more\n{LONG_LINE}"),
        (None, f"Read more\n{LONG_LINE}\nBye"),
        (99, dialogue),
        rows[1],
    ]
    expected = {
        **dict(enumerate(texts)),
        0: rows[0][1],
        98: LONG_LINE,
        None: "Bye",
        99: dialogue,
    }
    assert (
        collect_by_key(
            remove_repeated_lines(documents(*rows)).distinct(), "doc_id", "text"
        )
        == expected
    )


def test_preserves_columns_and_first_occurrence_for_edge_case_rows(documents):
    numbers = "\n".join(map(str, range(100_000)))
    rows = [
        (None, LONG_LINE),
        (1, None),
        (2, ""),
        (3, LONG_LINE),
        (3, LONG_LINE),
        (4, f"{numbers}\n{LONG_LINE}\n"),
    ]
    cleaned_df = remove_repeated_lines(documents(*rows))
    assert cleaned_df.columns == documents().columns
    assert_same_rows(
        collect_rows(cleaned_df, "doc_id", "text", "lines_removed"),
        [(None, "", 1), *[(*row, 0) for row in rows[1:5]], (4, f"{numbers}\n", 1)],
    )
