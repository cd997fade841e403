"""Linking fingerprints through an inverted index of their bytes, inside a task."""

from collections.abc import Iterator

import numpy as np

from tillbook.llm.batches import chunk_ranges

N_BYTES = 8

_MAX_POSTINGS_PER_BATCH = 2**20


def find_component_roots(
    fingerprints: np.ndarray, tiles: np.ndarray, fixed: np.ndarray, max_distance: int
) -> np.ndarray:
    """For each entry, the first one of its tile that a chain of near fingerprints leads to.

    `fixed[i, p]` says that the whole tile of entry `i` agrees in byte `p`. Such bytes count as
    shared without being looked up. Links are merged as they are found and never kept.
    """
    leaders = np.arange(len(fingerprints))
    still_needed = N_BYTES - max_distance - fixed.sum(axis=1)
    for first, second, shared in _count_shared_bytes(fingerprints, tiles, fixed):
        enough = shared >= still_needed[first]
        first, second = first[enough], second[enough]
        near = (
            np.bitwise_count(fingerprints[first] ^ fingerprints[second]) <= max_distance
        )
        leaders = _union_components(leaders, first[near], second[near])
    return leaders


def _count_shared_bytes(
    fingerprints: np.ndarray, tiles: np.ndarray, fixed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Entries that meet in a posting list (tile, position, byte), and in how many lists they do."""
    size = len(fingerprints)
    entries, positions = np.nonzero(~fixed)
    values = fingerprints.view(np.uint8).reshape(size, N_BYTES)[entries, positions]
    terms = (tiles[entries] * N_BYTES + positions) * 256 + values
    order = np.argsort(terms, kind="stable")
    postings = entries[order]
    # An entry reads each of its lists from its own place on, so a pair is counted from one side.
    starts = np.argsort(order) + 1
    lengths = np.searchsorted(terms[order], terms, side="right") - starts

    work = np.bincount(entries, lengths, size).astype(np.int64)
    for stretch in chunk_ranges(work, _MAX_POSTINGS_PER_BATCH):
        own = slice(*np.searchsorted(entries, stretch))
        counts = lengths[own]
        earlier = counts.cumsum() - counts
        places = np.repeat(starts[own] - earlier, counts) + np.arange(counts.sum())
        met = np.repeat(entries[own], counts) * size + postings[places]
        pairs, shared = np.unique(met, return_counts=True)
        yield pairs // size, pairs % size, shared


def _union_components(
    leaders: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Unite the groups of linked entries, each under its least entry."""
    while (apart := leaders[first] != leaders[second]).any():
        first = leaders[first[apart]]
        second = leaders[second[apart]]
        np.minimum.at(leaders, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(leaders, above := leaders[leaders]):
            leaders = above
    return leaders
