"""Brute-force reference implementations for verifying the corpus operators."""

import re
from collections import defaultdict

from xxhash import xxh64_intdigest


def shingle_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return _majority_vote_bits([(hash_value, 1) for hash_value in hashes])


def weighted_fingerprint(text: str | None) -> int:
    words = (text or "").lower().encode().split()
    weighted_hashes = []
    for i in range(len(words)):
        hash_value = 42
        for word in words[i : i + 2]:
            hash_value = xxh64_intdigest(word, hash_value)
        weighted_hashes.append((hash_value, min(sum(map(len, words[i : i + 2])), 32)))
    return _majority_vote_bits(weighted_hashes)


def _majority_vote_bits(weighted_hashes: list[tuple[int, int]]) -> int:
    totals = [
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit, total in enumerate(totals) if total > 0)


def reference_components(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    components = {}
    for start in sorted(fingerprints):
        frontier = [] if start in components else [start]
        while frontier:
            components.update(dict.fromkeys(frontier, start))
            frontier = [
                candidate
                for candidate in fingerprints - components.keys()
                if any(
                    (candidate ^ node).bit_count() <= max_distance for node in frontier
                )
            ]
    return components


def remove_repeated_runs(texts: list[str], min_chars: int) -> list[str]:
    """Remove each duplicate run of lines, extending it as far as it matches its first occurrence."""
    first_seen, results = {}, []
    for text in texts:
        lines, to_remove = text.split("\n"), set()
        for start in range(len(lines)):
            stop, n_chars = start, 0
            while stop < len(lines) and n_chars < min_chars:
                stop, n_chars = stop + 1, n_chars + len(lines[stop]) + 1
            if n_chars < min_chars:
                continue
            source, source_start = first_seen.setdefault(
                tuple(lines[start:stop]), (lines, start)
            )
            if source is not lines or source_start != start:
                for i, (line, original) in enumerate(
                    zip(lines[start:], source[source_start:]), start
                ):
                    if line != original:
                        break
                    to_remove.add(i)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in to_remove)
        )
    return results


def base_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())
