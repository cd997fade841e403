"""Weighted SimHash document fingerprints and near-duplicate search, in pure Spark SQL.

For each of the 64 bits, a term adds its weight if that bit is set in its hash and subtracts it
otherwise. The sign of the sum determines the bit, so the Hamming distance between two fingerprints
grows with the angle between the term vectors. See Charikar, "Similarity estimation techniques from
rounding algorithms", STOC 2002, and for the search Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling", WWW 2007.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    ROW_HASH,
    text_or_empty,
    unique_column_name,
    with_row_hash,
)
from tillbook.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    explode_by_masks,
    to_signed_long,
)
from tillbook.operators.hot_keys import lookup_join
from tillbook.sources.workspace import stage

BITS = 64
HAMMING_RADIUS = 3

_MAX_TERM_WEIGHT = 32
# Pack the counters for bits i and i + 32 into one long to halve the number of sums per term.
_LANE_BITS = 32
_LANE_UNITS = 1 << _LANE_BITS | 1


def fingerprint_texts(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the `keys` and the SimHash `fingerprint` (a long) of each text.

    Terms are lowercased word bigrams, plus the last word. Each occurrence is weighted by its length
    in bytes, capped at 32: long terms tend to be rare, and unlike corpus frequencies, lengths keep
    fingerprints stable across runs. Tied bits are 0, so null or blank text has fingerprint 0. Rows
    with the same keys and text are deduplicated.

    Weights are aggregated map-side, so only the partial sums are shuffled.
    """
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"\S+"), 0)
    key_aliases = {f"key_{i}": key for i, key in enumerate(keys)}
    tokenized = docs.select(
        *[F.col(key).alias(name) for name, key in key_aliases.items()],
        F.xxhash64(text_or_empty()).alias("text_hash"),
        words.alias("word"),
    )
    next_words = F.slice("word", 2, F.size("word")).alias("next")
    terms = tokenized.select(
        *key_aliases, "text_hash", F.inline_outer(F.arrays_zip("word", next_words))
    )
    length = sum(
        F.coalesce(F.octet_length(column), F.lit(0)) for column in ("word", "next")
    )
    weighted_terms = terms.select(
        *key_aliases,
        "text_hash",
        F.xxhash64("word", "next").alias("hash"),
        F.least(length, F.lit(_MAX_TERM_WEIGHT)).cast("long").alias("weight"),
    )
    set_bit_weights = [
        F.sum(
            F.shiftrightunsigned("hash", bit).bitwiseAND(_LANE_UNITS) * F.col("weight")
        )
        for bit in range(_LANE_BITS)
    ]
    sums = weighted_terms.groupBy(*key_aliases, "text_hash").agg(
        F.array(*set_bit_weights).alias("ayes"), F.sum("weight").alias("total")
    )
    fingerprint = _majority_bits(F.col("ayes"), F.col("total")).alias("fingerprint")
    return sums.select(
        *[F.col(name).alias(key) for name, key in key_aliases.items()], fingerprint
    )


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def find_near_fingerprint_pairs(
    df: DataFrame, radius: int = HAMMING_RADIUS, **search_options: int
) -> DataFrame:
    """Return all pairs of distinct fingerprints within `radius` bits: `a` < `b`, and `distance`.

    Null fingerprints are ignored. `search_options` are passed to `neighbour_lists`.
    """
    neighbours = neighbour_lists(_distinct_fingerprints(df), radius, **search_options)
    pairs = neighbours.select(
        F.col("fingerprint").alias("a"), F.explode("near.fingerprint").alias("b")
    )
    return pairs.filter("a < b").withColumn(
        "distance", F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    )


def with_neighbour_counts(
    df: DataFrame, radius: int = HAMMING_RADIUS, **search_options: int
) -> DataFrame:
    """Add `n_near`, the number of other rows whose `fingerprint` is equal or within `radius` bits.

    The count is null for a null fingerprint. `search_options` are passed to `neighbour_lists`.
    """
    df = stage(df.drop("n_near"))
    fingerprints = _distinct_fingerprints(df)
    neighbour_count = F.aggregate(
        "near.copies", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    partial_counts = fingerprints.select(
        "fingerprint", (F.col("copies") - 1).alias("n_near")
    ).union(
        neighbour_lists(fingerprints, radius, **search_options).select(
            "fingerprint", neighbour_count
        )
    )
    counts = partial_counts.groupBy("fingerprint").agg(F.sum("n_near").alias("n_near"))
    salt_col = unique_column_name(df, ROW_HASH)
    joined = lookup_join(
        with_row_hash(df, salt_col), counts, ["fingerprint"], salt_col, "left"
    )
    return joined.select(*[f"`{column}`" for column in df.columns], "n_near")


def neighbour_lists(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Given distinct `fingerprints`, return each `fingerprint` with lists of its `near` rows.

    A fingerprint may have several lists; each of its neighbours appears in exactly one.

    The bits are split into `radius + key_blocks` blocks, so neighbours match on at least
    `key_blocks` of them. Each combination of that many blocks forms the key of one table, and only
    fingerprints with the same key are compared. The defaults give 20 tables with keys of about 32
    bits. A pair is emitted only by the first table in which it matches.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > BITS:
        raise ValueError(
            f"There must be from 1 to {BITS} blocks, at least one of them in the key"
        )
    n_blocks = radius + key_blocks
    bounds = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(bounds)]
    key_masks = [sum(masks) for masks in combinations(block_masks, key_blocks)]

    entries = replicate_to_tiles(explode_by_masks(fingerprints, key_masks), block_size)
    members = F.collect_list(F.struct(*fingerprints.columns, "block")).alias("members")
    tiles = entries.repartition(*TILE_KEY).groupBy(*TILE_KEY).agg(members)
    earlier_masks = F.slice(
        F.lit([to_signed_long(mask) for mask in key_masks]), 1, F.col("table")
    )

    def is_new_neighbour(member: Column, candidate: Column) -> Column:
        diff_bits = member["fingerprint"].bitwiseXOR(candidate["fingerprint"])
        in_same_block = member["block"] == candidate["block"]
        in_this_tile = in_same_block == (F.col("low_block") == F.col("high_block"))
        already_matched = F.exists(
            earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
        )
        return (
            F.bit_count(diff_bits).between(1, radius) & in_this_tile & ~already_matched
        )

    def with_neighbours(member: Column) -> Column:
        neighbours = F.filter(
            "members", lambda candidate: is_new_neighbour(member, candidate)
        )
        return F.struct(
            member["fingerprint"].alias("fingerprint"), neighbours.alias("near")
        )

    return tiles.select(F.inline(F.transform("members", with_neighbours))).filter(
        F.size("near") > 0
    )


def _distinct_fingerprints(df: DataFrame) -> DataFrame:
    non_null = df.select("fingerprint").dropna()
    return stage(non_null.groupBy("fingerprint").agg(F.count("*").alias("copies")))


def _majority_bits(set_bit_weights: Column, total_weight: Column) -> Column:
    """Return a long in which each bit is set if it has more than half of the total weight."""

    def compute_lane_bits(packed: Column, bit: Column) -> Column:
        lanes = {
            0: packed.bitwiseAND(2**_LANE_BITS - 1),
            _LANE_BITS: F.shiftrightunsigned(packed, _LANE_BITS),
        }
        lane_bits = [
            F.call_function(
                "shiftleft", (2 * weight > total_weight).cast("long"), bit + offset
            )
            for offset, weight in lanes.items()
        ]
        return lane_bits[0].bitwiseOR(lane_bits[1])

    bits = F.transform(set_bit_weights, compute_lane_bits)
    return F.aggregate(bits, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(x))
