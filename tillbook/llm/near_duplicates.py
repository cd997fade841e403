"""Near-duplicate detection using SimHash and a byte-position index with count filtering.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. An inverted
index from (position, byte) to fingerprints counts the matching bytes of each pair, and only pairs
that reach this minimum have their distance verified.

A single index would have posting lists of 1/256 of the corpus, so it is sharded. Of five matching
bytes, at least three fall in the same half of the fingerprint. Each of the eight byte triples that
lie within a half therefore serves as a 24-bit shard key, and every near-duplicate pair shares at
least one shard, where the remaining bytes are indexed. Fingerprints are deduplicated first, skewed
shards are split into tiles, and each tile emits only a spanning forest of its edges.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.batches import map_texts, chunk_ranges
from tillbook.llm.byte_index import N_BYTES, find_component_roots
from tillbook.llm.corpus import DOCUMENT_KEY, ROW_HASH, document_key, with_row_hash
from tillbook.llm.tiles import TILE_KEY, replicate_to_tiles, explode_by_masks
from tillbook.operators.components import connected_components
from tillbook.operators.hot_keys import lookup_join
from tillbook.operators.relational import top_per_key
from tillbook.sources.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_BATCH = 2**16
_ENTRIES_PER_BATCH = 2**17


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = 4096,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component` and `component_id` for each row.

    Groups are the connected components of the graph linking fingerprints at most `max_distance`
    bits apart. `component` is a representative fingerprint, and `component_id` is the smallest id
    in the component. Null texts and texts without words have fingerprint 0 and are linked as usual.
    Rows with a null id are linked too but never supply the `component_id`, which is null if all ids
    in the component are. `block_size` limits the work per task and doesn't affect the components.
    """
    fingerprinted = stage(
        docs.select(
            *document_key(), shingle_simhash(shingle_words).alias("fingerprint")
        )
    )
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _find_spanning_edges(
        distinct.select("fingerprint"), max_distance, block_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    component = F.coalesce("component", "fingerprint")
    members = stage(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", component
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup = lookup_join(members, component_ids, ["component"], row_id="fingerprint")
    labelled = lookup_join(
        with_row_hash(fingerprinted), lookup, ["fingerprint"], row_id=ROW_HASH
    )
    return labelled.select(*DOCUMENT_KEY, "fingerprint", "component", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged: the one with the smallest id.

    Null ids sort last. Ties on id are broken deterministically by the rows' values.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        "component"
    )
    first = F.min(F.struct(F.isnull("doc_id"), F.struct(*DOCUMENT_KEY).alias("key")))
    canonical_keys = groups.agg(first["key"].alias("key"))
    keyed = docs.select(
        F.struct(*document_key()).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = top_per_key(
        keyed, ["key"], [F.col("row").dropFields("text").cast("string")]
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def shingle_simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text, shingle_words) for text in texts.cast("binary").to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(fingerprint_batch, "long")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _shard_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return each shard key's byte positions. Near duplicates share a key and one more byte."""
    if not 0 <= max_distance < N_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {N_BYTES - 1}, or no byte need be shared"
        )
    min_shared = N_BYTES - max_distance
    half = N_BYTES // 2
    width = min((min_shared + 1) // 2, min_shared - 1)
    return sorted(
        {*combinations(range(half), width), *combinations(range(half, N_BYTES), width)}
    )


def _find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all near-duplicate pairs."""
    shards = _shard_positions(max_distance)
    is_key_byte = np.array(
        [[position in shard for position in range(N_BYTES)] for shard in shards]
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for start, stop in chunk_ranges(sizes, _ENTRIES_PER_BATCH):
                members = batch["members"][start:stop].flatten().to_numpy()
                tile_ids = np.repeat(np.arange(start, stop), sizes[start:stop])
                key_masks = is_key_byte[batch["table"].to_numpy()[tile_ids]]
                roots = members[
                    find_component_roots(
                        members.view(np.uint64), tile_ids, key_masks, max_distance
                    )
                ]
                non_root = members != roots
                yield pa.record_batch([members[non_root], roots[non_root]], ["a", "b"])

    masks = [sum(0xFF << 8 * position for position in shard) for shard in shards]
    entries = replicate_to_tiles(explode_by_masks(fingerprints, masks), block_size)
    # Without this repartition, Spark would keep all tiles of a shard in the task that joined it.
    tiles = entries.repartition(*TILE_KEY).groupBy(*TILE_KEY)
    members = tiles.agg(F.collect_list("fingerprint").alias("members"))
    sorted_members = members.select("table", F.sort_array("members").alias("members"))
    return sorted_members.mapInArrow(find_edges, "a long, b long").distinct()
