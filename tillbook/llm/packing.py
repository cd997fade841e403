"""Pack document pieces into as few training sequences as possible.

Pieces are hash-partitioned into shards of a few thousand, each a representative sample of the
corpus. Each shard is packed by an island-model grouping genetic algorithm, with one Spark group per
island. Between epochs, a shuffle migrates each island's best packing to the next island in the
ring. The search shuffles only lengths and bin ids; the pieces themselves move once, at the end.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.bin_packing import Island, n_bins
from tillbook.llm.corpus import ROW_HASH, with_row_hash
from tillbook.llm.tokens import SEQUENCE_LENGTH
from tillbook.operators.hot_keys import lookup_join
from tillbook.operators.relational import shuffle_partitions
from tillbook.sources.workspace import stage

# An island is stored as one row with its item `sizes`, plus one row per packing.
_ISLAND_KEY = ("shard", "island")
_ISLAND_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "island": pa.int32(),
        "sizes": pa.list_(pa.int32()),
        "bins": pa.list_(pa.int32()),
        "n_bins": pa.int32(),
    }
)
_MAX_DUPLICATES_PER_SHARD = 64


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. An island stops early once it has a provably optimal packing."""

    shard_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 20


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`, which must have `doc_id`, `piece` and `length`.

    No piece is split or dropped, and the pieces of a sequence are contiguous from offset 0. Ids may
    be null, and duplicate rows are each packed. A length outside 1 to `sequence_length` raises an
    error. The result is deterministic for the same pieces, unless an id is duplicated so often that
    its rows must be sharded by their position in the input.
    """
    fits = F.col("length").between(1, sequence_length)
    size = F.when(fits, F.col("length")).otherwise(
        F.raise_error("A piece doesn't fit a sequence")
    )
    items = stage(
        pieces.select(
            F.xxhash64("doc_id", "piece").alias("name"),
            size.cast("int").alias("size"),
            F.struct("*").alias("row"),
        )
    )
    sharded = _assign_shards(items, config.shard_size)
    best = _find_best_packings(
        sharded.where(F.col("size") < sequence_length), sequence_length, config
    )

    shard_window = Window.partitionBy("shard").orderBy(
        "size", "name", F.xxhash64(F.col("row").cast("string"))
    )
    numbered = sharded.withColumn("item", F.row_number().over(shard_window) - 1)
    bins = best.select("shard", F.posexplode("bins").alias("item", "bin"))
    # Full-length pieces sort last in a shard, so their item indices can't collide with bin ids.
    joined = numbered.join(bins, ["shard", "item"], "left")
    assigned = joined.withColumn("bin", F.coalesce("bin", "item"))
    bin_window = Window.partitionBy("shard", "bin").orderBy(F.desc("item"))
    offset = F.sum("size").over(bin_window) - F.col("size")
    sequence_id = F.shiftleft("shard", 32) + F.col("bin")
    row = (
        F.col("row")
        .withField("sequence_id", sequence_id)
        .withField("offset", F.col("offset"))
    )
    return (
        assigned.withColumn("offset", offset).select(row.alias("row")).select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, and list the pieces' `doc_ids` and `lengths`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.token_ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias(
            "token_ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _assign_shards(items: DataFrame, shard_size: int) -> DataFrame:
    """Assign a `shard` by the `name` hash, spreading hot keys by row position instead."""
    n_shards = max(-(-items.count() // shard_size), 1)
    hot_keys = stage(
        items.groupBy("name").count().where(F.col("count") > _MAX_DUPLICATES_PER_SHARD)
    )
    flagged = lookup_join(with_row_hash(items), hot_keys, ["name"], ROW_HASH, "left")
    shard_key = F.when(F.col("count").isNull(), F.col("name")).otherwise(
        F.col(ROW_HASH)
    )
    return flagged.select(
        F.pmod(shard_key, F.lit(n_shards)).alias("shard"), *items.columns
    )


def _find_best_packings(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each shard's best packing as `bins`: one bin id per item, by ascending item size."""
    shards = items.groupBy("shard").agg(
        F.sort_array(F.collect_list("size")).alias("sizes")
    )
    state = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        "sizes",
        F.lit(None).cast("array<int>").alias("bins"),
    )
    for epoch in range(config.epochs):
        state = _run_epoch(state, epoch, capacity, config)
    best_packing = F.min(F.struct("n_bins", "bins"))["bins"]
    return state.dropna(subset="bins").groupBy("shard").agg(best_packing.alias("bins"))


def _run_epoch(
    state: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve every island and migrate a copy of its best packing to the next island."""

    def evolve(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        sizes = group["sizes"].drop_null()[0].values.to_numpy()
        # A fixed seed and sort order keep the output deterministic across task retries.
        island = Island(
            sizes, capacity, np.random.default_rng([shard, island_id, epoch])
        )
        incoming = [
            bins.values.to_numpy().astype(np.int64)
            for bins in group["bins"].drop_null()
        ]
        island.admit(sorted(incoming, key=np.ndarray.tobytes), config.population)
        if not incoming:
            island.seed(config.population)
        island.breed(config.children_per_epoch, config.population)

        outgoing = [(island_id, packing) for packing in island.packings]
        outgoing.append(((island_id + 1) % config.islands, island.packings[0]))
        packings = [
            {"island": dest, "bins": bins, "n_bins": n_bins(bins)}
            for dest, bins in outgoing
        ]
        records = [
            {"shard": shard, **row}
            for row in [{"island": island_id, "sizes": sizes}, *packings]
        ]
        return pa.Table.from_pylist(records, _ISLAND_SCHEMA)

    # Set the partition count explicitly so AQE doesn't coalesce these small, CPU-heavy partitions.
    islands = state.repartition(shuffle_partitions(state), *_ISLAND_KEY).groupBy(
        *_ISLAND_KEY
    )
    return islands.applyInArrow(evolve, from_arrow_schema(_ISLAND_SCHEMA))
