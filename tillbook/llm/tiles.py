"""Split fingerprint buckets into tiles of bounded size without losing any candidate pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.hot_keys import lookup_join
from tillbook.sources.workspace import stage

BUCKET_KEY = ("table", "key")
TILE_KEY = (*BUCKET_KEY, "low_block", "high_block")


def replicate_to_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Replicate each entry (`table`, `key`, `fingerprint`, ...) to the tiles covering its block.

    Each bucket is split into blocks of about `block_size` entries, with one tile per pair of
    blocks, including each block paired with itself. Most buckets fit in one tile. Singleton buckets
    have no pairs to compare and are dropped. The result adds the `TILE_KEY` columns and the entry's
    `block`.
    """
    bucket_sizes = entries.groupBy(*BUCKET_KEY).count().filter(F.col("count") > 1)
    block_counts = stage(
        bucket_sizes.select(
            *BUCKET_KEY, F.ceil(F.col("count") / block_size).alias("blocks")
        )
    )
    replicated = lookup_join(
        entries, block_counts, BUCKET_KEY, row_id="fingerprint"
    ).select(
        *entries.columns,
        F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return replicated.withColumns(tile_columns).drop("other")


def explode_by_masks(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Emit one entry per row and mask: `table` is the mask index and `key` the masked bits."""
    keys = F.array(
        *[
            F.col("fingerprint").bitwiseAND(F.lit(to_signed_long(mask)))
            for mask in masks
        ]
    )
    return fingerprints.select("*", F.posexplode(keys).alias(*BUCKET_KEY))


def to_signed_long(bits: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed long."""
    return bits - (bits >> 63 << 64)
