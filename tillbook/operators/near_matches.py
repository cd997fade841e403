"""Fuzzy matching of strings at edit distance 1, without pairwise comparison.

Each string generates one *pattern* per character and per insertion point: the prefix and suffix
around that position. Two distinct strings share a pattern if and only if they differ by one
insertion, deletion or substitution. All strings that share a pattern therefore match each other,
so linking each to the one with the smallest id connects them all.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.hot_keys import with_group_aggregates


def find_one_edit_edges(
    df: DataFrame, row_id: str, block_col: str, text_col: str
) -> DataFrame:
    """Return edges (`a`, `b`) connecting ids whose strings are one edit apart within a block.

    Strings must be unique within a block. Those sharing a pattern then differ by one character, so
    their count is bounded by the alphabet size, regardless of block size.
    """
    texts_df = df.select(
        F.col(row_id).alias("a"),
        F.col(block_col).alias("block"),
        F.col(text_col).alias("text"),
    )
    patterns_df = _filter_match_candidates(texts_df).select(
        "a", "block", F.inline(_edit_patterns(F.col("text")))
    )
    min_id = F.min("a").over(Window.partitionBy("block", "before", "after"))
    return patterns_df.select("a", min_id.alias("b")).filter(F.col("a") != F.col("b"))


def _edit_patterns(text: Column) -> Column:
    def split_at(position: Column, skip_chars: int) -> Column:
        prefix = F.left(text, position)
        suffix = F.substr(text, position + 1 + skip_chars)
        return F.struct(prefix.alias("before"), suffix.alias("after"))

    positions = F.sequence(F.lit(0), F.length(text))
    insertion_patterns = F.transform(positions, lambda position: split_at(position, 0))
    deletion_patterns = F.transform(positions, lambda position: split_at(position, 1))
    return F.concat(insertion_patterns, deletion_patterns)


def _filter_match_candidates(texts_df: DataFrame) -> DataFrame:
    """Filter to strings that could have a match, using four keys per string instead of dozens.

    A single edit leaves either the first or the last half of the shorter string intact. A string
    could be the shorter or the longer of a pair, so keys are generated for both cases.
    """
    half_hashes = [
        F.xxhash64(
            "block",
            shorter_length,
            F.lit(side),
            substring_fn(F.col("text"), F.shiftright(shorter_length, 1)),
        )
        for shorter_length in (F.length("text"), F.length("text") - 1)
        for side, substring_fn in enumerate((F.left, F.right))
    ]
    hashes_df = texts_df.select("a", F.explode(F.array(*half_hashes)).alias("half"))
    counts_df = with_group_aggregates(hashes_df, ["half"], offers=F.count("*"))
    return texts_df.join(counts_df.filter(F.col("offers") > 1), "a", "left_semi")
