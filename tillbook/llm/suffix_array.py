"""Suffix array and longest common prefix (LCP) construction over line ids, in pure Spark SQL.

Uses prefix doubling. The rank of a suffix at depth `d` is the number of suffixes whose first `d`
lines sort before its own. Pairing it with the rank `d` lines ahead gives the rank at depth `2d`
(Manber and Myers, "Suffix arrays", 1993). These ranks never change once they are unique (Larsson
and Sadakane, "Faster suffix sorting", 2007), so a document leaves the loop as soon as all its ranks
are final. Later iterations are only needed for long duplicates and process few rows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import DOCUMENT_KEY, ROW_HASH, with_row_hash
from tillbook.llm.scans import with_prefix_aggregates, sum_aggregate
from tillbook.operators.hot_keys import lookup_join
from tillbook.operators.relational import shuffle_partitions, union_all
from tillbook.sources.workspace import stage

POSITION_KEY = (*DOCUMENT_KEY, "line_no")
LINE_KEY = ("line_hash", "line_check")

# Per-suffix state: `size` is the number of suffixes sharing the rank, `lines` and `chars` measure
# the prefix compared so far, and `parted_at` is the depth where the group split from the previous.
_STATE_COLUMNS = (*POSITION_KEY, "rank", "size", "lines", "chars", "parted_at")
# Rank assigned to positions past the end of a sequence.
_END_SENTINEL = -1
_LEAST_BLOCK = 512


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes and the longest common prefixes of adjacent ones.

    `suffixes` holds the `POSITION_KEY` and `rank` of each suffix. Equal suffixes share the rank of
    the first, and their length is in `lines` and `chars`. `entries` has one row per `rank`, with
    its earliest position (`place`), the `previous` rank, and their LCP length (`common_lines`,
    `common_chars`). Splitting the ranks into blocks of `block_size` keeps both the size and the
    number of blocks small.
    """

    suffixes: DataFrame
    entries: DataFrame
    block_size: int


def build_suffix_array(lines: DataFrame) -> SuffixArray:
    """Build the suffix array of `lines`, which must have `POSITION_KEY`, `LINE_KEY` and `chars`.

    A sequence is a run of consecutive line numbers in one document. Every step is staged to the
    shared folder, so losing an executor recomputes at most that step.
    """
    lines = stage(lines)
    n_lines = lines.count()
    block_size = max(math.isqrt(n_lines), _LEAST_BLOCK)
    skew_threshold = max(n_lines // (2 * shuffle_partitions(lines)), _LEAST_BLOCK)

    depth = 1
    finalized = []
    ranked = _rank_lines(lines, n_blocks=n_lines // block_size + 1)
    while True:
        suffixes = stage(_with_next_rank(ranked, depth))
        finalized.append(suffixes.filter(~F.col("unsettled")).select(*_STATE_COLUMNS))
        tied = suffixes.filter("tied")
        (max_group_size,) = tied.agg(F.max("size")).first()
        if max_group_size is None:
            break
        parts = [
            suffixes.filter(F.col("unsettled") & ~F.col("tied")).select(
                *_STATE_COLUMNS
            ),
            _advance_doubling_state(
                _split_groups(tied.filter(F.col("size") <= skew_threshold)), depth
            ),
        ]
        if max_group_size > skew_threshold:
            large_groups = with_row_hash(suffixes).filter(
                F.col("tied") & (F.col("size") > skew_threshold)
            )
            parts.append(
                _advance_doubling_state(
                    _split_large_groups(large_groups, block_size), depth
                )
            )
        depth, ranked = 2 * depth, union_all(parts)

    suffixes = stage(union_all(finalized))
    return SuffixArray(suffixes, stage(_build_entries(suffixes, lines)), block_size)


def rank_to_block(rank: Column | str, block_size: int) -> Column:
    return F.call_function("div", rank, F.lit(block_size))


def position_sort_key() -> Column:
    """Return a key that sorts positions by document id (nulls last), then by line number."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *POSITION_KEY)


def _rank_lines(lines: DataFrame, n_blocks: int) -> DataFrame:
    """Compute the initial suffix state, at depth 1."""
    group_sizes = lines.groupBy(*LINE_KEY).agg(F.count("*").alias("size"))
    block = F.shiftright("line_hash", 64 - n_blocks.bit_length())
    ranks = stage(
        with_prefix_aggregates(
            group_sizes, [], LINE_KEY, block, rank=sum_aggregate(F.col("size"))
        )
    )
    ranked = lookup_join(with_row_hash(lines), ranks, LINE_KEY, ROW_HASH)
    return ranked.withColumns({"lines": F.lit(1), "parted_at": F.lit(0)}).select(
        *_STATE_COLUMNS
    )


def _with_next_rank(suffixes: DataFrame, depth: int) -> DataFrame:
    """Add the rank and length of the next `depth` lines, plus convergence flags.

    A suffix is `tied` until its rank is unique or it has been compared to its end. A document is
    `unsettled` while any of its suffixes is tied.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line_no")
    full_doc_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookahead = F.lead(F.struct("line_no", "rank", "lines", "chars"), depth).over(
        doc_window
    )
    is_tied = (F.col("size") > 1) & (F.col("lines") == depth)
    flagged = suffixes.withColumns(
        {
            "ahead": lookahead,
            "tied": is_tied,
            "unsettled": F.max(is_tied).over(full_doc_window),
        }
    )
    is_contiguous = F.col("ahead.line_no") == F.col("line_no") + depth
    next_columns = {
        f"next_{name}": F.when(is_contiguous, F.col("ahead")[name]).otherwise(default)
        for name, default in {"rank": _END_SENTINEL, "lines": 0, "chars": 0}.items()
    }
    return flagged.withColumns(next_columns).drop("ahead")


def _split_groups(tied: DataFrame) -> DataFrame:
    """Count same-rank suffixes with a `smaller` and an `equal` next rank, using a window sort."""
    rank_window = Window.partitionBy("rank").orderBy("next_rank")
    n_smaller = F.rank().over(rank_window) - 1
    return tied.withColumns(
        {"smaller": n_smaller, "equal": F.count("*").over(rank_window) - n_smaller}
    )


def _split_large_groups(tied: DataFrame, block_size: int) -> DataFrame:
    """Compute `smaller` and `equal` from next-rank counts, for groups too large for one task."""
    pair_key = ["rank", "next_rank"]
    counts = tied.groupBy(*pair_key).agg(F.count("*").alias("equal"))
    block = rank_to_block("next_rank", block_size)
    smaller_agg = sum_aggregate(F.col("equal"))
    prefix_sums = with_prefix_aggregates(
        counts, ["rank"], ["next_rank"], block, smaller=smaller_agg
    )
    return lookup_join(tied, stage(prefix_sums), pair_key, ROW_HASH)


def _advance_doubling_state(suffixes: DataFrame, depth: int) -> DataFrame:
    next_state = {
        "rank": F.col("rank") + F.col("smaller"),
        "size": F.col("equal"),
        "lines": F.col("lines") + F.col("next_lines"),
        "chars": F.col("chars") + F.col("next_chars"),
        "parted_at": F.when(F.col("smaller") > 0, depth).otherwise(F.col("parted_at")),
    }
    return suffixes.withColumns(next_state).select(*_STATE_COLUMNS)


def _build_entries(suffixes: DataFrame, lines: DataFrame) -> DataFrame:
    groups = suffixes.groupBy("rank", "size", "parted_at")
    ranks = stage(groups.agg(F.min(position_sort_key()).alias("place")))
    predecessors = ranks.selectExpr(
        "rank + size AS rank", "rank AS previous", "place AS neighbour"
    )
    entries = stage(ranks.join(predecessors, "rank", "left"))
    lcp = _common_prefixes(entries.filter(F.col("parted_at") > 0), lines)
    entries_with_lcp = entries.select("rank", "place", "previous").join(
        lcp, "rank", "left"
    )
    return entries_with_lcp.fillna(0, ["common_lines", "common_chars"])


def _common_prefixes(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the LCP length of the suffixes at each entry's `place` and `neighbour`.

    Suffixes that split at depth `d` differ within `2d` lines, so only those lines are compared.
    Successive suffixes of two similar documents lie on one diagonal, whose lines are compared only
    once. This bounds the work to O(n log n) (Kärkkäinen, Manzini and Puglisi, "Permuted
    longest-common-prefix array", 2009).
    """
    line_no = F.col("line_no")
    shift = F.col("neighbour.line_no") - F.col("place.line_no")
    entry_doc, neighbour_doc = (
        _document_key_struct(side).alias(side) for side in ("place", "neighbour")
    )
    ranges = entries.select(
        "rank",
        "place.line_no",
        F.struct(entry_doc, neighbour_doc, shift.alias("shift")).alias("diagonal"),
        (F.col("place.line_no") + 2 * F.col("parted_at")).alias("stop"),
    )
    diagonal_window = Window.partitionBy("diagonal").orderBy("line_no")
    covered_until = F.max("stop").over(
        diagonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_ranges = ranges.withColumn(
        "start", F.greatest(line_no, covered_until)
    ).filter("start < stop")
    exploded_line_no = F.explode(F.sequence("start", F.col("stop") - 1)).alias(
        "line_no"
    )
    cells = disjoint_ranges.select(
        "diagonal", F.col("diagonal.place").alias("document"), exploded_line_no
    )

    line_ids = lines.select(
        F.struct(*DOCUMENT_KEY).alias("document"), "line_no", *LINE_KEY, "chars"
    )
    neighbour_position = {
        "document": F.col("diagonal.neighbour"),
        "facing": line_no + F.col("diagonal.shift"),
    }
    matching_lines = (
        cells.join(line_ids, ["document", "line_no"])
        .withColumns(neighbour_position)
        .join(
            line_ids.withColumnRenamed("line_no", "facing"),
            [*neighbour_position, *LINE_KEY],
            "left_semi",
        )
        .withColumn("stretch", line_no - F.row_number().over(diagonal_window))
    )
    run_window = Window.partitionBy("diagonal", "stretch").orderBy(F.desc("line_no"))
    lcp_columns = {
        "common_lines": F.row_number().over(run_window),
        "common_chars": F.sum("chars").over(run_window),
    }
    match_lengths = matching_lines.withColumns(lcp_columns)
    return ranges.join(match_lengths, ["diagonal", "line_no"]).select(
        "rank", *lcp_columns
    )


def _document_key_struct(position_col: str) -> Column:
    return F.struct(*[F.col(position_col)[name].alias(name) for name in DOCUMENT_KEY])
