"""Deduplicate repeated runs of lines with a suffix array, in pure Spark SQL.

Suffixes that start with the same run of at least `min_chars` characters are adjacent in the suffix
array: they form an interval in which every longest common prefix (LCP) is at least that long. The
suffix that occurs first in the corpus is the interval's original. Every other suffix is a duplicate
for as many lines as it shares with the original, which is the minimum LCP between the two.

Documents are ordered by id, nulls last. Lines end at "\\n", which counts as a character, and are
compared exactly. The first occurrence of a line is always kept. So is a short line like "Yes.",
unless it is part of a longer repeated run or is boilerplate: a line such as "Read more" that
appears in at least `min_documents` documents. Lines with no letters, such as blank lines and
closing brackets, are structural and never count as boilerplate. Rows with the same id and text are
treated as one document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    ROW_HASH,
    document_key,
    join_document_results,
    with_row_hash,
)
from tillbook.llm.scans import max_aggregate, min_aggregate, with_prefix_aggregates
from tillbook.llm.suffix_array import (
    LINE_KEY,
    POSITION_KEY,
    SuffixArray,
    rank_to_block,
    build_suffix_array,
    position_sort_key,
)
from tillbook.operators.hot_keys import lookup_join
from tillbook.sources.workspace import stage

MIN_CHARS = 20
MIN_DOCUMENTS = 100


def find_duplicate_runs(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the maximal runs of lines that duplicate earlier ones, within or across documents.

    Each run has `doc_id`, `text_hash`, `line_no` (zero-based), `n_lines`, `source_doc_id` and
    `source_line_no`. Runs in a document may overlap, but none is contained in another. A short
    boilerplate line outside any longer run is returned as a single-line run.
    """
    lines = stage(_hash_lines(docs, min_chars))
    suffix_array = build_suffix_array(_find_repeated_lines(lines))
    matches = stage(
        _match_first_occurrences(
            _assign_intervals(suffix_array, min_chars), suffix_array.block_size
        )
    )
    joined = lookup_join(
        with_row_hash(suffix_array.suffixes), matches, ["rank"], ROW_HASH
    )

    # A suffix with the same rank as the original is identical to it.
    is_identical = F.col("rank") == F.col("original.rank")
    is_duplicate = ~is_identical | (
        (F.col("chars") >= min_chars) & (position_sort_key() > F.col("original.place"))
    )
    runs = joined.filter(is_duplicate).select(
        *POSITION_KEY,
        F.when(is_identical, F.col("lines"))
        .otherwise(F.col("shared_lines"))
        .alias("n_lines"),
        F.col("original.place.doc_id").alias("source_doc_id"),
        F.col("original.place.line_no").alias("source_line_no"),
    )
    runs = runs.unionByName(_find_boilerplate(lines, min_documents))
    end = F.col("line_no") + F.col("n_lines")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line_no", F.desc("n_lines"))
    max_prev_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("reach", max_prev_end)
        .filter(end > F.coalesce("reach", F.lit(0)))
        .drop("reach")
    )


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the runs found by `find_duplicate_runs` from `text` and add `lines_removed`.

    All rows are kept. Text with no duplicates, including null, is unchanged. Text that has all its
    lines removed becomes an empty string.
    """
    bounds = F.struct(
        F.col("line_no").alias("start"), F.expr("line_no + n_lines").alias("end")
    )
    grouped_runs = find_duplicate_runs(docs, min_chars, min_documents).groupBy(
        *DOCUMENT_KEY
    )
    runs_by_doc = stage(
        grouped_runs.agg(F.sort_array(F.collect_list(bounds)).alias("runs"))
    )
    joined, result_col = join_document_results(docs, runs_by_doc)
    runs = F.col(result_col)["runs"]
    lines = F.split("text", "\n")

    # Passing the lines through a lambda makes Spark split the text once, not once per run.
    remaining = F.transform(
        F.array(lines), lambda all_lines: _lines_outside_runs(runs, all_lines)
    )[0]
    deduplicated = joined.withColumn(result_col, F.when(runs.isNotNull(), remaining))
    retained_lines = F.col(result_col)
    has_duplicates = F.col(result_col).isNotNull()
    output_columns = {
        "text": F.when(has_duplicates, F.array_join(retained_lines, "\n")).otherwise(
            F.col("text")
        ),
        "lines_removed": F.when(has_duplicates, F.size(lines) - F.size(retained_lines))
        .otherwise(0)
        .cast("long"),
    }
    return deduplicated.withColumns(output_columns).drop(result_col)


def _lines_outside_runs(runs: Column, lines: Column) -> Column:
    """Return the lines not covered by any run. Run starts and ends must both be ascending."""

    def slice_lines(start: Column, stop: Column) -> Column:
        return F.slice(lines, start + 1, F.greatest(stop - start, F.lit(0)))

    starts = F.array_prepend(runs["end"], 0)
    stops = F.array_append(runs["start"], F.size(lines))
    return F.flatten(F.zip_with(starts, stops, slice_lines))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Explode documents into lines, each identified by a 128-bit hash.

    `phrase` flags lines that contain a letter but are too short to form a run on their own.
    """
    line = F.col("line")
    n_chars = (F.length(line) + 1).cast("long")
    exploded = docs.select(
        *document_key(), F.split("text", "\n").alias("lines")
    ).select(*DOCUMENT_KEY, F.posexplode_outer("lines").alias("line_no", "line"))
    return exploded.filter(line.isNotNull()).select(
        *POSITION_KEY,
        F.xxhash64(line).alias("line_hash"),
        F.xxhash64(F.lit(1), line).alias("line_check"),
        n_chars.alias("chars"),
        ((n_chars < min_chars) & line.rlike(r"\p{L}")).alias("phrase"),
    )


def _find_boilerplate(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return duplicates of phrases found in at least `min_documents` documents as one-line runs."""
    first_position = F.min(position_sort_key()).alias("original")
    per_document = (
        lines.filter("phrase").groupBy(*LINE_KEY, *DOCUMENT_KEY).agg(first_position)
    )
    doc_counts = per_document.groupBy(*LINE_KEY).agg(
        F.count("*").alias("documents"), F.min("original").alias("original")
    )
    boilerplate = stage(doc_counts.filter(F.col("documents") >= min_documents))
    occurrences = lookup_join(
        with_row_hash(lines).filter("phrase"), boilerplate, LINE_KEY, ROW_HASH
    )
    return occurrences.filter(position_sort_key() > F.col("original")).select(
        *POSITION_KEY,
        F.lit(1).alias("n_lines"),
        F.col("original.doc_id").alias("source_doc_id"),
        F.col("original.line_no").alias("source_line_no"),
    )


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return lines that occur more than once, since only these can be part of a repeated run."""
    repeated_hashes = lines.groupBy("line_hash").count().filter(F.col("count") > 1)
    repeated_lines = lookup_join(
        with_row_hash(lines), repeated_hashes, ["line_hash"], ROW_HASH, "left_semi"
    )
    return repeated_lines.select(*POSITION_KEY, *LINE_KEY, "chars").distinct()


def _assign_intervals(suffix_array: SuffixArray, min_chars: int) -> DataFrame:
    """Return the suffix array entries with `interval`, the first rank of their LCP interval."""
    start_rank = F.when(F.col("common_chars") < max(min_chars, 1), F.col("rank"))
    block = rank_to_block("rank", suffix_array.block_size)
    scanned = with_prefix_aggregates(
        suffix_array.entries, [], ["rank"], block, opened=max_aggregate(start_rank)
    )
    return stage(
        scanned.withColumn("interval", F.coalesce(start_rank, "opened")).drop("opened")
    )


def _match_first_occurrences(entries: DataFrame, block_size: int) -> DataFrame:
    """Map each rank to its interval's `original`, with `shared_lines` if their ranks differ."""
    originals = entries.groupBy("interval").agg(
        F.min(F.struct("place", "rank")).alias("original")
    )
    inner_entries = entries.filter(F.col("rank") != F.col("interval")).drop("place")

    # Each LCP links two adjacent ranks. Assign it to the one farther from the original.
    is_after_original = F.col("rank") > F.col("original.rank")
    lcps = lookup_join(inner_entries, originals, ["interval"], row_id="rank").select(
        "interval",
        "original",
        "common_lines",
        is_after_original.alias("upward"),
        F.when(is_after_original, F.col("rank"))
        .otherwise(F.col("previous"))
        .alias("rank"),
    )
    scanned = with_prefix_aggregates(
        stage(
            lcps.withColumn("distance", F.abs(F.col("rank") - F.col("original.rank")))
        ),
        ["interval", "upward"],
        ["distance"],
        rank_to_block("distance", block_size),
        nearer=min_aggregate(F.col("common_lines")),
    )
    duplicates = scanned.select(
        "rank", "original", F.least("nearer", "common_lines").alias("shared_lines")
    )
    return duplicates.unionByName(
        originals.select("original.rank", "original"), allowMissingColumns=True
    )
