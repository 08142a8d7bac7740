"""Line deduplication using a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007).

Two lines within edit distance ``k`` become equal after deleting at most ``k`` characters from each. Each line
therefore emits a hash of every deletion variant, lines are joined on those hashes, the edit distance is verified,
and the earliest line is kept.

A line of ``n`` characters has about ``n ** k`` variants, so two lossless pruning steps run first: exact duplicates
are merged, and lines that share no segment with another line are skipped, as they cannot have a near-duplicate.
"""

from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    select_with_doc_key,
    text_string,
)
from samplegate.llm.digests import RollingHash, splitmix64
from samplegate.llm.tasks import expand_rows, stored_step, with_computed_columns
from samplegate.operators.frames import lookup
from samplegate.runtime.scratch import materialize

_LINE_KEY = (*DOC_KEY, "line_no")


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove every line from ``text`` that is within ``max_edits`` character edits of an earlier line.

    Adds ``n_lines``, ``n_removed`` and ``removed_lines`` (zero-based line numbers). Lines are split on line feeds
    and compared without normalization; blank lines are always kept. Lines are ordered by document, then by line
    number, and documents with the same id are ordered by a hash of their text. Comparisons use the original input,
    so a line is removed even if its earlier match is also removed. A null or empty text has no lines and is left
    unchanged. Null ids sort last, duplicate rows get identical results, other columns are preserved, and empty
    input gives empty output.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    annotated = join_on_doc_key(
        docs, _repeated_lines(docs.select("doc_id", "text"), max_edits)
    )
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))

    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    # Wrap in an array so that the text is split once rather than once per line.
    deduplicated_text = F.transform(
        F.array(F.split("text", "\n")), concat_remaining_lines
    )[0]
    n_line_feeds = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    return annotated.withColumns(
        {
            "text": F.when(F.size(removed_lines) > 0, deduplicated_text).otherwise(
                F.col("text")
            ),
            "removed_lines": removed_lines,
            "n_lines": F.when(F.col("text") != "", n_line_feeds + 1)
            .otherwise(0)
            .cast("bigint"),
            "n_removed": F.size(removed_lines).cast("bigint"),
        }
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if left == right:
        return True
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = len(commonprefix([left, right]))
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


@stored_step
def _repeated_lines(docs: DataFrame, max_edits: int) -> DataFrame:
    split_docs = select_with_doc_key(docs, F.split(text_string(), "\n").alias("lines"))
    numbered_lines = split_docs.select(
        *DOC_KEY, F.posexplode_outer("lines").alias("line_no", "line")
    )
    non_blank_lines = numbered_lines.where(F.col("line").rlike(r"\S"))
    lines = materialize(
        non_blank_lines.withColumn("n_chars", F.length("line")).select(
            F.struct(*_LINE_KEY).alias("place"),
            F.unhex(F.md5("line")).alias("digest"),
            _segment_hashes(max_edits).alias("segments"),
        )
    )
    aggregates = (
        F.min("place").alias("place"),
        F.any_value("segments").alias("segments"),
        F.count("*").alias("n"),
    )
    first_occurrences = materialize(lines.groupBy("digest").agg(*aggregates))
    repeated = first_occurrences.where("n > 1").selectExpr(
        "digest", "place AS first_place"
    )
    exact_duplicates = lookup(lines, repeated, ["digest"], "inner").where(
        "place > first_place"
    )
    near_duplicates = _find_near_duplicate_lines(
        _possible_neighbours(first_occurrences, docs), max_edits
    )
    duplicates = exact_duplicates.select("place.*").union(
        near_duplicates.select("place.*")
    )
    return duplicates.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )


def _segment_hashes(max_edits: int) -> Column:
    """Return hashes of segments of ``line``, at least one of which any line within ``max_edits`` edits shares.

    The shorter of two lines is split into ``max_edits + 1`` segments, so by the pigeonhole principle one segment is
    unchanged. The other line contains it at the same end or, for an inner segment, shifted by at most ``max_edits``
    positions.
    """
    segments = []
    shifts = range(-max_edits, max_edits + 1)
    for length_diff in range(max_edits + 1):
        shorter_length = F.col("n_chars") - length_diff
        width = F.floor(shorter_length / (max_edits + 1)).cast("int")
        starts = [(0, F.lit(0)), (max_edits, F.col("n_chars") - width)]
        starts += [
            (index, index * width + shift)
            for index in range(1, max_edits)
            for shift in shifts
        ]
        segments += [
            F.xxhash64(
                shorter_length, F.lit(index), F.substring("line", start + 1, width)
            )
            for index, start in starts
        ]
    return F.array_distinct(F.array(*segments))


@stored_step
def _possible_neighbours(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """Return a generated ``line_id``, the ``place`` and the text of each distinct line that shares a segment."""
    segments = firsts.select("place", F.explode("segments").alias("segment"))
    shared_segments = segments.groupBy("segment").count().where("count > 1")
    line_keys = lookup(segments, shared_segments, ["segment"], "left_semi").select(
        "place.*"
    )
    candidates_by_doc = materialize(
        line_keys.groupBy(*DOC_KEY).agg(F.collect_set("line_no").alias("wanted"))
    )
    split_docs = select_with_doc_key(
        join_on_doc_key(docs, candidates_by_doc, "inner"),
        F.split(text_string(), "\n").alias("lines"),
        "wanted",
    )
    return split_docs.withColumn("line_no", F.explode("wanted")).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.struct(*_LINE_KEY).alias("place"),
        F.expr("lines[line_no] AS line"),
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of every line that is within ``max_edits`` edits of an earlier line.

    Each variant records its gaps: the positions where characters were deleted. The edit distance between two lines
    with the same variant is at most the size of the union of their gaps, since a shared gap is one substitution.
    Lines with the same variant, gap count and shared gaps are therefore interchangeable, and only the earliest is
    a candidate. This bounds the candidates per variant, however many lines share it.
    """
    gap_cols = [f"gap_{i}" for i in range(max_edits)]

    def generate_variant_rows(line_id: int, line: str):
        return (
            (line_id, *batch) for batch in _generate_deletion_variants(line, max_edits)
        )

    schema = ", ".join(f"{name} bigint" for name in ("line_id", "variant", *gap_cols))
    variants = expand_rows(
        lines.select("line_id", "line"), generate_variant_rows, schema
    )
    variant_flags = variants.groupBy("variant").agg(
        (F.min("line_id") < F.max("line_id")).alias("is_shared")
    )
    shared_variants = lookup(
        variants, variant_flags.where("is_shared"), ["variant"], "left_semi"
    )
    line_ref = F.struct("place", "line_id").alias("own")
    collisions = materialize(
        shared_variants.join(lines, "line_id").select("variant", *gap_cols, line_ref)
    )

    gap_combinations = (
        cols for size in range(max_edits + 1) for cols in combinations(gap_cols, size)
    )
    gap_subsets = [
        F.array_remove(F.array(*cols).cast("array<bigint>"), -1)
        for cols in gap_combinations
    ]
    common_gaps = F.explode(F.array_distinct(F.array(*gap_subsets)))
    keyed_lines = collisions.select(
        "variant",
        common_gaps.alias("common"),
        F.size(gap_subsets[-1]).alias("n_gaps"),
        "own",
    )
    earliest = keyed_lines.groupBy(
        "variant", "common", F.col("n_gaps").alias("n_others")
    ).agg(F.min("own").alias("other"))
    is_within_bound = F.expr("n_gaps + n_others - size(common)") <= max_edits
    pairs = keyed_lines.join(earliest, ["variant", "common"]).where(
        is_within_bound & F.expr("other < own")
    )
    candidates = pairs.selectExpr("own.line_id", "other.line_id AS other_id").distinct()
    text_pairs = candidates.join(lines, "line_id").join(
        lines.selectExpr("line_id AS other_id", "line AS other"), "other_id"
    )
    text_cols = [F.col("line"), F.col("other")]
    verified = with_computed_columns(
        text_pairs,
        lambda *pair: (is_within_edit_distance(*pair, max_edits),),
        text_cols,
        "is_near boolean",
    )
    return verified.where("is_near").select("place")


def _generate_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of hashes of all deletion variants of a line, with their gaps padded with -1.

    The ``n``-th character deleted just before position ``p`` of the variant is encoded as gap ``p * max_edits + n``.
    """
    char_hashes = splitmix64(
        np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
    )
    yield RollingHash(char_hashes).whole().view(np.int64), *np.full((max_edits, 1), -1)
    for n_prior in range(min(max_edits, len(line))):
        for prior_deletions in combinations(range(len(line) - 1), n_prior):
            # Vectorize the last deletion over all positions after the prior ones.
            gap_positions = [position - i for i, position in enumerate(prior_deletions)]
            last_positions = np.arange(
                gap_positions[-1] if gap_positions else 0, len(line) - n_prior
            )
            gaps = np.full((max_edits, len(last_positions)), -1)
            for i, gap_position in enumerate([*gap_positions, last_positions]):
                gaps[i] = gap_position * max_edits + sum(
                    gap_position == earlier for earlier in gap_positions[:i]
                )
            yield RollingHash(np.delete(char_hashes, prior_deletions)).without_each()[
                last_positions
            ].view(np.int64), *gaps
