"""Exact string similarity join for edit distances of at most two."""

from collections.abc import Sequence
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    right,
    when,
    xxhash64,
)

from dialbook.operators.joins import join_many_to_many, join_salted
from dialbook.operators.staging import materialize, materialize_with_metric

MAX_EDIT_DISTANCE = 2

# Pairs of (minimum group size, segments per text). More segments produce more signatures per text,
# but each signature covers more of the text and so matches fewer candidates.
_SEGMENTS_BY_GROUP_SIZE = ((1_000_000, 6), (100_000, 5), (10_000, 4), (0, 3))

# Target number of texts per task. Groups up to this size are matched in one task; only larger ones shuffle signatures.
_TEXTS_PER_TASK = 50_000


def find_similar_records(records: DataFrame, group_col: str) -> DataFrame:
    """Return all record pairs ``a`` < ``b`` in a group whose ``text`` values have an edit ``distance`` of at most 2.

    Only distinct texts are compared, and each ``record`` is joined back to the matches afterwards. ``records`` is
    scanned several times, so it should be materialized.
    """
    matches, max_group_size = _find_matches(records, group_col, _SEGMENTS_BY_GROUP_SIZE)
    pairs = materialize(matches)
    max_pairs_per_text = max_group_size**2
    matched_texts = pairs.select(
        group_col, explode(array("text_a", "text_b")).alias("text")
    ).distinct()
    matched_records = materialize(
        join_salted(
            records, matched_texts, [group_col, "text"], "left_semi", spread_by="record"
        )
    )
    for side, salt_col in (("a", "text_b"), ("b", "a")):
        side_records = matched_records.select(
            group_col, col("text").alias(f"text_{side}"), col("record").alias(side)
        )
        pairs = join_many_to_many(
            pairs,
            side_records,
            [group_col, f"text_{side}"],
            spread_by=(salt_col, side),
            pairs_per_key=max_pairs_per_text,
        )
    a, b = col("a"), col("b")
    unique_pairs = pairs.filter((col("distance") > 0) | (a < b))
    return unique_pairs.select(
        group_col, least(a, b).alias("a"), greatest(a, b).alias("b"), "distance"
    )


def find_similar_texts(
    texts: DataFrame,
    group_col: str,
    segment_tiers: Sequence[tuple[int, int]] = _SEGMENTS_BY_GROUP_SIZE,
) -> DataFrame:
    """Return the unique pairs (``text_a``, ``text_b``) in each group with an edit ``distance`` of 1 or 2.

    Each ``text`` must be unique within its group. When the shorter text of a pair is split into segments,
    two edits affect at most two of them. Each text therefore gets a signature for every way of deleting
    two segments, and only texts that share a signature are compared. The number of signatures is
    independent of text length. This extends Pass-Join (Li, Deng, Wang and Feng, 2011).
    """
    return _find_matches(texts, group_col, segment_tiers)[0].filter(col("distance") > 0)


def _find_matches(
    df: DataFrame, group_col: str, segment_tiers: Sequence[tuple[int, int]]
) -> tuple[DataFrame, int]:
    """Return the ``find_similar_texts`` pairs plus a self-pair per duplicated text, and the largest group's row count."""
    texts = df.select(group_col, "text").dropna()
    metric_expr = array(F.max("count"), F.sum("count"))
    group_sizes, metrics = materialize_with_metric(
        texts.groupBy(group_col).count(), metric_expr
    )
    max_group_size, total_rows = (value or 0 for value in metrics)
    num_partitions = max(
        ceil(total_rows / _TEXTS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if max_group_size <= _TEXTS_PER_TASK:
        return (
            _match_within_partitions(texts, group_col, segment_tiers, num_partitions),
            max_group_size,
        )
    large_group_keys = group_sizes.filter(col("count") > _TEXTS_PER_TASK).select(
        group_col
    )
    small_groups, large_groups = (
        join_salted(texts, large_group_keys, [group_col], how, spread_by="text")
        for how in ("left_anti", "left_semi")
    )
    local_matches = _match_within_partitions(
        small_groups, group_col, segment_tiers, num_partitions
    )
    return (
        local_matches.union(
            _match_across_partitions(large_groups, group_col, segment_tiers)
        ),
        max_group_size,
    )


def _match_within_partitions(
    texts: DataFrame,
    group_col: str,
    segment_tiers: Sequence[tuple[int, int]],
    num_partitions: int,
) -> DataFrame:
    """Shuffle texts once, then match them. Later keys include the partition id, so signatures are never shuffled."""
    partitioned_df = texts.withColumn(
        "_task", pmod(F.hash(group_col), lit(num_partitions))
    ).repartitionById(num_partitions, "_task")
    keys = ["_task", group_col]
    texts_with_counts = _deduplicate_texts(partitioned_df, keys).withColumn(
        "count", count("*").over(Window.partitionBy(*keys))
    )
    shorter_df, longer_df = _build_signature_join_sides(
        texts_with_counts, keys, segment_tiers
    )
    return _verify_candidates(
        longer_df.join(shorter_df.hint("shuffle_hash"), [*keys, "signature"]), group_col
    )


def _match_across_partitions(
    texts: DataFrame, group_col: str, segment_tiers: Sequence[tuple[int, int]]
) -> DataFrame:
    distinct_texts = materialize(_deduplicate_texts(texts, [group_col]))
    joined_df = join_salted(
        distinct_texts,
        distinct_texts.groupBy(group_col).count(),
        [group_col],
        spread_by="text",
    )
    texts_with_counts, max_group_size = materialize_with_metric(
        joined_df, F.max("count")
    )
    shorter_df, longer_df = _build_signature_join_sides(
        texts_with_counts, [group_col], segment_tiers
    )
    # Spark's size estimate ignores the row explosion from signatures, so prevent a broadcast join.
    candidates = join_many_to_many(
        shorter_df.hint("merge"),
        longer_df,
        ["signature", group_col],
        spread_by=("text_a", "text_b"),
        pairs_per_key=max_group_size**2,
    )
    return _verify_candidates(candidates, group_col)


def _deduplicate_texts(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return texts.groupBy(*keys, "text").agg((count("*") > 1).alias("repeated"))


def _verify_candidates(candidates: DataFrame, group_col: str) -> DataFrame:
    a, b = col("text_a"), col("text_b")
    return (
        candidates.filter(
            (length(a) < length(b)) | (a < b) | (col("repeated") & (a == b))
        )
        .select(group_col, a, b, levenshtein(a, b, MAX_EDIT_DISTANCE).alias("distance"))
        .filter(col("distance") >= 0)
        .distinct()
    )


def _build_signature_join_sides(
    texts_with_counts: DataFrame,
    keys: Sequence[str],
    segment_tiers: Sequence[tuple[int, int]],
) -> tuple[DataFrame, DataFrame]:
    """Return each ``text_a`` with its own signatures, and each ``text_b`` with those of its possible shorter matches."""
    index_df, probe_df = (
        _with_signatures(texts_with_counts, segment_tiers, max_edits)
        for max_edits in (0, MAX_EDIT_DISTANCE)
    )
    return (
        index_df.select(*keys, "signature", col("text").alias("text_a"), "repeated"),
        probe_df.select(*keys, "signature", col("text").alias("text_b")),
    )


def _with_signatures(
    texts: DataFrame, segment_tiers: Sequence[tuple[int, int]], max_edits: int
) -> DataFrame:
    """Explode each text into signatures that match any text of equal or shorter length within ``max_edits`` edits."""
    variants = coalesce(
        *(
            when(
                col("count") >= min_size,
                _segment_deletion_variants(num_segments, max_edits),
            )
            for min_size, num_segments in segment_tiers
        )
    )
    text = col("text")
    first = col("first")
    second = col("second")
    match_length = col("length") - col("extra")

    def segment_start(segment: Column) -> Column:
        return (segment * match_length / col("segments")).cast("int")

    prefix = left(text, segment_start(first))
    middle = text.substr(
        segment_start(first + 1) + col("shift") + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = right(text, match_length - segment_start(second + 1))
    signature = xxhash64(match_length, first, second, prefix, middle, suffix)
    exploded_df = texts.withColumn("length", length(text)).select("*", inline(variants))
    return exploded_df.withColumn("signature", signature)


def _segment_deletion_variants(num_segments: int, max_edits: int) -> Column:
    """Enumerate the ways to delete two segments from a text that is ``extra`` characters longer than its match.

    Non-adjacent segments contain one edit each. The first edit offsets the text between them by ``shift``,
    and the second must account for the remaining length difference.
    """
    structs_sql = ", ".join(
        f"({num_segments} AS segments, {first} AS first, {second} AS second, {extra} AS extra, {shift} AS shift)"
        for first, second in combinations(range(num_segments), 2)
        for extra in range(max_edits + 1)
        for shift in (
            [0] if second == first + 1 or not max_edits else range(extra - 1, 2)
        )
    )
    return expr(f"array({structs_sql})")
