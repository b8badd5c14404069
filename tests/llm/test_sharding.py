from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import col

from dialbook.llm.queries import read_table, shard_assignments
from dialbook.llm.sharding import rendezvous_shard, with_shards, write_shards
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    make_typical_rows,
    find_python_plan_nodes,
    with_clashing_columns,
)
from tests.support import collect_rows


def count_shard_transitions(spark, old_weights, new_weights):
    shard_cols = (
        rendezvous_shard(col("id"), weights) for weights in (old_weights, new_weights)
    )
    return collect_rows(spark.range(40_000).select(*shard_cols).toDF("before", "after"))


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = count_shard_transitions(spark, [1, 0, 3, 4], [2, 0, 6, 8])
    assert sizes == pytest.approx(
        {(0, 0): 5000, (2, 2): 15_000, (3, 3): 20_000}, rel=0.04
    )


def test_resharding_minimises_key_movement(spark):
    reassignments = {
        transition: count
        for transition, count in count_shard_transitions(
            spark, [1] * 9, [1] * 10
        ).items()
        if transition[0] != transition[1]
    }
    assert {after for _, after in reassignments} == {9}
    assert sum(reassignments.values()) == pytest.approx(4000, rel=0.05)
    assert {
        before
        for before, after in count_shard_transitions(spark, [1, 1, 1], [1, 0, 1])
        if before != after
    } == {1}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, as_if_large):
    rows = (
        make_typical_rows(100, 3)
        + make_edge_case_rows()
        + [(7, "the same row", None)] * 80
    )
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    sharded_dfs = [
        with_shards(documents_df.repartition(num_partitions), "doc_id", [1, 2, 1])
        for num_partitions in (1, 5)
    ]
    assert sharded_dfs[
        0
    ].columns == documents_df.columns and not find_python_plan_nodes(sharded_dfs[0])
    first, second = (
        collect_rows(df.select("doc_id", "text", "lang", "shard", "slot"))
        for df in sharded_dfs
    )
    assert first == second and Counter(row[:3] for row in first) == Counter(rows)
    slots_by_shard = defaultdict(list)
    for *_, shard, slot in first:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_sizes_and_checksums(spark, small):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, small, "documents").collect()
    }
    assignments = shard_assignments(spark, small).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == {
        doc_id: (len(text) + 16, crc32(text)) for doc_id, text in texts.items()
    }
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        for row in assignments
    )


def test_written_shards_are_independently_readable(spark, target):
    write_shards(
        create_documents_df(spark, make_typical_rows(40, 3)), "doc_id", [1, 1], target
    )
    assert (
        sum(spark.read.parquet(f"{target}/shard={shard}").count() for shard in (0, 1))
        == 40
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert with_shards(create_documents_df(spark, []), "doc_id", [1]).collect() == []
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError, match="weights"):
            rendezvous_shard(col("doc_id"), weights)
