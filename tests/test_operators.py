"""Tests that compare the DataFrame operators with brute-force results on skewed data."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc_nulls_last,
    first,
    floor,
    greatest,
    lag,
    last,
    least,
    levenshtein,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from dialbook.operators import paths
from dialbook.operators.graphs import connected_components
from dialbook.operators.itemsets import frequent_itemsets
from dialbook.operators.joins import (
    join_lookup,
    join_on_keys,
    join_many_to_many,
    join_salted,
)
from dialbook.operators.ordering import (
    next_non_null,
    partition_by_page,
    previous_non_null,
    nth_smallest,
    with_global_row_index,
    sum_preceding,
    with_running_columns,
)
from dialbook.operators.paths import find_nearest_sources
from dialbook.operators.similarity import find_similar_records, find_similar_texts
from dialbook.operators.skew import find_skewed_keys
from dialbook.operators.staging import materialize
from tests.support import create_df, collect_rows, session_settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(6000, numPartitions=8).withColumn("key", key)


def largest_partition_share(df):
    # Collect all columns so column pruning does not remove the steps whose skew is being measured.
    sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def test_detects_skewed_keys(skewed, as_if_large):
    assert sorted(find_skewed_keys(skewed, ["key"]).values()) == [6, 11]
    assert find_skewed_keys(skewed, ["id"]) == {}


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how, null_safe):
    lookup_df = create_df(
        spark,
        [(key, str(key)) for key in [*range(250), 7, None]],
        "key BIGINT, name STRING",
    )
    salted_df = join_salted(
        skewed, lookup_df, ["key"], how, spread_by="id", null_safe=null_safe
    )
    expected_df = join_on_keys(skewed, lookup_df, ["key"], how, null_safe=null_safe)
    assert salted_df.columns == expected_df.columns
    assert collect_rows(salted_df) == collect_rows(expected_df)


def test_salted_join_splits_skewed_key_across_partitions(spark, skewed, as_if_large):
    joined_df = join_salted(
        skewed, spark.range(500, numPartitions=8).toDF("key"), ["key"], spread_by="id"
    )
    partitions_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 7")
        .select("task")
        .distinct()
    )
    assert partitions_df.count() >= 5


def test_many_to_many_join_splits_key_skewed_on_both_sides(spark, as_if_large):
    df = spark.range(300, numPartitions=8).withColumn(
        "key", greatest(col("id"), lit(199))
    )
    left_df = df.toDF("a", "key")
    right_df = df.toDF("b", "key")
    joined_df = join_many_to_many(left_df, right_df, ["key"], spread_by=("a", "b"))
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_many_to_many_join_splits_key_skewed_only_in_output(spark, broadcast_limit):
    df = spark.range(82_000, numPartitions=8).withColumn(
        "key", greatest(col("id"), lit(1999))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        joined_df = join_many_to_many(
            df.toDF("a", "key"), df.toDF("b", "key"), ["key"], spread_by=("a", "b")
        )
        assert joined_df.count() == joined_df.distinct().count() == 2000**2 + 80_000
        assert largest_partition_share(joined_df) < 2 / 8


def test_skewed_key_detection_is_cached(skewed, as_if_large):
    assert find_skewed_keys(skewed, ["key"]) is find_skewed_keys(
        skewed.withColumn("more", lit(1)), ["key"]
    )


def test_lookup_is_broadcast_only_when_small(spark, skewed):
    def get_join_plan(lookup_row_count):
        joined_df = join_lookup(
            skewed, spark.range(lookup_row_count).toDF("key"), "key", spread_by="id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "BroadcastHashJoin" not in get_join_plan(10**9)


def test_running_columns_match_window_functions_across_partitions(skewed, as_if_large):
    df = skewed.withColumns(
        {"place": F.hash("id") % 3, "rare": when(col("id") % 701 == 0, col("id"))}
    )
    sparse_col = col("rare")
    window = Window.partitionBy("key").orderBy("place", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    running_cols = {
        "previous": previous_non_null(col("id")),
        "last": previous_non_null(sparse_col),
        "next": next_non_null(sparse_col),
        "total": sum_preceding(sparse_col),
    }
    expected_cols = {
        "previous": lag("id").over(window),
        "last": last(sparse_col, True).over(preceding),
        "next": first(sparse_col, True).over(following),
        "total": zeroifnull(F.sum(sparse_col).over(preceding)),
    }
    result_df = with_running_columns(df, ["key"], ["place", "id"], running_cols)
    assert collect_rows(result_df) == collect_rows(df.withColumns(expected_cols))
    assert largest_partition_share(result_df) < 0.25


def test_global_row_index_has_no_gaps(skewed, as_if_large):
    order = [desc_nulls_last("key"), col("id")]
    result_df = with_global_row_index(skewed, order, "place")
    assert collect_rows(result_df) == collect_rows(
        skewed.withColumn("place", row_number().over(Window.orderBy(order)) - 1)
    )


def test_nth_smallest_with_weights_and_ties(spark):
    rng = Random(0)
    rows = [
        (rng.randrange(12), rng.randrange(-40, 40), rng.randrange(1, 5))
        for _ in range(400)
    ] + [(99, 5, 1)]
    groups = defaultdict(list)
    for key, value, weight in rows:
        groups[key] += [value] * weight
    result_df = nth_smallest(
        create_df(spark, rows, "key INT, value INT, weight INT"),
        ["key"],
        "value",
        rank=lambda total: ceil(total / 2),
        bucket=floor(col("value") / 7),
        weight=col("weight"),
    )
    assert set(collect_rows(result_df)) == {
        (key, len(vals), sorted(vals)[(len(vals) - 1) // 2])
        for key, vals in groups.items()
    }


@pytest.mark.parametrize("edges_per_step", [1, 1_000_000])
def test_connected_components_of_chain_star_and_loops(
    spark, as_if_large, edges_per_step
):
    chain = range(-200, 200)
    star = range(2**40, 2**40 + 200)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    Random(0).shuffle(edges)
    components = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, edges, "a BIGINT, b BIGINT"), edges_per_step
    ).collect():
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == [
        [*chain],
        [900],
        [901, 902],
        [*star],
    ]


@pytest.mark.parametrize("in_many_blocks", [False, True])
def test_nearest_sources_match_brute_force(spark, request, in_many_blocks):
    if in_many_blocks:
        request.getfixturevalue("as_if_large")
    rng = Random(3)
    edges = {(rng.randrange(120), f"hub {rng.randrange(110)}") for _ in range(230)}
    sources = [5, 17, 60, 500]
    shortest = {source: (0, source) for source in sources}
    for _ in range(120):
        for (a, hub_a), (b, hub_b) in combinations(edges, 2):
            for src, dst in ((a, b), (b, a)):
                if hub_a == hub_b and src in shortest:
                    shortest[dst] = min(
                        shortest.get(dst, (999, 0)),
                        (shortest[src][0] + 1, shortest[src][1]),
                    )
    edges_df = create_df(spark, edges, "node BIGINT, hub STRING")
    sources_df = create_df(spark, zip(sources), "node BIGINT")
    result_df = find_nearest_sources(edges_df, sources_df)
    assert collect_rows(result_df) == Counter(
        (node, *nearest) for node, nearest in shortest.items()
    )
    assert max(hops for hops, _ in shortest.values()) > 4


def test_nearest_sources_traverses_long_chain(spark):
    source = 2**60
    edges = [
        (source + step + offset, f"hub {step}")
        for step in range(3000)
        for offset in (0, 1)
    ]
    result_df = find_nearest_sources(
        create_df(spark, edges, "node BIGINT, hub STRING"),
        create_df(spark, [(source,)], "node BIGINT"),
    )
    assert collect_rows(result_df) == Counter(
        (source + hops, hops, source) for hops in range(3001)
    )


def test_multi_block_chain_converges_in_far_fewer_iterations_than_hops(
    spark, as_if_large, monkeypatch
):
    nodes = Random(0).sample(range(10**9), 3001)
    calls = []
    original_relax = paths._relaxed
    monkeypatch.setattr(
        paths,
        "_relaxed",
        lambda blocks, messages: calls.append(blocks)
        or original_relax(blocks, messages),
    )
    edges = [
        (nodes[step + offset], f"hub {step}")
        for step in range(3000)
        for offset in (0, 1)
    ]
    edges_df = create_df(spark, edges, "node BIGINT, hub STRING")
    sources_df = create_df(spark, [nodes[:1]], "node BIGINT")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        result_df = find_nearest_sources(edges_df, sources_df)
    assert collect_rows(result_df) == Counter(
        (node, hops, nodes[0]) for hops, node in enumerate(nodes)
    )
    assert calls[0].select("block").distinct().count() == 3 <= len(calls) < 30


@pytest.mark.parametrize("segments", [3, 4, 5, 6])
def test_similar_texts_match_brute_force(spark, segments):
    rng = Random(segments)
    texts = {"a", "abcabcabcabcabcabcabc", "bbcacb", "c" * 300}
    while len(texts) < 900:
        original = rng.choice(sorted(texts))
        edit_pos = rng.randrange(len(original) + 1)
        texts.add(
            original[:edit_pos]
            + rng.choice(["", "a", "b", "c"])
            + original[edit_pos + rng.randrange(2) :]
        )
    df = create_df(
        spark, [*((1, text) for text in texts), (2, "bbcacb")], "block INT, text STRING"
    )
    a, b = col("a"), col("b")
    pairs_df = df.toDF("block", "a").join(df.toDF("block", "b"), "block").filter(a < b)
    expected_df = pairs_df.withColumn("distance", levenshtein(a, b, 2)).filter(
        "distance > 0"
    )
    result_df = find_similar_texts(df, "block", [(0, segments)]).toDF(
        "block", "a", "b", "distance"
    )
    assert collect_rows(
        result_df.select("block", least(a, b), greatest(a, b), "distance")
    ) == collect_rows(expected_df)


def test_signatures_of_small_blocks_are_not_shuffled(spark):
    df = create_df(
        spark,
        [(block, text) for block in range(50) for text in ("abcd", "abce")],
        "block INT, text STRING",
    )
    result_df = find_similar_texts(df, "block")
    assert sorted(result_df.collect()) == [
        (block, "abcd", "abce", 1) for block in range(50)
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert [line for line in plan if "Exchange" in line and "signature" in line] == []


def test_similar_records_match_brute_force_when_block_exceeds_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("dialbook.operators.similarity._TEXTS_PER_TASK", 100)
    rng = Random(0)
    blocks = [0] * 300 + [1] * 100 + [2, 3, None] * 20
    records = [
        (block, "".join(rng.choices("abc", k=rng.randrange(8))), id)
        for id, block in enumerate(blocks)
    ]
    df = create_df(
        spark,
        [*records, (0, None, -1), (1, None, -2)],
        "block INT, text STRING, record INT",
    )
    pairs_df = (
        df.toDF("block", "x", "a")
        .join(df.toDF("block", "y", "b"), "block")
        .filter("a < b")
    )
    expected_df = pairs_df.select(
        "block", "a", "b", levenshtein("x", "y").alias("distance")
    ).filter("distance <= 2")
    assert collect_rows(find_similar_records(df, "block")) == collect_rows(expected_df)


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(0)
    baskets = [
        (sorted(rng.sample(range(9), rng.randrange(7))), rng.randrange(1, 4))
        for _ in range(60)
    ]
    baskets.append(([1, 2, 3, 4, 5, 6], 7))
    support = Counter()
    for items, weight in baskets:
        support.update(
            {
                subset: weight
                for size in range(1, 8)
                for subset in combinations(items, size)
            }
        )
    result_df = frequent_itemsets(
        create_df(spark, baskets, "items ARRAY<BIGINT>, weight BIGINT"), 7
    )
    assert collect_rows(result_df) == Counter(
        (items, weight) for items, weight in support.items() if weight >= 7
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()[5:]
    ) in file


@pytest.mark.parametrize(("count", "page_size"), [(500, 7), (5, 100), (0, 3)])
def test_each_page_is_in_one_partition_without_extra_shuffles(spark, count, page_size):
    rows = [
        ([None, "", "B", "B", "É"][number % 5], number, f"note {number}")
        for number in range(count)
    ]
    paged_df = partition_by_page(
        create_df(spark, rows, "city STRING, id INT, note STRING"),
        ["city", "id"],
        page_size,
        "at",
    )
    plan = paged_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    actual = sorted(
        paged_df.withColumn("task", spark_partition_id()).collect(),
        key=lambda row: row.at,
    )
    assert [row.at for row in actual] == list(range(count))
    assert [row[:3] for row in actual] == sorted(
        rows, key=lambda row: (row[0] is None, row[0] or "", row[1])
    )
    assert len({(row.at // page_size, row.task) for row in actual}) == -(
        -count // page_size
    )
    assert len({row.task for row in actual}) == min(8, -(-count // page_size))
