"""Shared query plan helpers return exact results and distribute hot keys across tasks."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    spark_partition_id,
    xxhash64,
)

from mailquarry.plans import checkpoints, graphs, joins, ordering, sieve, sizing
from mailquarry.sources import files
from tests import brute_force
from tests.support import NO_BROADCAST, final_plan, make_df, rows, settings


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which a third are duplicates with key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id END AS key"
    return spark.range(30_000, numPartitions=32).selectExpr(key_expr)


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = checkpoints.materialize(spark.range(5))
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert df.count() == 5
    assert all(root.removeprefix("file:") in path for path in df.inputFiles())


def test_cleanup_deletes_only_superseded_and_intermediate_checkpoints(spark, tmp_path):
    def files_exist(df):
        return all(files.exists(spark, path) for path in df.inputFiles())

    def build():
        intermediates.append(checkpoints.materialize(second))
        return intermediates[0]

    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    intermediates = []
    first = checkpoints.replace_checkpoint(source_df, source_df)
    second = checkpoints.replace_checkpoint(first, first)
    result = checkpoints.materialize_with_cleanup(build)
    assert all(map(files_exist, [source_df, second, result])) and result.count() == 3
    assert not any(map(files_exist, [first, *intermediates]))
    with pytest.raises(PermissionError):
        files.remove_run_subfolder(spark, str(tmp_path / "given"))


def test_small_files_with_large_decoded_size_are_not_broadcast(spark):
    compressible_df = spark.range(2000, numPartitions=1).selectExpr(
        "id", "repeat('x', 5000) AS body"
    )
    lookup = checkpoints.materialize(compressible_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert sizing.estimate_table_bytes(lookup) < 50_000
        assert not sizing.fits_broadcast(lookup, ["id"])
        assert sizing.fits_broadcast(lookup.drop("body"), ["id"])


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    lookup = checkpoints.materialize(spark.range(100).toDF("key"))
    assert "BroadcastHashJoin" in final_plan(joins.lookup_join(skewed, lookup, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert not sizing.fits_broadcast(lookup)
        assert "Broadcast" not in final_plan(joins.lookup_join(skewed, lookup, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = make_df(
        spark, "key LONG, value STRING", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    expected = rows(skewed.join(lookup, "key", how))
    with settings(spark, NO_BROADCAST):
        assert rows(joins.lookup_join(skewed, lookup, ["key"], how)) == expected


def test_hybrid_broadcast_join_shuffles_only_rare_keys(skewed, as_on_a_cluster):
    lookup = checkpoints.materialize(skewed.groupBy("key").count())
    joined = joins.hybrid_broadcast_join(skewed, lookup, ["key"], "count")
    assert rows(joined) == rows(skewed.join(lookup, "key"))
    assert largest_partition_share(joined) < 0.1


def test_large_lookup_is_prefiltered_only_for_small_key_sets(
    spark, skewed, as_on_a_cluster
):
    lookup = spark.range(30_000).toDF("key")
    assert rows(joins.prefilter_lookup(lookup, skewed.where("key < 5"))) == [
        (0,),
        (2,),
        (4,),
    ]
    assert joins.prefilter_lookup(lookup, skewed) is lookup


def test_hot_keys_and_null_keys_are_split_across_tasks(spark, skewed, as_on_a_cluster):
    lookup = spark.range(30_000).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_share(skewed.join(lookup, "key", "left")) > 0.33
        assert (
            largest_partition_share(joins.lookup_join(skewed, lookup, ["key"], "left"))
            < 0.1
        )
        assert (
            largest_partition_share(
                joins.prepare_repeated_join(skewed, ["key"])(lookup)
            )
            < 0.1
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashed_df = spark.range(60_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = sieve.build_bloom_filter(hashed_df.where("id % 3 = 0"), col("hash"))
    marked = bloom_filter.mark(hashed_df, col("hash"), "passes").toPandas()
    assert marked.passes[marked.id % 3 == 0].all()
    assert marked.passes[marked.id % 3 > 0].mean() < 0.001
    assert (
        bloom_filter.for_tasks()(marked.hash.to_numpy().view(np.uint64))
        == marked.passes
    ).all()


def test_sparse_join_is_exact_with_saturated_bloom_filter(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", 4)
    df = spark.range(1000).selectExpr("nullif(id % 700, 5) AS key", "id")
    lookup = checkpoints.materialize(
        spark.range(0, 700, 7).selectExpr("id AS key", "-id AS value")
    )
    expected = rows(df.join(lookup, "key", "left"))
    assert rows(sieve.sparse_left_join(df, lookup, "key")) == expected


def test_cached_lookup_join_shuffles_only_left_side_and_splits_hot_keys(
    spark, skewed, as_on_a_cluster
):
    lookup = checkpoints.materialize(
        spark.range(30_000).selectExpr("id AS key", "-id AS value")
    )
    with (
        settings(spark, {"spark.sql.shuffle.partitions": "32"}),
        joins.standing_join(
            lookup, ["key"], expr("coalesce(key, 0) = 0"), "key"
        ) as join,
    ):
        joined = join(skewed)
        assert rows(joined) == rows(skewed.join(lookup, "key", "left"))
        assert largest_partition_share(joined) < 0.1
        plan_above_cache, cache_scan, _ = final_plan(joined).partition(
            "InMemoryTableScan"
        )
        assert (
            cache_scan
            and plan_above_cache.count("Exchange")
            == plan_above_cache.count("Sort [")
            == 1
        )


def test_number_rows_has_no_gaps_and_splits_duplicates_across_partitions(
    skewed, as_on_a_cluster
):
    numbered = ordering.number_rows(skewed, [asc_nulls_last("key")])
    assert rows(numbered) == [(pos, key) for pos, (key,) in enumerate(rows(skewed), 1)]
    assert largest_partition_share(numbered) < 0.25


def test_running_aggregates_accumulate_across_blocks(spark, as_on_a_cluster):
    rng = random.Random(1)
    choice = rng.choice
    data = [
        (choice(["hot", "hot", f"g{i % 40}"]), i, choice([None, rng.randrange(99)]))
        for i in range(4000)
    ]
    df = make_df(spark, "key STRING, place INT, value LONG", data)
    expected_sums, expected_maxima = [], []
    for _, group in itertools.groupby(sorted(data), key=lambda row: row[0]):
        values = []
        for row in group:
            values += [row[2]] * (row[2] is not None)
            expected_sums.append((*row, sum(values) if values else None))
            expected_maxima.append((*row, max(values, default=None)))

    summed = ordering.running_sum(df, ["key"], ["place"], col("value"), "sum")
    assert rows(summed) == expected_sums
    assert (
        rows(ordering.running_max(df, ["key"], ["place"], col("value"), "max"))
        == expected_maxima
    )
    assert largest_partition_share(summed) < 0.6


def test_ties_share_a_rank(spark):
    df = make_df(
        spark, "name STRING, n LONG", [("a", 5), ("b", 5), (None, 2), ("d", 9)]
    )
    expected = [("a", 5, 2), ("b", 5, 2), ("d", 9, 1), (None, 2, 4)]
    assert rows(ordering.rank_by_count(df, "n")) == expected


def test_top_per_group_limits_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    top_df = ordering.top_per_group(df, ["key"], [desc("id")], 2)
    assert rows(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "row_number(), 2, Partial" in final_plan(top_df)


def test_follow_pointers_handles_long_paths_and_cycles(spark):
    path = [(i, i - 1 if i else None) for i in range(70)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 104)]
    roots = graphs.follow_pointers(
        make_df(spark, "node LONG, next LONG", path + cycles)
    )
    assert rows(roots) == [(i, 0, i) for i in range(70)] + [
        (node, None, None) for node, _ in cycles
    ]


def test_paths_are_traced_only_from_start_nodes(spark):
    pointers = make_df(
        spark, "node LONG, next LONG", [(i, i - 1 if i else None) for i in range(70)]
    )
    paths = graphs.trace_paths(
        make_df(spark, "start LONG", [(0,), (8,), (20,)]), pointers
    )
    assert rows(paths) == [
        (start, i, start - i) for start in (0, 8, 20) for i in range(start + 1)
    ]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(150)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(140)]
    edges = chain + star + random_edges + chain[:5]

    components = {}
    for node, label in graphs.connected_components(
        make_df(spark, "a LONG, b LONG", edges)
    ).collect():
        components.setdefault(label, set()).add(node)
    nodes = set(itertools.chain(*edges))
    assert set(map(frozenset, components.values())) == brute_force.connected_components(
        nodes, edges
    )
