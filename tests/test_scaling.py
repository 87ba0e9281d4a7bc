"""Test the helpers for large and skewed data against plain Spark or Python equivalents."""

from __future__ import annotations

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lit

from feedlake.functions.constants import inline_table
from feedlake.scaling.blocks import BLOCK_COLUMN, assign_blocks
from feedlake.scaling.graphs import connected_components, resolve_chains
from feedlake.scaling.joins import prefilter_by_keys, skew_join
from feedlake.scaling.scans import scan
from feedlake.scaling.scratch import ScratchDir, materialize, get_checkpoint_dir
from feedlake.scaling.sizes import BLOCK_ROWS_SETTING, estimated_bytes
from feedlake.session import session_settings
from tests.helpers import to_multiset, get_max_partition_fraction, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 6,000 rows, two thirds of them with key 0, clustered in a narrow ``time`` range."""
    return materialize(
        spark.range(6000).selectExpr(
            "if(id % 3 > 0, 0, id % 500) AS key",
            "if(id < 5900, id, id * id) AS time",
            "if(id % 700 < 3, id, NULL) AS mark",
        )
    )


def test_assign_blocks_splits_only_large_groups_into_balanced_blocks(spark, skewed):
    with session_settings(spark, {BLOCK_ROWS_SETTING: "128"}):
        block_sizes = to_multiset(
            assign_blocks(skewed, ["key"], ["time"]), "key", BLOCK_COLUMN
        )
    assert max(block_sizes.values()) < 3 * 128
    assert {key for key, block in block_sizes if block is not None} == {0}


def test_assign_blocks_returns_small_table_unchanged(skewed):
    assert assign_blocks(skewed, ["key"], ["time"]) is skewed


def test_block_scan_matches_window_functions(skewed, as_if_huge):
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_df = skewed.select(
        "*",
        last("mark", ignorenulls=True).over(preceding_window),
        coalesce(F.sum("mark").over(preceding_window), lit(0)),
        last("mark", ignorenulls=True).over(full_window),
    )
    mark = col("mark")
    blocks_df = assign_blocks(skewed, ["key"], ["time"])
    actual_df = scan(
        blocks_df,
        ["key"],
        ["time"],
        previous={"a": mark},
        total={"b": mark},
        final={"c": mark},
    )
    assert to_multiset(actual_df.drop(BLOCK_COLUMN)) == to_multiset(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, as_if_huge, how):
    left_df = skewed.withColumn("key", expr("if(time % 5 = 0, NULL, key)"))
    right_df = inline_table(
        spark, [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key int, name string"
    )
    joined_df = skew_join(left_df, right_df, "key", how)
    assert "join_salt" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", how))


def test_salted_join_preserves_columns_of_any_name_and_type(spark, skewed, as_if_huge):
    column_exprs = [
        "map(1, 2) AS tags",
        "key",
        "time AS Join_Salt",
        "mark AS right_key",
    ]
    left_df = skewed.selectExpr(*column_exprs)
    joined_df = skew_join(left_df, spark.range(500).toDF("key"), "key")
    assert (
        "join_salt_" in get_physical_plan(joined_df)
        and joined_df.columns == left_df.columns
    )
    assert to_multiset(joined_df.drop("tags")) == to_multiset(skewed)


def test_hot_key_is_salted_when_other_side_exceeds_broadcast_threshold(spark, skewed):
    uniform_df = spark.range(500).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_join(skewed, uniform_df, "key")
    )
    conf = {
        BLOCK_ROWS_SETTING: "64",
        "spark.sql.autoBroadcastJoinThreshold": "100",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, conf):
        assert get_max_partition_fraction(skewed.join(uniform_df, "key")) > 0.6
        assert get_max_partition_fraction(skew_join(skewed, uniform_df, "key")) < 0.2
        assert (
            get_max_partition_fraction(
                skew_join(uniform_df, skewed, "key", right_like=skewed)
            )
            < 0.2
        )


def test_hot_key_on_both_sides_produces_each_pair_once(skewed, as_if_huge):
    left_df = skewed.filter("time < 120")
    right_df = left_df.selectExpr("key", "time AS other")
    joined_df = skew_join(left_df, right_df, "key", right_like=right_df)
    assert "second_join_salt" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, skewed):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "100"}
    with session_settings(spark, conf), ScratchDir(spark, "test") as scratch:
        small_keys_df, large_keys_df = (
            spark.range(1, end).toDF("key") for end in (3, 300)
        )
        assert to_multiset(
            prefilter_by_keys(skewed, small_keys_df, "key", scratch)
        ) == to_multiset(skewed.filter("key IN (1, 2)"))
        assert prefilter_by_keys(skewed, large_keys_df, "key", scratch) is skewed


def test_size_estimate_reflects_uncompressed_data(spark):
    with ScratchDir(spark, "test") as scratch:
        compressible_df = spark.range(10_000).selectExpr("repeat('x', 100) AS text")
        assert estimated_bytes(scratch.keep_unpacked(compressible_df)) >= 10_000 * 100


def test_skew_join_rejects_unsupported_outer_joins(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, skewed, "key", "full")
    with pytest.raises(ValueError, match="left"):
        skew_join(skewed, skewed, "key", "left", right_like=skewed)


def test_resolve_chains_finds_roots_and_handles_cycles(spark):
    rng = random.Random(1)
    parents = {node: rng.choice([None, *range(60)]) for node in range(60)}
    parents |= {node: node - 1 for node in range(101, 170)} | {100: None}
    parents |= {200 + step: 200 + (step + 1) % 12 for step in range(12)} | {
        212: 205,
        213: 213,
    }

    expected, descendant_counts = {}, Counter()
    for node in parents:
        chain = [node]
        while parents[chain[-1]] not in (None, *chain):
            chain.append(parents[chain[-1]])
        descendant_counts.update(chain[1:])
        expected[node] = (
            (chain[-1], len(chain) - 1) if parents[chain[-1]] is None else (None, None)
        )

    actual_df = resolve_chains(
        inline_table(spark, parents.items(), "node bigint, parent bigint")
    )
    assert to_multiset(actual_df) == to_multiset(
        [(node, *expected[node], descendant_counts[node]) for node in parents]
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, node) for node in range(200, 260)),
    ]
    edges_df = inline_table(
        spark, [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in (*range(201, 260), 999)
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, scratch_contents
):
    materialized_df = materialize(spark.range(3))
    before = scratch_contents()
    with ScratchDir(spark, "test") as scratch:
        assert scratch.keep(spark.range(2)).count() == 2
        assert len(scratch_contents() - before) == 1
    assert scratch_contents() == before
    assert materialized_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_left_join_salts_hot_lookup_key_and_preserves_rows(spark, as_if_huge):
    left_df = spark.range(6).selectExpr("nullif(id, 5) AS key")
    lookup_df = spark.range(3000).selectExpr(
        "if(id < 2, id + 1, nullif(id % 2, 1)) AS key", "0 AS x"
    )
    joined_df = skew_join(left_df, lookup_df, "key", "left", spread_right=True)
    assert "second_join_salt" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(left_df.join(lookup_df, "key", "left"))
