"""Check the distributed operators against native Spark or brute-force implementations on skewed data."""

import math
import random
from bisect import bisect_right
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardlake.operators import windows
from cardlake.operators.graphs import connected_components, trace_to_roots
from cardlake.operators.joins import asof_join, lookup_join, stream_semi_join
from cardlake.operators.merge import KeyedTable, split_into_loads
from cardlake.operators.ordering import balanced_sort, literal_rows, with_range_bucket
from cardlake.operators.percentiles import exact_percentiles
from cardlake.operators.sampling import stratified_sample
from cardlake.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    with_accurate_size,
)
from cardlake.sources.publishing import get_published_folder
from cardlake.sources.tables import StoredTable
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_part_file_mtimes,
    create_df,
    get_physical_plan,
    settings,
)

FIXED_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Return 6000 rows in 16 partitions: a third with key 7, a third with a null key, and the rest evenly distributed."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(0, 6000, 1, 16).select(
        "id", key.alias("key"), (xxhash64("id") % 50).alias("value")
    )


def get_max_partition_fraction(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    lookup_df = create_df(
        spark,
        "key BIGINT, label STRING",
        [(7, "a"), (7, "b"), (None, "c"), (1, "d"), (900, "e")],
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            lookup_join(skewed, lookup_df, ["key"], how),
            skewed.join(lookup_df, "key", how),
        )


def test_salted_join_distributes_hot_keys_nulls_and_duplicates(spark, skewed):
    lookup_df = spark.range(500).toDF("key")
    duplicates_df = skewed.select("key")
    with settings(spark, FIXED_PARTITIONS_CONF):
        assert (
            get_max_partition_fraction(duplicates_df.join(lookup_df, "key", "left"))
            > 0.33
        )
        assert (
            get_max_partition_fraction(
                lookup_join(duplicates_df, lookup_df, ["key"], "left")
            )
            < 0.25
        )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    small_df = spark.range(10).toDF("key")
    large_df = spark.range(10**9).toDF("key")
    assert "Broadcast" in get_physical_plan(
        lookup_join(skewed, small_df, ["key"], "left")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(skewed, large_df, ["key"], "left")
    )


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark, skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed, create_df(spark, "key INT", [(7,)]), ["key"])


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("100", 100), ("100b", 100), ("2k", 2048), ("1MB", 2**20)],
)
def test_broadcast_threshold_parses_size_strings(spark, setting, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size


def test_accurate_size_makes_small_result_of_large_source_broadcastable(spark):
    keys_df = spark.range(2 * 10**6).select((col("id") % 3).alias("key")).distinct()
    assert not fits_broadcast(keys_df)
    assert fits_broadcast(with_accurate_size(keys_df))


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(0)
    days = [None, *(date(2026, 1, 1) + timedelta(offset) for offset in range(15))]
    facts = [(rng.choice([None, 1, 1, 2, 3]), rng.choice(days)) for _ in range(200)]
    events = [
        (rng.choice([None, 1, 1, 2]), rng.choice(days), rng.randrange(99))
        for _ in range(30)
    ]

    def get_event_as_of(key, day):
        candidates = [
            (d, event)
            for k, d, event in events
            if None not in (key, day, d) and k == key and d <= day
        ]
        return max(candidates)[1] if candidates else None

    joined_df = asof_join(
        create_df(spark, "key INT, day DATE", facts),
        create_df(spark, "key INT, day DATE, e INT", events),
        ["key"],
        "day",
        "e",
    )
    assert_rows_equal(joined_df, [(*fact, get_event_as_of(*fact)) for fact in facts])


@pytest.mark.parametrize("keys", [["key"], []])
def test_block_windows_match_native_windows(skewed, keys):
    df = skewed.withColumn("era", floor(col("id") / 1000))
    value = col("value")
    measures = {
        "position": windows.position(),
        "so_far": windows.running_sum(value),
        "in_era": windows.running_sum(value, restart=("era",)),
        "overall": windows.group_sum(value),
        "before": windows.lag_value(value, "id"),
        "after": windows.following(value, "id"),
    }
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("id")
    native_exprs = [
        row_number().over(ordered_window),
        F.sum(value).over(ordered_window),
        F.sum(value).over(Window.partitionBy(*keys, "era").orderBy("id")),
        F.sum(value).over(group_window),
        lag(value).over(ordered_window),
        lead(value).over(ordered_window),
    ]
    result_df = windows.apply_block_window(
        windows.with_blocks(df, keys, ["id"]), keys, ["id"], **measures
    )
    assert_rows_equal(result_df.select("id", *measures), df.select("id", *native_exprs))


def test_only_hot_keys_are_split_into_blocks(skewed):
    block_sizes = (
        windows.with_blocks(skewed, ["key"], ["value", "id"])
        .groupBy("key", windows.BLOCK)
        .count()
        .collect()
    )
    blocks_per_key = Counter(row["key"] for row in block_sizes)
    assert {key for key, block_count in blocks_per_key.items() if block_count > 1} == {
        7,
        None,
    }
    assert max(row["count"] for row in block_sizes) < 6000 / 16


def test_repartition_by_block_is_skipped_when_duplicates_dominate_a_group(skewed):
    def count_shuffles(order_col: Column) -> int:
        blocks_df = windows.with_blocks(
            skewed.select("key", order_col).dropna(), ["key"], ["at"], gather=True
        ).distinct()
        return get_physical_plan(blocks_df.groupBy("key", windows.BLOCK).count()).count(
            "Exchange"
        )

    assert count_shuffles(col("id").alias("at")) == 1
    assert count_shuffles(col("key").alias("at")) == 2


@pytest.mark.parametrize(
    "cuts", [[], [5], [2, 2, 9], list(range(0, 16, 2)), list(range(1000))]
)
def test_range_bucket_matches_bisect(spark, cuts):
    boundaries = literal_rows(
        [(cut,) for cut in cuts], StructType.fromDDL("at BIGINT")
    )["at"]
    bucketed_df = with_range_bucket(
        spark.range(-1, 20), "passed", col("id"), boundaries, len(cuts)
    ).filter("passed >= 0")
    assert_rows_equal(
        bucketed_df, [(value, bisect_right(cuts, value)) for value in range(-1, 20)]
    )


def test_balanced_sort_splits_equal_keys_across_partitions(spark, skewed):
    with settings(spark, FIXED_PARTITIONS_CONF):
        sorted_df = balanced_sort(skewed.select("key").dropna(), "key")
        assert sorted_df.collect() == sorted(sorted_df.collect())
        assert get_max_partition_fraction(sorted_df) < 0.25


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        None: [rng.lognormvariate(3, 2) for _ in range(3001)],
        "ties": [float(rng.randrange(-2, 3)) for _ in range(500)],
        "equal": [0.1] * 7,
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [None, *values]
    ] + [("nothing", None)]
    quantiles = {"least": 0, "median": 0.5, "p90": 0.9, "greatest": 1}
    assert_rows_equal(
        exact_percentiles(
            create_df(spark, "name STRING, value DOUBLE", rows),
            ["name"],
            "value",
            quantiles,
        ),
        [
            (name, len(values), *np.quantile(values, list(quantiles.values())))
            for name, values in groups.items()
        ],
    )


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    sizes = {None: 20_000, "even": 100, "odd": 101, "single": 1}
    rows = [
        (name, 10**6 * index + n)
        for index, (name, size) in enumerate(sizes.items())
        for n in range(size)
    ]
    population_df = create_df(spark, "stratum STRING, id BIGINT", rows)
    sample = stratified_sample(population_df, ["stratum"], "id", 0.07, seed=1).collect()

    expected_counts = {
        (name, size): math.ceil(size * 7 / 100) for name, size in sizes.items()
    }
    assert (
        Counter((row["stratum"], row["stratum_size"]) for row in sample)
        == expected_counts
    )
    assert len({row["id"] for row in sample}) == len(sample)
    assert sum(row["id"] < 10_000 for row in sample) == pytest.approx(700, abs=70)
    assert_rows_equal(
        stratified_sample(
            population_df.repartition(5), ["stratum"], "id", 0.07, seed=1
        ),
        sample,
    )
    assert set(
        stratified_sample(population_df, ["stratum"], "id", 0.07, seed=2).collect()
    ) != set(sample)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(0).sample(range(-5000, 5000), 1000)
    path = nodes[:600]
    star = nodes[600:950]
    cycle = nodes[950:999]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [(nodes[999], nodes[999]), *edges[:5]]
    assert_rows_equal(
        connected_components(create_df(spark, "a BIGINT, b BIGINT", edges)),
        [
            (node, min(component))
            for component in (path, star, cycle)
            for node in component
            if node != min(component)
        ],
    )


def test_trace_to_roots_follows_long_chains_and_detects_cycles(spark):
    chain = {node: node - 1 for node in range(1, 130)}
    leaves = dict.fromkeys(range(200, 300), 64)
    cycles = {
        500: 500,
        501: 500,
        600: 601,
        601: 600,
        **{node: 700 + (node + 1) % 100 for node in range(700, 900)},
    }
    assert_rows_equal(
        trace_to_roots(
            create_df(spark, "node INT, parent INT", (chain | leaves | cycles).items())
        ),
        [
            *((node, 0, node) for node in chain),
            *((node, 0, 65) for node in leaves),
            *((n, None, None) for n in cycles),
        ],
    )


@pytest.mark.parametrize(
    "values", [[], [None], [4], [None, 1, 2], [-(2**63), 0, 5, 5, 2**63 - 1]]
)
def test_split_into_loads_returns_every_row_once_in_order(spark, values):
    batches = split_into_loads(
        create_df(spark, "arrival BIGINT", [(value,) for value in values]), "arrival", 3
    )
    assert [
        row[0] for batch_df in batches for row in batch_df.orderBy("arrival").collect()
    ] == values


def test_recover_completes_interrupted_partition_overwrite(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), StructType.fromDDL("id BIGINT, part BIGINT"), "part"
    )
    table.replace(create_df(spark, table.schema, [(0, 0)]))
    # Simulate a job killed after deleting the old partition 1, while its replacement is still in staging.
    staged_df = create_df(spark, table.schema, [(1, 1), (3, 1)])
    staged_df.write.partitionBy("part").parquet(
        f"{get_published_folder(spark, str(tmp_path))}/.spark-staging-killed"
    )
    table.recover()
    assert_rows_equal(table.read(), [(0, 0), (1, 1), (3, 1)])
    for row in ((5, 1), (7, 2)):
        table.replace_partitions(create_df(spark, table.schema, [row]))
    assert_rows_equal(table.read(), [(0, 0), (5, 1), (7, 2)])


def test_keyed_table_merges_loads_and_ignores_uncommitted_load(spark, tmp_path):
    schema = StructType.fromDDL("id BIGINT, version BIGINT")
    table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    table.replace(create_df(spark, schema, [(0, 5), (1, 5), (2, 5), (4, 5), (None, 1)]))
    uncommitted_writer = (
        create_df(spark, schema, [(2, 9)]).withColumn("is_marker", lit(True)).write
    )
    uncommitted_writer.parquet(
        f"{get_published_folder(spark, str(tmp_path))}/load_number=1"
    )
    assert table.read().count() == 5

    changes_df = table.newer(
        create_df(spark, schema, [(0, 6), (0, 7), (2, 5), (4, 1), (8, 1), (9, 1)]),
        ["version"],
    )
    table.upsert(changes_df, changes_df)
    table.upsert(
        create_df(spark, schema, [(1, 9), (9, 9)]), create_df(spark, schema, [])
    )
    expected = [(0, 7), (2, 5), (4, 5), (8, 1), (None, 1)]
    assert_rows_equal(table.read(), expected)
    table.compact(min_loads=2, min_share=0)
    assert_rows_equal(table.read(), expected)
    assert all("load_number=0" in path for path in table.read().inputFiles())


def test_upsert_write_size_is_proportional_to_changes(spark, tmp_path):
    def get_table_bytes() -> int:
        return sum(path.stat().st_size for path in tmp_path.rglob("part-*"))

    df = spark.range(50_000).withColumn("version", xxhash64("id"))
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    table.replace(df)
    mtimes_before = get_part_file_mtimes(tmp_path)
    bytes_before = get_table_bytes()
    changes_df = df.filter("id % 500 = 0")
    table.upsert(changes_df, changes_df)
    table.compact(min_loads=1)
    assert (
        mtimes_before.items() < get_part_file_mtimes(tmp_path).items()
        and get_table_bytes() < 1.02 * bytes_before
    )


def test_salted_stream_semi_join_returns_each_matching_row_once(spark):
    df = spark.range(200).withColumn("key", col("id") % 4)
    keys_df = spark.range(2).toDF("key")
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            stream_semi_join(df, keys_df, "key", "id").select("id"),
            [(n,) for n in range(200) if n % 4 < 2],
        )
