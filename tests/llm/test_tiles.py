"""Test that skewed buckets are split into tiles without dropping or duplicating candidate pairs."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa

from cardlake.llm.tiles import assign_tiles, map_tiles
from cardlake.session import setting


def test_tiles_are_bounded_and_cover_each_unresolved_pair_once(spark):
    df = spark.range(130).selectExpr(
        "id AS node", "id DIV 125 AS bucket", "id % 5 > 0 AS settled"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(df, 10, settled="settled").collect():
        tiles[row.tile].append(row)
    pairs = (pair for tile in tiles.values() for pair in combinations(sorted(tile), 2))
    pair_counts = Counter(
        (a.node, b.node)
        for a, b in pairs
        if a.side == -b.side and not (a.settled and b.settled)
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(130), 2)
        if a // 125 == b // 125 and 0 in (a % 5, b % 5)
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(map(len, tiles.values())) < 35


def test_tiles_are_not_split_across_arrow_batches(spark):
    def count_rows_per_tile(batch):
        yield pa.record_batch({"size": batch["tile"].value_counts().field("counts")})

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        assert (
            map_tiles(
                spark.range(70).selectExpr("id % 10 AS tile"),
                count_rows_per_tile,
                "size long",
            ).collect()
            == [(7,)] * 10
        )
