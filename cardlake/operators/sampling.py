"""Deterministic sampling with exact sample sizes."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from cardlake.operators.joins import lookup_join
from cardlake.operators.sizing import with_accurate_size

# Sampled rows almost always have a normalized hash below twice the fraction. That range is split into this
# many bands, and one overflow band holds all other hashes, which only very small strata need.
BANDS = 4096


def stratified_sample(
    df: DataFrame, strata: list[str], key: str, fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up, and add ``stratum_size``. ``key`` must be unique.

    The rows with the lowest hashes of seed and key are selected. Row counts per hash range (band) identify
    the bands that contain selected rows, so only those bands are sorted, each independently.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    row_hash = xxhash64(lit(seed), key)
    normalized_hash = row_hash / 2.0**64 + 0.5
    band_number = least(floor(normalized_hash / (2 * fraction) * BANDS), lit(BANDS))
    hashed = df.withColumns(
        {"_stratum": struct(*strata), "_band": band_number, "_ticket": row_hash}
    )
    band_keys = ["_stratum", "_band"]
    stratum_window = Window.partitionBy("_stratum")
    sample_size = ceil(col("stratum_size") * lit(Decimal(str(fraction))))
    selected_bands = (
        hashed.groupBy(*band_keys)
        .agg(count("*").alias("_rows"))
        .withColumn("stratum_size", F.sum("_rows").over(stratum_window))
        .withColumn(
            "_ahead",
            F.sum("_rows").over(stratum_window.orderBy("_band")) - col("_rows"),
        )
        .filter(col("_ahead") < sample_size)
    )
    stratum_rank = col("_ahead") + row_number().over(
        Window.partitionBy(*band_keys).orderBy("_ticket", key)
    )
    return (
        lookup_join(hashed, with_accurate_size(selected_bands), band_keys)
        .withColumn("_place", stratum_rank)
        .filter(col("_place") <= sample_size)
        .select(*df.columns, "stratum_size")
    )
