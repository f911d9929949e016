"""Seeded sampling and picking that do not depend on partitioning.

Spark's Bernoulli ``sample`` draws one random number per row in partition
order, so after a shuffle the same seed can keep different rows. Here a row's
fate is a hash of the seed and its values, which is the same on every run, retry
and partitioning. Rows with equal hashed values share their fate, so callers
hash rows that are distinct (the unrounded clean catalogue is).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.keys import seeded_key, unit_interval


def sample_rows(
    df: DataFrame, fraction: float = 0.1, seed: int = 42, columns: list[str] | None = None
) -> DataFrame:
    """Keeps each row with probability ``fraction``, decided by a seeded hash."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = columns or df.columns
    u = unit_interval(seeded_key(seed, *[F.col(c) for c in cols]))
    return df.filter(u < F.lit(float(fraction)))


def pick_some(df: DataFrame, key: str = "code", k: int = 1, seed: int = 42) -> DataFrame:
    """The ``k`` rows with the smallest seeded hash of ``key`` (ties by key).

    Planned as a global top-k: each partition keeps its own best ``k`` and only
    those meet in the final merge, so no task sees more than ``k`` rows per
    partition.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    return (
        df.withColumn("_pick", seeded_key(seed, F.col(key)))
        .orderBy("_pick", key)
        .limit(k)
        .drop("_pick")
    )
