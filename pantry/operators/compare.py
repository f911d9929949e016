"""Comparing tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``a`` and ``b``.

    Both sides are tagged +1 and -1 and summed per distinct row in one
    aggregate that combines map-side; NULL equals NULL and NaN equals NaN, as
    in grouping. Columns are matched by name.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_d")).unionByName(
        b.select(*cols, F.lit(-1).alias("_d"))
    )
    return tagged.groupBy(*cols).agg(F.sum("_d").alias("difference")).filter(
        F.col("difference") != 0
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether ``a`` and ``b`` hold the same rows the same number of times."""
    return multiset_difference(a, b).isEmpty()
