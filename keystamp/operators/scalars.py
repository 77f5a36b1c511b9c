"""Attach global aggregates to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` (a global aggregate, hence exactly one
    row) to every row of ``df``.

    The aggregate is broadcast on a constant key: its size is fixed at one
    row whatever the data, so the broadcast is safe at any scale.
    """
    key = "_scalar_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(0)))
    return df.withColumn(key, F.lit(0)).join(right, key, "inner").drop(key)
