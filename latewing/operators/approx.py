"""Cheap estimates: distinct counts, quantiles and most frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """(column, n_levels_est): HyperLogLog++ estimates of distinct non-null values, one scan."""
    wide = df.agg(
        *[F.approx_count_distinct(c, rsd).alias(f"_{i}") for i, c in enumerate(columns)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"_{i}").cast("double").alias("n_levels_est"))
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def approx_quantiles(
    df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """(q, value) for each probability, by Spark's Greenwald-Khanna percentile sketch."""
    wide = df.agg(F.percentile_approx(column, list(probs), accuracy).alias("_qs"))
    return wide.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_qs").alias(column)
            )
        )
    )


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values with their counts, by a partial-aggregated count.

    Counting is exact and costs one exchange of per-task partial counts; the top
    ``k`` is taken by a bounded per-partition heap, not a full sort.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("double").alias("n_est"))
        .orderBy(F.desc("n_est"), F.asc(column))
        .limit(k)
    )
