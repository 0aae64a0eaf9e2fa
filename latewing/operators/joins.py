"""Joins of a large table with a level table (one row per distinct value of a column).

A level table is small for columns such as airports or carriers, but a column can have as
many levels as rows. So Spark chooses the join by the table's size in bytes, which it knows
for stored tables and measures for others while the query runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_levels(
    df: DataFrame, levels: DataFrame, key: str, level_col: str = "level", how: str = "left"
) -> DataFrame:
    """Join ``df`` to a level table on ``df[key] <=> levels[level_col]``; null matches null.

    The level column is dropped from the result, so ``df`` keeps its own columns.
    """
    tag = f"_{level_col}_{key}_join"
    right = levels.withColumnRenamed(level_col, tag)
    return df.join(right, F.col(key).eqNullSafe(F.col(tag)), how).drop(tag)
