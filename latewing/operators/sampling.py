"""Repeatable sampling and splitting by a hash of a row id.

Spark's ``sampleBy`` and ``randomSplit`` draw from a random generator seeded per
partition, so their rows change with the partitioning of the input. Here a row's
draw is a pure function of its id (see ``hash_draw``), so a sample or split is
the same on any cluster layout, in any row order, and on re-execution after an
executor is lost. Both are narrow filters: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.columns import hash_draw


def stratified_sample(
    df: DataFrame,
    label: str,
    fractions: Mapping[int, float],
    id_col: str,
    seed: int = 7,
    salt: str = "sample",
) -> DataFrame:
    """Keep a row of class ``k`` when its draw is below ``fractions[k]``.

    Rows whose label is not a key of ``fractions`` (null included) are dropped.
    """
    draw = hash_draw(id_col, salt, seed)
    keep = F.lit(False)
    for k, frac in fractions.items():
        keep = keep | ((F.col(label) == F.lit(k)) & (draw < F.lit(float(frac))))
    return df.where(keep)


def hash_split(
    df: DataFrame,
    id_col: str,
    train_fraction: float,
    seed: int = 7,
    salt: str = "split",
    split_col: str = "split",
) -> DataFrame:
    """Add ``split``: 'train' when the row's draw is below ``train_fraction``, else 'test'."""
    draw = hash_draw(id_col, salt, seed)
    return df.withColumn(
        split_col, F.when(draw < F.lit(float(train_fraction)), "train").otherwise("test")
    )
