"""What happened just before an event, in order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recent_counts(events: DataFrame, asked: DataFrame, minutes: int) -> DataFrame:
    """Events at a place in the ``minutes`` before a minute, that minute not included.

    ``events`` has ``place``, ``minute`` and ``late`` (0 or 1); ``asked`` has ``place`` and
    ``minute``. Returns the distinct rows of ``asked`` with ``n`` and ``n_late``. Events are
    counted per place and minute first, so a busy place has no more rows than minutes.
    """
    counted = (
        events.select("place", "minute", F.lit(1).alias("n"), "late", F.lit(False).alias("asked"))
        .unionByName(asked.select("place", "minute", F.lit(0).alias("n"), F.lit(0).alias("late"), F.lit(True).alias("asked")))
        .groupBy("place", "minute")
        .agg(F.sum("n").alias("n"), F.sum("late").alias("late"), F.max("asked").alias("asked"))
    )
    before = Window.partitionBy("place").orderBy("minute").rangeBetween(-minutes, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    return counted.select("place", "minute", total("n").alias("n"), total("late").alias("n_late"), "asked").where("asked").drop("asked")


def next_value(value: str, group: list[str], order: list[str]) -> Column:
    """``value`` of the next row of the same group."""
    return F.lead(value).over(Window.partitionBy(*group).orderBy(*order))
