"""Event-time daily outcome counts per group from a feed stream, with a lateness limit.

A delivery is *too late* when it is loaded more than ``max_days`` after its event date
began; such rows are counted and take no further part. The other rows are merged per key
into top rows, as in ``latewing.streaming.feed``.

A later row can move a key to another date or group whatever the age of its date, so every
key keeps a record. The record is narrow: the load stamp, the date, the group, the outcome
and a digest of the whole row, which tells a copy from a conflict. The result is therefore
the same for any order of the rows and any grouping into batches.

Tables per version: ``state`` (the records, with ``_n``) and ``groups`` (every (date, group)
seen, with its number of too-late rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.columns import is_negative, is_positive, ratio
from latewing.operators.current import row_digest
from latewing.streaming.feed import FeedMerge


def limit_passed(date: str, stamp: Column, max_days: int) -> Column:
    """True when ``stamp`` is later than midnight of ``date`` plus ``max_days`` days."""
    limit = F.col(date).cast("timestamp_ntz") + F.make_dt_interval(F.lit(max_days))
    return stamp.cast("timestamp_ntz") > limit


class DailyGroupCounts(FeedMerge):
    """``foreachBatch`` handler for late-limited daily counts per (date, group)."""

    def __init__(self, spark, root, key, stamp, columns, date, group, label, max_days=7):
        super().__init__(spark, root, key, stamp, [key, stamp, date, group, label, "_row"])
        self.row_columns = columns
        self.date = date
        self.group = group
        self.label = label
        self.too_late = limit_passed(date, F.col(stamp), max_days)

    def admit(self, batch: DataFrame) -> DataFrame:
        return batch.where(~self.too_late).withColumn("_row", row_digest(batch, self.row_columns))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.tables.latest(before=batch_id)
        keys = [self.date, self.group]
        groups = batch.groupBy(*keys).agg(F.count_if(self.too_late).alias("n_too_late"))
        if prev is not None:
            both = self.tables.read("groups", prev).unionByName(groups)
            groups = both.groupBy(*keys).agg(F.sum("n_too_late").alias("n_too_late"))
        self.tables.write("groups", groups, batch_id)
        super().__call__(batch, batch_id)

    def result(self) -> DataFrame | None:
        """(date, group, n_pos, n_neg, rate, n_too_late) for every date and group seen."""
        version = self.tables.latest()
        if version is None:
            return None
        counts = self.current(version).groupBy(
            F.col(self.date).alias("_date"), F.col(self.group).alias("_group")
        ).agg(
            F.count_if(is_positive(self.label)).alias("_pos"),
            F.count_if(is_negative(self.label)).alias("_neg"),
        )
        same = F.col(self.date).eqNullSafe(F.col("_date")) & F.col(self.group).eqNullSafe(F.col("_group"))
        return (
            self.tables.read("groups", version)
            .join(counts, same, "left")
            .withColumn("n_pos", F.coalesce("_pos", F.lit(0)).cast("bigint"))
            .withColumn("n_neg", F.coalesce("_neg", F.lit(0)).cast("bigint"))
            .withColumn("rate", ratio("n_pos", F.col("n_pos") + F.col("n_neg")))
            .select(self.date, self.group, "n_pos", "n_neg", "rate", "n_too_late")
        )
