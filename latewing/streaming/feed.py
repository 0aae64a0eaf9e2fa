"""Structured Streaming jobs over a feed of repeated, corrected deliveries.

Each job reads the feed with ``readStream`` and handles every micro-batch in
``foreachBatch``: the batch is merged into the job's state, kept as versioned
tables (``latewing.streaming.store``) on the shared file system. Stream progress
lives in the query's checkpoint folder, so a stopped job resumes where it left
off, and a batch replayed after a failure is merged from the same earlier state,
never twice.

The merge state of a feed is its *top rows*: for every key, the distinct rows
carrying the key's greatest stamp (``latewing.operators.current.top_rows``).
Keys with one top row are current; keys with several are in conflict and may be
settled by a later delivery. The final state equals the batch reduction of the
whole feed, whatever the grouping of rows into batches. The state is stored in buckets by
key, and a batch reads and writes only the buckets its keys fall in.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from latewing.functions.columns import is_negative, is_positive, ratio
from latewing.operators.current import top_rows
from latewing.streaming.store import VersionedTables

STATE = "state"


def run_available(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    timeout_s: float | None = None,
) -> None:
    """Process everything the source holds now, in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()


class Step(NamedTuple):
    """One merge: its version, the one it goes on from, the rows' bucket and the buckets it touches."""

    version: int
    base: int | None
    bucket: Column
    touched: list[int]


class FeedMerge:
    """``foreachBatch`` handler that merges each batch into the feed's top rows.

    The state table has the feed's columns plus ``_n``, the number of top rows of
    the key: 1 for a current row, more for a conflict. Subclasses add tables
    derived from the buckets that changed in ``derive``.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, stamp: str, columns: list[str]):
        self.spark = spark
        self.tables = VersionedTables(spark, root)
        self.key = key
        self.stamp = stamp
        self.columns = columns

    def admit(self, batch: DataFrame) -> DataFrame:
        """Rows of a batch that enter the merge; all of them unless overridden."""
        return batch

    def state(self, version: int | None = None) -> DataFrame | None:
        v = self.tables.latest() if version is None else version
        return None if v is None else self.tables.read_buckets(STATE, v)

    def current(self, version: int | None = None) -> DataFrame | None:
        s = self.state(version)
        return None if s is None else s.where(F.col("_n") == 1).drop("_n")

    def conflicts(self, version: int | None = None) -> DataFrame | None:
        s = self.state(version)
        return None if s is None else s.where(F.col("_n") > 1).drop("_n")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.tables.latest(before=batch_id)
        incoming = self.admit(batch).select(*self.columns)
        bucket = self.tables.bucket_of(self.key, prev)
        touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
        rows = incoming
        if prev is not None:
            rows = self.tables.read_buckets(STATE, prev, touched).drop("_n").unionByName(incoming)
        top = top_rows(rows, self.key, self.stamp)
        counted = top.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(self.key)))
        changed = self.tables.write_buckets(STATE, counted, bucket, batch_id, prev, touched)
        self.derive(changed, incoming, Step(batch_id, prev, bucket, touched))
        self.tables.commit(batch_id)

    def derive(self, changed: DataFrame, incoming: DataFrame, step: Step) -> None:
        """Write tables derived from the state's ``changed`` buckets; nothing by default."""

    def replace(self, name: str, df: DataFrame, step: Step) -> None:
        """Put ``df`` in place of a derived table's rows in the buckets that changed."""
        self.tables.write_buckets(name, df, step.bucket, step.version, step.base, step.touched)


class CarrierRates(FeedMerge):
    """Feed merge that also keeps the per-level outcome rate of the current rows.

    Each bucket of the state has its own counts per level, and a batch counts only the
    buckets it touches anew, which removes what a superseded delivery had added. The rates
    are sums over those counts, one row per bucket and level.
    """

    def __init__(self, spark, root, key, stamp, columns, level: str, label: str):
        super().__init__(spark, root, key, stamp, columns)
        self.level = level
        self.label = label

    def derive(self, changed, incoming, step):
        counts = (
            changed.where(F.col("_n") == 1)
            .groupBy(step.bucket.alias("bucket"), F.col(self.level).alias("level"))
            .agg(
                F.count_if(is_positive(self.label)).alias("n_pos"),
                F.count_if(is_negative(self.label)).alias("n_neg"),
            )
        )
        self.replace("counts", counts, step._replace(bucket=F.col("bucket")))

    def rates(self) -> DataFrame | None:
        """(level, n_pos, n_neg, rate) per two-class level."""
        v = self.tables.latest()
        if v is None:
            return None
        return (
            self.tables.read_buckets("counts", v)
            .groupBy("level")
            .agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"))
            .where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
            .withColumn("rate", ratio("n_pos", F.col("n_pos") + F.col("n_neg")))
        )


class ScoredFeed(FeedMerge):
    """Feed merge that keeps a score per current key, rescoring only keys a batch touched.

    ``scorer`` maps current rows to (key, ...score columns); keys it cannot score
    are simply absent from its output. Scores of keys the batch did not touch are
    carried over unchanged.
    """

    def __init__(self, spark, root, key, stamp, columns, scorer: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, root, key, stamp, columns)
        self.scorer = scorer

    def derive(self, changed, incoming, step):
        touched = incoming.select(self.key).distinct()
        fresh = self.scorer(
            changed.where(F.col("_n") == 1).drop("_n").join(touched, self.key, "left_semi")
        )
        if step.base is not None:
            scores = self.tables.read_buckets("scores", step.base, step.touched)
            fresh = scores.join(touched, self.key, "left_anti").unionByName(fresh)
        self.replace("scores", fresh, step)

    def scores(self) -> DataFrame | None:
        v = self.tables.latest()
        return None if v is None else self.tables.read_buckets("scores", v)
