"""Compare the rows of a group pairwise without bringing the whole group together.

A group is cut into blocks of bounded size, and every two of its blocks meet in
one cell, so each pair of rows meets in some cell however large the group is.
Cells are spread over the cluster and read one at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.workspace import run_dir, save_table


#: Spark's setting to remove the shuffle files of a job when the job is done.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, release: bool = False) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Unlike a checkpoint, this doesn't compute the last stage twice. With ``release``, the
    shuffle files of this job are removed as soon as the table is written, which nothing
    needs again, instead of when the driver collects its garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(RELEASE, "false")
    if release:
        conf.set(RELEASE, "true")
    try:
        return save_table(df, run_dir(df.sparkSession, job))
    finally:
        conf.set(RELEASE, before)


def into_cells(rows: DataFrame, group: list[str], row_id: str, n_blocks: Column) -> DataFrame:
    """``rows`` repeated for each cell they take part in, with cells kept together.

    ``n_blocks`` is the number of blocks of the row's group. Adds ``block`` (the
    row's own), ``cell_a`` and ``cell_b`` (the cell's blocks, a <= b). The rows of
    a cell are adjacent within one partition, ordered by block and row id.
    """
    cells = (
        rows.withColumn("_n", F.greatest(n_blocks.cast("int"), F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("_n")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .withColumn("cell_a", F.least("block", "_other"))
        .withColumn("cell_b", F.greatest("block", "_other"))
        .drop("_n", "_other")
    )
    key = [*group, "cell_a", "cell_b"]
    return cells.repartition(*key).sortWithinPartitions(*key, "block", row_id)


def runs(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The adjacent rows of equal ``key``, one table at a time, across batch borders."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in key]
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            found = tuple(c[start] for c in columns)
            if held and found != current:
                yield pa.Table.from_batches(held)
                held = []
            current = found
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each position of ``ids``, the smallest id reachable over the links a[i] - b[i]."""
    if not len(a):
        return ids.copy()
    left, right = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    starts = np.flatnonzero(np.r_[True, left[1:] != left[:-1]])
    linked, best = left[starts], ids.copy()
    while True:
        low = np.minimum(best[linked], np.minimum.reduceat(best[right], starts))
        if np.array_equal(low, best[linked]):
            return best
        best[linked] = low
