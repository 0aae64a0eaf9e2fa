"""Near-duplicate vectors, found through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots) in order of
nearness. An inverted list per label and pivot holds the vectors that name the
pivot. Two vectors of one list that share enough pivots are candidates, and their
cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.blocks import into_cells, runs, smallest_linked, stored
from latewing.llm.components import connected_components

#: Vectors of a list that are compared at once with as many others.
BLOCK_ROWS = 2048
#: No two pivots have a higher cosine. Else a large group of near copies would hold many
#: pivots that are about equally near to all its members, which then name different ones.
#: The first limit that leaves enough pivots is taken: vectors that fall into topics need a higher one.
PIVOT_COSINES = (0.7, 0.8, 0.85, 0.9)
#: Pivots are sent to every task, so their number has a bound.
MAX_PIVOTS = 50_000


def finite(vector: str) -> F.Column:
    """Whether a vector is neither null nor holds null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix of doubles; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def unit_rows(m: np.ndarray) -> np.ndarray:
    m = m / np.abs(m).max(axis=1, keepdims=True)  # keeps the squares in range
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def spread_out(unit: np.ndarray, number: int) -> np.ndarray:
    """``number`` rows, no two of them close; fewer if even the highest of PIVOT_COSINES leaves fewer."""
    for limit in PIVOT_COSINES:
        chosen, free = [], np.ones(len(unit), dtype=bool)
        while free.any() and len(chosen) < number:
            chosen.append(int(free.argmax()))
            free &= unit @ unit[chosen[-1]] <= limit
            free[chosen[-1]] = False
        if len(chosen) == number:
            break
    return unit[chosen]


def link_near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
    nearest: int = 10,
    min_shared: int = 2,
) -> DataFrame:
    """Link vectors of equal label whose cosine, in doubles, is at least ``threshold``.

    Returns one row per row of ``vectors``: ``id_col``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether that is the row's own id). Rows with a null label, and
    vectors that are null, all zero, empty or hold null or non-finite components,
    link with nothing. Shorter vectors count as ending in zeros. Other columns are
    ignored.

    Equal vectors are compared once and counted with their number. The index has up to
    5 * sqrt(vectors) pivots, drawn from the data so that no two are close to each
    other. Lists of evenly spread vectors grow with the square root of the table; the
    members of a group of near copies name the same pivots and are all compared. A
    pair that shares fewer than ``min_shared`` of its ``nearest`` pivots is missed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vec"), F.col(label_col).alias("label")
    )
    usable = rows.where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite("vec") & F.exists("vec", lambda x: x != 0)
    )
    distinct = stored(
        usable.groupBy("label", "vec").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "near-vectors"
    )
    n, width = distinct.agg(F.count("*"), F.max(F.size("vec"))).first()
    number = min(MAX_PIVOTS, max(nearest + 1, math.ceil(5 * math.sqrt(n))))
    sample = (
        distinct.orderBy(F.xxhash64("id", F.lit("pivot")), "id")
        .limit(4 * number)
        .select("vec")
        .toArrow()
    )
    width = width or 0
    drawn = spread_out(unit_rows(matrix(sample["vec"], width)), number) if n else np.zeros((0, 0))
    pivots = spark.sparkContext.broadcast(drawn)
    nearest = min(nearest, len(drawn))
    min_shared = min(min_shared, nearest)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit_rows(matrix(batch.column("vec"), width)) @ pivots.value.T
            top = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1)
            order = pa.ListArray.from_arrays(
                np.arange(0, top.size + 1, nearest, dtype=np.int32), top.ravel().astype(np.int32)
            )
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("label", "id", "copies", "vec")), order],
                names=["label", "id", "copies", "vec", "near"],
            )

    kinds = dict(distinct.dtypes)
    described = distinct.mapInArrow(
        describe,
        f"label {kinds['label']}, id {kinds['id']}, copies long, vec {kinds['vec']}, near array<int>",
    )
    postings = stored(described.withColumn("pivot", F.explode("near")), "near-vectors")
    sizes = postings.groupBy("label", "pivot").agg(F.count("*").alias("n"))
    cells = into_cells(
        postings.join(sizes, ["label", "pivot"]).where("n > 1"),
        ["label", "pivot"], "id", F.ceil(F.col("n") / BLOCK_ROWS),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, ["label", "pivot", "cell_a", "cell_b"]):
            ids, copies = cell["id"].to_numpy(), cell["copies"].to_numpy()
            unit = unit_rows(matrix(cell["vec"], width))
            block = cell["block"].to_numpy()
            own = cell["cell_a"][0].as_py() == cell["cell_b"][0].as_py()
            cut = 0 if own else int(np.searchsorted(block, block[-1]))
            left, right = (slice(None), slice(None)) if own else (slice(0, cut), slice(cut, None))
            if not own and cut == 0:
                continue
            used, near = np.unique(matrix(cell["near"], nearest).astype(int), return_inverse=True)
            pivot = int(np.searchsorted(used, cell["pivot"][0].as_py()))
            named = np.zeros((len(ids), len(used)), dtype=np.float32)
            np.put_along_axis(named, near.reshape(-1, nearest), 1, axis=1)
            # A pair that shares several pivots is taken in the list of the smallest.
            taken = named[left, :pivot] @ named[right, :pivot].T == 0
            if not taken.any():
                continue
            taken &= named[left, pivot:] @ named[right, pivot:].T >= min_shared
            # The product of matrices may be off in the last digits.
            taken &= unit[left] @ unit[right].T >= threshold - 1e-9
            a, b = np.nonzero(taken)
            a, b = (a[a < b], b[a < b]) if own else (a, b + cut)
            close = np.concatenate(
                [np.einsum("ij,ij->i", unit[a[i : i + 65536]], unit[b[i : i + 65536]]) for i in range(0, len(a), 65536)]
                or [np.zeros(0)]
            ) >= threshold
            a, b = a[close], b[close]
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            hit = np.flatnonzero(links)
            if len(hit):
                hub = smallest_linked(ids, a, b)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[hit]), pa.array(hub[hit]), pa.array(links[hit].astype(np.int64))],
                    names=["id", "hub", "links"],
                )

    found = stored(
        cells.mapInArrow(compare, f"id {kinds['id']}, hub {kinds['id']}, links long"), "near-vectors"
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "hub"))
    classes = (
        distinct.join(links, "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("label").alias("_label"), F.col("vec").alias("_vec"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
            F.coalesce("component", "id").alias("_component"),
        )
    )
    component = F.coalesce("_component", "id")
    return rows.join(
        classes, (F.col("label") == F.col("_label")) & (F.col("vec") == F.col("_vec")), "left"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
