"""Exact nearest rows by inner product, with a pivot table to skip candidates.

The distances of every vector to a set of pivots are computed once. By the
triangle inequality, the largest difference between the pivot distances of a query
and a candidate is a lower bound of their distance, and so gives an upper bound of
their inner product. Candidates are evaluated in the order of that bound until the
next bound is below the worst score kept, which makes the result exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.llm.blocks import stored
from latewing.llm.vector_dedup import finite, matrix
from latewing.workspace import run_dir

#: Queries compared with all candidates in one pass; their vectors are sent to every task.
QUERIES_PER_PASS = 8192
#: Candidates evaluated between two looks at the stopping rule.
STEP = 512


def distances(m: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (m * m).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * (m @ pivots.T)
    return np.sqrt(np.maximum(squares, 0))


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    scale: float = 256.0,
    n_pivots: int = 32,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` selects.

    Components are taken as floor(scale * x), so scores are whole numbers, exact up
    to 2^53. A row is no candidate for a query of the same id; ties go to the
    smaller id. Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``;
    fewer rows where there are fewer candidates. Vectors that are null or hold null
    or non-finite components take no part, and shorter vectors count as ending in
    zeros. Rows without an id take no part either. Other columns are ignored.

    Queries are taken in passes of bounded size, each a scan of the candidates that
    keeps ``k`` rows per query and task. Passes are written to the shared folder, so
    finished ones are not repeated.
    """
    spark = vectors.sparkSession
    rows = vectors.where(finite(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vec"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    width = rows.agg(F.max(F.size("vec"))).first()[0] or 0
    sample = rows.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(n_pivots).select("vec").toArrow()
    pivots = matrix(sample["vec"], width) if sample.num_rows else np.zeros((1, width))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = distances(matrix(batch.column("vec"), width), pivots)
            offsets = np.arange(0, d.size + 1, len(pivots), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, d.ravel())],
                names=["id", "vec", "asks", "far"],
            )

    kind = dict(rows.dtypes)["id"]
    table = stored(
        rows.mapInArrow(measure, f"id {kind}, vec array<double>, asks boolean, far array<double>"), "pivot-table"
    )
    n_passes = max(1, math.ceil(table.where("asks").count() / QUERIES_PER_PASS))
    where, out = run_dir(spark, "top-inner-products"), f"query_id {kind}, id {kind}, score long"
    for number in range(n_passes):
        asked = table.where(F.col("asks") & (F.pmod(F.xxhash64("id"), F.lit(n_passes)) == number)).toArrow()
        queries = spark.sparkContext.broadcast(
            (asked["id"].to_numpy(), matrix(asked["vec"], width), matrix(asked["far"], len(pivots)))
        )

        def search(batches: Iterator[pa.RecordBatch], queries=queries) -> Iterator[pa.RecordBatch]:
            q_ids, q_vecs, q_far = queries.value
            best_ids = [np.zeros(0, dtype=np.int64)] * len(q_ids)
            best = [np.zeros(0)] * len(q_ids)
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids = batch.column("id").to_numpy()
                vecs, far = matrix(batch.column("vec"), width), matrix(batch.column("far"), len(pivots))
                norms = (vecs * vecs).sum(1)
                for i, q in enumerate(q_vecs):
                    apart = np.abs(far - q_far[i]).max(axis=1)
                    # A little is added for the rounding of the distances.
                    bound = (norms + q @ q - apart * apart) / 2 + 1e-6 * (norms + q @ q) + 1
                    order = np.argsort(-bound)
                    for at in range(0, len(order), STEP):
                        if len(best[i]) == k and bound[order[at]] < best[i][-1]:
                            break
                        look = order[at : at + STEP]
                        look = look[ids[look] != q_ids[i]]
                        score = np.concatenate([best[i], vecs[look] @ q])
                        found = np.concatenate([best_ids[i], ids[look]])
                        first = np.lexsort((found, -score))[:k]
                        best[i], best_ids[i] = score[first], found[first]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(q_ids, [len(x) for x in best])),
                    pa.array(np.concatenate([*best_ids, np.zeros(0, dtype=np.int64)])),
                    pa.array(np.concatenate([*best, np.zeros(0)]).astype(np.int64)),
                ],
                names=["query_id", "id", "score"],
            )

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        table.select("id", "vec", "far").mapInArrow(search, out).withColumn(
            "rank", F.row_number().over(order)
        ).where(F.col("rank") <= k).write.parquet(f"{where}/pass={number}")
        queries.unpersist()
    return spark.read.parquet(where).select("query_id", "rank", F.col("id").alias(id_col), "score")
