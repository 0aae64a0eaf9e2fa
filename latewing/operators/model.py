"""Category codes, feature vectors and the random forest.

Category codes are fitted as a table (column, level, n, code) with DataFrame
operations, so no vocabulary passes through the driver: codes go by descending
count, ties by ascending value in code-point order. Null and values unseen when
fitting encode as the column's number of listed levels. The code table is saved
and reused to encode any later rows, never refitted.

Features are packed with ``array_to_vector``, a JVM expression, so no Python
worker runs. The vector carries no nominal metadata, so trees treat category
codes as ordered numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from latewing.operators.joins import join_levels
from latewing.operators.profile import unpivot_levels
from latewing.workspace import cut_lineage

#: Four bytes each, so 200 MB.
COUNTS_PER_PART = 50_000_000
#: Four bytes each, in up to three copies, so 6 GB over all executors.
MOST_NODES_KEPT = 500_000_000


def fit_category_codes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Code table (column, level, n, code) for the non-null values of ``columns``.

    Codes go by descending count, ties by ascending level. They are numbered with
    one distributed sort, so no task holds a whole vocabulary or all the levels
    sharing a count: the sort's range partitions come out in order, a level's
    position is the number of rows in earlier partitions plus its position in its
    own partition, and a column's codes start at its first level's position. The
    sorted table is checkpointed first, so both uses see the same partitions.
    """
    long = unpivot_levels(rows, columns, []).where(F.col("level").isNotNull())
    counts = long.groupBy(F.col("attribute").alias("column"), "level").agg(
        F.count(F.lit(1)).alias("n")
    )
    ordered = cut_lineage(
        counts.orderBy("column", F.desc("n"), "level").select(
            "column",
            "level",
            "n",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    # One row per partition of the sort: small whatever the data size.
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_k"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_k").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("_k")
        ).alias("_offset"),
    )
    placed = ordered.join(F.broadcast(offsets), "_part").withColumn(
        "_pos",
        F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33),
    )
    starts = placed.groupBy("column").agg(F.min("_pos").alias("_start"))
    return placed.join(F.broadcast(starts), "column").select(
        "column", "level", "n", (F.col("_pos") - F.col("_start")).cast("int").alias("code")
    )


def encode_categories(
    rows: DataFrame, codes: DataFrame, columns: Sequence[str], suffix: str = "_index"
) -> DataFrame:
    """Add ``<column><suffix>`` doubles: the fitted code, or the level count if unlisted."""
    # One count per column: bounded by the number of columns, so read on the driver.
    sizes = dict(codes.groupBy("column").count().collect())
    out = rows
    for c in columns:
        listed = codes.where(F.col("column") == c).select(
            "level", F.col("code").alias("_code")
        )
        out = join_levels(out.withColumn("_lv", F.col(c).cast("string")), listed, "_lv")
        out = out.withColumn(
            f"{c}{suffix}",
            F.coalesce(F.col("_code"), F.lit(int(sizes.get(c, 0)))).cast("double"),
        ).drop("_lv", "_code")
    return out


def with_features(df: DataFrame, slots: Sequence[str], out: str = "features") -> DataFrame:
    """Pack the numeric ``slots`` into one dense vector column, in that order."""
    return df.withColumn(out, array_to_vector(F.array(*[F.col(s).cast("double") for s in slots])))


class Forest(RandomForestClassificationModel):
    """A trained forest that fetches its trees from the JVM only when they are asked for.

    PySpark's own class fetches them all, one parameter at a time, whenever a model is made.
    """

    @property
    def trees(self):
        return super().trees


class ForestClassifier(RandomForestClassifier):
    """Spark's random forest, whose models are ``Forest``."""

    def _create_model(self, java_model) -> Forest:
        return Forest(java_model)


def forest_estimator(
    num_trees: int = 300,
    seed: int = 7,
    max_depth: int = 5,
    max_bins: int = 32,
    label: str = "label",
    features: str = "features",
) -> RandomForestClassifier:
    """A Gini random forest with square-root feature subsets and full bootstrap samples."""
    return ForestClassifier(
        labelCol=label,
        featuresCol=features,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        subsamplingRate=1.0,
        minInstancesPerNode=1,
        seed=seed,
    )


def in_training_parts(rows: DataFrame, num_trees: int, n_rows: int | None = None) -> DataFrame:
    """``rows`` in a part for each core, or in more if a part would hold over ``COUNTS_PER_PART``.

    While a forest is trained, each row is kept with the number of times that each tree drew it.
    ``n_rows`` is the number of rows, if it is known.
    """
    n = rows.count() if n_rows is None else n_rows
    parts = -(-n * num_trees // COUNTS_PER_PART)
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism))


def train_forest(forest: RandomForestClassifier, rows: DataFrame) -> RandomForestClassificationModel:
    """Train ``forest`` on ``rows``.

    The node that each row has reached in each tree is kept from level to level, up to
    ``MOST_NODES_KEPT`` of them. Beyond that they would not fit in memory, and each row goes
    through the trees again at every level. The forest is the same either way.
    """
    n, num_trees = rows.count(), forest.getNumTrees()
    keep_nodes = {forest.cacheNodeIds: n * num_trees <= MOST_NODES_KEPT}
    return forest.fit(in_training_parts(rows, num_trees, n), keep_nodes)


def predict(model: RandomForestClassificationModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` (class-1 probability) and ``prediction`` = probability > threshold."""
    scored = model.transform(df)
    p1 = vector_to_array(F.col(model.getProbabilityCol()))[1]
    return scored.withColumn("_p1", p1).drop(
        model.getProbabilityCol(), model.getRawPredictionCol(), model.getPredictionCol()
    ).withColumnRenamed("_p1", "probability").withColumn(
        "prediction", (F.col("probability") > F.lit(threshold)).cast("int")
    )


def importances(model: RandomForestClassificationModel, names: Sequence[str]) -> list[tuple[int, str, float]]:
    """(slot, feature, importance) for each vector slot, from the fitted model."""
    values = model.featureImportances.toArray()
    return [(i, n, float(values[i])) for i, n in enumerate(names)]
