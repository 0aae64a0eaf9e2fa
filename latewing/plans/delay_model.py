"""The late-arrival model job: collapse, clean, sample, split, encode, train, score.

Every stage's output is written under one job folder on the shared file system,
so each later stage reads a materialised table (short lineage, survives lost
executors) and a scoring job can load the fitted state: the collapse level map,
the category codes and the forest. The job folder is complete once its
``manifest`` table exists; it is written last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from latewing.operators.metrics import confusion_matrix, metric_columns
from latewing.operators.model import (
    encode_categories,
    fit_category_codes,
    forest_estimator,
    predict,
    train_forest,
    with_features,
)
from latewing.operators.sampling import hash_split, stratified_sample
from latewing.plans import flights
from latewing.workspace import save_table


@dataclass
class ModelSettings:
    """Settings of one training run."""

    id_col: str = flights.KEY
    num_trees: int = 300
    max_depth: int = 5
    max_bins: int = 32
    seed: int = flights.SEED
    train_fraction: float = flights.TRAIN_FRACTION


@dataclass
class ModelData:
    """What a forest is trained on, and the fitted state that encodes it."""

    level_map: DataFrame
    model_table: DataFrame
    split: DataFrame
    codes: DataFrame
    vectors: DataFrame


@dataclass
class ModelRun:
    """Tables and model written by one training run.

    The forest is read from ``folder`` the first time it is used, so jobs that
    only need the saved tables never load the trees.
    """

    folder: str
    level_map: DataFrame
    model_table: DataFrame
    split: DataFrame
    codes: DataFrame
    vectors: DataFrame
    trained: RandomForestClassificationModel | None
    predictions: DataFrame
    metrics: DataFrame

    @property
    def forest(self) -> RandomForestClassificationModel:
        if self.trained is None:
            self.trained = RandomForestClassificationModel.load(f"{self.folder}/forest")
        return self.trained


def split_rows(model_table: DataFrame, settings: ModelSettings) -> DataFrame:
    """(id, label, split) for the rows kept by the stratified sample."""
    sample = stratified_sample(
        model_table.select(settings.id_col, "label"),
        "label",
        flights.SAMPLE_FRACTIONS,
        settings.id_col,
        settings.seed,
    )
    return hash_split(sample, settings.id_col, settings.train_fraction, settings.seed)


def feature_table(rows: DataFrame, codes: DataFrame, id_col: str) -> DataFrame:
    """Encoded rows: id, split and label when present, eight codes and three numerics."""
    encoded = encode_categories(rows, codes, flights.CATEGORICAL)
    front = [c for c in (id_col, "split", "label") if c in rows.columns]
    return encoded.select(
        *front,
        *flights.INDEX_COLUMNS,
        *[F.col(c).cast("double").alias(c) for c in flights.NUMERIC],
    )


def vector_slots() -> list[str]:
    return flights.INDEX_COLUMNS + flights.NUMERIC


def prepare(
    spark: SparkSession, legs: DataFrame, folder: str, settings: ModelSettings | None = None
) -> ModelData:
    """Collapse, clean, sample, split and encode ``legs``; every table is written under ``folder``."""
    s = settings or ModelSettings()
    level_map = save_table(flights.fit_collapses(legs), f"{folder}/level_map")
    collapsed = flights.collapse(legs, level_map)
    model_table = save_table(flights.model_rows(collapsed, s.id_col), f"{folder}/model_table")
    split = save_table(split_rows(model_table, s), f"{folder}/split")
    rows = model_table.join(split.select(s.id_col, "split"), s.id_col)
    codes = save_table(
        fit_category_codes(rows.where(F.col("split") == "train"), flights.CATEGORICAL),
        f"{folder}/codes",
    )
    vectors = save_table(feature_table(rows, codes, s.id_col), f"{folder}/vectors")
    return ModelData(level_map, model_table, split, codes, vectors)


def load_data(spark: SparkSession, folder: str) -> ModelData:
    """The tables that ``prepare`` wrote under ``folder``."""
    names = ("level_map", "model_table", "split", "codes", "vectors")
    return ModelData(*[spark.read.parquet(f"{folder}/{name}") for name in names])


def fit(
    spark: SparkSession, data: ModelData, folder: str, settings: ModelSettings | None = None
) -> ModelRun:
    """Train and evaluate a forest on prepared data; the forest and its results go to ``folder``."""
    s = settings or ModelSettings()
    train_rows = with_features(data.vectors.where(F.col("split") == "train"), vector_slots())
    forest = train_forest(forest_estimator(s.num_trees, s.seed, s.max_depth, s.max_bins), train_rows)
    forest.write().overwrite().save(f"{folder}/forest")
    test_rows = with_features(data.vectors.where(F.col("split") == "test"), vector_slots())
    predictions = save_table(
        predict(forest, test_rows).select(s.id_col, "label", "probability", "prediction"),
        f"{folder}/predictions",
    )
    confusion = confusion_matrix(predictions)
    metrics = save_table(confusion.select("*", *metric_columns()), f"{folder}/metrics")
    spark.createDataFrame([(s.num_trees, s.seed)], "num_trees int, seed int").write.mode(
        "overwrite"
    ).parquet(f"{folder}/manifest")
    return ModelRun(
        folder, data.level_map, data.model_table, data.split, data.codes, data.vectors, forest, predictions, metrics
    )


def train(
    spark: SparkSession, legs: DataFrame, folder: str, settings: ModelSettings | None = None
) -> ModelRun:
    """Run the whole training job over ``legs`` and write every stage under ``folder``."""
    return fit(spark, prepare(spark, legs, folder, settings), folder, settings)


def load(spark: SparkSession, folder: str, data: ModelData | None = None) -> ModelRun | None:
    """The run saved under ``folder``, or None when it is missing or incomplete.

    ``data`` is what it was trained on, if that is stored elsewhere.
    """
    read = spark.read.parquet
    try:
        read(f"{folder}/manifest")
    except AnalysisException:
        return None
    d = data or load_data(spark, folder)
    return ModelRun(
        folder, d.level_map, d.model_table, d.split, d.codes, d.vectors, None,
        read(f"{folder}/predictions"), read(f"{folder}/metrics"),
    )


def score(
    legs: DataFrame, run: ModelRun, id_col: str = flights.KEY
) -> tuple[DataFrame, DataFrame]:
    """Score new legs with a saved run: (scores, rejects).

    Categories go through the saved level map with unseen, dropped and null
    levels sent to the bucket, so no leg is removed for its categories. Legs
    missing a numeric feature cannot be scored and are returned as rejects.
    """
    collapsed = flights.collapse(legs, run.level_map, unmatched="other", keep_null=False)
    rows = collapsed.select(
        id_col,
        F.col("day_of_month").cast("int"),
        F.col("day_of_week").cast("int"),
        F.col("op_unique_carrier").alias("carrier"),
        *flights.COLLAPSED,
        F.col("dep_del15").cast("string").alias("departure_delay"),
        F.col("dep_time_blk").alias("departure_time_block"),
        flights.time_block("arr_time").alias("arrival_time_block"),
        F.col("distance").cast("int"),
    )
    missing = F.col("day_of_month").isNull() | F.col("day_of_week").isNull() | F.col("distance").isNull()
    rejects = rows.where(missing)
    features = with_features(feature_table(rows.where(~missing), run.codes, id_col), vector_slots())
    scores = predict(run.forest, features).select(id_col, "probability", "prediction")
    return scores, rejects


def reload_mismatches(run: ModelRun) -> int:
    """Test rows whose prediction from the forest reloaded from disk differs from the saved one.

    Zero means the saved model reproduces the training run's predictions exactly.
    """
    id_col = run.predictions.columns[0]
    model = RandomForestClassificationModel.load(f"{run.folder}/forest")
    test_rows = with_features(run.vectors.where(F.col("split") == "test"), vector_slots())
    again = predict(model, test_rows).select(
        id_col, F.col("probability").alias("_p"), F.col("prediction").alias("_y")
    )
    joined = run.predictions.join(again, id_col, "full_outer")
    differs = (
        F.col("_p").isNull()
        | F.col("probability").isNull()
        | (F.col("_p") != F.col("probability"))
        | (F.col("_y") != F.col("prediction"))
    )
    return joined.where(differs).count()
