"""The model job on the smallest tables, with a small forest to keep the test quick."""
import os

from pyspark.sql import functions as F

from latewing.operators import model
from latewing.plans import delay_model, flights, reports
from latewing.workspace import run_dir


def test_train_score_and_reload(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    legs = reports.stored_legs(spark, folder)
    settings = delay_model.ModelSettings(num_trees=20)
    run = delay_model.train(spark, legs, run_dir(spark, "test_model"), settings)

    assert run.forest.getNumTrees == 20 and run.forest.numFeatures == 11
    assert max(t.depth for t in run.forest.trees) <= 5
    imp = run.forest.featureImportances.toArray()
    assert len(imp) == 11 and min(imp) >= 0 and abs(sum(imp) - 1) < 1e-9

    n_test = run.split.where(F.col("split") == "test").count()
    m = run.metrics.collect()[0]
    assert m["tp"] + m["fn"] + m["tn"] + m["fp"] == n_test == run.predictions.count()
    for c in ("f1", "recall", "precision", "accuracy"):
        assert m[c] is None or 0 <= m[c] <= 1
    assert delay_model.reload_mismatches(run) == 0

    # Codes were fitted on training rows only: every listed level occurs there.
    train = run.model_table.join(run.split.where("split = 'train'"), flights.KEY)
    for c in flights.CATEGORICAL:
        listed = {r[0] for r in run.codes.where(F.col("column") == c).select("level").collect()}
        seen = {r[0] for r in train.select(c).distinct().collect() if r[0] is not None}
        assert listed == seen

    # Scoring open legs removes none for their categories.
    open_legs = flights.current_legs(spark.read.parquet(f"{folder}/open_legs.parquet"))
    scores, rejects = delay_model.score(open_legs, run)
    assert scores.count() + rejects.count() == open_legs.count()
    assert scores.where("probability < 0 OR probability > 1").count() == 0


def test_more_rows_are_trained_on_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(model, "COUNTS_PER_PART", 1000)
    for n in (10, 400, 800):
        parts = model.in_training_parts(spark.range(n), num_trees=20)
        assert parts.count() == n and parts.rdd.getNumPartitions() == max(n * 20 // 1000, spark.sparkContext.defaultParallelism)


def test_keeping_the_nodes_of_rows_does_not_change_the_forest(spark, monkeypatch):
    rows = spark.range(400).selectExpr("id % 7 AS a", "id % 11 AS b", "int(id % 7 > 3 OR id % 11 = 5) AS label")
    rows = model.with_features(rows, ["a", "b"])
    forests = []
    for most in (400 * 5, 400 * 5 - 1):
        monkeypatch.setattr(model, "MOST_NODES_KEPT", most)
        forests.append(model.train_forest(model.forest_estimator(num_trees=5), rows))
    assert [f.getCacheNodeIds() for f in forests] == [True, False]
    kept, walked = ([t.toDebugString.split("\n", 1)[1] for t in f.trees] for f in forests)
    assert kept == walked


def test_trees_are_fetched_when_asked_for(spark):
    rows = model.with_features(spark.range(60).selectExpr("id % 7 AS a", "int(id % 7 > 3) AS label"), ["a"])
    forest = model.train_forest(model.forest_estimator(num_trees=3), rows)
    assert model.predict(forest, rows).count() == 60 and "trees" not in vars(forest)
    assert len(forest.trees) == 3
