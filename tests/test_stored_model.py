"""Saved model data must follow the feed; small departures of the quality reports."""
import os

from pyspark.sql import functions as F

from latewing.operators import collapse
from latewing.plans import reports


def test_model_data_follow_a_growing_feed(spark, data_root, scratch_dir):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_legs.parquet"))
    half = F.col("leg_id") % 2 == 0
    rows.where(half).write.parquet(f"{scratch_dir}/flight_legs.parquet")
    before = reports.train_test_split(spark, scratch_dir).count()
    assert reports.train_test_split(spark, scratch_dir).count() == before
    rows.where(~half).write.mode("append").parquet(f"{scratch_dir}/flight_legs.parquet")
    sample = reports.stratified_sample(spark, scratch_dir)
    assert sample.count() > before
    assert sample.join(rows.where(~half), "leg_id", "left_semi").count() > 0


def test_compare_level_maps(spark):
    schema = "column string, level string, rate double, support long, outcome string"
    old = spark.createDataFrame([("c", None, 0.5, 9, "kept"), ("c", "a", 1.0, 5, "dropped"), ("c", "b", 0.1, 7, "kept")], schema)
    new = spark.createDataFrame([("c", None, 0.6, 8, "kept"), ("c", "a", 0.2, 6, "others")], schema)
    got = {r.level: tuple(r)[2:] for r in collapse.compare_level_maps(old, new).collect()}
    assert got == {"a": ("dropped", "others", None, 0.2, 5, 6), "b": ("kept", None, 0.1, None, 7, None)}
    assert collapse.compare_level_maps(old, old).count() == 0
