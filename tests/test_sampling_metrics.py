from pyspark.sql import functions as F
from latewing.operators.sampling import hash_split, stratified_sample


def test_sample_and_split_ignore_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("leg_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    a = stratified_sample(df, "label", {1: 1.0, 0: 0.25}, "leg_id")
    b = stratified_sample(df.repartition(7).orderBy(F.rand(3)), "label", {1: 1.0, 0: 0.25}, "leg_id")
    ids_a = {r[0] for r in a.select("leg_id").collect()}
    assert ids_a == {r[0] for r in b.select("leg_id").collect()}
    n_pos = df.where("label = 1").count()
    kept_neg = len(ids_a) - n_pos
    assert {i for i in range(5000) if i % 3 == 0} <= ids_a
    assert 0.2 < kept_neg / df.where("label = 0").count() < 0.3

    split = hash_split(a, "leg_id", 0.7)
    parts = {r[0]: r[1] for r in split.select("leg_id", "split").collect()}
    assert set(parts) == ids_a and set(parts.values()) == {"train", "test"}
    share = sum(v == "train" for v in parts.values()) / len(parts)
    assert 0.65 < share < 0.75


def test_unlisted_labels_are_dropped(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 2), (4, 0)], "leg_id bigint, label int")
    kept = {r[0] for r in stratified_sample(df, "label", {1: 1.0, 0: 1.0}, "leg_id").collect()}
    assert kept == {1, 4}
