"""The whole delay model job from a raw CSV export: one entry point, one summary row.

``run_from_export`` reads the export lines, quarantines rejected lines, writes the
typed records and the twelve delay-rate profiles, then runs the model job of
``latewing.plans.delay_model`` on the records (collapse level map, category codes,
forest, predictions and metrics, all saved) and returns a summary row. The export
has no record id, so each record is identified by '<file_name>:<line_no>', which
also seeds its sampling and split draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.operators import profile
from latewing.plans import delay_model, flights
from latewing.sources import export_csv
from latewing.workspace import run_dir, save_table

RECORD_ID = "record_id"


def run_from_export(
    spark: SparkSession,
    lines_path: str,
    settings: delay_model.ModelSettings | None = None,
    out: str | None = None,
) -> DataFrame:
    """Train and evaluate the delay model from export lines stored as Parquet at ``lines_path``.

    Returns one row: n_records, n_model_rows, n_train, n_test, the confusion counts
    and the four metrics. Every table is written under ``out`` (a fresh run folder
    by default).
    """
    s = settings or delay_model.ModelSettings(id_col=RECORD_ID)
    folder = out or run_dir(spark, "delay_model_end_to_end")
    lines = spark.read.parquet(lines_path)
    parsed = save_table(export_csv.parse_export_lines(lines), f"{folder}/parsed")
    export_csv.quarantined_lines(parsed).write.mode("overwrite").parquet(f"{folder}/quarantine")
    records = save_table(
        export_csv.accepted_records(parsed).withColumn(
            s.id_col, F.concat_ws(":", "file_name", F.col("line_no").cast("string"))
        ),
        f"{folder}/records",
    )
    profile.rate_profiles(records, flights.PROFILE_KEYS, flights.LABEL).write.mode(
        "overwrite"
    ).parquet(f"{folder}/profiles")
    run = delay_model.train(spark, records, f"{folder}/model", s)
    n = run.split.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).first()
    m = run.metrics.first()
    row = (records.count(), run.model_table.count(), n["n_train"], n["n_test"]) + tuple(
        m[c] for c in ("tp", "fn", "tn", "fp", "f1", "recall", "precision", "accuracy")
    )
    return spark.createDataFrame([row], SUMMARY_SCHEMA)


SUMMARY_SCHEMA = (
    "n_records bigint, n_model_rows bigint, n_train bigint, n_test bigint, "
    "tp bigint, fn bigint, tn bigint, fp bigint, "
    "f1 double, recall double, precision double, accuracy double"
)
