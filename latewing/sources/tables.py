"""Parquet table access.

Tables live as ``<base_dir>/<name>.parquet``. Reading through the DataFrame API
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table of a data folder as a stream of its Parquet files.

    The schema is taken from the table as it stands, so the stream has an
    explicit schema. A table stored as a folder of files streams that folder; a
    table stored as a single file streams the data folder, filtered to that file.
    """
    from latewing.streaming.store import is_directory

    path = table_path(base_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))
