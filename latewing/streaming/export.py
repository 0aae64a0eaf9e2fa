"""Streaming ingest of export files, each file once.

Lines arrive as rows (file_name, line_no, line) in the files of a stream source.
Every micro-batch parses its lines with the batch parser
(``latewing.sources.export_csv``) and appends three tables, each partitioned by
batch id: typed records, quarantined lines and the names of the export files the
batch ingested. A file already ingested by an earlier batch is skipped, so a
file delivered again is not ingested twice. A replayed batch overwrites its own
partitions, so a restart neither loses nor doubles rows. Work per batch grows
with the batch, not with everything ingested before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from latewing.sources import export_csv


class ExportIngest:
    """``foreachBatch`` handler writing records, quarantine and ingested files under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Rows equal in (file_name, line_no) are copies of one line.
        lines = batch.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
        done = self._read("files")
        if done is not None:
            earlier = done.where(F.col("batch") < batch_id).select("file_name")
            lines = lines.join(earlier, "file_name", "left_anti")
        part = f"batch={batch_id}"
        parsed = lines.transform(export_csv.parse_export_lines)
        parsed.write.mode("overwrite").parquet(f"{self.root}/parsed/{part}")
        parsed = self.spark.read.parquet(f"{self.root}/parsed/{part}")
        export_csv.accepted_records(parsed).write.mode("overwrite").parquet(
            f"{self.root}/records/{part}"
        )
        export_csv.quarantined_lines(parsed).write.mode("overwrite").parquet(
            f"{self.root}/quarantine/{part}"
        )
        # Written last: a file counts as ingested only once its rows are stored.
        lines.select("file_name").distinct().write.mode("overwrite").parquet(
            f"{self.root}/files/{part}"
        )

    def records(self) -> DataFrame | None:
        df = self._read("records")
        return None if df is None else df.drop("batch")

    def quarantine(self) -> DataFrame | None:
        df = self._read("quarantine")
        return None if df is None else df.drop("batch")
