"""Where jobs keep the tables, checkpoints and models they write.

Everything goes under the shared folder named by the session's
``spark.checkpoint.dir``, which every executor can reach. A local session with
no such setting gets a fresh folder of its own; a cluster session without it is
an error, since a machine-local folder would lose data when an executor goes.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        key = id(spark.sparkContext)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="latewing-")
        root = _LOCAL_FALLBACK[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, never shared with another run."""
    return f"{shared_root(spark)}/latewing/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, *key: str) -> str:
    """A folder named by a job and a key, the same on every call with that key.

    Used for artifacts that later jobs load, such as a trained model for a given
    input folder.
    """
    digest = hashlib.sha1("\x1f".join(key).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/latewing/{job}/{digest}"


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of the files under ``path``.

    It changes when files are added, removed or rewritten. Files are listed, not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = files.select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    return ":".join(map(str, found.agg(F.count("h"), F.bit_xor("h"), F.sum(F.shiftright("h", 24))).first()))


def saved_once(spark: SparkSession, job: str, key: list[str], make: Callable[[str], object]) -> str:
    """The folder of a finished run of ``job`` for ``key``; without one, ``make(folder)`` is run.

    Each run has a folder of its own and is published when it is complete, so sessions
    that run the same job at once don't mix their files.
    """
    home = stable_dir(spark, job, *key)
    try:
        return spark.read.parquet(f"{home}/published").agg(F.min("folder")).first()[0]
    except AnalysisException:
        folder = f"{home}/{uuid.uuid4().hex}"
    make(folder)
    spark.createDataFrame([(folder,)], "folder string").write.mode("append").parquet(f"{home}/published")
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a cache or a
    local checkpoint.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage and lets later steps prune columns and push
    filters into the scan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
