"""Tables that a streaming job updates once per micro-batch, safely across restarts.

Each micro-batch writes new files under a version folder named by the batch id, then
writes a commit marker. A reader takes the newest committed version. A batch that is
re-run after a failure starts again from the newest version committed *before* it and
overwrites its own folder, so replaying a batch never applies it twice, and a batch that
stopped half-way leaves no trace.

Small tables are written whole. Large ones are split into buckets by a hash of their key,
and a version writes only the buckets that its batch touches; the commit marker names, for
every bucket, the version that holds it. So the work of a batch follows the batch, not all
that is stored.

All folders live under one root on the shared file system. Files written by this process
are removed once no version that a reader or a replay needs names them; files left by
earlier runs are never touched.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


BUCKET = "_bucket"
#: Per bucketed table its schema, as JSON, and the version that holds each of its buckets.
Layout = dict[str, tuple[str, dict[int, int]]]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


class VersionedTables:
    """A set of named tables, versioned by micro-batch id under ``root``.

    The number of buckets is that of the session's shuffle partitions when the first
    version is written, so that a task which merges rows by key writes a single bucket. It
    stays the same from then on.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[tuple[int, str]] = set()
        self._n_buckets: int | None = None
        self._layout: Layout = {}
        self._known: dict[int, tuple[int | None, Layout]] = {}

    def _table_dir(self, name: str, version: int) -> str:
        return f"{self.root}/v={version:012d}/{name}"

    def _bucket_dir(self, name: str, version: int, bucket: int) -> str:
        return f"{self._table_dir(name, version)}/{BUCKET}={bucket}"

    def _marker(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}"

    def _children(self, path: str) -> list[str]:
        fs, p = _fs(self.spark, path)
        return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []

    def committed(self) -> list[int]:
        """Committed version numbers, oldest first."""
        names = [n for n in self._children(f"{self.root}/commits") if n.isdigit()]
        return sorted(int(n) for n in names if "_SUCCESS" in self._children(self._marker(int(n))))

    def latest(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest one below ``before``."""
        versions = [v for v in self.committed() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self._table_dir(name, version))

    def write(self, name: str, df: DataFrame, version: int) -> DataFrame:
        """Write one small table of a version (overwriting a half-written attempt) and read it back."""
        path = self._table_dir(name, version)
        df.write.mode("overwrite").parquet(path)
        self._written.add((version, path))
        return self.spark.read.parquet(path)

    def _committed_layout(self, version: int) -> tuple[int | None, Layout]:
        if version not in self._known:
            rows = self.spark.read.parquet(self._marker(version)).collect()
            tables = {r["name"]: (r["schema"], r["held_by"]) for r in rows}
            self._known[version] = max((r["n_buckets"] for r in rows), default=None), tables
        return self._known[version]

    def layout(self, version: int | None) -> Layout:
        """The bucketed tables of a committed version; none if it is None."""
        return {} if version is None else self._committed_layout(version)[1]

    def bucket_of(self, key: str, base: int | None) -> Column:
        """The bucket of a row by its key, for a version that goes on from version ``base``."""
        stored = None if base is None else self._committed_layout(base)[0]
        self._n_buckets = stored or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return F.pmod(F.hash(key), F.lit(self._n_buckets))

    def _read_held(self, name: str, schema: str, held_by: dict[int, int]) -> DataFrame:
        kind = StructType.fromJson(json.loads(schema))
        paths = [self._bucket_dir(name, v, b) for b, v in sorted(held_by.items())]
        return self.spark.read.schema(kind).parquet(*paths) if paths else self.spark.createDataFrame([], kind)

    def read_buckets(self, name: str, version: int, buckets: list[int] | None = None) -> DataFrame:
        """A bucketed table of a committed version, or only some of its buckets."""
        schema, held_by = self.layout(version)[name]
        wanted = held_by if buckets is None else {b: held_by[b] for b in buckets if b in held_by}
        return self._read_held(name, schema, wanted)

    def write_buckets(
        self, name: str, df: DataFrame, bucket: Column, version: int, base: int | None, touched: list[int]
    ) -> DataFrame:
        """Replace the ``touched`` buckets of a table by ``df``, whose rows all lie in them; read them back.

        The other buckets stay where version ``base`` has them.
        """
        df.withColumn(BUCKET, bucket).write.mode("overwrite").partitionBy(BUCKET).parquet(self._table_dir(name, version))
        names = self._children(self._table_dir(name, version))
        new = {int(n.partition("=")[2]): version for n in names if n.startswith(f"{BUCKET}=")}
        self._written |= {(version, self._bucket_dir(name, version, b)) for b in new}
        schema = df.schema.json()
        _, kept = self.layout(base).get(name, (schema, {}))
        self._layout[name] = schema, {b: v for b, v in kept.items() if b not in touched} | new
        return self._read_held(name, schema, new)

    def commit(self, version: int) -> None:
        """Mark ``version`` complete, then drop files this process wrote that no replay needs.

        The newest version below ``version`` is kept: if the stream stops before it
        records the batch as done, the batch is replayed from that version.
        """
        rows = [(name, schema, self._n_buckets, held_by) for name, (schema, held_by) in self._layout.items()]
        marker = self.spark.createDataFrame(
            rows, "name string, schema string, n_buckets int, held_by map<int,bigint>"
        )
        marker.coalesce(1).write.mode("overwrite").parquet(self._marker(version))
        self._written.add((version, self._marker(version)))
        self._known[version] = self._n_buckets, dict(self._layout)
        base = self.latest(before=version)
        if base is None:
            return
        needed = {
            self._bucket_dir(name, v, b)
            for layout in (self._layout, self.layout(base))
            for name, (_, held_by) in layout.items()
            for b, v in held_by.items()
        }
        for old, path in sorted(self._written):
            if old < base and path not in needed:
                fs, p = _fs(self.spark, path)
                fs.delete(p, True)
                self._written.discard((old, path))
                self._known.pop(old, None)
