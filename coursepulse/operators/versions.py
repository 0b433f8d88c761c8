"""State kept as write-once folders that a commit marker makes visible.

``VersionedFolders`` holds one folder per version.  ``BucketStore`` splits keyed tables
into buckets, so that a batch reads and rewrites only the buckets its keys fall into; the
others stay where earlier versions wrote them.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedFolders:
    """Write-once version folders made visible by commit markers."""

    _MARKER = re.compile(r"^_commit_(\d+)__(.+)$")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        """Names of the files and folders in ``folder``; none if it doesn't exist."""
        path = self._Path(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def committed(self) -> list[tuple[int, str]]:
        found = [self._MARKER.match(name) for name in self.names(self.path)]
        return sorted((int(m.group(1)), f"{self.path}/{m.group(2)}") for m in found if m)

    def has(self, version: int) -> bool:
        return bool(self._fs.globStatus(self._Path(f"{self.path}/_commit_{version:012d}__*")))

    def begin(self, version: int) -> str:
        return f"{self.path}/v{version:012d}-{uuid.uuid4().hex[:12]}"

    def commit(self, version: int, folder: str) -> None:
        """Create the empty marker whose name holds the folder, so that no marker can be half-written."""
        marker = self._Path(f"{self.path}/_commit_{version:012d}__{folder.rsplit('/', 1)[-1]}")
        self._fs.create(marker, False).close()


class BucketStore:
    """Tables split into buckets by a hash of the columns ``split_by``, changed one version at a time by one writer.

    Every version has an index that names, for each table and bucket, the folders with its
    rows.  A version that was never committed, because its writer died, is never read.  ``buckets`` counts for a new
    store; an existing one keeps its own number.
    """

    #: Folders of one bucket from which they are merged into one.
    MOST_FOLDERS = 16

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, str], split_by: list[str], buckets: int = 64):
        self.spark, self.tables, self.split_by, self._buckets = spark, tables, split_by, buckets
        self.versions = VersionedFolders(spark, path)

    def index(self) -> dict:
        """``buckets``, their number, and ``folders``: for each table, the folders of each bucket, by its number as text."""
        committed = self.versions.committed()
        if committed:
            return json.loads(self.spark.read.text(f"{committed[-1][1]}/index", wholetext=True).first()[0])
        return {"buckets": self._buckets, "folders": {name: {} for name in self.tables}}

    def placed(self, rows: DataFrame, index: dict) -> DataFrame:
        """Add ``bucket``, the number of each row's bucket."""
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.split_by), F.lit(index["buckets"])).cast("int"))

    def read(self, name: str, buckets: list[int] | None = None, index: dict | None = None) -> DataFrame:
        """The rows of a table, or only those in the given buckets; no other bucket's files are opened."""
        parts = (index or self.index())["folders"][name]
        chosen = parts if buckets is None else [str(b) for b in buckets if str(b) in parts]
        folders = [f"{self.versions.path}/{folder}" for b in chosen for folder in parts[b]]
        return self.spark.read.schema(self.tables[name]).parquet(*folders) if folders else self.spark.createDataFrame([], self.tables[name])

    def begin(self, version: int) -> Change:
        return Change(self, version)


class Change:
    """The next version of a store while it is written.  Nothing shows before ``commit``."""

    def __init__(self, store: BucketStore, version: int):
        self.store, self.version, self.index = store, version, store.index()
        self.folder = store.versions.begin(version)

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """A table as it stands with this change."""
        return self.store.read(name, buckets, self.index)

    def _write(self, name: str, rows: DataFrame) -> dict[int, str]:
        """Write rows that have ``bucket`` and return the new folder of each bucket among them."""
        target = f"{self.folder}/{name}-{uuid.uuid4().hex[:6]}"
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(target)
        inside = target[len(self.store.versions.path) + 1 :]
        return {int(n.removeprefix("bucket=")): f"{inside}/{n}" for n in self.store.versions.names(target) if n.startswith("bucket=")}

    def replace(self, name: str, rows: DataFrame, buckets: list[int]) -> None:
        """Let ``rows``, which have ``bucket``, be all that the given buckets hold."""
        written, parts = self._write(name, rows), self.index["folders"][name]
        for bucket in buckets:
            parts.pop(str(bucket), None)
        parts.update({str(bucket): [folder] for bucket, folder in written.items()})

    def append(self, name: str, rows: DataFrame) -> list[int]:
        """Add ``rows``, which have ``bucket``, to their buckets, and return these."""
        written, parts = self._write(name, rows), self.index["folders"][name]
        for bucket, folder in written.items():
            parts.setdefault(str(bucket), []).append(folder)
        crowded = [b for b in written if len(parts[str(b)]) > self.store.MOST_FOLDERS]
        if crowded:
            self.replace(name, self.store.placed(self.read(name, crowded), self.index), crowded)
        return sorted(written)

    def commit(self) -> None:
        text = self.store.spark.createDataFrame([(json.dumps(self.index),)], "value string")
        text.coalesce(1).write.text(f"{self.folder}/index")
        self.store.versions.commit(self.version, self.folder)
