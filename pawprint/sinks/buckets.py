"""Keyed tables whose rows lie in buckets by their key, so that a small change rewrites little.

Each version is a snapshot of a small table that names the folder of every bucket. An update
writes only the buckets that hold a changed key, to new folders, and then commits a version
that takes the other buckets over as they are. Earlier versions stay readable; folders that no
version names, left by a crash, disturb nobody.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawprint.sinks.files import write_snapshot
from pawprint.sinks.workspace import Workspace

BUCKET = "key_bucket"


class BucketedTable:
    """The table ``name`` of a workspace; ``initial`` holds its rows before the first update.

    The first update fixes the number of buckets: ``spark.sql.shuffle.partitions``, which is
    sized for the data already.
    """

    def __init__(self, ws: Workspace, name: str, keys: Sequence[str], initial: DataFrame):
        self.ws, self.name, self.keys, self.initial = ws, name, tuple(keys), initial

    def _bucket(self, buckets: int) -> Column:
        keys = [F.col(k).cast(self.initial.schema[k].dataType) for k in self.keys]
        return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")

    def _folders(self, version: int) -> dict[int, str | None]:
        """The folder of each bucket, none for an empty one; one small row for each bucket."""
        return {row["bucket"]: row["folder"] for row in self.ws.read_snapshot(self.name, version).collect()}

    def _rows(self, folders: Iterable[str | None]) -> DataFrame:
        paths = [self.ws.path(folder) for folder in folders if folder]
        spark = self.ws.spark
        return spark.read.schema(self.initial.schema).parquet(*paths) if paths else spark.createDataFrame([], self.initial.schema)

    def read(self, version: int) -> DataFrame:
        return self._rows(self._folders(version).values())

    def current(self, below: int | None = None) -> DataFrame:
        """The latest version, or the latest one below ``below``; the initial rows if there is none."""
        version = self.ws.latest_version(self.name, below)
        return self.initial if version is None else self.read(version)

    def update(self, version: int, changed: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write ``version`` from the one before and return it.

        ``changed`` has the keys that may change. ``merge`` gets all rows of their buckets and returns
        what they become; it may add, replace or drop rows of these keys only.
        """
        before = self.ws.latest_version(self.name, below=version)
        if before is None:
            buckets = int(self.ws.spark.conf.get("spark.sql.shuffle.partitions"))
            folders: dict[int, str | None] = {}
            hit, rows = set(range(buckets)), self.initial
        else:
            folders = self._folders(before)
            buckets = len(folders)
            hit = {row[0] for row in changed.select(self._bucket(buckets)).distinct().collect()}
            rows = self._rows(folders[b] for b in hit)
        if hit:
            base = f"buckets/{self.name}/write={uuid.uuid4().hex}"
            merged = merge(rows).select(*self.initial.columns).withColumn(BUCKET, self._bucket(buckets))
            merged.repartition(len(hit), BUCKET).write.partitionBy(BUCKET).parquet(self.ws.path(base))
            written = set(self.ws.numbered(self.ws.path(base), BUCKET))
            folders |= {b: f"{base}/{BUCKET}={b}" if b in written else None for b in hit}
        manifest = self.ws.spark.createDataFrame(sorted(folders.items()), "bucket int, folder string")
        write_snapshot(manifest.coalesce(1), self.ws, self.name, version)
        return self._rows(folders.values())

    def rewritten(self, version: int) -> tuple[DataFrame, DataFrame]:
        """The buckets that ``version`` rewrote, as they were before (empty for the first version) and after."""
        last = self.ws.latest_version(self.name, below=version)
        before, after = {} if last is None else self._folders(last), self._folders(version)
        changed = [b for b in after if after[b] != before.get(b)]
        return self._rows(before.get(b) for b in changed), self._rows(after[b] for b in changed)
