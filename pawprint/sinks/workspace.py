"""Where a job keeps what it writes.

A workspace is a folder on the cluster's shared file system, under the session's
checkpoint folder (``spark.checkpoint.dir``). Tables in it are written by Spark and
never modified in place:

* staged batches: ``stage/<table>/batch_id=<n>/`` (one folder per batch, rewritten whole
  on a replay, so a batch is never staged twice);
* snapshots: ``snapshots/<table>/v=<n>/write=<k>/``; a snapshot counts once Spark has
  committed it (its ``_SUCCESS`` marker exists). Writing a version again adds a folder, so
  whoever reads an earlier one is not disturbed, and a crash loses nothing committed;
* keyed tables in buckets (see ``sinks.buckets``), whose snapshots name the buckets' folders;
* quarantines, audits and reports beside them.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"

# Session setting that points every job's workspace at another root folder.
WORKSPACE_SETTING = "pawprint.workspace.dir"

# Version of the workspace layout; part of every workspace path, so state written in an
# older layout is never resumed by code that expects a newer one.
LAYOUT = "layout-5"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` is used when set. Only when the session has none (a local
    session in a test, say) is a fresh local folder made and registered.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="pawprint-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


class Workspace:
    """Folder layout and commit checks for one job's outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, source: str) -> Workspace:
        """The workspace of ``job`` over the input at ``source``.

        The root is the session setting ``pawprint.workspace.dir`` when present, else the
        checkpoint folder; the layout version follows. The same input maps to the same
        folder, so a rerun finds what an interrupted run left: staged batches are
        rewritten, not repeated, and streams resume from their checkpoints.
        """
        name = source if "://" in source else os.path.abspath(source)
        tag = hashlib.sha1(name.encode()).hexdigest()[:12]
        root = spark.conf.get(WORKSPACE_SETTING, None) or f"{checkpoint_root(spark)}/pawprint"
        return cls(spark, f"{root.rstrip('/')}/{LAYOUT}/{job}/{tag}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- file system ---------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def committed(self, path: str) -> bool:
        return self.exists(f"{path}/{SUCCESS}")

    def numbered(self, base: str, prefix: str) -> list[int]:
        """The numbers of the folders ``<prefix>=<n>`` in a folder, ascending."""
        p, fs = self._fs(base)
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
        return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith(f"{prefix}="))

    def _writes(self, table: str, version: int) -> list[int]:
        return self.numbered(self.path("snapshots", table, f"v={version}"), "write")

    def _committed_path(self, table: str, version: int) -> str | None:
        """The newest committed write of a version."""
        paths = [self.path("snapshots", table, f"v={version}", f"write={k}") for k in self._writes(table, version)]
        return next((p for p in reversed(paths) if self.committed(p)), None)

    def versions(self, table: str) -> list[int]:
        """Committed version numbers of ``table``, ascending."""
        return [v for v in self.numbered(self.path("snapshots", table), "v") if self._committed_path(table, v)]

    def latest_version(self, table: str, below: int | None = None) -> int | None:
        vs = [v for v in self.numbered(self.path("snapshots", table), "v") if below is None or v < below]
        return next((v for v in reversed(vs) if self._committed_path(table, v)), None)

    def new_snapshot_path(self, table: str, version: int) -> str:
        return self.path("snapshots", table, f"v={version}", f"write={max(self._writes(table, version), default=0) + 1}")

    def read_snapshot(self, table: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self._committed_path(table, version))
