"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

What is written there outlives any executor, so a lost machine never restarts a long job.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetlog.session import switched_on
from fleetlog.sources import storage

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if root is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            root = tempfile.mkdtemp(prefix="fleetlog-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory, for results that outlive the call."""
    return f"{_get_scratch_root(spark)}/fleetlog-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Best for small results and loops."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    Unlike a checkpoint, the copy supports column pruning and has accurate size statistics, which
    Spark uses to decide whether to broadcast it.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession))


class Workspace:
    """Context manager that tracks a job's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*(table for table, _ in self._tables))

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for the lifetime of the workspace. See ``materialize``."""
        table_dir = new_scratch_path(rows.sparkSession)
        table = _write_and_read_back(rows, table_dir)
        self._tables.append((table, table_dir))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete saved ``tables`` that are no longer needed. Untracked DataFrames are ignored."""
        released_ids = {id(table) for table in tables}
        for table, table_dir in self._tables:
            if id(table) in released_ids:
                file_system, path = storage.resolve(table.sparkSession, table_dir)
                file_system.delete(path, True)
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in released_ids
        ]


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the ``with`` block exits."""
    with Workspace() as workspace:
        yield workspace.save(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Already cached input stays cached."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    # Upstream shuffle files aren't reused after the write, so Spark can delete them immediately.
    with switched_on(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"):
        rows.write.parquet(folder)
    return storage.read_parquet(spark, [folder], rows.schema)
