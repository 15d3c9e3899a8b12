"""Atomic commits of write-once directories."""

import uuid
from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from fleetlog.sources import storage


class CommitLog:
    """A commit log of named datasets under one root directory.

    Each attempt writes to a new directory and then creates a marker in ``_commits``. Readers find
    data through the markers, so they never see partial output from a failed attempt. Nothing is
    renamed, overwritten or deleted, so it is also safe on object stores. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def entries(self) -> dict[str, str]:
        """Return a mapping of commit name to directory, sorted by name."""
        markers = storage.list_names(self._spark, f"{self._root}/_commits")
        commit_dirs = {
            unquote(m.rpartition(".")[0]): f"{self._root}/{m}" for m in markers
        }
        return dict(sorted(commit_dirs.items()))

    def newest(self) -> str | None:
        """Return the directory of the commit whose name sorts last, or None if the log is empty."""
        return next(reversed(self.entries().values()), None)

    def commit(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Return the directory for ``name``, writing and committing it first if uncommitted."""
        return self.entries().get(name) or self._write(name, write_fn)

    def commit_next(
        self,
        write_fn: Callable[[str], None],
        label: str = "data",
        serial: int | None = None,
    ) -> str:
        """Commit under the name ``<serial>-<label>`` and return the directory.

        ``serial`` is the number of existing entries. Pass it if known to avoid a directory listing.
        """
        serial = len(self.entries()) if serial is None else serial
        return self._write(f"{serial:010d}-{label}", write_fn)

    def _write(self, name: str, write_fn: Callable[[str], None]) -> str:
        attempt_id = f"{quote(name, safe='')}.{uuid.uuid4().hex[:12]}"
        write_fn(f"{self._root}/{attempt_id}")
        storage.make_marker(self._spark, f"{self._root}/_commits/{attempt_id}")
        return f"{self._root}/{attempt_id}"
