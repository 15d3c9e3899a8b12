"""Distribute this package to the executors, so it only needs to be installed on the driver."""

import io
import os
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from fleetlog.sources import scratch, storage

_PACKAGE = Path(__file__).resolve().parents[1]
_lock = threading.Lock()
_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers. Runs only once per Spark application."""
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts:
            return
        # If the package isn't a directory, it was loaded from an archive that executors also have.
        archive_path = (
            _ship_archive(spark) if _PACKAGE.is_dir() else str(_PACKAGE.parent)
        )
        # The process that plans Python streaming sources runs on the driver host but doesn't
        # receive shipped files, so add the archive to its PYTHONPATH.
        paths = filter(None, [sc.environment.get("PYTHONPATH"), archive_path])
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
        _shipped_contexts.add(sc)


def _ship_archive(spark: SparkSession) -> str:
    """Zip the package, ship it to the executors and return the path of the driver's local copy."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    location = f"{scratch.new_scratch_path(spark)}.zip"
    storage.write_bytes(spark, location, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualified_uri(spark, location))
    return SparkFiles.get(location.rpartition("/")[2])
