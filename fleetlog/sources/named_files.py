"""A sink for files that need explicit names, such as web pages. Spark's writers generate names."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from fleetlog.sources import storage
from fleetlog.sources.shipping import ship_package


def write_named_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` bytes under ``root``, once for every relative path in ``paths``.

    Executors write their own rows through ``pyarrow.fs``. A file is moved into place only when it
    is complete, so readers never see partial files and task retries are safe.
    """
    ship_package(files.sparkSession)
    uri = storage.resolve_task_uri(files.sparkSession, root)

    def write_batches(batches):
        file_system, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for paths, content in zip(
                batch["paths"].to_pylist(), batch["content"], strict=True
            ):
                for path in paths:
                    with whole_file(file_system, f"{base_path}/{path}") as stream:
                        stream.write(content.as_buffer())
            yield batch.select(["paths"])

    written_df = files.select("paths", "content").mapInArrow(
        write_batches, "paths ARRAY<STRING>"
    )
    written_df.write.format("noop").mode("append").save()


@contextmanager
def whole_file(file_system: FileSystem, path: str) -> Iterator[NativeFile]:
    """Yield an output stream whose contents are published atomically to ``path`` on success."""
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, path)
