"""Tests for reading log files. All malformed bytes are synthetic."""

import bz2
import gzip
import lzma
from functools import partial
from random import Random

import pyarrow as pa
import pytest

from fleetlog.sources import log_files
from fleetlog.sources.log_files import FILE_ORDER, LogFiles, read_logs, unpack_archives
from fleetlog.sources.tables import read_table
from fleetlog.sources.task_files import read_lines
from tests.awkward import FILE_NAMES
from tests.brute_force import split_lines
from tests.support import to_multiset, physical_plan, read_rows, write_log


def read_lines_with_source(spark, *paths):
    return to_multiset(
        read_logs(spark, [str(path) for path in paths]).select("source_file", "line")
    )


def test_file_decoding_and_line_splitting_match_reference(spark, awkward, tmp_path):
    expected = []
    for index, archive in enumerate(read_rows(awkward, "log_archives")):
        (tmp_path / f"log{index}").write_bytes(archive["content"] or b"")
        expected += [(f"log{index}", line) for line in split_lines(archive["content"])]
    assert read_lines_with_source(spark, tmp_path) == to_multiset(expected)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_archive_decoding_and_line_splitting_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = unpack_archives(read_table(spark, data_dir, "log_archives"))
    assert to_multiset(
        lines.select("archive_id", "source_file", "position", "line")
    ) == to_multiset(
        (archive["archive_id"], archive["path"].rpartition("/")[2], position, line)
        for archive in read_rows(data_dir, "log_archives")
        for position, line in enumerate(split_lines(archive["content"]))
    )


def test_missing_path_is_skipped_with_warning(spark, tmp_path, caplog):
    existing_path = write_log(tmp_path / "syslog", "a")
    assert read_lines_with_source(
        spark, tmp_path / "gone", existing_path
    ) == to_multiset([("syslog", "a")])
    assert str(tmp_path / "gone") in caplog.text
    assert not read_lines_with_source(spark, tmp_path / "gone", tmp_path / "none*")


@pytest.mark.parametrize("paths", [[], "one/path"])
def test_requires_non_empty_list_of_paths(spark, paths):
    with pytest.raises(ValueError, match="at least one log path"):
        read_logs(spark, paths)


def test_supports_globs_and_literal_paths_with_glob_characters(spark, tmp_path):
    literal_path = write_log(tmp_path / "a[1].log", "x")
    write_log(tmp_path / "a1.log", "y")
    assert read_lines_with_source(spark, literal_path) == to_multiset(
        [("a[1].log", "x")]
    )
    assert read_lines_with_source(spark, tmp_path / "a?.log") == to_multiset(
        [("a1.log", "y")]
    )


def test_compressed_files_are_decompressed(spark, tmp_path):
    compressors = {"gz": gzip.compress, "bz2": bz2.compress, "xz": lzma.compress}
    compressors["zst"] = partial(pa.compress, codec="zstd", asbytes=True)
    for suffix, compress in compressors.items():
        (tmp_path / f"syslog.2.{suffix}").write_bytes(compress(b"a\n"))
    assert read_lines_with_source(spark, tmp_path) == to_multiset(
        (f"syslog.2.{suffix}", "a") for suffix in compressors
    )


def test_detects_codec_from_magic_bytes_and_uses_no_python_udfs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(log_files, "_MOUNTS_PER_TABLE", 7)
    zstd = partial(pa.compress, codec="zstd", asbytes=True)
    compressors = {
        "plain": bytes,
        "gzip": gzip.compress,
        "bzip2": bz2.compress,
        "zstd": zstd,
    }
    names = [
        "log",
        "log.gz",
        "log.GZ",
        "log.bz2",
        "log.xz",
        "log.zst",
        "_log.gz",
        ".a [b]%41",
    ]
    for codec, compress in compressors.items():
        (tmp_path / codec).mkdir()
        for name in names:
            (tmp_path / codec / name).write_bytes(
                compress(f"\ufeff{codec}\r\n".encode()) + compress(b"end")
            )
    lines = read_logs(spark, [str(tmp_path)])
    assert not any(node in physical_plan(lines) for node in ("Python", "InArrow"))
    assert to_multiset(lines.select("source_file", "line")) == to_multiset(
        (name, line)
        for codec in compressors
        for name in names
        for line in (codec, "end")
    )


@pytest.mark.parametrize("name", ["syslog.bz2", "_syslog"])
def test_bzip2_file_is_split_across_tasks(spark, tmp_path, configure, name):
    configure("spark.sql.files.maxPartitionBytes", 60_000)
    lines = [Random(seed).randbytes(30).hex() for seed in range(8000)]
    (tmp_path / name).write_bytes(
        bz2.compress("\n".join(lines).encode(), compresslevel=1)
    )
    rows = read_logs(spark, [str(tmp_path)]).orderBy(*FILE_ORDER).collect()
    assert [row.line for row in rows] == lines and len(
        {row.block_start for row in rows}
    ) > 2


def test_hidden_files_are_discovered_on_non_local_filesystems(spark, tmp_path):
    mount_key = f"fs.viewfs.mounttable.store.link./{tmp_path.name}"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    root = f"viewfs://store/{tmp_path.name}"
    names = ["syslog", "_app.log", "_a b/.c/auth%41.log"]
    for name in names:
        write_log(tmp_path / name, name)
    (tmp_path / ".old").write_bytes(gzip.compress(b".old"))
    expected = to_multiset((name.rpartition("/")[2], name) for name in [*names, ".old"])
    assert read_lines_with_source(spark, root) == expected
    assert read_lines_with_source(spark, f"{root}/_app.log") == to_multiset(
        [("_app.log", "_app.log")]
    )

    (tmp_path / "old.xz").write_bytes(lzma.compress(b"a"))
    with pytest.raises(ValueError, match="old.xz"):
        read_logs(spark, [root])


def test_files_deleted_after_listing_are_skipped(spark, tmp_path):
    for name in ("_a", "_b", "c", "d", "plain.gz"):
        write_log(tmp_path / name, name)
    files = LogFiles(spark, [str(tmp_path)])
    for name in ("_a", "c"):
        (tmp_path / name).unlink()
    assert sorted(row.line for row in files.lines().collect()) == [
        "_b",
        "d",
        "plain.gz",
    ]


def test_every_file_is_read_once_with_its_original_name(spark, tmp_path):
    names = [
        *FILE_NAMES,
        "hexname-41",
        ".hid.log",
        "app-03:00.log",
        "_a=b",
        "_metadata",
    ]
    subdirs = [
        "_spool",
        ".cache/deep",
        "a/_b",
        "_day=1",
        "_metadata_x",
        "03:00",
        "a b%41",
    ]
    names += [f"{subdir}/auth.log" for subdir in subdirs]
    paths = [write_log(tmp_path / "_root" / name, name) for name in names]
    (tmp_path / "_root" / ".gone.crc").write_bytes(b"a checksum that Hadoop left")
    expected = to_multiset((name.rpartition("/")[2], name) for name in names)
    assert read_lines_with_source(spark, tmp_path / "_root") == expected
    assert (
        read_lines_with_source(spark, tmp_path / "_r*" / "{*[!c],.cache}") == expected
    )
    assert read_lines_with_source(spark, *paths) == expected


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines = [f"line {index}" for index in range(1000)]
    lines_df = read_logs(spark, [write_log(tmp_path / "syslog", *lines)])
    assert lines_df.select("block_start").distinct().count() > 5
    assert [row.line for row in lines_df.orderBy(*FILE_ORDER).collect()] == lines
