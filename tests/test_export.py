"""Tests for compressed log exports and their manifest. Files are corrupted deliberately."""

import gzip
from pathlib import Path

import pytest

from fleetlog.plans.export import export_logs, verify_export
from fleetlog.queries import upkeep, upkeep_sql
from fleetlog.sources.log_files import FILE_ORDER, read_logs
from tests.support import assert_matches_sql, at, event, make_df


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_exported_files_match_sql_and_share_root_directory(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exported_df = upkeep.export_compressed_logs(spark, data_dir)
    rows = assert_matches_sql(
        exported_df.drop("path"), upkeep_sql.EXPORTED_FILES, data_dir
    )
    paths = {Path(row.path).resolve() for row in exported_df.collect()}
    assert len(paths) == len(rows) and len({path.parents[1] for path in paths}) <= 1
    assert all(path.suffix == ".gz" and path.is_file() for path in paths)


def test_large_export_uses_multiple_gzip_members_and_verify_reports_corruption(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    h1_events = [
        event(at(seconds=-(n // 2) + 999), raw_line=f"line\r\n{n}") for n in range(1000)
    ]
    events_df = make_df(spark, [*h1_events, event(host="h2")]).repartition(3)
    for _ in range(2):
        export_logs(events_df, str(tmp_path))
    h1_file, h2_file = sorted(tmp_path.glob("h*/*"))
    lines = read_logs(spark, [str(h1_file)]).orderBy(*FILE_ORDER).collect()
    assert [row.line for row in lines] == [
        f"line  {n ^ 1}" for n in reversed(range(1000))
    ]
    assert h1_file.read_bytes().count(b"\x1f\x8b\x08") >= 10

    h1_file.write_bytes(h1_file.read_bytes()[:-5])
    with pytest.raises(ValueError, match="1 files .*/h1/2024-03-09.log.gz"):
        verify_export(spark, str(tmp_path))
    h1_file.unlink()
    h2_file.write_bytes(gzip.compress(b"another line\n"))
    with pytest.raises(ValueError, match="2 files"):
        verify_export(spark, str(tmp_path))
