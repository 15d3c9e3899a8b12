"""Helpers for building test data and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlog.sources.schemas import SCHEMAS

START = datetime(2024, 3, 9)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``START``, e.g. ``at(hours=2)``."""
    return START + timedelta(**offset)


def event(ts: datetime = START, **fields) -> dict:
    """Build an event row without an id, using defaults for unspecified fields."""
    row = {
        "ts": ts,
        "host": "h1",
        "process": "app",
        "pid": None,
        "message": "hello",
        "severity": "INFO",
        "event_type": "general",
        "source_file": "syslog",
        "ingested_at": ts,
    } | fields
    raw_line = f"{ts:%b %d %H:%M:%S} {row['host']} {row['process']}: {row['message']}"
    return {"raw_line": raw_line} | row


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Event ids default to the row number."""
    rows_with_ids = [{"id": row_id} | row for row_id, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(
        rows_with_ids, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "log_events"
) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_log_line_rows(
    *lines: str | None, file_id: int = 1, source_file: str = "syslog"
) -> list[dict]:
    """Build the ``log_lines`` rows for a single file."""
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "source_file": source_file,
            "line": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_log(path: Path, *lines: str) -> str:
    """Write a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_event_file(folder: Path, rows: Iterable[dict]) -> None:
    """Write events to a new Parquet file in a streaming source directory."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table("log_events", rows), folder / f"{uuid.uuid4().hex}.parquet"
    )


def uncommit_last_batch(checkpoint: Path) -> None:
    """Delete the latest commit so its batch is replayed, simulating a crash after the sink write."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def unreadable(table_location: str, dates: str = "*") -> Iterator[None]:
    """Temporarily corrupt the event files in the partitions matching the ``dates`` glob."""
    files = Path(table_location).rglob(f"event_date={dates}/*/*.parquet")
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"made up, so that opening the file would fail")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def comparable(value):
    """Convert a value to a hashable form, rounding floats to ten significant digits."""
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(
    df: DataFrame,
    sql: str,
    folder: str,
    ordered: bool = False,
    tables: Iterable[str] = SCHEMAS,
) -> list:
    """Assert that ``df`` matches the DuckDB result over the same tables, and return its rows."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.read_parquet(f"{folder}/{name}.parquet").create(name)
        relation = conn.sql(sql)
        columns = relation.columns
        expected = relation.fetchall()
    actual = df.collect()
    assert df.columns == columns, f"{df.columns} should be {columns}"
    missing = to_multiset(expected) - to_multiset(actual)
    extra = to_multiset(actual) - to_multiset(expected)
    assert (
        not missing and not extra
    ), f"missing {list(missing)[:3]}, extra {list(extra)[:3]}"
    assert not ordered or comparable(actual) == comparable(
        expected
    ), "rows are out of order"
    return actual


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
