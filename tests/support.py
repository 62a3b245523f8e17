"""Test helpers for building input tables and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from phoneshelf import statements
from phoneshelf.schema import RECORD_FIELDS, SPEC_LABELS, TABLES

START = datetime(2025, 6, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def timestamp_at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def append_rows(data_dir: Path, table: str, rows: list[dict]) -> str:
    """Append rows to a table in ``data_dir`` as a new Parquet file; missing columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    part_path = path / f"part-{len(list(path.iterdir()))}.parquet"
    temp_path = path / ".incomplete"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(part_path)
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def make_payload(spec_sheet: dict | None = None, **overrides) -> bytes:
    """Build a synthetic phone's JSON payload, with optional spec entries and field overrides."""
    specs = {
        SPEC_LABELS.get(name, name): text for name, text in (spec_sheet or {}).items()
    }
    record = {
        "ten": "Điện thoại Acme One",
        "loai_dien_thoai": "Acme",
        "variants": [["Đen", "4-64GB", "1.000.000 ₫", "1.200.000 ₫"]],
        "thoi_gian_bao_hanh": "12 tháng",
        "thong_so_ky_thuat": json.dumps(specs, ensure_ascii=False),
        "danh_gia": "4.5/5",
        "so_luong_binh_luan": "7",
        "duong_dan": "https://shop.example/one",
    } | overrides
    return json.dumps(
        {RECORD_FIELDS[name]: value for name, value in record.items()}
    ).encode()


def make_message(
    offset: int, payload: bytes | None, hours: float = 0, key: bytes | None = None
) -> dict:
    return {
        "msg_offset": offset,
        "sent_at": timestamp_at(hours),
        "msg_key": key,
        "payload": payload,
    }


def make_listing(row_id: int, **values) -> dict:
    """Build a listing archive row from ``values``, with defaults only for non-nullable columns."""
    defaults = {
        "he_dieu_hanh": "Khác",
        "la_dien_thoai_cu": False,
        "thoi_gian_bao_hanh": 0,
    }
    return {"row_id": row_id, **defaults, **values}


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete a stream's latest checkpoint commit to simulate a crash after writing that batch."""
    commits = [
        path for path in checkpoint_dir.glob("*/commits/*") if path.name.isdigit()
    ]
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def collect_rows(df) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    return run_duckdb_query(data_dir, statements.build_sql(query_name)).to_pylist()


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_reference_sql(df, data_dir: str, query_name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named reference query."""
    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, statements.build_sql(query_name))
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )
