"""Tests for file ingestion, export, the warehouse and the catalog. Malformed files are synthetic."""

import ast
import csv
import io
import itertools
import json
import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from phoneshelf.plans import storage
from phoneshelf.plans.storage import export
from phoneshelf.schema import RECORD_FIELDS
from phoneshelf.sources.tables import read_table
from tests.support import (
    assert_matches_reference_sql,
    run_reference_sql,
    read_table_rows,
)

SPECIAL_CHARS = [
    '"',
    ",",
    "\\",
    "\r\n",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "'",
    "é",
    "🔥",
    "\ufeff",
    "a",
]


def make_edge_case_text(rng):
    return "".join(rng.choices(SPECIAL_CHARS, k=rng.randrange(6)))


def to_csv_bytes(rows, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def make_file_rows(header, records):
    csv_bytes = to_csv_bytes([header, *records])
    contents = [
        b"\xef\xbb\xbf" + csv_bytes,
        csv_bytes.rstrip(b"\r\n"),
        b"\xef\xbb\xbf"
        + to_csv_bytes([header, *records], quoting=csv.QUOTE_ALL, lineterminator="\n"),
        to_csv_bytes([header]),
        b"",
        None,
    ]
    return [
        {"file_id": n, "file_path": "f", "content": content}
        for n, content in enumerate(contents)
    ]


def make_edge_case_crawl_files():
    rng = random.Random(6)
    literals = ["", "[]", "[['cut", "['flat']", repr([["a\xa0'", None, '"\\'], []])]
    records = [[make_edge_case_text(rng) for _ in range(8)] for _ in range(300)]
    for record in records:
        record[2] = rng.choice(literals)
    records += [
        records[0][:7],
        records[0] + [""],
        [],
        [""] * 8,
        ["x" * 300_000, *[""] * 7],
    ]
    return make_file_rows(RECORD_FIELDS.values(), records)


def make_crawl_record(fields):
    values = [field or None for field in fields]
    if values[2] is not None:
        values[2] = ast.literal_eval(values[2])
        if not all(isinstance(variant, list) for variant in values[2]):
            raise ValueError(fields[2])
    return dict(zip(RECORD_FIELDS, values, strict=True))


def read_with_reference_parser(data_dir, table, parse_record):
    """Return the valid CSV records with their file IDs, and the file ID of each rejected record."""
    csv.field_size_limit(1 << 30)
    valid_records, rejected_file_ids = [], []
    for file in read_table_rows(data_dir, table):
        buffer = io.StringIO((file["content"] or b"").decode("utf-8-sig"), newline="")
        for fields in filter(None, list(csv.reader(buffer))[1:]):
            try:
                valid_records.append(
                    {"file_id": file["file_id"], **parse_record(fields)}
                )
            except (ValueError, SyntaxError, LookupError):
                rejected_file_ids.append((file["file_id"],))
    return valid_records, rejected_file_ids


def test_export_overwrites_previous_export(spark, data_dir, small_dir, tmp_path):
    storage.export_listings_to_store(spark, data_dir, tmp_path / "new" / "store")
    result_df = storage.export_listings_to_store(
        spark, small_dir, tmp_path / "new" / "store"
    )
    assert_matches_reference_sql(result_df, small_dir, "export_listings_to_store")
    assert list((tmp_path / "new" / "store" / "raw").rglob("*.csv"))


def test_export_raises_on_missing_input_or_verification_mismatch(
    spark, tmp_path, monkeypatch
):
    with pytest.raises(AnalysisException):
        storage.export_listings_to_store(spark, str(tmp_path / "missing"), tmp_path)
    monkeypatch.setattr(export, "read_csv", lambda *_: spark.range(1, 6))
    with pytest.raises(export.ExportMismatchError):
        export.export_and_verify(spark.range(5), str(tmp_path / "altered"))
