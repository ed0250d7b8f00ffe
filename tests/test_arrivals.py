"""Files that arrive damaged are noted once, and the others reach Silver and Gold whole."""

from __future__ import annotations

import io

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridecell.operators.silver import to_silver
from ridecell.plans.arrivals import quarantine_corrupt_file
from ridecell.plans.batch_job import StorePaths
from ridecell.sources.silver_store import read_silver
from ridecell.streaming.arrivals import apply_arrivals, arriving_files, check_files, read_trips, read_verdicts
from tests.oracle import rows_of_spark


def plain_rows(content):
    """Rows of a file by reading every column with another library, or None."""
    try:
        table = pq.ParquetFile(io.BytesIO(content)).read()
    except Exception:
        return None
    return table.num_rows


@pytest.mark.parametrize("tables", ["tables_mid", "tables_odd"])
def test_every_file_gets_one_verdict(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = duckdb.sql(f"SELECT file_id, path, content FROM '{folder}/inbox_files.parquet'").fetchall()
    found = quarantine_corrupt_file(spark, folder).collect()
    expected = {file_id: (path, plain_rows(content or b"")) for file_id, path, content in rows}
    assert {row.file_id: (row.path, row.rows) for row in found} == expected and len(found) == len(rows)
    assert all(row.quarantined == (row.rows is None) == bool(row.error) for row in found)
    assert any(row.quarantined for row in found) and not all(row.quarantined for row in found)


def test_damage_in_an_unused_column_counts(spark, tables_small, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    trips = pq.read_table(f"{tables_small}/trip_records.parquet").slice(0, 300)
    # made-up damage: the pages of a column that Silver doesn't have are overwritten
    pq.write_table(trips, inbox / "a.parquet", use_dictionary=False)
    column = pq.ParquetFile(inbox / "a.parquet").metadata.row_group(0).column(trips.column_names.index("Total_Amt"))
    damaged = bytearray((inbox / "a.parquet").read_bytes())
    start = column.data_page_offset
    damaged[start : start + column.total_compressed_size] = b"\xff" * column.total_compressed_size
    (inbox / "a.parquet").write_bytes(damaged)
    pq.write_table(trips.slice(0, 100), inbox / "b.parquet")
    paths, log = StorePaths.under(str(tmp_path / "store")), str(tmp_path / "files")
    run = lambda: apply_arrivals(arriving_files(spark, str(inbox)), paths, log, str(tmp_path / "checkpoint")).awaitTermination()
    run()
    pq.write_table(trips.slice(100, 100), inbox / "c.parquet")
    run()
    run()
    found = {row.path[-9:]: (row.quarantined, row.rows) for row in read_verdicts(spark, log).collect()}
    assert found == {"a.parquet": (True, None), "b.parquet": (False, 100), "c.parquet": (False, 100)}
    raw = spark.read.parquet(str(inbox / "b.parquet"), str(inbox / "c.parquet"))
    assert rows_of_spark(read_silver(spark, paths.silver)) == rows_of_spark(to_silver(raw))


def test_empty_and_foreign_files(spark):
    text = io.BytesIO()
    pq.write_table(pa.table({"note": ["not a trip"]}), text)
    rows = [(1, "x", b""), (1, "x", None), (2, None, b"plain text"), (3, "y", text.getvalue())]
    files = spark.createDataFrame(rows, "file_id bigint, path string, content binary")
    assert [(row.quarantined, row.rows) for row in check_files(files).collect()] == [(True, None)] * 4
    assert check_files(files.limit(0)).count() == read_trips(files.limit(0)).count() == 0
