"""The streaming jobs survive stops, restarts and replayed batches.

Input tables are cut into several Parquet files that land one at a time; a run that stops
part way and restarts on the same checkpoint must end with the same tables as one
uninterrupted run, with no file lost or applied twice.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

import plain_model as M
from closeline.schemas import PAYLOADS
from closeline.session import configure
from closeline.streaming import ingest
from support import assert_same_rows, collect, data_dir, read_rows


def land(table: pa.Table, folder: str, names: list[str], pieces: list[pa.Table]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, piece in zip(names, pieces):
        pq.write_table(piece, os.path.join(folder, name))


def split(table: pa.Table, parts: int) -> list[pa.Table]:
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def test_incremental_ingest_restart(spark, tmp_path):
    configure(spark)
    source = data_dir("odd")
    payloads = pq.read_table(os.path.join(source, "payloads.parquet")).sort_by("modified_at")
    pieces = split(payloads, 5)
    names = [f"part-{i:02d}.parquet" for i in range(5)]
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "ingest")

    land(payloads, landing, names[:2], pieces[:2])
    ingest.run_incremental_ingest(spark, landing, out, max_files_per_trigger=1)
    land(payloads, landing, names[2:], pieces[2:])
    ingest.run_incremental_ingest(spark, landing, out, max_files_per_trigger=1)
    ingest.run_incremental_ingest(spark, landing, out, max_files_per_trigger=1)

    rows = read_rows(source, "payloads", ["relative_path", "filesize_bytes", "content", "modified_at"])
    files = M.scan(rows)
    assert_same_rows(collect(ingest.read_current_manifest(spark, out)), [f.manifest_row() for f in files], "manifest")
    newest = {}
    for f in files:
        if f.status == "has_data" and (f.ticker not in newest or (f.modified_at, f.path) > (newest[f.ticker].modified_at, newest[f.ticker].path)):
            newest[f.ticker] = f
    expected = [b for t, f in newest.items() for b in M.bars_of_file(f, t)]
    assert_same_rows(collect(ingest.read_current_bars(spark, out)), expected, "bars")


def test_newer_file_replaces_all_bars_even_when_empty(spark, tmp_path):
    configure(spark)
    full = b'[{"tradeDate":1733337000000,"close":1},{"tradeDate":1733423400000,"close":2}]'
    invalid_only = b'[{"close":3}]'
    rows1 = [("a/Y.N0000.json", dt.datetime(2025, 12, 20), len(full), bytearray(full))]
    rows2 = [("b/Y.N0000.json", dt.datetime(2025, 12, 21), len(invalid_only), bytearray(invalid_only))]
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    spark.createDataFrame(rows1, PAYLOADS).write.parquet(os.path.join(landing, "one"))
    ingest.run_incremental_ingest(spark, os.path.join(landing, "*"), out)
    assert len(collect(ingest.read_current_bars(spark, out))) == 2
    spark.createDataFrame(rows2, PAYLOADS).write.parquet(os.path.join(landing, "two"))
    ingest.run_incremental_ingest(spark, os.path.join(landing, "*"), out)
    assert collect(ingest.read_current_bars(spark, out)) == []


def test_a_path_that_lands_again_replaces_its_earlier_version(spark, tmp_path):
    configure(spark)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    bar = '{"tradeDate":%d,"close":1}'

    def download(folder, day, bars, copies=1):
        data = ("[" + ",".join(bar % (1733337000000 + i * 86_400_000) for i in range(bars)) + "]").encode()
        row = ("a/Y.N0000.json", day and dt.datetime(2025, 12, day), len(data), bytearray(data))
        spark.createDataFrame([row] * copies, PAYLOADS).write.parquet(os.path.join(landing, folder))

    def current():
        ingest.run_incremental_ingest(spark, os.path.join(landing, "*"), out)
        manifest = collect(ingest.read_current_manifest(spark, out))
        return len(collect(ingest.read_current_bars(spark, out))), len(manifest)

    download("undated", None, 4)
    assert current() == (4, 1)
    download("first", 20, 2)
    download("second", 21, 3, copies=2)
    assert current() == (3, 1)
    download("second-again", 21, 3)
    assert current() == (3, 1)
    download("late", 19, 5)
    assert current() == (3, 1)
