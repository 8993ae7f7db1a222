"""Reading a dump folder of raw files, and bar CSVs bound by their headers.

The files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import plain_model as M
import pytest
from closeline.operators import profile as prof
from closeline.operators.panel import assemble_panel
from closeline.operators.staging import spread
from closeline.schemas import BARS, UNIVERSE
from closeline.session import configure
from closeline.sources import sinks
from closeline.sources.files import list_files, read_dump
from pyspark.sql import functions as F
from support import assert_same_rows, collect

RECORDS = b'[{"tradeDate":1733337000000,"close":1.5}]'


def make_dump(root: str) -> dict[str, bytes]:
    files = {
        "dl00/has_data/A.N0000.json": RECORDS,
        "dl00/has_data/B.N0000.json": b"",
        "dl00/retry/C.N0000.TXT": b"  ",
        "dl00/retry/D E+F.N0000.json": b"<pre>" + RECORDS + b"</pre>",
        "dl00/notes/readme.md": b"not a payload",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(data)
    return files


def test_dump_folder_reads_every_file_including_empty_ones(spark, tmp_path):
    configure(spark)
    root = str(tmp_path / "dump")
    files = make_dump(root)
    payloads = read_dump(spark, root)
    got = {r.relative_path: (r.filesize_bytes, bytes(r.content)) for r in payloads.collect()}
    assert got == {rel: (len(data), data) for rel, data in files.items()}
    manifest = collect(prof.build_manifest(payloads))
    expected = [f.manifest_row() for f in M.scan([(rel, len(d), d) for rel, d in files.items()])]
    assert_same_rows(manifest, expected, "dump manifest")
    assert {m[1]: m[2] for m in manifest}["dl00/has_data/B.N0000.json"] == "empty_file"


def test_listing_takes_folders_of_any_depth_and_no_hidden_names(spark, tmp_path):
    names = ["top.json", "a/b c/d%20e/deep+.json", "a/empty.txt", "x=1/_y=2/z.json", "_temporary/0.json", "a/.hidden", "a/_SUCCESS"]
    for size, name in enumerate(names):
        path = tmp_path / "some files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"x" * size)
    (tmp_path / "some files" / "no files").mkdir()
    root = str(tmp_path / "some files")
    found = {r.relative_path: r.filesize_bytes for r in list_files(spark, root).collect()}
    assert found == {name: size for size, name in enumerate(names[:4])}
    read = {r.relative_path: (r.filesize_bytes, r.modified_at is None) for r in read_dump(spark, root).collect()}
    assert read == {name: (size, False) for name, size in found.items()}
    assert list_files(spark, f"{root}/no files").isEmpty()


def test_unreadable_file_becomes_an_error_row(spark, tmp_path):
    configure(spark)
    files = make_dump(str(tmp_path / "dump"))
    name = next(rel for rel, data in files.items() if data and rel.endswith(".json"))
    folder, base = os.path.split(str(tmp_path / "dump" / name))
    # A checksum made up for the test, which the file's bytes don't match.
    with open(os.path.join(folder, f".{base}.crc"), "wb") as handle:
        handle.write(b"crc\0" + (512).to_bytes(4, "big") + b"\0\0\0\1" * (len(files[name]) // 512 + 1))
    root = str(tmp_path / "dump")
    got = {r.relative_path: (r.filesize_bytes, r.content and bytes(r.content)) for r in read_dump(spark, root, True).collect()}
    expected = {rel: (len(data), data) for rel, data in files.items()} | {name: (len(files[name]), None)}
    assert {rel: (size, data or None) for rel, (size, data) in got.items()} == {
        rel: (size, data or None) for rel, (size, data) in expected.items()}
    status = {m[1]: m[2] for m in collect(prof.build_manifest(read_dump(spark, root, True)))}
    assert status[name] == "error" and status["dl00/has_data/B.N0000.json"] == "empty_file"
    with pytest.raises(Exception, match="(?i)checksum"):
        read_dump(spark, root).collect()


def test_bar_csvs_bind_columns_by_header(spark, tmp_path):
    configure(spark)
    folder = tmp_path / "normalized"
    folder.mkdir()
    (folder / "AB.N0000.csv").write_text(
        "ticker,trade_date,open,high,low,close,turnover,share_volume,trade_volume\n"
        "AB.N0000,2024-12-04,1.0,,1.0,2.5,990000000.0,12,3\n"
    )
    (folder / "CD.X0000.csv").write_text("close,trade_date,ticker\n3.5,2024-12-05,other\n")
    got = collect(sinks.read_bars(spark, str(folder)))
    assert_same_rows(
        got,
        [
            ("AB.N0000", dt.date(2024, 12, 4), 1.0, None, 1.0, 2.5, 9.9e8, 12, 3),
            ("CD.X0000", dt.date(2024, 12, 5), None, None, None, 3.5, None, None, None),
        ],
        "by header",
    )


def test_a_panel_reads_only_the_folders_of_its_tickers(spark, tmp_path):
    configure(spark)
    out, day = str(tmp_path / "bars"), dt.date(2024, 12, 4)
    sinks.write_bars(spark.createDataFrame([(t, day, *[1.0] * 5, 1, 1) for t in "ABC"], BARS), out)
    sinks.write_universe(spark.createDataFrame([("B", "b", 1, day, day, "yes"), ("C", "c", 1, day, day, "no")], UNIVERSE), str(tmp_path / "u"))
    panel = assemble_panel(sinks.read_written_bars(spark, out), sinks.read_universe_csv(spark, str(tmp_path / "u")))
    assert [row[0] for row in panel.collect()] == ["B"]
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: [^\n]*dynamicpruningexpression\(ticker", plan)
    assert "from_csv" not in plan


def test_rewriting_one_ticker_keeps_the_others(spark, tmp_path):
    configure(spark)
    out = str(tmp_path / "bars")
    day = dt.date(2024, 12, 4)
    first = [("A", day, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1), ("B", day, 2.0, 2.0, 2.0, 2.0, 2.0, 2, 2)]
    sinks.write_bars(spark.createDataFrame(first, BARS), out)
    sinks.write_bars(spark.createDataFrame([("A", day, 9.0, 9.0, 9.0, 9.0, 9.0, 9, 9)], BARS), out)
    got = sorted(collect(sinks.read_bars(spark, out)))
    assert [(r[0], r[5]) for r in got] == [("A", 9.0), ("B", 2.0)]


def test_bar_csvs_with_extra_columns_and_odd_dates(spark, tmp_path):
    configure(spark)
    wide = ",".join(f"x{i}" for i in range(30))
    (tmp_path / "A.csv").write_text(f"{wide},trade_date,close,change\n{',' * 29},2024-12-04,1.5,7\n{',' * 29},2024-12-0499,2.5,7\n")
    got = sorted(collect(sinks.read_bars(spark, str(tmp_path))), key=str)
    empty = (None,) * 3
    assert sorted(got, key=lambda r: r[5]) == [("A", dt.date(2024, 12, 4), *empty, 1.5, *empty), ("A", None, *empty, 2.5, *empty)]
    (tmp_path / "B.csv").write_text("1,2,3\n")
    with pytest.raises(Exception, match="no header"):
        sinks.read_bars(spark, str(tmp_path)).collect()


def test_single_csv_is_one_ordered_file_with_blank_nulls(spark, tmp_path):
    universe = [("B", "b", 5, None, None, "no"), ("A", "a", 5, dt.date(2020, 1, 1), None, "yes"), ("C", "c", 9, None, None, "yes")]
    sinks.write_universe(spark.createDataFrame(universe, UNIVERSE).repartition(3), str(tmp_path / "u"))
    (file,) = (tmp_path / "u").glob("part-*")
    assert file.read_text().splitlines() == [
        "ticker,relative_path,rows,start_date,end_date,include", "C,c,9,,,yes", "A,a,5,2020-01-01,,yes", "B,b,5,,,no"]


def test_files_that_one_task_reads_are_spread_over_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    # As many partitions as cores, but all rows in the first, as with a single row group.
    files = spark.range(0, 100 * cores, 1, cores).where("id < 100").selectExpr("cast(id as string) as relative_path")
    assert files.select(F.spark_partition_id()).distinct().count() == 1
    assert spread(files).select(F.spark_partition_id()).distinct().count() >= cores
