"""Made-up payload files covering each dirty case, checked against stated expectations
and against the plain-Python model. None of this content comes from a real download."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain_model as M
from closeline.functions import json
from closeline.operators import normalize as norm
from closeline.operators import profile as prof
from closeline.operators import records as rec
from closeline.schemas import PAYLOADS
from closeline.session import configure
from support import assert_same_rows, collect

T = 1733337000000  # 2024-12-04 18:30 UTC
R = '{"tradeDate":%d,"close":1.5}' % T
DAY = dt.date(2024, 12, 4)

# (content, status, rows, start/end date, number of bars)
CASES = [
    (b"", "empty_file", 0, None, 0),
    (b" \t\r\n ", "empty_file", 0, None, 0),
    (b"[]", "empty_array", 0, None, 0),
    (('{"n":1,"z":[],"a":[%s]}' % R).encode(), "empty_array", 0, None, 0),
    (('{"z":[%s],"a":[]}' % R).encode(), "has_data", 1, DAY, 1),
    (('{"o":{"a":[%s]}}' % R).encode(), "invalid_json", 0, None, 0),
    (b"null", "invalid_json", 0, None, 0),
    (b"42", "invalid_json", 0, None, 0),
    (b'"[1]"', "invalid_json", 0, None, 0),
    (("<pre>[%s]</pre>" % R).encode(), "has_data", 1, DAY, 1),
    (("200 OK [%s]" % R).encode(), "has_data", 1, DAY, 1),
    (b"\xef\xbb\xbf" + ("[%s]" % R).encode(), "has_data", 1, DAY, 1),
    (("[%s]" % R).encode().replace(b'"close"', b'"close"\xff'), "has_data", 1, DAY, 1),
    (("[%s][%s]" % (R, R)).encode(), "invalid_json", 0, None, 0),
    (("[%s" % R).encode(), "invalid_json", 0, None, 0),
    (("[%s,5,null]" % R).encode(), "has_data", 3, DAY, 1),
    (b"[1,2]", "has_data", 2, None, 0),
    (('[{"d":%d,"v":2.5}]' % T).encode(), "has_data", 1, DAY, 1),
    (('[{"tradeDate":0,"d":%d,"close":0,"v":9}]' % T).encode(), "has_data", 1, DAY, 1),
    (('[{"d":%d,"v":0}]' % T).encode(), "has_data", 1, DAY, 0),
    (b'[{"date":0,"close":1}]', "has_data", 1, dt.date(1970, 1, 1), 0),
    (('[{"tradeDate":"2024-12-04","d":%d,"close":1}]' % T).encode(), "has_data", 1, None, 0),
    (b'[{"tradeDate":1e18,"close":1}]', "has_data", 1, None, 0),
    (('[{"tradeDate":"%d","close":"1.5","open":"n/a"}]' % T).encode(), "has_data", 1, DAY, 1),
    (('[{"tradeDate":%d,"close":"n/a"}]' % T).encode(), "has_data", 1, DAY, 1),
    (('[{"tradeDate":%d,"close":1.5,"shareVolume":0}]' % T).encode(), "has_data", 1, DAY, 1),
    (('[{"tradeDate":%d,"close":1.5,"shareVolume":1.5}]' % T).encode(), "has_data", 1, DAY, 1),
    (('{"a":1,"b":[%s],"a":[]}' % R).encode(), "empty_array", 0, None, 0),
    (("[%s]\r\n" % R).encode(), "has_data", 1, DAY, 1),
    (('[{"tradeDate":%d.9,"close":2}]' % T).encode(), "has_data", 1, DAY, 1),
    (('[{"tradeDate":" %d ","close":true,"v":3}]' % T).encode(), "has_data", 1, DAY, 1),
    (('[{"tradeDate":true,"close":1}]').encode(), "has_data", 1, dt.date(1970, 1, 1), 1),
    (('[{"tradeDate":%d,"close":1,"tradeVolume":"12","shareVolume":99999999999999999999}]' % T).encode(), "has_data", 1, DAY, 1),
    (b'[{"tradeDate":-86400001,"close":1}]', "has_data", 1, dt.date(1969, 12, 30), 1),
    (('[{"tradeDate":%d,"close":1e3,"open":-0.0,"turnover":"1E+2"}]' % T).encode(), "has_data", 1, DAY, 1),
    (('[{"tradeDate":%d,"close":Infinity,"open":-Infinity,"high":"Infinity","low":1e999,"turnover":NaN}]' % T).encode(), "has_data", 1, DAY, 1),
    (None, "error", 0, None, 0),
    (('[{"tradeDate":%d,"close":false,"open":true,"shareVolume":true,"tradeVolume":false}]' % T).encode(), "has_data", 1, DAY, 1),
    (b'[{"date":false,"close":1}]', "has_data", 1, dt.date(1970, 1, 1), 0),
]


@pytest.fixture(scope="module")
def payloads(spark):
    configure(spark)
    rows = [
        (f"dl/case{i:02d}/T{i:02d}.N0000.json", dt.datetime(2025, 12, 20), None if c is None else len(c), None if c is None else bytearray(c))
        for i, (c, *_rest) in enumerate(CASES)
    ]
    rows = [(p, m, 35864 if s is None else s, c) for p, m, s, c in rows]
    return spark.createDataFrame(rows, PAYLOADS)


def model_files(payload_df):
    return M.scan([(r[0], r[2], r[3], r[1]) for r in payload_df.collect()])


def test_status_rows_and_dates(payloads):
    got = {r.relative_path: r for r in prof.build_manifest(payloads).collect()}
    for i, (_, status, rows, day, _) in enumerate(CASES):
        row = got[f"dl/case{i:02d}/T{i:02d}.N0000.json"]
        assert (row.status, row.rows) == (status, rows), (i, row)
        assert row.start_date == day and row.end_date == day, (i, row)


def test_bar_counts(payloads):
    bars = collect(norm.normalize_bars(payloads))
    per_ticker = {}
    for b in bars:
        per_ticker[b[0]] = per_ticker.get(b[0], 0) + 1
    for i, (*_, n) in enumerate(CASES):
        assert per_ticker.get(f"T{i:02d}.N0000", 0) == n, i


def test_bar_values(payloads):
    bars = {b[0]: b for b in collect(norm.normalize_bars(payloads))}
    assert bars["T17.N0000"][5] == 2.5
    assert bars["T18.N0000"][5] == 0.0
    assert bars["T23.N0000"][5] == 1.5 and bars["T23.N0000"][2] is None
    assert bars["T24.N0000"][5] is None
    assert bars["T25.N0000"][7] == 0
    assert bars["T26.N0000"][7] is None
    assert bars["T29.N0000"][1] == DAY and bars["T29.N0000"][5] == 2.0
    assert bars["T30.N0000"][5] == 1.0
    assert bars["T32.N0000"][8] == 12 and bars["T32.N0000"][7] is None
    assert bars["T34.N0000"][5] == 1000.0 and bars["T34.N0000"][6] == 100.0
    assert (bars["T37.N0000"][5], bars["T37.N0000"][2], *bars["T37.N0000"][7:]) == (0.0, 1.0, 1, 0)


def test_everything_matches_model(payloads):
    files = model_files(payloads)
    assert_same_rows(collect(prof.build_manifest(payloads)), [f.manifest_row() for f in files], "manifest")
    assert_same_rows(collect(norm.normalize_bars(payloads)), M.normalize(files), "bars")
    parsed = prof.parse_payloads(prof.scan_payloads(payloads))
    projected = collect(rec.project_bars(rec.explode_records(parsed)))
    expected = []
    for f in files:
        for pos, r in f.objects():
            bar = M.bar_of(f.ticker, r)
            expected.append((f.path, pos) + bar + (bar[1] is not None, M.has_close(r)))
    assert_same_rows(projected, expected, "projected")


def test_local_dates_move_evening_stamps(payloads):
    utc = {b[0]: b[1] for b in collect(norm.normalize_bars(payloads))}
    local = {b[0]: b[1] for b in collect(norm.normalize_bars(payloads, 330))}
    assert utc.keys() == local.keys()
    assert local["T17.N0000"] == DAY + dt.timedelta(days=1)
    assert all(local[t] - utc[t] in (dt.timedelta(0), dt.timedelta(days=1)) for t in utc)


def test_session_time_zone_never_matters(spark, payloads):
    before = collect(prof.build_manifest(payloads))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Colombo")
    try:
        after = collect(prof.build_manifest(payloads))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(after, before, "time zone")


def test_superseded_copy_never_supplies_bars(spark):
    configure(spark)
    newer = ('[{"tradeDate":%d,"close":7}]' % T).encode()
    older = ('[{"tradeDate":%d,"close":1},{"tradeDate":%d,"close":2}]' % (T, T + 86400000)).encode()
    rows = [
        ("a/X.N0000.json", dt.datetime(2025, 12, 20), len(older), bytearray(older)),
        ("b/X.N0000.json", dt.datetime(2025, 12, 21), len(newer), bytearray(newer)),
        ("c/X.N0000.txt", dt.datetime(2025, 12, 22), 2, bytearray(b"[]")),
        ("c/X.N0000.csv", dt.datetime(2025, 12, 22), len(older), bytearray(older)),
    ]
    df = spark.createDataFrame(rows, PAYLOADS)
    bars = collect(norm.normalize_bars(df))
    assert [(b[0], b[5]) for b in bars] == [("X.N0000", 7.0)]
    assert len(collect(prof.build_manifest(df))) == 3
    rest = collect(norm.normalize_bars(df.where(F.col("relative_path") != "b/X.N0000.json")))
    assert sorted(b[5] for b in rest) == [1.0, 2.0]


def test_a_file_larger_than_a_variant_keeps_its_records(spark, tmp_path):
    configure(spark)
    record = ('{"tradeDate":%d,"close":1.5,"note":"%s"},' % (T, "x" * (1 << 20))).encode()
    content = b"[" + record * 130 + b'{"d":%d,"v":2},7]' % T
    payload = {"relative_path": ["A.json"], "filesize_bytes": [len(content)], "content": [content]}
    pq.write_table(pa.table(payload), tmp_path / "payloads.parquet")
    parsed = prof.parse_payloads(prof.scan_payloads(spark.read.parquet(str(tmp_path))))
    last = F.to_json(F.element_at("records", 131))
    assert collect(parsed.select("parses", "json_kind", "status", "rows", last)) == [(True, "array", "has_data", 132, '{"d":%d,"v":2}' % T)]


def test_long_arrays_must_end_with_the_text(spark, monkeypatch):
    configure(spark)
    monkeypatch.setattr(json, "LONG_TEXT_BYTES", 0)
    texts = {'[1,{"a":[2]}]': 2, "[[1],[2]]": 2, "[1][2]": None, "[1],[2]": None, "[1]]": None, "[1,]": None, "[1": None, '{"a":[1]}': None, "[1] ": None, "": None}
    found = spark.createDataFrame([(text,) for text in texts], "text string").select("text", F.size(json.parse_long_list(F.col("text"))))
    assert {text: None if size == -1 else size for text, size in found.collect()} == texts
