"""A plain-Python model of the ingest, selection and returns rules, used as the
brute-force answer the Spark jobs are compared with.

It reads whole tables into memory, so it only suits the small test tables. It uses
Python's own ``json`` module for parsing, so it shares no code with the Spark path.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

MS_PER_DAY = 86_400_000
MIN_MS = -62_135_596_800_000
END_MS = 253_402_300_800_000
EPOCH = dt.date(1970, 1, 1)
DATE_KEYS = ("tradeDate", "d", "date")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"\s*[+-]?[0-9]+\s*")
PLAIN_INTEGER = re.compile(r"[+-]?[0-9]+")
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


# --- files --------------------------------------------------------------------------


def is_payload_name(path: str) -> bool:
    return re.search(r"\.(json|txt)$", path.rsplit("/", 1)[-1], re.IGNORECASE) is not None


def ticker_of(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    stem, dot, _ = name.rpartition(".")
    return stem if dot and stem else name


def decode(content: bytes) -> str:
    text = content.decode("utf-8", errors="ignore")
    return text.replace("\r\n", "\n").replace("\r", "\n").strip()


_MISSING = object()


def strict(text: str):
    """The parsed value, or _MISSING when the text is not exactly one JSON value."""
    if text.startswith("\ufeff"):
        return _MISSING
    try:
        return json.loads(text)
    except ValueError:
        return _MISSING


def json_kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def salvage(text: str):
    if "[" in text and "]" in text:
        return strict(text[text.find("[") : text.rfind("]") + 1])
    return _MISSING


def locate(value):
    if isinstance(value, list):
        return value
    if isinstance(value, dict):
        for member in value.values():
            if isinstance(member, list):
                return member
    return None


class File:
    """Everything the profile learns about one scanned file."""

    def __init__(self, path: str, size: int, content: bytes | None, modified_at=None):
        self.path, self.size, self.modified_at = path, size, modified_at
        self.ticker = ticker_of(path)
        self.text = None if content is None else decode(content)
        self.parsed = _MISSING
        self.salvaged = _MISSING
        self.records = None
        if self.text:
            self.parsed = strict(self.text)
            if self.parsed is _MISSING:
                self.salvaged = salvage(self.text)
            value = self.parsed if self.parsed is not _MISSING else self.salvaged
            if value is not _MISSING:
                self.records = locate(value)
        self.status = self._status()

    def _status(self) -> str:
        if self.text is None:
            return "error"
        if self.size == 0 or self.text == "":
            return "empty_file"
        value = self.parsed if self.parsed is not _MISSING else self.salvaged
        if value is _MISSING or value is None or self.records is None:
            return "invalid_json"
        return "empty_array" if not self.records else "has_data"

    @property
    def rows(self) -> int:
        return len(self.records) if self.status == "has_data" else 0

    def objects(self):
        if self.status != "has_data":
            return []
        return [(i, r) for i, r in enumerate(self.records) if isinstance(r, dict)]

    def manifest_row(self, offset_minutes: int = 0):
        dates = [profile_date(r, offset_minutes) for _, r in self.objects()]
        dates = [d for d in dates if d is not None]
        return (
            self.ticker,
            self.path,
            self.status,
            self.rows,
            min(dates) if dates else None,
            max(dates) if dates else None,
            self.size,
        )


def scan(payload_rows) -> list[File]:
    """payload_rows: (relative_path, filesize_bytes, content[, modified_at])."""
    files = []
    for row in payload_rows:
        path, size, content = row[0], row[1], row[2]
        if is_payload_name(path):
            files.append(File(path, size, None if content is None else bytes(content), row[3] if len(row) > 3 else None))
    return files


# --- records --------------------------------------------------------------------------


def truthy(value) -> bool:
    return bool(value)


def to_ms(value):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value) if math.isfinite(value) else None
    if isinstance(value, str) and INTEGER.fullmatch(value):
        return int(value)
    return None


def ms_to_date(ms, offset_minutes: int = 0):
    if ms is None or not (MIN_MS <= ms < END_MS):
        return None
    return EPOCH + dt.timedelta(days=(ms + offset_minutes * 60_000) // MS_PER_DAY)


def date_key(record: dict):
    for key in DATE_KEYS:
        if truthy(record.get(key)):
            return key
    return None


def normalizer_date(record: dict, offset_minutes: int = 0):
    key = date_key(record)
    return ms_to_date(to_ms(record[key]), offset_minutes) if key else None


def profile_date(record: dict, offset_minutes: int = 0):
    key = date_key(record)
    if key:
        return ms_to_date(to_ms(record[key]), offset_minutes)
    if record.get("date") is not None:
        return ms_to_date(to_ms(record["date"]), offset_minutes)
    return None


def raw_close(record: dict):
    if record.get("close") is not None:
        return record["close"]
    return record["v"] if truthy(record.get("v")) else None


def has_close(record: dict) -> bool:
    return record.get("close") is not None or truthy(record.get("v"))


def to_double(value):
    if isinstance(value, (int, float)):
        x = float(value)
        return None if math.isnan(x) else x
    if isinstance(value, str) and DECIMAL.fullmatch(value):
        return float(value)
    return None


def to_volume(value):
    if isinstance(value, int):
        return int(value) if LONG_MIN <= value <= LONG_MAX else None
    if isinstance(value, float):
        if math.isfinite(value) and value.is_integer() and LONG_MIN <= value < 2.0**63:
            return int(value)
        return None
    if isinstance(value, str) and PLAIN_INTEGER.fullmatch(value):
        n = int(value)
        return n if LONG_MIN <= n <= LONG_MAX else None
    return None


def bar_of(ticker: str, record: dict, offset_minutes: int = 0):
    return (
        ticker,
        normalizer_date(record, offset_minutes),
        to_double(record.get("open")),
        to_double(record.get("high")),
        to_double(record.get("low")),
        to_double(raw_close(record)) if has_close(record) else None,
        to_double(record.get("turnover")),
        to_volume(record.get("shareVolume")),
        to_volume(record.get("tradeVolume")),
    )


def chosen_paths(files: list[File]) -> dict[str, str]:
    chosen = {}
    for f in files:
        if f.status == "has_data" and (f.ticker not in chosen or f.path > chosen[f.ticker]):
            chosen[f.ticker] = f.path
    return chosen


def bars_of_file(f: File, ticker: str, offset_minutes: int = 0):
    return [
        bar_of(ticker, r, offset_minutes)
        for _, r in f.objects()
        if normalizer_date(r, offset_minutes) is not None and has_close(r)
    ]


def normalize(files: list[File], offset_minutes: int = 0):
    chosen = set(chosen_paths(files).values())
    bars = []
    for f in files:
        if f.path in chosen:
            bars.extend(bars_of_file(f, f.ticker, offset_minutes))
    return bars


# --- manifest and selection --------------------------------------------------------------


def parse_iso(text):
    if text is None or not ISO_DATE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def to_long(text):
    try:
        return int(text.strip())
    except (AttributeError, ValueError):
        return None


def read_manifest(rows):
    """rows: (ticker, relative_path, status, rows, start_date, end_date, filesize_bytes) text."""
    out = []
    for t, p, s, n, a, b, size in rows:
        count = 0 if n is None or n.strip() == "" else to_long(n)
        out.append((t, p, s, count, parse_iso(a), parse_iso(b), to_long(size)))
    return out


def select(manifest, min_rows=50, latest_start=None, min_span_days=None):
    out = []
    for t, p, s, n, a, b, _ in manifest:
        if s != "has_data":
            continue
        ok = n is not None and n >= min_rows
        if latest_start is not None and (a is None or a > latest_start):
            ok = False
        if min_span_days and a is not None and b is not None and (b - a).days < min_span_days:
            ok = False
        out.append((t, p, n, a, b, "yes" if ok else "no"))
    return out


def included(universe):
    return sorted({u[0] for u in universe if u[5].lower() == "yes"})


# --- returns ------------------------------------------------------------------------------


def _null_first(x):
    return (x is not None, x if x is not None else 0)


def bar_sort_key(bar):
    return tuple(_null_first(x) for x in bar[1:9])


def pct(c, p):
    if c is None or p is None:
        return None
    if p == 0:
        return None if c == 0 else math.copysign(math.inf, c)
    return c / p - 1


def log_ret(c, p):
    if c is None or p is None or p == 0:
        return None
    r = c / p
    if not (r > 0 and math.isfinite(r)):
        return None
    x = math.log(r)
    return x if math.isfinite(x) else None


def with_returns(bars, fill=True):
    by_ticker = defaultdict(list)
    for b in bars:
        by_ticker[b[0]].append(b)
    out = []
    for ticker in by_ticker:
        rows = sorted(by_ticker[ticker], key=bar_sort_key)
        last = None
        prev_filled = None
        prev_close = None
        for i, b in enumerate(rows):
            close = b[5]
            filled = close if close is not None else last
            if fill:
                simple = None if i == 0 else pct(filled, prev_filled)
            else:
                simple = None if i == 0 else pct(close, prev_close)
            logged = None if i == 0 else log_ret(close, prev_close)
            out.append(tuple(b) + (simple, logged))
            if close is not None:
                last = close
            prev_filled, prev_close = filled, close
    return out


# --- the feed -----------------------------------------------------------------------------


def feed_reason(ticker, body):
    if ticker is None:
        return "no_ticker", None
    if body is None:
        return "not_json", None
    try:
        value = json.loads(body)
    except ValueError:
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    if normalizer_date(value) is None:
        return "no_date", None
    if not has_close(value):
        return "no_close", None
    return None, value


def feed_split(lines):
    """lines: (line_id, ticker, received_at, body). Returns (bars, rejects)."""
    unique = {}
    for line in lines:
        unique.setdefault(line[0], line)
    bars, rejects = [], []
    for line_id, ticker, received_at, body in unique.values():
        reason, record = feed_reason(ticker, body)
        if reason:
            rejects.append((line_id, ticker, received_at, body, reason))
        else:
            bars.append((line_id, received_at) + bar_of(ticker, record))
    return bars, rejects


def latest(feed_bars):
    best = {}
    for b in feed_bars:
        key = (b[2], b[3])
        if key not in best or (b[1], b[0]) > (best[key][1], best[key][0]):
            best[key] = b
    return list(best.values())
