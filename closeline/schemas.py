"""Declared schemas and canonical column lists for every dataset the jobs read or write.

Nothing is inferred: each stage selects into one of these shapes so that downstream
stages, sinks and readers agree on names, order and types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Canonical bar columns, in the order every bar table, CSV and panel uses.
BAR_COLUMNS = [
    "ticker",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "turnover",
    "share_volume",
    "trade_volume",
]

# Price-like fields parsed as doubles, and volume fields parsed as nullable 64-bit integers.
DOUBLE_FIELDS = ["open", "high", "low", "close", "turnover"]
VOLUME_FIELDS = {"share_volume": "shareVolume", "trade_volume": "tradeVolume"}

# Columns after trade_date that break ties between bars of the same date, in order.
TIE_BREAK_COLUMNS = ["open", "high", "low", "close", "turnover", "share_volume", "trade_volume"]


MANIFEST_COLUMNS = [
    "ticker",
    "relative_path",
    "status",
    "rows",
    "start_date",
    "end_date",
    "filesize_bytes",
]

UNIVERSE_COLUMNS = ["ticker", "relative_path", "rows", "start_date", "end_date", "include"]


PAYLOADS = StructType(
    [
        StructField("relative_path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("filesize_bytes", LongType()),
        StructField("content", BinaryType()),
    ]
)

MANIFEST_TEXT = StructType([StructField(c, StringType()) for c in MANIFEST_COLUMNS])

MANIFEST = StructType(
    [
        StructField("ticker", StringType()),
        StructField("relative_path", StringType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("filesize_bytes", LongType()),
    ]
)

UNIVERSE = StructType(
    [
        StructField("ticker", StringType()),
        StructField("relative_path", StringType()),
        StructField("rows", LongType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("include", StringType()),
    ]
)

BARS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("trade_date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("turnover", DoubleType()),
        StructField("share_volume", LongType()),
        StructField("trade_volume", LongType()),
    ]
)

RETURNS = StructType(
    BARS.fields
    + [
        StructField("close_pct_return", DoubleType()),
        StructField("close_log_return", DoubleType()),
    ]
)

QUOTE_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("ticker", StringType()),
        StructField("received_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

FEED_BARS = StructType(
    [StructField("line_id", LongType()), StructField("received_at", TimestampType())]
    + BARS.fields
)

FEED_REJECTS = StructType(QUOTE_LINES.fields + [StructField("reason", StringType())])

STAGE_COUNTS = StructType(
    [
        StructField("stage", StringType()),
        StructField("row_count", LongType()),
        StructField("tickers", LongType()),
    ]
)

__all__ = [
    "BAR_COLUMNS",
    "BARS",
    "BooleanType",
    "DOUBLE_FIELDS",
    "FEED_BARS",
    "FEED_REJECTS",
    "MANIFEST",
    "MANIFEST_COLUMNS",
    "MANIFEST_TEXT",
    "PAYLOADS",
    "QUOTE_LINES",
    "RETURNS",
    "STAGE_COUNTS",
    "TIE_BREAK_COLUMNS",
    "UNIVERSE",
    "UNIVERSE_COLUMNS",
    "VOLUME_FIELDS",
]
