"""Profile raw payload files: which files the ingest considers, how each decodes and
parses, where its record list is, its status, and the manifest row that sums it up.

Parsing runs once per file inside a projection. The manifest's date range comes from the
exploded records, aggregated back per file with a map-side partial aggregation, so the
only exchange carries about one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeline.functions.json import (
    bracket_span,
    is_object,
    json_kind,
    object_members,
    parse_long_list,
    parse_wrapped,
    records_of,
    unwrap,
)
from closeline.functions.records import DATE_KEYS, profile_date, stage_record
from closeline.functions.text import decode_payload, file_name, is_payload_name, ticker_from_path
from closeline.operators.staging import fence
from closeline.schemas import MANIFEST_COLUMNS


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """Files the ingest considers: names ending in .json or .txt, any letter case.

    Empty and unreadable files stay. Adds ``ticker`` (file name minus its last
    extension) and keeps every payload column.
    """
    path = F.col("relative_path")
    return payloads.where(is_payload_name(path)).withColumn("ticker", ticker_from_path(path))


def parse_payloads(scanned: DataFrame, keep_text: bool = False) -> DataFrame:
    """Decode and parse every scanned file.

    Replaces ``content`` with: ``has_text`` (decoded text present and not empty),
    ``parses`` (the text is exactly one JSON value), ``json_kind``, ``salvaged`` and
    ``salvaged_length`` (the bracket-span salvage, tried only when the strict parse
    fails), ``records`` (the record list as ``array<variant>``), ``status`` and ``rows``;
    with ``keep_text`` also ``text``, the decoded text (null when content is null).

    Each expensive value (decoding, the wrapped parse, the salvage parse, the object's
    member map) is its own column computed once, and the result passes a fence so later
    filters on status never re-parse a file. File-sized intermediates (content, text,
    whole-file variants) are dropped before the fence so it copies only what follows.
    """
    text, strict, salvaged = F.col("text"), F.col("strict"), F.col("salvaged")
    long, long_salvaged = F.col("_long"), F.col("_long_salvaged")
    has_text = text.isNotNull() & (text != "")
    df = scanned.withColumn(
        "text", F.when(F.col("content").isNotNull(), decode_payload(F.col("content")))
    )
    df = df.withColumn("_wrapped", F.when(has_text, parse_wrapped(text)))
    df = df.withColumn("strict", unwrap(F.col("_wrapped")))
    df = df.withColumn("_long", F.when(has_text & strict.isNull(), parse_long_list(text)))
    df = df.withColumn("json_kind", json_kind(text, strict.isNotNull() | long.isNotNull()))
    df = df.withColumn("_span", F.when(has_text & strict.isNull() & long.isNull(), bracket_span(text)))
    df = df.withColumn(
        "_salvage_wrapped", F.when(F.col("_span") != "", parse_wrapped(F.col("_span")))
    )
    df = df.withColumn("salvaged", unwrap(F.col("_salvage_wrapped")))
    df = df.withColumn("_long_salvaged", F.when(salvaged.isNull() & (F.col("_span") != ""), parse_long_list(F.col("_span"))))
    df = df.withColumn("_elements", F.coalesce(long, long_salvaged))
    df = df.withColumn("_value", F.coalesce(strict, salvaged))
    recovered = salvaged.isNotNull() | long_salvaged.isNotNull()
    df = df.withColumn("_kind", F.coalesce(F.col("json_kind"), F.when(recovered, F.lit("array"))))
    df = df.withColumn(
        "_members", F.when(F.col("_kind") == "object", object_members(text))
    )
    df = df.withColumn(
        "records",
        F.when(
            F.col("_value").isNotNull(),
            records_of(F.col("_value"), F.col("_kind"), F.col("_members")),
        ).otherwise(F.col("_elements")),
    )
    df = df.withColumn(
        "status",
        classify(
            F.col("content"), F.col("filesize_bytes"), text, F.col("_kind"), F.col("records")
        ),
    )
    df = df.withColumn(
        "rows",
        F.when(F.col("status") == "has_data", F.size("records")).otherwise(F.lit(0)).cast("bigint"),
    )
    df = df.withColumn("has_text", F.coalesce(has_text, F.lit(False)))
    df = df.withColumn("parses", F.col("json_kind").isNotNull())
    df = df.withColumn(
        "salvaged_length",
        F.when(
            recovered, F.size(F.coalesce(long_salvaged, F.try_variant_get(salvaged, "$", "array<variant>")))
        ).cast("bigint"),
    )
    df = df.withColumn("salvaged", recovered)
    dropped = ["_wrapped", "_span", "_salvage_wrapped", "_value", "_kind", "_members", "content", "strict",
               "_long", "_long_salvaged", "_elements"]
    if not keep_text:
        dropped.append("text")
    return fence(df.drop(*dropped))


def classify(
    content: Column, size: Column, text: Column, kind: Column, records: Column
) -> Column:
    """The file status; the first rule that applies wins.

    error: unreadable (content null). empty_file: zero bytes or nothing left after
    decoding. invalid_json: neither strict parse nor salvage gives a value, the value is
    JSON null, or there is no record list. empty_array: the list is empty. has_data:
    anything else, even when no element is an object.
    """
    return (
        F.when(content.isNull(), F.lit("error"))
        .when((size == 0) | (text == ""), F.lit("empty_file"))
        .when(kind.isNull() | records.isNull(), F.lit("invalid_json"))
        .when(F.size(records) == 0, F.lit("empty_array"))
        .otherwise(F.lit("has_data"))
    )


def date_coverage(parsed: DataFrame, offset_minutes: int = 0, *carry: str) -> DataFrame:
    """Per file: ``dated_records``, ``start_date`` and ``end_date`` over the profile dates
    of its object records, plus the ``carry`` columns of the file.

    Records are exploded (one row per element, a single null row for a file without a
    list) and aggregated back by relative_path. The aggregation is partial on the map
    side, where a file's records sit in one task, so the exchange carries about one row
    per file; the date rule itself runs in generated code over staged key columns.
    """
    listed = F.when(F.col("status") == "has_data", F.col("records"))
    exploded = parsed.select(
        "relative_path", *carry, F.explode_outer(listed).alias("element")
    )
    df, staged = stage_record(exploded, "element", DATE_KEYS)
    dated = df.select(
        "relative_path",
        *carry,
        F.when(is_object(F.col("element")), profile_date(staged, offset_minutes)).alias("_date"),
    )
    return dated.groupBy("relative_path", *carry).agg(
        F.count("_date").cast("bigint").alias("dated_records"),
        F.min("_date").alias("start_date"),
        F.max("_date").alias("end_date"),
    )


def build_manifest(payloads: DataFrame, offset_minutes: int = 0) -> DataFrame:
    """One manifest row per scanned file: ticker, path, status, record count, first and
    last record date, and size. Row-local; each row depends only on its own file."""
    parsed = parse_payloads(scan_payloads(payloads))
    carried = ["ticker", "status", "rows", "filesize_bytes"]
    return date_coverage(parsed, offset_minutes, *carried).select(*MANIFEST_COLUMNS)
