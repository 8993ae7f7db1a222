"""Normalize usable payload files into typed daily bars.

A ticker's bars come from exactly one usable (has_data) file: the one with the greatest
relative_path. That choice is made on the file-level profile (one small row per file),
then the chosen paths filter the payloads *before* records are parsed and exploded, so
superseded copies (a hot ticker may have a file in every download folder) are never
exploded or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.json import is_object
from closeline.operators.joins import checked_side
from closeline.operators.profile import parse_payloads, scan_payloads
from closeline.functions.records import bar_fields, profile_date, stage_record
from closeline.operators.records import explode_records, project_bars
from closeline.operators.selection import has_data_lines
from closeline.schemas import BAR_COLUMNS, MANIFEST_COLUMNS
from closeline.session import ensure_checkpoint_dir

# What a manifest row takes from its file alone.
FILE_COLUMNS = ["relative_path", "ticker", "status", "rows", "filesize_bytes"]


def chosen_files(files: DataFrame) -> DataFrame:
    """Per ticker, the has_data file with the greatest relative_path (binary order).

    ``files`` needs ticker, relative_path and status. The aggregation is partial on the
    map side, so a ticker with many copies costs one row per task before the shuffle.
    """
    return (
        files.where(F.col("status") == "has_data")
        .groupBy("ticker")
        .agg(F.max("relative_path").alias("relative_path"))
    )


def kept_bars(projected: DataFrame) -> DataFrame:
    """Projected records that have both a trade date and a close."""
    return projected.where(F.col("has_date") & F.col("has_close"))


def typed_records(payloads: DataFrame, offset_minutes: int = 0) -> DataFrame:
    """Every scanned file parsed once: one row for each listed element, and one for a file without any.

    Rows carry the file's ticker, status, list length and size, the element's date under the
    profile's rule, its bar values, and whether it is ``kept`` as a bar. Written as a table, it
    yields both the manifest (:func:`manifest_of`) and the bars (:func:`bars_of`).
    """
    parsed = parse_payloads(scan_payloads(payloads))
    listed = F.when(F.col("status") == "has_data", F.col("records"))
    elements = parsed.select(*FILE_COLUMNS, F.explode_outer(listed).alias("element"))
    elements = elements.withColumn("element", F.when(is_object(F.col("element")), F.col("element")))
    staged, record = stage_record(elements)
    values = bar_fields(record, offset_minutes)
    typed = staged.select(*FILE_COLUMNS, profile_date(record, offset_minutes).alias("profile_date"),
                          *[values[name].alias(name) for name in BAR_COLUMNS[1:]], values["has_close"].alias("has_close"))
    kept = F.col("trade_date").isNotNull() & F.col("has_close")
    return typed.withColumn("kept", kept).drop("has_close")


def manifest_of(records: DataFrame) -> DataFrame:
    """The manifest row of each file in :func:`typed_records`, aggregated on the map side first."""
    dates = F.min("profile_date").alias("start_date"), F.max("profile_date").alias("end_date")
    return records.groupBy(*FILE_COLUMNS).agg(*dates).select(*MANIFEST_COLUMNS)


def bars_of(records: DataFrame, files: DataFrame) -> DataFrame:
    """The bars of the given ``files`` (relative_path, ticker), which name their tickers."""
    side, _ = checked_side(files.select("relative_path", "ticker"))
    return records.where("kept").drop("ticker").join(side, "relative_path").select(*BAR_COLUMNS)


def bars_from_files(
    payloads: DataFrame, files: DataFrame, offset_minutes: int = 0, keys: tuple[str, ...] = ("relative_path",)
) -> DataFrame:
    """Bars of the given files, keeping relative_path.

    ``files`` holds (relative_path, ticker) of the files to normalize; its ticker names
    the bars. ``payloads`` must hold relative_path, filesize_bytes and content. The files
    are taken as named, whatever their extension: the caller decides which to read. Where
    payloads hold several versions of a path, ``keys`` names the columns that tell them apart.
    """
    side, _ = checked_side(files.select(*keys, "ticker"))
    chosen = payloads.drop("ticker").join(side, list(keys))
    return kept_bars(project_bars(explode_records(parse_payloads(chosen)), offset_minutes))


def normalize_bars(
    payloads: DataFrame, offset_minutes: int = 0
) -> DataFrame:
    """Bars of every usable file: one row per kept object record of the chosen file of
    each ticker. Columns are the nine bar columns; repeated records all stay.

    ``offset_minutes`` dates records at a fixed UTC offset (330 for the exchange's
    UTC+05:30) instead of UTC.
    """
    return normalize_bars_with_paths(payloads, offset_minutes).select(*BAR_COLUMNS)


def normalize_bars_with_paths(
    payloads: DataFrame, offset_minutes: int = 0
) -> DataFrame:
    """:func:`normalize_bars` keeping relative_path and position of each bar."""
    files = parse_payloads(scan_payloads(payloads)).select("ticker", "relative_path", "status")
    return bars_from_files(payloads, chosen_files(files), offset_minutes)


def usable_payloads(payloads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Payload rows the manifest marks has_data, each once, with the greatest ticker
    among the matching manifest lines as ``manifest_ticker``."""
    lines = (
        has_data_lines(manifest)
        .groupBy("relative_path")
        .agg(F.max("ticker").alias("manifest_ticker"))
    )
    side, _ = checked_side(lines)
    return payloads.join(side, "relative_path").select(
        "relative_path", "manifest_ticker", "modified_at", "filesize_bytes"
    )


def normalize_from_manifest(
    payloads: DataFrame,
    manifest: DataFrame,
    offset_minutes: int = 0,
) -> DataFrame:
    """Bars of the files a given manifest marks has_data, named by the manifest's ticker.

    Lines without a matching payload are skipped; repeated lines count once. When one
    ticker is named by several matched paths, the greatest relative_path supplies its
    bars. A file the manifest calls has_data that no longer has a record list yields
    nothing.
    """
    existing = payloads.select("relative_path")
    lines = has_data_lines(manifest).select("ticker", "relative_path").distinct()
    matched = lines.join(existing, "relative_path", "left_semi")
    chosen = matched.groupBy("ticker").agg(F.max("relative_path").alias("relative_path"))
    return bars_from_files(payloads, chosen, offset_minutes).select(*BAR_COLUMNS)


def unmatched_manifest_lines(payloads: DataFrame, manifest: DataFrame) -> DataFrame:
    """has_data manifest lines whose file is missing or has no record list, with the
    reason ('missing' or 'unparseable'). Reported, never fatal."""
    lines = has_data_lines(manifest).select("ticker", "relative_path").distinct()
    listed, _ = checked_side(lines.select("relative_path").distinct())
    parsed = parse_payloads(payloads.drop("ticker").join(listed, "relative_path", "left_semi")).select(
        "relative_path", F.col("records").isNotNull().alias("has_list")
    )
    joined = lines.join(parsed, "relative_path", "left")
    return joined.where(~F.coalesce(F.col("has_list"), F.lit(False))).select(
        "ticker",
        "relative_path",
        F.when(F.col("has_list").isNull(), F.lit("missing")).otherwise(F.lit("unparseable")).alias("reason"),
    )


def normalize_report(payloads: DataFrame, bars_with_paths: DataFrame | None = None) -> DataFrame:
    """Per has_data file: its list length, object records, bars written and outcome.

    outcome, first that applies: 'superseded' (another has_data file of the ticker has a
    greater path; bars_written is 0), 'no_objects', 'all_invalid', else 'written'.

    The file-level rows (one small row per file) are checkpointed, so the per-ticker
    greatest path and the report read them without parsing the files twice.
    """
    parsed = parse_payloads(scan_payloads(payloads)).where(F.col("status") == "has_data")
    files = parsed.select(
        "relative_path",
        "ticker",
        F.col("rows").alias("rows_listed"),
        F.size(F.filter("records", is_object)).cast("bigint").alias("object_records"),
    )
    ensure_checkpoint_dir(payloads.sparkSession)
    files = files.checkpoint(eager=True)
    if bars_with_paths is None:
        bars_with_paths = normalize_bars_with_paths(payloads)
    written = bars_with_paths.groupBy("relative_path").agg(F.count(F.lit(1)).alias("bars_written"))
    greatest, _ = checked_side(
        files.groupBy("ticker").agg(F.max("relative_path").alias("greatest"))
    )
    report = files.join(greatest, "ticker").join(written, "relative_path", "left")
    bars_written = F.coalesce(F.col("bars_written"), F.lit(0)).cast("bigint")
    outcome = (
        F.when(F.col("relative_path") != F.col("greatest"), F.lit("superseded"))
        .when(F.col("object_records") == 0, F.lit("no_objects"))
        .when(bars_written == 0, F.lit("all_invalid"))
        .otherwise(F.lit("written"))
    )
    return report.select(
        "relative_path",
        "ticker",
        "rows_listed",
        "object_records",
        F.when(outcome == "superseded", F.lit(0).cast("bigint")).otherwise(bars_written).alias("bars_written"),
        outcome.alias("outcome"),
    )
