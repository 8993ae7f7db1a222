"""Record-level operators: one row per JSON object of a has_data file's record list.

``posexplode`` keeps each element's 0-based position in the list as stored, so a
newest-first file has its newest record at position 0. Non-object elements take up
positions but yield no row. Every step is a narrow projection or filter; each record
key is read once into a column (:func:`closeline.functions.records.stage_record`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.json import is_object
from closeline.functions.records import (
    CLOSE_KEYS,
    DATE_KEYS,
    bar_fields,
    normalizer_date,
    profile_date,
    stage_record,
)
from closeline.functions.values import to_double
from closeline.operators.staging import fence

BAR_VALUE_COLUMNS = ["trade_date", "open", "high", "low", "close", "turnover", "share_volume", "trade_volume"]


def explode_records(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per object element of each has_data file: relative_path, position,
    ticker and ``element`` (the variant), plus any ``keep`` columns."""
    exploded = parsed.where(F.col("status") == "has_data").select(
        "relative_path", "ticker", *keep, F.posexplode("records").alias("position", "element")
    )
    return exploded.where(is_object(F.col("element"))).withColumn(
        "position", F.col("position").cast("bigint")
    )


def records_as_json(records: DataFrame) -> DataFrame:
    """explode_records shaped for output: the element as JSON text."""
    return records.select(
        "relative_path", "position", "ticker", F.to_json("element").alias("record")
    )


def resolve_date_keys(records: DataFrame) -> DataFrame:
    """Which date key each record's trade date is read from, and its value as JSON."""
    df, staged = stage_record(records, keys=DATE_KEYS)
    return df.select(
        "relative_path", "position", staged.date_key.alias("date_key"), staged.date_text.alias("date_value")
    )


def record_trade_dates(records: DataFrame, offset_minutes: int = 0) -> DataFrame:
    """Each record's date under the normalizer's rule and under the profile's rule."""
    df, staged = stage_record(records, keys=DATE_KEYS)
    return df.select(
        "relative_path",
        "position",
        normalizer_date(staged, offset_minutes).alias("normalizer_date"),
        profile_date(staged, offset_minutes).alias("profile_date"),
    )


def resolve_closes(records: DataFrame) -> DataFrame:
    """Each record's close before coercion (as JSON text) and after."""
    df, staged = stage_record(records, keys=CLOSE_KEYS)
    return df.select(
        "relative_path",
        "position",
        staged.close_text.alias("raw_close"),
        to_double(staged.close_value, staged.close_text).alias("close"),
    )


def project_bars(records: DataFrame, offset_minutes: int = 0, *keep: str) -> DataFrame:
    """Canonical bar fields of every object record, before any row is dropped, plus the
    two tests (has_date, has_close) that decide dropping."""
    df, staged = stage_record(records)
    values = bar_fields(staged, offset_minutes)
    projected = df.select(
        "relative_path",
        "position",
        "ticker",
        *keep,
        *[values[name].alias(name) for name in BAR_VALUE_COLUMNS],
        values["has_close"].alias("has_close"),
    )
    tested = projected.select(
        "relative_path",
        "position",
        "ticker",
        *keep,
        *BAR_VALUE_COLUMNS,
        F.col("trade_date").isNotNull().alias("has_date"),
        "has_close",
    )
    return fence(tested)


def coerce_numerics(projected: DataFrame) -> DataFrame:
    """The typed bar values of each record: five doubles and two nullable volumes."""
    return projected.select("relative_path", "position", *BAR_VALUE_COLUMNS[1:])


def rejected_records(records: DataFrame, offset_minutes: int = 0) -> DataFrame:
    """Object records the normalizer drops, with the reason: 'no_date' when there is no
    trade date (even if the close is missing too), else 'no_close'."""
    projected = project_bars(records.withColumn("record", F.to_json("element")), offset_minutes, "record")
    reason = F.when(~F.col("has_date"), F.lit("no_date")).when(~F.col("has_close"), F.lit("no_close"))
    return projected.where(reason.isNotNull()).select(
        "relative_path", "position", "ticker", reason.alias("reason"), "record"
    )
