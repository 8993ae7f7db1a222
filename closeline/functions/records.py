"""Rules over one JSON record (a variant object): which date key counts, the two date
rules, the close, and the typed bar fields.

Two date rules exist because the profile and the normalizer read falsy values
differently. Both take the first truthy of tradeDate, d and date. When none is truthy,
the normalizer has no date, while the profile still converts the value of ``date`` if
that key is present and not null, so ``"date": 0`` dates a file at 1970-01-01 but
never yields a bar.

:func:`stage_record` computes, as columns and in order, each key's variant, its JSON
text, its truthiness, and then the chosen date and close values. The rules only
combine those columns, so generated code stays small and every value is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeline.functions.values import (
    epoch_millis,
    field,
    is_present,
    is_truthy,
    millis_to_date,
    to_double,
    to_volume,
)

# Keys that may hold a record's date, in the order they are consulted.
DATE_KEYS = ["tradeDate", "d", "date"]
# Keys that hold the close: close itself and its fallback v.
CLOSE_KEYS = ["close", "v"]
# Every key a bar reads: dates, the close and its fallback v, prices and volumes.
RECORD_KEYS = DATE_KEYS + CLOSE_KEYS + ["open", "high", "low", "turnover", "shareVolume", "tradeVolume"]
# Keys whose truthiness decides something.
_TRUTHY_KEYS = DATE_KEYS + ["v"]


def _col(name: str) -> Column:
    return F.col(f"_rec_{name}")


def _name(name: str) -> str:
    return f"_rec_{name}"


@dataclass(frozen=True)
class StagedRecord:
    """Accessors for the helper columns :func:`stage_record` adds."""

    keys: tuple[str, ...]

    def value(self, key: str) -> Column:
        return _col(f"value_{key}")

    def text(self, key: str) -> Column:
        return _col(f"text_{key}")

    @property
    def date_key(self) -> Column:
        return _col("date_key")

    @property
    def date_value(self) -> Column:
        return _col("date_value")

    @property
    def date_text(self) -> Column:
        return _col("date_text")

    @property
    def profile_value(self) -> Column:
        return _col("profile_value")

    @property
    def profile_text(self) -> Column:
        return _col("profile_text")

    @property
    def close_value(self) -> Column:
        return _col("close_value")

    @property
    def close_text(self) -> Column:
        return _col("close_text")

    def helper_columns(self, df: DataFrame) -> list[str]:
        return [c for c in df.columns if c.startswith("_rec_")]


def _first(choices: list[tuple[Column, Column]]) -> Column:
    out = F.lit(None)
    for test, value in reversed(choices):
        out = F.when(test, value).otherwise(out)
    return out


def stage_record(df: DataFrame, record: str = "element", keys: list[str] = RECORD_KEYS) -> tuple[DataFrame, StagedRecord]:
    """Add the helper columns a record's rules read, computed once each."""
    staged = StagedRecord(tuple(keys))
    df = df.select("*", *[field(F.col(record), k).alias(_name(f"value_{k}")) for k in keys])
    df = df.select("*", *[F.to_json(staged.value(k)).alias(_name(f"text_{k}")) for k in keys])
    truthy_keys = [k for k in _TRUTHY_KEYS if k in keys]
    df = df.select(
        "*",
        *[is_truthy(staged.value(k), staged.text(k)).alias(_name(f"truthy_{k}")) for k in truthy_keys],
    )
    extra = []
    if all(k in keys for k in DATE_KEYS):
        chosen = [(_col(f"truthy_{k}"), k) for k in DATE_KEYS]
        extra += [
            _first([(t, F.lit(k)) for t, k in chosen]).cast("string").alias(_name("date_key")),
            _first([(t, staged.value(k)) for t, k in chosen]).cast("variant").alias(_name("date_value")),
            _first([(t, staged.text(k)) for t, k in chosen]).cast("string").alias(_name("date_text")),
        ]
        fallback = is_present(staged.value("date"))
        profile = chosen[:2] + [(fallback, "date")]
        extra += [
            _first([(t, staged.value(k)) for t, k in profile]).cast("variant").alias(_name("profile_value")),
            _first([(t, staged.text(k)) for t, k in profile]).cast("string").alias(_name("profile_text")),
        ]
    if all(k in keys for k in CLOSE_KEYS):
        use_close = is_present(staged.value("close"))
        use_v = _col("truthy_v")
        extra += [
            _first([(use_close, staged.value("close")), (use_v, staged.value("v"))]).cast("variant").alias(_name("close_value")),
            _first([(use_close, staged.text("close")), (use_v, staged.text("v"))]).cast("string").alias(_name("close_text")),
        ]
    if extra:
        df = df.select("*", *extra)
    return df, staged


def normalizer_date(staged: StagedRecord, offset_minutes: int = 0) -> Column:
    """Trade date as the normalizer reads it: the chosen date value converted."""
    return millis_to_date(epoch_millis(staged.date_value, staged.date_text), offset_minutes)


def profile_date(staged: StagedRecord, offset_minutes: int = 0) -> Column:
    """Date as the profile reads it: the chosen value converted, or, when no key is
    truthy, the value of ``date`` if present and not null."""
    return millis_to_date(epoch_millis(staged.profile_value, staged.profile_text), offset_minutes)


def bar_fields(staged: StagedRecord, offset_minutes: int = 0) -> dict[str, Column]:
    """The typed bar fields of a record (without ticker), plus has_close.

    has_close is judged on the close before coercion, so a close of "n/a" counts as
    present while its close column is null. has_date is trade_date being non-null.
    """

    def number(key: str) -> Column:
        return to_double(staged.value(key), staged.text(key))

    def count(key: str) -> Column:
        return to_volume(staged.value(key), staged.text(key))

    return {
        "trade_date": normalizer_date(staged, offset_minutes),
        "open": number("open"),
        "high": number("high"),
        "low": number("low"),
        "close": to_double(staged.close_value, staged.close_text),
        "turnover": number("turnover"),
        "share_volume": count("shareVolume"),
        "trade_volume": count("tradeVolume"),
        "has_close": staged.close_value.isNotNull(),
    }
