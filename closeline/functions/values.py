"""Column builders over single JSON values held as variants: truthiness, epoch-millisecond
dates, and numeric coercion.

A value is passed as a pair: the variant (SQL null when the key is absent, a variant
null when it holds JSON ``null``) and its JSON text from ``to_json``, which keeps ``0``
and ``"0"`` apart and tells the kind of a value by its first character. Operators
compute both once per key as columns (see :mod:`closeline.functions.records`) and the
rules below only combine those columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closeline.functions.text import PY_WHITESPACE

MS_PER_DAY = 86_400_000
# Epoch milliseconds of 0001-01-01T00:00Z and of 10000-01-01T00:00Z: dates outside
# years 1 to 9999 do not convert.
MIN_EPOCH_MS = -62_135_596_800_000
END_EPOCH_MS = 253_402_300_800_000
# A double becomes a 64-bit integer from the negative of this bound up to just below it.
_LONG_BOUND = 2.0**63

# A JSON-number spelling inside a string: sign, digits, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer spelling inside a string, surrounding white space allowed.
INTEGER_TEXT = r"(?U)^\s*[+-]?[0-9]+\s*$"
# An integer spelling inside a string, nothing around it.
PLAIN_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_JSON_INTEGER = r"^-?[0-9]+$"


def _fits_long(number: Column) -> Column:
    return (number >= -_LONG_BOUND) & (number < _LONG_BOUND)


def field(record: Column, key: str) -> Column:
    """The value of ``key`` in a variant object: SQL null when absent."""
    return F.try_variant_get(record, f"$.{key}", "variant")


def is_number_text(text: Column) -> Column:
    return F.substring(text, 1, 1).rlike(r"^[-0-9]$")


def is_string_text(text: Column) -> Column:
    return F.startswith(text, F.lit('"'))


def is_present(value: Column) -> Column:
    """The key exists and does not hold JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_truthy(value: Column, text: Column) -> Column:
    """Python truthiness of a JSON value.

    Falsy: absent, null, false, numeric zero, "", [] and {}. Everything else is
    truthy, including the string "0".
    """
    zero_number = is_number_text(text) & (F.try_variant_get(value, "$", "double") == 0)
    falsy = (
        value.isNull()
        | text.isin("null", "false", '""', "[]", "{}")
        | F.coalesce(zero_number, F.lit(False))
    )
    return ~falsy


def epoch_millis(value: Column, text: Column) -> Column:
    """Integer milliseconds of a JSON value, as Python's ``int()`` reads it, else null.

    A JSON integer as is; another number truncated toward zero; ``true`` as 1 and ``false``
    as 0; a string spelling an optionally signed decimal integer. Anything else gives null.
    """
    as_double = F.try_variant_get(value, "$", "double")
    truncated = F.when(
        _fits_long(as_double),
        F.when(as_double >= 0, F.floor(as_double)).otherwise(F.ceil(as_double)),
    )
    as_string = F.try_variant_get(value, "$", "string")
    return (
        F.when(text.rlike(_JSON_INTEGER), text.try_cast("bigint"))
        .when(is_number_text(text), truncated.cast("bigint"))
        .when(text.isin("true", "false"), (text == "true").cast("bigint"))
        .when(
            is_string_text(text) & as_string.rlike(INTEGER_TEXT),
            F.btrim(as_string, F.lit(PY_WHITESPACE)).try_cast("bigint"),
        )
    )


def millis_to_date(ms: Column, offset_minutes: int = 0) -> Column:
    """Calendar date of an epoch-millisecond instant at a fixed UTC offset.

    Null outside years 1 to 9999 (judged on the UTC instant). Integer arithmetic only,
    so the session time zone never matters.
    """
    in_range = (ms >= MIN_EPOCH_MS) & (ms < END_EPOCH_MS)
    local = ms + F.lit(offset_minutes * 60_000)
    days = (local - F.pmod(local, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)
    return F.when(in_range, F.date_from_unix_date(days.cast("int")))


def to_double(value: Column, text: Column) -> Column:
    """A JSON number as a double; true as 1 and false as 0; a string spelling a decimal
    number as that number; null for anything else (absent, null, arrays, objects, other text).
    NaN results are null. An infinite number and the string "Infinity" have the same JSON
    text, so their variant type tells them apart."""
    as_string = F.try_variant_get(value, "$", "string")
    infinite = text.isin('"Infinity"', '"-Infinity"') & (F.schema_of_variant(value) == "DOUBLE")
    number = F.when(is_number_text(text) | infinite, F.try_variant_get(value, "$", "double")).when(
        is_string_text(text) & as_string.rlike(DECIMAL_TEXT), as_string.try_cast("double")
    ).when(text.isin("true", "false"), (text == "true").cast("double"))
    return F.nanvl(number, F.lit(None).cast("double"))


def to_volume(value: Column, text: Column) -> Column:
    """A JSON value as a nullable 64-bit count.

    Integral numbers (including 5.0 and 1e3) and integer strings convert, true as 1 and
    false as 0; fractional values and values beyond 64 bits give null, never a truncated count.
    """
    as_double = F.try_variant_get(value, "$", "double")
    as_string = F.try_variant_get(value, "$", "string")
    integral_double = F.when(
        _fits_long(as_double) & (as_double == F.rint(as_double)),
        as_double.cast("bigint"),
    )
    return (
        F.when(text.rlike(_JSON_INTEGER), text.try_cast("bigint"))
        .when(is_number_text(text), integral_double)
        .when(
            is_string_text(text) & as_string.rlike(PLAIN_INTEGER_TEXT),
            as_string.try_cast("bigint"),
        )
        .when(text.isin("true", "false"), (text == "true").cast("bigint"))
    )
