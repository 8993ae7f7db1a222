"""Column builders for strict JSON parsing, salvage of embedded arrays, and locating the
record list of a payload.

Parsing uses Spark's variant type. ``try_parse_json`` stops after the first complete
value and ignores what follows, so strict parsing wraps the text as
``[<text>,<marker>]`` and requires exactly that two-element array back: trailing text,
a second value or truncation all break the wrapper. The bare words NaN, Infinity and
-Infinity, which Python's ``json`` accepts, are retried with ``from_json``.

A variant holds 128 MB at most. :func:`parse_long_list` parses a longer array into a list of
variants, one for each element, so that only single elements must fit.

The wrapped parse is the expensive step. Operators compute it once as its own column
(:func:`parse_wrapped`) and derive everything else from that column (:func:`unwrap`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second element of the strict-parse wrapper; any text that closes the wrapper early
# would have to reproduce it exactly.
_END_MARKER = "\u0000closeline:end-of-document\u0000"
_END_JSON = '"\\u0000closeline:end-of-document\\u0000"'

# Options that make from_json as strict as Python's json, apart from NaN and Infinity.
STRICT_FROM_JSON = {
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
}

# Texts beyond this size may need more than a variant can hold.
LONG_TEXT_BYTES = 16 << 20

# First character of a strictly parsed text → kind of its JSON value.
_KIND_BY_FIRST_CHAR = {
    "[": "array",
    "{": "object",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def wrapped_document(text: Column) -> Column:
    """``[<text>,<marker>]``: valid JSON exactly when ``text`` is one JSON value."""
    return F.concat(F.lit("["), text, F.lit("," + _END_JSON + "]"))


def parse_wrapped(text: Column) -> Column:
    """Variant of the wrapped text, or null. Bare NaN and Infinity are retried leniently
    only when the strict parse fails and the text mentions them."""
    wrapped = wrapped_document(text)
    return F.coalesce(
        F.try_parse_json(wrapped),
        F.when(text.rlike(r"NaN|Infinity"), F.from_json(wrapped, "variant", STRICT_FROM_JSON)),
    )


def parse_long_list(text: Column) -> Column:
    """The elements of a text that is one JSON array too large for a variant, else null.

    Shorter texts give null: the whole parse has judged them. The marker goes before the last
    bracket and must come back last, so an array that ends earlier does not count.
    """
    marked = F.concat(F.substring(text, F.lit(1), F.length(text) - 1), F.lit("," + _END_JSON + "]"))
    elements = F.from_json(marked, "array<variant>", STRICT_FROM_JSON)
    whole = F.try_variant_get(F.try_element_at(elements, F.lit(-1)), "$", "string") == F.lit(_END_MARKER)
    long = (F.octet_length(text) > LONG_TEXT_BYTES) & F.startswith(text, F.lit("[")) & F.endswith(text, F.lit("]"))
    return F.when(long, F.when(whole, F.slice(elements, 1, F.size(elements) - 1)))


def unwrap(wrapped: Column) -> Column:
    """The parsed value from a wrapped parse, when the wrapper came back intact."""
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_kind(text: Column, parses: Column) -> Column:
    """'array', 'object', 'string', 'number', 'boolean' or 'null' for a text that strictly
    ``parses``, else null. Read from the first character after leading JSON white space,
    which for a strict parse is the first character of the value."""
    first = F.regexp_extract(text, r"^[ \t\r\n]*([^ \t\r\n])", 1)
    kind = F.lit("number")
    for char, name in reversed(list(_KIND_BY_FIRST_CHAR.items())):
        kind = F.when(first == char, F.lit(name)).otherwise(kind)
    return F.when(parses, kind)


def bracket_span(text: Column) -> Column:
    """The substring from the first '[' through the last ']', or '' when there is none."""
    return F.regexp_extract(text, r"(?s)\[.*\]", 0)


def object_members(text: Column) -> Column:
    """Top-level members of a JSON object text as a map, in document order."""
    return F.from_json(text, "map<string,variant>", STRICT_FROM_JSON)


def records_of(value: Column, kind: Column, members: Column) -> Column:
    """The record list (``array<variant>``) of a parsed payload, else null.

    An array is its own record list. For an object it is the first top-level member, in
    document order, whose value is an array, even when that array is empty. Variant
    objects keep keys sorted, so document order comes from ``members`` (see
    :func:`object_members`), whose entries stay as written; a repeated key sits at its
    first position and holds its last value, as a Python dict does.
    """
    as_array = F.try_variant_get(value, "$", "array<variant>")
    entries = F.map_entries(members)
    keys = F.array_distinct(F.map_keys(members))
    values = F.transform(
        keys, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"]
    )
    lists = F.filter(
        F.transform(values, lambda v: F.try_variant_get(v, "$", "array<variant>")),
        lambda a: a.isNotNull(),
    )
    return F.when(kind == "array", as_array).when(kind == "object", F.get(lists, 0))


def is_object(element: Column) -> Column:
    """True when a variant element is a JSON object: only an object casts to a struct.
    Much cheaper than ``schema_of_variant``, which walks the whole value."""
    return F.try_variant_get(element, "$", "struct<_:variant>").isNotNull()
