"""Strict JSON parsing, flattening of objects with unknown schemas, and JSON serialization."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# With this setting, variant parsing keeps the last value of a duplicate key instead of rejecting the document.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FIELD_MAP_TYPE = "map<string, variant>"

# Random field name, so that input data cannot forge the sentinel.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_full_text(
    text: Column,
    parse_array: Callable[[Column], Column],
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse `text` as exactly one JSON value, returning null if it is invalid or has trailing content.

    Spark's parsers ignore anything after the first value, so the text is wrapped in a two-element array whose
    second element is a random sentinel. Input that closes the array early cannot supply that sentinel.
    """

    def unwrap(entries: Column) -> Column:
        return F.when(
            (F.size(entries) == 2) & get_sentinel(F.get(entries, 1)).isNotNull(),
            F.get(entries, 0),
        )

    return _evaluate_once(
        parse_array(F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))),
        unwrap,
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct with the given schema, returning null if the text is not a valid object."""
    array_schema = f"array<struct<{schema}, {_END_SENTINEL} boolean>>"
    parsed = _parse_full_text(
        text,
        lambda wrapped: F.from_json(wrapped, array_schema, _STRICT_JSON_OPTIONS),
        lambda last: last[_END_SENTINEL],
    )
    return _evaluate_once(parsed, lambda fields: fields.dropFields(_END_SENTINEL))


def parse_value(text: Column) -> Column:
    """Parse JSON text into a variant, returning null if it is invalid."""
    return _parse_full_text(
        text,
        lambda wrapped: F.try_parse_json(wrapped).try_cast("array<variant>"),
        lambda last: F.try_variant_get(last, f"$.{_END_SENTINEL}", "boolean"),
    )


def is_object(value: Column) -> Column:
    """Return whether a variant holds a JSON object."""
    return value.try_cast("struct<>").isNotNull()


def with_fields(record: Column, columns: Sequence[str]) -> Column:
    """Convert a variant object to a map and add the given columns, overwriting fields with the same name."""
    retained_fields = F.map_filter(
        record.try_cast(_FIELD_MAP_TYPE), lambda name, _: ~name.isin(*columns)
    )
    values = F.array(*[F.col(name).cast("variant") for name in columns])
    return F.map_concat(
        retained_fields, F.map_from_arrays(F.lit(list(columns)), values)
    )


def extract_leaf_fields(record: Column) -> Column:
    """Return the `path` and `value` of every non-object field in a variant object, at any depth.

    A path is an array of field names. This is expensive per row, so pass only one record per distinct schema.
    """

    def get_children(parent: Column) -> Column:
        def build_child(field: Column) -> Column:
            return F.struct(
                F.array_append(parent["path"], field["key"]).alias("path"),
                field["value"].alias("value"),
            )

        return F.transform(
            F.map_entries(parent["value"].try_cast(_FIELD_MAP_TYPE)), build_child
        )

    def flatten_one_level(entries: Column, _: Column) -> Column:
        return F.flatten(
            F.transform(
                entries, lambda entry: F.coalesce(get_children(entry), F.array(entry))
            )
        )

    root = F.array(F.struct(F.array(), record)).cast(
        "array<struct<path: array<string>, value: variant>>"
    )
    # The number of opening braces is an upper bound on the nesting depth.
    levels = F.array_repeat(F.lit(0), F.regexp_count(F.to_json(record), F.lit(r"\{")))
    return F.aggregate(levels, root, flatten_one_level)


def text_at(record: Column, path: Sequence[str]) -> Column:
    """Extract the value at a field path in a variant as a string. Arrays become JSON text and objects become null."""
    # Spark's path syntax is faster, but it cannot express every field name.
    if all(name.isascii() and name.isidentifier() for name in path):
        value, text = (
            F.try_variant_get(record, ".".join(["$", *path]), data_type)
            for data_type in ("variant", "string")
        )
    else:
        value = reduce(
            lambda parent, name: parent.try_cast(_FIELD_MAP_TYPE)[name], path, record
        )
        text = value.cast("string")
    # Objects always start with a brace, so the prefix test usually short-circuits the more expensive check.
    return F.when(~(text.startswith("{") & is_object(value)), text)


def to_json_record(value: Column, **options: str) -> Column:
    """Serialize a struct to JSON, including null fields and formatting timestamps in UTC."""
    return F.to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC", **options})
