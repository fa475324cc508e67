"""Strict JSON parsing and compact JSON serialization for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    equal_null,
    from_json,
    get,
    is_variant_null,
    isnull,
    lit,
    map_keys,
    schema_of_variant,
    size,
    to_json,
    when,
    xxhash64,
)

from casewright.functions.expressions import ColumnOrName, bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_array(text: ColumnOrName, element_type: str = "variant") -> Column:
    """Parse text containing exactly one JSON array, returning null for any other input.

    On its own, ``from_json`` ignores trailing content and treats a single object as a one-element
    array. Wrapping the text in an outer object turns both into errors. The wrapper's last key is
    a hash of the text, which acts as an end sentinel that the input cannot forge.
    """

    def parse(text: Column) -> Column:
        sentinel = xxhash64(text).cast("string")
        wrapped_json = concat(lit('{"":['), text, lit('],"'), sentinel, lit('":null}'))

        def unwrap(wrapper: Column) -> Column:
            is_single_value = (map_keys(wrapper) == array(lit(""), sentinel)) & (
                size(wrapper[""]) == 1
            )
            return when(is_single_value, get(wrapper[""], 0))

        wrapper_schema = f"map<string,array<array<{element_type}>>>"
        return bind_once(
            from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
        )

    return bind_once(text, parse)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string. Returns false for SQL null."""
    return equal_null(schema_of_variant(value), lit("STRING"))


def is_string_or_null(value: Column) -> Column:
    """Check whether a variant is a JSON string, JSON null or SQL null."""
    return isnull(value) | is_variant_null(value) | is_string(value)


def compact_json(value: ColumnOrName) -> Column:
    """Serialize to compact JSON, keeping null fields and escaping only what JSON requires."""
    return to_json(value, {"ignoreNullFields": "false"})
