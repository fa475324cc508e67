"""Column functions for conversations stored as arrays of ``{role, content}`` turns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    forall,
    isnotnull,
    lit,
    named_struct,
    reverse,
    size,
    try_element_at,
    try_variant_get,
    when,
)

from casewright.functions.expressions import ColumnOrName, bind_once
from casewright.functions.json_text import is_string, is_string_or_null, parse_array

# Variants preserve the JSON type; a string field would silently coerce numbers and arrays.
_RAW_TURN_SCHEMA = "struct<role:variant,content:variant>"
_TURNS_SCHEMA = "array<struct<role:string,content:string>>"


def make_turn(role: str, content: ColumnOrName) -> Column:
    return named_struct(lit("role"), lit(role), lit("content"), content)


def parse_turns(text: ColumnOrName) -> Column:
    """Parse a JSON conversation into an array of turns, returning null if it is invalid.

    Every element must be an object with a string ``role`` and a ``content`` that is a string,
    null or missing. Other keys are dropped.
    """

    def is_valid_turn(turn: Column) -> Column:
        return is_string(turn["role"]) & is_string_or_null(turn["content"])

    return bind_once(
        parse_array(text, _RAW_TURN_SCHEMA),
        lambda turns: when(forall(turns, is_valid_turn), turns.cast(_TURNS_SCHEMA)),
    )


def trim_to_last_user(turns: Column) -> Column:
    """Drop all turns after the last ``user`` turn. Returns an empty array if there is none."""
    position_from_end = array_position(reverse(turns["role"]), "user")
    trimmed_length = when(
        position_from_end > 0, size(turns) - position_from_end + 1
    ).otherwise(0)
    return F.slice(turns, 1, trimmed_length)


def final_prompt(turns: ColumnOrName) -> Column:
    return try_element_at(turns, lit(-1))["content"]


def count_user_turns(messages: ColumnOrName) -> Column:
    """Count the ``user`` turns in a JSON string. Returns null unless it is an array of objects."""

    def is_user(turn: Column) -> Column:
        return turn["role"].cast("string") == "user"

    return bind_once(
        parse_array(messages, "struct<role:variant>"),
        lambda turns: when(forall(turns, isnotnull), size(F.filter(turns, is_user))),
    )


def closing_user_text(messages: ColumnOrName) -> Column:
    """Return the text of a JSON array's last element if it is a ``user`` turn, otherwise null."""

    def extract_user_text(last_turn: Column) -> Column:
        content = try_variant_get(last_turn, "$.content", "variant")
        is_user = try_variant_get(last_turn, "$.role", "string") == "user"
        return when(is_user & is_string(content), content.cast("string"))

    return bind_once(try_element_at(parse_array(messages), lit(-1)), extract_user_text)
