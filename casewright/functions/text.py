"""Cleaning and classifying free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
)

from casewright.functions.expressions import ColumnOrName

# Unicode white space, which ends at U+3000, and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

_BARE_QUESTION_PATTERN = rf"\A{WHITE_SPACE_CLASS}*+(?i:how [td]o)(?![\p{{L}}\p{{N}}_])"


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove white space of any script from both ends; ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def slug(name: ColumnOrName) -> Column:
    """A folder-safe name: ``Filipino/Tagalog`` gives ``Filipino_Tagalog``. It may be empty."""
    return array_join(regexp_extract_all(name, lit("[A-Za-z0-9]+"), 0), "_")


def file_stem(file_name: ColumnOrName) -> Column:
    """A file name up to its last dot, if it has one."""
    return regexp_replace(file_name, r"\.[^.]*\z", "")


def with_context(context: ColumnOrName, request: ColumnOrName) -> Column:
    """A scenario, a space and the request; null if either is null or empty."""
    return concat(empty_to_null(context), lit(" "), empty_to_null(request))


def with_prefix(prefix: str, text: ColumnOrName) -> Column:
    """A fixed instruction followed by the text; null stays null."""
    return concat(lit(prefix), text)


def is_bare_question(prompt: ColumnOrName) -> Column:
    """Whether a prompt opens with the whole words "how to" or "how do"; false for null."""
    return coalesce(regexp_like(prompt, lit(_BARE_QUESTION_PATTERN)), lit(False))
