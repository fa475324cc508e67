"""Column expressions that the corpus operators share. All are built-in functions."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    trim,
    xxhash64,
)

from casewright.operators.sizing import with_expensive_column


def text_or_empty(column: str | Column) -> Column:
    """A text column with null read as the empty text and invalid UTF-8 replaced."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def normalize_whitespace(text: Column) -> Column:
    """The words of a text, joined by one space."""
    return trim(regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " "))


def word_count(text: str | Column) -> Column:
    """The number of words, which ASCII white space separates; 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"[^ \t-\r]+")).cast("long")


def temp_column_name() -> str:
    """A name for a working column that no input can have."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and add its fields, replacing columns of the same names."""
    name = temp_column_name()
    rows = with_expensive_column(rows, name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def build_row_key(id_column: str, text_column: str) -> Column:
    """A key that is never null and tells rows apart even if their ids are null or repeated."""
    return F.struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    )
