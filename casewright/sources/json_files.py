"""Read JSON files of any size in splits that each parse as a small, standalone JSON document.

A file is split at commas between records, or between the values of a column or a topic. Each split
is prefixed with the brackets and keys open at its start, and suffixed with the closing brackets
needed at its end. If every split parses, the file is valid and the splits contain exactly its
values. A sequence of objects, each starting on a new line, is split at object boundaries instead.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import chain, pairwise
from typing import Any, NamedTuple, NoReturn

import numpy as np
import pyarrow as pa

from casewright.sources.copies import COMPRESSED_SUFFIX_PATTERN
from casewright.sources.splits import FileChunk

RECORDS, COLUMNS = "records", "columns"

_JSON_LINES_PATTERN = re.compile(
    rf"(?i)\.(jsonl|ndjson)({COMPRESSED_SUFFIX_PATTERN})?$"
)
# Never matches inside a JSON value: strings cannot contain raw newlines, and there is no comma.
_OBJECT_BOUNDARY_PATTERN = re.compile(rb"\}[ \t\r]*\n[ \t\r\n]*\{")
_MALFORMED_MESSAGE = "has malformed records"
_NESTED_OBJECT_PATTERN = re.compile(rb'\s*\{\s*"((?:[^"\\]|\\.)*)"\s*:\s*\{')
_CLOSING_BRACKETS = str.maketrans("[{", "]}")
_QUOTE, _COMMA = b'",'
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'[]{},"'))
_DEPTH_DELTA_BY_BYTE = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)]
)
# Same nesting limit as Spark's built-in JSON reader.
_MAX_DEPTH = 1000


class BracketSummary(NamedTuple):
    """The bracket structure of a block for one initial parser state. Positions are file offsets.

    Attributes:
        n_closed: Number of brackets opened before the block that it closes.
        commas: For each count of those brackets closed so far, the first comma directly inside
            the innermost one still open.
        opened: Brackets the block leaves open, each with the byte range from its key, if any,
            through the bracket. The start is None if the range begins in an earlier block.
        after_marks: Offset just past the block's last bracket or comma.
    """

    ends_in_string: bool
    n_closed: int
    commas: list[tuple[int, int]]
    opened: list[tuple[str, int | None, int]]
    after_marks: int | None


def summarize_brackets(text: bytes, offset: int) -> list[BracketSummary | None]:
    """Summarize a block as if starting outside, then inside, a string; None if nested too deeply."""
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    structural_positions = np.flatnonzero(_IS_STRUCTURAL_BYTE.take(data))
    is_quote = data[structural_positions] == _QUOTE
    has_odd_quotes = np.cumsum(is_quote) % 2 == 1

    def summarize(starts_in_string: bool) -> BracketSummary | None:
        token_positions = structural_positions[
            ~is_quote & (has_odd_quotes == starts_in_string)
        ]
        tokens = data[token_positions]
        ends = token_positions + offset + 1
        deltas = _DEPTH_DELTA_BY_BYTE[tokens]
        depth = np.cumsum(deltas)
        if np.abs(depth).max(initial=0) > _MAX_DEPTH:
            return None
        running_min_depth = np.minimum.accumulate(np.minimum(depth, 0))
        outer_commas = np.flatnonzero((tokens == _COMMA) & (depth == running_min_depth))
        levels, first_indices = np.unique(-depth[outer_commas], return_index=True)
        unclosed = np.flatnonzero(
            (deltas > 0) & (depth == np.minimum.accumulate(depth[::-1])[::-1])
        )
        return BracketSummary(
            starts_in_string != bool(is_quote.sum() % 2),
            -int(depth.min(initial=0)),
            list(
                zip(levels.tolist(), (ends[outer_commas[first_indices]] - 1).tolist())
            ),
            [
                (chr(tokens[i]), int(ends[i - 1]) if i else None, int(ends[i]))
                for i in unclosed
            ],
            int(ends[-1]) if len(ends) else None,
        )

    return [summarize(False), summarize(True)]


def _compute_splits(
    blocks: Sequence[FileChunk], splittable_nestings: Collection[str]
) -> Iterator[FileChunk]:
    """Split at each block's first eligible comma. ``note`` holds the open brackets at both ends."""
    split, start_stack = blocks[0], []
    in_string, stack, last_token_end = False, [], split.start
    for block in blocks:
        if block.note[in_string] is None or not (stack or block is blocks[0]):
            raise ValueError(_MALFORMED_MESSAGE)
        summary = BracketSummary(*block.note[in_string])
        if summary.n_closed >= max(len(stack), 1) + (block is blocks[-1]):
            raise ValueError(_MALFORMED_MESSAGE)
        for n_closed, comma_offset in summary.commas:
            end_stack = stack[: len(stack) - n_closed]
            if "".join(bracket for bracket, *_ in end_stack) in splittable_nestings:
                yield split._replace(end=comma_offset, note=[start_stack, end_stack])
                split = split._replace(start=comma_offset + 1)
                start_stack = end_stack
                break
        stack = stack[: len(stack) - summary.n_closed]
        stack += [
            (bracket, start or last_token_end, end)
            for bracket, start, end in summary.opened
        ]
        in_string, last_token_end = (
            summary.ends_in_string,
            summary.after_marks or last_token_end,
        )
    if stack or in_string:
        raise ValueError("has malformed records: it ends before they do")
    yield split._replace(end=split.size, note=[start_stack, []])


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"has malformed records: {constant} is not JSON")


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    if len(obj := dict(pairs)) < len(pairs):
        raise ValueError("has an object with the same key twice")
    return obj


def _parse_json_values(split: FileChunk) -> list:
    """Parse a split: multiple values for JSON Lines or an object sequence, otherwise a single one."""
    body = split.read().strip(b" \t\r\n")
    pairs_hook = None
    if _JSON_LINES_PATTERN.search(split.file):
        documents = body.split(b"\n")
    elif split.note is None or _OBJECT_BOUNDARY_PATTERN.search(body):
        offsets = [
            0,
            *(match.start() + 1 for match in _OBJECT_BOUNDARY_PATTERN.finditer(body)),
            len(body),
        ]
        documents = [body[start:end] for start, end in pairwise(offsets)]
    else:
        start_stack, end_stack = split.note
        if start_stack and body[:1] in b"]}" or end_stack and body[-1:] in b"[{":
            raise ValueError("has malformed records: a comma lacks a value")
        prefix = b"".join(
            split._replace(start=start, end=end).read() for _, start, end in start_stack
        ).lstrip()
        suffix = "".join(bracket for bracket, *_ in end_stack)[::-1].translate(
            _CLOSING_BRACKETS
        )
        documents = [prefix + body + suffix.encode()]
        # In a single large object, a duplicate key would silently overwrite an entire row or topic.
        pairs_hook = _reject_duplicate_keys if documents[0].startswith(b"{") else None
    decode = json.JSONDecoder(
        parse_constant=_reject_json_constant, object_pairs_hook=pairs_hook
    ).decode
    try:
        return [decode(document.decode()) for document in documents if document.strip()]
    except (json.JSONDecodeError, RecursionError) as error:
        raise ValueError(
            f"{_MALFORMED_MESSAGE}, in bytes {split.start} to {split.end}"
        ) from error


def _extract_records(values: list) -> list[dict]:
    records = [
        item for value in values for item in (value if type(value) is list else [value])
    ]
    if not all(type(record) is dict for record in records):
        raise ValueError("has malformed records: not all are objects")
    return records


def _coerce_to_type(value: Any, dtype: pa.DataType) -> Any:
    """Coerce a JSON value for an Arrow type. For string types, other values are serialized as JSON."""
    if value is None:
        return None
    if pa.types.is_string(dtype):
        if type(value) is not str:
            value = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        return value.encode(errors="replace")
    if pa.types.is_nested(dtype) and type(value) is not (
        list if pa.types.is_list(dtype) else dict
    ):
        raise TypeError(value)
    if pa.types.is_integer(dtype) and type(value) is not int:
        raise TypeError(value)
    if pa.types.is_list(dtype):
        item_type = dtype.value_type
        return [_coerce_to_type(item, item_type) for item in value]
    if pa.types.is_map(dtype):
        key_type, item_type = dtype.key_type, dtype.item_type
        return [
            (_coerce_to_type(k, key_type), _coerce_to_type(v, item_type))
            for k, v in value.items()
        ]
    return value


def _build_arrow_column(values: list, name: str, dtype: pa.DataType) -> pa.Array:
    if pa.types.is_string(dtype):
        with suppress(pa.ArrowException, UnicodeError):
            return pa.array(values, dtype)
    try:
        return pa.array([_coerce_to_type(value, dtype) for value in values], dtype)
    except (pa.ArrowException, TypeError, OverflowError) as error:
        raise ValueError(f"has a value in {name} that is no {dtype}") from error


class RecordDialect:
    """Parses tabular JSON: a record array, a single record, a record sequence or an object per column.

    A split's ``note`` is None for JSON Lines and object sequences.

    Args:
        schema: The columns to read.
        get_required: Maps a file path to the subset of those columns the file must contain.
    """

    delimiter = '"'

    def __init__(self, schema: pa.Schema, get_required: Callable[[str], Iterable[str]]):
        self._types = dict(zip(schema.names, schema.types))
        self._needed = get_required
        self._wants_objects = any(
            pa.types.is_map(t) or pa.types.is_struct(t) for t in schema.types
        )

    def separators(self, file: str) -> bytes:
        return b"\n" if _JSON_LINES_PATTERN.search(file) else b",{"

    def survey(self, block: FileChunk) -> list[BracketSummary | None] | int | None:
        """Return the offset of the block's first object boundary, or else its bracket summaries.

        Return None for JSON Lines and single-block files, which need no pre-scan.
        """
        if (
            _JSON_LINES_PATTERN.search(block.file)
            or block.end - block.start == block.size
        ):
            return None
        text = block.read()
        boundary = _OBJECT_BOUNDARY_PATTERN.search(text)
        return (
            block.start + boundary.start() + 1
            if boundary
            else summarize_brackets(text, block.start)
        )

    def _cuts_in_objects(self, first_key: str) -> list[str]:
        """Return the splittable bracket nestings of an object whose first value is also an object."""
        return [] if self._wants_objects else ["{", "{{"]

    def cut(self, blocks: Sequence[FileChunk]) -> Iterable[FileChunk]:
        first_block = blocks[0]
        if _JSON_LINES_PATTERN.search(first_block.file):
            return blocks
        if first_block.note is None:
            return [first_block._replace(note=[[], []])]
        if split_offsets := [
            block.note for block in blocks if isinstance(block.note, int)
        ]:
            bounds = pairwise([first_block.start, *split_offsets, first_block.size])
            return [
                first_block._replace(start=start, end=end, note=None)
                for start, end in bounds
            ]
        nested = _NESTED_OBJECT_PATTERN.match(first_block.peek())
        return _compute_splits(
            blocks, self._cuts_in_objects(nested[1].decode()) if nested else ["["]
        )

    def _by_record(self, records: list[dict]) -> dict[str, pa.Array]:
        arrays = {"_label": pa.nulls(len(records), pa.string())}
        for name, dtype in self._types.items():
            if any(name in record for record in records):
                arrays[name] = _build_arrow_column(
                    [record.get(name) for record in records], name, dtype
                )
        return arrays

    def _by_label(self, columns: dict[str, dict]) -> dict[str, pa.Array]:
        labels = list(dict.fromkeys(chain.from_iterable(columns.values())))
        arrays = {"_label": _build_arrow_column(labels, "the row labels", pa.string())}
        for name in self._types.keys() & columns.keys():
            arrays[name] = _build_arrow_column(
                list(map(columns[name].get, labels)), name, self._types[name]
            )
        return arrays

    def _parse(self, split: FileChunk) -> tuple[str, dict[str, pa.Array]]:
        match values := _parse_json_values(split):
            case [dict(obj)] if split.note and not self._wants_objects:
                if all(type(value) is dict for value in obj.values()):
                    return COLUMNS, self._by_label(obj)
                if any(split.note) or any(
                    type(obj.get(name)) is dict for name in self._types
                ):
                    raise ValueError("has a column that is not an object of row labels")
        return RECORDS, self._by_record(_extract_records(values))

    def arrays(self, split: FileChunk) -> dict[str, pa.Array]:
        """Return the requested columns present in a split, plus each row's ``_label``, if any."""
        return self._parse(split)[1]

    def inspect(self, split: FileChunk) -> FileChunk:
        layout, arrays = self._parse(split)
        missing = [name for name in self._needed(split.file) if name not in arrays]
        has_content = len(arrays) > 1 or len(arrays["_label"]) > 0
        return split._replace(form=layout, missing=missing if has_content else None)


class CorpusDialect(RecordDialect):
    """Parses any mix of language-to-topics objects and records with ``lang`` and ``topics``."""

    def _cuts_in_objects(self, first_key: str) -> list[str]:
        return [] if first_key in self._types else ["{", "{{", "{{["]

    def _parse(self, split: FileChunk) -> tuple[str, dict[str, pa.Array]]:
        values, records = _parse_json_values(split), []
        for obj in _extract_records(values):
            has_only_topics = all(
                isinstance(value, dict | None) for value in obj.values()
            )
            if has_only_topics and obj.keys().isdisjoint(self._types):
                records += [
                    {"lang": lang, "topics": topics} for lang, topics in obj.items()
                ]
            elif obj is values[0] and any(split.note or ()):
                raise ValueError("has other members beside its languages")
            else:
                records.append(obj)
        return RECORDS, self._by_record(records)
