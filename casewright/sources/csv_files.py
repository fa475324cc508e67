"""Find record boundaries in CSV files of any size, validate them and parse their fields.

A quote opens a quoted field only as the field's first character; elsewhere in an unquoted field it
is literal. At the start of a line the parser is thus either inside or outside a quoted field.
"""

import csv
import io
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv

from casewright.sources.splits import FileChunk

_QUOTE, _COMMA, _LF, _CR = b'",\n\r'
_IS_CELL_TERMINATOR = np.isin(np.arange(256), [_COMMA, _LF, _CR])


class BlockStructure(NamedTuple):
    """The structure of a block for one initial quote state. Positions are file byte offsets.

    Attributes:
        stray_quote: The offset of the first closing quote followed by more text in the same field.
        records: The end offset and comma count of the block's first record, which may start in an
            earlier block, and of the remaining records with the fewest and the most commas.
        open_commas: The number of commas after the last complete record.
    """

    ends_quoted: bool
    stray_quote: int | None
    records: list[tuple[int, int]]
    open_commas: int


def scan_block_structures(text: bytes, offset: int) -> list[BlockStructure]:
    """Scan whole lines at ``offset`` for both initial states: unquoted, then quoted."""
    data = np.frombuffer(b"\n" + text + b"\n", np.uint8)
    quotes = np.flatnonzero(data == _QUOTE)
    run_starts = quotes[data[quotes - 1] != _QUOTE]
    run_ends = quotes[data[quotes + 1] != _QUOTE]
    delimiters = np.flatnonzero((data == _COMMA) | (data == _LF) | (data == _CR))[1:]
    runs_before = np.searchsorted(run_starts, delimiters)
    # An even-length run of quotes preserves the state. An odd-length run toggles it at the start
    # of a field; anywhere else it resets it to unquoted, as a closing quote or as literal text.
    is_odd = (run_ends - run_starts) % 2 == 0
    starts_field = _IS_CELL_TERMINATOR[data[run_starts - 1]]
    toggles = np.cumsum(is_odd & starts_field)
    toggles_at_reset = np.maximum.accumulate(
        np.where(is_odd & ~starts_field, toggles, -1)
    )

    def scan_from_state(starts_quoted: bool) -> BlockStructure:
        baseline = np.where(toggles_at_reset < 0, -int(starts_quoted), toggles_at_reset)
        is_quoted = np.append(starts_quoted, (toggles - baseline) % 2 == 1)
        closes_field = ~is_quoted[1:] & (is_quoted[:-1] | starts_field)
        stray_quotes = run_ends[closes_field & ~_IS_CELL_TERMINATOR[data[run_ends + 1]]]
        unquoted_delimiters = delimiters[~is_quoted[runs_before]]
        is_comma = data[unquoted_delimiters] == _COMMA
        prev_bytes = data[unquoted_delimiters - 1]
        record_ends = np.flatnonzero(
            ~is_comma & (prev_bytes != _LF) & (prev_bytes != _CR)
        )
        comma_counts = np.diff(np.cumsum(is_comma)[record_ends], prepend=0)
        indices_to_check = (
            [0, 1 + comma_counts[1:].argmin(), 1 + comma_counts[1:].argmax()]
            if len(record_ends) > 1
            else [0]
        )
        return BlockStructure(
            bool(is_quoted[-1]),
            offset + int(stray_quotes[0]) - 1 if len(stray_quotes) else None,
            [
                (
                    offset + int(unquoted_delimiters[record_ends[i]]) - 1,
                    int(comma_counts[i]),
                )
                for i in indices_to_check
                if len(record_ends)
            ],
            int(is_comma.sum() - comma_counts.sum()),
        )

    return [scan_from_state(False), scan_from_state(True)]


class CsvDialect:
    """Splits CSV files and validates them in full as it does so, so nothing is parsed twice.

    Each split's ``form`` holds the file's header as JSON.

    Args:
        get_required_columns: Returns the required columns for a file path.
        aliases: A mapping from header to column name, where the two differ.
    """

    delimiter = "\n"

    def __init__(
        self,
        get_required_columns: Callable[[str], Iterable[str]],
        aliases: Mapping[str, str],
    ):
        self._needed = get_required_columns
        self._aliases = aliases

    def separators(self, file: str) -> bytes:
        return b"\r\n"

    def survey(self, block: FileChunk) -> list[BlockStructure]:
        text = block.read()
        text.decode()
        return scan_block_structures(text, block.start)

    def _header(self, first_block: FileChunk) -> list[str]:
        with io.TextIOWrapper(first_block.open(), "utf-8-sig", newline="") as lines:
            try:
                headers = next(filter(None, csv.reader(lines)), [])
            except csv.Error as error:
                raise ValueError(f"does not start with a header: {error}") from error
        columns = [
            self._aliases.get(header, header) or f"_c{i}"
            for i, header in enumerate(headers)
        ]
        if len(set(columns)) < len(columns):
            raise ValueError("does not start with a header of distinct names")
        return columns

    def cut(self, blocks: Sequence[FileChunk]) -> Iterator[FileChunk]:
        """Split at the first record end in each later block. ``note`` is the row count to skip."""
        columns = self._header(blocks[0])
        missing = [name for name in self._needed(blocks[0].file) if name not in columns]
        split = blocks[0]._replace(note=1, form=json.dumps(columns), missing=missing)
        is_quoted, pending_commas = False, 0
        for block in blocks:
            structure = BlockStructure(*block.note[is_quoted])
            if structure.stray_quote is not None:
                raise ValueError(f"has a stray quote at byte {structure.stray_quote}")
            for end, comma_count in structure.records:
                if pending_commas + comma_count + 1 != len(columns):
                    reason = f"a record without exactly {len(columns)} cells"
                    raise ValueError(f"has {reason}, which ends at byte {end}")
                pending_commas = 0
            if structure.records and block is not blocks[0]:
                yield split._replace(end=structure.records[0][0])
                split = split._replace(start=structure.records[0][0], note=0)
            is_quoted = structure.ends_quoted
            pending_commas = pending_commas + structure.open_commas
        if is_quoted:
            raise ValueError("has a quote that is never closed")
        if columns:
            yield split._replace(end=split.size)


def cells(split: FileChunk, wanted: Sequence[str]) -> dict[str, pa.ChunkedArray]:
    """Parse a split's ``wanted`` columns, or its first if none exist. Empty fields are null."""
    columns = json.loads(split.form)
    selected_columns = [name for name in wanted if name in columns] or columns[:1]
    # The leading blank line stops Arrow from treating the start of a field as a byte-order mark.
    text = b"\n" + split.read() + b"\n"
    table = arrow_csv.read_csv(
        pa.BufferReader(text),
        arrow_csv.ReadOptions(
            column_names=columns, block_size=len(text), use_threads=False
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(selected_columns, pa.string()),
            include_columns=selected_columns,
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    return {name: table[name][split.note :] for name in selected_columns}
