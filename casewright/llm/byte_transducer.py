"""Count words and characters in a single pass with a finite-state byte transducer.

The transducer has two states: between words and inside a word. One lookup table gives the output
flags for each state and UTF-8 byte, and another gives the next state. The next state depends only
on the byte, so all states can be computed up front and the whole batch is vectorized with NumPy.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from casewright.llm.batches import map_texts, build_struct_array
from casewright.llm.spans import ByteSpans, deduplicate_within_groups, concat_text_bytes

COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "n_symbols",
)

_BETWEEN_WORDS, _IN_WORD = range(2)
_OPENS_WORD, _CLOSES_WORD, _CAPITAL, _SYMBOL, _CONTINUES_CODE_POINT = (
    1 << n for n in range(5)
)
_COUNTS_SCHEMA = pa.struct(dict.fromkeys(COUNT_FIELDS, pa.int64()))


class ByteTransducer:
    """Transducer that detects words delimited by ASCII whitespace and the given ASCII ``symbols``."""

    def __init__(self, symbols: str):
        is_space = np.array([bytes([byte]).isspace() for byte in range(256)])
        self._next_state = np.where(is_space, _BETWEEN_WORDS, _IN_WORD).astype(
            np.uint16
        )
        self._output = np.zeros((2, 256), np.uint8)
        self._output[_BETWEEN_WORDS, ~is_space] = _OPENS_WORD
        self._output[_IN_WORD, is_space] = _CLOSES_WORD
        self._output[:, ord("A") : ord("Z") + 1] |= _CAPITAL
        self._output[:, list(symbols.encode("ascii"))] |= _SYMBOL
        self._output[:, 0x80:0xC0] |= _CONTINUES_CODE_POINT

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the output flags for each input byte."""
        states = np.full(len(data), _BETWEEN_WORDS, np.uint16)
        states[1:] = self._next_state.take(data[:-1])
        return self._output.take(states << 8 | data)

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``COUNT_FIELDS`` of each text. A space appended to each resets the state."""
        data, offsets = concat_text_bytes(texts, b" ")
        outputs = self.run(data)
        flagged_positions = np.flatnonzero(outputs != 0)
        flags = outputs[flagged_positions]

        def find_positions(flag: int) -> np.ndarray:
            return flagged_positions.compress(flags & flag != 0)

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(positions, offsets))

        starts = find_positions(_OPENS_WORD)
        n_words = count_per_text(starts)
        text_ids = np.repeat(np.arange(len(texts)), n_words)
        distinct = deduplicate_within_groups(
            ByteSpans(data, starts, find_positions(_CLOSES_WORD)), text_ids
        )
        return build_struct_array(
            _COUNTS_SCHEMA,
            n_words,
            np.bincount(text_ids[distinct], minlength=len(texts)),
            count_per_text(find_positions(_CAPITAL)),
            np.diff(offsets)
            - 1
            - count_per_text(find_positions(_CONTINUES_CODE_POINT)),
            count_per_text(find_positions(_SYMBOL)),
        )


def text_counts(text: str | Column, symbols: str = "#$%&*|") -> Column:
    """Return a struct column with the ``COUNT_FIELDS`` of each text. All counts are 0 for null.

    Word comparison is case-sensitive, and only ``A`` to ``Z`` count as capitals.
    """
    return map_texts(ByteTransducer(symbols).count, _COUNTS_SCHEMA, text)
