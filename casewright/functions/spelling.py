"""Cipher encoders and decoders implemented as Arrow UDFs.

Spark has no strict GBK codec and no decoder for backslash escapes. It can encode text character by
character, but only in interpreted lambdas, which are several times slower than the vectorized
lookups here. Text that cannot be converted returns null, so one bad row never fails a job.
"""

import re
import sys
import warnings
from collections.abc import Callable
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from casewright.functions.alphabets import (
    MORSE,
    MORSE_DECODE_MAP,
    ASCII_UNPRINTABLE_MAP,
)

RewriteRule = Callable[[Any], str | None]

# Peak memory is about 20x the input size, so batches are processed in slices of this size.
_SLICE_BYTES = 1 << 20
_CODE_POINT = re.compile("0*([0-9]{1,7})")
# Matches a run of byte escapes, or an escape with blank or truncated digits, which is dropped.
_BYTE_ESCAPES = re.compile(r"((?:\\x[0-9a-fA-F]{2})++|\\x(?:\s\s|\s?\Z))", re.ASCII)


def _apply_arrow_udf(text: Column, transform: Callable[[pa.Array], pa.Array]) -> Column:
    def transform_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        slice_rows = max(1, len(texts) * _SLICE_BYTES // texts.nbytes)
        slices = (
            texts.slice(start, slice_rows) for start in range(0, len(texts), slice_rows)
        )
        return pa.concat_arrays([transform(batch_slice) for batch_slice in slices])

    return arrow_udf(transform_batch, StringType())(text)


def _apply_rule(rule: RewriteRule, values: pa.Array) -> pa.Array:
    def try_apply(value: Any) -> str | None:
        try:
            return None if value is None else rule(value)
        except UnicodeError:
            return None

    # Unknown backslash escapes are preserved on purpose, but Python emits a warning for each one.
    with warnings.catch_warnings(action="ignore", category=DeprecationWarning):
        return pa.array(
            map(try_apply, values.to_numpy(zero_copy_only=False)), pa.string()
        )


def _rewrite_tokens(rule: RewriteRule, tokens: pa.ListArray) -> pa.Array:
    """Apply ``rule`` once per distinct token in a batch and concatenate each row's results.

    A row is null if any of its tokens maps to null.
    """
    dict_encoded = tokens.values.dictionary_encode()
    rewritten = _apply_rule(rule, dict_encoded.dictionary).take(dict_encoded.indices)
    rows = pa.ListArray.from_arrays(tokens.offsets, rewritten, mask=tokens.is_null())
    return pc.binary_join(rows, "")


def _encode_characters(spell: RewriteRule, texts: pa.Array) -> pa.Array:
    """Encode every character except newlines with ``spell``, and append a trailing newline."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n").fill_null("")
    utf32 = "".join(lines.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    offsets = np.insert(pc.utf8_length(lines).to_numpy().cumsum(), 0, 0)
    code_points = pa.ListArray.from_arrays(
        offsets, np.frombuffer(utf32, "<i4"), mask=texts.is_null()
    )
    return _rewrite_tokens(
        lambda cp: "\n" if chr(cp) == "\n" else spell(chr(cp)), code_points
    )


def to_code_points(text: Column) -> Column:
    """Encode each character as its decimal code point followed by a space."""
    return _apply_arrow_udf(
        text, partial(_encode_characters, lambda char: f"{ord(char)} ")
    )


def from_code_points(text: Column) -> Column:
    """Decode decimal code points, keeping other tokens and dropping the whitespace between them."""

    def decode_token(token: str) -> str:
        if match := _CODE_POINT.fullmatch(token):
            code_point = int(match[1])
            if code_point <= sys.maxunicode and not 0xD800 <= code_point <= 0xDFFF:
                return chr(code_point)
        return token

    return _apply_arrow_udf(
        text,
        lambda texts: _rewrite_tokens(decode_token, pc.utf8_split_whitespace(texts)),
    )


def to_morse(text: Column) -> Column:
    """Encode uppercased text as space-terminated Morse codes, keeping unmapped characters."""

    def encode_char(char: str) -> str:
        return (
            char
            if char == " "
            else "".join(f"{MORSE.get(upper, upper)} " for upper in char.upper())
        )

    return _apply_arrow_udf(text, partial(_encode_characters, encode_char))


def _build_morse_segment_pattern(prefix: str = "") -> str:
    """Build a regex for the shortest space-terminated text completing ``prefix`` to a valid code."""
    alternatives = ["[^-. ]*+ "] if prefix in MORSE_DECODE_MAP else []
    continuations = [
        re.escape(symbol) + _build_morse_segment_pattern(prefix + symbol)
        for symbol in ".-"
        if any(code.startswith(prefix + symbol) for code in MORSE_DECODE_MAP)
    ]
    if continuations:
        alternatives.append(f"[^-.]*+(?:{'|'.join(continuations)})")
    return f"(?:{'|'.join(alternatives)})"


_MORSE_SEGMENT_PATTERN = re.compile(
    f"{_build_morse_segment_pattern()}|.+".encode(), re.DOTALL
)


def _decode_morse_segment(stretch: bytes) -> str | None:
    """Remove a segment's dots and dashes and replace its trailing space with their decoded value."""
    passthrough = stretch.translate(None, b".-").decode()
    if not stretch.endswith(b" "):
        return passthrough
    decoded = MORSE_DECODE_MAP.get(re.sub(rb"[^-.]+", b"", stretch).decode())
    return decoded and passthrough[:-1] + decoded


def from_morse(text: Column) -> Column:
    """Decode Morse code, pass other characters through, and append a newline.

    A code is decoded at the next space. An unrecognized code keeps accumulating dots and dashes
    until it becomes valid; if it never does, all later codes are lost. To avoid tracking this
    state, the text is split into segments with one valid code each, which are decoded
    independently. The fast path splits after every space; rows where that fails use a regex.
    """

    def decode_malformed(line: bytes) -> str:
        return "".join(map(_decode_morse_segment, _MORSE_SEGMENT_PATTERN.findall(line)))

    def decode_batch(texts: pa.Array) -> pa.Array:
        lines = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        # The byte 0xFF never occurs in UTF-8, so it is safe to use as a delimiter.
        segments = pc.split_pattern(
            pc.replace_substring(lines, b" ", b" \xff"), b"\xff"
        )
        decoded = _rewrite_tokens(_decode_morse_segment, segments)
        return pc.coalesce(
            decoded,
            _apply_rule(decode_malformed, pc.if_else(decoded.is_null(), lines, None)),
        )

    return _apply_arrow_udf(text, decode_batch)


def to_gbk_escapes(text: Column) -> Column:
    r"""Encode non-ASCII characters as ``\xhh`` per GBK byte, or return null if any is not in GBK.

    If a character's trail byte is ASCII, only that byte is emitted. The exception is a backslash,
    which is doubled and keeps the lead byte's escape.
    """

    def encode_char(char: str) -> str:
        if char.isascii():
            return ASCII_UNPRINTABLE_MAP.get(char, char)
        lead, trail = char.encode("gbk")
        if chr(trail) == "\\":
            return rf"\x{lead:x}\\"
        return chr(trail) if trail < 0x80 else rf"\x{lead:x}\x{trail:x}"

    return _apply_arrow_udf(text, partial(_encode_characters, encode_char))


def from_byte_escapes(text: Column, encoding: str) -> Column:
    r"""Unescape ``\xhh`` sequences and strictly decode the bytes. Returns null if either fails."""

    def unescape(value: str) -> str | None:
        parts = _BYTE_ESCAPES.split(value)
        if any("\\x" in literal for literal in parts[::2]):
            return None
        parts[::2] = [literal.encode(encoding) for literal in parts[::2]]
        parts[1::2] = [bytes.fromhex(run.replace("\\x", "")) for run in parts[1::2]]
        return b"".join(parts).decode(encoding)

    return _apply_arrow_udf(text, partial(_apply_rule, unescape))


def from_unicode_escapes(text: Column) -> Column:
    """Decode string-literal escapes, returning null if any is malformed or yields a surrogate."""

    def unescape(value: str) -> str:
        unescaped = value.encode().decode("unicode_escape")
        return unescaped.encode(errors="strict").decode()

    return _apply_arrow_udf(text, partial(_apply_rule, unescape))
