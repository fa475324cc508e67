"""Parser for SentencePiece model files, which are serialized protocol buffers."""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

# Enum values that the file format defines for piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
SPACE_MARK = "▁"


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """The model fields needed to encode and decode. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_rules: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        wire_type = tag & 7
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, fields.get(3, NORMAL))


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model, rejecting unsupported features that would change the encoding."""
    fields = list(_fields(content))
    trainer_spec, normalizer_spec = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (2, 3)
    )
    model = PieceModel(
        pieces=tuple(
            _parse_piece(value) for field_number, value in fields if field_number == 1
        ),
        algorithm=trainer_spec.get(3, UNIGRAM),
        byte_fallback=bool(trainer_spec.get(35, False)),
        unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
        character_rules=normalizer_spec.get(2, b""),
        add_dummy_prefix=bool(normalizer_spec.get(3, True)),
        remove_extra_spaces=bool(normalizer_spec.get(4, True)),
    )
    unsupported = {
        "word and character models": model.algorithm not in (UNIGRAM, BPE),
        "user-defined or unused pieces": {USER_DEFINED, UNUSED}
        & {p.kind for p in model.pieces},
        "spaces as suffixes": trainer_spec.get(24, False),
        "unescaped spaces": not normalizer_spec.get(5, True),
    }
    if found := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(f"not supported: {', '.join(found)}")
    return model


def read_model(path: str | Path) -> PieceModel:
    return parse_model(Path(path).read_bytes())
