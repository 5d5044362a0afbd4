"""Read the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

SPACE_MARKER = "\u2581"

# Piece types, matching the enum values in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class PieceModel(NamedTuple):
    """Pieces with their scores and types, indexed by token id. Pieces with higher scores are merged first."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    leading_space: bool = True
    unknown_text: str = " \u2047 "


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protocol buffer message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def read_piece_model(path: str) -> PieceModel:
    """Read a model file. The path only needs to be accessible to the submitting process.

    The model must use BPE with byte fallback, apply no normalisation, and have no user-defined
    pieces. Any other model raises ``ValueError``, since it would produce incorrect token ids.
    """
    with open(path, "rb") as file:
        model_fields = list(_fields(file.read()))
    entries = [dict(_fields(value)) for number, value in model_fields if number == 1]
    trainer, normaliser = (
        dict(_fields(dict(model_fields).get(number, b""))) for number in (2, 3)
    )
    model = PieceModel(
        pieces=[entry[1].decode() for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=[entry.get(3, NORMAL) for entry in entries],
        leading_space=bool(normaliser.get(3, True)),
        unknown_text=trainer.get(44, " \u2047 ".encode()).decode(),
    )
    normal_pieces = {
        piece
        for piece, kind in zip(model.pieces, model.kinds, strict=True)
        if kind == NORMAL
    }
    requirements = {
        "be of the BPE type": trainer.get(3) == 2,
        "fall back to bytes": model.kinds.count(BYTE) == 256,
        "leave characters and spaces as they are": not (
            normaliser.get(2) or normaliser.get(4, True)
        ),
        "mark spaces at the start of words": normaliser.get(5, True)
        and not trainer.get(24),
        "have no piece that spans words": not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in normal_pieces
        ),
        "have a piece for each character of its pieces": normal_pieces.issuperset(
            "".join(normal_pieces)
        ),
        "have no user-defined or unused pieces": set(model.kinds)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if unmet := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"the model in {path} must {' and '.join(unmet)}")
    return model
