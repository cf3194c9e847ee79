"""Serialize a ranked byte-level vocabulary as a SentencePiece BPE model.

SentencePiece merges characters, so each byte is mapped to its own character. It merges the
highest-scoring pair first and the leftmost on ties, so scoring pieces by negative rank reproduces
the merges of byte-level BPE. The few protobuf fields required are encoded directly.
"""

import base64
import struct
from collections.abc import Mapping
from pathlib import Path

# Bytes map to U+0100..U+01FF, a range in which SentencePiece treats no character specially.
_BYTE_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_PIECE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_PIECE.items()}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_BPE = 2

# Scores are 32-bit floats, which represent integers exactly up to this value.
_MAX_RANK = 1 << 24


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def to_piece(token: bytes) -> str:
    """Convert a token's bytes to a piece string with one character per byte."""
    return token.decode("latin-1").translate(_BYTE_TO_PIECE)


def from_piece(piece: str) -> bytes:
    """Convert a piece string back to bytes; the inverse of ``to_piece``."""
    return piece.translate(_PIECE_TO_BYTE).encode("latin-1")


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a model that uses the ranks as piece ids and does not normalize its input."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
    if (
        len(tokens_by_rank) < len(ranks)
        or min(tokens_by_rank) < 0
        or max(tokens_by_rank) > _MAX_RANK
    ):
        raise ValueError(f"Ranks must be distinct and lie between 0 and {_MAX_RANK}.")
    pieces = [
        (
            _encode_piece(to_piece(tokens_by_rank[rank]), -rank, _NORMAL)
            if tokens_by_rank.get(rank)
            else _encode_piece(f"<free {rank}>", 0, _CONTROL)
        )
        for rank in range(max(tokens_by_rank) + 1)
    ]
    normalizer_spec = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_field(option, 0)
        for option in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    return (
        b"".join(pieces)
        + _encode_piece("<unk>", 0, _UNKNOWN)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _BPE))
        + _encode_field(_MODEL_NORMALIZER, normalizer_spec)
    )


def _encode_piece(text: str, score: int, piece_type: int) -> bytes:
    fields = {
        _PIECE_TEXT: text.encode(),
        _PIECE_SCORE: float(score),
        _PIECE_TYPE: piece_type,
    }
    return _encode_field(
        _MODEL_PIECE, b"".join(_encode_field(*field) for field in fields.items())
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
