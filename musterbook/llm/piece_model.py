"""Parser for SentencePiece protobuf model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges_pairs: bool
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model with byte fallback.

        Raises ``ValueError`` if the model uses features that the transducer does not support.
        """
        model_fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model = cls(
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            merges_pairs=trainer_spec.get(3, UNIGRAM) == BPE,
            adds_prefix=bool(normalizer_spec.get(3, True)),
            trims_spaces=bool(normalizer_spec.get(4, True)),
        )
        feature_checks = {
            "a word or character model": trainer_spec.get(3, UNIGRAM)
            not in (UNIGRAM, BPE),
            "no byte fallback": not trainer_spec.get(35),
            "spaces at the end of pieces": trainer_spec.get(24),
            "a character map": normalizer_spec.get(2),
            "unescaped spaces": not normalizer_spec.get(5, True),
            "trimmed spaces without a prefix": model.trims_spaces
            and not model.adds_prefix,
            "user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(model.kinds),
        }
        if unsupported := [
            feature for feature, present in feature_checks.items() if present
        ]:
            raise ValueError(
                f"{path} can't be compiled, because it has {' and '.join(unsupported)}."
            )
        return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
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


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
