"""Parse SentencePiece model metadata that the `sentencepiece` package does not expose."""

from collections.abc import Iterator
from typing import NamedTuple

# Field numbers and enum values from SentencePiece's protobuf model schema.
_PIECE = 1
_TRAINER = 2
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_USER_DEFINED = 4
_MODEL_TYPE_NAMES = {1: "unigram", 2: "byte-pair", 3: "word", 4: "character"}

_VARINT = 0
_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}


class ModelMetadata(NamedTuple):
    """The model's tokenization algorithm and the ids of its user-defined symbols, which are never split or merged."""

    kind: str
    symbol_ids: frozenset[int]


def parse_model_metadata(model: bytes) -> ModelMetadata:
    piece_types, trainer_spec = [], {}
    for field_number, value in _iter_fields(model):
        if field_number == _PIECE:
            piece_types.append(dict(_iter_fields(value)).get(_PIECE_TYPE))
        elif field_number == _TRAINER:
            trainer_spec.update(_iter_fields(value))
    symbol_ids = frozenset(
        piece_id
        for piece_id, piece_type in enumerate(piece_types)
        if piece_type == _USER_DEFINED
    )
    return ModelMetadata(
        _MODEL_TYPE_NAMES[trainer_spec.get(_MODEL_TYPE, 1)], symbol_ids
    )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == _DELIMITED
                else (_FIXED_BYTES[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    """Decode the varint at `offset` and return its value and the offset of the next byte."""
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
