"""Parse the vocabulary of a SentencePiece BPE model from its protobuf file."""

import struct
from collections import defaultdict
from dataclasses import dataclass

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece model schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_MARK_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
# Byte sizes of the fixed-width protobuf wire types.
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A parsed vocabulary. Pieces use plain spaces; ``surfaces`` holds each id's decoded bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    adds_space: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE model with byte fallback and no normalization. Others raise ``ValueError``."""
        model_fields = _parse_fields(content)
        trainer, normalizer, denormalizer = (
            _parse_message(b"".join(model_fields[field]))
            for field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        ids = {}
        scores = {}
        byte_ids = {}
        control_ids = {}
        surfaces = []
        for token_id, piece in enumerate(map(_parse_message, model_fields[_PIECES])):
            name = piece[_TEXT]
            piece_type = piece.get(_KIND, _NORMAL)
            if piece_type == _NORMAL:
                text = name.decode().replace(SPACE_MARK, " ")
                ids[text] = token_id
                (scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes([int(name[1:-1], 16)]))
                byte_ids[surfaces[-1]] = token_id
            elif piece_type == _CONTROL:
                control_ids[name] = token_id
                surfaces.append(b"")
            elif piece_type == _UNKNOWN:
                surfaces.append(trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))
            else:
                raise ValueError(
                    "models with user-defined or unused pieces are not supported"
                )

        bos = trainer.get(_BEGIN_PIECE, b"<s>")
        eos = trainer.get(_END_PIECE, b"</s>")
        character_map = normalizer.get(_CHARACTER_MAP) or denormalizer.get(
            _CHARACTER_MAP
        )
        requirements = {
            "be of type BPE": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "fall back to bytes": len(byte_ids) == 256,
            "have begin and end pieces": bos in control_ids and eos in control_ids,
            "leave text as it is": not character_map
            and not normalizer.get(_TRIM_SPACES, 1),
            "have spaces only at the front of pieces": normalizer.get(_MARK_SPACES, 1)
            and not trainer.get(_SPACE_AS_SUFFIX)
            and not any(" " in text.lstrip(" ") for text in ids),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model must {' and '.join(unmet)}")
        ids_by_byte = [token_id for _, token_id in sorted(byte_ids.items())]
        adds_space = bool(normalizer.get(_DUMMY_PREFIX, 1))
        return cls(
            ids,
            scores,
            ids_by_byte,
            surfaces,
            control_ids[bos],
            control_ids[eos],
            adds_space,
        )


def _parse_message(content: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(content).items()
    }


def _parse_fields(content: bytes) -> defaultdict[int, list]:
    """Return a message's values grouped by field number: integers for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0
    while position < len(content):
        tag, position = _read_varint(content, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _FIXED_WIRE_TYPE_SIZES:
            value = _FIXED_WIRE_TYPE_SIZES[wire_type]
        else:
            value, position = _read_varint(content, position)
        if wire_type:
            value, position = content[position : position + value], position + value
        fields[field_number].append(value)
    return fields


def _read_varint(content: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while content[position] & 0x80:
        value |= (content[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | content[position] << shift, position + 1
