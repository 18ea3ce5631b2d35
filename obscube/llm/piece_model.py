"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"
# Decoded form of the unknown piece. It contains spaces, so it never matches normalised text.
UNKNOWN_SURFACE = " ⁇ "

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a SentencePiece model."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a serialised ``ModelProto``. Raise ``ValueError`` if the model cannot be converted exactly."""
        pieces, trainer_spec, normaliser_spec = [], {}, {}
        for field_number, value in _iter_protobuf_fields(proto):
            if field_number == 1:
                piece = dict(_iter_protobuf_fields(value))
                (score,), kind = struct.unpack("<f", piece.get(2, bytes(4))), piece.get(
                    3, NORMAL
                )
                pieces.append(
                    Piece(
                        UNKNOWN_SURFACE if kind == UNKNOWN else piece[1].decode(),
                        score,
                        kind,
                    )
                )
            elif field_number == 2:
                trainer_spec.update(_iter_protobuf_fields(value))
            elif field_number == 3:
                normaliser_spec.update(_iter_protobuf_fields(value))
        algorithm = trainer_spec.get(3, UNIGRAM)
        space_as_suffix = trainer_spec.get(24)
        escapes_spaces = normaliser_spec.get(5, 1)
        if (
            not pieces
            or algorithm not in (UNIGRAM, BPE)
            or space_as_suffix
            or not escapes_spaces
        ):
            raise ValueError(
                "only unigram and BPE models that mark the start of a word are supported"
            )
        if any(piece.kind == USER_DEFINED for piece in pieces):
            raise ValueError("models with user-defined symbols are not supported")
        return cls(
            tuple(pieces),
            algorithm,
            byte_fallback=bool(trainer_spec.get(35, 0)),
            character_map=normaliser_spec.get(2, b""),
            adds_prefix=bool(normaliser_spec.get(3, 1)),
            squeezes_spaces=bool(normaliser_spec.get(4, 1)),
        )

    @property
    def splits_at_words(self) -> bool:
        """Whether text can be split at a space and encoded in parts without changing the tokens."""
        return self.adds_prefix and not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def tokenizer(self) -> Tokenizer:
        """Build the equivalent ``Tokenizer``. Control piece names in the input are treated as plain text."""
        unk_id = next(
            index for index, piece in enumerate(self.pieces) if piece.kind == UNKNOWN
        )
        tokenizer = Tokenizer(
            self._unigram(unk_id) if self.algorithm == UNIGRAM else self._bpe(unk_id)
        )
        tokenizer.normalizer = self._normaliser()
        steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Strip(" ", left=int(self.adds_prefix))]
        )
        return tokenizer

    def _normaliser(self) -> normalizers.Normalizer:
        """Build the normaliser: apply the model's character map and whitespace settings, then escape spaces."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps += [
                normalizers.Replace(Regex(r"\A +| +\z"), ""),
                normalizers.Replace(Regex(" {2,}"), " "),
            ]
        if self.adds_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _unigram(self, unk_id: int) -> models.Unigram:
        """Build the unigram model, ensuring that input text never matches a control or byte piece by name.

        Normalised text has no spaces, so prefixing a name with one makes it unmatchable. Byte pieces must keep
        their names, so they are instead scored below any other segmentation of the same text.
        """
        penalty_score = 10 * min(piece.score for piece in self.pieces) - 100
        names = [
            text if kind in (NORMAL, BYTE, UNKNOWN) else f" {text}"
            for text, _, kind in self.pieces
        ]
        scores = [
            score if kind == NORMAL else penalty_score for _, score, kind in self.pieces
        ]
        return models.Unigram(
            list(zip(names, scores, strict=True)), unk_id, self.byte_fallback
        )

    def _bpe(self, unk_id: int) -> models.BPE:
        """Build the BPE model, deriving merges from the vocabulary because the file does not store them.

        Two pieces merge if their concatenation is also a piece, highest score first. Ties, as in runs of
        spaces, prefer the longer left piece so that merging proceeds left to right.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = (
            (text[:pos], text[pos:]) for text in scores for pos in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocab = {piece.text: index for index, piece in enumerate(self.pieces)}
        return models.BPE(
            vocab,
            merges,
            unk_token=self.pieces[unk_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, Any]]:
    """Yield ``(field_number, value)`` for each protobuf field. Varints are decoded; other values are raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if length is None or offset + length > len(message):
                raise ValueError(
                    "this is not a SentencePiece model, or it is cut short"
                )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("this is not a SentencePiece model, or it is cut short")
