"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# Marker that represents a space inside pieces.
METASPACE = "▁"

# Model type and piece type enum values from the SentencePiece model format.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Unigram score of a user-defined piece, per byte after the first.
_USER_DEFINED_BONUS = 0.1


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings for encoding and decoding. Token ids are indices into ``pieces``."""

    pieces: list[Piece]
    model_type: int
    byte_fallback: bool
    whitespace_as_suffix: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool
    escape_whitespace: bool

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        """Parse the contents of a ``.model`` file. Numeric keys are protobuf field numbers."""
        fields = list(_iter_protobuf_fields(serialized))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer_spec, normaliser_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (2, 3)
        )
        return cls(
            pieces=[
                Piece(p[1].decode(), p.get(2, 0.0), p.get(3, NORMAL)) for p in pieces
            ],
            model_type=trainer_spec.get(3, UNIGRAM),
            whitespace_as_suffix=bool(trainer_spec.get(24, False)),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser_spec.get(2, b""),
            add_dummy_prefix=bool(normaliser_spec.get(3, True)),
            remove_extra_whitespace=bool(normaliser_spec.get(4, True)),
            escape_whitespace=bool(normaliser_spec.get(5, True)),
        )

    @property
    def symbols(self) -> list[str]:
        """The user-defined pieces, longest first."""
        texts = (piece.text for piece in self.pieces if piece.kind == USER_DEFINED)
        return sorted(texts, key=len, reverse=True)

    @property
    def encodes_words_apart(self) -> bool:
        """Whether encoding space-separated words independently matches encoding the whole text."""
        has_stable_spaces = self.remove_extra_whitespace or not self.character_map
        pieces_span_words = any(
            METASPACE in p.text.lstrip(METASPACE) for p in self.pieces
        )
        return self.add_dummy_prefix and has_stable_spaces and not pieces_span_words

    @property
    def separator_id(self) -> int | None:
        """The id that NUL always encodes to without affecting adjacent tokens, or ``None``."""
        if (
            self.character_map
            or self.remove_extra_whitespace
            or not self.encodes_words_apart
        ):
            return None
        if not self.byte_fallback or any("\0" in piece.text for piece in self.pieces):
            return None
        return [piece.text for piece in self.pieces].index("<0x00>")

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same ids as the SentencePiece model.

        Control and byte piece names that appear in the input are encoded as ordinary text.
        Raises ``ValueError`` if the model's behaviour cannot be reproduced.
        """
        if self.model_type not in (UNIGRAM, BPE) or not self.pieces:
            raise ValueError("only unigram and BPE models are supported")
        if self.whitespace_as_suffix or not self.escape_whitespace:
            raise ValueError(
                "only models whose pieces begin with the space marker are supported"
            )
        if any(piece.kind == UNUSED for piece in self.pieces):
            raise ValueError("models with unused pieces are not supported")
        if self.character_map:
            normalise = normalizers.Precompiled(self.character_map).normalize_str
            if any(normalise(symbol) != symbol for symbol in self.symbols):
                raise ValueError(
                    "the character map must leave user-defined pieces as they are"
                )

        # Normalisation replaces all plain spaces, so space-padded special tokens never match input.
        tokens = [
            f" {p.text} " if p.kind in (UNKNOWN, CONTROL) else p.text
            for p in self.pieces
        ]
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        build = self._unigram if self.model_type == UNIGRAM else self._bpe
        tokenizer = build(tokens, unk_id)
        tokenizer.normalizer = normalizers.Sequence(list(self._normalisers()))
        if splitters := list(self._cuts()):
            tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
        tokenizer.decoder = decoders.Sequence(list(self._decoders(tokens)))
        return tokenizer

    def _unigram(self, tokens: list[str], unk_id: int) -> Tokenizer:
        scores = (
            (
                _USER_DEFINED_BONUS * (len(text.encode()) - 1)
                if kind == USER_DEFINED
                else score
            )
            for text, score, kind in self.pieces
        )
        return Tokenizer(
            models.Unigram(list(zip(tokens, scores)), unk_id, self.byte_fallback)
        )

    def _bpe(self, tokens: list[str], unk_id: int) -> Tokenizer:
        """Build a BPE tokenizer, deriving its merge rules from the vocabulary.

        Any two pieces that concatenate to a third form a merge, ranked by that piece's score.
        Ties go to the longer left piece, matching SentencePiece's leftmost tie-breaking.
        User-defined pieces need whole-token lookup (``ignore_merges``). That setting applies to
        every piece, which is safe as long as each one is also reachable through merges.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        fallback_options = {
            "unk_token": tokens[unk_id],
            "byte_fallback": self.byte_fallback,
        }
        model = models.BPE(vocab, merges, fuse_unk=True, **fallback_options)
        if self.symbols:
            if any(len(model.tokenize(text)) > 1 for text in scores):
                raise ValueError(
                    "beside user-defined pieces, all others must arise by merging"
                )
            model.ignore_merges = True
        return Tokenizer(model)

    def _cuts(self) -> Iterator[pre_tokenizers.PreTokenizer]:
        if self.model_type == BPE and self.symbols:
            yield pre_tokenizers.Split(
                Regex("|".join(map(re.escape, self.symbols))), "isolated"
            )
        if self.byte_fallback and (self.model_type == UNIGRAM or self.symbols):
            # Split literal text such as "<0x41>" so it is not mistaken for a byte token.
            yield pre_tokenizers.Split(
                Regex("(?<=<0)x(?=[0-9A-F]{2}>)"), "merged_with_next"
            )

    def _normalisers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.remove_extra_whitespace:
            yield normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {METASPACE}]+\z"), "")
        if self.add_dummy_prefix:
            yield normalizers.Prepend(METASPACE)
        yield normalizers.Replace(" ", METASPACE)

    def _decoders(self, tokens: list[str]) -> Iterator[decoders.Decoder]:
        if self.byte_fallback:
            yield decoders.ByteFallback()
        # Fuse first so each replacement runs once per text instead of once per token.
        yield decoders.Fuse()
        for token, piece in zip(tokens, self.pieces):
            if piece.kind in (UNKNOWN, CONTROL):
                yield decoders.Replace(
                    token, self.unknown_surface * (piece.kind == UNKNOWN)
                )
        if self.remove_extra_whitespace:
            yield decoders.Replace(Regex(rf"\A{METASPACE}+"), "")
        elif self.add_dummy_prefix:
            yield decoders.Replace(Regex(rf"\A{METASPACE}"), "")
        yield decoders.Replace(METASPACE, " ")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    stream = BytesIO(message)

    def read_exact(size: int) -> bytes:
        if len(data := stream.read(size)) < size:
            raise ValueError("the model file is cut off")
        return data

    def read_varint() -> int:
        value = shift = 0
        while (byte := read_exact(1)[0]) & 0x80:
            value |= (byte & 0x7F) << shift
            shift += 7
        return value | byte << shift

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type == 2:
            yield field_number, read_exact(read_varint())
        elif wire_type == 5:
            yield field_number, struct.unpack("<f", read_exact(4))[0]
        else:
            raise ValueError("this is not a SentencePiece model")
