"""Vectorised decoding of token id lists, using a lookup table precomputed from the decoder."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.arrays import counts_to_offsets
from quayside.llm.piece_model import BYTE, METASPACE, PieceModel

# Matches the surrogates that the "surrogateescape" error handler emits for invalid UTF-8 bytes.
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


@dataclass(frozen=True)
class DecodingTable:
    """Lookup table from token ids to decoded bytes.

    Id ``i`` decodes to ``surfaces[2 * i + 1]`` at the start of a text and to ``surfaces[2 * i]``
    elsewhere. Ids flagged in ``silent`` are ignored when determining the start of a text. The last
    id is a sentinel for all unknown ids.
    """

    surfaces: pa.Array
    silent: np.ndarray

    @classmethod
    def of(cls, model: PieceModel, tokenizer: Tokenizer) -> Self:
        decode = tokenizer.decoder.decode
        probe = f"{METASPACE}a"
        surfaces, silent = [], []
        for token_id, piece in enumerate(model.pieces):
            token = tokenizer.id_to_token(token_id)
            if piece.kind == BYTE:
                surfaces += [bytes([int(piece.text.strip("<>"), 16)])] * 2
            else:
                surfaces += decode(["a", token])[1:].encode(), decode([token]).encode()
            silent.append(
                not surfaces[-1] and decode([token, probe]) == decode([probe])
            )
        return cls(pa.array([*surfaces, b"", b""]), np.array([*silent, True]))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to a string, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        sentinel_id = len(self.silent) - 1
        ids = np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        offsets = counts_to_offsets(counts)
        non_silent_cumsum = counts_to_offsets(~self.silent[ids])
        at_start = non_silent_cumsum[:-1] == np.repeat(
            non_silent_cumsum[offsets[:-1]], counts
        )
        surfaces = self.surfaces.take(2 * ids + at_start)
        surfaces_by_text = pa.ListArray.from_arrays(
            offsets, surfaces, mask=id_lists.is_null()
        )
        texts = pc.binary_join(surfaces_by_text, b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text and _decode_utf8_lossy(text) for text in texts.to_pylist()],
                pa.string(),
            )


def _decode_utf8_lossy(text: bytes) -> str:
    return _INVALID_BYTE_PATTERN.sub("�", text.decode(errors="surrogateescape"))
