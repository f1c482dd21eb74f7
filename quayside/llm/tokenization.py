"""SentencePiece encoding and decoding, backed by the ``tokenizers`` library.

The model file is read once per application, converted (see ``piece_model``) and broadcast; its size
scales with the vocabulary. Rows are processed independently without a shuffle, so document ids and
duplicates do not affect the result.
"""

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.folder import escape_glob
from quayside.llm.arrays import (
    rebatch_texts,
    build_list_array,
    counts_to_offsets,
    slice_by_size,
)
from quayside.llm.frames import column, expand_struct
from quayside.llm.piece_decoding import DecodingTable
from quayside.llm.piece_model import METASPACE, PieceModel
from quayside.llm.shipping import broadcast_with_code

# Matches the first space after a word. After splitting, the next part's dummy prefix replaces it.
_WORD_BREAK = re.compile(f" (?<=[^ {METASPACE}] )(?=.)", re.DOTALL)

# Both libraries use dozens of times the input size in memory, so split longer texts between words.
_PASSAGE_CHARS = 32_768

_WORDS_PER_CALL = 32_768
_WORDS_PER_INPUT = 64
_DECODED_IDS_PER_CALL = 500_000

# Edge cases used to check a converted tokenizer against SentencePiece before it is used.
_PROBE_TEXTS = (
    "",
    " ",
    "The quick brown fox, 1,234.5 times.",
    "  leading,   inner and trailing spaces  ",
    "tabs\tand\nline\r\nbreaks",
    "Ærøskøbing, ﬁnal, 東京, Привет, 🦜",
    "<s></s><unk><0x41>",
)


class PieceTokenizer:
    """Column functions for a SentencePiece model loaded from any path that Spark can read.

    Each Python worker encodes with ``threads`` threads; the first tokenizer to run on a worker
    fixes that count. Raises ``ValueError`` if the model cannot be converted, or if the converted
    tokenizer does not match SentencePiece on a set of edge cases.
    """

    def __init__(self, spark: SparkSession, model_path: str, threads: int = 2):
        model_file = spark.read.format("binaryFile").load(escape_glob(model_path))
        serialized = bytes(model_file.first()["content"])
        model = PieceModel.parse(serialized)
        tokenizer = model.tokenizer()
        codec = _Codec(
            original=serialized,
            rebuilt=tokenizer.to_str(),
            table=DecodingTable.of(model, tokenizer),
            words_apart=model.encodes_words_apart,
            separator_id=model.separator_id,
            threads=threads,
        )
        self._codec = broadcast_with_code(spark, codec)
        probes = pa.array(
            [*_PROBE_TEXTS, *(f"a{symbol}b {symbol}" for symbol in model.symbols)]
        )
        if codec.has_parity(probes, codec.encode(probes)).false_count:
            raise ValueError(
                f"{model_path} does not encode as SentencePiece does once rebuilt"
            )

    def encode(self, text: Column) -> Column:
        """Encode the full text to token ids, without BOS or EOS tokens. Nulls are preserved."""
        codec = self._codec

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(codec.value.encode, rebatch_texts(batches))

        return encode(F.make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids, skipping control, null and out-of-range ids. Null arrays stay null."""
        codec = self._codec

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for token_ids in batches:
                for row_slice in slice_by_size(
                    token_ids.value_lengths(), _DECODED_IDS_PER_CALL
                ):
                    yield codec.value.table.decode(token_ids[row_slice])

        return decode(ids.cast("array<int>"))

    def encode_verified(self, text: Column) -> Column:
        """Encode text to a struct of ``token_ids`` and the ``parity`` and ``round_trip`` checks.

        ``parity`` means SentencePiece produces the same ids. ``round_trip`` means they decode back
        to the text, which fails if the model normalizes it, as all models do for a literal ``▁``.
        Nulls pass both checks. If no piece in the model spans words, very long texts are checked in
        full, one passage at a time.
        """
        codec = self._codec

        @F.arrow_udf("token_ids array<int>, parity boolean, round_trip boolean")
        def encode_verified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(codec.value.encode_verified, rebatch_texts(batches))

        return encode_verified(F.make_valid_utf8(text))


def tokenize(
    docs: DataFrame, tokenizer: PieceTokenizer, verify: bool = False, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Empty text has no ids; null gives null and 0.

    ``verify`` also adds ``parity`` and ``round_trip`` for every row, at more than twice the cost.
    """
    if verify:
        encoded = expand_struct(docs, tokenizer.encode_verified(column(text)))
    else:
        encoded = docs.withColumn("token_ids", tokenizer.encode(column(text)))
    return encoded.withColumn(
        "n_tokens", F.expr("bigint(nvl(array_size(token_ids), 0))")
    )


def detokenize(
    df: DataFrame, tokenizer: PieceTokenizer, ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """Add a text column by decoding each row's token ids with ``PieceTokenizer.decode``."""
    return df.withColumn(text, tokenizer.decode(column(ids)))


@dataclass
class _Codec:
    """The original and converted models. Workers load each lazily and cache it across tasks."""

    original: bytes
    rebuilt: str
    table: DecodingTable
    words_apart: bool
    separator_id: int | None
    threads: int

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        return Tokenizer.from_str(self.rebuilt)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.original, num_threads=1)

    def encode(self, texts: pa.Array) -> pa.Array:
        passages, offsets = self._passages(texts)
        return _concat_lists(
            pa.concat_arrays(list(map(self._encode_words, passages))), offsets, texts
        )

    def _passages(self, texts: pa.Array) -> tuple[Iterator[pa.Array], np.ndarray]:
        """Return size-bounded batches of passages and the offset of each text's first passage."""
        passages_by_text = [
            _split_passages(text) if text and self.words_apart else [text]
            for text in texts.to_pylist()
        ]
        passages = pa.array(
            list(chain.from_iterable(passages_by_text)), pa.large_string()
        )
        return rebatch_texts([passages]), counts_to_offsets(
            np.fromiter(map(len, passages_by_text), np.int64)
        )

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        """Encode texts, tokenizing each distinct word only once if the model allows it."""
        split = _WORD_BREAK.split if self.words_apart else lambda text: [text]
        parts = [split(text) if text else [] for text in texts.to_pylist()]
        dict_encoded = pa.array(
            list(chain.from_iterable(parts)), pa.large_string()
        ).dictionary_encode()
        unique_parts = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        id_batches = map(self._encode_parts, batched(unique_parts, _WORDS_PER_CALL))
        ids_by_part = (
            pa.chunked_array(id_batches, pa.list_(pa.int32()))
            .combine_chunks()
            .take(dict_encoded.indices)
        )
        return _concat_lists(
            ids_by_part,
            counts_to_offsets(np.fromiter(map(len, parts), np.int64)),
            texts,
        )

    def _encode_parts(self, parts: Sequence[str]) -> pa.Array:
        """Encode parts, packing them to reduce per-input overhead if a separator token exists."""
        if self.separator_id is None:
            return self._encode_batch(parts)
        inputs = [
            "\0 ".join(words) + "\0" for words in batched(parts, _WORDS_PER_INPUT)
        ]
        ids = self._encode_batch(inputs).values.to_numpy()
        cumulative_separators = np.cumsum([part.count("\0") + 1 for part in parts])
        ends = np.flatnonzero(ids == self.separator_id)[cumulative_separators - 1]
        return build_list_array(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _encode_batch(self, inputs: Sequence[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def has_parity(self, texts: pa.Array, token_ids: pa.Array) -> pa.Array:
        expected = self._processor.encode_as_numpy(texts.fill_null("").to_pylist())
        actual = np.split(token_ids.values.to_numpy(), token_ids.offsets.to_numpy())[
            1:-1
        ]
        return pa.array(list(map(np.array_equal, actual, expected)), pa.bool_())

    def encode_verified(self, texts: pa.Array) -> pa.Array:
        passages, offsets = self._passages(texts)
        token_ids, *checks = map(pa.concat_arrays, zip(*map(self._verified, passages)))
        passed = (
            np.logical_and.reduceat(np.array(check), offsets[:-1]) for check in checks
        )
        return pa.StructArray.from_arrays(
            [_concat_lists(token_ids, offsets, texts), *passed],
            ["token_ids", "parity", "round_trip"],
        )

    def _verified(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        token_ids = self._encode_words(texts)
        round_trip = pc.equal(self.table.decode(token_ids), texts).fill_null(True)
        return token_ids, self.has_parity(texts, token_ids), round_trip


def _split_passages(text: str) -> list[str]:
    """Split text into passages at word boundaries, dropping the space at each split."""
    passages, start = [], 0
    while space := _WORD_BREAK.search(text, start + _PASSAGE_CHARS):
        passages.append(text[start : space.start()])
        start = space.end()
    return [*passages, text[start:]]


def _concat_lists(lists: pa.Array, offsets: np.ndarray, texts: pa.Array) -> pa.Array:
    """Concatenate each text's ``lists``, as delimited by ``offsets``. Null texts give null."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(offsets), lists.values, mask=texts.is_null()
    )
