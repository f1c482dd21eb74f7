import struct
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from quayside.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from quayside.llm.tokenization import PieceTokenizer, detokenize, tokenize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

FRAGMENTS = [
    "a",
    "b",
    "ab",
    "the",
    " ",
    " ",
    " " * 7,
    "\n",
    "\t",
    "é",
    "東",
    "🦜",
    "▁",
    "==",
    "12",
]
FRAGMENTS += ["<s>", "<unk>", "<0x41>", "\x00"]


def generate_edge_case_texts(count):
    rng = Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_pieces(pieces):
    return b"".join(
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in pieces
    )


def build_unigram_model(
    byte_fallback, add_dummy_prefix, remove_extra_whitespaces, extra_pieces=()
):
    """Return a small serialized unigram model with synthetic pieces and scores."""
    rng = Random(0)
    vocab = [
        "▁",
        "a",
        "b",
        "t",
        "h",
        "e",
        "<",
        ">",
        "0",
        "ab",
        "▁a",
        "▁ab",
        "ba",
        "he",
        "▁the",
    ]
    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        ("</s>", 0, CONTROL),
        *extra_pieces,
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, rng.uniform(-9, -2), NORMAL) for text in vocab]
    trainer_spec = field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback]))
    return (
        serialize_pieces(pieces)
        + trainer_spec
        + field(3, bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces]))
    )


def assert_parity(spark, path, rows):
    reference = SentencePieceProcessor(str(path))
    tokenizer = PieceTokenizer(spark, str(path))
    encoded_df = tokenize(
        with_conflicting_columns(create_documents_df(spark, rows)),
        tokenizer,
        verify=True,
    )
    columns = ["text", "token_ids", "n_tokens", "decoded", "parity", "round_trip"]
    result_rows = collect_rows(
        detokenize(encoded_df, tokenizer, text="decoded"), *columns
    )
    assert len(result_rows) == len(rows)
    for text, *actual in result_rows:
        ids = None if text is None else reference.encode(text)
        decoded = None if text is None else reference.decode(ids)
        assert actual == [ids, len(ids or []), decoded, True, decoded == text], text


def test_bpe_encoding_and_decoding_match_sentencepiece(spark, model_path):
    texts = generate_edge_case_texts(3000) + [
        " " * length + "x" for length in range(40)
    ]
    assert_parity(
        spark,
        model_path,
        [*enumerate(texts), *EDGE_CASE_ROWS, (None, "a"), (None, "a")],
    )


def test_long_texts_match_unchunked_sentencepiece_encoding(spark, model_path, tmp_path):
    long_text = "".join(generate_edge_case_texts(20_000))
    no_metaspace_text = long_text.replace("▁", "")
    rows = list(
        enumerate(
            [
                long_text,
                None,
                no_metaspace_text,
                f"{no_metaspace_text} ▁",
                "a" * 32_768 + " ",
                "the " * 10**6,
            ]
        )
    )
    (trimming_model_path := tmp_path / "unigram.model").write_bytes(
        build_unigram_model(1, 1, 1)
    )
    assert_parity(spark, model_path, rows)
    assert_parity(spark, trimming_model_path, rows)


@pytest.mark.parametrize("options", [(1, 1, 0), (1, 0, 0), (0, 1, 1)])
def test_unigram_encoding_and_decoding_match_sentencepiece(spark, tmp_path, options):
    (path := tmp_path / "unigram.model").write_bytes(build_unigram_model(*options))
    assert_parity(
        spark, path, [*enumerate(generate_edge_case_texts(1000)), *EDGE_CASE_ROWS[:5]]
    )


@pytest.mark.parametrize("options", [None, (1, 1, 0), (1, 0, 0), (0, 1, 1)])
def test_user_defined_pieces_are_not_split_and_match_sentencepiece(
    spark, model_path, tmp_path, options
):
    symbols = ["<sep>", "<sep>a", "[a|b]", "(.*)", "bth", "\n", "\n\t", "東🦜", "▁12"]
    model_bytes = build_unigram_model(*options) if options else model_path.read_bytes()
    path = tmp_path / "extended.model"
    path.write_bytes(
        model_bytes + serialize_pieces((symbol, 0, USER_DEFINED) for symbol in symbols)
    )
    rng = Random(2)
    texts = ["".join(rng.choices(FRAGMENTS + symbols, k=n % 20)) for n in range(3000)]
    assert_parity(spark, path, list(enumerate(texts)))


def test_character_map_normalization_matches_sentencepiece(spark, tmp_path):
    character_map = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    default_whitespace_spec = field(3, bytes([0x18, 1, 0x20, 1, 0x28, 1]))
    path = tmp_path / "normalising.model"
    path.write_bytes(
        build_unigram_model(1, 1, 1) + character_map + default_whitespace_spec
    )
    assert_parity(
        spark,
        path,
        list(enumerate([*generate_edge_case_texts(1000), "Ａｂ ﬁ e\u0301 ①"])),
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, model_path):
    # Intentionally malformed UTF-8.
    docs_df = spark.sql("SELECT string(X'61ff62') AS text")
    tokenizer = PieceTokenizer(spark, str(model_path))
    assert collect_rows(
        detokenize(tokenize(docs_df, tokenizer), tokenizer), "text"
    ) == [("a\ufffdb",)]


def test_detokenize_skips_control_and_invalid_ids(spark, model_path):
    sequences = [[1, 272, None, -5, 99_999, 0, 2], [], None]
    tokens_df = create_df(spark, zip(sequences), "token_ids array<int>")
    decoded_df = detokenize(tokens_df, PieceTokenizer(spark, str(model_path)))
    assert collect_rows(decoded_df, "text") == [("the ⁇ ",), ("",), (None,)]


@pytest.mark.parametrize("options", [(1, 1, 0), (1, 0, 0), (1, 1, 1)])
def test_decoding_random_ids_matches_sentencepiece_including_invalid_utf8(
    spark, tmp_path, options
):
    (path := tmp_path / "unigram.model").write_bytes(build_unigram_model(*options))
    reference = SentencePieceProcessor(str(path))
    rng = Random(1)
    pieces = [
        "<unk>",
        "▁",
        "▁",
        "▁a",
        "he",
        *(f"<0x{byte:02X}>" for byte in " é▁".encode()),
    ]
    ids = reference.piece_to_id(pieces)
    sequences = [
        [1] * (n % 2) + rng.choices(ids, k=n % 9) + [2] * (n % 3) for n in range(3000)
    ]
    tokens_df = create_df(spark, enumerate(sequences), "n int, token_ids array<int>")
    decoded_df = detokenize(tokens_df, PieceTokenizer(spark, str(path)))
    assert sorted(collect_rows(decoded_df, "n", "text")) == list(
        enumerate(map(reference.decode, sequences))
    )


def test_parity_check_detects_mismatched_ids(spark, model_path):
    codec = PieceTokenizer(spark, str(model_path))._codec.value
    sequences = pa.array([[272], [273], [272, 272], []], pa.list_(pa.int32()))
    assert codec.has_parity(pa.array(["the"] * 4), sequences).to_pylist() == [
        True,
        False,
        False,
        False,
    ]


def test_empty_input_returns_empty_output(spark, model_path):
    assert (
        collect_rows(
            tokenize(
                create_documents_df(spark, []), PieceTokenizer(spark, str(model_path))
            )
        )
        == []
    )


def test_rejects_truncated_and_unsupported_models(model_path):
    with pytest.raises(ValueError, match="cut off"):
        PieceModel.parse(model_path.read_bytes()[:1000])
    character_map = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    unreachable_pieces = serialize_pieces(
        [("<sep>", 0, USER_DEFINED), ("qzqzq", -1, NORMAL)]
    )
    unsupported_models = {
        "unused": build_unigram_model(1, 1, 0, [("<gap>", 0, UNUSED)]),
        "character map": build_unigram_model(1, 1, 0, [("ﬁ", 0, USER_DEFINED)])
        + character_map,
        "by merging": model_path.read_bytes() + unreachable_pieces,
    }
    for expected_error, model_bytes in unsupported_models.items():
        with pytest.raises(ValueError, match=expected_error):
            PieceModel.parse(model_bytes).tokenizer()
