"""Parity tests of the transducers against the SentencePiece library. The small models are synthetic, not trained."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from newsloom.llm import piece_model, queries
from newsloom.llm.pieces import TransducerCascade, SentencePiece
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import data_dir, frame, collect_tuples

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    " " * 41 + "x",
    "a\r\n\r\r\tb\x00",
    "<s>hi</s><0x41>",
    "▁a▁",
    "😀 𝒳 世界 é",
    "a" * 20_000,
]


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def both(model_file):
    return load_tokenizers(Path(model_file).read_bytes())


def load_tokenizers(model_proto):
    return TransducerCascade(model_proto), sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    )


def assert_tokenizers_match(cascade, reference, texts):
    ids = cascade.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert cascade.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def field(number, value):
    def varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def build_small_model(model_type, seed, byte_fallback, normalizer_spec=b"", special=()):
    rng = random.Random(seed)
    texts = {"a", "b", "▁"} | {
        "".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(60)
    }
    # Use few distinct scores to force ties, and whole numbers to keep sums exact.
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    piece_types = dict.fromkeys(sorted(texts), piece_model.NORMAL) | dict(special)
    pieces += [
        (text, -float(rng.randint(1, 9)), piece_type)
        for text, piece_type in piece_types.items()
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    serialized_pieces = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    return (
        b"".join(serialized_pieces)
        + field(2, field(3, model_type) + field(35, int(byte_fallback)))
        + field(3, normalizer_spec)
    )


def test_edge_case_texts_match_reference_tokenizer(both):
    assert_tokenizers_match(*both, EDGE_CASE_TEXTS)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("the inra\n.é"), min_size=1, max_size=4))
def test_arbitrary_texts_match_reference_tokenizer(both, texts):
    assert_tokenizers_match(*both, texts)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 400), max_size=12))
@example([0xC3 + 3, 1, 0xA9 + 3])
def test_decoding_arbitrary_ids_matches_reference_tokenizer(both, ids):
    cascade, reference = both
    assert cascade.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


@pytest.mark.parametrize("kind", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize("byte_fallback", [False, True])
def test_random_vocabularies_with_ties_and_unknown_characters(kind, byte_fallback):
    for seed in range(20):
        rng = random.Random(seed)
        texts = [
            "".join(rng.choices("aabbc  ж", k=rng.randint(0, 30))) for _ in range(50)
        ]
        assert_tokenizers_match(
            *load_tokenizers(build_small_model(kind, seed, byte_fallback)), texts
        )


def test_stored_normalization_rules_are_compiled():
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model = build_small_model(
        piece_model.UNIGRAM, 0, True, normalizer.serialized_normalizer_spec()
    )
    assert_tokenizers_match(
        *load_tokenizers(model),
        [
            "ＡＢ ﬁ ½",
            "E\u0301 a\u0323\u0302",
            "\u1100\u1161\u11a8",
            " a\t\u3000b\u200b ",
            "\x01",
        ],
    )


@pytest.mark.parametrize("kind", [piece_model.UNIGRAM, piece_model.BPE])
def test_user_defined_pieces_are_not_split_or_normalized(kind):
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    symbols = dict.fromkeys(
        ["<SEP>", "<SEP>a", "[ﬁ]", "\n", "▁<я>"], piece_model.USER_DEFINED
    )
    fragments = [*"aabc  ", "<SEP>", "<SE", "[ﬁ]", "ﬁ", "\n", "<я>", "\u0301"]
    for seed, normalizer_spec in enumerate(
        [normalizer.serialized_normalizer_spec(), *[b""] * 10]
    ):
        rng = random.Random(seed)
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(200)
        ]
        assert_tokenizers_match(
            *load_tokenizers(
                build_small_model(kind, seed, seed % 2 == 0, normalizer_spec, symbols)
            ),
            texts,
        )


@pytest.mark.parametrize("kind", [piece_model.UNIGRAM, piece_model.BPE])
def test_overlapping_user_defined_pieces(kind):
    symbols = dict.fromkeys(
        ["ab", "bcc", "▁c", "яяяя", "яzzzzz"], piece_model.USER_DEFINED
    )
    remainders = dict.fromkeys(["яяя", "zzzzz"], piece_model.NORMAL)
    for seed in range(40):
        rng = random.Random(seed)
        texts = [
            "яяяяzzzzz",
            *("".join(rng.choices("abcc я", k=12)) for _ in range(50)),
        ]
        assert_tokenizers_match(
            *load_tokenizers(
                build_small_model(kind, seed, True, special=symbols | remainders)
            ),
            texts,
        )


def test_user_defined_pieces_added_to_a_real_vocabulary(model_file):
    symbols = ["<|turn|>", "<|turn|>>", "\n\n", "▁<mask>"]
    extra_pieces = b"".join(
        field(1, field(1, text.encode()) + field(3, piece_model.USER_DEFINED))
        for text in symbols
    )
    texts = [
        "<|turn|>the<|turn|>>re<|turn",
        "<mask> a <mask>s\n\n\nend",
        *EDGE_CASE_TEXTS,
    ]
    assert_tokenizers_match(
        *load_tokenizers(Path(model_file).read_bytes() + extra_pieces), texts
    )


def test_unigram_model_skips_unused_pieces():
    unused = dict.fromkeys(["ab", "▁a", "b"], piece_model.UNUSED)
    assert_tokenizers_match(
        *load_tokenizers(
            build_small_model(piece_model.UNIGRAM, 0, True, special=unused)
        ),
        ["ab abab b a", "b", "cab"],
    )


def test_query_matches_reference_tokenizer(spark, both):
    rows = (
        pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    expected = [
        (row["doc_id"], ids, len(ids), True)
        for row in rows
        for ids in [both[1].encode(row["text"])]
    ]
    assert (
        collect_tuples(queries.sentencepiece_ids(spark, data_dir("sf0.01"))) == expected
    )


def test_tokenizes_every_row_including_edge_cases(spark, model_file, both):
    model = SentencePiece.from_file(spark, model_file)
    long_text = generate_text(0, 300_000)
    rows = [(None, "no id"), (1, None), (2, "a▁b"), (2, "a▁b"), (3, long_text)]
    assert collect_tuples(
        model.tokenize(make_documents_df(spark, rows)),
        "doc_id",
        "n_tokens",
        "round_trip",
    ) == [
        (None, 2, True),
        (1, 0, True),
        (2, 2, False),
        (2, 2, False),
        (3, len(both[1].encode(long_text)), True),
    ]
    assert collect_tuples(model.tokenize(make_documents_df(spark, []))) == []


def test_encode_and_decode_column_functions(spark, model_file):
    model = SentencePiece.from_file(spark, model_file)
    df = frame(
        spark,
        "text string, ids array<int>",
        [("Hello, мир", [1, 272, None, 10**6]), (None, None)],
    )
    decoded_df = df.select(
        model.decode(model.encode("text")).alias("again"),
        model.decode("ids").alias("read"),
    )
    assert collect_tuples(decoded_df) == [("", ""), ("Hello, мир", "the ⁇  ⁇ ")]


def test_rejects_bpe_model_with_unused_pieces():
    with pytest.raises(ValueError, match="unused"):
        piece_model.PieceModel.parse(
            build_small_model(
                piece_model.BPE, 0, False, special={"ab": piece_model.UNUSED}
            )
        )
