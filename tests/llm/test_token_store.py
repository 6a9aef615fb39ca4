"""Tests for the token store. Some files are intentionally corrupted."""

from __future__ import annotations

import shutil
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsloom.llm import queries, token_store
from tests.llm.corpus import make_documents_df, generate_text, with_ignored_rows
from tests.support import data_dir, collect_tuples

WORD_BPE = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
TEXTS = {n * 7919 % 1000: generate_text(n, 20) for n in range(1, 600)} | {
    -3: None,
    0: "",
    2**50: generate_text(0, 200_000),
}


def expected_rows(texts):
    encodings = Tokenizer.from_file(WORD_BPE).encode_batch(
        [text or "" for _, text in sorted(texts.items())], add_special_tokens=False
    )
    ids = [[*encoding.ids, 1] for encoding in encodings]
    return list(zip(sorted(texts), accumulate(map(len, ids), initial=0), ids))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    token_store.write(
        make_documents_df(spark, with_ignored_rows(TEXTS)),
        path,
        WORD_BPE,
        end_id=1,
        dictionary_bytes=4096,
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoder(request):
    return token_store.Encoder(
        Path(queries.resolve_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "\n", "\xa0", ".", ",", "'s", "a", "Σ", "\u0301", "<|endoftext|>"]
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, parts):
    text = "".join(parts)
    (ids,) = encoder.serialize(pa.array([text]), 1)
    assert ids.tolist() == [
        *encoder.tokenizer.encode(text, add_special_tokens=False).ids,
        1,
    ]


def test_documents_round_trip_in_id_order_across_shards(spark, store):
    assert len(list(Path(store).glob("shard-*.bin"))) > 1
    assert collect_tuples(token_store.read(spark, store)) == expected_rows(TEXTS)
    locations = [
        row[1:]
        for row in collect_tuples(
            token_store.index(spark, store), "doc_id", "shard", "offset"
        )
    ]
    assert locations == sorted(locations)


def test_short_document_supports_random_access_and_compresses_better_with_dictionary(
    spark, store
):
    index_df = token_store.index(spark, store).where("doc_id = 919")
    ((_, shard, offset, size, _, _),), ((_, _, ids),) = collect_tuples(
        index_df
    ), collect_tuples(token_store.read(spark, store, index_df))
    dictionary = zstandard.ZstdCompressionDict(
        Path(store, "dictionary.zdict").read_bytes()
    )
    compressed = Path(store, f"shard-{shard:06d}.bin").read_bytes()[
        offset : offset + size
    ]
    content = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
    assert np.frombuffer(content, "<u2").tolist() == ids
    assert size < 0.9 * len(zstandard.compress(content))


def test_dictionary_learns_footer_shared_by_long_documents(spark, tmp_path):
    footer = generate_text(-1, 150)
    texts = {n: f"{generate_text(n, 900)} {footer}" for n in range(2, 100)}
    token_store.write(
        make_documents_df(spark, texts.items()),
        str(tmp_path),
        WORD_BPE,
        end_id=1,
        dictionary_bytes=16_384,
    )
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zdict").read_bytes()
    )
    ((_, _, ids),) = expected_rows({0: footer})
    content = np.array(ids, "<u2").tobytes()
    compressed_size = len(
        zstandard.ZstdCompressor(dict_data=dictionary).compress(content)
    )
    assert compressed_size < 0.4 * len(content)
    assert collect_tuples(token_store.read(spark, str(tmp_path))) == expected_rows(
        texts
    )


@pytest.mark.parametrize("budget", [1 << 20, 100_000])
def test_dictionary_training_uses_full_text_within_budget_else_samples_across_it(
    spark, tmp_path, monkeypatch, budget
):
    original_train = zstandard.train_dictionary
    sampled_ids = []

    def train_spy(size, samples, **options):
        sampled_ids.extend(np.frombuffer(b"".join(samples), "<u2").tolist())
        return original_train(size, samples, **options)

    monkeypatch.setattr(zstandard, "train_dictionary", train_spy)
    monkeypatch.setattr(token_store, "SAMPLE_BYTES", budget)
    texts = {1: "".join(f"{letter} " * 50_000 for letter in "abcd")}
    token_store.write(
        make_documents_df(spark, texts.items()),
        str(tmp_path),
        WORD_BPE,
        end_id=1,
        sample_documents=2,
    )
    ((_, _, ids),) = expected_rows(texts)
    assert set(sampled_ids) >= set(ids[:-1])
    if 2 * len(ids) <= budget:
        assert sorted(sampled_ids) == sorted(ids)
    else:
        assert 2 * len(sampled_ids) == pytest.approx(budget, rel=0.1)


@pytest.mark.parametrize(
    ("pattern", "place", "complaint"),
    [
        ("dictionary.zdict", -1, "manifest"),
        ("shard-*", 9, "dictionary"),
        ("shard-*", -1, "checksum"),
    ],
)
def test_read_detects_corruption(spark, store, tmp_path, pattern, place, complaint):
    file = next(Path(shutil.copytree(store, tmp_path / "copy")).glob(pattern))
    content = bytearray(file.read_bytes())
    content[place] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        collect_tuples(token_store.read(spark, str(tmp_path / "copy")))


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    token_store.write(make_documents_df(spark, []), str(tmp_path), WORD_BPE, end_id=1)
    assert collect_tuples(token_store.read(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        token_store.write(
            make_documents_df(spark, []), str(tmp_path), WORD_BPE, end_id=1
        )


def test_token_files_query_matches_reference_tokenizer(spark):
    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pydict()
    rows = expected_rows(dict(zip(table["doc_id"], table["text"])))
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in rows
    ]
    assert collect_tuples(queries.token_files(spark, data_dir("sf0.01"))) == expected
