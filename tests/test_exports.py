"""Round-trip tests for file exports, using synthetic edge-case texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from newsloom.operators import terms
from newsloom.sources import blobs, corpus, json_export, page_files
from newsloom.sources.batches import get_published_path
from tests.support import make_articles_df, parse_timestamp, frame, collect_tuples


def to_numbered_lines(texts):
    lines = re.split("\r\n|\r|\n", "".join(text or "" for text in texts))
    return list(enumerate(lines[:-1] if lines[-1] == "" else lines))


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["\n"], ["a", "b"], ["\ufeffa\r", "", "\nb\n\n", "c\r"]]
)
def test_corpus_round_trip_edge_cases(spark, tmp_path, texts):
    corpus.export_corpus(make_articles_df(spark, *texts), str(tmp_path))
    assert collect_tuples(
        corpus.read_corpus(spark, str(tmp_path))
    ) == to_numbered_lines(texts)


def test_corpus_lines_are_independent_of_file_and_split_count(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("аб \n\r\ufeff", k=rng.randint(0, 6))) for _ in range(600)
    ]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        for n_files in (1, 9):
            corpus.export_corpus(
                make_articles_df(spark, *texts).repartition(3), str(tmp_path), n_files
            )
            assert (
                len(list(Path(get_published_path(spark, str(tmp_path))).glob("part-*")))
                == n_files
            )
            assert collect_tuples(
                corpus.read_corpus(spark, str(tmp_path))
            ) == to_numbered_lines(texts)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_texts_without_newlines_are_written_and_read_in_balanced_chunks(
    spark, tmp_path
):
    texts = [f"слово{n} и ещё" for n in range(800)]
    corpus.export_corpus(make_articles_df(spark, *texts), str(tmp_path), n_files=8)
    file_sizes = [
        file.stat().st_size
        for file in Path(get_published_path(spark, str(tmp_path))).glob("part-*")
    ]
    assert len(file_sizes) == 8 and max(file_sizes) < 1.5 * min(file_sizes)
    lines = corpus.CorpusLines.of(spark, get_published_path(spark, str(tmp_path)))
    assert collect_tuples(lines.whole()) == to_numbered_lines(texts)
    assert max(
        len(text.encode()) for _, text in collect_tuples(lines.pieces()[1])
    ) <= max(file_sizes)


def test_words_split_across_file_boundaries_are_reassembled(spark, tmp_path):
    rng = random.Random(5)
    contents = [
        "".join(rng.choices("ааБ  \n\r", k=rng.randint(1, 5))) for _ in range(500)
    ]
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index:03d}.txt").write_bytes(content.encode())
    expected = [
        (line_no, *word_count)
        for line_no, line in to_numbered_lines(contents)
        for word_count in sorted(
            Counter(
                line.lower().rstrip().split(" ") if line.strip() or not line else []
            ).items()
        )
    ]
    lines_and_chunks = corpus.CorpusLines.of(spark, str(tmp_path)).pieces()
    assert (
        collect_tuples(terms.count_words_with_chunks(*lines_and_chunks, key="line_no"))
        == expected
    )


def test_json_export_preserves_values_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (
            -(2**63),
            "u",
            "",
            parse_timestamp("2024-03-10 02:30:00.123456"),
            ' "a"\r\n\u2028🙂\\ ',
            0,
            False,
        ),
        (2**63 - 1, "u", None, None, None, None, None),
    ]
    json_export.export_news(make_articles_df(spark, "earlier"), str(tmp_path))
    json_export.export_news(frame(spark, "news", rows), str(tmp_path))
    assert collect_tuples(json_export.read_news_export(spark, str(tmp_path))) == [
        (*rows[0], "2024-03"),
        (*rows[1], "unknown"),
    ]


def test_malformed_json_line_raises_with_file_name(spark, tmp_path):
    json_export.export_news(make_articles_df(spark, "text"), str(tmp_path))
    Path(
        get_published_path(spark, str(tmp_path)), "month=unknown", "added.json"
    ).write_text('{"news_id": cut off')
    with pytest.raises(Exception, match="added.json"):
        json_export.read_news_export(spark, str(tmp_path)).collect()


def test_page_files_round_trip(spark, tmp_path):
    content = "\ufeff <p>Привет\r\n\r🙂\n"
    pages_df = frame(
        spark,
        "pages",
        [(-1, "u", content), (2**40, "u", content), (3, "u", ""), (4, "u", None)],
    )
    output_dir = page_files.save_pages(pages_df, str(tmp_path / "saved pages"))
    size = len(content.encode())
    assert collect_tuples(page_files.read_pages(spark, output_dir)) == [
        (-1, content, size),
        (2**40, content, size),
    ]


def test_failed_write_leaves_no_partial_file_and_retry_is_idempotent(tmp_path):
    uri = f"file:{tmp_path}/part"
    with pytest.raises(ConnectionError), blobs.create_file(uri) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with blobs.create_file(uri) as stream:
            stream.write(b"whole")
    assert blobs.read_file(uri) == b"whole"
